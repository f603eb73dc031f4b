"""Normalize JSON records with an unknown schema into flat parent and child tables.

Spark profiles all records, producing one row per field and value kind. The profile is then translated into
ordinary column expressions using these rules:

* A nested field becomes `parent__child`, and an array becomes a child table, as in `split_arrays`.
* An existing column keeps its type. A new column's type is inferred from the first load in which it has values,
  so the result is the same whether loads are applied together or one at a time.
* A value that does not fit its column's type goes to `<column>__v_<type>` instead of failing the load. An integer
  wider than 64 bits is stored there as a double, and at full precision in `<column>__v_digits`.
* A record with a field that exceeds `FieldLimits`, such as one of thousands of ids used as keys, is also
  stored in full as JSON text in the child table `<table>___overflow`. No record fails a load or loses data.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from repotide.functions.identifiers import (
    SEPARATOR,
    is_plain_name,
    normalize_column_name,
)
from repotide.functions.parsing import unquote_json_numbers, whole_number
from repotide.operators.joins import null_safe_join
from repotide.operators.nested import (
    align_to_schema,
    explode_child_rows,
    evolve_schema,
    variant_column_name,
    with_row_id,
)
from repotide.operators.open_keys import (
    NESTED_LIST_NAME,
    VARIANT_COLUMN_SUFFIXES,
    FieldLimits,
    apply_field_limits,
    field_name,
)
from repotide.operators.profiling import (
    NUMBER_KINDS,
    TEXT_KINDS,
    infer_data_type,
    profile_fields,
    value_kind,
)
from repotide.session import materialize

OVERFLOW_SUFFIX = SEPARATOR + "_overflow"

# Value kinds accepted by each column type.
_ACCEPTED_KINDS = {
    "bigint": {"integer", "whole", "digits"},
    "double": {*NUMBER_KINDS},
    "boolean": {"boolean"},
    "timestamp": {"instant"},
    "string": {*NUMBER_KINDS, *TEXT_KINDS, "boolean"},
}

# Variant column type for each scalar value kind.
_VARIANT_COLUMN_TYPES = {
    "integer": "bigint",
    "huge": "double",
    "whole": "double",
    "fraction": "double",
    "boolean": "boolean",
    "digits": "string",
    "instant": "string",
    "text": "string",
}


@dataclass
class _FieldNode:
    """The value kinds and child fields observed at one JSON path. The `None` member represents array elements."""

    first_load_by_kind: dict[str, int] = field(default_factory=dict)
    members: dict[str | None, _FieldNode] = field(
        default_factory=lambda: defaultdict(_FieldNode)
    )


def normalize(
    records: DataFrame,
    root_table: str,
    stored_schemas: Mapping[str, StructType] | None = None,
    inherit: Sequence[str] = ("_load_id",),
    skip_paths: Collection[str] = (),
    limits: FieldLimits = FieldLimits(),
) -> dict[str, DataFrame]:
    """Normalize the `json` column, a variant parsed from text with marked numbers, into flat tables keyed by name.

    `records` must also have `_row_id` and `_load_id`, and is scanned once for profiling and once per table.
    Its other columns go to the parent table, and `inherit` columns are also copied to child tables. `stored_schemas`
    holds the schemas of existing tables. `skip_paths` lists the dotted paths of fields the caller has already read.
    """
    df = records.withColumnRenamed("json", "_value")
    stored_schemas = stored_schemas or {}
    observations, overflow_ids = _select_fields(
        df,
        skip_paths,
        _get_stored_fields(root_table, stored_schemas, df.columns, inherit),
        limits,
    )

    def mask_before_first_load(value: Column, node: _FieldNode) -> Column:
        """Null out values from loads before the field was accepted; they are stored only in the overflow table."""
        if overflow_ids is None or not node.first_load_by_kind:
            return value
        return F.when(F.col("_load_id") >= min(node.first_load_by_kind.values()), value)

    def build_tables(
        table: str, parents: DataFrame, root: _FieldNode
    ) -> Iterator[tuple[str, DataFrame]]:
        raw_fields = _walk_fields(root, F.col("_value"), (), parents.columns)
        fields = [
            (name_parts, mask_before_first_load(value, node), node)
            for name_parts, value, node in raw_fields
        ]
        array_fields = [
            (name_parts, value, node)
            for name_parts, value, node in fields
            if "list" in node.first_load_by_kind
        ]
        if array_fields and "_row_id" not in parents.columns:
            parents = with_row_id(parents, ["_parent_id", "_list_idx"])
        schema = stored_schemas.get(table, StructType())
        flattened = parents.select("*", *_build_scalar_columns(fields, schema)).drop(
            "_value"
        )
        yield table, align_to_schema(flattened, schema)
        for name_parts, value, node in array_fields:
            children = explode_child_rows(
                parents, value.try_cast("array<variant>"), "_value", inherit
            )
            yield from build_tables(
                SEPARATOR.join([table, *(name_parts or [NESTED_LIST_NAME])]),
                children,
                node.members[None],
            )

    tables: dict[str, DataFrame] = {}
    for table, table_df in build_tables(
        root_table, df, _build_field_tree(observations)
    ):
        # An array nested in an object and one nested in the elements of a same-named array map to the same table.
        tables[table] = (
            evolve_schema(tables[table], table_df) if table in tables else table_df
        )
    if overflow_ids is not None:
        overflow_df = df.join(overflow_ids, "_row_id", "left_semi").withColumn(
            "record", unquote_json_numbers(F.to_json("_value"))
        )
        tables[root_table + OVERFLOW_SUFFIX] = overflow_df.select(
            F.col("_row_id").alias("_parent_id"), *inherit, "record"
        )
    return tables


def _get_stored_fields(
    root_table: str,
    stored_schemas: Mapping[str, StructType],
    input_cols: Sequence[str],
    inherit: Sequence[str],
) -> set[str]:
    """Return the `field_name` of every field stored as a column or table, excluding caller-supplied columns."""
    original_keys = {
        normalize_column_name(key, [key]): key
        for key in (*input_cols, *VARIANT_COLUMN_SUFFIXES)
        if is_plain_name(key)
    }
    names = {""}
    for table, schema in stored_schemas.items():
        if table != root_table + OVERFLOW_SUFFIX and (table + SEPARATOR).startswith(
            root_table + SEPARATOR
        ):
            columns = set(schema.names) - {
                *(input_cols if table == root_table else inherit),
                "_row_id",
                "_parent_id",
                "_list_idx",
            }
            names |= {
                table.removeprefix(root_table) + SEPARATOR + column
                for column in ["", *columns]
            }
    return {
        field_name(original_keys.get(part, part) for part in full_name.split(SEPARATOR))
        for full_name in names
    }


def _select_fields(
    df: DataFrame,
    skip_paths: Collection[str],
    stored_fields: Collection[str],
    limits: FieldLimits,
) -> tuple[list[Row], DataFrame | None]:
    """Return the accepted fields as (`path`, `kind`, `first_load`) rows, and the ids of any overflow records.

    `limits` bounds the data collected to the driver. A profile that is within all limits needs no second pass.
    """

    def build_profile(*group_cols: str) -> DataFrame:
        profile = profile_fields(
            df, F.col("_value"), group_cols, enter_lists=True, depth=limits.depth
        )
        for keys in (path.split(".") for path in skip_paths):
            profile = profile.filter(F.slice("path", 1, len(keys)) != F.lit(keys))
        return profile

    def get_first_loads(profile: DataFrame) -> DataFrame:
        return (
            profile.groupBy("path", "kind")
            .agg(F.min("_load_id").alias("first_load"))
            .orderBy("path", "kind")
        )

    load_profile = build_profile("_load_id")
    join_keys = ["_load_id", "path"]
    capacity = max(min(limits.keys, limits.fields - len(stored_fields)), 0)
    observations = (
        get_first_loads(load_profile)
        .limit(capacity + 1)
        .withColumn("allowed", limits.allow_path())
        .collect()
    )
    if len(observations) <= capacity and all(row.allowed for row in observations):
        return observations, None

    accepted_fields = materialize(
        apply_field_limits(load_profile, stored_fields, limits)
    )
    value_fields = load_profile.filter(
        (F.col("kind") != "object") | ~limits.allow_path()
    )
    rejected_fields = materialize(
        value_fields.join(accepted_fields, join_keys, "left_anti").select(*join_keys)
    )
    observations = get_first_loads(accepted_fields).collect()
    if rejected_fields.isEmpty():
        return observations, None
    return (
        observations,
        null_safe_join(
            build_profile("_load_id", "_row_id"),
            rejected_fields,
            join_keys,
            "left_semi",
        )
        .select("_row_id")
        .distinct(),
    )


def _build_field_tree(observations: Iterable[Row]) -> _FieldNode:
    root = _FieldNode()
    for observation in observations:
        node = root
        for key in observation.path:
            node = node.members[key]
        node.first_load_by_kind[observation.kind] = observation.first_load
    return root


def _walk_fields(
    node: _FieldNode,
    value: Column,
    name_parts: tuple[str, ...],
    reserved_names: Collection[str] = (),
) -> Iterator[tuple[tuple[str, ...], Column, _FieldNode]]:
    """Yield the name parts, variant expression and profile node of a field and all its nested object fields."""
    yield name_parts, value, node
    for key, member in node.members.items():
        if key is None:
            continue
        if is_plain_name(key):
            member_value = F.try_variant_get(value, f"$.{key}", "variant")
        else:
            member_value = value.try_cast("map<string,variant>")[key]
        yield from _walk_fields(
            member,
            member_value,
            (
                *name_parts,
                normalize_column_name(key, [*reserved_names, *VARIANT_COLUMN_SUFFIXES]),
            ),
        )


def _build_scalar_columns(
    fields: Sequence[tuple[tuple[str, ...], Column, _FieldNode]],
    stored_schema: StructType,
) -> Iterator[Column]:
    """Yield the typed columns of one table. Scalar array elements and an element's `value` field share a column."""
    values = defaultdict(list)
    observations_by_column = defaultdict(list)
    for name_parts, value, node in fields:
        column = SEPARATOR.join(name_parts) or "value"
        values[column].insert(0, value)
        observations_by_column[column].extend(node.first_load_by_kind.items())
    for column, observations in observations_by_column.items():
        scalar_observations = [
            (kind, load) for kind, load in observations if kind in _VARIANT_COLUMN_TYPES
        ]
        if scalar_observations:
            data_type = (
                stored_schema[column].dataType.simpleString()
                if column in stored_schema.names
                else _infer_column_type(scalar_observations)
            )
            yield from _build_typed_columns(
                column,
                F.coalesce(*values[column]),
                data_type,
                {kind for kind, _ in observations},
            )


def _infer_column_type(observations: Sequence[tuple[str, int]]) -> str:
    first_load = min(load for _, load in observations)
    kinds = [kind for kind, load in observations if load == first_load]
    data_type = infer_data_type(kinds)
    return (
        data_type if data_type in _ACCEPTED_KINDS and "huge" not in kinds else "string"
    )


def _build_typed_columns(
    column: str, value: Column, data_type: str, kinds: set[str]
) -> Iterator[Column]:
    """Yield the base column, plus a variant column for each value type in `kinds` that it does not accept."""
    accepted_kinds = _ACCEPTED_KINDS.get(data_type, set())
    kinds_by_target = {(column, data_type): sorted(kinds & accepted_kinds)}
    for kind, variant_type in _VARIANT_COLUMN_TYPES.items():
        if kind in kinds - accepted_kinds:
            kinds_by_target.setdefault(
                (variant_column_name(column, variant_type), variant_type), []
            ).append(kind)
    if "huge" in kinds and data_type != "string":
        kinds_by_target[variant_column_name(column, "digits"), "string"] = ["huge"]
    for (target_col, target_type), target_kinds in kinds_by_target.items():
        converted = _cast_variant(value, target_type, target_kinds)
        if kinds - set(target_kinds):
            converted = F.when(
                value_kind(value, F.schema_of_variant(value)).isin(target_kinds),
                converted,
            )
        yield converted.alias(target_col)


def _cast_variant(value: Column, data_type: str, kinds: Collection[str]) -> Column:
    if not set(kinds) & set(NUMBER_KINDS):
        return value.try_cast(data_type)
    text = unquote_json_numbers(value.cast("string"))
    return (
        whole_number(text)
        if data_type == "bigint" and "whole" in kinds
        else text.try_cast(data_type)
    )
