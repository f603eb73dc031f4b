"""Flatten typed, nested DataFrames into tables that support schema evolution."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    NullType,
    StringType,
    StructType,
)

from repotide.functions.identifiers import SEPARATOR, quoted, row_id
from repotide.functions.parsing import serialize_json

_NESTED_TYPES = (StructType, ArrayType, MapType)


def with_row_id(
    df: DataFrame, key_cols: Sequence[str], output_col: str = "_row_id"
) -> DataFrame:
    """Add a surrogate key derived only from `key_cols`, so it is stable across task retries and runs."""
    return df.withColumn(output_col, row_id(*key_cols))


def flatten_structs(df: DataFrame, separator: str = SEPARATOR) -> DataFrame:
    """Recursively flatten structs into one column per field, e.g. `owner.login` becomes `owner__login`."""

    def iter_leaves(
        name: str, value: Column, data_type: DataType
    ) -> Iterator[tuple[str, Column]]:
        if isinstance(data_type, StructType):
            for field in data_type:
                yield from iter_leaves(
                    name + separator + field.name, value[field.name], field.dataType
                )
        else:
            yield name, value

    columns = [
        leaf
        for field in df.schema
        for leaf in iter_leaves(field.name, F.col(quoted(field.name)), field.dataType)
    ]
    duplicate_names = [
        name
        for name, count in Counter(name.lower() for name, _ in columns).items()
        if count > 1
    ]
    if duplicate_names:
        raise ValueError(
            f"Flattening gives several columns the same name: {', '.join(duplicate_names)}"
        )
    return df.select(*[value.alias(name) for name, value in columns])


def get_array_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, ArrayType)]


def explode_child_rows(
    parents: DataFrame, array_col: Column, output_col: str, inherit: Sequence[str] = ()
) -> DataFrame:
    """Explode an array into `output_col`, alongside `_parent_id`, `_list_idx` and the `inherit` columns."""
    exploded = parents.select(
        F.col("_row_id").alias("_parent_id"),
        *inherit,
        F.posexplode(array_col).alias("_list_idx", output_col),
    )
    return exploded.withColumn("_list_idx", F.col("_list_idx").cast("bigint"))


def split_arrays(
    df: DataFrame, table_name: str, inherit: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Return flat tables keyed by name: `table_name` without its arrays, and `<parent>__<array>` per array at any depth.

    `df` must have a unique `_row_id`. Each child row has its direct parent's id in `_parent_id`, its position
    in `_list_idx`, the `inherit` columns, and the element: one column per field for structs, otherwise `value`.
    """
    flattened = flatten_structs(df)
    array_cols = get_array_columns(flattened)
    if array_cols and "_row_id" not in flattened.columns:
        flattened = with_row_id(flattened, ["_parent_id", "_list_idx"])
    tables = {table_name: flattened.drop(*array_cols)}
    for column in array_cols:
        children = explode_child_rows(
            flattened, F.col(quoted(column)), "value", inherit
        )
        if isinstance(children.schema["value"].dataType, StructType):
            children = children.select("_parent_id", *inherit, "_list_idx", "value.*")
        tables |= split_arrays(children, table_name + SEPARATOR + column, inherit)
    return tables


def apply_type_hints(df: DataFrame, hints: Mapping[str, str]) -> DataFrame:
    """Ensure each hinted column exists with the given SQL type, regardless of the input schema.

    Missing columns and values that cannot be cast become null. Nested values hinted as `string`
    are serialized to JSON.
    """

    def cast_column(name: str, data_type: str) -> Column:
        if name not in df.columns:
            return F.lit(None).cast(data_type)
        if data_type == "string" and isinstance(
            df.schema[name].dataType, _NESTED_TYPES
        ):
            return serialize_json(quoted(name))
        return F.col(quoted(name)).try_cast(data_type)

    return df.withColumns(
        {name: cast_column(name, data_type) for name, data_type in hints.items()}
    )


def variant_column_name(column: str, data_type: str) -> str:
    """Return the variant column name for `data_type` values that do not fit the stored type of `column`."""
    return f"{column}{SEPARATOR}v_{data_type}"


def align_to_schema(incoming: DataFrame, stored_schema: StructType) -> DataFrame:
    """Align `incoming` to the columns and types of `stored_schema`, placing new columns last.

    On a type mismatch, values that cannot be cast losslessly move to `<column>__v_<type>`.
    """
    columns = {}
    variant_cols = {}
    for field in stored_schema:
        incoming_type = (
            incoming.schema[field.name].dataType
            if field.name in incoming.columns
            else NullType()
        )
        if isinstance(incoming_type, NullType):
            columns[field.name] = F.lit(None).cast(field.dataType)
        elif incoming_type.simpleString() != field.dataType.simpleString():
            value = F.col(quoted(field.name))
            if isinstance(incoming_type, _NESTED_TYPES):
                value = serialize_json(value)
                incoming_type = StringType()
            columns[field.name] = _cast_lossless(value, incoming_type, field.dataType)
            if not isinstance(field.dataType, StringType):
                variant_name = variant_column_name(
                    field.name, incoming_type.simpleString().partition("(")[0]
                )
                variant_cols[variant_name] = F.when(columns[field.name].isNull(), value)
    aligned = incoming.withColumns(columns | variant_cols) if columns else incoming
    return aligned.select(
        *map(quoted, dict.fromkeys([*stored_schema.names, *aligned.columns]))
    )


def evolve_schema(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union both DataFrames under a merged schema, adding new columns and filling missing ones with null."""
    return existing.unionByName(
        align_to_schema(incoming, existing.schema), allowMissingColumns=True
    )


def _cast_lossless(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    """Cast `value` to `target_type`, returning null unless the cast round-trips exactly."""
    if isinstance(target_type, _NESTED_TYPES):
        return F.lit(None).cast(target_type)
    converted = value.try_cast(target_type)
    return F.when(converted.try_cast(source_type) == value, converted)
