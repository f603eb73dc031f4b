"""Jobs for schemaless payloads: records whose fields the source may add, drop or retype at any time."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.functions.identifiers import SEPARATOR, quoted, normalize_column_name
from repotide.functions.parsing import parse_json_map, parse_json_array
from repotide.ingest.loader import to_raw_tables, build_normalized_tables
from repotide.operators.joins import null_safe_join, union_all
from repotide.operators.nested import (
    apply_type_hints,
    flatten_structs,
    get_array_columns,
    split_arrays,
    with_row_id,
)
from repotide.operators.open_keys import FieldLimits
from repotide.operators.profiling import (
    DATA_TYPES,
    MIXED,
    NUMBER_KINDS,
    TEXT_KINDS,
    profile_fields,
)
from repotide.session import map_concurrently
from repotide.sources.folders import read_with_inferred_schema, read_table
from repotide.sources.resources import FORKS, OPEN_RESOURCES, RESOURCES, Resource
from repotide.sources.responses import (
    REQUEST_KEY,
    extract_landed_records,
    filter_successful_responses,
    with_marked_bodies,
    deduplicate_responses,
)
from repotide.sources.tables import Table
from repotide.sources.warehouse import (
    copy_to_scratch_warehouse,
    create_scratch_warehouse,
)

FORK_TYPE_HINTS = {
    name: "string"
    for name, field in FORKS.columns.items()
    if field.data_type == "string"
}
FORK_IDENTITY_COLUMNS = ["repo", "id", "created_at"]

_RECORD_KEY = [*REQUEST_KEY, "record_index"]


def infer_records(
    responses: DataFrame, resources: Collection[str] = OPEN_RESOURCES
) -> DataFrame:
    """Infer each resource's columns and the narrowest type that fits all values of each."""
    leaf_fields = _profile_fields(responses, resources, ["resource"]).filter(
        "depth > 0 AND kind != 'object'"
    )
    type_candidates = [
        F.when(F.every(F.col("kind").isin(*kinds)), name)
        for name, kinds in DATA_TYPES.items()
    ]
    return leaf_fields.groupBy("resource", "column_name").agg(
        F.coalesce(*type_candidates, F.lit(MIXED)).alias("data_type"),
        F.sum("n_values").alias("n_values"),
    )


def schema_drift_report(
    responses: DataFrame, resources: Collection[str] = OPEN_RESOURCES
) -> DataFrame:
    """Report each field and JSON type's load range and drift status: `steady`, `added`, `dropped` or `passing`."""
    profile = _profile_fields(responses, resources, ["resource", "load_id"])
    kind = F.col("kind")
    json_type = (
        F.when(kind.isin(*NUMBER_KINDS), "number")
        .when(kind.isin(*TEXT_KINDS), "text")
        .otherwise(kind)
    )
    field_stats = (
        profile.filter("depth > 0")
        .groupBy("resource", "column_name", json_type.alias("json_type"))
        .agg(
            F.sum("n_values").alias("n_values"),
            F.min("load_id").alias("first_load_id"),
            F.max("load_id").alias("last_load_id"),
        )
    )
    load_ranges = (
        profile.filter("depth = 0 AND kind = 'object'")
        .groupBy("resource")
        .agg(F.min("load_id").alias("earliest"), F.max("load_id").alias("latest"))
    )
    return null_safe_join(field_stats, load_ranges, ["resource"]).selectExpr(
        *field_stats.columns,
        """CASE WHEN first_load_id = earliest AND last_load_id = latest THEN 'steady'
                WHEN last_load_id = latest THEN 'added'
                WHEN first_load_id = earliest THEN 'dropped' ELSE 'passing' END AS drift""",
    )


def append_all_records(table: Table, responses: DataFrame, resource: Resource) -> None:
    """Append every landed record without cursor filtering, evolving the table schema as fields change.

    Listings that already have rows in the table are skipped, so replays are idempotent.
    """
    records = extract_landed_records(
        _filter_unloaded_responses(responses, table), resource
    )
    table.append(to_raw_tables(records, _RECORD_KEY, table, resource))


def normalize_open_payloads(
    responses: DataFrame,
    folder: str,
    resources: Collection[str] = tuple(RESOURCES),
    limits: FieldLimits = FieldLimits(),
) -> dict[str, DataFrame]:
    """Load resources with no declared schema into tables in `folder` and return the tables by name.

    A response body is an array of records or a single record. Each resource gets a parent table and one child
    table per array, with inferred types. Later calls evolve the schemas and skip listings already loaded.
    """
    spark = responses.sparkSession
    body = F.col("body")
    elements = F.coalesce(
        parse_json_array(body),
        F.when(F.size(parse_json_map(body)) > 0, F.array(F.try_parse_json(body))),
    )

    def load_resource(resource: str) -> dict[str, DataFrame]:
        table = Table(spark, folder, normalize_column_name(resource))
        pages = with_marked_bodies(
            deduplicate_responses(
                _filter_unloaded_responses(
                    filter_successful_responses(responses, resource), table
                )
            )
        )
        records = pages.select(
            *REQUEST_KEY, F.posexplode(elements).alias("record_index", "json")
        )
        table.append(
            build_normalized_tables(records, _RECORD_KEY, table, limits=limits)
        )
        return table.read_all()

    return {
        name: df
        for tables in map_concurrently(spark, load_resource, resources)
        for name, df in tables.items()
    }


def describe_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table and column with its data type, row count and non-null count."""

    def describe_table(name: str, df: DataFrame) -> DataFrame:
        column_stats = [
            F.struct(
                F.lit(column).alias("column_name"),
                F.lit(data_type).alias("data_type"),
                F.expr("count(*) AS n_rows"),
                F.expr(f"count({quoted(column)}) AS n_values"),
            )
            for column, data_type in df.dtypes
        ]
        summary = df.agg(F.array(*column_stats).alias("columns"))
        return summary.select(F.lit(name).alias("table_name"), F.inline("columns"))

    return union_all(describe_table(name, df) for name, df in tables.items())


def run_infer_records(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the columns and types of a folder's forks, contributors and weekly statistics."""
    return infer_records(read_table(spark, folder, "responses"))


def run_schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report which fields of a folder's schemaless payloads were added, dropped or retyped between loads."""
    return schema_drift_report(read_table(spark, folder, "responses"))


def run_normalize_open_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Load all six resources without their declared schemas and describe the resulting tables."""
    tables = normalize_open_payloads(
        read_table(spark, folder, "responses"),
        f"{create_scratch_warehouse(spark).root}/open",
    )
    return describe_tables(tables)


def run_load_undeclared_resources(spark: SparkSession, folder: str) -> DataFrame:
    """Load every resource a second collector has landed in `open_responses` and describe the resulting tables."""
    responses = read_with_inferred_schema(spark, folder, "open_responses")
    resources = [name for (name,) in responses.select("resource").distinct().collect()]
    tables = normalize_open_payloads(
        responses,
        f"{create_scratch_warehouse(spark).root}/open",
        resources or [FORKS.name],
    )
    return describe_tables(tables)


def run_evolve_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Append all landed forks to a copy of the table and return the added, dropped and type-variant columns."""
    forks = copy_to_scratch_warehouse(spark, folder, "forks").raw("forks")
    responses = read_table(spark, folder, "responses")
    forks.append(
        to_raw_tables(
            extract_landed_records(responses, FORKS), _RECORD_KEY, forks, FORKS
        )
    )
    drifted_columns = {
        "size__v_string": "string",
        "size__v_double": "double",
        "owner__type": "string",
        "has_downloads": "boolean",
        "security__scanning__status": "string",
    }
    return apply_type_hints(forks.read(), drifted_columns).selectExpr(
        "repo", "_load_id AS load_id", "id", "size", *drifted_columns
    )


def run_fork_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return every landed fork as a flattened row with all its fields; the schema depends on the data."""
    forks = create_scratch_warehouse(spark).raw("forks")
    append_all_records(forks, read_table(spark, folder, "responses"), FORKS)
    return forks.read()


def run_apply_type_hints(spark: SparkSession, folder: str) -> DataFrame:
    """Return every landed fork's license and mirror URL as strings, regardless of their source types."""
    forks = apply_type_hints(
        extract_landed_records(read_table(spark, folder, "responses"), FORKS),
        FORK_TYPE_HINTS,
    )
    return forks.select(
        "repo", "load_id", "page", "attempt", "record_index", "id", *FORK_TYPE_HINTS
    )


def run_flatten_structs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the extracted forks with structs flattened and array columns dropped."""
    flattened = flatten_structs(
        read_with_inferred_schema(spark, folder, "fork_payloads")
    )
    return flattened.drop(*get_array_columns(flattened))


def run_split_arrays(spark: SparkSession, folder: str) -> DataFrame:
    """Write the extracted forks as a parent and three child tables, and return the child tables' elements."""
    payloads = with_row_id(
        read_with_inferred_schema(spark, folder, "fork_payloads"), ["record_id"]
    )
    forks = create_scratch_warehouse(spark).raw("forks")
    forks.replace(split_arrays(payloads, "forks", inherit=["record_id"]))

    properties = forks.read("forks__custom_properties")
    choices = forks.read("forks__custom_properties__choices")
    parent_indexes = properties.selectExpr(
        "_row_id AS _parent_id", "_list_idx AS parent_idx"
    )
    child_tables = {
        "forks__topics": forks.read("forks__topics"),
        "forks__custom_properties": properties.withColumn("value", F.col("name")),
        "forks__custom_properties__choices": choices.join(parent_indexes, "_parent_id"),
    }
    return union_all(
        df.withColumn("child_table", F.lit(name)) for name, df in child_tables.items()
    ).selectExpr(
        "child_table",
        "record_id",
        "parent_idx",
        "_list_idx AS list_idx",
        "value AS element",
    )


def run_with_row_id(spark: SparkSession, folder: str) -> DataFrame:
    """Return each extracted fork's row ID, with the lowest record ID and the count of the records sharing it."""
    payloads = read_with_inferred_schema(spark, folder, "fork_payloads")
    row_ids = with_row_id(payloads, FORK_IDENTITY_COLUMNS, "row_id").select(
        "record_id", "row_id"
    )
    row_id_stats = row_ids.groupBy("row_id").agg(
        F.min("record_id").alias("first_record_id"), F.count("*").alias("n_sharing")
    )
    return null_safe_join(row_ids, row_id_stats, ["row_id"])


def _profile_fields(
    responses: DataFrame, resources: Collection[str], group_columns: list[str]
) -> DataFrame:
    pages = with_marked_bodies(
        deduplicate_responses(filter_successful_responses(responses, *resources))
    )
    records = pages.select(
        *group_columns, F.explode(parse_json_array(F.col("body"))).alias("json")
    )
    profile = profile_fields(records, F.col("json"), group_columns, enter_lists=False)
    return profile.withColumns(
        {"column_name": F.array_join("path", SEPARATOR), "depth": F.size("path")}
    )


def _filter_unloaded_responses(responses: DataFrame, table: Table) -> DataFrame:
    if not table.batches():
        return responses
    loaded_listings = table.read().selectExpr("repo", "_load_id AS load_id").distinct()
    return null_safe_join(responses, loaded_listings, ["repo", "load_id"], "left_anti")
