"""Data quality gate for the dashboard: quarantine invalid rows and publish marts only if all checks then pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.operators.joins import null_safe_join, union_all
from repotide.plans.marts import MARTS, sort_mart, summarize_tables, write_marts
from repotide.plans.quality import (
    CHECKS,
    NOT_NULL,
    UNIQUE,
    QualityCheck,
    quality_report,
    map_checks_to_raw_columns,
)
from repotide.plans.staging import STAGING_VIEWS, build_staging_view
from repotide.session import map_concurrently, materialize
from repotide.sources.catalog import publish_table
from repotide.sources.tables import Table
from repotide.sources.warehouse import Warehouse, resource_of, copy_to_scratch_warehouse

QUARANTINE = "quarantine"

# Deduplication keeps the first row per key in this sort order.
_DEDUP_ORDER = {
    "stargazers": ["starred_at"],
    "forks": ["created_at IS NULL", "created_at", "owner__id IS NULL", "owner__id"],
    "contributors": ["~contributions"],
}


class ChecksFailed(RuntimeError):
    """Raised when quality checks still fail after screening. No marts are published."""


def screened_table(warehouse: Warehouse, name: str) -> Table:
    """Return the table of valid rows for `name`. Its `quarantine` child holds invalid rows and their failed checks."""
    return warehouse.audit(f"screened_{name}")


def with_failed_check(table: Table) -> DataFrame:
    """Tag each row of a raw table with the first check it fails, or null if it passes all checks.

    Only the key columns are grouped, and only duplicate keys are joined back. The file path and row index
    distinguish otherwise identical rows.
    """
    df = table.read()
    name = table.name
    has_files = bool(table.parts())
    required_columns = dict.fromkeys(
        map_checks_to_raw_columns(CHECKS, NOT_NULL)[name].values()
    )
    null_column = F.coalesce(
        *[F.when(F.isnull(column), column) for column in required_columns]
    )
    row_position = (
        F.struct("_metadata.file_path", "_metadata.row_index")
        if has_files
        else F.lit(0)
    )
    tagged_df = df.withColumns({"_null_column": null_column, "_place": row_position})
    duplicate_key_column = F.lit(None).cast("string")
    for key in set(map_checks_to_raw_columns(CHECKS, UNIQUE)[name].values()):
        first_pos = F.min(F.struct(*map(F.expr, _DEDUP_ORDER[name]), "_place"))[
            "_place"
        ].alias("_first")
        keys_df = (
            tagged_df.filter("_null_column IS NULL")
            .groupBy("repo", key)
            .agg(first_pos, F.count("*").alias("_n"))
        )
        tagged_df = null_safe_join(
            tagged_df, materialize(keys_df.filter("_n > 1")), ["repo", key], "left"
        )
        duplicate_key_column = F.when(F.col("_place") != F.col("_first"), key)
    failed_check = F.when(F.isnotnull("_null_column"), NOT_NULL).when(
        duplicate_key_column.isNotNull(), UNIQUE
    )
    failure_columns = {
        "failed_check": failed_check,
        "failed_column": F.coalesce("_null_column", duplicate_key_column),
    }
    return tagged_df.withColumns(failure_columns).drop(
        "_null_column", "_place", "_first", "_n"
    )


def screen_and_publish(
    warehouse: Warehouse, checks: Sequence[QualityCheck] = CHECKS
) -> dict[str, DataFrame]:
    """Rebuild the marts from rows that pass the declared checks and return them as read from the catalog.

    Raw tables are never modified. Published marts are also left unchanged if a build fails, or if any of
    `checks` fails on the valid rows or the rebuilt marts.
    """
    spark = warehouse.spark

    def screen(name: str) -> DataFrame:
        if name not in map_checks_to_raw_columns(CHECKS, NOT_NULL):
            return warehouse.read_raw(name)
        table = screened_table(warehouse, name)
        tagged_df = with_failed_check(warehouse.raw(name))
        valid_df = tagged_df.filter("failed_check IS NULL").drop(
            "failed_check", "failed_column"
        )
        return table.replace(
            {
                table.name: valid_df,
                QUARANTINE: tagged_df.filter("failed_check IS NOT NULL"),
            }
        )

    staging_dfs = map_concurrently(
        spark,
        lambda view: build_staging_view(view, screen(STAGING_VIEWS[view].source)),
        STAGING_VIEWS,
    )
    models = dict(zip(STAGING_VIEWS, staging_dfs))
    models |= write_marts(models, lambda df, name: materialize(df))

    report = warehouse.audit("screening_report").replace(
        quality_report(models.__getitem__, checks)
    )
    if failures := report.filter("NOT passed").collect():
        raise ChecksFailed(
            "; ".join(
                f"{row.model}.{row.column_name} fails {row.check_name}"
                for row in failures
            )
        )

    def publish(name: str) -> DataFrame:
        return publish_table(
            sort_mart(models[name], name), name, warehouse.mart_namespace
        )

    warehouse.create_namespaces()
    return dict(zip(MARTS, map_concurrently(spark, publish, MARTS)))


def run_screen_and_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Screen copies of the raw tables in `folder`, publish the marts, and count valid, quarantined and mart rows."""
    table_names = list(map_checks_to_raw_columns(CHECKS, NOT_NULL))
    warehouse = copy_to_scratch_warehouse(spark, folder, *map(resource_of, table_names))
    mart_summary = summarize_tables(screen_and_publish(warehouse))
    screened_df = union_all(
        df.select(
            F.lit(name).alias("table_name"),
            "repo",
            *{"failed_check"}.intersection(df.columns),
        )
        for name in table_names
        for df in screened_table(warehouse, name).read_all().values()
    )
    failed_check = F.col("failed_check")
    counts = screened_df.groupBy("table_name", "repo").agg(
        F.count_if(failed_check.isNull()).alias("n_rows"),
        F.count_if(failed_check == NOT_NULL).alias("n_null"),
        F.count_if(failed_check == UNIQUE).alias("n_repeats"),
    )
    return union_all([counts, mart_summary])
