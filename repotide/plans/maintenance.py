"""Maintain monthly partitioning, sort order and compaction for the tables that dashboards filter by period."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.ingest.ledger import get_ledger_table
from repotide.ingest.loader import LOAD_PROBLEMS_TABLE
from repotide.operators.joins import null_safe_join, union_all
from repotide.plans.marts import MARTS
from repotide.plans.refresh import refresh
from repotide.session import map_concurrently
from repotide.sources.catalog import qualified_name, register_table
from repotide.sources.folders import read_table, table_path
from repotide.sources.layouts import PERIOD_COLUMN, Layout
from repotide.sources.resources import RESOURCES
from repotide.sources.sinks import compact
from repotide.sources.tables import Table
from repotide.sources.warehouse import Warehouse, create_scratch_warehouse

MONTHLY_LAYOUTS = {
    "stargazers": Layout(("repo", "user_id"), month_of="starred_at"),
    "forks": Layout(("repo", "owner__id"), month_of="created_at"),
    "commits": Layout(("repo", "author_id"), month_of="author_date"),
    "commit_activity": Layout(("repo", "week_start"), month_of="week_start"),
    "fct_commit_trend": Layout(
        ("repo", "week_start", "weekly_commits", "cumulative_commits"),
        month_of="week_start",
    ),
    "fct_commit_activity_daily": Layout(("repo", "day_name"), month_of="week_start"),
}


def declare_layouts(
    warehouse: Warehouse, layouts: Mapping[str, Layout] = MONTHLY_LAYOUTS
) -> None:
    """Set the layouts of raw tables and marts once. Later loads, rebuilds and compactions preserve them."""
    map_concurrently(
        warehouse.spark,
        lambda name: _table(warehouse, name).set_layout(layouts[name]),
        layouts,
    )
    _reregister_marts(warehouse, layouts)


def compact_warehouse(
    warehouse: Warehouse, resources: Collection[str] = tuple(RESOURCES)
) -> None:
    """Compact small files in the resources' raw tables, the partitioned marts, the ledger and the load problems table."""
    names = [
        *resources,
        *(name for name in MARTS if warehouse.mart(name).layout().folders),
    ]
    tables = [
        *(_table(warehouse, name) for name in names),
        get_ledger_table(warehouse),
        warehouse.audit(LOAD_PROBLEMS_TABLE),
    ]
    map_concurrently(warehouse.spark, compact, tables)
    _reregister_marts(warehouse, names)


def count_rows_by_period(warehouse: Warehouse, new_loads: DataFrame) -> DataFrame:
    """Count rows and repositories per monthly partition, reading each table through the catalog.

    For raw tables, `n_new` counts the rows whose load matches a `load_id` in `new_loads`.
    """

    def read_period_rows(name: str) -> DataFrame:
        namespace = (
            warehouse.mart_namespace if name in MARTS else warehouse.raw_namespace
        )
        load_id = F.lit(None).cast("bigint") if name in MARTS else F.col("_load_id")
        df = warehouse.spark.table(qualified_name(namespace, name))
        return df.select(F.lit(name), PERIOD_COLUMN, "repo", load_id).toDF(
            "table_name", "period", "repo", "load_id"
        )

    counts = (
        union_all(map(read_period_rows, MONTHLY_LAYOUTS))
        .groupBy("table_name", "period", "repo", "load_id")
        .count()
    )
    flagged_counts = null_safe_join(
        counts,
        new_loads.selectExpr("load_id", "true AS is_new").distinct(),
        ["load_id"],
        "left",
    )
    return flagged_counts.groupBy("table_name", "period").agg(
        F.sum("count").alias("n_rows"),
        F.count_distinct("repo").alias("n_repos"),
        F.expr(
            "sum(CASE WHEN is_new THEN count WHEN load_id IS NOT NULL THEN 0 END) AS n_new"
        ),
    )


def run_maintain_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Copy a folder's raw tables into a month-partitioned warehouse, refresh and compact it, and count rows per month."""
    warehouse = create_scratch_warehouse(spark)
    declare_layouts(warehouse)
    warehouse.copy_from(folder, *RESOURCES)
    refresh(table_path(folder, "responses"), warehouse)
    compact_warehouse(warehouse)
    return count_rows_by_period(warehouse, read_table(spark, folder, "responses"))


def _table(warehouse: Warehouse, name: str) -> Table:
    return warehouse.mart(name) if name in MARTS else warehouse.raw(name)


def _reregister_marts(warehouse: Warehouse, names: Collection[str]) -> None:
    """Re-register the already built marts in `names` so the catalog points to their current files."""
    for name in names:
        if name in MARTS and warehouse.mart(name).schemas():
            warehouse.create_namespaces()
            register_table(warehouse.mart(name), warehouse.mart_namespace)
