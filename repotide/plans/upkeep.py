"""Table maintenance jobs that keep reads and updates efficient."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.functions.calendar import month_label
from repotide.operators.history import build_scd2_history
from repotide.operators.joins import null_safe_join, union_all
from repotide.operators.timeseries import count_by_period
from repotide.operators.windows import with_running_total
from repotide.plans.marts import fct_star_growth_monthly
from repotide.session import map_concurrently, materialize
from repotide.sources.folders import read_with_inferred_schema, read_table
from repotide.sources.layouts import PERIOD_COLUMN, repo_bucket_layout
from repotide.sources.schemas import OVERVIEW_COUNTERS
from repotide.sources.sinks import (
    load_replace,
    read_groups,
    write_clustered,
    write_partitioned,
)
from repotide.sources.tables import BATCH_COLUMN, Table
from repotide.sources.warehouse import create_scratch_warehouse

# Child table of an incrementally updated mart that tracks the load IDs already merged.
MERGED_LOADS = "merged_loads"


def partition_forks(table: Table, forks: DataFrame) -> DataFrame:
    """Write forks partitioned by the month of `created_at`."""
    return write_partitioned(table, forks, "created_at", ["repo", "created_at", "id"])


def partition_weeks(table: Table, commit_activity: DataFrame) -> DataFrame:
    """Write weekly commit activity partitioned by the month of `week_start`."""
    return write_partitioned(table, commit_activity, "week_start", ["repo", "_row_id"])


def read_months_since(table: Table, start_date: date) -> DataFrame:
    """Read a month-partitioned table from the month of `start_date` onward, pruning earlier partitions."""
    return (
        table.read_with_folders()
        .filter(F.col(PERIOD_COLUMN) >= f"{start_date:%Y-%m}")
        .drop(BATCH_COLUMN)
    )


def compact_stargazers(stargazers: DataFrame) -> DataFrame:
    """Compact the star log to one row per repository and user, with the latest login and star statistics."""
    versioned_login = F.when(
        F.isnotnull("user_login"), F.struct("_load_id", "user_login")
    )
    return (
        stargazers.filter("user_id IS NOT NULL")
        .groupBy("repo", "user_id")
        .agg(
            F.max(versioned_login)["user_login"].alias("user_login"),
            F.min("starred_at").alias("first_starred_at"),
            F.max("starred_at").alias("last_starred_at"),
            F.count("*").alias("n_rows"),
            F.count_distinct("starred_at").alias("n_stars"),
        )
    )


def overview_history(repo_overview: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each repository's counters for point-in-time lookups."""
    snapshots = repo_overview.dropDuplicates(["repo", "_load_id"])
    return build_scd2_history(
        snapshots, "snapshot_date", "_load_id", OVERVIEW_COUNTERS, ["repo"]
    )


def monthly_star_counts(stargazers: DataFrame, *by: str) -> DataFrame:
    """Count stars per repository, month and `by`, using the monthly mart's columns without the running total."""
    return count_by_period(
        stargazers, "starred_at", "user_id", "month", ["repo", *by]
    ).select(
        "repo",
        *by,
        F.year("period").cast("bigint").alias("star_year"),
        month_label("period").alias("star_year_month"),
        F.col("total").alias("total_stars"),
    )


def add_star_counts(mart_df: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Merge new `monthly_star_counts` into the monthly star mart and tag each row with the `action` taken.

    A late-arriving star increases its month's count and the running totals from that month onward.
    """
    monthly_df = (
        union_all([mart_df, new_counts])
        .groupBy("repo", "star_year", "star_year_month")
        .agg(
            F.sum("total_stars").alias("total_stars"),
            F.max("cumulative_stars").alias("before"),
        )
    )
    action = F.expr(
        "CASE WHEN before IS NULL THEN 'inserted' WHEN before = cumulative_stars THEN 'kept' ELSE 'updated' END"
    )
    totals = with_running_total(
        monthly_df, "total_stars", ["star_year_month"], "cumulative_stars", ["repo"]
    )
    return totals.withColumn("action", action).drop("before")


def rebuild_star_growth(mart: Table, stargazers: DataFrame) -> None:
    """Fully rebuild the monthly star mart so that `merge_star_loads` can update it incrementally."""
    load_ids = stargazers.select("_load_id").distinct()
    layout = repo_bucket_layout(mart.spark, "star_year_month")
    mart.replace(
        {mart.name: fct_star_growth_monthly(stargazers), MERGED_LOADS: load_ids},
        layout=layout,
    )


def merge_star_loads(mart: Table, stargazers: DataFrame) -> DataFrame:
    """Merge complete star loads without rereading older ones, and return the mart with each row's `action`.

    Only the affected repositories are recomputed, and only their buckets are rewritten. Merged load IDs
    are stored with the mart, which makes the merge idempotent.
    """
    existing_df = mart.read()
    merged_loads = mart.read(MERGED_LOADS)
    new_counts = materialize(
        null_safe_join(
            monthly_star_counts(stargazers, "_load_id"),
            merged_loads,
            ["_load_id"],
            "left_anti",
        )
    )
    affected_repos = new_counts.select("repo").distinct()
    recomputed_df = materialize(
        add_star_counts(read_groups(mart, affected_repos), new_counts)
    )
    new_loads = new_counts.select("_load_id").distinct()
    load_replace(
        mart,
        {mart.name: recomputed_df.drop("action"), MERGED_LOADS: new_loads},
        affected_repos,
    )
    return recomputed_df.unionByName(
        null_safe_join(existing_df, affected_repos, ["repo"], "left_anti").withColumn(
            "action", F.lit("kept")
        )
    )


def run_write_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Write forks and weekly commit activity partitioned by month, and count rows and repositories per partition."""
    warehouse = create_scratch_warehouse(spark)
    writers = {"forks": partition_forks, "commit_activity": partition_weeks}

    def write(name: str) -> DataFrame:
        written_df = writers[name](
            warehouse.mart(f"{name}_by_month"),
            read_with_inferred_schema(spark, folder, name),
        )
        return written_df.select(
            F.lit(name).alias("table_name"),
            F.col(PERIOD_COLUMN).alias("period"),
            "repo",
        )

    return (
        union_all(map_concurrently(spark, write, writers))
        .groupBy("table_name", "period")
        .agg(F.count("*").alias("n_rows"), F.count_distinct("repo").alias("n_repos"))
    )


def run_write_clustered(spark: SparkSession, folder: str) -> DataFrame:
    """Write the star log clustered by repository and user, and summarize the written rows per repository."""
    table = create_scratch_warehouse(spark).raw("stargazers")
    written_df = write_clustered(
        table,
        read_with_inferred_schema(spark, folder, "stargazers"),
        ["repo", "user_id"],
    )
    return written_df.groupBy("repo").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("user_id").alias("n_users"),
        F.min("user_id").alias("min_user_id"),
        F.max("user_id").alias("max_user_id"),
    )


def run_compact_stargazers(spark: SparkSession, folder: str) -> DataFrame:
    """Write the compacted star log and quarantine rows with a null `user_id` in an audit table."""
    warehouse = create_scratch_warehouse(spark)
    stargazers = read_table(spark, folder, "stargazers")
    warehouse.audit("stars_without_user").replace(stargazers.filter("user_id IS NULL"))
    return warehouse.mart("current_stargazers").replace(compact_stargazers(stargazers))


def run_overview_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the SCD Type 2 history of the repository counters in `folder` to the `overview_history` table."""
    history = overview_history(read_table(spark, folder, "repo_overview"))
    return create_scratch_warehouse(spark).mart("overview_history").replace(history)


def run_update_growth_incrementally(
    spark: SparkSession, folder: str, new_loads: int = 3
) -> DataFrame:
    """Build the monthly star mart without the latest `new_loads` loads, then merge them incrementally."""
    stargazers = read_table(spark, folder, "stargazers")
    latest_load_ids = (
        stargazers.select("_load_id")
        .distinct()
        .orderBy(F.desc("_load_id"))
        .limit(new_loads)
    )
    is_new = F.col("_load_id") >= F.lit(
        latest_load_ids.agg(F.min("_load_id")).first()[0]
    )
    mart = create_scratch_warehouse(spark).mart("fct_star_growth_monthly")
    rebuild_star_growth(mart, stargazers.filter(~is_new))
    return merge_star_loads(mart, stargazers.filter(is_new))
