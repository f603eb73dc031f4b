"""The seven dashboard marts and the job that rebuilds them."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.functions.calendar import month_label, weekday_name
from repotide.operators.joins import join_children, union_all
from repotide.operators.timeseries import period_growth
from repotide.operators.windows import with_running_total
from repotide.plans.staging import (
    BY_REPO,
    publish_staging_views,
    read_staging_view,
    register_sources,
)
from repotide.session import run_concurrently
from repotide.sources.catalog import publish_table
from repotide.sources.warehouse import create_scratch_warehouse


@dataclass(frozen=True)
class MartSpec:
    """A mart's measure column and its sort order within each repository."""

    measure: str
    order: tuple[str, ...]
    descending: tuple[str, ...] = ()


MARTS = {
    "fct_star_growth_monthly": MartSpec("total_stars", ("star_year_month",)),
    "fct_star_growth_yearly": MartSpec("total_stars", ("star_year",)),
    "fct_fork_growth_monthly": MartSpec("total_forks", ("fork_year_month",)),
    "fct_fork_growth_yearly": MartSpec("total_forks", ("fork_year",)),
    "fct_commit_trend": MartSpec(
        "weekly_commits", ("week_start", "weekly_commits", "cumulative_commits")
    ),
    "fct_commit_activity_daily": MartSpec(
        "commits", ("week_start", "day_index"), descending=("week_start",)
    ),
    "fct_contributor_activity": MartSpec(
        "number_contributions",
        ("number_contributions", "contributor_id"),
        descending=("number_contributions",),
    ),
}


def sort_mart(df: DataFrame, name: str, by: Sequence[str] = BY_REPO) -> DataFrame:
    """Apply the mart's sort order. The sort is range-partitioned, so a large repository spans several tasks."""
    spec = MARTS[name]
    return df.orderBy(
        *by,
        *[
            F.desc(column) if column in spec.descending else column
            for column in spec.order
        ],
    )


def fct_star_growth_monthly(
    stg_stargazers: DataFrame, by: Sequence[str] = BY_REPO
) -> DataFrame:
    """Return new and cumulative stars per month, counting all rows with a non-null user, including duplicates."""
    return _build_monthly_growth(stg_stargazers, "starred_at", "user_id", "star", by)


def fct_star_growth_yearly(
    stg_stargazers: DataFrame, by: Sequence[str] = BY_REPO
) -> DataFrame:
    """Return new and cumulative stars per year."""
    return _build_yearly_growth(fct_star_growth_monthly(stg_stargazers, by), "star", by)


def fct_fork_growth_monthly(
    stg_forks: DataFrame, by: Sequence[str] = BY_REPO
) -> DataFrame:
    """Return new and cumulative forks per month, counting all rows with a non-null owner, including duplicates."""
    return _build_monthly_growth(stg_forks, "created_at", "owner_id", "fork", by)


def fct_fork_growth_yearly(
    stg_forks: DataFrame, by: Sequence[str] = BY_REPO
) -> DataFrame:
    """Return new and cumulative forks per year."""
    return _build_yearly_growth(fct_fork_growth_monthly(stg_forks, by), "fork", by)


def fct_commit_trend(
    stg_commit_activity: DataFrame, by: Sequence[str] = BY_REPO
) -> DataFrame:
    """Return weekly commits and their running total, covering only the current statistics snapshot.

    A snapshot holds one year of weeks regardless of activity, so each repository's window partition is small.
    """
    weeks = stg_commit_activity.select(*by, "week_start", "weekly_commits")
    trend = with_running_total(
        weeks,
        "weekly_commits",
        ["week_start", "weekly_commits"],
        "cumulative_commits",
        by,
    )
    return sort_mart(trend, "fct_commit_trend", by)


def fct_commit_activity_daily(
    stg_commit_activity: DataFrame,
    stg_commit_activity_days: DataFrame,
    by: Sequence[str] = BY_REPO,
) -> DataFrame:
    """Return commit counts by week and weekday name, excluding days with no commits."""
    days = join_children(
        stg_commit_activity, stg_commit_activity_days.filter("commits > 0")
    )
    daily_commits = days.select(
        *by,
        "week_start",
        "day_index",
        weekday_name(F.col("day_index")).alias("day_name"),
        "commits",
    )
    return sort_mart(daily_commits, "fct_commit_activity_daily", by)


def fct_contributor_activity(
    stg_contributors: DataFrame, by: Sequence[str] = BY_REPO
) -> DataFrame:
    """Return all contributors, sorted by descending contribution count."""
    contributors = stg_contributors.select(
        *by, "contributor_id", "name", "profile_link", "number_contributions"
    )
    return sort_mart(contributors, "fct_contributor_activity", by)


def build_marts(
    spark: SparkSession, raw_namespace: str, mart_namespace: str
) -> dict[str, DataFrame]:
    """Publish the staging views and, on success, rebuild all marts and return them as read from the catalog."""
    views = publish_staging_views(spark, raw_namespace)
    return write_marts(views, lambda df, name: publish_table(df, name, mart_namespace))


def write_marts(
    views: Mapping[str, DataFrame], write_fn: Callable[[DataFrame, str], DataFrame]
) -> dict[str, DataFrame]:
    """Build all marts from the staging views, write each with `write_fn`, and return its results by mart name.

    Yearly marts are rolled up from the newly written monthly marts, so each event log is read once.
    """
    weeks = views["stg_commit_activity"]
    days = views["stg_commit_activity_days"]
    written_marts = {}

    def write_mart(name: str, df: DataFrame) -> DataFrame:
        written_marts[name] = write_fn(df, name)
        return written_marts[name]

    def write_growth_marts(event_type: str, monthly_df: DataFrame) -> None:
        monthly_mart = write_mart(f"fct_{event_type}_growth_monthly", monthly_df)
        write_mart(
            f"fct_{event_type}_growth_yearly",
            _build_yearly_growth(monthly_mart, event_type, BY_REPO),
        )

    run_concurrently(
        weeks.sparkSession,
        lambda: write_growth_marts(
            "star", fct_star_growth_monthly(views["stg_stargazers"])
        ),
        lambda: write_growth_marts("fork", fct_fork_growth_monthly(views["stg_forks"])),
        lambda: write_mart("fct_commit_trend", fct_commit_trend(weeks)),
        lambda: write_mart(
            "fct_commit_activity_daily", fct_commit_activity_daily(weeks, days)
        ),
        lambda: write_mart(
            "fct_contributor_activity",
            fct_contributor_activity(views["stg_contributors"]),
        ),
    )
    return {name: written_marts[name] for name in MARTS}


def summarize_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row counts per table and repository, plus the sum of the measure column for marts."""

    def select_measure(name: str, df: DataFrame) -> DataFrame:
        measure = (
            F.coalesce(MARTS[name].measure, F.lit(0))
            if name in MARTS
            else F.lit(None).cast("bigint")
        )
        return df.select(
            F.lit(name).alias("table_name"), "repo", measure.alias("measure")
        )

    return (
        union_all(select_measure(name, df) for name, df in tables.items())
        .groupBy("table_name", "repo")
        .agg(F.count("*").alias("n_rows"), F.sum("measure").alias("measure"))
    )


def run_build_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Build all marts from a folder's raw tables and summarize them."""
    warehouse = create_scratch_warehouse(spark)
    register_sources(warehouse, folder)
    return summarize_tables(
        build_marts(spark, warehouse.raw_namespace, warehouse.mart_namespace)
    )


def run_fct_star_growth_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the monthly star growth mart from a folder's tables."""
    return _publish_scratch_mart(
        "fct_star_growth_monthly",
        fct_star_growth_monthly(read_staging_view(spark, folder, "stg_stargazers")),
    )


def run_fct_star_growth_yearly(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the yearly star growth mart from a folder's tables."""
    return _publish_scratch_mart(
        "fct_star_growth_yearly",
        fct_star_growth_yearly(read_staging_view(spark, folder, "stg_stargazers")),
    )


def run_fct_fork_growth_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the monthly fork growth mart from a folder's tables."""
    return _publish_scratch_mart(
        "fct_fork_growth_monthly",
        fct_fork_growth_monthly(read_staging_view(spark, folder, "stg_forks")),
    )


def run_fct_fork_growth_yearly(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the yearly fork growth mart from a folder's tables."""
    return _publish_scratch_mart(
        "fct_fork_growth_yearly",
        fct_fork_growth_yearly(read_staging_view(spark, folder, "stg_forks")),
    )


def run_fct_commit_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the weekly commit trend mart from a folder's tables."""
    return _publish_scratch_mart(
        "fct_commit_trend",
        fct_commit_trend(read_staging_view(spark, folder, "stg_commit_activity")),
    )


def run_fct_commit_activity_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the daily commit activity mart from a folder's tables."""
    weeks = read_staging_view(spark, folder, "stg_commit_activity")
    days = read_staging_view(spark, folder, "stg_commit_activity_days")
    return _publish_scratch_mart(
        "fct_commit_activity_daily", fct_commit_activity_daily(weeks, days)
    )


def run_fct_contributor_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the contributor leaderboard from a folder's tables."""
    contributors = read_staging_view(spark, folder, "stg_contributors")
    return _publish_scratch_mart(
        "fct_contributor_activity", fct_contributor_activity(contributors)
    )


def _build_monthly_growth(
    events: DataFrame, time_col: str, count_col: str, event_type: str, by: Sequence[str]
) -> DataFrame:
    monthly_df = period_growth(events, time_col, count_col, "month", by).select(
        *by,
        F.year("period").cast("bigint").alias(f"{event_type}_year"),
        month_label("period").alias(f"{event_type}_year_month"),
        F.col("total").alias(f"total_{event_type}s"),
        F.col("cumulative").alias(f"cumulative_{event_type}s"),
    )
    return sort_mart(monthly_df, f"fct_{event_type}_growth_monthly", by)


def _build_yearly_growth(
    monthly_df: DataFrame, event_type: str, by: Sequence[str]
) -> DataFrame:
    total_col = f"total_{event_type}s"
    cumulative_col = f"cumulative_{event_type}s"
    yearly_df = monthly_df.groupBy(*by, f"{event_type}_year").agg(
        F.sum(total_col).alias(total_col), F.max(cumulative_col).alias(cumulative_col)
    )
    return sort_mart(yearly_df, f"fct_{event_type}_growth_yearly", by)


def _publish_scratch_mart(name: str, df: DataFrame) -> DataFrame:
    """Publish one mart to a scratch warehouse and read it back."""
    warehouse = create_scratch_warehouse(df.sparkSession)
    warehouse.create_namespaces()
    return sort_mart(publish_table(df, name, warehouse.mart_namespace), name)
