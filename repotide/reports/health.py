"""Repository health reports: summary metrics, daily changes and source freshness."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repotide.functions.calendar import HOUR, MICROS, time_bucket_index, utc_date
from repotide.operators.joins import union_all
from repotide.operators.windows import last_per_key
from repotide.sources.folders import read_table, read_tables

SNAPSHOT_ORDER = ["snapshot_date", "_load_id"]

DEFAULT_REPORT_TIME = datetime(2025, 12, 1, tzinfo=UTC)


def repo_scorecard(
    repo_overview: DataFrame,
    stargazers: DataFrame,
    forks: DataFrame,
    commits: DataFrame,
    contributors: DataFrame,
    report_time: datetime,
) -> DataFrame:
    """Return each repository's latest counters before `report_time` and its activity in the preceding 30 days."""
    start = F.lit(report_time - timedelta(days=30))
    end = F.lit(report_time)

    def count_recent(key_col: str, time_col: str) -> Column:
        return F.count_distinct(
            F.when((F.col(time_col) >= start) & (F.col(time_col) < end), F.col(key_col))
        )

    counters = F.struct("stars", "forks", "open_issues", "total_commits")
    latest_counters = F.max_by(
        counters, F.when(F.col("snapshot_date") < end, F.struct(*SNAPSHOT_ORDER))
    )
    last_commit_at = F.max(
        F.when(F.col("committer_date") < end, F.col("committer_date"))
    )
    metrics = union_all(
        [
            repo_overview.groupBy("repo").agg(latest_counters.alias("counters")),
            stargazers.groupBy("repo").agg(
                count_recent("user_id", "starred_at").alias("stars_30d")
            ),
            forks.groupBy("repo").agg(
                count_recent("id", "created_at").alias("forks_30d")
            ),
            commits.groupBy("repo").agg(
                count_recent("sha", "committer_date").alias("commits_30d"),
                last_commit_at.alias("last_commit_at"),
            ),
            contributors.groupBy("repo").agg(
                F.count_distinct("id").alias("n_contributors")
            ),
        ]
    )
    count_cols = ["stars_30d", "forks_30d", "commits_30d", "n_contributors"]
    scorecard = metrics.groupBy("repo").agg(
        *[F.max(name).alias(name) for name in metrics.columns[1:]]
    )
    return scorecard.select("repo", "counters.*", *count_cols, "last_commit_at").fillna(
        0, count_cols
    )


def overview_daily_change(repo_overview: DataFrame) -> DataFrame:
    """Return the counters from each day's last snapshot and their change since the previous day with a snapshot."""
    counter_cols = ["stars", "forks", "open_issues", "size_kb"]
    snapshots = repo_overview.select(
        "repo", utc_date("snapshot_date").alias("day"), *SNAPSHOT_ORDER, *counter_cols
    )
    repo_window = Window.partitionBy("repo").orderBy("day")
    return last_per_key(snapshots, ["repo", "day"], SNAPSHOT_ORDER).select(
        "repo",
        "day",
        *counter_cols,
        F.datediff("day", F.lag("day").over(repo_window))
        .cast("bigint")
        .alias("days_since"),
        *[
            (F.col(name) - F.lag(name).over(repo_window)).alias(f"{name}_change")
            for name in counter_cols
        ],
    )


def source_freshness(repo_overview: DataFrame) -> DataFrame:
    """Return each repository's lag behind the latest overall run, missed hourly refreshes and longest gap."""
    runs = repo_overview.select(
        "repo",
        time_bucket_index("snapshot_date", HOUR).alias("hour"),
        F.unix_micros("snapshot_date").alias("at"),
    ).distinct()
    hourly_stats = (
        runs.withColumn(
            "gap",
            F.col("at")
            - F.lag("at").over(Window.partitionBy("repo", "hour").orderBy("at")),
        )
        .groupBy("repo", "hour")
        .agg(
            F.count("*").alias("n"),
            F.min("at").alias("first"),
            F.max("at").alias("last"),
            F.max("gap").alias("gap"),
        )
    )
    gap_between_buckets = F.col("first") - F.lag("last").over(
        Window.partitionBy("repo").orderBy("hour")
    )
    repo_stats = (
        hourly_stats.withColumn("gap", F.greatest("gap", gap_between_buckets))
        .groupBy("repo")
        .agg(
            F.sum("n").alias("n_runs"),
            F.max("last").alias("last"),
            F.expr("max(hour) - min(hour) + 1 - count(*) AS missed_hours"),
            F.max("gap").alias("gap"),
        )
    )
    latest_run_micros = repo_overview.agg(
        F.unix_micros(F.max("snapshot_date"))
    ).scalar()
    return repo_stats.withColumn("newest", latest_run_micros).selectExpr(
        "repo",
        "n_runs",
        "timestamp_micros(last) AS last_run",
        f"(newest - last) DIV {MICROS} AS seconds_behind",
        "missed_hours",
        f"gap DIV {MICROS} AS longest_gap_seconds",
    )


def run_repo_scorecard(
    spark: SparkSession, folder: str, report_time: datetime = DEFAULT_REPORT_TIME
) -> DataFrame:
    """Compute summary metrics for each repository in `folder`."""
    tables = read_tables(
        spark, folder, "repo_overview", "stargazers", "forks", "commits", "contributors"
    )
    return repo_scorecard(*tables, report_time)


def run_overview_daily_change(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily counter changes from the overview snapshots in `folder`."""
    return overview_daily_change(read_table(spark, folder, "repo_overview"))


def run_source_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Report staleness and missed runs for each repository in `folder`."""
    return source_freshness(read_table(spark, folder, "repo_overview"))
