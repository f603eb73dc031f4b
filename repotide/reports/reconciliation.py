"""Reconcile related tables to detect records missed during ingestion and errors in the source data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.functions.calendar import DAY, WEEK, epoch_to_date_label
from repotide.operators.joins import null_safe_join, union_all
from repotide.operators.windows import last_per_key
from repotide.reports.health import SNAPSHOT_ORDER
from repotide.sources.folders import read_table, read_tables


def check_week_children(commit_activity: DataFrame, days: DataFrame) -> DataFrame:
    """Return the weeks and day rows that the daily mart would drop or misreport, each with its first failed check."""
    day_stats = days.groupBy(F.col("_parent_id").alias("row_id")).agg(
        F.min("repo").alias("day_repo"),
        F.count("*").alias("n_days"),
        F.sum("value").alias("days_total"),
        F.expr(
            "bit_count(bit_or(IF(_list_idx BETWEEN 0 AND 6, 1 << int(_list_idx), 0))) AS n_weekdays"
        ),
        F.expr("some(value IS NULL OR value < 0) AS bad_value"),
    )
    weeks = commit_activity.selectExpr(
        "_row_id AS row_id", "repo", "total", "true AS has_week"
    )
    joined = weeks.join(day_stats, "row_id", "full").fillna(0, ["n_days", "days_total"])
    return joined.selectExpr(
        "row_id",
        "coalesce(repo, day_repo) AS repo",
        """CASE WHEN has_week IS NULL THEN 'orphan'
                WHEN n_days = 0 THEN 'no_days'
                WHEN n_days != 7 OR n_weekdays != 7 THEN 'bad_indexes'
                WHEN bad_value THEN 'bad_value'
                WHEN NOT total <=> days_total THEN 'bad_total' END AS problem""",
        "n_days",
        "days_total",
        "total",
    ).filter("problem IS NOT NULL")


def check_week_labels(commit_activity: DataFrame) -> DataFrame:
    """Compare each week's stored date with its UTC date. A loader that ran west of UTC labels weeks a day early."""
    weeks = commit_activity.select(
        "repo",
        "week",
        "week_start",
        epoch_to_date_label(F.col("week")).alias("utc_date"),
    )
    return weeks.withColumn("agrees", F.col("week_start").eqNullSafe(F.col("utc_date")))


def reconcile_overview(
    repo_overview: DataFrame, stargazers: DataFrame, forks: DataFrame
) -> DataFrame:
    """Compare each repository's latest star and fork counts with the event log counts as of that snapshot."""
    latest_snapshots = last_per_key(
        repo_overview.select("repo", *SNAPSHOT_ORDER, "stars", "forks"),
        ["repo"],
        SNAPSHOT_ORDER,
    )
    events = union_all(
        [
            stargazers.selectExpr(
                "repo", "true AS is_star", "user_id AS id", "starred_at AS time"
            ),
            forks.selectExpr("repo", "false AS is_star", "id", "created_at AS time"),
        ]
    )
    earliest_events = (
        events.dropna()
        .groupBy("repo", "is_star", "id")
        .agg(F.min("time").alias("time"))
    )
    logged_counts = (
        null_safe_join(earliest_events, latest_snapshots, ["repo"])
        .filter("time <= snapshot_date")
        .groupBy("repo")
        .agg(
            F.expr("count_if(is_star) AS logged_stars"),
            F.expr("count_if(NOT is_star) AS logged_forks"),
        )
    )
    return (
        latest_snapshots.join(logged_counts, "repo", "left")
        .fillna(0, ["logged_stars", "logged_forks"])
        .selectExpr(
            "repo",
            "snapshot_date",
            "stars AS reported_stars",
            "logged_stars",
            "stars - logged_stars AS star_gap",
            "forks AS reported_forks",
            "logged_forks",
            "forks - logged_forks AS fork_gap",
        )
    )


def reconcile_commit_activity(
    commit_activity: DataFrame, commits: DataFrame
) -> DataFrame:
    """Compare each week's reported commit total with the number of distinct commits logged in those seven days.

    The range join is implemented as an equi-join on the calendar week: a reported week overlaps one
    calendar week, or two if it does not start on a Sunday.
    """
    weeks = (
        commit_activity.filter("week IS NOT NULL")
        .groupBy("repo", "week")
        .agg(F.max("total").alias("reported"))
    )
    overlapping_weeks = F.array(
        _calendar_week(F.col("week")),
        _calendar_week(F.try_add("week", F.lit(WEEK - 1))),
    )
    week_bins = weeks.select(
        "repo",
        "week",
        F.explode(F.array_distinct(overlapping_weeks)).alias("calendar_week"),
    )
    commit_times = commits.selectExpr(
        "repo", "sha", "unix_seconds(committer_date) AS second"
    ).dropna()
    logged_counts = (
        null_safe_join(
            commit_times.withColumn("calendar_week", _calendar_week(F.col("second"))),
            week_bins,
            ["repo", "calendar_week"],
        )
        .filter(f"week BETWEEN second - {WEEK - 1} AND second")
        .groupBy("repo", "week")
        .agg(F.count_distinct("sha").alias("logged"))
    )
    joined = weeks.join(logged_counts, ["repo", "week"], "left").fillna(0, "logged")
    return joined.withColumn("missing", F.expr("reported - logged"))


def run_check_week_children(spark: SparkSession, folder: str) -> DataFrame:
    """Check that the weekly and daily commit activity tables in `folder` are consistent."""
    return check_week_children(
        *read_tables(spark, folder, "commit_activity", "commit_activity__days")
    )


def run_check_week_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Check that the commit activity week labels in `folder` are UTC dates."""
    return check_week_labels(read_table(spark, folder, "commit_activity"))


def run_reconcile_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the star and fork counts in `folder` with its event logs."""
    return reconcile_overview(
        *read_tables(spark, folder, "repo_overview", "stargazers", "forks")
    )


def run_reconcile_commit_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the weekly commit activity in `folder` with its commit log."""
    return reconcile_commit_activity(
        *read_tables(spark, folder, "commit_activity", "commits")
    )


def _calendar_week(epoch_seconds: Column) -> Column:
    """Return the Sunday-based week index. The four-day offset accounts for the epoch falling on a Thursday."""
    return F.floor(F.try_add(epoch_seconds, F.lit(4 * DAY)) / WEEK)
