"""Commit reports: activity over time, merge lag and star momentum."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repotide.functions.calendar import (
    DAY,
    HOUR,
    MICROS,
    WEEK,
    date_label,
    epoch_to_date_label,
    period_start,
    time_bucket_index,
    utc_date,
    weekday_index,
    weekday_name,
)
from repotide.operators.joins import join_children, null_safe_join, union_all
from repotide.operators.timeseries import fill_gaps
from repotide.operators.windows import with_running_total
from repotide.reports.events import (
    filter_attributed_events,
    deduplicate_commits,
    star_events,
)
from repotide.session import checkpoint
from repotide.sources.folders import read_table, read_tables

# Accuracy for percentile_approx: the rank error is at most the value count divided by this number.
_QUANTILE_ACCURACY = 1000


def lifetime_commit_trend(commits: DataFrame) -> DataFrame:
    """Return weekly and cumulative commit counts over the full history, including weeks with no commits."""
    weekly_counts = (
        deduplicate_commits(commits, "committer_date")
        .withColumn("weekday", weekday_index(utc_date("time")))
        .groupBy("repo", period_start("time", "week").alias("week_start"))
        .agg(
            F.count("*").alias("weekly_commits"),
            F.expr("bigint(bit_count(bit_or(1 << weekday))) AS active_days"),
        )
    )
    filled = fill_gaps(weekly_counts, "week_start", "week", ["repo"])
    trend = with_running_total(
        filled, "weekly_commits", ["week_start"], "cumulative_commits", ["repo"]
    )
    return trend.withColumn("week_start", date_label("week_start"))


def commit_calendar(commit_activity: DataFrame, days: DataFrame) -> DataFrame:
    """Expand the weekly statistics into commit counts by date for a heat map, including days with no commits.

    Elements after the seventh fall outside their week and get a null date.
    """
    daily_activity = join_children(commit_activity, days)
    day = F.when(
        F.col("_list_idx").between(0, 6),
        epoch_to_date_label(F.try_add("week", F.col("_list_idx") * DAY)),
    )
    return daily_activity.select(
        "repo", "week_start", day.alias("day"), F.col("value").alias("commits")
    )


def weekday_totals(commit_activity: DataFrame, days: DataFrame) -> DataFrame:
    """Sum commits by repository and weekday name across all weekly statistics."""
    active_days = join_children(commit_activity, days.filter("value > 0"))
    by_weekday = active_days.groupBy(
        "repo", weekday_name(F.col("_list_idx")).alias("day_name")
    )
    return by_weekday.agg(
        F.sum("value").alias("commits"), F.count("*").alias("active_days")
    )


def commit_punch_card(commits: DataFrame) -> DataFrame:
    """Count each repository's commits by the UTC weekday and hour of their author date."""
    by_weekday_hour = deduplicate_commits(commits, "author_date").groupBy(
        "repo",
        weekday_index(utc_date("time")).cast("bigint").alias("day_index"),
        F.pmod(time_bucket_index("time", HOUR), 24).alias("hour_of_day"),
    )
    return by_weekday_hour.agg(F.count("*").alias("commits")).select(
        "repo",
        "day_index",
        "hour_of_day",
        weekday_name(F.col("day_index")).alias("day_name"),
        "commits",
        (F.col("commits") / F.sum("commits").over(Window.partitionBy("repo"))).alias(
            "share"
        ),
    )


def commit_star_momentum(
    commits: DataFrame, stargazers: DataFrame, span_seconds: int = WEEK
) -> DataFrame:
    """Compare the stars a repository gained in the `span_seconds` before and after each commit.

    A range join would pair every commit with every nearby star. Instead, each commit adds three probe
    timestamps (window start, commit time, window end) to its repository's timeline, which has one row
    per timestamp, and looks up the cumulative star count before each probe.
    """
    span_micros = span_seconds * MICROS
    unique_commits = deduplicate_commits(commits, "committer_date").withColumnRenamed(
        "time", "committed_at"
    )
    probes = unique_commits.selectExpr(
        "repo", "committed_at", "explode(array(0, 1, 2)) AS probe"
    ).selectExpr(
        "repo",
        f"unix_micros(committed_at) + (probe - 1) * {span_micros}L AS at",
        "1 << probe AS probe_bit",
    )
    stars = (
        filter_attributed_events(star_events(stargazers))
        .selectExpr("repo", "account", "unix_micros(time) AS at")
        .distinct()
    )
    timeline = (
        union_all([probes, stars])
        .groupBy("repo", "at")
        .agg(F.count("account").alias("stars"), F.bit_or("probe_bit").alias("probes"))
    )
    star_counts = (
        with_running_total(
            checkpoint(timeline),
            "stars",
            ["at"],
            "total",
            ["repo"],
            F.expr(f"at DIV {DAY * MICROS}"),
        )
        .selectExpr(
            "repo",
            "at",
            "probes",
            "total - stars AS earlier",
            "explode(array(0, 1, 2)) AS probe",
        )
        .filter("getbit(probes, probe) = 1")
        .groupBy(
            "repo",
            F.expr(
                f"timestamp_micros(at - (probe - 1) * {span_micros}L) AS committed_at"
            ),
        )
        .agg(
            F.expr("max(IF(probe = 1, earlier, 0)) - min(earlier) AS stars_before"),
            F.expr("max(earlier) - max(IF(probe = 1, earlier, 0)) AS stars_after"),
        )
    )
    commits_with_stars = null_safe_join(
        unique_commits, star_counts, ["repo", "committed_at"]
    )
    return commits_with_stars.withColumn(
        "momentum", F.expr("stars_after - stars_before")
    )


def approx_merge_lag(commits: DataFrame) -> DataFrame:
    """Return approximate merge lag quantiles per repository and overall (null `repo`).

    Merge lag is the number of seconds from author date to committer date, and indicates the lookback
    window an incremental load would need. Negative lags are caused by clock skew and are ignored.
    """
    lags = (
        commits.select("repo", "sha", "author_date", "committer_date")
        .distinct()
        .selectExpr(
            "repo", "unix_seconds(committer_date) - unix_seconds(author_date) AS lag"
        )
        .filter("lag >= 0")
    )
    quantiles = F.percentile_approx("lag", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return lags.rollup("repo").agg(
        F.count("*").alias("n_commits"),
        quantiles[0].alias("p50_lag"),
        quantiles[1].alias("p90_lag"),
        quantiles[2].alias("p99_lag"),
        F.max("lag").alias("max_lag"),
    )


def run_lifetime_commit_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the weekly trend from the full commit log in `folder`; the statistics cover only one year."""
    return lifetime_commit_trend(read_table(spark, folder, "commits"))


def run_commit_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Build the daily commit heat map from the weekly statistics in `folder`."""
    return commit_calendar(
        *read_tables(spark, folder, "commit_activity", "commit_activity__days")
    )


def run_weekday_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute commit totals by weekday from the weekly statistics in `folder`."""
    return weekday_totals(
        *read_tables(spark, folder, "commit_activity", "commit_activity__days")
    )


def run_commit_punch_card(spark: SparkSession, folder: str) -> DataFrame:
    """Count the commits in `folder` by the weekday and hour they were authored."""
    return commit_punch_card(read_table(spark, folder, "commits"))


def run_commit_star_momentum(spark: SparkSession, folder: str) -> DataFrame:
    """Count the stars gained in the week before and after each commit in `folder`."""
    return commit_star_momentum(*read_tables(spark, folder, "commits", "stargazers"))


def run_approx_merge_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate merge lag quantiles for the commits in `folder`."""
    return approx_merge_lag(read_table(spark, folder, "commits"))
