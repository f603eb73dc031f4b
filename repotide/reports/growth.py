"""Growth reports: stars and forks over time.

Events are either aggregated by calendar period before sorting or sorted within daily partitions, so no
single task processes all of a repository's stars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repotide.functions.calendar import (
    DAY,
    date_label,
    month_label,
    period_start,
    time_bucket_index,
    utc_date,
    year_label,
)
from repotide.operators.timeseries import (
    fill_gaps,
    count_by_period,
    period_growth,
    trailing_sum,
)
from repotide.operators.windows import with_running_total, top_k
from repotide.reports.events import filter_attributed_events, fork_events, star_events
from repotide.sources.folders import read_table, read_tables


def daily_growth(stargazers: DataFrame, forks: DataFrame) -> DataFrame:
    """Return daily star and fork counts with trailing and cumulative totals, omitting days with no events."""
    daily_counts = (
        filter_attributed_events(star_events(stargazers), fork_events(forks))
        .groupBy("repo", utc_date("time").alias("day"))
        .agg(
            F.expr("count_if(kind = 'star') AS stars"),
            F.expr("count_if(kind = 'fork') AS forks"),
        )
    )
    window_metrics = {
        "stars_7d": ("stars", -6),
        "forks_7d": ("forks", -6),
        "stars_28d": ("stars", -27),
        "cumulative_stars": ("stars", Window.unboundedPreceding),
        "cumulative_forks": ("forks", Window.unboundedPreceding),
    }
    return daily_counts.withColumns(
        {
            name: trailing_sum(column, "day", start, 0, ["repo"])
            for name, (column, start) in window_metrics.items()
        }
    )


def star_growth_change(stargazers: DataFrame) -> DataFrame:
    """Return gap-filled monthly star counts with month-over-month and year-over-year growth."""
    counts = count_by_period(
        filter_attributed_events(star_events(stargazers)),
        "time",
        "account",
        "month",
        ["repo"],
    )
    repo_window = Window.partitionBy("repo").orderBy("period")
    monthly_counts = fill_gaps(counts, "period", "month", ["repo"]).select(
        "repo",
        month_label("period").alias("star_year_month"),
        F.col("total").alias("total_stars"),
        F.lag("total", 1).over(repo_window).alias("previous_month"),
        F.lag("total", 12).over(repo_window).alias("previous_year"),
    )
    return monthly_counts.selectExpr(
        "*",
        "try_divide(total_stars - previous_month, previous_month) AS month_growth",
        "try_divide(total_stars - previous_year, previous_year) AS year_growth",
    )


def growth_rollup(stargazers: DataFrame, forks: DataFrame) -> DataFrame:
    """Count stars, forks and distinct accounts by month, by year and overall, per repository and globally."""
    events = filter_attributed_events(
        star_events(stargazers), fork_events(forks)
    ).withColumns(
        {"year": period_start("time", "year"), "month": period_start("time", "month")}
    )
    grouping_sets = [
        ("repo", "month"),
        ("repo", "year"),
        ("repo",),
        ("month",),
        ("year",),
        (),
    ]
    level_parts = [
        F.when(F.grouping(name) == 0, name) for name in ("repo", "year", "month")
    ]
    totals = events.groupingSets(grouping_sets, "repo", "year", "month").agg(
        F.coalesce(
            F.nullif(F.concat_ws("_", *level_parts), F.lit("")), F.lit("all")
        ).alias("level"),
        F.expr("count_if(kind = 'star') AS total_stars"),
        F.expr("count_if(kind = 'fork') AS total_forks"),
        F.count_distinct("account").alias("n_accounts"),
    )
    period = F.coalesce(month_label("month"), year_label("year")).alias("period")
    return totals.select(
        "level", "repo", period, "total_stars", "total_forks", "n_accounts"
    )


def trending_repos(stargazers: DataFrame, places: int = 10) -> DataFrame:
    """Return each week's top `places` repositories by new stargazers, with their previous week's count."""
    weekly_counts = _count_distinct_stargazers(stargazers, "week")
    weekly_counts = weekly_counts.withColumn(
        "previous_stars", trailing_sum("stars", "week", -7, -7, ["repo"])
    )
    return top_k(weekly_counts, places, ["week"], [F.desc("stars"), "repo"]).select(
        date_label("week").alias("week_start"),
        "place",
        "repo",
        F.col("stars").alias("new_stars"),
        "previous_stars",
    )


def star_spikes(
    stargazers: DataFrame, min_stars: int = 10, factor: int = 5, baseline_days: int = 28
) -> DataFrame:
    """Return days with at least `min_stars` stargazers and more than `factor` times the baseline.

    The baseline is the daily mean over the preceding `baseline_days` days.
    """
    daily_counts = _count_distinct_stargazers(stargazers, "day")
    stars = F.col("stars")
    baseline_total = F.col("earlier")
    baseline = baseline_total / baseline_days
    return (
        daily_counts.withColumn(
            "earlier", trailing_sum("stars", "day", -baseline_days, -1, ["repo"])
        )
        .filter(
            (stars >= min_stars) & (stars * baseline_days > baseline_total * factor)
        )
        .select(
            "repo",
            "day",
            "stars",
            baseline.alias("baseline"),
            F.try_divide(stars, baseline).alias("lift"),
        )
    )


def star_history(stargazers: DataFrame) -> DataFrame:
    """Return each repository's cumulative star count at every distinct `starred_at` timestamp."""
    stars = stargazers.filter("user_id IS NOT NULL AND starred_at IS NOT NULL")
    counts = stars.groupBy("repo", "starred_at").agg(F.count("*").alias("stars"))
    return with_running_total(
        counts,
        "stars",
        ["starred_at"],
        "cumulative_stars",
        ["repo"],
        time_bucket_index("starred_at", DAY),
    )


def star_milestones(stargazers: DataFrame) -> DataFrame:
    """Return when each repository's distinct stargazer count reached each power of ten (1, 10, 100, ...)."""
    first_stars = stargazers.groupBy("repo", "user_id").agg(
        F.min("starred_at").alias("starred_at")
    )
    # The running total reaches a new power of ten exactly when its digit count increases.
    digit_counts = star_history(first_stars).selectExpr(
        "repo",
        "starred_at AS reached_at",
        "IF(cumulative_stars = stars, 0, length(string(cumulative_stars - stars))) AS before",
        "length(string(cumulative_stars)) AS after",
    )
    milestones = digit_counts.filter("after > before").withColumn(
        "exponent", F.expr("explode(sequence(before, after - 1))")
    )
    day = utc_date("reached_at")
    return milestones.select(
        "repo",
        F.pow(10, "exponent").cast("bigint").alias("milestone"),
        "reached_at",
        F.datediff(day, F.min(day).over(Window.partitionBy("repo")))
        .cast("bigint")
        .alias("days_from_first"),
    )


def run_period_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute new and cumulative stars per repository at weekly grain, which the marts do not provide."""
    return period_growth(
        read_table(spark, folder, "stargazers"),
        "starred_at",
        "user_id",
        "week",
        ["repo"],
    )


def run_daily_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Build the dashboard's daily time series from the stars and forks in `folder`."""
    return daily_growth(*read_tables(spark, folder, "stargazers", "forks"))


def run_star_growth_change(spark: SparkSession, folder: str) -> DataFrame:
    """Compute month-over-month and year-over-year growth for the stars in `folder`."""
    return star_growth_change(read_table(spark, folder, "stargazers"))


def run_growth_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the stars and forks in `folder` at every drill-down level."""
    return growth_rollup(*read_tables(spark, folder, "stargazers", "forks"))


def run_trending_repos(spark: SparkSession, folder: str) -> DataFrame:
    """Return each week's top ten repositories in `folder` by new stargazers."""
    return trending_repos(read_table(spark, folder, "stargazers"))


def run_star_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect spikes in daily star counts for the repositories in `folder`."""
    return star_spikes(read_table(spark, folder, "stargazers"))


def run_star_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cumulative star history of each repository in `folder`."""
    return star_history(read_table(spark, folder, "stargazers"))


def run_star_milestones(spark: SparkSession, folder: str) -> DataFrame:
    """Return the power-of-ten stargazer milestones reached by each repository in `folder`."""
    return star_milestones(read_table(spark, folder, "stargazers"))


def _count_distinct_stargazers(stargazers: DataFrame, grain: str) -> DataFrame:
    by_period = filter_attributed_events(star_events(stargazers)).groupBy(
        "repo", period_start("time", grain).alias(grain)
    )
    return by_period.agg(F.count_distinct("account").alias("stars"))
