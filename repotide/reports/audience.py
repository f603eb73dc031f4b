"""Audience reports: the account dimension, distinct account estimates and the engagement funnel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.functions.calendar import (
    HOUR,
    MICROS,
    month_label,
    period_start,
    year_label,
)
from repotide.operators.joins import null_safe_join, union_all
from repotide.reports.events import (
    filter_attributed_events,
    commit_events,
    fork_events,
    star_events,
)
from repotide.sources.folders import read_tables
from repotide.sources.warehouse import create_scratch_warehouse

# A sketch keeps about 2^13 hashes, for a standard error of 1.1%. Smaller audiences are counted exactly.
_SKETCH_LG_K = 13


def dim_accounts(
    stargazers: DataFrame, forks: DataFrame, commits: DataFrame, contributors: DataFrame
) -> DataFrame:
    """Return one row per account (user or bot), with its latest login and activity across all repositories."""
    contributors_df = contributors.selectExpr(
        "repo", "'listed' AS kind", "id AS account", "login", "_load_id"
    )
    activity_df = union_all(
        [
            star_events(stargazers),
            fork_events(forks),
            commit_events(commits),
            contributors_df,
        ]
    )
    # Two grouping sets cover all five distinct counts; `count_distinct` would expand each row into six.
    aggregated_df = (
        activity_df.filter("account IS NOT NULL")
        .groupingSets(
            [("account", "kind", "repo"), ("account", "login")],
            "account",
            "kind",
            "repo",
            "login",
        )
        .agg(
            F.max("_load_id").alias("load_id"),
            F.min("time").alias("first"),
            F.max("time").alias("last"),
        )
    )
    return aggregated_df.groupBy(F.col("account").alias("account_id")).agg(
        F.expr("max(IF(login IS NULL, NULL, struct(load_id, login))).login AS login"),
        F.count("login").alias("n_logins"),
        F.expr("count_if(kind = 'star') AS repos_starred"),
        F.expr("count_if(kind = 'fork') AS repos_forked"),
        F.expr("count_if(kind = 'commit') AS repos_committed"),
        F.expr("count_if(kind = 'listed') AS repos_contributed"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
    )


def engagement_funnel(
    stargazers: DataFrame, forks: DataFrame, commits: DataFrame
) -> DataFrame:
    """Count the accounts that star, then fork, then commit to each repository."""
    join_keys = ["repo", "account"]
    first_stars = (
        filter_attributed_events(star_events(stargazers))
        .groupBy(*join_keys)
        .agg(F.min("time").alias("starred"))
    )
    last_commits = (
        filter_attributed_events(commit_events(commits))
        .groupBy(*join_keys)
        .agg(F.max("time").alias("last_commit"))
    )
    forks_after_star = (
        null_safe_join(
            filter_attributed_events(fork_events(forks)), first_stars, join_keys
        )
        .filter("time >= starred")
        .groupBy(*join_keys)
        .agg(F.min("starred").alias("starred"), F.min("time").alias("forked"))
    )
    hours_to_fork = (F.unix_micros("forked") - F.unix_micros("starred")) / (
        HOUR * MICROS
    )
    conversions = (
        forks_after_star.join(last_commits, join_keys, "left")
        .groupBy("repo")
        .agg(
            F.count("*").alias("n_forked"),
            F.expr("count_if(last_commit >= forked) AS n_committed"),
            F.avg(hours_to_fork).alias("mean_hours_to_fork"),
        )
    )
    stargazer_counts = first_stars.groupBy("repo").agg(
        F.count("starred").alias("n_starred")
    )
    return stargazer_counts.join(conversions, "repo", "left").fillna(
        0, ["n_forked", "n_committed"]
    )


def audience_sketches(
    stargazers: DataFrame, forks: DataFrame, commits: DataFrame
) -> DataFrame:
    """Build a mergeable `sketch` of active accounts per repository and month.

    Uses a Theta sketch because its estimate, unlike HyperLogLog's, does not depend on row order.
    """
    events = filter_attributed_events(
        star_events(stargazers), fork_events(forks), commit_events(commits)
    )
    events_by_month = events.groupBy(
        "repo", period_start("time", "month").alias("month")
    )
    return events_by_month.agg(
        F.theta_sketch_agg("account", _SKETCH_LG_K).alias("sketch")
    )


def approx_audience(sketches: DataFrame) -> DataFrame:
    """Estimate distinct accounts by month, year and all time (`all`), per repository and overall (null `repo`).

    Requires only the stored `audience_sketches`, not the underlying events.
    """
    labelled_df = sketches.select(
        "repo",
        year_label("month").alias("year"),
        month_label("month").alias("month"),
        "sketch",
    )
    grouping_sets = [
        ("repo", "month"),
        ("repo", "year"),
        ("repo",),
        ("month",),
        ("year",),
        (),
    ]
    estimates = labelled_df.groupingSets(grouping_sets, "repo", "year", "month").agg(
        F.theta_sketch_estimate(F.theta_union_agg("sketch", _SKETCH_LG_K)).alias(
            "approx_accounts"
        )
    )
    return estimates.selectExpr(
        "repo", "coalesce(month, year, 'all') AS period", "approx_accounts"
    )


def run_dim_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Build and write the account dimension from the tables in `folder`."""
    accounts = dim_accounts(
        *read_tables(spark, folder, "stargazers", "forks", "commits", "contributors")
    )
    return create_scratch_warehouse(spark).mart("dim_accounts").replace(accounts)


def run_engagement_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the star, fork and commit funnel for the repositories in `folder`."""
    return engagement_funnel(
        *read_tables(spark, folder, "stargazers", "forks", "commits")
    )


def run_approx_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Write monthly sketches for the events in `folder` and use them to estimate audience size per period."""
    sketches = audience_sketches(
        *read_tables(spark, folder, "stargazers", "forks", "commits")
    )
    return approx_audience(
        create_scratch_warehouse(spark).mart("audience_sketches").replace(sketches)
    )
