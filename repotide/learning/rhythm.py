"""Cluster repositories by their distribution of commits across days of the week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.functions.calendar import WEEKDAY_NAMES
from repotide.operators.clustering import with_cluster_id
from repotide.operators.joins import join_children
from repotide.session import checkpoint
from repotide.sources.folders import read_tables
from repotide.sources.tables import Table
from repotide.sources.warehouse import create_scratch_warehouse

WEEKDAYS = [name.lower() for name in WEEKDAY_NAMES]


def weekday_profiles(commit_activity: DataFrame, days: DataFrame) -> DataFrame:
    """Return each repository's `n_commits` and its share of commits on each weekday."""
    active_days = join_children(
        commit_activity, days.filter("_list_idx BETWEEN 0 AND 6 AND value > 0")
    )
    shares = [
        F.expr(f"sum(IF(_list_idx = {index}, value, 0)) / sum(value) AS {day}")
        for index, day in enumerate(WEEKDAYS)
    ]
    return active_days.groupBy("repo").agg(F.sum("value").alias("n_commits"), *shares)


def cluster_weekday_profiles(
    commit_activity: DataFrame, days: DataFrame, mean_profiles: Table, groups: int = 3
) -> DataFrame:
    """Return each repository's cluster and squared distance to its centroid; write the centroids to `mean_profiles`."""
    clustered = with_cluster_id(
        checkpoint(weekday_profiles(commit_activity, days)), WEEKDAYS, groups
    )
    centroids = mean_profiles.replace(
        clustered.groupBy("cluster_id").agg(
            F.count("*").alias("n_repos"),
            *[F.expr(f"avg({day}) AS mean_{day}") for day in WEEKDAYS],
        )
    )
    squared_distance = " + ".join(f"pow({day} - mean_{day}, 2)" for day in WEEKDAYS)
    # The centroids are small enough to broadcast: one row per cluster.
    return clustered.join(F.broadcast(centroids), "cluster_id").selectExpr(
        "repo",
        "n_commits",
        "sunday + saturday AS weekend_share",
        "cluster_id",
        f"{squared_distance} AS distance",
    )


def run_cluster_weekday_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster a folder's repositories by weekday profile and write the centroids to `mean_weekday_profiles`."""
    weeks, days = read_tables(spark, folder, "commit_activity", "commit_activity__days")
    return cluster_weekday_profiles(
        weeks, days, create_scratch_warehouse(spark).mart("mean_weekday_profiles")
    )
