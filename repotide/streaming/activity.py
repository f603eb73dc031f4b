"""Streaming jobs that incrementally maintain activity counts and repository counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.functions.calendar import HOUR, truncate_time
from repotide.operators.joins import null_safe_join, union_all
from repotide.operators.windows import last_per_key
from repotide.plans.upkeep import add_star_counts, monthly_star_counts
from repotide.reports.events import commit_events, fork_events, star_events
from repotide.session import materialize
from repotide.sources.schemas import OVERVIEW_COUNTERS
from repotide.sources.warehouse import Warehouse
from repotide.streaming.live_tables import (
    BATCH_ID_COLUMN,
    LiveTable,
    latest_batch_sql,
    latest_row_sql,
)
from repotide.streaming.replay import replay_folder
from repotide.streaming.runner import run_available_now, read_landing_stream


def star_growth_table(warehouse: Warehouse) -> LiveTable:
    """Return the monthly star mart. Each micro-batch rewrites all months of the affected repositories."""
    schema = "repo string, star_year bigint, star_year_month string, total_stars bigint, cumulative_stars bigint"
    table = warehouse.mart(
        "live_star_growth_monthly", f"{schema}, {BATCH_ID_COLUMN} bigint"
    )
    return LiveTable(warehouse, table, latest_batch_sql("repo"))


def stream_star_growth(landing: str, warehouse: Warehouse) -> DataFrame:
    """Incrementally update and return the monthly star mart. Late-arriving stars correct all later running totals."""
    mart = star_growth_table(warehouse)

    def process_batch(stars: DataFrame, batch_id: int) -> None:
        counts = materialize(monthly_star_counts(stars))
        existing_df = mart.read(
            lambda df: null_safe_join(
                df, counts.select("repo").distinct(), ["repo"], "left_semi"
            )
        )
        mart.update(add_star_counts(existing_df, counts).drop("action"), batch_id)

    stream = read_landing_stream(warehouse.spark, landing, "stargazers").select(
        "repo", "starred_at", "user_id"
    )
    run_available_now(
        stream.writeStream.foreachBatch(process_batch), warehouse, "star_growth"
    )
    return mart.publish()


def hourly_activity_table(warehouse: Warehouse) -> LiveTable:
    """Return the mart of stars, forks and commits per repository and hour. Each micro-batch appends partial counts."""
    schema = (
        "repo string, hour_start timestamp, stars bigint, forks bigint, commits bigint"
    )
    sums = "sum(stars) AS stars, sum(forks) AS forks, sum(commits) AS commits"
    merge_sql = (
        f"SELECT repo, hour_start, {sums} FROM {{changes}} GROUP BY repo, hour_start"
    )
    return LiveTable(warehouse, warehouse.mart("hourly_activity", schema), merge_sql)


def stream_hourly_activity(landing: str, warehouse: Warehouse) -> DataFrame:
    """Incrementally update and return the hourly star, fork and commit counts."""
    mart = hourly_activity_table(warehouse)
    transforms = {
        "stargazers": star_events,
        "forks": fork_events,
        "commits": commit_events,
    }
    events = union_all(
        to_events(read_landing_stream(warehouse.spark, landing, name))
        for name, to_events in transforms.items()
    )
    stream = events.filter("time IS NOT NULL").select(
        "repo",
        truncate_time("time", HOUR).alias("hour_start"),
        F.expr("int(kind = 'star' AND account IS NOT NULL) AS stars"),
        F.expr("int(kind = 'fork' AND account IS NOT NULL) AS forks"),
        F.expr("int(kind = 'commit') AS commits"),
    )
    writer = stream.writeStream.foreachBatch(
        lambda batch_df, batch_id: mart.update(_sum_by_hour(batch_df), batch_id)
    )
    run_available_now(writer, warehouse, "hourly_activity")
    return mart.publish()


def latest_overview_table(warehouse: Warehouse) -> LiveTable:
    """Return the mart of each repository's latest counters, upserted by repository."""
    counters_ddl = ", ".join(
        f"{name} bigint" for name in (*OVERVIEW_COUNTERS, BATCH_ID_COLUMN)
    )
    table = warehouse.mart(
        "latest_overview",
        f"repo string, snapshot_date timestamp, load_id bigint, {counters_ddl}",
    )
    return LiveTable(warehouse, table, latest_row_sql("repo"))


def stream_latest_overview(landing: str, warehouse: Warehouse) -> DataFrame:
    """Upsert and return each repository's latest counters. A late-arriving snapshot never replaces a newer one."""
    mart = latest_overview_table(warehouse)
    snapshots = read_landing_stream(
        warehouse.spark, landing, "repo_overview"
    ).selectExpr("repo", "snapshot_date", "_load_id AS load_id", *OVERVIEW_COUNTERS)
    writer = last_per_key(
        snapshots, ["repo"], ["snapshot_date", "load_id"]
    ).writeStream.outputMode("update")
    run_available_now(writer.foreachBatch(mart.update), warehouse, "latest_overview")
    return mart.publish()


def run_stream_star_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the stars in `folder` over three streaming runs and return the monthly star mart."""
    return replay_folder(spark, folder, stream_star_growth, "stargazers")


def run_stream_hourly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the stars, forks and commits in `folder` over three streaming runs and return the hourly counts."""
    return replay_folder(
        spark, folder, stream_hourly_activity, "stargazers", "forks", "commits"
    )


def run_stream_latest_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the snapshots in `folder` over three streaming runs and return the latest counters."""
    return replay_folder(spark, folder, stream_latest_overview, "repo_overview")


def _sum_by_hour(df: DataFrame) -> DataFrame:
    return df.groupBy("repo", "hour_start").agg(
        *[F.sum(name).alias(name) for name in ("stars", "forks", "commits")]
    )
