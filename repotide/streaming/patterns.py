"""Streaming jobs that correlate events with earlier ones: deduplication, sessionization and star-to-fork joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from repotide.functions.calendar import (
    DAY,
    HOUR,
    MICROS,
    month_label,
    time_bucket_index,
)
from repotide.operators.joins import null_safe_join, union_all
from repotide.operators.sessions import with_session_start
from repotide.operators.windows import last_per_key
from repotide.session import map_concurrently, materialize
from repotide.sources.layouts import Layout
from repotide.sources.sinks import append_missing
from repotide.sources.tables import Table
from repotide.sources.warehouse import Warehouse
from repotide.streaming.live_tables import (
    BATCH_ID_COLUMN,
    LiveTable,
    append_once,
    latest_row_sql,
)
from repotide.streaming.replay import replay_folder
from repotide.streaming.runner import run_available_now, read_landing_stream

_DEVELOPER_KEY = ["repo", "author_id"]
_SESSION_KEY = [*_DEVELOPER_KEY, "session_start"]
_SLOT_KEY = [*_DEVELOPER_KEY, "slot"]

# Event history is partitioned by month and sorted by time, so a late event only requires scanning nearby days.
_MONTHLY_LAYOUT = Layout(("time",), month_of="time")


def stream_commit_dedup(landing: str, warehouse: Warehouse) -> DataFrame:
    """Append deduplicated commits, however late duplicates arrive, and return all commits written so far.

    Rows with a null author date are written to `audit/commits_without_date`.
    """
    commits = read_landing_stream(warehouse.spark, landing, "commits")
    outputs = {
        "marts/distinct_commits": commits.select("repo", "sha", "author_date")
        .dropna()
        .dropDuplicates(),
        "audit/commits_without_date": commits.filter("author_date IS NULL"),
    }

    def append_output(path: str) -> DataFrame:
        target_path = f"{warehouse.root}/{path}"
        run_available_now(
            outputs[path].writeStream.format("parquet").option("path", target_path),
            warehouse,
            path,
        )
        return warehouse.spark.read.schema(outputs[path].schema).parquet(target_path)

    distinct_commits, _ = map_concurrently(warehouse.spark, append_output, outputs)
    return distinct_commits


def commit_sessions_table(warehouse: Warehouse) -> LiveTable:
    """Return the live table of developer sessions. A row with zero commits is a tombstone for a merged session."""
    schema = "repo string, author_id bigint, session_start timestamp, session_end timestamp, n_commits bigint"
    layout = Layout(("session_start",), clustered=True)
    table = warehouse.mart(
        "commit_sessions", f"{schema}, {BATCH_ID_COLUMN} bigint", layout
    )
    return LiveTable(
        warehouse,
        table,
        f"SELECT * FROM ({latest_row_sql(*_SESSION_KEY)}) WHERE n_commits > 0",
    )


def stream_commit_sessions(
    landing: str, warehouse: Warehouse, gap_seconds: int = HOUR
) -> DataFrame:
    """Incrementally sessionize each developer's commits and return the current sessions.

    A late commit can merge two sessions, and sessions count distinct commits, so each micro-batch reopens the
    affected sessions and recomputes them from the commit history. Lookups use time buckets (`slot`) of
    `gap_seconds`: all of a developer's commits in one bucket belong to the same session.
    """
    sessions = commit_sessions_table(warehouse)
    history = warehouse.mart("commit_sessions_events", layout=_MONTHLY_LAYOUT)
    gap = _duration_interval(gap_seconds)
    slot = time_bucket_index("time", gap_seconds).alias("slot")

    def explode_slots(df: DataFrame, margin: int) -> DataFrame:
        first_slot, last_slot = (
            time_bucket_index(column, gap_seconds)
            for column in ("session_start", "session_end")
        )
        return df.withColumn(
            "slot", F.explode(F.sequence(first_slot - margin, last_slot + margin))
        )

    def process_batch(commits: DataFrame, batch_id: int) -> None:
        new_slots = append_once(history, commits, batch_id).groupBy(
            *_DEVELOPER_KEY, slot
        )
        new_slots = materialize(
            new_slots.agg(F.min("time").alias("first"), F.max("time").alias("last"))
        )
        day_ranges = _get_day_ranges(new_slots, gap_seconds, margin=1)
        candidates = sessions.read(
            lambda changes: changes.filter(
                _overlaps_day_ranges(day_ranges, "session_start", "session_end")
            )
        )
        within_gap = (F.col("last") >= F.col("session_start") - gap) & (
            F.col("first") <= F.col("session_end") + gap
        )
        matched_sessions = null_safe_join(
            explode_slots(candidates, margin=1), new_slots, _SLOT_KEY
        ).filter(within_gap)
        reopened_sessions = materialize(
            matched_sessions.select(*_SESSION_KEY, "session_end").distinct()
        )

        affected_slots = union_all(
            [new_slots, explode_slots(reopened_sessions, margin=0)]
        ).select(*_SLOT_KEY)
        stored_commits = _read_day_ranges(
            history, _get_day_ranges(affected_slots, gap_seconds, margin=0)
        )
        affected_commits = null_safe_join(
            stored_commits.select("*", slot), affected_slots, _SLOT_KEY, "left_semi"
        )
        recomputed = (
            with_session_start(affected_commits, "time", gap_seconds, _DEVELOPER_KEY)
            .groupBy(*_SESSION_KEY)
            .agg(
                F.max("time").alias("session_end"),
                F.count_distinct("sha").alias("n_commits"),
            )
        )
        tombstones = reopened_sessions.selectExpr(
            *_SESSION_KEY, "session_end", "0 AS n_commits"
        )
        sessions.update(
            last_per_key(
                recomputed.unionByName(tombstones), _SESSION_KEY, ["n_commits"]
            ),
            batch_id,
        )

    commits = read_landing_stream(warehouse.spark, landing, "commits")
    stream = commits.selectExpr(*_DEVELOPER_KEY, "sha", "author_date AS time").dropna()
    run_available_now(
        stream.writeStream.foreachBatch(process_batch), warehouse, "commit_sessions"
    )
    return sessions.publish()


def stream_star_to_fork(
    landing: str, warehouse: Warehouse, within_seconds: int = DAY
) -> DataFrame:
    """Match stars to the user's forks in the next `within_seconds`, append new matches, and return all matches."""
    schema = "repo string, user_id bigint, starred_at timestamp, fork_id bigint, created_at timestamp"
    matches = warehouse.mart("star_to_fork", schema, Layout(("created_at",)))
    history = warehouse.mart("star_to_fork_events", layout=_MONTHLY_LAYOUT)

    def process_batch(events: DataFrame, batch_id: int) -> None:
        new_events = append_once(history, events, batch_id)
        day_ranges = _get_day_ranges(
            new_events.select(time_bucket_index("time", within_seconds).alias("slot")),
            within_seconds,
            margin=1,
        )
        candidates = _read_day_ranges(history, day_ranges)
        batch_matches = _join_stars_to_forks(
            new_events, candidates, within_seconds
        ).union(_join_stars_to_forks(candidates, new_events, within_seconds))
        append_missing(
            matches,
            batch_matches.distinct(),
            batch_matches.columns,
            among=_overlaps_day_ranges(day_ranges, "created_at", "created_at"),
        )

    stars, forks = (
        read_landing_stream(warehouse.spark, landing, name)
        for name in ("stargazers", "forks")
    )
    stream = union_all(
        [
            stars.selectExpr("repo", "user_id", "starred_at AS time").dropna(),
            forks.selectExpr(
                "repo", "owner__id AS user_id", "created_at AS time", "id AS fork_id"
            ).dropna(),
        ]
    )
    run_available_now(
        stream.writeStream.foreachBatch(process_batch), warehouse, "star_to_fork"
    )
    return matches.read()


def run_stream_commit_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Replay a folder's commit log in three runs and return the deduplicated commits."""
    return replay_folder(spark, folder, stream_commit_dedup, "commits")


def run_stream_commit_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Replay a folder's commit log in three runs and return the developer sessions."""
    return replay_folder(spark, folder, stream_commit_sessions, "commits")


def run_stream_star_to_fork(spark: SparkSession, folder: str) -> DataFrame:
    """Replay a folder's stars and forks in three runs and return the star-to-fork matches."""
    return replay_folder(spark, folder, stream_star_to_fork, "stargazers", "forks")


def _duration_interval(seconds: int) -> Column:
    """Return a fixed-duration interval. A day-time interval would be affected by DST in the session time zone."""
    return F.make_interval(secs=F.lit(seconds))


def _get_day_ranges(df: DataFrame, slot_seconds: int, margin: int) -> list[Row]:
    """Collect the `first` and `last` epoch day per `month` within `margin` slots of any row's `slot`."""
    first_day, last_day = (
        F.floor((F.col("slot") + offset) * slot_seconds / DAY)
        for offset in (-margin, margin + 1)
    )
    days = df.select(F.explode(F.sequence(first_day, last_day)).alias("day"))
    days_by_month = days.groupBy(
        month_label(F.date_from_unix_date(F.col("day").cast("int"))).alias("month")
    )
    return days_by_month.agg(
        F.min("day").alias("first"), F.max("day").alias("last")
    ).collect()


def _overlaps_day_ranges(day_ranges: list[Row], start_col: str, end_col: str) -> Column:
    """Build a filter for intervals that overlap any day range. Literal bounds allow predicate pushdown."""
    predicates = [
        f"{end_col} >= timestamp_seconds({day_range.first * DAY}L) AND {start_col} < timestamp_seconds({(day_range.last + 1) * DAY}L)"
        for day_range in day_ranges
    ]
    return F.expr(" OR ".join(predicates) or "false")


def _read_day_ranges(history: Table, day_ranges: list[Row]) -> DataFrame:
    months = {day_range.month for day_range in day_ranges}
    return history.read(
        parts=[part for part in history.parts() if part.division in months]
    ).filter(_overlaps_day_ranges(day_ranges, "time", "time"))


def _join_stars_to_forks(
    left_events: DataFrame, right_events: DataFrame, within_seconds: int
) -> DataFrame:
    """Join stars in `left_events` to forks in `right_events` created up to `within_seconds` later.

    Including the time bucket in the join key reduces skew from very active accounts and limits each
    fork's candidate stars to two buckets.
    """
    bucket = time_bucket_index("time", within_seconds)
    stars = (
        left_events.filter("fork_id IS NULL")
        .drop("fork_id")
        .withColumn("bucket", bucket)
    )
    forks = right_events.filter("fork_id IS NOT NULL").distinct()
    bucketed_forks = forks.withColumn("bucket", F.explode(F.array(bucket - 1, bucket)))
    return (
        stars.withColumnRenamed("time", "starred_at")
        .join(
            bucketed_forks.withColumnRenamed("time", "created_at"),
            ["repo", "user_id", "bucket"],
        )
        .filter(
            f"unix_micros(created_at) - unix_micros(starred_at) BETWEEN 0 AND {within_seconds * MICROS}"
        )
        .select("repo", "user_id", "starred_at", "fork_id", "created_at")
    )
