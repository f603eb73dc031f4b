"""Sessionize events within each group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repotide.functions.calendar import MICROS, time_bucket_index
from repotide.operators.joins import null_safe_join


def with_session_start(
    events: DataFrame, time_col: str, gap_seconds: int, by: Sequence[str]
) -> DataFrame:
    """Add `session_start`. A new session starts after more than `gap_seconds` of inactivity.

    Events in the same `gap_seconds`-wide time bucket always share a session, so sessions are computed over
    buckets. The window processes at most one row per bucket, regardless of a group's event count.
    """
    bucketed = events.withColumn("_bucket", time_bucket_index(time_col, gap_seconds))
    buckets = bucketed.groupBy(*by, "_bucket").agg(
        F.min(time_col).alias("first"), F.max(time_col).alias("last")
    )
    window = Window.partitionBy(*by).orderBy("_bucket")
    idle_micros = F.unix_micros("first") - F.unix_micros(F.lag("last").over(window))
    boundaries = buckets.withColumn(
        "opens",
        F.when(idle_micros <= gap_seconds * MICROS, None).otherwise(F.col("first")),
    )
    session_starts = boundaries.select(
        *by, "_bucket", F.max("opens").over(window).alias("session_start")
    )
    return null_safe_join(bucketed, session_starts, [*by, "_bucket"]).drop("_bucket")
