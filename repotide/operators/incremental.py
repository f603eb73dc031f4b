"""Cursor-based incremental loading, with one cursor per group.

Cursors are derived from the target table, so there is no separate state to keep in sync.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repotide.operators.joins import null_safe_join
from repotide.operators.windows import SortOrder, first_per_key


def get_saved_cursors(
    target: DataFrame, time_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Return each group's `saved_cursor`: its maximum `time_col` in the target, or null if it has none."""
    return target.groupBy(*group_cols).agg(F.max(time_col).alias("saved_cursor"))


def with_cursor(
    batch: DataFrame,
    cursors: DataFrame,
    initial_cursor: datetime,
    group_cols: Sequence[str],
) -> DataFrame:
    """Add the group's `saved_cursor` to each row of a batch, defaulting to `initial_cursor`."""
    joined = null_safe_join(batch, cursors, group_cols, "left")
    return joined.withColumn(
        "saved_cursor", F.coalesce("saved_cursor", F.lit(initial_cursor))
    )


def filter_by_cursor(
    batch: DataFrame,
    cursors: DataFrame,
    time_col: str,
    initial_cursor: datetime,
    group_cols: Sequence[str],
) -> DataFrame:
    """Return the rows of a batch that are at or after their group's cursor."""
    df = with_cursor(batch, cursors, initial_cursor, group_cols)
    return df.filter(F.col(time_col) >= F.col("saved_cursor")).drop("saved_cursor")


def advance_cursors(
    batches: DataFrame,
    cursors: DataFrame,
    initial_cursor: datetime,
    group_cols: Sequence[str],
) -> DataFrame:
    """Compute the cursors for multiple batches as if they were loaded sequentially.

    `batches` has one row per group and `load_id`, with the batch's latest timestamp in `newest`. A batch always
    advances the cursor to that timestamp if it is later, so a running maximum gives each batch's starting
    `cursor` and its `cursor_after`. This allows any number of missed runs to be backfilled in one pass.
    """
    prior_loads_window = (
        Window.partitionBy(*group_cols)
        .orderBy("load_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        with_cursor(batches, cursors, initial_cursor, group_cols)
        .withColumn(
            "cursor",
            F.greatest("saved_cursor", F.max("newest").over(prior_loads_window)),
        )
        .withColumn("cursor_after", F.greatest("cursor", "newest"))
    )


def get_boundary_candidates(
    target: DataFrame, time_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Return the rows with the maximum `time_col` per group and input partition, a superset of `get_boundary_rows`.

    Spark drops the other rows before the shuffle. Partitions are ranked separately to avoid skew when many rows tie.
    """
    latest_first_window = Window.partitionBy(*group_cols, "_split").orderBy(
        F.desc(time_col)
    )
    timestamped = target.filter(F.col(time_col).isNotNull()).withColumn(
        "_split", F.spark_partition_id()
    )
    return (
        timestamped.withColumn("_rank", F.rank().over(latest_first_window))
        .filter("_rank = 1")
        .drop("_split", "_rank")
    )


def get_boundary_rows(
    target: DataFrame, cursors: DataFrame, time_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Return the distinct target rows at their group's `saved_cursor`, the only rows a filtered batch can duplicate."""
    watermarks = cursors.select(*group_cols, F.col("saved_cursor").alias(time_col))
    return null_safe_join(
        target, watermarks, [*group_cols, time_col], "left_semi"
    ).distinct()


def deduplicate_at_boundary(
    batch: DataFrame, boundary: DataFrame, key_cols: Sequence[str], order: SortOrder
) -> DataFrame:
    """Keep the first batch row per key, excluding keys already in `boundary`. Nulls compare equal."""
    return null_safe_join(
        first_per_key(batch, key_cols, order),
        boundary.select(*key_cols),
        key_cols,
        "left_anti",
    )
