"""Build slowly changing dimension (SCD Type 2) history from a series of snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repotide.functions.calendar import DAY, time_bucket_index
from repotide.operators.joins import null_safe_join
from repotide.operators.windows import with_running_total
from repotide.session import checkpoint


def build_scd2_history(
    snapshots: DataFrame,
    time_col: str,
    tiebreak_col: str,
    tracked_cols: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per run of snapshots with equal `tracked_cols`. Reverting to earlier values starts a new run.

    Each row has a 1-based `version`, `valid_from`, `valid_to` (null for the current version) and `n_snapshots`.
    Runs are detected within each day and then merged across days, so no task has to sort an entire group.
    """
    day_keys = [*group_cols, "_day"]
    state = F.struct(*tracked_cols)
    changed = ~state.eqNullSafe(
        F.lag(state).over(Window.partitionBy(*day_keys).orderBy(time_col, tiebreak_col))
    )
    flagged = snapshots.withColumn("_day", time_bucket_index(time_col, DAY)).withColumn(
        "changed", changed.cast("int")
    )
    runs = checkpoint(
        with_running_total(
            flagged, "changed", [time_col, tiebreak_col], "nth", day_keys
        )
        .groupBy(*day_keys, "nth", *tracked_cols)
        .agg(F.min(time_col).alias("valid_from"), F.count("*").alias("n_snapshots"))
    )

    daily_summary = runs.groupBy(*day_keys).agg(
        F.min_by(state, "nth").alias("opening"),
        F.max_by(state, "nth").alias("closing"),
        F.count("*").alias("n"),
    )
    continues_run = F.col("opening").eqNullSafe(
        F.lag("closing").over(Window.partitionBy(*group_cols).orderBy("_day"))
    )
    version_counts = with_running_total(
        daily_summary.withColumn("new", F.col("n") - continues_run.cast("int")),
        "new",
        ["_day"],
        "begun",
        group_cols,
    )
    versions = (
        null_safe_join(
            runs, version_counts.selectExpr(*day_keys, "begun - n AS offset"), day_keys
        )
        .groupBy(*group_cols, F.expr("offset + nth AS version"), *tracked_cols)
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.sum("n_snapshots").alias("n_snapshots"),
        )
    )
    end_times = versions.selectExpr(
        *group_cols, "version - 1 AS version", "valid_from AS valid_to"
    )
    history = versions.join(end_times, [*group_cols, "version"], "left")
    return history.select(
        *group_cols, "version", "valid_from", "valid_to", *tracked_cols, "n_snapshots"
    )
