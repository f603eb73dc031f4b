"""Time series with one row per group and calendar period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repotide.functions.calendar import period_start
from repotide.operators.windows import with_running_total


def count_by_period(
    events: DataFrame, time_col: str, count_col: str, grain: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count non-null `count_col` values as `total` for each non-empty `period`, identified by its start date.

    Rows with a null timestamp are grouped into a single null period.
    """
    periods = events.groupBy(*by, period_start(time_col, grain).alias("period"))
    return periods.agg(F.count(count_col).alias("total"))


def period_growth(
    events: DataFrame, time_col: str, count_col: str, grain: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return `count_by_period` with a `cumulative` running total. The null period sorts first.

    Events are aggregated before the shuffle, so the window processes one row per period regardless of event volume.
    """
    return with_running_total(
        count_by_period(events, time_col, count_col, grain, by),
        "total",
        ["period"],
        "cumulative",
        by,
    )


def fill_gaps(
    series: DataFrame, period_col: str, grain: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add missing periods between each group's first and last, filling the value columns with 0."""
    step = F.expr(f"INTERVAL 1 {grain}")
    next_period = F.lead(period_col).over(Window.partitionBy(*by).orderBy(period_col))
    exploded = series.withColumn(
        "_until", F.coalesce((next_period - step).cast("date"), period_col)
    ).withColumn("_period", F.explode(F.sequence(period_col, "_until", step)))
    is_observed = F.col("_period") == F.col(period_col)
    value_cols = [name for name in series.columns if name not in (*by, period_col)]
    return exploded.select(
        *by,
        F.col("_period").alias(period_col),
        *[
            F.when(is_observed, F.col(name)).otherwise(0).alias(name)
            for name in value_cols
        ],
    )


def trailing_sum(
    value_col: str,
    date_col: str,
    start_offset: int,
    end_offset: int,
    by: Sequence[str] = (),
) -> Column:
    """Sum `value_col` over a daily series, from `start_offset` to `end_offset` calendar days relative to each row."""
    window = (
        Window.partitionBy(*by)
        .orderBy(F.unix_date(date_col))
        .rangeBetween(start_offset, end_offset)
    )
    return F.coalesce(F.sum(value_col).over(window), F.lit(0))
