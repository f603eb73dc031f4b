"""Running totals, ranking and deduplication within groups, without requiring a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repotide.functions.identifiers import quoted
from repotide.session import materialize

SortOrder = Sequence[Column | str]


def with_running_total(
    df: DataFrame,
    value_col: str,
    order_by: SortOrder,
    output_col: str,
    by: Sequence[str] = (),
    block: Column | None = None,
) -> DataFrame:
    """Add the row-by-row running total of `value_col` within each group as `output_col`.

    Without `block`, each group is sorted in a single task, which suits groups with one row per calendar period.
    For arbitrarily large groups, pass `block`: a coarse partition key that is non-decreasing in `order_by`,
    such as the date of a timestamp. Each block is then summed independently, starting from an extra offset
    row that holds the total of the preceding blocks.
    """
    if block is None:
        window = (
            Window.partitionBy(*by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return df.withColumn(output_col, F.sum(value_col).over(window))

    blocked_df = df.withColumn("_block", block)
    preceding_blocks = (
        Window.partitionBy(*by)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = (
        blocked_df.groupBy(*by, "_block")
        .agg(F.sum(value_col).alias(value_col))
        .withColumns(
            {value_col: F.sum(value_col).over(preceding_blocks), "_own": F.lit(False)}
        )
    )
    combined_df = blocked_df.withColumn("_own", F.lit(True)).unionByName(
        block_offsets, allowMissingColumns=True
    )
    totals = with_running_total(
        combined_df, value_col, ["_own", *order_by], output_col, [*by, "_block"]
    )
    return totals.filter("_own").drop("_block", "_own")


def with_row_number(
    df: DataFrame,
    order_by: SortOrder,
    block: Column,
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number within each group as `output_col`. See `with_running_total` for `block`."""
    return with_running_total(
        df.withColumn(output_col, F.lit(1).cast("bigint")),
        output_col,
        order_by,
        output_col,
        by,
        block,
    )


def with_ordered_id(df: DataFrame, order_by: SortOrder, output_col: str) -> DataFrame:
    """Materialize `df` with a non-consecutive 64-bit id that increases with `order_by`, which must have no ties."""
    return materialize(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )


def with_global_row_number(
    df: DataFrame, order_by: SortOrder, output_col: str
) -> DataFrame:
    """Add a 1-based row number across the whole table as `output_col`. `order_by` must have no ties."""
    return with_row_number(
        with_ordered_id(df, order_by, "_id"),
        ["_id"],
        F.shiftright("_id", 20),
        output_col,
    ).drop("_id")


def magnitude_block(amount: Column | str) -> Column:
    """Return a non-decreasing, log-scale block key for a positive 64-bit amount, with under 4,100 distinct values."""
    return F.floor(F.log2(amount) * 64)


def top_k(
    df: DataFrame,
    k: int,
    by: Sequence[str],
    order_by: SortOrder,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first `k` rows of each group, numbered from 1 in `rank_col`.

    Spark applies the limit in every map task before the shuffle, which reduces the data shuffled for hot keys.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= k).withColumn(
        rank_col, F.col(rank_col).cast("bigint")
    )


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Deduplicate by key, keeping the first row in sort order. Nulls sort first, and null keys compare equal."""
    return _select_row_per_key(
        df, key_cols, F.min_by(_non_key_struct(df, key_cols), F.struct(*order_by))
    )


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Deduplicate by key, keeping the last row in sort order. Nulls sort first, and null keys compare equal."""
    return _select_row_per_key(
        df, key_cols, F.max_by(_non_key_struct(df, key_cols), F.struct(*order_by))
    )


def _non_key_struct(df: DataFrame, key_cols: Sequence[str]) -> Column:
    return F.struct(*[quoted(name) for name in df.columns if name not in key_cols])


def _select_row_per_key(
    df: DataFrame, key_cols: Sequence[str], agg_expr: Column
) -> DataFrame:
    return (
        df.groupBy(*key_cols)
        .agg(agg_expr.alias("_picked"))
        .select(*key_cols, "_picked.*")
    )
