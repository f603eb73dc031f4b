"""Bloom filters that avoid shuffling wide rows in joins where few rows match."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repotide.functions.identifiers import quoted
from repotide.operators.joins import null_safe_join

# Cap the filter at 2 ** 21 64-bit cells (16 MB), which gives a 2% false positive rate at 16 million keys.
_MAX_CELL_BITS = 21
_BITS_PER_KEY = 4


def might_match(keys: DataFrame, on: Sequence[str]) -> Column:
    """Build a Bloom filter predicate that is true for every row matching `keys` on the join keys `on`.

    The filter size is capped, so the false positive rate grows with the key count; always follow it with an exact
    join. Nulls compare equal, column types must match on both sides, and `keys` is scanned twice.
    """
    n_cells = 1 << min((keys.count() // 2).bit_length(), _MAX_CELL_BITS)
    hash_sql = f"xxhash64({', '.join(map(quoted, on))})"
    cell = F.expr(f"pmod({hash_sql} >> {6 * _BITS_PER_KEY}, {n_cells})")
    mask = F.expr(
        " | ".join(
            f"(1L << int(({hash_sql} >> {6 * bit}) & 63))"
            for bit in range(_BITS_PER_KEY)
        )
    )

    empty_cells = keys.sparkSession.range(n_cells).selectExpr(
        "id AS cell", "0L AS bits"
    )
    cells = (
        empty_cells.union(keys.select(cell, mask))
        .groupBy("cell")
        .agg(F.bit_or("bits").alias("bits"))
    )
    ordered_bits = F.sort_array(F.collect_list(F.struct("cell", "bits")))["bits"]
    chunks = (
        cells.groupBy(F.shiftright("cell", 12)).agg(ordered_bits).toDF("cell", "bits")
    )
    return (
        F.get(
            chunks.agg(F.flatten(ordered_bits)).scalar(), cell.cast("int")
        ).bitwiseAND(mask)
        == mask
    )


def bloom_prefilter(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Filter out most rows of `df` that have no match in the materialized table `keys`.

    This is a no-op if `keys` is small enough to broadcast, as the join then drops those rows before any shuffle.
    """
    return df if _can_broadcast(keys) else df.filter(might_match(keys, on))


def bloom_join(
    df: DataFrame, other: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run `null_safe_join` against a materialized table of any size, keeping most unmatched rows out of the shuffle.

    Use this when few rows of `df` match. `left` and `left_anti` joins keep unmatched rows by scanning `df` twice.
    """
    if how in ("inner", "left_semi") or _can_broadcast(other):
        return null_safe_join(bloom_prefilter(df, other, on), other, on, how)
    is_candidate = might_match(other, on)
    return null_safe_join(df.filter(is_candidate), other, on, how).unionByName(
        df.filter(~is_candidate), allowMissingColumns=True
    )


def _can_broadcast(df: DataFrame) -> bool:
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return size_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
