"""Sparse bitmap sets: each `word` packs 64 members into `bits`, and empty words are omitted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repotide.operators.joins import null_safe_join
from repotide.operators.windows import SortOrder, with_global_row_number
from repotide.session import materialize

# A block holds 256 words, so its bitmap takes at most 4 KB.
_BLOCK_BITS = 14


def with_bit_position(members: DataFrame, order: SortOrder) -> DataFrame:
    """Assign each row a `block`, `word` and `bit`. Adjacent rows in `order`, which must have no ties, share words."""
    numbered = with_global_row_number(members, order, "_number")
    position_exprs = [
        f"_number >> {_BLOCK_BITS} AS block",
        "_number >> 6 AS word",
        "1L << int(_number & 63) AS bit",
    ]
    return materialize(numbered.selectExpr("*", *position_exprs).drop("_number"))


def build_bitmaps(df: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate the output of `with_bit_position` into a sorted `words` array per group."""
    words = df.groupBy(*group_cols, "word").agg(F.bit_or("bit").alias("bits"))
    return words.groupBy(*group_cols).agg(
        F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("words")
    )


def group_identical_sets(
    memberships: DataFrame, owner_col: str, member_col: str
) -> DataFrame:
    """Label each owner with its equivalence `class`: the smallest owner with an identical member set.

    Sets are compared as whole bitmaps, which works best with few distinct members, such as the hubs of a graph.
    """
    bit_positions = with_bit_position(
        memberships.select(member_col).distinct(), [member_col]
    )
    bitmaps = materialize(
        build_bitmaps(
            null_safe_join(
                memberships.select(owner_col, member_col), bit_positions, [member_col]
            ),
            owner_col,
        )
    )
    return null_safe_join(
        bitmaps,
        bitmaps.groupBy("words").agg(F.min(owner_col).alias("class")),
        ["words"],
    ).drop("words")
