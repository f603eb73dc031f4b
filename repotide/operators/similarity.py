"""Jaccard similarity between sets represented as (`set`, `member`) rows.

Enumerating all pairs of sets that share a high-frequency member produces a quadratic number of rows. Both
searches enumerate pairs only within groups of bounded size, and use a separate exact method for larger groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repotide.operators.bitmaps import group_identical_sets
from repotide.operators.joins import null_safe_join, union_all
from repotide.operators.windows import (
    with_ordered_id,
    top_k,
    with_global_row_number,
    with_row_number,
)
from repotide.session import materialize

# Maximum number of sets per LSH bucket and per member, respectively, for direct pair enumeration.
MAX_PAIRED_GROUP = 512
MAX_PAIRED_SETS = 128

# MinHash LSH bands of two hashes each. A pair with similarity 0.5 matches in at least two bands 99.9% of the time.
_NUM_BANDS = 32
_MIN_MATCHING_BANDS = 2


def find_nearest_sets(
    memberships: DataFrame,
    k: int,
    max_group_size: int = MAX_PAIRED_SETS,
    tile_side: int = 2048,
) -> DataFrame:
    """Return the exact `k` nearest neighbours of each `set` as `place`, `other`, `shared` and `similarity`.

    Ties are broken by ascending `other`, and duplicate rows are ignored. Members of more than `max_group_size` sets
    are heavy: their overlaps are counted in `tile_side` x `tile_side` matrix tiles. Neither setting affects the result.
    """
    distinct_memberships = memberships.select("set", "member").distinct()
    sets = with_ordered_id(
        distinct_memberships.groupBy("set").agg(F.count("*").alias("size_a")),
        ["set"],
        "a",
    )
    degrees = (
        distinct_memberships.groupBy("member")
        .agg(F.count("*").alias("degree"))
        .filter("degree > 1")
    )
    entries = materialize(
        null_safe_join(
            null_safe_join(distinct_memberships, sets, ["set"]).drop("set"),
            degrees,
            ["member"],
        )
    )

    light_entries = entries.filter(F.col("degree") <= max_group_size)
    undirected_pairs = _pairs_within_groups(
        light_entries, ["member"], F.struct("a", "size_a")
    ).selectExpr("a.*", "b.*")
    pairs = (
        undirected_pairs.toDF("a", "size_a", "b", "size_b")
        .groupBy("a", "size_a", "b", "size_b")
        .agg(F.count("*").alias("shared"))
        .selectExpr(
            "stack(2, a, size_a, b, size_b, b, size_b, a, size_a) AS (a, size_a, b, size_b)",
            "shared",
        )
    )
    heavy_entries = entries.filter(F.col("degree") > max_group_size)
    if not heavy_entries.isEmpty():
        pairs = _with_heavy_members(materialize(pairs), heavy_entries, k, tile_side)

    top_pairs = top_k(
        pairs.withColumn("similarity", _jaccard("shared")),
        k,
        ["a"],
        [F.desc("similarity"), "b"],
    )
    neighbours = null_safe_join(
        null_safe_join(top_pairs, sets.select("a", "set"), ["a"]),
        sets.selectExpr("a AS b", "set AS other"),
        ["b"],
    )
    return neighbours.select("set", "place", "other", "shared", "similarity")


def find_similar_sets(
    memberships: DataFrame, threshold: float, max_group_size: int = MAX_PAIRED_GROUP
) -> DataFrame:
    """Return pairs `a` < `b` with a similarity of at least `threshold`, which should be 0.5 or more.

    Candidates come from compact MinHash signatures, so a few pairs may be missed. `shared` and `similarity` are exact.
    """
    hashes = [
        F.expr(f"min(xxhash64({seed}, member)) AS hash{seed}")
        for seed in range(2 * _NUM_BANDS)
    ]
    bands = ", ".join(
        f"xxhash64({band}, hash{2 * band}, hash{2 * band + 1})"
        for band in range(_NUM_BANDS)
    )
    buckets = (
        memberships.groupBy("set")
        .agg(*hashes)
        .selectExpr("set", f"explode(array({bands})) AS bucket")
    )
    shared_buckets = materialize(
        null_safe_join(
            buckets, buckets.groupBy("bucket").count().filter("count > 1"), ["bucket"]
        )
    )

    band_matches = _pairs_within_groups(
        shared_buckets.filter(F.col("count") <= max_group_size),
        ["bucket"],
        F.col("set"),
    )
    candidates = (
        band_matches.groupBy("a", "b")
        .count()
        .filter(F.col("count") >= _MIN_MATCHING_BANDS)
        .drop("count")
    )
    hot_bucket_sets = shared_buckets.filter(F.col("count") > max_group_size).select(
        "set"
    )
    if not hot_bucket_sets.isEmpty():
        candidates = candidates.union(
            _prefix_filter_candidates(
                _get_set_memberships(memberships, hot_bucket_sets), threshold
            )
        ).distinct()

    candidates = materialize(candidates)
    candidate_memberships = _get_set_memberships(
        memberships, candidates.selectExpr("explode(array(a, b)) AS set")
    )
    sizes = candidate_memberships.groupBy("set").count()
    pairs_with_sizes = null_safe_join(
        null_safe_join(candidates, sizes.toDF("a", "size_a"), ["a"]),
        sizes.toDF("b", "size_b"),
        ["b"],
    )
    size_filtered_pairs = pairs_with_sizes.filter(
        _jaccard("least(size_a, size_b)") >= threshold
    )
    return (
        _join_common_members(
            size_filtered_pairs, candidate_memberships, "size_a <= size_b"
        )
        .groupBy(*size_filtered_pairs.columns)
        .agg(F.count("*").alias("shared"))
        .select("a", "b", "shared", _jaccard("shared").alias("similarity"))
        .filter(F.col("similarity") >= threshold)
    )


def _jaccard(overlap_sql: str) -> Column:
    return F.expr(f"({overlap_sql}) / (size_a + size_b - ({overlap_sql}))")


def _pairs_within_groups(
    df: DataFrame, group_cols: list[str], value: Column
) -> DataFrame:
    """Return all value pairs `a` < `b` within each group. The caller must bound the group size."""
    groups = df.groupBy(*group_cols).agg(
        F.sort_array(F.collect_list(value)).alias("values")
    )
    return groups.selectExpr(
        "values", "posexplode(values) AS (position, b)"
    ).selectExpr("explode(slice(values, 1, position)) AS a", "b")


def _get_set_memberships(memberships: DataFrame, sets: DataFrame) -> DataFrame:
    return materialize(
        null_safe_join(memberships, sets.distinct(), ["set"], "left_semi")
        .select("set", "member")
        .distinct()
    )


def _join_common_members(
    pairs: DataFrame, memberships: DataFrame, a_is_smaller: str
) -> DataFrame:
    """Return one row per pair and shared member, by looking up the smaller set's members in the larger set."""
    oriented_pairs = pairs.selectExpr(
        "*", f"IF({a_is_smaller}, a, b) AS set", f"IF({a_is_smaller}, b, a) AS larger"
    )
    smaller_set_members = null_safe_join(oriented_pairs, memberships, ["set"])
    return null_safe_join(
        smaller_set_members,
        memberships.toDF("larger", "member"),
        ["larger", "member"],
        "left_semi",
    ).select(*pairs.columns)


def _with_heavy_members(
    light_pairs: DataFrame, heavy_entries: DataFrame, k: int, tile_side: int
) -> DataFrame:
    """Return all candidate pairs for each set's top `k`, with heavy members included in `shared`.

    A candidate either shares a light member or ranks in the top `k` on heavy members alone. These partial counts give
    a lower bound on each set's k-th best similarity. Pairs that cannot reach it even with full heavy overlap are pruned.
    """
    pair_cols = ["a", "size_a", "b", "size_b"]
    combined_pairs = union_all(
        [
            light_pairs,
            _top_k_by_heavy_members(heavy_entries, k, tile_side).withColumnRenamed(
                "shared", "heavy"
            ),
        ]
    )
    agg_exprs = [
        F.expr("sum(coalesce(shared, heavy)) AS shared"),
        F.expr("count(heavy) > 0 AS whole"),
    ]
    known_overlaps = materialize(combined_pairs.groupBy(*pair_cols).agg(*agg_exprs))
    lower_bounds = top_k(
        known_overlaps.select("a", _jaccard("shared").alias("floor")),
        k,
        ["a"],
        [F.desc("floor")],
    )
    bounds = materialize(
        union_all(
            [
                lower_bounds.filter(F.col("place") == k),
                heavy_entries.select("a", "member"),
            ]
        )
        .groupBy("a")
        .agg(
            F.coalesce(F.max("floor"), F.lit(0.0)).alias("floor"),
            F.count("member").alias("heavy_a"),
        )
    )
    bounds_b = bounds.selectExpr("a AS b", "heavy_a AS heavy_b")
    pairs_with_bounds = null_safe_join(
        null_safe_join(known_overlaps, bounds, ["a"], "left"), bounds_b, ["b"], "left"
    ).fillna(0)
    upper_bound = _jaccard("shared + IF(whole, 0, least(heavy_a, heavy_b))")
    candidates = materialize(pairs_with_bounds.filter(upper_bound >= F.col("floor")))
    heavy_memberships = heavy_entries.selectExpr("a AS set", "member")
    uncounted_matches = _join_common_members(
        candidates.filter("NOT whole"), heavy_memberships, "heavy_a <= heavy_b"
    )
    partial_counts = candidates.unionByName(
        uncounted_matches.withColumn("shared", F.lit(1))
    )
    return partial_counts.groupBy(*pair_cols).agg(F.sum("shared").alias("shared"))


def _top_k_by_heavy_members(
    heavy_entries: DataFrame, k: int, tile_side: int
) -> DataFrame:
    """Return at least the top `k` neighbours of each set, counting only heavy members in `shared`.

    Sets with the same size and heavy members are equivalent, so the first k + 1 of each equivalence class serve as
    its representatives. A member that appears in every set therefore adds almost no cost.
    """
    sizes = heavy_entries.select("a", "size_a").distinct()
    set_classes = materialize(
        sizes.join(group_identical_sets(heavy_entries, "a", "member"), "a")
    )
    class_cols = ["class", "size_a"]
    representatives = with_global_row_number(
        top_k(set_classes, k + 1, class_cols, ["a"]), [*class_cols, "a"], "number"
    )
    representatives = materialize(
        representatives.withColumn("block", F.expr(f"number DIV {tile_side}"))
    )
    entries = null_safe_join(
        heavy_entries.select("a", "member"), representatives, ["a"]
    )

    def group_into_blocks(df: DataFrame, side: str) -> DataFrame:
        sets = F.expr(
            f"collect_list(struct(number % {tile_side} AS slot, a AS id, size_a AS size)) AS {side}"
        )
        return df.groupBy("member", F.col("block").alias(f"{side}_block")).agg(sets)

    tiles = null_safe_join(
        group_into_blocks(entries.filter("place = 1"), "askers"),
        group_into_blocks(entries, "others"),
        ["member"],
    ).drop("member")
    top_pairs = top_k(
        _top_k_per_tile(tiles, k + 1, tile_side),
        k + 1,
        ["a"],
        [_jaccard("shared").desc(), "b"],
    )
    class_neighbours = top_pairs.join(representatives.select("a", "class"), "a").drop(
        "a", "place"
    )
    return (
        null_safe_join(set_classes, class_neighbours, class_cols)
        .filter("a != b")
        .drop("class")
    )


def _top_k_per_tile(tiles: DataFrame, k: int, tile_side: int) -> DataFrame:
    """Return the top `k` candidates (`others`) for each query set (`askers`) in each pair of blocks.

    Each input row lists one member's sets in both blocks. A task streams these rows and accumulates the tile's
    overlap counts in a matrix, so only the top pairs are emitted as rows.
    """
    columns = ["a", "size_a", "b", "size_b", "shared"]

    def search_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        overlaps = np.zeros((tile_side, tile_side), np.int32)
        ids, sizes = np.zeros((2, 2, tile_side), np.int64)
        for batch in batches:
            slots = []
            for side, set_lists in enumerate([batch["askers"], batch["others"]]):
                batch_slots, batch_ids, batch_sizes = (
                    values.to_numpy() for values in set_lists.flatten().flatten()
                )
                ids[side, batch_slots], sizes[side, batch_slots] = (
                    batch_ids,
                    batch_sizes,
                )
                slots.append(
                    np.split(
                        batch_slots,
                        np.cumsum(set_lists.value_lengths().to_numpy())[:-1],
                    )
                )
            for query_slots, candidate_slots in zip(*slots):
                overlaps[np.ix_(query_slots, candidate_slots)] += 1

        query_slots = np.flatnonzero(sizes[0])
        candidate_slots = np.flatnonzero(sizes[1])
        candidate_slots = candidate_slots[np.argsort(ids[1, candidate_slots])]
        shared = overlaps[np.ix_(query_slots, candidate_slots)]
        similarity = shared / (
            sizes[0, query_slots, None] + sizes[1, candidate_slots] - shared
        )
        for _ in range(k):
            row_idx = np.flatnonzero(similarity.max(axis=1))
            col_idx = similarity.argmax(axis=1)[row_idx]
            similarity[row_idx, col_idx] = 0
            a = query_slots[row_idx]
            b = candidate_slots[col_idx]
            result_arrays = [
                ids[0, a],
                sizes[0, a],
                ids[1, b],
                sizes[1, b],
                shared[row_idx, col_idx].astype(np.int64),
            ]
            yield pa.record_batch(result_arrays, names=columns)

    schema = ", ".join(f"{name} bigint" for name in columns)
    return tiles.groupBy("askers_block", "others_block").applyInArrow(
        search_tile, schema
    )


def _prefix_filter_candidates(memberships: DataFrame, threshold: float) -> DataFrame:
    """Return all pairs that could reach `threshold`, using prefix filtering (Xiao, Wang, Lin and Yu, 2008).

    With members sorted by ascending frequency, two sets that meet the threshold must have overlapping prefixes.
    High-frequency members sort last, so they only generate pairs for sets with few other members.
    """
    degrees = memberships.groupBy("member").agg(F.count("*").alias("degree"))
    sizes = memberships.groupBy("set").agg(F.count("*").alias("size"))
    salted = null_safe_join(memberships, degrees, ["member"]).withColumn(
        "salt", F.shiftright(F.xxhash64("member"), 54)
    )
    ranked = with_row_number(
        salted,
        ["degree", "salt", "member"],
        F.struct("degree", "salt"),
        "position",
        ["set"],
    )
    ranked_with_sizes = null_safe_join(ranked, sizes, ["set"])
    suffix_lengths = materialize(
        ranked_with_sizes.selectExpr(
            "member", "set", "size", "size - position + 1 AS rest"
        )
    )

    larger_prefixes = suffix_lengths.filter(F.expr("rest / size") >= threshold).toDF(
        "member", "a", "size_a", "rest_a"
    )
    smaller_prefixes = suffix_lengths.filter(
        F.expr("rest / (2 * size - rest)") >= threshold
    ).toDF("member", "b", "size_b", "rest_b")
    return (
        null_safe_join(larger_prefixes, smaller_prefixes, ["member"])
        .filter("size_b < size_a OR size_b = size_a AND b < a")
        .filter(_jaccard("least(rest_a, rest_b)") >= threshold)
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
    )
