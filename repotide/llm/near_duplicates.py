"""Cluster near-duplicate documents using MinHash LSH, sequential Bayesian pruning and exact verification.

Texts with identical shingle sets are first deduplicated into one node. Buckets are never expanded into all pairs:

1. Compare each member with its bucket's pivot, which connects a group of near duplicates at linear cost.
   A bucket whose members are all connected is resolved, since no further edge in it could change a cluster.
2. Drop nodes with too many unique signature values for any pair to pass the Bayesian test. This empties
   buckets whose members only have a passage in common.
3. Partition the remaining nodes into tiles of bounded size. Each tile compares its unconnected members and
   emits only edges.

Every candidate must pass the Bayesian test before sets are compared, and every edge is verified on full sets.
A Bloom filter excludes non-candidate texts from the shuffles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.llm.corpus import (
    KEY_TYPE,
    map_slices,
    materialize_to_storage,
    text_key,
    row_as_struct,
    text_or_empty,
)
from repotide.llm.minhash import MinHash
from repotide.operators.bloom import might_match
from repotide.operators.graph import connected_components
from repotide.operators.joins import null_safe_join
from repotide.sources.folders import read_with_inferred_schema

_CANDIDATE_SCHEMA = "node bigint, text string, signature array<int>"
_PAIR_SCHEMA = "a bigint, b bigint, component_a bigint, component_b bigint"
_EDGE_SCHEMA = "a bigint, b bigint"

# Bytes of text that count as one additional member when sizing a tile.
_MEMBER_BYTES = 16_384


def near_duplicate_classes(
    docs: DataFrame, minhash: MinHash = MinHash(), tile_side: int = 256
) -> DataFrame:
    """Assign each document to a near-duplicate cluster.

    Returns one row per input row with `doc_id`, `n_shingles`, `component_id` (the cluster's minimum id) and `kept`
    (whether the row has that id). Null texts and texts with no words never match. Rows with duplicate ids are
    clustered by their own texts. A null id is the minimum only if the cluster has no other id. `tile_side` bounds
    task memory and does not affect the result.
    """
    is_representative = (
        F.col("key.doc_id").eqNullSafe(F.col("first.doc_id")).alias("kept")
    )
    clusters = _assign_duplicate_classes(docs, minhash, tile_side)
    return clusters.select(
        "key.doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        is_representative,
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), tile_side: int = 256
) -> DataFrame:
    """Keep exactly one row with the minimum id from each `near_duplicate_classes` cluster, preserving all columns.

    Most rows are the sole representative of their cluster, and a Bloom filter lets them skip the shuffle.
    """
    key_counts = (
        _assign_duplicate_classes(docs, minhash, tile_side)
        .groupBy("key", F.expr("key = first AS kept"))
        .count()
    )
    duplicate_keys = materialize_to_storage(key_counts.filter("count > 1 OR NOT kept"))
    rows = docs.select(text_key(), row_as_struct())
    maybe_duplicate = might_match(duplicate_keys, ["key"])
    deduplicated = (
        rows.filter(maybe_duplicate).groupBy("key").agg(F.any_value("row").alias("row"))
    )
    return (
        deduplicated.join(duplicate_keys.filter("NOT kept"), "key", "left_anti")
        .union(rows.filter(~maybe_duplicate))
        .select("row.*")
    )


def _assign_duplicate_classes(
    docs: DataFrame, minhash: MinHash, tile_side: int
) -> DataFrame:
    """Return `key`, `n_shingles` and `first` (the cluster's minimum key) for every row."""
    texts = docs.select(text_key(), text_or_empty().alias("text"))
    schema = f"key {KEY_TYPE}, n_shingles bigint, digest binary, buckets array<bigint>"
    sketches = map_slices(texts, partial(_compute_sketches, minhash), schema)
    sketches = materialize_to_storage(
        sketches.withColumn("node", F.monotonically_increasing_id())
    )
    non_empty = sketches.filter("n_shingles > 0")
    min_key = F.min_by("key", F.struct(F.isnull("key.doc_id"), "key"))
    nodes = materialize_to_storage(
        non_empty.groupBy("digest").agg(
            F.min("node").alias("node"), min_key.alias("key")
        )
    )

    bucket_entries = non_empty.join(nodes, "node", "left_semi").select(
        F.explode("buckets").alias("bucket"), "node"
    )
    shared_buckets = bucket_entries.groupBy("bucket").count().filter("count > 1")
    bucket_entries = materialize_to_storage(
        null_safe_join(bucket_entries, shared_buckets, ["bucket"], "left_semi")
    )

    candidate_keys = materialize_to_storage(
        nodes.join(
            bucket_entries.select("node").distinct(), "node", "left_semi"
        ).select("key", "node")
    )
    candidates = (
        texts.filter(might_match(candidate_keys, ["key"]))
        .dropDuplicates(["key"])
        .join(candidate_keys, "key")
    )
    candidates = materialize_to_storage(
        map_slices(
            candidates.select("node", "text"),
            partial(_compute_signatures, minhash),
            _CANDIDATE_SCHEMA,
        )
    )

    labelled = nodes.join(
        _find_connected_components(bucket_entries, candidates, minhash, tile_side),
        "node",
        "left",
    )
    labelled = labelled.select(
        "digest", "key", F.coalesce("component", "node").alias("component")
    )
    representatives = null_safe_join(
        labelled,
        labelled.groupBy("component").agg(min_key.alias("first")),
        ["component"],
    )
    clustered = null_safe_join(
        non_empty, representatives.select("digest", "first"), ["digest"]
    ).select("key", "n_shingles", "first")
    return clustered.union(
        sketches.filter("n_shingles = 0").select("key", "n_shingles", "key")
    )


def _find_connected_components(
    bucket_entries: DataFrame, candidates: DataFrame, minhash: MinHash, tile_side: int
) -> DataFrame:
    """Return `node` and `component` for each candidate.

    Pivot comparisons repeat only while each iteration at least halves the remaining pairs.
    """
    labels = candidates.select("node", F.col("node").alias("component"))
    members = bucket_entries.withColumn("component", F.col("node"))
    prev_pair_count = math.inf
    while True:
        pivots = members.groupBy("bucket").agg(
            F.min("node"), F.min_by("component", "node")
        )
        non_pivots = null_safe_join(
            members, pivots.toDF("bucket", "a", "component_a"), ["bucket"]
        ).filter("node != a")
        pairs = non_pivots.selectExpr(
            "a", "node AS b", "component_a", "component AS component_b"
        )
        pairs = _join_pair_columns(
            pairs.filter("component_a != component_b").distinct(),
            candidates,
            "signature",
        )
        pairs_to_verify = _join_pair_columns(
            map_slices(pairs, partial(_prune_candidate_pairs, minhash), _PAIR_SCHEMA),
            candidates,
            "text",
        )
        labels = _merge_components(
            labels,
            map_slices(pairs_to_verify, partial(_verify_pairs, minhash), _EDGE_SCHEMA),
        )

        members = materialize_to_storage(
            _filter_unresolved_buckets(
                non_pivots.select("bucket", "node").join(labels, "node")
            )
        )
        n_members, pair_count = members.agg(
            F.count("*"), F.sum(F.col("n_minor").cast("double"))
        ).first()
        if not n_members:
            return labels
        if pair_count <= tile_side * n_members or pair_count > prev_pair_count / 2:
            break
        members = members.select("bucket", "node", "component")
        prev_pair_count = pair_count

    signatures = candidates.select("node", "signature").join(
        members.select("node").distinct(), "node", "left_semi"
    )
    members = members.select("bucket", "node", "component").join(
        _find_isolated_nodes(signatures, minhash), "node", "left_anti"
    )
    tiles = _build_tiles(
        _filter_unresolved_buckets(materialize_to_storage(members)),
        candidates,
        tile_side,
    )
    return _merge_components(
        labels, map_slices(tiles, partial(_find_tile_edges, minhash), _EDGE_SCHEMA)
    )


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Keep the members of buckets that span multiple components.

    Adds `major` (the bucket's largest component) and `n_minor` (the number of members outside it).
    """
    component_sizes = members.groupBy("bucket", "component").count()
    bucket_stats = component_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "component"))["component"].alias("major"),
        (F.sum("count") - F.max("count")).alias("n_minor"),
    )
    return null_safe_join(members, bucket_stats.filter("n_minor > 0"), ["bucket"])


def _find_isolated_nodes(signatures: DataFrame, minhash: MinHash) -> DataFrame:
    """Return nodes with so many unique signature values that all their pairs would be pruned."""
    values = signatures.select("node", F.posexplode("signature"))
    unique_values = (
        values.groupBy("pos", "col")
        .agg(F.count("*").alias("n"), F.min("node").alias("node"))
        .filter("n = 1")
    )
    return (
        unique_values.groupBy("node")
        .count()
        .filter(minhash.length - F.col("count") < minhash.least_matches[minhash.length])
    )


def _build_tiles(
    members: DataFrame, candidates: DataFrame, tile_side: int
) -> DataFrame:
    """Hash-partition each group of buckets into blocks and return one row of `members` per block pair.

    Buckets are grouped by `major` component, since those that share it have mostly the same members. Pairs with
    both blocks in that component are skipped. Long texts count as several members, which also bounds tile bytes.
    """
    nodes = materialize_to_storage(
        members.select("major", "node", "component").distinct().join(candidates, "node")
    )
    in_major = F.col("component") == F.col("major")
    weight = 1 + F.octet_length("text") / _MEMBER_BYTES
    n_blocks = [
        F.ceil(F.sum(F.when(condition, weight).otherwise(0)) / tile_side)
        for condition in (~in_major, in_major)
    ]
    nodes = null_safe_join(
        nodes,
        nodes.groupBy("major").agg(*n_blocks).toDF("major", "n_minor", "n_major"),
        ["major"],
    )

    n_minor = F.col("n_minor")
    n_major = F.col("n_major")
    node_hash = F.xxhash64("node")
    block = F.when(in_major, n_minor + F.pmod(node_hash, n_major)).otherwise(
        F.pmod(node_hash, n_minor)
    )
    max_partner_block = n_minor + F.when(in_major, 0).otherwise(n_major) - 1
    replicated = nodes.withColumn("block", block).withColumn(
        "partner", F.explode(F.sequence(F.lit(0), max_partner_block))
    )
    tiles = replicated.groupBy(
        "major",
        F.least("block", "partner").alias("i"),
        F.greatest("block", "partner").alias("j"),
    )
    return tiles.agg(
        F.collect_list(F.struct("component", "block", "signature", "text")).alias(
            "members"
        )
    )


def _merge_components(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the updated labels after merging components `a` and `b` of each edge."""
    component_mapping = connected_components(
        materialize_to_storage(edges.distinct())
    ).toDF("component", "merged")
    merged = null_safe_join(labels, component_mapping, ["component"], "left")
    return materialize_to_storage(
        merged.select("node", F.coalesce("merged", "component").alias("component"))
    )


def _join_pair_columns(
    pairs: DataFrame, candidates: DataFrame, column: str
) -> DataFrame:
    """Add `<column>_a` and `<column>_b`. The pivot side is joined last, when its skew shows in the data size."""
    for side in ("b", "a"):
        pairs = null_safe_join(
            pairs,
            candidates.select("node", column).toDF(side, f"{column}_{side}"),
            [side],
        )
    return pairs


def _compute_sketches(minhash: MinHash, rows: pa.RecordBatch) -> Iterator[list]:
    shingle_sets = minhash.shingle_sets(rows["text"])
    digests = [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets]
    yield [
        rows["key"],
        list(map(len, shingle_sets)),
        digests,
        _to_list_array(minhash.buckets(minhash.signatures(shingle_sets))),
    ]


def _compute_signatures(minhash: MinHash, rows: pa.RecordBatch) -> Iterator[list]:
    signatures = minhash.signatures(minhash.shingle_sets(rows["text"]))
    yield [
        rows["node"],
        rows["text"],
        _to_list_array((signatures >> 32).astype(np.int32)),
    ]


def _prune_candidate_pairs(minhash: MinHash, pairs: pa.RecordBatch) -> Iterator[list]:
    signatures = np.concatenate(
        [_to_matrix(pairs["signature_a"]), _to_matrix(pairs["signature_b"])]
    )
    active_pairs = minhash.survivors(
        signatures, *np.arange(2 * pairs.num_rows).reshape(2, -1)
    )
    yield pairs.select(["a", "b", "component_a", "component_b"]).take(
        active_pairs
    ).columns


def _find_tile_edges(minhash: MinHash, tiles: pa.RecordBatch) -> Iterator[list]:
    """Prune and verify each tile's pairs locally, yielding only edges that merge distinct components."""
    for i, j, tile in zip(
        tiles["i"].to_pylist(), tiles["j"].to_pylist(), tiles["members"]
    ):
        component, block = (
            tile.values.field(name).to_numpy() for name in ("component", "block")
        )
        pair_mask = (block == i)[:, None] & (block == j)
        left, right = np.nonzero(
            (pair_mask | pair_mask.T) & (component[:, None] < component)
        )
        active_pairs = minhash.survivors(
            _to_matrix(tile.values.field("signature")), left, right
        )
        shingle_sets = (
            minhash.shingle_sets(tile.values.field("text")) if len(active_pairs) else []
        )
        labels, edges = component.copy(), []
        for a, b in zip(left[active_pairs].tolist(), right[active_pairs].tolist()):
            if labels[a] != labels[b] and minhash.linked(
                shingle_sets[a], shingle_sets[b]
            ):
                edges.append((labels[a], labels[b]))
                labels[labels == labels[b]] = labels[a]
        if edges:
            yield list(zip(*edges))


def _verify_pairs(minhash: MinHash, pairs: pa.RecordBatch) -> Iterator[list]:
    texts = pa.concat_arrays([pairs["text_a"], pairs["text_b"]]).dictionary_encode()
    shingle_sets = minhash.shingle_sets(texts.dictionary)
    is_match = [
        minhash.linked(shingle_sets[a], shingle_sets[b])
        for a, b in texts.indices.to_numpy().reshape(2, -1).T
    ]
    yield pairs.select(["component_a", "component_b"]).filter(is_match).columns


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32), matrix.ravel()
    )


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return near_duplicate_classes(read_with_inferred_schema(spark, folder, "documents"))
