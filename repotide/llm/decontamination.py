"""Find benchmark passages in training documents, even with some words replaced, by spaced-seed hashing.

A seed is the hash of the tokens at a mask's 1 positions, so a substitution at a 0 position leaves it unchanged.
Benchmark and corpus seeds are joined, and the tokens around each hit are compared. A Bloom filter of bounded size
drops nearly all unmatched corpus seeds before that join; the benchmark may be of any size.

A seed that many items share, as in a question template, is a hot key that would join each of them to every document
containing the phrase. Hot seeds are replaced by full seeds, whose masks span a whole window. A full-seed match
already implies an overlap, so items that share a full seed can be deduplicated to one representative.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repotide.llm.corpus import (
    KEY_TYPE,
    map_slices,
    materialize_to_storage,
    text_key,
    row_as_struct,
    text_or_empty,
)
from repotide.llm.words import (
    GOLDEN_RATIO_64,
    TokenizedTexts,
    from_binary,
    mix64,
    to_binary,
)
from repotide.operators.bloom import bloom_join
from repotide.operators.joins import null_safe_join
from repotide.sources.folders import read_with_inferred_schema

_ASCII_SYMBOLS_TO_SPACES = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else 0x20 for byte in range(256)],
    np.uint8,
)
_NON_ASCII_SYMBOL_PATTERN = r"[^\x00-\x7F\pL\pM\pN]"

# A Bloom filter has at most 2 ** 22 blocks of 64 bits: 32 MB.
_MAX_FILTER_BITS = 22

_SEED_SCHEMA_TEMPLATE = "owner {}, seed bigint, full boolean, position bigint, n_tokens bigint, context binary"


def _get_mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class SpacedSeeds:
    """Settings for spaced-seed matching.

    An overlap is `window` aligned tokens of a document and an item with at most `substitutions` mismatches. Tokens
    are lower-cased runs of letters and digits. The masks must be lossless: for any placement of the substitutions,
    some mask fits in the window with no 1 at a substituted position. An item shorter than the window must match
    exactly and in full. Items shorter than the first mask, which is contiguous, are too common to count.

    A seed is hot if it occurs more than `most_partners` times in the benchmark. This affects performance, not results.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "111010111", "111000010111")
    most_partners: int = 64

    def __post_init__(self) -> None:
        if "0" in self.masks[0] or len(self.masks[0]) > min(map(len, self.masks)):
            raise ValueError(
                "The first mask must be solid, and no other may be shorter."
            )
        placements = [
            {shift + offset for offset in _get_mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"No mask survives substitutions at positions {mismatches}."
                )

    @property
    def reach(self) -> np.ndarray:
        """The token offsets, relative to a seed's first token, covered by all windows that can contain the seed."""
        return np.arange(len(self.masks[0]) - self.window, self.window)

    @property
    def full_masks(self) -> list[str]:
        """A full-window mask per combination of substitutions, plus a contiguous mask per shorter item length."""
        offsets = range(self.window)
        mismatch_combinations = combinations(offsets, self.substitutions)
        spaced_masks = [
            "".join("0" if offset in mismatches else "1" for offset in offsets)
            for mismatches in mismatch_combinations
        ]
        return spaced_masks + [
            "1" * length for length in range(len(self.masks[0]), self.window)
        ]


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return `doc_id`, `item_id`, `start` and `end` (exclusive) for each maximal span of overlapping document tokens.

    `benchmark` has an integer `item_id` and a `text`. Null and empty texts never match. Rows with the same id and
    text are reported once, and null is treated as a regular id.
    """
    spans = _merge_hit_spans(
        _find_verified_hits(docs, benchmark, seeds, every_item=True), ["key", "item_id"]
    )
    return spans.select("key.doc_id", "item_id", "start", "end")


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return each row's `doc_id`, a `contaminated` flag and a summary of its overlaps across all benchmark items.

    The summary has `n_overlap_tokens`, the `longest_overlap` span length and `first_item_id`, the smallest matching
    item id or null if there is none. The cost per document is bounded however many items it overlaps.
    """
    spans = _merge_hit_spans(
        _find_verified_hits(docs, benchmark, seeds), ["key"]
    ).withColumn("length", F.col("end") - F.col("start"))
    length_aggs = {
        "n_overlap_tokens": F.sum("length"),
        "longest_overlap": F.max("length"),
    }
    overlap_stats = (
        spans.groupBy("key")
        .agg(*length_aggs.values(), F.min("first_item_id"))
        .toDF("key", *length_aggs, "first_item_id")
    )
    return null_safe_join(
        docs.select(text_key()), overlap_stats, ["key"], "left"
    ).select(
        "key.doc_id",
        F.isnotnull("longest_overlap").alias("contaminated"),
        *[F.coalesce(name, F.lit(0)).alias(name) for name in length_aggs],
        "first_item_id",
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return the rows with no benchmark overlap, preserving duplicates and all columns. Clean rows are not shuffled."""
    contaminated_keys = materialize_to_storage(
        _find_verified_hits(docs, benchmark, seeds).select("key").distinct()
    )
    return bloom_join(
        docs.select(text_key(), row_as_struct()),
        contaminated_keys,
        ["key"],
        "left_anti",
    ).select("row.*")


def _merge_hit_spans(hits: DataFrame, group_keys: list[str]) -> DataFrame:
    """Merge each group's overlapping or adjacent hits into spans with `start`, `end` and `first_item_id`."""
    spans = hits.groupBy(*group_keys, "start", "end").agg(
        F.min("item_id").alias("least")
    )
    window = Window.partitionBy(*group_keys).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = spans.withColumn("after_gap", F.col("start") > previous_max_end)
    grouped_spans = spans.withColumn(
        "run", F.count_if("after_gap").over(window)
    ).groupBy(*group_keys, "run")
    return grouped_spans.agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.min("least").alias("first_item_id"),
    )


def _find_verified_hits(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds, every_item: bool = False
) -> DataFrame:
    """Return `key`, `item_id`, `start` and `end` for each match from `find_seed_matches` that lies in an overlap."""
    schema = f"key {KEY_TYPE}, item_id bigint, start bigint, end bigint"
    return map_slices(
        find_seed_matches(docs, benchmark, seeds, every_item),
        partial(_verify_seed_matches, seeds),
        schema,
    )


def find_seed_matches(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds, every_item: bool = False
) -> DataFrame:
    """Join document seeds to benchmark item seeds, keeping the token context from both sides.

    Unless `every_item` is set, a full seed matches only the item with the smallest id, which caps the join fan-out
    at `most_partners`.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast
    text = F.make_valid_utf8(text_or_empty()).alias("text")
    items = benchmark.select(
        F.col("item_id").cast("bigint").alias("owner"), text
    ).distinct()

    def generate_item_seeds(crowded: Broadcast | None) -> DataFrame:
        seed_rows = map_slices(
            items,
            partial(_generate_seed_rows, seeds, crowded, None),
            _SEED_SCHEMA_TEMPLATE.format("bigint"),
        )
        return seed_rows.selectExpr(
            "seed", "owner AS item_id", "n_tokens", "context AS item_context", "full"
        )

    item_seeds = materialize_to_storage(generate_item_seeds(None))
    hot_seed_filter = None
    hot_seeds = (
        item_seeds.groupBy("seed").count().filter(F.col("count") > seeds.most_partners)
    )
    if not hot_seeds.isEmpty():
        hot_seed_filter = broadcast(_build_bloom_filter(hot_seeds))
        item_seeds = materialize_to_storage(
            generate_item_seeds(hot_seed_filter)
            if every_item
            else _deduplicate_full_seeds(generate_item_seeds(hot_seed_filter))
        )

    generate_doc_seeds = partial(
        _generate_seed_rows,
        seeds,
        hot_seed_filter,
        broadcast(_build_bloom_filter(item_seeds)),
    )
    doc_seeds = map_slices(
        docs.select(text_key().alias("owner"), text),
        generate_doc_seeds,
        _SEED_SCHEMA_TEMPLATE.format(KEY_TYPE),
    )
    return doc_seeds.selectExpr("owner AS key", "seed", "position", "context").join(
        item_seeds.drop("full"), "seed"
    )


def _deduplicate_full_seeds(tested: DataFrame) -> DataFrame:
    min_item_row = F.min_by(
        F.struct(*tested.columns), F.struct(F.isnull("item_id"), "item_id")
    )
    deduplicated = (
        tested.filter("full")
        .groupBy("seed")
        .agg(min_item_row.alias("least"))
        .select("least.*")
    )
    return tested.filter("NOT full").union(deduplicated)


def _build_bloom_filter(tested: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter. A seed's top bits select a block, and its four lowest 6-bit groups each set a bit."""
    index_bits = min(tested.count().bit_length() + 2, _MAX_FILTER_BITS)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
        for shift in range(0, 24, 6)
    )
    nonzero_blocks = (
        tested.groupBy(F.shiftrightunsigned("seed", 64 - index_bits))
        .agg(F.expr(f"bit_or({bitmask_sql})"))
        .toArrow()
    )
    bloom_filter = np.zeros(1 << index_bits, np.int64)
    bloom_filter[nonzero_blocks[0].to_numpy()] = nonzero_blocks[1].to_numpy()
    return bloom_filter.view(np.uint64)


def _probe_bloom_filter(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    blocks = bloom_filter[
        (hashes >> 65 - len(bloom_filter).bit_length()).view(np.int64)
    ]
    positions = np.flatnonzero((blocks >> (hashes & 63) & 1).astype(bool))
    for shift in range(6, 24, 6):
        positions = positions[
            blocks[positions] >> (hashes[positions] >> shift & 63) & 1 == 1
        ]
    return positions


def _generate_seed_rows(
    seeds: SpacedSeeds,
    crowded: Broadcast | None,
    tested: Broadcast | None,
    rows: pa.RecordBatch,
) -> Iterator[list]:
    """Yield item or document seeds, each with the surrounding token hashes as context.

    Document seeds must pass `tested`, the Bloom filter of benchmark seeds. A seed that passes `crowded`, the Bloom
    filter of hot seeds, is replaced by the full seeds of the windows around it. Both sides of the join probe the
    same hot-seed filter, so its false positives never drop a match. Contexts are padded with 0 for missing tokens.
    """
    tokenized = TokenizedTexts.of(
        pc.replace_substring_regex(
            pc.utf8_lower(rows["text"]), _NON_ASCII_SYMBOL_PATTERN, " "
        ),
        _ASCII_SYMBOLS_TO_SPACES,
    )
    tokens = tokenized.hashes() | 1
    masks = [*seeds.masks, *(seeds.full_masks if crowded else [])]
    padded = np.concatenate([tokens, np.zeros(max(map(len, masks)), np.uint64)])
    window_has_hot_seed = np.zeros(len(tokens), bool)
    for mask_index, mask in enumerate(masks):
        is_full = mask_index >= len(seeds.masks)
        starts = (
            np.flatnonzero(window_has_hot_seed) if is_full else np.arange(len(tokens))
        )
        hashes = _hash_seeds(
            padded, starts if is_full else slice(len(tokens)), mask, mask_index
        )
        if crowded and not is_full:
            hot_indices = _probe_bloom_filter(crowded.value, hashes)
            window_has_hot_seed[
                np.maximum(
                    starts[hot_indices, None] - np.arange(seeds.window - len(mask) + 1),
                    0,
                )
            ] = True
            starts = np.delete(starts, hot_indices)
            hashes = np.delete(hashes, hot_indices)
        if tested:
            candidate_indices = _probe_bloom_filter(tested.value, hashes)
            starts = starts[candidate_indices]
            hashes = hashes[candidate_indices]

        text_indices = tokenized.text_of(starts)
        text_starts = tokenized.bounds[text_indices]
        text_ends = tokenized.bounds[text_indices + 1]
        whole_items_only = is_full and not tested and len(mask) < seeds.window
        has_valid_length = (
            text_ends - text_starts == len(mask) if whole_items_only else True
        )
        valid_indices = np.flatnonzero(
            has_valid_length & (starts + len(mask) <= text_ends)
        )
        if len(valid_indices):
            starts = starts[valid_indices]
            text_starts = text_starts[valid_indices]
            text_ends = text_ends[valid_indices]
            context_indices = starts[:, None] + seeds.reach
            context = tokens.take(context_indices, mode="clip") * (
                (context_indices >= text_starts[:, None])
                & (context_indices < text_ends[:, None])
            )
            packed_context = to_binary(
                context.ravel(), np.arange(len(starts) + 1) * len(seeds.reach)
            )
            owners = rows["owner"].take(text_indices[valid_indices])
            yield [
                owners,
                hashes[valid_indices].view(np.int64),
                np.full(len(starts), is_full),
                starts - text_starts,
                text_ends - text_starts,
                packed_context,
            ]


def _hash_seeds(
    tokens: np.ndarray, starts: np.ndarray | slice, mask: str, mask_index: int
) -> np.ndarray:
    hashes = np.full(len(tokens[starts]), mask_index, np.uint64)
    for offset in _get_mask_offsets(mask):
        hashes *= GOLDEN_RATIO_64
        hashes += tokens[offset:][starts]
    return mix64(hashes)


def _verify_seed_matches(seeds: SpacedSeeds, pairs: pa.RecordBatch) -> Iterator[list]:
    doc_context, item_context = (
        from_binary(pairs[name], np.uint64)[0].reshape(pairs.num_rows, -1)
        for name in ("context", "item_context")
    )
    both_present = (doc_context != 0) & (item_context != 0)
    token_matches = both_present & (doc_context == item_context)
    window_matches = sliding_window_view(both_present, seeds.window, axis=1).all(axis=2)
    window_matches &= (
        sliding_window_view(token_matches, seeds.window, axis=1).sum(axis=2)
        >= seeds.window - seeds.substitutions
    )

    whole_item_matches = token_matches.sum(axis=1) == pairs["n_tokens"].to_numpy()
    covered = token_matches & whole_item_matches[:, None]
    for shift in range(window_matches.shape[1]):
        covered[window_matches[:, shift], shift : shift + seeds.window] = True
    covered &= token_matches
    hit_indices = np.flatnonzero(covered.any(axis=1))
    position = pairs["position"].to_numpy()[hit_indices]
    start = position + seeds.reach[covered[hit_indices].argmax(axis=1)]
    end = position + seeds.reach[::-1][covered[hit_indices, ::-1].argmax(axis=1)] + 1
    yield [
        pairs["key"].take(hit_indices),
        pairs["item_id"].take(hit_indices),
        start,
        end,
    ]


def run_contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    return contamination_report(
        read_with_inferred_schema(spark, folder, "documents"),
        read_with_inferred_schema(spark, folder, "benchmark"),
    )
