"""Find and remove long passages that occur more than once in a corpus, using suffix trees.

Most suffixes become unique well before the minimum passage length and are pruned before any tree is built.
Each window is anchored at its n-gram with the smallest hash (a minimizer). Equal windows have equal anchors, so
only the passages around repeated anchors are candidates. Each distinct candidate is added to the tree once.
The deep nodes give each candidate's maximal repeats, which are then removed from every document containing it.
"""

from __future__ import annotations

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
    text_or_empty,
)
from repotide.llm.suffix_trees import find_maximal_repeats
from repotide.llm.words import (
    TokenizedTexts,
    find_run_starts,
    rolling_hashes,
    rolling_min,
)
from repotide.operators.joins import null_safe_join
from repotide.sources.folders import read_with_inferred_schema

_SPANS_TYPE = "array<struct<start: int, end: int>>"


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 35, group_suffixes: int = 500_000
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_removed`, the removed word `spans` and the remaining `text` for every row.

    A word is removed if it belongs to `min_words` consecutive words that also occur at another position, in the
    same document or another. All occurrences are removed. Words are split on ASCII whitespace and compared exactly.
    Spans are maximal and end-exclusive, and the surrounding text keeps its layout.

    Null text is treated as empty. Duplicate rows count as repeats, and ids may be null. `group_suffixes` is the
    mean number of suffixes per subtree, at about 200 bytes of task memory each; it does not affect the result.
    """
    texts = docs.select(text_key(), text_or_empty().cast("binary").alias("text"))
    candidates = materialize_to_storage(_find_candidate_passages(texts, min_words))
    distinct_passages = candidates.groupBy("digest", "n_words").agg(
        F.expr("any_value(text) text"), F.expr("count(*) > 1 twice")
    )
    distinct_passages = materialize_to_storage(
        distinct_passages.withColumn("string", F.monotonically_increasing_id())
    )

    repeats = materialize_to_storage(
        find_maximal_repeats(
            distinct_passages.drop("digest"), min_words, group_suffixes
        )
    )
    repeats = repeats.join(distinct_passages.select("string", "digest"), "string")
    occurrences = null_safe_join(candidates.drop("text"), repeats, ["digest"]).select(
        "key", "first", F.inline("repeats")
    )
    spans = occurrences.groupBy("key").agg(
        F.expr("collect_set(struct(first + start AS start, first + end AS end)) spans")
    )
    schema = f"doc_id bigint, n_words bigint, n_removed bigint, spans {_SPANS_TYPE}, text binary"
    cleaned = map_slices(
        null_safe_join(texts, spans, ["key"], "left"), _remove_spans, schema
    )
    return cleaned.withColumn("text", F.col("text").cast("string"))


def _find_candidate_passages(texts: DataFrame, min_words: int) -> DataFrame:
    """Return the position, text and digest of each maximal run of windows whose anchors occur more than once."""
    schema = f"key {KEY_TYPE}, anchor bigint, n int, start int, end int"
    anchors = map_slices(texts, partial(_find_anchor_windows, min_words), schema)
    repeated_anchors = (
        anchors.groupBy("anchor")
        .agg(F.sum("n").alias("n"))
        .filter("n > 1")
        .select("anchor")
    )
    windows = null_safe_join(
        anchors.drop("n"), repeated_anchors, ["anchor"], "left_semi"
    )
    windows = materialize_to_storage(
        windows.groupBy("key").agg(
            F.collect_set(F.struct("start", "end")).alias("spans")
        )
    )
    schema = f"key {KEY_TYPE}, first int, n_words int, digest binary, text binary"
    return map_slices(
        null_safe_join(texts, windows, ["key"]),
        partial(_extract_passages, min_words),
        schema,
    )


def _find_anchor_windows(min_words: int, rows: pa.RecordBatch) -> Iterator[list]:
    """Yield each run of windows sharing an anchor n-gram, with the number of anchor positions in the run."""
    words = TokenizedTexts.of(rows["text"])
    ngram_size = min_words // 3 + 1
    ngram_hashes = rolling_hashes(words.hashes(), ngram_size)
    windows = words.window_starts(min_words)
    if not len(windows):
        return
    sort_keys = ngram_hashes >> 32 << 32 | np.arange(len(ngram_hashes), dtype=np.uint64)
    anchor_positions = rolling_min(sort_keys, min_words - ngram_size + 1).astype(
        np.uint32
    )[windows]
    change_points = find_run_starts(anchor_positions)
    anchors = ngram_hashes[anchor_positions[change_points]]
    text_indices = words.text_of(windows[change_points])
    run_starts = find_run_starts(anchors, text_indices)
    first = windows[change_points[run_starts]]
    last = windows[np.append(change_points[run_starts[1:]], len(windows)) - 1]
    offsets = words.bounds[text_indices[run_starts]]
    counts = np.diff(run_starts, append=len(change_points))
    yield [
        rows["key"].take(text_indices[run_starts]),
        anchors[run_starts].view(np.int64),
        counts,
        first - offsets,
        last + 1 - offsets,
    ]


def _extract_passages(min_words: int, rows: pa.RecordBatch) -> Iterator[list]:
    words = TokenizedTexts.of(rows["text"])
    hashes = words.hashes()
    row, start, end = _merge_spans(rows["spans"], words)
    end += min_words - 1
    digests = [xxhash.xxh3_128_digest(hashes[i:j]) for i, j in zip(start, end)]
    texts = [
        words.data[i:j].tobytes()
        for i, j in zip(words.starts[start], words.ends[end - 1])
    ]
    yield [
        rows["key"].take(row),
        start - words.bounds[row],
        end - start,
        digests,
        texts,
    ]


def _remove_spans(rows: pa.RecordBatch) -> Iterator[list]:
    words = TokenizedTexts.of(rows["text"])
    row, start, end = _merge_spans(rows["spans"], words)
    span_offsets = row.searchsorted(np.arange(rows.num_rows + 1))
    byte_ranges = (
        np.stack([words.starts[start], words.ends[end - 1]], axis=1)
        - words.text_starts[row, None]
    )
    texts = rows["text"].to_pylist()
    for text_index in np.flatnonzero(np.diff(span_offsets)):
        boundaries = [
            0,
            *byte_ranges[span_offsets[text_index] : span_offsets[text_index + 1]]
            .ravel()
            .tolist(),
            None,
        ]
        texts[text_index] = b"".join(
            texts[text_index][i:j] for i, j in zip(boundaries[0::2], boundaries[1::2])
        )
    spans = pa.StructArray.from_arrays(
        [start - words.bounds[row], end - words.bounds[row]], ["start", "end"]
    )
    n_removed = np.bincount(row, end - start, rows.num_rows).astype(np.int64)
    span_lists = pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans)
    yield [
        rows["key"].field("doc_id"),
        np.diff(words.bounds),
        n_removed,
        span_lists,
        texts,
    ]


def _merge_spans(
    span_lists: pa.Array, words: TokenizedTexts
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans. Return their row indices and start and end indices in `words`, sorted."""
    row, spans = span_lists.value_parent_indices().to_numpy(), span_lists.flatten()
    start, end = (
        spans.field(name).to_numpy() + words.bounds[row] for name in ("start", "end")
    )
    order = np.argsort(start)
    row, start, max_end = row[order], start[order], np.maximum.accumulate(end[order])
    is_new_span = np.ones(len(row), bool)
    is_new_span[1:] = (start[1:] > max_end[:-1]) | (row[1:] != row[:-1])
    return row[is_new_span], start[is_new_span], max_end[np.roll(is_new_span, -1)]


def run_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's total and removed word counts, and the SHA-256 of its space-joined remaining words."""
    normalized_text = F.trim(
        F.regexp_replace(
            "text", r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " "
        )
    )
    cleaned = remove_repeated_passages(
        read_with_inferred_schema(spark, folder, "documents")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )
