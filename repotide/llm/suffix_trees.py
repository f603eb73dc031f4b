"""Word-level suffix trees, partitioned by variable-length prefixes into subtrees that fit in a task's memory.

Partitioning follows ERA (Mansour, Allam, Skiadopoulos and Kalnis, 2011): a hot prefix, one with too many suffixes,
is extended until each extension is within the limit. The tree is truncated at the minimum repeat length, and its
edges are labelled with phrase fingerprints instead of words. Each suffix therefore shuffles as a few dozen bytes,
and subtree tasks do not need the text.

Each subtree emits only the boundaries of maximal repeats. A leaf of a full-depth node starts a repeat if no other
leaf of that node has the same preceding word, and ends one if no other has the same following word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repotide.llm.corpus import prepare_arrow_schema, map_slices
from repotide.llm.words import (
    TokenizedTexts,
    from_binary,
    mix64,
    find_run_starts,
    to_binary,
    rolling_hashes,
)

# Number of words represented by one symbol of an edge label.
_PHRASE_WORDS = 7

# Maximum number of prefixes extended per length. This caps the data sent to tasks at 8 MB per length.
_MAX_EXTENSION_SIZE = 1 << 20

_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class PrefixPartitioner:
    """Partitions suffixes into `n_groups` by their shortest prefix that is not hot.

    `crowded[i]` holds the sorted fingerprints of the hot prefixes (those with too many suffixes) of `lengths[i]` words.
    """

    depth: int
    n_groups: int
    crowded: tuple[np.ndarray, ...] = ()

    @property
    def lengths(self) -> list[int]:
        return [
            *(1 << level for level in range((self.depth - 1).bit_length())),
            self.depth,
        ]

    @property
    def leaf_type(self) -> np.dtype:
        """The leaf dtype. `label` holds a 32-bit hash of each phrase but the last, then a 64-bit full-depth hash.

        `before` and `after` are the hashes of the adjacent words, or 0 where a repeat cannot be extended. `twice`
        marks a leaf that is known to repeat, as are its neighbours up to such a 0.
        """
        label_field = ("label", "<u4", ((self.depth - 1) // _PHRASE_WORDS + 2,))
        position_fields = [("string", "<i8"), ("offset", "<i4")]
        return np.dtype(
            [
                label_field,
                ("before", "<u8"),
                ("after", "<u8"),
                *position_fields,
                ("twice", "?"),
            ]
        )

    def prefixes(
        self, hashes: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's prefix hash, and the indices of suffixes that are hot at every length counted so far."""
        prefixes = np.zeros(len(starts), np.uint64)
        hot_indices = np.arange(len(starts))
        for length, hot_prefixes in zip(self.lengths, [*self.crowded, None]):
            prefixes[hot_indices] = rolling_hashes(hashes, length)[starts[hot_indices]]
            if hot_prefixes is not None:
                nearest = hot_prefixes.take(
                    hot_prefixes.searchsorted(prefixes[hot_indices]), mode="clip"
                )
                hot_indices = hot_indices[nearest == prefixes[hot_indices]]
        return prefixes, hot_indices


def build_partitioner(
    strings: DataFrame, depth: int, suffixes_per_group: int
) -> PrefixPartitioner:
    """Build a partitioner by counting suffixes per prefix and doubling any prefix that exceeds a quarter of a group."""
    n_suffixes = strings.agg(F.sum(F.col("n_words") - depth + 1)).first()[0] or 0
    threshold = max(suffixes_per_group // 4, n_suffixes // _MAX_EXTENSION_SIZE, 1)
    partition = PrefixPartitioner(depth, n_suffixes // suffixes_per_group + 1)
    for _ in partition.lengths if n_suffixes > threshold else []:
        counts_df = map_slices(
            strings.select("text"),
            partial(_count_prefixes, partition),
            "prefix long, n long",
            _SLICE_BYTES,
        )
        hot_prefixes = (
            counts_df.groupBy("prefix")
            .agg(F.sum("n").alias("n"))
            .filter(F.col("n") > threshold)
            .toArrow()
        )
        if not hot_prefixes.num_rows:
            break
        fingerprints = np.sort(hot_prefixes["prefix"].to_numpy().view(np.uint64))
        partition = replace(partition, crowded=(*partition.crowded, fingerprints))
    return partition


def build_leaf_blocks(strings: DataFrame, partition: PrefixPartitioner) -> DataFrame:
    """Serialise all suffixes at least as long as the tree's depth into binary `leaves` blocks, keyed by `subtree`."""
    return map_slices(
        strings,
        partial(_partition_suffixes, partition),
        "subtree bigint, leaves binary",
        _SLICE_BYTES,
    )


def find_maximal_repeats(
    strings: DataFrame, depth: int, suffixes_per_group: int
) -> DataFrame:
    """Return each `string` that has repeats of at least `depth` words, with their word spans as `repeats`.

    Spans may overlap. `strings` must have a unique `string` id, `text`, `n_words` (at least `depth`) and `twice`,
    which flags strings that occur more than once.
    """
    partition = build_partitioner(strings, depth, suffixes_per_group)
    output_schema = "string bigint, start int, end int"
    arrow_schema = prepare_arrow_schema(strings.sparkSession, output_schema)

    def search_subtree(blocks: pa.Table) -> pa.Table:
        leaves = np.concatenate(
            [
                from_binary(chunk, partition.leaf_type)[0]
                for chunk in blocks["leaves"].chunks
            ]
        )
        is_start, is_end = find_repeat_boundaries(leaves)
        boundaries = np.flatnonzero(is_start | is_end)
        offsets = leaves["offset"][boundaries]
        spans = [
            pa.array(offsets, mask=~is_start[boundaries]),
            pa.array(offsets + depth, mask=~is_end[boundaries]),
        ]
        return pa.table([leaves["string"][boundaries], *spans], schema=arrow_schema)

    bounds_df = (
        build_leaf_blocks(strings, partition)
        .groupBy("subtree")
        .applyInArrow(search_subtree, output_schema)
    )
    sorted_bounds = [
        F.sort_array(F.collect_list(name)).alias(name) for name in ("start", "end")
    ]
    return (
        bounds_df.groupBy("string")
        .agg(*sorted_bounds)
        .select("string", F.arrays_zip("start", "end").alias("repeats"))
    )


def find_repeat_boundaries(leaves: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return two masks over a subtree's leaves, marking the first and the last window of each maximal repeat."""
    tree = Subtree.build(leaves["label"])
    is_repeated = tree.deep_leaves() | leaves["twice"]
    return tuple(
        is_repeated
        & (
            (leaves[side] == 0)
            | ~(leaves["twice"] | tree.deepened(leaves[side]).deep_leaves())
        )
        for side in ("before", "after")
    )


@dataclass(frozen=True)
class Subtree:
    """A subtree stored as a suffix array (`order`) and a longest common prefix (LCP) array (`fork_depths`).

    An internal node of depth d is a maximal run of leaves that share a prefix of at least d symbols (Abouelhoda,
    Kurtz and Ohlebusch, 2004).
    """

    order: np.ndarray
    fork_depths: np.ndarray
    height: int

    @classmethod
    def build(cls, labels: np.ndarray) -> Subtree:
        """Build the tree top-down, adding one symbol of each leaf's label per level."""
        return reduce(
            cls.deepened,
            labels.T,
            cls(np.arange(len(labels)), np.zeros(len(labels), np.int16), 0),
        )

    def deepened(self, symbols: np.ndarray) -> Subtree:
        """Return the tree extended by one symbol per leaf. Only leaves of nodes that branch on it are sorted."""
        order = self.order.copy()
        symbols = symbols[self.order]
        matches_prev = self._joined()
        node_ids = np.cumsum(~matches_prev)
        is_branching = np.zeros(node_ids[-1] + 1, bool)
        run_starts = find_run_starts(symbols)
        is_branching[node_ids[run_starts[matches_prev[run_starts]]]] = True
        indices = np.flatnonzero(is_branching[node_ids])
        sorted_indices = indices[np.lexsort((symbols[indices], node_ids[indices]))]
        order[indices], symbols[indices] = (
            order[sorted_indices],
            symbols[sorted_indices],
        )
        matches_prev[find_run_starts(symbols)] = False
        return Subtree(order, self.fork_depths + matches_prev, self.height + 1)

    def deep_leaves(self) -> np.ndarray:
        """Return a mask of the leaves that belong to an internal node at the tree's full depth."""
        matches_prev = self._joined()
        is_deep = np.empty(len(self.order), bool)
        is_deep[self.order] = matches_prev | np.roll(matches_prev, -1)
        return is_deep

    def _joined(self) -> np.ndarray:
        """Return a mask, in sorted order, of the leaves that match the previous leaf on every symbol so far."""
        return np.concatenate([[False], self.fork_depths[1:] == self.height])


def _count_prefixes(
    partition: PrefixPartitioner, strings: pa.RecordBatch
) -> Iterator[list]:
    words = TokenizedTexts.of(strings["text"])
    prefixes, hot_indices = partition.prefixes(
        words.hashes(), words.window_starts(partition.depth)
    )
    yield list(np.unique(prefixes[hot_indices].view(np.int64), return_counts=True))


def _partition_suffixes(
    partition: PrefixPartitioner, strings: pa.RecordBatch
) -> Iterator[list]:
    words = TokenizedTexts.of(strings["text"])
    depth = partition.depth
    hashes = words.hashes()
    starts = words.window_starts(depth)
    row_indices = words.text_of(starts)

    leaves = np.empty(len(starts), partition.leaf_type)
    phrase_hashes = rolling_hashes(hashes, _PHRASE_WORDS)
    for symbol_idx in range((depth - 1) // _PHRASE_WORDS):
        leaves["label"][:, symbol_idx] = phrase_hashes[
            starts + symbol_idx * _PHRASE_WORDS
        ]
    leaves["label"][:, -2:] = (
        rolling_hashes(hashes, depth)[starts].view("<u4").reshape(-1, 2)
    )
    leaves["string"] = strings["string"].to_numpy()[row_indices]
    leaves["offset"] = starts - words.bounds[row_indices]
    leaves["twice"] = strings["twice"].to_numpy(zero_copy_only=False)[row_indices]

    prefixes, hot_indices = partition.prefixes(hashes, starts)
    is_salted = np.zeros(len(starts), bool)
    if len(partition.crowded) == len(partition.lengths):
        # A prefix that is still hot at full depth is a known repeat, so its leaves need not be co-located.
        is_salted[hot_indices] = leaves["twice"][hot_indices] = True
        hot_leaves = leaves[hot_indices]
        prefixes[hot_indices] = mix64(
            mix64(hot_leaves["string"].astype(np.uint64))
            + hot_leaves["offset"].astype(np.uint64)
        )
    run_starts = find_run_starts(row_indices, is_salted)
    leaves["before"], leaves["after"] = (
        hashes[starts - 1] | 1,
        hashes.take(starts + depth, mode="clip") | 1,
    )
    leaves["before"][run_starts] = leaves["after"][run_starts - 1] = 0

    subtree_ids = (prefixes % partition.n_groups).astype(
        np.min_scalar_type(partition.n_groups)
    )
    order = np.argsort(subtree_ids, kind="stable")
    offsets = find_run_starts(subtree_ids[order])
    yield [
        subtree_ids[order[offsets]].astype(np.int64),
        to_binary(leaves.take(order), np.append(offsets, len(order))),
    ]
