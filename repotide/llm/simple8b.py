"""Simple-8b encoding (Anh and Moffat, 2010): pack as many equal-width integers as fit into each 64-bit word.

The top four bits of a word are its selector, and the other 60 hold values, starting at the lowest bits. Values are
encoded in word-aligned blocks, so packing is vectorised across blocks and each block can be decoded independently.
A value wider than 60 bits is stored as an escape word, which refers to the next entry in a list of exceptions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from repotide.llm.words import lengths_to_offsets

# Values per word and bits per value, indexed by selector. Selector 0 is the escape, and 1 encodes a run of zeros.
VALUES_PER_WORD = np.array([1, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BIT_WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

ESCAPE_SELECTOR = 0
_PAYLOAD_BITS = 60


@dataclass(frozen=True)
class PackedBlocks:
    """Block `i` is `words[block_offsets[i]:block_offsets[i + 1]]`; `exception_offsets` slices `exceptions` likewise."""

    words: np.ndarray
    block_offsets: np.ndarray
    exceptions: np.ndarray
    exception_offsets: np.ndarray


def pack(values: np.ndarray, block_bounds: np.ndarray) -> PackedBlocks:
    """Encode unsigned integers in blocks, where block `i` is `values[block_bounds[i]:block_bounds[i + 1]]`."""
    selectors = _choose_densest_selectors(values, block_bounds)
    counts = VALUES_PER_WORD.astype(np.uint8).take(selectors)
    # Each word starts where the previous one ends, so iterate over words and vectorise across blocks.
    is_word_start = np.zeros(len(values), bool)
    cursors = block_bounds[:-1]
    block_ends = block_bounds[1:]
    while (is_active := cursors < block_ends).any():
        cursors = cursors[is_active]
        block_ends = block_ends[is_active]
        is_word_start[cursors] = True
        cursors = cursors + counts[cursors]

    starts = np.flatnonzero(is_word_start)
    selectors = selectors[starts]
    words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    for selector, word_indices in _group_by_selector(selectors):
        value_starts = starts[word_indices]
        payload = np.zeros(len(word_indices), np.uint64)
        for slot in range(VALUES_PER_WORD[selector]):
            payload |= values[slot:].take(value_starts).astype(np.uint64) << int(
                slot * BIT_WIDTHS[selector]
            )
        words[word_indices] |= payload
    escaped = starts[selectors == ESCAPE_SELECTOR]
    return PackedBlocks(
        words,
        starts.searchsorted(block_bounds),
        values[escaped],
        escaped.searchsorted(block_bounds),
    )


def unpack(words: np.ndarray, exceptions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode `words` into values and per-word value offsets. `exceptions` must hold only the entries for `words`."""
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    offsets = lengths_to_offsets(VALUES_PER_WORD.take(selectors))
    values = np.zeros(offsets[-1], np.uint64)
    for selector, word_indices in _group_by_selector(selectors):
        value_starts = offsets[word_indices]
        payload = words[word_indices]
        width = int(BIT_WIDTHS[selector])
        for slot in range(VALUES_PER_WORD[selector]):
            values[slot:][value_starts] = payload >> slot * width & (1 << width) - 1
    values[offsets[:-1][selectors == ESCAPE_SELECTOR]] = exceptions
    return values, offsets


def unpack_selected(
    words: np.ndarray, exceptions: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Like `unpack`, but decode only the words at `indices`, given the full `words` and `exceptions` arrays."""
    is_escape = words >> _PAYLOAD_BITS == ESCAPE_SELECTOR
    return unpack(
        words[indices],
        exceptions[np.flatnonzero(is_escape).searchsorted(indices[is_escape[indices]])],
    )


def _choose_densest_selectors(
    values: np.ndarray, block_bounds: np.ndarray
) -> np.ndarray:
    """For each position, return the selector that packs the most values of its block into a word starting there."""
    widths = _bit_lengths(values)
    # Words must not cross block boundaries, so mark each block's first value as too wide for any slot but the first.
    lookahead_widths = np.concatenate(
        [widths, np.full(VALUES_PER_WORD.max(), 255, np.uint8)]
    )
    lookahead_widths[block_bounds] = 255
    n_fitting = np.zeros(len(values), np.uint8)
    max_widths = widths.copy()
    n_checked = 1
    for selector in range(len(VALUES_PER_WORD) - 1, ESCAPE_SELECTOR, -1):
        for slot in range(n_checked, VALUES_PER_WORD[selector]):
            np.maximum(
                max_widths, lookahead_widths[slot : slot + len(values)], out=max_widths
            )
        n_checked = VALUES_PER_WORD[selector]
        fits = max_widths <= int(BIT_WIDTHS[selector])
        if not fits.any():
            break
        n_fitting += fits
    return (len(VALUES_PER_WORD) - n_fitting) & len(VALUES_PER_WORD) - 1


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    smeared = values.copy()
    for level in range((8 * values.itemsize - 1).bit_length()):
        smeared |= smeared >> (1 << level)
    return np.bitwise_count(smeared)


def _group_by_selector(selectors: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Group word indices by selector, skipping selectors that are unused or have no payload."""
    used = np.flatnonzero(np.bincount(selectors))
    return [
        (selector, np.flatnonzero(selectors == selector))
        for selector in used.tolist()
        if BIT_WIDTHS[selector]
    ]
