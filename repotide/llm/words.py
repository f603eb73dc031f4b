"""Vectorized tokenization and word hashing for batches of texts within a task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# SplitMix64 constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

# Maximum word length for vectorized hashing. Longer words are rare and are hashed individually.
_VECTOR_BYTES = 48


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts. Text `i` spans the batch-wide word indices `bounds[i] : bounds[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, translation_table: np.ndarray | None = None
    ) -> TokenizedTexts:
        """Tokenize non-null texts on ASCII whitespace, after mapping bytes through `translation_table` if given."""
        empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
        delimited = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()), empty, space
        )
        offsets = np.frombuffer(delimited.buffers()[1], np.int64, len(delimited) + 1)
        data = np.frombuffer(delimited.buffers()[2], np.uint8, offsets[-1])
        if translation_table is not None:
            data = translation_table.take(data)
        is_whitespace = (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)
        boundaries = np.flatnonzero(np.diff(is_whitespace, prepend=True))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(data, starts, ends, np.searchsorted(starts, offsets), offsets[:-1])

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        chunks = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = (
            mix64(chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.astype(np.uint64) * GOLDEN_RATIO_64
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _VECTOR_BYTES, 8):
            chunk = (
                chunks[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(lengths[pending] - offset, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[lengths[pending] > offset + 8]
        for word_idx in pending:
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_idx] : self.ends[word_idx]]
            )
        return hashes

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every sliding window of `width` words that fits within a single text."""
        return ranges(self.bounds[:-1], np.maximum(np.diff(self.bounds) - width + 1, 0))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` values."""
    for step in doubling_steps(width):
        hashes = mix64(hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:])
    return hashes


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of `width` values."""
    for step in doubling_steps(width):
        values = np.minimum(values[:-step], values[step:])
    return values


def doubling_steps(width: int) -> list[int]:
    """Return the shifts that grow a window from size 1 to `width` by repeatedly merging it with a shifted copy."""
    return [
        min(1 << level, width - (1 << level))
        for level in range((width - 1).bit_length())
    ]


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each (start, length) pair."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - lengths_to_offsets(lengths)[:-1], lengths
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of the first row and of each row that differs from the previous row in any column."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changed)


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each slice `values[offsets[i] : offsets[i + 1]]` of a flat array as an Arrow binary value."""
    data = np.ascontiguousarray(values).view(np.uint8)
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary(
    column: pa.Array, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a `to_binary` column into flat values and offsets. The column must not contain nulls."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(
        column.buffers()[1], np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(column.buffers()[2][offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]) // values.itemsize
