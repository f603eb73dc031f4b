"""Character-level Markov models of random strings and ordinary identifiers, scored by log-likelihood ratio."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repotide.llm.corpus import map_slices
from repotide.llm.words import from_binary

ALPHABET = string.ascii_letters + string.digits + "+/_-"

# The last symbol represents both out-of-alphabet bytes and start-of-string padding.
_NUM_SYMBOLS = len(ALPHABET) + 1
_BYTE_TO_SYMBOL = np.array(
    [ALPHABET.find(chr(byte)) % _NUM_SYMBOLS for byte in range(256)]
)

# A model over character classes generalises to words with letters not seen in the training samples.
_CHAR_CLASSES = (
    "aeiouy",
    string.ascii_lowercase,
    "AEIOUY",
    string.ascii_uppercase,
    string.digits,
    "+/_-",
    " ",
)
_SYMBOL_TO_CLASS = np.array(
    [
        next(i for i, char_class in enumerate(_CHAR_CLASSES) if symbol in char_class)
        for symbol in ALPHABET + " "
    ]
)

# Pseudo-count given to the lower-order estimate when smoothing a higher-order one.
_BACKOFF_WEIGHT = 20.0


@dataclass(frozen=True)
class MarkovModels:
    """Two second-order Markov models. `log_ratios` holds ln(P_random / P_ordinary) for all 65 ** 3 transitions."""

    log_ratios: np.ndarray

    @classmethod
    def fit(cls, samples: DataFrame) -> MarkovModels:
        """Fit both models from the transition counts of `sample`, grouped by the `is_random` label.

        Rows with a null in either column are ignored. A model without samples is uniform.
        """
        labelled = samples.select(
            F.col("sample").cast("string"), F.col("is_random").cast("boolean")
        ).dropna()
        count_table = (
            map_slices(labelled, _count_transitions, "cell bigint, n bigint")
            .groupBy("cell")
            .agg(F.sum("n"))
            .toArrow()
        )
        counts = np.zeros(2 * _NUM_SYMBOLS**3)
        counts[count_table[0].to_numpy()] = count_table[1].to_numpy()
        ordinary_probs, random_probs = map(
            _estimate_probabilities,
            counts.reshape(2, _NUM_SYMBOLS, _NUM_SYMBOLS, _NUM_SYMBOLS),
        )
        return cls(np.log(random_probs / ordinary_probs).astype(np.float32).ravel())

    def log_likelihood_ratios(self, strings: pa.Array) -> np.ndarray:
        """Return each string's log-likelihood ratio in nats. Positive values favour the random model."""
        transition_ids, string_indices = _encode_transitions(strings)
        return np.bincount(
            string_indices, self.log_ratios[transition_ids], len(strings)
        )


def _encode_transitions(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte's index in the flattened transition table and the index of its source string."""
    data, offsets = from_binary(strings, np.uint8)
    codes = _BYTE_TO_SYMBOL[data]
    string_indices = np.repeat(np.arange(len(strings)), np.diff(offsets))
    positions = np.arange(len(codes)) - offsets[string_indices]
    context = [
        np.where(positions >= lag, np.roll(codes, lag), _NUM_SYMBOLS - 1)
        for lag in (2, 1)
    ]
    return (
        context[0] * _NUM_SYMBOLS + context[1]
    ) * _NUM_SYMBOLS + codes, string_indices


def _count_transitions(rows: pa.RecordBatch) -> Iterator[list]:
    transition_ids, string_indices = _encode_transitions(rows["sample"])
    is_random = rows["is_random"].to_numpy(zero_copy_only=False)
    yield list(
        np.unique(
            transition_ids + is_random[string_indices] * _NUM_SYMBOLS**3,
            return_counts=True,
        )
    )


def _estimate_probabilities(counts: np.ndarray) -> np.ndarray:
    """Average a character model with a character-class model that is uniform within each class."""
    one_hot = np.eye(len(_CHAR_CLASSES))[_SYMBOL_TO_CLASS]
    class_probs = _smooth_with_backoff(
        np.einsum("abc,ai,bj,ck->ijk", counts, one_hot, one_hot, one_hot, optimize=True)
    )
    return (
        _smooth_with_backoff(counts)
        + class_probs[np.ix_(_SYMBOL_TO_CLASS, _SYMBOL_TO_CLASS, _SYMBOL_TO_CLASS)]
        / one_hot.sum(axis=0)[_SYMBOL_TO_CLASS]
    ) / 2


def _smooth_with_backoff(counts: np.ndarray) -> np.ndarray:
    """Return smoothed transition probabilities, backing off to lower-order estimates for rare contexts."""
    probabilities = np.full(len(counts), 1 / len(counts))
    for ngram_counts in (counts.sum(axis=(0, 1)), counts.sum(axis=0), counts):
        probabilities = (ngram_counts + _BACKOFF_WEIGHT * probabilities) / (
            ngram_counts.sum(axis=-1, keepdims=True) + _BACKOFF_WEIGHT
        )
    return probabilities
