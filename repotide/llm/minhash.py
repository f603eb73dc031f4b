"""Shingle sets, their MinHash signatures, and the sequential Bayesian test on pairs of signatures."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash

from repotide.llm.words import (
    GOLDEN_RATIO_64,
    TokenizedTexts,
    mix64,
    find_run_starts,
    rolling_hashes,
)

_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)

# Number of shingles permuted per batch. Bounds memory usage for long texts.
_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for near-duplicate detection, with a configurable similarity threshold and recall.

    Two texts match if the Jaccard similarity of their shingle sets (`shingle_words` words per shingle) is at least
    `similarity_percent`. A pair at similarity s shares none of the bands with probability
    `(1 - s ** band_rows) ** bands`: by default 2e-6 at the threshold, and 5e-9 at 0.8. The Bayesian test prunes a
    pair only if its posterior probability of reaching the threshold is below `miss_probability`.
    """

    shingle_words: int = 5
    similarity_percent: int = 75
    bands: int = 48
    band_rows: int = 5
    batch_rows: int = 30
    miss_probability: float = 1e-6

    @property
    def length(self) -> int:
        return self.bands * self.band_rows

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text after lower-casing A-Z.

        A text with fewer than `shingle_words` words becomes a single shingle. A text with no words has none.
        """
        words = TokenizedTexts.of(texts, _LOWERCASE_TABLE)
        hashes = words.hashes()
        shingles = rolling_hashes(hashes, self.shingle_words)
        shingle_sets = []
        for start, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
            if end - start >= self.shingle_words:
                sorted_shingles = np.sort(
                    shingles[start : end - self.shingle_words + 1]
                )
                shingle_sets.append(sorted_shingles[find_run_starts(sorted_shingles)])
            else:
                shingle_sets.append(
                    np.array(
                        [xxhash.xxh3_64_intdigest(hashes[start:end])] * (end > start),
                        np.uint64,
                    )
                )
        return shingle_sets

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return each set's minimum shingle under each of `length` permutations, or zeros for an empty set."""
        multipliers = (
            mix64(
                np.arange(1, self.length + 1, dtype=np.uint64) * GOLDEN_RATIO_64
            ).astype(np.uint32)
            | 1
        )
        signatures = np.zeros((len(shingle_sets), self.length), np.uint64)
        for signature, shingles in zip(signatures, shingle_sets):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                batch = shingles[start : start + _SHINGLE_BATCH_SIZE]
                min_shingles = batch[
                    (multipliers[:, None] * batch.astype(np.uint32)).argmin(axis=1)
                ]
                if start:
                    keep_previous = (
                        signature.astype(np.uint32) * multipliers
                        <= min_shingles.astype(np.uint32) * multipliers
                    )
                    min_shingles = np.where(keep_previous, signature, min_shingles)
                signature[:] = min_shingles
        return signatures

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band of each signature to an LSH bucket id. Signatures that agree on a band share its bucket."""
        banded = signatures.reshape(len(signatures), self.bands, self.band_rows)
        buckets = np.arange(self.bands, dtype=np.uint64)
        for row in range(self.band_rows):
            buckets = mix64(buckets * GOLDEN_RATIO_64 + banded[:, :, row])
        return buckets.view(np.int64)

    @cached_property
    def least_matches(self) -> dict[int, int]:
        """Map the number of rows compared after each batch to the minimum matches needed to avoid pruning.

        With a uniform prior, m matches in n rows give the similarity a Beta(m + 1, n - m + 1) posterior, whose
        mass above the threshold t is P(Binomial(n + 1, t) <= m). `miss_probability` is split evenly across batches.
        """
        sample_sizes = [
            *range(self.batch_rows, self.length, self.batch_rows),
            self.length,
        ]
        t = self.similarity_percent / 100

        def compute_min_matches(n: int) -> int:
            tail_probs = accumulate(
                math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m) for m in range(n)
            )
            return sum(
                prob < self.miss_probability / len(sample_sizes) for prob in tail_probs
            )

        return {n: compute_min_matches(n) for n in sample_sizes}

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the indices i of the signature pairs (`left[i]`, `right[i]`) that are not pruned in any batch.

        Implements the BayesLSH-Lite test (Satuluri and Parthasarathy, 2012).
        """
        active_pairs = np.arange(len(left))
        matches = np.zeros(len(left), np.int64)
        start = 0
        for end, min_matches in self.least_matches.items():
            batch = np.ascontiguousarray(signatures[:, start:end])
            matches += (batch[left[active_pairs]] == batch[right[active_pairs]]).sum(
                axis=1
            )
            active_pairs = active_pairs[matches >= min_matches]
            matches = matches[matches >= min_matches]
            start = end
            if not len(active_pairs):
                break
        return active_pairs

    def linked(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether two full shingle sets meet the Jaccard threshold, using integer arithmetic."""
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        return overlap > 0 and 100 * overlap >= self.similarity_percent * (
            len(left) + len(right) - overlap
        )
