"""A quality classifier based on two zstandard dictionaries, one trained on good text and one on bad.

A text is scored by how many bytes the good dictionary saves over the bad one, per byte of text. Platt scaling
converts that saving to a probability. Scoring is one pass over the corpus with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.llm.corpus import map_slices, materialize_to_storage, text_or_empty
from repotide.operators.windows import top_k
from repotide.sources.folders import read_with_inferred_schema

# Compress texts in independent blocks. Otherwise back-references within a long text would outweigh the dictionary.
BLOCK_BYTES = 1024

_COMPRESSION_LEVEL = 3
_NUM_FOLDS = 3


@dataclass(frozen=True)
class CompressionDictionaries:
    bad: bytes
    good: bytes

    @classmethod
    def train(
        cls, blocks: Sequence[tuple[int, bytes]], size: int
    ) -> CompressionDictionaries:
        """Train on (label, block) pairs. A class with too little training data falls back to a raw-content dictionary."""

        def train_dictionary(label: int) -> bytes:
            samples = [block for block_label, block in blocks if block_label == label]
            try:
                return zstandard.train_dictionary(
                    size, samples, k=200, d=8, level=_COMPRESSION_LEVEL
                ).as_bytes()
            except zstandard.ZstdError:
                return b"".join(samples)[:size]

        return cls(train_dictionary(0), train_dictionary(1))

    def savings(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return (size with the bad dictionary - size with the good one) / uncompressed size per text, or 0 if empty."""
        compress_bad, compress_good = (
            zstandard.ZstdCompressor(
                _COMPRESSION_LEVEL,
                zstandard.ZstdCompressionDict(content),
                write_dict_id=False,
            ).compress
            for content in (self.bad, self.good)
        )

        def compute_saving(text: bytes) -> float:
            blocks = (
                text[start : start + BLOCK_BYTES]
                for start in range(0, len(text), BLOCK_BYTES)
            )
            return sum(
                len(compress_bad(block)) - len(compress_good(block)) for block in blocks
            ) / max(len(text), 1)

        return np.array([compute_saving(text) for text in texts], float)


@dataclass(frozen=True)
class CompressionClassifier:
    dictionaries: CompressionDictionaries
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_documents: int = 4000,
        max_blocks: int = 6000,
        dictionary_bytes: int = 110_000,
    ) -> CompressionClassifier:
        """Train on the documents whose `doc_id` has a `label` of 1 (good) or 0 (bad).

        Samples the `max_documents` labelled ids with the lowest hashes. Each dictionary is trained on at most
        `max_blocks` blocks of their texts, which bounds the data collected to the driver. Calibration uses
        out-of-fold savings to avoid leakage, since a dictionary compresses its own training data too well.

        Null ids and other labels are ignored, and rows are deduplicated. With fewer than two classes, every score
        is the smoothed fraction of good labels.
        """
        labels = labels.select("doc_id", F.col("label").try_cast("int")).filter(
            "doc_id IS NOT NULL AND label IN (0, 1)"
        )
        sampled_labels = (
            labels.distinct()
            .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
            .limit(max_documents)
        )
        sample = (
            docs.select("doc_id", _text_bytes())
            .join(F.broadcast(sampled_labels), "doc_id")
            .distinct()
        )
        sample = materialize_to_storage(
            sample.select(
                "label",
                "text",
                F.pmod(F.xxhash64("text"), F.lit(_NUM_FOLDS)).alias("fold"),
            )
        )

        block_start = F.explode(
            F.sequence(F.lit(1), F.length("text"), F.lit(BLOCK_BYTES))
        )
        blocks = sample.filter("length(text) > 0").withColumn("start", block_start)
        blocks = blocks.select(
            "fold",
            "label",
            F.substring("text", F.col("start"), BLOCK_BYTES).alias("block"),
        )
        blocks = top_k(
            blocks.distinct(), max_blocks, ["label"], [F.xxhash64("block"), "fold"]
        ).collect()
        blocks.sort(key=lambda row: row.place)

        def train_excluding_fold(fold: int | None) -> CompressionDictionaries:
            return CompressionDictionaries.train(
                [(b.label, bytes(b.block)) for b in blocks if b.fold != fold],
                dictionary_bytes,
            )

        fold_dictionaries = [train_excluding_fold(fold) for fold in range(_NUM_FOLDS)]
        out_of_fold_rows = map_slices(
            sample,
            partial(_compute_out_of_fold_savings, fold_dictionaries),
            "saving double, label int",
        ).collect()
        savings, sample_labels = (
            np.array(sorted(out_of_fold_rows), float).reshape(-1, 2).T
        )
        return cls(
            train_excluding_fold(None), *_fit_platt_scaling(savings, sample_labels)
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `score` (the probability of the good class) and `saving` for every row.

        Each row is scored independently on its full text. A null text is treated as empty and has a saving of 0.
        """
        texts = docs.select(F.col("doc_id").cast("bigint"), _text_bytes())
        return map_slices(
            texts, self._score_rows, "doc_id bigint, score double, saving double"
        )

    def _score_rows(self, rows: pa.RecordBatch) -> Iterator[list]:
        savings = self.dictionaries.savings(rows["text"].to_pylist())
        yield [rows["doc_id"], _sigmoid(self.slope * savings + self.intercept), savings]


def _text_bytes() -> Column:
    return text_or_empty().cast("binary").alias("text")


def _compute_out_of_fold_savings(
    folds: Sequence[CompressionDictionaries], rows: pa.RecordBatch
) -> Iterator[list]:
    for fold, dictionaries in enumerate(folds):
        fold_rows = rows.filter(rows["fold"].to_numpy() == fold)
        yield [dictionaries.savings(fold_rows["text"].to_pylist()), fold_rows["label"]]


def _fit_platt_scaling(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a slope and intercept by Platt scaling. Smoothed targets keep both finite on separable classes."""
    n_good, n_bad = labels.sum(), (1 - labels).sum()
    if not (n_good and n_bad and np.ptp(scores)):
        return 0.0, float(np.log((n_good + 1) / (n_bad + 1)))
    targets = np.where(labels == 1, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    features = np.stack(
        [(scores - scores.mean()) / scores.std(), np.ones_like(scores)], axis=1
    )
    weights = np.zeros(2)
    for _ in range(200):
        probabilities = _sigmoid(features @ weights)
        hessian = features.T * (
            probabilities * (1 - probabilities)
        ) @ features + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (targets - probabilities))
        weights += step / max(1.0, np.abs(step).max())
    slope = weights[0] / scores.std()
    return float(slope), float(weights[1] - slope * scores.mean())


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def held_out() -> Column:
    """Return whether a document is in the held-out test split, about a third of the corpus."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def run_compression_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the quality labels outside the held-out split, and score every document."""
    docs = read_with_inferred_schema(spark, folder, "documents")
    labels = (
        read_with_inferred_schema(spark, folder, "labels")
        .filter(~held_out())
        .selectExpr("doc_id", "quality AS label")
    )
    scored = CompressionClassifier.fit(docs, labels).score(docs)
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted, "saving"
    )
