import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from repotide.llm.compression_classifier import (
    CompressionClassifier,
    held_out,
    run_compression_classifier,
)
from repotide.sources.folders import read_with_inferred_schema
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import get_data_folder, make_df, rows

LABELS_SCHEMA = "doc_id bigint, label int"


def test_held_out_scores_are_accurate_and_calibrated(spark):
    folder = get_data_folder("sf0.1")
    scored = run_compression_classifier(spark, folder).join(
        read_with_inferred_schema(spark, folder, "labels"), "doc_id"
    )
    score, predicted, quality = np.array(
        rows(scored.filter("held_out"), "score", "predicted", "quality")
    ).T
    assert (predicted == quality).mean() > 0.97
    assert (predicted[quality == 0] == 0).mean() > 0.9
    assert abs(score.mean() - quality.mean()) < 0.02


def test_scores_are_independent_of_held_out_labels_extra_columns_and_partitioning(
    spark, folder, tmp_path
):
    flipped_label = F.when(held_out(), 1 - F.col("quality")).otherwise(F.col("quality"))
    read_with_inferred_schema(spark, folder, "labels").withColumn(
        "quality", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    docs = read_with_inferred_schema(spark, folder, "documents").select(
        "doc_id", "text"
    )
    docs.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    baseline = rows(run_compression_classifier(spark, folder))
    assert rows(run_compression_classifier(spark, str(tmp_path))) == baseline
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, held_out, *_ in baseline
    )


def test_scores_edge_case_rows_and_does_not_truncate_long_texts(spark):
    # Negative examples are synthetic texts, deliberately corrupted for this test.
    def make_corrupted_text(seed, count=80):
        return prose(seed, count).upper().replace(" ", "!! ")

    train_texts = [
        *map(prose, range(20)),
        *map(make_corrupted_text, range(20)),
        None,
        prose(0),
        "unnamed",
    ]
    docs = with_conflicting_columns(
        documents(spark, train_texts, [*range(41), 0, None])
    )
    labels = [
        *((i, int(i < 20)) for i in range(41)),
        (0, 1),
        (None, 0),
        (1, None),
        (2, 7),
    ]
    classifier = CompressionClassifier.fit(docs, make_df(spark, LABELS_SCHEMA, labels))

    test_texts = [
        prose(50),
        make_corrupted_text(51),
        f"{prose(52, 500)} {make_corrupted_text(53, 30_000)}",
        *EDGE_CASE_TEXTS,
    ]
    scores = [
        score
        for _, score in rows(
            classifier.score(documents(spark, test_texts)), "doc_id", "score"
        )
    ]
    assert [score >= 0.5 for score in scores[:3]] == [True, False, False]
    assert all(0 <= score <= 1 for score in scores) and scores[3] == scores[4]
    assert classifier.score(docs).count() == len(train_texts)
    assert rows(classifier.score(documents(spark, []))) == []


@pytest.mark.parametrize("labels, share", [([], 1 / 2), ([(0, 1), (1, 1)], 3 / 4)])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labels, share):
    docs = documents(spark, [prose(1), prose(2), None])
    scored = CompressionClassifier.fit(
        docs, make_df(spark, LABELS_SCHEMA, labels)
    ).score(docs)
    assert [score for (score,) in rows(scored, "score")] == pytest.approx([share] * 3)
