from collections import Counter

import pytest

import corpus_pipeline
from repotide.llm.corpus import materialize_to_storage
from repotide.llm.token_files import read_tokens
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    prose,
    with_conflicting_columns,
)
from tests.support import make_df, collect_rows, rows


@pytest.fixture
def tables(spark, tmp_path):
    make_df(spark, "item_id bigint, text string", [(1, prose(999, 30))]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_stages_filter_expected_rows_and_tokens_preserve_mix_order(
    spark, settings, tables
):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    clean = [(i, prose(i), ("a", "b", None)[i % 3]) for i in range(48)]
    duplicates = [
        clean[0],
        (100, prose(1), "b"),
        (101, prose(2, 75), None),
        (None, prose(3), "a"),
    ]
    contaminated = [(200, f"{prose(200)} {prose(999, 30)}", "a")]
    low_quality = [(300 + i, text, "a") for i, text in enumerate(EDGE_CASE_TEXTS)]
    docs = input_df = with_conflicting_columns(
        make_df(
            spark, DOCUMENTS_SCHEMA, clean + duplicates + contaminated + low_quality
        )
    )

    *filters, (_, mix), (_, write) = corpus_pipeline.STAGES
    for (_, stage), expected in zip(
        filters,
        [clean + duplicates + contaminated, clean + contaminated, clean],
        strict=True,
    ):
        docs = materialize_to_storage(stage(spark, docs, tables))
        assert docs.dtypes == input_df.dtypes
        assert Counter(rows(docs, "doc_id", "text", "source")) == Counter(expected)

    mixed_df = mix(spark, docs, tables)
    assert mixed_df.dtypes == input_df.dtypes
    assert Counter(rows(mixed_df, "source")) == {("a",): 30, ("b",): 12, (None,): 6}
    tokens_df = write(spark, materialize_to_storage(mixed_df), tables)
    assert collect_rows(tokens_df.orderBy("start"), "doc_id") == collect_rows(
        mixed_df, "doc_id"
    )


def test_low_quality_corpus_produces_empty_token_files(spark, tables):
    make_df(
        spark, DOCUMENTS_SCHEMA, [(1, None, None), (2, "short", "a")]
    ).write.parquet(f"{tables}/documents.parquet")
    assert rows(corpus_pipeline.run(spark, tables, f"{tables}/tokens")) == []
    assert rows(read_tokens(spark, f"{tables}/tokens")) == []


def test_cli_prints_input_row_count_per_stage(spark, tables, capsys):
    docs = [
        (1, prose(1), "a"),
        (2, prose(1), "a"),
        (3, "short", "a"),
        (4, f"{prose(4)} {prose(999, 30)}", "a"),
    ]
    make_df(spark, DOCUMENTS_SCHEMA, docs).write.parquet(f"{tables}/documents.parquet")
    corpus_pipeline.main([tables, f"{tables}/tokens"], spark)

    ((doc_id, n_tokens),) = rows(
        read_tokens(spark, f"{tables}/tokens"), "doc_id", "n_tokens"
    )
    assert doc_id == 1
    assert capsys.readouterr().out.splitlines() == [
        "quality_rules: 4 rows in",
        "near_duplicates: 3 rows in",
        "decontamination: 2 rows in",
        "curriculum_mix: 1 rows in",
        "token_files: 1 rows in",
        f"{n_tokens} ids written to {tables}/tokens",
    ]
