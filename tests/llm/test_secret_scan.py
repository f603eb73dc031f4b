"""All keys, tokens and passwords in this file are synthetic test data."""

import hashlib
import random
import re
import string

import pytest

from repotide.llm.markov import MarkovModels
from repotide.llm.secret_scan import bootstrap_samples, find_secrets, run_secret_scan
from repotide.sources.folders import read_with_inferred_schema
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support import make_df, rows

SAMPLES_SCHEMA = "sample string, is_random boolean"
HEX = "0123456789abcdef" * 2


def find_pattern_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        (m.start(), 0, m.end())
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 8
    ]
    matches += [
        (m.start(), 1, m.end())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    matches += [
        (m.start(), 2, m.end())
        for m in re.finditer("[0-9a-f]+", text)
        if len(m[0]) >= 32
    ]
    return [
        f"{('assign', 'access', 'hex')[kind]}:{start}:{end}"
        for start, kind, end in sorted(matches)
    ]


def test_pattern_spans_match_brute_force_and_are_preserved_in_output(spark, tmp_path):
    tricky_texts = [
        f'😀é token = "{HEX}" and {HEX[1:]} and X{HEX}0g',
        "API_KEY:AKIAMADEUP000000 AKIAMADEUP00000 apikey='1234567' Passwd\" :  '12345678",
        "token=token=abcdefgh secret=token :abcdefgh toKen=abcdefgh ſecret=abcdefgh password=\nabcdefgh",
        f"{prose(1, 50_000)} secret:a.b-c_d+e/f=",
    ]
    texts = [*tricky_texts, *EDGE_CASE_TEXTS, *load_sample_texts().values()]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    for text, (_, *counts, digest, spans, _) in zip(
        texts, rows(run_secret_scan(spark, str(tmp_path))), strict=True
    ):
        expected = find_pattern_spans(text or "")
        assert counts == [
            sum(span.startswith(kind) for span in expected)
            for kind in ("assign", "access", "hex")
        ]
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span and not span.startswith("random")
        ] == expected


def test_assignment_span_includes_name_but_min_length_applies_to_value(spark, tmp_path):
    spans_by_text = {
        "😀 my_Token = 'abcdefgh'": "assign:5:22",
        f"secret={HEX}": "assign:0:39,hex:7:39",
        'api_key": "AKIAMADEUP000000"': "assign:0:27,access:11:27",
        "password = 1234567": "",
    }
    documents(spark, spans_by_text).write.parquet(f"{tmp_path}/documents.parquet")
    actual = rows(
        run_secret_scan(spark, str(tmp_path)), "doc_id", "spans", "base_sha256"
    )
    assert actual == [
        (i, spans, hashlib.sha256(spans.encode()).hexdigest())
        for i, spans in enumerate(spans_by_text.values())
    ]


def test_models_trained_on_corpus_distinguish_unseen_keys_from_identifiers(
    spark, folder
):
    corpus_df = read_with_inferred_schema(spark, folder, "documents")
    models = MarkovModels.fit(bootstrap_samples(corpus_df))
    rng = random.Random(1)
    alphabets = [
        string.ascii_letters + string.digits + "+/",
        string.ascii_uppercase + "234567",
        "0123456789ABCDEF",
    ]
    keys = ["".join(rng.choices(alphabets[i % 3], k=20 + i % 30)) for i in range(300)]
    identifiers = [
        name
        for module in (pytest, re, spark.catalog, corpus_df)
        for name in dir(module)
        if len(name) >= 16
    ]
    identifiers += [
        "internationalization",
        "MAX_RETRY_COUNT_2024",
        "docs/getting-started/index",
        "getElementsByClassName",
    ]

    def compute_flagged_rate(docs):
        return (
            find_secrets(docs, models)
            .selectExpr("avg(int(array_contains(secrets.kind, 'random')))")
            .first()[0]
        )

    assert (
        compute_flagged_rate(documents(spark, [f"use {key} here" for key in keys]))
        > 0.97
    )
    assert compute_flagged_rate(documents(spark, identifiers)) < 0.05
    assert compute_flagged_rate(corpus_df) < 0.02


def test_detection_follows_training_labels_and_scans_edge_case_rows_independently(
    spark,
):
    samples = [
        ("xyzzy" * 9, True),
        ("plain" * 9, False),
        (None, True),
        ("", False),
        ("unlabelled", None),
    ]
    models = MarkovModels.fit(make_df(spark, SAMPLES_SCHEMA, samples))
    text = f"é {'plain' * 4} {'xyzzy' * 4}"
    secrets_df = find_secrets(
        with_conflicting_columns(documents(spark, [text, text, None], [1, 1, None])),
        models,
    )
    assert rows(secrets_df, "doc_id", "secrets.start", "secrets.end") == [
        (None, [], []),
        (1, [23], [43]),
        (1, [23], [43]),
    ]


def test_empty_corpus_has_no_secrets(spark):
    docs = documents(spark, [])
    assert rows(find_secrets(docs, MarkovModels.fit(bootstrap_samples(docs)))) == []
