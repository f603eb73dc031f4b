import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from repotide.llm import simple8b
from repotide.llm.token_files import (
    VOCABULARY_FILE,
    read_manifest,
    read_token_range,
    read_tokens,
    run_token_files,
    stored_order,
    write_tokens,
)
from repotide.llm.tokenizing import Encoder, get_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    deterministic_settings,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support import sort_rows, rows

TRICKY_TEXTS = [
    "It's 12.50, we'll <|endoftext|> a<|startoftext|>b",
    "ΟΔΟΣ ΟΔΟΣ. ' s 's",
    "漢字 かな\n한글 ᄒ ᅡ",
]


def compute_expected_ids(texts):
    """Yield the start offset, token count and serialized token IDs for each text."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(VOCABULARY_FILE))
    start = 0
    for text in texts:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        yield start, len(ids), np.array(ids, "<u4").tobytes()
        start += len(ids)


@deterministic_settings
@given(
    st.lists(st.tuples(st.integers(0, 64), st.integers(1, 130)), max_size=8),
    st.integers(1, 300),
)
def test_blocks_decode_independently_for_any_bit_width(runs, block_size):
    values = np.array(
        [(2**bits - 1) >> i % 2 for bits, count in runs for i in range(count)],
        np.uint64,
    )
    bounds = np.array([*range(0, len(values), block_size), len(values)])
    packed = simple8b.pack(values, bounds)
    assert (
        simple8b.unpack(packed.words, packed.exceptions)[0].tolist() == values.tolist()
    )
    for i in range(min(len(bounds) - 1, 5)):
        words = packed.words[slice(*packed.block_offsets[i : i + 2])]
        exceptions = packed.exceptions[slice(*packed.exception_offsets[i : i + 2])]
        assert (
            simple8b.unpack(words, exceptions)[0].tolist()
            == values[bounds[i] : bounds[i + 1]].tolist()
        )


def test_unpack_selected_uses_matching_exceptions():
    values = np.array([2**60, 1, 2**61, 2, 2**62, 3], np.uint64)
    packed = simple8b.pack(values, np.array([0, 2, 4, 6]))
    word_indices = np.arange(*packed.block_offsets[1:3])
    assert simple8b.unpack_selected(packed.words, packed.exceptions, word_indices)[
        0
    ].tolist() == [2**61, 2]


def test_pack_maximizes_values_per_word():
    values = np.array(
        [*[0] * 120, *[1] * 60, 2**15 - 1, 1, 2, 3, 2**15, 4, 5, 2**60, 7], np.uint64
    )
    packed = simple8b.pack(values, np.array([0, len(values)]))
    assert packed.words.tolist() == [
        1 << 60,
        2 << 60 | 2**60 - 1,
        12 << 60 | 3 << 45 | 2 << 30 | 1 << 15 | 2**15 - 1,
        13 << 60 | 5 << 40 | 4 << 20 | 2**15,
        0,
        15 << 60 | 7,
    ]
    assert packed.exceptions.tolist() == [2**60]


@pytest.mark.parametrize("vocabulary", [VOCABULARY_FILE, "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_with_cold_and_warm_cache(vocabulary):
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *TRICKY_TEXTS,
        *list(load_sample_texts().values())[:20],
    ]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(vocabulary))
    encoder = Encoder(get_tokenizer_path(vocabulary))
    for _ in range(2):
        ids, bounds = encoder.encode(pa.array(["skipped", *texts]).slice(1))
        actual = [ids[start:end].tolist() for start, end in zip(bounds, bounds[1:])]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


def test_edge_case_rows_round_trip_in_id_order_across_shards(spark, settings, tmp_path):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    texts = [*EDGE_CASE_TEXTS, *TRICKY_TEXTS, prose(1, 30_000), "twice", "twice"]
    doc_ids = [None, *range(-3, len(texts) - 6), 99, 99]
    docs = with_conflicting_columns(documents(spark, texts[::-1], doc_ids[::-1]))
    write_tokens(docs, str(tmp_path), get_tokenizer_path(VOCABULARY_FILE), block_ids=7)
    assert rows(read_tokens(spark, str(tmp_path))) == sort_rows(
        (i, *row) for i, row in zip(doc_ids, compute_expected_ids(texts))
    )
    assert read_manifest(spark, str(tmp_path)).count() > 4


def test_range_read_returns_exact_slice_across_block_and_document_boundaries(
    spark, settings, tmp_path
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    texts = [prose(1), None, "", prose(2, 300), "one", prose(3)]
    write_tokens(
        documents(spark, texts),
        str(tmp_path),
        get_tokenizer_path(VOCABULARY_FILE),
        block_ids=7,
    )
    encoded_docs = list(compute_expected_ids(texts))
    second_start = encoded_docs[1][0]
    last_start = encoded_docs[-1][0]
    total_tokens = sum(count for _, count, _ in encoded_docs)
    for start, end in [
        (-5, 2**40),
        (7, 14),
        (9, 10),
        (second_start - 3, last_start + 9),
        (second_start, last_start),
        (9, 9),
        (total_tokens, 2**40),
    ]:
        expected = []
        for doc_id, (doc_start, count, data) in enumerate(encoded_docs):
            low = max(start - doc_start, 0)
            high = min(end - doc_start, count)
            expected += [
                (doc_id, doc_start + low, high - low, data[4 * low : 4 * high])
            ] * (low < high)
        assert rows(read_token_range(spark, str(tmp_path), start, end)) == expected


def test_duplicate_rows_are_distributed_across_shards(spark, settings, tmp_path):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs = spark.range(400, numPartitions=8).selectExpr(
        "7L AS doc_id", "'the same' AS text"
    )
    write_tokens(docs, str(tmp_path), get_tokenizer_path(VOCABULARY_FILE))
    assert rows(read_tokens(spark, str(tmp_path))) == [
        (7, *row) for row in compute_expected_ids(["the same"] * 400)
    ]
    assert max(rows(read_manifest(spark, str(tmp_path)), "n_documents")) <= (100,)


def test_stored_order_sorts_part_numbers_beyond_five_digits(spark, tmp_path):
    part_numbers = [9, 20_000, 99_999, 100_000]
    (tmp_path / "docs").mkdir()
    for number in part_numbers:
        part = pa.table({"doc_id": [number, -number], "text": ["first", "second"]})
        pq.write_table(part, tmp_path / "docs" / f"part-{number:05d}-c000.parquet")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    write_tokens(
        docs,
        f"{tmp_path}/tokens",
        get_tokenizer_path(VOCABULARY_FILE),
        order=stored_order(),
    )
    actual = rows(read_tokens(spark, f"{tmp_path}/tokens"), "start", "doc_id")
    assert [doc_id for _, doc_id in actual] == [
        expected_id for number in part_numbers for expected_id in (number, -number)
    ]


def test_sample_checksums_match_expected_token_ids(spark, folder):
    doc_ids, texts = zip(*sorted(load_sample_texts().items()))
    expected = [
        (i, start, count, zlib.crc32(data))
        for i, (start, count, data) in zip(doc_ids, compute_expected_ids(texts))
    ]
    assert rows(run_token_files(spark, folder)) == expected


def test_empty_input_round_trips(spark, tmp_path):
    write_tokens(
        documents(spark, []), str(tmp_path), get_tokenizer_path(VOCABULARY_FILE)
    )
    assert rows(read_tokens(spark, str(tmp_path))) == []


def test_reading_truncated_shard_raises(spark, tmp_path):
    write_tokens(
        documents(spark, [prose(1)]),
        f"{tmp_path}/whole",
        get_tokenizer_path(VOCABULARY_FILE),
    )
    shards_df = spark.read.parquet(f"{tmp_path}/whole/shards")
    shards_df.withColumn("words", F.expr("substring(words, 9)")).write.parquet(
        f"{tmp_path}/cut/shards"
    )
    read_manifest(spark, f"{tmp_path}/whole").write.parquet(f"{tmp_path}/cut/manifest")
    with pytest.raises(PythonException, match="damaged"):
        read_tokens(spark, f"{tmp_path}/cut").collect()
    with pytest.raises(PythonException, match="damaged"):
        read_token_range(spark, f"{tmp_path}/cut", 0, 10_000).collect()


def test_encoder_matches_full_text_tokenization_for_latin_letters_and_punctuation():
    path = get_tokenizer_path(VOCABULARY_FILE)
    chars = [chr(code) for code in range(0x180)]
    texts = [
        f"{char} Ab{char} {char}cD. x{char},? ..{char} Y.{char} {char}'s J̌{char}"
        for char in chars
    ]
    texts += ["<|endoftext|>. <|ENDOFTEXT|> endoftext", "", " . ", "a</w> b"]
    ids, bounds = Encoder(path).encode(pa.array(texts))
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [token_ids.tolist() for token_ids in np.split(ids, bounds[1:-1])] == [
        encoding.ids for encoding in expected
    ]
