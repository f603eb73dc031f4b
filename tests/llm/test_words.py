import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from repotide.llm.corpus import iter_batch_slices
from repotide.llm.words import (
    TokenizedTexts,
    from_binary,
    to_binary,
    rolling_hashes,
    rolling_min,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, deterministic_settings, split


@deterministic_settings
@given(st.lists(st.text("ab\x00é \n\t", max_size=120), min_size=1, max_size=6))
def test_tokenization_matches_split_and_hashes_identify_words(texts):
    texts = [*texts, *EDGE_CASE_TEXTS[1:], "y" * 48, "y" * 49, "y" * 48 + "z"]
    words = TokenizedTexts.of(pa.array(["skipped", *texts]).slice(1))
    decoded_words = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert [
        decoded_words[start:end] for start, end in zip(words.bounds, words.bounds[1:])
    ] == list(map(split, texts))
    hashes = words.hashes().tolist()
    assert (
        len(set(decoded_words))
        == len(set(hashes))
        == len(set(zip(decoded_words, hashes)))
    )


@deterministic_settings
@given(st.lists(st.sampled_from("ab"), max_size=90), st.integers(1, 40))
def test_rolling_hashes_match_iff_windows_are_equal(letters, width):
    values = TokenizedTexts.of(pa.array([" ".join(letters)])).hashes()
    windows = [
        tuple(values[i : i + width].tolist()) for i in range(len(values) - width + 1)
    ]
    hashes = rolling_hashes(values, width).tolist()
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )
    assert rolling_min(values, width).tolist() == list(map(min, windows))


def test_sliced_binary_array_round_trips():
    values, offsets = from_binary(
        to_binary(np.arange(6, dtype=np.uint32), np.array([0, 2, 2, 6])).slice(1),
        np.uint32,
    )
    assert (values.tolist(), offsets.tolist()) == ([2, 3, 4, 5], [0, 0, 4])


def test_batch_slices_cover_all_rows_and_split_after_long_text():
    batch = pa.record_batch({"text": ["a" * 3, None, "b" * 100, "c", "d"]})
    assert [batch_slice.num_rows for batch_slice in iter_batch_slices(batch, 20)] == [
        3,
        2,
    ]
    assert list(iter_batch_slices(batch.slice(0, 0), 20)) == []
