"""Encode texts as token ids inside a Spark task, using a `tokenizers` vocabulary file."""

from __future__ import annotations

import json
import os
from array import array
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from repotide.llm.words import from_binary, to_binary

# Limits for the per-worker word cache. Once full, it stops accepting new words.
_MAX_CACHED_WORDS = 1_000_000
_MAX_CACHED_WORD_LENGTH = 40

_ENCODE_BATCH_SIZE = 1024

# Pre-tokenizer regex of word-level vocabularies. Keeps contractions, letters, digits and symbols; drops whitespace.
_WORD_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Letters that normalisers neither compose nor change, except for case, and common trailing punctuation.
_LETTERS = "".join(
    letter
    for letter in map(chr, range(256))
    if letter.isalpha() and letter not in "ªµº"
)
_PUNCTUATION = ".,;:!?"


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder` (default `$TOKENIZER_DIR`). It must exist on every executor."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes whole texts without special tokens, padding or truncation.

    If the tokenizer drops whitespace, a text's ids are the concatenation of its words' ids, so each distinct word
    is encoded only once, which is many times faster. If it also lowercases, splits letters from punctuation and uses
    an end-of-word suffix, then `Word,` reuses the ids of `word` and `,`, and uncached alphabetic words are joined
    and encoded in batches. Any other tokenizer receives the texts unchanged.
    """

    def __init__(self, path: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(self._tokenizer.to_str())
        self._by_word = _drops_whitespace(config)
        self._ends_run = _get_end_of_word_mask(config) if self._by_word else None
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the `len(texts) + 1` offsets that delimit each text."""
        if not self._by_word:
            return from_binary(
                pa.array(self._encode_each(texts.to_pylist()), pa.large_binary()),
                np.uint32,
            )
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        parts = (
            [words.dictionary]
            if self._ends_run is None
            else _split_trailing_punctuation(words.dictionary)
        )
        encoded = pc.binary_join_element_wise(
            *map(self._look_up, parts), pa.scalar(b"", pa.large_binary())
        )
        ids, word_offsets = from_binary(encoded.take(words.indices), np.uint32)
        return ids, word_offsets[word_lists.offsets.to_numpy()]

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as binary, encoding only the cache misses."""
        words = words.dictionary_encode()
        unique_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(self._known.get, unique_words))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        is_batchable = _is_alphabetic(
            words.dictionary.take(np.array(cache_misses, int))
        ).to_numpy(zero_copy_only=False)
        is_batchable = is_batchable & (self._ends_run is not None)
        for mask, encode_fn in (
            (is_batchable, self._encode_runs),
            (~is_batchable, self._encode_each),
        ):
            indices = list(compress(cache_misses, mask.tolist()))
            for i, ids in zip(
                indices, encode_fn([unique_words[i] for i in indices]), strict=True
            ):
                encoded[i] = ids
                if (
                    len(self._known) < _MAX_CACHED_WORDS
                    and len(unique_words[i]) <= _MAX_CACHED_WORD_LENGTH
                ):
                    self._known[unique_words[i]] = ids
        return pa.array(encoded, pa.large_binary()).take(words.indices)

    def _encode_runs(self, words: list[str]) -> list[bytes]:
        if not words:
            return []
        texts = [
            " ".join(words[start : start + _ENCODE_BATCH_SIZE])
            for start in range(0, len(words), _ENCODE_BATCH_SIZE)
        ]
        ids = np.frombuffer(b"".join(self._encode_each(texts)), np.uint32)
        bounds = np.append(0, np.flatnonzero(self._ends_run[ids]) + 1)
        return to_binary(ids, bounds).to_numpy(zero_copy_only=False).tolist()

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        return [
            array("I", encoding.ids).tobytes()
            for start in range(0, len(texts), _ENCODE_BATCH_SIZE)
            for encoding in self._tokenizer.encode_batch_fast(
                texts[start : start + _ENCODE_BATCH_SIZE], add_special_tokens=False
            )
        ]


@lru_cache(maxsize=1)
def encoder_for(path: str) -> Encoder:
    """Return the cached encoder shared by this worker's tasks."""
    return Encoder(path)


def _is_alphabetic(words: pa.Array) -> pa.Array:
    return pc.match_substring_regex(words, f"^[{_LETTERS}]+$")


def _split_trailing_punctuation(words: pa.Array) -> list[pa.Array]:
    """Split alphabetic words into lowercased letters and trailing punctuation; pair others with an empty string."""
    stripped = pc.ascii_rtrim(words, _PUNCTUATION)
    is_alpha = _is_alphabetic(stripped)
    return [
        pc.if_else(is_alpha, pc.utf8_lower(stripped), words),
        pc.if_else(is_alpha, pc.utf8_ltrim(words, _LETTERS), ""),
    ]


def _get_end_of_word_mask(config: dict) -> np.ndarray | None:
    """Return a mask of end-of-word ids, or None unless each alphabetic word is lowercased and ends with exactly one."""
    suffix = config["model"].get("end_of_word_suffix")
    vocabulary = config["model"]["vocab"]
    splitter, *remaining_steps = _get_tokenizer_steps(
        config["pre_tokenizer"], "pretokenizers"
    )
    if not (
        suffix
        and splitter["type"] == "Split"
        and [step["use_regex"] for step in remaining_steps] == [False]
        and {"type": "Lowercase"}
        in _get_tokenizer_steps(config["normalizer"], "normalizers")
        and all(byte + suffix in vocabulary for byte in ByteLevel.alphabet())
        and all(
            token["content"].strip(_LETTERS + _PUNCTUATION)
            for token in config["added_tokens"]
        )
    ):
        return None
    is_word_end = np.zeros(max(vocabulary.values()) + 1, bool)
    is_word_end[
        [token_id for token, token_id in vocabulary.items() if token.endswith(suffix)]
    ] = True
    return is_word_end


def _get_tokenizer_steps(component: dict | None, steps_key: str) -> list[dict]:
    return component.get(steps_key, [component]) if component else []


def _drops_whitespace(config: dict) -> bool:
    """Return whether every tokenizer step is known not to operate across whitespace boundaries."""
    safe_normalizers = [
        {"type": "NFC"},
        {"type": "Lowercase"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    ]
    safe_splitters = [
        {"type": "Whitespace"},
        {"type": "WhitespaceSplit"},
        {
            "type": "Split",
            "pattern": {"Regex": _WORD_SPLIT_PATTERN},
            "behavior": "Removed",
            "invert": True,
        },
    ]
    first_step, *remaining_steps = _get_tokenizer_steps(
        config["pre_tokenizer"], "pretokenizers"
    ) or [None]
    return (
        first_step in safe_splitters
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and all(
            step in safe_normalizers
            for step in _get_tokenizer_steps(config["normalizer"], "normalizers")
        )
        and all(
            token["content"].split() == [token["content"]]
            for token in config["added_tokens"]
        )
    )
