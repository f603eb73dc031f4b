"""Detect secrets in documents using three fixed regex patterns and Markov models that flag long random tokens.

The scan is a single pass with no shuffle. The models have a fixed size of about one megabyte.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.llm.corpus import let, map_slices, text_or_empty
from repotide.llm.markov import MarkovModels
from repotide.sources.folders import read_with_inferred_schema


@dataclass(frozen=True)
class Pattern:
    """Finds leftmost, non-overlapping matches of `regex` whose last group has at least `least_length` characters."""

    kind: str
    regex: str
    least_length: int = 1

    def find(self, texts: pa.Array) -> Iterator[tuple[int, int, int, str]]:
        """Yield each match's row index, start, end and full text. Only matching rows are converted to Python strings."""
        compiled = re.compile(self.regex, re.ASCII)
        for row_idx in pc.indices_nonzero(
            pc.match_substring_regex(texts, self.regex)
        ).to_pylist():
            for match in compiled.finditer(texts[row_idx].as_py()):
                if len(match[compiled.groups]) >= self.least_length:
                    yield row_idx, *match.span(), match[0]


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

PATTERNS = (
    Pattern("assign", _ASSIGNMENT_PATTERN, 8),
    Pattern("access", r"(AKIA[A-Z0-9]+)", 16),
    Pattern("hex", r"([0-9a-f]{32,})"),
)

RANDOM = "random"

# Repeated separators, as in horizontal rules and `__names__`, say nothing about whether a token is random.
_SEPARATOR_RUN_PATTERN = "[+/_-]{2,}"


def find_secrets(
    docs: DataFrame,
    models: MarkovModels,
    min_length: int = 16,
    least_nats: float = 0.75,
) -> DataFrame:
    """Return `doc_id` and `secrets` for every row, where `secrets` is an array of (`kind`, `start`, `end`) spans.

    Offsets are in code points, and `end` is exclusive. Spans are sorted by start, then by kind in the order of
    `PATTERNS` followed by `RANDOM`. An assignment spans from its keyword, such as `token`, to the end of its value.
    A token of at least `min_length` characters is flagged as random if its log-likelihood ratio is at least
    `least_nats` per character, unless a pattern match already covers it entirely. Null text is treated as empty,
    and each row is scanned independently.
    """
    texts_df = docs.select(
        F.col("doc_id").cast("bigint"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    tokens = Pattern(RANDOM, rf"([A-Za-z0-9+/_-]{{{min_length},}})")
    schema = "doc_id bigint, secrets array<struct<kind: string, start: int, end: int>>"
    return map_slices(
        texts_df, partial(_scan_batch, models, tokens, least_nats), schema
    )


def _scan_batch(
    models: MarkovModels, tokens: Pattern, least_nats: float, rows: pa.RecordBatch
) -> Iterator[list]:
    spans_by_row: list[list[tuple[str, int, int]]] = [[] for _ in range(rows.num_rows)]
    for pattern in PATTERNS:
        for row_idx, start, end, _ in pattern.find(rows["text"]):
            spans_by_row[row_idx].append((pattern.kind, start, end))

    candidates = list(tokens.find(rows["text"]))
    values = pa.array([value for *_, value in candidates], pa.large_string())
    ratios = models.log_likelihood_ratios(
        pc.replace_substring_regex(values, _SEPARATOR_RUN_PATTERN, "")
    )
    nats_per_char = ratios / pc.binary_length(values).to_numpy()
    for candidate_idx in np.flatnonzero(nats_per_char >= least_nats):
        row_idx, start, end, _ = candidates[candidate_idx]
        spans_by_row[row_idx].append((RANDOM, start, end))
    yield [
        rows["doc_id"],
        [list(_sort_and_filter_spans(spans)) for spans in spans_by_row],
    ]


def _sort_and_filter_spans(
    spans: list[tuple[str, int, int]],
) -> Iterator[tuple[str, int, int]]:
    max_end = 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if kind != RANDOM or end > max_end:
            yield kind, start, end
        max_end = max(max_end, end)


def bootstrap_samples(docs: DataFrame, max_documents: int = 300) -> DataFrame:
    """Generate training samples (`sample`, `is_random`) for a corpus without hand-labelled data.

    Samples are drawn from the `max_documents` documents with the lowest id hashes. Negative samples are their plain
    words, alone or joined as in identifiers, paths and file names, so the model learns the corpus's own languages.
    Positive samples are digests of those words, in the encodings commonly used for keys.
    """
    id_hash = F.xxhash64("doc_id")
    max_hash = (
        docs.select(id_hash.alias("rank"))
        .orderBy("rank")
        .limit(max_documents)
        .agg(F.max("rank"))
        .first()[0]
    )
    texts_df = (
        docs.filter(id_hash <= F.lit(max_hash))
        .select(text_or_empty().alias("text"))
        .distinct()
    )
    plain_words = F.regexp_extract_all(
        "text", F.lit(r"(?<![\w+/-])[A-Z]?[a-z]{1,24}(?![\w+/-])"), 0
    )
    triples = let(
        plain_words,
        lambda words: F.transform(
            words, lambda _, i: F.when(i % 3 == 0, F.slice(words, i + 1, 3))
        ),
    )
    phrases_df = texts_df.select(F.explode(triples).alias("words")).dropna()

    words = F.col("words")
    digest = F.sha2(F.concat_ws(" ", "words"), 256)
    suffix = F.pmod(F.hash(words), F.lit(2100))
    camel = F.array_join(F.transform(words, F.initcap), "")
    snake = F.lower(F.concat_ws("_", words))
    base64 = F.left(F.base64(F.unhex(digest)), F.lit(40))
    negatives = [
        camel,
        F.concat(camel, suffix),
        snake,
        F.upper(snake),
        F.concat_ws("_", snake, suffix),
    ]
    negatives += [
        F.concat_ws("-", words, suffix),
        F.concat_ws("/", words, suffix),
        F.concat_ws("", words),
    ]
    positives = [
        digest,
        F.upper(digest),
        base64,
        F.translate(base64, "+/", "-_"),
        F.upper(base64),
        F.lower(base64),
    ]
    positives.append(
        F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5")
    )

    def choose_sample(variants: list[Column], is_random: bool) -> Column:
        sample = F.array(*variants)[F.pmod(F.xxhash64(words), F.lit(len(variants)))]
        return F.struct(sample.alias("sample"), F.lit(is_random).alias("is_random"))

    return phrases_df.select(
        F.inline(
            F.array(choose_sample(negatives, False), choose_sample(positives, True))
        )
    )


def run_secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's finding counts by kind, a digest of its pattern spans, and all spans as `kind:start:end`."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    docs = read_with_inferred_schema(spark, folder, "documents")
    kinds = [pattern.kind for pattern in PATTERNS]
    *counts, n_random = [
        F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
        for kind in [*kinds, RANDOM]
    ]
    digest = F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256")
    secrets_df = find_secrets(docs, MarkovModels.fit(bootstrap_samples(docs)))
    return secrets_df.select(
        "doc_id",
        *counts,
        digest,
        format_spans(F.col("secrets")).alias("spans"),
        n_random,
    )
