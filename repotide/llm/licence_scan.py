"""Detect licences by sentence matching, with built-in functions only, in one pass without a shuffle.

This is the sentence-matching method of German, Manabe and Inoue (2010). Sentences with a legal keyword are
normalised and replaced by the identifiers of known sentences. Ordered rules then match the sequence of identifiers,
which distinguishes licences that differ by one clause and avoids mistaking a modified licence for the original.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.llm.corpus import let, text_or_empty
from repotide.llm.licence_rules import CATEGORIES, KEYWORDS, RULES, SENTENCE_PATTERNS
from repotide.sources.folders import read_with_inferred_schema

UNKNOWN = "UNKNOWN"

# A sentence ends at terminal punctuation followed by whitespace, except in "v." (version); at a line with no letters
# or digits, which may contain a comment marker; and before a line that starts a "License:" field.
_SENTENCE_END_PATTERN = r"[.!?](?<!\bv\.)\s+|\n[^\pL\pN\n]*+(?:\n|(?=licen[sc]e:))"


def scan_licences(
    docs: DataFrame,
    sentence_patterns: Sequence[tuple[str, str]] = SENTENCE_PATTERNS,
    rules: Sequence[tuple[str | None, str]] = RULES,
    keywords: Sequence[str] = KEYWORDS,
) -> DataFrame:
    """Return each row's `doc_id`, `sentence_ids` in text order, sorted `licences` and most restrictive `category`.

    A sentence that has a keyword but matches no pattern is `UNKNOWN`. A text without a licence, such as a null or
    empty one, has empty `licences` and the category `none`. Rows are scanned independently, and only `doc_id` and
    `text` are read. See `licence_rules` for the format of the patterns, rules and keywords.
    """
    sentence_ids = let(
        F.lower(text_or_empty()),
        lambda text: _extract_sentence_ids(text, sentence_patterns, keywords),
    )
    # Use a single-row generator so that downstream filters reuse the results instead of re-evaluating the expressions.
    ids_and_licences = F.inline(
        F.transform(
            F.array(sentence_ids),
            lambda ids: F.struct(ids, _match_licences(ids, rules)),
        )
    )
    scanned = docs.select("doc_id", ids_and_licences.alias("sentence_ids", "licences"))

    def has_licence(pattern: str) -> Column:
        return F.exists("licences", lambda name: name.rlike(pattern))

    fallback_category = F.when(F.size("licences") > 0, "unrecognised").otherwise("none")
    return scanned.withColumn(
        "category",
        F.coalesce(
            *[
                F.when(has_licence(pattern), category)
                for category, pattern in CATEGORIES
            ],
            fallback_category,
        ),
    )


def _extract_sentence_ids(
    text: Column, sentence_patterns: Sequence[tuple[str, str]], keywords: Sequence[str]
) -> Column:
    def contains_any(value: Column, terms: Sequence[str]) -> Column:
        return F.exists(F.lit(list(terms)), lambda term: value.contains(term))

    def identify_sentence(sentence: Column) -> Column:
        normalised = F.trim(
            F.regexp_replace(
                F.regexp_replace(sentence, r"(?<!\d)\.|\.(?!\d)", " "),
                r"[^\pL\pN.]+",
                " ",
            )
        )
        replacements = [
            (rf"\b(?:{pattern})\b", f"<{name}>") for name, pattern in sentence_patterns
        ]
        matched_ids = _extract_markers(
            F.replace(normalised, F.lit("licence"), F.lit("license")), replacements
        )
        return let(
            matched_ids,
            lambda ids: F.when(F.size(ids) > 0, ids).otherwise(F.lit([UNKNOWN])),
        )

    # A keyword may span a line break, so prefilter the raw text on only the longest word of each keyword.
    prefilter_terms = sorted(
        {
            keyword if len(keyword) < 6 else max(keyword.split(), key=len)
            for keyword in keywords
        }
    )
    candidates = F.filter(
        F.split(text, _SENTENCE_END_PATTERN),
        lambda sentence: contains_any(sentence, prefilter_terms),
    )
    legal_sentences = F.filter(
        candidates,
        lambda sentence: contains_any(
            F.regexp_replace(sentence, r"[^\pL\pN-]+", " "), keywords
        ),
    )
    return F.when(
        contains_any(text, prefilter_terms),
        F.flatten(F.transform(legal_sentences, identify_sentence)),
    ).otherwise(F.array())


def _match_licences(
    sentence_ids: Column, rules: Sequence[tuple[str | None, str]]
) -> Column:
    replacements = [
        (rf"(?<!\S)(?:{pattern})(?!\S)", f"<{name}>" if name else "-")
        for name, pattern in rules
    ]
    licences = F.sort_array(
        F.array_distinct(
            _extract_markers(F.array_join(sentence_ids, " "), replacements)
        )
    )
    return F.when(F.size(sentence_ids) > 0, licences).otherwise(F.array())


def _extract_markers(text: Column, replacements: Sequence[tuple[str, str]]) -> Column:
    """Apply each (pattern, marker) replacement in order, then extract the names in angle brackets in text order."""
    for pattern, marker in replacements:
        text = F.regexp_replace(text, pattern, marker)
    return F.regexp_extract_all(text, F.lit("<([^>]+)>"), 1)


def run_licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    return scan_licences(read_with_inferred_schema(spark, folder, "documents"))
