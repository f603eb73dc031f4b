"""Heuristic quality rules: a table of thresholds, compiled into one projection of built-in functions.

There is no shuffle and no Python on the executors, so the cost is a single scan regardless of skew.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.llm.corpus import (
    WORD_PATTERN,
    let,
    row_as_struct,
    text_or_empty,
    extract_words,
)
from repotide.sources.folders import read_with_inferred_schema

SYMBOL_PATTERN = "[#*$%&|<>]"

# The most common function words in English, German, French and Spanish.
STOP_WORDS = tuple("""
    the of and to a in is it that for with as on was by be at this are from or an have not
    der die das und den von zu mit sich des auf für ist im dem nicht ein eine
    de la le et les en un du une que est pour qui dans par pas au sur avec
    el y los se del las por con no una su para es al lo
    """.split())


@dataclass(frozen=True)
class Rule:
    """A range check: `low <= measure / per <= high`, or `low <= measure <= high` if `per` is unset.

    `measure` and `per` name columns of `text_measures`. A ratio with a zero denominator passes.
    """

    name: str
    measure: str
    per: str | None = None
    low: float | None = None
    high: float | None = None

    def broken(self) -> Column:
        value = (
            F.try_divide(self.measure, self.per) if self.per else F.col(self.measure)
        )
        return F.coalesce(
            (value < F.lit(self.low)) | (value > F.lit(self.high)), F.lit(False)
        )


# Minimum requirements for a usable document: enough words, with at most half of them in repeated phrases.
BASE_RULES = (
    Rule("too_short", "n_words", low=50),
    Rule("repeated_phrases", "n_repeat_words", "n_words", high=0.5),
)

RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", "n_words", low=3, high=10),
    Rule("symbols", "n_symbols", "n_words", high=0.1),
    Rule("few_stop_words", "n_stop_words", "n_words", low=0.03),
    Rule("few_small_letters", "n_small_letters", "word_chars", low=0.5),
    Rule("repeated_lines", "n_dup_lines", "n_lines", high=0.5),
    Rule("bullet_lines", "n_bullet_lines", "n_lines", high=0.9),
    Rule("cut_off_lines", "n_ellipsis_lines", "n_lines", high=0.3),
    Rule("short_lines", "n_words", "n_lines", low=3),
)


def text_measures(text: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Compute the metrics that rules can reference. The result expands to multiple columns in a `select`.

    * `n_words`: words, split on ASCII whitespace. `word_chars`: code points in those words.
    * `n_symbols`: characters matching `SYMBOL_PATTERN`. `n_small_letters`: non-uppercase letters.
    * `n_stop_words`: words that are in `stop_words`, as given or capitalised.
    * `n_repeat_words`: words in a trigram that occurs more than once, including its first occurrence.
    * `n_lines`: lines containing a word. Of these, `n_dup_lines` duplicate an earlier line, `n_bullet_lines` start
      with a bullet and `n_ellipsis_lines` end in an ellipsis.

    Uses a single-row generator because, unlike aliases, its columns are not inlined into each downstream filter.
    """
    stop_word_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )

    def count_matches(items: Column, pattern: str) -> Column:
        return F.size(F.filter(items, lambda item: item.rlike(pattern)))

    def build_metrics(words: Column, lines: Column, chars: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(chars),
            "n_symbols": F.regexp_count(chars, F.lit(SYMBOL_PATTERN)),
            "n_small_letters": F.length(chars)
            - F.regexp_count(chars, F.lit(r"[^a-z\p{Ll}\p{Lo}\p{M}]")),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(stop_word_forms))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": count_matches(lines, r"^\s*[-*•‣◦]\s"),
            "n_ellipsis_lines": count_matches(lines, r"[.…](?<=\.{3}|…)\s*$"),
        }
        return F.array(
            F.struct(
                *[value.cast("bigint").alias(name) for name, value in counts.items()]
            )
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return F.inline(
        let(
            extract_words(text),
            lambda words: let(
                F.struct(
                    non_blank_lines.alias("lines"),
                    F.concat_ws("", words).alias("letters"),
                ),
                lambda parts: build_metrics(words, parts["lines"], parts["letters"]),
            ),
        )
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated trigram, in O(n log n).

    Each trigram is packed into one integer, with its hash in the high bits and its position in the low bits, so
    sorting groups equal hashes. The few trigrams that share a hash are then sorted by text, so the count is exact.
    """

    def find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
        return let(
            F.sort_array(items),
            lambda sorted_items: F.filter(
                sorted_items,
                lambda item, i: (key(item) == key(F.get(sorted_items, i - 1)))
                | (key(item) == key(F.get(sorted_items, i + 1))),
            ),
        )

    def encode_trigram(word: Column, i: Column) -> Column:
        return F.shiftleft(
            F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)), 32
        ).bitwiseOR(i)

    def decode_trigram(encoded: Column) -> Column:
        start = encoded.bitwiseAND(0xFFFFFFFF).cast("int")
        phrase = F.concat_ws(" ", *[F.get(words, start + i) for i in range(3)])
        return F.struct(phrase.alias("words"), start.alias("at"))

    trigrams = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), encode_trigram
    )
    candidates = find_duplicates(trigrams, lambda encoded: F.shiftright(encoded, 32))
    repeated = find_duplicates(
        F.transform(candidates, decode_trigram), lambda trigram: trigram["words"]
    )
    word_positions = F.transform(
        repeated, lambda trigram: F.array(*[trigram["at"] + i for i in range(3)])
    )
    return F.size(F.array_distinct(F.flatten(word_positions)))


def broken_rules(rules: Sequence[Rule]) -> Column:
    """Return the names of the rules that a row's metrics fail, in the order of `rules`."""
    return F.array_compact(
        F.array(*[F.when(rule.broken(), rule.name) for rule in rules]).cast(
            "array<string>"
        )
    )


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return `doc_id`, the `text_measures` columns, `broken_rules` and `kept` (all rules pass) for every row.

    Null text is treated as empty, so all its metrics are 0. Rows are evaluated independently: duplicate rows and
    null ids are preserved, and no other column is read.
    """
    metrics = docs.select("doc_id", text_measures(text_or_empty(), stop_words))
    return metrics.withColumn("broken_rules", broken_rules(rules)).withColumn(
        "kept", F.size("broken_rules") == 0
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, preserving all input columns regardless of their names."""
    metrics = docs.select(row_as_struct(), text_measures(text_or_empty(), stop_words))
    return metrics.filter(F.size(broken_rules(rules)) == 0).select("row.*")


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's main metrics, whether it fails a base rule, and the result of the full rule set."""
    base_failed = F.arrays_overlap(
        "broken_rules", F.lit([rule.name for rule in BASE_RULES])
    ).alias("base_failed")
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    results = evaluate_quality(read_with_inferred_schema(spark, folder, "documents"))
    return results.select(
        "doc_id", *metric_columns, base_failed, "kept", "broken_rules"
    )
