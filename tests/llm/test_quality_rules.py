from collections import Counter

from repotide.llm.quality_rules import (
    Rule,
    drop_low_quality,
    evaluate_quality,
    run_quality_rules,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    documents,
    generate_words,
    prose,
    load_sample_texts,
    split,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, rows

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def compute_expected_counts(text):
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force_for_edge_cases_and_long_texts(spark):
    # 200,000 trigrams are enough to produce 32-bit hash collisions.
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "a a a a",
        "a b c x a b c",
        "ab c d a bc d",
        "x\nx\r\nx\n \n \n#|",
        prose(1, 200_000),
    ]
    assert rows(evaluate_quality(documents(spark, texts)), *COUNT_COLUMNS) == [
        (i, *compute_expected_counts(t)) for i, t in enumerate(texts)
    ]


def test_report_matches_brute_force_without_udfs_or_shuffles(spark, folder):
    report_df = run_quality_rules(spark, folder)
    counts = {
        doc_id: compute_expected_counts(text)
        for doc_id, text in load_sample_texts().items()
    }
    expected = [
        (i, *c, c[0] < 50 or 100 * c[4] > 50 * c[0]) for i, c in sorted(counts.items())
    ]
    assert rows(report_df, *COUNT_COLUMNS, "base_failed") == expected
    assert report_df.filter("kept AND base_failed").isEmpty()
    assert_no_python_udfs(plan := get_executed_plan(report_df))
    assert "Exchange" not in plan


def test_each_rule_flags_only_its_target_defect(spark):
    # Synthetic text, deliberately corrupted for this test.
    lines = [prose(seed, 10) for seed in range(10)]
    failing_text_by_rule = {
        "too_short": prose(1, 49),
        "repeated_phrases": " ".join([prose(1, 26), prose(2, 48), prose(1, 26)]),
        "word_length": " ".join(
            word if word == "the" else word * 3 for word in generate_words(1, 80)
        ),
        "symbols": prose(1).replace("a", "#"),
        "few_stop_words": prose(1).replace("the ", ""),
        "few_small_letters": prose(1).upper().replace("THE ", "the "),
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "cut_off_lines": "\n".join(f"{line} ..." for line in lines),
        "repeated_lines": "\nhome\nmenu\n".join(lines),
        "short_lines": prose(1).replace(" ", "\n"),
    }
    at_threshold = [prose(1, 50), " ".join([prose(1, 25), prose(2, 50), prose(1, 25)])]
    evaluated_df = evaluate_quality(
        documents(spark, [*failing_text_by_rule.values(), *at_threshold])
    )
    assert [
        failed_rules for _, failed_rules in rows(evaluated_df, "doc_id", "broken_rules")
    ] == [*([name] for name in failing_text_by_rule), [], []]


def test_supports_custom_rules_and_stop_words(spark):
    docs = documents(spark, ["uno dos", "uno", None])
    rules = [Rule("spanish", "n_stop_words", "n_words", high=0.5)]
    assert rows(evaluate_quality(docs, rules, ["uno"]), "doc_id", "kept") == [
        (0, True),
        (1, False),
        (2, True),
    ]
    assert drop_low_quality(docs, []).count() == 3


def test_filter_preserves_full_rows_with_conflicting_columns(spark):
    docs = with_conflicting_columns(
        documents(spark, [prose(1), prose(1), prose(2), None], [1, 1, None, 3])
    )
    filtered_df = drop_low_quality(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert rows(filtered_df, "doc_id") == [(None,), (1,), (1,)]
    assert evaluate_quality(docs).count() == 4
    assert rows(drop_low_quality(documents(spark, []))) == []
