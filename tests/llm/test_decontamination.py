import random
import re
from itertools import combinations

import pytest

from repotide.llm.decontamination import (
    SpacedSeeds,
    find_benchmark_overlaps,
    contamination_report,
    decontaminate,
    run_contamination_report,
    find_seed_matches,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    prose,
    replace_words,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support import make_df, rows


def make_benchmark_df(spark, *items):
    return make_df(spark, "item_id bigint, text string", items)


@pytest.mark.parametrize(
    "seeds", [SpacedSeeds(), SpacedSeeds(most_partners=0)], ids=["plain", "crowded"]
)
def test_matches_with_two_substitutions_but_not_three(spark, seeds):
    item_words = generate_words(1, 13)
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        " ".join([prose(2, 7), *replace_words(item_words, *positions), prose(3, 3)])
        for positions in substitutions
    ]
    report = contamination_report(
        documents(spark, texts),
        make_benchmark_df(spark, (1, " ".join(item_words))),
        seeds,
    )
    assert rows(report, "doc_id", "contaminated") == [
        (i, len(positions) == 2) for i, positions in enumerate(substitutions)
    ]


def test_overlaps_are_maximal_spans_ignoring_case_and_punctuation(spark):
    item_words = generate_words(1, 40)
    short_item = "Où est donc l’été de mille neuf cent?"
    texts = [
        f"{prose(2, 10)} {' '.join(replace_words(item_words, 7, 15, 23, 31))} {prose(3, 21)} {', '.join(item_words[:14]).upper()}!!",
        f"{prose(4, 50_000)} “OÙ EST DONC L'ÉTÉ DE MILLE NEUF CENT”",
        "Où est donc l’hiver de mille neuf cent? What is it?",
        " ".join(item_words[:7]),
        " ".join(item_words[7:14]),
        *EDGE_CASE_TEXTS,
    ]
    benchmark = make_benchmark_df(
        spark,
        (1, " ".join(item_words)),
        (1, " ".join(item_words)),
        (None, short_item),
        (3, "What is it?"),
        (4, None),
    )
    assert rows(
        find_benchmark_overlaps(documents(spark, texts).coalesce(1), benchmark)
    ) == [
        (0, 1, 10, 50),
        (0, 1, 71, 85),
        (1, None, 50_000, 50_009),
    ]


def test_high_frequency_seed_handling_does_not_change_results(spark):
    rng = random.Random(1)
    template = generate_words(1, 24)

    def make_variant(substitution_limit):
        start = rng.randrange(12)
        words = template[start : start + rng.randrange(7, 24)]
        return " ".join(
            replace_words(
                words, *rng.sample(range(len(words)), rng.randrange(substitution_limit))
            )
        )

    benchmark = make_benchmark_df(
        spark, (None, make_variant(2)), *[(i, make_variant(3)) for i in range(30)]
    )
    docs = documents(
        spark,
        [
            *(
                f"{make_variant(5)} {prose(i + 2, i % 3)} {make_variant(5)}"
                for i in range(80)
            ),
            *EDGE_CASE_TEXTS,
        ],
    )
    overlaps = rows(
        find_benchmark_overlaps(docs, benchmark, SpacedSeeds(most_partners=10**6))
    )

    def summarize_overlaps(doc_id):
        doc_overlaps = [overlap for overlap in overlaps if overlap[0] == doc_id]
        coverage = "".join(
            "x" if any(start <= i < end for *_, start, end in doc_overlaps) else " "
            for i in range(60)
        )
        min_item_id = min(
            (item_id for _, item_id, *_ in doc_overlaps if item_id is not None),
            default=None,
        )
        return (
            doc_id,
            bool(doc_overlaps),
            coverage.count("x"),
            max(map(len, coverage.split()), default=0),
            min_item_id,
        )

    expected = [summarize_overlaps(doc_id) for doc_id in range(docs.count())]
    assert 20 < sum(contaminated for _, contaminated, *_ in expected) < 80
    assert (
        rows(find_benchmark_overlaps(docs, benchmark, SpacedSeeds(most_partners=3)))
        == overlaps
    )
    for most_partners in (0, 3):
        assert (
            rows(
                contamination_report(
                    docs, benchmark, SpacedSeeds(most_partners=most_partners)
                )
            )
            == expected
        )


def test_seed_match_count_does_not_grow_with_items_sharing_a_template(spark):
    template = " ".join(generate_words(1, 14))
    docs = documents(
        spark, [f"{prose(i + 2, 20)} {template} {prose(i + 50, 20)}" for i in range(20)]
    )

    def count_seed_matches(n_items):
        benchmark = make_benchmark_df(
            spark,
            *[(i, f"{template} first{i} second{i} third{i}") for i in range(n_items)],
        )
        return find_seed_matches(docs, benchmark, SpacedSeeds()).count()

    assert 0 < count_seed_matches(100) == count_seed_matches(1000)


def test_sample_report_matches_brute_force_reference(spark, folder):
    def extract_ngrams(text):
        tokens = re.findall(r"[^\W_]+", text.lower())
        return [tuple(tokens[i : i + 13]) for i in range(len(tokens) - 12)]

    # With at most two substitutions, at least one of an n-gram's three segments matches exactly.
    ngrams_by_segment = {}
    for ngram in (
        ngram
        for text in load_sample_texts("benchmark").values()
        for ngram in extract_ngrams(text)
    ):
        for start in (0, 4, 8):
            ngrams_by_segment.setdefault((start, ngram[start : start + 4]), []).append(
                ngram
            )

    def is_contaminated(text):
        return any(
            sum(a != b for a, b in zip(ngram, candidate)) <= 2
            for ngram in extract_ngrams(text)
            for start in (0, 4, 8)
            for candidate in ngrams_by_segment.get(
                (start, ngram[start : start + 4]), []
            )
        )

    expected = sorted(
        (doc_id, is_contaminated(text)) for doc_id, text in load_sample_texts().items()
    )
    assert any(contaminated for _, contaminated in expected)
    assert (
        rows(run_contamination_report(spark, folder), "doc_id", "contaminated")
        == expected
    )


def test_decontaminate_filters_rows_by_text_and_preserves_schema(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    texts = [prose(1), prose(2), prose(2), prose(1), prose(3), None]
    docs = with_conflicting_columns(documents(spark, texts, [1, 1, 1, None, None, 2]))
    clean_docs = decontaminate(docs, make_benchmark_df(spark, (1, prose(1, 20))))
    assert clean_docs.dtypes == docs.dtypes
    assert rows(clean_docs, "doc_id", "text") == [
        (None, prose(3)),
        (1, prose(2)),
        (1, prose(2)),
        (2, None),
    ]


def test_empty_inputs_have_no_overlaps(spark):
    assert rows(
        contamination_report(documents(spark, [prose(1)]), make_benchmark_df(spark))
    ) == [(0, False, 0, 0, None)]
    assert (
        rows(
            decontaminate(documents(spark, []), make_benchmark_df(spark, (1, prose(1))))
        )
        == []
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="No mask survives"):
        SpacedSeeds(substitutions=3)
