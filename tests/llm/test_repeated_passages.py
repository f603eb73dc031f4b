import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from repotide.llm.repeated_passages import (
    remove_repeated_passages,
    run_repeated_passages,
)
from repotide.llm.suffix_trees import (
    Subtree,
    build_leaf_blocks,
    find_maximal_repeats,
    build_partitioner,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    load_sample_texts,
    split,
    with_conflicting_columns,
)
from tests.support import make_df, rows


def remove_repeats_brute_force(texts, width):
    all_words = list(map(split, texts))
    all_windows = [
        [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        for words in all_words
    ]
    window_counts = Counter(window for windows in all_windows for window in windows)
    for words, windows in zip(all_words, all_windows):
        removed_positions = {
            i + offset
            for i, window in enumerate(windows)
            if window_counts[window] > 1
            for offset in range(width)
        }
        yield len(words), len(removed_positions), [
            word for i, word in enumerate(words) if i not in removed_positions
        ]


def assert_equals_brute_force(spark, texts, width, **options):
    actual = rows(
        remove_repeated_passages(documents(spark, texts), width, **options).drop(
            "spans"
        )
    )
    assert [
        (n_words, n_removed, split(text)) for _, n_words, n_removed, text in actual
    ] == list(remove_repeats_brute_force(texts, width))


def test_digests_match_brute_force_for_sample_and_edge_cases(spark, tmp_path):
    texts = [*load_sample_texts().values(), *EDGE_CASE_TEXTS]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    assert rows(run_repeated_passages(spark, str(tmp_path))) == [
        (
            i,
            n_words,
            n_removed,
            hashlib.sha256(" ".join(remaining_words).encode()).hexdigest(),
        )
        for i, (n_words, n_removed, remaining_words) in enumerate(
            remove_repeats_brute_force(texts, 35)
        )
    ]


def test_boundary_periodic_and_skewed_texts_match_brute_force_with_small_subtrees(
    spark,
):
    skewed_texts = [
        f"{prose(100 + i, i % 40)} {prose(1, 45)} {prose(900 + i, i % 23)}"
        for i in range(300)
    ]
    boundary_texts = [
        f"{prose(2, 34)} a",
        f"{prose(2, 34)} b",
        f"a {prose(3, 35)} a",
        prose(3, 35).replace(" ", "\n "),
    ]
    periodic_texts = [
        "x " * 35,
        "y " * 36,
        "p q r " * 20,
        f"{prose(4, 40)} then {prose(4, 40)}",
        prose(3, 35).upper(),
    ]
    long_texts = [f"{prose(5, 60_000)} {prose(6, 36)}", prose(6, 50)]
    assert_equals_brute_force(
        spark,
        [*skewed_texts, *boundary_texts, *periodic_texts, *long_texts],
        35,
        group_suffixes=200,
    )


@pytest.mark.parametrize("width", [1, 12])
def test_random_texts_with_two_word_vocabulary_match_brute_force(spark, width):
    rng = random.Random(width)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(40)]
    assert_equals_brute_force(spark, [*texts, "c a d"], width, group_suffixes=100)


def test_duplicate_rows_count_as_repeats_and_remaining_whitespace_is_preserved(spark):
    texts = ["a b c", "a b c", "Title\n\nd e\tf\nend", "d e f", "g h i"]
    deduplicated_df = remove_repeated_passages(
        with_conflicting_columns(documents(spark, texts, [1, 1, 2, None, None])), 3
    )
    assert rows(
        deduplicated_df.selectExpr("doc_id", "text", "spans.start", "spans.end")
    ) == [
        (None, "", [0], [3]),
        (None, "g h i", [], []),
        (1, "", [0], [3]),
        (1, "", [0], [3]),
        (2, "Title\n\n\nend", [1], [4]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(remove_repeated_passages(documents(spark, []))) == []


def test_partitioner_extends_prefixes_to_limit_subtree_skew(spark):
    texts = [f"{'the ' * 60}{prose(i, 40)}" for i in range(200)]
    records = [(i, text, 100, False) for i, text in enumerate(texts)]
    strings_df = make_df(
        spark, "string bigint, text string, n_words int, twice boolean", records
    )
    partitioner = build_partitioner(strings_df, 35, 500)
    sizes = (
        build_leaf_blocks(strings_df, partitioner)
        .groupBy("subtree")
        .agg(F.sum(F.length("leaves")))
    )
    sizes = [size // partitioner.leaf_type.itemsize for _, size in sizes.collect()]
    assert sum(sizes) == 200 * 66
    assert max(sizes) < 2 * 500


def test_subtree_computes_common_prefix_lengths_of_adjacent_leaves():
    tree = Subtree.build(
        np.array([[2, 1, 1], [1, 5, 6], [1, 4, 6], [1, 5, 7], [1, 5, 6]])
    )
    assert (tree.order.tolist(), tree.fork_depths.tolist()) == (
        [2, 1, 4, 3, 0],
        [0, 1, 3, 2, 0],
    )
    assert np.flatnonzero(tree.deep_leaves()).tolist() == [1, 4]


def test_long_repeat_is_returned_as_start_and_end_offsets(spark):
    texts = [
        f"a b {prose(1, 500)} c",
        f"d {prose(1, 500)} e f",
        prose(1, 40),
        prose(2, 50),
        prose(3, 50),
    ]
    records = [(i, text, len(split(text)), i == 3) for i, text in enumerate(texts)]
    strings_df = make_df(
        spark, "string bigint, text string, n_words int, twice boolean", records
    )
    repeats_df = find_maximal_repeats(strings_df, 35, 100).select(
        "string", F.inline("repeats")
    )
    assert rows(repeats_df) == [(0, 2, 502), (1, 1, 501), (2, 0, 40), (3, 0, 50)]
