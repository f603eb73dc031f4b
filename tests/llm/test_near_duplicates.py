import random
from itertools import combinations

import numpy as np
import pyarrow as pa

from repotide.llm.minhash import MinHash
from repotide.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_classes,
    run_near_duplicates,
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
from tests.support import rows


def cluster_brute_force(texts):
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words
        }
    component = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 75 * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted([component[a], component[b]])
            component = {
                doc_id: low if label == high else label
                for doc_id, label in component.items()
            }
    return sorted((i, len(shingles[i]), component[i], component[i] == i) for i in texts)


def test_sample_clusters_match_brute_force(spark, folder):
    assert rows(run_near_duplicates(spark, folder)) == cluster_brute_force(
        load_sample_texts()
    )


def test_borderline_groups_chains_and_shared_passages_match_brute_force_with_small_tiles(
    spark,
):
    rng = random.Random(1)
    base_words = generate_words(1, 150)
    chain_words = generate_words(2, 400)
    passage = prose(3, 60)
    borderline = [
        " ".join(replace_words(base_words, *rng.sample(range(150), 3), tag=i))
        for i in range(150)
    ]
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    shared_prefix = [f"{passage} {prose(100 + i, 8 + i % 50)}" for i in range(100)]
    at_threshold = [prose(4, 104), prose(4, 79), prose(5, 104), prose(5, 78)]
    variants = [
        "Few WORDS here",
        "few\twords  here",
        "few words",
        "ÉTÉ",
        "été",
        prose(6, 9000),
        prose(6, 8000),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *borderline,
        *chain,
        *shared_prefix,
        *at_threshold,
        *variants,
        *[prose(7)] * 200,
    ]
    rng.shuffle(texts)
    clusters_df = near_duplicate_classes(documents(spark, texts), tile_side=4)
    assert rows(clusters_df) == cluster_brute_force(dict(enumerate(texts)))


def test_keeps_one_full_row_per_cluster_with_null_and_duplicate_ids(spark):
    texts = [prose(1), prose(1), prose(1, 78), prose(1), prose(2), prose(2), None, None]
    docs = with_conflicting_columns(
        documents(spark, texts, [5, 5, 6, None, None, None, 7, 8])
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert rows(deduplicated_df, "doc_id", "text") == [
        (None, prose(2)),
        (5, prose(1)),
        (7, None),
        (8, None),
    ]


def test_empty_input_returns_no_clusters(spark):
    assert rows(near_duplicate_classes(documents(spark, []))) == []


def test_signature_agreement_estimates_jaccard_similarity():
    minhash = MinHash()
    texts = [prose(seed, count) for seed in range(60) for count in (1204, 904)]
    signatures = minhash.signatures(minhash.shingle_sets(pa.array(texts)))
    agreement = (signatures[0::2] == signatures[1::2]).mean(axis=1)
    assert abs(agreement.mean() - 0.75) < 0.015
    assert agreement.std() < 1.3 * (0.75 * 0.25 / minhash.length) ** 0.5


def test_bayesian_filter_keeps_pairs_at_threshold_and_prunes_dissimilar_pairs():
    minhash, rng = MinHash(), np.random.default_rng(1)

    def compute_pass_rate(similarity):
        signatures = np.vstack(
            [np.ones(minhash.length), rng.random((20_000, minhash.length)) < similarity]
        )
        return (
            len(
                minhash.survivors(
                    signatures, np.zeros(20_000, int), np.arange(1, 20_001)
                )
            )
            / 20_000
        )

    assert compute_pass_rate(0.75) == 1
    assert compute_pass_rate(0.5) < 0.01
    assert MinHash(miss_probability=0.01).least_matches[30] > minhash.least_matches[30]
