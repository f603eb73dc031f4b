import random
from itertools import combinations

import pytest

from repotide.operators.similarity import find_nearest_sets, find_similar_sets
from repotide.reports.network import run_approx_similar_repos
from repotide.reports.network_sql import ALL_SIMILAR_REPOS
from tests.support import (
    assert_same_rows,
    make_df,
    rows,
    query_rows,
    measure_shuffled_rows,
)


@pytest.fixture(scope="module")
def sets():
    """Generate sets with four frequent members, rare members, exact and near duplicates, and one disjoint set."""
    rng = random.Random(5)
    sets_by_name = {}
    for i in range(70):
        common_members = {
            member
            for member, probability in enumerate([0.9, 0.6, 0.4, 0.2])
            if rng.random() < probability
        }
        sets_by_name[f"s{i:02d}"] = common_members | set(
            rng.sample(range(10, 90), rng.choice([0, 0, 1, 2, 6, 25]))
        ) or {0}
    for i in range(8):
        sets_by_name[f"copy{i}"] = sets_by_name[f"s{i:02d}"] | set(
            range(100 * i, 100 * i + i // 2)
        )
    return sets_by_name | {"alone": {-1}}


def make_memberships_df(spark, sets):
    return make_df(
        spark,
        "set string, member bigint",
        [(name, member) for name in sets for member in sets[name]] * 2,
    )


def compute_overlap(sets, a, b):
    return len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b])


def find_nearest_neighbours(sets, k):
    for a in sets:
        candidates = [
            (b, *compute_overlap(sets, a, b))
            for b in sets
            if b != a and sets[a] & sets[b]
        ]
        top_k = sorted(candidates, key=lambda candidate: (-candidate[2], candidate[0]))[
            :k
        ]
        yield from ((a, rank, *neighbour) for rank, neighbour in enumerate(top_k, 1))


@pytest.mark.parametrize("max_paired", [1, 5, 12, 1000])
def test_nearest_sets_are_exact_for_any_heavy_hitter_threshold(spark, sets, max_paired):
    assert_same_rows(
        rows(
            find_nearest_sets(
                make_memberships_df(spark, sets), 3, max_paired, tile_side=16
            )
        ),
        find_nearest_neighbours(sets, 3),
    )


def test_nearest_sets_are_exact_and_shuffle_scales_linearly_with_many_heavy_hitters(
    spark,
):
    def verify_and_measure_shuffle(n_sets):
        rng = random.Random(n_sets)
        sets_by_name = {
            f"s{n:04d}": {-n}
            | {member for member in range(1, 25) if rng.random() < 0.42}
            for n in range(n_sets)
        }
        actual, n_shuffled = measure_shuffled_rows(
            spark,
            lambda: rows(
                find_nearest_sets(make_memberships_df(spark, sets_by_name), 5)
            ),
        )
        assert_same_rows(actual, find_nearest_neighbours(sets_by_name, 5))
        return n_shuffled

    assert verify_and_measure_shuffle(1000) < 2.5 * verify_and_measure_shuffle(500)


@pytest.mark.parametrize("max_paired", [1, 6, 1000])
def test_similar_sets_have_high_recall_for_any_bucket_size_threshold(
    spark, sets, max_paired
):
    pairs = {
        (a, b, *compute_overlap(sets, a, b)) for a, b in combinations(sorted(sets), 2)
    }
    expected = {pair for pair in pairs if pair[3] >= 0.5}
    actual = rows(find_similar_sets(make_memberships_df(spark, sets), 0.5, max_paired))
    assert len(actual) == len(set(actual)) >= 0.98 * len(expected) > 100
    assert set(actual) <= expected


def test_members_shared_by_all_sets_do_not_cause_quadratic_work(spark):
    """A naive self-join would produce 1.8 billion pairs for each of the two shared members."""
    n_sets = 60_000
    memberships_df = spark.range(n_sets).selectExpr(
        "id AS set", "explode(array(-1, -2, 2 * id, 2 * id + 1)) AS member"
    )
    nearest_df = find_nearest_sets(memberships_df, 2)
    assert rows(nearest_df.groupBy("other", "shared").count()) == [
        (0, 2, n_sets - 1),
        (1, 2, n_sets - 1),
        (2, 2, 2),
    ]
    assert find_similar_sets(memberships_df, 0.5).isEmpty()


@pytest.mark.parametrize("folder", ["sf0.1", "awkward"], indirect=True)
def test_approx_similar_repos_have_high_recall_and_exact_metrics(spark, folder):
    expected = set(query_rows(folder, ALL_SIMILAR_REPOS))
    actual = set(rows(run_approx_similar_repos(spark, folder)))
    assert actual and actual <= expected
    assert len(expected - actual) <= max(1, len(expected) // 10)
