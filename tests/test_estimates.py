from bisect import bisect_left, bisect_right

import pytest

from repotide.reports.audience import (
    approx_audience,
    audience_sketches,
    run_approx_audience,
)
from repotide.reports.audience_sql import EXACT_AUDIENCE
from repotide.reports.commits import approx_merge_lag, run_approx_merge_lag
from repotide.reports.commits_sql import SORTED_MERGE_LAGS
from repotide.sources.folders import read_tables
from tests.support import parse_timestamp, get_data_folder, rows, query_rows, table


@pytest.mark.parametrize("folder", ["sf0.1", "awkward"], indirect=True)
def test_approx_audience_is_within_tolerance_of_exact_counts(spark, folder):
    exact = {
        (repo, period): n for repo, period, n in query_rows(folder, EXACT_AUDIENCE)
    }
    estimates = rows(run_approx_audience(spark, folder))
    assert len(estimates) == len(exact) == len({row[:2] for row in estimates})
    errors = [
        (abs(estimate - exact[repo, period]), exact[repo, period])
        for repo, period, estimate in estimates
    ]
    assert all(error <= max(0.05 * n, 2) for error, n in errors)


def test_approx_audience_ignores_duplicates_and_row_order(spark):
    dfs = read_tables(spark, get_data_folder("sf0.1"), "stargazers", "forks", "commits")
    duplicated_dfs = [df.union(df).repartition(5) for df in dfs]
    assert rows(approx_audience(audience_sketches(*duplicated_dfs))) == rows(
        approx_audience(audience_sketches(*dfs))
    )


@pytest.mark.parametrize("folder", ["sf0.1", "awkward"], indirect=True)
def test_merge_lag_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    exact = dict(query_rows(folder, SORTED_MERGE_LAGS))
    estimates = rows(run_approx_merge_lag(spark, folder))
    assert len(estimates) == len(exact)
    for repo, n, *quantiles, max_lag in estimates:
        lags = exact[repo]
        assert (n, max_lag) == (len(lags), lags[-1])
        assert quantiles == sorted(quantiles)
        for probability, lag in zip([0.5, 0.9, 0.99], quantiles):
            min_rank = bisect_left(lags, lag) + 1
            max_rank = bisect_right(lags, lag)
            tolerance = 0.01 * n + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * n <= max_rank + tolerance
            )


def test_merge_lag_truncates_to_seconds_and_excludes_negative_lags(spark):
    def make_commits_df(author_time, commit_time):
        row = {
            "sha": "a",
            "author_date": parse_timestamp(f"2024-01-01T{author_time}"),
            "committer_date": parse_timestamp(f"2024-01-01T{commit_time}"),
        }
        return table(spark, "commits", [row, row, {"sha": "b"}])

    same_second_df = make_commits_df("00:00:00.9", "00:00:00.1")
    assert rows(approx_merge_lag(same_second_df)) == [
        (None, 1, 0, 0, 0, 0),
        ("a/a", 1, 0, 0, 0, 0),
    ]
    assert rows(approx_merge_lag(make_commits_df("00:00:01", "00:00:00.9"))) == []
