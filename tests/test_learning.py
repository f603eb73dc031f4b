from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from repotide.learning.churn import (
    predict_contributor_churn,
    run_predict_contributor_churn,
)
from repotide.learning.forecast import (
    forecast_monthly_stars,
    run_forecast_monthly_stars,
)
from repotide.learning.outcomes_sql import (
    CHURN_OUTCOMES,
    COMMITS_BY_WEEKDAY,
    FORECAST_OUTCOMES,
)
from repotide.learning.recommend import recommend_repos
from repotide.learning.rhythm import WEEKDAYS, cluster_weekday_profiles
from repotide.operators.clustering import with_cluster_id
from repotide.sources.folders import read_table, read_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    parse_timestamp,
    get_data_folder,
    make_df,
    rows,
    query_rows,
    table,
)

CUTOFF_TIME = parse_timestamp("2025-06-01")


def test_forecast_beats_baselines_without_data_leakage(spark, warehouse):
    folder = get_data_folder("sf0.1")
    stars_df = read_table(spark, folder, "stargazers")
    report = warehouse.audit("quality")
    result = rows(forecast_monthly_stars(stars_df, date(2025, 11, 1), report))
    assert_same_rows([row[:3] for row in result], query_rows(folder, FORECAST_OUTCOMES))

    previous, actual, predicted = np.array([row[1:] for row in result]).T
    errors = [np.abs(forecast - actual).sum() for forecast in (predicted, previous, 0)]
    assert errors[0] < min(errors[1:]) and predicted.min() >= 0
    assert rows(report.read(), "model_error", "last_month_error", "zero_error") == [
        pytest.approx(errors)
    ]

    history_df = stars_df.filter(
        F.col("starred_at") < F.lit(parse_timestamp("2025-11-01"))
    ).repartition(3)
    history_forecast_df = forecast_monthly_stars(history_df, date(2025, 11, 1), report)
    assert rows(history_forecast_df, "repo", "predicted_stars") == [
        (row[0], row[3]) for row in result
    ]


def test_forecast_falls_back_to_last_month_without_training_data(spark, warehouse):
    stars = [{"user_id": 1, "starred_at": parse_timestamp("2025-10-31")}] * 4
    stars += [{"starred_at": parse_timestamp("2025-10-01")}, {"user_id": 1}]
    stars += [
        {"repo": "new", "user_id": 1, "starred_at": parse_timestamp("2025-11-01")}
    ]
    result_df = forecast_monthly_stars(
        table(spark, "stargazers", stars), date(2025, 11, 1), warehouse.audit("quality")
    )
    assert rows(result_df) == [("a/a", 4, 0, 4.0)]


def test_forecast_trains_on_full_history(spark, warehouse):
    def fit_parameters(counts_by_month):
        stars = [
            {"user_id": 1, "starred_at": parse_timestamp(f"{month}-15")}
            for month in Counter(counts_by_month).elements()
        ]
        report = warehouse.audit("quality")
        forecast_monthly_stars(
            table(spark, "stargazers", stars), date(2025, 11, 1), report
        )
        return rows(report.read(), "decay", "scale")

    constant_counts = {
        f"{year}-{month:02d}": 4 for year in range(2019, 2026) for month in range(1, 13)
    }
    early_spike_counts = constant_counts | {
        f"{year}-{month:02d}": 9 for year in (2019, 2020) for month in range(1, 13, 2)
    }
    assert (
        fit_parameters(constant_counts)
        == [(0.0, 1.0)]
        != fit_parameters(early_spike_counts)
    )


def test_churn_model_trains_on_full_history(spark, warehouse):
    def make_commits(author, *days_before_cutoff):
        return [
            {
                "sha": str(days),
                "author_id": author,
                "committer_date": CUTOFF_TIME - timedelta(days),
            }
            for days in days_before_cutoff
        ]

    commits_df = table(spark, "commits", [*make_commits(1, 3000), *make_commits(2, 10)])
    predictions_df = predict_contributor_churn(
        commits_df, CUTOFF_TIME, warehouse.audit("quality")
    )
    assert rows(predictions_df, "author_id", "churn_probability") == [
        (2, 3 / 4)
    ], "two dates saw the first one leave"


def test_churn_model_ranks_churned_contributors_higher_without_data_leakage(
    spark, warehouse
):
    folder = get_data_folder("sf0.1")
    commits_df = read_table(spark, folder, "commits")
    report = warehouse.audit("quality")
    result = rows(predict_contributor_churn(commits_df, CUTOFF_TIME, report))
    assert_same_rows([row[:4] for row in result], query_rows(folder, CHURN_OUTCOMES))

    churned_scores, retained_scores = (
        np.array([row[4] for row in result if row[3] is churned])
        for churned in (True, False)
    )
    auc = (np.sign(churned_scores[:, None] - retained_scores).mean() + 1) / 2
    assert auc > 0.65 and all(0 <= row[4] <= 1 for row in result)
    assert rows(report.read(), "auc") == [(pytest.approx(auc, abs=1e-12),)]

    history_predictions_df = predict_contributor_churn(
        commits_df.filter(F.col("committer_date") < F.lit(CUTOFF_TIME)).repartition(3),
        CUTOFF_TIME,
        report,
    )
    assert rows(history_predictions_df.drop("churned")) == [
        (*row[:3], row[4]) for row in result
    ]


def test_churn_windows_are_start_inclusive_and_training_data_is_optional(
    spark, warehouse
):
    window = timedelta(days=180)
    epsilon = timedelta(microseconds=1)
    commit_times = {
        1: [CUTOFF_TIME - window, CUTOFF_TIME],
        2: [CUTOFF_TIME - epsilon, CUTOFF_TIME + window],
        3: [CUTOFF_TIME],
        None: [CUTOFF_TIME - epsilon],
        4: [None],
    }
    data = [
        {"sha": "a", "author_id": author, "committer_date": ts}
        for author in commit_times
        for ts in commit_times[author]
    ]
    result_df = predict_contributor_churn(
        table(spark, "commits", data * 2), CUTOFF_TIME, warehouse.audit("quality")
    )
    assert rows(result_df.drop("repo")) == [(1, 1, False, 0.5), (2, 1, True, 0.5)]


def test_outcomes_match_reference_sql_on_edge_case_data(spark, awkward_folder):
    forecasts_df = run_forecast_monthly_stars(spark, awkward_folder)
    assert_matches_sql(
        forecasts_df.drop("predicted_stars"), awkward_folder, FORECAST_OUTCOMES
    )
    predictions_df = run_predict_contributor_churn(spark, awkward_folder)
    assert_matches_sql(
        predictions_df.drop("churn_probability"), awkward_folder, CHURN_OUTCOMES
    )


def group_repos_by_user(recommendations):
    ranked_by_user = defaultdict(list)
    for user, rank, repo, score in recommendations:
        assert rank == len(ranked_by_user[user]) + 1 and all(
            score <= previous_score for _, previous_score in ranked_by_user[user]
        )
        ranked_by_user[user].append((repo, score))
    return {
        user: [repo for repo, _ in entries] for user, entries in ranked_by_user.items()
    }


def test_recommendations_beat_popularity_baseline_without_data_leakage(
    spark, warehouse
):
    stars_df = read_table(spark, get_data_folder("sf0.01"), "stargazers")
    report = warehouse.audit("quality")
    history = defaultdict(set)
    holdout = defaultdict(set)
    for user, repo, starred_at in rows(
        stars_df.select("user_id", "repo", "starred_at").dropna()
    ):
        (history if starred_at < CUTOFF_TIME else holdout)[user].add(repo)
    star_counts = Counter(repo for repos in history.values() for repo in repos)
    most_starred = sorted(star_counts, key=lambda repo: (-star_counts[repo], repo))

    result = rows(recommend_repos(stars_df, CUTOFF_TIME, report))
    recommendations = group_repos_by_user(result)
    assert recommendations.keys() == history.keys()
    assert all(
        len(repos) == len(set(repos) & star_counts.keys() - history[user]) == 10
        for user, repos in recommendations.items()
    )

    baseline = {
        user: [repo for repo in most_starred if repo not in seen][:10]
        for user, seen in history.items()
    }
    hits, baseline_hits = (
        sum(bool(holdout[user] & set(repos_by_user[user])) for user in history)
        for repos_by_user in (recommendations, baseline)
    )
    assert hits >= 1.1 * baseline_hits
    assert rows(report.read()) == [
        ("most_starred", baseline_hits),
        ("taste_groups", hits),
    ]

    history_df = stars_df.filter(F.col("starred_at") < F.lit(CUTOFF_TIME)).repartition(
        3
    )
    assert (
        rows(recommend_repos(history_df, CUTOFF_TIME, report, shard_size=3)) == result
    ), "nor do the shards change anything"


def test_recommends_remaining_repos_when_user_starred_nearly_all(spark, warehouse):
    def make_stars(user, repo_ids):
        return [
            {
                "repo": f"r/{repo_id}",
                "user_id": user,
                "starred_at": parse_timestamp("2025-01-01"),
            }
            for repo_id in repo_ids
        ]

    stars = [
        *make_stars(1, range(2500)),
        *make_stars(2, range(3, 2500)),
        *make_stars(3, [7, 7]),
        *make_stars(None, [9000]),
    ]
    recommendations = group_repos_by_user(
        rows(
            recommend_repos(
                table(spark, "stargazers", stars),
                CUTOFF_TIME,
                warehouse.audit("quality"),
            )
        )
    )
    assert recommendations.keys() == {2, 3}
    assert sorted(recommendations[2]) == ["r/0", "r/1", "r/2"]
    assert len(set(recommendations[3]) - {"r/7"}) == 10


def compute_best_kmeans_cost(points, k):
    rng = np.random.default_rng(0)
    costs = []
    for _ in range(10):
        centroids = rng.choice(np.unique(points, axis=0), k, replace=False)
        for _ in range(50):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = distances.argmin(axis=1)
            centroids = np.array(
                [
                    points[labels == cluster].mean(axis=0)
                    for cluster in np.unique(labels)
                ]
            )
        costs.append(distances.min(axis=1).sum())
    return min(costs)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "awkward"], indirect=True)
def test_weekday_clustering_cost_is_close_to_best_of_ten_kmeans_runs(
    spark, warehouse, folder
):
    commit_counts = defaultdict(lambda: np.zeros(7))
    for repo, weekday, n_commits in query_rows(folder, COMMITS_BY_WEEKDAY):
        commit_counts[repo][weekday] += n_commits

    centroids_table = warehouse.mart("means")
    activity_dfs = read_tables(
        spark, folder, "commit_activity", "commit_activity__days"
    )
    result = rows(cluster_weekday_profiles(*activity_dfs, centroids_table))
    repos, totals, weekend_shares, clusters, distances = map(np.array, zip(*result))
    assert dict(zip(repos, totals)) == {
        repo: counts.sum() for repo, counts in commit_counts.items()
    }
    profiles = np.array([commit_counts[repo] for repo in repos]) / totals[:, None]
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(3)]
    )
    assert weekend_shares == pytest.approx(profiles[:, 0] + profiles[:, 6])
    assert distances == pytest.approx(
        ((profiles - centroids[clusters]) ** 2).sum(axis=1)
    )
    assert distances.sum() <= 1.05 * compute_best_kmeans_cost(profiles, 3)
    stored_centroids = np.array(
        rows(centroids_table.read(), "cluster_id", *[f"mean_{day}" for day in WEEKDAYS])
    )
    assert stored_centroids[:, 1:] == pytest.approx(centroids)


@pytest.mark.parametrize(
    "values", [[], [0.5] * 3, [0.1, 0.1, 0.9], [0.0, 0.0, 0.01, 0.5, 0.52, 1.0]]
)
def test_clustering_caps_k_at_distinct_points_and_is_independent_of_partitioning(
    spark, values
):
    points_df = make_df(spark, "x double", [(value,) for value in values])
    clustered = rows(with_cluster_id(points_df, ["x"], 3))
    assert {cluster for _, cluster in clustered} == set(range(min(3, len(set(values)))))
    assert len(set(clustered)) == len(set(values))
    assert rows(with_cluster_id(points_df.repartition(4), ["x"], 3)) == clustered
