import json

import pytest
from pyspark.errors import AnalysisException

from repotide.ingest.loader import ingest
from repotide.plans import marts
from repotide.plans.quality import CHECKS, quality_report, find_rows_with_nulls
from repotide.plans.refresh import transform
from repotide.plans.staging import STAGING_VIEWS, build_staging_view
from repotide.plans.upkeep import merge_star_loads, rebuild_star_growth
from tests.support import (
    parse_timestamp,
    make_df,
    collect_rows,
    make_response,
    responses,
    rows,
    table,
)


def test_star_growth_of_a_single_repository(spark):
    stars = [
        (1, "2023-11-05T10:00:00Z"),
        (2, "2023-12-31T23:59:59Z"),
        (3, "2023-12-31T23:30:00-02:00"),
        (4, "2024-01-01T00:00:00Z"),
        (1, "2024-03-10T08:00:00Z"),
        (None, "2024-04-01T00:00:00Z"),
    ]
    raw_df = table(
        spark,
        "stargazers",
        [{"user_id": user, "starred_at": parse_timestamp(ts)} for user, ts in stars],
    ).drop("repo")
    staged_df = build_staging_view("stg_stargazers", raw_df, by=())
    assert collect_rows(marts.fct_star_growth_monthly(staged_df, by=())) == [
        (2023, "2023-11", 1, 1),
        (2023, "2023-12", 1, 2),
        (2024, "2024-01", 2, 4),
        (2024, "2024-03", 1, 5),
        (2024, "2024-04", 0, 5),
    ]
    assert collect_rows(marts.fct_star_growth_yearly(staged_df, by=())) == [
        (2023, 2, 2),
        (2024, 3, 5),
    ]


def test_fork_growth_counts_owners_and_sorts_null_timestamps_first(spark):
    forks = [
        (10, 7, "2023-12-01"),
        (11, 7, "2023-12-02"),
        (12, None, "2024-02-01"),
        (None, 8, "2024-02-29"),
    ]
    records = [
        {"id": id, "owner__id": owner, "created_at": parse_timestamp(day)}
        for id, owner, day in forks
    ]
    raw_df = table(spark, "forks", [*records, {"id": 14, "owner__id": 9}])
    assert collect_rows(
        marts.fct_fork_growth_monthly(build_staging_view("stg_forks", raw_df)).drop(
            "repo"
        )
    ) == [
        (None, None, 1, 1),
        (2023, "2023-12", 2, 3),
        (2024, "2024-02", 1, 4),
    ]


def test_leaderboard_keeps_all_rows_sorted_by_contributions_descending(spark):
    contributions = [(1, 5), (2, None), (3, 9), (3, 9), (None, 7)]
    raw_df = table(
        spark,
        "contributors",
        [{"id": id, "contributions": amount} for id, amount in contributions],
    )
    leaderboard_df = marts.fct_contributor_activity(
        build_staging_view("stg_contributors", raw_df)
    )
    result = collect_rows(leaderboard_df, "contributor_id", "number_contributions")
    assert result == [(3, 9), (3, 9), (None, 7), (1, 5), (2, None)]


def test_weekly_commit_activity_marts_are_queryable_by_name(spark, warehouse):
    weeks = [
        {"week": 1703980800, "total": 5, "days": [0, 2, 0, 0, 0, 3, 0]},
        {"week": 1704585600, "total": 0, "days": [0] * 7},
        {"week": 1705190400, "total": 9, "days": [1, 0, 0, 0, 0, 0, 4, 2]},
    ]
    ingest(
        warehouse,
        responses(spark, [make_response("commit_activity", weeks)]),
        ["commit_activity"],
    )
    mart_dfs = transform(warehouse)

    assert (
        spark.table(f"{warehouse.raw_namespace}.stg_commit_activity_days").count() == 22
    )
    assert collect_rows(
        marts.sort_mart(mart_dfs["fct_commit_trend"], "fct_commit_trend").drop("repo")
    ) == [
        ("2023-12-31", 5, 5),
        ("2024-01-07", 0, 5),
        ("2024-01-14", 9, 14),
    ]
    daily_df = spark.table(f"{warehouse.mart_namespace}.fct_commit_activity_daily")
    assert collect_rows(daily_df.drop("repo")) == [
        ("2024-01-14", 0, "Sunday", 1),
        ("2024-01-14", 6, "Saturday", 4),
        ("2024-01-14", 7, None, 2),
        ("2023-12-31", 1, "Monday", 2),
        ("2023-12-31", 5, "Friday", 3),
    ]
    catalog_tables = spark.catalog.listTables(warehouse.raw_namespace, "stg_*")
    assert {entry.name for entry in catalog_tables if entry.tableType == "VIEW"} == set(
        STAGING_VIEWS
    )


def test_no_mart_is_built_if_a_staging_view_fails(spark, warehouse):
    warehouse.register_raw("stargazers", "forks", "contributors", "commit_activity")
    with pytest.raises(AnalysisException, match="commits"):
        marts.build_marts(spark, warehouse.raw_namespace, warehouse.mart_namespace)
    assert not any(warehouse.mart(name).batches() for name in marts.MARTS)


def test_merging_late_arriving_stars_updates_running_totals_idempotently(
    spark, warehouse
):
    def make_stars_df(load_id, *days):
        return table(
            spark,
            "stargazers",
            [
                {"user_id": 1, "starred_at": parse_timestamp(day), "_load_id": load_id}
                for day in days
            ],
        )

    mart = warehouse.mart("monthly")
    rebuild_star_growth(mart, make_stars_df(1, "2024-01-01", "2024-03-01"))
    columns = ("star_year_month", "total_stars", "cumulative_stars", "action")
    assert rows(merge_star_loads(mart, make_stars_df(2, "2024-02-01")), *columns) == [
        ("2024-01", 1, 1, "kept"),
        ("2024-02", 1, 2, "inserted"),
        ("2024-03", 1, 3, "updated"),
    ]
    replayed_df = merge_star_loads(
        mart, make_stars_df(2, "2024-02-01").union(make_stars_df(1, "2024-01-01"))
    )
    assert rows(replayed_df, "cumulative_stars", "action") == [
        (1, "kept"),
        (2, "kept"),
        (3, "kept"),
    ]


def test_valid_models_pass_all_quality_checks(spark):
    schema = ", ".join(
        f"{column} string"
        for column in {"repo", *(check.column_name for check in CHECKS)}
    )
    blank_row = dict.fromkeys((check.column_name for check in CHECKS), "")
    model_df = make_df(
        spark, schema, [{**blank_row, "repo": "a/a"}, {**blank_row, "repo": "b/b"}]
    )
    assert (
        rows(quality_report(lambda name: model_df), "failures", "passed")
        == [(0, True)] * 12
    )


def test_full_raw_row_is_reported_for_each_failed_check(spark):
    raw_tables = {
        "contributors": [
            {"login": "ann", "contributions": 2, "_load_id": 4},
            {"id": 1, "contributions": 1},
        ]
    }
    failures = rows(
        find_rows_with_nulls(lambda name: table(spark, name, raw_tables.get(name, []))),
        "model",
        "load_id",
        "raw_row",
    )
    assert [
        (model, load_id, json.loads(row)["login"]) for model, load_id, row in failures
    ] == [
        ("fct_contributor_activity", 4, "ann"),
        ("stg_contributors", 4, "ann"),
    ]
