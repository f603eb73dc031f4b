"""Test reports on small inputs against hand-computed results: ties, window boundaries, nulls and duplicates."""

from datetime import date, timedelta

import pytest

from repotide.ingest.batches import audit_fork_batch, cursor_state
from repotide.ingest.landing import request_quota_report
from repotide.ingest.payloads import schema_drift_report
from repotide.ingest.repairs import contributor_snapshot_diff
from repotide.plans.quality import check_unique
from repotide.plans.upkeep import compact_stargazers
from repotide.reports import (
    audience,
    commits,
    contributors,
    growth,
    health,
    reconciliation,
)
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    make_df,
    make_response,
    responses,
    rows,
    table,
)

COLUMNS = {
    "stargazers": ("user_id", "starred_at", "repo", "user_login", "_load_id"),
    "forks": ("owner__id", "created_at", "id"),
    "commits": ("sha", "committer_date", "author_id", "author_date"),
    "contributors": ("id", "contributions", "repo"),
    "repo_overview": ("snapshot_date", "stars", "_load_id", "repo"),
    "commit_activity": ("_row_id", "total", "week"),
    "commit_activity__days": ("_parent_id", "_list_idx", "value"),
}

# The 7th of January 2024 was a Sunday.
SUNDAY = parse_timestamp("2024-01-07")
TICK = timedelta(microseconds=1)
WEEK = timedelta(weeks=1)


@pytest.fixture
def given(spark):
    """Return a function that builds a raw table from tuples of its leading `COLUMNS`; timestamps may be ISO strings."""

    def parse_value(column, value):
        return (
            parse_timestamp(value)
            if isinstance(value, str) and column.endswith(("_at", "_date"))
            else value
        )

    def make_table(name, *records):
        return table(
            spark,
            name,
            [
                {
                    column: parse_value(column, value)
                    for column, value in zip(COLUMNS[name], row)
                }
                for row in records
            ],
        )

    return make_table


def test_daily_growth_windows_use_calendar_days_and_count_duplicates(given):
    days = [
        "2024-01-01",
        "2024-01-01",
        "2024-01-07",
        "2024-01-08",
        "2024-01-28",
        "2024-01-29",
        None,
    ]
    stars_df = given("stargazers", *[(1, day) for day in days], (None, "2024-01-02"))
    assert rows(
        growth.daily_growth(stars_df, given("forks", (1, "2024-01-01T23:59:59"))).drop(
            "repo"
        )
    ) == [
        (date(2024, 1, 1), 2, 1, 2, 1, 2, 2, 1),
        (date(2024, 1, 7), 1, 0, 3, 1, 3, 3, 1),
        (date(2024, 1, 8), 1, 0, 2, 0, 4, 4, 1),
        (date(2024, 1, 28), 1, 0, 1, 0, 5, 5, 1),
        (date(2024, 1, 29), 1, 0, 2, 0, 4, 6, 1),
    ]


def test_growth_change_fills_missing_months_and_avoids_division_by_zero(given):
    stars_df = given("stargazers", *[(1, "2023-01-31")] * 2, *[(1, "2024-01-01")] * 3)
    months = rows(growth.star_growth_change(stars_df).drop("repo"))
    assert len(months) == 13
    assert months[:2] == [
        ("2023-01", 2, None, None, None, None),
        ("2023-02", 0, 2, None, -1.0, None),
    ]
    assert months[-1] == ("2024-01", 3, 0, 2, None, 0.5)


def test_rollup_sums_events_and_counts_distinct_accounts(given):
    stars_df = given("stargazers", (1, "2024-01-01"), (1, "2024-02-01", "b/b"))
    rollup_df = growth.growth_rollup(
        stars_df, given("forks", (1, "2024-01-02"), (2, "2024-01-02"), (3, None))
    )
    assert rows(rollup_df.filter("repo IS NULL OR level = 'repo'")) == [
        ("all", None, None, 2, 2, 2),
        ("month", None, "2024-01", 1, 2, 2),
        ("month", None, "2024-02", 1, 0, 1),
        ("repo", "a/a", None, 1, 2, 2),
        ("repo", "b/b", None, 1, 0, 1),
        ("year", None, "2024", 2, 2, 2),
    ]


def test_trending_breaks_ties_by_code_point_and_counts_unranked_previous_week(given):
    stars = [(1, SUNDAY - TICK, repo) for repo in ("a", "B")]
    stars += [(1, SUNDAY, "B")] * 3 + [(1, SUNDAY, "a"), (2, SUNDAY, "a")]
    trending_df = growth.trending_repos(
        given("stargazers", *stars, (3, SUNDAY + 2 * WEEK, "a")), places=1
    )
    assert rows(trending_df) == [
        ("2023-12-31", 1, "B", 1, 0),
        ("2024-01-07", 1, "a", 2, 1),
        ("2024-01-21", 1, "a", 1, 0),
    ]


def test_spike_must_exceed_five_times_trailing_28_day_average(given):
    daily_counts = {
        "at": {1: 56, 29: 10},
        "above": {1: 55, 29: 10},
        "later": {1: 56, 30: 10},
        "few": {30: 9},
    }
    stars = [
        (user, f"2024-01-{day:02d}", repo)
        for repo in daily_counts
        for day, n in daily_counts[repo].items()
        for user in range(n)
    ]
    spikes_df = growth.star_spikes(given("stargazers", *stars * 2)).filter(
        "day > '2024-01-01'"
    )
    expected = [
        ("above", date(2024, 1, 29), 10, 55 / 28, 280 / 55),
        ("later", date(2024, 1, 30), 10, 0.0, None),
    ]
    assert_same_rows(rows(spikes_df), expected)


def test_milestones_deduplicate_users_and_count_tied_timestamps_separately(given):
    stars = [
        (0, "2024-01-01T23:00"),
        (0, "2024-01-02"),
        *[(n, "2024-01-02") for n in range(1, 9)],
        (9, "2024-01-03"),
    ]
    milestones_df = growth.star_milestones(
        given("stargazers", *stars, (10, None), (None, "2023-01-01"))
    )
    assert rows(milestones_df.drop("repo")) == [
        (1, parse_timestamp("2024-01-01T23:00"), 0),
        (10, parse_timestamp("2024-01-03"), 2),
    ]


def test_lifetime_trend_deduplicates_commits_and_fills_missing_weeks(given):
    commits_df = given(
        "commits",
        ("a", SUNDAY - TICK),
        ("a", SUNDAY),
        ("b", SUNDAY + WEEK),
        ("c", SUNDAY + WEEK),
        ("d", None),
    )
    expected = [
        ("2023-12-31", 1, 1, 1),
        ("2024-01-07", 0, 0, 1),
        ("2024-01-14", 2, 1, 3),
    ]
    assert rows(commits.lifetime_commit_trend(commits_df).drop("repo")) == expected


def test_punch_card_uses_earliest_author_date_in_utc(given):
    author_dates = [
        ("a", SUNDAY - TICK),
        ("a", SUNDAY),
        ("b", SUNDAY),
        ("c", SUNDAY + WEEK),
        ("d", SUNDAY),
        ("e", None),
    ]
    punch_card_df = commits.commit_punch_card(
        given("commits", *[(sha, None, None, ts) for sha, ts in author_dates])
    )
    assert rows(punch_card_df.drop("repo")) == [
        (0, 0, "Sunday", 3, 0.75),
        (6, 23, "Saturday", 1, 0.25),
    ]


def test_momentum_windows_include_start_and_exclude_end(given):
    timestamps = [
        SUNDAY - WEEK - TICK,
        SUNDAY - WEEK,
        SUNDAY,
        SUNDAY,
        SUNDAY + WEEK - TICK,
        SUNDAY + WEEK,
    ]
    stars_df = given("stargazers", *[(1, ts) for ts in timestamps], (None, SUNDAY))
    momentum_df = commits.commit_star_momentum(
        given("commits", ("a", SUNDAY), ("a", SUNDAY + WEEK), ("b", None)), stars_df
    )
    assert rows(momentum_df.drop("repo")) == [("a", SUNDAY, 1, 2, 1)]


def test_calendar_keeps_out_of_range_day_index_with_null_date(given):
    days_df = given("commit_activity__days", ("w", 6, 1), ("w", 7, 2))
    calendar_df = commits.commit_calendar(
        given("commit_activity", ("w", 3, int(SUNDAY.timestamp()))), days_df
    )
    assert rows(calendar_df, "day", "commits") == [(None, 2), ("2024-01-13", 1)]


def test_commit_total_is_limited_to_100_rows_regardless_of_ties(given):
    contributors_df = given(
        "contributors", (None, 7), *[(1, 2)] * 101, (2, None), (3, None, "b/b")
    )
    assert rows(contributors.total_contributions(contributors_df)) == [
        ("a/a", 7 + 99 * 2, 7 + 101 * 2, 103),
        ("b/b", 0, 0, 1),
    ]


def test_bus_factor_threshold_is_met_at_exactly_half(given):
    contributors_df = given(
        "contributors", (1, 5), (1, 4), (2, 3), (3, 2), (4, 0), (None, 9), (1, 8, "b/b")
    )
    expected = [("a/a", 3, 10, 0.5, 1, (2 + 3 + 1) / 30), ("b/b", 1, 8, 1.0, 1, 0.0)]
    assert_same_rows(
        rows(contributors.contributor_concentration(contributors_df)), expected
    )


def test_leaderboard_ties_share_rank_and_leave_gap(given):
    contributors_df = given(
        "contributors",
        (1, 3, "a"),
        (1, 3, "B"),
        (1, 2, "B"),
        (2, 6),
        (3, 1),
        (4, 0),
        (None, 9),
    )
    leaderboard_df = contributors.global_leaderboard(contributors_df)
    assert rows(leaderboard_df) == [
        (1, 6, 2, "B", 1),
        (2, 6, 1, "a/a", 1),
        (3, 1, 1, "a/a", 3),
    ]


def test_retention_counts_distinct_authors_by_calendar_month(given):
    activity = [
        (1, "2023-12-31T23:59"),
        (2, "2023-12-01"),
        (1, "2024-02-01"),
        (1, "2024-02-02"),
        (None, "2024-01-01"),
    ]
    cohorts_df = contributors.contributor_retention(
        given("commits", *[("a", ts, author) for author, ts in activity])
    )
    assert rows(cohorts_df.drop("repo")) == [
        ("2023-12", 0, 2, 2, 1.0),
        ("2023-12", 2, 1, 2, 0.5),
    ]


def test_dim_accounts_uses_latest_non_null_login_with_max_as_tiebreaker(given):
    stars = [
        (1, SUNDAY, "a/a", "zed", 1),
        (1, None, "b/b", "Ann", 2),
        (1, None, "b/b", "ann", 2),
    ]
    stars.append((1, None, "b/b", None, 3))
    other_dfs = (
        given("forks", (1, SUNDAY + WEEK)),
        given("commits", ("a", SUNDAY, None)),
        given("contributors", (2, 1)),
    )
    assert rows(audience.dim_accounts(given("stargazers", *stars), *other_dfs)) == [
        (1, "ann", 3, 2, 1, 0, 0, SUNDAY, SUNDAY + WEEK),
        (2, None, 0, 0, 0, 0, 1, None, None),
    ]


def test_funnel_allows_simultaneous_steps_and_excludes_out_of_order_steps(given):
    stars_df = given(
        "stargazers", (1, SUNDAY), (2, SUNDAY), (3, SUNDAY), (3, SUNDAY + WEEK)
    )
    forks_df = given(
        "forks",
        (1, SUNDAY),
        (2, SUNDAY - TICK),
        (3, SUNDAY - TICK),
        (3, "2024-01-07T01:30"),
    )
    commits_df = given("commits", *[("a", SUNDAY, author) for author in (1, 2, 3)])
    assert rows(audience.engagement_funnel(stars_df, forks_df, commits_df)) == [
        ("a/a", 3, 2, 1, 0.75)
    ]


def test_daily_change_uses_latest_snapshot_and_skips_missing_days(given):
    snapshots = [
        ("2024-01-01T10:00", 9, 1),
        ("2024-01-01T10:00", 7, 2),
        ("2024-01-04", 5, 3),
        ("2024-01-05", None, 4),
    ]
    changes_df = health.overview_daily_change(given("repo_overview", *snapshots))
    assert [
        row[1:]
        for row in rows(changes_df, "day", "stars", "days_since", "stars_change")
    ] == [
        (7, None, None),
        (5, 3, -2),
        (None, 1, None),
    ]


def test_freshness_counts_clock_hours_and_truncates_seconds_after_subtracting(given):
    snapshots = [
        (f"2024-01-01T{time}", 0, 0)
        for time in ("00:59:59.9", "00:59:59.9", "03:00:00.1", "03:30:00")
    ]
    assert rows(
        health.source_freshness(
            given("repo_overview", *snapshots, ("2024-01-01T03:30:01.5", 0, 0, "b/b"))
        )
    ) == [
        ("a/a", 3, parse_timestamp("2024-01-01T03:30"), 1, 2, 7200),
        ("b/b", 1, parse_timestamp("2024-01-01T03:30:01.5"), 0, 0, None),
    ]


def test_week_validation_reports_first_failed_check(given):
    days_by_week = {
        "sound": [1] * 7,
        "long": [-1] * 8,
        "null": [None] * 7,
        "off": [2] * 7,
        "lost": [3],
    }
    weeks_df = given(
        "commit_activity",
        *[(week_id, 7) for week_id in ("sound", "long", "null", "off", "bare")],
    )
    days_df = given(
        "commit_activity__days",
        *[
            (week_id, *day)
            for week_id in days_by_week
            for day in enumerate(days_by_week[week_id])
        ],
    )
    assert rows(reconciliation.check_week_children(weeks_df, days_df).drop("repo")) == [
        ("bare", "no_days", 0, 0, 7),
        ("long", "bad_indexes", 8, -8, 7),
        ("lost", "orphan", 1, 3, None),
        ("null", "bad_value", 7, 0, 7),
        ("off", "bad_total", 7, 14, 7),
    ]


def test_reconciles_counters_with_distinct_events_as_of_snapshot(given):
    stars_df = given(
        "stargazers",
        (1, SUNDAY),
        (1, SUNDAY - WEEK),
        (2, SUNDAY + TICK),
        (3, None),
        (None, SUNDAY),
    )
    snapshots_df = given(
        "repo_overview", (SUNDAY, 9, 1), (SUNDAY, 0, 2), (SUNDAY - WEEK, 5, 3)
    )
    reconciled_df = reconciliation.reconcile_overview(
        snapshots_df, stars_df, given("forks", (None, SUNDAY, 1))
    )
    assert rows(reconciled_df) == [("a/a", SUNDAY, 0, 1, -1, None, 1, None)]


def test_commit_reconciliation_treats_week_end_as_exclusive(given):
    week_start = int(SUNDAY.timestamp())
    weeks_df = given(
        "commit_activity",
        ("a", 1, week_start),
        ("b", 3, week_start),
        ("c", None, week_start + 604_800),
        ("d", 1, None),
    )
    commits_df = given(
        "commits",
        ("a", SUNDAY),
        ("a", SUNDAY + TICK),
        ("b", SUNDAY + WEEK),
        ("c", SUNDAY - TICK),
    )
    reconciled_df = reconciliation.reconcile_commit_activity(weeks_df, commits_df)
    assert rows(reconciled_df.drop("repo")) == [
        (week_start, 3, 1, 2),
        (week_start + 604_800, None, 1, None),
    ]


def test_cursor_counts_distinct_boundary_keys_and_defaults_to_initial_date(given):
    stars = [
        (1, SUNDAY),
        (1, SUNDAY),
        (2, SUNDAY),
        (None, SUNDAY),
        (3, SUNDAY - TICK, "a/a", None, 4),
    ]
    assert rows(
        cursor_state(
            {"stargazers": given("stargazers", *stars, (1, None, "b/b"))}
        ).drop("resource")
    ) == [
        ("a/a", SUNDAY, 2, 4),
        ("b/b", parse_timestamp("2021-10-01"), 0, 0),
    ]


def test_fork_audit_assigns_first_matching_verdict(spark, given):
    forks = [
        (1, None),
        (1, SUNDAY - TICK),
        *[(1, SUNDAY)] * 2,
        *[(None, SUNDAY)] * 2,
        (1, SUNDAY + TICK),
    ]
    schema = "record_id bigint, repo string, id bigint, created_at timestamp"
    batch_df = make_df(
        spark,
        schema,
        [(record_id, "a/a", *fork) for record_id, fork in enumerate(forks)],
    )
    verdicts = rows(
        audit_fork_batch(batch_df, given("forks", (None, SUNDAY, 1))),
        "record_id",
        "verdict",
    )
    assert verdicts == list(
        enumerate(["no_time", "behind", "loaded", "loaded", "new", "repeat", "new"])
    )


def test_schema_drift_ignores_empty_loads(spark):
    loads = {
        1: [{"id": 1, "size": 1}],
        2: [{"a": {"b": True}}],
        3: [{"id": 0.5, "size": "x", "no": None}],
        4: [],
    }
    drift_df = schema_drift_report(
        responses(
            spark,
            [make_response("forks", body, load_id) for load_id, body in loads.items()]
            * 2,
        )
    )
    assert rows(drift_df.drop("resource")) == [
        ("a", "object", 1, 2, 2, "passing"),
        ("a__b", "boolean", 1, 2, 2, "passing"),
        ("id", "number", 2, 1, 3, "steady"),
        ("size", "number", 1, 1, 1, "dropped"),
        ("size", "text", 1, 3, 3, "added"),
    ]


def test_quota_report_counts_each_attempt_once_and_measures_bodies_in_bytes(spark):
    attempts = [
        (200, "é"),
        (202, None),
        (403, ""),
        (429, "ab"),
        (None, None),
        (204, None),
    ]
    response_rows = [
        make_response("forks", body, status=status, attempt=n)
        for n, (status, body) in enumerate(attempts)
    ]
    assert rows(request_quota_report(responses(spark, response_rows * 2))) == [
        (1, "forks", 6, 1, 1, 1, 2, 1, 1, 4)
    ]


def test_snapshot_diff_uses_latest_complete_non_empty_listing(spark, given):
    records = [
        {"id": id, "contributions": n}
        for id, n in [(1, 4), (1, 5), (2, 1), (3, None), (5, None), (None, 1)]
    ]
    response_rows = [
        make_response("contributors", body, load_id)
        for load_id, body in enumerate([records, [], [{"id": 9}] * 100])
    ]
    stored_df = given(
        "contributors", (1, 5), (2, None), (3, None), (4, 2), (1, 1, "b/b")
    )
    assert rows(
        contributor_snapshot_diff(responses(spark, response_rows), stored_df).drop(
            "repo"
        )
    ) == [
        (2, "changed", None, 1, 0),
        (4, "removed", 2, None, 0),
        (5, "added", None, None, 0),
    ]


def test_stargazer_compaction_keeps_latest_non_null_login(given):
    stars = [
        (1, SUNDAY, "a/a", "z", 1),
        (1, SUNDAY, "a/a", "B", 2),
        (1, SUNDAY + WEEK, "a/a", "a", 2),
    ]
    compacted_df = compact_stargazers(
        given(
            "stargazers", *stars, (1, None, "a/a", None, 3), (2, None), (None, SUNDAY)
        )
    )
    assert rows(compacted_df.drop("repo")) == [
        (1, "a", SUNDAY, SUNDAY + WEEK, 4, 2),
        (2, None, None, None, 1, 0),
    ]


def test_uniqueness_check_ignores_nulls_and_is_scoped_per_repo(given):
    contributors_df = given(
        "contributors",
        (1, 1),
        (1, 2),
        (1, 2),
        (2, 1),
        (2, 1, "b/b"),
        (None, 1),
        (None, 1),
    )
    assert rows(check_unique(contributors_df, "id")) == [("a/a", 1, 3)]
