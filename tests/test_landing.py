from repotide.ingest.landing import (
    page_completeness,
    read_record_files,
    resolve_attempts,
    scan_responses,
    write_json_responses,
)
from repotide.sources.resources import COMMITS
from repotide.sources.responses import extract_overview_records
from tests.support import parse_timestamp, make_response, responses, rows, table

# Synthetic example of a truncated response body.
TRUNCATED_JSON = '[{"sha": "a"}, {"sh'


def test_pagination_stops_at_first_partial_failed_or_missing_page(spark):
    cases = {
        "short last page": ([100, 100, 37], (3, 237, True)),
        "empty last page": ([100, 0], (2, 100, True)),
        "page after the end": ([40, 100], (1, 40, True)),
        "rate limit": ([100, "limited", 100], (1, 100, False)),
        "cut-off body": ([100, "cut"], (1, 100, False)),
        "nothing more landed": ([100, 100], (2, 200, False)),
        "gap": ([100, None, 5], (1, 100, False)),
        "no first page": ([None, 5], (0, 0, False)),
    }
    failed_pages = {
        "limited": {"body": {}, "status": 403},
        "cut": {"body": TRUNCATED_JSON},
    }
    response_rows = [
        make_response(
            "commits",
            page=page,
            repo=name,
            **(failed_pages.get(size) or {"body": [{}] * size}),
        )
        for name, (sizes, _) in cases.items()
        for page, size in enumerate(sizes, 1)
        if size is not None
    ]
    result_df = page_completeness(
        responses(spark, response_rows * 2), table(spark, "forks", [])
    )
    assert rows(result_df, "repo", "last_page", "n_records", "complete") == sorted(
        (name, *expected) for name, (_, expected) in cases.items()
    )


def test_fork_listing_is_complete_once_it_has_records_older_than_cursor(spark):
    def make_full_page(load_id, max_date, min_date):
        records = [{"created_at": f"{max_date}T00:00:00Z"}] * 99 + [
            {"created_at": f"{min_date}T00:00:00Z"}
        ]
        return make_response("forks", records, load_id)

    response_rows = [
        make_full_page(1, "2024-03-01", "2024-01-10"),
        make_full_page(2, "2024-04-01", "2024-02-01"),
    ]
    existing_df = table(spark, "forks", [{"created_at": parse_timestamp("2024-01-10")}])
    assert rows(
        page_completeness(responses(spark, response_rows), existing_df),
        "load_id",
        "complete",
    ) == [(1, False), (2, True)]


def test_first_non_pending_attempt_determines_outcome(spark):
    cases = {
        "ready at last": ([202, 202, 200], [1], ("ok", 2, 200, 2)),
        "nothing there": ([200], [], ("empty", 0, 200, 0)),
        "failure first": ([202, 500, 200, 202], [1], ("error", 1, 500, 1)),
        "lost": ([None, 200], [1], ("error", 0, None, 0)),
        "ready too late": ([202] * 10 + [200], [1], ("pending", None, None, 10)),
    }
    response_rows = [
        make_response(
            "commit_activity", body, repo=name, attempt=attempt, status=status
        )
        for name, (statuses, body, _) in cases.items()
        for attempt, status in enumerate(statuses)
    ]
    result_df = resolve_attempts(responses(spark, response_rows * 2))
    assert rows(
        result_df, "repo", "outcome", "deciding_attempt", "status", "n_waits"
    ) == sorted((name, *expected) for name, (_, _, expected) in cases.items())


def test_overview_sums_contributions_from_first_page_only(spark):
    response_rows = [
        make_response(
            "repo_overview", {"stargazers_count": 7, "open_issues_count": None}
        ),
        make_response(
            "contributors", [{"contributions": amount} for amount in range(101, 1, -1)]
        ),
        make_response("contributors", [{"contributions": 1}], page=2),
        make_response("repo_overview", {"size": 3}, load_id=2),
        make_response("contributors", {}, load_id=2, status=403),
        make_response("repo_overview", {}, load_id=3),
        make_response("contributors", [{"contributions": 1}], load_id=3),
    ]
    timestamp = parse_timestamp("2024-06-01T10:00:00")
    assert rows(extract_overview_records(responses(spark, response_rows))) == [
        ("a/a", 1, timestamp, 7, 0, 0, None, 0, 5150),
        ("a/a", 2, timestamp, 0, 0, 0, 0, 3, 0),
    ]


def test_scan_reports_failed_and_unreadable_responses(spark, warehouse):
    response_rows = [
        make_response("commits", [{"sha": "a"}]),
        make_response("commits", TRUNCATED_JSON, page=2),
        make_response("commits", [{"sha": "b"}], page=3, status=None),
        make_response("commits", [], page=4),
    ]
    report = warehouse.audit("failed")
    assert rows(
        scan_responses(responses(spark, response_rows), report), "record_key"
    ) == [("a",)]
    assert rows(report.read(), "page", "problem") == [(2, "unreadable"), (3, "failed")]


def test_json_round_trip_preserves_text_and_quarantines_malformed_pages(
    spark, warehouse, tmp_path
):
    # The commit message and the corrupt line are synthetic test data.
    message = 'Fix "it"\r\n\n ムヮ \U0001f600 \\' + "x" * 80_000
    commits = [
        {"sha": "a", "commit": {"message": message}, "author": {}},
        {"sha": "b", "commit": {"message": ""}},
    ]
    response_rows = [
        make_response("commits", commits),
        make_response("commits", TRUNCATED_JSON, page=2),
        make_response("commits", {"a": 1}, page=3),
    ]
    folder = tmp_path / "json"
    write_json_responses(responses(spark, response_rows), str(folder))
    (folder / "damaged.json").write_text('{"repo": "a/\n')

    quarantine = warehouse.audit("broken")
    records_df = read_record_files(spark, str(folder), COMMITS, quarantine)
    assert rows(records_df, "sha", "message", "login") == [
        ("a", message, None),
        ("b", "", None),
    ]
    assert rows(quarantine.read(), "page", "_corrupt_record") == [
        (None, '{"repo": "a/'),
        (2, None),
        (3, None),
    ]


def test_overview_joins_only_total_commits_from_matching_contributors(spark):
    counters = {"stargazers_count": None, "forks_count": -1}
    contributors = [{"contributions": 2}, {"contributions": None}]
    join_keys = [{"repo": "a/a"}, {"repo": None}, {"repo": "b/b", "load_id": None}]
    response_rows = [
        make_response("repo_overview", counters, **key) for key in join_keys
    ]
    response_rows += [
        make_response("contributors", contributors, **key)
        for key in [*join_keys, {"repo": "c/c"}]
    ]
    overviews_df = extract_overview_records(responses(spark, response_rows * 2))
    assert rows(
        overviews_df, "repo", "load_id", "stars", "forks", "watchers", "total_commits"
    ) == [
        (None, 1, None, -1, 0, 0),
        ("a/a", 1, None, -1, 0, 2),
        ("b/b", None, None, -1, 0, 0),
    ]
