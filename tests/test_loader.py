import json
from collections import defaultdict
from contextlib import suppress
from datetime import datetime
from itertools import count

import pytest

from repotide.ingest.batches import upsert_forks
from repotide.ingest.frontier import restore_frontier
from repotide.ingest.loader import (
    INCOMPLETE_LISTINGS_TABLE,
    LOAD_PROBLEMS_TABLE,
    ingest,
)
from repotide.ingest.repairs import backfill_missed_commits, sync_removed_stars
from repotide.operators.joins import join_children
from repotide.session import map_concurrently
from repotide.sources.resources import COMMITS, RESOURCES
from repotide.sources.tables import Table
from repotide.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_rows
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    make_failing_df,
    make_response,
    responses,
    rows,
    corrupt_files,
    table,
)


def make_commit(sha, day):
    return {"sha": sha, "commit": {"author": {"date": f"{day}T00:00:00Z"}}}


def snapshot_warehouse(warehouse):
    """Return the schema and rows of each raw table and the load problems table, with columns sorted by name."""
    tables = {LOAD_PROBLEMS_TABLE: warehouse.audit(LOAD_PROBLEMS_TABLE).read()}
    for resource in RESOURCES:
        tables |= warehouse.raw(resource).read_all()
    return {
        name: (sorted(df.dtypes), rows(df, *sorted(df.columns)))
        for name, df in tables.items()
    }


def test_cursor_is_inclusive_and_advances_only_between_listings(spark, warehouse):
    first_batch = [
        make_commit("a", "2021-09-30"),
        make_commit("c", "2024-01-10"),
        make_commit("b", "2021-10-01"),
        make_commit("c", "2024-01-10"),
    ]
    second_batch = [make_commit("c", "2024-01-10"), make_commit("d", "2024-01-10")]
    second_batch += [make_commit("e", "2024-01-05"), make_commit("b", "2024-01-11")]
    response_rows = [
        make_response("commits", first_batch, 1),
        make_response("commits", second_batch, 2),
        make_response("commits", [], 3),
    ]
    ingest(warehouse, responses(spark, response_rows), ["commits"])
    assert rows(warehouse.read_raw("commits"), "_load_id", "sha") == [
        (1, "b"),
        (1, "c"),
        (2, "b"),
        (2, "d"),
    ]


def paginate_listing(response_rows):
    """Yield the records of one listing, reading its pages sequentially."""
    for page in count(1):
        attempts = [
            row
            for row in response_rows
            if row["page"] == page and row["attempt"] < 10 and row["status"] != 202
        ]
        try:
            response = min(attempts, key=lambda row: row["attempt"])
            records = (
                json.loads(response["body"]) if response["status"] == 200 else None
            )
        except (ValueError, TypeError):
            return
        if not isinstance(records, list):
            return
        yield from (record for record in records if isinstance(record, dict))
        if len(records) < 100:
            return


@pytest.mark.parametrize("seed", [4, 5, 6])
def test_single_pass_ingest_matches_sequential_reference(spark, warehouse, seed):
    tables = generate_edge_case_rows(seed)
    listings = defaultdict(list)
    for row in tables["responses"]:
        if row["resource"] == "stargazers":
            listings[row["load_id"], row["repo"]].append(row)
    columns = ("repo", "user_id", "starred_at", "user_login", "_load_id")
    expected = [tuple(row[name] for name in columns) for row in tables["stargazers"]]
    for (load_id, repo), pages in sorted(listings.items()):
        cursor = max(
            (row[2] for row in expected if row[0] == repo and row[2]),
            default=parse_timestamp("2021-10-01"),
        )
        for record in paginate_listing(pages):
            user = record.get("user") or {}
            with suppress(ValueError, TypeError):
                star_key = (
                    repo,
                    user.get("id"),
                    datetime.fromisoformat(record.get("starred_at")),
                )
                if star_key[2] >= cursor and star_key not in {
                    row[:3] for row in expected
                }:
                    expected.append((*star_key, user.get("login"), load_id))

    warehouse.raw("stargazers").replace(
        table(spark, "stargazers", tables["stargazers"])
    )
    ingest(warehouse, responses(spark, tables["responses"]), ["stargazers"])
    assert len(expected) > len(tables["stargazers"])
    assert_same_rows(rows(warehouse.read_raw("stargazers"), *columns), expected)


def test_split_interrupted_and_replayed_runs_match_single_run(
    spark, new_warehouse, monkeypatch
):
    responses_df = responses(
        spark,
        [
            row
            for row in generate_edge_case_rows(seed=2)["responses"]
            if row["repo"] in ("A/a", "b/b")
        ],
    )
    reference = new_warehouse()
    interrupted = new_warehouse()
    map_concurrently(
        spark,
        lambda args: ingest(*args),
        [(reference, responses_df), (interrupted, responses_df.filter("load_id < 6"))],
    )
    before_failure = snapshot_warehouse(interrupted)

    original_write = Table._write
    failing_tables = {"stargazers", "forks__topics", "commit_activity__days"}

    def write_or_fail(self, mode, frames, *args):
        if failing_tables & set(frames):
            frames = {**frames, "unfinished": make_failing_df(spark.range(1))}
        return original_write(self, mode, frames, *args)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up failure"
    ):
        patch.setattr(Table, "_write", write_or_fail)
        ingest(interrupted, responses_df.filter("load_id >= 6"))
    after_failure = snapshot_warehouse(interrupted)
    assert all(
        after_failure[name] == before_failure[name]
        for name in {*failing_tables, "forks", "commit_activity"}
    )
    assert after_failure["repo_overview"] != before_failure["repo_overview"]

    restarted = Warehouse(spark, interrupted.root)
    ingest(restarted, responses_df)
    assert snapshot_warehouse(restarted) == snapshot_warehouse(reference)


def test_restore_frontier_reads_only_new_batches_until_table_is_overwritten(
    spark, warehouse
):
    def make_commits_df(*values):
        records = [
            {"repo": repo, "sha": sha, "author_date": parse_timestamp(day)}
            for repo, sha, day in values
        ]
        return table(spark, "commits", records)

    def read_frontier():
        return rows(
            restore_frontier(Warehouse(spark, warehouse.root), COMMITS), "repo", "sha"
        )

    commits_table = warehouse.raw("commits")
    commits_table.replace(
        make_commits_df(
            ("a/a", "old", "2024-01-01"),
            ("a/a", "a", "2024-02-01"),
            ("b/b", "b", "2024-02-01"),
        )
    )
    assert read_frontier() == read_frontier() == [("a/a", "a"), ("b/b", "b")]

    commits_table.append(
        make_commits_df(("a/a", "tie", "2024-02-01"), ("b/b", "newer", "2024-03-01"))
    )
    corrupt_files(warehouse.root, "raw/commits/*-full/*/*/*.parquet")
    assert read_frontier() == [("a/a", "a"), ("a/a", "tie"), ("b/b", "newer")]

    commits_table.replace(make_commits_df(("a/a", "old", "2024-01-01")))
    assert read_frontier() == [("a/a", "old")]


def test_frontier_keeps_distinct_ties_and_null_keys_but_drops_null_timestamps_and_repos(
    spark, warehouse
):
    def append_commits(*values):
        records = [
            {"repo": repo, "sha": sha, "author_date": day and parse_timestamp(day)}
            for repo, sha, day in values
        ]
        warehouse.raw("commits").append(table(spark, "commits", records))

    append_commits(("b/b", "untimed", None))
    assert rows(restore_frontier(warehouse, COMMITS)) == []
    append_commits(
        ("a/a", "old", "2024-01-01"),
        ("a/a", "untimed", None),
        (None, "homeless", "2024-03-01"),
    )
    append_commits(
        ("a/a", "twice", "2024-02-01"),
        ("a/a", "twice", "2024-02-01"),
        ("a/a", None, "2024-02-01"),
    )
    append_commits(
        ("a/a", "twice", "2024-02-01"),
        ("a/a", "tie", "2024-02-01"),
        ("", "", "2024-01-01"),
    )
    frontier = rows(restore_frontier(warehouse, COMMITS), "repo", "sha")
    assert frontier == [("", ""), ("a/a", None), ("a/a", "tie"), ("a/a", "twice")]


def test_stale_or_empty_listing_does_not_overwrite_snapshot(spark, warehouse):
    def load_contributors(load_id, records):
        result = ingest(
            warehouse,
            responses(spark, [make_response("contributors", records, load_id)]),
            ["contributors"],
        )
        return rows(result.loaded["contributors"].counts, "n_rows")

    warehouse.raw("contributors").replace(
        table(spark, "contributors", [{"id": 1}, {"id": 2, "repo": "b/b"}])
    )
    assert load_contributors(5, [{"id": 3, "site_admin": True}]) == [(1,)]
    assert load_contributors(4, [{"id": 4}]) == load_contributors(6, []) == []
    assert rows(warehouse.read_raw("contributors"), "repo", "id", "site_admin") == [
        ("a/a", 3, True),
        ("b/b", 2, None),
    ]


def test_ingest_preserves_all_fork_fields_and_topics(spark, warehouse):
    fork = {
        "id": 1,
        "created_at": "2024-01-01T00:00:00Z",
        "owner": {"id": 2, "type": "User"},
        "license": {"name": "N", "key": "k"},
        "size": "large",
        "topics": ["x", "y"],
    }
    ingest(warehouse, responses(spark, [make_response("forks", [fork])]), ["forks"])
    forks_df = warehouse.read_raw("forks")
    assert rows(
        forks_df,
        "owner__id",
        "owner__type",
        "license",
        "mirror_url",
        "size",
        "size__v_string",
    ) == [(2, "User", '{"name":"N","key":"k"}', None, None, "large")]
    topics_df = join_children(forks_df, warehouse.read_raw("forks__topics"))
    assert rows(topics_df, "id", "_list_idx", "value") == [(1, 0, "x"), (1, 1, "y")]


def test_problems_are_reported_and_do_not_stop_the_load(spark, warehouse):
    page = [make_commit(str(i), "2024-01-01") for i in range(99)] + [
        make_commit("z", "unknown")
    ]
    response_rows = [
        make_response("commits", page),
        make_response("commits", {}, page=2, status=403),
        make_response("commits", {"message": "made-up error"}, load_id=2),
        make_response("commits", [], load_id=3, page=2),
        make_response("commit_activity", {}, status=202),
        make_response("commit_activity", [], load_id=2),
    ]
    ingest(warehouse, responses(spark, response_rows), ["commits", "commit_activity"])
    assert warehouse.read_raw("commits").count() == 99
    assert rows(
        warehouse.audit(LOAD_PROBLEMS_TABLE).read(),
        "resource",
        "load_id",
        "page",
        "record_index",
        "problem",
    ) == [
        ("commit_activity", 1, 1, None, "pending"),
        ("commit_activity", 2, 1, None, "empty"),
        ("commits", 1, 1, 99, "no_time"),
        ("commits", 1, 2, None, "failed"),
        ("commits", 2, 1, None, "unreadable"),
        ("commits", 3, 1, None, "missing"),
    ]


def test_guarded_load_does_not_skip_older_commits_after_rate_limit(spark, warehouse):
    latest_commits = [make_commit(str(i), "2024-02-01") for i in range(100)]
    response_rows = [
        make_response("commits", latest_commits),
        make_response("commits", {}, page=2, status=403),
        make_response("commits", latest_commits, load_id=2),
        make_response("commits", [make_commit("old", "2024-01-01")], load_id=2, page=2),
    ]
    for _ in range(2):
        ingest(
            warehouse, responses(spark, response_rows), ["commits"], guarded=["commits"]
        )
        assert rows(warehouse.read_raw("commits").groupBy("_load_id").count()) == [
            (2, 101)
        ]
        assert rows(
            warehouse.audit(INCOMPLETE_LISTINGS_TABLE).read(), "load_id", "page"
        ) == [(1, 1), (1, 2)]


def test_backfill_inserts_late_arriving_commits_idempotently(spark, warehouse):
    warehouse.raw("commits").replace(
        table(
            spark,
            "commits",
            [{"sha": "a", "author_date": parse_timestamp("2024-02-01")}],
        )
    )
    records = [
        make_commit("a", "2024-03-01"),
        make_commit("late", "2024-01-01"),
        make_commit("new", "2024-02-01"),
        {},
    ]
    responses_df = responses(spark, [make_response("commits", records)] * 2)
    assert rows(
        backfill_missed_commits(warehouse, responses_df), "sha", "behind_cursor"
    ) == [("late", True), ("new", False)]
    assert backfill_missed_commits(warehouse, responses_df).isEmpty()
    assert rows(warehouse.read_raw("commits"), "sha", "_load_id") == [
        ("a", 0),
        ("late", 1),
        ("new", 1),
    ]
    assert rows(warehouse.audit("commits_without_sha").read(), "record_index") == [(3,)]


def test_stars_are_deleted_only_when_missing_from_complete_listing(spark, warehouse):
    existing_stars = [
        {"user_id": 1},
        {"user_id": 2},
        {"user_id": 2},
        {"user_id": None},
        {"user_id": 2, "repo": "b/b"},
    ]
    warehouse.raw("stargazers").replace(table(spark, "stargazers", existing_stars))
    star = {"user": {"id": 1}}
    responses_df = responses(
        spark,
        [
            make_response("stargazers", [star]),
            make_response("stargazers", [star] * 100, repo="b/b"),
        ],
    )
    assert rows(
        sync_removed_stars(warehouse, responses_df), "repo", "user_id", "n_rows"
    ) == [("a/a", 2, 2)]
    assert rows(warehouse.read_raw("stargazers"), "repo", "user_id") == [
        ("a/a", None),
        ("a/a", 1),
        ("b/b", 2),
    ]


def test_upsert_forks_is_atomic_and_idempotent(spark, warehouse):
    target_table = warehouse.mart("current_forks")
    target_table.replace(
        table(
            spark, "forks", [{"id": 1, "size": 1, "_load_id": 9}, {"id": 2, "size": 2}]
        )
    )
    batch_df = table(
        spark, "forks", [{"id": 1}, {"id": 3, "size": 3}, {"id": None}]
    ).selectExpr("*", "7L AS record_id")
    with pytest.raises(Exception, match="made-up failure"):
        upsert_forks(target_table, make_failing_df(batch_df))
    assert rows(target_table.read(), "id", "size") == [(1, 1), (2, 2)]

    assert rows(upsert_forks(target_table, batch_df), "id", "action") == [
        (1, "updated"),
        (2, "kept"),
        (3, "inserted"),
    ]
    upsert_forks(target_table, batch_df)
    assert rows(target_table.read(), "id", "size") == [(1, None), (2, 2), (3, 3)]
