import random
import uuid
from pathlib import Path
from urllib.parse import unquote

import pytest
from pyspark.errors import StreamingQueryException

from repotide.plans.marts_sql import FCT_STAR_GROWTH_MONTHLY
from repotide.sources.tables import Table
from repotide.streaming import activity, activity_sql, patterns, patterns_sql
from repotide.streaming.hourly import refresh_stream
from repotide.streaming.live_tables import LiveTable, latest_batch_sql
from repotide.streaming.runner import STATE_SETTINGS
from tests.awkward import generate_edge_case_rows, write_tables
from tests.support import (
    assert_matches_sql,
    parse_timestamp,
    make_df,
    make_response,
    responses,
    rows,
    corrupt_files,
)

STREAMS = {
    activity.stream_star_growth: (["stargazers"], FCT_STAR_GROWTH_MONTHLY),
    activity.stream_hourly_activity: (
        ["stargazers", "forks", "commits"],
        activity_sql.HOURLY_ACTIVITY,
    ),
    activity.stream_latest_overview: (["repo_overview"], activity_sql.LATEST_OVERVIEW),
    patterns.stream_commit_sessions: (["commits"], patterns_sql.COMMIT_SESSIONS),
    patterns.stream_star_to_fork: (["stargazers", "forks"], patterns_sql.STAR_TO_FORK),
}


def write_landing_tables(landing_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name, records in tables.items():
        batch_dir = landing_dir / name / uuid.uuid4().hex
        batch_dir.mkdir(parents=True)
        write_tables(batch_dir, {name: records})
    return str(landing_dir)


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_stream_matches_batch_with_out_of_order_rows_and_replay(
    spark, warehouse, tmp_path, monkeypatch, job
):
    table_names, sql = STREAMS[job]
    tables = {
        name: records
        for name, records in generate_edge_case_rows(seed=3).items()
        if name in table_names
    }
    for records in tables.values():
        random.Random(1).shuffle(records)
    landing_dir = tmp_path / "landing"
    job(
        write_landing_tables(
            landing_dir, {name: records[::2] for name, records in tables.items()}
        ),
        warehouse,
    )

    original_write = Table._write

    def write_then_fail(*args):
        original_write(*args)
        raise OSError("made-up failure before the progress is saved")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up failure"
    ):
        patch.setattr(Table, "_write", write_then_fail)
        job(
            write_landing_tables(
                landing_dir, {name: records[1::2] for name, records in tables.items()}
            ),
            warehouse,
        )

    assert_matches_sql(
        job(str(landing_dir), warehouse), write_tables(tmp_path, tables), sql
    )


def test_commit_dedup_drops_arbitrarily_late_duplicates(spark, warehouse, tmp_path):
    def make_commit_batch(*values):
        return {
            "commits": [
                {"repo": "a/a", "sha": sha, "author_date": day and parse_timestamp(day)}
                for sha, day in values
            ]
        }

    first_batch = make_commit_batch(
        ("a", "2020-01-01"), ("b", "2030-01-01"), ("c", None)
    )
    second_batch = make_commit_batch(
        ("a", "2020-01-01"), ("A", "2020-01-01"), ("a", "2020-01-02")
    )
    for batch in (first_batch, second_batch):
        result_df = patterns.stream_commit_dedup(
            write_landing_tables(tmp_path / "landing", batch), warehouse
        )
    assert rows(result_df, "sha") == [("A",), ("a",), ("a",), ("b",)]
    assert rows(
        spark.read.parquet(f"{warehouse.root}/audit/commits_without_date"), "sha"
    ) == [("c",)]
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)


def test_upserts_replace_all_rows_per_key_and_are_compacted(spark, warehouse):
    live_table = LiveTable(
        warehouse, warehouse.mart("t"), latest_batch_sql("key"), compact_after=2
    )
    batches = [[("a", 1), ("a", 2), (None, 3)], [("a", 4)], [("b", 5)], [(None, 6)]]
    for batch_id in [0, 1, 2, 3, 3]:
        live_table.update(
            make_df(spark, "key string, n int", batches[batch_id]), batch_id
        )
    assert rows(live_table.read()) == [(None, 6), ("a", 4), ("b", 5)]
    assert len(live_table.table.batches()) == 2

    catalog_df = spark.table(f"{warehouse.mart_namespace}.t")
    assert rows(catalog_df) == rows(live_table.read())
    active_files = [unquote(file) for file in catalog_df.inputFiles()]
    assert not [
        file
        for folder in warehouse.superseded()
        for file in active_files
        if folder.removeprefix("file:") in file
    ]


@pytest.mark.parametrize(
    ("job", "history"),
    [
        (patterns.stream_commit_sessions, "commit_sessions_events"),
        (patterns.stream_star_to_fork, "star_to_fork_events"),
    ],
)
def test_late_event_does_not_scan_intermediate_partitions(
    spark, warehouse, tmp_path, job, history
):
    def process_batch(*timestamps):
        events = [
            {"repo": "a/a", "author_id": 1, "user_id": 1, "sha": ts}
            for ts in timestamps
        ]
        tables = {
            "commits": [
                event | {"author_date": parse_timestamp(event["sha"])}
                for event in events
            ],
            "stargazers": [
                event | {"starred_at": parse_timestamp(event["sha"])}
                for event in events
            ],
            "forks": [
                {
                    "repo": "a/a",
                    "owner__id": 1,
                    "id": 2,
                    "created_at": parse_timestamp("2022-01-10T12:00"),
                }
            ],
        }
        return job(write_landing_tables(tmp_path / "landing", tables), warehouse)

    initial_count = process_batch(
        "2022-01-10T10:00", "2023-06-10T10:00", "2024-12-10T10:00"
    ).count()
    corrupt_files(warehouse.root, f"marts/{history}/*/*/_period=2023-06/*.parquet")
    assert (
        process_batch("2022-01-10T07:00", "2024-12-10T10:30").count()
        == initial_count + 1
    )


def test_late_commit_merges_sessions_without_rewriting_earlier_ones(
    spark, warehouse, tmp_path
):
    def process_batch(*commits):
        records = [
            {"repo": "a/a", "author_id": 1, "sha": sha, "author_date": at_hour(hour)}
            for sha, hour in commits
        ]
        sessions_df = patterns.stream_commit_sessions(
            write_landing_tables(tmp_path / "landing", {"commits": records}), warehouse
        )
        return rows(sessions_df, "session_start", "session_end", "n_commits")

    def at_hour(hour):
        return parse_timestamp(f"2024-01-01T{hour:02d}:00")

    assert len(process_batch(("a", 1), ("b", 10), ("b", 12))) == 3
    assert process_batch(("c", 11)) == [
        (at_hour(1), at_hour(1), 1),
        (at_hour(10), at_hour(12), 2),
    ]
    rewritten_df = (
        patterns.commit_sessions_table(warehouse).table.read().filter("_batch_id = 1")
    )
    assert rows(rewritten_df, "session_start") == [(at_hour(10),), (at_hour(12),)]


def test_star_to_fork_window_is_24_hours_across_dst_transition(
    spark, warehouse, tmp_path
):
    star = {
        "repo": "a/a",
        "user_id": 1,
        "starred_at": parse_timestamp("2024-03-09T12:00"),
    }
    fork = {
        "repo": "a/a",
        "owner__id": 1,
        "id": 2,
        "created_at": parse_timestamp("2024-03-10T12:00"),
    }
    for batch in ({"stargazers": [], "forks": [fork]}, {"stargazers": [star]}):
        matches_df = patterns.stream_star_to_fork(
            write_landing_tables(tmp_path / "landing", batch), warehouse
        )
    assert rows(matches_df, "fork_id") == [(2,)]


def test_hourly_stream_is_idempotent_on_replay_and_writes_nothing_when_idle(
    spark, warehouse, tmp_path, monkeypatch
):
    def make_stars_response(load_id):
        stars = [
            {"starred_at": f"2024-0{user_id + 1}-01T00:00:00Z", "user": {"id": user_id}}
            for user_id in range(load_id)
        ]
        return make_response("stargazers", stars, load_id)

    def failing_transform(warehouse):
        raise OSError("made-up failure between the load and the marts")

    landing_dir = str(tmp_path / "landing")
    responses(
        spark, [make_stars_response(1), make_stars_response(3)]
    ).write.partitionBy("load_id", "resource").parquet(f"{landing_dir}/responses")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up failure"
    ):
        patch.setattr("repotide.plans.refresh.transform", failing_transform)
        refresh_stream(landing_dir, warehouse)
    refresh_stream(landing_dir, warehouse)
    assert rows(spark.table(f"{warehouse.mart_namespace}.fct_star_growth_yearly")) == [
        ("a/a", 2024, 3, 3)
    ]

    files_before = set(Path(warehouse.root).rglob("*.parquet"))
    refresh_stream(landing_dir, warehouse)
    assert set(Path(warehouse.root).rglob("*.parquet")) == files_before
