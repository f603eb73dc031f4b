"""Tests for incremental loads, table layouts, partial rewrites, schema hints and data quality checks."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from repotide.ingest.frontier import restore_frontier
from repotide.ingest.ledger import (
    reset_loads,
    get_ledger_table,
    filter_responses_by_load,
)
from repotide.ingest.loader import LOAD_PROBLEMS_TABLE, ingest
from repotide.ingest.repairs import sync_removed_stars
from repotide.plans.maintenance import compact_warehouse, declare_layouts
from repotide.plans.quality import CHECKS, NOT_NULL, QualityCheck
from repotide.plans.refresh import refresh_from_responses
from repotide.plans.screening import (
    QUARANTINE,
    ChecksFailed,
    screen_and_publish,
    screened_table,
)
from repotide.sources.folders import read_landing_table
from repotide.sources.layouts import Layout, repo_bucket_layout
from repotide.sources.resources import STARGAZERS
from repotide.sources.sinks import compact
from repotide.sources.warehouse import Warehouse
from tests.support import (
    parse_timestamp,
    make_failing_df,
    get_executed_plan,
    make_response,
    responses,
    rows,
    corrupt_files,
    table,
)


def make_star(user_id, day):
    return {"starred_at": f"{day}T00:00:00Z", "user": {"id": user_id}}


def list_files(folder):
    return set(Path(folder).rglob("*"))


def test_applied_loads_are_filtered_at_scan_and_replay_writes_nothing(
    spark, warehouse, tmp_path
):
    def write_landing_batch(load_id, *stars):
        responses(
            spark, [make_response("stargazers", stars, load_id)] * 2
        ).write.parquet(f"{tmp_path}/landing/{load_id}")
        return read_landing_table(spark, f"{tmp_path}/landing", "responses")

    def with_unreadable_bodies(df, predicate):
        body_expr = f"IF({predicate}, raise_error('made-up failure'), body) AS body"
        return df.selectExpr(*df.drop("body").columns, body_expr)

    ingest(warehouse, write_landing_batch(1, make_star(1, "2024-01-01")))
    responses_df = write_landing_batch(
        2, make_star(1, "2024-01-01"), make_star(2, "2024-01-02")
    )
    assert "EqualTo(load_id,2)" in get_executed_plan(
        filter_responses_by_load(responses_df, {"stargazers": [2]})
    )
    ingest(
        Warehouse(spark, warehouse.root),
        with_unreadable_bodies(responses_df, "load_id = 1"),
    )
    ledger_entries = rows(get_ledger_table(warehouse).read().drop("applied_at"))
    assert ledger_entries == [
        (1, "stargazers", "stargazers", 1, 1, 1),
        (2, "stargazers", "stargazers", 1, 1, 1),
    ]

    files_before = list_files(warehouse.root)
    assert (
        ingest(warehouse, with_unreadable_bodies(responses_df, "true"))
        .summary()
        .filter("rows_loaded > 0")
        .isEmpty()
    )
    assert list_files(warehouse.root) == files_before


def test_reset_load_is_reingested_without_duplicates(spark, warehouse):
    api_responses = [
        make_response("stargazers", [make_star(1, "2024-01-01")], repo=repo)
        for repo in ("early", "late")
    ]
    ingest(warehouse, responses(spark, api_responses[:1]))
    reset_loads(warehouse, ["stargazers"], since=1)
    ingest(warehouse, responses(spark, api_responses))
    assert rows(warehouse.read_raw("stargazers"), "repo") == [("early",), ("late",)]


def test_refresh_handles_edge_case_records_without_data_loss(spark, warehouse):
    fork = {
        "id": 1,
        "created_at": "2024-01-01T00:00Z",
        "owner": {"id": 7},
        "topics": ["x"],
    }
    duplicate_key_json = '[{"id": 1, "created_at": "2024-01-01T00:00:00Z", "a": 1, "a": 2, "owner": {"id": 8}, "topics": ["y"]}]'
    api_responses = [
        make_response(
            "forks",
            [fork | {"by_user": {f"u{n}": n for n in range(10_001)}}],
            repo="wide",
        ),
        make_response("forks", duplicate_key_json, repo="twice"),
        make_response(
            "commit_activity",
            '[{"week": 0, "week": 604800, "days": [1, 2]}, {"days": "[1]"}]',
            repo="twice",
        ),
        make_response("forks", [fork | {"fresh": True}], repo="healthy"),
    ]
    result = refresh_from_responses(responses(spark, api_responses), warehouse)

    forks_df = warehouse.read_raw("forks")
    assert rows(forks_df, "repo", "owner__id", "a", "fresh") == [
        ("healthy", 7, None, True),
        ("twice", 8, 2, None),
        ("wide", 7, None, None),
    ]
    assert not [column for column in forks_df.columns if column.startswith("by_user")]
    overflow_df = warehouse.read_raw("forks___overflow")
    assert rows(
        overflow_df.selectExpr(
            "repo", "size(json_object_keys(get_json_object(record, '$.by_user')))"
        )
    ) == [("wide", 10_001)]
    assert rows(warehouse.audit(LOAD_PROBLEMS_TABLE).read(), "repo", "problem") == [
        ("wide", "overflow")
    ]
    assert rows(warehouse.read_raw("forks__topics"), "value") == [
        ("x",),
        ("x",),
        ("y",),
    ]
    assert rows(
        warehouse.mart("fct_commit_activity_daily").read(), "week_start", "commits"
    ) == [
        ("1970-01-08", 1),
        ("1970-01-08", 2),
    ]
    for table_name, row_count in rows(result.summary(), "table_name", "rows_loaded"):
        assert warehouse.read_raw(table_name).count() == row_count


def test_schema_hints_set_types_and_preserve_mismatches_in_variant_columns(
    spark, warehouse
):
    json_fragments = [
        '"size": 1.50, "topics": ["a", 1e2]',
        '"size": "007", "due": "2024-02-29"',
        '"size": "-3", "due": 5',
    ]
    body = ", ".join(
        f'{{"id": {fork_id}, "created_at": "2024-01-01T00:00:00Z", {fragment}}}'
        for fork_id, fragment in enumerate(json_fragments)
    )
    responses_df = responses(spark, [make_response("forks", f"[{body}]")])
    ingest(
        warehouse,
        responses_df,
        hints={"forks": {"size": "double", "topics": "string", "due": "date"}},
    )
    assert rows(
        warehouse.read_raw("forks"),
        "id",
        "size",
        "size__v_string",
        "topics",
        "due",
        "due__v_string",
    ) == [
        (0, 1.5, None, '["a",1e2]', None, None),
        (1, 7.0, None, None, parse_timestamp("2024-02-29").date(), None),
        (2, None, "-3", None, None, "5"),
    ]
    assert warehouse.read_raw("forks__topics").isEmpty()
    for invalid_hints in (
        {"size": "bigint"},
        {"id": "string"},
        {"license__key": "string"},
        {"size": "number"},
    ):
        with pytest.raises(ValueError):
            ingest(warehouse, responses_df, hints={"forks": invalid_hints})


def test_replacing_one_repository_rewrites_only_its_bucket(spark, warehouse):
    contributors_table = warehouse.raw("contributors")
    contributors_table.set_layout(repo_bucket_layout(spark, buckets=8))
    contributors_table.replace(
        table(spark, "contributors", [{"repo": f"r/{n}", "id": n} for n in range(60)])
    )
    files_before = set(contributors_table.read().inputFiles())
    ingest(
        warehouse,
        responses(spark, [make_response("contributors", [{"id": 99}], repo="r/5")]),
    )
    files_after = set(contributors_table.read().inputFiles())
    assert (
        len(files_before),
        len(files_before - files_after),
        len(files_after - files_before),
    ) == (8, 1, 1)
    assert rows(contributors_table.read(), "id") == [
        (n,) for n in [*range(5), *range(6, 60), 99]
    ]
    assert sum("_bucket=" in folder for folder in contributors_table.superseded()) == 1


def test_cursor_restore_reads_only_affected_bucket_after_star_removal(spark, warehouse):
    stars_table = warehouse.raw("stargazers")
    stars_table.set_layout(repo_bucket_layout(spark, buckets=64))
    stars_table.append(
        table(
            spark,
            "stargazers",
            [
                {
                    "repo": "b/b",
                    "user_id": 9,
                    "starred_at": parse_timestamp("2024-01-01"),
                }
            ],
        )
    )
    stars_table.append(
        table(
            spark,
            "stargazers",
            [
                {"user_id": n, "starred_at": parse_timestamp(f"2024-01-0{n}")}
                for n in (1, 2)
            ],
        )
    )
    restore_frontier(warehouse, STARGAZERS)
    corrupt_files(warehouse.root, "raw/stargazers/*2-add/*/*/*.parquet")
    sync_removed_stars(
        warehouse,
        responses(spark, [make_response("stargazers", [make_star(1, "2024-01-01")])]),
    )
    assert rows(restore_frontier(warehouse, STARGAZERS), "repo", "user_id") == [
        ("a/a", 1),
        ("b/b", 9),
    ]


def test_layout_persists_across_loads_and_compaction_and_prunes_partitions(
    spark, warehouse, monkeypatch
):
    def ingest_stars(load_id, repo, *stars):
        ingest(
            reopened_warehouse,
            responses(spark, [make_response("stargazers", stars, load_id, repo=repo)]),
        )

    def query_user_ids(month):
        return rows(
            spark.table(f"{warehouse.raw_namespace}.stargazers").filter(
                f"_period <=> {month}"
            ),
            "user_id",
        )

    existing_records = [
        {"user_id": 5, "starred_at": parse_timestamp("2023-12-31T23:59")},
        {"user_id": 6},
    ]
    warehouse.raw("stargazers").replace(table(spark, "stargazers", existing_records))
    warehouse.create_namespaces()
    declare_layouts(warehouse)
    reopened_warehouse = Warehouse(
        spark, warehouse.root, warehouse.raw_namespace, warehouse.mart_namespace
    )
    stars_table = reopened_warehouse.raw("stargazers")
    ingest_stars(1, "b/b", make_star(4, "2024-01-01"), make_star(3, "2024-01-02"))
    ingest_stars(2, "a/a", make_star(8, "2024-01-03"))

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up failure"
    ):
        original_arrange = Layout.arrange
        patch.setattr(
            Layout, "arrange", lambda *args: make_failing_df(original_arrange(*args))
        )
        compact(stars_table)
    assert (
        query_user_ids("'2024-01'") == [(3,), (4,), (8,)]
        and len(stars_table.read().inputFiles()) == 4
    )

    compact_warehouse(reopened_warehouse)
    (compacted_file,) = Path(warehouse.root).glob(
        f"raw/stargazers/*{stars_table.version()}/*/*/*.parquet"
    )
    assert (
        pq.ParquetFile(compacted_file).read()["user_id"].to_pylist() == [8, 3, 4]
        and len(stars_table.read().inputFiles()) == 3
    )

    ingest_stars(3, "a/a", make_star(9, "2024-01-31"), make_star(7, "2024-02-01"))
    corrupt_files(warehouse.root, "raw/stargazers/*/*/_period=2023-12/*.parquet")
    assert (query_user_ids("'2024-01'"), query_user_ids("NULL")) == (
        [(3,), (4,), (8,), (9,)],
        [(6,)],
    )


def test_screening_quarantines_full_rows_and_failed_check_blocks_publish(
    spark, warehouse
):
    early_star, late_star = (
        {"user_id": 1, "starred_at": parse_timestamp(day), "user_login": day}
        for day in ("2023-01-01", "2024-01-01")
    )
    stars_table = warehouse.raw("stargazers")
    stars_table.replace(
        table(
            spark,
            "stargazers",
            [
                late_star,
                early_star,
                early_star,
                {"user_id": 1, "user_login": "untimed"},
            ],
        )
    )
    assert rows(screen_and_publish(warehouse)["fct_star_growth_yearly"]) == [
        ("a/a", 2023, 1, 1)
    ]
    quarantine_df = screened_table(warehouse, "stargazers").read(QUARANTINE)
    assert rows(quarantine_df, "user_login", "failed_check", "failed_column") == [
        ("2023-01-01", "unique", "user_id"),
        ("2024-01-01", "unique", "user_id"),
        ("untimed", "not_null", "starred_at"),
    ]
    assert stars_table.read().count() == 4

    stars_table.append(table(spark, "stargazers", [late_star | {"user_id": 2}]))
    with pytest.raises(ChecksFailed, match="user_html_url"):
        screen_and_publish(
            warehouse,
            [*CHECKS, QualityCheck("stg_stargazers", "user_html_url", NOT_NULL)],
        )
    assert rows(spark.table(f"{warehouse.mart_namespace}.fct_star_growth_yearly")) == [
        ("a/a", 2023, 1, 1)
    ]
