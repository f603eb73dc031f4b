from datetime import date
from itertools import pairwise
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest

from repotide.plans.upkeep import partition_forks, read_months_since
from repotide.session import materialize
from repotide.sources.catalog import publish_table
from repotide.sources.layouts import Layout, repo_bucket_layout
from repotide.sources.sinks import compact, load_append, load_replace, write_clustered
from repotide.sources.warehouse import Warehouse
from tests.support import (
    parse_timestamp,
    make_failing_df,
    make_df,
    get_executed_plan,
    rows,
    table,
    measure_rows_read,
)


def make_numbers_df(spark, *values):
    return make_df(spark, "n bigint", [(value,) for value in values])


def test_unwritten_declared_table_is_empty_and_unknown_table_raises(warehouse):
    assert rows(warehouse.read_raw("commit_activity__days"), "value") == []
    with pytest.raises(FileNotFoundError):
        warehouse.mart("unknown").read()


def test_append_evolves_schema_and_new_reader_sees_merged_schema(spark, warehouse):
    log_table = warehouse.mart("log")
    log_table.append(make_df(spark, "n bigint, old string", [(1, "a")]))
    log_table.append(make_df(spark, "new boolean, n bigint", [(True, 2)]))
    log_table.append(make_numbers_df(spark, 3))
    reopened_df = Warehouse(spark, warehouse.root).mart("log").read()
    assert reopened_df.columns == ["n", "old", "new"]
    assert rows(reopened_df) == [(1, "a", None), (2, None, True), (3, None, None)]


@pytest.mark.parametrize("write", ["append", "replace"])
def test_failed_child_write_leaves_parent_and_child_unchanged(spark, warehouse, write):
    parent_table = warehouse.mart("t")
    parent_table.replace(
        {"t": make_numbers_df(spark, 1), "t__child": make_numbers_df(spark, 10)}
    )
    with pytest.raises(Exception, match="made-up failure"):
        getattr(parent_table, write)(
            {
                "t": make_numbers_df(spark, 2),
                "t__child": make_failing_df(make_numbers_df(spark, 20)),
            }
        )
    assert {name: rows(df) for name, df in parent_table.read_all().items()} == {
        "t": [(1,)],
        "t__child": [(10,)],
    }

    parent_table.append(make_numbers_df(spark, 3))
    assert rows(parent_table.read()) == [(1,), (3,)]


def test_compaction_preserves_rows_and_keeps_existing_readers_valid(spark, warehouse):
    log_table = warehouse.mart("log")
    log_table.append(make_numbers_df(spark, 1, 1))
    log_table.append(make_numbers_df(spark, 2))
    snapshot_df = log_table.read()
    compact(log_table)
    assert len(log_table.batches()) == 1
    assert [Path(folder).name for folder in log_table.superseded()] == [
        "_batch=00000001-add",
        "_batch=00000002-add",
    ]
    assert rows(log_table.read()) == rows(snapshot_df) == [(1,), (1,), (2,)]


def get_rows_by_task(stored_table):
    """Return the row count per write task, using the task number in each part file's name."""
    task_expr = "regexp_extract(input_file_name(), 'part-([0-9]+)') AS task"
    return [
        row_count
        for _, row_count in stored_table.read()
        .selectExpr(task_expr)
        .groupBy("task")
        .count()
        .collect()
    ]


def test_compaction_uses_one_task_per_month_and_preserves_null_malformed_and_duplicate_rows(
    spark, warehouse
):
    log_table = warehouse.mart("log", layout=Layout(("n",), month_of="day"))
    # The last two values are deliberately invalid dates that need escaping in partition paths.
    days = [
        "2024-01-01",
        "2024-01-31",
        "2024-02-01",
        "2024-02-02",
        None,
        "",
        "a/b%c=d1",
        "a/b%c=d2",
    ]
    for n in (2, None, 2):
        log_table.append(
            make_df(spark, "day string, n bigint", [(day, n) for day in days])
        )
    rows_before = rows(log_table.read_with_folders().drop("_batch"))
    compact(log_table)
    assert rows(log_table.read_with_folders().drop("_batch")) == rows_before
    assert (
        get_rows_by_task(log_table) == [6] * 4
        and len(log_table.read().inputFiles()) == 4
    )


def test_compaction_splits_skewed_month_by_value_count_regardless_of_compression(
    spark, warehouse
):
    log_table = warehouse.mart("log", layout=Layout(("n",), month_of="day"))
    columns = [
        "CASE id % 10 WHEN 0 THEN '2024-01' WHEN 1 THEN NULL ELSE '2024-02' END AS day",
        "-id % 3 AS n",
    ]
    for _ in range(4):
        log_table.append(spark.range(1000).selectExpr(*columns, "id"))
    rows_before = rows(log_table.read())
    compact(log_table, file_values=3000)
    assert rows(log_table.read()) == rows_before
    assert (
        max(get_rows_by_task(log_table)) <= 1000
        and len(log_table.read().inputFiles()) == 6
    )
    for file in Path(warehouse.root).glob("marts/log/*-merge/*/*/*.parquet"):
        sort_keys = pq.ParquetFile(file).read()["n"].to_pylist()
        assert sort_keys == sorted(sort_keys)

    version = log_table.version()
    compact(log_table, file_values=3000)
    assert log_table.version() == version


def test_compaction_does_not_increase_file_count_to_limit_task_size(spark, warehouse):
    log_table = warehouse.mart("log", layout=repo_bucket_layout(spark, "id", buckets=4))
    for _ in range(2):
        log_table.append(spark.range(100).selectExpr("'a/a' AS repo", "id"))
    compact(log_table, file_values=10)
    assert (
        len(log_table.batches()),
        len(log_table.read().inputFiles()),
        log_table.read().count(),
    ) == (1, 2, 200)


def test_load_append_skips_applied_loads_and_preserves_duplicates_within_load(
    spark, warehouse
):
    log_table = warehouse.mart("log")
    load_append(log_table, make_df(spark, "_load_id bigint, n int", [(1, 5), (1, 5)]))
    load_append(log_table, make_df(spark, "_load_id bigint, n int", [(1, 6), (2, 7)]))
    assert rows(log_table.read()) == [(1, 5), (1, 5), (2, 7)]


def test_identically_bucketed_tables_share_affected_bucket_lookup(spark, warehouse):
    existing_df = spark.range(20).selectExpr(
        "IF(id > 0, concat('r/', id), NULL) AS repo"
    )
    groups_df = materialize(make_df(spark, "repo string", [(None,), ("r/1",)]))

    def count_rows_read(name, buckets):
        parent_table = warehouse.mart(name, layout=repo_bucket_layout(spark, buckets=1))
        parent_table.set_layout(repo_bucket_layout(spark, buckets=buckets))
        parent_table.replace(
            {name: existing_df.filter("repo = 'r/1'"), f"{name}__child": existing_df}
        )
        remaining_df, rows_read = measure_rows_read(
            spark, lambda: load_replace(parent_table, {}, groups_df)
        )
        assert remaining_df.isEmpty() and rows(
            parent_table.read(f"{name}__child")
        ) == rows(existing_df.filter("repo != 'r/1'"))
        return rows_read

    assert count_rows_read("alike", buckets=1) < count_rows_read("unlike", buckets=4)


def test_load_replace_clears_group_from_child_tables_without_new_rows(spark, warehouse):
    existing_df = make_df(spark, "repo string, n int", [("a", 1), ("b", 2)])
    parent_table = warehouse.mart("t")
    parent_table.replace({"t": existing_df, "t__child": existing_df})
    incoming_df = make_df(spark, "repo string, n int", [("a", 3)])
    load_replace(parent_table, {"t": incoming_df}, incoming_df.select("repo"))
    assert rows(parent_table.read()) == [("a", 3), ("b", 2)]
    assert rows(parent_table.read("t__child")) == [("b", 2)]


def test_publish_table_updates_catalog_only_after_successful_write(spark, warehouse):
    warehouse.create_namespaces()
    query = f"SELECT * FROM {warehouse.mart_namespace}.t"
    publish_table(make_numbers_df(spark, 1), "t", warehouse.mart_namespace)
    with pytest.raises(Exception, match="made-up failure"):
        publish_table(
            make_failing_df(make_numbers_df(spark, 2)), "t", warehouse.mart_namespace
        )
    assert rows(spark.sql(query)) == [(1,)]
    publish_table(make_numbers_df(spark, 3), "t", warehouse.mart_namespace)
    assert rows(spark.sql(query)) == [(3,)]
    publish_table(
        make_df(spark, "text string", [("a",)]), "t", warehouse.mart_namespace
    )
    assert rows(spark.sql(query)) == [("a",)]


def test_registered_raw_tables_reflect_appends_and_replacements(spark, warehouse):
    def register_and_query():
        warehouse.register_raw("stargazers")
        return rows(
            spark.sql(f"SELECT user_id FROM {warehouse.raw_namespace}.stargazers")
        )

    stars_table = warehouse.raw("stargazers")
    assert register_and_query() == []
    stars_table.append(table(spark, "stargazers", [{"user_id": 1}]))
    assert register_and_query() == [(1,)]
    stars_table.append(table(spark, "stargazers", [{"user_id": 2}]))
    assert register_and_query() == [(1,), (2,)]
    stars_table.replace(table(spark, "stargazers", [{"user_id": 3}]))
    assert register_and_query() == [(3,)]


def test_register_raw_does_not_overwrite_managed_table(spark, warehouse):
    warehouse.create_namespaces()
    make_numbers_df(spark, 1).write.saveAsTable(f"{warehouse.raw_namespace}.stargazers")
    with pytest.raises(ValueError, match="not an external table"):
        warehouse.register_raw("stargazers")
    assert rows(spark.table(f"{warehouse.raw_namespace}.stargazers")) == [(1,)]


def test_two_warehouses_cannot_share_a_namespace(spark, warehouse, tmp_path):
    warehouse.create_namespaces()
    with pytest.raises(ValueError, match="belongs to"):
        Warehouse(
            spark, str(tmp_path / "other"), warehouse.raw_namespace
        ).create_namespaces()


def test_read_months_since_prunes_earlier_partitions(spark, warehouse):
    timestamps = [
        parse_timestamp("2023-12-31T23:59:59"),
        parse_timestamp("2024-01-01"),
        parse_timestamp("2024-02-10"),
        None,
    ]
    forks_df = table(
        spark,
        "forks",
        [{"id": fork_id, "created_at": ts} for fork_id, ts in enumerate(timestamps)],
    )
    partitioned_table = warehouse.mart("forks_by_month")
    for _ in range(2):
        partition_forks(partitioned_table, forks_df)
    assert rows(partitioned_table.read(), *forks_df.columns) == rows(forks_df)
    assert (
        len({Path(file).parent for file in partitioned_table.read().inputFiles()}) == 4
    )

    recent_df = read_months_since(
        Warehouse(spark, warehouse.root).mart("forks_by_month"), date(2024, 1, 15)
    )
    assert rows(recent_df, "id") == [(1,), (2,)]
    assert "PartitionFilters: [isnotnull(_period" in get_executed_plan(recent_df)


def test_write_clustered_writes_sorted_key_ranges_and_splits_skewed_key(
    spark, warehouse
):
    data = [
        {"repo": f"r/{n % 3}", "user_id": n if n % 3 else None, "_load_id": n}
        for n in range(900)
    ]
    stars_df = table(spark, "stargazers", data)
    clustered_df = write_clustered(
        warehouse.raw("stargazers"), stars_df, ["repo", "user_id"], files=9
    )
    assert rows(clustered_df) == rows(stars_df)

    keys_per_file = sorted(
        [
            (row["repo"], row["user_id"] or -1)
            for row in pq.read_table(unquote(urlparse(file).path)).to_pylist()
        ]
        for file in clustered_df.inputFiles()
    )
    assert all(keys == sorted(keys) and len(keys) < 200 for keys in keys_per_file)
    assert all(
        prev_keys[-1] <= next_keys[0]
        for prev_keys, next_keys in pairwise(keys_per_file)
    )
