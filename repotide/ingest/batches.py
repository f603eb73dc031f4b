"""Cursor state and batch loading for fork payloads extracted by an external tool."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.ingest.payloads import FORK_IDENTITY_COLUMNS, FORK_TYPE_HINTS
from repotide.operators.incremental import (
    deduplicate_at_boundary,
    get_boundary_rows,
    filter_by_cursor,
    get_saved_cursors,
    with_cursor,
)
from repotide.operators.joins import null_safe_join, union_all
from repotide.operators.nested import align_to_schema, apply_type_hints, flatten_structs
from repotide.operators.windows import last_per_key
from repotide.session import materialize
from repotide.sources.folders import read_with_inferred_schema, read_table
from repotide.sources.layouts import repo_bucket_layout
from repotide.sources.resources import EVENT_LOGS, INITIAL_CURSOR, RESOURCES
from repotide.sources.sinks import load_append, load_replace
from repotide.sources.tables import Table
from repotide.sources.warehouse import (
    copy_to_scratch_warehouse,
    create_scratch_warehouse,
)

_FORK_KEY = ["repo", "id"]


def cursor_state(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Return the cursor for each event log and repository, with the number of distinct keys at that cursor."""
    events = union_all(
        log_df.select(
            F.lit(name).alias("resource"),
            "repo",
            F.col(RESOURCES[name].cursor).alias("time"),
            F.col(RESOURCES[name].key).cast("string").alias("key"),
            "_load_id",
        )
        for name, log_df in logs.items()
    )
    group_keys = ["resource", "repo"]
    cursors = materialize(
        events.groupBy(*group_keys).agg(
            F.coalesce(F.max("time"), F.lit(INITIAL_CURSOR)).alias("saved_cursor"),
            F.max("_load_id").alias("last_load_id"),
        )
    )
    boundary_counts = (
        get_boundary_rows(events, cursors, "time", group_keys)
        .groupBy(*group_keys)
        .agg(F.count_distinct("key").alias("n"))
    )
    return cursors.join(boundary_counts, group_keys, "left").selectExpr(
        *group_keys,
        "saved_cursor AS cursor_value",
        "coalesce(n, 0) AS boundary_keys",
        "last_load_id",
    )


def audit_fork_batch(payloads: DataFrame, forks: DataFrame) -> DataFrame:
    """Classify each record as an incremental load would: `no_time`, `behind`, `loaded`, `repeat` or `new`."""
    records = payloads.select("record_id", *FORK_IDENTITY_COLUMNS)
    cursors = materialize(get_saved_cursors(forks, "created_at", ["repo"]))
    boundary_rows = get_boundary_rows(
        forks.select(FORK_IDENTITY_COLUMNS), cursors, "created_at", ["repo"]
    )
    key_status = (
        union_all([records, boundary_rows])
        .groupBy(*FORK_IDENTITY_COLUMNS)
        .agg(
            F.min("record_id").alias("first_record_id"),
            F.bool_or(F.isnull("record_id")).alias("loaded"),
        )
    )
    return null_safe_join(
        records,
        with_cursor(key_status, cursors, INITIAL_CURSOR, ["repo"]),
        FORK_IDENTITY_COLUMNS,
    ).selectExpr(
        *records.columns,
        "saved_cursor AS cursor_value",
        """CASE WHEN created_at IS NULL THEN 'no_time' WHEN created_at < saved_cursor THEN 'behind'
                WHEN loaded THEN 'loaded' WHEN record_id > first_record_id THEN 'repeat' ELSE 'new' END AS verdict""",
    )


def new_forks(payloads: DataFrame, forks: DataFrame) -> DataFrame:
    """Return the extracted forks that an incremental load would append, aligned to the `forks` schema."""
    cursors = materialize(get_saved_cursors(forks, "created_at", ["repo"]))
    batch = filter_by_cursor(
        to_fork_rows(payloads, forks), cursors, "created_at", INITIAL_CURSOR, ["repo"]
    )
    boundary_rows = get_boundary_rows(
        forks.select(FORK_IDENTITY_COLUMNS), cursors, "created_at", ["repo"]
    )
    return deduplicate_at_boundary(
        batch, boundary_rows, FORK_IDENTITY_COLUMNS, ["record_id"]
    )


def to_fork_rows(payloads: DataFrame, forks: DataFrame) -> DataFrame:
    """Flatten fork payloads and align them to the `forks` schema, with `record_id` as the last column."""
    flattened = flatten_structs(
        apply_type_hints(payloads, FORK_TYPE_HINTS)
    ).withColumnRenamed("load_id", "_load_id")
    return align_to_schema(flattened, forks.schema).select(*forks.columns, "record_id")


def replace_forks(forks: Table, payloads: DataFrame) -> DataFrame:
    """Overwrite each repository's forks with its latest extracted snapshot.

    Unlike appending, this also drops forks that were deleted at the source. Returns the full table.
    """
    latest_loads = materialize(
        payloads.groupBy("repo").agg(F.max("load_id").alias("load_id"))
    )
    snapshot = to_fork_rows(
        null_safe_join(payloads, latest_loads, latest_loads.columns, "left_semi"),
        forks.read(),
    )
    return load_replace(
        forks, {forks.name: snapshot.drop("record_id")}, latest_loads.select("repo")
    )


def current_forks(forks: DataFrame) -> DataFrame:
    """Return the latest row for each fork in the append-only log."""
    order_columns = ["_load_id", "created_at", "owner__id", "size", "stargazers_count"]
    tie_breakers = [
        name for name in forks.columns if name not in (*_FORK_KEY, *order_columns)
    ]
    return last_per_key(
        forks.filter("id IS NOT NULL"), _FORK_KEY, [*order_columns, *tie_breakers]
    )


def upsert_forks(target: Table, batch: DataFrame) -> DataFrame:
    """Upsert `to_fork_rows` output into the current forks table, and return it with the `action` for each fork.

    A fork's latest record in the batch overwrites its entire stored row, even where the new values are null.
    """
    latest_records = last_per_key(
        batch.filter("id IS NOT NULL"), _FORK_KEY, ["_load_id", "record_id"]
    )
    upserts = materialize(latest_records.drop("record_id"))
    existing_keys = target.read().selectExpr(*_FORK_KEY, "'updated' AS action")
    actions = (
        upserts.select(_FORK_KEY)
        .join(existing_keys, _FORK_KEY, "left")
        .fillna("inserted", "action")
    )
    merged = load_replace(target, {target.name: upserts}, upserts.select(_FORK_KEY))
    return merged.join(actions, _FORK_KEY, "left").fillna("kept", "action")


def run_cursor_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the high-water marks of the three event logs in `folder`."""
    return cursor_state(
        {log.name: read_table(spark, folder, log.name) for log in EVENT_LOGS}
    )


def run_incremental_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the extracted forks in `folder` against the fork log's cursors."""
    return audit_fork_batch(
        read_with_inferred_schema(spark, folder, "fork_payloads"),
        read_table(spark, folder, "forks"),
    )


def run_boundary_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the extracted forks in `folder` that would be appended to the fork log."""
    return new_forks(
        read_with_inferred_schema(spark, folder, "fork_payloads"),
        read_table(spark, folder, "forks"),
    )


def run_load_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the extracted loads to a copy of the fork log, replay the latest load, and summarize the result."""
    forks = copy_to_scratch_warehouse(spark, folder, "forks").raw("forks")
    loads = to_fork_rows(
        read_with_inferred_schema(spark, folder, "fork_payloads"), forks.read()
    ).drop("record_id")
    load_append(forks, loads)
    latest_load_id = loads.agg(F.max("_load_id")).first()[0]
    load_append(forks, loads.filter(F.col("_load_id") == F.lit(latest_load_id)))
    return _summarize_forks_by_load(forks.read())


def run_load_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the re-extracted repositories in a copy of the fork table, and summarize the result."""
    forks = copy_to_scratch_warehouse(spark, folder, "forks").raw("forks")
    return _summarize_forks_by_load(
        replace_forks(forks, read_with_inferred_schema(spark, folder, "fork_payloads"))
    )


def run_upsert_forks(spark: SparkSession, folder: str) -> DataFrame:
    """Build the current forks table from the log, then upsert the extracted forks. Quarantine rows with a null id."""
    warehouse = create_scratch_warehouse(spark)
    forks = read_table(spark, folder, "forks")
    batch = to_fork_rows(
        read_with_inferred_schema(spark, folder, "fork_payloads"), forks
    )
    warehouse.audit("forks_without_id").replace(
        union_all([forks, batch]).filter("id IS NULL")
    )
    target = warehouse.mart("current_forks")
    target.replace(current_forks(forks), layout=repo_bucket_layout(spark, "id"))
    return upsert_forks(target, batch).selectExpr(
        *FORK_IDENTITY_COLUMNS,
        "owner__id AS owner_id",
        "size",
        "stargazers_count",
        "_load_id AS load_id",
        "action",
    )


def _summarize_forks_by_load(forks: DataFrame) -> DataFrame:
    return forks.groupBy("repo", F.col("_load_id").alias("load_id")).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("id").alias("n_forks"),
        F.count_distinct("owner__id").alias("n_owners"),
        F.max("created_at").alias("newest"),
    )
