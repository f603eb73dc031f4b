"""Ingestion entry point: load landed responses into the raw tables.

Any number of loads can be applied in a single pass, with the same result as applying them sequentially.
All state is kept in the destination, so an interrupted run is resumed by rerunning it. Loads recorded in the
ledger never have their bodies read again, so each load must land atomically.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repotide.functions.identifiers import quoted
from repotide.ingest.frontier import restore_frontier
from repotide.ingest.ledger import (
    record_loads,
    get_ledger_table,
    get_pending_loads,
    filter_responses_by_load,
)
from repotide.operators.incremental import (
    advance_cursors,
    deduplicate_at_boundary,
    get_saved_cursors,
)
from repotide.operators.joins import null_safe_join, union_all
from repotide.operators.nested import with_row_id
from repotide.operators.normalize import OVERFLOW_SUFFIX, normalize
from repotide.operators.open_keys import FieldLimits
from repotide.session import (
    checkpoint,
    materialize,
    materialize_partitioned,
    run_concurrently,
)
from repotide.sources.pages import (
    get_complete_listings,
    get_latest_listing_pages,
    get_reachable_pages,
    with_bodies,
)
from repotide.sources.resources import (
    COMMIT_ACTIVITY,
    EVENT_LOGS,
    INITIAL_CURSOR,
    REPO_OVERVIEW,
    RESOURCES,
    Resource,
)
from repotide.sources.responses import (
    LISTING_KEY,
    PAGE_KEY,
    REQUEST_KEY,
    explode_records,
    extract_overview_records,
    filter_successful_responses,
)
from repotide.sources.schemas import RAW_TABLES
from repotide.sources.sinks import append_missing, load_replace
from repotide.sources.tables import Table
from repotide.sources.warehouse import Warehouse

LOAD_PROBLEMS_TABLE = "load_problems"
INCOMPLETE_LISTINGS_TABLE = "incomplete_listings"

# Column type hints: resource name -> column name -> SQL type.
Hints = Mapping[str, Mapping[str, str]]


@dataclass(frozen=True)
class LoadResult:
    """The result of loading one resource.

    `rows` holds the appended rows, or the whole table for a resource loaded in replace mode. `counts` has `n_rows`
    for each `table_name`, `repo` and `load_id` that loaded rows. `overflow` holds any records stored unflattened.
    """

    rows: DataFrame
    counts: DataFrame
    overflow: DataFrame | None = None


@dataclass(frozen=True)
class IngestRun:
    """The result of `ingest`: input responses, reachable pages of the applied loads, load results and ledger entries."""

    responses: DataFrame
    pages: DataFrame
    loaded: Mapping[str, LoadResult]
    entries: DataFrame

    def summary(self) -> DataFrame:
        """Return this run's row and repository counts per load and raw table, including zero counts."""
        load_ids = self.responses.select("load_id").distinct()
        load_table_spine = load_ids.withColumn(
            "table_name", F.explode(F.lit(list(RAW_TABLES)))
        )
        totals = [
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in ("rows_loaded", "repos_loaded")
        ]
        return (
            union_all([load_table_spine, self.entries])
            .groupBy("load_id", "table_name")
            .agg(*totals)
        )


def ingest(
    warehouse: Warehouse,
    responses: DataFrame,
    resources: Collection[str] = tuple(RESOURCES),
    guarded: Collection[str] = (),
    hints: Hints | None = None,
) -> IngestRun:
    """Apply the loads of `resources` that are not yet in the ledger, and report unreadable data in `load_problems`.

    Nothing is written if no loads are pending. `hints` pin column types, as in `Resource.with_hints`.

    A truncated listing is loaded up to its last reachable page. This can advance a cursor past rows that
    were never read, so `guarded` resources load only complete listings and quarantine the rest.
    """
    resources_by_name = RESOURCES | {
        name: _apply_resource_hints(warehouse.raw(name), column_hints)
        for name, column_hints in (hints or {}).items()
    }
    pending_loads = get_pending_loads(warehouse, responses, resources)
    pending_responses = filter_responses_by_load(responses, pending_loads)
    results_by_resource = {
        name: _build_unchanged_result(warehouse.raw(name), resources_by_name[name])
        for name in resources
        if name not in pending_loads
    }
    if not pending_loads:
        return IngestRun(
            responses,
            get_reachable_pages(pending_responses),
            results_by_resource,
            get_ledger_table(warehouse).read(parts=[]),
        )

    min_load_id = F.lit(min(load_ids[0] for load_ids in pending_loads.values()))
    event_log_names = [
        event_log.name for event_log in EVENT_LOGS if event_log.name in pending_loads
    ]
    pages, *frontiers = run_concurrently(
        warehouse.spark,
        lambda: materialize_partitioned(
            get_reachable_pages(pending_responses), "resource"
        ),
        *[
            partial(restore_frontier, warehouse, resources_by_name[name])
            for name in event_log_names
        ],
    )

    def load_resource(name: str) -> LoadResult:
        table = warehouse.raw(name)
        batch_responses = responses.filter(F.col("load_id").isin(pending_loads[name]))
        if name == REPO_OVERVIEW.name:
            return _append_overviews(table, batch_responses, min_load_id)
        resource_pages = pages.filter(F.col("resource") == name)
        if name in guarded:
            resource_pages = null_safe_join(
                resource_pages,
                get_complete_listings(resource_pages),
                LISTING_KEY,
                "left_semi",
            )
        successful_responses = filter_successful_responses(batch_responses, name)
        non_empty_pages = resource_pages.filter("n_records > 0")
        if name in event_log_names:
            return _append_events(
                table,
                successful_responses,
                non_empty_pages,
                resources_by_name[name],
                frontiers[event_log_names.index(name)],
            )
        return _replace_snapshots(
            table, successful_responses, non_empty_pages, resources_by_name[name]
        )

    def append_audit_rows(
        table_name: str, rows: DataFrame, key_columns: list[str]
    ) -> None:
        append_missing(
            warehouse.audit(table_name),
            rows,
            key_columns,
            F.col("load_id") >= min_load_id,
        )

    def write_audit_tables() -> None:
        append_audit_rows(
            LOAD_PROBLEMS_TABLE,
            _find_load_problems(pages),
            [*PAGE_KEY, "record_index", "problem"],
        )
        if guarded:
            guarded_responses = pending_responses.filter(
                F.col("resource").isin(*guarded)
            )
            incomplete_responses = null_safe_join(
                guarded_responses,
                get_complete_listings(pages),
                LISTING_KEY,
                "left_anti",
            )
            append_audit_rows(
                INCOMPLETE_LISTINGS_TABLE,
                incomplete_responses.dropDuplicates(REQUEST_KEY),
                REQUEST_KEY,
            )

    _, *results = run_concurrently(
        warehouse.spark,
        write_audit_tables,
        *[partial(load_resource, name) for name in pending_loads],
    )
    for name, result in zip(pending_loads, results):
        results_by_resource[name] = result
        if result.overflow is not None:
            overflow_listings = result.overflow.select(
                "repo", F.lit(name), "_load_id", F.lit("overflow")
            ).distinct()
            append_audit_rows(
                LOAD_PROBLEMS_TABLE,
                overflow_listings.toDF(*LISTING_KEY, "problem"),
                [*LISTING_KEY, "problem"],
            )
    return IngestRun(
        responses,
        pages,
        results_by_resource,
        record_loads(
            warehouse, pending_responses, [result.counts for result in results]
        ),
    )


def to_raw_rows(records: DataFrame) -> DataFrame:
    """Rename `load_id` to `_load_id` and drop the columns that locate a record in its source response."""
    return records.withColumnRenamed("load_id", "_load_id").drop(
        "resource", "page", "attempt", "record_index"
    )


def to_raw_tables(
    records: DataFrame, key_columns: list[str], table: Table, resource: Resource
) -> dict[str, DataFrame]:
    """Convert records to rows for `table`, and for its child tables if the resource has an open schema."""
    if resource.open:
        return build_normalized_tables(
            records,
            key_columns,
            table,
            {field.path for field in resource.columns.values()},
        )
    return {table.name: to_raw_rows(records)}


def build_normalized_tables(
    records: DataFrame,
    key_columns: list[str],
    table: Table,
    declared_paths: Collection[str] = (),
    limits: FieldLimits = FieldLimits(),
) -> dict[str, DataFrame]:
    """Normalize records into `table` and its child tables, adding every `json` field not in `declared_paths`."""
    # Pages compress so well that Spark packs them into few tasks; repartition by row ID to improve parallelism.
    rows = checkpoint(
        to_raw_rows(with_row_id(records, key_columns)).repartition("_row_id")
    )
    return normalize(
        rows,
        table.name,
        table.schemas(),
        ("repo", "_load_id"),
        sorted(declared_paths),
        limits,
    )


def _apply_resource_hints(table: Table, hints: Mapping[str, str]) -> Resource:
    """Apply hints to the table and return its hinted resource. Hints override declared types, but not stored ones."""
    resource = RESOURCES[table.name].with_hints(hints)
    hinted_types = {name: hints.get(name, "string") for name in resource.hinted}

    def get_column_types() -> dict[str, str]:
        return {
            field.name: field.dataType.simpleString()
            for field in table.schemas()[table.name]
        }

    table.declared[table.name] = ", ".join(
        f"{quoted(name)} {data_type}"
        for name, data_type in (get_column_types() | hinted_types).items()
    )
    if type_conflicts := [
        f"{name} as {data_type}"
        for name, data_type in get_column_types().items()
        if hinted_types.get(name, data_type) != data_type
    ]:
        raise ValueError(
            f"{table.name} already stores {', '.join(type_conflicts)}; load a new warehouse to change that"
        )
    return resource


def _build_unchanged_result(table: Table, resource: Resource) -> LoadResult:
    empty_result = _build_append_result(table, table.read(parts=[]))
    return (
        empty_result
        if resource.cursor or table.name == REPO_OVERVIEW.name
        else LoadResult(table.read(), empty_result.counts)
    )


def _append_overviews(
    table: Table, responses: DataFrame, min_load_id: Column
) -> LoadResult:
    snapshots = to_raw_rows(extract_overview_records(responses))
    return _build_append_result(
        table,
        append_missing(
            table, snapshots, ["repo", "_load_id"], F.col("_load_id") >= min_load_id
        ),
    )


def _append_events(
    table: Table,
    responses: DataFrame,
    pages: DataFrame,
    resource: Resource,
    frontier: DataFrame,
) -> LoadResult:
    """Append new records at or after each listing's cursor. Pages entirely older than the cursor are not reparsed."""
    cursor_column = resource.cursor
    listings = pages.groupBy("repo", "load_id").agg(F.max("newest").alias("newest"))
    cursors = advance_cursors(
        listings,
        get_saved_cursors(frontier, cursor_column, ["repo"]),
        INITIAL_CURSOR,
        ["repo"],
    )
    candidate_pages = null_safe_join(
        pages, cursors.drop("newest"), ["repo", "load_id"]
    ).filter("newest >= cursor")
    records = explode_records(
        with_bodies(
            materialize(candidate_pages.select(*REQUEST_KEY, "cursor")), responses
        ),
        resource,
    )
    candidate_records = records.filter(F.col(cursor_column) >= F.col("cursor")).drop(
        "cursor"
    )
    key_columns = ["repo", resource.key, cursor_column]
    new_records = deduplicate_at_boundary(
        candidate_records,
        frontier,
        key_columns,
        order=["load_id", "page", "record_index"],
    )
    dfs_by_table = to_raw_tables(new_records, key_columns, table, resource)
    return _build_append_result(
        table,
        table.append(dfs_by_table),
        dfs_by_table.get(table.name + OVERFLOW_SUFFIX),
    )


def _build_append_result(
    table: Table, rows: DataFrame, overflow: DataFrame | None = None
) -> LoadResult:
    row_counts = rows.groupBy("repo", F.col("_load_id").alias("load_id")).agg(
        F.count("*").alias("n_rows")
    )
    return LoadResult(
        rows, row_counts.withColumn("table_name", F.lit(table.name)), overflow
    )


def _replace_snapshots(
    table: Table, responses: DataFrame, pages: DataFrame, resource: Resource
) -> LoadResult:
    """Replace each repository's rows with its latest listing. Superseded listings are counted but not written.

    `<table>_loads` is written together with the rows and tracks the last listing applied to each repository,
    so a redelivered older load cannot restore a stale snapshot.
    """
    loads_table_name = f"{table.name}_loads"
    dfs_by_table = {}
    if loads_table_name in table.schemas():
        pages = null_safe_join(
            pages, table.read(loads_table_name), ["repo"], "left"
        ).filter("_load_id IS NULL OR load_id > _load_id")
    latest_pages = materialize(get_latest_listing_pages(pages).select(*REQUEST_KEY))
    if not latest_pages.isEmpty():
        records = explode_records(with_bodies(latest_pages, responses), resource)
        dfs_by_table = to_raw_tables(
            records, [*PAGE_KEY, "record_index"], table, resource
        )
        dfs_by_table[loads_table_name] = to_raw_rows(latest_pages.filter("page = 1"))
        load_replace(table, dfs_by_table, dfs_by_table[loads_table_name].select("repo"))

    count_columns = {table.name: "n_records"}
    if table.name == COMMIT_ACTIVITY.name:
        count_columns["commit_activity__days"] = (
            "n_days" if "days" not in resource.columns else F.lit(0)
        )
    listings = pages.groupBy("repo", "load_id").agg(
        *[F.sum(column).alias(name) for name, column in count_columns.items()]
    )
    row_counts = listings.unpivot(
        ["repo", "load_id"], list(count_columns), "table_name", "n_rows"
    )
    return LoadResult(
        table.read(),
        row_counts.filter("n_rows > 0"),
        dfs_by_table.get(table.name + OVERFLOW_SUFFIX),
    )


def _find_load_problems(pages: DataFrame) -> DataFrame:
    """Return a row for each page that truncated its listing, each empty poll and each event without a timestamp."""
    problem_type = (
        F.when(F.col("n_records").isNull(), F.col("state"))
        .when(
            (F.col("resource") == COMMIT_ACTIVITY.name) & (F.col("n_records") == 0),
            "empty",
        )
        .when(F.col("record_index").isNotNull(), "no_time")
    )
    classified_pages = pages.withColumn(
        "record_index", F.explode_outer("untimed")
    ).withColumn("problem", problem_type)
    return classified_pages.filter("problem IS NOT NULL").select(
        *PAGE_KEY, "record_index", "problem", "attempt", "status"
    )
