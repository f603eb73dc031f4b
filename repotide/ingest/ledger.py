"""Track applied loads in a ledger so that each run reads only what has landed since the previous run.

A load is recorded after its rows and problem report are written. If a run fails before that, the next run
reprocesses the load and the loader skips any rows already stored. The ledger is also the persisted load summary.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repotide.operators.joins import union_all
from repotide.sources.responses import REQUEST_KEY
from repotide.sources.schemas import RAW_TABLES
from repotide.sources.tables import Table
from repotide.sources.warehouse import Warehouse, resource_of

_LEDGER_SCHEMA = (
    "load_id bigint, resource string, table_name string, n_responses bigint, rows_loaded bigint, repos_loaded bigint, "
    "applied_at timestamp"
)
_LOAD_KEY = ["resource", "load_id"]


def get_ledger_table(warehouse: Warehouse) -> Table:
    """Return the ledger table: one row per applied load and raw table, with response, row and repository counts."""
    return warehouse.audit("applied_loads", _LEDGER_SCHEMA)


def get_pending_loads(
    warehouse: Warehouse, responses: DataFrame, resources: Collection[str]
) -> dict[str, list[int]]:
    """Return the landed load IDs missing from the ledger, for each resource that has any. Bodies are not read."""
    landed_loads = (
        responses.filter(F.col("resource").isin(*resources))
        .select(*_LOAD_KEY)
        .distinct()
    )
    pending_loads = landed_loads.join(
        get_ledger_table(warehouse).read(), _LOAD_KEY, "left_anti"
    )
    return dict(
        pending_loads.groupBy("resource")
        .agg(F.sort_array(F.collect_list("load_id")))
        .collect()
    )


def filter_responses_by_load(
    responses: DataFrame, load_ids_by_resource: Mapping[str, list[int]]
) -> DataFrame:
    """Filter responses to each resource's given loads. The IDs are literals, so the scan skips other loads' files."""
    predicate = F.lit(False)
    for resource, load_ids in load_ids_by_resource.items():
        predicate |= (F.col("resource") == resource) & F.col("load_id").isin(load_ids)
    return responses.filter(
        F.col("load_id").isin(sorted(set().union(*load_ids_by_resource.values())))
        & predicate
    )


def reset_loads(
    warehouse: Warehouse, resources: Collection[str], since: int | None = None
) -> None:
    """Delete the resources' ledger entries, all or from load ID `since` onward, so the next run reprocesses them.

    Use this after recreating a raw table or ingesting a partially landed load. Reprocessing does not duplicate rows.
    """
    ledger = get_ledger_table(warehouse)
    if ledger.parts():
        is_in_range = F.lit(True) if since is None else F.col("load_id") >= since
        ledger.replace(
            ledger.read().filter(~(F.col("resource").isin(*resources) & is_in_range))
        )


def record_loads(
    warehouse: Warehouse, responses: DataFrame, row_counts: Iterable[DataFrame]
) -> DataFrame:
    """Append and return ledger entries for the loads in `responses`, given their `n_rows` per table and repository."""
    table_to_resource = F.create_map(
        *[F.lit(value) for name in RAW_TABLES for value in (name, resource_of(name))]
    )
    response_counts = (
        responses.select(*REQUEST_KEY)
        .distinct()
        .groupBy(*_LOAD_KEY)
        .agg(F.count("*").alias("n_responses"))
    )
    load_table_spine = response_counts.select(
        "*", F.explode(table_to_resource).alias("table_name", "filled_by")
    ).filter("filled_by = resource")
    entries = (
        union_all([load_table_spine, *row_counts])
        .groupBy("load_id", "table_name")
        .agg(
            F.max("resource").alias("resource"),
            F.max("n_responses").alias("n_responses"),
            F.coalesce(F.sum("n_rows"), F.lit(0)).alias("rows_loaded"),
            F.count("repo").alias("repos_loaded"),
        )
    )
    return get_ledger_table(warehouse).append(
        entries.withColumn("applied_at", F.current_timestamp())
    )
