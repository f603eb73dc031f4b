"""Replay historical data through a streaming job to backfill or test it."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.operators.joins import union_all
from repotide.session import map_concurrently
from repotide.sources.folders import read_table
from repotide.sources.warehouse import Warehouse, create_scratch_warehouse

StreamJob = Callable[[str, Warehouse], DataFrame | None]


def replay(
    job: StreamJob,
    warehouse: Warehouse,
    tables: Mapping[str, DataFrame],
    load_column: str,
    cutoffs: Sequence[int],
) -> DataFrame | None:
    """Write `tables` to the landing folder in load order, rerunning the job after each load ID in `cutoffs`.

    Each run resumes from the previous run's checkpoint. A final run processes the remaining loads,
    and its result is returned.
    """
    landing = f"{warehouse.root}/landing"
    load_id = F.col(load_column)

    def write_batch(table_name: str, run_index: int) -> None:
        df = tables[table_name]
        if run_index > 0:
            df = df.filter(load_id > cutoffs[run_index - 1])
        if run_index < len(cutoffs):
            df = df.filter(load_id <= cutoffs[run_index])
        df.write.parquet(f"{landing}/{table_name}/delivery-{run_index}")

    for run_index in range(len(cutoffs) + 1):
        map_concurrently(
            warehouse.spark,
            lambda name, run_index=run_index: write_batch(name, run_index),
            tables,
        )
        result = job(landing, warehouse)
    return result


def replay_folder(
    spark: SparkSession, folder: str, job: StreamJob, *table_names: str, runs: int = 3
) -> DataFrame:
    """Replay a folder's raw tables into a scratch warehouse, split into `runs` equal ranges of load IDs."""
    tables = {name: read_table(spark, folder, name) for name in table_names}
    min_id, max_id = (
        union_all(tables.values()).agg(F.min("_load_id"), F.max("_load_id")).first()
    )
    cutoffs = (
        []
        if min_id is None
        else [min_id + (max_id - min_id) * run // runs for run in range(1, runs)]
    )
    return replay(job, create_scratch_warehouse(spark), tables, "_load_id", cutoffs)
