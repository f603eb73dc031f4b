"""Streaming version of the hourly job. A single run catches up on any number of missed runs."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.ingest.loader import Hints
from repotide.plans.refresh import refresh_from_responses, summarize_warehouse
from repotide.sources.folders import read_landing_table, read_table
from repotide.sources.resources import RESOURCES
from repotide.sources.warehouse import Warehouse, copy_to_scratch_warehouse
from repotide.streaming.replay import replay
from repotide.streaming.runner import run_available_now, read_landing_stream


def refresh_stream(
    landing: str,
    warehouse: Warehouse,
    guarded: Collection[str] = (),
    hints: Hints | None = None,
) -> None:
    """Refresh the warehouse from the loads that have arrived under `<landing>/responses` since the last run.

    The stream only identifies new loads. They are then read directly from the folder, because predicate pushdown
    and column pruning do not apply through a micro-batch, and the loader reads each resource separately.
    The loader skips data it has already stored, so reprocessing a micro-batch is idempotent.
    """
    spark = warehouse.spark

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        min_id, max_id = batch_df.agg(F.min("load_id"), F.max("load_id")).first()
        responses = read_landing_table(spark, f"{landing}/responses", "responses")
        refresh_from_responses(
            responses.filter(F.col("load_id").between(F.lit(min_id), F.lit(max_id))),
            warehouse,
            guarded,
            hints,
        )

    load_id_stream = read_landing_stream(spark, landing, "responses").select("load_id")
    run_available_now(
        load_id_stream.writeStream.foreachBatch(process_batch), warehouse, "refresh"
    )


def run_refresh_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh copies of the raw tables in `folder` in two runs (the first load, then the rest); return a summary."""
    warehouse = copy_to_scratch_warehouse(spark, folder, *RESOURCES)
    responses = read_table(spark, folder, "responses")
    first_load_id = responses.agg(F.min("load_id")).first()[0]
    replay(
        refresh_stream,
        warehouse,
        {"responses": responses},
        "load_id",
        [] if first_load_id is None else [first_load_id],
    )
    return summarize_warehouse(warehouse)
