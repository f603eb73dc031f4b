"""End-to-end hourly job: ingest new loads, publish the staging views and rebuild the marts."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from repotide.ingest.loader import Hints, IngestRun, ingest
from repotide.plans.marts import (
    MARTS,
    build_marts,
    fct_star_growth_monthly,
    sort_mart,
    summarize_tables,
)
from repotide.plans.staging import publish_staging_views
from repotide.session import map_concurrently
from repotide.sources.catalog import publish_table
from repotide.sources.folders import read_landing_table, read_table, table_path
from repotide.sources.resources import RESOURCES
from repotide.sources.schemas import RAW_TABLES
from repotide.sources.warehouse import (
    Warehouse,
    copy_to_scratch_warehouse,
    create_scratch_warehouse,
)


def refresh(
    landing: str,
    warehouse: Warehouse,
    guarded: Collection[str] = (),
    hints: Hints | None = None,
) -> IngestRun:
    """Ingest new loads from the Parquet folder `landing` and rebuild the downstream views and marts."""
    return refresh_from_responses(
        read_landing_table(warehouse.spark, landing, "responses"),
        warehouse,
        guarded,
        hints,
    )


def refresh_from_responses(
    responses: DataFrame,
    warehouse: Warehouse,
    guarded: Collection[str] = (),
    hints: Hints | None = None,
) -> IngestRun:
    """Refresh the warehouse from a DataFrame of responses. Each step runs only if the previous one succeeded."""
    ingest_run = ingest(warehouse, responses, guarded=guarded, hints=hints)
    transform(warehouse)
    return ingest_run


def transform(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Register the current raw tables, then publish the staging views and marts."""
    warehouse.register_raw(*RESOURCES)
    return build_marts(
        warehouse.spark, warehouse.raw_namespace, warehouse.mart_namespace
    )


def summarize_warehouse(warehouse: Warehouse) -> DataFrame:
    """Run `summarize_tables` on the seven raw tables and seven marts stored in the warehouse."""

    def read(name: str) -> DataFrame:
        return (
            warehouse.mart(name).read() if name in MARTS else warehouse.read_raw(name)
        )

    table_names = [*RAW_TABLES, *MARTS]
    return summarize_tables(
        dict(zip(table_names, map_concurrently(warehouse.spark, read, table_names)))
    )


def run_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the hourly job on copies of the raw tables in `folder` and summarize the resulting warehouse."""
    warehouse = copy_to_scratch_warehouse(spark, folder, *RESOURCES)
    refresh(table_path(folder, "responses"), warehouse)
    return summarize_warehouse(warehouse)


def run_first_run_star_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the landed stargazer responses into an empty warehouse and build the monthly star growth mart."""
    warehouse = create_scratch_warehouse(spark)
    ingest(warehouse, read_table(spark, folder, "responses"), ["stargazers"])
    warehouse.register_raw("stargazers")
    stargazers = publish_staging_views(
        spark, warehouse.raw_namespace, ["stg_stargazers"]
    )["stg_stargazers"]
    mart_name = "fct_star_growth_monthly"
    return sort_mart(
        publish_table(
            fct_star_growth_monthly(stargazers), mart_name, warehouse.mart_namespace
        ),
        mart_name,
    )
