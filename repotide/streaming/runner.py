"""Read landing folders as streams and run streaming queries with the `availableNow` trigger."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from repotide.sources.folders import landing_options
from repotide.sources.schemas import SCHEMAS
from repotide.sources.warehouse import Warehouse

# Late rows are never dropped, so state is unbounded and must be stored on disk rather than on the heap.
# These defaults do not override values already set on the session.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_query_start_lock = threading.Lock()


def read_landing_stream(
    spark: SparkSession, landing: str, table_name: str
) -> DataFrame:
    """Stream Parquet files from anywhere under `<landing>/<table_name>`, using the table's declared schema."""
    path = f"{landing}/{table_name}"
    return spark.readStream.schema(SCHEMAS[table_name]).parquet(
        path, **landing_options(spark, path)
    )


def run_available_now(
    writer: DataStreamWriter, warehouse: Warehouse, checkpoint_name: str
) -> None:
    """Resume from the named checkpoint, process all available data, update the checkpoint, and stop."""
    conf = warehouse.spark.conf
    # A query copies the session config on start, so the original config can be restored immediately.
    with _query_start_lock:
        unset_keys = [key for key in STATE_SETTINGS if conf.get(key, None) is None]
        for key in unset_keys:
            conf.set(key, STATE_SETTINGS[key])
        try:
            query = writer.trigger(availableNow=True).start(
                checkpointLocation=warehouse.progress_folder(checkpoint_name)
            )
        finally:
            for key in unset_keys:
                conf.unset(key)
    query.awaitTermination()
