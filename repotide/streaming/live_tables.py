"""Idempotent `foreachBatch` sinks that write each micro-batch exactly once, even if it is redelivered."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repotide.functions.identifiers import quoted
from repotide.sources.catalog import qualified_name, register_batches
from repotide.sources.tables import Table
from repotide.sources.warehouse import Warehouse

BATCH_ID_COLUMN = "_batch_id"

_CHANGES = "_changes"


def append_once(table: Table, df: DataFrame, batch_id: int) -> DataFrame:
    """Append a micro-batch unless it has already been committed, and return its rows."""
    return (
        df
        if table.has_label(_microbatch_label(batch_id))
        else table.append(df, _microbatch_label(batch_id))
    )


def latest_batch_sql(*key_columns: str) -> str:
    """Build a merge query that keeps, for each key, all rows from the latest micro-batch containing that key."""
    join_condition = " AND ".join(
        f"own.{name} <=> newest.{name}" for name in (*key_columns, BATCH_ID_COLUMN)
    )
    subquery = f"SELECT {', '.join(key_columns)}, max({BATCH_ID_COLUMN}) AS {BATCH_ID_COLUMN} FROM {{changes}} GROUP BY ALL"
    return f"SELECT * FROM {{changes}} own LEFT SEMI JOIN ({subquery}) newest ON {join_condition}"


def latest_row_sql(*key_columns: str) -> str:
    """Build a single-pass equivalent of `latest_batch_sql` for micro-batches that write one row per key."""
    subquery = f"SELECT max_by(struct(*), {BATCH_ID_COLUMN}) AS newest FROM {{changes}} GROUP BY {', '.join(key_columns)}"
    return f"SELECT newest.* FROM ({subquery})"


@dataclass(frozen=True)
class LiveTable:
    """A merge-on-read table updated by a stream.

    To avoid a full rewrite on every micro-batch, changed rows are appended with their `_batch_id`. The `merge`
    query over `{changes}` resolves them into the current rows and is published as a view under the table's name.
    After every `compact_after` appends, the table is compacted by rewriting it in merged form.
    """

    warehouse: Warehouse
    table: Table
    merge: str
    compact_after: int = 24

    def update(self, changes: DataFrame, batch_id: int) -> None:
        if self.table.has_label(_microbatch_label(batch_id)):
            # Consume the batch anyway: Spark commits upstream operator state only when the output is consumed.
            changes.write.format("noop").mode("append").save()
            return
        if len(self.table.batches()) > self.compact_after:
            self.table.replace(
                self.table.spark.sql(self.merge, changes=self.table.read())
            )
            self.publish()
        self.table.append(
            changes.withColumn(BATCH_ID_COLUMN, F.lit(batch_id).cast("bigint")),
            _microbatch_label(batch_id),
        )
        self.publish()

    def read(
        self, prefilter: Callable[[DataFrame], DataFrame] = lambda changes: changes
    ) -> DataFrame:
        """Return the current rows, applying `prefilter` to the changes before merging them."""
        return self.table.spark.sql(
            self.merge, changes=prefilter(self.table.read())
        ).drop(BATCH_ID_COLUMN)

    def publish(self) -> DataFrame:
        """Create or replace the view in the mart namespace, and return it as a DataFrame."""
        spark = self.table.spark
        name = self.table.name
        namespace = self.warehouse.mart_namespace
        self.warehouse.create_namespaces()
        register_batches(self.table, namespace, _CHANGES)
        columns = ", ".join(
            quoted(column)
            for column in self.table.schemas()[name].names
            if column != BATCH_ID_COLUMN
        )
        merge_sql = self.merge.format(
            changes=qualified_name(namespace, name + _CHANGES)
        )
        spark.sql(
            f"CREATE OR REPLACE VIEW {qualified_name(namespace, name)} AS SELECT {columns} FROM ({merge_sql})"
        )
        return spark.table(qualified_name(namespace, name))


def _microbatch_label(batch_id: int) -> str:
    return f"microbatch{batch_id}"
