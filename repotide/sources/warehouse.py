"""The destination warehouse: raw tables, marts and audit tables under one root folder."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from repotide.functions.identifiers import SEPARATOR
from repotide.session import map_concurrently, new_work_folder
from repotide.sources.catalog import (
    create_namespace,
    get_namespace_location,
    register_batches,
)
from repotide.sources.files import absolute_path, glob_paths
from repotide.sources.folders import read_with_inferred_schema
from repotide.sources.layouts import Layout, repo_bucket_layout
from repotide.sources.resources import EVENT_LOGS
from repotide.sources.schemas import RAW_TABLES, SCHEMAS
from repotide.sources.tables import Table


def resource_of(table: str) -> str:
    """Return the resource that populates a raw table: the table's own name, or that of its root parent."""
    return table.partition(SEPARATOR)[0]


@dataclass(frozen=True)
class Warehouse:
    """A folder on shared storage, and the catalog namespaces in which its tables are published.

    A raw table without a declared layout is partitioned by repository into `buckets` on its first write, so
    that updating a subset of repositories rewrites only their buckets.
    """

    spark: SparkSession
    root: str
    raw_namespace: str = "repotide_raw"
    mart_namespace: str = "repotide_marts"
    buckets: int | None = None
    _tables: dict[tuple[str, str], Table] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def raw(self, resource: str) -> Table:
        """Return a resource's raw table, including its child tables. It reads as empty until its first write.

        Once the raw namespace exists, every write refreshes the tables' catalog entries.
        """
        declared_schemas = {
            name: schema
            for name, schema in SCHEMAS.items()
            if resource_of(name) == resource
        }
        cursor_columns = [
            event_log.cursor for event_log in EVENT_LOGS if event_log.name == resource
        ]
        table = self._table(
            "raw",
            resource,
            declared_schemas,
            repo_bucket_layout(self.spark, *cursor_columns, buckets=self.buckets),
        )
        table.after_write = self._keep_names_current
        return table

    def read_raw(self, table: str) -> DataFrame:
        return self.raw(resource_of(table)).read(table)

    def mart(
        self, name: str, schema: str | None = None, layout: Layout = Layout()
    ) -> Table:
        """Return a table derived from the raw layer. Given a `schema`, it reads as empty until its first write."""
        return self._table("marts", name, {name: schema} if schema else {}, layout)

    def audit(self, name: str, schema: str | None = None) -> Table:
        """Return an audit table, which holds a report or the records a job quarantined instead of failing."""
        return self._table("audit", name, {name: schema} if schema else {})

    def frontier(self, resource: str) -> Table:
        """Return the cache of an event log's latest rows, stored in the log's folder so both are deleted together."""
        return self._table(f"raw/{resource}", "frontier", {})

    def superseded(self) -> list[str]:
        """Return the superseded folders of all tables, for a retention job to delete."""
        paths = glob_paths(
            self.spark, self.root + "/{raw/*,raw/*/frontier,marts/*,audit/*}"
        )
        return [
            folder
            for path in paths
            for folder in Table(self.spark, *path.rsplit("/", 1)).superseded()
        ]

    def progress_folder(self, stream_name: str) -> str:
        """Return the checkpoint location of a streaming job."""
        return f"{self.root}/progress/{stream_name}"

    def copy_from(self, folder: str, *resources: str) -> None:
        """Initialize the resources' raw tables by copying the `<table>.parquet` tables in `folder`."""

        def copy_resource(resource: str) -> None:
            names = [name for name in RAW_TABLES if resource_of(name) == resource]
            self.raw(resource).replace(
                {
                    name: read_with_inferred_schema(self.spark, folder, name)
                    for name in names
                }
            )

        map_concurrently(self.spark, copy_resource, resources)

    def create_namespaces(self) -> None:
        root = absolute_path(self.spark, self.root)
        create_namespace(self.spark, self.raw_namespace, f"{root}/raw")
        create_namespace(self.spark, self.mart_namespace, f"{root}/marts")

    def register_raw(self, *resources: str) -> None:
        """Register the current snapshots of the resources' raw tables in the raw namespace."""
        self.create_namespaces()
        map_concurrently(
            self.spark,
            lambda resource: register_batches(self.raw(resource), self.raw_namespace),
            resources,
        )

    def _keep_names_current(self, table: Table) -> None:
        if not self.spark.catalog.databaseExists(self.raw_namespace):
            return
        if (
            table.path
            == f"{get_namespace_location(self.spark, self.raw_namespace)}/{table.name}"
        ):
            register_batches(table, self.raw_namespace)

    def _table(
        self,
        layer: str,
        name: str,
        declared_schemas: dict[str, str],
        layout: Layout = Layout(),
    ) -> Table:
        """Get or create the table's shared `Table` instance, so that its cached metadata is reused."""
        if (layer, name) not in self._tables:
            self._tables[layer, name] = Table(
                self.spark, f"{self.root}/{layer}", name, layout
            )
        table = self._tables[layer, name]
        table.declared = declared_schemas | table.declared
        return table


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse with unique namespaces in the shared folder."""
    name = f"scratch_{uuid.uuid4().hex[:12]}"
    return Warehouse(
        spark, new_work_folder(spark, "warehouse"), f"{name}_raw", f"{name}_marts"
    )


def copy_to_scratch_warehouse(
    spark: SparkSession, folder: str, *resources: str
) -> Warehouse:
    """Create a scratch warehouse seeded with copies of tables in `folder`, leaving the originals unchanged."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.copy_from(folder, *resources)
    return warehouse
