"""Parquet tables stored as immutable batch folders and tracked by a manifest.

    forks/_batch=00000001-full/_table=forks/_period=2025-11/part-*.parquet
    forks/_batch=00000001-full/_DONE
    forks/_batch=00000002-add/_table=forks/_period=2025-12/part-*.parquet
    forks/_batch=00000002-add/_table=forks__topics/_bucket=3/part-*.parquet
    forks/_batch=00000002-add/_DONE

The latest `_DONE` manifest lists the table's folders, schemas and layouts. It is written last and no file is ever
overwritten, so a failed job leaves the table unchanged, and a parent and its child tables are committed
atomically. There must be only one writer per table at a time.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from itertools import chain
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from repotide.operators.joins import union_all
from repotide.operators.nested import align_to_schema
from repotide.session import map_concurrently
from repotide.sources.files import (
    absolute_path,
    create_text_file,
    glob_paths,
    read_text,
)
from repotide.sources.layouts import Layout

log = logging.getLogger(__name__)

BATCH_COLUMN = "_batch"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

TableData = DataFrame | Mapping[str, DataFrame]


class Part(NamedTuple):
    """A folder of Parquet files written by one batch to one table or table partition."""

    batch: str
    table: str
    subfolder: str = ""

    @property
    def folder(self) -> str:
        return (
            f"{BATCH_COLUMN}={self.batch}/_table={self.table}/{self.subfolder}".rstrip(
                "/"
            )
        )

    @property
    def division(self) -> str | None:
        value = unquote(self.subfolder.partition("=")[2])
        return None if value in ("", NULL_PARTITION) else value


class CompactionPlan(NamedTuple):
    """Parts to compact. Each partition in `whole` becomes one file, and `cut` is split into `ranges` sort ranges."""

    whole: Sequence[Part]
    cut: Sequence[Part]
    ranges: int


@dataclass(frozen=True)
class _Manifest:
    """The contents of a `_DONE` file. `last_removal` is the latest batch that may have deleted rows."""

    parts: Sequence[Part] = ()
    schemas: dict[str, StructType] = field(default_factory=dict)
    layouts: dict[str, Layout] = field(default_factory=dict)
    last_removal: str = ""

    def dumps(self) -> str:
        schemas = {name: schema.jsonValue() for name, schema in self.schemas.items()}
        return json.dumps(vars(self) | {"schemas": schemas}, default=asdict)

    @classmethod
    def loads(cls, text: str) -> _Manifest:
        data = json.loads(text)
        return cls(
            [Part(*part) for part in data["parts"]],
            {
                name: StructType.fromJson(schema)
                for name, schema in data["schemas"].items()
            },
            {
                name: Layout(**spec | {"sort_by": tuple(spec["sort_by"])})
                for name, spec in data["layouts"].items()
            },
            data["last_removal"],
        )


class Table:
    """A table and the child tables that are committed with it.

    Until its first write, each table uses its schema in `declared`, if any, and the `default_layout`. Write methods
    accept one DataFrame for the main table or a mapping of table names to DataFrames, then call `after_write`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        default_layout: Layout = Layout(),
    ):
        self.spark = spark
        self.name = name
        self.path = absolute_path(spark, f"{folder}/{name}")
        self.default_layout = default_layout
        self.declared: dict[str, str] = {}
        self.after_write: Callable[[Table], object] = lambda table: None
        self._cached = ("", _Manifest())

    def batches(self) -> list[str]:
        """Return the names of the batches that hold the current rows, oldest first."""
        return sorted({part.batch for part in self._contents().parts})

    def parts(self, name: str | None = None) -> list[Part]:
        return [
            part for part in self._contents().parts if part.table == (name or self.name)
        ]

    def schemas(self) -> dict[str, StructType]:
        stored = self._contents().schemas
        return {
            name: StructType.fromDDL(ddl)
            for name, ddl in self.declared.items()
            if name not in stored
        } | stored

    def layout(self, name: str | None = None) -> Layout:
        return self._contents().layouts.get(name or self.name, self.default_layout)

    def version(self) -> str:
        """Return the name of the latest committed batch, or an empty string if there is none."""
        return max(self._batch_names("/_DONE"), default="")

    def only_grew_since(self, version: str) -> bool:
        return self._contents().last_removal <= version

    def has_label(self, label: str) -> bool:
        """Return whether a batch with this label was committed, so that a retried step can skip its write."""
        return label in map(_parse_batch_label, self._batch_names("/_DONE"))

    def last_label(self) -> str | None:
        return _parse_batch_label(self.version())

    def superseded(self) -> list[str]:
        """Return old folders that the manifest does not reference. Earlier queries may still be reading them."""
        active_folders = {
            f"{self.path}/{part.folder}" for part in self._contents().parts
        }
        ancestor_folders = {
            folder.rsplit("/", levels)[0]
            for folder in active_folders
            for levels in (1, 2)
        }

        def find_unused(folder: str) -> list[str]:
            if folder in ancestor_folders:
                return list(
                    chain(*map(find_unused, glob_paths(self.spark, f"{folder}/*=*")))
                )
            return [] if folder in active_folders else [folder]

        latest = self.version()
        return list(
            chain(
                *(
                    find_unused(f"{self.path}/{BATCH_COLUMN}={batch}")
                    for batch in self._batch_names()
                    if batch < latest
                )
            )
        )

    def read(
        self, name: str | None = None, parts: Sequence[Part] | None = None
    ) -> DataFrame:
        """Read the current snapshot, or only the given `parts`. Later writes do not change the result."""
        return self.read_with_folders(name, parts).drop(
            BATCH_COLUMN, *self.layout(name).folders
        )

    def read_with_folders(
        self, name: str | None = None, parts: Sequence[Part] | None = None
    ) -> DataFrame:
        """Like `read`, but include `_batch` and `_period` or `_bucket`. Filters on these columns prune partitions."""
        name, schemas = name or self.name, self.schemas()
        if name not in schemas:
            raise FileNotFoundError(f"Table {name} has not been written to {self.path}")
        partition_fields = [
            StructField(column, StringType())
            for column in (BATCH_COLUMN, *self.layout(name).folders)
        ]
        schema = StructType([*schemas[name], *partition_fields])
        parts = (
            self.parts(name)
            if parts is None
            else [part for part in parts if part.table == name]
        )
        if not parts:
            return (
                self.spark.range(0)
                .select(F.inline(F.lit(None).cast(ArrayType(schema))))
                .limit(0)
            )
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*[f"{self.path}/{part.folder}" for part in parts]).drop(
            "_table"
        )

    def read_all(self) -> dict[str, DataFrame]:
        return {name: self.read(name) for name in self.schemas()}

    def append(self, data: TableData, label: str | None = None) -> DataFrame:
        """Append `data`, adding any new columns to the schema, and return the rows written to the main table."""
        return self.read(parts=self._write("add", self._aligned(data), label))

    def replace(
        self,
        data: TableData,
        label: str | None = None,
        layout: Layout | None = None,
        ranges: int | None = None,
    ) -> DataFrame:
        """Overwrite the table with `data`, which may be derived from the table itself; return the written rows."""
        return self.read(
            parts=self._write(
                "full", self._by_name(data), label, (), layout, {self.name: ranges}
            )
        )

    def edit(self, parts: Collection[Part], data: TableData) -> None:
        """Replace the given parts with `data`, leaving all other parts unchanged."""
        self._write("edit", self._aligned(data), None, parts)

    def merge(self, plans: Mapping[str, CompactionPlan]) -> None:
        """Run the compaction plan of each named table. Each task sorts only one partition or one range."""

        def repartition_parts(name: str, plan: CompactionPlan) -> Iterator[DataFrame]:
            layout = self.layout(name)
            if plan.whole:
                yield layout.spread_by_division(
                    self.read(name, plan.whole), {part.division for part in plan.whole}
                )
            if plan.cut:
                yield layout.spread_by_range(self.read(name, plan.cut), plan.ranges)

        dfs = {
            name: union_all(repartition_parts(name, plan))
            for name, plan in plans.items()
        }
        parts = [part for plan in plans.values() for part in (*plan.whole, *plan.cut)]
        self._write("merge", dfs, None, parts, shuffle=False)

    def set_layout(self, layout: Layout) -> None:
        """Persist `layout` for all later writes, and rewrite any existing rows to match it."""
        if layout != self._contents().layouts.get(self.name):
            parts = self.parts()
            self._write(
                "merge", {self.name: self.read()} if parts else {}, None, parts, layout
            )

    def _by_name(self, data: TableData) -> Mapping[str, DataFrame]:
        return {self.name: data} if isinstance(data, DataFrame) else data

    def _aligned(self, data: TableData) -> Mapping[str, DataFrame]:
        schemas = self.schemas()
        return {
            name: align_to_schema(df, schemas[name]) if name in schemas else df
            for name, df in self._by_name(data).items()
        }

    def _write(
        self,
        mode: str,
        dfs: Mapping[str, DataFrame],
        label: str | None,
        replaced_parts: Collection[Part] = (),
        layout: Layout | None = None,
        ranges: Mapping[str, int | None] | None = None,
        shuffle: bool = True,
    ) -> list[Part]:
        old_manifest = self._contents()
        batch_number = (
            max((int(batch.split("-")[0]) for batch in self._batch_names()), default=0)
            + 1
        )
        batch = f"{batch_number:08d}-{mode}" + (f"-{label}" if label else "")
        layouts = old_manifest.layouts | ({self.name: layout} if layout else {})
        layouts |= {
            name: layouts.get(name, self.default_layout).within(df.columns)
            for name, df in dfs.items()
        }

        def write_table(name: str) -> list[Part]:
            path = f"{self.path}/{Part(batch, name).folder}"
            partition_columns = layouts[name].folders
            output_df = layouts[name].arrange(
                dfs[name], (ranges or {}).get(name), shuffle
            )
            output_df.write.partitionBy(*partition_columns).parquet(path)
            subfolders = (
                glob_paths(self.spark, f"{path}/*=*") if partition_columns else [""]
            )
            return [
                Part(batch, name, subfolder.rpartition("/")[2])
                for subfolder in subfolders
            ]

        written_parts = list(chain(*map_concurrently(self.spark, write_table, dfs)))
        base_manifest = _Manifest() if mode == "full" else old_manifest
        new_manifest = _Manifest(
            sorted(set(base_manifest.parts) - set(replaced_parts)) + written_parts,
            base_manifest.schemas | {name: df.schema for name, df in dfs.items()},
            layouts,
            batch if mode in ("full", "edit") else old_manifest.last_removal,
        )
        create_text_file(
            self.spark,
            f"{self.path}/{BATCH_COLUMN}={batch}/_DONE",
            new_manifest.dumps(),
        )
        log.info("Wrote batch %s of %s", batch, self.path)
        self.after_write(self)
        return written_parts

    def _contents(self) -> _Manifest:
        if (version := self.version()) > self._cached[0]:
            self._cached = version, _Manifest.loads(
                read_text(self.spark, f"{self.path}/{BATCH_COLUMN}={version}/_DONE")
            )
        return self._cached[1]

    def _batch_names(self, suffix: str = "") -> list[str]:
        paths = glob_paths(self.spark, f"{self.path}/{BATCH_COLUMN}=*{suffix}")
        return [path.removesuffix(suffix).rpartition("=")[2] for path in paths]


def _parse_batch_label(batch: str) -> str | None:
    """Return the label, if any, from a batch name of the form `<number>-<mode>[-<label>]`."""
    segments = batch.split("-", 2)
    return segments[2] if len(segments) == 3 else None
