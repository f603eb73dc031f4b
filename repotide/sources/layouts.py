"""Physical table layouts: partitioning, bucketing and sort order within files."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from repotide.functions.calendar import month_label, utc_date
from repotide.functions.identifiers import quoted

PERIOD_COLUMN = "_period"
BUCKET_COLUMN = "_bucket"

_MAX_DEFAULT_BUCKETS = 1024


@dataclass(frozen=True)
class Layout:
    """A table's partitioning and sort order.

    Each file is sorted by `sort_by`, so filters on those columns can use Parquet statistics for data skipping.

    A table can be partitioned by the month of the `month_of` column (the UTC month of a timestamp, or the first
    seven characters of a string), or into `buckets` by a hash of `bucket_by`. Each write to a `clustered` table
    is range-partitioned so that every file covers a contiguous sort key range, at the cost of a sampling pass.
    """

    sort_by: tuple[str, ...] = ()
    month_of: str | None = None
    bucket_by: str | None = None
    buckets: int = 1
    clustered: bool = False

    @property
    def folders(self) -> list[str]:
        """A list containing the partition column, or an empty list if the table is unpartitioned."""
        return (
            [PERIOD_COLUMN]
            if self.month_of
            else [BUCKET_COLUMN] if self.bucket_by else []
        )

    def within(self, columns: Collection[str]) -> Layout:
        """Return a copy of this layout restricted to the given columns."""
        return replace(
            self,
            sort_by=tuple(name for name in self.sort_by if name in columns),
            month_of=self.month_of if self.month_of in columns else None,
            bucket_by=self.bucket_by if self.bucket_by in columns else None,
        )

    def division(self, df: DataFrame) -> Column:
        """Return an expression for each row's partition value. Null and empty values have a null month."""
        if not self.month_of:
            return F.pmod(F.xxhash64(self.bucket_by), F.lit(self.buckets)).cast(
                "string"
            )
        if isinstance(df.schema[self.month_of].dataType, StringType):
            return F.nullif(F.substring(self.month_of, 1, 7), F.lit(""))
        return month_label(utc_date(self.month_of))

    def arrange(
        self, df: DataFrame, num_ranges: int | None = None, shuffle: bool = True
    ) -> DataFrame:
        """Repartition and sort `df` for writing. A small table partition gets one task and a large one gets several.

        If `shuffle` is false, rows stay in their current Spark partitions.
        """
        sort_columns = [*self.folders, *self.sort_by]
        df = self._with_folders(df)
        if shuffle and (self.clustered or num_ranges):
            df = _repartition_by_salted_range(df, sort_columns, num_ranges)
        elif shuffle and self.folders:
            df = df.hint("rebalance", *self.folders)
        return df.sortWithinPartitions(*sort_columns) if sort_columns else df

    def spread_by_division(
        self, df: DataFrame, partition_values: Collection[str | None]
    ) -> DataFrame:
        """Repartition `df` into one Spark partition per value. `partition_values` should cover all of its rows."""
        sorted_values = sorted(value or "" for value in partition_values)
        position = F.array_position(
            F.lit(sorted_values), F.coalesce(self.division(df), F.lit(""))
        )
        return df.repartitionById(len(sorted_values), position.cast("int") - 1)

    def spread_by_range(self, df: DataFrame, num_ranges: int) -> DataFrame:
        """Repartition `df` into `num_ranges` evenly sized ranges of the partition and sort columns."""
        return _repartition_by_salted_range(
            self._with_folders(df), [*self.folders, *self.sort_by], num_ranges
        ).drop(*self.folders)

    def _with_folders(self, df: DataFrame) -> DataFrame:
        for column in self.folders:
            df = df.withColumn(column, self.division(df))
        return df


def repo_bucket_layout(
    spark: SparkSession, *secondary_sort_columns: str, buckets: int | None = None
) -> Layout:
    """Return a layout bucketed by `repo`. Defaults to one bucket per core of the cluster that first writes the table."""
    buckets = buckets or min(
        spark.sparkContext.defaultParallelism, _MAX_DEFAULT_BUCKETS
    )
    return Layout(("repo", *secondary_sort_columns), bucket_by="repo", buckets=buckets)


def _repartition_by_salted_range(
    df: DataFrame, columns: Sequence[str], num_ranges: int | None
) -> DataFrame:
    """Repartition `df` into evenly sized ranges.

    Keys are salted with a row hash, and the input partition ID breaks ties between duplicate rows, so any
    skewed key can be split across partitions.
    """
    salted_keys = [*columns, F.hash(*map(quoted, df.columns)), "_split"]
    salted = df.withColumn("_split", F.spark_partition_id())
    repartitioned = (
        salted.repartitionByRange(num_ranges, *salted_keys)
        if num_ranges
        else salted.repartitionByRange(*salted_keys)
    )
    return repartitioned.drop("_split")
