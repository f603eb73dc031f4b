"""Register tables and views in the catalog so that SQL users and dashboards can query them.

All tables are external, so dropping one or changing its location never modifies the underlying data.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from repotide.functions.identifiers import quoted
from repotide.sources.tables import BATCH_COLUMN, NULL_PARTITION, Part, Table


def qualified_name(namespace: str, name: str) -> str:
    return f"{quoted(namespace)}.{quoted(name)}"


def create_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    """Create the namespace if needed, and fail if it belongs to another warehouse. `location` must be absolute."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(namespace)} LOCATION {_sql_string_literal(location)}"
    )
    if (actual_location := get_namespace_location(spark, namespace)) != location:
        raise ValueError(
            f"Namespace {namespace} belongs to {actual_location}, not to {location}"
        )


def publish_temp_view(df: DataFrame, name: str) -> DataFrame:
    """Register `df` as a session-scoped temporary view and return the view as a DataFrame."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def publish_table(df: DataFrame, name: str, namespace: str) -> DataFrame:
    """Overwrite `namespace.name` with `df` under the namespace's location and return the table as a DataFrame.

    The catalog is updated only after the write completes, so readers never see a partially written table.
    """
    spark = df.sparkSession
    table = Table(spark, get_namespace_location(spark, namespace), name)
    table.replace(df)
    register_table(table, namespace)
    return spark.table(qualified_name(namespace, name))


def register_table(table: Table, namespace: str) -> None:
    """Register a table that is always fully overwritten. An unpartitioned table exposes only its data columns."""
    if table.layout().folders:
        register_batches(table, namespace)
    else:
        (part,) = table.parts()
        register_folder(
            table.spark,
            namespace,
            table.name,
            f"{table.path}/{part.folder}",
            table.schemas()[table.name],
        )


def get_namespace_location(spark: SparkSession, namespace: str) -> str:
    return unquote(spark.catalog.getDatabase(quoted(namespace)).locationUri)


def register_folder(
    spark: SparkSession, namespace: str, name: str, path: str, schema: StructType
) -> None:
    """Register the Parquet data at `path` as the external table `namespace.name`."""
    table_name = qualified_name(namespace, name)
    if _matches_schema(spark, table_name, schema):
        spark.sql(f"ALTER TABLE {table_name} SET LOCATION {_sql_string_literal(path)}")
    else:
        _drop_table_if_exists(spark, table_name)
        spark.sql(
            f"CREATE TABLE {table_name} ({_schema_to_ddl(schema)}) USING parquet LOCATION {_sql_string_literal(path)}"
        )


def register_batches(source: Table, namespace: str, suffix: str = "") -> None:
    """Register a table and its child tables in `namespace`, with each active directory as a partition.

    If partitions have been removed, the table is recreated under a staging name and then renamed, so readers
    never see it empty.
    """
    spark = source.spark
    for name, schema in source.schemas().items():
        table_name, staging_name = (
            qualified_name(namespace, prefix + name + suffix)
            for prefix in ("", "_next_")
        )
        partition_keys = [BATCH_COLUMN, *source.layout(name).folders]
        full_schema = StructType(
            [*schema, *[StructField(key, StringType()) for key in partition_keys]]
        )
        expected = {
            f"{BATCH_COLUMN}={part.batch}/{part.subfolder}".rstrip("/"): part
            for part in source.parts(name)
        }
        if _matches_schema(spark, table_name, full_schema):
            registered = {
                partition
                for (partition,) in spark.sql(f"SHOW PARTITIONS {table_name}").collect()
            }
            if registered <= expected.keys():
                _add_partitions(
                    source,
                    table_name,
                    partition_keys,
                    [expected[partition] for partition in expected.keys() - registered],
                )
                continue
        target_name = staging_name if _is_registered(spark, table_name) else table_name
        _drop_table_if_exists(spark, target_name)
        spark.sql(
            f"CREATE TABLE {target_name} ({_schema_to_ddl(full_schema)}) USING parquet "
            f"PARTITIONED BY ({', '.join(partition_keys)}) LOCATION {_sql_string_literal(source.path)}"
        )
        _add_partitions(source, target_name, partition_keys, list(expected.values()))
        if target_name == staging_name:
            _drop_table_if_exists(spark, table_name)
            spark.sql(f"ALTER TABLE {staging_name} RENAME TO {table_name}")


def _add_partitions(
    source: Table, table_name: str, partition_keys: list[str], parts: list[Part]
) -> None:
    def build_partition_clause(part: Part) -> str:
        assignments = (
            f"{key} = {_sql_string_literal(value)}"
            for key, value in zip(
                partition_keys, [part.batch, part.division or NULL_PARTITION]
            )
        )
        return f"PARTITION ({', '.join(assignments)}) LOCATION {_sql_string_literal(f'{source.path}/{part.folder}')}"

    if parts:
        source.spark.sql(
            f"ALTER TABLE {table_name} ADD {' '.join(map(build_partition_clause, parts))}"
        )


def _is_registered(spark: SparkSession, table_name: str) -> bool:
    if not spark.catalog.tableExists(table_name):
        return False
    if spark.catalog.getTable(table_name).tableType != "EXTERNAL":
        raise ValueError(
            f"{table_name} exists and is not an external table, so replacing it could delete its data"
        )
    return True


def _drop_table_if_exists(spark: SparkSession, table_name: str) -> None:
    if _is_registered(spark, table_name):
        spark.sql(f"DROP TABLE {table_name}")


def _matches_schema(spark: SparkSession, table_name: str, schema: StructType) -> bool:
    return _is_registered(spark, table_name) and _schema_to_ddl(
        spark.table(table_name).schema
    ) == _schema_to_ddl(schema)


def _schema_to_ddl(schema: StructType) -> str:
    return ", ".join(
        f"{quoted(field.name)} {field.dataType.simpleString()}" for field in schema
    )


def _sql_string_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
