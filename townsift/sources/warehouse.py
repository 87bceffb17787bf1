"""Named tables and views in Spark's catalog: raw tables, staging views and marts.

Data is fully written to a new folder before it is registered in the catalog, so a failed load or
build is never visible to readers.
"""

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from townsift.sources.scratch import resolve_hadoop_path
from townsift.sources.stored import APPEND, StoredTable

LOAD_ID = "load_id"


def create_namespace(
    spark: SparkSession, namespace: str, location: str | None = None
) -> None:
    """Create a namespace if it does not exist, by default under Spark's warehouse directory."""
    location_sql = f" {_location_clause(spark, location)}" if location else ""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(namespace)}{location_sql}"
    )


def register_external_table(
    spark: SparkSession, namespace: str, name: str, path: str, schema: str
) -> None:
    """Register existing Parquet data as an external table without copying it."""
    create_namespace(spark, namespace)
    _create_table(spark, _quote_identifier(namespace, name), schema, path)


def scan_table(spark: SparkSession, namespace: str, name: str) -> DataFrame:
    """Read a table or view by name.

    A session without a metastore starts with an empty catalog, so a table that an earlier session
    stored in the namespace's folder is re-registered if needed.
    """
    return spark.table(_ensure_registered(spark, namespace, name))


def append_raw(
    df: DataFrame, namespace: str, name: str, load_id: str | None = None
) -> None:
    """Append rows to a raw table, creating the namespace and the table if they are missing.

    Each load becomes one ``load_id`` partition. Loading the same rows twice duplicates them, unless
    both loads have the same ``load_id``, in which case the second is treated as a retry and skipped.
    """
    stored_table = _stored(df.sparkSession, namespace, name)
    _register_table(
        stored_table,
        _quote_identifier(namespace, name),
        stored_table.append(df, load_id).schema,
    )


def publish_table(df: DataFrame, namespace: str, name: str) -> DataFrame:
    """Create or fully replace a table with ``df``. On failure, the previous data remains readable."""
    stored_table = _stored(df.sparkSession, namespace, name)
    _register_table(
        stored_table,
        _quote_identifier(namespace, name),
        stored_table.replace(df).schema,
    )
    return df.sparkSession.table(_quote_identifier(namespace, name))


def table_exists(spark: SparkSession, namespace: str, name: str) -> bool:
    """Return whether the table or view exists in the catalog."""
    return spark.catalog.tableExists(_quote_identifier(namespace, name))


def publish_view(spark: SparkSession, sql: str, namespace: str, name: str) -> DataFrame:
    """Create a view with :func:`create_view` and return it as a DataFrame."""
    create_view(spark, sql, namespace, name)
    return spark.table(_quote_identifier(namespace, name))


def create_view(spark: SparkSession, sql: str, namespace: str, name: str) -> None:
    """Create or replace a view, which is evaluated against its current inputs on each read.

    In ``sql``, a placeholder such as ``{other}`` resolves to the table or view of that name in the same namespace.
    """
    resolved_sql = re.sub(
        r"\{(\w*[A-Za-z_]\w*)\}",
        lambda match: _ensure_registered(spark, namespace, match[1]),
        sql,
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {_quote_identifier(namespace, name)} AS {resolved_sql}"
    )


def _ensure_registered(spark: SparkSession, namespace: str, name: str) -> str:
    table = _quote_identifier(namespace, name)
    if not spark.catalog.tableExists(table):
        stored_table = _stored(spark, namespace, name)
        if stored_table.exists():
            _register_table(stored_table, table, stored_table.read().schema)
    return table


def _stored(spark: SparkSession, namespace: str, name: str) -> StoredTable:
    _quote_identifier(namespace, name)
    create_namespace(spark, namespace)
    database_info = dict(
        spark.sql(f"DESCRIBE DATABASE {_quote_identifier(namespace)}").collect()
    )
    return StoredTable(spark, f"{unquote(database_info['Location'])}/{name}")


def _register_table(stored_table: StoredTable, table: str, schema: StructType) -> None:
    """Sync the catalog with storage: add one partition per append, or point the table at the latest replacement."""
    spark = stored_table.spark
    commits = stored_table.current_commits()
    if commits[-1].mode == APPEND:
        columns_ddl = f"{schema.toDDL()}, {LOAD_ID} string"
        _create_table(
            spark, table, columns_ddl, stored_table.path, f"PARTITIONED BY ({LOAD_ID})"
        )
        partitions = (
            f"PARTITION ({LOAD_ID} = {_quote_literal(c.label)}) LOCATION {_quote_literal(c.path)}"
            for c in commits
        )
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(partitions)}")
    elif not spark.catalog.tableExists(table):
        _create_table(spark, table, schema.toDDL(), commits[-1].path)
    elif spark.table(table).schema.simpleString() == schema.simpleString():
        spark.sql(
            f"ALTER TABLE {table} SET LOCATION {_quote_literal(commits[-1].path)}"
        )
    else:
        raise ValueError(
            f"{table} has other columns than the new rows; drop it and publish again"
        )


def _create_table(
    spark: SparkSession,
    table: str,
    columns_ddl: str,
    path: str,
    partition_clause: str = "",
) -> None:
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns_ddl}) USING parquet {partition_clause} {_location_clause(spark, path)}"
    )


def _location_clause(spark: SparkSession, path: str) -> str:
    """Build a fully qualified LOCATION clause, since the catalog resolves relative paths against its own folder."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return (
        f"LOCATION {_quote_literal(file_system.makeQualified(hadoop_path).toString())}"
    )


def _quote_identifier(*parts: str) -> str:
    for part in parts:
        if not re.fullmatch(r"[A-Za-z0-9_]+", part):
            raise ValueError(f"a name holds only letters, digits and '_': {part!r}")
    return ".".join(f"`{part}`" for part in parts)


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
