"""Landing zone for source files that have been downloaded and are ready to load.

It is backed by either a directory or a table with one row per file. The table is better suited to
many small files, which are slow to list and open on a file system.
"""

import uuid
from collections.abc import Iterator
from typing import Protocol

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from townsift.sources.scratch import resolve_hadoop_path, materialize, resolve_task_uri
from townsift.sources.stored import KeyedTable
from townsift.sources.tables import batch_limit_options, create_local_table

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
# Rejects path traversal and names that Spark would treat as hidden files or URIs.
_SAFE_FILE_NAME_PATTERN = r"\A(?![._])[^/\\:\x00]+\z"
_MAX_NAME_BYTES = 255


def read_files(
    spark: SparkSession,
    path: str,
    glob_pattern: str = "*",
    max_bytes: int | None = None,
) -> DataFrame:
    """Read each non-empty file as a row of ``file_name``, ``kind``, ``landed_at`` and UTF-8 ``content``.

    ``kind`` is the file name's leading lowercase letters, so ``cities.csv`` and ``cities_7.csv`` both have kind ``cities``.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob_pattern)
        .load(path)
    )
    return _to_landing_schema(
        files_df if max_bytes is None else files_df.where(F.col("length") <= max_bytes)
    )


def stream_files(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream files as they arrive, with the same schema as :func:`read_files`."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .options(**batch_limit_options(files_per_batch))
    )
    return _to_landing_schema(reader.load(path))


def _to_landing_schema(files_df: DataFrame) -> DataFrame:
    file_name = F.substring_index("path", "/", -1)
    return files_df.select(
        file_name.alias("file_name"),
        F.regexp_extract(file_name, "^[a-z]*", 0).alias("kind"),
        F.col("modificationTime").alias("landed_at"),
        F.col("content").cast("string"),
    )


def filter_by_kind(files_df: DataFrame, kind: str) -> DataFrame:
    """Filter landed files to the given kind and drop the ``kind`` column."""
    return files_df.where(F.col("kind") == kind).drop("kind")


def explode_lines(files_df: DataFrame) -> DataFrame:
    """Split files on LF, CRLF or CR into one ``(file_name, line_no, value)`` row per line, numbered from 1."""
    lines_df = files_df.select(
        "file_name",
        F.posexplode(F.split("content", r"\r\n|\r|\n")).alias("line_no", "value"),
    )
    return lines_df.withColumn("line_no", F.col("line_no").cast("bigint") + 1)


class LandingZone(Protocol):
    """Storage interface for landed files, keyed by file name."""

    path: str

    def can_hold(self, file_name: Column) -> Column:
        """Return whether the file name is valid for this landing zone."""

    def files(self, requested_df: DataFrame) -> DataFrame:
        """Return ``file_name`` and ``content`` for existing files named in ``requested_df``. May include other files."""

    def put(self, files_df: DataFrame) -> None:
        """Write each file atomically, overwriting any existing file with the same name."""


class LandingTable:
    """Table-backed landing zone. Rows stored under ``path`` override previously landed files with the same name."""

    def __init__(self, landed_df: DataFrame, path: str):
        self._landed = landed_df.select("file_name", "content")
        self._stored = KeyedTable(landed_df.sparkSession, path, ["file_name"])
        self.path = path

    def can_hold(self, file_name: Column) -> Column:
        return F.lit(True)

    def files(self, requested_df: DataFrame | None = None) -> DataFrame:
        """Return all files. ``requested_df`` is ignored because a table scan needs no lookup by name."""
        if not self._stored.exists():
            return self._landed
        stored_df = self._stored.read()
        return self._landed.join(stored_df, "file_name", "left_anti").unionByName(
            stored_df
        )

    def put(self, files_df: DataFrame) -> None:
        self._stored.upsert(files_df.select("file_name", "content"))


class LandingFolder:
    """Directory-backed landing zone. The directory is created if missing and must be accessible to all executors."""

    def __init__(self, spark: SparkSession, path: str):
        file_system, folder = resolve_hadoop_path(spark, path)
        file_system.mkdirs(folder)
        self._spark = spark
        self.path = path
        self._uri = resolve_task_uri(spark, path)

    def can_hold(self, file_name: Column) -> Column:
        is_safe = file_name.rlike(_SAFE_FILE_NAME_PATTERN) & (
            F.octet_length(file_name) <= _MAX_NAME_BYTES
        )
        return F.coalesce(is_safe, F.lit(False))

    def names(self, glob_pattern: str) -> DataFrame:
        """List the ``file_name`` of each file matching a glob. Intended for a small number of files, such as config files."""
        file_system, glob_path = resolve_hadoop_path(
            self._spark, f"{self.path}/{glob_pattern}"
        )
        names = [
            (status.getPath().getName(),)
            for status in file_system.globStatus(glob_path) or ()
        ]
        return create_local_table(self._spark, names, "file_name string")

    def files(self, requested_df: DataFrame) -> DataFrame:
        """Read the landed files. Spark's readers skip empty files, so tasks look up each requested name to include them."""
        uri = self._uri

        def find_empty_files(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            file_system, folder = FileSystem.from_uri(uri)
            for batch in batches:
                file_infos = file_system.get_file_info(
                    [f"{folder}/{name}" for name in batch["file_name"].to_pylist()]
                )
                if empty_files := [
                    (info.path, info.mtime, 0, b"")
                    for info in file_infos
                    if info.size == 0
                ]:
                    columns = [pa.array(column) for column in zip(*empty_files)]
                    yield pa.record_batch(
                        columns, ["path", "modificationTime", "length", "content"]
                    )

        is_safe = self.can_hold(F.col("file_name"))
        empty_files_df = materialize(
            requested_df.select("file_name")
            .where(is_safe)
            .distinct()
            .mapInArrow(find_empty_files, _FILE_SCHEMA)
        )
        return (
            read_files(self._spark, self.path)
            .where(is_safe)
            .union(_to_landing_schema(empty_files_df))
        )

    def put(self, files_df: DataFrame) -> None:
        uri = self._uri

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            file_system, folder = FileSystem.from_uri(uri)
            for batch in batches:
                for file in batch.to_pylist():
                    temp_path = f"{folder}/.{uuid.uuid4().hex}.part"
                    with file_system.open_output_stream(temp_path) as stream:
                        stream.write(file["content"].encode())
                    file_system.move(temp_path, f"{folder}/{file['file_name']}")
                yield batch.select(["file_name"])

        name = F.col("file_name")
        invalid_name_error = F.raise_error(
            F.format_string("not a plain file name: '%s'", name)
        )
        safe_name = F.when(self.can_hold(name), name).otherwise(invalid_name_error)
        validated_df = files_df.select(safe_name.alias("file_name"), "content")
        validated_df.mapInArrow(write_files, "file_name string").write.format(
            "noop"
        ).mode("append").save()
