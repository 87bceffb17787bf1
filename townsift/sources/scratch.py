"""Intermediate results stored in the cluster's shared folder, where they survive executor loss."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list] = ContextVar("made_in_scope")
_local_folder: str | None = None


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def resolve_task_uri(spark: SparkSession, path: str) -> str:
    """Convert a Spark path to a fully qualified URI that ``pyarrow.fs`` can open from any node."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return (
        file_system.makeQualified(hadoop_path)
        .toUri()
        .toASCIIString()
        .replace("s3a://", "s3://", 1)
    )


def set_local_folder(path: str | None) -> None:
    """Set the fallback folder for local sessions without a checkpoint directory. Ignored on a cluster."""
    global _local_folder
    _local_folder = path


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which is required except in local mode.

    Local sessions fall back to the folder set by :func:`set_local_folder`, then to one in the warehouse directory.
    """
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if not folder and context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return (
        folder
        or _local_folder
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/townsift-scratch"
    ).rstrip("/")


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder without creating it."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Create a subfolder of the shared folder and mark it for deletion on application exit."""
    folder = new_folder_path(spark, prefix)
    file_system, path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared folder and read it back, computing it once and truncating its lineage.

    The files are deleted when the enclosing :func:`scratch_scope` exits, or otherwise on application exit.
    """
    spark = df.sparkSession
    folder = new_folder_path(spark, "intermediate")
    df.write.parquet(folder)
    file_system, path = resolve_hadoop_path(spark, folder)
    file_system.deleteOnExit(path)
    _scoped_folders.get([]).append((file_system, path))
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def scratch_scope(keep_last: bool = False) -> Iterator[None]:
    """Delete this scope's :func:`materialize` output on exit, so long-running jobs do not fill the disk.

    With ``keep_last``, the last output is kept as the scope's result and lives as long as the parent scope.
    """
    parent_folders = _scoped_folders.get([])
    folders = []
    token = _scoped_folders.set(folders)
    try:
        yield
        if keep_last:
            parent_folders.append(folders.pop())
    finally:
        _scoped_folders.reset(token)
        for file_system, path in folders:
            file_system.delete(path, True)
            file_system.cancelDeleteOnExit(path)
