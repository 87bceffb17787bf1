"""Helpers for keying documents, preserving input rows through a job, and batching text for Python workers."""

import pickle
from collections.abc import Callable, Sequence
from itertools import pairwise
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from townsift.operators.skew import salted_join, repartition_for_fan_out
from townsift.sources.scratch import materialize

DOCUMENT_KEY_COLUMNS = ["id", "digest"]
MISSING_ID = 2**63 - 1
PIECE_BYTES = 2 * 1024**2

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def document_key() -> list[Column]:
    """Return non-null expressions for ``DOCUMENT_KEY_COLUMNS``, which identify and order documents.

    Rows with the same id and text count as one document. Different texts with the same id are ordered
    by text hash, and documents with a null id sort last.
    """
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(MISSING_ID))
    return [doc_id.alias("id"), F.xxhash64("text").alias("digest")]


def nest_rows(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Nest each row in a ``row`` struct next to its key, so input and intermediate column names cannot collide."""
    return docs.select(F.struct("*").alias("row"), *document_key(), *extra_columns)


def unnest_rows(nested_df: DataFrame, **result_columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and add the result columns, overwriting any columns with the same names."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in nested_df.schema["row"].dataType.names
    }
    return nested_df.select(
        *(
            columns
            | {name: value.alias(name) for name, value in result_columns.items()}
        ).values()
    )


def join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join the nested document rows to ``findings``, which must have at most one row per document key."""
    return salted_join(
        nest_rows(docs),
        findings,
        DOCUMENT_KEY_COLUMNS,
        "left",
        deal_by=DOCUMENT_KEY_COLUMNS,
    )


def stored(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and eagerly delete its shuffle files, which can be corpus-sized."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def cogroup_tiles(
    left: DataFrame,
    num_groups: int,
    left_key: Sequence[str],
    right: DataFrame,
    num_stripes: int,
    right_key: Sequence[str],
) -> PandasCogroupedOps:
    """Hash-bucket both sides by key and cogroup every left bucket (``group``) with every right bucket (``stripe``)."""

    def bucket_and_replicate(
        df: DataFrame,
        key: Sequence[str],
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ):
        bucketed_df = (
            repartition_for_fan_out(df, *key) if num_replicas > num_buckets else df
        )
        bucketed_df = bucketed_df.withColumn(
            bucket_col, F.pmod(F.xxhash64(*key), F.lit(num_buckets)).cast("int")
        )
        replicated_df = bucketed_df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        return repartition_for_fan_out(replicated_df, "group", "stripe").groupBy(
            "group", "stripe"
        )

    left_grouped = bucket_and_replicate(
        left, left_key, "group", num_groups, "stripe", num_stripes
    )
    return left_grouped.cogroup(
        bucket_and_replicate(
            right, right_key, "stripe", num_stripes, "group", num_groups
        )
    )


def slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices whose total size, excluding the last item, is less than ``limit``."""
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
    return (
        slice(start, stop)
        for start, stop in pairwise([*chunk_starts.tolist(), len(sizes)])
    )


def pieces(values: pa.Array, limit: int = PIECE_BYTES) -> Iterator[slice]:
    """Return slices that group whole strings or lists into chunks small enough to process at once."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    return slices(lengths.fill_null(0).to_numpy() + 1, limit)


def split_batches(
    batches: Iterator[pa.RecordBatch], column: str, limit: int = PIECE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a task's record batches into chunks by applying :func:`pieces` to ``column``."""
    yield from (
        batch[chunk] for batch in batches for chunk in pieces(batch[column], limit)
    )
    release_memory()


def release_memory() -> None:
    """Release unused Arrow memory to the OS. An idle Python worker would otherwise retain it between tasks."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def compute_arrow_column(
    function: Callable[..., pa.Array], data_type: str, *columns: Column | str
) -> Column:
    """Apply ``function`` as an Arrow UDF, in chunks sized by the first column."""

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for chunk in pieces(arrays[0]):
                yield function(*(array[chunk] for array in arrays))
        release_memory()

    # Mark the UDF nondeterministic so that filtering on the result does not make Spark evaluate it twice.
    return F.arrow_udf(apply_in_chunks, data_type).asNondeterministic()(*columns)


class _SelfContainedPickle:
    """Wrapper that unpickles to the wrapped value, even where this package is not installed."""

    def __init__(self, value):
        self.payload = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self.payload,)


def shared(spark: SparkSession, model) -> Broadcast:
    """Broadcast an object of bounded size. Each Python worker caches its copy across tasks."""
    return spark.sparkContext.broadcast(_SelfContainedPickle(model))
