"""Mitigate data skew caused by hot keys."""

from collections.abc import Iterator, Sequence
from functools import reduce
from math import ceil, isqrt
from operator import or_

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_SALT_SETTING = "spark.townsift.rowsPerSalt"
DEFAULT_ROWS_PER_SALT = 50_000
MAX_HOT_KEYS = 100_000
MAX_SALTS = 4_096

_SAMPLED_ROWS_PER_SALT = 50
# Producing this many joined pairs costs about as much as shuffling one row.
_PAIRS_PER_ROW = 20


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    deal_by: Sequence[str] = (),
    counts: DataFrame | None = None,
    row_cost: int = 1,
) -> DataFrame:
    """Run an inner or left equi-join, salting the hot keys of ``left`` to spread them across tasks.

    The result is identical to an unsalted join. Only ``right`` rows with hot keys are replicated,
    once per salt. Unless ``right`` is small enough to broadcast, hot keys are detected eagerly, so
    ``left`` should be a scan or materialized result if ``counts`` does not supply its per-key ``count``.
    Salts are assigned by hashing the ``deal_by`` columns, or all columns by default.
    ``row_cost`` is the relative cost of processing a joined row; rows per salt are divided by it.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"cannot salt a {how} join")
    keys = [on] if isinstance(on, str) else list(on)
    hot_keys = (
        None
        if is_broadcastable(right)
        else _find_hot_keys(
            left, keys, ceil(_get_rows_per_salt(left) / row_cost), counts
        )
    )
    if hot_keys is None:
        return left.join(right, keys, how)
    left, right = _salt(left, right, keys, hot_keys, "_salt", deal_by)
    return left.join(right, [*keys, "_salt"], how).drop("_salt")


def fan_out_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner-join two scans or materialized results that may both be skewed on ``key``.

    Salting both sides splits a hot key's output into a grid of cells that are distributed across tasks.
    """
    rows_per_salt = isqrt(_PAIRS_PER_ROW * _get_rows_per_salt(left))
    left_hot_keys = _find_hot_keys(left, [key], rows_per_salt)
    right_hot_keys = _find_hot_keys(right, [key], rows_per_salt)
    join_keys = [key]
    if left_hot_keys is not None:
        left, right = _salt(left, right, [key], left_hot_keys, "_row")
        join_keys.append("_row")
    if right_hot_keys is not None:
        right, left = _salt(right, left, [key], right_hot_keys, "_column")
        join_keys.append("_column")
    if len(join_keys) > 1:
        left = repartition_for_fan_out(left, *join_keys)
    return left.join(right, join_keys).drop(*join_keys[1:])


def repartition_for_fan_out(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition before a fan-out, with an explicit partition count so AQE does not coalesce small partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream, regardless of how late duplicates arrive.

    Spark's streaming deduplication has no map-side step, so all duplicates of a frequent row would
    be shuffled to one task. To limit this skew, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates()


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the auto-broadcast join threshold."""
    broadcast_threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= broadcast_threshold
    )


def _get_rows_per_salt(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(ROWS_PER_SALT_SETTING, str(DEFAULT_ROWS_PER_SALT))
    )


def _find_hot_keys(
    df: DataFrame, keys: list[str], rows_per_salt: int, counts: DataFrame | None = None
) -> DataFrame | None:
    """Return the hottest keys with their salt counts in ``_salts``, or None if no key needs salting.

    If omitted, ``counts`` is estimated by sampling. Counts affect only partitioning, never the join result.
    """
    if counts is None:
        fraction = min(1.0, _SAMPLED_ROWS_PER_SALT / rows_per_salt)
        counts = (
            df.select(*keys)
            .sample(fraction, seed=0)
            .groupBy(*keys)
            .agg((F.count("*") / fraction).alias("count"))
        )
    num_salts = F.least(F.ceil(F.col("count") / rows_per_salt), F.lit(MAX_SALTS))
    hot_keys = (
        counts.select(*keys, num_salts.cast("int").alias("_salts"))
        .where(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"))
        .limit(MAX_HOT_KEYS)
        .toArrow()
    )
    return (
        F.broadcast(df.sparkSession.createDataFrame(hot_keys))
        if hot_keys.num_rows
        else None
    )


def _salt(
    skewed_df: DataFrame,
    replicated_df: DataFrame,
    keys: list[str],
    hot_keys: DataFrame,
    salt_col: str,
    deal_by: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Assign one salt to each ``skewed_df`` row and repeat each ``replicated_df`` row for every salt of its key."""
    num_salts = F.coalesce("_salts", F.lit(1))
    # Null keys never match, so they can use any salt without replication on the other side.
    salt_modulus = F.when(
        reduce(or_, (F.col(key).isNull() for key in keys)), MAX_SALTS
    ).otherwise(num_salts)
    # The partition ID spreads identical rows across salts and, unlike a random number, is stable on task retry.
    row_salt = F.pmod(
        F.xxhash64(F.spark_partition_id(), *(deal_by or skewed_df.columns)),
        salt_modulus,
    ).cast("int")
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    return (
        skewed_df.join(hot_keys, keys, "left")
        .withColumn(salt_col, row_salt)
        .drop("_salts"),
        replicated_df.join(hot_keys, keys, "left")
        .withColumn(salt_col, all_salts)
        .drop("_salts"),
    )
