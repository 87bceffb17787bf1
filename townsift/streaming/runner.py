"""Write a stream to a stored table with exactly-once semantics.

The jobs in this package guarantee that late rows are never dropped, so they set no watermark. Their
state grows with the number of keys and is stored off-heap in RocksDB.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from townsift.sources.scratch import scratch_scope
from townsift.sources.stored import KeyedTable, StoredTable

STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Parquet keeps no statistics for timestamps in Spark's legacy default encoding (INT96).
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


@dataclass(frozen=True)
class StreamJob:
    """A started streaming ``query`` and its target ``table``."""

    query: StreamingQuery
    table: KeyedTable

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        self.query.awaitTermination()
        return self.table.read()


def start_upsert_stream(
    stream: DataFrame,
    table: KeyedTable,
    output: str,
    every: str | None = None,
    batch_handler: Callable[[DataFrame, str], None] | None = None,
) -> StreamJob:
    """Start a query that upserts a stream's updated rows into ``table``, checkpointing under ``output``.

    If ``every`` sets a trigger interval, such as ``"1 minute"``, the query runs until stopped. Otherwise it
    processes the available data and terminates. ``batch_handler(batch, label)`` overrides the default upsert.
    To keep batch replays idempotent, it must use that label for every write and write to ``table`` last.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        label = f"batch{batch_id}"
        if label in table.labels():
            # The batch is already committed, but Spark only saves its state if the batch is evaluated.
            batch.write.format("noop").mode("append").save()
        else:
            with scratch_scope():
                (batch_handler or table.upsert)(batch, label)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    with _apply_stream_defaults(stream.sparkSession):
        return StreamJob(
            writer.option("checkpointLocation", f"{output}/checkpoint").start(), table
        )


class EventHistory:
    """Persisted stream events, for jobs where late data requires recomputing earlier results.

    Rows arrive roughly ordered by ``time_col``, so Parquet statistics let reads skip most older files.
    """

    def __init__(
        self, spark: SparkSession, path: str, time_col: str, compact_after: int = 256
    ):
        self._rows = StoredTable(spark, path)
        self._time = time_col
        self._compact_after = compact_after

    def add(self, batch: DataFrame, label: str) -> DataFrame:
        """Deduplicate a batch, append it idempotently and return its stored rows."""
        if len(self._rows.current_commits()) >= self._compact_after:
            self._rows.replace(
                self._rows.read().repartitionByRange(
                    self._time, *batch.drop(self._time).columns
                )
            )
        return self._rows.append(batch.distinct(), label)

    def read(self) -> DataFrame:
        """Return all stored rows, without deduplicating across batches."""
        return self._rows.read()

    def during(
        self, intervals: DataFrame, start_col: str, end_col: str, margin: int = 0
    ) -> DataFrame:
        """Return at least the rows in the overall time range of ``intervals``, padded by ``margin`` seconds each side."""
        bounds = intervals.agg(
            F.min(F.unix_seconds(start_col)) - margin,
            F.max(F.unix_seconds(end_col)) + margin + 1,
        ).first()
        return self.read().where(
            F.col(self._time).between(
                *(F.timestamp_seconds(F.lit(bound)) for bound in bounds)
            )
        )


@contextmanager
def _apply_stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any ``STREAM_SETTINGS`` unset in the session, for queries started in this context."""
    unset_keys = [key for key in STREAM_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STREAM_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
