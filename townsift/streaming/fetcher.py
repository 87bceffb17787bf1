"""Streaming monitors for the fetcher's request log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from townsift.functions.times import MICROS_PER_SECOND, period_number
from townsift.functions.urls import url_host
from townsift.operators.skew import deduplicate_stream, salted_join
from townsift.sources.scratch import materialize
from townsift.sources.sites import ERROR_STATUSES
from townsift.sources.stored import KeyedTable
from townsift.streaming.runner import EventHistory, StreamJob, start_upsert_stream

THROTTLED_STATUS = 429
HEALTH_SCHEMA = (
    "window_start timestamp, requests bigint, throttled bigint, http_errors bigint,"
    " connection_failures bigint, max_elapsed_ms int"
)
BURSTS_SCHEMA = "host string, started_at timestamp, ended_at timestamp, requests bigint, urls bigint"


def fetch_health(
    responses: DataFrame,
    output: str,
    every: str | None = None,
    length: str = "10 minutes",
    slide: str = "5 minutes",
) -> StreamJob:
    """Maintain request, throttling and error counts and maximum latency per sliding window in ``windows``."""
    windows = KeyedTable(
        responses.sparkSession, f"{output}/windows", ["window_start"], HEALTH_SCHEMA
    )
    status = F.col("status")
    is_error = status.between(ERROR_STATUSES[0], ERROR_STATUSES[-1])
    requests = deduplicate_stream(
        responses.select("url", "attempt", "requested_at", "status", "elapsed_ms")
    )
    counts = requests.groupBy(F.window("requested_at", length, slide)).agg(
        F.count("*").alias("requests"),
        F.count_if(status == THROTTLED_STATUS).alias("throttled"),
        F.count_if(is_error & (status != THROTTLED_STATUS)).alias("http_errors"),
        F.count_if(status.isNull()).alias("connection_failures"),
        F.max("elapsed_ms").alias("max_elapsed_ms"),
    )
    metrics = counts.select(F.col("window.start").alias("window_start"), "*").drop(
        "window"
    )
    return start_upsert_stream(metrics, windows, output, every)


def throttle_bursts(
    responses: DataFrame, output: str, every: str | None = None, gap: int = 60
) -> StreamJob:
    """Sessionize each host's throttled requests into ``bursts``, with at most ``gap`` seconds between requests.

    A session window would send all of a host's requests to one task. Instead, requests are bucketed into
    ``gap``-second slots. Those in one slot always share a burst, so only one span per slot needs merging.
    """
    bursts = KeyedTable(
        responses.sparkSession,
        f"{output}/bursts",
        ["host", "started_at"],
        BURSTS_SCHEMA,
    )
    request_history = EventHistory(
        responses.sparkSession, f"{output}/throttled_requests", "requested_at"
    )
    throttled = responses.where(F.col("status") == THROTTLED_STATUS).select(
        url_host(F.col("url")).alias("host"),
        period_number(F.col("requested_at"), gap).alias("slot"),
        "requested_at",
        "url",
        "attempt",
    )

    def update_bursts(batch: DataFrame, label: str) -> None:
        spans = (
            request_history.add(batch, label)
            .groupBy("host", "slot")
            .agg(
                F.min("requested_at").alias("started_at"),
                F.max("requested_at").alias("ended_at"),
            )
        )
        sessionized = materialize(_sessionize_spans(spans, bursts.read(), gap))
        slots = F.sequence(
            period_number(F.col("started_at"), gap),
            period_number(F.col("ended_at"), gap),
        )
        slot_to_burst = sessionized.select(
            "host", "burst", F.explode(slots).alias("slot")
        ).distinct()
        url_stats = (
            salted_join(
                request_history.during(sessionized, "started_at", "ended_at"),
                slot_to_burst,
                ["host", "slot"],
            )
            .groupBy("host", F.col("burst").alias("started_at"), "url")
            .agg(
                F.max("requested_at").alias("last"),
                F.count_distinct("attempt").alias("attempts"),
            )
        )
        updated_bursts = url_stats.groupBy("host", "started_at").agg(
            F.max("last").alias("ended_at"),
            F.sum("attempts").alias("requests"),
            F.count("*").alias("urls"),
            F.lit(False).alias("absorbed"),
        )
        tombstones = sessionized.where(
            ~F.col("new") & (F.col("started_at") != F.col("burst"))
        ).select("host", "started_at", F.lit(True).alias("absorbed"))
        bursts.upsert(
            updated_bursts.unionByName(tombstones, allowMissingColumns=True),
            label,
            removed="absorbed",
        )

    return start_upsert_stream(throttled, bursts, output, every, update_bursts)


def _sessionize_spans(
    new_spans: DataFrame, stored_bursts: DataFrame, gap: int
) -> DataFrame:
    """Set each span's ``burst`` to its session start time, keeping only bursts that contain a new span.

    Each host has at most two spans per time slot, regardless of request volume.
    """
    span_columns = ["host", "started_at", "ended_at"]
    spans = new_spans.select(*span_columns, F.lit(True).alias("new")).union(
        stored_bursts.select(*span_columns, F.lit(False))
    )
    host_window = Window.partitionBy("host").orderBy("started_at", "new")
    max_previous_end = F.max("ended_at").over(
        host_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = (
        F.unix_micros("started_at") - F.unix_micros(max_previous_end)
        <= gap * MICROS_PER_SECOND
    )
    return (
        spans.withColumn(
            "burst", F.when(is_within_gap, None).otherwise(F.col("started_at"))
        )
        .withColumn(
            "burst",
            F.max("burst").over(host_window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .withColumn(
            "touched", F.bool_or("new").over(Window.partitionBy("host", "burst"))
        )
        .where("touched")
    )
