"""Incremental URL fetching: responses are stored, so later runs request only the missing URLs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from townsift.functions.urls import url_endpoint
from townsift.sources.scratch import materialize
from townsift.sources.sites import Site
from townsift.sources.stored import KeyedTable


def get_pending_urls(
    manifest: DataFrame, fetched: DataFrame, key: str, refresh: bool = False
) -> DataFrame:
    """Return the manifest rows whose key is not in ``fetched``, or all rows if ``refresh`` is set."""
    return (
        manifest
        if refresh
        else manifest.join(fetched.select(key).distinct(), key, "left_anti")
    )


def open_response_store(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table where :func:`fetch_urls` stores responses, keyed by URL."""
    return KeyedTable(spark, path, ["url"])


def fetch_urls(
    urls: DataFrame,
    site: Site,
    store: KeyedTable,
    retry_failed: bool = False,
    slices: int = 1,
) -> DataFrame:
    """Fetch each distinct ``url`` missing from the store, and return the stored row for every requested URL.

    Rows are ``(url, run, attempts, status, error, body)``. Reading them triggers no requests. With
    ``retry_failed``, stored failures are retried: ``run`` is incremented, ``attempts`` accumulates, and
    the other columns are overwritten. Completed fetches are not repeated after a restart. Results are
    written in ``slices`` batches, which keeps the journal of a long-running fetch small.
    """
    requested = urls.select("url").where(F.col("url").isNotNull()).distinct()
    store_exists = store.exists()
    pending = requested.withColumns({"run": F.lit(1), "_earlier": F.lit(0)})
    if store_exists:
        pending = get_pending_urls(pending, store.read(), "url")
    if store_exists and retry_failed:
        failed = (
            store.read()
            .where(F.col("error").isNotNull())
            .join(requested, "url", "left_semi")
        )
        pending = pending.union(failed.select("url", F.col("run") + 1, "attempts"))

    def fetch_batch(site: Site, batch: DataFrame) -> DataFrame:
        return (
            site.fetch(batch)
            .withColumn("attempts", F.col("attempts") + F.col("_earlier"))
            .drop("_earlier")
        )

    fetch_and_store_responses(pending, "url", site, fetch_batch, store, slices)
    return store.rows_for(requested) if store_exists else store.read()


def fetch_and_store_responses(
    pending: DataFrame,
    key: str,
    site: Site,
    fetch_fn: Callable[[Site, DataFrame], DataFrame],
    store: KeyedTable,
    slices: int = 1,
) -> None:
    """Fetch the pending rows with ``fetch_fn`` and upsert the responses, in ``slices`` resumable batches."""
    batches = [pending]
    if slices > 1:
        materialized = materialize(pending)
        batches = [
            materialized.where(F.pmod(F.xxhash64(key), F.lit(slices)) == batch_id)
            for batch_id in range(slices)
        ]
    for batch_id, batch in enumerate(batches):
        with site.resumable(
            store.spark, f"{store.path}/_part-{batch_id}"
        ) as journaled_site:
            store.upsert(fetch_fn(journaled_site, batch))


def failed_fetches(answers: DataFrame) -> DataFrame:
    """Return the ``url``, ``attempts``, ``status`` and ``error`` of each failed fetch."""
    return answers.where(F.col("error").isNotNull()).select(
        "url", "attempts", "status", "error"
    )


def summarize_outcomes(answers: DataFrame) -> DataFrame:
    """Count URLs, requests and retried URLs per endpoint and outcome, with the outcome's share."""
    counts = answers.groupBy(
        url_endpoint(F.col("url")).alias("endpoint"),
        F.coalesce("error", F.lit("ok")).alias("outcome"),
    ).agg(
        F.count("*").alias("urls"),
        F.sum("attempts").alias("requests"),
        F.count_if(F.col("attempts") > 1).alias("retried"),
    )
    return counts.withColumn(
        "share", F.col("urls") / F.sum("urls").over(Window.partitionBy("endpoint"))
    )
