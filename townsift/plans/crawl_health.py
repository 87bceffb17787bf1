"""Crawl health metrics from stored result pages: completeness, layout changes and trends."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from townsift.functions.times import utc_day
from townsift.functions.urls import build_paging_prefix, with_offset
from townsift.operators.extract import (
    CARD_FIELDS,
    JOB_CARDS,
    distinct_ids,
    offer_counts,
    extract_page_cards,
)
from townsift.operators.filters import drop_nulls
from townsift.operators.ordering import BlockedSequences, lead_value
from townsift.operators.searches import (
    PAGE_SIZE,
    page_count,
    explode_page_offsets,
    valid_searches,
)
from townsift.operators.skew import salted_join
from townsift.sources.scratch import materialize

RUN_KEYS = ["search_id", "run_id"]


def extract_advertised_offers(pages: DataFrame, once: bool = True) -> DataFrame:
    """Extract the ``offers`` count from each stored first page. If ``once``, deduplicate by ``page_id``."""
    first_pages = pages.where(F.col("start_offset").isNull()).select(
        "page_id", "search_id", "fetched_at", "html"
    )
    return offer_counts(first_pages, key="page_id" if once else None)


def get_pages_to_fetch(
    pages: DataFrame, searches: DataFrame, paged_base_url: str
) -> DataFrame:
    """Return the offset and URL of every page advertised by a first page. The URL is null without a valid search."""
    counts = materialize(
        extract_advertised_offers(pages).where(F.col("offers") > 0).drop("fetched_at")
    )
    prefixes = valid_searches(searches).select(
        "search_id", build_paging_prefix(paged_base_url).alias("prefix")
    )
    offsets = explode_page_offsets(
        salted_join(counts, prefixes, "search_id", "left"), "offers"
    )
    url = with_offset(F.col("prefix"), F.col("start_offset"))
    return offsets.select("page_id", "start_offset", "search_id", url.alias("url"))


def get_daily_offer_counts(pages: DataFrame) -> DataFrame:
    """Return the latest non-null offer count per search and UTC day."""
    counts = drop_nulls(extract_advertised_offers(pages, once=False), "offers")
    latest_count = F.max_by("offers", F.struct("fetched_at", "page_id"))
    return counts.groupBy("search_id", utc_day(F.col("fetched_at")).alias("day")).agg(
        latest_count.alias("offers")
    )


def offer_count_trend(pages: DataFrame) -> DataFrame:
    """Return daily offer counts with the change from the previous count and a seven-calendar-day rolling average.

    Counts are first reduced to one row per search and day, so window partitions stay small at any crawl frequency.
    """
    window = Window.partitionBy("search_id").orderBy(F.unix_date("day"))
    return get_daily_offer_counts(pages).withColumns(
        {
            "change": F.col("offers") - F.lag("offers").over(window),
            "week_average": F.avg("offers").over(window.rangeBetween(-6, 0)),
        }
    )


def card_field_coverage(pages: DataFrame) -> DataFrame:
    """Count pages without cards and nulls in each card field per UTC day. A spike indicates a layout change."""

    def count_nulls(name: str) -> Column:
        return F.size(F.filter("cards", lambda card: card[name].isNull()))

    measures = {
        "pages": F.lit(1),
        "pages_without_cards": (F.size("cards") == 0).cast("int"),
        "cards": F.size("cards"),
        **{f"null_{name}": count_nulls(name) for name in CARD_FIELDS},
    }
    parsed = extract_page_cards(
        pages.select("page_id", utc_day(F.col("fetched_at")).alias("day"), "html")
    )
    return (
        parsed.withColumns(measures)
        .distinct()
        .groupBy("day")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )


def page_arrival_delays(pages: DataFrame) -> DataFrame:
    """Summarize ingestion lag per UTC fetch day, showing when each day's metrics are final."""
    timestamps = pages.select("page_id", "fetched_at", "stored_at").distinct()
    day = utc_day(F.col("fetched_at"))
    return timestamps.groupBy(day.alias("day")).agg(
        F.count("*").alias("pages"),
        F.count_if(utc_day(F.col("stored_at")) > day).alias("stored_on_a_later_day"),
        F.max(F.unix_seconds("stored_at") - F.unix_seconds("fetched_at")).alias(
            "max_delay_seconds"
        ),
        F.max("stored_at").alias("complete_at"),
    )


def crawl_completeness(pages: DataFrame) -> DataFrame:
    """Count expected pages (from the latest first page), missing pages and distinct jobs per crawl run."""
    offset = F.col("start_offset")
    run_pages = pages.select(
        *RUN_KEYS,
        "page_id",
        "start_offset",
        "fetched_at",
        F.isnotnull("html").alias("stored"),
        "html",
    )
    parsed = extract_page_cards(
        run_pages, layout=JOB_CARDS.only("id"), with_offers=True
    )
    parsed = materialize(parsed.withColumn("cards", distinct_ids(F.col("cards"))))

    latest_first_page = F.max(
        F.when(offset.isNull(), F.struct("fetched_at", "page_id", "offers"))
    )
    runs = parsed.groupBy(*RUN_KEYS).agg(latest_first_page["offers"].alias("offers"))
    job_counts = (
        parsed.select(*RUN_KEYS, F.explode("cards").alias("id"))
        .groupBy(*RUN_KEYS)
        .agg(F.count_distinct("id").alias("jobs"))
    )
    aligned_offsets = parsed.where(
        F.col("stored") & (offset >= 0) & (offset % PAGE_SIZE == 0)
    ).select(*RUN_KEYS, "start_offset")
    in_range_offsets = salted_join(aligned_offsets, runs, RUN_KEYS).where(
        offset < F.col("offers")
    )
    stored_page_counts = in_range_offsets.groupBy(*RUN_KEYS).agg(
        F.count_distinct(offset).alias("present")
    )

    expected = page_count(F.col("offers"))
    run_stats = (
        runs.join(stored_page_counts, RUN_KEYS, "left")
        .join(job_counts, RUN_KEYS, "left")
        .fillna(0, ["present", "jobs"])
    )
    return run_stats.select(
        *RUN_KEYS,
        "offers",
        expected.alias("expected_pages"),
        (expected - F.col("present")).alias("missing_pages"),
        "jobs",
    )


def crawl_run_changes(pages: DataFrame) -> DataFrame:
    """Count the jobs in each crawl run and those added or removed since the search's previous run."""
    parsed = extract_page_cards(
        pages.select(*RUN_KEYS, "fetched_at", "html"), layout=JOB_CARDS.only("id")
    )
    parsed = materialize(parsed.withColumn("cards", distinct_ids(F.col("cards"))))
    start_times = parsed.groupBy(*RUN_KEYS).agg(F.min("fetched_at").alias("started_at"))
    runs = BlockedSequences.sort(start_times, "search_id", ["started_at", "run_id"])
    next_runs = runs.with_measures(next_run=lead_value(F.col("run_id"))).rows.drop(
        "started_at"
    )

    # Emit each job for both its own run and the next, so a single aggregation compares consecutive runs.
    run_entries = F.array(
        F.struct("run_id", F.lit(True).alias("own")),
        F.struct(F.col("next_run").alias("run_id"), F.lit(False).alias("own")),
    )
    presence = (
        salted_join(parsed.drop("fetched_at"), next_runs, RUN_KEYS)
        .withColumn("job_id", F.explode("cards"))
        .select("search_id", "job_id", F.inline(run_entries))
        .where(F.col("run_id").isNotNull())
        .groupBy(*RUN_KEYS, "job_id")
        .agg(F.bool_or("own").alias("now"), F.bool_or(~F.col("own")).alias("before"))
    )
    counts = presence.groupBy(*RUN_KEYS).agg(
        F.count_if("now").alias("jobs"),
        F.count_if(~F.col("before")).alias("added"),
        F.count_if(~F.col("now")).alias("removed"),
    )
    return runs.rows.join(counts, RUN_KEYS, "left").fillna(
        0, ["jobs", "added", "removed"]
    )
