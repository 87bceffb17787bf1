"""Streaming feeds, counts and alerts over stored result pages, handling late and duplicate pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townsift.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    period_number,
    utc_day,
)
from townsift.operators.extract import JOB_CARDS, distinct_ids, extract_page_cards
from townsift.operators.filters import drop_nulls
from townsift.operators.narrowing import narrowed
from townsift.operators.ordering import BlockedSequences, lag_value
from townsift.operators.skew import deduplicate_stream, salted_join
from townsift.plans.catalog import CATALOG_FIELDS, sightings
from townsift.plans.crawl_health import extract_advertised_offers
from townsift.sources.scratch import materialize
from townsift.sources.stored import KeyedTable
from townsift.streaming.runner import EventHistory, StreamJob, start_upsert_stream

FEED_SCHEMA = (
    "job_id string, first_seen timestamp, page_id bigint, search_id bigint, title string, company string,"
    " location string, url string"
)
ACTIVITY_SCHEMA = "search_id bigint, day date, pages bigint, cards bigint, jobs bigint"
ALERTS_SCHEMA = "page_id bigint, search_id bigint, fetched_at timestamp, alert string, previous_offers bigint, offers bigint"
LATEST_READINGS_SCHEMA = "search_id bigint, last struct<fetched_at: timestamp, page_id: bigint, offers: bigint>"
MATCHES_SCHEMA = "page_id bigint, job_id string, detail_at timestamp, seen_at timestamp"


def new_postings(pages: DataFrame, output: str, every: str | None = None) -> StreamJob:
    """Upsert each job's earliest sighting into ``feed``, correcting it if an earlier page arrives late."""
    feed = KeyedTable(pages.sparkSession, f"{output}/feed", ["job_id"], FEED_SCHEMA)
    card = F.struct(
        F.col("fetched_at").alias("first_seen"),
        "page_id",
        "pos",
        "search_id",
        *CATALOG_FIELDS,
    )
    first_sightings = (
        sightings(pages, *CATALOG_FIELDS, once=False)
        .groupBy("job_id")
        .agg(F.min(card).alias("card"))
    )
    return start_upsert_stream(
        first_sightings.select("job_id", "card.*").drop("pos"), feed, output, every
    )


def daily_search_activity(
    pages: DataFrame, output: str, every: str | None = None
) -> StreamJob:
    """Upsert page, card and distinct job counts per search and UTC day into ``activity``.

    Each page is exploded into one page-level row and one row per job. A single deduplication
    then removes both duplicate pages and duplicate jobs, so no distinct aggregation is needed.
    """
    activity = KeyedTable(
        pages.sparkSession, f"{output}/activity", ["search_id", "day"], ACTIVITY_SCHEMA
    )
    dated_pages = pages.select(
        "search_id", utc_day(F.col("fetched_at")).alias("day"), "page_id", "html"
    )
    job_ids_with_null = F.array_append(
        distinct_ids(F.col("cards")), F.lit(None).cast("string")
    )
    is_page_row = F.col("job_id").isNull()
    facts = (
        extract_page_cards(dated_pages, layout=JOB_CARDS.only("id"))
        .select(
            "search_id",
            "day",
            "page_id",
            F.size("cards").alias("size"),
            job_ids_with_null.alias("subjects"),
        )
        .withColumn("job_id", F.explode("subjects"))
        .select(
            "search_id",
            "day",
            "job_id",
            *(F.when(is_page_row, F.col(c)).alias(c) for c in ("page_id", "size")),
        )
    )
    counts = (
        deduplicate_stream(facts)
        .groupBy("search_id", "day")
        .agg(
            F.count("page_id").alias("pages"),
            F.sum("size").alias("cards"),
            F.count("job_id").alias("jobs"),
        )
    )
    return start_upsert_stream(counts, activity, output, every)


def empty_search_alerts(
    pages: DataFrame, output: str, every: str | None = None
) -> StreamJob:
    """Maintain an ``alerts`` table of readings where a search's offer count changed to or from zero.

    In-order readings only need the search's latest stored reading for comparison. A late page can add or
    retract alerts, so the stored readings are reprocessed from that page onward, for that search only.
    """
    alerts = KeyedTable(
        pages.sparkSession, f"{output}/alerts", ["page_id"], ALERTS_SCHEMA
    )
    readings = EventHistory(pages.sparkSession, f"{output}/readings", "fetched_at")
    latest_readings = KeyedTable(
        pages.sparkSession,
        f"{output}/latest_readings",
        ["search_id"],
        LATEST_READINGS_SCHEMA,
    )
    reading = F.struct("fetched_at", "page_id", "offers")
    offers = F.col("offers")
    previous_offers = F.col("previous_offers")
    alert = F.when((offers == 0) & (previous_offers > 0), "emptied").when(
        (offers > 0) & (previous_offers == 0), "refilled"
    )

    def load_readings_to_reprocess(late_searches: DataFrame) -> DataFrame:
        """Load each given search's readings from ``since`` onward, plus the preceding reading, in one scan."""
        history = narrowed(readings.read(), late_searches, "search_id").join(
            late_searches, "search_id"
        )
        group_key = F.when(reading >= F.col("since"), reading)
        return (
            history.groupBy("search_id", group_key)
            .agg(F.max(reading).alias("kept"))
            .select("search_id", "kept.*")
        )

    def update_alerts(batch: DataFrame, label: str) -> None:
        new_readings = readings.add(batch, label)
        ranges = new_readings.groupBy("search_id").agg(
            F.min(reading).alias("since"), F.max(reading).alias("until")
        )
        ranges = materialize(
            ranges.join(latest_readings.rows_for(ranges), "search_id", "left")
        )
        rows = new_readings.unionByName(
            ranges.where(F.col("last") < F.col("since")).select("search_id", "last.*")
        )
        late_searches = ranges.where(F.col("last") >= F.col("since")).select(
            "search_id", "since"
        )
        if not late_searches.isEmpty():
            rows = materialize(
                rows.unionByName(load_readings_to_reprocess(late_searches)).distinct()
            )
        ordered = BlockedSequences.sort(rows, "search_id", ["fetched_at", "page_id"])
        # If the job stops after this write, the replayed batch is treated as late data and produces the same alerts.
        latest_readings.upsert(
            ranges.select("search_id", F.greatest("last", "until").alias("last")), label
        )
        changes = drop_nulls(
            ordered.with_measures(previous_offers=lag_value(offers)).rows,
            "previous_offers",
        ).select(
            "page_id",
            "search_id",
            "fetched_at",
            alert.alias("alert"),
            "previous_offers",
            "offers",
        )
        alerts.upsert(
            changes.withColumn("quiet", F.col("alert").isNull()), label, removed="quiet"
        )

    return start_upsert_stream(
        drop_nulls(extract_advertised_offers(pages, once=False), "offers"),
        alerts,
        output,
        every,
        update_alerts,
    )


def card_detail_matches(
    pages: DataFrame,
    detail_pages: DataFrame,
    output: str,
    every: str | None = None,
    within: int = SECONDS_PER_DAY,
) -> StreamJob:
    """Maintain a ``matches`` table joining job sightings to detail pages fetched up to ``within`` seconds later.

    An unmatched sighting has one row with a null ``detail_at``, which is deleted when a match arrives.
    Spark's stream-stream outer join would require a watermark, so each batch is joined with the
    stored ``events`` of the other side instead.
    """
    matches = KeyedTable(
        pages.sparkSession,
        f"{output}/matches",
        ["page_id", "job_id", "detail_at"],
        MATCHES_SCHEMA,
    )
    events = EventHistory(pages.sparkSession, f"{output}/events", "fetched_at")
    sighting_events = sightings(pages, once=False).select(
        "page_id", "job_id", "fetched_at"
    )
    detail_events = drop_nulls(detail_pages, "html").select("job_id", "fetched_at")

    def update_matches(batch: DataFrame, label: str) -> None:
        new_events = events.add(batch, label)
        if matches.exists():
            events_in_range = events.during(
                new_events, "fetched_at", "fetched_at", margin=within
            )
            pairs = materialize(
                _join_sightings_to_details(new_events, events_in_range, within)
                .union(_join_sightings_to_details(events_in_range, new_events, within))
                .distinct()
            )
        else:
            pairs = materialize(
                _join_sightings_to_details(new_events, new_events, within)
            )
        placeholders = (
            _extract_sightings(new_events)
            .unionByName(pairs, allowMissingColumns=True)
            .groupBy("page_id", "job_id", "seen_at")
            .agg((F.count("detail_at") > 0).alias("gone"))
        )
        changes = pairs.withColumn("gone", F.lit(False)).unionByName(
            placeholders, allowMissingColumns=True
        )
        matches.upsert(changes, label, removed="gone")

    return start_upsert_stream(
        sighting_events.unionByName(detail_events, allowMissingColumns=True),
        matches,
        output,
        every,
        update_matches,
    )


def _extract_sightings(events: DataFrame) -> DataFrame:
    return drop_nulls(events, "page_id").withColumnRenamed("fetched_at", "seen_at")


def _join_sightings_to_details(
    left_events: DataFrame, right_events: DataFrame, within: int
) -> DataFrame:
    """Run a range join as an equi-join on time buckets, matching details to sightings in the same or previous bucket."""
    job_sightings = _extract_sightings(left_events).withColumn(
        "period", period_number(F.col("seen_at"), within)
    )
    period = period_number(F.col("fetched_at"), within)
    details = right_events.where(F.col("page_id").isNull()).select(
        "job_id",
        F.col("fetched_at").alias("detail_at"),
        F.explode(F.array(period - 1, period)).alias("period"),
    )
    delay_micros = F.unix_micros("detail_at") - F.unix_micros("seen_at")
    pairs = salted_join(job_sightings, details, ["job_id", "period"]).where(
        delay_micros.between(0, within * MICROS_PER_SECOND)
    )
    return pairs.select("page_id", "job_id", "detail_at", "seen_at")
