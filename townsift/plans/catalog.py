"""Job catalog built from job cards: latest records, change history and repost groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from townsift.operators.components import connected_groups
from townsift.operators.extract import JOB_CARDS, job_cards
from townsift.operators.filters import drop_nulls
from townsift.operators.history import build_version_history
from townsift.operators.incremental import merge_idempotently, read_merged_rows
from townsift.operators.narrowing import narrowed
from townsift.operators.searches import valid_searches
from townsift.operators.skew import salted_join
from townsift.sources.scratch import materialize
from townsift.sources.stored import KeyedTable, StoredTable

DESCRIPTION_FIELDS = ("title", "company", "location")
CATALOG_FIELDS = (*DESCRIPTION_FIELDS, "url")
WORK_MODES = ("ONSITE", "HYBRID", "REMOTE")


def sightings(pages: DataFrame, *fields: str, once: bool = True) -> DataFrame:
    """Extract job cards with the given fields from result pages, dropping cards without a ``job_id``.

    ``once=False`` skips page deduplication and saves a shuffle. Use it when duplicates cannot
    affect the result, such as when computing min, max or distinct values.
    """
    page_html = pages.select("page_id", "search_id", "fetched_at", "html")
    cards = job_cards(
        page_html, layout=JOB_CARDS.only("id", *fields), key="page_id" if once else None
    )
    return drop_nulls(cards, "id").withColumnRenamed("id", "job_id")


def search_jobs(pages: DataFrame) -> DataFrame:
    """Return ``(search_id, job_id)`` pairs, including duplicates."""
    return sightings(pages, once=False).select("search_id", "job_id")


def get_latest_postings(pages: DataFrame, *fields: str) -> DataFrame:
    """Return each job's ``first_seen`` and the latest non-null value of each given field."""
    return get_latest_postings_from_cards(
        sightings(pages, *fields, once=False), *fields
    )


def get_latest_postings_from_cards(cards: DataFrame, *fields: str) -> DataFrame:
    """Return each job's ``first_seen`` and latest non-null field values from already parsed cards."""
    latest_values = (
        F.max(_versioned_value(name))["value"].alias(name) for name in fields
    )
    return cards.groupBy("job_id").agg(
        F.min("fetched_at").alias("first_seen"), *latest_values
    )


class PostingCatalog:
    """A table with one current row per job, updated incrementally from result pages.

    Each value is versioned by fetch time, page and card position, so late-arriving pages never
    overwrite newer data. A journal of merged sightings ensures each page is counted only once.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._catalog = KeyedTable(spark, f"{output}/catalog", ["job_id"])
        self._journal = StoredTable(spark, f"{output}/sightings")

    def merge(self, pages: DataFrame) -> None:
        """Upsert jobs from new pages. Previously merged pages are not parsed again."""

        def build_journal_entries(new_pages: DataFrame) -> DataFrame:
            """Return the sightings plus a marker row per page, so pages without jobs are recorded too."""
            cards = sightings(new_pages, *CATALOG_FIELDS)
            return cards.unionByName(
                new_pages.select("page_id"), allowMissingColumns=True
            )

        merge_idempotently(
            pages,
            "page_id",
            self._journal,
            self._catalog,
            self._changes,
            build_journal_entries,
        )

    def read(self) -> DataFrame:
        """Return each job's latest values, first and last seen timestamps, and sighting and search counts."""
        return self._catalog.read().withColumns(
            {name: F.col(name)["value"] for name in CATALOG_FIELDS}
        )

    def search_jobs(self) -> DataFrame:
        """Return ``(search_id, job_id)`` pairs from the merged pages, including duplicates."""
        return drop_nulls(
            read_merged_rows(self._journal, self._catalog), "job_id"
        ).select("search_id", "job_id")

    def _changes(self, new_entries: DataFrame, earlier: DataFrame | None) -> DataFrame:
        new_entries = drop_nulls(new_entries, "job_id")
        keys = ["job_id", "search_id"]
        sighting_stats = {
            "first_seen": F.col("fetched_at"),
            "last_seen": F.col("fetched_at"),
            "sightings": F.lit(1),
        }
        updates = _aggregate_catalog_rows(
            new_entries.withColumns(
                {name: _versioned_value(name) for name in CATALOG_FIELDS}
                | sighting_stats
            ),
            keys,
            F.lit(1),
        )
        if earlier is not None:
            counted_pairs = (
                narrowed(earlier.select(*keys), new_entries, keys)
                .distinct()
                .withColumn("counted", F.lit(1))
            )
            updates = updates.join(counted_pairs, keys, "left").withColumn(
                "searches", 1 - F.coalesce("counted", F.lit(0))
            )
            existing_rows = self._catalog.rows_for(
                new_entries.select("job_id").distinct()
            )
            updates = updates.select(*existing_rows.columns).unionByName(existing_rows)
        return _aggregate_catalog_rows(updates, ["job_id"], F.sum("searches"))


def posting_change_history(pages: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each job's title, company and location, ignoring incomplete cards."""
    complete_cards = drop_nulls(
        sightings(pages, *DESCRIPTION_FIELDS), *DESCRIPTION_FIELDS
    )
    history = build_version_history(
        complete_cards, "job_id", DESCRIPTION_FIELDS, "fetched_at", ["page_id", "pos"]
    )
    return history.withColumnRenamed("observations", "sightings")


def posting_work_modes(pages: DataFrame, searches: DataFrame) -> DataFrame:
    """Infer each job's work mode from the filters of the valid searches that returned it."""
    search_job_pairs = materialize(search_jobs(pages).distinct())
    filters = (
        valid_searches(searches)
        .select("search_id", "remote_mode")
        .where(F.col("remote_mode").isin(*WORK_MODES))
    )
    mode_counts = {
        mode: F.count_if(F.col("remote_mode") == mode) for mode in WORK_MODES
    }
    modes = F.array_compact(
        F.array(*(F.when(count > 0, mode) for mode, count in mode_counts.items()))
    )
    work_mode = F.when(F.size(modes) > 1, "MIXED").otherwise(
        F.coalesce(F.get(modes, 0), F.lit("UNKNOWN"))
    )
    count_columns = (
        count.alias(f"{mode.lower()}_searches") for mode, count in mode_counts.items()
    )
    grouped_by_job = salted_join(
        search_job_pairs, filters, "search_id", "left"
    ).groupBy("job_id")
    return grouped_by_job.agg(*count_columns, work_mode.alias("work_mode"))


def repost_families(pages: DataFrame) -> DataFrame:
    """Group job ids linked, directly or transitively, by ever sharing a title, company and location."""
    return get_families_from_cards(sightings(pages, *DESCRIPTION_FIELDS, once=False))


def get_families_from_cards(cards: DataFrame) -> DataFrame:
    """Compute :func:`repost_families` from already parsed cards."""
    normalized_fields = F.array(*(F.lower(name) for name in DESCRIPTION_FIELDS))
    vacancy_key = F.when(
        F.forall(normalized_fields, lambda text: text != ""),
        F.to_json(normalized_fields),
    )
    cards = cards.withColumn("vacancy", vacancy_key)
    families = connected_groups(
        cards, "job_id", "vacancy", family_first_seen=F.col("fetched_at")
    )
    return families.withColumnsRenamed(
        {"group_id": "family_id", "group_size": "family_size"}
    )


def _versioned_value(name: str) -> Column:
    """Wrap a non-null value in a struct led by its ordering columns, so that ``max`` selects the latest."""
    return F.when(
        F.col(name).isNotNull(),
        F.struct("fetched_at", "page_id", "pos", F.col(name).alias("value")),
    )


def _aggregate_catalog_rows(
    df: DataFrame, keys: Sequence[str], searches: Column
) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in CATALOG_FIELDS),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("sightings").alias("sightings"),
        searches.alias("searches"),
    )
