"""Listings pipeline: crawl result and detail pages for a table of searches to produce one row per job.

Many searches share a URL, so each distinct URL is processed once and the results are joined back to
the searches at the end. Responses are persisted before parsing, so an interrupted crawl can resume
from the same output location without repeating completed fetches.
"""

from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townsift.functions.urls import (
    Endpoints,
    detail_url,
    build_paging_prefix,
    search_url,
    split_offset,
    with_offset,
)
from townsift.operators.extract import JOB_CARDS, CardLayout, job_cards, offer_counts
from townsift.operators.fetching import (
    failed_fetches,
    fetch_urls,
    get_pending_urls,
    open_response_store,
    fetch_and_store_responses,
)
from townsift.operators.filters import drop_nulls
from townsift.operators.narrowing import narrowed
from townsift.operators.searches import (
    FIELDS,
    PAGE_SIZE,
    empty_searches,
    explode_page_offsets,
    validate_searches,
)
from townsift.operators.skew import fan_out_join, salted_join
from townsift.plans.details import get_latest_pages
from townsift.sources.sites import Site
from townsift.sources.stored import KeyedTable, StoredTable


class Crawl:
    """A crawl pipeline whose steps write the following tables under ``output`` as needed:

    * ``valid_searches``: each search with its URLs, which are the join keys for the other tables;
    * ``first_pages``, ``result_pages``, ``walked_pages`` and ``detail_pages``: the site's responses;
    * ``probes``, ``first_page_cards``, ``cards`` and ``walked_cards``: data parsed from each URL;
    * ``jobs`` and ``postings``: one row per job, without and with its detail page respectively;
    * ``invalid_searches``, ``empty_searches`` and ``failed_urls``: quarantined records.

    See :func:`fetch_urls` for ``retry_failed`` and ``slices``. When retried, failed pagination
    resumes from the page that failed.
    """

    def __init__(
        self,
        searches: DataFrame,
        site: Site,
        endpoints: Endpoints,
        output: str,
        layout: CardLayout = JOB_CARDS,
        retry_failed: bool = False,
        slices: int = 1,
    ):
        self._spark = searches.sparkSession
        self._checked = validate_searches(searches)
        self._site = site
        self._endpoints = endpoints
        self._output = output
        self._layout = layout
        self._retry_failed = retry_failed
        self._slices = slices
        self._answers = {}

    def table(self, name: str) -> StoredTable:
        """Return the crawl's output table with the given name."""
        return StoredTable(self._spark, f"{self._output}/{name}")

    def probe(self) -> DataFrame:
        """Fetch the advertised offer count for each search.

        The ``outcome`` is ``invalid``, ``failed``, ``unreadable``, ``empty`` or ``found``.
        """
        invalid = self._checked.where(~F.col("valid")).select(
            "search_id", F.lit("invalid").alias("outcome"), F.lit(0).alias("attempts")
        )
        self.empty_searches()
        probed = self._probed_searches.select(
            "search_id", "url", "outcome", "attempts", "error", "offers"
        )
        return probed.unionByName(invalid, allowMissingColumns=True)

    def valid_searches(self) -> DataFrame:
        """Return the valid searches with their five fields, first-page ``url`` and pagination ``prefix``."""
        return self._targets

    def advertised(self) -> DataFrame:
        """Return the advertised ``offers`` count for each distinct ``prefix``, or null if unavailable."""
        return (
            self._targets.select("url", "prefix")
            .distinct()
            .join(self._probes, "url")
            .select("prefix", "offers")
        )

    def probed_urls(self) -> DataFrame:
        """Return one row per distinct first-page URL, with its five search fields and ``outcome``."""
        return (
            self._targets.select("url", *FIELDS)
            .distinct()
            .join(self._probes.select("url", "outcome"), "url")
        )

    def empty_searches(self, strict: bool = False) -> DataFrame:
        """Store and return a report of searches with no offers. If ``strict``, raise on the first one."""
        searches = self._probed_searches.select("search_id", *FIELDS, "url", "offers")
        return self.table("empty_searches").replace(
            empty_searches(searches, strict=strict)
        )

    def first_page_cards(self) -> DataFrame:
        """Return the cards on each search's first page. Cards are stored once per page."""
        pages = self._first_pages.select(F.col("url").alias("page"), "body")
        cards = self._finish("first_page_cards", job_cards(pages, "body", self._layout))
        return fan_out_join(
            self._targets.select("search_id", F.col("url").alias("page")), cards, "page"
        ).drop("page")

    def cards(self) -> DataFrame:
        """Return the cards on all advertised pages, once per URL ``prefix`` rather than per search."""
        return self._finish("cards", self._paged_cards)

    def all_page_cards(self) -> DataFrame:
        """Return the cards on all advertised pages for each search. A failed page does not stop later ones."""
        return fan_out_join(
            self._targets.select("search_id", "prefix"), self.cards(), "prefix"
        ).drop("prefix")

    def postings(self, detail_pages: DataFrame | None = None) -> DataFrame:
        """Return one row per job found on any advertised page, joined with its detail page.

        Field values come from the job's first card. Jobs that already have HTML in ``detail_pages``
        are not fetched again.
        """
        self.empty_searches()
        jobs = self.table("jobs").replace(
            self._jobs(self.table("cards").replace(self._paged_cards))
        )
        pending_jobs, detail_dfs = jobs, []
        if detail_pages is not None:
            existing_pages = narrowed(drop_nulls(detail_pages, "html"), jobs, "job_id")
            pending_jobs = get_pending_urls(jobs, existing_pages, "job_id")
            existing_pages = salted_join(
                existing_pages, jobs.select("job_id"), "job_id", "left_semi"
            )
            detail_dfs.append(
                get_latest_pages(existing_pages).select(
                    "job_id", F.lit("stored"), "html"
                )
            )
        base_url = self._endpoints.detail
        responses = self._fetch(
            "detail_pages",
            pending_jobs.select(detail_url(base_url, F.col("job_id")).alias("url")),
            base_url,
        )
        source = F.when(F.col("error").isNull(), "fetched").otherwise("failed")
        detail_dfs.append(
            responses.select(
                F.substr("url", F.lit(len(f"{base_url}/") + 1)), source, "body"
            )
        )
        details = reduce(DataFrame.union, detail_dfs).toDF(
            "job_id", "detail_source", "detail_html"
        )
        return self._finish("postings", jobs.join(details, "job_id"))

    def until_empty(self) -> DataFrame:
        """Paginate each search until a page fails or has no cards, ignoring the advertised count."""
        page_store = KeyedTable(
            self._spark, f"{self._output}/walked_pages", ["prefix", "start_offset"]
        )
        start_offsets = prefixes = self._targets.select(
            "prefix", F.lit(0).cast("bigint").alias("start_offset")
        ).distinct()
        if page_store.exists():
            start_offsets = get_pending_urls(
                prefixes, page_store.read().where(F.col("start_offset") == 0), "prefix"
            )
        if page_store.exists() and self._retry_failed:
            failed_pages = drop_nulls(page_store.read(), "error").join(
                prefixes, "prefix", "left_semi"
            )
            start_offsets = start_offsets.union(
                failed_pages.select("prefix", "start_offset")
            )

        def paginate(site: Site, batch: DataFrame) -> DataFrame:
            return site.walk(batch, PAGE_SIZE, self._layout.selection)

        fetch_and_store_responses(
            start_offsets,
            "prefix",
            self._site.under(self._endpoints.paged),
            paginate,
            page_store,
            self._slices,
        )

        pages = page_store.read()
        cards = self.table("walked_cards").replace(
            self._layout.explode(pages.drop("error"), "items")
        )
        counts = cards.groupBy("prefix").agg(
            F.count("*").alias("cards"), F.count_distinct("id").alias("jobs")
        )
        last_pages = pages.where(F.size("items") == 0).select(
            "prefix",
            F.col("start_offset").alias("stop_offset"),
            F.when(F.col("error").isNull(), "no_cards")
            .otherwise("failed")
            .alias("stop_reason"),
        )
        pagination_stats = last_pages.join(counts, "prefix", "left").fillna(
            0, ["cards", "jobs"]
        )
        return salted_join(
            self._targets.select("search_id", "prefix"), pagination_stats, "prefix"
        ).drop("prefix")

    @cached_property
    def _targets(self) -> DataFrame:
        """The valid searches with their first-page ``url`` and pagination ``prefix``."""
        self.table("invalid_searches").replace(
            self._checked.where(~F.col("valid")).drop("valid")
        )
        urls = {
            "url": search_url(self._endpoints.search),
            "prefix": build_paging_prefix(self._endpoints.paged),
        }
        valid = self._checked.where("valid").select("search_id", *FIELDS)
        return self.table("valid_searches").replace(valid.withColumns(urls))

    @cached_property
    def _first_pages(self) -> DataFrame:
        return self._fetch("first_pages", self._targets, self._endpoints.search)

    @cached_property
    def _probes(self) -> DataFrame:
        has_error = F.col("error").isNotNull()
        offers = F.col("offers")
        outcome = (
            F.when(has_error, "failed")
            .when(offers > 0, "found")
            .when(offers == 0, "empty")
            .otherwise("unreadable")
        )
        counts = offer_counts(
            self._first_pages.select("url", "attempts", "error", "body"), "body"
        )
        probes = counts.withColumns(
            {"outcome": outcome, "offers": F.when(~has_error, offers)}
        )
        return self.table("probes").replace(probes)

    @cached_property
    def _probed_searches(self) -> DataFrame:
        return salted_join(self._targets.drop("prefix"), self._probes, "url")

    @cached_property
    def _paged_cards(self) -> DataFrame:
        offsets = explode_page_offsets(self.advertised(), "offers")
        urls = offsets.select(
            with_offset(F.col("prefix"), F.col("start_offset")).alias("url")
        )
        prefix, offset = split_offset(F.col("url"))
        pages = self._fetch("result_pages", urls, self._endpoints.paged)
        pages_with_offsets = pages.select(
            prefix.alias("prefix"), offset.alias("start_offset"), "body"
        )
        return job_cards(pages_with_offsets, "body", self._layout)

    def _jobs(self, cards: DataFrame) -> DataFrame:
        """Aggregate cards to one row per job, pre-aggregating searches by URL prefix to avoid join fan-out."""
        search_stats = self._targets.groupBy("prefix").agg(
            F.min("search_id").alias("first"), F.count("*").alias("searches")
        )
        fields = [name for name in self._layout.fields if name != "id"]
        grouped_cards = salted_join(
            drop_nulls(cards, "id"), search_stats, "prefix"
        ).groupBy("id", "prefix", "searches")
        first_cards = grouped_cards.agg(
            F.min(F.struct("first", "start_offset", "pos", *fields)).alias("card")
        )
        jobs = first_cards.groupBy("id").agg(
            F.min("card").alias("card"), F.sum("searches").alias("searches")
        )
        return jobs.select(
            F.col("id").alias("job_id"),
            *(f"card.{name}" for name in fields),
            "searches",
        )

    def _fetch(self, name: str, urls: DataFrame, endpoint: str) -> DataFrame:
        store = open_response_store(self._spark, f"{self._output}/{name}")
        self._answers[name] = fetch_urls(
            urls, self._site.under(endpoint), store, self._retry_failed, self._slices
        )
        return self._answers[name]

    def _finish(self, name: str, result: DataFrame) -> DataFrame:
        self.table("failed_urls").replace(
            reduce(DataFrame.union, map(failed_fetches, self._answers.values()))
        )
        return self.table(name).replace(result)
