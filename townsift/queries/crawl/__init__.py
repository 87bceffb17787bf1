"""Fetch and crawl queries that replay recorded responses instead of using the network."""

from pyspark.sql import DataFrame, SparkSession

from townsift.operators import fetching
from townsift.plans.catalog import search_jobs
from townsift.plans.details import backfill_details
from townsift.plans.refresh import PostingRefresh
from townsift.queries import inputs
from townsift.sources.scratch import new_folder_path
from townsift.sources.tables import read_table


def fetch_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every recorded URL with retries and store the responses, including failures."""
    site = inputs.load_recorded_site(spark, data_dir)
    store = fetching.open_response_store(spark, new_folder_path(spark, "responses"))
    return fetching.fetch_urls(site.responses, site, store).drop("run")


def resume_failed_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every recorded URL, then retry only the failures in a second run."""
    site = inputs.load_recorded_site(spark, data_dir)
    store = fetching.open_response_store(spark, new_folder_path(spark, "responses"))
    fetching.fetch_urls(site.responses, site, store)
    return fetching.fetch_urls(site.responses, site.later(), store, retry_failed=True)


def fetch_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successes, failures and retries per endpoint."""
    site = inputs.load_recorded_site(spark, data_dir)
    return fetching.summarize_outcomes(
        site.fetch(site.responses.select("url").distinct())
    )


def probe_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the first page of each valid search and extract its advertised offer count."""
    return inputs.create_recorded_crawl(spark, data_dir).probe()


def empty_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the searches that have no offers, with a full description of each."""
    return inputs.create_recorded_crawl(spark, data_dir).empty_searches()


def collect_first_page_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the job cards from the first result page of each valid search."""
    return inputs.create_recorded_crawl(spark, data_dir).first_page_cards()


def collect_all_page_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the job cards from every result page that a search advertises."""
    return inputs.create_recorded_crawl(spark, data_dir).all_page_cards()


def crawl_until_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each search until its results are exhausted, and report where and why it stopped."""
    return inputs.create_recorded_crawl(spark, data_dir).until_empty()


def crawl_searches_to_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the crawl end to end, from searches to one stored row per job with its detail page."""
    return inputs.create_recorded_crawl(spark, data_dir).postings(
        read_table(spark, data_dir, "detail_pages")
    )


def refresh_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recrawl all searches and classify jobs as new, changed, still open or closed relative to the stored pages."""
    refresh = PostingRefresh(
        spark,
        inputs.create_posting_catalog(spark, data_dir),
        new_folder_path(spark, "refresh"),
    )
    searches = read_table(spark, data_dir, "searches")
    site = inputs.load_recorded_site(spark, data_dir)
    return refresh.run("first", searches, site, inputs.JOB_SITE)


def fetch_job_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing detail pages for the jobs on the stored result pages."""
    return backfill_details(
        search_jobs(inputs.search_pages(spark, data_dir)),
        read_table(spark, data_dir, "detail_pages"),
        inputs.JOB_SITE.detail,
        inputs.load_recorded_site(spark, data_dir),
        new_folder_path(spark, "details"),
    )
