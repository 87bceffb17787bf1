"""Queries over stored pages: offer counts, job cards, postings, and crawl and market reports."""

from pyspark.sql import DataFrame, SparkSession

from townsift.operators import extract
from townsift.plans import (
    catalog,
    crawl_health,
    details,
    market,
    stored_search,
    vacancies,
)
from townsift.queries import inputs
from townsift.sources.tables import read_table

PREVIEW_ITEMS = 4


def offer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the advertised offer count from each stored first page."""
    return crawl_health.extract_advertised_offers(inputs.search_pages(spark, data_dir))


def page_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset and URL of every result page that a stored first page advertises."""
    searches = read_table(spark, data_dir, "searches")
    return crawl_health.get_pages_to_fetch(
        inputs.search_pages(spark, data_dir), searches, inputs.JOB_SITE.paged
    )


def list_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every list item from the raw web pages, in document order."""
    return extract.extract_list_items(
        read_table(spark, data_dir, "pages").select("page_id", "html")
    )


def first_result_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text of the first four results on each stored result page as a preview."""
    pages = inputs.search_pages(spark, data_dir).select("page_id", "html")
    return extract.extract_list_items(
        pages,
        container=extract.RESULTS_LIST_SELECTOR,
        key="page_id",
        first=PREVIEW_ITEMS,
    )


def job_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the id, title, company, location and link of every card on the stored result pages."""
    pages = inputs.search_pages(spark, data_dir).select(
        "page_id", "search_id", "fetched_at", "html"
    )
    cards = extract.job_cards(pages, key="page_id")
    return cards.select(
        "page_id", "pos", "search_id", "fetched_at", *extract.CARD_FIELDS
    )


def cards_per_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cards and distinct jobs on each stored result page."""
    return extract.cards_per_page(
        inputs.search_pages(spark, data_dir).select("page_id", "html"), key="page_id"
    )


def card_field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pages with no cards and cards missing each field, by day."""
    return crawl_health.card_field_coverage(inputs.search_pages(spark, data_dir))


def page_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ingestion delay of each day's pages and when that day's data was complete."""
    return crawl_health.page_arrival_delays(inputs.search_pages(spark, data_dir))


def crawl_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the expected pages that are missing from each crawl run."""
    return crawl_health.crawl_completeness(inputs.search_pages(spark, data_dir))


def crawl_run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the jobs added and removed between consecutive crawls of each search."""
    return crawl_health.crawl_run_changes(inputs.search_pages(spark, data_dir))


def offer_count_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search's daily advertised offer count, with its change and weekly mean."""
    return crawl_health.offer_count_trend(inputs.search_pages(spark, data_dir))


def posting_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all stored pages into a catalog with one current row per job."""
    return inputs.create_posting_catalog(spark, data_dir).read()


def posting_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the dated version history of each job's title, company and location."""
    return inputs.store(
        catalog.posting_change_history(inputs.search_pages(spark, data_dir)),
        "posting_history",
    )


def posting_work_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each job's work mode from the filters of the searches that returned it."""
    return catalog.posting_work_modes(
        inputs.search_pages(spark, data_dir), read_table(spark, data_dir, "searches")
    )


def repost_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group job ids that are reposts of the same vacancy."""
    return catalog.repost_families(inputs.search_pages(spark, data_dir))


def extract_detail_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the description, level, experience and contract terms from each job's latest detail page."""
    return details.parse_detail_fields(inputs.load_job_pages(spark, data_dir))


def posting_requirements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each job's employer, requirements, skills and withdrawal status."""
    return details.posting_requirements(inputs.load_job_pages(spark, data_dir))


def requirements_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most common requirements in each job category."""
    return details.requirements_by_category(
        read_table(spark, data_dir, "detail_pages"),
        read_table(spark, data_dir, "job_labels"),
    )


def top_employers_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five employers by job count in each location."""
    return market.top_employers_by_location(inputs.search_pages(spark, data_dir))


def title_word_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure weekly demand for roles and skills from the words in the titles of new jobs."""
    return market.title_word_demand(inputs.search_pages(spark, data_dir))


def hiring_and_spend_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare company spend with advertised jobs for each city."""
    pages = inputs.search_pages(spark, data_dir)
    addresses = read_table(spark, data_dir, "raw_addresses")
    return market.hiring_and_spend_by_city(
        pages, addresses, inputs.cities(spark, data_dir)
    )


def approx_active_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and use them to estimate daily and weekly distinct job counts per location."""
    sketches = inputs.store(
        market.daily_job_sketches(inputs.search_pages(spark, data_dir)), "job_sketches"
    )
    return market.estimate_active_postings(sketches, days=7).withColumnRenamed(
        "jobs_period", "jobs_week"
    )


def approx_frequent_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which employers and agencies appear most frequently in the results."""
    return market.find_frequent_employers(inputs.search_pages(spark, data_dir))


def covering_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the twenty searches that together cover the most jobs."""
    return market.select_covering_searches(inputs.search_pages(spark, data_dir))


def approx_similar_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of searches that return largely the same jobs."""
    return market.find_similar_searches(inputs.search_pages(spark, data_dir))


def search_stored_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-matching stored jobs for each valid search."""
    searches = read_table(spark, data_dir, "searches")
    return stored_search.search_stored_postings(
        searches, inputs.search_pages(spark, data_dir)
    )


def posting_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long jobs stay advertised, by category."""
    return vacancies.posting_survival(
        inputs.search_pages(spark, data_dir), read_table(spark, data_dir, "job_labels")
    )


def advertised_pay_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annual pay quartiles by category, seniority and currency."""
    return vacancies.compute_pay_benchmarks(
        inputs.load_job_pages(spark, data_dir),
        read_table(spark, data_dir, "job_labels"),
    )


def build_hiring_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, store and test a mart of new vacancies by week, employer, city and contract type from the stored pages."""
    mart, _ = vacancies.build_hiring_mart(
        inputs.search_pages(spark, data_dir),
        inputs.load_job_pages(spark, data_dir),
        read_table(spark, data_dir, "feed_cards"),
        inputs.cities(spark, data_dir),
        inputs.create_input_namespace(spark, data_dir),
    )
    return mart
