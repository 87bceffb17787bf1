"""Machine learning queries. Those without reference SQL are evaluated on held-out rows."""

from pyspark.sql import DataFrame, SparkSession

from townsift.models import (
    categories,
    employers,
    empty_searches,
    forecast,
    missing_city,
    pay,
    titles,
)
from townsift.operators.extract import JOB_CARDS, job_cards
from townsift.plans.catalog import get_latest_postings, sightings
from townsift.plans.crawl_health import get_daily_offer_counts
from townsift.queries import inputs
from townsift.sources.scratch import new_folder_path
from townsift.sources.tables import read_table


def predict_missing_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a city for each address, training on the addresses tagged by rule-based line matching."""
    staged_addresses = inputs.load_staged_addresses(spark, data_dir)
    return missing_city.predict_missing_city(
        staged_addresses, new_folder_path(spark, "missing_city")
    ).predictions


def classify_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every crawled job, training on the hand-labelled jobs."""
    return categories.classify_postings(
        get_latest_postings(inputs.search_pages(spark, data_dir), "title"),
        read_table(spark, data_dir, "detail_pages"),
        read_table(spark, data_dir, "job_labels"),
        new_folder_path(spark, "categories"),
    ).predictions


def predict_empty_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each search URL has no offers, using only the search fields as features."""
    probed_urls = inputs.create_recorded_crawl(spark, data_dir).probed_urls()
    return empty_searches.predict_empty_searches(
        probed_urls, new_folder_path(spark, "empty_searches")
    )


def estimate_missing_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate annual GBP pay and a prediction interval for every job with a page, training on jobs with stated pay."""
    return pay.estimate_pay(
        inputs.load_job_pages(spark, data_dir), new_folder_path(spark, "pay")
    )


def forecast_offer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each monitored search's latest offer count with a forecast that holds that count out."""
    return forecast.forecast_offer_counts(
        get_daily_offer_counts(inputs.search_pages(spark, data_dir))
    )


def cluster_job_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster job titles that refer to the same role."""
    return titles.cluster_titles(
        sightings(inputs.search_pages(spark, data_dir), "title", once=False)
    )


def resolve_employer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each company name variant on scraped and manually entered cards to a canonical employer."""
    pages = inputs.search_pages(spark, data_dir).select("page_id", "html")
    cards = job_cards(
        pages, layout=JOB_CARDS.only("company", "location"), key="page_id"
    )
    return employers.resolve_employers(cards, read_table(spark, data_dir, "feed_cards"))
