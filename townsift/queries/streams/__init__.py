"""Queries that run each streaming job until it has processed all currently available input."""

from pyspark.sql import DataFrame, SparkSession

from townsift.queries import inputs
from townsift.sources.scratch import new_folder_path
from townsift.sources.tables import read_table, stream_table
from townsift.streaming import addresses, fetcher, pages


def stream_spend_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running spend totals per city from incoming address files."""
    landed_stream = stream_table(spark, data_dir, "landed_files")
    return addresses.spend_by_city(
        landed_stream,
        inputs.cities(spark, data_dir),
        new_folder_path(spark, "spend_totals"),
    ).result()


def stream_duplicate_company_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect duplicate company IDs in incoming address files."""
    landed_stream = stream_table(spark, data_dir, "landed_files")
    raw_df = read_table(spark, data_dir, "raw_addresses")
    return addresses.duplicate_company_ids(
        landed_stream, raw_df, new_folder_path(spark, "duplicate_ids")
    ).result()


def stream_new_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate job postings, keeping the first occurrence of each job."""
    return pages.new_postings(
        stream_table(spark, data_dir, "search_pages"),
        new_folder_path(spark, "new_postings"),
    ).result()


def stream_daily_search_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages, cards and distinct jobs per search and day."""
    search_stream = stream_table(spark, data_dir, "search_pages")
    return pages.daily_search_activity(
        search_stream, new_folder_path(spark, "search_activity")
    ).result()


def stream_empty_search_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a search stops or resumes returning offers."""
    search_stream = stream_table(spark, data_dir, "search_pages")
    return pages.empty_search_alerts(
        search_stream, new_folder_path(spark, "search_alerts")
    ).result()


def stream_card_detail_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each job card occurrence to the job's detail pages fetched up to one day later."""
    search_stream = stream_table(spark, data_dir, "search_pages")
    detail_stream = stream_table(spark, data_dir, "detail_pages")
    return pages.card_detail_matches(
        search_stream, detail_stream, new_folder_path(spark, "detail_matches")
    ).result()


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report throttling, errors and slow responses over ten-minute sliding windows."""
    return fetcher.fetch_health(
        stream_table(spark, data_dir, "responses"),
        new_folder_path(spark, "fetch_health"),
    ).result()


def stream_throttle_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods during which a host rate-limited the fetcher."""
    return fetcher.throttle_bursts(
        stream_table(spark, data_dir, "responses"), new_folder_path(spark, "bursts")
    ).result()
