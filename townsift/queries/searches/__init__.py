"""Queries that validate job searches and build their URLs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from townsift.functions.urls import paged_url, search_url, build_simple_search_url
from townsift.operators import searches
from townsift.queries.inputs import JOB_SITE
from townsift.sources.tables import read_table


def validate_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in defaults, trim text and list the invalid fields of each search."""
    return searches.validate_searches(read_table(spark, data_dir, "searches"))


def search_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the first-page URL and the paginated URL at offset 0 for each valid search."""
    return searches.valid_searches(read_table(spark, data_dir, "searches")).select(
        "search_id",
        search_url(JOB_SITE.search).alias("url"),
        paged_url(JOB_SITE.paged, F.lit(0)).alias("paged_url"),
    )


def override_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the URL for each request that overrides fields of a stored search or asks for a later page."""
    return searches.build_override_urls(
        read_table(spark, data_dir, "url_requests"),
        read_table(spark, data_dir, "searches"),
        JOB_SITE,
    )


def simple_search_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a minimally escaped URL from the raw fields of each search."""
    return read_table(spark, data_dir, "searches").select(
        "search_id", build_simple_search_url(JOB_SITE.search).alias("url")
    )
