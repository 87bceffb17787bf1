"""Input helpers shared by the query modules."""

from pyspark.sql import DataFrame, SparkSession

from townsift.functions.urls import Endpoints
from townsift.operators.lookup import Dictionary
from townsift.plans.catalog import PostingCatalog
from townsift.plans.crawl import Crawl
from townsift.plans.spend import build_city_dictionary, stage_addresses
from townsift.sources import warehouse
from townsift.sources.scratch import new_folder_path
from townsift.sources.sites import RecordedSite
from townsift.sources.stored import StoredTable, new_commit_label
from townsift.sources.tables import SCHEMAS, read_table, table_path

# Endpoints of the site recorded in the ``responses`` table.
JOB_SITE = Endpoints(
    search="https://jobs.example.com/search",
    paged="https://jobs.example.com/more",
    detail="https://jobs.example.com/posting",
)


def cities(spark: SparkSession, data_dir: str) -> Dictionary:
    """Build the city lookup dictionary used for tagging."""
    return build_city_dictionary(read_table(spark, data_dir, "raw_cities"))


def load_staged_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and stage the raw addresses."""
    return stage_addresses(
        read_table(spark, data_dir, "raw_addresses"), cities(spark, data_dir)
    )


def search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored search result pages."""
    return read_table(spark, data_dir, "search_pages")


def create_posting_catalog(spark: SparkSession, data_dir: str) -> PostingCatalog:
    """Create a catalog of the job postings on all stored result pages."""
    catalog = PostingCatalog(spark, new_folder_path(spark, "catalog"))
    catalog.merge(search_pages(spark, data_dir))
    return catalog


def load_job_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and union the stored detail pages of both layouts."""
    detail_pages, advert_pages = (
        read_table(spark, data_dir, name) for name in ("detail_pages", "advert_pages")
    )
    return detail_pages.unionByName(advert_pages, allowMissingColumns=True)


def load_recorded_site(spark: SparkSession, data_dir: str) -> RecordedSite:
    """Return a site that replays the recorded responses of the remote hosts."""
    return RecordedSite(read_table(spark, data_dir, "responses"))


def create_recorded_crawl(spark: SparkSession, data_dir: str) -> Crawl:
    """Create a crawl of all searches against the recorded site."""
    searches = read_table(spark, data_dir, "searches")
    return Crawl(
        searches,
        load_recorded_site(spark, data_dir),
        JOB_SITE,
        new_folder_path(spark, "crawl"),
    )


def create_input_namespace(
    spark: SparkSession, data_dir: str, *table_names: str
) -> str:
    """Create a namespace and register the given input tables in it as external tables."""
    namespace = f"townsift_{new_commit_label()}"
    warehouse.create_namespace(spark, namespace, new_folder_path(spark, "namespace"))
    for name in table_names:
        warehouse.register_external_table(
            spark, namespace, name, table_path(data_dir, name), SCHEMAS[name]
        )
    return namespace


def store(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to a new table and return the stored rows."""
    return StoredTable(df.sparkSession, new_folder_path(df.sparkSession, name)).replace(
        df
    )
