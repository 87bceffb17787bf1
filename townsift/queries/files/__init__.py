"""Queries that download and load source files.

The ``landed_files`` table stands in for the landing directory, with one row per file. The ``download``,
``load`` and ``agents`` commands run the same jobs on a directory of real files.
"""

from pyspark.sql import DataFrame, SparkSession

from townsift.plans import source_files
from townsift.plans.project import RAW_ADDRESSES, RAW_CITIES, SpendProject
from townsift.queries import inputs
from townsift.sources.landing import LandingTable
from townsift.sources.scratch import new_folder_path
from townsift.sources.tables import read_table


def download_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download the manifest files that have not landed yet and return the updated landing area contents."""
    return _download_to_landing(source_files.download_files, spark, data_dir)


def refresh_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-download all manifest files and return the updated landing area contents."""
    return _download_to_landing(source_files.refresh_files, spark, data_dir)


def load_address_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the records of the landed address files to a new raw table."""
    project = SpendProject(spark, inputs.create_input_namespace(spark, data_dir))
    project.load(
        addresses=source_files.parse_address_files(
            read_table(spark, data_dir, "landed_files")
        )
    )
    return project.table(RAW_ADDRESSES)


def load_city_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the lines of the landed city lists to a new raw table."""
    project = SpendProject(spark, inputs.create_input_namespace(spark, data_dir))
    project.load(
        cities=source_files.parse_city_files(
            read_table(spark, data_dir, "landed_files")
        )
    )
    return project.table(RAW_CITIES)


def rejected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed CSV files that a load would reject, with the reason for each."""
    landed_files = read_table(spark, data_dir, "landed_files")
    return source_files.parse_address_files(landed_files).rejected.unionByName(
        source_files.parse_city_files(landed_files).rejected
    )


def duplicate_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed files that duplicate an earlier file under a different name."""
    return source_files.find_duplicate_files(
        read_table(spark, data_dir, "landed_files")
    )


def load_agent_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid lines of the landed user agent lists, storing an error for each list that has none."""
    agent_lists = source_files.read_user_agent_lists(
        read_table(spark, data_dir, "landed_files")
    )
    inputs.store(agent_lists.errors, "agent_list_errors")
    return agent_lists.lines


def _download_to_landing(download_fn, spark: SparkSession, data_dir: str) -> DataFrame:
    landing = LandingTable(
        read_table(spark, data_dir, "landed_files"), new_folder_path(spark, "landing")
    )
    outcomes = download_fn(
        read_table(spark, data_dir, "file_manifest"),
        landing,
        inputs.load_recorded_site(spark, data_dir),
    )
    return outcomes.join(landing.files(), "file_name", "left")
