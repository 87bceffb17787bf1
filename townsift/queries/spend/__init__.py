"""Queries for company spend by city: staging models, the mart, data quality checks and reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from townsift.operators import quality
from townsift.operators.filters import drop_nulls
from townsift.operators.lookup import tag_by_dictionary
from townsift.operators.summaries import profile_text_columns
from townsift.plans import companies, spend, spend_reports, tagging
from townsift.plans.incremental_mart import IncrementalMart
from townsift.plans.project import RAW_ADDRESSES, RAW_CITIES, SpendProject
from townsift.plans.source_files import parse_address_files, parse_city_files
from townsift.queries import inputs
from townsift.sources.scratch import new_folder_path
from townsift.sources.tables import read_table


def stage_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw city list and publish it as a staging view."""
    return _create_spend_project(spark, data_dir).publish_cities()


def stage_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each address with a city, cast its spend, publish the staging views and quarantine malformed amounts."""
    project = _create_spend_project(spark, data_dir)
    project.quarantine()
    return project.stage()


def spend_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the mart: one total per city and spend value, highest value first."""
    return _create_spend_project(spark, data_dir).run()


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the models and report the results of the six data quality checks."""
    project = _create_spend_project(spark, data_dir)
    project.run()
    return project.test().report


def load_build_and_test_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the landed files to a copy of the raw tables, then build and test the mart."""
    project = SpendProject(spark, inputs.create_input_namespace(spark, data_dir))
    for name in (RAW_ADDRESSES, RAW_CITIES):
        project.load_rows(name, read_table(spark, data_dir, name), load_id="start")
    landed_files = _landed(spark, data_dir)
    mart, _checks = project.build(
        parse_address_files(landed_files),
        parse_city_files(landed_files),
        load_id="landed",
    )
    return mart


def spend_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total spend per city."""
    return spend.spend_by_city(inputs.load_staged_addresses(spark, data_dir))


def tag_by_locality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each address using the locality lookup table, which grows with the data."""
    localities = spend.stage_cities(
        read_table(spark, data_dir, "raw_localities"), column="locality"
    )
    addresses = drop_nulls(_read_raw_addresses(spark, data_dir), "address").drop(
        "total_spend"
    )
    return tag_by_dictionary(addresses, "address", localities, "locality")


def null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that fail a not-null check, once per failed check."""
    staged_addresses = inputs.load_staged_addresses(spark, data_dir)
    models = {
        spend.STAGED_ADDRESSES: staged_addresses,
        spend.MART: spend.spend_by_city_amount(staged_addresses).select("city", "sum"),
    }
    return quality.find_null_check_failures(models, spend.CHECKS).select(
        "model", "column_name", *staged_addresses.columns
    )


def unique_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate company ids in the staged addresses."""
    return quality.find_unique_violations(
        drop_nulls(_read_raw_addresses(spark, data_dir), "address"), "company_id"
    )


def malformed_spend_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rows whose malformed spend would fail a strict build."""
    return SpendProject(
        spark, inputs.create_input_namespace(spark, data_dir, RAW_ADDRESSES)
    ).quarantine()


def upsert_company_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed address files into a stored table with one row per company."""
    register = companies.CompanyRegister(spark, new_folder_path(spark, "companies"))
    register.merge_raw(_read_raw_addresses(spark, data_dir))
    register.merge_files(
        parse_address_files(_landed(spark, data_dir), "landed_at").records
    )
    return register.read()


def incremental_spend_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a mart from the raw table, then load the landed files in two batches split at the median landing time."""
    mart = IncrementalMart(
        spark,
        new_folder_path(spark, "incremental_mart"),
        inputs.cities(spark, data_dir),
    )
    mart.start(_read_raw_addresses(spark, data_dir))
    landed_files = _landed(spark, data_dir)
    (median_landed_at,) = landed_files.agg(
        F.percentile_approx(F.unix_seconds("landed_at"), 0.5)
    ).first()
    mart.add_files(
        landed_files.where(F.unix_seconds("landed_at") <= F.lit(median_landed_at))
    )
    mart.add_files(landed_files)
    return mart.read()


def company_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the dated version history of each company's address across the landed files."""
    records = parse_address_files(_landed(spark, data_dir), "landed_at").records
    return inputs.store(
        companies.company_address_history(records, inputs.cities(spark, data_dir)),
        "address_history",
    )


def linked_company_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group company ids that are connected by shared addresses."""
    return companies.linked_company_groups(_read_raw_addresses(spark, data_dir))


def retag_after_city_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how city tags would change if the landed city lists were added to the current list."""
    updated_cities = read_table(spark, data_dir, RAW_CITIES).union(
        parse_city_files(_landed(spark, data_dir)).records.select("city")
    )
    return tagging.retag_after_city_update(
        _read_raw_addresses(spark, data_dir),
        inputs.cities(spark, data_dir),
        spend.build_city_dictionary(updated_cities),
    )


def spend_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and spend totals from the raw table to the mart."""
    return spend_reports.spend_reconciliation(
        _read_raw_addresses(spark, data_dir), inputs.cities(spark, data_dir)
    )


def spend_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up city spend to the countries in the landed city lists."""
    city_records = parse_city_files(_landed(spark, data_dir)).records
    return spend_reports.spend_by_country(
        inputs.load_staged_addresses(spark, data_dir), city_records
    )


def top_companies_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten companies by spend in each city."""
    return spend_reports.top_companies_per_city(
        inputs.load_staged_addresses(spark, data_dir)
    )


def spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all companies by spend, with their cumulative share of the total."""
    return spend_reports.spend_concentration(_read_raw_addresses(spark, data_dir))


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of spend in each city."""
    return spend_reports.spend_quantiles(inputs.load_staged_addresses(spark, data_dir))


def approx_raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw address table in a single pass, which helps detect duplicate loads."""
    return profile_text_columns(_read_raw_addresses(spark, data_dir))


def unmatched_address_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why addresses are tagged OTHER and how much spend each reason accounts for."""
    return tagging.unmatched_address_reasons(
        _read_raw_addresses(spark, data_dir), inputs.cities(spark, data_dir)
    )


def lenient_spend_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spend by city, with a lenient fallback match for unmatched addresses."""
    return tagging.lenient_spend_by_city(
        _read_raw_addresses(spark, data_dir), inputs.cities(spark, data_dir)
    )


def ambiguous_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses that match multiple cities."""
    return tagging.find_ambiguous_addresses(
        _read_raw_addresses(spark, data_dir), inputs.cities(spark, data_dir)
    )


def missing_city_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent place names in unmatched addresses that are missing from the city list."""
    return tagging.find_missing_city_candidates(
        _read_raw_addresses(spark, data_dir), inputs.cities(spark, data_dir)
    )


def misspelled_city_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match misspelled place names in unmatched addresses against the city list."""
    return tagging.misspelled_city_matches(
        _read_raw_addresses(spark, data_dir), inputs.cities(spark, data_dir)
    )


def city_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the city list for duplicate, unused and shadowed names."""
    return tagging.city_list_audit(
        _read_raw_addresses(spark, data_dir),
        spend.stage_cities(read_table(spark, data_dir, RAW_CITIES)),
    )


def _read_raw_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RAW_ADDRESSES)


def _landed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_files")


def _create_spend_project(spark: SparkSession, data_dir: str) -> SpendProject:
    return SpendProject(
        spark, inputs.create_input_namespace(spark, data_dir, RAW_ADDRESSES, RAW_CITIES)
    )
