"""Spend reports: breakdowns by location and company, and raw-to-mart reconciliation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townsift.functions.amounts import TOTAL_TYPE, to_amount
from townsift.functions.text import OTHER, clean_name
from townsift.operators.filters import drop_nulls
from townsift.operators.lookup import Dictionary
from townsift.operators.ordering import (
    BlockedSequences,
    last_non_null,
    running_sum,
    top_per_group,
)
from townsift.operators.summaries import decimal_quantiles
from townsift.plans.spend import COUNTRY_HEADINGS, spend_by_city, spend_totals
from townsift.sources.tables import create_local_table

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def spend_reconciliation(raw_df: DataFrame, cities: Dictionary) -> DataFrame:
    """Compute row count, null amount count and total spend for six stages in a single pass over the raw table."""
    parsed = cities.tag(raw_df, F.col("address"), "city").withColumn(
        "total_spend", to_amount(F.col("total_spend"))
    )
    groups = parsed.groupBy(
        F.col("address").isNotNull().alias("staged"), "city", "total_spend"
    ).agg(*spend_totals())
    is_staged = F.col("staged")
    is_other = F.col("city") == OTHER
    row_count = F.col("addresses")

    def aggregate_stage(name: str, condition: Column, weight: Column) -> Column:
        return F.struct(
            F.lit(name).alias("stage"),
            F.coalesce(F.sum(F.when(condition, weight)), F.lit(0)).alias("row_count"),
            F.coalesce(
                F.sum(F.when(condition & F.col("sum").isNull(), weight)), F.lit(0)
            ).alias("null_amounts"),
            F.coalesce(
                F.sum(F.when(condition, F.col("sum"))), F.lit(0).cast(TOTAL_TYPE)
            ).alias("total"),
        )

    stages = F.array(
        aggregate_stage("raw", F.lit(True), row_count),
        aggregate_stage("no_address", ~is_staged, row_count),
        aggregate_stage("staged", is_staged, row_count),
        aggregate_stage("tagged", is_staged & ~is_other, row_count),
        aggregate_stage("other", is_staged & is_other, row_count),
        aggregate_stage("mart", is_staged, F.lit(1)),
    )
    return groups.agg(stages.alias("stages")).select(F.inline("stages"))


def map_cities_to_countries(city_records: DataFrame) -> DataFrame:
    """Map each city to the country heading it is listed under, or AMBIGUOUS if the headings conflict."""
    is_heading = F.col("city").isin(*COUNTRY_HEADINGS)
    forward_filled = BlockedSequences.sort(
        drop_nulls(city_records, "city"), "file_name", ["record_no"]
    ).with_measures(country=last_non_null(F.when(is_heading, F.col("city"))))
    city_countries = drop_nulls(forward_filled.rows.where(~is_heading), "country")
    country = F.when(F.min("country") == F.max("country"), F.min("country")).otherwise(
        "AMBIGUOUS"
    )
    return city_countries.groupBy(clean_name(F.col("city")).alias("city")).agg(
        country.alias("country")
    )


def spend_by_country(staged_df: DataFrame, city_records: DataFrame) -> DataFrame:
    """Roll up spend to city, country and grand total levels."""
    city_totals = (
        spend_by_city(staged_df)
        .join(map_cities_to_countries(city_records), "city", "left")
        .fillna("UNKNOWN", "country")
    )
    # A rollup of empty input has no grand total. This row guarantees one; its other levels are dropped below.
    placeholder = create_local_table(staged_df.sparkSession, [(0,)], "addresses bigint")
    level = (
        F.when(F.grouping("country") == 1, "total")
        .when(F.grouping("city") == 1, "country")
        .otherwise("city")
    )
    rolled_up = (
        city_totals.unionByName(placeholder, allowMissingColumns=True)
        .rollup("country", "city")
        .agg(
            level.alias("level"),
            F.sum("addresses").alias("addresses"),
            F.sum("sum").alias("sum"),
        )
    )
    is_report_row = (F.col("level") == "total") | F.col("country").isNotNull()
    return rolled_up.where(is_report_row).select(
        "level", "country", "city", "addresses", "sum"
    )


def top_companies_per_city(staged_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the companies with the highest total spend in each city."""
    non_null_df = drop_nulls(staged_df, "company_id", "total_spend")
    totals = non_null_df.groupBy("city", "company_id").agg(
        F.sum("total_spend").alias("spend")
    )
    top_companies = top_per_group(
        totals, "city", [F.desc("spend"), "company_id"], limit
    )
    return top_companies.select("city", "position", "company_id", "spend")


def spend_concentration(raw_df: DataFrame) -> DataFrame:
    """Rank companies with positive spend, highest first, with the running total and cumulative share."""
    totals = (
        drop_nulls(raw_df, "address", "company_id")
        .groupBy("company_id")
        .agg(F.sum(to_amount(F.col("total_spend"))).alias("spend"))
        .where(F.col("spend") > 0)
    )
    ordered = BlockedSequences.sort(
        totals.withColumn("all", F.lit(True)), "all", [F.desc("spend"), "company_id"]
    )
    grand_total = ordered.rows.agg(F.sum("spend").cast("double")).scalar()
    ranked = ordered.with_measures(
        position=running_sum(F.lit(1)), running_spend=running_sum(F.col("spend"))
    )
    share = F.col("running_spend").cast("double") / grand_total
    return ranked.rows.select(
        "company_id", "position", "spend", "running_spend", share.alias("running_share")
    )


def spend_quantiles(staged_df: DataFrame) -> DataFrame:
    """Count the ``amounts`` in each city and compute their approximate median and upper percentiles."""
    return decimal_quantiles(
        staged_df, "city", "total_spend", QUANTILES
    ).withColumnRenamed("count", "amounts")
