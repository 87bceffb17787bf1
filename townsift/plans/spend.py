"""Spend models: staged cities, staged addresses, the mart and their data quality checks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townsift.functions.amounts import amount_problem, to_amount
from townsift.functions.text import clean_name, upper_text
from townsift.operators.filters import drop_nulls, exclude_values
from townsift.operators.lookup import Dictionary
from townsift.operators.ordering import with_row_number
from townsift.operators.quality import NOT_NULL, UNIQUE, Check

# Section headings that group a city list by country.
COUNTRY_HEADINGS = ("England", "Scotland", "Wales", "Northern Ireland")

STAGED_ADDRESSES = "stage_addresses"
MART = "spend_mart"
CHECKS = (
    Check(STAGED_ADDRESSES, "company_id", UNIQUE),
    Check(STAGED_ADDRESSES, "company_id", NOT_NULL),
    Check(STAGED_ADDRESSES, "address", NOT_NULL),
    Check(STAGED_ADDRESSES, "total_spend", NOT_NULL),
    Check(MART, "city", NOT_NULL),
    Check(MART, "sum", NOT_NULL),
)


def stage_cities(
    raw_df: DataFrame, excluded: Sequence[str] = COUNTRY_HEADINGS, column: str = "city"
) -> DataFrame:
    """Clean a list of place names, keeping duplicates. Headings are filtered out before cleaning."""
    names = exclude_values(drop_nulls(raw_df, column), column, excluded)
    return names.select(clean_name(F.col(column)).alias(column))


def build_city_dictionary(raw_cities: DataFrame) -> Dictionary:
    """Build the lookup dictionary of staged cities used for tagging."""
    return Dictionary(stage_cities(raw_cities), "city")


def stage_addresses(
    raw_df: DataFrame, cities: Dictionary, strict: bool = False
) -> DataFrame:
    """Drop null addresses, tag each row with its ``city``, uppercase the address and parse the spend.

    The lookup runs on the raw address, so a city that is not in uppercase is tagged OTHER. Malformed
    spend becomes null, or fails the job if ``strict``. Other columns are preserved.
    """
    tagged = cities.tag(drop_nulls(raw_df, "address"), F.col("address"), "city")
    return tagged.withColumns(
        {
            "address": upper_text(F.col("address")),
            "total_spend": to_amount(F.col("total_spend"), strict=strict),
        }
    )


def find_malformed_spend_rows(raw_df: DataFrame) -> DataFrame:
    """Return the rows that would fail a strict build, each with its ``reason``."""
    validated = drop_nulls(raw_df, "address").withColumn(
        "reason", amount_problem(F.col("total_spend"))
    )
    return drop_nulls(validated, "reason")


def spend_totals() -> list[Column]:
    """Return the aggregates shared by spend reports: row count (``addresses``) and total spend (``sum``)."""
    return [F.count("*").alias("addresses"), F.sum("total_spend").alias("sum")]


def spend_by_city(staged_df: DataFrame) -> DataFrame:
    """Aggregate spend by city."""
    return staged_df.groupBy("city").agg(*spend_totals())


def spend_by_city_amount(staged_df: DataFrame) -> DataFrame:
    """Aggregate spend by ``city`` and ``total_spend``, the grain of the mart."""
    return staged_df.groupBy("city", "total_spend").agg(*spend_totals())


def order_by_spend(totals: DataFrame) -> DataFrame:
    """Assign row numbers by ``total_spend`` (descending, nulls first), then drop that column."""
    numbered = with_row_number(
        totals.select("city", "total_spend", "sum"),
        [F.desc_nulls_first("total_spend"), "city"],
    )
    return numbered.drop("total_spend")


def spend_mart(
    raw_addresses: DataFrame, raw_cities: DataFrame, strict: bool = False
) -> DataFrame:
    """Build the mart ``(position, city, sum)`` from the two raw tables."""
    return order_by_spend(
        spend_by_city_amount(
            stage_addresses(raw_addresses, build_city_dictionary(raw_cities), strict)
        )
    )
