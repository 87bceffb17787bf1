"""Test search validation, URL building, pagination offsets and empty search reporting."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, table
from townsift.functions.urls import paged_url, search_url, build_simple_search_url
from townsift.operators.searches import (
    EmptySearchError,
    empty_searches,
    page_count,
    explode_page_offsets,
    validate_searches,
)
from townsift.sources.tables import create_local_table

BASE_QUERY = "keywords=Data+Engineer&location=Paris&distance=10&f_TPR=r604800"


@pytest.fixture
def search(spark):
    rows = [(1, " Data Engineer ", "Paris", "WEEK")]
    schema = "search_id bigint, title string, location string, time_posted string"
    return validate_searches(create_local_table(spark, rows, schema))


def test_missing_optional_columns_use_defaults(search):
    assert_rows(search, [(1, "Data Engineer", "Paris", 10, "WEEK", "ALL", True, "")])


def test_validation_reports_all_invalid_fields(spark):
    searches = [
        (1, "  ", "a", 0, None, None, []),
        (2, "a", "a", 100, "ALL", "REMOTE", None),
        (3, "", None, -1, "week", "ON-SITE", ["page"]),
        (4, "a", "a", 101, None, None, None),
    ]
    errors = [
        "",
        "",
        "title,location,distance,time_posted,remote_mode,extra_fields",
        "distance",
    ]
    validated_df = validate_searches(table(spark, "searches", searches))
    assert_rows(validated_df.select("search_id", "errors"), enumerate(errors, 1))


def test_validation_rejects_unknown_and_missing_columns(spark):
    searches = table(spark, "searches", [])
    with pytest.raises(ValueError, match="unknown search columns.*salary"):
        validate_searches(searches.withColumn("salary", F.lit(1)))
    with pytest.raises(ValueError, match="missing search columns.*title"):
        validate_searches(searches.drop("title"))


@pytest.mark.parametrize(
    ("overrides", "query"),
    [
        ({}, BASE_QUERY),
        (
            {
                "time_posted": "ALL",
                "title": "",
                "location": None,
                "remote_mode": "remote",
            },
            BASE_QUERY,
        ),
        (
            {"distance": 0, "remote_mode": "REMOTE"},
            BASE_QUERY.replace("=10", "=0") + "&f_WT=3",
        ),
        (
            {"title": " C++ *dév~"},
            BASE_QUERY.replace("Data+Engineer", "+C%2B%2B+%2Ad%C3%A9v~"),
        ),
    ],
)
def test_overrides_replace_but_never_clear_query_parameters(search, overrides, query):
    columns = {name: F.lit(value) for name, value in overrides.items()}
    urls = search.select(
        search_url("s", **columns), paged_url("p", F.lit(0), **columns)
    )
    assert_rows(urls, [(f"s?{query}", f"p?{query}&position=1&pageNum=0&start=0")])


def test_simple_search_url_always_includes_both_filters(search):
    expected = (
        "s?keywords=Data%20Engineer&location=Paris&distance=10&f_TPR=r604800&f_WT="
    )
    assert_rows(search.select(build_simple_search_url("s")), [(expected,)])


def test_page_offsets_are_less_than_offer_count(spark):
    counts = [None, 0, 1, 10, 11, 1024, 100_000, 100_001]
    offsets = explode_page_offsets(
        create_local_table(spark, zip(counts), "offers bigint"), "offers"
    )
    assert_rows(
        offsets,
        [(count, offset) for count in counts for offset in range(0, count or 0, 10)],
    )


def test_large_offer_count_is_fully_exploded_across_partitions(spark):
    offsets = explode_page_offsets(
        create_local_table(spark, [(50_000_000,)], "offers bigint"), "offers"
    )
    summary = offsets.withColumn("task", F.spark_partition_id()).agg(
        F.count("*"), F.max("start_offset"), F.count_distinct("task")
    )
    assert_rows(summary, [(5_000_000, 49_999_990, 8)])


def test_page_count_is_exact_for_max_bigint(spark):
    assert_rows(
        spark.range(1).select(page_count(F.lit(2**63 - 1))), [((2**63 + 8) // 10,)]
    )


def test_empty_searches_are_reported_with_or_without_url(search):
    description = 'title="Data Engineer", location="Paris", distance=10, time posted=r604800, remote mode='
    no_offers_df = search.withColumn("offers", F.lit(0))
    assert_rows(empty_searches(no_offers_df).select("description"), [(description,)])
    assert empty_searches(search.withColumn("offers", F.lit(3)), strict=True).isEmpty()
    with pytest.raises(EmptySearchError, match=f"{description}. URL: u"):
        empty_searches(no_offers_df.withColumn("url", F.lit("u")), strict=True)
