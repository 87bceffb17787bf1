"""Test the physical plan properties that determine how the jobs scale."""

import re

import pytest

from tests.support import get_executed_plan
from townsift.operators.quality import NOT_NULL, UNIQUE, Check, quality_report
from townsift.queries import all_queries
from townsift.sources.tables import read_table


@pytest.fixture
def plan_of(spark, data_root):
    return lambda name: get_executed_plan(
        all_queries()[name](spark, str(data_root / "sf0.001"))
    )


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize(
    ("name", "scans", "exchanges"),
    [
        ("stage_addresses", 1, 0),
        ("search_urls", 1, 0),
        ("rejected_files", 2, 0),
        ("spend_by_city", 1, 1),
        ("lenient_spend_by_city", 1, 1),
    ],
)
def test_text_queries_avoid_joins_python_udfs_and_extra_shuffles(
    plan_of, name, scans, exchanges
):
    plan = plan_of(name)
    assert count_shuffles(plan) == exchanges and plan.count("FileScan") == scans
    assert not re.search("Join|Python|InArrow", plan)


@pytest.mark.parametrize(
    "name", ["job_cards", "offer_counts", "cards_per_page", "first_result_items"]
)
def test_pages_are_parsed_once_and_before_any_shuffle(plan_of, name):
    plan = plan_of(name)
    assert plan.count("MapInArrow") == 1 and count_shuffles(plan) == 1
    assert count_shuffles(plan[plan.index("MapInArrow") :]) == 0


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    assert "PushedFilters: [IsNull(start_offset)]" in plan_of("offer_counts")
    assert "EqualTo(kind,agents)" in plan_of("load_agent_lists")
    assert "ReadSchema: struct<address:string,total_spend:string>" in plan_of(
        "spend_by_city"
    )
    assert "body" not in plan_of("fetch_outcome_summary")


def test_top_n_applies_partial_window_group_limit_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial", plan_of("top_companies_per_city")
    )


@pytest.mark.parametrize(
    "name",
    [
        "publish_view",
        "misspelled_city_matches",
        "spend_concentration",
        "title_word_demand",
    ],
)
def test_queries_avoid_cartesian_and_nested_loop_joins(plan_of, as_if_large, name):
    assert not re.search("CartesianProduct|NestedLoop", plan_of(name))


def test_not_null_and_unique_checks_share_one_scan(spark, data_root):
    addresses = read_table(spark, str(data_root / "sf0.001"), "raw_addresses")
    checks = [
        Check("raw", "company_id", UNIQUE),
        *(Check("raw", column, NOT_NULL) for column in addresses.columns),
    ]
    assert (
        get_executed_plan(quality_report({"raw": addresses}, checks)).count("FileScan")
        == 1
    )
