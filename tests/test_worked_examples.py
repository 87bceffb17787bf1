"""Test reports on small inputs with hand-computed results, validating both the reference SQL and the Spark jobs."""

from datetime import date
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.odd_tables import write_tables
from tests.support import assert_matches_sql, assert_rows, at, card, page
from townsift.operators import components
from townsift.plans import catalog, companies
from townsift.queries import all_queries

MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)
NEXT_MONDAY = date(2025, 3, 10)
COOK_CARD = card("1", "Head Cook, cook", "Acme", "York, North", "/1")
CODER_CARD = card("2", "C++ Cook", "acme", " york ", "")
NURSE = card("3", "Nurse", None, "Atlantis")

TABLES = {
    "raw_cities": [
        ("England",),
        ("York",),
        ("York*",),
        ("Ely",),
        ("Perth",),
        ("Bangor",),
        ("Hull",),
        (None,),
    ],
    "raw_addresses": [
        ("a", "1 ST,\nYORK,\nX", "10"),
        ("a", "1 ST,\nYORK,\nX", "10"),
        ("b", "2 ST,\nELY,\nYORK,\nX", "20"),
        ("c", "3 ST,\nPERTH,\nWICK,\nX", "50"),
        ("d", "4 ST,\nBANGOR,\nX", "many"),
        ("e", "5 st,\nYork,\nX", "7"),
        ("f", "YORK,\nX", "3"),
        ("g", "6 ST,\nYORK", "-4"),
        (None, "7 ST,\nWICK,\nX", "100"),
        ("h", " \n", None),
        ("i", None, "1000"),
    ],
    "landed_files": [
        (
            "cities_1.csv",
            "cities",
            at(),
            "Ely\nEngland\nYork*\n\nScotland\nPerth\nWick\nWales\nBangor\n",
        ),
        ("cities_2.csv", "cities", at(), "Northern Ireland\nBangor\nEngland\nYork\n"),
    ],
    "searches": [
        (1, "cook", "York", None, None, "REMOTE", None),
        (2, "cook", "York", None, None, "ONSITE", None),
        (3, "cook", "York", 101, None, "HYBRID", None),
    ],
    "search_pages": [
        (1, 1, 1, None, at(), at(), page(COOK_CARD, CODER_CARD, offers=25)),
        (1, 1, 1, None, at(), at(), page(COOK_CARD, CODER_CARD, offers=25)),
        (2, 1, 1, 0, at(hours=1), at(), page(COOK_CARD, card())),
        (3, 1, 1, 10, at(hours=2), at(), None),
        (4, 1, 2, 0, at(days=1), at(), page(CODER_CARD)),
        (5, 2, 3, None, at(days=1), at(), page(COOK_CARD, offers=10)),
        (6, 3, 4, None, at(days=7), at(), page(NURSE)),
    ],
}

EXPECTED = {
    "spend_by_country": [
        ("city", "England", "YORK", 3, 40),
        ("city", "Scotland", "PERTH", 1, 50),
        ("city", "AMBIGUOUS", "BANGOR", 1, None),
        ("city", "UNKNOWN", "OTHER", 5, 106),
        ("country", "England", None, 3, 40),
        ("country", "Scotland", None, 1, 50),
        ("country", "AMBIGUOUS", None, 1, None),
        ("country", "UNKNOWN", None, 5, 106),
        ("total", None, None, 10, 196),
    ],
    "spend_reconciliation": [
        ("raw", 11, 2, 1196),
        ("no_address", 1, 0, 1000),
        ("staged", 10, 2, 196),
        ("tagged", 5, 1, 90),
        ("other", 5, 1, 106),
        ("mart", 9, 2, 196),
    ],
    "spend_concentration": [
        ("c", 1, 50, 50, 0.5),
        ("a", 2, 20, 70, 0.7),
        ("b", 3, 20, 90, 0.9),
        ("e", 4, 7, 97, 0.97),
        ("f", 5, 3, 100, 1.0),
    ],
    "unmatched_address_reasons": [
        ("blank", 1, None),
        ("letter_case", 1, 7),
        ("first_line", 1, 3),
        ("no_comma", 1, -4),
        ("no_match", 1, 100),
    ],
    "city_list_audit": [
        ("YORK", 2, 3, 3),
        ("ELY", 1, 1, 0),
        ("PERTH", 1, 1, 1),
        ("BANGOR", 1, 1, 1),
        ("HULL", 1, 0, 0),
    ],
    "retag_after_city_update": [("PERTH", "WICK", 1, 50), ("OTHER", "WICK", 1, 100)],
    "crawl_completeness": [
        (1, 1, 25, 3, 2, 2),
        (1, 2, None, None, None, 1),
        (2, 3, 10, 1, 1, 1),
        (3, 4, 0, 0, 0, 1),
    ],
    "crawl_run_changes": [
        (1, 1, at(), 2, 2, 0),
        (1, 2, at(days=1), 1, 0, 1),
        (2, 3, at(days=1), 1, 1, 0),
        (3, 4, at(days=7), 1, 1, 0),
    ],
    "posting_work_modes": [
        ("1", 1, 0, 1, "MIXED"),
        ("2", 0, 0, 1, "REMOTE"),
        ("3", 0, 0, 0, "UNKNOWN"),
    ],
    "title_word_demand": [
        (MONDAY, "cook", 2, 1.0),
        (MONDAY, "head", 1, 0.5),
        (MONDAY, "c++", 1, 0.5),
        (NEXT_MONDAY, "nurse", 1, 1.0),
    ],
    "hiring_and_spend_by_city": [
        ("YORK", 3, 40, 2, 2),
        ("PERTH", 1, 50, 0, 0),
        ("BANGOR", 1, None, 0, 0),
        ("OTHER", 5, 106, 1, 0),
    ],
    "card_field_coverage": [
        (MONDAY, 3, 1, 4, 1, 1, 1, 1, 1),
        (TUESDAY, 2, 0, 2, 0, 0, 0, 0, 0),
        (NEXT_MONDAY, 1, 0, 1, 0, 0, 1, 0, 1),
    ],
}


@pytest.fixture(scope="module")
def example_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("example"), TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, example_dir, name):
    assert_rows(all_queries()[name](spark, str(example_dir)), EXPECTED[name])


@pytest.mark.parametrize(
    ("name", "module"),
    [("linked_company_groups", companies), ("repost_families", catalog)],
)
def test_connected_components_match_sql_when_fully_distributed(
    spark, odd_dir, monkeypatch, name, module
):
    monkeypatch.setattr(
        module, "connected_groups", partial(components.connected_groups, finish_below=0)
    )
    assert_matches_sql(all_queries()[name](spark, str(odd_dir)), odd_dir, name)


@pytest.mark.parametrize("name", ["validate_searches", "probe_searches"])
def test_searches_file_with_unknown_column_is_rejected(spark, tmp_path, name):
    searches = {
        "search_id": [1],
        "title": ["cook"],
        "location": ["York"],
        "salary": [1],
    }
    pq.write_table(pa.table(searches), write_tables(tmp_path, {}) / "searches.parquet")
    with pytest.raises(ValueError, match="unknown search columns.*salary"):
        all_queries()[name](spark, str(tmp_path))


def test_searches_file_without_optional_columns_uses_defaults(spark, tmp_path):
    pq.write_table(
        pa.table({"search_id": [1], "title": ["cook"], "location": ["York"]}),
        tmp_path / "searches.parquet",
    )
    validated_df = all_queries()["validate_searches"](spark, str(tmp_path))
    assert_rows(validated_df, [(1, "cook", "York", 10, "ALL", "ALL", True, "")])
