"""Test the spend pipeline against a hand-calculated example, including its load, failure and restart guarantees."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_rows,
    at,
    with_injected_failure,
    table,
)
from townsift.operators.quality import NOT_NULL, UNIQUE, Check
from townsift.plans import spend
from townsift.plans.companies import CompanyRegister
from townsift.plans.incremental_mart import IncrementalMart
from townsift.plans.project import RAW_ADDRESSES, RAW_CITIES, SpendProject
from townsift.plans.source_files import parse_address_files, parse_city_files
from townsift.queries import inputs
from townsift.sources.csv_files import CsvLoadResult
from townsift.sources.tables import read_table

CITIES = [
    "England",
    "Bath",
    "York*",
    "Leeds*",
    "London*",
    "Londonderry",
    None,
    "Bangor",
    "Bangor",
    "Wales*",
]
ADDRESSES = [
    ("1", "1 High St,\nLONDON,\nE1", "100"),
    ("2", "2 High St,\nLONDON,\nE2", "100.00"),
    ("3", "3 High St,\nLONDON,\nE3", "150.50"),
    ("4", "4 Quay,\nLONDONDERRY,\nBT1", "70"),
    ("5", "5 Mill Rd,\nLeeds,\nLS1", "60"),
    ("6", "YORK,\nYO1", "50"),
    ("7", "7 Mill Rd,\nYORK", "50"),
    ("8", "Unit 8,\nBATH,\nYORK,\nLEEDS,\nX1", "40"),
    ("9", "9 Pier,\nBANGOR,\nLL1", "30"),
    ("10", None, "not checked without an address"),
    ("11", "11 Row,\nBATH,\nBA2", None),
    ("11", "12 Row,\n LEEDS,\nLS2", "20"),
]
EXPECTED_MART = [
    (1, "BATH", None),
    (2, "LONDON", Decimal("150.50")),
    (3, "LONDON", 200),
    (4, "LONDONDERRY", 70),
    (5, "OTHER", 60),
    (6, "OTHER", 100),
    (7, "YORK", 40),
    (8, "BANGOR", 30),
    (9, "OTHER", 20),
]


@pytest.fixture
def project(spark, namespace):
    project = SpendProject(spark, namespace)
    project.load_rows(RAW_ADDRESSES, table(spark, RAW_ADDRESSES, ADDRESSES))
    project.load_rows(RAW_CITIES, table(spark, RAW_CITIES, zip(CITIES)))
    return project


def landed(spark, kind, *contents):
    return table(
        spark,
        "landed_files",
        [(f"{kind}_{n}.csv", kind, at(), text) for n, text in enumerate(contents)],
    )


def test_mart_has_one_row_per_city_and_amount_ordered_by_amount(project):
    assert_rows(project.run(strict=True), EXPECTED_MART)


def test_city_totals_have_one_row_per_city(project):
    totals = {
        "BATH": None,
        "LONDON": Decimal("350.5"),
        "OTHER": 180,
        "LONDONDERRY": 70,
        "YORK": 40,
        "BANGOR": 30,
    }
    assert_rows(spend.spend_by_city(project.stage()).drop("addresses"), totals.items())


def test_all_quality_checks_run_and_report_pass_or_fail(project):
    project.run()
    results = project.test()
    failed_checks = results.report.where("NOT passed").select(
        "column_name", "check_name", "failures"
    )
    assert not results.passed and results.report.count() == 6
    assert_rows(
        failed_checks,
        [("company_id", UNIQUE, 1), ("total_spend", NOT_NULL, 1), ("sum", NOT_NULL, 1)],
    )
    assert project.test(
        [
            Check(spend.MART, "position", UNIQUE),
            Check(spend.STAGED_ADDRESSES, "city", NOT_NULL),
        ]
    ).passed


def test_staging_views_reflect_subsequent_loads(spark, project):
    project.run()
    city_query = (
        f"SELECT city FROM {project.namespace}.stg_addresses WHERE company_id = '12'"
    )
    for load_count in (1, 2):
        project.load(
            addresses=parse_address_files(
                landed(spark, "addresses", 'h\n12,"1 Fen,\nELY,",5\n')
            )
        )
        assert_rows(spark.sql(city_query), [("OTHER",)] * load_count)
    project.load(cities=parse_city_files(landed(spark, "cities", "E_y*\n")))
    assert_rows(spark.sql(city_query), [("E_Y",)] * 2)
    assert spark.table(f"{project.namespace}.stg_cities").count() == 9


def test_staging_views_reflect_external_appends_to_raw_table(spark, namespace):
    project = SpendProject(spark, namespace)
    table(spark, RAW_CITIES, [("Bath",)]).write.saveAsTable(f"{namespace}.{RAW_CITIES}")
    project.publish_cities()
    for expected_count in (2, 3, 4):
        spark.sql(f"INSERT INTO {namespace}.{RAW_CITIES} VALUES ('Ely')")
        assert spark.table(f"{namespace}.stg_cities").count() == expected_count


def test_strict_run_fails_on_malformed_amount_and_preserves_existing_mart(
    spark, project
):
    project.run()
    project.load(
        addresses=parse_address_files(
            landed(spark, "addresses", "h\n13,somewhere,£5\n")
        )
    )
    with pytest.raises(Exception, match="not a usable amount: '£5'"):
        project.run(strict=True)
    assert_rows(project.table(spend.MART), EXPECTED_MART)
    assert_rows(project.quarantine(), [("13", "somewhere", "£5", "malformed")])


def test_interrupted_load_resumes_idempotently(spark, project):
    addresses = parse_address_files(
        landed(spark, "addresses", "h\n13,a,1\n", "h\n14,a,1\n15,a\n")
    )
    cities = parse_city_files(landed(spark, "cities", "Ely\n", '"Ely'))
    with pytest.raises(Exception, match="on purpose"):
        project.load(
            addresses,
            CsvLoadResult(with_injected_failure(cities.records), cities.rejected),
            load_id="tuesday",
        )
    for _ in range(2):
        rejected = project.load(addresses, cities, load_id="tuesday")
        assert_rows(
            rejected,
            [
                ("addresses_1.csv", "wrong_field_count"),
                ("cities_1.csv", "unclosed_quote"),
            ],
        )
    assert project.table(RAW_ADDRESSES).count() == len(ADDRESSES) + 1
    assert project.table(RAW_CITIES).count() == len(CITIES) + 1


def make_overlapping_batches(spark, data_dir):
    """Split the landed files into three batches, latest first, each overlapping the previous one."""
    files = read_table(spark, str(data_dir), "landed_files")
    time_ranges = [
        (at(days=6), at(days=9)),
        (at(days=1), at(days=7)),
        (at(days=-1), at(days=2)),
    ]
    return [
        files.where(F.col("landed_at").between(*time_range))
        for time_range in time_ranges
    ]


def test_company_register_merges_are_order_independent_and_idempotent(
    spark, odd_dir, tmp_path
):
    register = CompanyRegister(spark, str(tmp_path))
    raw_df = read_table(spark, str(odd_dir), RAW_ADDRESSES)
    for batch in make_overlapping_batches(spark, odd_dir):
        register.merge_files(parse_address_files(batch, "landed_at").records)
        register.merge_raw(raw_df)
    assert_matches_sql(register.read(), odd_dir, "upsert_company_addresses")
    parsed_df = parse_address_files(
        read_table(spark, str(odd_dir), "landed_files")
    ).records
    null_id_count = sum(
        df.where("company_id IS NULL").count() for df in (raw_df, parsed_df)
    )
    assert (
        register.rows_without_id().agg(F.sum("copies")).first()[0] == null_id_count > 0
    )


def test_incremental_mart_matches_full_rebuild_across_restarts(
    spark, odd_dir, tmp_path
):
    cities = inputs.cities(spark, str(odd_dir))
    for batch in make_overlapping_batches(spark, odd_dir):
        mart = IncrementalMart(spark, str(tmp_path), cities)
        mart.start(read_table(spark, str(odd_dir), RAW_ADDRESSES))
        mart.add_files(batch)
    mart.start(with_injected_failure(read_table(spark, str(odd_dir), RAW_ADDRESSES)))
    assert_matches_sql(mart.read(), odd_dir, "incremental_spend_mart")
    files = read_table(spark, str(odd_dir), "landed_files").where("kind = 'addresses'")
    assert_rows(mart.applied_files(), files.select("file_name"))
