"""Test column functions against hand-computed results and Python's built-in string handling."""

import sys
from datetime import date
from decimal import Decimal
from urllib.parse import quote_plus

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests import support
from tests.support import at
from townsift.functions import text, urls
from townsift.functions.amounts import amount_problem, to_amount
from townsift.functions.times import utc_day, utc_week
from townsift.sources.tables import create_local_table

AMOUNTS = {
    "100": "100",
    " \t12.56\r\n": "12.56",
    "+.5": "0.5",
    "12.": "12",
    "2.5E+2": "250",
    "1.e2": "100",
    "0.0000005": "0.000001",
    "-0.0000005": "-0.000001",
    "0.00000049": "0",
    "5e-7": "0.000001",
    "0e999": "0",
    "1e-999999999": "0",
    "1e-99999999999999999999": "0",
    "0" * 60 + "7." + "3" * 60: "7.333333",
    "9999999999999999999999.9999994": "9999999999999999999999.999999",
}
TOO_LARGE = [
    "9999999999999999999999.9999995",
    "-1e22",
    "1e30",
    "1e2147483647",
    "1e99999999999",
    "9" * 60,
]
MALFORMED = [
    "",
    " ",
    ".",
    "e5",
    "1e",
    "NaN",
    "Infinity",
    "1,000",
    "£5",
    "40d",
    "0x10",
    "1 2",
    "\xa01",
    "١٢",
    "1\x00",
]
CHARACTERS = st.characters(codec="utf-8") | st.sampled_from(
    text.WHITE_SPACE + "*~%7E+\u200b"
)


def apply_column_function(spark, function, values, data_type="string"):
    df = create_local_table(spark, zip(values), f"value {data_type}")
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_to_amount_parses_exact_decimals_and_returns_null_for_invalid_input(
    spark, ansi
):
    with support.settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert apply_column_function(spark, to_amount, AMOUNTS) == list(
            map(Decimal, AMOUNTS.values())
        )
        assert set(
            apply_column_function(spark, to_amount, [*TOO_LARGE, *MALFORMED, None])
        ) == {None}


def test_amount_problem_distinguishes_overflow_from_malformed_input(spark):
    assert set(apply_column_function(spark, amount_problem, [*AMOUNTS, None])) == {None}
    assert set(apply_column_function(spark, amount_problem, TOO_LARGE)) == {"too_large"}
    assert set(apply_column_function(spark, amount_problem, MALFORMED)) == {"malformed"}


def test_strict_to_amount_rejects_malformed_input_but_allows_null(spark):
    assert apply_column_function(
        spark, lambda value: to_amount(value, 5, 1, strict=True), ["1.25", None]
    ) == [Decimal("1.3"), None]
    with pytest.raises(PySparkException, match="not a usable amount: '1,000'"):
        apply_column_function(
            spark, lambda value: to_amount(value, strict=True), ["1,000"]
        )


def test_clean_name_trims_only_spaces(spark):
    names = [" yo*rk *", "Bath\t", "Ely\xa0", "*", "Straße", None]
    assert apply_column_function(spark, text.clean_name, names) == [
        "YORK",
        "BATH\t",
        "ELY\xa0",
        "",
        "STRASSE",
        None,
    ]


def test_digits_to_int_concatenates_all_digits(spark):
    counts = [
        "1,000+",
        "1.5K",
        "007",
        "many",
        "",
        "٣",
        str(2**63 - 1),
        str(2**63),
        None,
    ]
    assert apply_column_function(spark, text.digits_to_int, counts) == [
        1000,
        15,
        7,
        None,
        None,
        None,
        2**63 - 1,
        None,
        None,
    ]


def test_urn_id_extracts_fourth_segment(spark):
    urns = ["a:b:c:1", "a:b:c:1:paid", "a:b:c:", "a:b:1", None]
    assert apply_column_function(spark, text.urn_id, urns) == ["1", "1", "", None, None]


def test_tokenization_preserves_accents_and_programming_language_symbols(spark):
    assert apply_column_function(spark, text.words, ["C++/C# Développeur (2nd)_x"]) == [
        ["c++", "c#", "développeur", "2nd", "x"]
    ]


def test_whitespace_constant_matches_python_isspace():
    assert text.WHITE_SPACE == "".join(
        filter(str.isspace, map(chr, range(sys.maxunicode + 1)))
    )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(CHARACTERS), min_size=20))
def test_strip_text_and_form_encode_match_python(spark, values):
    assert apply_column_function(spark, text.strip_text, values) == [
        value.strip() for value in values
    ]
    assert apply_column_function(spark, urls.form_encode, values) == list(
        map(quote_plus, values)
    )


def test_work_mode_codes_differ_by_url_format(spark):
    modes = ["ALL", "ONSITE", "ON-SITE", "HYBRID", "REMOTE", "remote", None]
    assert apply_column_function(spark, urls.work_mode_code, modes) == [
        "",
        "1",
        None,
        "2",
        "3",
        None,
        None,
    ]
    simple_codes = apply_column_function(
        spark,
        lambda mode: urls.work_mode_code(mode, urls.SIMPLE_WORK_MODE_CODES),
        modes,
    )
    assert simple_codes == ["", None, "1", "3", "2", None, None]


def test_url_host_and_endpoint_split_on_slashes(spark):
    input_urls = [
        "https://A.example.com/more?x=/y",
        "https://a.example.com",
        "a/b",
        "x//h/p/q",
        "",
    ]
    assert apply_column_function(spark, urls.url_host, input_urls) == [
        "A.example.com",
        "a.example.com",
        "",
        "h",
        "",
    ]
    assert apply_column_function(spark, urls.url_endpoint, input_urls) == [
        "more",
        "",
        "",
        "p",
        "",
    ]


def test_split_offset_requires_unsigned_integer_without_leading_zeros(spark):
    paged_urls = [
        "u?start=0",
        "u?start=120",
        "u?start=010",
        "u?start=-10",
        "u?start=",
        "u/12",
    ]
    assert apply_column_function(
        spark, lambda url: urls.split_offset(url)[1], paged_urls
    ) == [0, 120, None, None, None, None]
    assert (
        apply_column_function(
            spark, lambda url: urls.split_offset(url)[0], paged_urls[:2]
        )
        == ["u?start="] * 2
    )


def test_day_and_week_truncation_use_utc(spark):
    timestamps = [
        at(microseconds=-1),
        at(),
        at(days=6, hours=23),
        at(days=-21000, hours=1),
    ]
    assert apply_column_function(spark, utc_day, timestamps, "timestamp") == [
        ts.date() for ts in timestamps
    ]
    assert apply_column_function(spark, utc_week, timestamps[:3], "timestamp") == [
        date(2025, 2, 24),
        date(2025, 3, 3),
        date(2025, 3, 3),
    ]
