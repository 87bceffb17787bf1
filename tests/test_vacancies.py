"""Tests for advert parsing, pay, survival, stored search and the hiring mart against hand-computed results."""

from datetime import date
from math import log

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, at, card, with_injected_failure, page, table
from townsift.plans.details import (
    TERM_PATTERNS,
    parse_detail_fields,
    posting_requirements,
)
from townsift.plans.spend import build_city_dictionary
from townsift.plans.stored_search import search_stored_postings
from townsift.plans.vacancies import (
    HIRING_MART,
    build_hiring_mart,
    compute_pay_benchmarks,
    posting_survival,
    parse_yearly_pay,
)
from townsift.sources.tables import create_local_table
from townsift.sources.warehouse import scan_table


def create_adverts_df(spark, *jobs_and_html):
    return table(
        spark,
        "advert_pages",
        [(n, job_id, at(), html) for n, (job_id, html) in enumerate(jobs_and_html)],
    )


def described(text, before="", after=""):
    return f'{before}<div class="description"><p>{text}</p></div>{after}'


def assert_terms(spark, cases):
    """Assert that parsing each HTML page yields exactly the expected terms."""
    fields_df = parse_detail_fields(create_adverts_df(spark, *zip(cases, cases)))
    assert_rows(
        fields_df.select("job_id", *TERM_PATTERNS),
        [(html, *map(terms.get, TERM_PATTERNS)) for html, terms in cases.items()],
    )


def test_term_extraction_ignores_navigation_negations_and_incidental_mentions(spark):
    html = described(
        "The post is not temporary but Permanent. We have traded for 40 years. You will coach junior staff.</p>"
        "<ul><li>Hours: full‑time</li><li>5–7 years&#39; experience</li><li>You join at senior\xa0level.</li></ul>",
        before='<ul class="nav"><li>Part-time jobs</li><li>Internship finder</li></ul><h2>Cook</h2>',
    )
    assert_terms(
        spark,
        {
            html: dict(
                seniority="senior",
                contract_type="permanent",
                hours="full time",
                min_years=5,
            )
        },
    )


def test_term_extraction_uses_only_first_description(spark):
    teaser = '<div class="description-teaser"><p>Temporary staff wanted, part time.</p></div>'
    cases = {
        described("No freelance offers, please. This is a lead role."): {
            "seniority": "lead"
        },
        described("Offered as fixed-term; permanent posts are listed apart."): {
            "contract_type": "fixed term"
        },
        described("You will lead work.", before=teaser): {},
        described("Terms: internship", after=described("A freelance senior role.")): {
            "contract_type": "internship"
        },
        '<h2>Cook (part time)</h2><div class="summary"><li>Contract: Freelance</li></div>': {},
        "<p>This permanent posting has been withdrawn.</p>": {},
    }
    assert_terms(spark, cases)


def test_term_precedence_and_pattern_edge_cases(spark):
    cases = {
        described("A senior role.", before="<h2>Not a junior: LEAD trainee</h2>"): {
            "seniority": "lead"
        },
        described("</p><li>part time</li><p>full time"): {"hours": "part time"},
        described("We say no</p><p>Freelance, full</p><p>time"): {
            "contract_type": "freelance"
        },
        described("Casino temporary work, a 12month contract"): {
            "contract_type": "temporary",
            "contract_months": 12,
        },
        described("100 years of trade, not a 6 month contract, 02 to 10 year in"): {
            "min_years": 2
        },
        described("Permanenté, impermanent, 3 years ago"): {},
    }
    assert_terms(spark, cases)


def test_detail_fields_come_from_latest_non_empty_page(spark):
    fetches = [
        ("1", "<h2>Old</h2>"),
        ("1", described(" New ", "<h2></h2>")),
        ("1", ""),
        ("2", None),
        ("3", "<h2>C"),
    ]
    details_df = table(
        spark,
        "detail_pages",
        [("1", at(), "<h2>Plain</h2>"), ("3", at(days=1), "<h1>Please sign in</h1>")],
    )
    fields_df = parse_detail_fields(
        create_adverts_df(spark, *fetches).unionByName(
            details_df, allowMissingColumns=True
        )
    )
    assert_rows(
        fields_df.drop(*TERM_PATTERNS),
        [("1", at(), "", "New"), ("3", at(days=1), None, None)],
    )


def test_withdrawal_replaces_advert_but_failed_fetch_does_not(spark):
    later_pages = {
        "1": "",
        "2": "<h1>Please sign in</h1>",
        "3": "<p>This job is no longer available.</p>",
    }
    pages_df = create_adverts_df(
        spark,
        *((job_id, "<h4>Acme</h4>") for job_id in later_pages),
        *later_pages.items(),
        ("4", ""),
    )
    expected = [
        ("1", "Acme", False),
        ("2", "Acme", False),
        ("3", None, True),
        ("4", None, False),
    ]
    assert_rows(
        posting_requirements(pages_df).select("job_id", "employer", "withdrawn"),
        expected,
    )


def test_pay_parsing_requires_unambiguous_amount_currency_and_period(spark):
    valid = {
        "£1,200.50 a Month": ("£", 14_406),
        "47.5K-52.5k €/year": ("€", 50_000),
        "$10 an hour": ("$", 20_800),
    }
    invalid = [
        "£5 or $6 a day",
        "£1, £2 or £3 a day",
        "£9 hourly",
        "£9 a day or week",
        "9 a week",
        "£ a year",
        None,
    ]
    texts_df = create_local_table(spark, zip([*valid, *invalid]), "text string")
    assert_rows(
        texts_df.withColumn("pay", parse_yearly_pay(F.col("text"))),
        (valid | dict.fromkeys(invalid)).items(),
    )


def test_quartiles_are_interpolated_over_distinct_jobs(spark, as_if_large):
    pages = [
        (str(n), f'<span class="pay">£{pay} a year</span>')
        for n, pay in enumerate([10, 10, 30, 70])
    ]
    pages.append(("9", '<h2>Senior Cook</h2><span class="pay">€2 a week</span>'))
    result_df = compute_pay_benchmarks(
        create_adverts_df(spark, *pages, *pages),
        table(spark, "job_labels", [("9", "food")]),
    )
    assert_rows(
        result_df,
        [
            ("unlabelled", "unstated", "£", 4, 10, 20, 40),
            ("food", "senior", "€", 1, 104, 104, 104),
        ],
    )


def test_only_a_later_complete_crawl_closes_a_job(spark):
    runs = {0: ("abcd", 4), 2: ("bcd", 3), 5: ("cd", 2), 6: ("d", 11)}
    pages = [
        (
            2 * day + (offset is None),
            1,
            day,
            offset,
            at(days=day),
            at(),
            page(*map(card, job_ids), offers=offers),
        )
        for day, (job_ids, offers) in runs.items()
        for offset in (None, 0)
    ]
    result_df = posting_survival(
        table(spark, "search_pages", pages), table(spark, "job_labels", [])
    )
    assert_rows(
        result_df.drop("category"),
        [(0, 4, 1, 0, 0.75), (2, 3, 1, 0, 0.5), (5, 2, 0, 1, 0.5), (6, 1, 0, 1, 0.5)],
    )


def test_rare_words_rank_first_and_filters_apply(spark):
    old_html = page(
        card("a", "Head Cook", location="York"), card("c", "Cook", location="Ely")
    )
    new_html = page(card("b", "Cook", location=" york, N"))
    pages = [
        (1, 3, 1, None, at(), at(), old_html),
        (2, 9, 2, None, at(days=2), at(), new_html),
    ]
    filters_by_id = {
        1: (None, None),
        2: ("DAY", None),
        3: (None, "REMOTE"),
        4: ("never", None),
    }
    searches = [
        (n, "cook HEAD cook", "York", None, *filters, None)
        for n, filters in filters_by_id.items()
    ]
    result_df = search_stored_postings(
        table(spark, "searches", searches), table(spark, "search_pages", pages)
    )
    one_word_score = round(log(2), 6)
    two_word_score = round(log(2) + log(4), 6)
    assert_rows(
        result_df,
        [
            (1, 1, "a", two_word_score),
            (1, 2, "b", one_word_score),
            (2, 1, "b", one_word_score),
            (3, 1, "a", two_word_score),
        ],
    )


def test_mart_attributes_reposts_to_original_job_and_survives_failed_run(
    spark, namespace
):
    original_html = page(
        card("1", "Cook", "Acme", "York"),
        card("3", "Nurse", "ACME Ltd", "York, N"),
        card("4"),
    )
    repost_html = page(card("2", "Cook", "Acme", "York"))
    pages = [
        (1, 1, 1, None, at(), at(), original_html),
        (2, 1, 2, None, at(days=9), at(), repost_html),
    ]
    pages = table(spark, "search_pages", pages * 2)
    cities = build_city_dictionary(table(spark, "raw_cities", [("York",)]))
    job_pages_df = create_adverts_df(
        spark, *zip("123", map(described, ["Permanent", "Freelance", "Permanent"]))
    )
    feed_cards_df = table(
        spark, "feed_cards", [(1, "ACME Ltd", None), (2, "ACME Ltd", None)]
    )
    monday = date(2025, 3, 3)
    expected = [
        (monday, "ACME Ltd", "YORK", "permanent", 2, 3),
        (monday, "UNKNOWN", "OTHER", "UNKNOWN", 1, 1),
    ]

    mart_df, checks = build_hiring_mart(
        pages, job_pages_df, feed_cards_df, cities, namespace
    )
    assert_rows(mart_df, expected)
    assert_rows(
        checks.report.where("not passed").select("column_name", "failures"),
        [("title", 1), ("company", 1)],
    )
    with pytest.raises(Exception, match="on purpose"):
        build_hiring_mart(
            with_injected_failure(pages), job_pages_df, feed_cards_df, cities, namespace
        )
    assert_rows(scan_table(spark, namespace, HIRING_MART), expected)
