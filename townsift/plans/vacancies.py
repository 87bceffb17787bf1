"""Vacancy analytics over stored postings: survival analysis, pay benchmarks and the hiring mart."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from townsift.functions.text import tokenize_words
from townsift.functions.times import utc_day, utc_week
from townsift.models.employers import resolve_listed_employers
from townsift.operators.extract import JOB_CARDS, job_cards
from townsift.operators.filters import drop_nulls
from townsift.operators.lookup import Dictionary
from townsift.operators.ordering import BlockedSequences, running_sum
from townsift.operators.quality import (
    NOT_NULL,
    UNIQUE,
    Check,
    all_passed,
    quality_report,
)
from townsift.operators.skew import salted_join
from townsift.plans.catalog import (
    DESCRIPTION_FIELDS,
    get_families_from_cards,
    get_latest_postings_from_cards,
    sightings,
)
from townsift.plans.crawl_health import RUN_KEYS, crawl_completeness
from townsift.plans.details import UNLABELLED, parse_detail_fields
from townsift.plans.market import with_city
from townsift.plans.project import CheckResults
from townsift.sources import warehouse
from townsift.sources.scratch import materialize

UNKNOWN, UNSTATED = "UNKNOWN", "unstated"
PERIODS_PER_YEAR = {"hour": 2080, "day": 260, "week": 52, "month": 12, "year": 1}
QUARTILES = {"p25": 0.25, "median": 0.5, "p75": 0.75}

POSTINGS = "postings"
HIRING_MART = "fct_hiring"
POSTING_REPORT = "posting_report"
POSTING_CHECKS = (
    Check(POSTINGS, "job_id", UNIQUE),
    *(Check(POSTINGS, column, NOT_NULL) for column in ("job_id", "title", "company")),
)


def posting_survival(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of jobs still advertised after ``days``, per category.

    A job is closed once a search that returned it is fully recrawled without it. Any other job is only
    known to have lasted until it was last seen, so it counts as ``censored``.
    """
    complete_runs = crawl_completeness(pages).where(
        (F.col("offers") > 0) & (F.col("missing_pages") == 0)
    )
    run_starts = (
        pages.groupBy(*RUN_KEYS)
        .agg(F.min("fetched_at").alias("started"))
        .join(complete_runs, RUN_KEYS, "left_semi")
    )
    latest_runs = run_starts.groupBy("search_id").agg(
        F.max("started").alias("rechecked")
    )
    observations = sightings(pages, once=False).groupBy("job_id", "search_id")
    observations = materialize(
        observations.agg(
            F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last")
        )
    )
    jobs = salted_join(observations, latest_runs, "search_id", "left").groupBy("job_id")
    jobs = jobs.agg(
        F.datediff(utc_day(F.max("last")), utc_day(F.min("first"))).alias("days"),
        F.coalesce(F.max("rechecked") > F.max("last"), F.lit(False)).alias("gone"),
    )
    labelled = jobs.join(labels, "job_id", "left").fillna(UNLABELLED, "category")
    event_counts = labelled.groupBy("category", "days").agg(
        F.count_if("gone").alias("closed"), F.count_if(~F.col("gone")).alias("censored")
    )
    # After aggregation there is one row per category and day, so the window partitions are small.
    category_window = Window.partitionBy("category")
    at_risk = F.sum(F.col("closed") + F.col("censored")).over(
        category_window.orderBy(F.desc("days"))
    )
    risk_table = event_counts.select(
        "category", "days", at_risk.alias("at_risk"), "closed", "censored"
    )
    conditional_survival = 1 - F.col("closed") / F.col("at_risk")
    return risk_table.withColumn(
        "survival",
        F.product(conditional_survival).over(category_window.orderBy("days")),
    )


def parse_yearly_pay(pay_text: Column) -> Column:
    """Parse pay text into a ``currency`` and yearly ``amount`` (the midpoint for a range), or null if ambiguous."""
    text = F.regexp_replace(F.lower(pay_text), r"(?<=[0-9]),(?=[0-9])", "")
    numbers = F.regexp_extract_all(text, F.lit(r"[0-9]+(?:\.[0-9]+)?k?"), 0)
    amounts = F.transform(
        numbers,
        lambda number: F.replace(number, F.lit("k"), F.lit("e3")).cast("double"),
    )
    currencies = F.array_distinct(F.regexp_extract_all(text, F.lit("[£€$]"), 0))
    period_matches = (
        F.when(F.array_contains(tokenize_words(text), period), factor)
        for period, factor in PERIODS_PER_YEAR.items()
    )
    factors = F.array_compact(F.array(*period_matches))
    midpoint = (F.array_min(amounts) + F.array_max(amounts)) / 2
    is_valid = (
        F.size(amounts).isin(1, 2) & (F.size(currencies) == 1) & (F.size(factors) == 1)
    )
    return F.when(
        is_valid,
        F.struct(
            F.get(currencies, 0).alias("currency"),
            (midpoint * F.get(factors, 0)).alias("amount"),
        ),
    )


def parse_fields_with_pay(job_pages: DataFrame) -> DataFrame:
    """Parse each job's detail fields, with the result of :func:`parse_yearly_pay` as ``pay``."""
    return parse_detail_fields(job_pages, with_pay=True).withColumn(
        "pay", parse_yearly_pay(F.col("pay"))
    )


def compute_pay_benchmarks(job_pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute exact quartiles of advertised yearly pay by category, seniority and currency."""
    seniority = F.coalesce("seniority", F.lit(UNSTATED)).alias("seniority")
    jobs = materialize(
        parse_fields_with_pay(job_pages).select("job_id", seniority, "pay")
    )
    jobs = (
        drop_nulls(jobs, "pay")
        .join(labels, "job_id", "left")
        .fillna(UNLABELLED, "category")
    )
    amount_counts = jobs.groupBy(
        F.struct("category", "seniority", "pay.currency").alias("group"), "pay.amount"
    ).count()
    ordered = BlockedSequences.sort(amount_counts, "group", ["amount"])
    totals = ordered.rows.groupBy("group").agg(F.sum("count").alias("jobs"))
    ranked = salted_join(
        ordered.with_measures(so_far=running_sum(F.col("count"))).rows, totals, "group"
    )

    def interpolate_quantile(probability: float) -> Column:
        rank = (F.col("jobs") - 1) * probability
        lower, upper = (
            F.min(F.when(F.col("so_far") > round_fn(rank), F.col("amount")))
            for round_fn in (F.floor, F.ceil)
        )
        return lower + (upper - lower) * (rank - F.floor(rank))

    quartiles = (
        interpolate_quantile(probability).alias(name)
        for name, probability in QUARTILES.items()
    )
    return (
        ranked.groupBy("group", "jobs")
        .agg(*quartiles)
        .select("group.*", "jobs", *QUARTILES)
    )


def build_hiring_mart(
    pages: DataFrame,
    job_pages: DataFrame,
    manual_cards: DataFrame,
    cities: Dictionary,
    namespace: str,
) -> tuple[DataFrame, CheckResults]:
    """Publish the cleaned postings (one row per job), the derived mart of new vacancies and a data quality report.

    A vacancy is a group of reposts, attributed to the week, employer, city and contract type of its earliest
    job. Manually entered cards also influence the canonical employer name. Each table is replaced
    atomically. Failed checks do not block publishing the mart.
    """
    layout = JOB_CARDS.only("id", *DESCRIPTION_FIELDS)
    all_cards = materialize(
        job_cards(
            pages.select("page_id", "fetched_at", "html"), layout=layout, key="page_id"
        )
    )
    cards = drop_nulls(all_cards, "id").withColumnRenamed("id", "job_id")
    jobs = with_city(get_latest_postings_from_cards(cards, *DESCRIPTION_FIELDS), cities)
    jobs = materialize(
        jobs.join(
            get_families_from_cards(cards).select(
                "job_id", F.col("family_id").alias("vacancy_id")
            ),
            "job_id",
        )
    )
    jobs = salted_join(
        jobs, resolve_listed_employers(all_cards, manual_cards), "company", "left"
    )
    details = parse_detail_fields(job_pages).drop("fetched_at", "title")
    postings = warehouse.publish_table(
        jobs.join(details, "job_id", "left"), namespace, POSTINGS
    )

    dimensions = ("employer", "city", "contract_type")
    vacancies = postings.groupBy("vacancy_id").agg(
        F.min(F.struct("first_seen", "job_id", *dimensions)).alias("first"),
        F.count("*").alias("postings"),
    )
    dimension_columns = (
        F.coalesce(f"first.{name}", F.lit(UNKNOWN)).alias(name) for name in dimensions
    )
    weekly = vacancies.groupBy(
        utc_week(F.col("first.first_seen")).alias("week"), *dimension_columns
    )
    counts = weekly.agg(
        F.count("*").alias("vacancies"), F.sum("postings").alias("postings")
    )
    mart = warehouse.publish_table(counts, namespace, HIRING_MART)
    report = warehouse.publish_table(
        quality_report({POSTINGS: postings}, POSTING_CHECKS), namespace, POSTING_REPORT
    )
    return mart, CheckResults(report, all_passed(report))
