"""Job market analytics from crawled pages: employers, locations, skill demand and search coverage."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from townsift.functions.text import fill_null_label, greatest_match, upper_text, words
from townsift.functions.times import utc_day, utc_week
from townsift.operators.cover import greedy_cover
from townsift.operators.extract import JOB_CARDS, job_cards
from townsift.operators.filters import drop_nulls
from townsift.operators.lookup import Dictionary
from townsift.operators.ordering import top_per_group
from townsift.operators.similarity import find_similar_sets
from townsift.operators.skew import salted_join
from townsift.operators.summaries import distinct_sketch
from townsift.plans.catalog import get_latest_postings, search_jobs, sightings
from townsift.plans.spend import spend_by_city, stage_addresses
from townsift.sources.scratch import materialize


def top_employers_by_location(pages: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top employers per location by job count, with their share of that location's jobs."""
    jobs = get_latest_postings(pages, "company", "location").where(
        (F.col("company") != "") & (F.col("location") != "")
    )
    counts = materialize(
        jobs.groupBy("location", "company").agg(F.count("*").alias("jobs"))
    )
    totals = counts.groupBy("location").agg(F.sum("jobs").alias("total"))
    top_employers = top_per_group(
        counts, "location", [F.desc("jobs"), "company"], top_n
    ).join(totals, "location")
    return top_employers.select(
        "location",
        "position",
        "company",
        "jobs",
        (F.col("jobs") / F.col("total")).alias("share"),
    )


def title_word_demand(pages: DataFrame) -> DataFrame:
    """Return the weekly count and share of newly seen jobs with each word in their title."""
    jobs = drop_nulls(get_latest_postings(pages, "title"), "title")
    # Append a null sentinel to each job's words so the same aggregation also yields the weekly total.
    words_with_sentinel = F.array_append(
        F.array_distinct(words(F.col("title"))), F.lit(None).cast("string")
    )
    mentions = jobs.select(
        utc_week(F.col("first_seen")).alias("week"),
        F.explode(words_with_sentinel).alias("word"),
    )
    counts = materialize(
        mentions.groupBy("week", "word").agg(F.count("*").alias("jobs"))
    )
    totals = counts.where(F.col("word").isNull()).select(
        "week", F.col("jobs").alias("total")
    )
    demand = salted_join(drop_nulls(counts, "word"), totals, "week")
    return demand.select(
        "week", "word", "jobs", (F.col("jobs") / F.col("total")).alias("share")
    )


def extract_place(location: Column) -> Column:
    """Return the location text before the first comma, trimmed and uppercased."""
    return F.trim(upper_text(F.substring_index(location, ",", 1)))


def with_city(jobs: DataFrame, cities: Dictionary) -> DataFrame:
    """Add ``city`` by looking up the place name from ``location`` in ``cities``, defaulting to OTHER."""
    place = extract_place(F.col("location"))
    jobs = cities.with_members(
        jobs, F.when(place != "", F.array(place)).otherwise(F.array()), "city"
    )
    return jobs.withColumn("city", fill_null_label(greatest_match(F.col("city"))))


def hiring_and_spend_by_city(
    pages: DataFrame, raw_addresses: DataFrame, cities: Dictionary
) -> DataFrame:
    """Join company spend with job and employer counts by city. Unmatched locations are grouped under OTHER."""
    jobs = with_city(get_latest_postings(pages, "company", "location"), cities)
    hiring = jobs.groupBy("city").agg(
        F.count("*").alias("jobs"), F.count_distinct("company").alias("employers")
    )
    spend = spend_by_city(stage_addresses(raw_addresses, cities))
    return spend.join(hiring, "city", "full").fillna(
        0, ["addresses", "jobs", "employers"]
    )


def daily_job_sketches(pages: DataFrame) -> DataFrame:
    """Return the card count and a mergeable HyperLogLog ``sketch`` of job ids per location and UTC day."""
    cards = drop_nulls(sightings(pages, "location"), "location")
    return cards.groupBy("location", utc_day(F.col("fetched_at")).alias("day")).agg(
        F.count("*").alias("sightings"),
        distinct_sketch(F.col("job_id")).alias("sketch"),
    )


def estimate_active_postings(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct jobs per day and over a trailing window of ``days`` days, using only the daily sketches."""
    trailing_window = (
        Window.partitionBy("location")
        .orderBy(F.unix_date("day"))
        .rangeBetween(1 - days, 0)
    )
    return sketches.select(
        "location",
        "day",
        "sightings",
        F.hll_sketch_estimate("sketch").alias("jobs_day"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(trailing_window)).alias(
            "jobs_period"
        ),
    )


def find_frequent_employers(pages: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return companies that account for at least ``min_share`` of the cards with a non-empty company.

    Partial aggregation runs before the shuffle, so exact counts are cheap relative to reading the pages.
    """
    cards = job_cards(
        pages.select("page_id", "html"), layout=JOB_CARDS.only("company"), key="page_id"
    )
    counts = materialize(
        cards.where(F.col("company") != "")
        .groupBy("company")
        .agg(F.count("*").alias("cards"))
    )
    return counts.where(
        F.col("cards") >= min_share * counts.agg(F.sum("cards")).scalar()
    )


def select_covering_searches(pages: DataFrame, max_searches: int = 20) -> DataFrame:
    """Greedily select up to ``max_searches`` searches to maximize job coverage."""
    selected_searches = greedy_cover(
        search_jobs(pages), "search_id", "job_id", max_searches
    )
    return selected_searches.withColumnsRenamed(
        {"added": "new_jobs", "covered": "covered_jobs"}
    )


def find_similar_searches(
    pages: DataFrame, threshold: float = 0.7, min_jobs: int = 5
) -> DataFrame:
    """Find pairs of searches that return largely the same jobs, so that one of the two can be dropped."""
    pairs = find_similar_sets(
        search_jobs(pages), "search_id", "job_id", threshold, min_jobs
    )
    return pairs.toDF("search_a", "search_b", "similarity")
