"""Run job searches against stored postings without sending requests to the site."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townsift.functions.text import words
from townsift.functions.times import MICROS_PER_SECOND, SECONDS_PER_DAY
from townsift.functions.urls import NO_FILTER
from townsift.operators.ordering import top_per_group
from townsift.operators.searches import valid_searches
from townsift.operators.skew import fan_out_join, salted_join
from townsift.plans.catalog import WORK_MODES, get_latest_postings, posting_work_modes
from townsift.plans.market import extract_place
from townsift.sources.scratch import materialize

RECENCY_DAYS = {"DAY": 1, "WEEK": 7, "MONTH": 30}


def search_stored_postings(
    searches: DataFrame, pages: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top-ranked jobs for each valid search as ``(search_id, position, job_id, score)``.

    A job must match the search's location, at least one title word and all filters. Age is relative to the
    latest stored page, and work modes are inferred from earlier searches. Words are weighted by inverse
    document frequency (IDF), and ties go to the newer job. Identical queries are deduplicated, then
    evaluated with a join on place and word.
    """
    query = F.struct(
        _title_words(),
        extract_place(F.col("location")).alias("place"),
        "time_posted",
        "remote_mode",
    )
    queries = (
        valid_searches(searches)
        .select("search_id", query.alias("ask"))
        .where(F.col("ask.place") != "")
    )
    queries = materialize(queries.withColumn("ask_id", F.md5(F.to_json("ask"))))
    query_terms = materialize(
        queries.select("ask_id", "ask.*")
        .distinct()
        .withColumn("word", F.explode("words"))
        .drop("words")
    )

    def with_join_key(df: DataFrame) -> DataFrame:
        return df.withColumn("key", F.concat_ws(",", "place", "word")).drop(
            "place", "word"
        )

    max_age_days = F.coalesce(
        *(
            F.when(F.col("time_posted") == name, days)
            for name, days in RECENCY_DAYS.items()
        )
    )
    is_recent = max_age_days.isNull() | (
        F.col("age") <= max_age_days * F.lit(SECONDS_PER_DAY * MICROS_PER_SECOND)
    )
    matches_mode = (F.col("remote_mode") == NO_FILTER) | F.array_contains(
        "modes", F.col("remote_mode")
    )
    hits = fan_out_join(
        with_join_key(query_terms),
        with_join_key(_build_inverted_index(searches, pages)),
        "key",
    ).where(is_recent & matches_mode)
    scored = hits.groupBy("ask_id", "job_id", "age").agg(
        F.round(F.sum("weight"), 6).alias("score")
    )
    top_jobs = top_per_group(
        scored, "ask_id", [F.desc("score"), "age", "job_id"], limit
    )
    return salted_join(queries.drop("ask"), top_jobs, "ask_id").select(
        "search_id", "position", "job_id", "score"
    )


def _title_words() -> Column:
    return F.sort_array(F.array_distinct(words(F.col("title")))).alias("words")


def _build_inverted_index(searches: DataFrame, pages: DataFrame) -> DataFrame:
    """Return one row per job and title word, with the word's IDF ``weight`` and the filterable columns."""
    modes = F.array_compact(
        F.array(
            *(
                F.when(F.col(f"{mode.lower()}_searches") > 0, mode)
                for mode in WORK_MODES
            )
        )
    )
    jobs = get_latest_postings(pages, "title", "location").join(
        posting_work_modes(pages, searches), "job_id"
    )
    (latest_fetch_micros,) = pages.agg(F.unix_micros(F.max("fetched_at"))).first()
    age = (F.lit(latest_fetch_micros or 0) - F.unix_micros("first_seen")).alias("age")
    place = extract_place(F.col("location")).alias("place")
    jobs = materialize(
        jobs.select("job_id", _title_words(), place, age, modes.alias("modes"))
    )
    entries = jobs.withColumn("word", F.explode("words")).drop("words")
    idf_weights = entries.groupBy("word").agg(
        F.ln(1 + jobs.count() / F.count("*")).alias("weight")
    )
    return materialize(
        salted_join(entries.where(F.col("place") != ""), idf_weights, "word")
    )
