"""City tagging diagnostics: match coverage and the impact of updating the city list or relaxing the matching rule."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townsift.functions.amounts import to_amount
from townsift.functions.text import OTHER, greatest_match, line_starts, strip_padding
from townsift.operators.filters import drop_nulls
from townsift.operators.fuzzy import match_nearest_names
from townsift.operators.lookup import Dictionary
from townsift.operators.ordering import top_rows
from townsift.plans.spend import spend_totals, stage_addresses
from townsift.sources.scratch import materialize


def unmatched_address_reasons(raw_df: DataFrame, cities: Dictionary) -> DataFrame:
    """Group OTHER addresses by the first relaxed rule that would have matched a city."""
    address = F.col("address")
    address_variants = {
        "letter_case": address,
        "first_line": F.concat(F.lit("\n"), address),
        "no_comma": F.concat(F.lit("\n"), address, F.lit(",")),
    }
    untagged = _get_untagged_addresses(raw_df, cities)
    reason = F.when(address.rlike(r"\A[ \t\r\n]*+\z"), "blank")
    for rule, variant in address_variants.items():
        untagged = cities.with_line_matches(untagged, variant, rule)
        reason = reason.when(F.size(rule) > 0, rule)
    return untagged.groupBy(reason.otherwise("no_match").alias("reason")).agg(
        *spend_totals()
    )


def lenient_spend_by_city(raw_df: DataFrame, cities: Dictionary) -> DataFrame:
    """Aggregate spend by city, with a fallback match for OTHER that ignores case, padding and line layout."""
    address_parts = F.array_remove(
        F.transform(F.split("address", r"[,\r\n]"), strip_padding), ""
    )
    fallback_terms = F.when(F.col("city") == OTHER, address_parts).otherwise(F.array())
    matched = cities.with_members(
        stage_addresses(raw_df, cities), fallback_terms, "found"
    )
    retagged = matched.select(
        F.coalesce(greatest_match(F.col("found")), "city").alias("city"),
        F.col("city").alias("before"),
        "total_spend",
    )
    totals = retagged.groupBy("city").agg(
        *spend_totals(), F.count_if(F.col("city") != F.col("before")).alias("recovered")
    )
    return totals.select("city", "addresses", "recovered", "sum")


def find_ambiguous_addresses(raw_df: DataFrame, cities: Dictionary) -> DataFrame:
    """Return the distinct addresses that match multiple cities, with all candidates and the selected city."""
    matched = cities.with_line_matches(
        drop_nulls(raw_df, "address").select("address"), F.col("address"), "found"
    )
    ambiguous = (
        matched.where(F.size("found") > 1)
        .groupBy("address", F.sort_array("found").alias("found"))
        .count()
    )
    return ambiguous.select(
        "address",
        F.size("found").alias("matches"),
        F.array_join("found", "|").alias("candidates"),
        greatest_match(F.col("found")).alias("city"),
        F.col("count").alias("n_records"),
    )


def city_list_audit(raw_df: DataFrame, staged_cities: DataFrame) -> DataFrame:
    """Count how often each name is ``listed``, ``matched`` by an address and ``chosen`` as its city."""
    addresses = drop_nulls(raw_df, "address").select("address")
    matched = Dictionary(staged_cities, "city").with_line_matches(
        addresses, F.col("address"), "found"
    )
    ranked = matched.select(
        F.posexplode(F.sort_array("found", asc=False)).alias("rank", "city")
    )
    usage = ranked.groupBy("city").agg(
        F.count("*").alias("matched"), F.count_if(F.col("rank") == 0).alias("chosen")
    )
    list_counts = staged_cities.groupBy("city").agg(F.count("*").alias("listed"))
    return list_counts.join(usage, "city", "left").fillna(0, ["matched", "chosen"])


def find_place_candidates(raw_df: DataFrame, cities: Dictionary) -> DataFrame:
    """Return the lines of untagged addresses that could be unlisted cities, with their spend totals."""
    candidate = F.col("candidate")
    lines = F.array_distinct(F.transform(line_starts(F.col("address")), strip_padding))
    candidates = _get_untagged_addresses(raw_df, cities).select(
        F.explode(lines).alias("candidate"), "total_spend"
    )
    totals = (
        candidates.where((candidate != "") & ~candidate.rlike("[0-9]"))
        .groupBy("candidate")
        .agg(*spend_totals())
    )
    return totals.join(cities.terms, candidate == F.col("term"), "left_anti")


def find_missing_city_candidates(
    raw_df: DataFrame, cities: Dictionary, limit: int = 100
) -> DataFrame:
    """Return the candidates that would tag the most addresses if added to the city list."""
    return top_rows(
        find_place_candidates(raw_df, cities), [F.desc("addresses"), "candidate"], limit
    )


def misspelled_city_matches(
    raw_df: DataFrame,
    cities: Dictionary,
    max_distance: int = 2,
    min_name_length: int = 6,
) -> DataFrame:
    """Fuzzy-match each candidate line to the nearest listed city. Skip short city names to avoid false positives."""
    candidates = materialize(
        find_place_candidates(raw_df, cities).select("candidate", "addresses")
    )
    city_names = cities.terms.where(F.length("term") >= min_name_length).toDF("city")
    matches = match_nearest_names(
        candidates, "candidate", city_names, "city", max_distance
    )
    return matches.select("candidate", "city", "distance", "addresses")


def retag_after_city_update(
    raw_df: DataFrame, old_cities: Dictionary, new_cities: Dictionary
) -> DataFrame:
    """Return the address count and spend reassigned between cities when the city list changes."""
    address = F.col("address")
    tagged = new_cities.tag(
        old_cities.tag(drop_nulls(raw_df, "address"), address, "old_city"),
        address,
        "new_city",
    )
    reassigned = tagged.where(F.col("old_city") != F.col("new_city"))
    parsed = reassigned.withColumn("total_spend", to_amount(F.col("total_spend")))
    return parsed.groupBy("old_city", "new_city").agg(*spend_totals())


def _get_untagged_addresses(raw_df: DataFrame, cities: Dictionary) -> DataFrame:
    return stage_addresses(raw_df, cities).where(F.col("city") == OTHER)
