"""Entity resolution that maps company name variants to a canonical employer.

Spellings with the same words share a normalized name (``form``). A name seen only in manual entries may also be
a typo of another. Two names share a blocking key only if they are one edit apart, so only the most frequent
name per key is needed: the work is linear, no pairwise comparison is required, and no typo is missed.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townsift.operators.filters import drop_nulls
from townsift.operators.skew import salted_join, repartition_for_fan_out
from townsift.sources.scratch import materialize

# Legal entity suffixes that are stripped during normalization.
LEGAL_SUFFIXES = ("ltd", "limited", "plc", "inc")
# The correct name is assumed to have at least this many times as many cards as a typo, even a recurring one.
MIN_FREQUENCY_RATIO = 2

# Matches any single character in a blocking key. Never occurs in a normalized name.
_WILDCARD = "?"


def resolve_employers(site_cards: DataFrame, manual_cards: DataFrame) -> DataFrame:
    """Return one row per spelling of ``company``, with its canonical ``employer`` and its count of ``cards``.

    Both inputs need ``company`` and ``location``. The manually entered ``manual_cards`` also need a
    ``card_id`` for deduplication.

    A normalized name that never appears on the site is treated as a typo of any name that has at least twice
    its cards, shares a town with it, and is one insertion, deletion, substitution or transposition away. It maps
    to the candidate with the most cards, and corrections are transitive. The employer is the most frequent
    spelling of the corrected name. Ties go to the lexicographically smallest value, and a name without words
    has a null employer.
    """
    counts = materialize(_count_cards(site_cards, manual_cards, "company", "town"))
    spellings = _aggregate_spellings(counts)
    normalized_names = materialize(_aggregate_normalized_names(spellings))
    corrections = _resolve_correction_chains(
        materialize(
            _find_misspellings(normalized_names, counts.where(F.col("town") != ""))
        )
    )
    corrected = salted_join(spellings, corrections, "form", "left").withColumn(
        "form", F.coalesce("meant", "form")
    )
    resolved = salted_join(
        corrected, normalized_names.select("form", "employer"), "form", "left"
    )
    return resolved.select("company", "employer", "cards")


def resolve_listed_employers(
    site_cards: DataFrame, manual_cards: DataFrame
) -> DataFrame:
    """Resolve ``employer`` for each ``company`` in ``site_cards`` only. These names need no typo correction."""
    spellings = _aggregate_spellings(_count_cards(site_cards, manual_cards, "company"))
    employers = _aggregate_normalized_names(spellings).select("form", "employer")
    return salted_join(spellings.where("listed"), employers, "form", "left").select(
        "company", "employer"
    )


def normalize_company_name(company: Column) -> Column:
    """Return a name's lowercase words with "&" expanded and legal suffixes removed, or null if none remain."""
    words = F.regexp_extract_all(
        F.replace(F.lower(company), F.lit("&"), F.lit(" and ")),
        F.lit(r"[\p{L}0-9]+"),
        0,
    )
    suffix_pattern = rf"(?:(?:\A| )(?:{'|'.join(LEGAL_SUFFIXES)}))++\z"
    return F.nullif(
        F.regexp_replace(F.array_join(words, " "), suffix_pattern, ""), F.lit("")
    )


def _count_cards(
    site_cards: DataFrame, manual_cards: DataFrame, *keys: str
) -> DataFrame:
    town = F.trim(F.lower(F.substring_index("location", ",", 1))).alias("town")
    deduplicated = manual_cards.select("card_id", "company", "location").distinct()
    site_rows, manual_rows = (
        df.select("company", town, F.lit(df is site_cards).alias("listed"))
        for df in (site_cards, deduplicated)
    )
    with_company = drop_nulls(site_rows.union(manual_rows), "company")
    return with_company.groupBy(*keys).agg(
        F.count("*").alias("cards"), F.max("listed").alias("listed")
    )


def _card_aggregates() -> list[Column]:
    return [F.sum("cards").alias("cards"), F.max("listed").alias("listed")]


def _most_frequent(column: str) -> Column:
    return F.min_by(column, F.struct(-F.col("cards"), column))


def _aggregate_spellings(counts: DataFrame) -> DataFrame:
    return materialize(
        counts.groupBy("company")
        .agg(*_card_aggregates())
        .withColumn("form", normalize_company_name(F.col("company")))
    )


def _aggregate_normalized_names(spellings: DataFrame) -> DataFrame:
    return (
        drop_nulls(spellings, "form")
        .groupBy("form")
        .agg(_most_frequent("company").alias("employer"), *_card_aggregates())
    )


def _find_misspellings(
    normalized_names: DataFrame, company_towns: DataFrame
) -> DataFrame:
    """Map each misspelled normalized name (``form``) to its correction (``meant``)."""
    name = F.col("form")
    name_length = F.length("form")
    towns = materialize(
        company_towns.select(
            normalize_company_name(F.col("company")).alias("form"), "town"
        ).distinct()
    )
    names_by_town = repartition_for_fan_out(
        salted_join(towns, normalized_names.drop("employer"), "form"), "form", "town"
    )

    def explode_blocking_keys(variants_fn: Callable[[Column], list[Column]]) -> Column:
        def hash_variants(pos: Column) -> Column:
            return F.array(
                *(F.xxhash64("town", variant) for variant in variants_fn(pos))
            )

        return F.explode(
            F.flatten(F.transform(F.sequence(F.lit(1), name_length + 1), hash_variants))
        ).alias("key")

    def build_index_variants(pos: Column) -> list[Column]:
        """Return the name with a wildcard at ``pos``, or unchanged if ``pos`` is past its end."""
        return [
            F.when(
                pos <= name_length, F.overlay(name, F.lit(_WILDCARD), pos, 1)
            ).otherwise(name)
        ]

    def build_probe_variants(pos: Column) -> list[Column]:
        """Return the variants that undo a substitution, deletion, insertion or transposition at ``pos``."""
        edits = [
            (F.lit(_WILDCARD), 1),
            (F.lit(_WILDCARD), 0),
            (F.lit(""), 1),
            (F.reverse(F.substr(name, pos, F.lit(2))), 2),
        ]
        return [
            F.overlay(name, replacement, pos, length) for replacement, length in edits
        ]

    index = names_by_town.where(F.col("cards") >= MIN_FREQUENCY_RATIO).select(
        "form", "cards", explode_blocking_keys(build_index_variants)
    )
    index = index.groupBy("key").agg(
        _most_frequent("form").alias("meant"), F.max("cards").alias("cards")
    )
    probes = names_by_town.where(~F.col("listed")).select(
        "form",
        F.col("cards").alias("own_cards"),
        explode_blocking_keys(build_probe_variants),
    )
    # The edit distance check filters out hash collisions.
    is_match = (F.col("cards") >= MIN_FREQUENCY_RATIO * F.col("own_cards")) & (
        F.levenshtein("form", "meant", 2) >= 0
    )
    return (
        probes.join(index, "key")
        .where(is_match)
        .groupBy("form")
        .agg(_most_frequent("meant").alias("meant"))
    )


def _resolve_correction_chains(corrections: DataFrame) -> DataFrame:
    """Resolve corrections transitively. Card counts at least double per hop, and each iteration halves the chain."""
    while True:
        next_hops = materialize(
            salted_join(
                corrections, corrections.toDF("meant", "further"), "meant", "left"
            )
        )
        if drop_nulls(next_hops, "further").isEmpty():
            return corrections
        corrections = next_hops.select(
            "form", F.coalesce("further", "meant").alias("meant")
        )
