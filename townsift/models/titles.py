"""Unsupervised clustering of job titles into families.

Distinct titles are grouped by a derived key, which avoids pairwise comparisons.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townsift.functions.text import words
from townsift.operators.skew import salted_join
from townsift.sources.scratch import materialize

# Title words that indicate seniority rather than role.
SENIORITY_WORDS = (
    "trainee",
    "graduate",
    "junior",
    "jr",
    "senior",
    "sr",
    "lead",
    "principal",
    "i",
    "ii",
    "iii",
    "iv",
)

_PART_SEPARATOR_PATTERN = r"[,()\[\]<>|]|\s[-/–—]\s"


def cluster_titles(postings: DataFrame, min_variants: int = 3) -> DataFrame:
    """Return one row per distinct ``title``, with its ``jobs``, its ``family`` and the family's title and job counts.

    Each title is split on commas, brackets or dashes into a head and modifiers (``asides``), with seniority
    words removed. A role is a suffix of any number of words shared by at least ``min_variants`` distinct heads.
    Each title gets the longest role matching its head, falling back to the head itself. A modifier that occurs
    with at least ``min_variants`` distinct occupations, such as "part time", is generic and is ignored. Any
    other modifier qualifies the role, so "Engineer, Civil" is in the family "civil engineer".
    """
    titles = (
        postings.where(F.col("title") != "")
        .groupBy("title")
        .agg(F.count_distinct("job_id").alias("jobs"))
    )
    titles = materialize(titles.withColumns(_split_title(F.col("title"))))
    with_roles = salted_join(
        titles,
        _extract_roles(titles.select("head").distinct(), min_variants),
        "head",
        "left",
    )
    with_qualifiers = with_roles.join(
        _extract_qualifiers(titles, min_variants), "title", "left"
    )
    family = F.concat_ws(" ", "qualifiers", F.coalesce("role", "head"))
    clustered = materialize(
        with_qualifiers.select("title", "jobs", family.alias("family"))
    )
    family_sizes = clustered.groupBy("family").agg(
        F.count("*").alias("family_titles"), F.sum("jobs").alias("family_jobs")
    )
    return salted_join(clustered, family_sizes, "family").select(
        "title", "jobs", "family", "family_titles", "family_jobs"
    )


def _split_title(title: Column) -> dict[str, Column]:
    """Split a title into lowercase parts without seniority words. If no words remain, the whole title is the head."""

    def remove_seniority_words(part: Column) -> Column:
        return F.array_join(
            F.filter(words(part), lambda word: ~word.isin(*SENIORITY_WORDS)), " "
        )

    parts = F.array_remove(
        F.transform(F.split(title, _PART_SEPARATOR_PATTERN), remove_seniority_words), ""
    )
    head = F.coalesce(
        F.get(parts, 0), F.nullif(F.array_join(words(title), " "), F.lit("")), title
    )
    return {"head": head, "asides": F.slice(parts, 2, F.size(parts))}


def _extract_roles(heads: DataFrame, min_variants: int) -> DataFrame:
    """Find each head's longest suffix shared by at least ``min_variants`` heads, shuffling hashes instead of text."""
    lengths = F.sequence(F.lit(1), F.size(F.split("head", " ")))
    suffix = F.expr("substring_index(head, ' ', -length)")
    hashed = heads.withColumn("digest", F.md5("head"))
    suffixes = hashed.withColumn("length", F.explode(lengths)).select(
        "digest", "length", F.md5(suffix).alias("ending")
    )
    suffixes = materialize(suffixes)
    shared_suffixes = (
        suffixes.groupBy("ending").count().where(F.col("count") >= min_variants)
    )
    max_lengths = (
        salted_join(suffixes, shared_suffixes, "ending")
        .groupBy("digest")
        .agg(F.max("length").alias("length"))
    )
    return hashed.join(max_lengths, "digest").select("head", suffix.alias("role"))


def _extract_qualifiers(titles: DataFrame, min_variants: int) -> DataFrame:
    """Collect each title's non-generic modifiers. The last word of the head is used as its occupation."""
    occupation = F.substring_index("head", " ", -1).alias("occupation")
    modifiers = titles.select("title", occupation, F.explode("asides").alias("aside"))
    specific_modifiers = (
        modifiers.groupBy("aside")
        .agg(F.count_distinct("occupation").alias("uses"))
        .where(F.col("uses") < min_variants)
    )
    qualifiers = F.sort_array(F.collect_set("aside")).alias("qualifiers")
    return (
        salted_join(modifiers, specific_modifiers, "aside")
        .groupBy("title")
        .agg(qualifiers)
    )
