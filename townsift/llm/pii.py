"""Replace personal data (PII) with synthetic values of the same kind, using only built-in Spark functions.

Entities are detected by format (:mod:`townsift.llm.entities`) or as names (:mod:`townsift.llm.names`). Each
gets one surrogate across the corpus (:mod:`townsift.llm.surrogates`), formatted to match each mention.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townsift.llm.entities import (
    build_entity_pattern,
    contains_entity_format,
    is_valid_entity,
    classify_mention,
)
from townsift.llm.names import (
    CAPITALISED,
    GIVEN_NAMES,
    GivenNames,
    extract_han_names,
    get_inflection_suffix,
    has_name_candidate,
    extract_person_names,
    stem,
)
from townsift.llm.rows import stored, unnest_rows
from townsift.llm.surrogates import ENTITY_KEY_COLUMNS, generate_surrogates
from townsift.operators.skew import salted_join
from townsift.sources.scratch import scratch_scope

_GROUPED_KINDS = ("card", "iban", "phone", "postcode", "ssn")
_CASE_INSENSITIVE_KINDS = ("email", "ipv6", "name")


def replace_personal_data(
    docs: DataFrame, key: str, given_names: GivenNames = GIVEN_NAMES
) -> DataFrame:
    """Replace the PII in ``text`` and add ``entity_kinds``, which lists the kind of each replacement in order.

    Detects names; street, e-mail and IP addresses; postcodes; secrets; and phone, card, bank account and social
    security numbers. Numbers keep their grouping and country. Card and account numbers match only with valid check
    digits, and their surrogates have valid ones too. Names keep their script, case, gender and Russian case ending.
    Given names are replaced from ``given_names`` until it is exhausted. Once a name is detected in a document,
    each of its words is replaced throughout that document.

    Each entity has one surrogate across the corpus, regardless of formatting. Surrogates are unique and never collide
    with a word retained in a modified text. The result is deterministic for a given ``key`` and corpus. Anyone with
    the key or a query plan can test guesses at the original values. Raises ``RuntimeError`` if a kind has more
    entities than available surrogates.

    Null, empty and PII-free texts are unchanged, and only texts with a candidate entity are shuffled. A very long
    text is loaded in full by a single task. Document ids are ignored, and duplicate rows get the same result.
    Empty input gives empty output. ``entity_kinds`` overwrites an existing column of the same name.
    """
    if not key:
        raise ValueError("the key must not be empty")
    text = F.col("row.text")
    nested = docs.select(F.struct("*").alias("row"))
    is_candidate = F.coalesce(
        contains_entity_format(text) | has_name_candidate(text), F.lit(False)
    )
    candidates = stored(
        nested.where(is_candidate).withColumn("number", F.monotonically_increasing_id())
    )
    # Chinese has no capitalisation or spaces, so add each document's detected names to its pattern as literals.
    pattern = F.concat_ws(
        "|", F.lit(build_entity_pattern(CAPITALISED)), extract_han_names(text)
    )
    mentions = F.regexp_extract_all(text, pattern, 0)

    with scratch_scope(keep_last=True):
        names = stored(
            extract_person_names(candidates.select("number", text), docs, given_names)
        )
        parsed = stored(
            _parse_mentions(
                candidates.select(
                    "number", F.posexplode(mentions).alias("place", "mention")
                )
            )
        )
        replacements = stored(_build_replacements(parsed, names, key, given_names))

    original_map = F.map_from_entries(
        F.transform(mentions, lambda mention, position: F.struct(position, mention))
    )
    replacement_map = F.map_from_arrays("replacements.place", "replacements.text")
    merged = F.sort_array(
        F.map_entries(
            F.map_zip_with(
                original_map,
                replacement_map,
                lambda _, original, replacement: F.coalesce(replacement, original),
            )
        )
    )
    rewritten = unnest_rows(
        candidates.join(replacements, "number", "left"),
        text=F.when(F.isnull("replacements"), text).otherwise(
            _interleave_strings(F.split(text, pattern), merged["value"])
        ),
        entity_kinds=F.coalesce(F.col("replacements.kind"), F.array()),
    )
    return rewritten.union(
        unnest_rows(
            nested.where(~is_candidate),
            text=text,
            entity_kinds=F.array().cast("array<string>"),
        )
    )


def _parse_mentions(mentions: DataFrame) -> DataFrame:
    """Split each mention into ``lead`` and ``body``, and add its ``kind`` and normalised ``value``."""
    classified = mentions.withColumn(
        "parts", classify_mention(F.col("mention"))
    ).select("*", "parts.*")
    kind = F.col("kind")
    body = F.substr("mention", F.length("lead") + 1)
    value = (
        F.when(kind.isin(*_GROUPED_KINDS), F.regexp_replace(body, r"\W", ""))
        .when(kind == "name", stem(body))
        .when(kind.isin(*_CASE_INSENSITIVE_KINDS), F.lower(body))
        .otherwise(body)
    )
    return classified.select(
        "number", "place", "kind", "lead", body.alias("body"), value.alias("value")
    )


def _build_replacements(
    mentions: DataFrame, names: DataFrame, key: str, given_names: GivenNames
) -> DataFrame:
    """Return the ``place``, ``kind`` and replacement ``text`` of each PII mention, grouped by document."""
    is_name = F.col("kind") == "name"
    format_matches = mentions.where(
        ~is_name & is_valid_entity(F.col("kind"), F.col("value"))
    )
    pii_mentions = stored(
        format_matches.unionByName(
            mentions.where(is_name).join(names, ["number", "value"], "left_semi")
        )
    )
    votes = names.groupBy("value", "role").agg(F.sum("weight").alias("weight"))
    roles = votes.groupBy(F.lit("name").alias("kind"), "value").agg(
        F.max(F.struct("weight", "role"))["role"]
    )
    entities = roles.toDF(*ENTITY_KEY_COLUMNS, "role").unionByName(
        format_matches.select(*ENTITY_KEY_COLUMNS).distinct(), allowMissingColumns=True
    )
    reserved_values = stored(mentions.select(*ENTITY_KEY_COLUMNS).distinct())
    surrogates = stored(
        generate_surrogates(stored(entities), reserved_values, key, given_names)
    )
    replacement = F.struct(
        "place", "kind", F.concat("lead", _format_surrogate()).alias("text")
    )
    replacements = F.sort_array(F.collect_list(replacement)).alias("replacements")
    return (
        salted_join(pii_mentions, surrogates, ENTITY_KEY_COLUMNS)
        .groupBy("number")
        .agg(replacements)
    )


def _format_surrogate() -> Column:
    """Format the surrogate to match the original mention's separators, letter case and inflection."""
    kind, body = F.col("kind"), F.col("body")
    surrogate = F.concat(
        "surrogate", F.when(kind == "name", get_inflection_suffix(body)).otherwise("")
    )
    return (
        F.when(
            kind.isin(*_GROUPED_KINDS),
            _interleave_strings(F.split(body, r"\w"), F.split("surrogate", "")),
        )
        .when(
            kind.isin(*_CASE_INSENSITIVE_KINDS) & (body == F.upper(body)),
            F.upper(surrogate),
        )
        .when(
            kind == "name",
            F.array_join(
                F.transform(F.split(surrogate, "-"), lambda part: F.initcap(part)), "-"
            ),
        )
        .otherwise(F.col("surrogate"))
    )


def _interleave_strings(left_parts: Column, right_parts: Column) -> Column:
    return F.array_join(
        F.zip_with(
            left_parts, right_parts, lambda left, right: F.concat_ws("", left, right)
        ),
        "",
    )
