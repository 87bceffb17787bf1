"""Match dictionary terms in free text without a cross join.

Small dictionaries are compiled into a column expression, which avoids a shuffle. Larger ones
are joined on keys extracted from the text. Both strategies return the same matches.
"""

import re
from collections.abc import Callable
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townsift.functions.text import (
    OTHER,
    SPECIAL_CHAR_PATTERN,
    format_address_line,
    fill_null_label,
    greatest_match,
    matches_address_line,
    line_starts,
)
from townsift.operators.skew import salted_join
from townsift.sources.scratch import materialize

# Limits for compiling terms into an expression. Exceeding them falls back to a join.
MAX_COMPILED_TERMS = 1_000
MAX_COMPILED_PATTERNS = 32
MAX_COMPILED_LENGTH = 200

LITERAL_RUN_PATTERN = r"(?s)(?:\\.|[^\\%_])++"

# A pattern's join key is its anchor: a literal substring that every match must contain. Forms are in order of
# preference: long anchors are more selective, and those at a newline or comma have fewer candidate positions.
ANCHOR_FORMS = (
    r"\n.{11}",
    r"\n.{4}",
    r".{11},",
    r".{4},",
    r".{12}",
    r".{5}",
    r"\n.",
    r".,",
    r"..",
    r".",
)
ANCHOR_WIDTHS = (12, 5, 2, 1)

# A function that extracts join keys from text, and a lookup table mapping ``key`` to ``term``.
Index = tuple[Callable[[Column], Column], DataFrame]


class Dictionary:
    """The distinct terms in one column of a table. Small dictionaries are collected and cached on first use."""

    def __init__(self, table: DataFrame, column: str):
        self.terms = (
            table.select(F.col(column).alias("term"))
            .where(F.col("term").isNotNull())
            .distinct()
        )
        self._patterns = self.terms.where(F.col("term").rlike(SPECIAL_CHAR_PATTERN))

    def tag(
        self, df: DataFrame, text: Column, name: str, default: str = OTHER
    ) -> DataFrame:
        """Add a column with the greatest term that satisfies ``matches_address_line``, or ``default``."""
        search_df, array_matches, scalar_matches = self._search(df, text)
        greatest_term = reduce(
            F.greatest, [*map(greatest_match, array_matches), *scalar_matches]
        )
        return search_df.withColumn(name, fill_null_label(greatest_term, default)).drop(
            "_candidates"
        )

    def with_line_matches(self, df: DataFrame, text: Column, name: str) -> DataFrame:
        """Add an array of the distinct terms that satisfy ``matches_address_line``; empty for null text."""
        search_df, array_matches, scalar_matches = self._search(df, text)
        array_matches += [
            F.when(term.isNotNull(), F.array(term)).otherwise(F.array())
            for term in scalar_matches
        ]
        return search_df.withColumn(
            name, F.array_distinct(F.concat(*array_matches))
        ).drop("_candidates")

    def with_members(self, df: DataFrame, values: Column, name: str) -> DataFrame:
        """Add an array of the distinct ``values`` that exactly match a term."""
        if self._short_list is None:
            candidates_df = _with_candidates(
                df,
                values,
                [(lambda keys: keys, self.terms.withColumn("key", F.col("term")))],
            )
            return candidates_df.withColumn(
                name, F.array_intersect(values, "_candidates")
            ).drop("_candidates")
        return df.withColumn(
            name, F.array_distinct(_filter_known_terms(values, self._short_list))
        )

    def _search(
        self, df: DataFrame, text: Column
    ) -> tuple[DataFrame, list[Column], list[Column]]:
        """Return ``df`` after any lookup joins, plus its array and nullable scalar match expressions."""
        text = F.coalesce(text, F.lit(""))
        indexes = []
        if self._short_list is None:
            literal_terms = self.terms.where(~F.col("term").rlike(SPECIAL_CHAR_PATTERN))
            indexes.append(
                (line_starts, literal_terms.withColumn("key", F.col("term")))
            )
            candidates = F.filter(
                "_candidates", lambda term: ~term.rlike(SPECIAL_CHAR_PATTERN)
            )
            literal_matches = F.array_intersect(line_starts(text), candidates)
        else:
            literal_matches = _filter_known_terms(
                line_starts(text),
                [t for t in self._short_list if not re.search(SPECIAL_CHAR_PATTERN, t)],
            )
        if self._few_patterns is None:
            indexes.append(_build_anchor_index(self._patterns))
        if indexes:
            df = _with_candidates(df, text, indexes)

        if self._few_patterns is None:
            pattern_matches = F.filter(
                "_candidates",
                lambda term: term.rlike(SPECIAL_CHAR_PATTERN)
                & matches_address_line(text, term),
            )
            return df, [literal_matches, pattern_matches], []
        patterns = map(F.lit, self._few_patterns)
        return (
            df,
            [literal_matches],
            [
                F.when(
                    text.contains(_literal_prefix(p)) & matches_address_line(text, p), p
                )
                for p in patterns
            ],
        )

    @cached_property
    def _short_list(self) -> list[str] | None:
        return _collect_if_small(self.terms, MAX_COMPILED_TERMS)

    @cached_property
    def _few_patterns(self) -> list[str] | None:
        if self._short_list is None:
            return _collect_if_small(self._patterns, MAX_COMPILED_PATTERNS)
        patterns = [
            term for term in self._short_list if re.search(SPECIAL_CHAR_PATTERN, term)
        ]
        return patterns if len(patterns) <= MAX_COMPILED_PATTERNS else None


def tag_by_dictionary(
    df: DataFrame,
    text_col: str,
    dictionary: DataFrame,
    term_col: str,
    default: str = OTHER,
) -> DataFrame:
    """Add a column ``term_col`` with the greatest term that matches a line of the text, or ``default``.

    Returns exactly one row per input row, even with multiple matches or duplicate terms.
    """
    return Dictionary(dictionary, term_col).tag(df, F.col(text_col), term_col, default)


def _collect_if_small(terms: DataFrame, limit: int) -> list[str] | None:
    """Collect the terms to the driver, or return None if there are more than ``limit`` or any is too long."""
    bounded_term = F.when(F.length("term") <= MAX_COMPILED_LENGTH, F.col("term"))
    collected = (
        terms.select(bounded_term).limit(limit + 1).toArrow().column(0).to_pylist()
    )
    return None if len(collected) > limit or None in collected else collected


def _filter_known_terms(values: Column, terms: list[str]) -> Column:
    return F.filter(values, lambda value: value.isin(terms))


def _build_anchor_index(patterns: DataFrame) -> Index:
    """Index patterns by anchor, extracting join keys only for the anchor forms in use."""
    anchors = materialize(_select_anchors(patterns))
    (used_forms,) = anchors.agg(F.collect_set("form")).first()

    def extract_keys(text: Column) -> Column:
        return F.concat(
            *(
                F.regexp_extract_all(text, F.lit(f"(?s)(?=({ANCHOR_FORMS[form]}))"), 1)
                for form in used_forms
            )
        )

    return extract_keys, anchors


def _with_candidates(
    df: DataFrame, lookup_value: Column, indexes: list[Index]
) -> DataFrame:
    """Add ``_candidates``, the terms from any index that share a join key with ``lookup_value``.

    The input is scanned twice and shuffled once. Each distinct value is probed once and identified by its
    64-bit hash. Hash collisions are harmless: they only add candidates, which callers then verify.
    """
    hashed_df = df.withColumn("_digest", F.xxhash64(lookup_value))
    value_counts = materialize(
        hashed_df.groupBy("_digest", lookup_value.alias("subject")).count()
    )

    def probe_index(
        extract_keys: Callable[[Column], Column], terms: DataFrame
    ) -> DataFrame:
        probes = value_counts.select(
            "_digest",
            F.explode(F.array_distinct(extract_keys(F.col("subject")))).alias("key"),
        )
        return salted_join(probes, terms.select("key", "term"), "key")

    candidates_df = reduce(DataFrame.union, (probe_index(*index) for index in indexes))
    candidates_df = candidates_df.groupBy("_digest").agg(
        F.collect_set("term").alias("_candidates")
    )
    joined_df = salted_join(
        hashed_df, candidates_df, "_digest", "left", counts=value_counts
    ).drop("_digest")
    return joined_df.withColumn("_candidates", F.coalesce("_candidates", F.array()))


def _select_anchors(patterns: DataFrame) -> DataFrame:
    """Select each term's anchor ``key`` and ``form``: the literal-run prefix or suffix shared by the fewest terms."""
    run, key = F.col("run"), F.col("key")
    width = F.coalesce(
        *(F.when(F.length(run) >= width, width) for width in ANCHOR_WIDTHS)
    )
    candidates_df = (
        patterns.withColumn(
            "run",
            F.explode(
                F.regexp_extract_all(
                    format_address_line(F.col("term")), F.lit(LITERAL_RUN_PATTERN), 0
                )
            ),
        )
        .withColumn("run", _unescape(run))
        .select(
            "term",
            F.explode(
                F.array_distinct(F.array(F.left(run, width), F.right(run, width)))
            ).alias("key"),
        )
    )
    form = F.coalesce(
        *(
            F.when(key.rlike(rf"(?s)\A{form}\z"), index)
            for index, form in enumerate(ANCHOR_FORMS)
        )
    )
    # Single-character anchors match almost any text, so rank them last.
    sort_key = F.struct(F.length(key) == 1, "count", form.alias("form"), key)
    counted_df = salted_join(candidates_df, candidates_df.groupBy(key).count(), "key")
    return (
        counted_df.groupBy("term")
        .agg(F.min(sort_key).alias("best"))
        .select("term", "best.key", "best.form")
    )


def _unescape(run: Column) -> Column:
    return F.regexp_replace(run, r"(?s)\\(.)", "$1")


def _literal_prefix(term: Column) -> Column:
    """Return the literal prefix common to all matches of a term, used as a cheap prefilter."""
    return _unescape(
        F.regexp_extract(format_address_line(term), LITERAL_RUN_PATTERN, 0)
    )
