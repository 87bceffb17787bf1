"""Test the filter audit against a reference that applies the filters sequentially in every order."""

import random
import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_query_matches_sql,
    create_corpus_df,
    make_edge_case_rows,
    check_and_drop_extra_columns,
    split_words,
)
from tests.support import assert_rows, measured
from townsift.llm.filter_audit import audit_filters, with_failure_flags
from townsift.sources.tables import create_local_table


def reference_audit(rows, filter_names):
    """Yield the expected audit report for input rows of ``(group, failed filter names, weight)``."""
    for group in {row[0] or "" for row in rows}:
        group_rows, report, shapley = (
            [row for row in rows if (row[0] or "") == group],
            [],
            Counter(),
        )
        for order in permutations(filter_names):
            remaining, already_removed = group_rows, []
            for step, name in enumerate(order, 1):
                removed = [row for row in remaining if name in (row[1] or "")]
                remaining = [row for row in remaining if name not in (row[1] or "")]
                redundant = sum(name in row[1] for row in already_removed)
                unique = sum(row[1] == name for row in group_rows)
                removed_weight = sum(row[2] or 0 for row in removed)
                report.append(
                    (
                        name,
                        group,
                        "".join(order),
                        step,
                        len(remaining),
                        len(removed),
                        redundant,
                        unique,
                        removed_weight,
                    )
                )
                already_removed += removed
                shapley[name] += len(removed)
        yield from ((*fields, shapley[name], name) for name, *fields in report)


def run_audit(spark, rows, filter_names):
    df = create_local_table(
        spark, rows, "mask string, part string, sums int"
    ).repartition(3)
    failure_conditions = {name: F.col("part").contains(name) for name in filter_names}
    return audit_filters(df, failure_conditions, F.col("mask"), {"lost": F.col("sums")})


@pytest.mark.parametrize("names", ["A", "ABC", "ABCDE"])
def test_audit_matches_reference_with_nulls_duplicates_and_conflicting_columns(
    spark, names
):
    rng = random.Random(names)
    failed_filters = [
        "".join(name for name in names if rng.random() < 0.3) for _ in range(200)
    ]
    rows = [
        (rng.choice(["hot", "hot", "cold", "", None]), failed, rng.choice([None, 0, 7]))
        for failed in failed_filters
    ]
    rows += [("clean", "", 1), ("unknown", None, None)]
    assert_rows(run_audit(spark, rows, names), reference_audit(rows, names))


def test_skewed_group_is_aggregated_before_shuffle(spark):
    failure_conditions = {
        name: F.col("id") % divisor == 0 for name, divisor in zip("ABC", (2, 3, 5))
    }
    with measured(spark) as metrics:
        report = (
            audit_filters(
                spark.range(0, 300_000, 1, 4), failure_conditions, F.lit("hot")
            )
            .where("step = 3")
            .collect()
        )
    assert {row.kept for row in report} == {80_000} and metrics["shuffled"] <= 5 * 8


def test_failure_flags_at_thresholds_and_on_edge_case_rows(spark, as_if_large):
    unique_words = [f"w{n}" for n in range(65)]
    texts = [" ".join(unique_words[:n]) for n in (49, 50)] + [
        " ".join((unique_words[:n] * 2)[:100]) for n in (64, 65)
    ]
    texts += [
        "A" + "😀" * 18,
        "A" + "😀" * 19,
        "ÄÖÜ",
        "a A",
        "a|b",
        "a b",
        *["copy"] * 30,
    ]
    rows = [*enumerate(texts), *make_edge_case_rows(), (None, "copy")]

    def get_expected_flags(doc_id, text):
        words, text = split_words(text), text or ""
        matching_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == text and other_id is not None
        ]
        has_excess_uppercase = 100 * len(re.findall("[A-Z]", text)) > 5 * len(text)
        is_duplicate = any(
            doc_id is None or other_id < doc_id for other_id in matching_ids
        )
        is_repetitive = 100 * len(set(words)) < 65 * len(words)
        return (
            doc_id,
            is_duplicate,
            len(words) < 50,
            is_repetitive,
            has_excess_uppercase,
            bool(re.search("[#$%&*|]", text)),
        )

    docs = create_corpus_df(spark, rows).withColumn("copy", F.lit("replaced"))
    assert_rows(
        check_and_drop_extra_columns(with_failure_flags(docs)),
        (get_expected_flags(*row) for row in rows),
    )


def test_handles_empty_input_and_rejects_too_many_filters(spark):
    assert_rows(run_audit(spark, [], "AB"), [])
    assert_rows(with_failure_flags(create_corpus_df(spark, [])), [])
    with pytest.raises(ValueError, match="filters"):
        run_audit(spark, [], "ABCDEFGH")


def test_query_matches_reference_sql(spark, data_root):
    assert_query_matches_sql(spark, data_root / "sf0.01", "filter_interactions")
