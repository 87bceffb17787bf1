"""Measure what each filter in a chain removes, for every possible filter order.

Each filter is evaluated once, and rows are aggregated by the set of filters they fail. A row is removed
by the first filter it fails. The removal steps for all failure sets and orders are computed at once as the
min-plus product of the failure matrix and the matrix of inverse permutations.
"""

from collections.abc import Mapping, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townsift.llm.rows import MISSING_ID, stored, unnest_rows
from townsift.operators.skew import salted_join, repartition_for_fan_out

# The report has one row per step of each order, which is 35,280 rows per part at this limit.
MAX_FILTERS = 7


def build_failure_conditions(text: Column) -> dict[str, Column]:
    """Return the failure conditions of four common document-level quality filters. Null text is treated as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), 0)
    word_count = F.size(words).cast("long")
    distinct_word_count = F.size(F.array_distinct(words)).cast("long")
    uppercase_count = F.regexp_count(text, F.lit("[A-Z]")).cast("long")
    return {
        "short": word_count < 50,
        "repetitive": 100 * distinct_word_count < 65 * word_count,
        "shouting": 100 * uppercase_count > 5 * F.length(text).cast("long"),
        "symbols": text.rlike("[#$%&*|]"),
    }


def with_failure_flags(docs: DataFrame) -> DataFrame:
    """Replace ``text`` with one flag per :func:`build_failure_conditions` filter and a ``copy`` flag for duplicates.

    ``copy`` is true if a row with a smaller id has the same text. Null ids sort last, and rows with the same id
    are not duplicates of each other. Null text is treated as empty, and each text must fit in one task's memory.
    The flags overwrite existing columns of the same name. Texts are read once and never shuffled.
    """
    failure_conditions = build_failure_conditions(F.col("text"))
    content_hash = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("content")
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(MISSING_ID)).alias("id")
    flags = (condition.alias(name) for name, condition in failure_conditions.items())
    flagged_df = stored(
        docs.select(
            F.struct("*").dropFields("text").alias("row"), doc_id, content_hash, *flags
        )
    )
    duplicates_df = (
        flagged_df.groupBy("content")
        .agg(F.min("id").alias("first"), F.count("*").alias("count"))
        .where("count > 1")
    )
    duplicates_df = stored(duplicates_df)
    flagged_df = salted_join(
        flagged_df,
        duplicates_df.drop("count"),
        "content",
        "left",
        deal_by=["id"],
        counts=duplicates_df,
    )
    is_duplicate = F.coalesce(F.col("id") > F.col("first"), F.lit(False))
    return unnest_rows(
        flagged_df,
        **{name: F.col(name) for name in failure_conditions},
        copy=is_duplicate,
    )


def audit_filters(
    df: DataFrame,
    failure_conditions: Mapping[str, Column],
    group_key: Column,
    weights: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Report metrics per ``part`` (the ``group_key``), ``filter_order`` (concatenated names) and 1-based ``step``.

    ``kept`` counts the rows remaining after the step, ``removed`` the rows it drops, and ``redundant`` the rows that
    fail its ``filter`` but were dropped earlier. ``unique_fails`` counts the rows that fail only that filter, and
    ``shapley`` is the filter's total removals across all orders. Each integer column in ``weights`` is summed over
    the removed rows and reported under its name.

    A null condition counts as a pass, a null weight as 0, and a null group key as the empty string. Duplicate rows
    are counted individually, other columns are ignored, and empty input produces an empty report.
    """
    filter_names, weights = list(failure_conditions), weights or {}
    if not 1 <= len(filter_names) <= MAX_FILTERS:
        raise ValueError(f"an audit takes from 1 to {MAX_FILTERS} filters")
    failure_mask = sum(
        F.coalesce(condition.cast("int"), F.lit(0)) * 2**bit
        for bit, condition in enumerate(failure_conditions.values())
    )
    sums = F.array(
        F.count("*"),
        *(
            F.coalesce(F.sum(weight.cast("long")), F.lit(0))
            for weight in weights.values()
        ),
    )
    patterns_df = (
        df.groupBy(F.coalesce(group_key.cast("string"), F.lit("")), failure_mask)
        .agg(sums)
        .toDF("part", "mask", "sums")
    )
    metric_names = ["kept", "removed", "redundant", "unique_fails", *weights, "shapley"]

    def build_report(group: pa.Table) -> pa.Table:
        orders = np.array(list(permutations(range(len(filter_names)))))
        failure_matrix = (
            group["mask"].to_numpy()[:, None] >> np.arange(len(filter_names)) & 1
        ).astype(bool)
        metrics = _compute_step_metrics(
            failure_matrix, np.array(group["sums"].to_pylist()), orders
        )
        ordered_names = np.array(filter_names)[orders]
        key_columns = {
            "part": pa.repeat(group["part"][0], orders.size),
            "filter_order": np.repeat(
                ["".join(order) for order in ordered_names], len(filter_names)
            ),
            "step": np.tile(
                np.arange(1, len(filter_names) + 1, dtype=np.int32), len(orders)
            ),
        }
        return pa.table(
            key_columns
            | dict(zip(metric_names, map(np.ravel, metrics), strict=True))
            | {"filter": ordered_names.ravel()}
        )

    metric_fields = ", ".join(f"`{name}` bigint" for name in metric_names)
    schema = (
        f"part string, filter_order string, step int, {metric_fields}, filter string"
    )
    return (
        repartition_for_fan_out(patterns_df, "part")
        .groupBy("part")
        .applyInArrow(build_report, schema)
    )


def compute_removal_steps(
    failure_matrix: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return the 0-based removal step per failure pattern and order, or the number of filters if none fails."""
    n_filters = failure_matrix.shape[1]
    return (
        np.where(failure_matrix, 0, n_filters)[:, None, :] + positions[None, :, :]
    ).min(axis=2)


def _compute_step_metrics(
    failure_matrix: np.ndarray, sums: np.ndarray, orders: np.ndarray
) -> Sequence[np.ndarray]:
    """Compute report metrics by order and step. ``sums`` holds each pattern's row count, then its weight totals."""
    positions = np.argsort(orders, axis=1)
    row_counts = sums[:, 0]
    removal_steps = compute_removal_steps(failure_matrix, positions)
    step_totals = np.zeros(
        (len(orders), failure_matrix.shape[1] + 1, sums.shape[1]), np.int64
    )
    np.add.at(step_totals, (np.arange(len(orders)), removal_steps), sums[:, None])
    removed, *removed_weights = np.moveaxis(step_totals[:, :-1], 2, 0)
    redundant = np.tensordot(
        row_counts, failure_matrix[:, None] & (positions > removal_steps[:, :, None]), 1
    )
    unique_fails = row_counts @ (
        failure_matrix & (failure_matrix.sum(axis=1, keepdims=True) == 1)
    )
    shapley = np.take_along_axis(removed, positions, 1).sum(axis=0)
    kept = row_counts.sum() - removed.cumsum(axis=1)
    return (
        kept,
        removed,
        np.take_along_axis(redundant, orders, 1),
        unique_fails[orders],
        *removed_weights,
        shapley[orders],
    )
