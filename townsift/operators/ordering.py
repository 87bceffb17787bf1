"""Distributed row numbers, running totals and lag/lead without a single-task bottleneck.

A standard window function processes each key in one task, or all rows in one task if it is unpartitioned.
This module range-partitions rows into sorted blocks of similar size, evaluates windows within each
block, and uses per-block summaries to propagate values across block boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from townsift.sources.scratch import materialize
from townsift.sources.tables import create_local_table

BLOCK_COL = "_block"
SEQUENCE_COL = "_sequence"

SortOrder = Sequence[str | Column]


def _sort_into_blocks(df: DataFrame, order: SortOrder) -> DataFrame:
    """Sort rows into blocks and materialize them, since sampled range boundaries can change on recomputation."""
    position_cols = {
        BLOCK_COL: F.spark_partition_id(),
        SEQUENCE_COL: F.monotonically_increasing_id(),
    }
    return materialize(df.orderBy(*order).withColumns(position_cols))


def with_row_number(
    df: DataFrame, order: SortOrder, name: str = "position"
) -> DataFrame:
    """Add a global, 1-based row number in the given sort order."""
    sorted_df = _sort_into_blocks(df, order)
    block_stats = (
        sorted_df.groupBy(BLOCK_COL).agg(F.min(SEQUENCE_COL), F.count("*")).collect()
    )
    offsets, position = [], 1
    for block_id, min_sequence, row_count in sorted(block_stats):
        offsets.append((block_id, position - min_sequence))
        position += row_count
    offsets_df = F.broadcast(
        create_local_table(df.sparkSession, offsets, f"{BLOCK_COL} int, _shift bigint")
    )
    return sorted_df.join(offsets_df, BLOCK_COL).select(
        (F.col(SEQUENCE_COL) + F.col("_shift")).alias(name), *df.columns
    )


def top_rows(df: DataFrame, order: SortOrder, limit: int) -> DataFrame:
    """Return the top ``limit`` rows with their ``position``. Each task emits only its local top rows."""
    position = (F.monotonically_increasing_id() + 1).cast("int")
    return df.orderBy(*order).limit(limit).select(position.alias("position"), "*")


def top_per_group(
    df: DataFrame, group_col: str, order: SortOrder, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group with their ``position``.

    Spark applies the limit in every task before the shuffle, so even large groups shuffle few rows.
    """
    position = F.row_number().over(Window.partitionBy(group_col).orderBy(*order))
    return df.withColumn("position", position).where(F.col("position") <= limit)


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed into within-block and cross-block components."""

    inside: Callable[[WindowSpec], Column]
    summary: Column
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _cumulative_frame(window: WindowSpec, end: int = Window.currentRow) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return _cumulative_frame(window, Window.unboundedFollowing)


def _null_safe_add(inside: Column, across: Column) -> Column:
    return F.coalesce(inside + across, inside, across)


def running_sum(value: Column) -> WindowMeasure:
    """Sum ``value`` from the key's first row through the current row."""
    return WindowMeasure(
        lambda row_window: F.sum(value).over(_cumulative_frame(row_window)),
        F.sum(value),
        lambda block_total, block_window: F.sum(block_total).over(
            _cumulative_frame(block_window, -1)
        ),
        _null_safe_add,
    )


def remaining_row_count() -> WindowMeasure:
    """Count the rows from the current row through the key's last row, inclusive."""
    return WindowMeasure(
        lambda row_window: F.count("*").over(_unbounded_frame(row_window))
        - F.row_number().over(row_window)
        + 1,
        F.count("*"),
        lambda row_count, block_window: F.sum(row_count).over(
            _unbounded_frame(block_window)
        )
        - F.sum(row_count).over(_cumulative_frame(block_window)),
        _null_safe_add,
    )


def lag_value(value: Column) -> WindowMeasure:
    """Get ``value`` from the previous row. It must be non-null; wrap nullable values in a struct."""
    return WindowMeasure(
        lambda row_window: F.lag(value).over(row_window),
        F.max_by(value, SEQUENCE_COL),
        lambda last_value, block_window: F.lag(last_value).over(block_window),
        F.coalesce,
    )


def lead_value(value: Column) -> WindowMeasure:
    """Get ``value`` from the next row. It must be non-null; wrap nullable values in a struct."""
    return WindowMeasure(
        lambda row_window: F.lead(value).over(row_window),
        F.min_by(value, SEQUENCE_COL),
        lambda first_value, block_window: F.lead(first_value).over(block_window),
        F.coalesce,
    )


def last_non_null(value: Column) -> WindowMeasure:
    """Forward-fill with the last non-null value up to and including the current row."""
    return WindowMeasure(
        lambda row_window: F.last(value, ignorenulls=True).over(
            _cumulative_frame(row_window)
        ),
        F.max_by(value, F.when(value.isNotNull(), F.col(SEQUENCE_COL))),
        lambda last_value, block_window: F.last(last_value, ignorenulls=True).over(
            _cumulative_frame(block_window, -1)
        ),
        F.coalesce,
    )


@dataclass(frozen=True)
class BlockedSequences:
    """Rows sorted within each key and partitioned into blocks. Keys must be non-null.

    Within a key, ``blocked`` is ordered by ``BLOCK_COL``, then ``SEQUENCE_COL``.
    ``border_keys`` holds each block's first and last key, the only keys that can span multiple blocks.
    """

    blocked: DataFrame
    key: str
    border_keys: DataFrame

    @classmethod
    def sort(cls, df: DataFrame, key: str, order: SortOrder) -> BlockedSequences:
        """Sort the rows within each key. ``order`` should break all ties."""
        sorted_df = _sort_into_blocks(df, [key, *order])
        key_bounds = sorted_df.groupBy(BLOCK_COL).agg(
            F.array(F.min(key), F.max(key)).alias("ends")
        )
        return cls(sorted_df, key, key_bounds.select(F.explode("ends").alias(key)))

    @property
    def rows(self) -> DataFrame:
        """The rows and any added measures, without the internal ordering columns."""
        return self.blocked.drop(BLOCK_COL, SEQUENCE_COL)

    def where(self, condition: Column) -> BlockedSequences:
        """Filter the rows. Subsequent measures are computed over the filtered rows only."""
        return replace(self, blocked=self.blocked.where(condition))

    def with_measures(self, **measures: WindowMeasure) -> BlockedSequences:
        """Add one column per measure."""
        row_window = Window.partitionBy(self.key, BLOCK_COL).orderBy(SEQUENCE_COL)
        partial_df = self.blocked.withColumns(
            {name: measure.inside(row_window) for name, measure in measures.items()}
        )
        joined_df = partial_df.join(
            F.broadcast(self._carried(measures)), [self.key, BLOCK_COL], "left"
        )
        measure_cols = (
            measure.combine(F.col(name), F.col(f"_across_{name}")).alias(name)
            for name, measure in measures.items()
        )
        return replace(
            self, blocked=joined_df.select(*self.blocked.columns, *measure_cols)
        )

    def _carried(self, measures: dict[str, WindowMeasure]) -> DataFrame:
        """Compute the cross-block component of each measure, with one row per block and boundary key."""
        boundary_df = self.blocked.join(
            F.broadcast(self.border_keys), self.key, "left_semi"
        )
        summaries = boundary_df.groupBy(self.key, BLOCK_COL).agg(
            *(measure.summary.alias(name) for name, measure in measures.items())
        )
        block_window = Window.partitionBy(self.key).orderBy(BLOCK_COL)
        cross_block_cols = (
            measure.across(F.col(name), block_window).alias(f"_across_{name}")
            for name, measure in measures.items()
        )
        return summaries.select(self.key, BLOCK_COL, *cross_block_cols)
