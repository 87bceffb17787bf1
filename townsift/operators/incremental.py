"""Incrementally merge new input into stored results with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townsift.operators.narrowing import narrowed
from townsift.sources.scratch import materialize
from townsift.sources.stored import KeyedTable, StoredTable, new_commit_label


def merge_idempotently(
    df: DataFrame,
    key: str,
    journal: StoredTable,
    target: KeyedTable,
    build_upserts: Callable[[DataFrame, DataFrame | None], DataFrame],
    prepare: Callable[[DataFrame], DataFrame] = lambda new_df: new_df,
) -> None:
    """Merge rows into ``target``, skipping any whose ``key`` has already been merged.

    ``build_upserts(new_df, merged_df)`` returns the rows to upsert; ``merged_df`` is None on the first run.
    The journal append and the target upsert share a commit label. A journal entry is committed only once
    the target also has its label, so a crash between the two writes causes no data loss or duplicates.
    Put expensive transformations in ``prepare``, which receives only new rows and must preserve every key.
    """
    merged_df = read_merged_rows(journal, target)
    if merged_df is not None:
        df = df.join(
            narrowed(merged_df.select(key), df, key).distinct(), key, "left_anti"
        )
    commit_label = new_commit_label()
    target.upsert(
        build_upserts(journal.append(prepare(df), commit_label), merged_df),
        commit_label,
    )


def read_merged_rows(journal: StoredTable, target: KeyedTable) -> DataFrame | None:
    """Read the rows :func:`merge_idempotently` has merged into ``target``, or None if no merge has committed."""
    committed_labels = journal.labels() & target.labels()
    return journal.read(committed_labels) if committed_labels else None


def add_stored_totals(totals: DataFrame, table: KeyedTable) -> DataFrame:
    """Add the stored totals for each key in ``totals``, summing all non-key columns."""
    if not table.exists():
        return totals
    totals = materialize(totals)
    sums = (
        F.sum(column).alias(column)
        for column in totals.columns
        if column not in table.key
    )
    return totals.unionByName(table.rows_for(totals)).groupBy(*table.key).agg(*sums)
