"""Build SCD Type 2 version history from repeated observations of a record."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townsift.operators.ordering import (
    BlockedSequences,
    lead_value,
    lag_value,
    remaining_row_count,
    running_sum,
)


def build_version_history(
    df: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    time_col: str,
    tiebreakers: Sequence[str],
) -> DataFrame:
    """Collapse each key's consecutive rows with equal ``tracked_cols`` values into one row per version.

    Rows are ordered by ``time_col``, then ``tiebreakers``. Comparison is null-safe, and reverting to
    earlier values starts a new version. Each output row has a 1-based ``version``, ``valid_from``,
    ``valid_to`` (null for the current version) and an ``observations`` count.
    """
    tracked_values = F.struct(*tracked_cols)
    version_start = F.struct(
        F.col(time_col).alias("time"), F.col("_left").alias("left")
    )
    versions = (
        BlockedSequences.sort(
            df.select(key, time_col, *tiebreakers, *tracked_cols),
            key,
            [time_col, *tiebreakers],
        )
        .with_measures(_before=lag_value(tracked_values), _left=remaining_row_count())
        .where(~tracked_values.eqNullSafe(F.col("_before")))
        .with_measures(version=running_sum(F.lit(1)), _next=lead_value(version_start))
    )
    return versions.rows.select(
        key,
        "version",
        *tracked_cols,
        F.col(time_col).alias("valid_from"),
        F.col("_next.time").alias("valid_to"),
        (F.col("_left") - F.coalesce("_next.left", F.lit(0))).alias("observations"),
    )
