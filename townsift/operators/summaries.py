"""Compute quantiles and column profiles using single-pass sketches."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townsift.operators.ordering import BlockedSequences, running_sum
from townsift.operators.skew import salted_join
from townsift.sources.scratch import materialize

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%, and small counts are exact.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
_DOUBLE_PRECISION_DIGITS = 15


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values, including empty strings, into a mergeable HyperLogLog distinct-count sketch."""
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), SKETCH_BITS)


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its maximum length and row, null, empty-string and approximate distinct counts."""
    profiles = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.col(name).isNull()).alias("nulls"),
            F.count_if(F.col(name) == "").alias("empties"),
            F.max(F.length(name)).alias("max_length"),
            F.hll_sketch_estimate(distinct_sketch(F.col(name))).alias(
                "distinct_values"
            ),
        )
        for name in df.columns
    )
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def decimal_quantiles(
    df: DataFrame, key: str, column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute a decimal column's non-null ``count`` and approximate quantiles per key, without interpolation.

    Spark's sketch stores doubles. For the rare keys whose estimates are large enough to lose
    precision as doubles, fall back to exact quantiles.
    """
    decimal_type = df.schema[column].dataType
    values_df = df.select(key, column).where(F.col(column).isNotNull())
    sketch = F.percentile_approx(
        F.col(column).cast("double"), list(quantiles.values()), QUANTILE_ACCURACY
    )
    estimates = materialize(
        values_df.groupBy(key).agg(
            F.count("*").alias("count"), sketch.alias("estimates")
        )
    )

    exceeds_precision = F.exists(
        "estimates",
        lambda value: F.abs(value)
        >= 10.0 ** (_DOUBLE_PRECISION_DIGITS - decimal_type.scale),
    )
    quantile_cols = (
        F.col("estimates")[index].cast(decimal_type).alias(name)
        for index, name in enumerate(quantiles)
    )
    approx_df = estimates.where(~exceeds_precision).select(key, "count", *quantile_cols)
    fallback_keys = estimates.where(exceeds_precision).select(key, "count")
    return (
        approx_df
        if fallback_keys.isEmpty()
        else approx_df.unionByName(
            _exact_quantiles(values_df, fallback_keys, key, column, quantiles)
        )
    )


def _exact_quantiles(
    values_df: DataFrame,
    counts: DataFrame,
    key: str,
    column: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    value_counts = (
        salted_join(values_df, counts, key)
        .groupBy(key, "count", column)
        .agg(F.count("*").alias("repeats"))
    )
    ranked = BlockedSequences.sort(value_counts, key, [column]).with_measures(
        rank=running_sum(F.col("repeats"))
    )
    rank_conditions = {
        name: F.col("rank") >= probability * F.col("count")
        for name, probability in quantiles.items()
    }
    return ranked.rows.groupBy(key, "count").agg(
        *(
            F.min(F.when(condition, F.col(column))).alias(name)
            for name, condition in rank_conditions.items()
        )
    )
