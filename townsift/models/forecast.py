"""Forecast a search's next offer count, to plan how many pages the next crawl needs.

Advertised counts drift slowly but contain occasional extreme outliers, so the forecast is a weighted
average of rolling medians. The weights minimize the absolute log error on all earlier observations.
"""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from townsift.sources.scratch import materialize

# Window size of each rolling median, in observations.
MEDIAN_WINDOWS = (1, 3, 7)
_WEIGHT_STEPS = 5


def forecast_offer_counts(daily_counts: DataFrame, min_days: int = 3) -> DataFrame:
    """Hold out the last day of each search with at least ``min_days``, and return it with its ``predicted`` count.

    ``daily_counts`` has one row per ``search_id`` and ``day``. Held-out counts never leak into a prediction.
    """
    search_window = Window.partitionBy("search_id").orderBy("day")
    log_offers = F.log1p("offers")
    recent_values = F.reverse(
        F.collect_list(log_offers).over(
            search_window.rowsBetween(-max(MEDIAN_WINDOWS), -1)
        )
    )
    is_holdout = F.lead("day").over(search_window).isNull() & (
        F.row_number().over(search_window) >= max(min_days, 2)
    )
    medians = F.array(
        *(_median(F.slice("earlier", 1, window_size)) for window_size in MEDIAN_WINDOWS)
    )
    dataset = daily_counts.withColumns(
        {"earlier": recent_values, "held_back": is_holdout}
    ).where(F.size("earlier") > 0)
    dataset = materialize(dataset.withColumn("medians", medians).drop("earlier"))

    weights = _fit_blend_weights(dataset.where(~F.col("held_back")), log_offers)
    return dataset.where("held_back").select(
        "search_id",
        "day",
        "offers",
        F.expm1(_blend_medians(weights)).alias("predicted"),
    )


def _median(values: Column) -> Column:
    sorted_values = F.sort_array(values)
    size = F.size(values)
    return (
        F.get(sorted_values, F.floor((size - 1) / 2).cast("int"))
        + F.get(sorted_values, F.floor(size / 2).cast("int"))
    ) / 2


def _blend_medians(weights: tuple[int, ...]) -> Column:
    return (
        sum(F.col("medians")[index] * weight for index, weight in enumerate(weights))
        / _WEIGHT_STEPS
    )


def _fit_blend_weights(train_df: DataFrame, target: Column) -> tuple[int, ...]:
    """Grid-search the weights in one pass. Errors are summed as decimals, so the result is independent of row order."""
    grid = product(range(_WEIGHT_STEPS + 1), repeat=len(MEDIAN_WINDOWS))
    candidates = [weights for weights in grid if sum(weights) == _WEIGHT_STEPS]
    errors = train_df.agg(
        *(
            F.sum(F.abs(_blend_medians(weights) - target).cast("decimal(18,6)"))
            for weights in candidates
        )
    ).first()
    return min(zip((error or 0 for error in errors), candidates))[1]
