"""Predict a city for the addresses that the line-based rule tags as OTHER.

The model is a decision list (Yarowsky, 1994): each token (``clue``), such as a postcode area or a village, maps
to the city it co-occurs with most often, and the highest-confidence token determines the prediction. The
vocabulary grows with the data, so the model is a table to join rather than a matrix to broadcast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townsift.functions.text import OTHER
from townsift.models.evaluation import (
    TEST,
    Evaluation,
    evaluate,
    split,
    filter_train_rows,
)
from townsift.operators.skew import salted_join
from townsift.sources.scratch import materialize
from townsift.sources.stored import StoredTable

# Sentinel token added to every training address, so it maps to the most common city.
_ANY_ADDRESS = ""
# Smoothing pseudocount, so that a token seen twice has lower confidence than one seen fifty times.
_CONFIDENCE_SMOOTHING = 2


def _tokenize_address(address: Column) -> Column:
    """Split an address into distinct alphabetic and numeric tokens."""
    return F.array_distinct(F.regexp_extract_all(address, F.lit(r"\p{L}+|[0-9]+"), 0))


def fit(train_df: DataFrame) -> DataFrame:
    """Fit a decision list of ``(clue, predicted_city, confidence)`` on rows of ``address`` and ``city``."""
    token = F.explode(F.array_append(_tokenize_address(F.col("address")), _ANY_ADDRESS))
    counts = (
        train_df.select("city", token.alias("clue")).groupBy("clue", "city").count()
    )
    token_stats = counts.groupBy("clue").agg(
        F.max(F.struct("count", "city")).alias("best"), F.sum("count").alias("seen")
    )
    return token_stats.where(
        (F.col("best.count") > 1) | (F.col("clue") == _ANY_ADDRESS)
    ).select(
        "clue",
        F.col("best.city").alias("predicted_city"),
        (F.col("best.count") / (F.col("seen") + _CONFIDENCE_SMOOTHING)).alias(
            "confidence"
        ),
    )


def predict(df: DataFrame, address: Column, model: DataFrame) -> DataFrame:
    """Add ``predicted_city`` and ``confidence`` to distinct rows. Both are null if the model is empty."""
    prediction = F.struct("confidence", "predicted_city")
    default_prediction = (
        model.where(F.col("clue") == _ANY_ADDRESS).agg(F.max(prediction)).scalar()
    )
    # Key tokens by a hash of the address instead of its full text to reduce shuffle size.
    hashed = df.withColumn("digest", F.xxhash64(address))
    candidates = salted_join(
        hashed.select("digest", F.explode(_tokenize_address(address)).alias("clue")),
        model,
        "clue",
    )
    best_candidates = candidates.groupBy("digest").agg(F.max(prediction).alias("best"))
    scored = hashed.join(best_candidates, "digest", "left").withColumn(
        "best", F.greatest("best", default_prediction)
    )
    return scored.select(*df.columns, "best.predicted_city", "best.confidence")


def predict_missing_city(staged: DataFrame, output: str) -> Evaluation:
    """Train on tagged addresses, store the ``model``, and predict a city for every distinct address.

    The city name is masked in test addresses, since untagged addresses often lack it too.
    """
    split_expr = split(F.col("city") != OTHER, F.length("address") % 5 == 0)
    dataset = materialize(
        staged.select("address", "city").distinct().withColumn("split", split_expr)
    )
    model = StoredTable(staged.sparkSession, f"{output}/model").replace(
        fit(filter_train_rows(dataset))
    )
    masked_address = F.when(
        F.col("split") == TEST, F.replace("address", "city")
    ).otherwise(F.col("address"))
    return evaluate(
        predict(dataset, masked_address, model), "city", "predicted_city", output
    )
