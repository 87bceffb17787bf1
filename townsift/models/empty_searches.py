"""Predict from a search's fields whether it will return no results, so that a crawl can deprioritize it."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townsift.functions.text import words
from townsift.models.evaluation import save_model, split, filter_train_rows
from townsift.sources.scratch import materialize

NUM_FEATURES = 2**15
# Regularization strength in equivalent rows, so that its effect shrinks as the training set grows.
REGULARIZATION_ROWS = 5.0
ITERATIONS = 15


def with_feature_tokens(searches: DataFrame) -> DataFrame:
    """Add feature tokens as ``traits``: the title's words and a ``name=value`` token for each other cleaned field."""
    fields = ("location", "distance", "time_posted", "remote_mode")
    field_tokens = (
        F.concat(F.lit(f"{name}="), F.lower(F.col(name).cast("string")))
        for name in fields
    )
    return searches.withColumn(
        "traits", F.concat(words(F.col("title")), F.array(*field_tokens))
    )


def fit(train_df: DataFrame) -> PipelineModel:
    """Fit a classifier of ``is_empty`` on ``traits``. Fall back to a smoothed base rate if either class is missing."""
    row_count, empty_count = train_df.agg(F.count("*"), F.count_if("is_empty")).first()
    if empty_count in (0, row_count):
        base_rate = (empty_count + 1) / (row_count + 2)
        return PipelineModel(
            [
                SQLTransformer(
                    statement=f"SELECT *, DOUBLE({base_rate}) AS probability FROM __THIS__"
                )
            ]
        )
    regression = LogisticRegression(
        regParam=REGULARIZATION_ROWS / row_count,
        standardization=False,
        maxIter=ITERATIONS,
        probabilityCol="chances",
    )
    hashing_tf = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    )
    return Pipeline(stages=[hashing_tf, regression]).fit(
        train_df.withColumn("label", F.col("is_empty").cast("double"))
    )


def predict(searches: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the ``probability`` that each search is empty. Requires the ``traits`` column."""
    scored = model.transform(searches)
    if "chances" in scored.columns:
        scored = scored.withColumn("probability", vector_to_array("chances")[1])
    return scored.select(*searches.columns, "probability")


def predict_empty_searches(probed_urls: DataFrame, output: str) -> DataFrame:
    """Train on probed URLs, save the model for ``load_model``, and score every URL."""
    is_empty = F.when(F.col("outcome") == "empty", True).when(
        F.col("outcome") == "found", False
    )
    split_expr = split(is_empty.isNotNull(), F.length("url") % 4 == 0)
    label_cols = split_expr.alias("split"), is_empty.alias("is_empty")
    dataset = materialize(
        with_feature_tokens(probed_urls).select("url", *label_cols, "traits")
    )
    model = fit(filter_train_rows(dataset))
    save_model(dataset.sparkSession, model, output)
    return predict(dataset, model).drop("traits")
