"""Estimate annual pay for every job from the postings that state it.

A ridge regression, fitted in one pass over the data, predicts log pay from a posting's feature tokens.
The prediction interval comes from out-of-fold residuals of the same type of model (Vovk,
"Cross-conformal predictors", 2015), so it assumes nothing about how pay is distributed.
"""

import logging

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, SQLTransformer
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townsift.functions.text import tokenize_words
from townsift.models.evaluation import TEST, save_model, split, filter_train_rows
from townsift.plans.details import TERM_PATTERNS
from townsift.plans.vacancies import parse_fields_with_pay
from townsift.sources.scratch import materialize
from townsift.sources.stored import StoredTable

MAX_FEATURES = 1_000
INTERVAL_COVERAGE = 0.8
ESTIMATE_COLUMNS = ("predicted", "low", "high")

_RIDGE_PENALTY = 0.01
# Log pay is quantized to multiples of 1 / _STEPS, so that sums are exact and independent of row order.
_STEPS = 1024
# Log pay beyond plus or minus this limit is treated as a data entry error and clipped.
_LOG_LIMIT = 30.0

log = logging.getLogger(__name__)


def with_feature_tokens(jobs: DataFrame) -> DataFrame:
    """Replace each job's detail fields with ``traits``: feature tokens for its terms, title and description."""
    tokens_by_field = {
        name: tokenize_words(F.coalesce(name, F.lit("")))
        for name in ("title", "description")
    }
    tokens_by_field |= {
        name: F.array(F.col(name).cast("string")) for name in TERM_PATTERNS
    }

    def prefix_tokens(name: str) -> Column:
        return F.transform(
            tokens_by_field[name], lambda token: F.concat_ws(" ", F.lit(name), token)
        )

    return jobs.withColumn(
        "traits", F.array_distinct(F.concat(*map(prefix_tokens, tokens_by_field)))
    ).drop(*tokens_by_field)


def fit(train_df: DataFrame) -> PipelineModel:
    """Fit a model on ``job_id``, ``traits`` and ``pay`` that adds ``predicted``, ``low`` and ``high``."""
    token_counts = (
        train_df.select(F.explode("traits").alias("trait")).groupBy("trait").count()
    )
    vocabulary = [
        row.trait
        for row in token_counts.orderBy(F.desc("count"), "trait").take(MAX_FEATURES)
    ]
    vectorizer = CountVectorizerModel.from_vocabulary(vocabulary, "traits", "features")
    label = (
        F.round(
            F.least(F.greatest(F.log("pay"), F.lit(-_LOG_LIMIT)), F.lit(_LOG_LIMIT))
            * _STEPS
        )
        / _STEPS
    )
    vectorized = vectorizer.transform(train_df).select(
        "features", label.alias("label"), (F.crc32("job_id") % 2).alias("fold")
    )
    amount_exprs = (
        f"exp(round(prediction + {offset}, 6)) AS {name}"
        for name, offset in zip(
            ESTIMATE_COLUMNS, (0, *_estimate_residual_interval(vectorized))
        )
    )
    inverse_transform = SQLTransformer(
        statement=f"SELECT *, {', '.join(amount_exprs)} FROM __THIS__"
    )
    return PipelineModel([vectorizer, _fit_regression(vectorized), inverse_transform])


def estimate_pay(job_pages: DataFrame, output: str, currency: str = "£") -> DataFrame:
    """Return each job's stated annual ``pay`` in ``currency``, its ``predicted`` pay and an 80% prediction interval.

    A fifth of the jobs with stated pay are held out for testing, and the pay text is excluded from the features.
    Estimates are null if there are no training rows. Writes the model (for ``load_model``), the ``predictions``
    and the test ``metrics`` (mean absolute log error and interval coverage) under ``output``.
    """
    spark, pay = job_pages.sparkSession, F.col("pay")
    stated_pay = F.when(
        (pay["currency"] == currency) & (pay["amount"] > 0), pay["amount"]
    )
    jobs = with_feature_tokens(parse_fields_with_pay(job_pages)).withColumn(
        "pay", stated_pay
    )
    jobs = materialize(
        jobs.withColumn(
            "split", split(pay.isNotNull(), F.col("job_id").rlike(r"[05]\z"))
        )
    )
    if filter_train_rows(jobs).isEmpty():
        predictions = jobs.withColumns(
            dict.fromkeys(ESTIMATE_COLUMNS, F.lit(None).cast("double"))
        )
    else:
        model = fit(filter_train_rows(jobs))
        save_model(spark, model, output)
        predictions = model.transform(jobs)
    result = StoredTable(spark, f"{output}/predictions").replace(
        predictions.select("job_id", "split", "pay", *ESTIMATE_COLUMNS)
    )
    metrics = result.where(F.col("split") == TEST).agg(
        F.count("*").alias("test_rows"),
        F.avg(F.abs(F.log("predicted") - F.log(pay))).alias("error"),
        F.avg(pay.between(F.col("low"), F.col("high")).cast("int")).alias(
            "within_range"
        ),
    )
    log.info(
        "pay: %s",
        StoredTable(spark, f"{output}/metrics").replace(metrics).first().asDict(),
    )
    return result


def _fit_regression(train_df: DataFrame) -> LinearRegressionModel:
    return LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(train_df)


def _estimate_residual_interval(train_df: DataFrame) -> tuple[float, float]:
    """Return the log-scale lower and upper interval offsets from two-fold cross-validation residuals."""
    folds = [train_df.where(F.col("fold") == fold_id) for fold_id in (0, 1)]
    if any(fold.isEmpty() for fold in folds):
        return 0.0, 0.0
    first_scored, second_scored = (
        _fit_regression(train).transform(holdout)
        for train, holdout in (folds, folds[::-1])
    )
    # Rounded residuals have few distinct values, which bounds the aggregation state of the exact percentile.
    residual = F.round(F.col("label") - F.col("prediction"), 3)
    ((low, high),) = (
        first_scored.union(second_scored)
        .agg(
            F.percentile(
                residual, [(1 - INTERVAL_COVERAGE) / 2, (1 + INTERVAL_COVERAGE) / 2]
            )
        )
        .first()
    )
    return min(low, 0.0), max(high, 0.0)
