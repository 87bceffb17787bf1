"""Job category classification, trained on a small set of hand-labelled postings.

Naive Bayes trains in one pass, tolerates some label noise, and sums integer counts, so the model is
deterministic regardless of partitioning. Feature hashing keeps the model size fixed.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townsift.functions.text import words
from townsift.models.evaluation import (
    Evaluation,
    evaluate,
    save_model,
    split,
    filter_train_rows,
)
from townsift.plans.details import extract_latest_parts
from townsift.sources.scratch import materialize

NUM_FEATURES = 2**16
# Weight of a word in the job title relative to a word on the detail page.
TITLE_WEIGHT = 3


def with_words(postings: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """Replace ``title`` with a ``words`` column of tokens from each job's title and latest detail page."""
    text = F.concat_ws(" ", "title", "paragraphs", "requirements")
    pages = extract_latest_parts(
        detail_pages, "title", "paragraphs", "requirements"
    ).select("job_id", text.alias("page"))
    jobs = postings.join(pages, "job_id", "left").fillna("", ["title", "page"])
    weighted_title = F.flatten(F.array_repeat(words(F.col("title")), TITLE_WEIGHT))
    return jobs.withColumn(
        "words", F.concat(weighted_title, words(F.col("page")))
    ).drop("title", "page")


def fit(train_df: DataFrame) -> PipelineModel:
    """Fit a pipeline that predicts ``predicted_category`` from the ``words`` column."""
    indexer = StringIndexer(
        inputCol="category", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(train_df)
    stages = [
        HashingTF(inputCol="words", outputCol="features", numFeatures=NUM_FEATURES),
        NaiveBayes(smoothing=0.1),
        IndexToString(
            inputCol="prediction", outputCol="predicted_category", labels=indexer.labels
        ),
    ]
    return Pipeline(stages=stages).fit(indexer.transform(train_df))


def classify_postings(
    postings: DataFrame, detail_pages: DataFrame, labels: DataFrame, output: str
) -> Evaluation:
    """Train a model, save it for ``load_model``, and classify every posting (``job_id``, ``title``)."""
    split_col = split(F.col("category").isNotNull(), F.col("job_id").rlike(r"[05]\z"))
    jobs = with_words(postings.select("job_id", "title"), detail_pages).join(
        labels, "job_id", "left"
    )
    jobs = materialize(jobs.withColumn("split", split_col))
    if filter_train_rows(jobs).isEmpty():
        predictions = jobs.withColumn("predicted_category", F.lit(None).cast("string"))
    else:
        model = fit(filter_train_rows(jobs))
        save_model(jobs.sparkSession, model, output)
        predictions = model.transform(jobs)
    result = predictions.select("job_id", "split", "category", "predicted_category")
    return evaluate(result, "category", "predicted_category", output)
