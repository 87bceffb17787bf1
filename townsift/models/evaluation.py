"""Train/test splitting, model persistence and evaluation on held-out data."""

import logging
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from townsift.sources.stored import StoredTable, new_commit_label
from townsift.sources.tables import create_local_table

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Evaluation:
    """Stored ``predictions`` for all rows, and their ``accuracy`` on the test rows, if there are any."""

    predictions: DataFrame
    accuracy: float | None


def split(is_labelled: Column, is_holdout: Column) -> Column:
    """Assign a row to the train, test or unlabelled split. It depends only on the row, so it is stable across runs."""
    return F.when(~is_labelled, UNLABELLED).when(is_holdout, TEST).otherwise(TRAIN)


def filter_train_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return df.where(F.col("split") == TRAIN)


def save_model(spark: SparkSession, model: PipelineModel, output: str) -> None:
    """Save a new model version under ``output``, and mark it as current only after the save succeeds."""
    version = new_commit_label()
    model.save(f"{output}/models/{version}")
    StoredTable(spark, f"{output}/current_model").replace(
        create_local_table(spark, [(version,)], "name string")
    )


def load_model(spark: SparkSession, output: str) -> PipelineModel:
    """Load the latest model saved under ``output``."""
    (version,) = StoredTable(spark, f"{output}/current_model").read().first()
    return PipelineModel.load(f"{output}/models/{version}")


def evaluate(
    predictions: DataFrame, label_col: str, prediction_col: str, output: str
) -> Evaluation:
    """Store the ``predictions`` and their test ``metrics`` under ``output``, and log the accuracy."""
    spark = predictions.sparkSession
    stored = StoredTable(spark, f"{output}/predictions").replace(predictions)
    is_correct = F.col(label_col).eqNullSafe(F.col(prediction_col)).cast("int")
    metrics = stored.where(F.col("split") == TEST).agg(
        F.count("*").alias("test_rows"), F.avg(is_correct).alias("accuracy")
    )
    test_rows, accuracy = (
        StoredTable(spark, f"{output}/metrics").replace(metrics).first()
    )
    log.info("%s: accuracy %s on %d test rows", prediction_col, accuracy, test_rows)
    return Evaluation(stored, accuracy)
