"""Shared model helpers: holdout cutoff, week indexing, and classifier training and scoring."""

from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_diff, floor, lit

from eventfold.functions.frames import literal_rows, union_by_name

DAYS_PER_WEEK = 7


def holdout_cutoff(log: DataFrame) -> date:
    """Return the cutoff that holds out the log's last week, or an arbitrary date if it is empty."""
    max_date = log.agg(F.max("event_date")).first()[0] or date(2000, 1, 1)
    return max_date - timedelta(DAYS_PER_WEEK)


def weeks_before(cutoff: date) -> Column:
    """Return the week index of `event_date`: 0 ends on the cutoff, 1 precedes it, -1 follows it."""
    return floor(date_diff(lit(cutoff), "event_date") / DAYS_PER_WEEK)


def train_classifier(
    train_df: DataFrame, encoder: Transformer, model_path: str
) -> None:
    """Fit and save a logistic regression of the boolean `label` on the encoder's `features`.

    One featureless row per class acts as a prior, so the model still outputs a probability when
    the training data is empty or has a single class.
    """
    prior = literal_rows(train_df.sparkSession, [(False,), (True,)], "label BOOLEAN")
    smoothed = (
        union_by_name([train_df, prior])
        .fillna(0)
        .withColumn("label", col("label").cast("double"))
    )
    classifier = LogisticRegression(regParam=0.003, maxIter=40, tol=1e-4)
    Pipeline(stages=[encoder, classifier]).fit(smoothed).save(model_path)


def with_probability(df: DataFrame, model_path: str, output_col: str) -> DataFrame:
    """Add a saved classifier's positive-class probability as `output_col`."""
    scored = PipelineModel.load(model_path).transform(df)
    return scored.select(
        *df.columns, vector_to_array(col("probability"))[1].alias(output_col)
    )
