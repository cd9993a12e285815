"""Predict an application's acceptance probability with logistic regression on past decisions.

Names and addresses are never used as features. Scores reflect past decisions, including their bias,
so they can prioritize applications for review but must not be used to make hiring decisions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hireloom.functions.numbers import round_estimate
from hireloom.functions.text import is_filled, fill_null
from hireloom.models.features import facts, build_hashing_tf, log2_bucket
from hireloom.operators.joins import skew_join
from hireloom.sources.tables import repartition_across_cores

FEATURES = 1 << 12


def build_examples(applicants: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return each applicant's `creation`, feature `tokens` and `label` (null until decided)."""
    job_feature_cols = ("designation", "department", "employment_type", "experience")
    job_features = jobs.select(
        "job_id", *job_feature_cols, F.col("creation").alias("opened")
    )
    tokens = facts(
        "source",
        *job_feature_cols,
        resume=is_filled("resume_attachment"),
        phone=is_filled("phone"),
        days_open=log2_bucket(F.datediff("creation", "opened")),
        letter_length=log2_bucket(F.length("cover_letter")),
    )
    label = F.when(F.col("status") == "Accepted", 1.0).when(
        F.col("status") == "Rejected", 0.0
    )
    return skew_join(
        repartition_across_cores(applicants), job_features, ["job_id"], "left"
    ).select("applicant_id", "creation", tokens.alias("tokens"), label.alias("label"))


def train(examples: DataFrame) -> PipelineModel | None:
    """Fit a model on the labelled examples, or return None if either class is missing."""
    labelled = examples.filter(F.col("label").isNotNull())
    if not labelled.agg(F.min("label") < F.max("label")).first()[0]:
        return None
    # All features are categorical, so training only needs the distinct examples, weighted by count.
    weighted_examples = labelled.groupBy("tokens", "label").count()
    regression = LogisticRegression(
        weightCol="count", regParam=0.01, maxIter=30, tol=1e-4
    )
    return Pipeline(stages=[build_hashing_tf(FEATURES), regression]).fit(
        weighted_examples
    )


def predict(model: PipelineModel | None, new: DataFrame) -> DataFrame:
    """Return each example's `score` and `label`. All scores default to 0.5 if `model` is None."""
    if model is None:
        return new.select("applicant_id", F.lit(0.5).alias("score"), "label")
    score = round_estimate(vector_to_array(F.col("probability"))[1])
    return model.transform(new).select("applicant_id", score.alias("score"), "label")


def quality(predictions: DataFrame) -> DataFrame:
    """Return a single row with the count and ROC AUC of the labelled predictions."""
    # Scores have four decimal places, so the unpartitioned window covers at most 10,001 rows.
    counts_by_score = predictions.groupBy("score").agg(
        F.count_if(F.col("label") == 1).alias("accepted"),
        F.count_if(F.col("label") == 0).alias("rejected"),
    )
    negatives_below = (
        F.sum("rejected").over(Window.orderBy("score")) - F.col("rejected") / 2
    )
    total_pairs = F.sum("accepted").cast("double") * F.sum("rejected")
    return counts_by_score.withColumn(
        "ordered_pairs", F.col("accepted") * negatives_below
    ).agg(
        fill_null(F.sum(F.col("accepted") + F.col("rejected")), 0).alias("held_out"),
        F.try_divide(F.sum("ordered_pairs"), total_pairs).alias("area_under_roc"),
    )
