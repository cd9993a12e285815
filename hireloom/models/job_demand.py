"""Ridge regression that predicts an ad's first-week application count from its fields.

The target is log-transformed so that a single outlier can't dominate the fit. The model is solved
with the normal equations, which need only one pass over the jobs.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.functions.numbers import round_estimate
from hireloom.functions.terms import has_salary
from hireloom.functions.text import fill_null
from hireloom.models.features import facts, build_hashing_tf, log2_bucket, word_tokens
from hireloom.operators.joins import skew_join

FIRST_WEEK = timedelta(days=7)
FEATURES = 1 << 9


def examples(jobs: DataFrame, applicants: DataFrame, cutoff: datetime) -> DataFrame:
    """Build one example per job: `creation`, feature `tokens` and first-week `actual_applications`.

    `actual_applications` is null unless the first week ended before `cutoff`.
    """
    job_open_times = jobs.select("job_id", F.col("creation").alias("opened"))
    applied_at = F.col("creation")
    opened_at = F.col("opened")
    demand = (
        skew_join(applicants.select("job_id", "creation"), job_open_times, ["job_id"])
        .filter(
            (applied_at >= opened_at) & (applied_at < opened_at + F.lit(FIRST_WEEK))
        )
        .groupBy("job_id")
        .count()
    )
    categorical_tokens = facts(
        "designation",
        "department",
        "employment_type",
        "experience",
        "country",
        "post_to_board",
        "variant",
        salary_shown=has_salary(),
        salary=log2_bucket(F.col("upper_range")),
        text_length=log2_bucket(F.length("description")),
    )
    actual = F.when(F.col("creation") < cutoff - FIRST_WEEK, fill_null("count", 0))
    return jobs.join(demand, "job_id", "left").select(
        "job_id",
        "creation",
        F.concat(categorical_tokens, word_tokens("job_title")).alias("tokens"),
        actual.alias("actual_applications"),
    )


def train(training_data: DataFrame) -> PipelineModel | None:
    """Fit the model on examples with a complete first week. Return None if there are none."""
    labelled = training_data.withColumn("label", F.log1p("actual_applications")).dropna(
        subset="label"
    )
    if labelled.isEmpty():
        return None
    regression = LinearRegression(
        solver="normal", regParam=0.005, standardization=False
    )
    return Pipeline(stages=[build_hashing_tf(FEATURES), regression]).fit(labelled)


def predict(model: PipelineModel | None, new: DataFrame) -> DataFrame:
    """Return each example's typical `predicted_applications` (0 without a model) and actuals."""
    scored = (
        new.withColumn("prediction", F.lit(0.0))
        if model is None
        else model.transform(new)
    )
    predicted = round_estimate(F.greatest(F.expm1("prediction"), F.lit(0.0)))
    return scored.select(
        "job_id", predicted.alias("predicted_applications"), "actual_applications"
    )


def quality(predictions: DataFrame) -> DataFrame:
    """Return one row with the count, MAE and log-scale correlation of labelled predictions."""
    predicted = F.col("predicted_applications")
    actual = F.col("actual_applications")
    x, y = F.log1p(predicted), F.log1p(actual)
    return predictions.filter(actual.isNotNull()).agg(
        F.count("*").alias("held_out"),
        F.avg(F.abs(predicted - actual)).alias("mean_absolute_error"),
        F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)).alias(
            "log_correlation"
        ),
    )
