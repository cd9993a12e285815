"""Queries that train models on historical data. Most hold out the latest days for evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.models import forecast, recommender
from hireloom.operators.tallies import tally
from hireloom.plans import campaigns, learning
from hireloom.queries.common import (
    EXAMPLE,
    DataSource,
    read_table,
    read_tables,
    trial_warehouse,
)
from hireloom.settings import Settings


def score_candidates(
    spark: SparkSession,
    data: DataSource,
    settings: Settings = EXAMPLE,
    held_out_days: int = 16,
) -> DataFrame:
    """Predict each new application's acceptance probability from past decisions."""
    cutoff = settings.days_ago(held_out_days)
    return (
        trial_warehouse(spark, data)
        .run(learning.train_candidate_score, cutoff)
        .drop("label")
    )


def predict_job_demand(
    spark: SparkSession,
    data: DataSource,
    settings: Settings = EXAMPLE,
    held_out_days: int = 21,
) -> DataFrame:
    """Predict how many applications each new ad will receive in its first week."""
    cutoff = settings.days_ago(held_out_days)
    return trial_warehouse(spark, data).run(learning.train_job_demand, settings, cutoff)


def predict_job_category(
    spark: SparkSession,
    data: DataSource,
    settings: Settings = EXAMPLE,
    held_out_days: int = 16,
) -> DataFrame:
    """Predict the category of each new or unlabelled job with a model trained on earlier ad text."""
    cutoff = settings.days_ago(held_out_days)
    return trial_warehouse(spark, data).run(learning.train_job_category, cutoff)


def forecast_applications(
    spark: SparkSession,
    data: DataSource,
    settings: Settings = EXAMPLE,
    held_out_days: int = 14,
) -> DataFrame:
    """Forecast two weeks of daily applications per source from trend and weekly seasonality."""
    counts = tally(read_table(spark, data, "applicants"), settings.board)
    return forecast.forecast_applications(
        counts, settings.days_ago(held_out_days).date()
    )


def recommend_jobs(
    spark: SparkSession,
    data: DataSource,
    settings: Settings = EXAMPLE,
    held_out_days: int = 7,
) -> DataFrame:
    """Recommend five open jobs from the last 30 days to each known candidate."""
    applicants, jobs = read_tables(spark, data, "applicants", "jobs")
    cutoff = settings.days_ago(held_out_days)
    is_recent = settings.report_range().holds("creation") & (F.col("creation") < cutoff)
    eligible_jobs = jobs.filter(is_recent & (F.col("status") == "Open"))
    return recommender.recommend(applicants, jobs, eligible_jobs, cutoff)


def ad_word_lifts(spark: SparkSession, data: DataSource) -> DataFrame:
    """Estimate each title or description word's lift in applications, pooled over all A/B tests."""
    return trial_warehouse(spark, data).run(campaigns.learn_wording)


def ad_wording_effects(spark: SparkSession, data: DataSource) -> DataFrame:
    """Suggest words to add to or remove from each open job's ad, with their effect in A/B tests."""
    return trial_warehouse(spark, data).run(campaigns.suggest_wording)
