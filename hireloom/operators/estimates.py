"""Approximate metrics from sketches: fixed-size summaries built per partition and then merged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.functions.dates import hours_between
from hireloom.functions.numbers import total
from hireloom.functions.terms import email_key, source_label
from hireloom.operators.joins import skew_join

# A theta sketch of 2^13 hashes is exact up to that cardinality, with about 1.1% error above it.
REACH_SKETCH_LG_K = 13
# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
# An email is frequent if it accounts for at least one in this many applications.
FREQUENT_ONE_IN = 1_000
# Partial sketches are first merged in this many groups, so no single task reads them all.
MERGE_GROUPS = 256


def estimate_candidate_reach(applicants: DataFrame, jobs: DataFrame) -> DataFrame:
    """Count applications and estimate distinct candidates per company, by month and `all` time.

    The all-time estimate merges the monthly sketches instead of rescanning the applicants. A theta
    sketch keeps the smallest hashes, so duplicates and row order don't affect the estimate.
    """
    applications = applicants.select(
        "job_id", email_key(), F.date_format("creation", "yyyy-MM").alias("month")
    ).dropna()
    monthly_sketches = (
        skew_join(applications, jobs.select("job_id", "company").dropna(), ["job_id"])
        .withColumn("group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("company", "month", "group")
        .agg(
            F.count("*").alias("applications"),
            F.theta_sketch_agg("email_key", REACH_SKETCH_LG_K).alias("sketch"),
        )
    )
    distinct_candidates = F.theta_sketch_estimate(
        F.theta_union_agg("sketch", REACH_SKETCH_LG_K)
    )
    return (
        monthly_sketches.withColumn("period", F.explode(F.array("month", F.lit("all"))))
        .groupBy("company", "period")
        .agg(total("applications"), distinct_candidates.alias("candidates"))
    )


def estimate_time_to_apply(applicants: DataFrame, jobs: DataFrame) -> DataFrame:
    """Estimate `QUANTILES` of the hours from job creation to application, per source."""
    job_open_times = jobs.select("job_id", F.col("creation").alias("opened"))
    hours = hours_between("opened", "creation")
    quantiles = F.percentile_approx(hours, list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        skew_join(
            applicants.select("job_id", source_label(), "creation"),
            job_open_times,
            ["job_id"],
        )
        .filter(F.col("creation") >= F.col("opened"))
        .groupBy("source")
        .agg(
            F.count("*").alias("applications"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def estimate_frequent_candidates(
    applicants: DataFrame, one_in: int = FREQUENT_ONE_IN
) -> DataFrame:
    """Find emails with at least 1/`one_in` of all applications, shuffling only sketches.

    The frequent-items sketch never underestimates, so there are no false negatives. With 16
    counters per possible result, it overestimates by less than a quarter of the threshold.
    """
    max_items_tracked = F.lit(16 * one_in)
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("email_key"), max_items_tracked
    )
    partial_sketches = (
        applicants.select(
            email_key(), (F.spark_partition_id() % MERGE_GROUPS).alias("group")
        )
        .dropna()
        .groupBy("group")
        .agg(F.count("*").alias("total_applications"), sketch.alias("sketch"))
    )
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        total("total_applications"),
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
    )
    top_k = F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(2 * one_in))
    return merged.select(
        F.inline(top_k).alias("email_key", "applications"), "total_applications"
    ).filter(F.col("applications") * one_in >= F.col("total_applications"))
