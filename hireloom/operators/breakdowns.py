"""Application metrics aggregated by company, location and time."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hireloom.functions.dates import week_start
from hireloom.functions.numbers import percent, total
from hireloom.functions.terms import UNKNOWN, application_counts
from hireloom.functions.text import fill_null
from hireloom.operators.tallies import (
    COUNT_MEASURES,
    TIME_TO_APPLY_MEASURES,
    avg_time_to_apply,
    sum_by,
    with_time_to_apply,
)
from hireloom.sources.tables import create_local_df


def application_cube(counts: DataFrame, jobs: DataFrame) -> DataFrame:
    """Build a cube of application metrics by company, source and week, with all subtotals.

    A rolled-up dimension is null and sets its bit in `level`: 4 for company, 2 for source and 1
    for week. The input is pre-aggregated, so the 8x expansion doesn't apply to applicant rows.
    """
    dimensions = ("company", "source", "week_start")
    base_aggregates = sum_by(
        with_time_to_apply(counts, jobs),
        fill_null("company", UNKNOWN).alias("company"),
        "source",
        week_start("day").alias("week_start"),
    )
    return (
        base_aggregates.cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("level"),
            *map(total, (*COUNT_MEASURES, *TIME_TO_APPLY_MEASURES)),
        )
        .select("level", *dimensions, *COUNT_MEASURES, avg_time_to_apply())
    )


def hiring_funnel(
    jobs: DataFrame, postings: DataFrame, applicants: DataFrame, board: str
) -> DataFrame:
    """Count jobs per company at each board funnel stage; a stage requires all earlier ones."""
    posting_counts = postings.groupBy("job_id").agg(
        F.count("posted_date").alias("publications")
    )
    hire_counts = (
        applicants.filter(F.col("source") == board)
        .groupBy("job_id")
        .agg(F.count_if(F.col("status") == "Accepted").alias("hires"))
    )
    stages = {
        "flagged": F.col("post_to_board"),
        "submitted": F.col("publications").isNotNull(),
        "published": F.col("publications") > 0,
        "applied": F.col("hires").isNotNull(),
        "hired": F.col("hires") > 0,
    }
    reached_stage = F.lit(True)
    stage_counts = [F.count("*").alias("jobs")]
    for name, condition in stages.items():
        reached_stage &= condition
        stage_counts.append(F.count_if(reached_stage).alias(name))
    job_metrics = jobs.join(posting_counts, "job_id", "left").join(
        hire_counts, "job_id", "left"
    )
    return job_metrics.groupBy(fill_null("company", UNKNOWN).alias("company")).agg(
        *stage_counts
    )


def location_performance(counts: DataFrame, jobs: DataFrame) -> DataFrame:
    """Aggregate job and application counts by country, state and city.

    The exact median is memory-safe for any city size: Spark keeps one counter per distinct value,
    and n applications yield fewer than sqrt(2n) + 1 distinct per-job counts.
    """
    location = (
        fill_null(F.trim(name), "").alias(name) for name in ("country", "state", "city")
    )
    return (
        jobs.join(sum_by(counts, "job_id"), "job_id", "left")
        .groupBy(*location)
        .agg(
            F.count("*").alias("jobs"),
            F.count_if(F.col("applications").isNull()).alias(
                "jobs_without_applications"
            ),
            *map(total, COUNT_MEASURES),
            F.median(fill_null("applications", 0)).alias("median_applications"),
        )
    )


def peak_hours(applicants: DataFrame, board: str) -> DataFrame:
    """Return application count, share and rank for all 168 hours of the week (Monday is 1)."""
    hour_spine = create_local_df(
        applicants.sparkSession,
        product(range(1, 8), range(24)),
        "weekday int, hour int",
    )
    counts = applicants.groupBy(
        (F.weekday("creation") + 1).alias("weekday"), F.hour("creation").alias("hour")
    ).agg(*application_counts(board))
    hourly = sum_by(
        counts.unionByName(hour_spine, allowMissingColumns=True), "weekday", "hour"
    )
    return hourly.withColumns(
        {
            "percentage": percent(
                "applications", F.sum("applications").over(Window.partitionBy())
            ),
            "peak_rank": F.rank().over(Window.orderBy(F.desc("applications"))),
        }
    )


def application_cohorts(counts: DataFrame, jobs: DataFrame) -> DataFrame:
    """Aggregate applications by weekly job-creation cohort and job age in weeks."""
    job_cohorts = jobs.select(
        "job_id",
        F.to_date("creation").alias("opened"),
        week_start("creation").alias("cohort_week"),
    )
    age_days = F.datediff("day", "opened")
    weekly_counts = (
        sum_by(counts, "job_id", "day")
        .join(job_cohorts, "job_id")
        .filter(age_days >= 0)
        .groupBy("cohort_week", F.floor(age_days / 7).cast("int").alias("age_week"))
        .agg(total("applications"), F.count_distinct("job_id").alias("active_jobs"))
    )
    cohort_sizes = job_cohorts.groupBy("cohort_week").agg(
        F.count("*").alias("cohort_jobs")
    )
    running_sum = F.sum("applications").over(
        Window.partitionBy("cohort_week").orderBy("age_week")
    )
    return weekly_counts.join(cohort_sizes, "cohort_week").select(
        "cohort_week",
        "age_week",
        "cohort_jobs",
        "applications",
        "active_jobs",
        (running_sum / F.col("cohort_jobs")).alias("cumulative_per_job"),
    )
