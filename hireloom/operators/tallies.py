"""Additive application counts that can be re-aggregated to a coarser grain.

A counts DataFrame has the measures `applications` and `board_applications`, and a subset of the
dimensions `job_id`, `source` and `day`. Reports pre-aggregate it to the dimensions they need before
joining to avoid skew: a job with a third of all applications contributes only a few rows to a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.functions.numbers import ratio, total
from hireloom.functions.terms import source_label

COUNT_MEASURES = ("applications", "board_applications")
# Total days from job opening to application, and the number of applications in that total.
TIME_TO_APPLY_MEASURES = ("days_waited", "timed_applications")


def tally(applicants: DataFrame, board: str) -> DataFrame:
    """Return counts at the finest grain, one row per applicant. A null source becomes `Unknown`."""
    return applicants.select(
        "job_id",
        source_label(),
        F.to_date("creation").alias("day"),
        F.lit(1).alias("applications"),
        F.col("source").eqNullSafe(board).cast("int").alias("board_applications"),
    )


def sum_by(counts: DataFrame, *dimensions: Column | str) -> DataFrame:
    """Group by the given dimensions and sum the measures present in `counts`."""
    measures = [
        name
        for name in (*COUNT_MEASURES, *TIME_TO_APPLY_MEASURES)
        if name in counts.columns
    ]
    return counts.groupBy(*dimensions).agg(*map(total, measures))


def with_time_to_apply(
    counts: DataFrame, jobs: DataFrame, how: str = "left"
) -> DataFrame:
    """Aggregate by job, source and day, and add the job's `company` and `TIME_TO_APPLY_MEASURES`.

    These measures are null for applications that predate their job or have no matching job. A
    `right` join keeps jobs without applications instead of applications without a job.
    """
    job_openings = jobs.select(
        "job_id", "company", F.to_date("creation").alias("opened")
    )
    days_to_apply = F.datediff("day", "opened")
    timed_count = F.when(days_to_apply >= 0, F.col("applications"))
    joined = sum_by(counts, "job_id", "source", "day").join(job_openings, "job_id", how)
    return joined.withColumns(
        {"days_waited": timed_count * days_to_apply, "timed_applications": timed_count}
    )


def avg_time_to_apply() -> Column:
    """Return `avg_time_to_apply` in days from summed `TIME_TO_APPLY_MEASURES`; 0 without data."""
    return ratio(*TIME_TO_APPLY_MEASURES).alias("avg_time_to_apply")
