"""Queries on bulk operations."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hireloom.operators.bulk import SELECTION_LIMIT, find_jobs, most_recently_modified
from hireloom.plans import bulk
from hireloom.queries.common import (
    EXAMPLE,
    EXAMPLE_COMPANY,
    DataSource,
    read_table,
    trial_warehouse,
)
from hireloom.settings import ALL_TIME, DateRange, Settings

_SINCE_NOVEMBER = DateRange(first=date(2023, 11, 1))


def select_jobs(
    spark: SparkSession,
    data: DataSource,
    company: str | None = EXAMPLE_COMPANY,
    department: str | None = None,
    status: str | None = "Open",
    created: DateRange | None = _SINCE_NOVEMBER,
    limit: int = SELECTION_LIMIT,
) -> DataFrame:
    """Select the most recently modified jobs that match the filters, for a bulk operation."""
    jobs = read_table(spark, data, "jobs")
    filtered_jobs = find_jobs(jobs, company, department, status, created or ALL_TIME)
    return most_recently_modified(filtered_jobs, limit)


def run_bulk_requests(
    spark: SparkSession, data: DataSource, settings: Settings = EXAMPLE
) -> DataFrame:
    """Run all queued bulk requests and return the outcome for each selected job."""
    return trial_warehouse(spark, data).run(bulk.run_requests, settings).drop("action")


def bulk_update_jobs(
    spark: SparkSession, data: DataSource, settings: Settings = EXAMPLE
) -> DataFrame:
    """Return each job's status and posting flag after applying all queued requests."""
    jobs = trial_warehouse(spark, data).run(bulk.update_jobs, settings)
    return jobs.select("job_id", "status", "post_to_board", "changed")


def bulk_update_ledger(
    spark: SparkSession, data: DataSource, settings: Settings = EXAMPLE
) -> DataFrame:
    """Return the posting ledger after applying all queued enable and remove requests."""
    postings = trial_warehouse(spark, data).run(bulk.update_ledger, settings)
    return postings.select(
        "job_id", "old_posting_id", "status", "board_job_id", "posted_date"
    )


def bulk_summary(
    spark: SparkSession, data: DataSource, settings: Settings = EXAMPLE
) -> DataFrame:
    """Return the number of successful and failed jobs for each queued request."""
    return bulk.RequestQueue.pending(
        trial_warehouse(spark, data).snapshot(), settings
    ).summaries()
