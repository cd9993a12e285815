"""Queries on the job change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hireloom.operators import job_changes
from hireloom.plans import vacancies
from hireloom.queries.common import EXAMPLE, DataSource, read_tables, trial_warehouse
from hireloom.settings import Settings


def merge_job_changes(spark: SparkSession, data: DataSource) -> DataFrame:
    """Upsert changes into the jobs table. Late or duplicate events never overwrite newer data."""
    merged_jobs = trial_warehouse(spark, data).run(vacancies.merge_job_changes)
    return merged_jobs.select(
        "job_id",
        "action",
        "job_title",
        "company",
        "department",
        "status",
        "upper_range",
        "post_to_board",
        "board_job_id",
        "campaign_id",
        "creation",
        "modified",
    )


def job_status_history(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return each job's status and posting flag history as validity intervals (SCD Type 2)."""
    return trial_warehouse(spark, data).run(vacancies.build_status_history)


def job_audit_trail(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return field-level changes with old and new values, flagging those made after publishing."""
    return trial_warehouse(spark, data).run(vacancies.build_audit_trail)


def applications_by_job_state(
    spark: SparkSession, data: DataSource, settings: Settings = EXAMPLE
) -> DataFrame:
    """Count applications by job status as of the application time, to detect stale job ads."""
    applicants, changes = read_tables(spark, data, "applicants", "record_changes")
    return job_changes.count_applications_by_job_state(
        applicants, changes, settings.board
    )
