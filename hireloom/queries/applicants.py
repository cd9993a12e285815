"""Queries on stored applicant records and their associated candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hireloom.operators import candidates, estimates
from hireloom.operators.applicant_care import PII_COLUMNS
from hireloom.plans import applicants, privacy
from hireloom.queries.common import (
    EXAMPLE,
    DataSource,
    read_table,
    read_tables,
    trial_warehouse,
)
from hireloom.settings import Settings
from hireloom.sources.tables import Between, scan


def store_and_scan_applicants(
    spark: SparkSession, data: DataSource, settings: Settings = EXAMPLE
) -> DataFrame:
    """Partition applicants by day, then scan the last 30 days for open ones from three sources."""
    warehouse = trial_warehouse(spark, data)
    warehouse.run(applicants.store_by_day)
    date_range = settings.report_range()
    columns = (
        "applicant_id",
        "job_id",
        "email",
        "source",
        "notes",
        "application_date",
        "creation",
    )
    filters = {
        "creation_date": Between(date_range.first, date_range.last),
        "status": "Open",
        "source": [settings.board, "Website", "Referral"],
    }
    return scan(
        warehouse.read("applicants_by_day"), [*columns, "creation_date"], filters
    )


def dedupe_stored_applicants(spark: SparkSession, data: DataSource) -> DataFrame:
    """Deduplicate applications by candidate and job, keeping the first and archiving the rest."""
    return trial_warehouse(spark, data).run(applicants.remove_duplicates)


def expire_applicant_data(
    spark: SparkSession, data: DataSource, settings: Settings = EXAMPLE
) -> DataFrame:
    """Erase the PII of candidates past the retention period without affecting metrics."""
    redacted = trial_warehouse(spark, data).run(privacy.expire_personal_data, settings)
    return redacted.select(
        "applicant_id",
        "expired",
        *PII_COLUMNS,
        "job_id",
        "source",
        "status",
        "creation",
    )


def locate_candidate_data(spark: SparkSession, data: DataSource) -> DataFrame:
    """List every stored application, raw event and resume download for each candidate."""
    return trial_warehouse(spark, data).run(privacy.locate_candidate_data)


def pseudonymize_applicants(
    spark: SparkSession, data: DataSource, settings: Settings = EXAMPLE
) -> DataFrame:
    """Export all applications with HMAC pseudonyms, suppressing small groups' quasi-identifiers."""
    return trial_warehouse(spark, data).run(privacy.export_pseudonymized, settings)


def candidate_identities(spark: SparkSession, data: DataSource) -> DataFrame:
    """Resolve candidate identities by linking applications that share an email or phone number."""
    return candidates.resolve_identities(read_table(spark, data, "applicants"))


def source_attribution(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute first-touch, last-touch and linear source attribution for accepted candidates."""
    return candidates.compute_source_attribution(read_table(spark, data, "applicants"))


def related_jobs(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the top five related jobs for each job, ranked by candidate overlap."""
    return candidates.find_related_jobs(*read_tables(spark, data, "applicants", "jobs"))


def approx_candidate_reach(spark: SparkSession, data: DataSource) -> DataFrame:
    """Estimate each company's distinct candidate count, per month and overall."""
    return estimates.estimate_candidate_reach(
        *read_tables(spark, data, "applicants", "jobs")
    )


def approx_time_to_apply(spark: SparkSession, data: DataSource) -> DataFrame:
    """Estimate median and tail percentiles of time from job opening to application, per source."""
    return estimates.estimate_time_to_apply(
        *read_tables(spark, data, "applicants", "jobs")
    )


def approx_frequent_candidates(spark: SparkSession, data: DataSource) -> DataFrame:
    """Estimate which email addresses apply most frequently, such as agency inboxes."""
    return estimates.estimate_frequent_candidates(read_table(spark, data, "applicants"))
