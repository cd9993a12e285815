"""Queries on incoming applications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hireloom.operators import resumes, webhook
from hireloom.operators.intake import applicant_id_of_event
from hireloom.plans import intake
from hireloom.queries.common import (
    EXAMPLE,
    DataSource,
    read_table,
    read_tables,
    trial_warehouse,
)
from hireloom.settings import Settings


def intake_applications(
    spark: SparkSession, data: DataSource, settings: Settings = EXAMPLE
) -> DataFrame:
    """Ingest the signed webhook log and return each event's outcome and job."""
    return (
        trial_warehouse(spark, data).run(intake.take_in_applications, settings).outcomes
    )


def build_applicants(
    spark: SparkSession, data: DataSource, settings: Settings = EXAMPLE
) -> DataFrame:
    """Return the applicant records created for accepted events during ingestion."""
    intake_result = trial_warehouse(spark, data).run(
        intake.take_in_applications, settings
    )
    return intake_result.applicants.select(
        "event_id",
        "applicant_id",
        "job_id",
        "applicant_name",
        "email",
        "phone",
        "board_application_id",
        "source",
        "status",
        "notes",
        "application_date",
        "creation",
    )


def replay_rejected_events(
    spark: SparkSession, data: DataSource, settings: Settings = EXAMPLE
) -> DataFrame:
    """Ingest the log, replay rejected events, and return each replay's outcome and any applicant."""
    warehouse = trial_warehouse(spark, data)
    warehouse.run(intake.take_in_applications, settings)
    outcomes = warehouse.run(intake.replay_rejected_events, settings).outcomes
    applicant_columns = ("applicant_name", "email", "application_date", "creation")
    applicants = warehouse.read("applicants").select("applicant_id", *applicant_columns)
    joined = outcomes.select("*", applicant_id_of_event()).join(
        applicants, "applicant_id", "left"
    )
    return joined.select("event_id", "outcome", "job_id", *applicant_columns)


def import_by_reference(
    spark: SparkSession, data: DataSource, settings: Settings = EXAMPLE
) -> DataFrame:
    """Import unsigned applications that reference a job by ID and return each event's outcome."""
    return trial_warehouse(spark, data).run(intake.import_applications, settings)


def parse_applications(spark: SparkSession, data: DataSource) -> DataFrame:
    """Parse the webhook log into typed fields, keeping and flagging malformed events."""
    decoded = trial_warehouse(spark, data).run(intake.decode_applications)
    return decoded.drop("received_at", "screening_answers")


def verify_signatures(
    spark: SparkSession, data: DataSource, settings: Settings = EXAMPLE
) -> DataFrame:
    """Verify each webhook event's signature against its raw payload bytes."""
    return webhook.verify_signatures(
        read_table(spark, data, "application_events"), settings
    )


def format_screening_answers(spark: SparkSession, data: DataSource) -> DataFrame:
    """Format each application's screening questions and answers as cover letter text."""
    return webhook.build_cover_letters(read_table(spark, data, "application_events"))


def screening_answer_counts(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the distribution of answers to each screening question."""
    return webhook.count_screening_answers(
        read_table(spark, data, "application_events")
    )


def intake_health(
    spark: SparkSession, data: DataSource, settings: Settings = EXAMPLE
) -> DataFrame:
    """Compute daily webhook metrics: volume, bad signatures, malformed payloads and redeliveries."""
    return webhook.compute_daily_health(
        read_table(spark, data, "application_events"), settings
    )


def catalog_resumes(spark: SparkSession, data: DataSource) -> DataFrame:
    """Match downloaded resumes to their applications and store each under a sanitized file name."""
    return trial_warehouse(spark, data).run(intake.catalog_resumes)


def resume_backlog(
    spark: SparkSession, data: DataSource, settings: Settings = EXAMPLE
) -> DataFrame:
    """Return the resumes that still need to be downloaded.

    Only events with a valid signature are included. Otherwise, anyone could make the downloader
    fetch an arbitrary URL (SSRF).
    """
    events, fetches = read_tables(spark, data, "application_events", "resumes")
    verified_events = events.filter(webhook.signature_ok(spark, settings))
    return resumes.get_download_backlog(resumes.resume_links(verified_events), fetches)


def applicant_notifications(
    spark: SparkSession, data: DataSource, settings: Settings = EXAMPLE
) -> DataFrame:
    """Queue an HR notification for each applicant from the board and return the outbox."""
    warehouse = trial_warehouse(spark, data)
    warehouse.run(intake.notify_hr, settings)
    return warehouse.read("notification_outbox")


def ensure_sources(
    spark: SparkSession, data: DataSource, settings: Settings = EXAMPLE
) -> DataFrame:
    """Ensure the applicant source lookup includes the board and every source in use."""
    return trial_warehouse(spark, data).run(intake.ensure_sources, settings)
