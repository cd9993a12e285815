"""Queries that run a stream over all available input files and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.functions.text import fill_null
from hireloom.operators.intake import ACCEPTED, DUPLICATE, applicant_id_of_event
from hireloom.operators.joins import skew_join
from hireloom.operators.ranking import last_per_key
from hireloom.plans.applicants import COUNT_SCHEMA
from hireloom.plans.intake import OUTCOME_SCHEMA
from hireloom.plans.monitor import ALERT_SCHEMA
from hireloom.plans.posting import get_tracked_api_postings
from hireloom.queries.common import EXAMPLE, DataSource, trial_warehouse
from hireloom.queries.feeds import REBUILT_FIELDS
from hireloom.settings import FEED_PATH, Settings
from hireloom.sources import feed_files
from hireloom.streaming import applications, campaigns, postings


def stream_applications(
    spark: SparkSession, data: DataSource, settings: Settings = EXAMPLE
) -> DataFrame:
    """Ingest the application stream and return accepted and duplicate event counts per job."""
    warehouse = trial_warehouse(spark, data)
    applications.take_in_applications(warehouse, settings).awaitTermination()
    outcomes = warehouse.snapshot().read_or_empty("intake_outcomes", OUTCOME_SCHEMA)
    return (
        outcomes.filter(F.col("job_id").isNotNull())
        .groupBy("job_id")
        .agg(
            F.count_if(F.col("outcome") == ACCEPTED).alias("accepted"),
            F.count_if(F.col("outcome") == DUPLICATE).alias("duplicates"),
        )
    )


def stream_complete_applicants(
    spark: SparkSession, data: DataSource, settings: Settings = EXAMPLE
) -> DataFrame:
    """Ingest applications and return new applicants with their resume and the job's daily count."""
    warehouse = trial_warehouse(spark, data)
    applications.take_in_applications(
        warehouse, settings, with_counts=True
    ).awaitTermination()
    snapshot = warehouse.snapshot()
    outcomes = snapshot.read_or_empty("intake_outcomes", OUTCOME_SCHEMA)
    accepted_events = outcomes.filter(F.col("outcome") == ACCEPTED).select(
        "event_id", applicant_id_of_event()
    )
    new_applicants = snapshot.read("applicants").join(accepted_events, "applicant_id")
    resume_schema = (
        "event_id bigint, fetch_id bigint, file_name string, file_size bigint"
    )
    resume_files = snapshot.read_or_empty("resume_files", resume_schema).drop(
        "resume_attachment"
    )
    with_resumes = new_applicants.join(
        resume_files, "event_id", "left"
    ).withColumnRenamed("application_date", "day")
    daily_counts = snapshot.read_or_empty("application_counts", COUNT_SCHEMA)
    return skew_join(with_resumes, daily_counts, ["job_id", "day"], "left").select(
        "event_id",
        "job_id",
        "fetch_id",
        "file_name",
        "file_size",
        "resume_attachment",
        "day",
        F.col("applications").alias("day_applications"),
    )


def stream_application_counts(
    spark: SparkSession, data: DataSource, settings: Settings = EXAMPLE
) -> DataFrame:
    """Maintain running application counts per job and day."""
    warehouse = trial_warehouse(spark, data)
    applications.count_applications(warehouse, settings).awaitTermination()
    return warehouse.snapshot().read_or_empty("application_counts", COUNT_SCHEMA)


def stream_attach_resumes(spark: SparkSession, data: DataSource) -> DataFrame:
    """Join the application and resume download streams, regardless of arrival order."""
    warehouse = trial_warehouse(spark, data)
    applications.attach_resumes(warehouse).awaitTermination()
    return warehouse.snapshot().read_or_empty(
        "resume_attachments", applications.ATTACHMENT_SCHEMA
    )


def stream_job_postings(
    spark: SparkSession, data: DataSource, settings: Settings = EXAMPLE
) -> DataFrame:
    """Post each flagged job once and return the new postings with their triggering change event."""
    warehouse = trial_warehouse(spark, data)
    postings.post_saved_jobs(warehouse, settings).awaitTermination()
    snapshot = warehouse.snapshot()
    triggers = snapshot.read_or_empty("posting_triggers", postings.TRIGGER_SCHEMA)
    return skew_join(snapshot.read("postings"), triggers, ["job_id"]).select(
        "job_id",
        "change_id",
        "job_title",
        "company",
        "posted_date",
        "status",
        "board_job_id",
    )


def stream_settle_postings(spark: SparkSession, data: DataSource) -> DataFrame:
    """Update pending API postings to Posted or Error as the board's responses arrive."""
    warehouse = trial_warehouse(spark, data)
    postings.settle_postings(warehouse).awaitTermination()
    return get_tracked_api_postings(warehouse.snapshot()).select(
        "posting_id",
        "job_id",
        "status",
        "attempts",
        "board_job_id",
        "posted_date",
        "last_sync_date",
    )


def stream_failure_alerts(spark: SparkSession, data: DataSource) -> DataFrame:
    """Monitor new posting records and maintain one alert for each day with failures."""
    warehouse = trial_warehouse(spark, data)
    postings.alert_on_failures(warehouse).awaitTermination()
    return warehouse.snapshot().read_or_empty("failure_alerts", ALERT_SCHEMA)


def stream_api_publishing(
    spark: SparkSession, data: DataSource, settings: Settings = EXAMPLE
) -> DataFrame:
    """Run the API publishing stream and return job statuses, board IDs and daily failure counts."""
    warehouse = trial_warehouse(spark, data)
    postings.publish_by_api(warehouse, settings).awaitTermination()
    snapshot = warehouse.snapshot()
    tracked_postings = get_tracked_api_postings(snapshot).select(
        "job_id", "creation", "posting_id", "status"
    )
    latest_postings = last_per_key(
        tracked_postings, ["job_id"], ["creation", "posting_id"]
    )
    with_board_ids = latest_postings.join(
        snapshot.read("jobs").select("job_id", "board_job_id"), "job_id", "left"
    )
    alerts = snapshot.read_or_empty("failure_alerts", ALERT_SCHEMA)
    return skew_join(
        with_board_ids.withColumn("day", F.to_date("creation")),
        alerts.withColumn("day", F.to_date("window_start")),
        ["day"],
        "left",
    ).select(
        "job_id",
        "status",
        "day",
        "board_job_id",
        fill_null("failed_count", 0).alias("day_failures"),
    )


def stream_live_feed(
    spark: SparkSession, data: DataSource, settings: Settings = EXAMPLE
) -> DataFrame:
    """Update the published feed as job changes arrive, then read it back from its fixed path."""
    warehouse = trial_warehouse(spark, data, with_site=True)
    postings.keep_feed_live(warehouse, settings).awaitTermination()
    document_path = f"{warehouse.site}/{FEED_PATH}"
    header = feed_files.read_header(spark, document_path)
    return feed_files.read_entries(spark, [document_path]).select(
        *REBUILT_FIELDS,
        F.lit(header.publisher).alias("publisher"),
        F.lit(header.publisher_url).alias("publisherurl"),
        F.lit(header.last_build_date).alias("last_build_date"),
    )


def stream_campaign_transitions(spark: SparkSession, data: DataSource) -> DataFrame:
    """Trigger a start or an evaluation whenever a campaign becomes Active or Completed."""
    warehouse = trial_warehouse(spark, data)
    campaigns.follow_transitions(warehouse).awaitTermination()
    return warehouse.snapshot().read_or_empty(
        "campaign_actions", campaigns.ACTION_SCHEMA
    )


def stream_campaign_lifecycle(
    spark: SparkSession, data: DataSource, settings: Settings = EXAMPLE
) -> DataFrame:
    """Run A/B tests from change events and applications, and return each campaign's state."""
    warehouse = trial_warehouse(spark, data)
    campaigns.run_lifecycle(warehouse, settings).awaitTermination()
    return campaigns.lifecycle_overview(warehouse.snapshot())
