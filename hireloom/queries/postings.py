"""Queries on publishing jobs and on the posting ledger."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.functions.markup import escape_xml
from hireloom.operators import board_api, ledger, listings, posting_health
from hireloom.operators.joins import skew_join
from hireloom.plans import daily_run, monitor, posting
from hireloom.queries.common import (
    EXAMPLE,
    DataSource,
    read_table,
    read_tables,
    trial_warehouse,
)
from hireloom.settings import API, XML_FEED, Settings
from hireloom.sources import feed_files


def normalize_jobs(
    spark: SparkSession, data: DataSource, settings: Settings = EXAMPLE
) -> DataFrame:
    """Normalize jobs to the 15-field schema shared by all publishing methods."""
    return listings.normalize_jobs(read_table(spark, data, "jobs"), settings)


def post_jobs_by_feed(
    spark: SparkSession, data: DataSource, settings: Settings = EXAMPLE
) -> DataFrame:
    """Publish flagged, unposted jobs through the XML feed and return the new ledger rows."""
    warehouse = trial_warehouse(spark, data)
    return warehouse.run(posting.post_jobs, replace(settings, method=XML_FEED)).select(
        "job_id",
        "posting_id",
        "status",
        "integration_method",
        "board_job_id",
        "job_url",
        "xml_feed_included",
        "posted_date",
        "last_sync_date",
        "job_title",
        "company",
        "application_url",
    )


def post_jobs_by_api(
    spark: SparkSession, data: DataSource, settings: Settings = EXAMPLE
) -> DataFrame:
    """Post flagged, unposted jobs through the API and resolve their status from logged responses."""
    warehouse = trial_warehouse(spark, data)
    return warehouse.run(posting.post_jobs, replace(settings, method=API)).select(
        "job_id",
        "integration_method",
        "status",
        "board_job_id",
        "job_url",
        "error_message",
        "posted_date",
        "last_sync_date",
    )


def build_api_requests(
    spark: SparkSession, data: DataSource, settings: Settings = EXAMPLE
) -> DataFrame:
    """Queue a JSON create-job request for each flagged job and return the outbox."""
    warehouse = trial_warehouse(spark, data)
    warehouse.run(posting.queue_requests, settings)
    return warehouse.read("api_outbox")


def parse_api_responses(spark: SparkSession, data: DataSource) -> DataFrame:
    """Classify each board API response as a success or failure, with its posting details or error."""
    responses = read_table(spark, data, "api_responses")
    return board_api.classify_responses(responses).drop("received_at")


def expire_closed_postings(
    spark: SparkSession, data: DataSource, settings: Settings = EXAMPLE
) -> DataFrame:
    """Expire postings for closed or deleted jobs and return the resulting state of all postings."""
    warehouse = trial_warehouse(spark, data)
    expired = warehouse.run(posting.expire_closed_postings, settings)
    snapshot = warehouse.snapshot()
    true_lit = F.lit(True)
    takedowns = snapshot.read("takedown_outbox").select(
        "posting_id", true_lit.alias("takedown_queued")
    )
    entries = feed_files.read_elements(spark, snapshot.paths("feed"))
    feed_references = entries.select("reference", true_lit.alias("in_feed")).distinct()
    postings = snapshot.read("postings").withColumn("reference", escape_xml("job_id"))
    return (
        skew_join(postings, feed_references, ["reference"], "left")
        .join(expired.select("posting_id", "reason"), "posting_id", "left")
        .join(takedowns.distinct(), "posting_id", "left")
        .fillna(False, ["takedown_queued", "in_feed"])
        .select(
            "posting_id",
            "job_id",
            "status",
            "reason",
            "xml_feed_included",
            "last_sync_date",
            "takedown_queued",
            "in_feed",
        )
    )


def stamp_sync(
    spark: SparkSession, data: DataSource, settings: Settings = EXAMPLE
) -> DataFrame:
    """Mark postings that have a board job ID as synced and report the rest as failures."""
    sync_results = trial_warehouse(spark, data).run(posting.sync_statuses, settings)
    return sync_results.select(
        "posting_id", "job_id", "status", "success", "message", "last_sync_date"
    )


def enrich_postings(
    spark: SparkSession, data: DataSource, settings: Settings = EXAMPLE
) -> DataFrame:
    """Enrich each ledger row with its job's details, location, salary range and application URL."""
    enriched = trial_warehouse(spark, data).run(posting.enrich_postings, settings)
    return enriched.select("posting_id", "job_id", *ledger.DETAIL_COLUMNS)


def backfill_board_job_ids(spark: SparkSession, data: DataSource) -> DataFrame:
    """Backfill board job IDs from the ledger into the jobs table."""
    jobs = trial_warehouse(spark, data).run(posting.backfill_board_ids)
    return jobs.select("job_id", "board_job_id", "changed")


def posting_status(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return each job's latest posting status and whether it is still waiting to be posted."""
    return ledger.posting_status(*read_tables(spark, data, "jobs", "postings"))


def audit_ledger(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return ledger rows that fail integrity checks, such as orphans or live ads for closed jobs."""
    return ledger.audit(*read_tables(spark, data, "postings", "jobs"))


def posting_failure_causes(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count failed postings by publishing method and cause to help prioritize fixes."""
    return posting_health.count_failures_by_cause(read_table(spark, data, "postings"))


def daily_monitor(
    spark: SparkSession, data: DataSource, settings: Settings = EXAMPLE
) -> DataFrame:
    """Run the daily health check: alert on failures in the last 24 hours and rebuild the feed."""
    log_entry = monitor.run_daily_monitor(trial_warehouse(spark, data), settings)
    return log_entry.select("failed_count", "alert", "message", "feed_jobs")


def daily_recruiting_run(
    spark: SparkSession, data: DataSource, settings: Settings = EXAMPLE
) -> DataFrame:
    """Run the daily pipeline from job saves to the CSV report and return each stage's row count."""
    return daily_run.run_day(trial_warehouse(spark, data), settings)
