"""Streams that post jobs and track posting status."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hireloom.operators import job_changes, posting_health
from hireloom.plans import feed, monitor, posting, vacancies
from hireloom.plans.maintenance import cluster_deliveries
from hireloom.settings import API, XML_FEED, Settings
from hireloom.sources.scratch import materialize
from hireloom.sources.topics import FAILURES_TOPIC
from hireloom.sources.warehouse import Transaction, Warehouse
from hireloom.streaming import runner
from hireloom.streaming.runner import (
    AVAILABLE_NOW,
    ChainedQuery,
    TriggerConfig,
    read_input_stream,
)

TRIGGER_SCHEMA = "job_id string, change_id bigint"


def post_saved_jobs(
    warehouse: Warehouse, settings: Settings, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Post each flagged job once, on the first change event that requests it.

    Jobs are deduplicated against the ledger itself, and a batch reads only the pages that may
    contain its jobs. `posting_triggers` records which change triggered each posting.
    """
    post_requests = job_changes.filter_post_requests(
        read_input_stream(warehouse, "record_changes", pace)
    )

    def process_batch(tx: Transaction, batch: DataFrame) -> None:
        cluster_deliveries(tx)
        requested_jobs = materialize(job_changes.get_first_job_versions(batch))
        posted_jobs, _ = posting.submit_jobs(tx, settings, requested_jobs)
        tx.append("posting_triggers", posted_jobs.select("job_id", "change_id"))

    return runner.start(warehouse, "job_postings", post_requests, process_batch, pace)


def settle_postings(
    warehouse: Warehouse, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Update pending API postings to `Posted` or `Error` as the job board's responses arrive."""

    def process_batch(tx: Transaction, batch: DataFrame) -> None:
        cluster_deliveries(tx)
        posting.settle_postings(tx, batch)

    responses = read_input_stream(warehouse, "api_responses", pace)
    return runner.start(warehouse, "settle_postings", responses, process_batch, pace)


def alert_on_failures(
    warehouse: Warehouse, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Update `failure_alerts` as postings arrive from the source or other jobs.

    Spark aggregates daily failure counts in its state store and never reads the ledger. A job that
    clears a failure emits a -1 retraction, which decrements that day's count however late it is.
    """
    daily_failures = posting_health.count_failures_per_day(
        runner.read_change_stream(warehouse, FAILURES_TOPIC, pace)
    )
    return runner.start(
        warehouse,
        "failure_alerts",
        daily_failures,
        monitor.store_failure_alerts,
        pace,
        aggregated=True,
    )


def publish_by_api(
    warehouse: Warehouse, settings: Settings, pace: TriggerConfig = AVAILABLE_NOW
) -> ChainedQuery:
    """Apply change events and API responses to jobs, requests, the ledger, board IDs and alerts.

    A response that arrives before the change that posts its job is buffered until then. Alerts
    come from `alert_on_failures`, which runs as a chained query.
    """
    settings = replace(settings, method=API)
    multiplexed_df = runner.multiplex_streams(
        save=job_changes.filter_job_changes(
            read_input_stream(warehouse, "record_changes", pace)
        ),
        response=read_input_stream(warehouse, "api_responses", pace),
    )

    def process_batch(tx: Transaction, batch: DataFrame) -> None:
        cluster_deliveries(tx)
        changes = materialize(runner.demultiplex_batch(batch, "save"))
        inserted_jobs = None
        if not changes.isEmpty():
            merged_jobs, posted_jobs = _apply_job_saves(tx, settings, changes)
            posting.queue_requests(tx, settings, posted_jobs)
            inserted_jobs = merged_jobs.filter(F.col("action") == job_changes.INSERTED)
        posting.settle_postings(
            tx, runner.demultiplex_batch(batch, "response"), also=inserted_jobs
        )

    query = runner.start(
        warehouse, "api_publishing", multiplexed_df, process_batch, pace
    )
    return ChainedQuery(query, partial(alert_on_failures, warehouse, pace), pace)


def keep_feed_live(
    warehouse: Warehouse, settings: Settings, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Keep the site's XML feed up to date as jobs are posted and edited.

    The feed is fully rebuilt at startup. After that, each batch renders only the affected jobs.
    """
    if not warehouse.site:
        raise ValueError("Give the warehouse the site folder in which to keep the feed")
    settings = replace(settings, method=XML_FEED)
    warehouse.run(feed.rebuild_feed, settings)
    clock = pace.clock(settings.as_of)

    def process_batch(tx: Transaction, batch: DataFrame) -> None:
        cluster_deliveries(tx)
        if not batch.isEmpty():
            # The job changes and the new board IDs affect the same files, so rewrite them once.
            with tx.one_rewrite("jobs"):
                merged_jobs, posted_jobs = _apply_job_saves(tx, settings, batch)
            affected_ids = materialize(
                merged_jobs.select("job_id").union(posted_jobs.select("job_id"))
            )
            feed.refresh_feed(tx, replace(settings, as_of=clock()), affected_ids)

    changes = job_changes.filter_job_changes(
        read_input_stream(warehouse, "record_changes", pace)
    )
    return runner.start(warehouse, "live_feed", changes, process_batch, pace)


def _apply_job_saves(
    tx: Transaction, settings: Settings, changes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Apply changes to the jobs and the ledger; return the changed and the newly posted jobs."""
    merged_jobs = vacancies.merge_saves(tx, changes)
    requested_jobs = job_changes.get_first_job_versions(
        job_changes.filter_post_requests(changes)
    )
    posted_jobs, _ = posting.record_postings(tx, settings, materialize(requested_jobs))
    return merged_jobs, posted_jobs
