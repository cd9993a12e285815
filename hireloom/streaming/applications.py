"""Streaming jobs that process incoming applications."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hireloom.operators import resumes, webhook
from hireloom.operators.joins import anti_join_history
from hireloom.plans.applicants import update_counts
from hireloom.plans.intake import attach_late_resumes, ingest_events
from hireloom.plans.maintenance import cluster_deliveries
from hireloom.settings import Settings
from hireloom.sources.scratch import materialize
from hireloom.sources.topics import APPLICATIONS_TOPIC
from hireloom.sources.warehouse import Transaction, Warehouse
from hireloom.streaming.runner import (
    AVAILABLE_NOW,
    ChainedQuery,
    TriggerConfig,
    read_input_stream,
    read_change_stream,
    multiplex_streams,
    start,
    demultiplex_batch,
)

ATTACHMENT_SCHEMA = """
    event_id bigint, fetch_id bigint, resume_url string, file_size bigint, wait_seconds bigint
"""


def take_in_applications(
    warehouse: Warehouse,
    settings: Settings,
    pace: TriggerConfig = AVAILABLE_NOW,
    with_counts: bool = False,
) -> StreamingQuery | ChainedQuery:
    """Ingest webhook events and resume downloads as they arrive.

    Each batch is deduplicated against all stored applicants, so a candidate is stored once per job
    regardless of the time between applications. Applicants are stored without waiting for their
    resumes, which are attached on arrival. `with_counts` also runs `count_applications`.
    """
    webhook.require_secret(settings)
    multiplexed_df = multiplex_streams(
        event=webhook.filter_webhook_events(
            read_input_stream(warehouse, "application_events", pace)
        ),
        fetch=read_input_stream(warehouse, "resumes", pace).select("fetch_id"),
    )

    def process_batch(tx: Transaction, batch: DataFrame) -> None:
        attach_late_resumes(tx)
        if not (events := demultiplex_batch(batch, "event")).isEmpty():
            cluster_deliveries(tx)
            ingest_events(tx, settings, events)

    query = start(warehouse, "intake", multiplexed_df, process_batch, pace)
    start_counts_query = partial(count_applications, warehouse, settings, pace)
    return ChainedQuery(query, start_counts_query, pace) if with_counts else query


def count_applications(
    warehouse: Warehouse, settings: Settings, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Update `application_counts` as applicants arrive from the source or other jobs."""

    def process_batch(tx: Transaction, batch: DataFrame) -> None:
        update_counts(tx, settings, batch)

    changes = read_change_stream(warehouse, APPLICATIONS_TOPIC, pace)
    return start(warehouse, "application_counts", changes, process_batch, pace)


def attach_resumes(
    warehouse: Warehouse, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Join events and resume downloads into `resume_attachments`, regardless of arrival order.

    The two sides are buffered in `resume_links` and `resume_downloads`, without the file contents.
    A match is emitted by the batch in which its second side arrives.
    """
    multiplexed_df = multiplex_streams(
        event=webhook.filter_webhook_events(
            read_input_stream(warehouse, "application_events", pace)
        ),
        fetch=resumes.downloads(read_input_stream(warehouse, "resumes", pace)).select(
            "fetch_id", "resume_url", "fetched_at", "file_size"
        ),
    )
    return start(
        warehouse, "resume_attachments", multiplexed_df, _match_resume_batch, pace
    )


def _match_resume_batch(tx: Transaction, batch: DataFrame) -> None:
    links = materialize(
        resumes.resume_links(demultiplex_batch(batch, "event")).drop("candidate_name")
    )
    fetches = demultiplex_batch(batch, "fetch")
    existing_links = tx.read_or_empty("resume_links", links.schema.toDDL())
    existing_fetches = tx.read_or_empty("resume_downloads", fetches.schema.toDDL())
    dedup_candidates = _filter_to_join_window(
        existing_links, "received_at", links, "received_at"
    )
    links_future = tx.append(
        "resume_links", anti_join_history(links, dedup_candidates, ["event_id"])
    )
    fetches = tx.append("resume_downloads", fetches).result()
    links = links_future.result()

    buffered_fetches = _filter_to_join_window(
        existing_fetches, "fetched_at", links, "received_at"
    )
    buffered_links = _filter_to_join_window(
        existing_links, "received_at", fetches, "fetched_at"
    )
    matches = resumes.interval_join_downloads(links, buffered_fetches.union(fetches))
    tx.append(
        "resume_attachments",
        matches.union(resumes.interval_join_downloads(buffered_links, fetches)),
    )


def _filter_to_join_window(
    existing_df: DataFrame, existing_time_col: str, new_df: DataFrame, new_time_col: str
) -> DataFrame:
    """Filter existing rows to the join window around the new rows, so scans skip older files."""
    margin = F.lit(timedelta(hours=resumes.JOIN_WINDOW_HOURS))
    lower_bound = new_df.agg(F.min(new_time_col) - margin)
    upper_bound = new_df.agg(F.max(new_time_col) + margin)
    return existing_df.filter(
        F.col(existing_time_col).between(lower_bound.scalar(), upper_bound.scalar())
    )
