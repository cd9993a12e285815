"""Batch jobs that process queued bulk requests."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.operators import bulk, ledger
from hireloom.operators.joins import matching
from hireloom.plans.feed import rebuild_feed
from hireloom.plans.posting import upsert_postings, send_to_board
from hireloom.settings import XML_FEED, Settings
from hireloom.sources.scratch import materialize
from hireloom.sources.tables import create_local_df
from hireloom.sources.warehouse import Snapshot, Transaction

OUTCOME_SCHEMA = """
    request_id bigint, position int, job_id string, action string, success boolean, message string
"""


@dataclass(frozen=True)
class RequestQueue:
    """Pending bulk requests and the changes they would make to the current tables."""

    requests: DataFrame
    jobs: DataFrame
    postings: DataFrame
    lookups: DataFrame
    settings: Settings

    @classmethod
    def pending(cls, tables: Snapshot, settings: Settings) -> RequestQueue:
        """Load the requests that have no row in `bulk_summaries`."""
        return cls(
            tables.not_in(
                "bulk_summaries", tables.read("bulk_requests"), ["request_id"]
            ),
            tables.read("jobs"),
            tables.read_or_empty("postings"),
            tables.read_or_empty("lookups"),
            settings,
        )

    @cached_property
    def entries(self) -> DataFrame:
        """The requests exploded to one row per selected job."""
        return bulk.explode_requests(self.requests)

    @cached_property
    def effects(self) -> DataFrame:
        """The net effect of all requests on each selected job."""
        return materialize(bulk.compute_net_effects(self.entries))

    @cached_property
    def enabled(self) -> DataFrame:
        """The jobs for which a posting will be created."""
        jobs = matching(self.jobs, self.effects, ["job_id"])
        return materialize(
            bulk.get_enabled_jobs(jobs, self.postings, self.effects, self.settings)
        )

    @cached_property
    def added_postings(self) -> DataFrame:
        """New postings for the enabled jobs, flagged `removed` if a later request removes them."""
        return ledger.build_postings(
            self.enabled, self.lookups, self.settings, "removed"
        )

    def next_jobs(self, jobs: DataFrame) -> DataFrame:
        """Return `jobs` with the requests applied and a `changed` flag."""
        return bulk.next_jobs(jobs, self.effects)

    def next_ledger(self, postings: DataFrame) -> DataFrame:
        """Return the updated `postings` plus the new ones, with an `old_posting_id` column."""
        jobs = matching(self.jobs, self.effects, ["job_id"])
        return bulk.next_ledger(postings, jobs, self.effects, self.added_postings)

    def outcomes(self) -> DataFrame:
        """Return the success flag and message for each entry."""
        jobs = matching(self.jobs, self.entries, ["job_id"])
        return bulk.compute_entry_outcomes(
            self.entries, jobs, self.enabled, self.settings
        )

    def summaries(self) -> DataFrame:
        """Return the success and error counts for each request."""
        validated = bulk.validate_entries(
            self.entries, self.jobs, self.enabled, self.settings
        )
        return bulk.summaries(self.requests, validated)


def run_requests(tx: Transaction, settings: Settings) -> DataFrame:
    """Process all pending requests and return the outcome of each entry.

    Updates `jobs` and `postings`, and appends to `bulk_outcomes` and `bulk_summaries`. Newly
    enabled jobs are sent to the board. Multiple refresh entries trigger a single feed rebuild.
    Only files containing selected jobs are rewritten; nothing is written if the queue is empty.
    """
    queue = RequestQueue.pending(tx, settings)
    if queue.requests.isEmpty():
        return create_local_df(tx.spark, [], OUTCOME_SCHEMA)
    new_postings = queue.added_postings

    def apply_requests(jobs: DataFrame) -> DataFrame:
        return ledger.backfill_board_ids(queue.next_jobs(jobs), new_postings).drop(
            "changed"
        )

    tx.rewrite("jobs", queue.effects.select("job_id"), apply_requests)
    _write_ledger(tx, queue)
    outcomes = tx.append("bulk_outcomes", queue.outcomes()).result()
    tx.append("bulk_summaries", bulk.summaries(queue.requests, outcomes))

    needs_refresh = not outcomes.filter(
        bulk.has_action(bulk.REFRESH) & F.col("success")
    ).isEmpty()
    if needs_refresh:
        rebuild_feed(tx, settings)
    if not (needs_refresh and settings.method == XML_FEED):
        send_to_board(tx, settings, queue.enabled.filter(~F.col("removed")))
    return outcomes


def update_jobs(tx: Transaction, settings: Settings) -> DataFrame:
    """Apply pending requests to `jobs` only, and return the table with a `changed` flag."""
    queue = RequestQueue.pending(tx, settings)
    selected_ids = queue.effects.select("job_id")
    tx.rewrite("jobs", selected_ids, lambda jobs: queue.next_jobs(jobs).drop("changed"))
    return queue.next_jobs(queue.jobs)


def update_ledger(tx: Transaction, settings: Settings) -> DataFrame:
    """Apply pending requests to `postings` only, and return the table with `old_posting_id`."""
    queue = RequestQueue.pending(tx, settings)
    _write_ledger(tx, queue)
    return queue.next_ledger(queue.postings)


def _write_ledger(tx: Transaction, queue: RequestQueue) -> None:
    removals = queue.effects.filter(F.col("last_removal").isNotNull())
    changed_postings = queue.next_ledger(matching(queue.postings, removals, ["job_id"]))
    upsert_postings(
        tx, queue.postings, materialize(changed_postings.drop("old_posting_id"))
    )
