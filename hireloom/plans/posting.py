"""Jobs that submit vacancies to the job board and maintain the posting ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.functions.terms import has_ended, is_waiting
from hireloom.functions.text import is_filled, fill_null
from hireloom.operators import board_api, ledger
from hireloom.operators.joins import (
    key_filter,
    lacking,
    look_up,
    matching,
    narrow,
    prune_unless_large_batch,
)
from hireloom.plans.feed import append_to_feed, rebuild_feed
from hireloom.settings import API, XML_FEED, Settings
from hireloom.sources import increments
from hireloom.sources.scratch import materialize
from hireloom.sources.topics import FAILURES_TOPIC
from hireloom.sources.warehouse import Snapshot, Transaction


def post_jobs(
    tx: Transaction, settings: Settings, selection: DataFrame | None = None
) -> DataFrame:
    """Post every flagged job that has no ledger row, and return the new rows.

    Given a `selection` of `job_id`s, posts only those jobs, regardless of `post_to_board`.
    """
    jobs = tx.read("jobs")
    if selection is None:
        jobs_to_post = jobs.filter("post_to_board")
    else:
        jobs_to_post = materialize(look_up(jobs, selection, "job_id"))
    jobs_to_post = jobs_to_post.withColumn("submitted_at", F.lit(settings.as_of))
    _, postings = submit_jobs(tx, settings, jobs_to_post)
    return postings


def submit_jobs(
    tx: Transaction, settings: Settings, jobs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Submit jobs to the board as of their `submitted_at`, skipping those already in the ledger.

    Returns the submitted jobs and their ledger rows; both are empty if auto-posting is disabled.
    Responses that are already logged are applied to API postings immediately.
    """
    classified_responses = None
    if settings.method == API:
        logged_responses = narrow(tx.read_or_empty("api_responses"), jobs, "job_id")
        classified_responses = board_api.classify_responses(logged_responses)
    submitted_jobs, postings = record_postings(tx, settings, jobs, classified_responses)
    send_to_board(tx, settings, submitted_jobs)
    return submitted_jobs, postings


def record_postings(
    tx: Transaction,
    settings: Settings,
    jobs: DataFrame,
    classified_responses: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Append the ledger rows for `submit_jobs` and copy their board ids to `jobs`."""
    jobs = jobs.filter(F.lit(settings.auto_posting))
    existing_postings = prune_unless_large_batch(tx.read("postings"), jobs, "job_id")
    unposted = materialize(ledger.find_unposted_jobs(jobs, existing_postings))
    postings = ledger.build_postings(unposted, tx.read_or_empty("lookups"), settings)
    if classified_responses is not None:
        postings = ledger.apply_api_responses(
            postings, classified_responses, at=settings.as_of
        ).drop("attempts")
    appended = tx.append("postings", postings).result()
    _copy_board_ids(tx, appended)
    FAILURES_TOPIC.announce(tx, added=appended)
    return unposted, appended


def _copy_board_ids(tx: Transaction, postings: DataFrame) -> None:
    """Backfill board ids in `jobs`; `postings` must include all postings of the affected jobs."""
    if tx.has("jobs"):
        job_ids = postings.filter(is_filled("board_job_id")).select("job_id")
        tx.rewrite(
            "jobs",
            job_ids,
            lambda jobs: ledger.backfill_board_ids(jobs, postings).drop("changed"),
        )


def send_to_board(tx: Transaction, settings: Settings, jobs: DataFrame) -> None:
    """Publish jobs via the configured method: the XML feed or requests in `api_outbox`."""
    if settings.method == XML_FEED:
        append_to_feed(tx, settings, jobs)
    elif settings.method == API:
        queue_requests(tx, settings, jobs)


def queue_requests(
    tx: Transaction, settings: Settings, jobs: DataFrame | None = None
) -> None:
    """Enqueue missing create-job requests in `api_outbox` for `jobs` (default: all flagged jobs)."""
    if jobs is None:
        jobs = tx.read("jobs").filter("post_to_board")
    new_jobs = tx.not_in("api_outbox", jobs, ["job_id"])
    tx.append("api_outbox", board_api.build_requests(new_jobs, settings))


def settle_postings(
    tx: Transaction, responses: DataFrame, also: DataFrame | None = None
) -> None:
    """Apply the board's responses to pending API postings, and copy their board ids to the jobs.

    Responses accumulate in `api_answers`, and a posting is always resolved from all responses for
    its job. Order is therefore irrelevant, and a late success overrides a failure recorded here.
    Only processes postings of jobs that have new responses, new postings or a `job_id` in `also`.
    """
    new_responses = tx.not_in("api_answers", responses, ["response_id"])
    job_ids = (
        tx.append("api_answers", board_api.classify_responses(new_responses))
        .result()
        .select("job_id")
    )
    if (
        new_postings := increments.read_new_rows(tx, "postings", "settling")
    ) is not None:
        job_ids = job_ids.union(
            new_postings.filter(_is_awaiting_response()).select("job_id")
        )
    if also is not None:
        job_ids = job_ids.union(also.select("job_id"))
    job_ids = materialize(job_ids.distinct())
    if job_ids.isEmpty():
        return

    job_filter = key_filter(job_ids, "job_id")
    postings = materialize(
        matching(tx.read("postings").filter(job_filter), job_ids, ["job_id"])
    )
    eligible = (
        get_tracked_api_postings(tx, postings).filter(~has_ended()).drop("attempts")
    )
    classified_responses = matching(
        tx.read("api_answers").filter(job_filter), job_ids, ["job_id"]
    )
    updated = materialize(
        ledger.apply_api_responses(eligible, classified_responses).filter(
            F.col("attempts") > 0
        )
    )
    upsert_postings(tx, postings, updated.drop("attempts"))
    tx.upsert(
        "posting_attempts", updated.select("posting_id", "attempts"), ["posting_id"]
    )
    unchanged = lacking(
        matching(postings, eligible, ["job_id"]), updated, ["posting_id"]
    )
    _copy_board_ids(tx, unchanged.unionByName(updated.drop("attempts")))


def upsert_postings(tx: Transaction, existing: DataFrame, changed: DataFrame) -> None:
    """Upsert ledger rows and publish to the failures topic; `existing` holds their prior versions."""
    tx.upsert("postings", changed, ledger.KEY_COLUMNS)
    FAILURES_TOPIC.announce(
        tx, added=changed, removed=matching(existing, changed, ledger.KEY_COLUMNS)
    )


def get_tracked_api_postings(
    tables: Snapshot, postings: DataFrame | None = None
) -> DataFrame:
    """Return pending or resolved API postings from `postings` (default: all) with their `attempts`."""
    attempts = tables.read_or_empty(
        "posting_attempts", "posting_id string, attempts bigint"
    )
    if postings is None:
        postings = tables.read("postings")
    elif tables.has("posting_attempts"):
        attempts = narrow(attempts, postings, "posting_id")
    joined = postings.join(
        matching(attempts, postings, ["posting_id"]), "posting_id", "left"
    )
    tracked = joined.filter(_is_awaiting_response() | F.col("attempts").isNotNull())
    return tracked.withColumn("attempts", fill_null("attempts", 0))


def _is_awaiting_response() -> Column:
    return is_waiting() & (F.col("integration_method") == API)


def expire_closed_postings(tx: Transaction, settings: Settings) -> DataFrame:
    """Expire the postings of closed and deleted jobs, and return them with a `reason`.

    They are marked `Expired`, recorded in `expired_postings`, and dropped from the rebuilt feed.
    Postings created through the API get a request in `takedown_outbox`.
    """
    expired = materialize(
        ledger.expire_postings(tx.read("postings"), tx.read("jobs"), settings.as_of)
    )
    tx.upsert("postings", expired.drop("reason"), ledger.KEY_COLUMNS)
    expired_at = F.col("last_sync_date").alias("expired_at")
    tx.append(
        "expired_postings", expired.select("posting_id", "job_id", "reason", expired_at)
    )
    tx.append("takedown_outbox", ledger.find_takedowns(expired, tx.read("postings")))
    rebuild_feed(tx, settings)
    return expired


def sync_statuses(
    tx: Transaction, settings: Settings, selection: DataFrame | None = None
) -> DataFrame:
    """Mark postings known to the board as synced, for all jobs or a `selection` of `job_id`s.

    Returns the checked postings with `success` and `message` columns.
    """
    postings = tx.read("postings")
    result_columns = ("success", "message")
    if selection is None:
        sync_results = ledger.mark_synced(postings, settings)
        tx.replace("postings", sync_results.drop(*result_columns))
        return sync_results
    sync_results = materialize(
        ledger.mark_synced(look_up(postings, selection, "job_id"), settings)
    )
    tx.upsert(
        "postings",
        sync_results.filter("success").drop(*result_columns),
        ledger.KEY_COLUMNS,
    )
    return sync_results


def enrich_postings(tx: Transaction, settings: Settings) -> DataFrame:
    """Refresh the job details in the ledger, and return the rows with a matching job.

    Orphaned rows are written to `posting_quarantine`. They also remain in the ledger, because
    their ads may still be live on the board and receive applications.
    """
    postings = tx.read("postings")
    jobs = tx.read("jobs")
    orphans = ledger.find_orphan_postings(postings, jobs)
    tx.replace(
        "posting_quarantine", orphans.withColumn("reason", F.lit("Job not found"))
    )
    enriched = ledger.enrich(postings, jobs, tx.read_or_empty("lookups"), settings)
    return matching(tx.replace("postings", enriched).result(), jobs, ["job_id"])


def backfill_board_ids(
    tx: Transaction, selection: DataFrame | None = None
) -> DataFrame:
    """Backfill board ids from the ledger into `jobs`; return each job's board id and `changed` flag.

    Given a `selection` of `job_id`s, reads only the matching rows from both tables.
    """
    board_ids, postings = tx.read("jobs").select("job_id", "board_job_id"), tx.read(
        "postings"
    )
    if selection is not None:
        board_ids, postings = (
            look_up(df, selection, "job_id") for df in (board_ids, postings)
        )
    board_ids = materialize(ledger.backfill_board_ids(board_ids, postings))
    changed = board_ids.filter("changed").select(
        "job_id", F.col("board_job_id").alias("new_id")
    )

    def update_board_ids(jobs: DataFrame) -> DataFrame:
        joined = jobs.join(changed, "job_id", "left")
        return joined.withColumn(
            "board_job_id", F.coalesce("new_id", "board_job_id")
        ).drop("new_id")

    tx.rewrite("jobs", changed.select("job_id"), update_board_ids)
    return board_ids
