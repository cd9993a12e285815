"""The posting ledger: one row for each job submitted to the board."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.functions.numbers import format_amount
from hireloom.functions.terms import application_url, has_salary, is_live, job_location
from hireloom.functions.text import (
    deterministic_id,
    is_distinct_from,
    is_filled,
    fill_null,
    text,
)
from hireloom.operators.board_api import aggregate_responses_by_job
from hireloom.operators.joins import lacking, matching, skew_join, anti_join_history
from hireloom.operators.ranking import last_per_key
from hireloom.settings import API, THIRD_PARTY, XML_FEED, Settings

# Job columns denormalized into each ledger row.
DETAIL_COLUMNS = (
    "job_title",
    "company",
    "employment_type",
    "currency",
    "location",
    "salary_range",
    "application_url",
)
# The ledger's primary key. `job_id` comes first because the stored ledger is sorted by it.
KEY_COLUMNS = ["job_id", "posting_id"]
_CREATION_ORDER = ("creation", "posting_id")


def find_unposted_jobs(jobs: DataFrame, postings: DataFrame) -> DataFrame:
    """Return jobs with no ledger row. Failed postings count, so there are no automatic retries."""
    return anti_join_history(jobs, postings, ["job_id"])


def find_orphan_postings(postings: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return postings that reference a missing job."""
    return lacking(postings, jobs, ["job_id"])


def _with_details(jobs: DataFrame, lookups: DataFrame, settings: Settings) -> DataFrame:
    currency_symbols = lookups.filter(F.col("kind") == "currency").select(
        F.col("lookup_name").alias("currency"), "symbol"
    )
    symbol = fill_null("symbol", "")
    salary = text(
        symbol,
        format_amount("lower_range"),
        " - ",
        symbol,
        format_amount("upper_range"),
    )
    return skew_join(jobs, currency_symbols, ["currency"], "left").withColumns(
        {
            "location": job_location(),
            "salary_range": F.when(has_salary(), salary),
            "application_url": application_url(settings.site_url),
        }
    )


def enrich(
    postings: DataFrame, jobs: DataFrame, lookups: DataFrame, settings: Settings
) -> DataFrame:
    """Refresh every posting's `DETAIL_COLUMNS` from its job. Orphan postings are unchanged."""
    details = _with_details(jobs, lookups, settings).select(
        "job_id", F.struct(*DETAIL_COLUMNS).alias("job")
    )
    has_job = F.col("job").isNotNull()
    existing_cols = {name: F.col(name) for name in postings.columns}
    updates = {
        name: F.when(has_job, F.col("job")[name]).otherwise(existing_cols.get(name))
        for name in DETAIL_COLUMNS
    }
    joined = skew_join(postings, details, ["job_id"], "left").select(
        *existing_cols, "job"
    )
    return joined.withColumns(updates).drop("job")


def build_postings(
    jobs: DataFrame, lookups: DataFrame, settings: Settings, *passthrough_cols: str
) -> DataFrame:
    """Build ledger rows for jobs submitted at their `submitted_at`, keeping `passthrough_cols`.

    Feed postings go live immediately and use the job id as their board id. API postings are drafts
    until the board responds. Other methods are unsupported, so their postings are marked as errors.
    """
    is_feed = F.lit(settings.method == XML_FEED)
    status = {XML_FEED: "Posted", API: "Draft"}.get(settings.method, "Error")
    errors = {
        XML_FEED: None,
        API: None,
        THIRD_PARTY: "Third-party integration not implemented",
    }
    error = errors.get(settings.method, "Invalid integration method")
    submitted_at = F.col("submitted_at")
    return _with_details(jobs, lookups, settings).select(
        deterministic_id("POST", "job_id").alias("posting_id"),
        "job_id",
        F.when(is_feed, F.col("job_id")).alias("board_job_id"),
        F.lit(status).alias("status"),
        F.lit(settings.method).alias("integration_method"),
        F.when(is_feed, submitted_at).alias("posted_date"),
        F.when(is_feed, settings.feed_url).alias("job_url"),
        is_feed.alias("xml_feed_included"),
        F.lit(error).cast("string").alias("error_message"),
        F.when(F.lit(settings.method != API), submitted_at).alias("last_sync_date"),
        submitted_at.alias("creation"),
        *DETAIL_COLUMNS,
        *passthrough_cols,
    )


def apply_api_responses(
    postings: DataFrame, responses: DataFrame, at: datetime | None = None
) -> DataFrame:
    """Apply the board's classified responses to API postings and count their `attempts`.

    The first success makes a posting live, regardless of later responses. If all responses fail,
    the last error is recorded. Timestamps come from the responses unless `at` overrides them.
    """
    first_success = F.col("first_success")
    last_response = F.col("last_answer")
    has_success = first_success.isNotNull()
    has_response = last_response.isNotNull()
    posted_at, synced_at = (
        response["received_at"] if at is None else F.lit(at)
        for response in (first_success, last_response)
    )
    updates = {
        "status": F.when(has_success, "Posted").when(has_response, "Error"),
        "board_job_id": F.when(has_success, first_success["board_job_id"]),
        "job_url": F.when(has_success, first_success["job_url"]),
        "posted_date": F.when(has_success, posted_at),
        "error_message": F.when(has_success, None).when(
            has_response, last_response["error"]
        ),
        "last_sync_date": F.when(has_response, synced_at),
    }
    return (
        skew_join(postings, aggregate_responses_by_job(responses), ["job_id"], "left")
        .withColumns(
            {name: update.otherwise(F.col(name)) for name, update in updates.items()}
        )
        .select(*postings.columns, fill_null("attempts", 0).alias("attempts"))
    )


def backfill_board_ids(jobs: DataFrame, postings: DataFrame) -> DataFrame:
    """Backfill each job's board id from its latest posting that has one; flag `changed` rows."""
    with_board_id = postings.filter(is_filled("board_job_id")).select(
        "job_id", *_CREATION_ORDER, "board_job_id"
    )
    latest = last_per_key(with_board_id, ["job_id"], _CREATION_ORDER).select(
        "job_id", F.col("board_job_id").alias("ledger_id")
    )
    new_id = F.coalesce("ledger_id", "board_job_id")
    return (
        jobs.join(latest, "job_id", "left")
        .withColumns(
            {
                "board_job_id": new_id,
                "changed": is_distinct_from(new_id, "board_job_id"),
            }
        )
        .drop("ledger_id")
    )


def mark_included_in_feed(postings: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return the not yet flagged postings in a rebuilt feed, with `xml_feed_included` set."""
    unflagged = postings.filter(is_live() & ~F.col("xml_feed_included"))
    return matching(unflagged, jobs, ["job_id"]).withColumn(
        "xml_feed_included", F.lit(True)
    )


def expire_postings(postings: DataFrame, jobs: DataFrame, at: datetime) -> DataFrame:
    """Return the live postings of closed or deleted jobs, marked as expired with a `reason`."""
    job_statuses = jobs.select(
        "job_id", F.col("status").eqNullSafe("Closed").alias("is_closed")
    )
    reason = F.when(F.isnull("is_closed"), "job_deleted").when(
        F.col("is_closed"), "job_closed"
    )
    joined = skew_join(postings.filter(is_live()), job_statuses, ["job_id"], "left")
    updates = {"status": "Expired", "xml_feed_included": False, "last_sync_date": at}
    to_expire = joined.select(*postings.columns, reason.alias("reason")).dropna(
        subset="reason"
    )
    return to_expire.withColumns(
        {name: F.lit(value) for name, value in updates.items()}
    )


def find_takedowns(expired: DataFrame, postings: DataFrame) -> DataFrame:
    """Return the takedown requests to send to the board for expired API postings.

    An ad stays up as long as any live posting in the ledger references its board id.
    """
    api_postings = expired.filter(
        (F.col("integration_method") == API) & is_filled("board_job_id")
    )
    unreferenced = lacking(api_postings, postings.filter(is_live()), ["board_job_id"])
    queued_at = F.col("last_sync_date").alias("queued_at")
    return unreferenced.select(
        "posting_id", "job_id", "board_job_id", "reason", queued_at
    )


def mark_synced(postings: DataFrame, settings: Settings) -> DataFrame:
    """Update `last_sync_date` on postings with a board id; add `success` and `message` to all."""
    has_board_id = is_filled("board_job_id")
    missing_id_message = f"No {settings.board} Job ID found for this posting"
    return postings.withColumns(
        {
            "last_sync_date": F.when(has_board_id, settings.as_of).otherwise(
                F.col("last_sync_date")
            ),
            "success": has_board_id,
            "message": F.when(has_board_id, "Status sync completed").otherwise(
                missing_id_message
            ),
        }
    )


def posting_status(jobs: DataFrame, postings: DataFrame) -> DataFrame:
    """Return each job's `posted` and `awaiting_post` flags along with its latest posting."""
    posting_cols = (
        "posting_id",
        "status",
        "board_job_id",
        "posted_date",
        "job_url",
        "error_message",
        "last_sync_date",
        "xml_feed_included",
    )
    latest = last_per_key(
        postings.select("job_id", "creation", *posting_cols),
        ["job_id"],
        _CREATION_ORDER,
    )
    is_posted = F.col("posting_id").isNotNull()
    is_pending = ~is_posted & fill_null("post_to_board", False)
    return (
        jobs.select("job_id", "post_to_board")
        .join(latest, "job_id", "left")
        .select(
            "job_id",
            is_posted.alias("posted"),
            is_pending.alias("awaiting_post"),
            *posting_cols,
        )
    )


def audit(postings: DataFrame, jobs: DataFrame) -> DataFrame:
    """Run the ledger's data quality checks and return one row per posting and `issue`."""
    duplicates = (
        postings.groupBy("job_id")
        .agg(
            F.count("*").alias("rows"), F.min(F.struct(*_CREATION_ORDER)).alias("first")
        )
        .filter(F.col("rows") > 1)
    )
    shared_ids = (
        postings.filter(is_filled("board_job_id"))
        .groupBy("board_job_id")
        .agg((F.min("job_id") != F.max("job_id")).alias("is_shared"))
        .filter("is_shared")
    )
    job_statuses = jobs.select("job_id", F.struct("status").alias("job"))
    joined = skew_join(postings, job_statuses, ["job_id"], "left")
    joined = skew_join(joined, duplicates, ["job_id"], "left")
    joined = skew_join(joined, shared_ids, ["board_job_id"], "left")
    rules = {
        "orphan": F.col("job").isNull(),
        "second_posting": F.col("first.posting_id") != F.col("posting_id"),
        "shared_board_id": F.col("is_shared"),
        "live_without_board_id": is_live() & ~is_filled("board_job_id"),
        "live_but_closed": is_live() & (F.col("job.status") == "Closed"),
    }
    issues = F.array_compact(
        F.array(*(F.when(is_violated, name) for name, is_violated in rules.items()))
    )
    return joined.select(
        "posting_id", F.explode(issues).alias("issue"), "job_id", "status"
    )
