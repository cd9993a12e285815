"""Bulk operations on selections of jobs.

Requests have sequential semantics but aren't replayed one by one. A job's final state depends only
on its last status change, its first and last enable and its last removal, all of which are simple
aggregates regardless of how many requests reference the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.functions.text import is_distinct_from, is_filled, fill_null, text
from hireloom.operators import ledger
from hireloom.operators.joins import skew_join
from hireloom.operators.ranking import top
from hireloom.operators.sequences import max_preceding, with_running_aggregates
from hireloom.settings import ALL_TIME, API, XML_FEED, DateRange, Settings
from hireloom.sources.tables import scan

SET_STATUS = "set_status"
ENABLE = "enable"
DISABLE = "disable"
REMOVE = "remove"
REFRESH, EXPORT = "refresh", "export"
STATUS_MISSING = "status_missing"
UNKNOWN_OPERATION = "unknown_operation"

SELECTION_LIMIT = 100
# Sort key that defines the order in which entries are applied.
_REQUEST_ORDER_COLUMNS = ("requested_at", "request_id", "position")


def find_jobs(
    jobs: DataFrame,
    company: str | None = None,
    department: str | None = None,
    status: str | None = None,
    creation_range: DateRange = ALL_TIME,
) -> DataFrame:
    """Return the jobs that match all given filters."""
    filters = {"company": company, "department": department, "status": status}
    return scan(jobs.filter(creation_range.holds("creation")), where=filters)


def most_recently_modified(jobs: DataFrame, limit: int = SELECTION_LIMIT) -> DataFrame:
    """Return up to `limit` jobs for bulk selection, most recently modified first."""
    return top(jobs, [F.desc("modified"), "job_id"], limit).select(
        "job_id",
        "position",
        "job_title",
        "company",
        "department",
        "status",
        "creation",
        F.when(F.col("post_to_board"), "Enabled")
        .otherwise("Disabled")
        .alias("board_status"),
    )


def has_action(*actions: str) -> Column:
    """Return a predicate that is true when an entry's action is in `actions`."""
    return F.col("action").isin(*actions)


def explode_requests(requests: DataFrame) -> DataFrame:
    """Explode requests into one entry per job, with its 1-based `position` and its `action`."""
    operation = F.col("operation")
    board_action = F.when(operation == "Post to Board", F.col("board_action"))
    action = (
        F.when((operation == "Update Job Status") & is_filled("new_status"), SET_STATUS)
        .when(operation == "Update Job Status", STATUS_MISSING)
        .when(board_action == "Enable Posting", ENABLE)
        .when(board_action == "Disable Posting", DISABLE)
        .when(board_action == "Force Refresh", REFRESH)
        .when(
            (board_action == "Remove from Feed") | (operation == "Remove from Board"),
            REMOVE,
        )
        .when(operation == "Export Selected", EXPORT)
        .otherwise(UNKNOWN_OPERATION)
    )
    request_columns = (
        "request_id",
        "requested_at",
        "operation",
        "new_status",
        "action",
    )
    return (
        requests.withColumn("action", action)
        .select(*request_columns, F.posexplode("job_ids").alias("position", "job_id"))
        .withColumn("position", F.col("position") + 1)
    )


def compute_net_effects(entries: DataFrame) -> DataFrame:
    """Return, per job, the sort keys of the entries that determine its final state."""
    sort_key = F.struct(*_REQUEST_ORDER_COLUMNS)
    status_change = F.struct(*_REQUEST_ORDER_COLUMNS, "new_status")
    return (
        entries.filter(has_action(SET_STATUS, ENABLE, DISABLE, REMOVE))
        .groupBy("job_id")
        .agg(
            F.max(F.when(has_action(SET_STATUS), status_change)).alias("last_status"),
            F.min(F.when(has_action(ENABLE), sort_key)).alias("first_enable"),
            F.max(F.when(has_action(ENABLE), sort_key)).alias("last_enable"),
            F.max(F.when(has_action(DISABLE, REMOVE), sort_key)).alias("last_removal"),
        )
    )


def get_enabled_jobs(
    jobs: DataFrame, postings: DataFrame, effects: DataFrame, settings: Settings
) -> DataFrame:
    """Return jobs whose enable creates a posting, with `submitted_at` and a `removed` flag."""
    enabled = effects.filter(
        F.col("first_enable").isNotNull() & F.lit(settings.auto_posting)
    )
    return jobs.join(ledger.find_unposted_jobs(enabled, postings), "job_id").select(
        *jobs.columns,
        "first_enable",
        F.col("first_enable.requested_at").alias("submitted_at"),
        fill_null(F.col("last_removal") > F.col("first_enable"), False).alias(
            "removed"
        ),
    )


def next_jobs(jobs: DataFrame, effects: DataFrame) -> DataFrame:
    """Return all jobs with requests applied; `changed` marks a new status or posting flag."""
    last_toggle = F.greatest("last_enable", "last_removal")
    post_flag = F.when(last_toggle.isNull(), F.col("post_to_board")).otherwise(
        last_toggle.eqNullSafe(F.col("last_enable"))
    )
    status = F.coalesce("last_status.new_status", "status")
    updates = {
        "status": status,
        "post_to_board": post_flag,
        "modified": F.greatest(
            "modified", "last_status.requested_at", last_toggle["requested_at"]
        ),
        "changed": is_distinct_from(status, "status")
        | is_distinct_from(post_flag, "post_to_board"),
    }
    joined = jobs.join(effects, "job_id", "left")
    return joined.withColumns(updates).select(*jobs.columns, "changed")


def next_ledger(
    postings: DataFrame, jobs: DataFrame, effects: DataFrame, new_postings: DataFrame
) -> DataFrame:
    """Return the full ledger with requests applied; `old_posting_id` is null for new postings.

    `new_postings` holds the postings of the enabled jobs, with their `removed` flag. Removed
    postings are soft-deleted, and a later enable doesn't restore them.
    """
    removals = (
        effects.filter(F.col("last_removal").isNotNull())
        .join(jobs, "job_id", "left_semi")
        .select("job_id", F.lit(True).alias("removed"))
    )
    existing_postings = skew_join(postings, removals, ["job_id"], "left").select(
        *postings.columns, "removed", F.col("posting_id").alias("old_posting_id")
    )
    status = F.when(F.col("removed"), "Removed").otherwise(F.col("status"))
    all_postings = existing_postings.unionByName(new_postings, allowMissingColumns=True)
    return all_postings.withColumn("status", status).drop("removed")


def validate_entries(
    entries: DataFrame, jobs: DataFrame, enabled_jobs: DataFrame, settings: Settings
) -> DataFrame:
    """Add each entry's `success` flag and a `job` struct with the status before any request."""
    job_lookup = jobs.select("job_id", F.struct("status").alias("job")).join(
        enabled_jobs.select("job_id", "first_enable"), "job_id", "left"
    )
    can_post = F.lit(settings.method in (XML_FEED, API))
    success = (
        F.when(
            F.col("job").isNull() | has_action(STATUS_MISSING, UNKNOWN_OPERATION), False
        )
        .when(
            has_action(ENABLE),
            can_post
            & F.col("first_enable").eqNullSafe(F.struct(*_REQUEST_ORDER_COLUMNS)),
        )
        .otherwise(True)
    )
    return skew_join(entries, job_lookup, ["job_id"], "left").withColumn(
        "success", success
    )


def compute_entry_outcomes(
    entries: DataFrame, jobs: DataFrame, enabled_jobs: DataFrame, settings: Settings
) -> DataFrame:
    """Compute each entry's `success` and `message` as if the entries had run sequentially."""
    sets_status = has_action(SET_STATUS) & F.col("job_id").isNotNull()
    status_changes = with_running_aggregates(
        entries.filter(sets_status),
        ["job_id"],
        _REQUEST_ORDER_COLUMNS,
        before=max_preceding(F.struct(*_REQUEST_ORDER_COLUMNS, "new_status")),
    )
    all_entries = status_changes.unionByName(
        entries.filter(~sets_status), allowMissingColumns=True
    )

    old_status = F.coalesce("before.new_status", "job.status", F.lit("None"))
    status_message = text(
        "Status updated from ", old_status, " to ", F.col("new_status")
    )
    message = (
        F.when(F.col("job").isNull(), "Error: job not found")
        .when(has_action(SET_STATUS), status_message)
        .when(has_action(STATUS_MISSING), "New status required")
        .when(
            has_action(ENABLE) & F.col("success"),
            f"Enabled and posted to {settings.board}",
        )
        .when(has_action(ENABLE), "Enabled but posting failed")
        .when(has_action(DISABLE), f"Disabled {settings.board} posting")
        .when(has_action(REMOVE), f"Removed from {settings.board} feed")
        .when(has_action(REFRESH), "XML feed refreshed")
        .when(has_action(EXPORT), "Included in export")
        .otherwise(text("Unknown operation: ", fill_null("operation", "None")))
    )
    return validate_entries(all_entries, jobs, enabled_jobs, settings).select(
        "request_id",
        "position",
        "job_id",
        "action",
        "success",
        message.alias("message"),
    )


def summaries(requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Count successful and failed entries per request, including requests with no entries."""
    counts = outcomes.groupBy("request_id").agg(
        F.count_if("success").alias("successes"),
        F.count_if(~F.col("success")).alias("errors"),
    )
    successes = fill_null("successes", 0)
    errors = fill_null("errors", 0)
    summary = text(
        "Operation completed: ", successes, " successful, ", errors, " errors"
    )
    return requests.join(counts, "request_id", "left").select(
        "request_id",
        successes.alias("success_count"),
        errors.alias("error_count"),
        (errors == 0).alias("success"),
        summary.alias("summary"),
    )
