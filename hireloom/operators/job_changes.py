"""Upsert jobs from the change log and CSV records, and derive job history from the log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.functions.numbers import format_fixed_point
from hireloom.functions.terms import JOB_STATUSES, UNKNOWN, application_counts
from hireloom.functions.text import is_distinct_from, is_filled, fill_null
from hireloom.operators.joins import is_large_batch, key_filter, matching, skew_join
from hireloom.operators.ranking import first_per_key, last_per_key
from hireloom.operators.sequences import (
    max_preceding,
    min_following,
    row_number,
    with_running_aggregates,
)
from hireloom.sources.csv_files import CORRUPT_RECORD_COLUMN
from hireloom.sources.schemas import SAVED_JOB_FIELDS
from hireloom.sources.scratch import materialize

INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"
REJECTED, SUPERSEDED = "rejected", "superseded"
# Changes from these origins are maintenance writes and must not trigger publishing.
SILENT_ORIGINS = ("import", "patch")


def filter_job_changes(changes: DataFrame) -> DataFrame:
    """Return job changes, including duplicates, with `record_id` renamed to `job_id`."""
    return changes.filter(F.col("record_type") == "job").withColumnRenamed(
        "record_id", "job_id"
    )


def filter_post_requests(changes: DataFrame) -> DataFrame:
    """Return changes to jobs flagged with `post_to_board`, excluding maintenance writes."""
    is_silent = fill_null(F.col("origin").isin(*SILENT_ORIGINS), False)
    post_requests = filter_job_changes(changes).filter(
        F.col("job.post_to_board") & ~is_silent
    )
    return post_requests.select("job_id", "change_id", "changed_at", "job")


def get_first_job_versions(job_changes: DataFrame) -> DataFrame:
    """Return each job as of its lowest `change_id`, with that change's time as `submitted_at`."""
    return first_per_key(job_changes, ["job_id"], ["change_id"]).select(
        "job_id", "change_id", F.col("changed_at").alias("submitted_at"), "job.*"
    )


def _upsert(
    jobs: DataFrame, records: DataFrame, should_update: Column, **defaults: Column
) -> DataFrame:
    """Return the jobs inserted or updated by `records`, with their `action` and `change_id`.

    Expects one record per job. An existing job is updated where `should_update` is true. The record
    supplies `status`, `modified` and `SAVED_JOB_FIELDS`, including nulls unless `defaults` has a
    fallback. The board id and campaign link are maintained elsewhere and left unchanged.
    """
    update_columns = ("status", "modified", *SAVED_JOB_FIELDS)
    incoming = records.select("job_id", F.struct("*").alias("record"))
    action = (
        F.when(F.col("stored").isNull(), INSERTED)
        .when(should_update, UPDATED)
        .otherwise(KEPT)
    )

    def resolve_value(name: str) -> Column:
        return F.coalesce(F.col("record")[name], defaults.get(name, F.lit(None)))

    return (
        jobs.withColumn("stored", F.lit(True))
        .join(incoming, "job_id", "right")
        .withColumn("action", action)
        .filter(F.col("action") != KEPT)
        .withColumns({name: resolve_value(name) for name in update_columns})
        .select(*jobs.columns, "action", "record.change_id")
    )


def merge_changes(
    jobs: DataFrame, changes: DataFrame, applied_changes: DataFrame
) -> DataFrame:
    """Return the new state of jobs upserted by `changes`, with `action` and `change_id`.

    A job's latest change is applied unless the job is already up to date. `applied_changes` holds
    the `change_id` and `modified` of the last change applied to each job. Timestamp ties are broken
    by the highest change id, even across runs.
    """
    job_changes = filter_job_changes(changes).filter(F.col("job").isNotNull())
    records = job_changes.select(
        "job_id", "change_id", F.col("changed_at").alias("modified"), "status", "job.*"
    )
    latest = materialize(last_per_key(records, ["job_id"], ["modified", "change_id"]))
    job_filter = (
        F.lit(True)
        if is_large_batch(latest, jobs, "job_id")
        else key_filter(latest, "job_id")
    )
    jobs, applied_changes = (
        matching(table.filter(job_filter), latest, ["job_id"], exactly=False)
        for table in (jobs, applied_changes)
    )
    last_applied = applied_changes.withColumnRenamed("change_id", "rival_id")
    record = F.col("record")
    wins_tiebreak = (record["modified"] == F.col("modified")) & (
        record["change_id"] > record["rival_id"]
    )
    return _upsert(
        jobs,
        latest.join(last_applied, ["job_id", "modified"], "left"),
        (record["modified"] > F.col("modified")) | wins_tiebreak,
    )


def classify_records(records: DataFrame, jobs: DataFrame) -> DataFrame:
    """Add each CSV record's `outcome`, and the `reason` if it is rejected.

    For each job, the valid record with the highest change id supersedes the other valid records.
    """
    reason = (
        F.when(
            F.col(CORRUPT_RECORD_COLUMN).isNotNull(), "Record doesn't fit the columns"
        )
        .when(F.col("change_id").isNull() | F.col("job_id").isNull(), "Id is missing")
        .when(~is_filled("job_title"), "Job title is missing")
        .when(
            ~fill_null(F.col("status").isin(*JOB_STATUSES), False), "Status is unknown"
        )
    )
    validated = records.withColumn("reason", reason)
    latest_change_ids = (
        validated.filter(F.col("reason").isNull())
        .groupBy("job_id")
        .agg(F.max("change_id").alias("newest"))
        .join(jobs.select("job_id", F.lit(True).alias("stored")), "job_id", "left")
    )
    outcome = (
        F.when(F.col("reason").isNotNull(), REJECTED)
        .when(F.col("change_id") < F.col("newest"), SUPERSEDED)
        .when(F.col("stored"), UPDATED)
        .otherwise(INSERTED)
    )
    joined = skew_join(validated, latest_change_ids, ["job_id"], "left")
    return joined.select(*validated.columns, outcome.alias("outcome"))


def apply_records(jobs: DataFrame, classified: DataFrame, now: datetime) -> DataFrame:
    """Return the jobs upserted from CSV records, with non-null `creation` and `post_to_board`."""
    upserts = classified.filter(
        F.col("outcome").isin(INSERTED, UPDATED)
    ).dropDuplicates(["job_id"])
    return _upsert(
        matching(jobs, upserts, ["job_id"]),
        upserts.withColumn("modified", F.lit(now)),
        F.col("record").isNotNull(),
        creation=fill_null("creation", now),
        post_to_board=fill_null("post_to_board", False),
    ).drop("action", "change_id")


def _states(changes: DataFrame, *state_columns: str) -> DataFrame:
    """Return each job's `state` per change timestamp, breaking ties by the highest `change_id`."""
    states = filter_job_changes(changes).select(
        "job_id", "changed_at", "change_id", F.struct(*state_columns).alias("state")
    )
    return materialize(
        last_per_key(states, ["job_id", "changed_at"], ["change_id"]).drop("change_id")
    )


def status_history(changes: DataFrame) -> DataFrame:
    """Build a contiguous, versioned history (SCD Type 2) of each job's status and posting flag."""
    with_previous_state = with_running_aggregates(
        _states(changes, "status", "job.post_to_board"),
        ["job_id"],
        ["changed_at"],
        before=max_preceding(F.struct("changed_at", "state")),
    )
    transitions = with_previous_state.filter(
        is_distinct_from("state", "before.state")
    ).drop("before")
    periods = with_running_aggregates(
        materialize(transitions),
        ["job_id"],
        ["changed_at"],
        version=row_number(),
        valid_to=min_following("changed_at"),
    )
    return periods.select(
        "job_id",
        F.col("version").cast("int"),
        "state.*",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
    )


def audit_trail(changes: DataFrame, postings: DataFrame) -> DataFrame:
    """Return one row per change and field that differs from the job's previous version.

    `after_publishing` is true if the job had been posted by the time of the change. Only ids and
    timestamps are sorted, so the descriptions of a frequently edited job never land in one task.
    """

    def format_field(name: str, data_type: str) -> Column:
        value = F.col("job")[name]
        return (
            format_fixed_point(value, 9)
            if data_type.startswith("decimal")
            else value.cast("string")
        )

    fields = {"status": F.col("status")} | {
        name: format_field(name, dtype)
        for name, dtype in SAVED_JOB_FIELDS.items()
        if name != "creation"
    }
    order = ["changed_at", "change_id"]
    versions = (
        filter_job_changes(changes)
        .filter(F.col("job").isNotNull())
        .dropDuplicates(["change_id"])
    )
    values = F.struct(*(value.alias(name) for name, value in fields.items()))
    versions = materialize(
        versions.select("job_id", *order, "origin", values.alias("new"))
    )
    change_pairs = with_running_aggregates(
        versions.select("job_id", *order),
        ["job_id"],
        order,
        before=max_preceding(F.struct(*order)),
    ).select("change_id", F.col("before.change_id").alias("previous_change_id"))
    previous_versions = versions.select(
        F.col("change_id").alias("previous_change_id"), F.col("new").alias("old")
    )

    def diff_field(name: str) -> Column:
        old, new = F.col("old")[name], F.col("new")[name]
        change = F.struct(
            F.lit(name).alias("field"), old.alias("old_value"), new.alias("new_value")
        )
        return F.when(is_distinct_from(old, new), change)

    field_changes = (
        change_pairs.join(previous_versions, "previous_change_id")
        .join(versions, "change_id")
        .select("*", F.inline(F.array_compact(F.array(*map(diff_field, fields)))))
    )
    first_published = postings.groupBy("job_id").agg(
        F.min("posted_date").alias("published_at")
    )
    return skew_join(field_changes, first_published, ["job_id"], "left").select(
        "change_id",
        "field",
        "job_id",
        "previous_change_id",
        "changed_at",
        "origin",
        "old_value",
        "new_value",
        fill_null(F.col("published_at") <= F.col("changed_at"), False).alias(
            "after_publishing"
        ),
    )


def count_applications_by_job_state(
    applicants: DataFrame, changes: DataFrame, board: str
) -> DataFrame:
    """Count each job's applications by the job's status at the time of application.

    Performs an as-of join: changes and applications are unioned into one timeline per job, and each
    application takes the latest preceding change. Unlike a range join, this never pairs a hot job's
    applications with all of its changes.
    """
    job_states = _states(changes, "status").select(
        "job_id",
        F.col("changed_at").alias("at"),
        F.lit(False).alias("is_application"),
        F.struct("changed_at", "state.status").alias("save"),
    )
    # Break ties by id hash so applications with the same timestamp can be split across partitions.
    applications = applicants.filter(F.col("job_id").isNotNull()).select(
        "job_id",
        F.col("creation").alias("at"),
        F.lit(True).alias("is_application"),
        F.hash("applicant_id").alias("tiebreak"),
        "source",
    )
    timeline = with_running_aggregates(
        job_states.unionByName(applications, allowMissingColumns=True),
        ["job_id"],
        ["at", "is_application", "tiebreak"],
        last_save=max_preceding("save"),
    )
    return (
        timeline.filter("is_application")
        .groupBy("job_id", fill_null("last_save.status", UNKNOWN).alias("job_status"))
        .agg(*application_counts(board), F.max("at").alias("last_application"))
    )
