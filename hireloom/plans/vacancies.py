"""Jobs that update the `jobs` table and track its change history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.functions.text import fill_null
from hireloom.operators import job_changes
from hireloom.settings import Settings
from hireloom.sources import increments
from hireloom.sources.csv_files import read_csv
from hireloom.sources.schemas import JOB_CSV_SCHEMA
from hireloom.sources.scratch import materialize
from hireloom.sources.tables import create_local_df
from hireloom.sources.warehouse import Transaction

_APPLIED_SCHEMA = "job_id string, change_id bigint, modified timestamp"


def merge_job_changes(tx: Transaction) -> DataFrame:
    """Merge new change records into `jobs` and return the full table with each row's `action`."""
    actions = merge_new_saves(tx)
    merged = tx.read("jobs").join(actions, "job_id", "left")
    return merged.withColumn("action", fill_null("action", job_changes.KEPT))


def merge_new_saves(tx: Transaction) -> DataFrame:
    """Run `merge_saves` incrementally on the change log files added since the last run."""
    changes = increments.read_new_rows(tx, "record_changes", "jobs")
    if changes is None:
        return create_local_df(tx.spark, [], "job_id string, action string")
    return merge_saves(tx, changes)


def merge_saves(tx: Transaction, changes: DataFrame) -> DataFrame:
    """Upsert changes into `jobs`; return `job_id` and `action` for each inserted or updated row."""
    jobs = tx.read("jobs")
    applied = tx.read_or_empty("applied_saves", _APPLIED_SCHEMA)
    merged = materialize(job_changes.merge_changes(jobs, changes, applied))
    tx.upsert("jobs", merged.select(jobs.columns), ["job_id"])
    tx.upsert("applied_saves", merged.select(applied.columns), ["job_id"])
    return merged.select("job_id", "action")


def import_jobs_csv(tx: Transaction, settings: Settings, path: str) -> DataFrame:
    """Upsert valid CSV records into `jobs` and return every record with its `outcome`.

    Files are read with `JOB_CSV_SCHEMA`. Rejected records are written to `job_import_quarantine`
    with a reason, replacing any from a previous import of the same path. No jobs are posted.
    """
    jobs = tx.read("jobs")
    records = materialize(
        read_csv(tx.spark, path, JOB_CSV_SCHEMA, keep_unreadable=True)
    )
    classified = materialize(job_changes.classify_records(records, jobs))
    changed = materialize(job_changes.apply_records(jobs, classified, settings.as_of))
    tx.upsert("jobs", changed, ["job_id"])

    is_rejected = F.col("outcome") == job_changes.REJECTED
    rejected = classified.filter(is_rejected).withColumn("path", F.lit(path))
    if tx.has("job_import_quarantine"):
        rejected = (
            tx.read("job_import_quarantine")
            .filter(F.col("path") != path)
            .union(rejected)
        )
    tx.replace("job_import_quarantine", rejected)
    return classified


def build_status_history(tx: Transaction) -> DataFrame:
    """Write and return `job_status_history`: validity intervals of job status and posting flag."""
    history = job_changes.status_history(tx.read("record_changes"))
    return tx.replace("job_status_history", history).result()


def build_audit_trail(tx: Transaction) -> DataFrame:
    """Write and return `job_audit_trail`: old and new values of the fields each change modified."""
    audit_trail = job_changes.audit_trail(
        tx.read("record_changes"), tx.read("postings")
    )
    return tx.replace("job_audit_trail", audit_trail).result()
