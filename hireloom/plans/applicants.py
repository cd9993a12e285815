"""Batch jobs that partition, deduplicate and aggregate stored applicants."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.functions.numbers import total
from hireloom.operators import applicant_care
from hireloom.operators.joins import lacking, matching, narrow, split_by_hash_filter
from hireloom.settings import Settings
from hireloom.sources import files, increments
from hireloom.sources.footers import validate_file_schemas
from hireloom.sources.schemas import TABLE_SCHEMAS
from hireloom.sources.scratch import materialize
from hireloom.sources.topics import APPLICATIONS_TOPIC
from hireloom.sources.warehouse import Transaction

COUNT_SCHEMA = """
    job_id string, day date, applications bigint, board_applications bigint,
    last_application timestamp
"""
_JOB_DAY_KEY = ["job_id", "day"]


def store_by_day(tx: Transaction, path: str | None = None) -> None:
    """Copy the current applicants to `applicants_by_day`, partitioned by `creation_date`.

    If `path` is given, load its files instead. They must contain complete days: matching partitions
    are overwritten and all others are preserved. Reads that filter on the date prune partitions.
    """
    if path is None:
        increments.check_deliveries(tx, ["applicants"])
        applicants = tx.read("applicants")
    else:
        applicants = tx.spark.read.schema(TABLE_SCHEMAS["applicants"]).parquet(path)
        validate_file_schemas(
            tx.spark, {"applicants": files.list_input_files(applicants)}
        )
    with_date = applicants.withColumn("creation_date", F.to_date("creation"))
    tx.replace_partitions(
        "applicants_by_day", with_date, "creation_date", keep_others=path is not None
    )


def remove_duplicates(tx: Transaction) -> DataFrame:
    """Move duplicates from `applicants` to `applicant_archive`, keeping each first application.

    Returns the duplicate status of every applicant. Duplicates are detected on the key columns
    alone; full rows are then written once, to one table or the other.
    """
    applicants = tx.read("applicants")
    key = ["applicant_id"]
    dedup_results = materialize(applicant_care.mark_duplicates(applicants))
    duplicates = materialize(
        dedup_results.filter("is_duplicate").select(*key, "kept_applicant_id")
    )

    def exclude_duplicates(df: DataFrame) -> DataFrame:
        candidates, non_duplicates = split_by_hash_filter(df, duplicates, key)
        return non_duplicates.union(lacking(candidates, duplicates, key))

    tx.rewrite("applicants", duplicates.select(key), exclude_duplicates)
    archive_write = tx.append(
        "applicant_archive",
        split_by_hash_filter(applicants, duplicates, key)[0].join(duplicates, key),
    )
    APPLICATIONS_TOPIC.announce(tx, removed=archive_write.result())
    return dedup_results


def update_counts(tx: Transaction, settings: Settings, changes: DataFrame) -> None:
    """Apply a batch from `APPLICATIONS_TOPIC` to `application_counts` (one row per job and day).

    The table is partitioned by day, and only the batch's partitions are rewritten. A max timestamp
    can't be retracted, so a (job, day) with a removed applicant is recorded in `recounted_days` and
    from then on recomputed from `applicants` whenever it changes.
    """
    deltas = materialize(_aggregate_changes(changes, settings))
    retracted_by_day = {
        row.day: row.lost
        for row in deltas.groupBy("day").agg(_any_retracted()).collect()
    }
    if not retracted_by_day:
        return
    existing_counts = tx.read_or_empty("application_counts", COUNT_SCHEMA)
    is_affected = F.col("day").isin(list(retracted_by_day))
    counts = (
        existing_counts.filter(is_affected)
        .unionByName(deltas.drop("lost"))
        .groupBy(_JOB_DAY_KEY)
    )
    counts = counts.agg(
        total("applications"),
        total("board_applications"),
        F.max("last_application").alias("last_application"),
    )

    if any(retracted_by_day.values()):
        tx.append_new(
            "recounted_days", deltas.filter("lost").select(_JOB_DAY_KEY), _JOB_DAY_KEY
        )
    keeps_all_partitions = True
    if tx.has("recounted_days"):
        recount_keys = materialize(
            matching(tx.read("recounted_days"), deltas, _JOB_DAY_KEY)
        )
        current_applications = APPLICATIONS_TOPIC.signed(
            narrow(tx.read("applicants"), recount_keys, "job_id"), 1
        )
        recounts = _aggregate_changes(
            matching(current_applications, recount_keys, _JOB_DAY_KEY), settings
        ).drop("lost")
        counts = materialize(
            lacking(counts, recount_keys, _JOB_DAY_KEY).union(recounts)
        )
        keeps_all_partitions = counts.select("day").distinct().count() == len(
            retracted_by_day
        )
    if not keeps_all_partitions:
        counts = counts.unionByName(existing_counts.filter(~is_affected))
    tx.replace_partitions(
        "application_counts", counts, "day", keep_others=keeps_all_partitions
    )


def _aggregate_changes(changes: DataFrame, settings: Settings) -> DataFrame:
    change = F.col("change")
    board_change = F.when(F.col("source") == settings.board, change).otherwise(0)
    return (
        changes.withColumn("lost", change < 0)
        .groupBy(_JOB_DAY_KEY)
        .agg(
            F.sum(change).alias("applications"),
            F.sum(board_change).alias("board_applications"),
            F.max("creation").alias("last_application"),
            _any_retracted(),
        )
    )


def _any_retracted() -> Column:
    return F.bool_or("lost").alias("lost")
