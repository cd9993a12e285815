"""Keeping the applicants table clean: repeated applications and expired personal data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.functions.terms import email_key
from hireloom.functions.text import fill_null
from hireloom.operators.joins import skew_join
from hireloom.operators.ranking import min_max_per_key
from hireloom.sources.scratch import materialize

# The columns that identify a person. Reports use none of them.
PII_COLUMNS = (
    "applicant_name",
    "email",
    "phone",
    "notes",
    "cover_letter",
    "resume_attachment",
    "board_application_id",
    "board_profile_url",
)


def mark_duplicates(applicants: DataFrame) -> DataFrame:
    """Each `applicant_id` with its `kept_applicant_id`, `is_duplicate` and `group_size`.

    A group is the applications of one candidate to one job, and its first is kept. Rows without a
    job or an address are never duplicates.
    """
    key = ["job_id", "email_key"]
    keyed = applicants.select("applicant_id", "job_id", "creation", email_key())
    first = F.min(F.struct("creation", "applicant_id"))
    size = F.count("*")
    groups = min_max_per_key(
        keyed.dropna(subset=key), key, first.alias("first"), size.alias("size")
    )
    repeated = groups.filter(F.col("size") > 1)
    kept = F.coalesce("first.applicant_id", "applicant_id")
    # Once its size is known, a short list of groups is broadcast and no applicant is shuffled.
    return skew_join(keyed, materialize(repeated), key, "left").select(
        "applicant_id",
        kept.alias("kept_applicant_id"),
        (kept != F.col("applicant_id")).alias("is_duplicate"),
        fill_null("size", 1).alias("group_size"),
    )


def active_candidates(applicants: DataFrame, cutoff: datetime) -> DataFrame:
    """The `email_key` of everybody who has applied since the cutoff."""
    return applicants.filter(F.col("creation") >= cutoff).select(email_key()).distinct()


def mark_expired(applicants: DataFrame, cutoff: datetime) -> DataFrame:
    """Add `expired`: the candidate's last application, to any job, came before the cutoff.

    A row without an address is a candidate by itself. Recent rows can't expire and skip the join.
    """
    is_recent = F.col("creation") >= cutoff
    recent = applicants.filter(is_recent)
    active = active_candidates(applicants, cutoff).withColumn("expired", F.lit(False))
    old = skew_join(
        applicants.filter(~is_recent).select("*", email_key()),
        active,
        ["email_key"],
        "left",
    ).select(*applicants.columns, fill_null("expired", True).alias("expired"))
    return old.unionByName(recent.withColumn("expired", F.lit(False)))


def has_pii() -> Column:
    """Whether an applicant has anything left to erase."""
    return F.coalesce(*PII_COLUMNS).isNotNull()


def erase_pii(applicants: DataFrame, chosen: DataFrame) -> DataFrame:
    """The applicants, with the personal columns of the chosen `applicant_id`s set to null."""
    marks = chosen.select("applicant_id", F.lit(True).alias("chosen"))
    blanked = {name: F.when(F.isnull("chosen"), F.col(name)) for name in PII_COLUMNS}
    return (
        applicants.join(marks, "applicant_id", "left")
        .withColumns(blanked)
        .drop("chosen")
    )
