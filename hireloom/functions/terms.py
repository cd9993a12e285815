"""Shared business definitions for recruiting data, as expressions over the table columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hireloom.functions.text import as_column, empty_to_null, fill_null, text

UNKNOWN = "Unknown"
UNKNOWN_ERROR = "Unknown error"
FULL_TIME = "Full-time"
HTTP_OK = 200

JOB_STATUSES = ("Open", "Closed", "On Hold")
LIVE_STATUSES = ("Posted", "Active")
FAILED_STATUSES = ("Error", "Failed")
WAITING_STATUSES = ("Draft", "Pending")
ENDED_STATUSES = ("Expired", "Removed")


def is_live() -> Column:
    """Check whether the posting is live on the job board."""
    return F.col("status").isin(*LIVE_STATUSES)


def has_failed() -> Column:
    """Check whether the posting failed to publish to the job board."""
    return F.col("status").isin(*FAILED_STATUSES)


def is_waiting() -> Column:
    """Check whether the posting is still awaiting a response from the job board."""
    return F.col("status").isin(*WAITING_STATUSES)


def has_ended() -> Column:
    """Check whether the posting expired or was removed from the job board."""
    return F.col("status").isin(*ENDED_STATUSES)


def source_label() -> Column:
    """Return the applicant's `source` for reporting, with nulls labelled as unknown."""
    return fill_null("source", UNKNOWN).alias("source")


def application_counts(board: str) -> tuple[Column, Column]:
    """Return aggregates counting all `applications` and the `board_applications` from `board`."""
    return (
        F.count("*").alias("applications"),
        F.count_if(F.col("source") == board).alias("board_applications"),
    )


def normalize_email(email: Column | str = "email") -> Column:
    """Trim and lowercase an email address for comparison."""
    return F.lower(F.trim(as_column(email)))


def email_key() -> Column:
    """Return `email_key`, the normalized email that identifies a candidate, or null if missing."""
    return empty_to_null(normalize_email()).alias("email_key")


def job_location() -> Column:
    """Concatenate a job's city, state and country with commas, skipping null or empty values."""
    return F.concat_ws(", ", *map(empty_to_null, ("city", "state", "country")))


def application_url(site_url: str) -> Column:
    """Build the URL where candidates apply for a job."""
    return text(f"{site_url}/jobs/", F.col("job_id"))


def has_salary(
    lower_col: str = "lower_range", upper_col: str = "upper_range"
) -> Column:
    """Check whether a salary can be displayed: both bounds must be non-null and non-zero."""
    return fill_null((F.col(lower_col) != 0) & (F.col(upper_col) != 0), False)
