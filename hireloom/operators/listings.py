"""Transform jobs into public listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.functions.dates import format_feed_date
from hireloom.functions.numbers import format_amount
from hireloom.functions.terms import (
    FULL_TIME,
    application_url,
    has_salary,
    is_live,
    job_location,
)
from hireloom.functions.text import empty_to_null, fill_null, text
from hireloom.operators.joins import matching
from hireloom.settings import Settings


def normalize_jobs(
    jobs: DataFrame, settings: Settings, *passthrough_cols: Column | str
) -> DataFrame:
    """Map jobs to the 15-field schema used by all publishing methods, plus `passthrough_cols`."""
    return jobs.select(
        F.col("job_id").alias("external_id"),
        F.col("job_title").alias("title"),
        fill_null("description", "").alias("description"),
        job_location().alias("location"),
        "company",
        F.lit(settings.publisher_url).alias("company_url"),
        fill_null("employment_type", FULL_TIME).alias("employment_type"),
        fill_null("experience", "").alias("experience_level"),
        F.col("lower_range").alias("salary_min"),
        F.col("upper_range").alias("salary_max"),
        fill_null("currency", "USD").alias("currency"),
        application_url(settings.site_url).alias("application_url"),
        F.date_format("creation", "yyyy-MM-dd").alias("posting_date"),
        fill_null("department", "").alias("department"),
        fill_null("designation", "").alias("job_category"),
        *passthrough_cols,
    )


def filter_live_jobs(jobs: DataFrame, postings: DataFrame) -> DataFrame:
    """Return the jobs to list in the feed: those with a live posting, regardless of job status."""
    return matching(jobs, postings.filter(is_live()), ["job_id"])


def feed_entries(
    jobs: DataFrame, settings: Settings, date_col: str, with_extras: bool = False
) -> DataFrame:
    """Build a feed entry per job, with one column per child element. Null omits the element.

    Args:
        jobs: The jobs to list.
        settings: Provides the URLs.
        date_col: The timestamp column to use as the entry's date.
        with_extras: Whether to add the optional category and experience.
    """
    salary = text(format_amount("salary_min"), "-", format_amount("salary_max"))
    extras = (
        {"category": "job_category", "experience": "experience_level"}
        if with_extras
        else {}
    )
    return normalize_jobs(
        jobs, settings, format_feed_date(date_col).alias("date")
    ).select(
        *(fill_null(name, "").alias(name) for name in ("title", "date", "company")),
        F.col("external_id").alias("referencenumber"),
        F.col("application_url").alias("url"),
        F.col("location").alias("city"),
        "description",
        F.col("employment_type").alias("jobtype"),
        F.when(has_salary("salary_min", "salary_max"), salary).alias("salary"),
        *(empty_to_null(field).alias(name) for name, field in extras.items()),
    )
