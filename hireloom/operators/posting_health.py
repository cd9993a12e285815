"""Publishing health: dashboard metrics, failure summaries and the integration report."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.functions.dates import hours_between
from hireloom.functions.numbers import percent
from hireloom.functions.terms import (
    UNKNOWN,
    UNKNOWN_ERROR,
    application_counts,
    has_failed,
    is_live,
    is_waiting,
)
from hireloom.functions.text import is_filled, fill_null
from hireloom.operators.joins import skew_join
from hireloom.operators.notifications import failure_message
from hireloom.operators.ranking import top
from hireloom.settings import DateRange
from hireloom.sources.scratch import materialize
from hireloom.sources.tables import scan

ACTIVITY_DAYS = 7
RECENT_ROWS = 5


def filter_postings(
    postings: DataFrame,
    date_range: DateRange,
    company: str | None = None,
    status: str | None = None,
) -> DataFrame:
    """Filter postings by creation date and, optionally, by company and status."""
    filters = {"company": company, "status": status}
    return scan(postings.filter(date_range.holds("creation")), where=filters)


def build_dashboard(filtered_postings: DataFrame, postings: DataFrame) -> DataFrame:
    """Aggregate metrics for `filtered_postings`: one overall row and one row per company.

    `last_sync_time` is the last time anything was posted, so it comes from the unfiltered ledger.
    """
    is_posted = F.col("status") == "Posted"
    metrics = (
        F.count("*").alias("total_jobs"),
        F.count_if(is_posted).alias("successful_posts"),
        F.count_if(has_failed()).alias("failed_posts"),
        F.count_if(is_waiting()).alias("pending_jobs"),
        F.count_if(is_live()).alias("active_jobs"),
        percent(F.count_if(is_posted), F.count("*")).alias("success_rate"),
        fill_null(F.avg(hours_between("creation", "posted_date")), 0.0).alias(
            "avg_posting_hours"
        ),
    )
    overall = filtered_postings.select(
        F.lit("all").alias("scope"), F.lit("").alias("company"), *metrics
    )
    per_company = filtered_postings.groupBy(
        F.lit("company"), fill_null("company", "")
    ).agg(*metrics)
    last_sync_time = postings.filter(is_posted).agg(F.max("creation")).scalar()
    return overall.union(per_company).withColumn("last_sync_time", last_sync_time)


def count_daily_activity(postings: DataFrame, since: datetime) -> DataFrame:
    """Count posted, failed and pending postings by creation day, omitting days with no postings."""
    return (
        postings.filter(F.col("creation") >= since)
        .groupBy(F.to_date("creation").alias("day"))
        .agg(
            F.count_if(F.col("status") == "Posted").alias("posted"),
            F.count_if(has_failed()).alias("failed"),
            F.count_if(is_waiting()).alias("pending"),
        )
    )


def integration_stats(
    postings: DataFrame, applicants: DataFrame, board: str
) -> DataFrame:
    """Return one row of all-time counts: live, failed and total postings, and board applicants."""
    board_applicants = (
        applicants.filter(F.col("source") == board).groupBy().count().scalar()
    )
    return postings.agg(
        F.count_if(is_live()).alias("posted_jobs"),
        F.count_if(has_failed()).alias("failed_jobs"),
        F.count("*").alias("total_jobs"),
    ).withColumn("board_applicants", board_applicants)


def recent_activity(
    postings: DataFrame, applicants: DataFrame, board: str, limit: int = RECENT_ROWS
) -> DataFrame:
    """Return the latest postings and board applicants, ranked from 1 within each `kind`."""

    def get_latest_records(kind: str, df: DataFrame, *extra_cols: str) -> DataFrame:
        return top(df, [F.desc("creation"), f"{kind}_id"], limit).select(
            F.lit(kind).alias("kind"),
            "position",
            F.col(f"{kind}_id").alias("record_id"),
            "job_id",
            "creation",
            *extra_cols,
        )

    return get_latest_records(
        "posting", postings, "status", "posted_date", "board_job_id"
    ).unionByName(
        get_latest_records(
            "applicant", applicants.filter(F.col("source") == board), "applicant_name"
        ),
        allowMissingColumns=True,
    )


def summarize_recent_failures(postings: DataFrame, since: datetime) -> DataFrame:
    """Return one row with the `failed_count` of recent postings, an `alert` flag and `message`."""
    failed = postings.filter(has_failed() & (F.col("creation") >= since))
    return failed.agg(F.count("*").alias("failed_count")).withColumns(
        {"alert": F.col("failed_count") > 0, "message": failure_message()}
    )


def count_failures_per_day(changes: DataFrame) -> DataFrame:
    """Sum `change` deltas (+1 or -1) into a daily `failed_count`, windowed on `creation`."""
    daily_windows = changes.groupBy(F.window("creation", "1 day"))
    daily_counts = daily_windows.agg(F.sum("change").alias("failed_count"))
    return daily_counts.select(
        F.col("window.start").alias("window_start"), "failed_count"
    )


def count_failures_by_cause(postings: DataFrame) -> DataFrame:
    """Count failed postings by method and cause.

    HTTP errors are grouped by status code alone. Numbers in other messages are masked, so messages
    that differ only in an id or a duration are grouped together.
    """
    message = F.col("error_message")
    cause = (
        F.when(~is_filled(message), UNKNOWN_ERROR)
        .when(message.rlike("^HTTP [0-9]{3}:"), F.substring_index(message, ":", 1))
        .otherwise(F.regexp_replace(message, "[0-9]+", "#"))
    )
    method = fill_null("integration_method", UNKNOWN).alias("method")
    causes = (
        postings.filter(has_failed())
        .groupBy(method, cause.alias("cause"))
        .agg(
            F.count("*").alias("failures"),
            F.count_distinct("job_id").alias("jobs"),
            F.min("creation").alias("first_seen"),
            F.max("creation").alias("last_seen"),
        )
    )
    return skew_join(causes, postings.groupBy(method).count(), ["method"]).select(
        *causes.columns, percent("failures", "count").alias("failure_pct")
    )


def integration_report(
    jobs: DataFrame,
    postings: DataFrame,
    applicants: DataFrame,
    date_range: DateRange,
    board: str,
) -> DataFrame:
    """Return one row per job and posting for jobs created in `date_range`.

    Application counts are all-time totals. They are aggregated before the ledger join, so a job
    with multiple postings isn't double-counted.
    """
    count_cols = ("applications", "board_applications")
    jobs_with_counts = materialize(
        jobs.filter(date_range.holds("creation"))
        .join(
            applicants.groupBy("job_id").agg(*application_counts(board)),
            "job_id",
            "left",
        )
        .join(postings.groupBy("job_id").count(), "job_id", "left")
        .select(
            "job_id",
            "job_title",
            "company",
            "department",
            F.col("status").alias("job_status"),
            F.col("creation").alias("job_created"),
            *(fill_null(name, 0).alias(name) for name in count_cols),
            F.col("count").isNull().alias("unposted"),
        )
    )
    ledger = postings.select(
        "job_id",
        F.col("status").alias("board_status"),
        F.col("creation").alias("board_posted"),
        "posted_date",
        "error_message",
    )
    # Spark can't split a skewed key on the right of a left join, so union unposted jobs separately.
    report = skew_join(jobs_with_counts, ledger, ["job_id"]).unionByName(
        jobs_with_counts.filter("unposted"), allowMissingColumns=True
    )
    return report.select(*report.drop("unposted", *count_cols).columns, *count_cols)
