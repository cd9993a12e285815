"""Queries that report on applications and publishing health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hireloom.operators import application_report, breakdowns, posting_health
from hireloom.operators.application_report import ApplicationFilter
from hireloom.operators.tallies import tally
from hireloom.plans import reports
from hireloom.queries.common import (
    EXAMPLE,
    EXAMPLE_COMPANY,
    DataSource,
    read_table,
    read_tables,
    trial_warehouse,
)
from hireloom.settings import ALL_TIME, DateRange, Settings
from hireloom.sources.csv_files import read_csv


def _count_applications(
    spark: SparkSession,
    data: DataSource,
    settings: Settings,
    created: DateRange | None = None,
) -> DataFrame:
    """Aggregate application counts over a date range, defaulting to the last 30 days."""
    in_range = (created or settings.report_range()).holds("creation")
    return tally(read_table(spark, data, "applicants").filter(in_range), settings.board)


def analytics_report(
    spark: SparkSession, data: DataSource, settings: Settings = EXAMPLE
) -> DataFrame:
    """Render the last 30 days' application report as text lines: sources, top jobs, weekly trend."""
    return trial_warehouse(spark, data).run(reports.write_analytics_report, settings)


def filter_applications(
    spark: SparkSession,
    data: DataSource,
    settings: Settings = EXAMPLE,
    created: DateRange | None = None,
    company: str | None = EXAMPLE_COMPANY,
    job_id: str | None = None,
    source: str | None = EXAMPLE.board,
) -> DataFrame:
    """Filter a report's underlying applications by date range, company, job and source."""
    criteria = ApplicationFilter(
        created or settings.report_range(), company, job_id, source
    )
    applicants, jobs = read_tables(spark, data, "applicants", "jobs")
    filtered = application_report.filter_applications(applicants, jobs, criteria)
    return filtered.select(
        "applicant_id", "applicant_name", "job_id", "source", "creation"
    )


def application_kpis(
    spark: SparkSession, data: DataSource, settings: Settings = EXAMPLE
) -> DataFrame:
    """Compute KPIs for the last 30 days: volume, the board's share and mean days to apply."""
    counts = _count_applications(spark, data, settings)
    jobs = read_table(spark, data, "jobs")
    return application_report.key_figures(counts, jobs).drop("sources")


def recommendations(
    spark: SparkSession, data: DataSource, settings: Settings = EXAMPLE
) -> DataFrame:
    """Build recommendations from the KPIs for the last 30 days."""
    counts = _count_applications(spark, data, settings)
    jobs = read_table(spark, data, "jobs")
    return application_report.build_recommendations(
        application_report.key_figures(counts, jobs)
    )


def company_recommendations(
    spark: SparkSession, data: DataSource, settings: Settings = EXAMPLE
) -> DataFrame:
    """Build recommendations from each company's metrics for the last 30 days."""
    counts = _count_applications(spark, data, settings)
    jobs = read_table(spark, data, "jobs")
    metrics = application_report.compute_company_metrics(counts, jobs)
    return application_report.build_recommendations(metrics, "company")


def source_breakdown(
    spark: SparkSession, data: DataSource, settings: Settings = EXAMPLE
) -> DataFrame:
    """Return each source's application count and share for the last 30 days."""
    return application_report.source_breakdown(
        _count_applications(spark, data, settings)
    )


def top_jobs(
    spark: SparkSession, data: DataSource, settings: Settings = EXAMPLE
) -> DataFrame:
    """Return the top ten jobs opened in the last 30 days, ranked by application count."""
    counts = _count_applications(spark, data, settings)
    jobs = read_table(spark, data, "jobs")
    return application_report.top_jobs(counts, jobs, settings.report_range())


def top_jobs_per_company(
    spark: SparkSession, data: DataSource, settings: Settings = EXAMPLE
) -> DataFrame:
    """Return each company's top ten new jobs, ranked by application count."""
    counts = _count_applications(spark, data, settings)
    jobs = read_table(spark, data, "jobs")
    return application_report.top_jobs_per_company(
        counts, jobs, settings.report_range()
    )


def weekly_trend(
    spark: SparkSession, data: DataSource, settings: Settings = EXAMPLE
) -> DataFrame:
    """Return weekly application counts and the board's share over the full history."""
    return application_report.weekly_trend(
        _count_applications(spark, data, settings, ALL_TIME)
    )


def application_cube(
    spark: SparkSession, data: DataSource, settings: Settings = EXAMPLE
) -> DataFrame:
    """Build a cube of application metrics by company, source and week, including subtotals."""
    return trial_warehouse(spark, data).run(reports.write_application_cube, settings)


def hiring_funnel(
    spark: SparkSession, data: DataSource, settings: Settings = EXAMPLE
) -> DataFrame:
    """Count jobs per company at each funnel stage: flagged, published, applied for and filled."""
    tables = read_tables(spark, data, "jobs", "postings", "applicants")
    return breakdowns.hiring_funnel(*tables, settings.board)


def location_performance(
    spark: SparkSession, data: DataSource, settings: Settings = EXAMPLE
) -> DataFrame:
    """Compare job locations by application volume."""
    counts = _count_applications(spark, data, settings, ALL_TIME)
    return breakdowns.location_performance(counts, read_table(spark, data, "jobs"))


def peak_application_hours(
    spark: SparkSession, data: DataSource, settings: Settings = EXAMPLE
) -> DataFrame:
    """Return application volume by hour of the week to help schedule new ads."""
    return breakdowns.peak_hours(read_table(spark, data, "applicants"), settings.board)


def application_cohorts(
    spark: SparkSession, data: DataSource, settings: Settings = EXAMPLE
) -> DataFrame:
    """Return cumulative applications by weeks since opening for each weekly job cohort."""
    counts = _count_applications(spark, data, settings, ALL_TIME)
    return breakdowns.application_cohorts(counts, read_table(spark, data, "jobs"))


def posting_dashboard(
    spark: SparkSession, data: DataSource, settings: Settings = EXAMPLE
) -> DataFrame:
    """Compute posting health metrics for the last 30 days, overall and per company."""
    return trial_warehouse(spark, data).run(reports.write_posting_dashboard, settings)


def filter_postings(
    spark: SparkSession,
    data: DataSource,
    settings: Settings = EXAMPLE,
    created: DateRange | None = None,
    company: str | None = None,
    status: str | None = None,
) -> DataFrame:
    """Filter the dashboard's underlying ledger rows by date range, company and status."""
    postings = read_table(spark, data, "postings")
    created = created or settings.report_range()
    return posting_health.filter_postings(postings, created, company, status)


def daily_activity(
    spark: SparkSession, data: DataSource, settings: Settings = EXAMPLE
) -> DataFrame:
    """Count posted, failed and pending postings per day for the last seven days."""
    since = settings.days_ago(posting_health.ACTIVITY_DAYS)
    return posting_health.count_daily_activity(
        read_table(spark, data, "postings"), since
    )


def integration_stats(
    spark: SparkSession, data: DataSource, settings: Settings = EXAMPLE
) -> DataFrame:
    """Return all-time counts of live, failed and total postings, and of applicants from the board."""
    return trial_warehouse(spark, data).run(reports.write_integration_stats, settings)


def recent_activity(
    spark: SparkSession, data: DataSource, settings: Settings = EXAMPLE
) -> DataFrame:
    """Return the five latest postings and the five latest applicants from the board."""
    postings, applicants = read_tables(spark, data, "postings", "applicants")
    return posting_health.recent_activity(postings, applicants, settings.board)


def export_report_csv(
    spark: SparkSession, data: DataSource, settings: Settings = EXAMPLE
) -> DataFrame:
    """Export recent jobs with their postings and application counts as CSV, and read it back."""
    export = trial_warehouse(spark, data).run(
        reports.export_integration_report, settings
    )
    return read_csv(spark, export.folder, export.schema)
