"""Jobs that write report tables and exports for dashboards and end users."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.operators import application_report, breakdowns, posting_health
from hireloom.operators.application_report import ApplicationFilter
from hireloom.operators.tallies import sum_by, tally
from hireloom.settings import DateRange, Settings
from hireloom.sources.csv_files import write_csv
from hireloom.sources.scratch import materialize
from hireloom.sources.tables import scan
from hireloom.sources.warehouse import Transaction


@dataclass(frozen=True)
class Export:
    """Output folder, record count and DDL schema of a CSV export."""

    folder: str
    records: int
    schema: str


def write_analytics_report(
    tx: Transaction,
    settings: Settings,
    created: DateRange | None = None,
    company: str | None = None,
    job_id: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Write the application report for a date range (default: last 30 days) and return its lines.

    Overwrites the `lines`, `sources`, `top_jobs`, `trend`, `key_figures` and `recommendations`
    tables under `analytics/<first>_<last>/`. The `source` filter applies only to the last two,
    because the others are used to compare sources.
    """
    filters = ApplicationFilter(
        created or settings.report_range(), company, job_id, source
    )
    prefix = f"analytics/{filters.created.label}"
    jobs = tx.read("jobs")
    applicants = application_report.filter_applications(
        tx.read("applicants"), jobs, replace(filters, source=None)
    )
    counts = materialize(
        sum_by(tally(applicants, settings.board), "job_id", "source", "day")
    )

    metrics = application_report.key_figures(
        scan(counts, where={"source": source}), jobs
    )
    metrics_write = tx.replace(f"{prefix}/key_figures", metrics)
    section_writes = [
        tx.replace(f"{prefix}/sources", application_report.source_breakdown(counts)),
        tx.replace(
            f"{prefix}/top_jobs",
            application_report.top_jobs(counts, jobs, filters.created),
        ),
        tx.replace(f"{prefix}/trend", application_report.weekly_trend(counts)),
    ]
    recommendations = application_report.build_recommendations(metrics_write.result())
    tx.replace(f"{prefix}/recommendations", recommendations)
    lines = application_report.format_report_lines(
        *(write.result() for write in section_writes), settings.board
    )
    return tx.replace(f"{prefix}/lines", lines).result()


def write_posting_dashboard(
    tx: Transaction,
    settings: Settings,
    created: DateRange | None = None,
    company: str | None = None,
    status: str | None = None,
) -> DataFrame:
    """Write and return `posting_dashboard` for a date range (default: last 30 days).

    Also writes `posting_activity`, which always covers the last seven days of the unfiltered ledger.
    """
    postings = tx.read("postings")
    since = settings.days_ago(posting_health.ACTIVITY_DAYS)
    tx.replace("posting_activity", posting_health.count_daily_activity(postings, since))
    created = created or settings.report_range()
    filtered = posting_health.filter_postings(postings, created, company, status)
    return tx.replace(
        "posting_dashboard", posting_health.build_dashboard(filtered, postings)
    ).result()


def write_integration_stats(tx: Transaction, settings: Settings) -> DataFrame:
    """Write and return all-time `integration_stats`; write the latest rows to `recent_activity`."""
    inputs = tx.read("postings"), tx.read("applicants"), settings.board
    tx.replace("recent_activity", posting_health.recent_activity(*inputs))
    return tx.replace(
        "integration_stats", posting_health.integration_stats(*inputs)
    ).result()


def write_application_cube(tx: Transaction, settings: Settings) -> DataFrame:
    """Write and return `application_cube`: all metrics by company, source and week."""
    counts = tally(tx.read("applicants"), settings.board)
    cube = breakdowns.application_cube(counts, tx.read("jobs"))
    return tx.replace("application_cube", cube).result()


def export_integration_report(
    tx: Transaction, settings: Settings, created: DateRange | None = None
) -> Export:
    """Export jobs created in a date range (default: last 30 days) as CSV, newest first.

    The export is published as `integration_report`, in a folder named with the run timestamp.
    """
    report = posting_health.integration_report(
        tx.read("jobs"),
        tx.read("postings"),
        tx.read("applicants"),
        created or settings.report_range(),
        settings.board,
    )
    # Materialize to avoid recomputation: the sort scans its input twice and the count once more.
    report = materialize(report)
    parent_dir = tx.new_folder("integration_report")
    output_dir = f"{parent_dir}/integration_report_{settings.as_of:%Y%m%d_%H%M%S}"
    write_csv(
        report.orderBy(F.desc("job_created"), "job_id", "board_posted"), output_dir
    )
    tx.attach("integration_report", [output_dir])
    return Export(output_dir, report.count(), report.schema.toNullable().toDDL())
