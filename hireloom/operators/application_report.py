"""Application analytics report: metrics, sources, top jobs, weekly trend and recommendations."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireloom.functions.dates import week_start
from hireloom.functions.numbers import format_fixed_point, percent, total
from hireloom.functions.text import text
from hireloom.operators.joins import skew_join
from hireloom.operators.ranking import top, top_n_per_key
from hireloom.operators.sequences import row_number, with_running_aggregates
from hireloom.operators.tallies import (
    COUNT_MEASURES,
    TIME_TO_APPLY_MEASURES,
    avg_time_to_apply,
    sum_by,
    with_time_to_apply,
)
from hireloom.settings import ALL_TIME, DateRange
from hireloom.sources.scratch import materialize
from hireloom.sources.tables import scan

TOP_JOBS = 10
NO_TREND_MESSAGE = "No trend data available for selected period."

# A recommendation is triggered when a metric is strictly beyond these thresholds.
LOW_SHARE, HIGH_SHARE = 20, 50
LOW_VOLUME_THRESHOLD = 10
FAST_DAYS, SLOW_DAYS = 2, 14
RECOMMENDATION_MESSAGES = {
    "low_board_share": "Few applications come from the board. Sharpen the ads' titles and texts.",
    "high_board_share": "The board brings most applications. More budget there should pay off.",
    "low_volume": "There are few applications. Advertise in more places.",
    "slow_to_apply": "Candidates take over two weeks to apply. Make the ads easier to find.",
    "fast_to_apply": "Candidates apply within two days. The ads are seen and liked.",
    "single_source": "All applications have one source. Add a second to spread the risk.",
    "keep_monitoring": "Nothing stands out. Keep an eye on the figures.",
}


@dataclass(frozen=True)
class ApplicationFilter:
    """Filter criteria for the applications in a report. All specified conditions must match."""

    created: DateRange = ALL_TIME
    company: str | None = None
    job_id: str | None = None
    source: str | None = None


def filter_applications(
    applicants: DataFrame, jobs: DataFrame, filters: ApplicationFilter
) -> DataFrame:
    """Return the applicant rows that match `filters`, unchanged."""
    in_range = applicants.filter(filters.created.holds("creation"))
    filtered = scan(
        in_range, where={"job_id": filters.job_id, "source": filters.source}
    )
    if filters.company is None:
        return filtered
    company_jobs = scan(jobs, ["job_id"], {"company": filters.company})
    return skew_join(filtered, company_jobs, ["job_id"], "left_semi").select(
        applicants.columns
    )


def _aggregate_metrics(measures: DataFrame, *group_cols: str) -> DataFrame:
    totals = measures.groupBy(*group_cols).agg(
        *map(total, (*COUNT_MEASURES, *TIME_TO_APPLY_MEASURES)),
        F.count_distinct("source").alias("sources"),
    )
    return totals.select(
        *group_cols,
        F.col("applications").alias("total_applications"),
        "board_applications",
        percent("board_applications", "applications").alias("conversion_rate"),
        avg_time_to_apply(),
        "sources",
    )


def key_figures(counts: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return one row of metrics: volume, board share, mean days to apply and source count."""
    return _aggregate_metrics(with_time_to_apply(counts, jobs))


def compute_company_metrics(counts: DataFrame, jobs: DataFrame) -> DataFrame:
    """Compute key metrics for every company with jobs, using zeros if it has no applications."""
    company_jobs = jobs.filter(F.col("company").isNotNull())
    return _aggregate_metrics(
        with_time_to_apply(counts, company_jobs, "right"), "company"
    )


def build_recommendations(metrics: DataFrame, *group_cols: str) -> DataFrame:
    """Return the recommendations triggered by each row of metrics, in a fixed order."""
    share = F.col("conversion_rate")
    days = F.col("avg_time_to_apply")
    rules = {
        "low_board_share": share < LOW_SHARE,
        "high_board_share": share > HIGH_SHARE,
        "low_volume": F.col("total_applications") < LOW_VOLUME_THRESHOLD,
        "slow_to_apply": days > SLOW_DAYS,
        "fast_to_apply": days < FAST_DAYS,
        "single_source": F.col("sources") == 1,
    }

    def build_entry(code: str) -> Column:
        return F.struct(
            F.lit(code).alias("code"),
            F.lit(RECOMMENDATION_MESSAGES[code]).alias("message"),
        )

    entries = F.array_compact(
        F.array(*(F.when(rule, build_entry(code)) for code, rule in rules.items()))
    )
    entries = F.when(F.size(entries) > 0, entries).otherwise(
        F.array(build_entry("keep_monitoring"))
    )
    return metrics.select(
        *group_cols, F.posexplode(entries).alias("index", "advice")
    ).select(
        *group_cols,
        "advice.code",
        (F.col("index") + 1).alias("position"),
        "advice.message",
    )


def source_breakdown(counts: DataFrame) -> DataFrame:
    """Return applications, share and rank per source (free text, so cardinality is unbounded)."""
    sources = materialize(sum_by(counts.drop("board_applications"), "source"))
    with_sort_keys = sources.withColumns(
        {"list": F.lit(0), "order": -F.col("applications")}
    )
    return with_running_aggregates(
        with_sort_keys, ["list"], ["order", "source"], position=row_number()
    ).select(
        "source",
        "applications",
        percent("applications", sources.agg(F.sum("applications")).scalar()).alias(
            "percentage"
        ),
        F.col("position").cast("int"),
    )


def _new_jobs_with_counts(
    counts: DataFrame, jobs: DataFrame, date_range: DateRange
) -> DataFrame:
    job_counts = sum_by(counts, "job_id").withColumnRenamed(
        "applications", "total_applications"
    )
    return jobs.filter(date_range.holds("creation")).join(job_counts, "job_id")


def top_jobs(
    counts: DataFrame, jobs: DataFrame, date_range: DateRange, limit: int = TOP_JOBS
) -> DataFrame:
    """Return the top jobs by application count among those opened in `date_range`."""
    job_counts = _new_jobs_with_counts(counts, jobs, date_range)
    return top(job_counts, [F.desc("total_applications"), "job_id"], limit).select(
        "job_id",
        "position",
        "job_title",
        F.col("creation").alias("job_posted_date"),
        "total_applications",
        "board_applications",
        percent("board_applications", "total_applications").alias("board_pct"),
    )


def top_jobs_per_company(
    counts: DataFrame, jobs: DataFrame, date_range: DateRange, limit: int = TOP_JOBS
) -> DataFrame:
    """Return each company's top jobs, with their share of the applications to all its new jobs."""
    company_jobs = jobs.select("job_id", "job_title", "company", "creation").dropna(
        subset="company"
    )
    job_counts = materialize(_new_jobs_with_counts(counts, company_jobs, date_range))
    totals = job_counts.groupBy("company").agg(
        F.sum("total_applications").alias("company_total")
    )
    top_ranked = top_n_per_key(
        job_counts, ["company"], [F.desc("total_applications"), "job_id"], limit
    )
    return top_ranked.join(totals, "company").select(
        "company",
        "position",
        "job_id",
        "job_title",
        "total_applications",
        "board_applications",
        percent("total_applications", "company_total").alias("company_share"),
    )


def weekly_trend(counts: DataFrame) -> DataFrame:
    """Return application counts and board share per week, omitting weeks without applications."""
    return sum_by(counts, week_start("day").alias("week_start")).select(
        "week_start",
        F.col("applications").alias("total_apps"),
        F.col("board_applications").alias("board_apps"),
        percent("board_applications", "applications").alias("board_pct"),
    )


def format_report_lines(
    sources: DataFrame, jobs: DataFrame, trend: DataFrame, board: str
) -> DataFrame:
    """Format the source breakdown, top jobs and weekly trend as numbered lines of text."""

    def build_section(
        name: str, df: DataFrame, position: Column, *parts: Column | str
    ) -> DataFrame:
        return df.select(
            F.lit(name).alias("section"),
            position.alias("position"),
            text(*parts).alias("line"),
        )

    source_lines = build_section(
        "sources",
        sources,
        F.col("position"),
        text(F.col("source"), ": ", F.col("applications"), " applications "),
        text("(", format_fixed_point("percentage", 1), "%)"),
    )
    share_suffix = text(" - ", format_fixed_point("board_pct", 1), "%")
    job_lines = build_section(
        "top_jobs",
        jobs,
        F.col("position"),
        text(F.col("job_title"), ": ", F.col("total_applications"), " total apps "),
        text("(", F.col("board_applications"), f" from {board}", share_suffix, ")"),
    )
    trend_lines = build_section(
        "trend",
        trend,
        F.row_number().over(Window.orderBy("week_start")),
        text("Week of ", F.col("week_start"), ": ", F.col("total_apps"), " total "),
        text("(", F.col("board_apps"), f" {board}", share_suffix, ")"),
    )
    no_trend = build_section(
        "trend", trend.groupBy().count().filter("count = 0"), F.lit(1), NO_TREND_MESSAGE
    )
    return source_lines.union(job_lines).union(trend_lines).union(no_trend)
