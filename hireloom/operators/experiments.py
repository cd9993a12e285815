"""A/B test statistics: application rates per arm and significance testing."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireloom.functions.numbers import format_fixed_point, percent
from hireloom.functions.text import is_filled, fill_null, text
from hireloom.operators.campaigns import ARMS, get_arm_jobs
from hireloom.operators.joins import matching, skew_join

# Chi-square critical value for one degree of freedom at alpha = 0.05.
CRITICAL_VALUE, CONFIDENCE = 3.84, 95.0
# The sample ratio mismatch check uses alpha = 0.001 to limit false positives across many tests.
SRM_CRITICAL_VALUE = 10.83
# Default view count for an arm with no views tracked by the board.
ASSUMED_VIEWS = 100
NO_WINNER = "No Significant Difference"

RESULT_COLUMNS = (
    "a_applications",
    "b_applications",
    "a_rate",
    "b_rate",
    "chi_square",
    "significant",
    "confidence_level",
    "winner",
)


def filter_launched(campaigns: DataFrame) -> DataFrame:
    """Return the active and completed campaigns."""
    return campaigns.filter(F.col("status").isin("Active", "Completed"))


def filter_two_armed(campaigns: DataFrame) -> DataFrame:
    """Return the active and completed campaigns in which both arms have a job."""
    return filter_launched(campaigns).filter(
        is_filled("variant_a_job") & is_filled("variant_b_job")
    )


def chi_square(a: Column, b: Column, a_views: Column, b_views: Column) -> Column:
    """Compute the goodness of fit of two counts to their view shares, or null if undefined.

    Uses a single division so that rounding error doesn't push exactly 3.84 over the threshold.
    """
    a, b, a_views, b_views = (
        value.cast("double") for value in (a, b, a_views, b_views)
    )
    cross_diff = a * b_views - b * a_views
    return F.try_divide(cross_diff * cross_diff, (a + b) * a_views * b_views)


def _is_significant() -> Column:
    return fill_null(F.col("chi_square") > CRITICAL_VALUE, False)


def _count_arm_applications(
    campaigns: DataFrame, applicants: DataFrame, *group_by: str
) -> DataFrame:
    """Count each arm's applications within the campaign dates, by campaign and `group_by` columns.

    Applicants are pre-aggregated by job and day, so even a popular job adds only one row per day to
    the join. With few campaigns, Spark filters applicants to the arms' jobs before aggregating.
    """
    daily_counts = applicants.groupBy(
        "job_id", F.col("application_date").alias("day")
    ).count()
    daily_counts = matching(daily_counts, get_arm_jobs(campaigns), ["job_id"])
    arm_counts = (
        F.sum(F.when(F.col("variant") == label, F.col("count"))).alias(f"{arm}_count")
        for arm, label in ARMS.items()
    )
    return (
        skew_join(get_arm_jobs(campaigns), daily_counts, ["job_id"])
        .filter(F.col("day").between(F.col("start_date"), F.col("end_date")))
        .groupBy("campaign_id", *group_by)
        .agg(*arm_counts)
    )


def evaluate(
    campaigns: DataFrame, applicants: DataFrame, tracked_views: bool = False
) -> DataFrame:
    """Add `RESULT_COLUMNS`, `a_views` and `b_views` to each campaign.

    Each arm uses `ASSUMED_VIEWS`, or the board's reported views if `tracked_views` is set. An arm
    without a job has zero views. For non-significant results, `confidence_level` measures progress
    towards the critical value; it isn't a probability.
    """
    metrics = {}
    for arm in ARMS:
        reported = (
            F.col(f"variant_{arm}_views")
            if tracked_views
            else F.lit(None).cast("bigint")
        )
        views = F.greatest(fill_null(reported, ASSUMED_VIEWS), F.lit(0))
        views = F.when(is_filled(f"variant_{arm}_job"), views).otherwise(0)
        metrics[f"{arm}_applications"] = fill_null(f"{arm}_count", 0)
        metrics[f"{arm}_views"] = views
        metrics[f"{arm}_rate"] = percent(f"{arm}_count", views)

    statistic = chi_square(
        *map(F.col, ("a_applications", "b_applications", "a_views", "b_views"))
    )
    progress = fill_null(F.col("chi_square") / CRITICAL_VALUE * CONFIDENCE, 0.0)
    leading_arm = F.when(F.col("a_rate") > F.col("b_rate"), ARMS["a"]).otherwise(
        ARMS["b"]
    )
    outcome_columns = {
        "significant": _is_significant(),
        "confidence_level": F.when(_is_significant(), CONFIDENCE).otherwise(progress),
        "winner": F.when(_is_significant(), leading_arm).otherwise(NO_WINNER),
    }
    return (
        campaigns.join(
            _count_arm_applications(campaigns, applicants), "campaign_id", "left"
        )
        .withColumns(metrics)
        .withColumn("chi_square", statistic)
        .withColumns(outcome_columns)
        .drop("a_count", "b_count")
    )


def with_conclusions(results: DataFrame) -> DataFrame:
    """Add the winner's absolute lift `gap_pp`, a `caution` flag and a readable `conclusion`."""
    lift = F.when(F.col("significant"), F.abs(F.col("a_rate") - F.col("b_rate")))
    header = text(F.col("test_name"), " (", F.col("test_variable"), ")")
    period = text("From ", F.col("start_date"), " to ", F.col("end_date"), ".")
    arm_lines = (
        text(
            text(f"{label}: ", F.col(f"{arm}_applications"), " applications, "),
            text("a rate of ", format_fixed_point(f"{arm}_rate", 2), "%."),
        )
        for arm, label in ARMS.items()
    )
    result = text(
        "Result: ",
        F.col("winner"),
        " (confidence ",
        format_fixed_point("confidence_level", 1),
        "%).",
    )
    recommendation = fill_null(
        text(
            "It leads by ",
            format_fixed_point(lift, 2),
            " percentage points; word similar ads like it.",
        ),
        "Caution: the gap may be chance. Run the test for longer, or try a bolder change.",
    )
    return results.withColumns(
        {
            "gap_pp": lift,
            "caution": ~F.col("significant"),
            "conclusion": F.concat_ws(
                "\n", header, period, *arm_lines, result, recommendation
            ),
        }
    )


def check_sample_ratio(campaigns: DataFrame) -> DataFrame:
    """Check each test for sample ratio mismatch between its tracked views and `traffic_split`.

    A mismatch means the arms' audiences weren't comparable, so their rates can't be compared.
    Tests without tracked views, or with a split that gives an arm no traffic, are excluded.
    """
    a, b, planned_pct = map(
        F.col, ("variant_a_views", "variant_b_views", "traffic_split")
    )
    is_eligible = (
        (a >= 0) & (b >= 0) & (F.greatest(a, b) > 0) & planned_pct.between(1, 99)
    )
    return (
        filter_two_armed(campaigns)
        .filter(is_eligible)
        .select(
            "campaign_id",
            planned_pct.alias("planned_a_pct"),
            percent(a, a.cast("double") + b).alias("actual_a_pct"),
            chi_square(a, b, planned_pct, 100 - planned_pct).alias("chi_square"),
        )
        .withColumn("mismatch", F.col("chi_square") > SRM_CRITICAL_VALUE)
    )


def compute_daily_significance(
    campaigns: DataFrame, applicants: DataFrame, as_of: date
) -> DataFrame:
    """Compute each two-armed test's daily running totals and significance through `as_of`."""
    tests = filter_two_armed(campaigns).withColumn(
        "end_date", F.least("end_date", F.lit(as_of))
    )
    date_spine = tests.filter(F.col("start_date") <= F.col("end_date")).select(
        "campaign_id", F.explode(F.sequence("start_date", "end_date")).alias("day")
    )
    # Each window partition has one row per day, regardless of application volume.
    window = Window.partitionBy("campaign_id").orderBy("day")
    totals = (
        F.sum(fill_null(f"{arm}_count", 0)).over(window).alias(f"{arm}_total")
        for arm in ARMS
    )
    statistic = chi_square(F.col("a_total"), F.col("b_total"), F.lit(1), F.lit(1))
    first_significant_day = F.min(F.when(F.col("significant"), F.col("day"))).over(
        window
    )
    return (
        date_spine.join(
            _count_arm_applications(tests, applicants, "day"),
            ["campaign_id", "day"],
            "left",
        )
        .select("campaign_id", "day", *totals)
        .withColumn("chi_square", statistic)
        .withColumn("significant", _is_significant())
        .withColumn("first_significant_day", first_significant_day)
    )
