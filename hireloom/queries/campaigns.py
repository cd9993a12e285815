"""Queries on A/B tests of job ads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.functions.text import fill_null
from hireloom.operators import campaigns, experiments
from hireloom.operators.joins import matching
from hireloom.plans import campaigns as campaign_plans
from hireloom.plans import feed
from hireloom.queries.common import (
    EXAMPLE,
    DataSource,
    read_table,
    read_tables,
    trial_warehouse,
)
from hireloom.settings import Settings
from hireloom.sources import feed_files


def validate_campaigns(spark: SparkSession, data: DataSource) -> DataFrame:
    """Fill variant defaults from the base job and report each campaign's first validation error."""
    return campaigns.apply_defaults_and_validate(
        *read_tables(spark, data, "campaigns", "jobs")
    ).select(
        "campaign_id",
        "variant_a_title",
        "variant_a_description",
        "variant_b_title",
        F.col("error").isNull().alias("valid"),
        "error",
    )


def start_campaigns(
    spark: SparkSession, data: DataSource, settings: Settings = EXAMPLE
) -> DataFrame:
    """Start all valid planned campaigns and return the two variant jobs for each."""
    return (
        trial_warehouse(spark, data)
        .run(campaign_plans.start_campaigns, settings)
        .select(
            "campaign_id",
            "variant",
            "job_id",
            "job_title",
            "description",
            "post_to_board",
            "company",
            "department",
            "status",
            "lower_range",
            "upper_range",
        )
    )


def launch_campaigns(
    spark: SparkSession, data: DataSource, settings: Settings = EXAMPLE
) -> DataFrame:
    """Start planned campaigns, add both variants to a rebuilt feed and return the stored variants."""
    warehouse = trial_warehouse(spark, data)
    warehouse.run(feed.rebuild_feed, settings)
    variants = warehouse.run(campaign_plans.launch_campaigns, settings)
    snapshot = warehouse.snapshot()
    statuses = snapshot.read("campaigns").select(
        "campaign_id", F.col("status").alias("campaign_status")
    )
    postings = snapshot.read("postings").select(
        "job_id", F.col("status").alias("posting_status"), "posted_date"
    )
    feed_cols = [
        F.col(name).alias(f"feed_{name}") for name in ("title", "description", "city")
    ]
    entries = feed.feed_entries(snapshot).select(
        F.col("referencenumber").alias("job_id"), *feed_cols
    )
    entry_count = (
        feed_files.read_elements(spark, snapshot.paths("feed"))
        .agg(F.count("*"))
        .scalar()
    )
    job_cols = ("campaign_id", "variant", "job_id", "board_job_id")
    jobs = (
        matching(snapshot.read("jobs"), variants, ["job_id"])
        .select(*job_cols)
        .join(statuses, "campaign_id")
    )
    joined = jobs.join(postings, "job_id", "left").join(entries, "job_id", "left")
    return joined.select(
        *job_cols, *joined.drop(*job_cols).columns, entry_count.alias("feed_entries")
    )


def evaluate_campaigns(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute applications per variant, significance and the winner for each completed campaign."""
    results = trial_warehouse(spark, data).run(campaign_plans.evaluate_campaigns)
    return results.select("campaign_id", *experiments.RESULT_COLUMNS)


def campaign_conclusions(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return conclusions for active and completed campaigns, using views tracked by the board."""
    campaigns_df, applicants = read_tables(spark, data, "campaigns", "applicants")
    results = experiments.evaluate(
        experiments.filter_launched(campaigns_df), applicants, tracked_views=True
    )
    return experiments.with_conclusions(results).select(
        "campaign_id",
        "a_rate",
        "b_rate",
        "chi_square",
        "winner",
        "gap_pp",
        "caution",
        "conclusion",
    )


def clone_winners(
    spark: SparkSession, data: DataSource, settings: Settings = EXAMPLE
) -> DataFrame:
    """Create an optimized job from each completed campaign's winning variant, if any."""
    results = trial_warehouse(spark, data).run(campaign_plans.clone_winners, settings)
    job_cols = ("job.job_title", "job.company", "job.description", "job.post_to_board")
    return results.select(
        "campaign_id", "outcome", "winning_job_id", "new_job_id", *job_cols
    )


def roll_out_winners(
    spark: SparkSession,
    data: DataSource,
    settings: Settings = EXAMPLE,
    held_out_days: int = 27,
) -> DataFrame:
    """Roll out winners as of `held_out_days` days ago, then on current data; return all clones."""
    warehouse = trial_warehouse(spark, data)

    def read_clones() -> DataFrame:
        return warehouse.snapshot().read_or_empty(
            "winner_clones", campaign_plans.CLONE_SCHEMA
        )

    warehouse.run(
        campaign_plans.roll_out_winners, settings, settings.days_ago(held_out_days)
    )
    first_run_clones = read_clones().select("job_id", F.lit(1).alias("run"))
    warehouse.run(campaign_plans.roll_out_winners, settings)

    snapshot = warehouse.snapshot()
    jobs = snapshot.read("jobs").select("job_id", "job_title", "post_to_board")
    postings = snapshot.read("postings").select(
        "job_id", F.col("status").alias("posting_status")
    )
    entries = feed.feed_entries(snapshot).select(
        F.col("referencenumber").alias("job_id"), "url"
    )
    joined = read_clones().join(jobs, "job_id")
    for lookup_df in (
        first_run_clones,
        matching(postings, read_clones(), ["job_id"]),
        entries,
    ):
        joined = joined.join(lookup_df, "job_id", "left")
    return joined.select(
        "campaign_id",
        "variant",
        "job_id",
        fill_null("run", 2).alias("cloned_in_run"),
        "job_title",
        "post_to_board",
        "posting_status",
        F.col("url").isNotNull().alias("in_feed"),
    )


def campaign_daily_significance(
    spark: SparkSession, data: DataSource, settings: Settings = EXAMPLE
) -> DataFrame:
    """Compute daily significance per campaign, showing when it was reached and whether it held."""
    campaigns_df, applicants = read_tables(spark, data, "campaigns", "applicants")
    return experiments.compute_daily_significance(
        campaigns_df, applicants, settings.as_of.date()
    )


def campaign_traffic_check(spark: SparkSession, data: DataSource) -> DataFrame:
    """Check each campaign's views for sample ratio mismatch, which makes its result unreliable."""
    return experiments.check_sample_ratio(read_table(spark, data, "campaigns"))


def job_lineage(spark: SparkSession, data: DataSource) -> DataFrame:
    """Trace each variant to its root job and count applications per lineage tree."""
    return campaigns.build_job_lineage(
        *read_tables(spark, data, "jobs", "campaigns", "applicants")
    )
