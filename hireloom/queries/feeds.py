"""Queries that write the XML feed and validate fetched feeds."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.operators import feed_audit, ledger
from hireloom.plans import feed
from hireloom.queries.common import (
    EXAMPLE,
    DataSource,
    read_table,
    read_tables,
    trial_warehouse,
)
from hireloom.settings import FEED_PATH, REPORT_DAYS, Settings
from hireloom.sources import feed_files
from hireloom.sources.feed_files import FeedHeader
from hireloom.sources.scratch import materialize

REBUILT_FIELDS = (
    "referencenumber",
    "title",
    "date",
    "url",
    "company",
    "city",
    "description",
    "jobtype",
    "salary",
)


def rebuild_feed(
    spark: SparkSession, data: DataSource, settings: Settings = EXAMPLE
) -> DataFrame:
    """Rebuild the XML feed from all jobs with a live posting, and read its entries back."""
    warehouse = trial_warehouse(spark, data, with_site=True)
    warehouse.run(feed.rebuild_feed, settings)
    feed_path = f"{warehouse.site}/{FEED_PATH}"
    return feed_files.read_entries(spark, [feed_path]).select(*REBUILT_FIELDS)


def append_feed(
    spark: SparkSession, data: DataSource, settings: Settings = EXAMPLE
) -> DataFrame:
    """Append flagged, unposted jobs to a feed in two runs, and read it back with its header.

    The first run is backdated 30 days and creates the feed from the jobs that existed then. The
    second run receives all flagged, unposted jobs and appends those not yet in the feed.
    """
    warehouse = trial_warehouse(spark, data, with_site=True)
    jobs, postings = read_tables(spark, data, "jobs", "postings")
    unposted_jobs = materialize(
        ledger.find_unposted_jobs(jobs.filter("post_to_board"), postings)
    )
    backdated = replace(settings, as_of=settings.days_ago(REPORT_DAYS))
    warehouse.run(
        feed.append_to_feed,
        backdated,
        unposted_jobs.filter(F.col("creation") < backdated.as_of),
    )
    warehouse.run(feed.append_to_feed, settings, unposted_jobs)

    feed_paths = (
        [f"{warehouse.site}/{FEED_PATH}"] if warehouse.snapshot().has("feed") else []
    )
    header = (
        feed_files.read_header(spark, *feed_paths)
        if feed_paths
        else FeedHeader("", "", "")
    )
    return feed_files.read_entries(spark, feed_paths).select(
        "referencenumber",
        "title",
        "date",
        "category",
        "experience",
        F.lit(header.publisher).alias("publisher"),
        F.lit(header.last_build_date).alias("last_build_date"),
    )


def validate_feeds(spark: SparkSession, data: DataSource) -> DataFrame:
    """Check that each fetched feed was reachable, is well-formed and has the required elements."""
    return trial_warehouse(spark, data).run(feed.validate_fetched_feeds)


def read_feed(spark: SparkSession, data: DataSource) -> DataFrame:
    """Parse all fetched feeds into one row per listed job."""
    return trial_warehouse(spark, data).run(feed.read_fetched_feeds)


def reconcile_feeds(spark: SparkSession, data: DataSource) -> DataFrame:
    """Reconcile feed entries with the live postings in the ledger."""
    return feed_audit.reconcile(*read_tables(spark, data, "feeds", "postings"))


def feed_changes(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the jobs added to or removed from each feed between consecutive fetches."""
    return feed_audit.diff_consecutive_fetches(read_table(spark, data, "feeds"))


def outdated_feed_entries(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return feed entries that no longer match their job record, with the fields that differ."""
    return feed_audit.find_outdated_entries(*read_tables(spark, data, "feeds", "jobs"))
