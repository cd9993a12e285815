"""Posting failure monitoring: the daily health check and the per-day alerts table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.operators import notifications, posting_health
from hireloom.operators.joins import lacking
from hireloom.plans.feed import rebuild_feed
from hireloom.settings import Settings
from hireloom.sources.scratch import materialize
from hireloom.sources.warehouse import Transaction, Warehouse

ALERT_SCHEMA = "window_start timestamp, failed_count bigint, message string"

log = logging.getLogger(__name__)


def run_daily_monitor(warehouse: Warehouse, settings: Settings) -> DataFrame:
    """Alert HR about postings that failed in the last 24 hours, then rebuild the feed.

    The alert is committed first in its own transaction, so it survives a failed rebuild. Returns
    the run's `monitor_log` row, which records any rebuild failure in `rebuild_error`.
    """
    failures = warehouse.run(alert_about_failures, settings)
    feed_job_count, rebuild_error = 0, None
    try:
        feed_job_count = warehouse.run(rebuild_feed, settings)
    except Exception as error:
        log.exception("The feed could not be rebuilt; the old one stays in place")
        rebuild_error = f"{type(error).__name__}: {error}"

    log_entry = failures.select(
        F.lit(settings.as_of).alias("run_at"),
        "*",
        F.lit(feed_job_count).cast("bigint").alias("feed_jobs"),
        F.lit(rebuild_error).cast("string").alias("rebuild_error"),
    )
    with warehouse.transaction() as tx:
        return tx.append("monitor_log", log_entry).result()


def alert_about_failures(tx: Transaction, settings: Settings) -> DataFrame:
    """Count recent failures and, if any, enqueue an alert in `alert_outbox` (at most one per day)."""
    since = settings.days_ago(1)
    failures = materialize(
        posting_health.summarize_recent_failures(tx.read("postings"), since)
    )
    alert = failures.filter("alert").select(
        F.lit(settings.as_of.date()).alias("day"),
        F.lit(settings.contact_email).cast("string").alias("recipients"),
        F.lit(f"Postings to {settings.board} have failed").alias("subject"),
        "failed_count",
        "message",
    )
    tx.append_new("alert_outbox", alert, ["day"])
    return failures


def store_failure_alerts(tx: Transaction, days: DataFrame) -> None:
    """Upsert daily totals into `failure_alerts`, deleting the rows of days with no failures."""
    if not days.isEmpty():
        unchanged = lacking(
            tx.read_or_empty("failure_alerts", ALERT_SCHEMA), days, ["window_start"]
        )
        alerts = days.withColumn("message", notifications.failure_message())
        merged = unchanged.union(alerts.filter(F.col("failed_count") > 0))
        tx.replace("failure_alerts", merged.hint("rebalance"))
