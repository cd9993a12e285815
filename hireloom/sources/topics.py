"""Publish count deltas (+1/-1 rows) from jobs to streams through a transactional outbox.

A stream sees a table's source files, but not the changes that jobs make to the table. Each job
therefore appends its inserts and deletes to an outbox in the same transaction. After the commit,
the warehouse moves the files to the outbox's `sent` directory, which Spark's file source monitors.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.functions.terms import has_failed
from hireloom.sources import files
from hireloom.sources.warehouse import OUTBOXES, Transaction


@dataclass(frozen=True)
class Topic:
    """A change feed for counting the `facts` derived from an input table's rows."""

    name: str
    table: str
    facts: Callable[[DataFrame], DataFrame]

    @property
    def outbox(self) -> str:
        """The name under which the warehouse tracks this topic's unsent files."""
        return f"{OUTBOXES}/{self.name}"

    def signed(self, df: DataFrame, delta: int) -> DataFrame:
        """Return the facts derived from `df`, with a `change` column set to `delta`."""
        return self.facts(df).withColumn("change", F.lit(delta).cast("bigint"))

    def announce(
        self,
        tx: Transaction,
        added: DataFrame | None = None,
        removed: DataFrame | None = None,
    ) -> None:
        """Write deltas for added and removed rows to the outbox; an update is one of each.

        Facts present in both cancel out. Nothing is written until a stream has subscribed.
        """
        if not tx.has(self.outbox):
            return
        changes = [
            (df, sign) for df, sign in ((added, 1), (removed, -1)) if df is not None
        ]
        deltas_df = reduce(
            DataFrame.union, (self.signed(*change) for change in changes)
        )
        net_df = deltas_df.groupBy(deltas_df.columns[:-1]).agg(
            F.sum("change").alias("change")
        )
        output_dir = tx.new_folder(self.outbox)
        net_df.filter(F.col("change") != 0).write.parquet(output_dir)
        if not tx.spark.read.schema(net_df.schema).parquet(output_dir).isEmpty():
            unsent_paths = [
                path for path in tx.paths(self.outbox) if files.exists(tx.spark, path)
            ]
            tx.attach(
                self.outbox,
                [*unsent_paths, *files.glob(tx.spark, f"{output_dir}/part-*")],
            )

    def subscribe(self, tx: Transaction) -> None:
        """Enable the outbox and run a one-time backfill of the changes jobs have already made."""
        if not tx.has(self.outbox):
            tx.attach(self.outbox, [])
            if tx.paths(self.table) != (source_paths := tx.source_files(self.table)):
                self.announce(
                    tx, tx.read(self.table), tx.read(self.table, only=source_paths)
                )


def _get_failure_facts(postings: DataFrame) -> DataFrame:
    return postings.filter(has_failed()).select("creation")


def _applications(applicants: DataFrame) -> DataFrame:
    day = F.coalesce("application_date", F.to_date("creation")).alias("day")
    return applicants.dropna(subset="job_id").select(
        "job_id", day, "source", "creation"
    )


FAILURES_TOPIC = Topic("failures", "postings", _get_failure_facts)
APPLICATIONS_TOPIC = Topic("applications", "applicants", _applications)
