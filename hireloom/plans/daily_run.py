"""Daily pipeline: merge job changes, post jobs, ingest applications, build the feed and report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.operators.intake import ACCEPTED
from hireloom.operators.webhook import require_secret
from hireloom.plans import feed, intake, posting, reports, vacancies
from hireloom.settings import Settings
from hireloom.sources.increments import check_deliveries
from hireloom.sources.tables import create_local_df
from hireloom.sources.warehouse import Transaction, Warehouse

INPUTS = (
    "record_changes",
    "jobs",
    "postings",
    "lookups",
    "application_events",
    "applicants",
    "resumes",
    "staff_users",
)


def _merge(tx: Transaction, settings: Settings) -> int:
    return vacancies.merge_new_saves(tx).count()


def _post_jobs(tx: Transaction, settings: Settings) -> int:
    return posting.post_jobs(tx, settings).count()


def _take_in(tx: Transaction, settings: Settings) -> int:
    outcomes = intake.take_in_applications(tx, settings).outcomes
    return outcomes.filter(F.col("outcome") == ACCEPTED).count()


def _rebuild_feed(tx: Transaction, settings: Settings) -> int:
    return feed.rebuild_feed(tx, settings, validate=True)


def _export_report(tx: Transaction, settings: Settings) -> int:
    return reports.export_integration_report(tx, settings).records


# Each stage sees the writes of earlier stages and returns its output row count.
STAGES = {
    "merge_job_changes": _merge,
    "post_jobs_by_feed": _post_jobs,
    "intake_applications": _take_in,
    "rebuild_feed": _rebuild_feed,
    "export_report_csv": _export_report,
}


def run_day(warehouse: Warehouse, settings: Settings) -> DataFrame:
    """Run all `STAGES` and return each stage's `position`, name and `row_count`.

    Stages commit to a draft in order, each with a checkpoint holding its row count. Readers see no
    changes until the last stage finishes. Rerunning with the same `as_of` skips completed stages.
    Logs are processed incrementally: only files added since the last run are validated and read.
    """
    require_secret(settings)
    run_id = f"daily-run-{settings.as_of:%Y%m%dT%H%M%S}"
    counts = []
    with warehouse.draft(run_id) as draft:
        draft.run(check_deliveries, INPUTS)
        for position, (stage, run_stage) in enumerate(STAGES.items(), start=1):
            checkpoint_key = f"daily-run/{stage}"
            with draft.transaction() as tx:
                if tx.marks.get(checkpoint_key, {}).get("run") != run_id:
                    tx.marks[checkpoint_key] = {
                        "run": run_id,
                        "rows": run_stage(tx, settings),
                    }
            counts.append((position, stage, tx.marks[checkpoint_key]["rows"]))
    return create_local_df(
        warehouse.spark, counts, "position int, stage string, row_count bigint"
    )
