"""Batch jobs that start A/B tests, evaluate them and apply the results.

They process the campaign rows passed in, or by default all campaigns with the relevant status.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.functions.text import is_filled
from hireloom.models import wording
from hireloom.operators import campaigns, experiments
from hireloom.operators.joins import look_up, matching, narrow, skew_join
from hireloom.plans import feed, posting
from hireloom.settings import XML_FEED, Settings
from hireloom.sources.scratch import materialize
from hireloom.sources.warehouse import Transaction

# `winner_clones` schema. `flagged` is the copied posting flag; `wins` is true while the arm wins.
CLONE_SCHEMA = (
    "job_id string, campaign_id string, variant string, flagged boolean, wins boolean"
)


def _read_campaigns_by_status(tx: Transaction, status: str) -> DataFrame:
    return tx.read("campaigns").filter(F.col("status") == status)


def start_campaigns(
    tx: Transaction, settings: Settings, planned: DataFrame | None = None
) -> DataFrame:
    """Activate planned campaigns and return the variant jobs appended to `jobs`.

    Campaigns that can't start are left unchanged and recorded in `campaign_quarantine`, with the
    reason, until they start successfully.
    """
    planned = _read_campaigns_by_status(tx, "Planning") if planned is None else planned
    prepared = materialize(campaigns.prepare_start(planned, tx.read("jobs")))
    can_start = F.col("error").isNull()

    quarantined = prepared.filter(~can_start).select(
        "campaign_id", F.col("error").alias("reason")
    )
    if tx.has("campaign_quarantine"):
        retained = tx.read("campaign_quarantine").join(
            prepared, "campaign_id", "left_anti"
        )
        quarantined = retained.union(quarantined)
    tx.replace("campaign_quarantine", quarantined)
    started = prepared.filter(can_start)
    tx.upsert("campaigns", started.select(planned.columns), ["campaign_id"])
    return tx.append_new(
        "jobs", campaigns.build_variant_jobs(started, settings), ["job_id"]
    ).result()


def launch_campaigns(tx: Transaction, settings: Settings) -> DataFrame:
    """Start the planned campaigns, post both arms of each at once and return the variant jobs.

    Campaigns, jobs, ledger and feed are published atomically, so both arms get equal time on the
    board. No other jobs are posted, and nothing is posted while auto-posting is disabled.
    """
    variant_jobs = start_campaigns(tx, settings)
    posting.submit_jobs(
        tx, settings, variant_jobs.withColumn("submitted_at", F.lit(settings.as_of))
    )
    return variant_jobs


def evaluate_campaigns(
    tx: Transaction, completed: DataFrame | None = None
) -> DataFrame:
    """Upsert completed campaigns' results and conclusions into `campaigns` and return the rows."""
    applicants = tx.read("applicants")
    if completed is None:
        completed = _read_campaigns_by_status(tx, "Completed")
    else:
        applicants = narrow(applicants, campaigns.get_arm_jobs(completed), "job_id")
    result_columns = (*experiments.RESULT_COLUMNS, "conclusion")
    completed = completed.drop(*result_columns)
    results = experiments.with_conclusions(experiments.evaluate(completed, applicants))
    results = materialize(results.select(*completed.columns, *result_columns))
    tx.upsert("campaigns", results, ["campaign_id"])
    return results


def clone_winners(
    tx: Transaction, settings: Settings, results: DataFrame | None = None
) -> DataFrame:
    """Append an optimized clone of each completed campaign's winning job to `jobs`.

    Returns each campaign's outcome. Pass `results` if the campaigns have just been evaluated.
    """
    if results is None:
        results = experiments.evaluate(
            _read_campaigns_by_status(tx, "Completed"), tx.read("applicants")
        )
    selections = materialize(campaigns.select_jobs_to_clone(results, tx.read("jobs")))
    tx.append_new("jobs", campaigns.build_cloned_jobs(selections, settings), ["job_id"])
    return selections


def roll_out_winners(
    tx: Transaction, settings: Settings, cutoff: datetime | None = None
) -> None:
    """Roll out each completed campaign's winner as a clone, and withdraw clones that no longer win.

    If `cutoff` is given, only applicants created before it are counted.
    """
    applicants = tx.read("applicants")
    if cutoff is not None:
        applicants = applicants.filter(F.col("creation") < cutoff)
    results = experiments.evaluate(
        _read_campaigns_by_status(tx, "Completed"), applicants
    )
    sync_winner_clones(tx, settings, results, tx.read("campaigns"))


def sync_winner_clones(
    tx: Transaction, settings: Settings, results: DataFrame, target_campaigns: DataFrame
) -> None:
    """Reconcile the clones of `target_campaigns` so that exactly the winners in `results` are live.

    Each arm is cloned once, and posted if its job was flagged for posting. A clone that no longer
    wins has its flag cleared and its posting set to `Removed`; both are restored if it wins again.
    Clones are never deleted, because they may have applications. `winner_clones` tracks them all.
    """
    selections = materialize(campaigns.select_jobs_to_clone(results, tx.read("jobs")))
    winners = selections.filter(F.col("outcome") == campaigns.CLONED).select(
        F.col("new_job_id").alias("job_id"),
        "campaign_id",
        "variant",
        F.col("job.post_to_board").alias("flagged"),
    )
    existing_clones = matching(
        tx.read_or_empty("winner_clones", CLONE_SCHEMA),
        target_campaigns,
        ["campaign_id"],
    )
    previous_winners = existing_clones.filter("wins").drop("wins")
    promoted = winners.join(previous_winners, "job_id", "left_anti").withColumn(
        "wins", F.lit(True)
    )
    demoted = previous_winners.join(winners, "job_id", "left_anti").withColumn(
        "wins", F.lit(False)
    )
    changed_clones = materialize(promoted.union(demoted))
    if changed_clones.isEmpty():
        return

    if tx.has("winner_clones"):
        _toggle_clones(tx, matching(changed_clones, existing_clones, ["job_id"]))
    tx.upsert("winner_clones", changed_clones, ["job_id"])
    tx.append_new("jobs", campaigns.build_cloned_jobs(selections, settings), ["job_id"])
    # Use the clone's own stored flag, regardless of later changes to its source job.
    clones = look_up(tx.read("jobs"), changed_clones.filter("wins"), "job_id")
    jobs_to_post = clones.filter("post_to_board").withColumn(
        "submitted_at", F.lit(settings.as_of)
    )
    jobs_to_send, _ = posting.record_postings(tx, settings, materialize(jobs_to_post))
    if settings.method == XML_FEED:
        feed.refresh_feed(tx, settings, changed_clones)
    else:
        posting.send_to_board(tx, settings, jobs_to_send)


def _toggle_clones(tx: Transaction, clones: DataFrame) -> None:
    """Withdraw or restore existing clones according to their `wins` column."""
    posting_flags = clones.select(
        "job_id", (F.col("wins") & F.col("flagged")).alias("is_on")
    )
    is_on = F.col("is_on")
    restored_status = F.when(is_filled("board_job_id"), "Posted").otherwise("Draft")
    status = F.when(~is_on, "Removed").when(
        is_on & (F.col("status") == "Removed"), restored_status
    )

    def make_column_updater(
        column: str, value: Column
    ) -> Callable[[DataFrame], DataFrame]:
        def update_column(df: DataFrame) -> DataFrame:
            joined = skew_join(df, posting_flags, ["job_id"], "left")
            return joined.withColumn(column, F.coalesce(value, column)).select(
                df.columns
            )

        return update_column

    tx.rewrite(
        "jobs",
        posting_flags.select("job_id"),
        make_column_updater("post_to_board", is_on),
    )
    postings = look_up(tx.read("postings"), posting_flags, "job_id")
    posting.upsert_postings(
        tx, postings, materialize(make_column_updater("status", status)(postings))
    )


def learn_wording(tx: Transaction) -> DataFrame:
    """Estimate each word's effect on job ads across all tests; write and return `wording_effects`.

    Also writes `wording_categories`, the job categories in which each word was tested.
    """
    trials = wording.build_word_trials(
        tx.read("campaigns"), tx.read("jobs"), tx.read("applicants")
    )
    tx.replace("wording_categories", wording.summarize_trials_by_category(trials))
    return tx.replace("wording_effects", wording.estimate_word_effects(trials)).result()


def suggest_wording(tx: Transaction) -> DataFrame:
    """Estimate word effects, then write and return `wording_suggestions` for open jobs."""
    open_jobs = tx.read("jobs").filter(F.col("status") == "Open")
    suggestions = wording.suggest_word_changes(
        open_jobs, learn_wording(tx), tx.read("wording_categories")
    )
    return tx.replace("wording_suggestions", suggestions).result()
