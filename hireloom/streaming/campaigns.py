"""Streaming jobs that drive A/B tests from campaign change events."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hireloom.functions.terms import is_live
from hireloom.functions.text import is_distinct_from, is_filled, fill_null
from hireloom.operators import campaigns, experiments, webhook
from hireloom.operators.joins import matching
from hireloom.plans.campaigns import (
    CLONE_SCHEMA,
    evaluate_campaigns,
    sync_winner_clones,
    start_campaigns,
)
from hireloom.plans.intake import ingest_events
from hireloom.plans.maintenance import cluster_deliveries
from hireloom.plans.posting import post_jobs
from hireloom.settings import Settings
from hireloom.sources.scratch import materialize
from hireloom.sources.tables import create_local_df
from hireloom.sources.warehouse import Snapshot, Transaction, Warehouse
from hireloom.streaming import runner
from hireloom.streaming.runner import AVAILABLE_NOW, TriggerConfig, read_input_stream

ACTION_SCHEMA = """
    change_id bigint, campaign_id string, changed_at timestamp, previous_status string,
    action string
"""
_RESULT_SCHEMA = "a_applications bigint, b_applications bigint, winner string"
_KEY_COLUMNS = ["campaign_id"]


def follow_transitions(
    warehouse: Warehouse, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Append a row to `campaign_actions` whenever a campaign becomes `Active` or `Completed`.

    Files must arrive in change ID order. `campaign_states` stores the latest changes for each
    campaign.
    """
    changes = campaigns.filter_campaign_changes(
        read_input_stream(warehouse, "record_changes", pace)
    )

    def process_batch(tx: Transaction, batch: DataFrame) -> None:
        _record_transitions(tx, materialize(batch.distinct()), "campaign")

    return runner.start(warehouse, "campaign_transitions", changes, process_batch, pace)


def _record_transitions(tx: Transaction, changes: DataFrame, prefix: str) -> DataFrame:
    """Apply changes to `<prefix>_actions` and `<prefix>_states`, and return the new actions."""
    states = tx.read_or_empty(f"{prefix}_states", campaigns.CHANGE_SCHEMA)
    previous_states = matching(states, changes, _KEY_COLUMNS)
    tx.upsert(
        f"{prefix}_states",
        campaigns.get_effective_changes(previous_states.unionByName(changes)),
        _KEY_COLUMNS,
    )
    actions = campaigns.detect_status_transitions(
        changes, campaigns.get_latest_changes(previous_states)
    )
    return tx.append(f"{prefix}_actions", actions).result()


def run_lifecycle(
    warehouse: Warehouse, settings: Settings, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Run the full A/B test lifecycle as campaign changes and applications arrive.

    Each batch commits these steps as one version:

    1. Create variant jobs for activated campaigns that have none, and post both variants.
    2. Update `campaigns` with the status of the latest change, ignoring rejected activations.
    3. Ingest applications.
    4. Evaluate completed campaigns, and re-evaluate whenever an arm receives a late application.
       Clone and post the winner. If the result changes or the campaign is reopened, withdraw that
       clone, so the live postings don't depend on batch boundaries.
    """
    webhook.require_secret(settings)
    clock = pace.clock(settings.as_of)
    multiplexed_df = runner.multiplex_streams(
        save=campaigns.filter_campaign_changes(
            read_input_stream(warehouse, "record_changes", pace)
        ),
        event=webhook.filter_webhook_events(
            read_input_stream(warehouse, "application_events", pace)
        ),
    )

    def process_batch(tx: Transaction, batch: DataFrame) -> None:
        cluster_deliveries(tx)
        batch = materialize(batch)
        batch_settings = replace(settings, as_of=clock())
        changes = materialize(runner.demultiplex_batch(batch, "save").distinct())
        affected_ids = changes.select(*_KEY_COLUMNS)
        if not changes.isEmpty():
            _launch_campaigns(
                tx, batch_settings, _record_transitions(tx, changes, "lifecycle")
            )
            _apply_status_updates(tx, changes)
        if not (events := runner.demultiplex_batch(batch, "event")).isEmpty():
            applicants = ingest_events(tx, batch_settings, events).applicants
            affected_arms = matching(
                campaigns.get_arm_jobs(tx.read("campaigns")), applicants, ["job_id"]
            )
            affected_ids = affected_ids.union(affected_arms.select(*_KEY_COLUMNS))
        _finalize_campaigns(
            tx,
            batch_settings,
            materialize(matching(tx.read("campaigns"), affected_ids, _KEY_COLUMNS)),
        )

    return runner.start(
        warehouse, "campaign_lifecycle", multiplexed_df, process_batch, pace
    )


def _has_variants() -> Column:
    return is_filled("variant_a_job") | is_filled("variant_b_job")


def _launch_campaigns(tx: Transaction, settings: Settings, actions: DataFrame) -> None:
    start_actions = actions.filter(F.col("action") == campaigns.START)
    if start_actions.isEmpty():
        return
    activated = materialize(matching(tx.read("campaigns"), start_actions, _KEY_COLUMNS))
    arm_job_ids = campaigns.get_arm_jobs(activated).select("job_id")
    if not (without_variants := activated.filter(~_has_variants())).isEmpty():
        arm_job_ids = arm_job_ids.union(
            start_campaigns(tx, settings, without_variants).select("job_id")
        )
    post_jobs(tx, settings, selection=arm_job_ids)


def _apply_status_updates(tx: Transaction, changes: DataFrame) -> None:
    """Upsert the latest statuses. Without variants, a start was rejected, so ignore `Active`."""
    existing_df = matching(tx.read("campaigns"), changes, _KEY_COLUMNS)
    states = tx.read("lifecycle_states").join(
        existing_df.select(*_KEY_COLUMNS, _has_variants().alias("started")),
        _KEY_COLUMNS,
    )
    valid_states = states.filter(
        F.col("started") | is_distinct_from("status", F.lit("Active"))
    )
    latest_statuses = campaigns.get_latest_changes(valid_states).select(
        *_KEY_COLUMNS, F.col("status").alias("saved")
    )
    changed_df = existing_df.join(latest_statuses, _KEY_COLUMNS).filter(
        F.col("saved") != F.col("status")
    )
    # Only completed campaigns have results, so clear them when a campaign is reopened.
    result_cols = [
        name
        for name in (*experiments.RESULT_COLUMNS, "conclusion")
        if name in existing_df.columns
    ]
    updated_df = changed_df.withColumn("status", F.col("saved")).drop(
        "saved", *result_cols
    )
    tx.upsert("campaigns", materialize(updated_df), _KEY_COLUMNS)


def _finalize_campaigns(
    tx: Transaction, settings: Settings, affected_df: DataFrame
) -> None:
    if not affected_df.isEmpty():
        results = evaluate_campaigns(
            tx, affected_df.filter(F.col("status") == "Completed")
        )
        sync_winner_clones(tx, settings, results, affected_df)


def lifecycle_overview(snapshot: Snapshot) -> DataFrame:
    """Return each campaign's status, start and completion counts, and results."""
    campaigns_df = snapshot.read("campaigns")
    grouped_actions = snapshot.read_or_empty(
        "lifecycle_actions", ACTION_SCHEMA
    ).groupBy(*_KEY_COLUMNS)
    action_counts = grouped_actions.agg(
        F.count_if(F.col("action") == campaigns.START).alias("starts"),
        F.count_if(F.col("action") == campaigns.EVALUATE).alias("completions"),
    )
    live_arm_counts = (
        matching(
            campaigns.get_arm_jobs(campaigns_df),
            snapshot.read("postings").filter(is_live()),
            ["job_id"],
        )
        .groupBy(*_KEY_COLUMNS)
        .agg(F.count("*").alias("live_arms"))
    )
    quarantined = snapshot.read_or_empty(
        "campaign_quarantine", "campaign_id string, reason string"
    )
    clones = snapshot.read_or_empty("winner_clones", CLONE_SCHEMA).filter("wins")
    clones = clones.select(*_KEY_COLUMNS, F.col("job_id").alias("clone_job_id"))
    empty_results = create_local_df(snapshot.spark, [], _RESULT_SCHEMA)

    overview = campaigns_df.unionByName(empty_results, allowMissingColumns=True)
    for detail_df in (action_counts, live_arm_counts, quarantined, clones):
        overview = overview.join(detail_df, _KEY_COLUMNS, "left")
    return overview.select(
        *_KEY_COLUMNS,
        "status",
        "variant_a_job",
        "variant_b_job",
        *(
            fill_null(name, 0).alias(name)
            for name in ("starts", "completions", "live_arms")
        ),
        F.col("reason").alias("start_error"),
        *empty_results.columns,
        "clone_job_id",
    )
