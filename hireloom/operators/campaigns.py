"""A/B test setup for job ads: defaults, validation, variant jobs and clones of winning variants."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.functions.text import (
    deterministic_id,
    is_distinct_from,
    is_filled,
    fill_null,
    text,
)
from hireloom.operators.graphs import find_roots
from hireloom.operators.joins import skew_join
from hireloom.operators.ranking import last_per_key
from hireloom.operators.sequences import max_preceding, with_running_aggregates
from hireloom.settings import Settings

# Maps the letter used in each arm's column names to its label.
ARMS = {"a": "Variant A", "b": "Variant B"}
MIN_SPLIT, MAX_SPLIT = 10, 90
START, EVALUATE = "start", "evaluate"
CLONED = "cloned"

CHANGE_SCHEMA = (
    "campaign_id string, changed_at timestamp, change_id bigint, status string"
)
_CHANGE_COLUMNS = ("changed_at", "change_id", "status")


def _with_job(df: DataFrame, join_key: str, jobs: DataFrame) -> DataFrame:
    """Add a `job` struct with the full job row matching `join_key`, or null if there is none."""
    job_lookup = jobs.select(
        F.col("job_id").alias(join_key), F.struct("*").alias("job")
    )
    return skew_join(df, job_lookup, [join_key], "left").select(*df.columns, "job")


def _copy_job(df: DataFrame, settings: Settings, **overrides: Column) -> DataFrame:
    """Build new jobs from the `job` struct and `overrides`. They have no board-assigned id yet."""
    now = F.lit(settings.as_of)
    overrides = {
        "board_job_id": F.lit(None),
        "creation": now,
        "modified": now,
        **overrides,
    }
    return df.select(
        *(
            overrides.get(name, F.col("job")[name]).cast(dtype).alias(name)
            for name, dtype in df.select("job.*").dtypes
        )
    )


def apply_defaults_and_validate(campaigns: DataFrame, jobs: DataFrame) -> DataFrame:
    """Fill variant defaults and add the base `job` and the first validation failure as `error`.

    If arm A has no title, it defaults to the base job's title and description, and a missing
    title for arm B defaults to the base title with a suffix.
    """
    needs_defaults = ~is_filled("variant_a_title") & F.col("job").isNotNull()
    title = F.col("job.job_title")
    defaults = {
        "variant_a_title": F.when(needs_defaults, title),
        "variant_a_description": F.when(needs_defaults, F.col("job.description")),
        "variant_b_title": F.when(
            needs_defaults & ~is_filled("variant_b_title"), text(title, " (Variant B)")
        ),
    }

    def variants_match(variable: str, field: str) -> Column:
        is_equal = ~is_distinct_from(f"variant_a_{field}", f"variant_b_{field}")
        return (F.col("test_variable") == variable) & is_equal

    rules = {
        "End date must be after start date": F.col("start_date") >= F.col("end_date"),
        f"Traffic split must be between {MIN_SPLIT}% and {MAX_SPLIT}%": (
            ~F.col("traffic_split").between(MIN_SPLIT, MAX_SPLIT)
        ),
        "Variant A and B titles must be different for testing": variants_match(
            "Job Title", "title"
        ),
        "Variant A and B descriptions must be different for testing": (
            variants_match("Job Description", "description")
        ),
    }
    return (
        _with_job(campaigns, "base_job_id", jobs)
        .withColumns(
            {name: default.otherwise(F.col(name)) for name, default in defaults.items()}
        )
        .withColumn(
            "error", F.coalesce(*(F.when(failed, msg) for msg, failed in rules.items()))
        )
    )


def prepare_start(campaigns: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return the campaigns in their started state, with `error` set if they can't be started."""
    variant_job_ids = {
        f"variant_{arm}_job": deterministic_id("JOB", "campaign_id", F.lit(label))
        for arm, label in ARMS.items()
    }
    error = F.when(F.col("job").isNull(), "Base job not found").otherwise(
        F.col("error")
    )
    return apply_defaults_and_validate(campaigns, jobs).withColumns(
        {**variant_job_ids, "status": F.lit("Active"), "error": error}
    )


def explode_arms(campaigns: DataFrame, *fields: str) -> DataFrame:
    """Explode each campaign into two rows, with an `arm` struct of `variant` and `fields`.

    The available per-arm fields are `job`, `title`, `description` and `views`.
    """
    arms = (
        F.struct(
            F.lit(label).alias("variant"),
            *(F.col(f"variant_{arm}_{field}").alias(field) for field in fields),
        )
        for arm, label in ARMS.items()
    )
    return campaigns.withColumn("arm", F.explode(F.array(*arms)))


def get_arm_jobs(campaigns: DataFrame) -> DataFrame:
    """Return one row per campaign arm that has a job, with its `variant` and `job_id`."""
    arms = explode_arms(campaigns, "job").select(
        *campaigns.columns, "arm.variant", F.col("arm.job").alias("job_id")
    )
    return arms.filter(is_filled("job_id"))


def build_variant_jobs(started_campaigns: DataFrame, settings: Settings) -> DataFrame:
    """Copy the base job for each arm, with the arm's title and description and posting enabled."""
    return _copy_job(
        explode_arms(started_campaigns, "job", "title", "description"),
        settings,
        job_id=F.col("arm.job"),
        job_title=F.col("arm.title"),
        description=F.col("arm.description"),
        post_to_board=F.lit(True),
        campaign_id=F.col("campaign_id"),
        variant=F.col("arm.variant"),
    )


def select_jobs_to_clone(results: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return `outcome`, `variant`, `winning_job_id`, `new_job_id` and `job` for each result."""
    job_id_cases = (
        F.when(F.col("winner") == label, F.col(f"variant_{arm}_job"))
        for arm, label in ARMS.items()
    )
    winners = results.select(
        "campaign_id", "winner", F.coalesce(*job_id_cases).alias("winning_job_id")
    )
    job_exists = F.col("job").isNotNull()
    outcome = (
        F.when(F.col("winning_job_id").isNull(), "no_winner")
        .when(job_exists, CLONED)
        .otherwise("job_missing")
    )
    new_job_id = deterministic_id("JOB", "campaign_id", F.lit(CLONED), "winning_job_id")
    title = text(F.col("job.job_title"), " (Optimized)")
    return _with_job(winners, "winning_job_id", jobs).select(
        "campaign_id",
        outcome.alias("outcome"),
        F.col("winner").alias("variant"),
        "winning_job_id",
        F.when(job_exists, new_job_id).alias("new_job_id"),
        F.col("job").withField("job_title", title).alias("job"),
    )


def build_cloned_jobs(jobs_to_clone: DataFrame, settings: Settings) -> DataFrame:
    """Build a new job from each winning job. Clones aren't linked to any campaign."""
    return _copy_job(
        jobs_to_clone.filter(F.col("outcome") == CLONED),
        settings,
        job_id=F.col("new_job_id"),
        campaign_id=F.lit(None),
        variant=F.lit(None),
    )


def filter_campaign_changes(changes: DataFrame) -> DataFrame:
    """Return the change log's campaign records as `CHANGE_SCHEMA`, without deduplicating."""
    campaign_changes = changes.filter(F.col("record_type") == "campaign")
    return campaign_changes.select(
        F.col("record_id").alias("campaign_id"), *_CHANGE_COLUMNS
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return each campaign's latest change, which holds its current status."""
    return last_per_key(changes, ["campaign_id"], ["changed_at", "change_id"])


def get_effective_changes(changes: DataFrame) -> DataFrame:
    """Return each campaign's latest activation and latest non-activating change.

    The latter is the fallback if the activation is rejected.
    """
    flagged = changes.withColumn("activates", F.col("status").eqNullSafe("Active"))
    latest = last_per_key(
        flagged, ["campaign_id", "activates"], ["changed_at", "change_id"]
    )
    return latest.drop("activates")


def detect_status_transitions(
    changes: DataFrame, stored_changes: DataFrame
) -> DataFrame:
    """Return campaign transitions to `Active` or `Completed`, with the `action` they trigger.

    `changes` must be deduplicated and are processed in arrival order; `stored_changes` holds each
    campaign's latest prior change. A change is ignored as stale if a newer one arrived before it.
    The newest preceding change is also the last non-stale one, so a single running maximum
    determines both staleness and the previous status.
    """
    change = F.struct(*_CHANGE_COLUMNS)
    status = F.col("status")
    history = with_running_aggregates(
        changes, ["campaign_id"], ["change_id"], earlier=max_preceding(change)
    )
    stored = stored_changes.select("campaign_id", change.alias("stored"))
    previous = F.greatest("earlier", "stored")
    is_stale = fill_null(previous >= change, False)
    action = F.when(status == "Active", START).when(status == "Completed", EVALUATE)
    return (
        skew_join(history.filter(action.isNotNull()), stored, ["campaign_id"], "left")
        .filter(~is_stale & is_distinct_from(status, previous["status"]))
        .select(
            "change_id",
            "campaign_id",
            "changed_at",
            previous["status"].alias("previous_status"),
            action.alias("action"),
        )
    )


def build_job_lineage(
    jobs: DataFrame, campaigns: DataFrame, applicants: DataFrame
) -> DataFrame:
    """Trace each job's campaign lineage to its `root_job_id`, and sum applications per root.

    A variant's parent is its campaign's base job. Jobs that never reach a root are `in_cycle`.
    """
    parents = campaigns.select("campaign_id", F.col("base_job_id").alias("parent"))
    parents = skew_join(
        parents, jobs.select(F.col("job_id").alias("parent")), ["parent"], "left_semi"
    )
    variants = jobs.select(F.col("job_id").alias("node"), "campaign_id")
    roots = find_roots(skew_join(variants, parents, ["campaign_id"]))

    is_root = F.col("node").isNull()
    lineage = jobs.join(roots, F.col("job_id") == F.col("node"), "left").select(
        "job_id",
        F.when(is_root, F.col("job_id")).otherwise(F.col("root")).alias("root_job_id"),
        F.when(is_root, 0).otherwise(F.col("depth")).cast("int").alias("depth"),
    )
    root_totals = (
        lineage.join(applicants.groupBy("job_id").count(), "job_id")
        .groupBy("root_job_id")
        .agg(F.sum("count").alias("applications"))
    )
    in_cycle = F.col("root_job_id").isNull()
    return skew_join(lineage, root_totals, ["root_job_id"], "left").select(
        *lineage.columns,
        F.when(~in_cycle, fill_null("applications", 0)).alias("family_applications"),
        in_cycle.alias("in_cycle"),
    )
