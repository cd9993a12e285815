"""Application ingestion jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.functions.text import is_distinct_from, is_filled
from hireloom.operators import intake, notifications, resumes, webhook
from hireloom.operators.joins import (
    key_filter,
    lacking,
    matching,
    prune_unless_large_batch,
    skew_join,
)
from hireloom.plans import application_keys
from hireloom.settings import Settings
from hireloom.sources import increments
from hireloom.sources.schemas import TABLE_SCHEMAS
from hireloom.sources.scratch import materialize
from hireloom.sources.tables import create_local_df
from hireloom.sources.topics import APPLICATIONS_TOPIC
from hireloom.sources.warehouse import Transaction

OUTCOME_SCHEMA = "event_id bigint, outcome string, job_id string, matched_by string"
# Schema of `applicant_resumes`; `fetch_id` is null while the download is pending.
RESUME_LINK_SCHEMA = (
    "event_id bigint, resume_url string, candidate_name string, fetch_id bigint"
)
_RESUME_LINK_COLUMNS = ("event_id", "resume_url", "candidate_name", "fetch_id")


@dataclass(frozen=True)
class IntakeResult:
    """Result of an ingestion run: each new event's outcome, and the applicants with their `event_id`."""

    outcomes: DataFrame
    applicants: DataFrame


def take_in_applications(
    tx: Transaction, settings: Settings, with_resumes: bool = True
) -> IntakeResult:
    """Ingest the webhook events and resume downloads that have arrived since the last run."""
    webhook.require_secret(settings)
    if with_resumes:
        attach_late_resumes(tx)
    events = increments.read_new_rows(tx, "application_events", "intake")
    return (
        _empty_result(tx)
        if events is None
        else ingest_events(tx, settings, events, with_resumes)
    )


def ingest_events(
    tx: Transaction, settings: Settings, events: DataFrame, with_resumes: bool = True
) -> IntakeResult:
    """Validate, decode, match and deduplicate webhook events, and write the results.

    Appends to `applicants`, `intake_outcomes`, `event_quarantine` and `notification_outbox`.
    Already downloaded resumes are written to `resume_files`, and `applicant_resumes` records each
    applicant's resume URL. Skips events that already have an outcome or were erased on request.
    """
    application_keys.catch_up(tx)
    validated = materialize(intake.validate_events(events, settings))
    for exclusion_table in filter(tx.has, ("intake_outcomes", "blanked_events")):
        validated = materialize(tx.not_in(exclusion_table, validated, ["event_id"]))
    empty_resumes = create_local_df(tx.spark, [], TABLE_SCHEMAS["resumes"])
    fetches = tx.read_or_empty("resumes") if with_resumes else empty_resumes
    classified = _classify_and_enrich(tx, events, validated, fetches)
    tx.append("intake_outcomes", _select_outcomes(classified))
    tx.append("event_quarantine", intake.filter_rejected_events(classified))
    return IntakeResult(
        _select_outcomes(classified), _store_accepted(tx, settings, classified, fetches)
    )


def replay_rejected_events(tx: Transaction, settings: Settings) -> IntakeResult:
    """Retry quarantined webhook events, except duplicates, against the current tables.

    The retry also accepts `former_secrets` and the nested payload format. Recovered events are
    stored as usual and removed from quarantine; the rest remain with their latest rejection reason.
    """
    webhook.require_secret(settings)
    if not tx.has("event_quarantine"):
        return _empty_result(tx)
    application_keys.catch_up(tx)
    quarantined = tx.read("event_quarantine")
    events = quarantined.filter(F.col("reason").isin(*intake.RETRYABLE_OUTCOMES)).drop(
        "reason"
    )
    validated = materialize(intake.validate_events(events, settings, lenient=True))
    fetches = tx.read_or_empty("resumes")
    classified = _classify_and_enrich(tx, events, validated, fetches, lenient=True)

    def update_quarantine(existing: DataFrame) -> DataFrame:
        return lacking(existing, classified, ["event_id"]).unionByName(
            intake.filter_rejected_events(classified)
        )

    tx.upsert("intake_outcomes", _select_outcomes(classified), ["event_id"])
    tx.rewrite("event_quarantine", classified.select("event_id"), update_quarantine)
    return IntakeResult(
        _select_outcomes(classified), _store_accepted(tx, settings, classified, fetches)
    )


def _empty_result(tx: Transaction) -> IntakeResult:
    schemas = OUTCOME_SCHEMA, f"event_id bigint, {TABLE_SCHEMAS['applicants']}"
    return IntakeResult(*(create_local_df(tx.spark, [], schema) for schema in schemas))


def _classify_and_enrich(
    tx: Transaction,
    events: DataFrame,
    validated: DataFrame,
    fetches: DataFrame,
    lenient: bool = False,
) -> DataFrame:
    """Add the outcome, payload and resume to validated events. Only rejected events keep their body."""
    postings = tx.read("postings")
    jobs = tx.read("jobs")
    classified = intake.classify_events(
        validated, postings, jobs, application_keys.stored(tx)
    )
    pruned_fetches = prune_unless_large_batch(fetches, validated, "resume_url")
    downloads = resumes.first_downloads(pruned_fetches, validated)
    classified = skew_join(classified, downloads, ["resume_url"], "left")

    # Deduplication already sorted the bodies by event id, so a sort-merge join avoids reshuffling them.
    full_events = webhook.deduplicate_events(
        webhook.filter_webhook_events(events)
    ).hint("merge")
    full_events = webhook.with_payload(
        full_events.join(classified, "event_id"), nested=lenient
    )
    is_rejected = F.col("outcome") != intake.ACCEPTED
    return materialize(
        full_events.withColumn("body", F.when(is_rejected, F.col("body")))
    )


def _select_outcomes(classified: DataFrame) -> DataFrame:
    return classified.select("event_id", "outcome", "job_id", "matched_by")


def _store_accepted(
    tx: Transaction, settings: Settings, classified: DataFrame, fetches: DataFrame
) -> DataFrame:
    accepted = classified.filter(F.col("outcome") == intake.ACCEPTED)
    accepted = accepted.select("*", "payload.candidate_name")
    accepted = resumes.with_file_names(accepted, F.col("candidate_name"))
    applicants = intake.build_webhook_applicants(accepted, settings)
    # Storing resumes reads these rows several times, so materialize the filter and file names once.
    resume_links = accepted.filter(is_filled("resume_url"))
    resume_links = materialize(
        resume_links.select(*_RESUME_LINK_COLUMNS, "file_name", "resume_attachment")
    )
    tx.append("applicant_resumes", resume_links.select(*_RESUME_LINK_COLUMNS))
    _store_resumes(tx, resume_links, fetches)
    _enqueue_notifications(tx, settings, _append_applicants(tx, applicants))
    return applicants


def _append_applicants(tx: Transaction, applicants: DataFrame) -> DataFrame:
    """Append new applicants and return the written rows to avoid recomputing them."""
    appended = tx.append("applicants", applicants.drop("event_id")).result()
    APPLICATIONS_TOPIC.announce(tx, added=appended)
    return appended


def attach_late_resumes(tx: Transaction) -> None:
    """Attach late-arriving resumes to previously ingested applicants.

    The earliest download of a URL is always used, so one logged late can replace the current resume.
    """
    new_fetches = increments.read_new_rows(tx, "resumes", "applicant_resumes")
    if new_fetches is None or not tx.has("applicant_resumes"):
        return
    url_filter = key_filter(new_fetches, "resume_url")
    fetches = tx.read("resumes")
    links = tx.read("applicant_resumes").filter(url_filter)
    links = matching(links, resumes.downloads(new_fetches), ["resume_url"])
    downloads = resumes.first_downloads(fetches.filter(url_filter), new_fetches)
    joined = skew_join(
        links.withColumnRenamed("fetch_id", "held"), downloads, ["resume_url"]
    )
    changed_links = joined.filter(is_distinct_from("held", "fetch_id"))
    resume_links = materialize(
        resumes.with_file_names(changed_links, F.col("candidate_name"))
    )
    if not resume_links.isEmpty():
        link_resumes(tx, resume_links)
        tx.upsert(
            "resume_files",
            materialize(resumes.resume_files(resume_links, fetches)),
            ["event_id"],
        )


def link_resumes(tx: Transaction, resume_links: DataFrame) -> None:
    """Upsert each event's download into `applicant_resumes` and set its applicant's resume path."""
    tx.upsert(
        "applicant_resumes",
        resume_links.select(*_RESUME_LINK_COLUMNS),
        ["resume_url", "event_id"],
    )
    paths = resume_links.select(
        intake.applicant_id_of_event(), F.col("resume_attachment").alias("path")
    )

    def update_resume_paths(applicants: DataFrame) -> DataFrame:
        joined = applicants.join(paths, "applicant_id", "left")
        updated = joined.withColumn(
            "resume_attachment", F.coalesce("path", "resume_attachment")
        )
        return updated.drop("path")

    tx.rewrite("applicants", paths.select("applicant_id"), update_resume_paths)


def import_applications(tx: Transaction, settings: Settings) -> DataFrame:
    """Ingest import events that reference a known job, and return this run's outcomes.

    Appends to `applicants`, `import_outcomes` and `event_quarantine`, and registers the board as a
    source in `lookups`. Skips events that already have an outcome.
    """
    events = increments.read_new_rows(tx, "application_events", "import")
    if events is None:
        events = tx.read("application_events", only=[])
    events = tx.not_in("import_outcomes", events, ["event_id"])
    imports = materialize(intake.classify_imports(events, tx.read("jobs"), settings))
    applicants = intake.build_imported_applicants(imports, settings)
    _append_applicants(tx, applicants)
    tx.append("import_outcomes", imports.select("event_id", "outcome", "job_id"))
    tx.append("event_quarantine", intake.filter_rejected_events(imports))
    _register_sources(tx, settings, applicants)
    return imports.drop(*events.drop("event_id").columns)


def decode_applications(tx: Transaction) -> DataFrame:
    """Decode the full webhook log into `decoded_applications` and `undecodable_events`.

    Returns both sets of events, flagged by `parse_ok`. Events of expired candidates are excluded.
    """
    decoded = webhook.decode_applications(_read_retained_events(tx))
    decoded = materialize(
        decoded.withColumn("body", F.when(~F.col("parse_ok"), F.col("body")))
    )
    undecodable = decoded.filter(~F.col("parse_ok")).withColumn(
        "outcome", F.lit(intake.MALFORMED)
    )
    tx.replace("undecodable_events", intake.filter_rejected_events(undecodable))
    applications = decoded.drop("endpoint", "body", "signature")
    tx.replace("decoded_applications", applications.filter("parse_ok").drop("parse_ok"))
    return applications


def catalog_resumes(tx: Transaction) -> DataFrame:
    """Store each application's resume in `resume_files`, and return a `found` flag per event."""
    attach_late_resumes(tx)
    fetches = tx.read("resumes")
    links = materialize(resumes.resume_links(_read_retained_events(tx)))
    matched = resumes.with_first_download(links, fetches)
    resume_links = materialize(
        resumes.with_file_names(matched, F.col("candidate_name"))
    )
    _store_resumes(tx, resume_links, fetches)
    file_sizes = tx.read("resume_files").select("event_id", "file_size")
    has_download = F.col("fetch_id").isNotNull()
    return resume_links.join(file_sizes, "event_id", "left").select(
        "event_id", has_download.alias("found"), "fetch_id", "file_name", "file_size"
    )


def _read_retained_events(tx: Transaction) -> DataFrame:
    """Read the event log, excluding events whose derived data the retention job has erased."""
    return tx.not_in("erased_events", tx.read("application_events"), ["event_id"])


def _store_resumes(
    tx: Transaction, resume_links: DataFrame, fetches: DataFrame
) -> None:
    new_links = tx.not_in("resume_files", resume_links, ["event_id"])
    tx.append("resume_files", resumes.resume_files(new_links, fetches))


def notify_hr(tx: Transaction, settings: Settings) -> None:
    """Ensure `notification_outbox` has a message for every applicant from the board."""
    board_applicants = tx.read("applicants").filter(F.col("source") == settings.board)
    _enqueue_notifications(
        tx,
        settings,
        tx.not_in("notification_outbox", board_applicants, ["applicant_id"]),
    )


def _enqueue_notifications(
    tx: Transaction, settings: Settings, applicants: DataFrame
) -> None:
    messages = notifications.build_applicant_messages(
        applicants, tx.read_or_empty("staff_users"), settings
    )
    tx.append("notification_outbox", messages)


def ensure_sources(tx: Transaction, settings: Settings) -> DataFrame:
    """Register the board and sources in use in `lookups`; return all sources with an `added` flag."""
    return _register_sources(tx, settings, tx.read("applicants"))


def _register_sources(
    tx: Transaction, settings: Settings, applicants: DataFrame
) -> DataFrame:
    sources = intake.add_missing_sources(
        tx.read_or_empty("lookups"), applicants, settings.board
    )
    sources = materialize(sources)
    new_lookups = sources.filter("added").select(
        F.col("source_name").alias("lookup_name"),
        F.lit("source").alias("kind"),
        F.lit(None).cast("string").alias("symbol"),
    )
    tx.append("lookups", new_lookups)
    return sources
