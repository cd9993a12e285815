"""Validate and deduplicate incoming applications, and build applicant records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.functions.dates import parse_date_prefix
from hireloom.functions.payloads import json_object
from hireloom.functions.terms import UNKNOWN, normalize_email
from hireloom.functions.text import deterministic_id, is_filled, fill_null, text
from hireloom.operators import webhook
from hireloom.operators.joins import matching, prune_unless_large_batch, skew_join
from hireloom.operators.key_table import KeyTable, digest
from hireloom.operators.ranking import first_per_key, last_per_key
from hireloom.settings import Settings
from hireloom.sources.scratch import materialize
from hireloom.sources.tables import create_local_df, repartition_across_cores

ACCEPTED, IMPORTED = "accepted", "imported"
BAD_SIGNATURE = "bad_signature"
MALFORMED = "malformed"
UNKNOWN_JOB = "unknown_job"
DUPLICATE = "duplicate"
# Rejections that may succeed on replay with another secret, another payload format or a new job.
RETRYABLE_OUTCOMES = (BAD_SIGNATURE, MALFORMED, UNKNOWN_JOB)

# Payload schema for bulk-imported applications, which reference jobs by internal id.
IMPORT_FIELDS = "job_reference string, applicant_name string, applicant_email string, application_date string"


def classify_events(
    validated_events: DataFrame,
    postings: DataFrame,
    jobs: DataFrame,
    seen_keys: KeyTable,
) -> DataFrame:
    """Return each validated event's `outcome`, `job_id`, `matched_by` and `resume_url`.

    Outcome precedence is: bad signature, malformed, unknown job, duplicate, accepted. Only the
    fields needed for classification are shuffled, never the event bodies.
    """
    resolved = materialize(resolve_jobs(validated_events, postings, jobs))
    first_ids = deduplicate_applications(
        resolved.filter(F.col("job_id").isNotNull()), seen_keys
    )
    outcome = (
        F.when(F.col("rejection").isNotNull(), F.col("rejection"))
        .when(F.col("job_id").isNull(), UNKNOWN_JOB)
        .when(F.col("is_first"), ACCEPTED)
        .otherwise(DUPLICATE)
    )
    return resolved.join(
        first_ids.withColumn("is_first", F.lit(True)), "event_id", "left"
    ).select("event_id", outcome.alias("outcome"), "job_id", "matched_by", "resume_url")


def validate_events(
    events: DataFrame, settings: Settings, lenient: bool = False
) -> DataFrame:
    """Return one row per webhook event with either its `rejection` or its routing fields.

    If `lenient`, previous secrets and the nested payload format are also accepted.
    """
    is_signed = webhook.signature_ok(events.sparkSession, settings, or_former=lenient)
    decoded = webhook.with_payload(
        repartition_across_cores(webhook.filter_webhook_events(events)).withColumn(
            "signed", is_signed
        ),
        "job_id",
        "external_id",
        "candidate_email",
        "resume_url",
        nested=lenient,
    )
    rejection = F.when(~F.col("signed"), BAD_SIGNATURE).when(
        F.col("payload").isNull(), MALFORMED
    )
    verified_payload = F.when(F.col("signed"), F.col("payload"))
    return decoded.select(
        "event_id",
        "received_at",
        rejection.alias("rejection"),
        verified_payload["job_id"].alias("board_job_id"),
        verified_payload["external_id"].alias("external_id"),
        verified_payload["candidate_email"].alias("email"),
        verified_payload["resume_url"].alias("resume_url"),
    ).distinct()


def resolve_jobs(
    applications: DataFrame, postings: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Add `job_id` and `matched_by`, matching on the posting's board id, then on the internal id.

    If several postings share a board id, the latest is used. The batch's ids are pushed down to
    both table scans, so a small batch reads little of either table and shuffles neither.
    """
    with_board_id = applications.filter(is_filled("board_job_id"))
    postings = prune_unless_large_batch(postings, with_board_id, "board_job_id")
    board_postings = postings.filter(is_filled("board_job_id")).select(
        "board_job_id", "creation", "posting_id", F.col("job_id").alias("posted_job")
    )
    latest_postings = last_per_key(
        board_postings, ["board_job_id"], ["creation", "posting_id"]
    )
    board_lookup = matching(
        latest_postings, applications, ["board_job_id"], exactly=False
    )
    job_ids = jobs.select(
        F.col("job_id").alias("external_id"), F.col("job_id").alias("own_job")
    )
    job_ids = prune_unless_large_batch(job_ids, applications, "external_id")
    internal_lookup = matching(job_ids, applications, ["external_id"], exactly=False)
    joined = skew_join(
        applications,
        board_lookup.select("board_job_id", "posted_job"),
        ["board_job_id"],
        "left",
    )
    matched_by = F.when(F.col("posted_job").isNotNull(), "board_job_id").when(
        F.col("own_job").isNotNull(), "external_id"
    )
    return skew_join(joined, internal_lookup, ["external_id"], "left").select(
        *applications.columns,
        F.coalesce("posted_job", "own_job").alias("job_id"),
        matched_by.alias("matched_by"),
    )


def application_key() -> Column:
    """Return the deduplication key: a `digest` of the job id and normalized candidate email.

    All null emails count as one candidate, distinct from the empty string.
    """
    return digest(F.col("job_id"), normalize_email())


def deduplicate_applications(applications: DataFrame, seen_keys: KeyTable) -> DataFrame:
    """Return the `event_id` of the first application per candidate and job, skipping seen keys."""
    incoming = applications.select(application_key(), "received_at", "event_id")
    earliest = first_per_key(incoming, ["digest"], ["received_at", "event_id"])
    return earliest.join(seen_keys.among(incoming), "digest", "left_anti").select(
        "event_id"
    )


def applicant_id_of_event() -> Column:
    """Return the deterministic `applicant_id` assigned if the event is accepted."""
    return deterministic_id("APP", "event_id").alias("applicant_id")


def _base_applicant_columns(settings: Settings) -> list[Column]:
    """Return the columns common to all applicants created from events."""
    return [
        F.col("event_id"),
        applicant_id_of_event(),
        F.col("job_id"),
        F.lit(settings.board).alias("source"),
        F.lit("Open").alias("status"),
        F.col("received_at").alias("creation"),
    ]


def build_webhook_applicants(
    accepted_events: DataFrame, settings: Settings
) -> DataFrame:
    """Build applicant records from events with `payload`, `job_id` and `resume_attachment`."""
    raw_date = F.col("payload.application_date")
    display_date = F.coalesce(
        raw_date, F.date_format("received_at", "yyyy-MM-dd HH:mm:ss")
    )
    return accepted_events.select(
        *_base_applicant_columns(settings),
        fill_null("payload.candidate_name", UNKNOWN).alias("applicant_name"),
        F.col("payload.candidate_email").alias("email"),
        F.col("payload.candidate_phone").alias("phone"),
        F.col("payload.application_id").alias("board_application_id"),
        text(f"Applied via {settings.board} on ", display_date).alias("notes"),
        webhook.cover_letter(F.col("payload.screening_answers")).alias("cover_letter"),
        "resume_attachment",
        F.coalesce(parse_date_prefix(raw_date), F.to_date("received_at")).alias(
            "application_date"
        ),
    )


def classify_imports(
    events: DataFrame, jobs: DataFrame, settings: Settings
) -> DataFrame:
    """Return one row per import event, adding its `outcome` and, if imported, applicant fields.

    Imports come from internal staff, so they skip the signature and duplicate application checks.
    """
    decoded = (
        webhook.deduplicate_events(events.filter(F.col("endpoint") == "import"))
        .withColumn("payload", json_object("body", IMPORT_FIELDS))
        .withColumn("job_reference", F.col("payload.job_reference"))
    )
    known_jobs = jobs.select(F.col("job_id").alias("job_reference"), "job_id")
    has_job = F.col("job_id").isNotNull()
    outcome = (
        F.when(F.col("payload").isNull(), MALFORMED)
        .when(has_job, IMPORTED)
        .otherwise(UNKNOWN_JOB)
    )
    applicant_columns = {
        "applicant_name": fill_null("payload.applicant_name", "Unknown Applicant"),
        "email": F.col("payload.applicant_email"),
        "source": F.lit(settings.board),
        "application_date": parse_date_prefix("payload.application_date"),
    }
    return skew_join(decoded, known_jobs, ["job_reference"], "left").select(
        *events.columns,
        outcome.alias("outcome"),
        "job_id",
        *(
            F.when(has_job, value).alias(name)
            for name, value in applicant_columns.items()
        ),
    )


def build_imported_applicants(imports: DataFrame, settings: Settings) -> DataFrame:
    """Build applicant records from classified import events whose outcome is `IMPORTED`."""
    return imports.filter(F.col("outcome") == IMPORTED).select(
        *_base_applicant_columns(settings),
        "applicant_name",
        "email",
        "application_date",
    )


def filter_rejected_events(events: DataFrame) -> DataFrame:
    """Return rejected events with their `reason` and the columns needed to replay them."""
    return events.filter(~F.col("outcome").isin(ACCEPTED, IMPORTED)).select(
        "event_id",
        "received_at",
        "endpoint",
        F.col("outcome").alias("reason"),
        "body",
        "signature",
    )


def add_missing_sources(
    lookups: DataFrame, applicants: DataFrame, board: str
) -> DataFrame:
    """Return each distinct `source_name` from `lookups`, `applicants` and `board`.

    `added` is true for sources missing from `lookups`.
    """
    existing = lookups.filter(F.col("kind") == "source").select(
        "lookup_name", F.lit(False)
    )
    in_use = applicants.filter(is_filled("source")).select("source", F.lit(True))
    board_source = create_local_df(
        lookups.sparkSession, [(board, True)], "source_name string, added boolean"
    )
    all_sources = board_source.union(existing).union(in_use)
    return all_sources.groupBy("source_name").agg(F.bool_and("added").alias("added"))
