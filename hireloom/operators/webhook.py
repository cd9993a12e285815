"""Verify signatures and parse payloads and screening answers in the raw application event log."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hireloom.functions.numbers import percent, total
from hireloom.functions.payloads import json_object
from hireloom.functions.signatures import hmac_sha256
from hireloom.functions.text import is_filled, fill_null, text
from hireloom.operators.joins import skew_join
from hireloom.settings import Settings
from hireloom.sources.scratch import materialize
from hireloom.sources.tables import repartition_across_cores

# Application payload fields as sent by the board. Here job_id is the board's ID, not ours.
APPLICATION_FIELDS = {
    "application_id": "string",
    "job_id": "string",
    "external_id": "string",
    "candidate_name": "string",
    "candidate_email": "string",
    "candidate_phone": "string",
    "job_title": "string",
    "application_date": "string",
    "resume_url": "string",
    "screening_answers": "array<struct<question string, answer string>>",
}
# The board also documents a nested payload format. Maps each object's keys to the flat fields.
NESTED_FIELDS = {
    "job": {"id": "job_id"},
    "candidate": {
        "name": "candidate_name",
        "email": "candidate_email",
        "phone": "candidate_phone",
        "resume_url": "resume_url",
    },
    "application": {
        "date": "application_date",
        "screening_answers": "screening_answers",
    },
}


def filter_webhook_events(events: DataFrame) -> DataFrame:
    """Return the events that the board sent to the webhook endpoint, including duplicates."""
    return events.filter(F.col("endpoint") == "webhook")


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate events by `event_id`. Rows that share an ID are copies of the same event."""
    return events.dropDuplicates(["event_id"])


def with_payload(events: DataFrame, *fields: str, nested: bool = False) -> DataFrame:
    """Parse the given fields (default: all) into a `payload` struct; null for a malformed body.

    With `nested`, a missing or null top-level field falls back to its key in `NESTED_FIELDS`.
    """
    field_types = {key: APPLICATION_FIELDS[key] for key in fields or APPLICATION_FIELDS}
    if not nested:
        schema = ", ".join(
            f"{key} {data_type}" for key, data_type in field_types.items()
        )
        return events.withColumn("payload", json_object("body", schema))

    def build_variant_schema(keys: Iterable[str]) -> str:
        return ", ".join(f"`{key}` variant" for key in keys)

    raw = F.col("payload")
    parents = NESTED_FIELDS.items()
    fallbacks = {
        field: raw[name][key] for name, keys in parents for key, field in keys.items()
    }

    def extract_field(field: str) -> Column:
        is_present = raw[field].isNotNull() & ~F.is_variant_null(raw[field])
        value = F.when(is_present, raw[field]).otherwise(fallbacks.get(field))
        return F.try_variant_get(value, "$", field_types[field]).alias(field)

    nested_schemas = (
        f"{name} struct<{build_variant_schema(keys)}>" for name, keys in parents
    )
    schema = ", ".join([build_variant_schema(field_types), *nested_schemas])
    payload = F.when(raw.isNotNull(), F.struct(*map(extract_field, field_types)))
    return events.withColumn("payload", json_object("body", schema)).withColumn(
        "payload", payload
    )


def require_secret(settings: Settings) -> None:
    """Raise if signature checks are enabled with no secret, rather than skip verification."""
    if settings.check_signatures and not settings.webhook_secret:
        raise ValueError(
            "Set webhook_secret, or set check_signatures to false to accept any event"
        )


def signature_ok(
    spark: SparkSession, settings: Settings, or_former: bool = False
) -> Column:
    """Return whether an event's signature exactly matches the HMAC of its raw body; never null.

    Only the current secret is accepted, unless `or_former` also allows former secrets.
    """
    require_secret(settings)
    if not settings.check_signatures:
        return F.lit(True)
    secrets = [settings.webhook_secret, *(settings.former_secrets if or_former else ())]
    expected = [
        text("sha256=", hmac_sha256(spark, fill_null("body", b""), key))
        for key in secrets
    ]
    return fill_null(F.col("signature").isin(*expected), False)


def verify_signatures(events: DataFrame, settings: Settings) -> DataFrame:
    """Return whether each webhook event's signature is valid, with the reason for any failure."""
    checked = filter_webhook_events(events).withColumn(
        "signature_ok", signature_ok(events.sparkSession, settings)
    )
    reason = (
        F.when(F.col("signature_ok"), "ok")
        .when(is_filled("signature"), "mismatch")
        .otherwise("missing")
    )
    return checked.select("event_id", "signature_ok", reason.alias("reason")).distinct()


def decode_applications(events: DataFrame) -> DataFrame:
    """Return one row per webhook event, adding `parse_ok` and a column per application field."""
    aliases = {"job_id": "board_job_id"}
    parse_ok = F.col("payload").isNotNull()
    answer_count = fill_null(F.array_size("payload.screening_answers"), 0)
    return with_payload(deduplicate_events(filter_webhook_events(events))).select(
        *events.columns,
        parse_ok.alias("parse_ok"),
        *(
            F.col("payload")[key].alias(aliases.get(key, key))
            for key in APPLICATION_FIELDS
        ),
        F.when(parse_ok, answer_count).alias("answer_count"),
    )


def cover_letter(answers: Column) -> Column:
    """Format screening questions and answers as numbered text; null if there are none."""

    def format_paragraph(entry: Column, index: Column) -> Column:
        number = index + 1
        question = F.coalesce(entry["question"], text("Question ", number))
        answer = fill_null(entry["answer"], "No answer provided")
        return text("Q", number, ": ", question, "\nA", number, ": ", answer, "\n\n")

    paragraphs = F.array_join(F.transform(answers, format_paragraph), "")
    return F.when(
        F.size(answers) > 0, text("Screening Questions & Answers:\n\n", paragraphs)
    )


def _parse_screening_answers(events: DataFrame) -> DataFrame:
    parsed = with_payload(
        deduplicate_events(filter_webhook_events(events)), "screening_answers"
    )
    return parsed.filter(F.col("payload").isNotNull()).select("event_id", "payload.*")


def build_cover_letters(events: DataFrame) -> DataFrame:
    """Build a cover letter for each parseable webhook event; empty without screening answers."""
    letter = fill_null(cover_letter(F.col("screening_answers")), "")
    return _parse_screening_answers(events).select(
        "event_id", letter.alias("cover_letter")
    )


def count_screening_answers(events: DataFrame) -> DataFrame:
    """Count responses per question and answer, after trimming both and lowercasing the answer."""
    counts = materialize(
        _parse_screening_answers(events)
        .select(F.inline("screening_answers"))
        .groupBy(
            F.trim("question").alias("question"),
            fill_null(F.lower(F.trim("answer")), "").alias("answer"),
        )
        .agg(F.count("*").alias("responses"))
        .filter(F.col("question") != "")
    )
    # Avoid a window for the totals: a free-text question has unbounded answer cardinality.
    totals = counts.groupBy("question").agg(F.sum("responses").alias("asked"))
    return skew_join(counts, totals, ["question"]).select(
        "question",
        "answer",
        "responses",
        percent("responses", "asked").alias("percentage"),
    )


def compute_daily_health(events: DataFrame, settings: Settings) -> DataFrame:
    """Count webhook traffic, bad signatures, malformed bodies and redeliveries per day.

    Bodies are compared by SHA-256 digest to avoid shuffling them. Events are pre-aggregated to one
    row per digest and day before the window over each digest.
    """
    per_event = (
        with_payload(
            repartition_across_cores(filter_webhook_events(events)), "application_id"
        )
        .select(
            "event_id",
            F.to_date("received_at").alias("day"),
            F.when(F.length("body") > 0, F.unhex(F.sha2("body", 256))).alias("digest"),
            signature_ok(events.sparkSession, settings).alias("signed"),
            F.col("payload").isNull().alias("broken"),
        )
        .groupBy("event_id", "day", "digest", "signed", "broken")
        .agg(F.count("*").alias("log_rows"))
    )
    per_body_and_day = per_event.groupBy("digest", "day").agg(
        total("log_rows"),
        F.count("*").alias("events"),
        F.count_if(~F.col("signed")).alias("bad_signatures"),
        F.count_if(F.col("signed") & F.col("broken")).alias("malformed"),
    )
    first_deliveries = (
        F.col("day") == F.min("day").over(Window.partitionBy("digest"))
    ).cast("int")
    redelivered = F.when(
        F.col("digest").isNotNull(), F.col("events") - first_deliveries
    )
    rejected_count = F.col("bad_signatures") + F.col("malformed")
    return (
        per_body_and_day.withColumn("redelivered", redelivered)
        .groupBy("day")
        .agg(
            *map(
                total,
                ("log_rows", "events", "bad_signatures", "malformed", "redelivered"),
            )
        )
        .withColumn("reject_pct", percent(rejected_count, "events"))
    )
