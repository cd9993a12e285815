"""Locate and redact candidate PII, and pseudonymize applications for export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.functions.dates import week_start
from hireloom.functions.payloads import json_object
from hireloom.functions.signatures import hmac_sha256
from hireloom.functions.terms import email_key, normalize_email
from hireloom.functions.text import is_filled
from hireloom.operators.joins import skew_join
from hireloom.settings import Settings
from hireloom.sources.scratch import materialize
from hireloom.sources.tables import repartition_across_cores

# Tables containing candidate PII, mapped to their id and ingestion timestamp columns.
PII_TABLES = {
    "applicants": ("applicant_id", "creation"),
    "application_events": ("event_id", "received_at"),
    "resumes": ("fetch_id", "fetched_at"),
}
# Candidate email and resume URL fields across all known payload formats.
_IDENTIFIER_SCHEMA = """
    candidate_email variant, applicant_email variant, resume_url variant,
    candidate struct<email variant, resume_url variant>
"""


def extract_event_identifiers(events: DataFrame) -> DataFrame:
    """Extract `candidates` and `resume_urls` from each event body, ignoring non-string values."""

    def extract_strings(*field_paths: str) -> Column:
        values = F.array(*(f"payload.{path}" for path in field_paths))
        string_values = F.filter(
            values, lambda value: F.schema_of_variant(value) == "STRING"
        )
        return string_values.cast("array<string>")

    def distinct_non_empty(values: Column) -> Column:
        return F.array_distinct(F.filter(values, is_filled))

    emails = extract_strings("candidate_email", "applicant_email", "candidate.email")
    return (
        repartition_across_cores(events)
        .withColumn("payload", json_object("body", _IDENTIFIER_SCHEMA))
        .select(
            "event_id",
            "received_at",
            distinct_non_empty(
                F.transform(emails, lambda email: normalize_email(email))
            ).alias("candidates"),
            distinct_non_empty(
                extract_strings("resume_url", "candidate.resume_url")
            ).alias("resume_urls"),
        )
    )


def locate_records(
    applicants: DataFrame, events: DataFrame, resumes: DataFrame
) -> DataFrame:
    """Return one row per `candidate` and record, with `table_name`, `record_id` and `stored_at`.

    Candidates are identified by email address. A download belongs to every candidate whose events
    reference its URL.
    """
    candidate_events = extract_event_identifiers(events).select(
        "*", F.explode("candidates").alias("candidate")
    )
    candidate_events = materialize(candidate_events.drop("candidates").distinct())
    urls = candidate_events.select(
        "candidate", F.explode("resume_urls").alias("resume_url")
    ).distinct()
    records_by_table = {
        "applicants": applicants.withColumn("candidate", email_key()).dropna(
            subset="candidate"
        ),
        "application_events": candidate_events,
        "resumes": skew_join(resumes, urls, ["resume_url"]),
    }
    applicant_records, event_records, resume_records = (
        records_by_table[table_name].select(
            "candidate",
            F.lit(table_name).alias("table_name"),
            F.col(id_col).cast("string").alias("record_id"),
            F.col(timestamp_col).alias("stored_at"),
        )
        for table_name, (id_col, timestamp_col) in PII_TABLES.items()
    )
    return applicant_records.union(event_records).union(resume_records)


def filter_records_by_table(
    records: DataFrame, table_name: str, table: DataFrame
) -> DataFrame:
    """Filter located records to one of the `PII_TABLES` and add that table's typed id column."""
    id_col, _ = PII_TABLES[table_name]
    typed_id = F.col("record_id").try_cast(table.schema[id_col].dataType)
    return records.filter(F.col("table_name") == table_name).withColumn(
        id_col, typed_id
    )


def redact_events(events: DataFrame, events_to_redact: DataFrame) -> DataFrame:
    """Return all events, nulling `body` and `signature` for the ids in `events_to_redact`."""
    flags = events_to_redact.select("event_id", F.lit(True).alias("chosen"))
    redacted_cols = {
        name: F.when(F.isnull("chosen"), F.col(name)) for name in ("body", "signature")
    }
    return (
        skew_join(events, flags, ["event_id"], "left")
        .withColumns(redacted_cols)
        .drop("chosen")
    )


def pseudonymize(
    applicants: DataFrame, jobs: DataFrame, settings: Settings
) -> DataFrame:
    """Return all applications with HMAC pseudonyms and their reporting dimensions.

    Company, source and week are suppressed when fewer than `smallest_group` candidates share them,
    since such a small group could allow re-identification.
    """
    if not settings.export_key:
        raise ValueError(
            "Set export_key: without one, anybody could work out the pseudonyms"
        )

    def hash_identifier(column: str) -> Column:
        message = F.col(column).cast("binary")
        return hmac_sha256(applicants.sparkSession, message, settings.export_key)

    group = F.struct(
        "company", "source", week_start("creation").alias("week_start")
    ).alias("group")
    with_company = skew_join(
        applicants, jobs.select("job_id", "company"), ["job_id"], "left"
    )
    applications = with_company.select("applicant_id", email_key(), group, "status")
    group_sizes = applications.groupBy("group").agg(
        F.count_distinct("email_key").alias("candidates")
    )
    is_suppressed = F.col("candidates") < settings.smallest_group
    masked_group = F.when(~is_suppressed, F.col("group"))
    return skew_join(applications, group_sizes, ["group"]).select(
        hash_identifier("applicant_id").alias("application"),
        hash_identifier("email_key").alias("candidate"),
        *(
            masked_group[name].alias(name)
            for name in ("company", "source", "week_start")
        ),
        "status",
        is_suppressed.alias("suppressed"),
    )
