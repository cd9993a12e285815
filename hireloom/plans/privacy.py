"""Jobs that enforce retention, handle data access and erasure requests, and pseudonymize data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.functions.terms import email_key
from hireloom.functions.text import is_filled
from hireloom.operators import applicant_care, notifications, privacy
from hireloom.operators.intake import applicant_id_of_event
from hireloom.operators.joins import lacking, matching, skew_join
from hireloom.plans import application_keys
from hireloom.settings import Settings
from hireloom.sources.scratch import materialize, scratch_scope
from hireloom.sources.tables import create_local_df
from hireloom.sources.warehouse import Transaction

# Tables that hold candidate data copied from events, keyed by `event_id`.
EVENT_DERIVED_TABLES = (
    "resume_files",
    "site_resumes",
    "applicant_resumes",
    "decoded_applications",
    "undecodable_events",
    "event_quarantine",
    "resume_links",
    "resume_attachments",
)
# Tables that identify people by email address in a `candidate` column.
CANDIDATE_DERIVED_TABLES = (
    "candidate_data",
    *(f"candidate_export/{name}" for name in privacy.PII_TABLES),
)
# Tables that record the storage path of each event's resume.
_RESUME_TABLES = ("resume_files", "site_resumes")
_APPLICANT_KEY = ["applicant_id"]


def expire_personal_data(tx: Transaction, settings: Settings) -> DataFrame:
    """Erase the personal data of candidates past the retention period from all stored tables.

    Returns `applicants` with an `expired` flag, and adds expired resume paths to `resumes_to_erase`.
    Earlier versions still hold the data until storage cleanup removes the `superseded_paths`.
    """
    cutoff = settings.days_ago(settings.retention_days)
    applicants = tx.read("applicants")
    flagged = applicant_care.mark_expired(
        applicants.withColumn("is_due", applicant_care.has_pii()), cutoff
    )
    expired_ids = materialize(
        flagged.filter(F.col("expired") & F.col("is_due")).select(_APPLICANT_KEY)
    )
    event_ids = None
    if any(map(tx.has, EVENT_DERIVED_TABLES)):
        tx.append("erased_events", _find_expired_events(tx, cutoff, expired_ids))
        event_ids = tx.read("erased_events")
    for name in CANDIDATE_DERIVED_TABLES:
        tx.delete(
            name,
            matching(applicants, expired_ids, _APPLICANT_KEY).select(
                email_key().alias("candidate")
            ),
        )
    _erase_personal_data(tx, settings, expired_ids, event_ids)
    if tx.has("applicants_by_day"):
        # This copy may hold rows since removed from `applicants`, so also check its retention separately.
        applicants_by_day = tx.read("applicants_by_day").select("*", email_key())
        past_retention = applicants_by_day.filter(
            (F.col("creation") < cutoff) & applicant_care.has_pii()
        )
        active_candidates = applicant_care.active_candidates(applicants, cutoff)
        _redact_day_partitions(
            tx, lacking(past_retention, active_candidates, ["email_key"])
        )
    return applicant_care.mark_expired(tx.read("applicants"), cutoff)


def erase_candidate_data(
    tx: Transaction, settings: Settings, emails: DataFrame
) -> DataFrame:
    """Erase candidate data by `email`; return the `table_name` and `record_id` of each erased record.

    Redacts the applicants' PII columns and the events' body and signature. Deletes their downloads,
    even if other candidates reference the same URL, and all data derived from these records.
    Resume paths are appended to `resumes_to_erase`, and per-table record counts to
    `erasure_receipts`. Source files are not modified, and the `superseded_paths` of earlier
    versions remain until storage cleanup removes them.
    """
    # Locating the records creates scratch tables that identify every candidate and must not persist.
    with scratch_scope(tx.spark):
        candidate_records = (
            _locate_records_by_email(tx, emails)
            .select("table_name", "record_id")
            .distinct()
        )
        erased_records = tx.append("erased_records", candidate_records).result()
    applicant_ids, event_ids, fetch_ids = (
        privacy.filter_records_by_table(erased_records, name, tx.read(name)).select(key)
        for name, (key, _) in privacy.PII_TABLES.items()
    )
    tx.rewrite(
        "application_events", event_ids, lambda df: privacy.redact_events(df, event_ids)
    )
    tx.delete("resumes", fetch_ids)
    # Streams read the source files directly and must not ingest these events later.
    tx.append("blanked_events", event_ids)
    _erase_personal_data(tx, settings, applicant_ids, event_ids, fetch_ids)

    email_keys = emails.select(email_key())
    for name in CANDIDATE_DERIVED_TABLES:
        tx.delete(name, email_keys.toDF("candidate"))
    tx.delete("candidate_export/application_events", event_ids)
    for name in ("candidate_export/resumes", "resume_downloads", "resume_attachments"):
        tx.delete(name, fetch_ids)
    if tx.has("applicants_by_day"):
        applicants_by_day = tx.read("applicants_by_day").select("*", email_key())
        _redact_day_partitions(
            tx, matching(applicants_by_day, email_keys, ["email_key"])
        )
    _write_receipt(tx, settings, erased_records)
    return erased_records


def _write_receipt(
    tx: Transaction, settings: Settings, erased_records: DataFrame
) -> None:
    """Record per-table erasure counts. A rerun with nothing left to erase adds no duplicate receipt."""
    counts = dict(erased_records.groupBy("table_name").count().collect())
    rows = [(settings.as_of, name, counts.get(name, 0)) for name in privacy.PII_TABLES]
    receipt = create_local_df(
        tx.spark, rows, "erased_at timestamp, table_name string, records bigint"
    )
    if not counts:
        receipt = tx.not_in("erasure_receipts", receipt, ["erased_at"])
    tx.append("erasure_receipts", receipt)


def _erase_personal_data(
    tx: Transaction,
    settings: Settings,
    applicant_ids: DataFrame,
    event_ids: DataFrame | None,
    fetch_ids: DataFrame | None = None,
) -> None:
    """Redact the given applicants, and erase data derived from them and the given events and fetches."""
    applicants = matching(tx.read("applicants"), applicant_ids, _APPLICANT_KEY)
    tx.rewrite(
        "applicants",
        applicant_ids,
        lambda df: applicant_care.erase_pii(df, applicant_ids),
    )
    paths = applicants.select(*_APPLICANT_KEY, "resume_attachment")
    if tx.has("applicant_archive"):
        archive_keys = applicant_ids.toDF("kept_applicant_id")
        archived = matching(
            tx.read("applicant_archive"), archive_keys, archive_keys.columns
        )
        paths = paths.union(archived.select(paths.columns))
        tx.delete("notification_outbox", archived.select(_APPLICANT_KEY))
        tx.delete("applicant_archive", archive_keys)

    for name in filter(tx.has, _RESUME_TABLES):
        for keys in (keys for keys in (event_ids, fetch_ids) if keys is not None):
            matched_resumes = matching(tx.read(name), keys, keys.columns)
            paths = paths.union(
                matched_resumes.select(applicant_id_of_event(), "resume_attachment")
            )
        if fetch_ids is not None:
            tx.delete(name, fetch_ids)
    tx.append(
        "resumes_to_erase",
        paths.toDF(*_APPLICANT_KEY, "path").filter(is_filled("path")).distinct(),
    )
    if event_ids is not None:
        _erase_event_copies(tx, event_ids)

    if tx.has("notification_outbox"):
        # Redact these rows instead of deleting them, or the messages would be enqueued again.
        outbox = tx.read("notification_outbox").select(*_APPLICANT_KEY, "recipients")
        redacted = notifications.render_message_texts(
            applicant_care.erase_pii(applicants, applicant_ids), settings
        )
        tx.upsert(
            "notification_outbox",
            materialize(outbox.join(redacted, _APPLICANT_KEY)),
            _APPLICANT_KEY,
        )
    if tx.has(application_keys.TABLE):
        application_keys.catch_up(tx, afresh=True)


def _find_expired_events(
    tx: Transaction, cutoff: datetime, applicant_ids: DataFrame
) -> DataFrame:
    """Find unerased events that belong to these applicants, or predate `cutoff` with no active candidate."""
    old_events = tx.read_or_empty("application_events").filter(
        F.col("received_at") < cutoff
    )
    event_emails = privacy.extract_event_identifiers(old_events).withColumn(
        "email_key", F.explode("candidates")
    )
    active = applicant_care.active_candidates(tx.read("applicants"), cutoff)
    expired = lacking(
        old_events.select("event_id"),
        matching(event_emails, active, ["email_key"]),
        ["event_id"],
    )
    if tx.has("intake_outcomes"):
        # The event log itself may already have been purged.
        ingested = tx.read("intake_outcomes").select(
            "event_id", applicant_id_of_event()
        )
        expired = expired.union(
            matching(ingested, applicant_ids, _APPLICANT_KEY).select("event_id")
        )
    return tx.not_in("erased_events", expired.distinct(), ["event_id"])


def _erase_event_copies(tx: Transaction, event_ids: DataFrame) -> None:
    if tx.has("resume_links"):
        links = tx.read("resume_links")
        erased_links, retained_links = (
            join_fn(links, event_ids, ["event_id"]) for join_fn in (matching, lacking)
        )
        tx.delete(
            "resume_downloads",
            lacking(erased_links.select("resume_url"), retained_links, ["resume_url"]),
        )
    for name in EVENT_DERIVED_TABLES:
        tx.delete(name, event_ids)


def _redact_day_partitions(tx: Transaction, rows_to_redact: DataFrame) -> None:
    """Redact the given rows of `applicants_by_day`, rewriting only the affected partitions."""
    rows_to_redact = materialize(
        rows_to_redact.select(*_APPLICANT_KEY, "creation_date")
    )
    partition_dates = [
        row.creation_date
        for row in rows_to_redact.select("creation_date").distinct().collect()
    ]
    existing = tx.read("applicants_by_day").filter(
        F.col("creation_date").isin(partition_dates)
    )
    tx.replace_partitions(
        "applicants_by_day",
        applicant_care.erase_pii(existing, rows_to_redact),
        "creation_date",
    )


def locate_candidate_data(tx: Transaction) -> DataFrame:
    """Write and return `candidate_data`: each candidate's applications, events and downloads.

    Includes everything the tables still hold, such as the logged events of an expired candidate.
    """
    return tx.replace("candidate_data", _locate_all_records(tx)).result()


def _locate_all_records(tx: Transaction) -> DataFrame:
    return privacy.locate_records(*map(tx.read, privacy.PII_TABLES))


def _locate_records_by_email(tx: Transaction, emails: DataFrame) -> DataFrame:
    return matching(
        _locate_all_records(tx),
        emails.select(email_key().alias("candidate")),
        ["candidate"],
    )


def export_candidate_data(tx: Transaction, emails: DataFrame) -> DataFrame:
    """Export the full records and resume files of the candidates with the given `email`s.

    Overwrites the `candidate_export/<table>` tables, each with a `candidate` column. Returns an
    index of the exported records.
    """
    candidate_records = materialize(_locate_records_by_email(tx, emails))
    for name, (key, _) in privacy.PII_TABLES.items():
        table_df = tx.read(name)
        record_keys = privacy.filter_records_by_table(
            candidate_records, name, table_df
        ).select("candidate", key)
        records = skew_join(table_df, record_keys, [key]).dropDuplicates(
            ["candidate", key]
        )
        tx.replace(
            f"candidate_export/{name}", records.select("candidate", *table_df.columns)
        )
    return candidate_records


def export_pseudonymized(tx: Transaction, settings: Settings) -> DataFrame:
    """Write and return `pseudonymized_applications`, the export for analysts."""
    pseudonymized = privacy.pseudonymize(
        tx.read("applicants"), tx.read("jobs"), settings
    )
    return tx.replace("pseudonymized_applications", pseudonymized).result()
