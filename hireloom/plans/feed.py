"""Batch jobs that maintain the XML feed and audit fetched or served feeds.

`feed` consists of a header and any number of segments, and `feed_index` maps each job to its
segment. An update writes a new header and the changed segments, and reuses all others. If the
warehouse has a site, publishing also replaces the single document at the site's feed path.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timezone
from email.utils import format_datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.functions.markup import escape_xml
from hireloom.functions.terms import HTTP_OK
from hireloom.operators import feed_audit, file_audit, ledger, listings
from hireloom.operators.joins import key_filter, lacking, look_up, matching
from hireloom.settings import FEED_PATH, Settings
from hireloom.sources import feed_files, files
from hireloom.sources.feed_files import FeedHeader
from hireloom.sources.scratch import materialize
from hireloom.sources.tables import create_local_df
from hireloom.sources.warehouse import Snapshot, Transaction, Warehouse

_REFERENCE_KEY = ["reference"]


class InvalidFeedError(RuntimeError):
    """Raised when a newly written feed fails validation, which prevents it from being published."""


def rebuild_feed(tx: Transaction, settings: Settings, validate: bool = False) -> int:
    """Rebuild the feed from the current state of all jobs with a live posting; return their count.

    Marks the included postings in the ledger. With `validate`, the new segments are parsed and
    validated like a fetched feed before being published.
    """
    jobs = tx.read("jobs")
    postings = tx.read("postings")
    tx.upsert(
        "postings",
        materialize(ledger.mark_included_in_feed(postings, jobs)),
        ledger.KEY_COLUMNS,
    )
    segments = _write_segments(
        tx, _render_job_elements(listings.filter_live_jobs(jobs, postings), settings)
    )
    index_write = tx.replace("feed_index", _index(tx, segments))
    _attach_feed_files(tx, _build_header(settings), segments)
    entry_count = index_write.result().count()
    if validate:
        _validate_documents(tx, entry_count)
    return entry_count


def refresh_feed(tx: Transaction, settings: Settings, changed: DataFrame) -> None:
    """Incrementally refresh the entries of the `job_id`s in `changed`, as a full rebuild would.

    Only the segments containing them are rewritten. Their entries move to a separate segment, so
    frequently edited jobs soon end up in a small one. The publisher is preserved. If no feed exists
    yet, it is created from these jobs.
    """
    is_changed = key_filter(changed, "job_id")
    # Only jobs with one of these postings are listed, so an approximate match on jobs is enough.
    postings = matching(tx.read("postings").filter(is_changed), changed, ["job_id"])
    jobs = matching(
        tx.read("jobs").filter(is_changed), changed, ["job_id"], exactly=False
    )
    elements = _render_job_elements(
        listings.filter_live_jobs(jobs, postings), settings
    ).hint("rebalance")
    header = _build_header(settings)
    retained_segments = []
    references = _with_reference(changed.select("job_id"))
    if tx.has("feed"):
        index_matches = look_up(tx.read("feed_index"), references, "reference")
        stale_segments = _collect_segment_paths(index_matches)
        unchanged = lacking(
            feed_files.read_elements(tx.spark, sorted(stale_segments)),
            references,
            _REFERENCE_KEY,
        )
        elements = elements.union(unchanged.select("element"))
        header = replace(read_feed_header(tx), last_build_date=header.last_build_date)
        retained_segments = [
            segment for segment in _list_segments(tx) if segment not in stale_segments
        ]

    segments = _write_segments(tx, elements)
    if retained_segments:
        index_updates = materialize(_index(tx, segments))
        stale_keys = index_updates.select(_REFERENCE_KEY).union(
            references.select(_REFERENCE_KEY)
        )
        tx.rewrite(
            "feed_index",
            stale_keys,
            lambda df: lacking(df, stale_keys, _REFERENCE_KEY).union(index_updates),
        )
    else:
        # No segments are retained, so overwrite the whole index.
        tx.replace("feed_index", _index(tx, segments))
    _attach_feed_files(tx, header, [*retained_segments, *segments])


def _build_header(settings: Settings) -> FeedHeader:
    build_date = format_datetime(settings.as_of, usegmt=True)
    return FeedHeader(
        settings.publisher or "Company", settings.publisher_url, build_date
    )


def _render_job_elements(
    jobs: DataFrame, settings: Settings, as_submitted: bool = False
) -> DataFrame:
    date_column = "submitted_at" if as_submitted else "creation"
    entries = listings.feed_entries(
        jobs, settings, date_column, with_extras=as_submitted
    )
    return entries.select(feed_files.build_job_element(entries).alias("element"))


def _with_reference(jobs: DataFrame) -> DataFrame:
    return jobs.withColumn("reference", escape_xml("job_id"))


def _list_segments(tables: Snapshot) -> list[str]:
    return tables.paths("feed")[1:]


def _collect_segment_paths(df: DataFrame) -> set[str]:
    # Safe to collect: the row count is bounded by the number of feed paths.
    return {files.from_uri(uri) for (uri,) in df.select("segment").distinct().collect()}


def _write_segments(tx: Transaction, elements: DataFrame) -> list[str]:
    return feed_files.write_segments(elements, tx.new_folder("feed"))


def _index(tx: Transaction, segments: Sequence[str]) -> DataFrame:
    return feed_files.read_elements(tx.spark, segments).drop("element")


def _attach_feed_files(
    tx: Transaction, header: FeedHeader, segments: Sequence[str]
) -> None:
    tx.attach(
        "feed",
        [feed_files.write_header(tx.spark, header, tx.new_folder("feed")), *segments],
    )


def _validate_documents(tx: Transaction, expected_count: int) -> None:
    documents = feed_files.read_documents(tx.spark, tx.paths("feed")).select(
        F.col("path").alias("feed_id"), F.lit(HTTP_OK).alias("status_code"), "body"
    )
    # A single document may have no jobs, as long as the total across documents is correct.
    is_valid = (F.col("state") == feed_audit.PARSED) & F.col("failed_checks").isin(
        "", "jobs"
    )
    invalid_path, entry_count = (
        feed_audit.validate_feeds(documents)
        .agg(F.min(F.when(~is_valid, F.col("feed_id"))), F.sum("jobs_count"))
        .first()
    )
    if invalid_path is not None:
        raise InvalidFeedError(
            f"{invalid_path} is malformed or lacks required elements"
        )
    if entry_count != expected_count:
        raise InvalidFeedError(
            f"The feed holds {entry_count} jobs instead of {expected_count}"
        )


def append_to_feed(tx: Transaction, settings: Settings, jobs: DataFrame) -> int:
    """Append the jobs that aren't in the feed yet and return their count.

    Entries are dated by the `submitted_at` column, or the run time if it is absent. Existing
    entries and the publisher are preserved, and no existing segment is read. A new feed uses the
    company of its first job as the publisher.
    """
    if "submitted_at" not in jobs.columns:
        jobs = jobs.withColumn("submitted_at", F.lit(settings.as_of))
    new_jobs = tx.not_in("feed_index", _with_reference(jobs), _REFERENCE_KEY)
    count, first_company, max_submitted_at = new_jobs.agg(
        F.count("*"),
        F.min_by("company", "job_id"),
        F.max(F.unix_seconds("submitted_at")),
    ).first()
    if count == 0:
        return 0
    segments = _write_segments(
        tx, _render_job_elements(new_jobs, settings, as_submitted=True)
    )
    tx.append("feed_index", _index(tx, segments))

    built_at = max(
        settings.as_of, datetime.fromtimestamp(max_submitted_at, timezone.utc)
    )
    build_date = format_datetime(built_at, usegmt=True)
    if tx.has("feed"):
        header = replace(read_feed_header(tx), last_build_date=build_date)
    else:
        header = FeedHeader(first_company or "", settings.publisher_url, build_date)
    _attach_feed_files(tx, header, [*_list_segments(tx), *segments])
    return count


def merge_segments(tx: Transaction) -> int:
    """Compact the segments left under half full by appends and edits, and return their count.

    Unlike a rebuild, this renders nothing and reads no other segments. The entries and header stay
    byte-identical, so the site's document is unchanged.
    """
    sizes = tx.read("feed_index").groupBy("segment").count()
    small_segments = materialize(
        sizes.filter(2 * F.col("count") < feed_files.SEGMENT_ENTRIES)
    )
    paths_to_compact = _collect_segment_paths(small_segments)
    if len(paths_to_compact) < 2:
        return 0
    elements = feed_files.read_elements(tx.spark, sorted(paths_to_compact)).select(
        "element"
    )
    segments = _write_segments(tx, elements.hint("rebalance"))
    index_updates = materialize(_index(tx, segments))

    def reindex(df: DataFrame) -> DataFrame:
        return lacking(df, small_segments, ["segment"]).union(index_updates)

    tx.rewrite("feed_index", index_updates.select(_REFERENCE_KEY), reindex)
    tx.attach(
        "feed",
        [
            *(path for path in tx.paths("feed") if path not in paths_to_compact),
            *segments,
        ],
    )
    return len(paths_to_compact)


def deliver_as_one_document(tx: Transaction) -> str:
    """Publish the feed as a single file in `feed_document` and return its path."""
    if not tx.has("feed"):
        raise LookupError("There is no feed yet: post jobs or rebuild it first")
    folder = tx.new_folder("feed_document")
    path = f"{folder}/jobs.xml"
    feed_files.write_document(tx.spark, tx.paths("feed"), path)
    tx.attach("feed_document", [folder])
    return path


def feed_entries(tables: Snapshot) -> DataFrame:
    """Read the job entries from the feed's XML."""
    return feed_files.read_entries(tables.spark, _list_segments(tables))


def read_feed_header(tables: Snapshot) -> FeedHeader:
    """Read the header from the feed's XML."""
    return feed_files.read_header(tables.spark, tables.paths("feed")[0])


def audit_served_feed(warehouse: Warehouse) -> DataFrame:
    """Audit the feed file served from the site folder, without modifying it."""
    if not warehouse.site:
        raise ValueError(
            "Give the warehouse the site folder whose feed is to be audited"
        )
    served_files = [(FEED_PATH, f"{warehouse.site}/{FEED_PATH}")]
    documents = create_local_df(
        warehouse.spark, served_files, "document string, path string"
    )
    # With a site configured, publishing the audit result would overwrite a corrupt feed file.
    warehouse_without_site = Warehouse(
        warehouse.spark, warehouse.root, warehouse.source
    )
    return warehouse_without_site.run(audit_feed_files, documents)


def audit_feed_files(tx: Transaction, documents: DataFrame) -> DataFrame:
    """Audit the file at each `document`'s `path`; write and return `served_feed_verdicts`.

    Also writes `served_feed_checks`, with one row per document and check.
    """
    results = materialize(file_audit.audit_files(documents))
    tx.replace("served_feed_checks", results.select("document", F.inline("checks")))
    return tx.replace("served_feed_verdicts", results.drop("checks")).result()


def validate_fetched_feeds(tx: Transaction) -> DataFrame:
    """Write and return `feed_verdicts` (one row per fetch); write each check to `feed_checks`."""
    results = materialize(feed_audit.validate_feeds(tx.read("feeds")))
    tx.replace("feed_checks", results.select("feed_id", F.inline("checks")))
    return tx.replace("feed_verdicts", results.drop("checks")).result()


def read_fetched_feeds(tx: Transaction) -> DataFrame:
    """Return the jobs from all fetched feeds and write malformed documents to `feed_quarantine`."""
    is_malformed = F.col("state") == feed_audit.MALFORMED
    parsed = feed_audit.parse_feeds(tx.read("feeds"))
    parsed = materialize(parsed.withColumn("body", F.when(is_malformed, F.col("body"))))
    malformed = (
        parsed.filter(is_malformed)
        .drop("document")
        .withColumnRenamed("state", "reason")
    )
    tx.replace("feed_quarantine", malformed)
    return feed_audit.explode_feed_jobs(parsed)
