"""Match downloaded resumes to the applications that reference them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.functions.dates import MICROS_PER_HOUR, micros_between
from hireloom.functions.terms import HTTP_OK
from hireloom.functions.text import is_filled, fill_null, text
from hireloom.operators import webhook
from hireloom.operators.joins import matching, skew_join
from hireloom.operators.ranking import first_per_key
from hireloom.sources.tables import repartition_across_cores

# Maximum delay between an application and a download attributed to it.
JOIN_WINDOW_HOURS = 24
# File systems limit names to 255 bytes, and a character takes up to four bytes.
MAX_NAME_CHARS_IN_PATH = 60


def resume_links(events: DataFrame) -> DataFrame:
    """Return one row per decodable webhook event that has a resume URL."""
    webhook_events = repartition_across_cores(webhook.filter_webhook_events(events))
    decoded = webhook.with_payload(webhook_events, "resume_url", "candidate_name")
    links = decoded.select("event_id", "received_at", "payload.*")
    return links.filter(is_filled("resume_url")).distinct()


def downloads(resumes: DataFrame) -> DataFrame:
    """Return successful downloads with their `file_size`."""
    size = fill_null(F.length("content"), 0).cast("bigint")
    return _filter_successful_downloads(resumes).withColumn("file_size", size)


def _filter_successful_downloads(resumes: DataFrame) -> DataFrame:
    return resumes.filter((F.col("status_code") == HTTP_OK) & is_filled("resume_url"))


def first_downloads(resumes: DataFrame, requested_urls: DataFrame) -> DataFrame:
    """Return `fetch_id` and `content_type` of the first download of each requested `resume_url`.

    If `requested_urls` is large, the result may also include other URLs.
    """
    fetches = _filter_successful_downloads(resumes).select(
        "resume_url", "fetched_at", "fetch_id", "content_type"
    )
    earliest = first_per_key(fetches, ["resume_url"], ["fetched_at", "fetch_id"]).drop(
        "fetched_at"
    )
    return matching(earliest, requested_urls, ["resume_url"], exactly=False)


def with_first_download(applications: DataFrame, resumes: DataFrame) -> DataFrame:
    """Add `fetch_id` and `content_type` of each `resume_url`'s first download, or nulls."""
    return skew_join(
        applications, first_downloads(resumes, applications), ["resume_url"], "left"
    )


def with_file_names(applications: DataFrame, candidate_name: Column) -> DataFrame:
    """Add a sanitized `file_name` and a `resume_attachment` path to rows that have a download.

    The path includes the event id to avoid collisions between candidates with the same name. Long
    names are truncated in the path to stay within file system limits.
    """
    safe_name = F.regexp_replace(
        fill_null(candidate_name, "candidate"), r"[^\p{L}\p{N} _-]", ""
    )
    is_word_file = F.col("content_type").contains("doc") & ~F.col(
        "content_type"
    ).contains("pdf")
    stem = F.rtrim(safe_name)
    suffix = text("_resume.", F.when(is_word_file, "doc").otherwise("pdf"))
    truncated_stem = F.left(stem, F.lit(MAX_NAME_CHARS_IN_PATH))
    file_cols = {
        "file_name": text(stem, suffix),
        "resume_attachment": text(
            "/private/resumes/", F.col("event_id"), "/", truncated_stem, suffix
        ),
    }
    has_download = F.col("fetch_id").isNotNull()
    return applications.withColumns(
        {name: F.when(has_download, value) for name, value in file_cols.items()}
    )


def resume_files(applications: DataFrame, resumes: DataFrame) -> DataFrame:
    """Return each attachment with its content, joined last so it is shuffled at most once."""
    attachments = applications.select(
        "event_id", "fetch_id", "file_name", "resume_attachment"
    )
    # Fetch ids increase over time, so a range filter lets the scan skip nearly all older files.
    min_id, max_id = (
        attachments.agg(agg_func("fetch_id")).scalar() for agg_func in (F.min, F.max)
    )
    in_range = downloads(resumes).filter(F.col("fetch_id").between(min_id, max_id))
    contents = in_range.select("fetch_id", "file_size", "content")
    return skew_join(attachments, contents, ["fetch_id"])


def get_download_backlog(links: DataFrame, resumes: DataFrame) -> DataFrame:
    """Return requested resume URLs with no successful download, along with their attempt stats."""
    requested_urls = links.groupBy("resume_url").agg(
        F.count("*").alias("applications"), F.min("received_at").alias("waiting_since")
    )
    attempt_stats = resumes.groupBy("resume_url").agg(
        F.count("*").alias("attempts"),
        F.count_if(F.col("status_code") == HTTP_OK).alias("successes"),
        F.max(F.struct("fetched_at", "fetch_id", "status_code")).alias("last"),
    )
    return (
        requested_urls.join(attempt_stats, "resume_url", "left")
        .filter(fill_null("successes", 0) == 0)
        .select(
            *requested_urls.columns,
            fill_null("attempts", 0).alias("attempts"),
            F.col("last.fetched_at").alias("last_attempt"),
            F.col("last.status_code").alias("last_status_code"),
        )
    )


def interval_join_downloads(links: DataFrame, fetches: DataFrame) -> DataFrame:
    """Join each resume link to every download of its URL in the following `JOIN_WINDOW_HOURS`.

    Timestamps are bucketed by that duration and the bucket is added to the join key. A link only
    matches downloads in its own bucket or the next, so a URL in use for months is spread across
    many tasks.
    """
    window_micros = JOIN_WINDOW_HOURS * MICROS_PER_HOUR

    def time_bucket(timestamp_col: str) -> Column:
        return F.floor(F.unix_micros(timestamp_col) / window_micros)

    link_buckets = F.explode(
        F.array(time_bucket("received_at"), time_bucket("received_at") + 1)
    )
    joined = skew_join(
        links.withColumn("period", link_buckets),
        fetches.withColumn("period", time_bucket("fetched_at")),
        ["resume_url", "period"],
    )
    wait_micros = micros_between("received_at", "fetched_at")
    return joined.filter(wait_micros.between(0, window_micros)).select(
        "event_id",
        "fetch_id",
        "resume_url",
        "file_size",
        F.floor(wait_micros / 1_000_000).alias("wait_seconds"),
    )
