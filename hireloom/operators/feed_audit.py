"""Audit fetched XML feeds: validate their structure, extract jobs and track changes."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.functions.markup import (
    parse_xml_document,
    strip_white_space,
    unwrap_cdata,
    remove_whitespace_and_control_chars,
)
from hireloom.functions.terms import FULL_TIME, HTTP_OK, is_live, job_location
from hireloom.functions.text import empty_to_null, is_filled, fill_null
from hireloom.operators.joins import lacking, matching, split_by_hash_filter, skew_join
from hireloom.operators.ranking import last_per_key
from hireloom.operators.sequences import max_preceding, with_running_aggregates
from hireloom.sources.feed_files import (
    ENTRY_FIELDS,
    HEADER_FIELDS,
    REQUIRED_FIELDS,
    ROOT,
)
from hireloom.sources.scratch import materialize
from hireloom.sources.tables import repartition_across_cores

PARSED = "parsed"
MALFORMED = "malformed"
UNREACHABLE = "unreachable"
_FETCH_ORDER = ("fetched_at", "feed_id")


def parse_feeds(feeds: DataFrame, fields: Sequence[str] = ENTRY_FIELDS) -> DataFrame:
    """Add each fetch's `state` and, if it parses, a `document` with the requested job fields."""
    is_reachable = F.col("status_code").eqNullSafe(HTTP_OK)
    document = parse_xml_document(
        F.when(is_reachable, F.col("body")), HEADER_FIELDS, "job", fields
    )
    state = (
        F.when(~is_reachable, UNREACHABLE)
        .when(F.col("document").isNull(), MALFORMED)
        .otherwise(PARSED)
    )
    return (
        repartition_across_cores(feeds)
        .withColumn("document", document)
        .withColumn("state", state)
    )


def validate_feeds(feeds: DataFrame) -> DataFrame:
    """Return each fetch's state, size and job count, plus the columns added by `with_verdict`."""
    document = F.col("document")
    jobs = F.col("document.items")
    findings = F.struct(
        (document["root"] == ROOT).alias("root"),
        *(document[name].isNotNull().alias(name) for name in HEADER_FIELDS),
        *(F.forall(jobs[name], F.isnotnull).alias(name) for name in REQUIRED_FIELDS),
    )
    return with_verdict(
        parse_feeds(feeds, REQUIRED_FIELDS).select(
            "feed_id",
            "state",
            fill_null(F.octet_length("body"), 0).cast("bigint").alias("file_size"),
            fill_null(F.array_size(jobs), 0).cast("bigint").alias("jobs_count"),
            findings.alias("findings"),
        )
    )


def with_verdict(feeds: DataFrame) -> DataFrame:
    """Replace each feed's `findings` with a validation summary and a `checks` array of results.

    Every parsed feed is checked for its root element, header fields and at least one job. If it has
    jobs, each required field is also checked, and passes only if present in every job.
    """
    findings = F.col("findings")
    is_parsed = F.col("state") == PARSED
    has_jobs = F.col("jobs_count") > 0

    def build_check(name: str, applies: Column, passed: Column) -> Column:
        return F.when(
            applies, F.struct(F.lit(name).alias("check"), passed.alias("passed"))
        )

    checks = F.array(
        *(
            build_check(name, is_parsed, findings[name])
            for name in ("root", *HEADER_FIELDS)
        ),
        build_check("jobs", is_parsed, has_jobs),
        *(build_check(name, has_jobs, findings[name]) for name in REQUIRED_FIELDS),
    )
    failed_checks = F.filter("checks", lambda result: ~result["passed"])["check"]
    return feeds.withColumn("checks", F.array_compact(checks)).select(
        *feeds.drop("findings").columns,
        (F.size("checks") - F.size(failed_checks)).alias("checks_passed"),
        F.size("checks").alias("checks_total"),
        F.array_join(failed_checks, ",").alias("failed_checks"),
        (is_parsed & (F.size(failed_checks) == 0)).alias("success"),
        "checks",
    )


def explode_feed_jobs(parsed_feeds: DataFrame) -> DataFrame:
    """Return one row per job element with its `position`, converting empty text to null."""

    def clean_text(value: Column) -> Column:
        return empty_to_null(strip_white_space(unwrap_cdata(value)))

    fields = (
        "referencenumber",
        *(name for name in ENTRY_FIELDS if name != "referencenumber"),
    )
    job_elements = parsed_feeds.select(
        "feed_id",
        clean_text(F.col("document.publisher")).alias("publisher"),
        "document.items",
    ).select("feed_id", "publisher", F.posexplode("items").alias("index", "job"))
    return job_elements.select(
        "feed_id",
        (F.col("index") + 1).alias("position"),
        "publisher",
        *(clean_text(F.col("job")[name]).alias(name) for name in fields),
    )


def _parse_usable_feeds(feeds: DataFrame, *fields: str) -> DataFrame:
    reachable_feeds = feeds.filter(F.col("status_code") == HTTP_OK)
    return parse_feeds(reachable_feeds, fields).filter(F.col("state") == PARSED)


def _extract_job_ids(feeds: DataFrame) -> DataFrame:
    """Return the `job_ids` listed in each successfully parsed fetch."""
    reference_numbers = F.transform("document.items.referencenumber", strip_white_space)
    job_ids = F.filter(reference_numbers, is_filled).alias("job_ids")
    return _parse_usable_feeds(feeds, "referencenumber").select(
        "feed_url", *_FETCH_ORDER, job_ids
    )


def read_latest_usable_fetches(
    feeds: DataFrame, reader: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the output of `reader` for each URL's latest usable fetch.

    `reader` must drop fetches it cannot use. The latest successful fetch of each URL is read first,
    and earlier fetches are read only if that one is unusable.
    """
    reachable_feeds = feeds.filter(F.col("status_code") == HTTP_OK)
    fetches = reachable_feeds.select("feed_url", *_FETCH_ORDER)

    def read_selected(selected: DataFrame) -> DataFrame:
        selected = materialize(selected.select("feed_id"))
        candidates, _ = split_by_hash_filter(reachable_feeds, selected, ["feed_id"])
        return reader(matching(candidates, selected, ["feed_id"]))

    latest = last_per_key(fetches, ["feed_url"], _FETCH_ORDER)
    usable = materialize(read_selected(latest))
    fallbacks = lacking(lacking(fetches, usable, ["feed_url"]), latest, ["feed_id"])
    return usable.unionByName(
        last_per_key(read_selected(fallbacks), ["feed_url"], _FETCH_ORDER)
    )


def reconcile(feeds: DataFrame, postings: DataFrame) -> DataFrame:
    """Compare each URL's latest usable fetch with `postings` and assign a `verdict` per job.

    `ok` is listed and live, `missing` is live but not listed, `stale` is listed but no longer live,
    and `unknown` is listed but was never posted.
    """
    listed_jobs = (
        read_latest_usable_fetches(feeds, _extract_job_ids)
        .select("feed_id", F.explode("job_ids").alias("job_id"))
        .groupBy("job_id")
        .agg(
            F.count("*").alias("entries"),
            F.count_distinct("feed_id").alias("feed_count"),
        )
    )
    posted_jobs = postings.groupBy("job_id").agg(F.bool_or(is_live()).alias("live"))
    is_listed = F.col("entries").isNotNull()
    live = F.col("live")
    verdict = (
        F.when(~is_listed, "missing")
        .when(live, "ok")
        .when(~live, "stale")
        .otherwise("unknown")
    )
    counts = (fill_null(name, 0).alias(name) for name in ("entries", "feed_count"))
    joined = listed_jobs.join(posted_jobs, "job_id", "full").filter(is_listed | live)
    return joined.select("job_id", verdict.alias("verdict"), *counts)


def find_outdated_entries(feeds: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return entries in each URL's latest usable fetch that differ from the current job record.

    `outdated_fields` lists the fields that differ, ignoring whitespace and control characters.
    Values are compared by hash to avoid shuffling descriptions.
    """
    accepted_values = {
        "title": [F.col("job_title")],
        "company": [F.col("company")],
        "city": [F.col("city"), job_location()],
        "description": [F.col("description")],
        "jobtype": [F.col("employment_type"), fill_null("employment_type", FULL_TIME)],
    }

    def hash_text(value: Column) -> Column:
        return F.xxhash64(remove_whitespace_and_control_chars(value))

    def hash_entry(entry: Column, index: Column) -> Column:
        return F.struct(
            (index + 1).alias("position"),
            strip_white_space(entry["referencenumber"]).alias("job_id"),
            *(
                hash_text(unwrap_cdata(entry[name])).alias(name)
                for name in accepted_values
            ),
        )

    def read_entry_hashes(fetches: DataFrame) -> DataFrame:
        return _parse_usable_feeds(fetches, "referencenumber", *accepted_values).select(
            "feed_url",
            *_FETCH_ORDER,
            F.transform("document.items", hash_entry).alias("entries"),
        )

    latest = read_latest_usable_fetches(feeds, read_entry_hashes)
    hashes = (
        F.array(*map(hash_text, accepted_values[name])).alias(name)
        for name in accepted_values
    )
    job_hashes = jobs.select("job_id", F.struct(*hashes).alias("accepted"))
    outdated_fields = (
        F.when(~F.array_contains(F.col("accepted")[name], F.col(name)), name)
        for name in accepted_values
    )
    return (
        skew_join(
            latest.select("feed_url", "feed_id", F.inline("entries")),
            job_hashes,
            ["job_id"],
        )
        .withColumn("outdated_fields", F.concat_ws(",", *outdated_fields))
        .filter(is_filled("outdated_fields"))
        .select("feed_url", "feed_id", "position", "job_id", "outdated_fields")
    )


def diff_consecutive_fetches(feeds: DataFrame) -> DataFrame:
    """Return the jobs `added` or `removed` between consecutive usable fetches of each URL."""
    fetches = materialize(_extract_job_ids(feeds))
    with_previous_id = with_running_aggregates(
        fetches,
        ["feed_url"],
        _FETCH_ORDER,
        before=max_preceding(F.struct(*_FETCH_ORDER)),
    ).withColumn("previous_feed_id", F.col("before.feed_id"))
    previous_fetches = fetches.select(
        F.col("feed_id").alias("previous_feed_id"),
        F.col("job_ids").alias("previous_ids"),
    )
    differences = F.create_map(
        F.lit("added"),
        F.array_except("job_ids", "previous_ids"),
        F.lit("removed"),
        F.array_except("previous_ids", "job_ids"),
    )
    fetch_columns = ("feed_url", "previous_feed_id")
    return (
        with_previous_id.join(previous_fetches, "previous_feed_id")
        .select(
            "feed_id", *fetch_columns, F.explode(differences).alias("change", "job_ids")
        )
        .select(
            "feed_id", F.explode("job_ids").alias("job_id"), *fetch_columns, "change"
        )
    )
