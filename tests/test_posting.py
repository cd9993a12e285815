"""Tests for posting jobs to the job board and maintaining the postings table."""

import json
from dataclasses import replace
from decimal import Decimal

import pytest

from hireloom.plans import feed
from hireloom.plans import posting as plans
from hireloom.queries import postings as queries
from hireloom.queries.common import EXAMPLE
from hireloom.sources.tables import create_local_df
from tests.support import at, collect_by_key, job, posting, records, response, rows

API_SETTINGS = replace(EXAMPLE, method="API")
EURO = {"lookup_name": "EUR", "kind": "currency", "symbol": "€"}


def salary(low, high, currency="EUR"):
    return {
        "lower_range": Decimal(low),
        "upper_range": Decimal(high),
        "currency": currency,
    }


def selection(spark, *job_ids):
    return create_local_df(spark, [(job_id,) for job_id in job_ids], "job_id string")


def listed(deployment):
    return rows(feed.feed_entries(deployment.warehouse.snapshot()), "referencenumber")


@pytest.fixture
def with_jobs(deployment):
    return deployment.deliver(
        lookups=[EURO],
        jobs=[
            job(
                "new",
                status="Closed",
                city="",
                country="Norland",
                **salary("17.25", "50000"),
            ),
            job("failed"),
            job("unflagged", post_to_board=False),
        ],
        postings=[posting("P1", "failed", "Error", error_message="HTTP 500: ")],
    )


def test_feed_posting_updates_feed_postings_and_jobs_idempotently(with_jobs):
    deployment = with_jobs
    existing_posting = records(deployment.warehouse.read("postings"))[0]
    assert rows(deployment.run(plans.post_jobs, EXAMPLE), "job_id") == [("new",)]
    assert deployment.run(plans.post_jobs, EXAMPLE).isEmpty()

    postings_by_job = {
        row["job_id"]: row for row in records(deployment.warehouse.read("postings"))
    }
    assert deployment.warehouse.read("postings").count() == 2
    assert existing_posting.items() <= postings_by_job["failed"].items()
    assert postings_by_job["new"]["location"] == "Norland"
    assert postings_by_job["new"]["salary_range"] == "€17.25 - €50000.0"
    assert listed(deployment) == [("new",)]
    assert deployment.rows("jobs", "job_id", "board_job_id") == [
        ("failed", None),
        ("new", "new"),
        ("unflagged", None),
    ]


def test_manual_posting_ignores_flag_but_skips_jobs_with_existing_postings(
    with_jobs, spark
):
    selected_df = selection(spark, "unflagged", "unflagged", "failed", "unknown")
    assert rows(with_jobs.run(plans.post_jobs, EXAMPLE, selected_df), "job_id") == [
        ("unflagged",)
    ]


def test_nothing_is_posted_when_auto_posting_is_disabled(with_jobs, spark):
    disabled_settings = replace(EXAMPLE, auto_posting=False)
    assert with_jobs.run(plans.post_jobs, disabled_settings).isEmpty()
    assert with_jobs.run(
        plans.post_jobs, disabled_settings, selection(spark, "new")
    ).isEmpty()
    assert with_jobs.rows("postings", "posting_id") == [("P1",)]
    assert listed(with_jobs) == []


@pytest.mark.parametrize(
    ("method", "error"),
    [
        ("THIRD_PARTY", "Third-party integration not implemented"),
        ("PIGEON", "Invalid integration method"),
    ],
)
def test_unsupported_methods_record_posting_errors(with_jobs, method, error):
    new_postings_df = with_jobs.run(plans.post_jobs, replace(EXAMPLE, method=method))
    assert rows(
        new_postings_df, "status", "error_message", "posted_date", "last_sync_date"
    ) == [("Error", error, None, EXAMPLE.as_of)]
    assert listed(with_jobs) == []


def test_api_posting_uses_first_success_or_last_failure(deployment):
    deployment.deliver(
        jobs=[job(job_id) for job_id in ("retried", "refused", "hollow", "silent")],
        api_responses=[
            response(1, "retried", status_code=503, body=None),
            response(3, "retried", "second"),
            response(2, "retried", "first"),
            response(4, "retried", status_code=None, received_at=at("2024-01-20")),
            response(
                5,
                "refused",
                "ignored",
                errors=[{"message": "too long"}, {"field": "x"}],
            ),
            response(6, "refused", status_code=429, received_at=at("2024-01-01")),
            response(7, "hollow", body='{"data": null}'),
        ],
    )
    new_postings_df = deployment.run(plans.post_jobs, API_SETTINGS)
    assert collect_by_key(
        new_postings_df, "job_id", "status", "board_job_id", "error_message"
    ) == {
        "retried": ("Posted", "first", None),
        "refused": ("Error", None, "too long; "),
        "hollow": ("Error", None, "Unknown error"),
        "silent": ("Draft", None, None),
    }
    assert deployment.run(plans.post_jobs, API_SETTINGS).isEmpty()
    assert deployment.rows("api_outbox", "job_id") == deployment.rows("jobs", "job_id")
    assert ("retried", "first") in deployment.rows("jobs", "job_id", "board_job_id")


def expected_request(row):
    mapped_types = ("Part-time", "Contract", "Temporary", "Internship")
    job_type = (
        row["employment_type"]
        if row["employment_type"] in mapped_types
        else "Full-time"
    )
    fields = {
        "title": row["job_title"],
        "description": row["description"] or "",
        "location": ", ".join(
            filter(None, (row["city"], row["state"], row["country"]))
        ),
        "employmentType": job_type.upper().replace("-", "_"),
        "applicationUrl": f"https://jobs.example.com/jobs/{row['job_id']}",
        "externalId": row["job_id"],
        "companyName": row["company"],
    }
    currency = "USD" if row["currency"] is None else row["currency"]
    pay = {"min": row["lower_range"], "max": row["upper_range"], "currency": currency}
    return fields | ({"salary": pay} if pay["min"] and pay["max"] else {})


@pytest.mark.parametrize("data", ["built", "sf0.01", "odd"])
def test_api_request_payloads_match_source_jobs(deployment, example_data, data):
    deployment.deliver(
        jobs=[
            job("bare"),
            job(
                "quoted",
                description='"\\\n\x00😀',
                city=" ",
                employment_type="part-time",
            ),
            job("tiny", **salary("0.000000001", "999999999999.999999999", None)),
            job("unpaid", employment_type="Internship", **salary("0", "10", "")),
            job("unflagged", post_to_board=False),
        ]
    )
    data_dir = deployment.source if data == "built" else example_data(data)
    flagged_jobs = [
        row for row in records(f"{data_dir}/jobs.parquet") if row["post_to_board"]
    ]
    requests = records(queries.build_api_requests(deployment.spark, data_dir))
    assert len(requests) == len(flagged_jobs)
    expected_by_job = {row["job_id"]: expected_request(row) for row in flagged_jobs}
    for request in requests:
        fields = expected_by_job.pop(request.pop("job_id"))
        assert json.loads(request.pop("body"), parse_float=Decimal) == {"input": fields}
        pay = fields.get("salary", {})
        expected = (fields["employmentType"], fields["location"])
        assert tuple(request.values()) == (
            *expected,
            *map(pay.get, ("min", "max", "currency")),
        )


def test_status_sync_updates_last_sync_date_only_for_selected_jobs(deployment, spark):
    later_sync = at("2024-02-02")
    deployment.deliver(
        postings=[
            posting("P1", "a", board_job_id=" ", last_sync_date=later_sync),
            posting("P2", "b", board_job_id="", last_sync_date=later_sync),
            posting("P3", "c", board_job_id="B3"),
        ]
    )
    rows_before = rows(deployment.warehouse.read("postings").drop("last_sync_date"))
    sync_results_df = deployment.run(
        plans.sync_statuses, EXAMPLE, selection(spark, "a", "b")
    )
    assert rows(sync_results_df, "posting_id", "success") == [
        ("P1", True),
        ("P2", False),
    ]
    expected_sync_dates = [("P1", EXAMPLE.as_of), ("P2", later_sync), ("P3", None)]
    assert (
        deployment.rows("postings", "posting_id", "last_sync_date")
        == expected_sync_dates
    )

    deployment.run(plans.sync_statuses, EXAMPLE)
    assert deployment.rows("postings", "posting_id", "last_sync_date")[2] == (
        "P3",
        EXAMPLE.as_of,
    )
    assert (
        rows(deployment.warehouse.read("postings").drop("last_sync_date"))
        == rows_before
    )


def test_enrichment_reports_orphaned_postings_without_deleting_them(deployment):
    deployment.deliver(
        lookups=[EURO, {"lookup_name": "XXX", "kind": "source", "symbol": "?"}],
        jobs=[job("a", company=None, **salary("9", "1.5", "XXX"))],
        postings=[
            posting("P1", "a", company="Old name"),
            posting("P2", "gone", company="Kept"),
        ],
    )
    for _ in range(2):
        assert rows(deployment.run(plans.enrich_postings, EXAMPLE), "posting_id") == [
            ("P1",)
        ]
    assert deployment.rows("postings", "posting_id", "company", "salary_range") == [
        ("P1", None, "9.0 - 1.5"),
        ("P2", "Kept", None),
    ]
    assert deployment.rows("posting_quarantine", "job_id", "reason") == [
        ("gone", "Job not found")
    ]


def test_backfill_uses_latest_board_id_and_is_idempotent(deployment):
    deployment.deliver(
        jobs=[job("a", board_job_id="stale"), job("b", board_job_id="")],
        postings=[
            posting("P1", "a", board_job_id="older", creation=at("2024-01-01")),
            posting(
                "P2", "a", "Removed", board_job_id="newer", creation=at("2024-01-02")
            ),
            posting("P3", "a", board_job_id="", creation=at("2024-01-03")),
        ],
    )
    rows_before = rows(deployment.warehouse.read("jobs").drop("board_job_id"))
    for changed in (True, False):
        jobs_df = deployment.run(plans.backfill_board_ids)
        assert collect_by_key(jobs_df, "job_id", "board_job_id", "changed") == {
            "a": ("newer", changed),
            "b": ("", False),
        }
    assert rows(deployment.warehouse.read("jobs").drop("board_job_id")) == rows_before
