"""Tests for upserting change events and CSV records into the jobs table and building status history."""

import csv
from decimal import Decimal

from hireloom.plans import vacancies
from hireloom.queries import vacancies as queries
from hireloom.queries.common import EXAMPLE
from hireloom.sources.schemas import SAVED_JOB_FIELDS
from tests.support import (
    MID_JANUARY,
    applicant,
    at,
    collect_by_key,
    make_campaign_save,
    job,
    make_job_save,
    rows,
)


def test_merge_applies_only_newer_changes_and_is_idempotent(deployment):
    existing_fields = {
        "modified": at("2024-01-10"),
        "city": "Norby",
        "board_job_id": "B",
        "variant": "V",
    }
    deployment.deliver(
        jobs=[job(job_id, **existing_fields) for job_id in ("newer", "same", "hollow")],
        record_changes=[
            *[make_job_save(1, "newer", "2024-01-12")] * 2,
            make_job_save(2, "newer", "2024-01-12", status=None),
            make_job_save(3, "newer", "2024-01-11"),
            make_job_save(4, "same", "2024-01-10"),
            make_job_save(5, "hollow", "2024-01-20") | {"job": None},
            make_job_save(6, "added", "2023-01-01", origin="import"),
            make_campaign_save(7, "same", "2024-01-20", "Active"),
        ],
    )
    job_columns = deployment.warehouse.read("jobs").columns
    first_run_df, second_run_df = (
        deployment.run(vacancies.merge_job_changes) for _ in range(2)
    )
    checked_columns = (
        "action",
        "job_title",
        "status",
        "city",
        "board_job_id",
        "variant",
    )
    assert collect_by_key(first_run_df, "job_id", *checked_columns) == {
        "newer": ("updated", "Save 2", None, None, "B", "V"),
        "same": ("kept", "Title of same", "Open", "Norby", "B", "V"),
        "hollow": ("kept", "Title of hollow", "Open", "Norby", "B", "V"),
        "added": ("inserted", "Save 6", "Open", None, None, None),
    }
    assert rows(second_run_df, "action") == [("kept",)] * 4
    assert deployment.rows("jobs") == rows(first_run_df, *job_columns)


def test_highest_change_id_breaks_timestamp_ties_across_runs(deployment):
    for change_id in (2, 3, 1):
        deployment.deliver(record_changes=[make_job_save(change_id, "a", "2024-01-12")])
        deployment.run(vacancies.merge_job_changes)
    assert deployment.rows("jobs", "job_title") == [("Save 3",)]


def test_csv_import_upserts_valid_records_without_posting(deployment):
    deployment.deliver(jobs=[job("old", board_job_id="B1"), job("untouched")])
    valid_fields = {"status": "Open", "job_title": "Cook", "post_to_board": "true"}
    description = ' Say "hi",\r\nthen \\ wait '
    records = [
        valid_fields | {"change_id": 1, "job_id": "old", "job_title": "Early"},
        valid_fields
        | {
            "change_id": 2,
            "job_id": "old",
            "description": description,
            "lower_range": "17.25",
        },
        valid_fields | {"change_id": 3, "job_id": "old", "status": "open"},
        *[
            valid_fields
            | {"change_id": 4, "job_id": "new", "creation": "2024-01-02T03:04:05Z"}
        ]
        * 2,
        valid_fields | {"change_id": 5, "job_id": "new", "job_title": ""},
        valid_fields | {"change_id": 6, "job_id": "new", "lower_range": "plenty"},
        valid_fields | {"change_id": 7},
        valid_fields | {"change_id": 8, "job_id": "new", "creation": "yesterday"},
    ]
    path = deployment.folder / "jobs.csv"
    with path.open("w", newline="") as file:
        writer = csv.DictWriter(
            file, ["change_id", "job_id", "status", *SAVED_JOB_FIELDS]
        )
        writer.writeheader()
        writer.writerows(records)

    outcomes_df = deployment.run(vacancies.import_jobs_csv, EXAMPLE, str(path))
    assert dict(rows(outcomes_df, "change_id", "outcome")) == {
        **{1: "superseded", 2: "updated", 4: "inserted"},
        **dict.fromkeys([3, 5, 6, 7, 8], "rejected"),
    }
    deployment.run(vacancies.import_jobs_csv, EXAMPLE, str(path))
    checked_columns = (
        "job_id",
        "job_title",
        "description",
        "lower_range",
        "board_job_id",
    )
    assert deployment.rows("jobs", *checked_columns) == [
        ("new", "Cook", None, None, None),
        ("old", "Cook", description, Decimal("17.25"), "B1"),
        ("untouched", "Title of untouched", None, None, None),
    ]
    creation_times = deployment.rows("jobs", "job_id", "creation")
    assert creation_times[:2] == [
        ("new", at("2024-01-02 03:04:05")),
        ("old", MID_JANUARY),
    ]
    assert deployment.rows("job_import_quarantine", "change_id", "reason") == [
        (3, "Status is unknown"),
        (5, "Job title is missing"),
        (6, "Record doesn't fit the columns"),
        (7, "Id is missing"),
        (8, "Record doesn't fit the columns"),
    ]
    assert deployment.rows("postings") == []


SAVES = [
    make_job_save(1, "a", "2024-01-01"),
    make_job_save(2, "a", "2024-01-02"),
    make_job_save(3, "a", "2024-01-05", "On Hold"),
    *[make_job_save(4, "a", "2024-01-05", "Closed")] * 2,
    make_job_save(5, "a", "2024-01-07", None) | {"job": None},
    make_job_save(6, "a", "2024-01-03", post_to_board=False),
    make_job_save(7, "b", "2024-01-01", None) | {"job": None},
]


def test_status_history_orders_late_changes_by_event_time(deployment):
    deployment.deliver(record_changes=SAVES).run(vacancies.build_status_history)
    assert deployment.rows("job_status_history") == [
        ("a", 1, "Open", True, at("2024-01-01"), at("2024-01-03")),
        ("a", 2, "Open", False, at("2024-01-03"), at("2024-01-05")),
        ("a", 3, "Closed", True, at("2024-01-05"), at("2024-01-07")),
        ("a", 4, None, None, at("2024-01-07"), None),
        ("b", 1, None, None, at("2024-01-01"), None),
    ]


def test_applications_join_job_status_as_of_application_time(deployment):
    timestamps = [
        "2023-12-31",
        "2024-01-04 23:59:59.999999",
        "2024-01-05",
        "2024-01-06",
        "2024-01-08",
    ]
    applicants = [
        applicant(timestamp, "a", creation=at(timestamp)) for timestamp in timestamps
    ]
    deployment.deliver(
        record_changes=SAVES, applicants=[*applicants, applicant("without a job")]
    )
    assert rows(deployment.query(queries.applications_by_job_state)) == [
        ("a", "Closed", 2, 0, at("2024-01-06")),
        ("a", "Open", 1, 0, at(timestamps[1])),
        ("a", "Unknown", 2, 0, at("2024-01-08")),
    ]
