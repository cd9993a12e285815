"""Tests for retention, access requests and pseudonymization. All PII and keys are synthetic."""

import hmac
from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest

from hireloom.operators.applicant_care import PII_COLUMNS
from hireloom.plans import applicants, intake, privacy
from hireloom.plans.maintenance import list_superseded
from hireloom.queries.common import EXAMPLE
from hireloom.sources import files
from hireloom.sources.tables import create_local_df
from hireloom.streaming import applications
from tests.support import (
    applicant,
    at,
    collect_by_key,
    event,
    fetch,
    job,
    local_path,
    rows,
)


def test_pii_expires_based_on_candidates_latest_application(deployment):
    def make_applicant(name, email, timestamp):
        pii_fields = dict.fromkeys(PII_COLUMNS, f"{name}'s") | {"email": email}
        return applicant(
            name, "J1", creation=at(timestamp), source="Website", **pii_fields
        )

    deployment.deliver(
        applicants=[
            make_applicant("gone", "gone@mail.example", "2023-12-01 23:59:59.999999"),
            make_applicant("back then", "Back@mail.example", "2023-01-01"),
            make_applicant("back now", "back@mail.example ", "2023-12-02"),
            make_applicant("blank then", "", "2023-01-01"),
            make_applicant("blank now", "", "2024-01-30"),
        ]
    )
    reporting_columns = ("applicant_id", "job_id", "source", "creation")
    before_df = deployment.warehouse.read("applicants")
    for _ in range(2):
        result_df = deployment.run(privacy.expire_personal_data, EXAMPLE)
    null_pii = (None,) * len(PII_COLUMNS)
    expired = collect_by_key(result_df.filter("expired"), "applicant_id", *PII_COLUMNS)
    assert expired == {"gone": null_pii, "blank then": null_pii}
    assert deployment.warehouse.read("applicants").columns == before_df.columns
    assert deployment.rows("applicants", *reporting_columns) == rows(
        before_df, *reporting_columns
    )
    assert deployment.rows("resumes_to_erase", "path") == [
        ("blank then's",),
        ("gone's",),
    ]

    seven_day_df = deployment.run(
        privacy.expire_personal_data, replace(EXAMPLE, retention_days=7)
    )
    assert rows(seven_day_df.filter("NOT expired"), "applicant_id") == [("blank now",)]


def read_raw_tables(deployment):
    """Return each table's current Parquet contents as a string, including undeclared columns."""
    snapshot = deployment.warehouse.snapshot()
    return {
        name: str(
            [
                pq.ParquetFile(local_path(path)).read().to_pylist()
                for path in files.list_input_files(snapshot.read(name))
            ]
        )
        for name in snapshot.version().tables
    }


def test_expiry_removes_pii_from_current_files_of_all_tables(deployment):
    def make_application(event_id, name, timestamp):
        fields = dict.fromkeys(
            ("candidate_name", "candidate_email", "resume_url"), name
        )
        return event(event_id, {"external_id": "J1"} | fields, received_at=timestamp)

    candidates = {1: ("gone", at("2023-01-01")), 2: ("here", at("2024-01-01"))}
    for i, (name, timestamp) in candidates.items():
        attrs = {"email": name, "creation": timestamp}
        deployment.deliver(
            application_events=[
                make_application(i + offset, name, timestamp) for offset in (0, 10)
            ],
            applicants=[
                applicant(f"{i}{n}", "J2", resume_attachment=name + n, **attrs)
                for n in "ab"
            ],
        )
    deployment.deliver(jobs=[job("J1")])
    applications.take_in_applications(deployment.warehouse, EXAMPLE).awaitTermination()
    deployment.deliver(
        resumes=[
            fetch(n, name, fetched_at=timestamp, content=name.encode())
            for n, (name, timestamp) in candidates.items()
        ]
    )
    applications.attach_resumes(deployment.warehouse).awaitTermination()
    pii_copy_plans = (
        intake.catalog_resumes,
        intake.decode_applications,
        applicants.store_by_day,
    )
    for plan in (
        *pii_copy_plans,
        privacy.locate_candidate_data,
        applicants.remove_duplicates,
    ):
        deployment.run(plan)
    assert (
        sum("gone" in content for content in read_raw_tables(deployment).values()) == 12
    )

    deployment.run(privacy.expire_personal_data, EXAMPLE)
    contents = read_raw_tables(deployment)
    assert [name for name in contents if "gone" in contents[name]] == [
        "resumes_to_erase"
    ]
    assert sum("here" in content for content in contents.values()) == 12
    assert deployment.rows("resumes_to_erase", "path") == [
        ("/private/resumes/1/gone_resume.pdf",),
        ("/private/resumes/11/gone_resume.pdf",),
        ("gonea",),
        ("goneb",),
    ]

    # The raw log still contains the candidate's PII, but rerunning jobs must not restore it.
    for plan in pii_copy_plans:
        deployment.run(plan)
    deployment.run(intake.notify_hr, EXAMPLE)
    assert (
        sum("gone" in content for content in read_raw_tables(deployment).values()) == 1
    )
    assert len(deployment.rows("notification_outbox")) == 2

    # For an access request, both locate and export still find the candidate in the raw log.
    located_df = deployment.run(privacy.locate_candidate_data).filter(
        "candidate = 'gone'"
    )
    requests_df = create_local_df(deployment.spark, [("gone",)], "email string")
    assert rows(located_df) == rows(
        deployment.run(privacy.export_candidate_data, requests_df)
    )
    assert rows(located_df, "record_id") == [("1",), ("1",), ("11",)]


def test_erasure_covers_raw_logs_and_derived_tables_and_is_idempotent(
    deployment, spark
):
    def make_application(event_id, name, url):
        fields = {"candidate_name": name, "candidate_email": name, "resume_url": url}
        return event(event_id, {"external_id": "J1"} | fields)

    events = [make_application(1, "gone", "cv"), make_application(2, "agency", "cv")]
    deployment.deliver(
        jobs=[job("J1")],
        applicants=[
            applicant(name, "J2", email="Gone ", notes="gone") for name in "ab"
        ],
        application_events=[*events, *events, make_application(3, "here", "own cv")],
        resumes=[fetch(1, "cv", content=b"gone"), fetch(2, "own cv", content=b"here")],
    )
    applications.take_in_applications(deployment.warehouse, EXAMPLE).awaitTermination()
    for plan in (applicants.store_by_day, applicants.remove_duplicates):
        deployment.run(plan)
    deployment.deliver(application_events=[make_application(4, "gone", None)])

    emails_df = create_local_df(
        spark, [(" GONE",), ("nobody",), ("",), (None,)], "email string"
    )
    counts = [
        deployment.run(privacy.erase_candidate_data, EXAMPLE, emails_df).count()
        for _ in "12"
    ]
    applications.take_in_applications(deployment.warehouse, EXAMPLE).awaitTermination()
    contents = read_raw_tables(deployment)
    assert [name for name in contents if "gone" in contents[name].lower()] == [
        "resumes_to_erase"
    ]
    assert counts == [5, 0] and deployment.rows(
        "erasure_receipts", "table_name", "records"
    ) == [
        ("applicants", 2),
        ("application_events", 2),
        ("resumes", 1),
    ]
    assert deployment.rows("resumes_to_erase", "path") == [
        ("/private/resumes/1/gone_resume.pdf",),
        ("/private/resumes/2/agency_resume.pdf",),
    ]
    assert deployment.rows("applicants", "email") == [
        ("agency",),
        ("here",),
        (None,),
        (None,),
    ]
    assert deployment.rows("resumes", "fetch_id") == [(2,)]
    assert len(deployment.rows("application_events")) == 6

    superseded_paths = [
        local_path(path) for _, path in rows(list_superseded(deployment.warehouse))
    ]
    tables_with_pii = [
        path.parents[1].name
        for path in local_path(deployment.warehouse.root).rglob("*.parquet")
        if not any(map(path.is_relative_to, superseded_paths))
        and "gone" in str(pq.ParquetFile(path).read().to_pylist()).lower()
    ]
    assert set(tables_with_pii) == {"resumes_to_erase"}


def test_export_contains_each_record_of_requested_candidates_once(deployment, spark):
    nested_body = {
        "applicant_email": "bo@x",
        "candidate": {"email": " BO@x", "resume_url": "cv"},
    }
    deployment.deliver(
        applicants=[
            applicant("A1", email="Bo@x ", notes="Hi"),
            applicant("A2", email="cy@x"),
        ],
        application_events=[
            *[event(1, nested_body, signature=None)] * 2,
            event(2, {"candidate_email": "cy@x", "resume_url": "cv"}),
            event(3, {"candidate_email": 7, "resume_url": "other"}),
        ],
        resumes=[
            fetch(1, "cv", content=b"pdf"),
            fetch(2, "cv", status_code=404),
            fetch(3, "other"),
        ],
    )
    requests_df = create_local_df(
        spark, [("BO@X",), ("bo@x",), ("7",), (None,)], "email string"
    )
    assert deployment.run(privacy.export_candidate_data, requests_df).count() == 4
    assert deployment.rows("candidate_export/applicants", "candidate", "notes") == [
        ("bo@x", "Hi")
    ]
    assert deployment.rows("candidate_export/application_events", "event_id") == [(1,)]
    assert deployment.rows("candidate_export/resumes", "fetch_id", "content") == [
        (1, b"pdf"),
        (2, None),
    ]


def test_pseudonymized_export_requires_key_and_suppresses_small_groups(deployment):
    emails_by_source = {"Web": ["a@x", " A@x", None], None: ["a@x", "b@x"]}
    deployment.deliver(
        jobs=[job("J1", company="Ours")],
        applicants=[
            applicant(f"{source}{n}", "J1", email=email, source=source)
            for source in emails_by_source
            for n, email in enumerate(emails_by_source[source])
        ],
    )
    with pytest.raises(ValueError, match="export_key"):
        deployment.run(privacy.export_pseudonymized, replace(EXAMPLE, export_key=None))

    def pseudonymize(text):
        return hmac.new(b"key", text.encode(), "sha256").hexdigest()

    settings = replace(EXAMPLE, export_key="key", smallest_group=2)
    export_df = deployment.run(privacy.export_pseudonymized, settings)
    assert collect_by_key(
        export_df, "application", "candidate", "company", "week_start", "suppressed"
    ) == {
        pseudonymize("Web0"): (pseudonymize("a@x"), None, None, True),
        pseudonymize("Web1"): (pseudonymize("a@x"), None, None, True),
        pseudonymize("Web2"): (None, None, None, True),
        pseudonymize("None0"): (pseudonymize("a@x"), "Ours", date(2024, 1, 15), False),
        pseudonymize("None1"): (pseudonymize("b@x"), "Ours", date(2024, 1, 15), False),
    }
