"""Hand-computed tests for replays, resume files, launches and takedowns. All data is synthetic."""

import hashlib
import json
from dataclasses import replace
from datetime import date

import pytest

from hireloom.plans import campaigns, feed, intake, resume_folder
from hireloom.plans.posting import expire_closed_postings, settle_postings
from hireloom.queries.common import EXAMPLE
from hireloom.sources.tables import create_local_df
from tests.support import (
    applicant,
    at,
    collect_by_key,
    campaign,
    event,
    fetch,
    make_df,
    job,
    posting,
    response,
    rows,
    sign,
)


def listed(deployment):
    return collect_by_key(
        feed.feed_entries(deployment.warehouse.snapshot()), "referencenumber", "title"
    )


def test_replay_recovers_events_with_rotated_secrets_nested_bodies_or_late_jobs_once(
    deployment,
):
    def make_signed_event(secret, event_id, email):
        body = json.dumps({"external_id": "J1", "candidate_email": email}).encode()
        return event(event_id, body, signature=sign(body, secret))

    nested_body = {
        "job": {"id": "B1"},
        "candidate_name": None,
        "candidate_phone": "top",
        "candidate": {
            "name": "Bo",
            "email": "bo@x",
            "phone": "nested",
            "resume_url": "cv",
        },
        "application": {"date": "2024-01-02", "screening_answers": [{"answer": "Yes"}]},
    }
    deployment.deliver(
        jobs=[job("J1")],
        postings=[posting("P1", "J1", board_job_id="B1")],
        resumes=[fetch(1, "cv", content=b"pdf")],
        application_events=[
            make_signed_event("older", 1, "ann@x"),
            make_signed_event("old", 2, "ANN@x"),
            make_signed_event("old", 3, "cy@x"),
            make_signed_event(EXAMPLE.webhook_secret, 4, "cy@x"),
            make_signed_event("forged", 5, "di@x"),
            event(6, nested_body),
            event(7, {"external_id": "J2", "job": "B1", "candidate": ["no object"]}),
            event(8, b"{", signature=sign(b"{", "old")),
            event(9, b"{", endpoint="import"),
        ],
    )
    settings = replace(EXAMPLE, former_secrets=["old", "older"])
    deployment.run(intake.take_in_applications, settings)
    deployment.run(intake.import_applications, settings)
    deployment.deliver(jobs=[job("J2")])
    for expected_ids in ([(1,), (6,), (7,)], []):
        replay_result = deployment.run(intake.replay_rejected_events, settings)
        assert rows(replay_result.applicants, "event_id") == expected_ids

    quarantine_df = deployment.warehouse.read("event_quarantine").dropna(subset="body")
    assert collect_by_key(quarantine_df, "event_id", "reason") == {
        **{2: "duplicate", 3: "duplicate", 5: "bad_signature"},
        **{8: "malformed", 9: "malformed"},
    }
    columns = (
        "applicant_name",
        "phone",
        "application_date",
        "resume_attachment",
        "cover_letter",
    )
    applicants_by_email = collect_by_key(
        deployment.warehouse.read("applicants"), "email", *columns
    )
    assert applicants_by_email.keys() == {"ann@x", "bo@x", "cy@x", None}
    assert applicants_by_email["bo@x"] == (
        *("Bo", "top", date(2024, 1, 2), "/private/resumes/6/Bo_resume.pdf"),
        "Screening Questions & Answers:\n\nQ1: Question 1\nA1: Yes\n\n",
    )
    assert len(deployment.rows("notification_outbox")) == 4
    assert "older" not in repr(settings)


def test_each_attached_resume_is_written_to_one_complete_private_file(
    deployment, spark
):
    def make_application(event_id, name, url):
        fields = {"candidate_email": f"{event_id % 10}@x", "candidate_name": name}
        return event(event_id, {"external_id": "J1", "resume_url": url} | fields)

    def store(tx):
        listing_df = create_local_df(spark, attempts, resume_folder.LISTING_SCHEMA)
        return resume_folder.store_resume_files(
            tx, EXAMPLE, str(downloads), listing_df, str(site)
        )

    def read_site_files():
        file_paths = (path for path in site.rglob("*") if path.is_file())
        return {f"/{path.relative_to(site)}": path.read_bytes() for path in file_paths}

    downloads = deployment.folder / "downloads"
    site = deployment.folder / "site"
    downloads.mkdir()
    for name, content in {
        "a": b"\0pdf",
        "empty": b"",
        "unused": b"x",
        "../secret": b"x",
    }.items():
        (downloads / name).write_bytes(content)
    file_names = ["a", "empty", "unused", "../secret", "late"]
    attempts = [
        (n, name, at("2024-01-15"), 200, None, name)
        for n, name in enumerate(file_names)
    ]
    deployment.deliver(
        jobs=[job("J1")],
        application_events=[
            *(make_application(n, "../Ann", "a") for n in (1, 2)),
            make_application(3, "𠮷" * 300, "empty"),
            make_application(4, "Di", "../secret"),
            make_application(5, "Ed", "late"),
            make_application(11, "Ann again", "unused"),
        ],
    )
    with pytest.raises(InterruptedError), deployment.warehouse.transaction() as tx:
        store(tx)
        raise InterruptedError
    stored = collect_by_key(
        deployment.run(store), "event_id", "file_name", "file_size", "sha256"
    )
    assert (
        stored[1]
        == stored[2]
        == ("Ann_resume.pdf", 4, hashlib.sha256(b"\0pdf").hexdigest())
    )
    assert stored.keys() == {1, 2, 3}

    (downloads / "late").write_bytes(b"doc")
    assert rows(deployment.run(store), "event_id") == [(5,)]
    assert read_site_files() == {
        "/private/resumes/1/Ann_resume.pdf": b"\0pdf",
        "/private/resumes/2/Ann_resume.pdf": b"\0pdf",
        f"/private/resumes/3/{'𠮷' * 60}_resume.pdf": b"",
        "/private/resumes/5/Ed_resume.pdf": b"doc",
    }
    attachment_paths = [
        path for (path,) in deployment.rows("applicants", "resume_attachment")
    ]
    assert attachment_paths == [*sorted(read_site_files()), None]


def test_campaign_launch_posts_only_its_two_variants(deployment):
    deployment.deliver(
        jobs=[job("base", post_to_board=False), job("waiting"), job("live")],
        postings=[posting("P1", "live")],
        campaigns=[campaign("held back"), campaign("invalid", traffic_split=0)],
    ).run(feed.rebuild_feed, EXAMPLE)
    assert deployment.run(
        campaigns.launch_campaigns, replace(EXAMPLE, auto_posting=False)
    ).count()
    deployment.deliver(
        campaigns=[campaign("test", variant_a_title="One", variant_b_title="Two")]
    )
    assert [
        deployment.run(campaigns.launch_campaigns, EXAMPLE).count() for _ in "12"
    ] == [2, 0]
    assert sorted(listed(deployment).values()) == ["One", "Title of live", "Two"]
    assert deployment.rows("postings", "status") == [("Posted",)] * 3
    assert deployment.rows("campaign_quarantine", "campaign_id") == [("invalid",)]


def test_unflagged_clone_stays_unposted_when_source_is_flagged_later(deployment, spark):
    def roll_out_variant_a(name):
        variant_jobs = {"variant_a_job": f"{name} a", "variant_b_job": f"{name} b"}
        date_field = {"application_date": date(2024, 1, 10)}
        deployment.deliver(
            jobs=[
                job(job_id, post_to_board=name == "flagged")
                for job_id in variant_jobs.values()
            ],
            campaigns=[campaign(name, "Completed", **variant_jobs)],
            applicants=[
                applicant(f"{name}{n}", f"{name} a", **date_field) for n in range(5)
            ],
        ).run(campaigns.roll_out_winners, EXAMPLE)

    roll_out_variant_a("unflagged")
    flagged_df = make_df(spark, "jobs", [job("unflagged a")])
    deployment.run(lambda tx: tx.upsert("jobs", flagged_df, ["job_id"]))
    roll_out_variant_a("flagged")
    assert list(listed(deployment).values()) == ["Title of flagged a (Optimized)"]
    assert deployment.rows("postings", "status") == [("Posted",)]
    assert deployment.rows("winner_clones", "flagged", "wins") == [
        (False, True),
        (True, True),
    ]


def test_postings_of_closed_and_deleted_jobs_expire_once_and_stay_expired(
    deployment, spark
):
    def make_api_posting(posting_id, job_id, board_id, status="Posted"):
        return posting(
            posting_id, job_id, status, integration_method="API", board_job_id=board_id
        )

    def apply_success_response(response_id):
        api_response = response(response_id, "closed", "B1")
        deployment.run(settle_postings, make_df(spark, "api_responses", [api_response]))

    deployment.deliver(
        jobs=[job("closed", status="Closed"), job("on hold", status="On Hold")],
        postings=[
            make_api_posting("own ad", "closed", None, "Draft"),
            make_api_posting("shared ad", "deleted", "B2", "Active"),
            make_api_posting("stays", "on hold", "B2"),
            posting(
                "in feed",
                "closed",
                integration_method="XML_FEED",
                board_job_id="closed",
            ),
            make_api_posting("failed", "deleted", "B3", "Error"),
        ],
    )
    apply_success_response(1)
    expired = collect_by_key(
        deployment.run(expire_closed_postings, EXAMPLE), "posting_id", "reason"
    )
    assert expired == {
        "own ad": "job_closed",
        "in feed": "job_closed",
        "shared ad": "job_deleted",
    }
    postings_before = deployment.rows("postings")

    apply_success_response(2)
    assert deployment.run(expire_closed_postings, EXAMPLE).isEmpty()
    assert deployment.rows("postings") == postings_before
    assert deployment.rows("takedown_outbox", "posting_id", "board_job_id") == [
        ("own ad", "B1")
    ]
    assert list(listed(deployment)) == ["on hold"]
