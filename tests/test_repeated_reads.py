"""Test that batches are not scanned redundantly and that results do not depend on batch size.

All candidate and application data in these tests is synthetic.
"""

import pytest

from hireloom.operators.joins import prune_unless_large_batch, anti_join_history
from hireloom.plans import daily_run, feed, intake, posting, vacancies
from hireloom.queries.common import EXAMPLE
from hireloom.session import configured
from hireloom.sources.scratch import materialize
from hireloom.streaming import postings
from tests import support
from tests.support import applicant, event, fetch, job, make_job_save, measured, rows

BATCH_SIZE = 2_000
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(params=[{}, NO_BROADCAST_CONF], ids=["small", "large"])
def any_size(spark, request):
    with configured(spark, request.param):
        yield


def test_change_log_is_read_once(deployment, spark):
    changes = [make_job_save(n, f"J{n % 5}", "2024-01-20") for n in range(BATCH_SIZE)]
    deployment.deliver(jobs=[job("J0")], record_changes=changes)
    with measured(spark) as metrics:
        assert deployment.run(vacancies.merge_new_saves).count() == 5
    assert BATCH_SIZE <= metrics["read"] < 1.1 * BATCH_SIZE


def test_large_batch_anti_joins_history_in_one_pass(spark):
    batch_df, history_df = (
        materialize(spark.range(size).selectExpr("string(id) AS key"))
        for size in (BATCH_SIZE, 10)
    )
    with configured(spark, NO_BROADCAST_CONF), measured(spark) as metrics:
        assert (
            anti_join_history(batch_df, history_df, ["key"]).count() == BATCH_SIZE - 10
        )
    assert metrics["read"] == BATCH_SIZE + 10


def test_ingestion_does_not_rescan_batch_for_keys_too_large_to_broadcast(
    deployment, spark
):
    body = {"job_id": "B1", "external_id": "J1", "resume_url": "cv"}
    deployment.deliver(
        jobs=[job("J1")],
        postings=[support.posting("P1", "J1", board_job_id="B1")],
        applicants=[applicant("A", "J1", email="0@mail.example")],
        resumes=[fetch(1, "cv")],
        application_events=[
            event(n, body | {"candidate_email": f"{n}@mail.example"})
            for n in range(BATCH_SIZE)
        ],
    )
    with configured(spark, NO_BROADCAST_CONF), measured(spark) as metrics:
        deployment.run(intake.take_in_applications, EXAMPLE)
    assert metrics["read"] < 16 * BATCH_SIZE


def test_daily_run_does_not_rescan_backlog_for_keys_and_resumes(deployment, spark):
    def make_application(event_id):
        body = {
            "job_id": "J1",
            "external_id": "J1",
            "candidate_email": f"{event_id}@mail.example",
        }
        return event(event_id, body | {"resume_url": "cv" if event_id < 10 else None})

    deployment.deliver(
        jobs=[job("J1")],
        resumes=[fetch(1, "cv")],
        application_events=map(make_application, range(BATCH_SIZE)),
    )
    with configured(spark, NO_BROADCAST_CONF), measured(spark) as metrics:
        stages_df = daily_run.run_day(deployment.warehouse, EXAMPLE)
    assert rows(stages_df, "position", "row_count") == [
        (1, 0),
        (2, 1),
        (3, BATCH_SIZE),
        (4, 1),
        (5, 1),
    ]
    assert len(deployment.rows("resume_files", "event_id")) == 10
    assert metrics["read"] < 13 * BATCH_SIZE


@pytest.mark.parametrize(
    ("history", "kept"),
    [(BATCH_SIZE + 10, BATCH_SIZE + 10), (20 * BATCH_SIZE, BATCH_SIZE)],
)
def test_large_batch_prunes_history_only_when_history_is_much_larger(
    spark, history, kept
):
    batch_df, history_df = (
        materialize(spark.range(0, size, 1, 1)) for size in (BATCH_SIZE, history)
    )
    with configured(spark, NO_BROADCAST_CONF):
        assert prune_unless_large_batch(history_df, batch_df, "id").count() == kept


def test_edge_case_changes_are_merged_and_posted_at_any_batch_size(
    deployment, any_size
):
    duplicate_job = job("twice", city="Oldtown", board_job_id="B1", campaign_id="C1")
    change = make_job_save(1, "twice", "2024-01-20")
    deployment.deliver(
        jobs=[
            duplicate_job,
            duplicate_job,
            job("late"),
            job("other"),
            job("no fields"),
            job(None),
        ],
        postings=[support.posting("P", job_id) for job_id in ("twice", "twice", None)],
        record_changes=[
            change,
            change,
            make_job_save(2, "late", "2024-01-01"),
            make_job_save(3, "no fields", "2024-01-20") | {"job": None},
            make_job_save(4, None, "2024-01-20", post_to_board=None),
            make_job_save(5, "", "2024-01-20", job_title=None),
        ],
    )
    assert rows(deployment.run(vacancies.merge_new_saves)) == [
        ("", "inserted"),
        *[("twice", "updated")] * 2,
        (None, "inserted"),
    ]
    job_rows = deployment.rows(
        "jobs", "job_id", "job_title", "city", "board_job_id", "campaign_id"
    )
    assert job_rows == [
        ("", None, None, None, None),
        ("late", "Title of late", None, None, None),
        ("no fields", "Title of no fields", None, None, None),
        ("other", "Title of other", None, None, None),
        *[("twice", "Save 1", None, "B1", "C1")] * 2,
        (None, "Save 4", None, None, None),
        (None, "Title of None", None, None, None),
    ]
    posted_ids = rows(deployment.run(posting.post_jobs, EXAMPLE), "job_id")
    assert posted_ids == [("",), ("late",), ("no fields",), ("other",), (None,)]


def test_edge_case_applications_have_same_outcomes_at_any_batch_size(
    deployment, any_size
):
    bodies = [
        {"job_id": "B1", "candidate_email": "ann@mail.example", "resume_url": "cv/a"},
        {
            "job_id": "",
            "external_id": "J3",
            "candidate_email": "",
            "resume_url": "cv/c",
        },
        {"job_id": "B1", "candidate_email": " ANN@mail.example", "resume_url": ""},
        {"job_id": "B3", "external_id": "J3"},
        {"candidate_email": "bo@mail.example"},
        None,
    ]
    id_pairs = [("J1", "B1"), ("J1", "B1"), ("J2", "B2"), ("J2", ""), ("J2", None)]
    deployment.deliver(
        jobs=map(job, ["J1", "J2", "J3", None]),
        postings=[
            support.posting("P", job_id, board_job_id=board_id)
            for job_id, board_id in id_pairs
        ],
        applicants=[applicant("A", "J3"), applicant("A", "J3"), applicant("B", "J2")],
        resumes=[
            fetch(n, url) for n, url in enumerate(["cv/a", "cv/a", "cv/b", "", None])
        ],
        application_events=[event(n, body) for n, body in enumerate(bodies)] * 2,
    )
    assert rows(deployment.run(intake.take_in_applications, EXAMPLE).outcomes) == [
        (0, "accepted", "J1", "board_job_id"),
        (1, "accepted", "J3", "external_id"),
        (2, "duplicate", "J1", "board_job_id"),
        (3, "duplicate", "J3", "external_id"),
        (4, "unknown_job", None, None),
        (5, "malformed", None, None),
    ]
    assert deployment.rows("applicant_resumes", "event_id", "fetch_id") == [
        (0, 0),
        (1, None),
    ]


def test_edge_case_applicants_get_resumes_and_notifications_at_any_batch_size(
    deployment, any_size
):
    candidates = [
        ("Ann", "cv/a"),
        (None, "cv/a"),
        ("", "cv/lost"),
        ("Cy", ""),
        (None, None),
    ]
    bodies = [
        {"external_id": "J1", "candidate_email": f"{n}@mail.example"}
        | {"candidate_name": name, "resume_url": url}
        for n, (name, url) in enumerate(candidates)
    ]
    deployment.deliver(
        jobs=[job("J1")],
        resumes=[fetch(1, "cv/a"), fetch(1, "cv/a"), fetch(2, ""), fetch(3, None)],
        application_events=[event(n, body) for n, body in enumerate(bodies)] * 2,
    )
    deployment.run(intake.take_in_applications, EXAMPLE)
    assert deployment.rows("applicant_resumes", "event_id", "fetch_id") == [
        (0, 1),
        (1, 1),
        (2, None),
    ]
    assert deployment.rows("resume_files", "event_id", "file_name") == [
        *[(0, "Ann_resume.pdf")] * 2,
        *[(1, "candidate_resume.pdf")] * 2,
    ]
    names = ["Ann", "Unknown", "", "Cy", "Unknown"]
    assert deployment.rows("notification_outbox", "email", "subject") == [
        (f"{n}@mail.example", f"New Job Application: {name}")
        for n, name in enumerate(names)
    ]


def test_live_feed_rewrites_jobs_and_index_once_per_batch(deployment, spark):
    job_ids = [f"J{n}" for n in range(BATCH_SIZE)]
    deployment.deliver(
        jobs=map(job, job_ids),
        postings=[support.posting(job_id, job_id) for job_id in job_ids[::2]],
        record_changes=[
            make_job_save(n, job_id, "2024-01-20") for n, job_id in enumerate(job_ids)
        ],
    ).with_site()
    with configured(spark, NO_BROADCAST_CONF), measured(spark) as metrics:
        postings.keep_feed_live(deployment.warehouse, EXAMPLE).awaitTermination()
    assert deployment.rows("feed_index", "reference") == sorted(
        (job_id,) for job_id in job_ids
    )
    # One write clusters jobs by ID; the other applies the changes and board IDs together.
    assert len(list(deployment.folder.glob("warehouse/jobs/write=*"))) == 2
    assert metrics["read"] < 45 * BATCH_SIZE


def test_edge_case_changes_update_live_feed_at_any_batch_size(deployment, any_size):
    def process_changes(*changes):
        deployment.deliver(record_changes=changes)
        postings.keep_feed_live(deployment.warehouse, EXAMPLE).awaitTermination()
        snapshot = deployment.warehouse.snapshot()
        entries_df = feed.feed_entries(snapshot)
        assert rows(snapshot.read("feed_index"), "reference") == rows(
            entries_df, "referencenumber"
        )
        return rows(entries_df, "referencenumber", "title")

    deployment.deliver(
        jobs=[job("twice"), job("twice"), job("late"), job("idle"), job(None)],
        postings=[
            support.posting("P", job_id) for job_id in ("twice", "twice", "idle", None)
        ],
    ).with_site()
    change = make_job_save(1, "twice", "2024-01-20")
    feed_rows = process_changes(
        change,
        change,
        make_job_save(2, "late", "2024-01-01"),
        make_job_save(3, "idle", "2024-01-20") | {"job": None},
        make_job_save(4, None, "2024-01-20"),
        make_job_save(5, "", "2024-01-20", job_title=None),
        make_job_save(6, "new", "2024-01-20"),
    )
    assert feed_rows == [
        ("", ""),
        ("idle", "Title of idle"),
        ("late", "Title of late"),
        ("new", "Save 6"),
        *[("twice", "Save 1")] * 2,
    ]
    assert deployment.rows("jobs", "job_id", "job_title", "board_job_id") == [
        ("", None, None),
        ("idle", "Title of idle", None),
        ("late", "Title of late", "late"),
        ("new", "Save 6", "new"),
        *[("twice", "Save 1", None)] * 2,
        (None, "Save 4", None),
        (None, "Title of None", None),
    ]
    assert (
        process_changes(support.make_campaign_save(7, "C1", "2024-01-21", "Active"))
        == feed_rows
    )
