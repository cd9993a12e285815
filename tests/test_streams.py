"""Streams produce the same tables regardless of batching, input order, restarts and replays."""

import random
import threading
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hireloom import Warehouse
from hireloom.plans import feed
from hireloom.plans import posting as posting_plans
from hireloom.plans.applicants import remove_duplicates
from hireloom.plans.posting import post_jobs, submit_jobs, get_tracked_api_postings
from hireloom.queries import streams, streams_sql
from hireloom.queries.common import EXAMPLE
from hireloom.sources.schemas import TABLE_SCHEMAS
from hireloom.streaming import applications, campaigns, postings
from hireloom.streaming.runner import TriggerConfig
from tests.support import (
    applicant,
    assert_matches_sql,
    at,
    collect_by_key,
    campaign,
    make_campaign_save,
    event,
    fetch,
    job,
    make_job_save,
    posting,
    response,
    rows,
)

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


@dataclass
class StreamCase:
    """A stream's start function, input tables and required sort orders for its first two inputs."""

    start: Callable
    inputs: list[str]
    ordered_by: str | list[tuple[str, str]] | None = None
    then_by: list[tuple[str, str]] | None = None


ARRIVAL_ORDER = [("received_at", "ascending"), ("event_id", "ascending")]
STREAM_CASES = {
    "stream_applications": StreamCase(
        partial(applications.take_in_applications, settings=EXAMPLE),
        ["application_events"],
    ),
    "stream_application_counts": StreamCase(
        partial(applications.count_applications, settings=EXAMPLE), ["applicants"]
    ),
    "stream_attach_resumes": StreamCase(
        applications.attach_resumes, ["application_events", "resumes"]
    ),
    "stream_job_postings": StreamCase(
        partial(postings.post_saved_jobs, settings=EXAMPLE),
        ["record_changes"],
        "change_id",
    ),
    "stream_settle_postings": StreamCase(postings.settle_postings, ["api_responses"]),
    "stream_failure_alerts": StreamCase(postings.alert_on_failures, ["postings"]),
    "stream_complete_applicants": StreamCase(
        partial(applications.take_in_applications, settings=EXAMPLE, with_counts=True),
        ["application_events", "resumes"],
        ARRIVAL_ORDER,
    ),
    "stream_api_publishing": StreamCase(
        partial(postings.publish_by_api, settings=EXAMPLE),
        ["record_changes", "api_responses"],
        "change_id",
    ),
    "stream_live_feed": StreamCase(
        partial(postings.keep_feed_live, settings=EXAMPLE),
        ["record_changes"],
        "change_id",
    ),
    "stream_campaign_transitions": StreamCase(
        campaigns.follow_transitions, ["record_changes"], "change_id"
    ),
}


def split_into_thirds(table, sort_keys):
    shuffled = table.take(random.Random(7).sample(range(len(table)), len(table)))
    reordered = shuffled.sort_by(sort_keys) if sort_keys else shuffled
    batch_size = len(table) // 3 + 1
    return [
        reordered.slice(offset, batch_size)
        for offset in (0, batch_size, 2 * batch_size)
    ]


def run_until_crash(start_stream, warehouse, monkeypatch, after_publishing):
    """Run a stream and simulate a crash just before or just after it commits its next micro-batch."""
    original_publish = Warehouse._publish

    def crash_on_publish(*args):
        if threading.current_thread() is threading.main_thread():
            return original_publish(
                *args
            )  # Setup before the stream starts, not a micro-batch
        if after_publishing:
            original_publish(*args)
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "_publish", crash_on_publish)
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            start_stream(warehouse, pace=ONE_FILE_PER_BATCH).awaitTermination()


def run_with_interruptions(stream_case, deployment, data_dir, monkeypatch):
    """Deliver a stream's inputs in batches and crash it twice, leaving one batch unprocessed."""
    tables = {
        table: pq.read_table(f"{data_dir}/{table}.parquet") for table in TABLE_SCHEMAS
    }
    sort_orders = dict(
        zip(stream_case.inputs, [stream_case.ordered_by, stream_case.then_by])
    )
    batches = {
        table: split_into_thirds(tables.pop(table), order)
        for table, order in sort_orders.items()
    }

    def deliver_batch(index):
        deployment.deliver(**{table: batches[table][index] for table in batches})

    deployment.deliver(**tables)
    deliver_batch(0)
    stream_case.start(deployment.warehouse).awaitTermination()
    deliver_batch(1)
    deliver_batch(2)
    run_until_crash(
        stream_case.start, deployment.warehouse, monkeypatch, after_publishing=True
    )
    run_until_crash(
        stream_case.start, deployment.warehouse, monkeypatch, after_publishing=False
    )


@pytest.mark.parametrize("name", STREAM_CASES)
def test_output_is_unaffected_by_batching_restarts_and_replays(
    deployment, example_data, monkeypatch, name
):
    data_dir = example_data("sf0.01")
    deployment.with_site()
    run_with_interruptions(STREAM_CASES[name], deployment, data_dir, monkeypatch)
    monkeypatch.setattr(
        streams, "trial_warehouse", lambda *_, **__: deployment.warehouse
    )
    resumed_df = deployment.query(getattr(streams, name))
    assert_matches_sql(resumed_df, data_dir, getattr(streams_sql, name.upper()))


def test_lifecycle_tables_are_unaffected_by_batching_restarts_and_replays(
    deployment, example_data, monkeypatch, tmp_path
):
    def run_and_collect_tables(warehouse):
        """Finish the stream and collect all rows except withdrawn clones, which remain as history."""
        start_stream(warehouse).awaitTermination()
        withdrawn_df = warehouse.read("winner_clones").filter("NOT wins")
        jobs_df, postings_df = (
            warehouse.read(table).join(withdrawn_df, "job_id", "anti")
            for table in ("jobs", "postings")
        )
        return rows(jobs_df), rows(postings_df), rows(warehouse.read("campaigns"))

    start_stream = partial(campaigns.run_lifecycle, settings=EXAMPLE)
    data_dir = example_data("sf0.01")
    stream_case = StreamCase(
        start_stream,
        ["record_changes", "application_events"],
        "change_id",
        ARRIVAL_ORDER,
    )
    run_with_interruptions(stream_case, deployment, data_dir, monkeypatch)
    baseline_warehouse = Warehouse(deployment.spark, str(tmp_path / "smooth"), data_dir)
    assert run_and_collect_tables(deployment.warehouse) == run_and_collect_tables(
        baseline_warehouse
    )


def test_event_creates_applicant_with_resume_and_updates_counts(deployment):
    def await_counts():
        count_query.processAllAvailable()
        return deployment.rows("application_counts", "job_id", "applications")

    # The candidate is synthetic test data.
    body = {
        "external_id": "J1",
        "candidate_email": "ann@mail.example",
        "resume_url": "cv",
    }
    deployment.deliver(jobs=[job("J1")])
    count_query = applications.count_applications(
        deployment.warehouse, EXAMPLE, TriggerConfig("1 second")
    )
    try:
        for batch in (
            {"application_events": [event(1, body)]},
            {"resumes": [fetch(1, "cv")]},
        ):
            deployment.deliver(**batch)
            applications.take_in_applications(
                deployment.warehouse, EXAMPLE
            ).awaitTermination()
            assert await_counts() == [("J1", 1)]
        assert deployment.rows("applicants", "resume_attachment") == [
            ("/private/resumes/1/candidate_resume.pdf",)
        ]
        deployment.deliver(
            applicants=[applicant("again", "J1", email="ann@mail.example")]
        )
        assert await_counts() == [("J1", 2)]
        deployment.run(remove_duplicates)
        assert await_counts() == [("J1", 1)]
    finally:
        count_query.stop()


def test_api_response_updates_alerts_and_board_job_id(deployment):
    def process_response(api_response):
        deployment.deliver(api_responses=[api_response])
        for start_stream in (postings.settle_postings, postings.alert_on_failures):
            start_stream(deployment.warehouse).awaitTermination()
        alerts = deployment.rows("failure_alerts", "failed_count")
        return alerts, deployment.rows("jobs", "board_job_id")

    deployment.deliver(
        jobs=[job("a")],
        postings=[posting("P1", "a", "Draft", integration_method="API")],
    )
    assert process_response(response(1, "a", status_code=500)) == ([(1,)], [(None,)])
    assert process_response(response(2, "a", "B7")) == ([], [("B7",)])


def test_applicant_deduplication_has_no_time_limit(deployment):
    def make_application_event(event_id, email, timestamp):
        body = {"external_id": "J1", "candidate_email": email}
        return event(event_id, body, received_at=at(timestamp))

    # The candidates and the malformed payload are synthetic test data.
    first_event = make_application_event(1, "bo@mail.example", "2024-01-01")
    later_duplicate = make_application_event(2, "BO@mail.example", "2030-01-01")
    late_event = make_application_event(3, "cy@mail.example", "2001-01-01")
    deployment.deliver(jobs=[job("J1")])
    for events in (
        [first_event],
        [first_event, later_duplicate, event(4, b"{")],
        [late_event],
    ):
        deployment.deliver(application_events=events)
        applications.take_in_applications(
            deployment.warehouse, EXAMPLE
        ).awaitTermination()

    assert deployment.rows("applicants", "email") == [
        ("bo@mail.example",),
        ("cy@mail.example",),
    ]
    assert deployment.rows("event_quarantine", "event_id", "reason") == [
        (2, "duplicate"),
        (4, "malformed"),
    ]


def test_late_applicant_rewrites_only_its_day_partition(deployment):
    def update_counts(*applicants):
        deployment.deliver(applicants=applicants)
        applications.count_applications(
            deployment.warehouse, EXAMPLE
        ).awaitTermination()
        return set(deployment.warehouse.snapshot().paths("application_counts"))

    old_date = date(2001, 1, 1)
    paths_before = update_counts(
        applicant("a", "J1", application_date=old_date), applicant("b", "J1")
    )
    late_applicant = applicant("c", "J1", application_date=old_date, source="JobBoard")
    paths_after = update_counts(late_applicant, applicant("without a job"))
    assert [path.rsplit("/", 1)[1] for path in paths_after - paths_before] == [
        "day=2001-01-01"
    ]
    assert deployment.rows(
        "application_counts", "day", "applications", "board_applications"
    ) == [
        (old_date, 2, 1),
        (date(2024, 1, 15), 1, 0),
    ]


def test_events_and_resumes_join_in_either_arrival_order(deployment):
    noon = at("2024-01-10 12:00")
    events = [
        event(n, {"resume_url": url}, received_at=noon) for n, url in enumerate("ab")
    ]
    fetch_times = [
        "10 11:59:59.999999",
        "10 12:00",
        "10 12:00:01.9",
        "11 12:00",
        "11 12:00:00.000001",
    ]
    downloads = [
        fetch(n, "a", fetched_at=at(f"2024-01-{time}"))
        for n, time in enumerate(fetch_times)
    ]
    early_download = fetch(9, "b", fetched_at=noon, content=b"cv")
    for batch in (
        {"application_events": events[:1], "resumes": [early_download]},
        {"resumes": [fetch(10, "much later", fetched_at=at("2030-01-01"))]},
        {"application_events": events, "resumes": downloads},
    ):
        deployment.deliver(**batch)
        applications.attach_resumes(deployment.warehouse).awaitTermination()
    assert deployment.rows("resume_attachments") == [
        (0, 1, "a", 0, 0),
        (0, 2, "a", 0, 1),
        (0, 3, "a", 0, 86_400),
        (1, 9, "b", 2, 0),
    ]


def test_running_stream_posts_each_saved_job_once(deployment):
    deployment.deliver(postings=[posting("P1", "failed before", "Error")])
    query = postings.post_saved_jobs(
        deployment.warehouse, EXAMPLE, TriggerConfig(every="100 milliseconds")
    )
    try:
        for changes in (
            [
                make_job_save(1, "a", "2024-01-05", origin="import"),
                make_job_save(2, "b", "2024-01-06"),
            ],
            [
                make_job_save(3, "a", "2024-01-07", origin=None),
                make_job_save(4, "b", "2024-01-01"),
            ],
            [make_job_save(5, "failed before", "2024-01-08")],
        ):
            deployment.deliver(record_changes=changes)
            query.processAllAvailable()
    finally:
        query.stop()
    assert deployment.rows("postings", "job_id") == [("a",), ("b",), ("failed before",)]
    entries_df = feed.feed_entries(deployment.warehouse.snapshot())
    assert collect_by_key(entries_df, "referencenumber", "title") == {
        "a": "Save 3",
        "b": "Save 2",
    }


def test_batch_is_retried_after_concurrent_commit(deployment, monkeypatch):
    changes = [make_job_save(1, "a", "2024-01-05"), make_job_save(2, "b", "2024-01-05")]
    deployment.deliver(jobs=[job("a")], record_changes=changes)

    def submit_with_concurrent_commit(tx, settings, jobs):
        submitted = submit_jobs(tx, settings, jobs)
        monkeypatch.undo()
        deployment.run(post_jobs, EXAMPLE)
        return submitted

    monkeypatch.setattr(posting_plans, "submit_jobs", submit_with_concurrent_commit)
    postings.post_saved_jobs(deployment.warehouse, EXAMPLE).awaitTermination()
    assert deployment.rows("postings", "job_id", "job_title") == [
        ("a", "Title of a"),
        ("b", "Save 2"),
    ]


def test_late_success_marks_failed_posting_as_posted(deployment):
    unaffected_postings = [
        posting("P2", "a", "Error", integration_method="API"),
        posting("P3", "a", "Draft", integration_method="XML_FEED"),
    ]
    pending_posting = posting("P1", "a", "Pending", integration_method="API")
    deployment.deliver(postings=[pending_posting, *unaffected_postings])
    rows_before = deployment.rows("postings")

    def process_responses(*responses):
        deployment.deliver(api_responses=responses)
        postings.settle_postings(deployment.warehouse).awaitTermination()
        columns = ("status", "attempts", "board_job_id", "error_message")
        return rows(get_tracked_api_postings(deployment.warehouse.snapshot()), *columns)

    error_response = response(1, "a", status_code=429, body="wait")
    assert process_responses(error_response) == [("Error", 1, None, "HTTP 429: wait")]
    assert process_responses(error_response, response(2, "a", "later")) == [
        ("Posted", 2, "later", None)
    ]
    earlier_response = response(3, "a", "earlier", received_at=at("2024-01-01"))
    assert process_responses(earlier_response) == [("Posted", 3, "earlier", None)]
    assert deployment.rows("postings")[1:] == rows_before[1:]


def test_campaign_lifecycle_from_activation_to_winner_clone(deployment, monkeypatch):
    start_stream = partial(campaigns.run_lifecycle, settings=EXAMPLE)

    def process_inputs(**inputs):
        start_stream(deployment.deliver(**inputs).warehouse).awaitTermination()
        overview_df = campaigns.lifecycle_overview(deployment.warehouse.snapshot())
        return {row.campaign_id: row for row in overview_df.collect()}

    def make_events(job_id, event_ids):
        body = {"job_id": job_id, "application_date": "2024-01-10"}
        return [
            event(n, body | {"candidate_email": f"{n}@mail.example"}) for n in event_ids
        ]

    deployment.deliver(
        jobs=[job("base", post_to_board=False)],
        campaigns=[campaign("test"), campaign("invalid", traffic_split=0)],
        record_changes=[
            make_campaign_save(1, "test", "2024-01-01", "Active"),
            make_campaign_save(2, "invalid", "2024-01-01", "Active"),
        ],
    )
    run_until_crash(
        start_stream, deployment.warehouse, monkeypatch, after_publishing=True
    )
    states = process_inputs()
    assert (states["test"].status, states["test"].live_arms) == ("Active", 2)
    assert states["invalid"].start_error == "Traffic split must be between 10% and 90%"
    assert (states["invalid"].status, states["invalid"].live_arms) == ("Planning", 0)
    variant_b_job_id = states["test"].variant_b_job

    state = process_inputs(
        application_events=make_events(variant_b_job_id, range(3)),
        record_changes=[make_campaign_save(3, "test", "2024-01-21", "Completed")],
    )["test"]
    assert (state.status, state.b_applications, state.clone_job_id) == (
        "Completed",
        3,
        None,
    )

    process_inputs(application_events=make_events(variant_b_job_id, range(3, 6)))
    state = process_inputs(
        application_events=make_events(variant_b_job_id, range(4, 7))
    )["test"]
    assert (state.starts, state.completions, state.b_applications) == (1, 1, 7)
    assert collect_by_key(deployment.warehouse.read("jobs"), "job_id", "job_title") == {
        "base": "Title of base",
        state.variant_a_job: "Title A",
        variant_b_job_id: "Title B",
        state.clone_job_id: "Title B (Optimized)",
    }

    def get_clone_status():
        snapshot = deployment.warehouse.snapshot()
        return (
            collect_by_key(snapshot.read("jobs"), "job_id", "post_to_board")[
                state.clone_job_id
            ],
            collect_by_key(snapshot.read("postings"), "job_id", "status")[
                state.clone_job_id
            ],
            (state.clone_job_id,)
            in rows(feed.feed_entries(snapshot), "referencenumber"),
        )

    assert get_clone_status() == (True, "Posted", True)
    no_winner_state = process_inputs(
        application_events=make_events(state.variant_a_job, range(10, 13))
    )["test"]
    assert (no_winner_state.clone_job_id, get_clone_status()) == (
        None,
        (False, "Removed", False),
    )
    winner_state = process_inputs(
        application_events=make_events(variant_b_job_id, range(20, 30))
    )["test"]
    assert (winner_state.clone_job_id, get_clone_status()) == (
        state.clone_job_id,
        (True, "Posted", True),
    )
