"""Tests for streaming counts over micro-batches of +1/-1 deltas. All data is synthetic."""

from dataclasses import replace
from datetime import date

import pytest

from hireloom.plans import applicants, bulk, monitor
from hireloom.plans.posting import post_jobs, settle_postings
from hireloom.queries.common import EXAMPLE
from hireloom.settings import THIRD_PARTY
from hireloom.sources import files
from hireloom.streaming import applications, postings
from hireloom.streaming.runner import TriggerConfig
from tests.support import applicant, at, make_df, job, posting, response, rows

FAILING_SETTINGS = replace(EXAMPLE, method=THIRD_PARTY)


def get_alert_counts_by_day(deployment):
    postings.alert_on_failures(deployment.warehouse).awaitTermination()
    alerts_df = deployment.warehouse.snapshot().read_or_empty(
        "failure_alerts", monitor.ALERT_SCHEMA
    )
    return {day.day: count for day, count, _ in rows(alerts_df)}


def test_each_batch_updates_state_from_new_files_only(deployment, monkeypatch):
    totals = []
    original_store = monitor.store_failure_alerts

    def record_and_store(tx, daily_counts_df):
        totals.extend(count for (count,) in rows(daily_counts_df, "failed_count"))
        original_store(tx, daily_counts_df)

    monkeypatch.setattr(monitor, "store_failure_alerts", record_and_store)
    for name in "abc":
        deployment.deliver(postings=[posting(name, name, "Error")])
    query = postings.alert_on_failures(
        deployment.warehouse, TriggerConfig(files_per_batch=1)
    )
    query.awaitTermination()
    assert (
        totals == [1, 2, 3]
        and query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1
    )

    deployment.ruin("postings")
    assert get_alert_counts_by_day(
        deployment.deliver(postings=[posting("d", "d", "Failed")])
    ) == {15: 4}


def test_counts_failures_written_before_and_after_stream_start(deployment, spark):
    def apply_response(*args, **fields):
        deployment.run(
            settle_postings,
            make_df(spark, "api_responses", [response(*args, **fields)]),
        )

    draft_posting = posting("P1", "a", "Draft", integration_method="API")
    deployment.deliver(
        jobs=map(job, "abc"), postings=[draft_posting, posting("P2", "b", "Failed")]
    )
    apply_response(1, "a", status_code=500)
    assert get_alert_counts_by_day(deployment) == {15: 2}

    request = {"request_id": 1, "requested_at": at("2024-01-20"), "job_ids": ["b"]}
    deployment.deliver(bulk_requests=[request | {"operation": "Remove from Board"}])
    deployment.run(bulk.run_requests, EXAMPLE)
    deployment.run(post_jobs, FAILING_SETTINGS)
    apply_response(2, "a", "B1")
    assert get_alert_counts_by_day(deployment) == {31: 1}


def test_changes_are_emitted_only_after_publish(deployment, monkeypatch):
    def interrupt(*args):
        raise InterruptedError

    assert get_alert_counts_by_day(deployment.deliver(jobs=[job("a")])) == {}
    with pytest.raises(InterruptedError), deployment.warehouse.draft("night") as draft:
        draft.run(post_jobs, FAILING_SETTINGS)
        interrupt()
    assert get_alert_counts_by_day(deployment) == {}

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move_into", interrupt)
        deployment.run(post_jobs, FAILING_SETTINGS)
    assert get_alert_counts_by_day(deployment) == {31: 1}


def test_handles_delete_arriving_before_insert(deployment):
    def refresh_counts():
        trigger = TriggerConfig(files_per_batch=1)
        applications.count_applications(
            deployment.warehouse, EXAMPLE, trigger
        ).awaitTermination()
        return deployment.rows(
            "application_counts", "day", "applications", "last_application"
        )

    def make_application(applicant_id, timestamp):
        return applicant(
            applicant_id, "J1", email="ann@mail.example", creation=at(timestamp)
        )

    expected = [(date(2024, 1, 5), 1, at("2024-01-05 08:00"))]
    deployment.deliver(applicants=[make_application("first", "2024-01-05 08:00")])
    assert refresh_counts() == expected
    deployment.deliver(applicants=[applicant("without a job")])
    duplicates = [
        make_application("same day", "2024-01-05 09:00"),
        make_application("next day", "2024-01-06"),
    ]
    deployment.deliver(applicants=duplicates)
    deployment.run(applicants.remove_duplicates)
    assert refresh_counts() == expected
