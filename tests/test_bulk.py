"""Tests that bulk requests produce the same results as processing their entries sequentially."""

import random
from dataclasses import replace
from datetime import date

import pytest

from hireloom import DateRange
from hireloom.plans import bulk, feed
from hireloom.queries import bulk as queries
from hireloom.queries import bulk_sql
from hireloom.queries.common import EXAMPLE
from tests.support import assert_matches_sql, at, collect_by_key, job, posting, rows

ENABLE = {"operation": "Post to Board", "board_action": "Enable Posting"}
DISABLE = {"operation": "Post to Board", "board_action": "Disable Posting"}
REFRESH = {"operation": "Post to Board", "board_action": "Force Refresh"}
REMOVE = {"operation": "Remove from Board"}


def set_status(status):
    return {"operation": "Update Job Status", "new_status": status}


def make_request(request_id, operation, *job_ids, day="2024-01-20"):
    return {
        "request_id": request_id,
        "requested_at": at(day),
        "job_ids": job_ids,
    } | operation


def listed(deployment):
    entries_df = feed.feed_entries(deployment.warehouse.snapshot())
    return [job_id for (job_id,) in rows(entries_df, "referencenumber")]


@pytest.fixture
def with_requests(deployment):
    return deployment.deliver(
        jobs=[job(name, status=None, post_to_board=False) for name in "abcd"]
        + [job("live")],
        postings=[posting("P1", "c"), posting("P2", "deleted"), posting("P3", "live")],
        bulk_requests=[
            make_request(1, set_status("Closed"), "a", "a", None),
            make_request(2, set_status("On Hold"), "a", day="2024-01-19"),
            make_request(3, ENABLE, "a", "b", "b", "c"),
            make_request(4, REMOVE, "b", "c", "d", "deleted"),
            make_request(5, ENABLE, "b", "d"),
            make_request(6, set_status(""), "a"),
            make_request(7, {"board_action": "Enable Posting"}, "a"),
            make_request(8, REFRESH, "unknown"),
            make_request(9, ENABLE),
        ],
    )


def test_entries_are_applied_sequentially(with_requests):
    outcomes_df = with_requests.run(bulk.run_requests, EXAMPLE)
    assert rows(outcomes_df, "request_id", "position", "success", "message") == [
        (1, 1, True, "Status updated from On Hold to Closed"),
        (1, 2, True, "Status updated from Closed to Closed"),
        (1, 3, False, "Error: job not found"),
        (2, 1, True, "Status updated from None to On Hold"),
        (3, 1, True, "Enabled and posted to JobBoard"),
        (3, 2, True, "Enabled and posted to JobBoard"),
        (3, 3, False, "Enabled but posting failed"),
        (3, 4, False, "Enabled but posting failed"),
        *((4, position, True, "Removed from JobBoard feed") for position in (1, 2, 3)),
        (4, 4, False, "Error: job not found"),
        (5, 1, False, "Enabled but posting failed"),
        (5, 2, True, "Enabled and posted to JobBoard"),
        (6, 1, False, "New status required"),
        (7, 1, False, "Unknown operation: None"),
        (8, 1, False, "Error: job not found"),
    ]
    assert with_requests.rows(
        "jobs", "job_id", "status", "post_to_board", "board_job_id"
    ) == [
        ("a", "Closed", True, "a"),
        ("b", None, True, "b"),
        ("c", None, False, None),
        ("d", None, True, "d"),
        ("live", "Open", True, None),
    ]
    assert collect_by_key(
        with_requests.warehouse.read("postings"), "job_id", "status"
    ) == {
        **dict.fromkeys(["a", "d", "deleted", "live"], "Posted"),
        **dict.fromkeys(["b", "c"], "Removed"),
    }
    assert listed(with_requests) == ["a", "d"]
    summaries = collect_by_key(
        with_requests.warehouse.read("bulk_summaries"), "request_id", "summary"
    )
    assert summaries[3] == "Operation completed: 2 successful, 2 errors"
    assert summaries[9] == "Operation completed: 0 successful, 0 errors"


def test_interrupted_run_rolls_back_and_requests_apply_exactly_once(
    with_requests, monkeypatch
):
    deployment = with_requests.deliver(
        bulk_requests=[make_request(10, REFRESH, "a", "b", "c")]
    )
    initial_state = deployment.rows("jobs"), deployment.rows("postings")
    rebuild_calls = []

    def fail_first_rebuild(tx, settings):
        rebuild_calls.append(tx)
        if len(rebuild_calls) == 1:
            raise InterruptedError
        feed.rebuild_feed(tx, settings)

    monkeypatch.setattr(bulk, "rebuild_feed", fail_first_rebuild)
    with pytest.raises(InterruptedError):
        deployment.run(bulk.run_requests, EXAMPLE)
    assert (deployment.rows("jobs"), deployment.rows("postings")) == initial_state

    assert deployment.run(bulk.run_requests, EXAMPLE).count() == 20
    assert listed(deployment) == ["a", "d", "live"]
    deployment.deliver(
        bulk_requests=[make_request(11, set_status("Open"), "a", day="2024-01-01")]
    )
    outcomes_df = deployment.run(bulk.run_requests, EXAMPLE)
    assert rows(outcomes_df, "message") == [("Status updated from Closed to Open",)]
    assert len(rebuild_calls) == 2


def test_enable_only_sets_the_flag_when_auto_posting_is_disabled(deployment):
    disabled_job = job("a", post_to_board=False)
    deployment.deliver(
        jobs=[disabled_job], bulk_requests=[make_request(1, ENABLE, "a")]
    )
    outcomes_df = deployment.run(
        bulk.run_requests, replace(EXAMPLE, auto_posting=False)
    )
    assert rows(outcomes_df, "message") == [("Enabled but posting failed",)]
    assert deployment.rows("jobs", "post_to_board") == [(True,)]
    assert deployment.rows("postings") == []


@pytest.mark.parametrize(
    "name",
    ["run_bulk_requests", "bulk_update_jobs", "bulk_update_ledger", "bulk_summary"],
)
def test_conflicting_requests_match_reference_sql(deployment, name):
    rng = random.Random(5)
    job_ids = [f"J{n}" for n in range(30)]
    operations = [
        ENABLE,
        ENABLE,
        DISABLE,
        REMOVE,
        REFRESH,
        *map(set_status, ["Open", "Closed", None]),
    ]
    deployment.deliver(
        jobs=[job(job_id, post_to_board=rng.random() < 0.5) for job_id in job_ids[:-2]],
        postings=[posting(f"P{n}", rng.choice(job_ids), "Error") for n in range(10)],
        bulk_requests=[
            make_request(
                request_id, rng.choice(operations), *rng.choices([*job_ids, None], k=3)
            )
            | {"requested_at": at(f"2024-01-0{rng.randint(1, 4)}")}
            for request_id in range(60)
        ],
    )
    result_df = deployment.query(getattr(queries, name))
    assert_matches_sql(result_df, deployment.source, getattr(bulk_sql, name.upper()))


def test_job_selection_filters_are_optional(deployment):
    deployment.deliver(
        jobs=[
            job("old", department="Sales", creation=at("2023-01-31 23:59:59.999999")),
            job(
                "new",
                department="Sales",
                creation=at("2023-02-01"),
                modified=at("2024-01-20"),
            ),
            job("other", status=None),
        ]
    )

    def select_job_ids(**filters):
        empty_filters = {"company": None, "status": None, "created": DateRange()}
        selected_df = deployment.query(queries.select_jobs, **empty_filters | filters)
        return [job_id for _, job_id in rows(selected_df, "position", "job_id")]

    assert select_job_ids() == ["new", "old", "other"]
    assert select_job_ids(limit=1) == ["new"]
    assert select_job_ids(department="Sales", status="Open") == ["new", "old"]
    assert select_job_ids(created=DateRange(last=date(2023, 1, 31))) == ["old"]
    assert select_job_ids(company="Nobody") == []
