"""Test reports and jobs against small datasets with hand-computed expected results."""

from datetime import date
from decimal import Decimal

import pytest

from hireloom.queries import campaigns, intake, postings, reports, streams, vacancies
from tests.support import (
    MID_JANUARY,
    applicant,
    at,
    collect_by_key,
    campaign,
    event,
    job,
    make_job_save,
    posting,
    response,
    rows,
)

BOARD = {"source": "JobBoard"}


def make_job_applicants(job_id, count, **fields):
    return [applicant(f"{job_id}/{fields}/{n}", job_id, **fields) for n in range(count)]


def test_funnel_stage_counts_only_jobs_that_passed_previous_stage(deployment):
    stages = ["flagged", "submitted", "published", "applied", "hired"]
    published_fields = {"posted_date": MID_JANUARY}
    deployment.deliver(
        jobs=[
            *map(job, stages),
            job("unflagged", company="Unknown", post_to_board=False),
        ],
        postings=[
            *(
                posting(f"failed {job_id}", job_id, "Error")
                for job_id in ("submitted", "hired")
            ),
            *(
                posting(job_id, job_id, **published_fields)
                for job_id in (*stages[2:], "unflagged")
            ),
        ],
        applicants=[
            *make_job_applicants("published", 1, source="Website"),
            *make_job_applicants("applied", 1, **BOARD),
            *make_job_applicants("applied", 1, source="Website", status="Accepted"),
            *make_job_applicants("hired", 2, status="Accepted", **BOARD),
            *make_job_applicants("unflagged", 1, status="Accepted", **BOARD),
            *make_job_applicants("submitted", 1, status="Accepted", **BOARD),
        ],
    )
    assert rows(deployment.query(reports.hiring_funnel)) == [
        ("Unknown", 6, 5, 4, 3, 2, 1)
    ]


def test_location_median_includes_jobs_without_applications(deployment):
    deployment.deliver(
        jobs=[
            *(job(job_id, city="Oslo") for job_id in "abc"),
            job("d", city=" Oslo ", state=""),
            job("e", city="oslo"),
        ],
        applicants=[
            *make_job_applicants("a", 1, **BOARD),
            *make_job_applicants("b", 2),
            *make_job_applicants("d", 9),
            *make_job_applicants("deleted", 4),
        ],
    )
    assert rows(deployment.query(reports.location_performance)) == [
        ("", "", "Oslo", 4, 1, 12, 1, 1.5),
        ("", "", "oslo", 1, 1, 0, 0, 0.0),
    ]


def test_peak_hours_with_tied_counts_share_rank(deployment):
    deployment.deliver(
        applicants=[
            *make_job_applicants("a", 1, creation=at("2024-01-01 00:59:59"), **BOARD),
            *make_job_applicants("a", 1, creation=at("2024-01-08")),
            *make_job_applicants("a", 2, creation=at("2024-01-07 23:00")),
            *make_job_applicants(None, 1, creation=at("2024-01-03 12:30")),
        ]
    )
    hourly_rows = rows(deployment.query(reports.peak_application_hours))
    expected_nonzero = [
        (1, 0, 2, 1, 40.0, 1),
        (3, 12, 1, 0, 20.0, 3),
        (7, 23, 2, 0, 40.0, 1),
    ]
    assert [row for row in hourly_rows if row[2]] == expected_nonzero
    assert [row[2:] for row in hourly_rows if not row[2]] == [(0, 0, 0.0, 4)] * 165


def test_cohort_accumulates_applications_by_calendar_days_since_job_opened(deployment):
    deployment.deliver(
        jobs=[
            job("a", creation=at("2024-01-01 23:00")),
            job("b", creation=at("2024-01-07")),
        ]
        + [job(job_id, creation=at("2024-01-03")) for job_id in "cd"],
        applicants=[
            *make_job_applicants("a", 2, creation=at("2024-01-01 01:00")),
            *make_job_applicants("b", 1, creation=at("2024-01-13 23:59")),
            *make_job_applicants("a", 2, creation=at("2024-01-15")),
            *make_job_applicants("b", 5, creation=at("2024-01-06")),
        ],
    )
    assert rows(deployment.query(reports.application_cohorts)) == [
        (date(2024, 1, 1), 0, 4, 3, 2, 0.75),
        (date(2024, 1, 1), 2, 4, 2, 1, 1.25),
    ]


def test_application_cube_includes_all_subtotals(deployment):
    deployment.deliver(
        jobs=[job("a", company="Ours", creation=at("2024-01-11"))],
        applicants=[
            *make_job_applicants("a", 2, **BOARD),
            *make_job_applicants("deleted", 1, **BOARD),
        ],
    )
    company_totals = [(0, "Ours", 2, 4.0), (0, "Unknown", 1, 0.0), (4, None, 3, 4.0)]
    assert set(rows(deployment.query(reports.application_cube))) == {
        (company_bit + source_bit + week_bit, company, source, week, count, count, days)
        for company_bit, company, count, days in company_totals
        for source_bit, source in ((0, "JobBoard"), (2, None))
        for week_bit, week in ((0, date(2024, 1, 15)), (1, None))
    }


def test_company_share_denominator_includes_new_jobs_outside_top_ten(deployment):
    new_job_ids = [f"J{number:02}" for number in range(11)]
    deployment.deliver(
        jobs=[job("nobody's"), job("old", company="Ours", creation=at("2023-12-31"))]
        + [job(job_id, company="Ours") for job_id in new_job_ids],
        applicants=[
            row
            for job_id in (*new_job_ids, "old", "nobody's")
            for row in make_job_applicants(job_id, 1)
        ]
        + make_job_applicants("J10", 9, **BOARD)
        + make_job_applicants("J09", 50, creation=at("2024-02-01")),
    )
    columns = ("job_id", "total_applications", "board_applications", "company_share")
    assert collect_by_key(
        deployment.query(reports.top_jobs_per_company), "position", *columns
    ) == {
        1: ("J10", 10, 9, 50.0),
        **{
            index + 2: (job_id, 1, 0, 5.0)
            for index, job_id in enumerate(new_job_ids[:9])
        },
    }


@pytest.fixture
def with_ledger(deployment):
    created_later = {"creation": at("2024-01-20")}
    return deployment.deliver(
        jobs=[
            job("a"),
            job("b", status="Closed"),
            job("waiting"),
            job("off", post_to_board=False),
        ],
        postings=[
            posting("P1", "a", "Removed", board_job_id="B1", **created_later),
            posting("P2", "a", "Active", board_job_id="B1"),
            posting("P3", "b", board_job_id=""),
            posting("P4", "b", "Expired", board_job_id="B2"),
            posting("P5", "deleted", "Error", board_job_id="B2"),
        ],
    )


def test_ledger_audit_reports_all_rule_violations(with_ledger):
    assert rows(with_ledger.query(postings.audit_ledger), "posting_id", "issue") == [
        ("P1", "second_posting"),
        ("P3", "live_but_closed"),
        ("P3", "live_without_board_id"),
        ("P4", "second_posting"),
        ("P4", "shared_board_id"),
        ("P5", "orphan"),
        ("P5", "shared_board_id"),
    ]


def test_posting_status_uses_latest_posting_per_job(with_ledger):
    columns = ("posted", "awaiting_post", "posting_id", "status")
    assert collect_by_key(
        with_ledger.query(postings.posting_status), "job_id", *columns
    ) == {
        "a": (True, False, "P1", "Removed"),
        "b": (True, False, "P4", "Expired"),
        "waiting": (False, True, None, None),
        "off": (False, False, None, None),
    }


def test_posting_failures_are_grouped_by_normalized_error_message(deployment):
    earlier = at("2024-01-01")
    api_fields = {"integration_method": "API"}
    deployment.deliver(
        postings=[
            posting(
                "P1",
                "a",
                "Error",
                error_message="HTTP 503: busy",
                creation=earlier,
                **api_fields,
            ),
            posting("P2", "a", "Failed", error_message="HTTP 503: down", **api_fields),
            posting(
                "P3", "b", "Error", error_message="Waited 30 s, 2 times", **api_fields
            ),
            posting("P4", "c", error_message="HTTP 500: long ago", **api_fields),
            posting("P5", "d", "Error", error_message=""),
        ]
    )
    assert rows(deployment.query(postings.posting_failure_causes)) == [
        ("API", "HTTP 503", 2, 1, earlier, MID_JANUARY, 50.0),
        ("API", "Waited # s, # times", 1, 1, MID_JANUARY, MID_JANUARY, 25.0),
        ("Unknown", "Unknown error", 1, 1, MID_JANUARY, MID_JANUARY, 100.0),
    ]


def test_screening_answers_are_counted_case_insensitively(deployment):
    # The questions and answers are synthetic test data.
    pairs = [
        ("Car?", "JÁ"),
        (" Car? ", " já"),
        ("Car?", None),
        ("car?", True),
        (" ", "lost"),
    ]
    answers = [{"question": question, "answer": answer} for question, answer in pairs]
    first_event, second_event = (
        event(n, {"screening_answers": event_answers})
        for n, event_answers in enumerate([answers, answers[:1]])
    )
    deployment.deliver(application_events=[first_event, first_event, second_event])
    assert rows(deployment.query(intake.screening_answer_counts)) == [
        ("Car?", "", 1, 25.0),
        ("Car?", "já", 3, 75.0),
        ("car?", "true", 1, 100.0),
    ]


def test_audit_trail_orders_late_arriving_save_by_event_time(deployment):
    deployment.deliver(
        record_changes=[
            make_job_save(1, "a", "2024-01-01", job_title="Cook"),
            make_job_save(
                2, "a", "2024-01-03", job_title="Cook", lower_range=Decimal("17.5")
            ),
            make_job_save(3, "a", "2024-01-02", job_title="Chef"),
        ],
        postings=[posting("P", "a", "Removed", posted_date=at("2024-01-03"))],
    )
    columns = ("change_id", "previous_change_id", "field", "old_value", "new_value")
    assert rows(
        deployment.query(vacancies.job_audit_trail), *columns, "after_publishing"
    ) == [
        (2, 3, "job_title", "Chef", "Cook", True),
        (2, 3, "lower_range", None, "17.500000000", True),
        (3, 1, "job_title", "Cook", "Chef", False),
    ]


def test_rollout_withdraws_early_winner_when_other_variant_wins(deployment):
    date_fields = {"application_date": date(2024, 1, 2)}
    deployment.deliver(
        jobs=[job("a"), job("b")],
        campaigns=[campaign("C", "Completed", variant_a_job="a", variant_b_job="b")],
        applicants=[
            *make_job_applicants(
                "a", 4, creation=at("2024-01-02"), **date_fields
            ),  # 4 * 4 / 4 > 3.84
            *make_job_applicants("b", 12, **date_fields),  # 8 * 8 / 16 > 3.84
        ],
    )
    columns = ("variant", "cloned_in_run", "post_to_board", "posting_status", "in_feed")
    assert rows(deployment.query(campaigns.roll_out_winners), *columns) == [
        ("Variant A", 1, False, "Removed", False),
        ("Variant B", 2, True, "Posted", True),
    ]


def test_api_publishing_counts_new_and_existing_failures(deployment):
    deployment.deliver(
        postings=[posting("P", "older", "Failed")],
        record_changes=[
            make_job_save(n, job_id, "2024-01-15") for n, job_id in enumerate("abc")
        ],
        api_responses=[response(1, "a", "B1"), response(2, "b", status_code=500)],
    )
    assert rows(deployment.query(streams.stream_api_publishing)) == [
        ("a", "Posted", date(2024, 1, 15), "B1", 2),
        ("b", "Error", date(2024, 1, 15), None, 2),
        ("c", "Draft", date(2024, 1, 15), None, 2),
    ]


def test_live_feed_uses_latest_save_per_posted_job(deployment):
    deployment.deliver(
        jobs=[job("edited"), job("untouched")],
        postings=[posting(job_id, job_id) for job_id in ("edited", "untouched")],
        record_changes=[
            make_job_save(1, "edited", "2024-01-20", "Closed", origin="patch"),
            make_job_save(2, "edited", "2024-01-18"),
            make_job_save(3, "new", "2024-01-20"),
            make_job_save(4, "imported", "2024-01-20", origin="import"),
        ],
    )
    assert collect_by_key(
        deployment.query(streams.stream_live_feed), "referencenumber", "title"
    ) == {
        "edited": "Save 1",
        "new": "Save 3",
        "untouched": "Title of untouched",
    }
