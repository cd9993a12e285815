"""Tests for starting, evaluating and monitoring A/B test campaigns."""

from datetime import date
from fractions import Fraction
from itertools import count

import pytest
from pyspark.sql import functions as F

from hireloom.plans import campaigns as plans
from hireloom.queries import campaigns as queries
from hireloom.queries.campaigns_sql import ARM_COUNTS
from hireloom.queries.common import EXAMPLE
from tests.support import (
    applicant,
    collect_by_key,
    campaign,
    make_df,
    job,
    records,
    rows,
    run_sql,
)

NO_WINNER = "No Significant Difference"
_applicant_counter = count()


def applications(job_id, number, day=date(2024, 1, 10)):
    ids = (f"A{next(_applicant_counter)}" for _ in range(number))
    return [
        applicant(applicant_id, job_id, application_date=day) for applicant_id in ids
    ]


def make_completed_campaign(campaign_id, **overrides):
    arms = {"variant_a_job": f"{campaign_id}-a", "variant_b_job": f"{campaign_id}-b"}
    return campaign(campaign_id, "Completed", **arms | overrides)


def test_defaults_are_applied_before_validation(deployment):
    blank_titles = {"variant_a_title": "", "variant_b_title": None}
    deployment.deliver(
        jobs=[job("base", job_title="Cook")],
        campaigns=[
            campaign("filled", **blank_titles, variant_a_description="Overwritten"),
            campaign(
                "no base",
                base_job_id="gone",
                variant_a_title=None,
                variant_b_title=None,
            ),
            campaign("no texts", test_variable="Job Description"),
            campaign("one day", end_date=date(2024, 1, 1), traffic_split=0),
            *(
                campaign(f"split {split}", traffic_split=split)
                for split in (9, 10, 90, 91)
            ),
        ],
    )
    validated_df = deployment.query(queries.validate_campaigns)
    assert rows(validated_df)[0] == (
        "filled",
        "Cook",
        None,
        "Cook (Variant B)",
        True,
        None,
    )
    assert collect_by_key(validated_df.filter("NOT valid"), "campaign_id", "error") == {
        "no base": "Variant A and B titles must be different for testing",
        "no texts": "Variant A and B descriptions must be different for testing",
        "one day": "End date must be after start date",
        "split 9": "Traffic split must be between 10% and 90%",
        "split 91": "Traffic split must be between 10% and 90%",
    }


def test_start_creates_linked_variants_once_and_quarantines_invalid_campaigns(
    deployment, spark
):
    deployment.deliver(
        jobs=[
            job(
                "base",
                post_to_board=False,
                city="Norby",
                board_job_id="B1",
                description="Old",
            )
        ],
        campaigns=[
            campaign("good", variant_a_title=None, variant_b_description=""),
            campaign("lopsided", traffic_split=95),
            campaign("baseless", base_job_id="late"),
            campaign("cancelled", "Cancelled"),
        ],
    )
    variants_df = deployment.run(plans.start_campaigns, EXAMPLE)
    columns = (
        "job_title",
        "description",
        "city",
        "post_to_board",
        "board_job_id",
        "campaign_id",
    )
    assert collect_by_key(variants_df, "variant", *columns) == {
        "Variant A": ("Title of base", "Old", "Norby", True, None, "good"),
        "Variant B": ("Title B", "", "Norby", True, None, "good"),
    }
    assert deployment.run(plans.start_campaigns, EXAMPLE).isEmpty()
    assert (
        len(collect_by_key(deployment.warehouse.read("jobs"), "job_id", "status")) == 3
    )
    stored_df = deployment.warehouse.read("campaigns")
    assert collect_by_key(
        stored_df, "campaign_id", "status", "variant_a_job", "variant_b_job"
    ) == {
        "good": ("Active", *collect_by_key(variants_df, "variant", "job_id").values()),
        "lopsided": ("Planning", None, None),
        "baseless": ("Planning", None, None),
        "cancelled": ("Cancelled", None, None),
    }
    split_error = ("lopsided", "Traffic split must be between 10% and 90%")
    assert deployment.rows("campaign_quarantine") == [
        ("baseless", "Base job not found"),
        split_error,
    ]

    deployment.run(lambda tx: tx.append("jobs", make_df(spark, "jobs", [job("late")])))
    variants_df = deployment.run(plans.start_campaigns, EXAMPLE)
    assert rows(variants_df, "campaign_id") == [("baseless",)] * 2
    assert deployment.rows("campaign_quarantine") == [split_error]


def test_significance_and_winner_for_known_counts(deployment):
    expected_by_counts = {
        (0, 0): (None, 0, NO_WINNER),
        (10, 10): (0, 0, NO_WINNER),
        (3, 0): (3, 74.21875, NO_WINNER),
        (87, 63): (3.84, 95, NO_WINNER),
        (0, 4): (4, 95, "Variant B"),
        (30, 10): (10, 95, "Variant A"),
    }
    for a, b in expected_by_counts:
        applicants = applications(f"{a}:{b}-a", a) + applications(f"{a}:{b}-b", b)
        deployment.deliver(
            campaigns=[make_completed_campaign(f"{a}:{b}")], applicants=applicants
        )
    single_arm = make_completed_campaign(
        "one arm", variant_a_job="", variant_b_job="0:4-b"
    )
    deployment.deliver(campaigns=[single_arm], applicants=applications("", 50))

    result_df = deployment.query(queries.evaluate_campaigns)
    assert collect_by_key(
        result_df, "campaign_id", "chi_square", "confidence_level", "winner"
    ) == {
        **{f"{a}:{b}": expected for (a, b), expected in expected_by_counts.items()},
        "one arm": (None, 0, NO_WINNER),
    }


def test_reevaluation_overwrites_only_result_columns(deployment):
    days = [
        date(2023, 12, 31),
        date(2024, 1, 1),
        date(2024, 1, 20),
        date(2024, 1, 21),
        None,
    ]
    deployment.deliver(
        campaigns=[
            make_completed_campaign("done"),
            campaign("running", "Active", variant_a_job="done-a"),
        ],
        applicants=[row for day in days for row in applications("done-a", 1, day)],
    )
    original_df = deployment.warehouse.read("campaigns")
    columns = ("campaign_id", "a_applications", "winner")

    deployment.run(plans.evaluate_campaigns)
    assert deployment.rows("campaigns", *columns) == [
        ("done", 2, NO_WINNER),
        ("running", None, None),
    ]
    deployment.deliver(applicants=applications("done-a", 3)).run(
        plans.evaluate_campaigns
    )
    assert deployment.rows("campaigns", *columns)[0] == ("done", 5, "Variant A")
    assert (
        "leads by 5.00 percentage points"
        in deployment.rows("campaigns", "conclusion")[0][0]
    )
    assert deployment.rows("campaigns", *original_df.columns) == rows(original_df)


@pytest.mark.parametrize("data", ["built", "sf0.01", "odd"])
def test_conclusions_match_chi_square_in_exact_arithmetic(
    deployment, example_data, data
):
    view_counts = [(100, 300), (None, -5), (0, 10), (2**62, 2**61), (None, None)]
    arms = {"variant_a_job": "a", "variant_b_job": "b"}
    deployment.deliver(
        campaigns=[
            campaign(
                f"{va}:{vb}", "Active", variant_a_views=va, variant_b_views=vb, **arms
            )
            for va, vb in view_counts
        ],
        applicants=applications("a", 87) + applications("b", 63),
    )
    data_dir = deployment.source if data == "built" else example_data(data)
    results = records(queries.campaign_conclusions(deployment.spark, data_dir))
    launched_sql = (
        f"SELECT * FROM ({ARM_COUNTS}) WHERE status IN ('Active', 'Completed')"
    )
    reference_by_id = {
        row["campaign_id"]: row for row in records(run_sql(data_dir, launched_sql))
    }
    assert len(results) == len(reference_by_id)

    for result in results:
        reference = reference_by_id.pop(result["campaign_id"])
        views = {}
        for arm in "ab":
            tracked_views = reference[f"variant_{arm}_views"]
            has_job = bool(reference[f"variant_{arm}_job"])
            views[arm] = has_job * (
                100 if tracked_views is None else max(tracked_views, 0)
            )
        rates = [reference[arm] / views[arm] * 100 if views[arm] else 0 for arm in "ab"]
        chi_square = None
        if all(views.values()) and reference["a"] + reference["b"]:
            pooled_rate = Fraction(reference["a"] + reference["b"], sum(views.values()))
            expected = {arm: pooled_rate * views[arm] for arm in "ab"}
            chi_square = sum(
                (reference[arm] - expected[arm]) ** 2 / expected[arm] for arm in "ab"
            )
        significant = chi_square is not None and chi_square > Fraction("3.84")
        winner = (
            ("Variant A" if rates[0] > rates[1] else "Variant B")
            if significant
            else NO_WINNER
        )

        assert [result["a_rate"], result["b_rate"]] == pytest.approx(rates)
        assert result["chi_square"] == pytest.approx(chi_square and float(chi_square))
        assert (result["winner"], result["caution"]) == (winner, not significant)
        assert result["gap_pp"] == pytest.approx(
            abs(rates[0] - rates[1]) if significant else None
        )
        for substring in (
            reference["test_name"],
            winner,
            *(f"{rate:.2f}" for rate in rates),
        ):
            assert substring in result["conclusion"]


def test_winning_job_is_cloned_once_per_campaign(deployment):
    winner = job("won-b", city="Norby", campaign_id="won", variant="Variant B")
    deployment.deliver(
        jobs=[winner],
        campaigns=[
            make_completed_campaign("won"),
            make_completed_campaign("won again", variant_a_job="won-b"),
            make_completed_campaign("lost"),
            make_completed_campaign("tied"),
        ],
        applicants=applications("won-b", 9) + applications("lost-a", 9),
    )
    for _ in range(2):
        outcomes_df = deployment.run(plans.clone_winners, EXAMPLE)
    assert collect_by_key(outcomes_df, "campaign_id", "outcome", "winning_job_id") == {
        "won": ("cloned", "won-b"),
        "won again": ("cloned", "won-b"),
        "lost": ("job_missing", "lost-a"),
        "tied": ("no_winner", None),
    }
    clones_df = deployment.warehouse.read("jobs").filter(F.col("job_id") != "won-b")
    clones = collect_by_key(
        clones_df, "job_id", "job_title", "city", "campaign_id", "variant"
    )
    assert (
        list(clones.values())
        == [("Title of won-b (Optimized)", "Norby", None, None)] * 2
    )


def test_flags_sample_ratio_mismatch(deployment):
    views = {"as planned": (300, 700), "lopsided": (500, 500), "untracked": (None, 700)}
    deployment.deliver(
        campaigns=[
            make_completed_campaign(
                name, traffic_split=30, variant_a_views=a, variant_b_views=b
            )
            for name, (a, b) in views.items()
        ]
    )
    assert rows(deployment.query(queries.campaign_traffic_check)) == [
        ("as planned", 30, 30.0, 0.0, False),
        ("lopsided", 30, 50.0, pytest.approx(200**2 / 300 + 200**2 / 700), True),
    ]


def test_daily_significance_is_not_monotonic(deployment):
    deployment.deliver(
        campaigns=[
            make_completed_campaign(
                "t", start_date=date(2024, 1, 28), end_date=date(2024, 3, 1)
            ),
            make_completed_campaign(
                "future", start_date=date(2024, 2, 1), end_date=date(2024, 3, 1)
            ),
        ],
        applicants=applications("t-a", 4, date(2024, 1, 29))
        + applications("t-b", 4, date(2024, 1, 31)),
    )
    first_significant_day = date(2024, 1, 29)
    assert sorted(rows(deployment.query(queries.campaign_daily_significance))) == [
        ("t", date(2024, 1, 28), 0, 0, None, False, None),
        ("t", date(2024, 1, 29), 4, 0, 4.0, True, first_significant_day),
        ("t", date(2024, 1, 30), 4, 0, 4.0, True, first_significant_day),
        ("t", date(2024, 1, 31), 4, 4, 0.0, False, first_significant_day),
    ]


def test_lineage_stops_at_missing_links_and_marks_cycles(deployment):
    base_jobs = {"c1": "origin", "c2": "child", "c3": "deleted", "c4": "loop"}
    campaign_by_job = {
        "origin": None,
        "child": "c1",
        "grandchild": "c2",
        "orphan": "c3",
        "stray": "c9",
    }
    campaign_by_job |= {"loop": "c4", "below loop": "c4"}
    deployment.deliver(
        jobs=[
            job(job_id, campaign_id=name) for job_id, name in campaign_by_job.items()
        ],
        campaigns=[
            campaign(name, base_job_id=job_id) for name, job_id in base_jobs.items()
        ],
        applicants=applications("origin", 1) + applications("grandchild", 2),
    )
    assert rows(deployment.query(queries.job_lineage)) == [
        ("below loop", None, None, None, True),
        ("child", "origin", 1, 3, False),
        ("grandchild", "origin", 2, 3, False),
        ("loop", None, None, None, True),
        ("origin", "origin", 0, 3, False),
        ("orphan", "orphan", 0, 0, False),
        ("stray", "stray", 0, 0, False),
    ]
