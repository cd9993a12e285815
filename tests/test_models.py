"""Tests that evaluate models on held-out data and check for data leakage."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import product

import pandas as pd
import pytest

from hireloom import DateRange, Warehouse
from hireloom.plans import campaigns, learning
from hireloom.queries import predictions
from hireloom.queries.common import EXAMPLE
from tests.support import (
    applicant,
    assert_same_rows,
    at,
    collect_by_key,
    campaign,
    job,
    records,
    rows,
)

CUTOFF = at("2024-01-15")
EARLIER = at("2024-01-01")


@pytest.fixture(params=["sf0.01", "odd"])
def data(request, example_data):
    return example_data(request.param)


@pytest.fixture
def warehouse(spark, data, tmp_path):
    return Warehouse(spark, str(tmp_path / "models"), data)


def table(data_dir, name):
    return records(f"{data_dir}/{name}.parquet")


def test_scores_rank_accepted_above_rejected_without_label_leakage(
    warehouse, data, deployment
):
    scores_df = warehouse.run(learning.train_candidate_score, CUTOFF)
    scores = collect_by_key(scores_df, "applicant_id", "score")
    applicants = table(data, "applicants")
    holdout = [row for row in applicants if row["creation"] >= CUTOFF]
    assert scores.keys() == {row["applicant_id"] for row in holdout}
    assert all(0 <= score <= 1 for score in scores.values())

    accepted, rejected = (
        [scores[row["applicant_id"]] for row in holdout if row["status"] == status]
        for status in ("Accepted", "Rejected")
    )
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in accepted for neg in rejected
    )
    auc = u_statistic / len(accepted) / len(rejected)
    assert auc >= 0.7
    reported_metrics = rows(warehouse.read("candidate_score/quality"))
    assert reported_metrics == [
        (len(accepted) + len(rejected), pytest.approx(auc, abs=0.001))
    ]

    saved_model_scores_df = warehouse.run(
        learning.score_applicants, DateRange(first=CUTOFF.date())
    )
    assert_same_rows(rows(saved_model_scores_df), rows(scores_df))

    for row in holdout:
        row["status"] = "Open"
    masked_applicants = [
        row | {"applicant_name": None, "email": None} for row in applicants
    ]
    deployment.deliver(applicants=masked_applicants, jobs=table(data, "jobs"))
    masked_scores = collect_by_key(
        deployment.query(predictions.score_candidates), "applicant_id", "score"
    )
    assert masked_scores == pytest.approx(scores, abs=1e-6)


def test_score_defaults_to_half_with_single_class_training_data(deployment):
    training_applicant = applicant("past", status="Rejected", creation=EARLIER)
    deployment.deliver(
        applicants=[training_applicant, applicant("new", status="Accepted")]
    )
    assert rows(deployment.query(predictions.score_candidates)) == [("new", 0.5)]


def test_inference_without_trained_model_raises(deployment):
    with pytest.raises(LookupError, match="job_category"):
        deployment.run(learning.classify_jobs, DateRange())


def test_predicted_demand_correlates_with_actuals_without_leakage(
    warehouse, data, deployment
):
    cutoff = at("2024-01-10")
    creation_by_job = {row["job_id"]: row["creation"] for row in table(data, "jobs")}
    applicants = [
        row for row in table(data, "applicants") if row["job_id"] in creation_by_job
    ]
    actual_demand = Counter(
        row["job_id"]
        for row in applicants
        if timedelta(0)
        <= row["creation"] - creation_by_job[row["job_id"]]
        < timedelta(days=7)
    )
    predictions_df = warehouse.run(learning.train_job_demand, EXAMPLE, cutoff)
    assert collect_by_key(predictions_df, "job_id", "actual_applications") == {
        job_id: actual_demand[job_id] if creation < at("2024-01-24") else None
        for job_id, creation in creation_by_job.items()
        if creation >= cutoff
    }
    ranks = pd.DataFrame(records(predictions_df)).dropna().rank()
    assert ranks.predicted_applications.corr(ranks.actual_applications) >= 0.45
    assert rows(warehouse.read("job_demand/quality"), "held_out") == [(len(ranks),)]

    saved_model_predictions_df = warehouse.run(
        learning.predict_demand, EXAMPLE, DateRange(first=cutoff.date())
    )
    assert_same_rows(rows(saved_model_predictions_df), rows(predictions_df))

    training_applicants = [row for row in applicants if row["creation"] < cutoff]
    deployment.deliver(applicants=training_applicants, jobs=table(data, "jobs"))
    compared_columns = ("job_id", "predicted_applications")
    without_holdout_df = deployment.query(predictions.predict_job_demand)
    assert_same_rows(
        rows(without_holdout_df, *compared_columns),
        rows(predictions_df, *compared_columns),
    )


@pytest.mark.parametrize(("past_jobs", "each_drew"), [(0, 0), (1, 0), (1, 3), (2, 3)])
def test_predicted_demand_equals_historical_mean_with_minimal_training_data(
    deployment, past_jobs, each_drew
):
    training_job_ids = [f"J{i}" for i in range(past_jobs)]
    deployment.deliver(
        jobs=[
            job("new"),
            *(job(job_id, creation=EARLIER) for job_id in training_job_ids),
        ],
        applicants=[
            applicant(f"{job_id}-{n}", job_id, creation=EARLIER)
            for job_id in training_job_ids
            for n in range(each_drew)
        ],
    )
    predictions_df = deployment.query(predictions.predict_job_demand)
    assert rows(predictions_df) == [("new", pytest.approx(each_drew), 0)]


def test_category_model_meets_accuracy_threshold_on_holdout(warehouse, data):
    jobs = table(data, "jobs")
    training_jobs = [row for row in jobs if row["creation"] < CUTOFF]
    training_labels = {
        row["job_id"]: row["designation"] for row in training_jobs if row["designation"]
    }
    predicted_rows = records(warehouse.run(learning.train_job_category, CUTOFF))
    assert sorted(
        [*training_labels, *(row["job_id"] for row in predicted_rows)]
    ) == sorted(row["job_id"] for row in jobs)
    assert {row["predicted_category"] for row in predicted_rows} <= set(
        training_labels.values()
    )
    assert all(0 <= row["confidence"] <= 1 for row in predicted_rows)

    labelled_rows = [row for row in predicted_rows if row["designation"]]
    is_correct = [
        row["predicted_category"] == row["designation"] for row in labelled_rows
    ]
    accuracy = sum(is_correct) / len(is_correct)
    assert accuracy >= 0.85
    assert rows(warehouse.read("job_category/quality")) == [
        (len(is_correct), pytest.approx(accuracy))
    ]
    saved_model_predictions = records(
        warehouse.run(learning.classify_jobs, DateRange())
    )
    assert all(row in saved_model_predictions for row in predicted_rows)


@pytest.mark.parametrize(
    ("designation", "expected"), [("", (None, None)), ("Cook", ("Cook", 1.0))]
)
def test_category_model_handles_zero_or_one_class(deployment, designation, expected):
    training_job = job("past", designation=designation, creation=EARLIER)
    deployment.deliver(
        jobs=[training_job, job("new", designation="Never seen", job_title="")]
    )
    predictions_df = deployment.query(predictions.predict_job_category)
    assert (
        collect_by_key(predictions_df, "job_id", "predicted_category", "confidence")[
            "new"
        ]
        == expected
    )


def test_category_model_handles_thousands_of_classes(deployment):
    training_jobs = [
        job(str(n), job_title=f"Trade{n}", designation=f"D{n}", creation=EARLIER)
        for n in range(2_001)
    ]
    deployment.deliver(jobs=[*training_jobs, job("new", job_title="Senior trade1234")])
    predictions_df = deployment.query(predictions.predict_job_category)
    assert rows(predictions_df, "job_id", "predicted_category") == [("new", "D1234")]


def test_forecast_captures_trend_and_weekly_seasonality(deployment):
    def get_daily_volume(day):
        return (40 + (day - date(2023, 12, 1)).days) * (1 if day.weekday() >= 5 else 3)

    days = [date(2023, 12, 1) + timedelta(offset) for offset in range(47)]
    deployment.deliver(
        applicants=[
            *(
                applicant(f"{d}/{n}", creation=at(str(d)))
                for d in days
                for n in range(get_daily_volume(d))
            ),
            applicant("dried up", source="Radio", creation=at("2020-01-01")),
            applicant("not yet known", source="Fair", creation=at("2024-01-17")),
        ]
    )
    forecast = rows(deployment.query(predictions.forecast_applications))
    horizon = [date(2024, 1, day) for day in range(17, 31)]
    assert [row[:2] for row in forecast] == list(product(("Radio", "Unknown"), horizon))
    for source, day, predicted, actual in forecast:
        assert predicted == pytest.approx(
            get_daily_volume(day) if source == "Unknown" else 0, rel=0.05
        )
        assert actual == 0


@pytest.mark.parametrize(
    ("name", "tolerance"), [("sf0.01", 0.3), ("odd", 0.3), ("sf0.1", 0.1)]
)
def test_forecast_error_is_within_tolerance(spark, example_data, name, tolerance):
    forecast = records(predictions.forecast_applications(spark, example_data(name)))
    actual_counts = Counter(
        ("Unknown" if row["source"] is None else row["source"], row["creation"].date())
        for row in table(example_data(name), "applicants")
    )
    assert all(
        row["actual"] == actual_counts[row["source"], row["day"]] for row in forecast
    )
    total_abs_error = sum(abs(row["forecast"] - row["actual"]) for row in forecast)
    assert total_abs_error <= tolerance * sum(row["actual"] for row in forecast)


def check_recommendations(spark, data_dir):
    """Validate each candidate's recommendations and return the hit rate.

    Each candidate must get five eligible jobs they haven't applied for, or all of them if
    fewer remain.
    """
    cutoff = at("2024-01-24")
    jobs_by_id = {row["job_id"]: row for row in table(data_dir, "jobs")}
    eligible_ids = {
        job_id
        for job_id, row in jobs_by_id.items()
        if row["status"] == "Open" and EARLIER <= row["creation"] < cutoff
    }
    history = defaultdict(set)
    holdout = defaultdict(set)
    recommendations = defaultdict(list)
    for row in table(data_dir, "applicants"):
        email = (row["email"] or "").strip(" ").lower()
        if email and row["job_id"] in jobs_by_id:
            (history if row["creation"] < cutoff else holdout)[email].add(row["job_id"])
    for email, *recommendation in sorted(
        rows(predictions.recommend_jobs(spark, data_dir))
    ):
        recommendations[email].append(recommendation)
    assert recommendations.keys() <= history.keys()

    hits = []
    for email, applied_ids in history.items():
        available_ids = eligible_ids - applied_ids
        positions, job_ids, scores = (
            zip(*recommendations[email]) if recommendations[email] else ((), (), ())
        )
        assert list(positions) == list(range(1, min(len(available_ids), 5) + 1))
        assert len(set(job_ids)) == len(job_ids) and set(job_ids) <= available_ids
        assert all(map(math.isfinite, scores)) and list(scores) == sorted(
            scores, reverse=True
        )
        if holdout[email] & available_ids:
            hits.append(bool(holdout[email] & set(job_ids)))
    return sum(hits) / max(len(hits), 1)


def test_recommendations_meet_hit_rate_threshold_without_leakage(
    spark, data, deployment
):
    assert check_recommendations(spark, data) >= 0.15
    training_applicants = [
        row for row in table(data, "applicants") if row["creation"] < at("2024-01-24")
    ]
    deployment.deliver(applicants=training_applicants, jobs=table(data, "jobs"))
    without_holdout_df = deployment.query(predictions.recommend_jobs)
    assert rows(without_holdout_df) == rows(predictions.recommend_jobs(spark, data))


def test_recommends_remaining_eligible_jobs_to_high_volume_applicants(deployment):
    rng = random.Random(8)
    job_ids = [f"J{i}" for i in range(60)]
    job_attributes = [
        {},
        {"country": "Norland", "department": "Sales"},
        {"country": "Norland"},
    ]
    deployment.deliver(
        jobs=[job(job_id, **rng.choice(job_attributes)) for job_id in job_ids]
        + [job("x", status=None)],
        applicants=[
            applicant(
                f"{sample_size}/{job_id}", job_id, email=f"{sample_size}@mail.example"
            )
            for sample_size in (0, 1, 20, 50, 55, 57, 60)
            for job_id in ["x", *rng.sample(job_ids, sample_size)]
        ],
    )
    check_recommendations(deployment.spark, deployment.source)


def make_wording_experiments(num_experiments, make_variant):
    """Build jobs, campaigns and applicants for A/B tests of job ads for cooks.

    `make_variant(index, variant)` returns a variant's title words, view count and
    application count.
    """
    jobs, experiments, applicants = [], [], []
    for index in range(num_experiments):
        fields = {}
        for variant in "ab":
            job_id, (title_words, views, num_applications) = (
                f"{index}{variant}",
                make_variant(index, variant),
            )
            fields |= {
                f"variant_{variant}_job": job_id,
                f"variant_{variant}_views": views,
            }
            title = " ".join(["Cook", *title_words])
            jobs.append(
                job(job_id, job_title=title, designation="Cook", status="Closed")
            )
            applicant_fields = {"application_date": date(2024, 1, 10)}
            applicants += [
                applicant(f"{job_id}/{n}", job_id, **applicant_fields)
                for n in range(num_applications)
            ]
        if index % 2:
            # Simulate untracked views, leaving only the planned traffic split.
            a_views, b_views = (
                fields.pop(f"variant_{variant}_views") for variant in "ab"
            )
            fields["traffic_split"] = round(100 * a_views / (a_views + b_views))
        experiments.append(campaign(str(index), "Completed", **fields))
    return {"jobs": jobs, "campaigns": experiments, "applicants": applicants}


def test_recovers_simulated_wording_effects_with_mixed_traffic_splits(deployment):
    rng = random.Random(9)
    rate_multipliers = {
        "remote": 2.0,
        "ninja": 0.5,
        "friendly": 1,
        "modern": 1,
        "local": 1,
        "team": 1,
    }

    def make_variant(index, variant):
        title_words = [word for word in rate_multipliers if rng.random() < 0.4]
        views = rng.choice([200, 800])
        conversion_rate = (0.03 + index % 5 / 100) * math.prod(
            map(rate_multipliers.get, title_words)
        )
        return title_words, views, rng.binomialvariate(views, conversion_rate)

    open_jobs = [
        job("poor", job_title="Baker NINJA", designation=" cook"),
        job("fine", job_title="Remote baker", designation="Cook"),
        job("another trade", job_title="Ninja driver", designation="Driver"),
    ]
    deployment.deliver(**make_wording_experiments(80, make_variant)).deliver(
        jobs=open_jobs
    )
    suggestions_df = deployment.run(campaigns.suggest_wording)
    effects_df = deployment.warehouse.read("wording_effects")
    assert collect_by_key(effects_df.where("significant"), "word", "lift_pct") == {
        "remote": pytest.approx(100, abs=30),
        "ninja": pytest.approx(-50, abs=15),
    }
    assert rows(suggestions_df, "job_id", "field", "action", "word") == [
        ("poor", "title", "add", "remote"),
        ("poor", "title", "drop", "ninja"),
    ]


def test_lift_is_zero_for_equal_conversion_rates_with_unequal_traffic(deployment):
    variants = {"a": ([], 200, 10), "b": (["zorble"], 800, 40)}
    deployment.deliver(
        **make_wording_experiments(30, lambda index, variant: variants[variant])
    )
    lifts = rows(
        deployment.query(predictions.ad_word_lifts), "word", "lift_pct", "significant"
    )
    assert lifts == [("zorble", pytest.approx(0, abs=1e-9), False)]


def test_multiple_comparisons_produce_no_false_positive_suggestions(deployment):
    rng = random.Random(10)
    vocabulary = ["".join(letters) for letters in product("abcdefg", repeat=3)]

    def make_variant(index, variant):
        views = rng.choice([100, 400])
        return rng.sample(vocabulary, 30), views, rng.binomialvariate(views, 0.05)

    deployment.deliver(**make_wording_experiments(100, make_variant)).deliver(
        jobs=[job("open", designation="Cook")]
    )
    assert deployment.run(campaigns.suggest_wording).isEmpty()
    assert (
        deployment.warehouse.read("wording_effects")
        .where("abs(z_score) > 1.645")
        .count()
        > 10
    )
