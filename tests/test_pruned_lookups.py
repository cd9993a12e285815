"""Test that rows read for a small batch stay roughly flat as history grows. Data is synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hireloom.operators.intake import application_key
from hireloom.operators.joins import key_filter, narrow
from hireloom.plans import application_keys, intake, maintenance, posting, vacancies
from hireloom.queries.common import EXAMPLE
from hireloom.session import MAX_PUSHDOWN_KEYS, configured
from hireloom.sources import layouts
from hireloom.sources.layouts import TableLayout
from hireloom.sources.scratch import materialize
from hireloom.sources.tables import create_local_df
from hireloom.streaming import applications, postings
from tests import support
from tests.support import (
    Deployment,
    applicant,
    event,
    executed_plan,
    make_df,
    job,
    make_job_save,
    measured,
    response,
    rows,
)

SHORT, LONG = 6_000, 60_000


def application(event_id, number, email):
    return event(event_id, {"job_id": make_board_id(number), "candidate_email": email})


def job_id(number):
    return f"J{number:06d}"


def make_board_id(number):
    """Return a board ID that sorts differently from the job ID, so only Bloom filters can prune."""
    return f"B{number * 7_919 % 100_003}"


@pytest.fixture(scope="module")
def histories(spark, tmp_path_factory):
    """Yield two (deployment, size) pairs, seeded with unsorted history and one ingested batch."""

    def build_deployment(size):
        numbers = random.Random(1).sample(range(size), size)
        pending_fields = {"status": "Draft", "integration_method": "API"}
        deployment = Deployment(spark, tmp_path_factory.mktemp("history")).deliver(
            jobs=(job(job_id(n)) for n in numbers),
            postings=(
                support.posting(f"P{n}", job_id(n), board_job_id=make_board_id(n))
                | (pending_fields if n == 77 else {})
                for n in numbers
            ),
            applicants=(
                applicant(str(n), job_id(n), email=f"{n}@old.example") for n in numbers
            ),
            application_events=[application(0, 0, "first@new.example")],
        )
        applications.take_in_applications(
            deployment.warehouse, EXAMPLE
        ).awaitTermination()
        return deployment, size

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(layouts, "GROUP_ROWS", 500)
        patch.setattr(layouts, "PAGE_ROWS", 100)
        for name in maintenance.CLUSTERED_INPUTS:
            layout = layouts.LAYOUTS[name]
            patch.setitem(
                layouts.LAYOUTS,
                name,
                TableLayout("job_id", layout.also_found_by, (), 3_000),
            )
        yield [build_deployment(SHORT), build_deployment(LONG)]


def measure_rows_read(spark, histories, action):
    """Return rows read with the long history, asserting it is under 1.5x the short history's."""
    counts = []
    for deployment, size in histories:
        with measured(spark) as metrics:
            action(deployment, size)
        counts.append(metrics["read"])
    assert 0 < counts[1] < 1.5 * counts[0]
    return counts[1]


def test_small_batch_ingestion_reads_few_pages_of_keys_and_postings(spark, histories):
    def ingest_batch(deployment, size):
        numbers = range(7, size, size // 5)
        batch = [
            (n, email)
            for n in numbers
            for email in (f" {n}@OLD.example", "new@x.example")
        ]
        deployment.deliver(
            application_events=[application(n, *s) for n, s in enumerate(batch, 1)]
        )
        applications.take_in_applications(
            deployment.warehouse, EXAMPLE
        ).awaitTermination()
        outcomes = Counter(deployment.rows("intake_outcomes", "outcome"))
        assert outcomes == {("accepted",): 6, ("duplicate",): 5}

    assert measure_rows_read(spark, histories, ingest_batch) < LONG / 5


def test_small_batch_uses_dynamic_partition_pruning_on_key_buckets(spark, histories):
    deployment, _ = histories[1]
    batch_df = make_df(
        spark, "applicants", [applicant("new", job_id(5), email="5@old.example")]
    )
    with configured(spark, {"spark.sql.maxMetadataStringLength": "2000"}), measured(
        spark
    ) as metrics:
        stored_keys = deployment.run(application_keys.stored)
        plan = executed_plan(
            stored_keys.among(materialize(batch_df.select(application_key())))
        )
    assert "dynamicpruningexpression(bucket" in plan and "EqualTo(digest" in plan
    assert metrics["read"] < 200


def test_bloom_filters_prune_row_groups_for_board_id_lookups(spark, histories):
    deployment, _ = histories[1]
    keys = [
        (make_board_id(n),)
        for n in (*range(11, LONG, LONG // 12), *range(LONG, LONG + 100))
    ]
    keys_df = create_local_df(spark, keys, "board_job_id string")
    with measured(spark) as metrics:
        assert (
            narrow(
                deployment.warehouse.read("postings"), keys_df, "board_job_id"
            ).count()
            == 12
        )
    assert metrics["read"] <= 15 * layouts.GROUP_ROWS


def test_posting_saved_jobs_avoids_full_scan_of_postings_and_jobs(spark, histories):
    def post_batch(deployment, size):
        job_ids = ["J-new", *map(job_id, range(3, size, size // 12))]
        deployment.deliver(
            jobs=[job("J-new")],
            record_changes=[
                make_job_save(n, key, "2024-01-20") for n, key in enumerate(job_ids)
            ],
        )
        postings.post_saved_jobs(deployment.warehouse, EXAMPLE).awaitTermination()
        assert deployment.rows("posting_triggers") == [("J-new", 0)]

    assert measure_rows_read(spark, histories, post_batch) < LONG / 10


def test_merging_api_response_and_job_change_avoids_full_key_scan(spark, histories):
    def apply_updates(deployment, size):
        api_response = response(1, job_id(77), "B-new")
        change = make_job_save(99, job_id(77), "2024-01-20")
        deployment.run(
            posting.settle_postings, make_df(spark, "api_responses", [api_response])
        )
        deployment.run(
            vacancies.merge_saves, make_df(spark, "record_changes", [change])
        )
        job_df = deployment.warehouse.read("jobs").filter(F.col("job_id") == job_id(77))
        assert rows(job_df, "job_title", "board_job_id") == [("Save 99", "B-new")]

    for deployment, _ in histories:
        deployment.run(posting.settle_postings, make_df(spark, "api_responses", []))
    assert measure_rows_read(spark, histories, apply_updates) < LONG / 4


def test_backfill_of_selected_jobs_rewrites_only_file_covering_their_key_range(
    spark, histories
):
    def backfill(deployment, size):
        files_before = set(deployment.warehouse.read("jobs").inputFiles())
        selected_df = create_local_df(
            spark, [(job_id(n),) for n in (20, 30, 40)], "job_id string"
        )
        backfilled_df = deployment.run(posting.backfill_board_ids, selected_df)
        assert rows(backfilled_df) == [
            (job_id(n), make_board_id(n), True) for n in (20, 30, 40)
        ]
        assert (
            len(files_before - set(deployment.warehouse.read("jobs").inputFiles())) == 1
        )

    assert measure_rows_read(spark, histories, backfill) < LONG / 10


def test_deduplication_keys_include_directly_appended_applicants(deployment, spark):
    def ingest_application(event_id, email):
        application_event = event(
            event_id, {"external_id": "J1", "candidate_email": email}
        )
        result = deployment.deliver(application_events=[application_event]).run(
            intake.take_in_applications, EXAMPLE
        )
        return result.outcomes.first().outcome

    deployment.deliver(jobs=[job("J1")])
    assert ingest_application(1, "ann@mail.example") == "accepted"
    deployment.run(maintenance.compact_table, application_keys.TABLE)
    manual_entry_df = make_df(
        spark, "applicants", [applicant("A", "J1", email="Bo@mail.example")]
    )
    deployment.run(lambda tx: tx.append("applicants", manual_entry_df))
    assert ingest_application(2, "bo@mail.example") == "duplicate"


@pytest.mark.parametrize("count", [0, 1, 2, MAX_PUSHDOWN_KEYS, MAX_PUSHDOWN_KEYS + 1])
def test_pruning_keeps_all_matching_rows(spark, histories, count):
    deployment, _ = histories[0]
    keys = [(job_id(n),) for n in range(1_000, 1_000 + 3 * count, 3)]
    keys_df = create_local_df(spark, [*keys, *keys, (None,)], "job_id string")
    matched = rows(
        narrow(deployment.warehouse.read("jobs"), keys_df, "job_id").select("job_id")
    )
    assert set(keys) <= set(matched)
    assert len(matched) == count


def test_few_old_ids_in_large_batch_of_new_ids_do_not_cause_full_scan(spark, histories):
    def look_up_postings(deployment, size):
        numbers = [*range(7, size // 2, size // 10), *range(size - 2_000, size)]
        keys_df = create_local_df(
            spark, [(job_id(n),) for n in numbers], "job_id string"
        )
        assert (
            narrow(deployment.warehouse.read("postings"), keys_df, "job_id").count()
            == 2_005
        )

    assert measure_rows_read(spark, histories, look_up_postings) < LONG / 10


@pytest.mark.parametrize("others", [[], [0, 5, 10**6]], ids=["even", "with outliers"])
@pytest.mark.parametrize(
    ("kind", "spell"),
    [
        ("bigint", int),
        ("string", "é{:07d}".format),
        ("binary", lambda n: (n << 12).to_bytes(4)),
    ],
)
def test_key_filter_matches_large_key_sets_of_any_type(spark, kind, spell, others):
    def make_keys_df(numbers):
        return create_local_df(
            spark, [(spell(n),) for n in numbers] + [(None,)], f"key {kind}"
        )

    keys = [*range(500_000, 502_000), *others]
    df = make_keys_df([*keys, 3, 499_999, 502_000])
    assert rows(df.filter(key_filter(make_keys_df(keys), "key"))) == rows(
        make_keys_df(keys).dropna()
    )
