"""Tests for the daily run and monitor: failure recovery, idempotency and read isolation."""

from dataclasses import replace

import duckdb
import pytest

from hireloom import Warehouse
from hireloom.plans import daily_run, feed, monitor
from hireloom.queries import (
    feeds_sql,
    intake_sql,
    postings_sql,
    reports_sql,
    vacancies_sql,
)
from hireloom.queries.common import EXAMPLE
from hireloom.queries.common_sql import AS_OF
from hireloom.queries.postings import daily_recruiting_run
from hireloom.sources.tables import SchemaError
from tests.support import (
    make_arrow_table,
    at,
    job,
    local_path,
    posting,
    read_csv_folder,
    rows,
)

PUBLISHED_TABLES = (
    "jobs",
    "postings",
    "applicants",
    "event_quarantine",
    "notification_outbox",
)


def expected_counts_from_sql(data_dir):
    """Return each stage's expected row count by applying the stages' SQL in order in DuckDB."""
    with duckdb.connect() as conn:

        def count_rows(sql, where="true"):
            return conn.sql(f"SELECT count(*) FROM ({sql}) WHERE {where}").fetchall()[
                0
            ][0]

        for table in daily_run.INPUTS:
            conn.read_parquet(f"{data_dir}/{table}.parquet").to_table(table)
        merged_count = count_rows(vacancies_sql.MERGE_JOB_CHANGES, "action <> 'kept'")
        conn.sql(f"""
            CREATE OR REPLACE TABLE jobs AS
            (FROM jobs LIMIT 0) UNION ALL BY NAME (FROM ({vacancies_sql.MERGE_JOB_CHANGES}))
        """)
        posted_count = count_rows(postings_sql.POST_JOBS_BY_FEED)
        conn.sql(f"""
            INSERT INTO postings BY NAME
            SELECT * EXCLUDE (job_title, application_url), {AS_OF} AS creation
            FROM ({postings_sql.POST_JOBS_BY_FEED})
        """)
        accepted_count = count_rows(
            intake_sql.INTAKE_APPLICATIONS, "outcome = 'accepted'"
        )
        output_counts = count_rows(feeds_sql.REBUILD_FEED), count_rows(
            reports_sql.EXPORT_REPORT_CSV
        )
        return [merged_count, posted_count, accepted_count, *output_counts]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_each_stage_reads_upstream_output(spark, example_data, data):
    stages = rows(daily_recruiting_run(spark, example_data(data)))
    expected = zip(
        range(1, 6), daily_run.STAGES, expected_counts_from_sql(example_data(data))
    )
    assert stages == list(expected)


def collect_outputs(warehouse):
    snapshot = warehouse.snapshot()
    report = read_csv_folder(snapshot.paths("integration_report")[0])
    return (
        [rows(snapshot.read(name)) for name in PUBLISHED_TABLES],
        rows(feed.feed_entries(snapshot)),
        report,
    )


def test_run_resumed_after_each_stage_failure_matches_uninterrupted_run(
    spark, example_data, tmp_path, monkeypatch
):
    data_dir = example_data("sf0.001")
    baseline, interrupted = (
        Warehouse(spark, str(tmp_path / name), data_dir) for name in ("smooth", "bumpy")
    )
    expected = rows(daily_run.run_day(baseline, EXAMPLE))

    stage_calls = []

    def fail_once_after(name, stage_fn):
        def run_stage(tx, settings):
            stage_calls.append(name)
            result = stage_fn(tx, settings)
            if stage_calls.count(name) == 1:
                raise InterruptedError
            return result

        return run_stage

    stages = {
        name: fail_once_after(name, stage_fn)
        for name, stage_fn in daily_run.STAGES.items()
    }
    monkeypatch.setattr(daily_run, "STAGES", stages)
    for _ in stages:
        with pytest.raises(InterruptedError):
            daily_run.run_day(interrupted, EXAMPLE)
        assert interrupted.snapshot().version().tables == {}
    for _ in range(2):
        assert rows(daily_run.run_day(interrupted, EXAMPLE)) == expected

    assert stage_calls == [name for name in stages for _ in range(2)]
    assert collect_outputs(interrupted) == collect_outputs(baseline)


def test_invalid_input_schema_fails_before_any_write(deployment):
    deployment.deliver(resumes=make_arrow_table("resumes", []).drop_columns("content"))
    with pytest.raises(SchemaError, match="content"):
        daily_run.run_day(deployment.warehouse, EXAMPLE)
    assert not local_path(deployment.warehouse.root).exists()


@pytest.fixture
def with_failure(deployment):
    return deployment.deliver(
        jobs=[job("a")],
        postings=[
            posting("P1", "a"),
            posting("P2", "b", "Failed", creation=at("2024-01-30")),
            posting("P3", "c", "Error", creation=at("2024-01-29 23:59:59.999999")),
        ],
    )


def test_monitor_alerts_once_per_day_and_only_on_failures(with_failure):
    columns = ("failed_count", "alert", "message", "feed_jobs")
    for _ in range(2):
        log_df = monitor.run_daily_monitor(with_failure.warehouse, EXAMPLE)
        assert rows(log_df, *columns) == [(1, True, "Failed jobs in last 24hrs: 1", 1)]
    next_day_settings = replace(EXAMPLE, as_of=at("2024-02-01"))
    log_df = monitor.run_daily_monitor(with_failure.warehouse, next_day_settings)
    assert rows(log_df, *columns) == [(0, False, None, 1)]
    assert with_failure.rows("alert_outbox", "day", "failed_count") == [
        (EXAMPLE.as_of.date(), 1)
    ]


def test_failed_rebuild_is_logged_and_preserves_the_alert(with_failure, monkeypatch):
    def fail_rebuild(tx, settings):
        raise OSError("disk full")

    monkeypatch.setattr(monitor, "rebuild_feed", fail_rebuild)
    monitor.run_daily_monitor(with_failure.warehouse, EXAMPLE)
    assert with_failure.rows("monitor_log", "rebuild_error") == [
        ("OSError: disk full",)
    ]
    assert len(with_failure.rows("alert_outbox")) == 1
