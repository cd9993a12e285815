"""Tests that sketch estimates stay within their error bounds, even beyond sketch capacity."""

import math

import pytest
from pyspark.sql import functions as F

from hireloom.operators import estimates
from hireloom.queries import applicants as queries
from hireloom.queries.common_sql import EMAIL_KEY, to_utc
from hireloom.sources.tables import read_table
from tests.support import Deployment, at, job, rows, run_sql


@pytest.fixture(scope="module")
def crowded(spark, tmp_path_factory):
    """Generate 300,000 applicants for one job, with distinct emails far beyond sketch capacity."""
    deployment = Deployment(spark, tmp_path_factory.mktemp("crowded"))
    deployment.deliver(jobs=[job("J1", company="Big", creation=at("2023-12-02"))])
    row_id = F.col("id")
    # Use a long-tailed distribution so that many emails fall near the heavy-hitter threshold.
    person_id = F.when(
        row_id % 3 == 0, F.floor(F.pow(2_000, row_id / 300_000))
    ).otherwise(-row_id)
    applicants_df = spark.range(0, 300_000, 1, 12).select(
        row_id.cast("string").alias("applicant_id"),
        F.lit("J1").alias("job_id"),
        F.when(row_id % 100 != 1, F.concat(person_id, F.lit("@Mail.example"))).alias(
            "email"
        ),
        F.when(row_id % 2 == 0, "Website").alias("source"),
        F.timestamp_seconds(at("2023-12-01").timestamp() + row_id * row_id % 5e6).alias(
            "creation"
        ),
    )
    empty_df = read_table(spark, deployment.source, "applicants").limit(0)
    full_schema_df = empty_df.unionByName(applicants_df, allowMissingColumns=True)
    full_schema_df.write.mode("append").parquet(
        f"{deployment.source}/applicants.parquet"
    )
    return deployment.source


@pytest.fixture(params=["crowded", "sf0.01", "odd"])
def data(request, example_data):
    if request.param == "crowded":
        return request.getfixturevalue("crowded")
    return example_data(request.param)


def test_reach_is_close_to_the_distinct_count(spark, data):
    exact_sql = f"""
        SELECT company, coalesce(month, 'all'), count(*), count(DISTINCT email_key)
        FROM (
            SELECT company, {EMAIL_KEY} AS email_key,
                strftime({to_utc("applicants.creation")}, '%Y-%m') AS month
            FROM applicants JOIN jobs USING (job_id))
        WHERE email_key IS NOT NULL AND company IS NOT NULL GROUP BY company, ROLLUP (month)
    """
    approx_rows = rows(queries.approx_candidate_reach(spark, data))
    for approx_row, exact_row in zip(
        approx_rows, rows(run_sql(data, exact_sql)), strict=True
    ):
        assert approx_row[:3] == exact_row[:3]
        assert abs(approx_row[3] - exact_row[3]) <= 0.04 * exact_row[3]


def test_reach_ignores_duplicates_case_and_row_order(spark, crowded):
    applicants_df, jobs_df = (
        read_table(spark, crowded, name) for name in ("applicants", "jobs")
    )
    duplicated_df = applicants_df.union(
        applicants_df.withColumn("email", F.upper("email"))
    ).repartition(5)
    columns = ("company", "period", "candidates")
    expected = rows(
        estimates.estimate_candidate_reach(applicants_df.coalesce(1), jobs_df), *columns
    )
    assert (
        rows(estimates.estimate_candidate_reach(duplicated_df, jobs_df), *columns)
        == expected
    )


def test_quantile_rank_error_is_within_half_a_percent(spark, data):
    exact_sql = """
        SELECT coalesce(source, 'Unknown'), list(hours ORDER BY hours)
        FROM (
            SELECT source, (epoch_us(a.creation) - epoch_us(j.creation)) / 3.6e9 AS hours
            FROM applicants a JOIN jobs j USING (job_id))
        WHERE hours >= 0 GROUP BY 1
    """
    hours = dict(rows(run_sql(data, exact_sql)))
    approx_rows = rows(queries.approx_time_to_apply(spark, data))
    assert [row[:2] for row in approx_rows] == [
        (source, len(hours[source])) for source in hours
    ]
    for source, num_rows, *quantiles in approx_rows:
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = max(math.floor((probability - 0.005) * num_rows), 1)
            max_rank = min(math.ceil((probability + 0.005) * num_rows) + 1, num_rows)
            assert (
                hours[source][min_rank - 1] <= estimate <= hours[source][max_rank - 1]
            )


def test_finds_all_frequent_emails_and_excludes_rare_ones(spark, data):
    exact_sql = f"SELECT {EMAIL_KEY} AS key, count(*) FROM applicants WHERE key IS NOT NULL GROUP BY 1"
    counts = dict(rows(run_sql(data, exact_sql)))
    total = sum(counts.values())
    approx_rows = rows(queries.approx_frequent_candidates(spark, data))
    frequent_keys = {key for key, count in counts.items() if count >= total / 1000}
    assert frequent_keys and frequent_keys <= {key for key, _, _ in approx_rows}
    for key, estimate, reported_total in approx_rows:
        assert reported_total == total
        assert (
            counts[key] >= total / 2000 and 0 <= estimate - counts[key] <= total / 2000
        )
