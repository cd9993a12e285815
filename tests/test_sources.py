"""Tests for typed reads, schema validation and CSV I/O."""

import os
import random
from datetime import date, datetime, timedelta, timezone

import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from hireloom import DateRange, Settings
from hireloom.sources.csv_files import read_csv, write_csv
from hireloom.sources.footers import validate_file_schemas
from hireloom.sources.increments import check_deliveries
from hireloom.sources.tables import (
    Between,
    SchemaError,
    read_table,
    scan,
    create_local_df,
    repartition_across_cores,
)
from tests.support import (
    applicant,
    make_arrow_table,
    at,
    collect_by_key,
    measured,
    read_csv_folder,
    rows,
)


def test_settings_normalize_to_utc_and_omit_secret_from_repr():
    # The secret is a dummy value.
    tokyo_time = datetime(2024, 1, 31, 9, tzinfo=timezone(timedelta(hours=9)))
    settings = Settings(tokyo_time, "https://site.example/", webhook_secret="hush")
    assert (
        settings.as_of == Settings(datetime(2024, 1, 31), "").as_of == at("2024-01-31")
    )
    assert settings.report_range() == DateRange(date(2024, 1, 1), date(2024, 1, 31))
    assert settings.feed_url == "https://site.example/files/jobs.xml"
    assert "hush" not in repr(settings)


def test_scan_combines_equality_list_and_range_filters(spark):
    df = create_local_df(spark, enumerate([*"abababab", None]), "n int, k string")
    assert rows(scan(df, ["n"], {"k": "a", "n": Between(2, 6)})) == [(2,), (4,), (6,)]
    assert rows(scan(df, ["n"], {"k": ["a", "b"], "n": Between(low=7)})) == [(7,)]
    assert scan(df, where={"k": None}).count() == 9
    assert scan(df, where={"k": []}).count() == 0


def test_repartitions_only_large_inputs_with_few_files(spark, example_data):
    small_df, large_df = (
        read_table(spark, example_data(sf), "feeds") for sf in ("sf0.001", "sf0.1")
    )
    assert repartition_across_cores(small_df) is small_df
    assert (
        repartition_across_cores(large_df).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )


def check_applicants(deployment):
    deployment.run(check_deliveries, ["applicants"])


def test_schema_validation_allows_extra_columns(deployment):
    table = make_arrow_table("applicants", [applicant("a")])
    check_applicants(
        deployment.deliver(applicants=table.append_column("extra", pa.array([1])))
    )


def test_schema_validation_rejects_file_with_missing_column(deployment):
    deployment.deliver(
        applicants=make_arrow_table("applicants", [applicant("a")]).drop_columns(
            "email"
        )
    )
    with pytest.raises(SchemaError, match="email is missing"):
        check_applicants(deployment)


def test_schema_validation_rejects_file_with_type_mismatch(deployment):
    table = make_arrow_table("applicants", [applicant("a")]).drop_columns("phone")
    deployment.deliver(applicants=table.append_column("phone", pa.array([5551234])))
    with pytest.raises(SchemaError):
        check_applicants(deployment)
    latest_file = max(
        deployment.folder.glob("source/applicants.parquet/*"), key=os.path.getmtime
    )
    with pytest.raises(SchemaError, match="phone is bigint, not string"):
        validate_file_schemas(deployment.spark, {"applicants": [str(latest_file)]})


def test_schema_validation_stage_count_is_independent_of_file_count(deployment, spark):
    stage_counts = []
    for file_count in (2, 25):
        for index in range(file_count):
            table = make_arrow_table("applicants", [applicant("a")])
            deployment.deliver(
                applicants=table.append_column(f"extra{index}", pa.array([1]))
            )
        with measured(spark) as metrics:
            check_applicants(deployment)
        stage_counts.append(metrics["stages"])
    assert stage_counts[0] == stage_counts[1] <= 4

    deployment.deliver(applicants=[applicant("b")]).ruin("applicants")
    with pytest.raises(SchemaError, match="unreadable"):
        check_applicants(deployment)


def test_csv_round_trips_arbitrary_text(spark, tmp_path):
    # Synthetic strings built from characters that CSV parsers often mishandle.
    rng = random.Random(3)
    tokens = [
        '"',
        '""',
        ",",
        "\\",
        '\\"',
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "a",
        "é",
        "😀",
    ]
    tokens += ["\x00", "\x0b", "\x1a", "\x85", "\u2028", "\ufeff", "null", "'"]
    texts = tokens + [
        "".join(rng.choices(tokens, k=rng.randint(2, 6))) for _ in range(3_000)
    ]
    data = [(text, number, text) for number, text in enumerate(texts)]
    schema = "first string, number int, last string"
    folder = str(tmp_path / "csv")

    write_csv(create_local_df(spark, [*data, ("", -1, None)], schema), folder)
    expected = {number: (first, last) for first, number, last in data}
    spark_result = collect_by_key(
        read_csv(spark, folder, schema), "number", "first", "last"
    )
    assert spark_result == expected | {-1: (None, None)}
    python_result = {
        int(r["number"]): (r["first"], r["last"]) for r in read_csv_folder(folder)
    }
    assert python_result == expected | {-1: ("", "")}


def test_read_csv_rejects_mismatched_header(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text("b,a\n1,2\n")
    with pytest.raises((PySparkException, Py4JJavaError), match="header"):
        read_csv(spark, str(tmp_path), "a int, b int", keep_unreadable=True).collect()
