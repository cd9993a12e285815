"""Helpers that build small input tables and compare results."""

import csv
import hashlib
import hmac
import json
import math
import os
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime, timezone
from functools import cache
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hireloom import Warehouse
from hireloom.queries.common import EXAMPLE
from hireloom.settings import FEED_PATH
from hireloom.sources.schemas import TABLE_SCHEMAS


def at(iso_string):
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(iso_string).replace(tzinfo=timezone.utc)


MID_JANUARY = at("2024-01-15 12:00")


def job(job_id, **fields):
    defaults = {
        "job_title": f"Title of {job_id}",
        "status": "Open",
        "post_to_board": True,
    }
    return {
        "job_id": job_id,
        **defaults,
        "creation": MID_JANUARY,
        "modified": MID_JANUARY,
    } | fields


def applicant(applicant_id, job_id=None, **fields):
    return {
        "applicant_id": applicant_id,
        "job_id": job_id,
        "creation": MID_JANUARY,
    } | fields


def posting(posting_id, job_id, status="Posted", **fields):
    required = {"posting_id": posting_id, "job_id": job_id, "status": status}
    return required | {"xml_feed_included": False, "creation": MID_JANUARY} | fields


def campaign(campaign_id, status="Planning", **fields):
    return {
        "campaign_id": campaign_id,
        "test_name": f"Test {campaign_id}",
        "status": status,
        "base_job_id": "base",
        "test_variable": "Job Title",
        "start_date": date(2024, 1, 1),
        "end_date": date(2024, 1, 20),
        "traffic_split": 50,
        "variant_a_title": "Title A",
        "variant_b_title": "Title B",
    } | fields


def sign(body, secret=EXAMPLE.webhook_secret):
    return (
        "sha256=" + hmac.new(secret.encode(), body or b"", hashlib.sha256).hexdigest()
    )


def event(event_id, body, **fields):
    """Build a webhook event with a valid signature. A dict body is serialized as JSON."""
    payload = json.dumps(body).encode() if isinstance(body, dict) else body
    signed_event = {"event_id": event_id, "body": payload, "signature": sign(payload)}
    return signed_event | {"received_at": MID_JANUARY, "endpoint": "webhook"} | fields


def fetch(fetch_id, resume_url, **fields):
    required = {
        "fetch_id": fetch_id,
        "resume_url": resume_url,
        "fetched_at": MID_JANUARY,
    }
    return required | {"status_code": 200} | fields


def response(response_id, job_id, board_id=None, errors=None, **fields):
    created = board_id and {
        "sourcedPostingId": board_id,
        "jobUrl": f"https://b.example/{board_id}",
    }
    body = json.dumps({"data": {"createJob": {"job": created, "errors": errors}}})
    required = {
        "response_id": response_id,
        "job_id": job_id,
        "received_at": MID_JANUARY,
    }
    return required | {"status_code": 200, "body": body} | fields


def make_job_save(
    change_id, job_id, changed_at, status="Open", origin="user", **fields
):
    defaults = {
        "job_title": f"Save {change_id}",
        "post_to_board": True,
        "creation": MID_JANUARY,
    }
    return make_campaign_save(change_id, job_id, changed_at, status) | {
        "record_type": "job",
        "origin": origin,
        "job": defaults | fields,
    }


def make_campaign_save(change_id, campaign_id, changed_at, status):
    return {
        "change_id": change_id,
        "record_type": "campaign",
        "record_id": campaign_id,
        "changed_at": at(changed_at),
        "status": status,
    }


@cache
def _arrow_schema(table):
    return to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table]))


def make_arrow_table(table, records):
    """Build an Arrow table with the named input table's schema. Missing columns are null."""
    schema = _arrow_schema(table)
    records = list(records)
    assert set().union(*records) <= set(schema.names)
    return pa.Table.from_pylist(records, schema)


def make_df(spark, table, records):
    return spark.createDataFrame(make_arrow_table(table, records), TABLE_SCHEMAS[table])


class Deployment:
    """Test environment with a source directory for input files and a warehouse that reads it."""

    def __init__(self, spark, root_dir):
        self.spark = spark
        self.folder = Path(root_dir)
        self.source = str(self.folder / "source")
        self.warehouse = Warehouse(spark, str(self.folder / "warehouse"), self.source)
        self._deliveries = count(1)
        self.deliver(**dict.fromkeys(TABLE_SCHEMAS, ()))

    def deliver(self, **tables):
        """Add a file to each named input table, with strictly increasing modification times."""
        for name, records in tables.items():
            seq_num = next(self._deliveries)
            path = Path(self.source) / f"{name}.parquet" / f"delivery-{seq_num}.parquet"
            path.parent.mkdir(parents=True, exist_ok=True)
            table = (
                records
                if isinstance(records, pa.Table)
                else make_arrow_table(name, records)
            )
            # Write atomically so that a running stream never reads a partial file.
            temp_path = path.with_name(f"_{path.name}")
            pq.write_table(table, temp_path)
            os.utime(temp_path, (MID_JANUARY.timestamp() + seq_num,) * 2)
            temp_path.rename(path)
        return self

    def with_site(self):
        """Configure jobs to publish the feed to a site directory, and return the feed's path."""
        site_dir = self.folder / "site"
        self.warehouse = Warehouse(
            self.spark, self.warehouse.root, self.source, str(site_dir)
        )
        return site_dir / FEED_PATH

    def ruin(self, table):
        """Corrupt the table's existing source files so that any job that reads them fails."""
        for path in Path(self.source).glob(f"{table}.parquet/*.parquet"):
            path.write_bytes(b"ruined on purpose")

    def run(self, plan, *args, **kwargs):
        return self.warehouse.run(plan, *args, **kwargs)

    def query(self, query, **kwargs):
        return query(self.spark, self.source, **kwargs)

    def rows(self, table, *columns):
        return rows(self.warehouse.read(table), *columns)


def local_path(uri):
    return Path(uri.removeprefix("file:"))


def read_csv_folder(uri):
    """Read a directory's CSV files in filename order, using the standard library parser."""
    csv_rows = []
    for path in sorted(local_path(uri).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            csv_rows.extend(csv.DictReader(file, strict=True))
    return csv_rows


def _as_arrow(source):
    if isinstance(source, str):
        return pq.read_table(source)
    return source if isinstance(source, pa.Table) else source.toArrow()


def records(source):
    """Collect a DataFrame, Arrow table or Parquet path as dicts. Timestamps are in UTC."""
    return _as_arrow(source).to_pylist()


def _sort_key(row):
    def normalize(value):
        return repr(
            value.astimezone(timezone.utc) if isinstance(value, datetime) else value
        )

    return [normalize(value) for value in row if not isinstance(value, float)]


def rows(source, *columns):
    """Collect the given columns (all by default) as tuples, in a deterministic order."""
    tuples = [
        tuple(record[name] for name in columns or record) for record in records(source)
    ]
    return sorted(tuples, key=_sort_key)


def collect_by_key(source, key, *columns):
    """Map each row's key to the value of one column, or to a tuple of several."""
    collected = rows(source, key, *columns)
    by_key = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in collected}
    assert len(by_key) == len(collected), f"{key} isn't unique"
    return by_key


def assert_same_rows(actual, expected):
    """Assert that two lists of tuples match in any order, within floating-point tolerance."""
    assert len(actual) == len(expected)
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        for left_val, right_val in zip(left, right, strict=True):
            if isinstance(left_val, float) and right_val is not None:
                assert math.isclose(left_val, right_val, rel_tol=1e-9, abs_tol=1e-9), (
                    left,
                    right,
                )
            else:
                assert left_val == right_val, (left, right)


def run_sql(data_dir, sql):
    """Run a DuckDB query over the input tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).to_view(table)
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(result, data_dir, sql):
    result = _as_arrow(result)
    expected = run_sql(data_dir, sql)
    assert result.column_names == expected.column_names
    assert_same_rows(rows(result), rows(expected))


def executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    plan_text = df._jdf.queryExecution().executedPlan().toString()
    return plan_text.split("\n+- == Initial Plan ==")[0]


@contextmanager
def measured(spark):
    """Count the `stages` of a block's Spark jobs, and the rows `read`, `shuffled` and `written`."""
    context = spark.sparkContext._jsc.sc()
    metrics = Counter()

    def iter_finished_stages():
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        return (
            context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )

    spark.range(1).count()
    baseline_stage_id = iter_finished_stages().next().stageId()
    yield metrics
    stages_newest_first = iter_finished_stages()
    while (stage := stages_newest_first.next()).stageId() > baseline_stage_id:
        metrics.update(
            shuffled=stage.shuffleWriteRecords(), written=stage.outputRecords()
        )
        metrics.update(read=stage.inputRecords(), stages=1)
