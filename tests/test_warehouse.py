"""Warehouse versions are committed atomically and stored data is immutable."""

from concurrent.futures import ThreadPoolExecutor
from threading import Barrier
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from hireloom import Warehouse
from hireloom.plans.maintenance import compact_table
from hireloom.queries.postings import normalize_jobs, post_jobs_by_feed
from hireloom.sources import increments
from hireloom.sources.scratch import materialize, scratch_scope, get_checkpoint_folder
from hireloom.sources.tables import SchemaError, create_local_df
from hireloom.sources.warehouse import ConcurrentUpdateError, OverwrittenInputError
from tests.support import make_arrow_table, make_df, job, local_path, rows


@pytest.fixture
def pairs(spark):
    return lambda *values: create_local_df(spark, values, "key string, value int")


def test_uncommitted_writes_are_visible_only_within_transaction(deployment, pairs):
    with deployment.warehouse.transaction() as tx:
        tx.replace("numbers", pairs(("a", 1)))
        tx.append("numbers", pairs(("b", 2)))
        assert rows(tx.read("numbers")) == [("a", 1), ("b", 2)]
        assert not deployment.warehouse.snapshot().has("numbers")
    reopened = Warehouse(deployment.spark, deployment.warehouse.root, deployment.source)
    assert rows(reopened.read("numbers")) == [("a", 1), ("b", 2)]


def test_failed_write_rolls_back_all_tables(deployment, pairs, spark):
    deployment.run(lambda tx: tx.replace("numbers", pairs(("a", 1))))
    with pytest.raises(
        (PySparkException, Py4JJavaError)
    ), deployment.warehouse.transaction() as tx:
        tx.replace("numbers", pairs(("a", 2)))
        tx.replace(
            "broken",
            spark.range(1).select(F.raise_error("full").cast("int").alias("n")),
        )
    assert deployment.rows("numbers") == [("a", 1)]
    assert not deployment.warehouse.snapshot().has("broken")


def test_write_conflict_rejects_later_commit(deployment, pairs):
    with pytest.raises(
        ConcurrentUpdateError
    ), deployment.warehouse.transaction() as slow_tx:
        slow_tx.replace("numbers", pairs(("slow", 1)))
        deployment.run(lambda tx: tx.replace("numbers", pairs(("fast", 1))))
    assert deployment.rows("numbers") == [("fast", 1)]


def test_commit_based_on_stale_read_is_rejected(deployment, pairs):
    deployment.run(lambda tx: tx.replace("numbers", pairs(("a", 1))))
    with pytest.raises(
        ConcurrentUpdateError, match="numbers"
    ), deployment.warehouse.transaction() as tx:
        tx.replace("copy", tx.read("numbers"))
        deployment.run(lambda other_tx: other_tx.append("numbers", pairs(("b", 2))))


def test_concurrent_writes_to_different_tables_do_not_conflict(deployment, pairs):
    table_names = [f"table{index}" for index in range(6)]
    commit_barrier = Barrier(len(table_names))
    deployment.run(
        lambda tx: [tx.replace(name, pairs(("old", 0))) for name in table_names]
    )

    def write_table(name):
        with deployment.warehouse.transaction() as tx:
            tx.replace(name, pairs((name, 1))).result()
            commit_barrier.wait(timeout=120)

    with ThreadPoolExecutor(len(table_names)) as pool:
        list(pool.map(write_table, table_names))
    assert [deployment.rows(name) for name in table_names] == [
        [(name, 1)] for name in table_names
    ]


def test_append_rejects_column_type_change(deployment, pairs):
    deployment.run(lambda tx: tx.replace("numbers", pairs(("a", 1))))
    string_value_df = pairs(("b", 2)).withColumn("value", F.lit("two"))
    with pytest.raises(SchemaError, match="value is stored as int"):
        deployment.run(lambda tx: tx.append("numbers", string_value_df))


def test_snapshot_remains_readable_after_later_commits(deployment, pairs):
    deployment.run(lambda tx: tx.replace("numbers", pairs(("a", 1))))
    old_snapshot = deployment.warehouse.snapshot()
    deployment.run(lambda tx: tx.replace("numbers", pairs(("a", 2))))
    assert rows(old_snapshot.read("numbers")) == [("a", 1)]
    assert deployment.warehouse.superseded_paths("numbers") == old_snapshot.paths(
        "numbers"
    )


def test_append_to_input_table_allows_new_columns(deployment, spark):
    deployment.deliver(jobs=[job("old")])
    new_jobs_df = make_df(spark, "jobs", [job("new")]).withColumn(
        "note", F.lit("added")
    )
    deployment.run(lambda tx: tx.append("jobs", new_jobs_df))
    assert deployment.rows("jobs", "job_id", "note") == [
        ("new", "added"),
        ("old", None),
    ]


def test_upsert_rewrites_only_files_with_matching_keys(deployment, pairs):
    def get_files():
        return set(deployment.warehouse.read("numbers").inputFiles())

    partitioned_df = pairs(("a", 1), ("b", 1), ("c", 1)).repartitionByRange(3, "key")
    deployment.run(lambda tx: tx.upsert("numbers", partitioned_df, ["key"]))
    files_before = get_files()
    deployment.run(lambda tx: tx.upsert("numbers", pairs(("b", 2), ("d", 2)), ["key"]))
    assert (len(files_before), len(files_before & get_files())) == (3, 2)
    (superseded_path,) = deployment.warehouse.superseded_paths("numbers")
    assert rows(pq.ParquetFile(local_path(superseded_path)).read()) == [("b", 1)]

    deployment.run(
        lambda tx: tx.append_new("numbers", pairs(("d", 4), ("e", 4)), ["key"])
    )
    deployment.run(
        lambda tx: tx.delete("numbers", pairs(("a", 0), ("z", 0)).select("key"))
    )
    assert deployment.rows("numbers") == [("b", 2), ("c", 1), ("d", 2), ("e", 4)]


@pytest.mark.parametrize("change", ["append", "upsert", "replace", "compact"])
def test_new_input_files_are_visible_after_any_write_operation(
    deployment, spark, change
):
    updated_df = make_df(spark, "jobs", [job("first", job_title="Edited")])
    operations = {
        "append": lambda tx: tx.append("jobs", updated_df.limit(0)),
        "upsert": lambda tx: tx.upsert("jobs", updated_df, ["job_id"]),
        "replace": lambda tx: tx.replace("jobs", tx.read("jobs")),
        "compact": lambda tx: compact_table(tx, "jobs"),
    }
    for job_id in ("first", "second"):
        deployment.deliver(jobs=[job(job_id)]).run(operations[change])
    assert deployment.deliver(jobs=[job("third")]).rows("jobs", "job_id") == [
        ("first",),
        ("second",),
        ("third",),
    ]


def test_file_arriving_mid_transaction_is_not_lost_or_duplicated(deployment, spark):
    special_char_path = (
        deployment.folder / "source/jobs.parquet/late [1] {a,b} 100%.parquet"
    )
    with deployment.deliver(jobs=[job("early")]).warehouse.transaction() as tx:
        jobs_df = tx.read("jobs")
        pq.write_table(make_arrow_table("jobs", [job("late")]), special_char_path)
        tx.replace("jobs", jobs_df)
    assert deployment.rows("jobs", "job_id") == [("early",), ("late",)]
    deployment.run(
        lambda tx: tx.upsert("jobs", make_df(spark, "jobs", [job("late")]), ["job_id"])
    )
    assert deployment.rows("jobs", "job_id") == [("early",), ("late",)]


def test_read_fails_if_ingested_input_was_overwritten(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), str(tmp_path))
    pq.write_table(make_arrow_table("jobs", [job("a")]), tmp_path / "jobs.parquet")
    warehouse.run(compact_table, "jobs")
    pq.write_table(
        make_arrow_table("jobs", [job("a"), job("b")]), tmp_path / "jobs.parquet"
    )
    with pytest.raises(OverwrittenInputError, match="jobs.parquet"):
        warehouse.read("jobs")


def test_each_consumer_reads_file_once_unless_transaction_fails(deployment):
    def read_new_ids(tx, consumer):
        new_df = increments.read_new_rows(tx, "jobs", consumer)
        return None if new_df is None else rows(new_df, "job_id")

    assert deployment.deliver(jobs=[job("a")]).run(read_new_ids, "one") == [("a",)]
    assert deployment.run(read_new_ids, "one") is None
    with pytest.raises(InterruptedError), deployment.warehouse.transaction() as tx:
        deployment.deliver(jobs=[job("b")])
        assert read_new_ids(tx, "one") == [("b",)]
        raise InterruptedError
    assert deployment.run(read_new_ids, "one") == [("b",)]
    assert deployment.run(read_new_ids, "other") == [("a",), ("b",)]


def test_draft_resumes_after_interruption_and_commits_once(deployment, pairs):
    with pytest.raises(InterruptedError), deployment.warehouse.draft("night") as draft:
        draft.run(lambda tx: tx.append("numbers", pairs(("a", 1))))
        raise InterruptedError
    assert not deployment.warehouse.snapshot().has("numbers")
    with deployment.warehouse.draft("night") as draft:
        draft.run(lambda tx: tx.append("numbers", pairs(("b", 2))))
    assert deployment.rows("numbers") == [("a", 1), ("b", 2)]
    assert (
        len(list(local_path(deployment.warehouse.root).glob("_versions/v*.json"))) == 1
    )


@pytest.mark.parametrize(
    ("changed", "kept"), [("numbers", "meanwhile"), ("others", "drafted")]
)
def test_draft_resets_only_if_its_tables_changed(deployment, pairs, changed, kept):
    with pytest.raises(InterruptedError), deployment.warehouse.draft("night") as draft:
        draft.run(lambda tx: tx.append("numbers", pairs(("drafted", 1))))
        raise InterruptedError
    deployment.run(lambda tx: tx.append(changed, pairs(("meanwhile", 1))))
    with deployment.warehouse.draft("night") as draft:
        assert rows(draft.read("numbers")) == [(kept, 1)]
    assert deployment.rows("numbers") == [(kept, 1)]
    assert deployment.rows(changed) == [("meanwhile", 1)]


def test_compaction_preserves_rows(deployment, pairs):
    with deployment.warehouse.transaction() as tx:
        for value in range(3):
            tx.append("scattered", pairs(("a", value)))
    deployment.run(compact_table, "scattered")
    assert len(deployment.warehouse.snapshot().paths("scattered")) == 1
    assert deployment.rows("scattered") == [("a", 0), ("a", 1), ("a", 2)]


def test_query_reads_warehouse_without_modifying_it(deployment, spark):
    deployment.run(lambda tx: tx.append("jobs", make_df(spark, "jobs", [job("added")])))
    assert rows(normalize_jobs(spark, deployment.warehouse), "external_id") == [
        ("added",)
    ]
    assert rows(post_jobs_by_feed(spark, deployment.warehouse), "job_id") == [
        ("added",)
    ]
    assert deployment.rows("postings") == []


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_path = local_path(materialize(spark.range(3)).inputFiles()[0])
        assert scoped_path.exists() and scoped_path.is_relative_to(
            local_path(get_checkpoint_folder(spark))
        )
    assert not scoped_path.exists()
    assert unscoped_df.count() == 3


def test_cluster_requires_explicit_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
    conf = {"spark.checkpoint.dir": "hdfs:///shared/"}
    assert (
        get_checkpoint_folder(SimpleNamespace(conf=conf, sparkContext=spark_context))
        == "hdfs:///shared"
    )
