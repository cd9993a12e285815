"""Tests that the skew-handling operators return exact results and split hot keys across tasks."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from hireloom.operators import sequences
from hireloom.operators.graphs import connected_components, find_roots
from hireloom.operators.joins import lacking, matching, skew_join, anti_join_history
from hireloom.operators.ranking import top_n_per_key
from hireloom.operators.sequences import (
    max_preceding,
    min_following,
    row_number,
    with_running_aggregates,
)
from hireloom.queries import (
    bulk,
    bulk_sql,
    streams,
    streams_sql,
    vacancies,
    vacancies_sql,
)
from hireloom.queries.feeds import feed_changes
from hireloom.session import configured, shuffle_partitions
from hireloom.sources.tables import create_local_df
from tests.support import assert_matches_sql, collect_by_key, executed_plan, rows

NUM_ROWS = 60_000
# These settings make Spark plan a few thousand rows as it would a large table.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
}


@pytest.fixture
def skewed(spark):
    """Return a 24-partition DataFrame in which a third of the rows have key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5_000)
    payload = F.sha2(F.col("id").cast("string"), 256)
    return spark.range(0, NUM_ROWS, 1, 24).withColumns({"key": key, "payload": payload})


@pytest.fixture
def tiny_slices(monkeypatch):
    monkeypatch.setattr(sequences, "MIN_SLICE_ROWS", 2)
    monkeypatch.setattr(sequences, "shuffle_partitions", lambda spark: 10**9)


def max_hot_key_rows_per_task(df):
    """Return the maximum number of hot-key rows processed by a single task."""
    with_partition_id_df = df.withColumn("task", F.spark_partition_id())
    return max(
        Counter(
            task for key, task in rows(with_partition_id_df, "key", "task") if key == 0
        ).values()
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_splits_hot_key_across_tasks(spark, skewed, how):
    counts_df = skewed.groupBy("key").count()
    with configured(spark, LARGE_TABLE_CONF):
        plain_join_df = skewed.join(counts_df, "key", how)
        skew_join_df = skew_join(skewed, counts_df, ["key"], how)
        assert max_hot_key_rows_per_task(plain_join_df) >= NUM_ROWS / 3
        assert max_hot_key_rows_per_task(skew_join_df) < NUM_ROWS / shuffle_partitions(
            spark
        )
        assert rows(skew_join_df) == rows(plain_join_df)


def test_semi_and_anti_joins_handle_duplicate_and_null_keys(spark):
    left_df = create_local_df(
        spark, [("a", 1), ("a", 2), ("b", 3), (None, 4)], "key string, n int"
    )
    right_df = create_local_df(spark, [("a",), ("a",), ("c",), (None,)], "key string")
    assert rows(matching(left_df, right_df, ["key"]), "n") == [(1,), (2,)]
    assert rows(lacking(left_df, right_df, ["key"]), "n") == [(3,), (4,)]
    assert rows(anti_join_history(left_df, right_df, ["key"]), "n") == [(3,), (4,)]


def test_small_batch_filters_large_history_before_shuffle(spark):
    history_df = spark.range(3_000_000).select(F.col("id").cast("string").alias("key"))
    new_df = anti_join_history(
        create_local_df(spark, [("7",), ("new",)], "key string"), history_df, ["key"]
    )
    plan = executed_plan(new_df)
    assert "LeftSemi" in plan[: plan.index("Range")].rsplit("Exchange", 1)[1]
    assert rows(new_df) == [("new",)]


def test_top_n_per_key_applies_limit_before_shuffle(skewed):
    top_df = top_n_per_key(skewed, ["key"], [F.desc("id")], 2)
    assert rows(top_df.filter("key = 0"), "position", "id") == [
        (1, 59_997),
        (2, 59_994),
    ]
    assert "row_number(), 2, Partial" in executed_plan(top_df)
    with pytest.raises(ValueError, match="windowGroupLimitThreshold"):
        top_n_per_key(skewed, ["key"], ["id"], 10**6)


def test_running_aggregates_split_hot_key_across_tasks(spark, skewed, monkeypatch):
    monkeypatch.setattr(sequences, "MIN_SLICE_ROWS", 100)
    with configured(spark, LARGE_TABLE_CONF | {"spark.sql.shuffle.partitions": "64"}):
        numbered_df = with_running_aggregates(
            skewed, ["key"], ["id"], number=row_number()
        )
        assert max_hot_key_rows_per_task(numbered_df) < NUM_ROWS / 3 / 4
        row_numbers = collect_by_key(numbered_df.filter("key = 0"), "id", "number")
    assert [row_numbers[row_id] for row_id in sorted(row_numbers)] == list(
        range(1, len(row_numbers) + 1)
    )


@pytest.mark.parametrize("sliced", [False, True])
def test_running_aggregates_match_reference(spark, request, sliced):
    if sliced:
        request.getfixturevalue("tiny_slices")
    rng = random.Random(1)
    data = [
        (
            rng.choice("aaaabcdé"),
            rng.randrange(20),
            f"ü{n}",
            rng.choice([None, *range(500)]),
        )
        for n in range(400)
    ]
    expected = []
    for key, time, name, value in data:
        group_rows = [row for row in data if row[0] == key]
        preceding = [row[3] for row in group_rows if row[1:3] < (time, name)]
        following = [
            row[3]
            for row in group_rows
            if row[1:3] > (time, name) and row[3] is not None
        ]
        expected_max = max((x for x in preceding if x is not None), default=None)
        expected_min = min(following, default=None)
        expected.append(
            (key, time, name, value, expected_max, expected_min, len(preceding) + 1)
        )

    result_df = with_running_aggregates(
        create_local_df(spark, data, "key string, time int, name string, value int"),
        ["key"],
        ["time", "name"],
        highest=max_preceding("value"),
        lowest=min_following("value"),
        number=row_number(),
    )
    assert Counter(rows(result_df)) == Counter(expected)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (vacancies.job_status_history, vacancies_sql.JOB_STATUS_HISTORY),
        (vacancies.applications_by_job_state, vacancies_sql.APPLICATIONS_BY_JOB_STATE),
        (bulk.run_bulk_requests, bulk_sql.RUN_BULK_REQUESTS),
        (streams.stream_campaign_transitions, streams_sql.STREAM_CAMPAIGN_TRANSITIONS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_slicing_preserves_query_results(spark, example_data, tiny_slices, query, sql):
    data_dir = example_data("sf0.01")
    assert_matches_sql(query(spark, data_dir), data_dir, sql)


def test_slicing_preserves_feed_changes(spark, example_data, request):
    unsliced_rows = rows(feed_changes(spark, example_data("sf0.01")))
    request.getfixturevalue("tiny_slices")
    assert rows(feed_changes(spark, example_data("sf0.01"))) == unsliced_rows


def test_connected_components_handles_chains_stars_and_cycles(spark):
    nodes = [f"n{i}" for i in range(900)]
    random.Random(2).shuffle(nodes)
    chain = nodes[:500]
    star = nodes[500:800]
    cycle = nodes[800:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star[1:] * 2),
        *zip(cycle, cycle[1:] + cycle[:1]),
        ("alone", "alone"),
    ]
    components_df = connected_components(
        create_local_df(spark, edges, "left string, right string")
    )
    nodes_by_component = defaultdict(set)
    for node, component in collect_by_key(components_df, "node", "component").items():
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=len) == [
        set(cycle),
        set(star),
        set(chain),
    ]


def test_find_roots_handles_deep_trees_and_cycles(spark):
    chain_edges = [(f"c{depth}", f"c{depth - 1}") for depth in range(1, 301)]
    cyclic_edges = [
        ("self", "self"),
        ("x", "y"),
        ("y", "z"),
        ("z", "x"),
        ("t1", "x"),
        ("t2", "t1"),
    ]
    roots_df = find_roots(
        create_local_df(spark, chain_edges + cyclic_edges, "node string, parent string")
    )
    assert collect_by_key(roots_df, "node", "root", "depth") == {
        **{f"c{depth}": ("c0", depth) for depth in range(1, 301)},
        **{node: (None, None) for node, _ in cyclic_edges},
    }
