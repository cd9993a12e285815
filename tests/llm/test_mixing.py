"""Test that source mixing meets each source's target size without exceeding the upsampling cap."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from hireloom.llm import mixing, queries
from hireloom.operators import sequences
from hireloom.sources.tables import create_local_df
from tests.llm.support import CONFLICTING_COLUMNS, with_conflicting_columns
from tests.support import collect_by_key, records, rows

SOURCES_SCHEMA = "source string, source_size bigint, weight double"


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    targets, remaining_budget = {}, sum(sizes.values())
    while weights:
        allocations = {
            source: remaining_budget * w / sum(weights.values())
            for source, w in weights.items()
        }
        capped_sources = [
            source for source in weights if allocations[source] > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]
    return targets


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_query_samples_each_source_to_target_size(spark, example_data, data):
    input_rows = records(f"{example_data(data)}/documents.parquet")
    word_counts = {
        row["doc_id"]: len(re.findall(r"[^ \t-\r]+", row["text"] or ""))
        for row in input_rows
    }
    ids_by_source = defaultdict(list)
    for row in input_rows:
        ids_by_source[row["source"]].append(row["doc_id"])
    sizes = {
        source: sum(map(word_counts.get, ids)) for source, ids in ids_by_source.items()
    }

    results_by_id = {
        row["doc_id"]: row
        for row in records(queries.query_source_mix(spark, example_data(data)))
    }
    assert {doc_id: row["size"] for doc_id, row in results_by_id.items()} == word_counts
    for source, target in reference_targets(sizes).items():
        source_rows, rate = [
            results_by_id[doc_id] for doc_id in ids_by_source[source]
        ], target / sizes[source]
        assert {row["copies"] for row in source_rows} <= {
            math.floor(rate),
            math.ceil(rate),
        }
        assert all(
            row["taken"] == row["copies"] * row["size"] <= 3 * row["size"]
            for row in source_rows
        )
        assert (source_rows[0]["source_size"], source_rows[0]["target"]) == (
            sizes[source],
            pytest.approx(target),
        )
        stddev = math.sqrt(
            rate % 1 * (1 - rate % 1) * sum(row["size"] ** 2 for row in source_rows)
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - target) <= 4 * stddev + 1e-6
        )


@pytest.mark.parametrize("slice_rows", [100_000, 20])
def test_redistributes_excess_until_no_source_exceeds_cap(
    spark, monkeypatch, slice_rows
):
    monkeypatch.setattr(sequences, "MIN_SLICE_ROWS", slice_rows)
    rng = random.Random(1)
    names = [None, "", "Z", "a", "～", "😀", *(f"s{i}" for i in range(300))]
    sizes = {
        name: rng.choice([0, 5, 5, int(10 ** rng.uniform(0, 6))]) for name in names
    }
    sources_df = create_local_df(
        spark, sizes.items(), "source string, source_size bigint"
    )
    rates_df = mixing.compute_sampling_rates(
        mixing.assign_round_robin_weights(sources_df, (1, 2, 3))
    )
    assert collect_by_key(rates_df, "source", "target") == pytest.approx(
        reference_targets(sizes)
    )


def test_resampling_matches_rates_regardless_of_partitioning(spark):
    df = spark.range(30_000).selectExpr("id AS doc_id", "string(id % 3) AS source")
    weights = [("0", 10_000, 9.0), ("1", 10_000, 3.0), ("2", 10_000, 0.0)]
    rates_df = mixing.compute_sampling_rates(
        create_local_df(spark, weights, SOURCES_SCHEMA)
    )
    sampled_rows = rows(mixing.resample_documents(df, rates_df))
    assert Counter(source for _, source in sampled_rows) == pytest.approx(
        {"0": 22_500, "1": 7_500}, abs=200
    )
    assert {
        count for (_, source), count in Counter(sampled_rows).items() if source == "0"
    } == {2, 3}
    assert rows(mixing.resample_documents(df.repartition(5), rates_df)) == sampled_rows
    assert rows(mixing.resample_documents(df, rates_df, seed=1)) != sampled_rows


@pytest.mark.parametrize(
    ("given", "expected"),
    [
        ([], {}),
        ([(1, None, "a"), (2, " ", None)], {}),
        (
            [
                (None, "x", None),
                (1, None, None),
                (2, "x", "a"),
                (2, "x", "a"),
                (3, "x " * 10**6, "b"),
            ],
            {None: 3, 1: 3, 2: 6, 3: 1},
        ),
    ],
    ids=["no rows", "no words", "odd rows"],
)
def test_resampling_handles_edge_case_inputs(spark, given, expected):
    df = create_local_df(spark, given, "doc_id bigint, text string, source string")
    df = with_conflicting_columns(df).selectExpr("*", "0 AS rate", "0 AS target")
    rates_df = mixing.compute_sampling_rates(
        mixing.assign_round_robin_weights(mixing.compute_source_sizes(df), (1, 2, 3))
    )
    sampled_rows = rows(mixing.resample_documents(df, rates_df))
    assert Counter(row[0] for row in sampled_rows) == expected
    assert all(row[3:] == (*CONFLICTING_COLUMNS, 0, 0) for row in sampled_rows)
