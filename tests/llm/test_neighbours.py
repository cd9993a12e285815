"""Test that LSH search has high recall against brute force and returns exact distances."""

from itertools import product

import numpy as np
import pytest

from hireloom.llm import queries
from hireloom.llm.neighbours import (
    exact_neighbours,
    fit_hashing,
    measure_recall,
    nearest_neighbours,
)
from hireloom.llm.stable_hashing import StableHashing
from hireloom.sources.tables import create_local_df
from tests.llm.support import with_conflicting_columns
from tests.support import records, rows


def table(spark, pairs):
    return create_local_df(spark, pairs, "vec_id bigint, embedding array<double>")


@pytest.fixture(scope="module")
def clustered(spark):
    """Return tightly clustered vectors, skewed so that one cluster holds a third of them."""
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(60, 16))[np.maximum(rng.integers(-30, 60, 3_000), 0)]
    return table(
        spark, enumerate((centroids + rng.normal(0, 0.05, centroids.shape)).tolist())
    )


@pytest.mark.parametrize("data", ["sf0.01", "sf0.1", "odd"])
def test_query_meets_recall_target_with_exact_distances(spark, example_data, data):
    input_rows = records(f"{example_data(data)}/embeddings.parquet")
    vectors = {
        row["vec_id"]: np.array(row["embedding"])
        for row in input_rows
        if row["embedding"]
    }
    result_rows = records(queries.query_nearest_embeddings(spark, example_data(data)))
    query_ids = [vec_id for vec_id in vectors if vec_id % 100 == 0]
    hits = 0
    assert len(result_rows) == 10 * len(query_ids)
    for query_id in query_ids:
        distances = {
            vec_id: np.linalg.norm(v - vectors[query_id])
            for vec_id, v in vectors.items()
            if vec_id != query_id
        }
        neighbours = sorted(
            (row for row in result_rows if row["query_id"] == query_id),
            key=lambda r: r["rank"],
        )
        assert [row["rank"] for row in neighbours] == list(range(1, 11))
        assert [row["score"] for row in neighbours] == pytest.approx(
            sorted(distances[row["vec_id"]] for row in neighbours), rel=1e-12
        )
        hits += len(
            {row["vec_id"] for row in neighbours}
            & set(sorted(distances, key=distances.get)[:10])
        )
    assert hits >= 0.9 * len(result_rows)


def test_splitting_skewed_cells_preserves_results(clustered):
    query_df = clustered.filter("vec_id < 900")
    hashing = fit_hashing(
        clustered, shape=StableHashing(tables=4, projections=8, probes=16)
    )
    result_df = nearest_neighbours(clustered, query_df, hashing=hashing)
    assert measure_recall(result_df, exact_neighbours(clustered, query_df)) >= 0.9
    assert hashing.width < 2
    split_result_df = nearest_neighbours(
        clustered, query_df, hashing=hashing, cell_rows=400
    )
    assert rows(split_result_df) == rows(result_df)


def test_falls_back_to_exact_search_when_probes_find_too_few_candidates(clustered):
    query_df = clustered.filter("vec_id < 20")
    result_df = nearest_neighbours(
        clustered, query_df, hashing=StableHashing(width=1e-6, tables=2)
    )
    assert rows(result_df) == rows(exact_neighbours(clustered, query_df))


def test_probes_buckets_in_distance_order():
    hashing = StableHashing(projections=5, probes=40)
    positions = np.random.default_rng(2).normal(0, 3, (20, 5))
    for position, probes in zip(
        positions, hashing.probe_sequences(positions), strict=True
    ):
        offsets = np.array(list(product((-1, 0, 1), repeat=5)))
        costs = (
            np.select([offsets < 0, offsets > 0], [position % 1, 1 - position % 1]) ** 2
        ).sum(axis=1)
        assert list(probes) == list(
            hashing.buckets(position + offsets[np.argsort(costs)[:40]])
        )


def test_handles_invalid_vectors_ties_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [1.0, 1.0]),
        (2, [1.0, -1.0]),
        (2, [1.0, -1.0]),
        (1, [1.0, 0.0]),
    ]
    edge_case_rows = [
        (None, [1.0, 0.0]),
        (4, [1.0, 2.0, 3.0]),
        (5, [1.0, 2.0, 5.0]),
        (6, [7.0]),
    ]
    df = with_conflicting_columns(
        table(spark, [*valid_rows, *edge_case_rows, *enumerate(invalid_vectors, 10)])
    )
    result_df = nearest_neighbours(df, df.filter("vec_id IN (0, 4, 6) OR vec_id >= 10"))
    assert rows(result_df) == [
        (0, 1, 1, 0.0),
        (0, 2, 2, 1.0),
        (0, 3, 3, 1.0),
        (4, 1, 5, 2.0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert nearest_neighbours(table(spark, []), table(spark, [])).isEmpty()
