"""Nearest-neighbour search by Euclidean distance, using multiprobe locality-sensitive hashing.

The buckets of each hash table are partitioned into cells of bounded size. Each vector is assigned
to its bucket's cell in every table, and each query to the cells of the buckets it probes. Cells
that overflow because of a hot bucket are split on both sides. Each task emits only its top
candidates, which are merged across tables and ranked by exact distance.

Vectors and queries both have the columns `vec_id` and `embedding`; others are ignored. A row is
excluded if its id or vector is null, or the vector is zero or has a null or non-finite component.
Only vectors of the same dimension are compared. Rows that share an id are deduplicated by minimum
distance, and a query never matches its own id. The result is empty if either input is empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from hireloom.llm.stable_hashing import EXHAUSTIVE, StableHashing
from hireloom.operators.joins import skew_join
from hireloom.operators.ranking import top_n_per_key
from hireloom.session import prepare_session
from hireloom.sources.scratch import materialize

# Number of rows per side (vectors or queries) that one task holds at a time.
CELL_ROWS = 32_768
_VECTOR_BATCH_SIZE = 256
_CELL_KEYS = ["dimensions", "table", "shard"]
_CELL_PROBES_TYPE = pa.list_(
    pa.struct(
        {"table": pa.int32(), "shard": pa.int64(), "buckets": pa.list_(pa.int64())}
    )
)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    hashing: StableHashing | None = None,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each query.

    Returns `query_id`, 1-based `rank`, `vec_id` and `score`, the exact distance in double
    precision. Ties are broken by the smaller id. If `hashing` is omitted, `fit_hashing` chooses it.
    Queries whose probes find fewer than `k` vectors fall back to exhaustive search, so they return
    fewer only if no more exist. `cell_rows` does not affect the result.
    """
    vectors = materialize(_filter_valid_vectors(vectors))
    queries = materialize(_filter_valid_vectors(queries))
    hashing = hashing or fit_hashing(vectors, k)
    neighbours = materialize(_search(vectors, queries, k, hashing, cell_rows))

    complete_ids = neighbours.where(F.col("rank") == k).select("query_id")
    incomplete_queries = materialize(
        queries.join(complete_ids, F.col("vec_id") == F.col("query_id"), "left_anti")
    )
    if incomplete_queries.isEmpty():
        return neighbours
    fallback_neighbours = _search(vectors, incomplete_queries, k, EXHAUSTIVE, cell_rows)
    return neighbours.join(complete_ids, "query_id", "left_semi").union(
        fallback_neighbours
    )


def exact_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Like `nearest_neighbours`, but using a blockwise exhaustive search."""
    return _search(
        _filter_valid_vectors(vectors),
        _filter_valid_vectors(queries),
        k,
        EXHAUSTIVE,
        CELL_ROWS,
    )


def fit_hashing(
    vectors: DataFrame,
    k: int = 10,
    target_recall: float = 0.98,
    sample_rows: int = 100,
    shape: StableHashing = StableHashing(),
) -> StableHashing:
    """Fit the bucket width to a target recall, using a sample's exact neighbours among all vectors.

    Denser data has closer neighbours and therefore gets narrower buckets.
    """
    sample = (
        _filter_valid_vectors(vectors)
        .orderBy(F.xxhash64("vec_id", "embedding"))
        .limit(sample_rows)
    )
    distances = exact_neighbours(vectors, sample, k).select("score").toArrow()["score"]
    return shape.fitted(np.sort(distances.to_numpy()), target_recall)


def measure_recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours that were found, or 1 if there are none to find."""
    join_keys = ["query_id", "vec_id"]
    joined = exact.select(join_keys).join(
        approximate.select(*join_keys, "rank"), join_keys, "left"
    )
    hits, total = joined.agg(F.count("rank"), F.count("*")).first()
    return hits / total if total else 1.0


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    prepare_session(df.sparkSession)
    # Spark sorts NaN above infinity, and a null component makes the whole predicate null.
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    valid_vectors = df.where(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
    return valid_vectors.select(F.col("vec_id").cast("bigint"), "embedding")


def _search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    hashing: StableHashing,
    cell_rows: int,
) -> DataFrame:
    buckets = _map_embeddings(partial(_assign_buckets, hashing), pa.list_(pa.int64()))
    # Hashing twice, to size the cells and to populate them, is cheaper than materializing a copy.
    index = vectors.withColumn("buckets", buckets)
    # Keep cells half full on average, so that only those with hot buckets need splitting.
    shards = 1 + 2 * vectors.count() // cell_rows
    cell_probes = _map_embeddings(
        partial(_compute_cell_probes, hashing, shards), _CELL_PROBES_TYPE
    )

    dimensions = F.size("embedding").alias("dimensions")
    postings = index.select(
        "vec_id",
        "embedding",
        dimensions,
        F.posexplode("buckets").alias("table", "bucket"),
    ).withColumn("shard", F.pmod("bucket", F.lit(shards)))
    probes = materialize(queries.withColumn("visits", cell_probes)).select(
        "vec_id", "embedding", dimensions, F.inline("visits")
    )

    def count_splits(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(_CELL_KEYS).agg(
            F.ceil(F.count("*") / cell_rows).alias(f"{name}s")
        )

    cells = materialize(
        count_splits(postings, "part").join(count_splits(probes, "wave"), _CELL_KEYS)
    )

    def group_by_tile(df: DataFrame, salt_col: str, other_salt_col: str):
        """Salt each row, replicate it across the other side's salt values, and group by tile."""
        salted = skew_join(df, cells, _CELL_KEYS).withColumn(
            salt_col, F.pmod(F.xxhash64("vec_id"), f"{salt_col}s")
        )
        replicated = salted.withColumn(
            other_salt_col,
            F.explode(F.sequence(F.lit(0), F.col(f"{other_salt_col}s") - 1)),
        )
        return replicated.drop("parts", "waves").groupBy(*_CELL_KEYS, "part", "wave")

    def find_candidates(cell_vectors: pa.Table, cell_queries: pa.Table) -> pa.Table:
        schema = pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        )
        rows = pa.array(
            _nearest_in_cell(cell_vectors, cell_queries, k), pa.struct(schema)
        )
        return pa.Table.from_struct_array(rows)

    tiles = group_by_tile(postings, "part", "wave").cogroup(
        group_by_tile(probes, "wave", "part")
    )
    candidates = tiles.applyInArrow(
        find_candidates, "query_id bigint, vec_id bigint, score double"
    )
    deduplicated = candidates.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    top_k = top_n_per_key(deduplicated, ["query_id"], ["score", "vec_id"], k)
    return top_k.select("query_id", F.col("position").alias("rank"), "vec_id", "score")


def _map_embeddings(
    func: Callable[[np.ndarray], Iterable], return_type: pa.DataType
) -> Column:
    """Apply `func` to batches of same-dimension vectors, returning one value per `embedding`."""

    def compute_batch(embeddings: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(embeddings).to_numpy()
        values = {}
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            for chunk in np.array_split(rows, -(-len(rows) // _VECTOR_BATCH_SIZE)):
                values.update(
                    zip(chunk, func(_to_matrix(embeddings.take(chunk))), strict=True)
                )
        return pa.array([values[row] for row in range(len(embeddings))], return_type)

    # Mark as nondeterministic so the optimizer doesn't rerun the UDF to check for an empty list.
    return F.arrow_udf(
        compute_batch, from_arrow_type(return_type)
    ).asNondeterministic()("embedding")


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(np.float64)
        .reshape(len(embeddings), -1)
    )


def _assign_buckets(hashing: StableHashing, vectors: np.ndarray) -> np.ndarray:
    positions_by_table = (
        hashing.positions(vectors, table) for table in range(hashing.tables)
    )
    return np.column_stack(
        [hashing.buckets(positions) for positions in positions_by_table]
    )


def _compute_cell_probes(
    hashing: StableHashing, shards: int, queries: np.ndarray
) -> list[list[tuple]]:
    """Return the (table, shard, buckets) of every cell that each query probes."""
    probes_by_query: list[list[tuple]] = [[] for _ in queries]
    for table in range(hashing.tables):
        sequences = hashing.probe_sequences(hashing.positions(queries, table))
        for cell_probes, buckets, shard_ids in zip(
            probes_by_query, sequences, sequences % shards, strict=True
        ):
            cell_probes.extend(
                (table, shard, buckets[shard_ids == shard])
                for shard in np.unique(shard_ids)
            )
    return probes_by_query


def _nearest_in_cell(
    cell_vectors: pa.Table, cell_queries: pa.Table, k: int
) -> Iterator[tuple]:
    if not len(cell_vectors) or not len(cell_queries):
        return
    cell_vectors = cell_vectors.sort_by("bucket")
    buckets = cell_vectors["bucket"].to_numpy()
    ids = cell_vectors["vec_id"].to_numpy()
    vectors = _to_matrix(cell_vectors["embedding"])
    query_ids = cell_queries["vec_id"].to_pylist()
    probes_by_query = cell_queries["buckets"].to_numpy()

    for query_id, query, probes in zip(
        query_ids, _to_matrix(cell_queries["embedding"]), probes_by_query
    ):
        starts = buckets.searchsorted(probes)
        sizes = buckets.searchsorted(probes, "right") - starts
        rows = np.arange(sizes.sum()) + np.repeat(
            starts - (sizes.cumsum() - sizes), sizes
        )
        diffs = vectors[rows]
        diffs -= query
        distances = np.sqrt(np.square(diffs, out=diffs).sum(axis=1))
        seen = {query_id}
        for index in np.lexsort((ids[rows], distances)):
            if (vec_id := int(ids[rows[index]])) not in seen:
                yield query_id, vec_id, float(distances[index])
                seen.add(vec_id)
            if len(seen) > k:
                break
