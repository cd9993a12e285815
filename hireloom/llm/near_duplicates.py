"""Near-duplicate detection using an inverted index on MinHash signature coordinates.

1. Deduplicate documents with identical shingle sets.
2. Index each set under every (coordinate, value) pair of its signature and apply prefix filtering.
   Two sets with enough collisions share a posting list in their *prefixes* (their shortest lists),
   so the longer lists caused by common passages are skipped. Most documents share no prefix list
   and are filtered out here.
3. Select the most central member of each list as its *leader*. Compare each document with a single
   leader, its *pivot* (`home`), which links a cluster of near duplicates in linear time.
4. A list is resolved once all its members are in one group. Otherwise it has *outliers*
   (`is_stray`). Shingles unique to a document bound the size of any match, so most outliers can be
   pruned on counts alone.
5. Compare the remaining outliers with the rest of their lists in tiles of bounded size. Each task
   counts collisions, verifies them on the full sets, and emits one edge per document, not per pair.
6. Compute connected components over the edges.

Every input goes through the same steps. All are linear except step 5, whose cost per list is the
number of remaining outliers times the number of remaining members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.functions.text import fill_null
from hireloom.llm.bloom import BloomFilter
from hireloom.llm.minhash import MinHash, cluster_tile
from hireloom.operators.graphs import connected_components
from hireloom.operators.joins import matching, skew_join
from hireloom.session import prepare_session
from hireloom.sources.scratch import materialize

# Capacity of one side of a tile and the fixed overhead per document, both in shingles. This limits
# each side to about 12 MB of shingle sets, or at most 3,000 documents.
TILE_LOAD = 1_500_000
DOCUMENT_LOAD = 500

_SET = ["set_id"]


def find_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash(), tile_load: int = TILE_LOAD
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the smallest id in the connected component, and `kept` is true if it equals
    the row's id. All shingles are used, regardless of text length. Null texts and texts without
    words match nothing. Rows with a null id also match nothing, and are kept with a null component.
    Rows that share an id are treated as one node and get the same result. Empty input returns no
    rows, and other columns are ignored. `tile_load` does not affect the result.
    """
    sketches = materialize(_compute_sketches(documents, minhash))
    component = F.coalesce("component_id", "doc_id")
    labels = _find_component_ids(documents, sketches, minhash, tile_load)
    return skew_join(
        sketches.select("doc_id", "n_shingles"), labels, ["doc_id"], "left"
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash(), tile_load: int = TILE_LOAD
) -> DataFrame:
    """Return the rows that `find_near_duplicates` keeps, with all columns regardless of name."""
    sketches = materialize(_compute_sketches(documents, minhash))
    labels = _find_component_ids(documents, sketches, minhash, tile_load)
    duplicate_ids = materialize(
        labels.filter(F.col("doc_id") != F.col("component_id")).select("doc_id")
    )
    candidates, non_candidates = _split_by_candidate_ids(documents, duplicate_ids)
    join_key = F.col("doc_id").cast("bigint")
    packed = candidates.select(join_key.alias("doc_id"), F.struct("*").alias("row"))
    return non_candidates.union(
        skew_join(packed, duplicate_ids, ["doc_id"], "left_anti").select("row.*")
    )


def _split_by_candidate_ids(
    documents: DataFrame, target_ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split into possible matches and non-matches with a Bloom filter, to shuffle less text."""
    return BloomFilter.of(target_ids, "doc_id").split(
        documents, F.col("doc_id").cast("bigint")
    )


def _compute_sketches(
    documents: DataFrame, minhash: MinHash, with_shingles: bool = False
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `fingerprint`, `signature` and optional `shingles` per row."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [minhash.shingles(text) for text in batch["text"].to_pylist()]
            columns = {
                "doc_id": batch["doc_id"],
                "n_shingles": pa.array(map(len, sets), pa.int64()),
                "fingerprint": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
                "signature": pa.array(
                    map(minhash.signature, sets), pa.list_(pa.int64())
                ),
            }
            if with_shingles:
                columns["shingles"] = pa.array(
                    [shingles.view(np.int64) for shingles in sets]
                )
            yield pa.record_batch(columns)

    prepare_session(documents.sparkSession)
    text = fill_null("text", "").cast("binary").alias("text")
    schema = (
        "doc_id bigint, n_shingles bigint, fingerprint binary, signature array<bigint>"
    )
    schema += ", shingles array<bigint>" if with_shingles else ""
    return documents.select(F.col("doc_id").cast("bigint"), text).mapInArrow(
        sketch_batches, schema
    )


def _find_component_ids(
    documents: DataFrame, sketches: DataFrame, minhash: MinHash, tile_load: int
) -> DataFrame:
    """Return the `component_id` of each `doc_id` that has a near duplicate."""
    valid_sketches = sketches.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    distinct_sets = materialize(
        valid_sketches.groupBy("fingerprint", "n_shingles", "signature")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
        .withColumn("set_id", F.monotonically_increasing_id())
    )
    representatives = distinct_sets.filter(F.col("copies") > 1).select(
        "fingerprint", F.col("doc_id").alias("group")
    )
    edges = skew_join(valid_sketches, representatives, ["fingerprint"]).select(
        "doc_id", "group"
    )

    postings = _with_leaders(_build_prefix_postings(distinct_sets, minhash))
    candidates = matching(
        distinct_sets.select("set_id", "doc_id", "fingerprint"), postings, _SET
    )
    sets = _load_shingle_sets(documents, materialize(candidates), minhash)
    groups = _link_to_pivots(postings, sets, minhash)
    unresolved = _filter_unresolved_postings(postings.join(groups.drop("doc_id"), _SET))
    pruned = _prune_postings(
        unresolved, _reaches(matching(sets, unresolved, _SET), minhash)
    )
    tile_edges = _link_tiles(
        materialize(_build_tiles(pruned, tile_load)), sets, minhash
    )
    edges = edges.union(
        groups.select("doc_id", "group").filter("doc_id <> group")
    ).union(tile_edges)

    components = materialize(connected_components(edges.toDF("left", "right")))
    min_ids = components.groupBy("component").agg(F.min("node").alias("component_id"))
    labelled = skew_join(components, min_ids, ["component"])
    return labelled.select(F.col("node").alias("doc_id"), "component_id")


def _build_prefix_postings(distinct_sets: DataFrame, minhash: MinHash) -> DataFrame:
    """Build each set's prefix postings, keeping only lists shared with other sets.

    `centrality` is highest for the set whose signature values are most widely shared. In a cluster
    of near duplicates, this is the original document.
    """
    postings = distinct_sets.select(
        "set_id", F.posexplode("signature").alias("coordinate", "value")
    ).select("set_id", "coordinate", F.xxhash64("coordinate", "value").alias("list"))
    lengths = postings.groupBy("list").agg(F.count("*").alias("length"))
    shared = skew_join(
        postings, materialize(lengths.filter(F.col("length") > 1)), ["list"]
    )

    by_set = shared.groupBy("set_id").agg(
        F.sort_array(F.collect_list(F.struct("length", "list", "coordinate"))).alias(
            "lists"
        ),
        F.sum("length").alias("centrality"),
    )
    # A set's singleton lists are its shortest, so they count towards its prefix length.
    remaining_slots = minhash.prefix_length - (minhash.coordinates - F.size("lists"))
    prefix = F.inline(F.slice("lists", 1, remaining_slots))
    return materialize(
        by_set.filter(remaining_slots > 0).select("set_id", "centrality", prefix)
    )


def _with_leaders(postings: DataFrame) -> DataFrame:
    """Add each list's `leader` to its postings, keeping only lists in multiple prefixes."""
    leaders = postings.groupBy("list").agg(
        F.max_by("set_id", F.struct("centrality", "set_id")).alias("leader"),
        F.count("*").alias("members"),
    )
    joined = skew_join(postings, leaders.filter(F.col("members") > 1), ["list"])
    return materialize(
        joined.select("set_id", "list", "coordinate", "members", "leader")
    )


def _load_shingle_sets(
    documents: DataFrame, target_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Load `signature` and `shingles` for the target sets. Text is reread but not shuffled."""
    join_keys = ["doc_id", "fingerprint"]
    candidates, _ = _split_by_candidate_ids(documents, target_sets)
    sketches = _compute_sketches(
        candidates, minhash, with_shingles=True
    ).dropDuplicates(join_keys)
    return materialize(sketches.join(target_sets, join_keys))


def _link_to_pivots(
    postings: DataFrame, sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Assign each set a pivot (`home`) and a `group`.

    The pivot is the most frequent leader of the set's lists, with longer lists weighted slightly
    higher. `group` is the pivot's `doc_id` if the two match, otherwise the set's own.
    """
    weights = postings.groupBy("set_id", "leader").agg(
        F.sum(F.log("members")).alias("weight")
    )
    pivots = materialize(
        weights.groupBy(_SET).agg(F.max_by("leader", "weight").alias("leader"))
    )
    leaders = sets.select(F.col("set_id").alias("leader"), F.struct("*").alias("home"))
    pairs = skew_join(
        sets.join(pivots, _SET), matching(leaders, pivots, ["leader"]), ["leader"]
    )

    collisions = F.array_remove(
        F.zip_with("signature", "home.signature", F.equal_null), False
    )
    intersection_size = F.size(F.array_intersect("shingles", "home.shingles")).cast(
        "bigint"
    )
    is_match = (F.size(collisions) >= minhash.min_matches) & minhash.is_enough(
        intersection_size, F.col("n_shingles"), F.col("home.n_shingles")
    )
    group = F.when(is_match, F.col("home.doc_id")).otherwise(F.col("doc_id"))
    pivot = F.col("leader").alias("home")
    return materialize(pairs.select("set_id", "doc_id", pivot, group.alias("group")))


def _filter_unresolved_postings(postings: DataFrame) -> DataFrame:
    """Keep postings of multi-group lists, marking those outside the leader's group `is_stray`."""
    leader_group = F.max(F.when(F.col("set_id") == F.col("leader"), F.col("group")))
    list_stats = postings.groupBy("list").agg(
        leader_group.alias("leading_group"), _has_multiple_groups()
    )
    unresolved = skew_join(postings, list_stats.filter("is_divided"), ["list"])
    is_outlier = (F.col("group") != F.col("leading_group")).alias("is_stray")
    return materialize(unresolved.select(*postings.columns, is_outlier))


def _has_multiple_groups() -> Column:
    return (F.min("group") != F.max("group")).alias("is_divided")


def _reaches(sets: DataFrame, minhash: MinHash) -> DataFrame:
    """Compute `reach`, the maximum size of a matching set, and drop sets that cannot match.

    The bound assumes the best case: a match contains every shingle that the set shares with any
    other input set.
    """
    unique_counts = (
        sets.select("set_id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("set_id").alias("set_id"), F.count("*").alias("holders"))
        .filter(F.col("holders") == 1)
        .groupBy(_SET)
        .agg(F.count("*").alias("unshared"))
    )
    size = F.col("n_shingles")
    n_shared = size - fill_null("unshared", 0)
    candidates = sets.join(unique_counts, _SET, "left").filter(
        minhash.is_enough(n_shared, size, n_shared)
    )
    return candidates.select(
        "set_id", size, minhash.largest_partner(n_shared, size).alias("reach")
    )


def _prune_postings(postings: DataFrame, size_bounds: DataFrame) -> DataFrame:
    """Drop postings whose size and `reach` rule out any match within their list.

    An outlier may match any member, while other members only need comparing with outliers. The
    second pass tightens the bounds by excluding the members dropped in the first.
    """

    def aggregate_bounds(name: str, condition: Column) -> Column:
        min_size = F.min(F.when(condition, F.col("n_shingles"))).alias("size")
        return F.struct(
            min_size, F.max(F.when(condition, F.col("reach"))).alias("reach")
        ).alias(name)

    bounds = F.when(F.col("is_stray"), F.col("anybody")).otherwise(F.col("strays"))
    may_match = (bounds["size"] <= F.col("reach")) & (
        F.col("n_shingles") <= bounds["reach"]
    )
    postings = materialize(postings.join(size_bounds, _SET))
    for _ in range(2):
        list_stats = postings.groupBy("list").agg(
            aggregate_bounds("anybody", F.lit(True)),
            aggregate_bounds("strays", F.col("is_stray")),
            _has_multiple_groups(),
        )
        unresolved = skew_join(postings, list_stats.filter("is_divided"), ["list"])
        postings = materialize(unresolved.filter(may_match).select(postings.columns))
    return postings


def _build_tiles(postings: DataFrame, tile_load: int) -> DataFrame:
    """Merge overlapping lists and partition each into a grid of outlier rows and member columns.

    Each list is assigned to the pivot shared by most of its members, so that a cluster is shuffled
    as one unit. Lists without such a pivot fall back to their leader. In both cases all members of
    a list end up in the same grid.
    """
    quartiles = F.percentile_approx("home", [0.25, 0.75], accuracy=100)
    majority_pivot = F.when(quartiles[0] == quartiles[1], quartiles[0])
    assignments = postings.groupBy("list").agg(
        F.coalesce(majority_pivot, F.min("leader")).alias("leader")
    )
    merged = skew_join(postings.drop("leader"), assignments, ["list"])
    members = merged.groupBy("leader", "set_id", "group", "n_shingles", "reach").agg(
        F.bool_or("is_stray").alias("is_stray"),
        F.collect_list("coordinate").alias("prefix"),
    )
    load = F.least(F.col("n_shingles") + DOCUMENT_LOAD, F.lit(tile_load))
    grids = members.groupBy("leader").agg(
        F.ceil(F.sum(F.when(F.col("is_stray"), load)) / tile_load).alias("rows"),
        F.ceil(F.sum(load) / tile_load).alias("columns"),
        _has_multiple_groups(),
    )

    n_rows = F.col("rows")
    n_cols = F.col("columns")
    tile = F.col("tile")
    row_start = F.pmod(F.xxhash64("set_id"), n_rows) * n_cols
    col_index = F.pmod(F.xxhash64("set_id"), n_cols)
    col_tiles = F.sequence(col_index, n_rows * n_cols - 1, n_cols)
    row_and_col_tiles = F.array_union(
        col_tiles, F.sequence(row_start, row_start + n_cols - 1)
    )
    tiled = skew_join(members, grids.filter("is_divided"), ["leader"]).withColumn(
        "tile",
        F.explode(F.when(F.col("is_stray"), row_and_col_tiles).otherwise(col_tiles)),
    )
    return tiled.select(
        *("leader", "tile", "set_id", "group", "reach", "prefix"),
        (F.col("is_stray") & (tile - tile % n_cols == row_start)).alias("probes"),
        (tile % n_cols == col_index).alias("is_probed"),
    )


def _link_tiles(tiles: DataFrame, sets: DataFrame, minhash: MinHash) -> DataFrame:
    """Cluster each tile and return edges from old group labels (`doc_id`) to new ones (`group`).

    The shingle sets are joined last, after tile assignment.
    """

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        new_labels = cluster_tile(minhash, tile)
        labels, first_indices = np.unique(tile["group"].to_numpy(), return_index=True)
        changed = new_labels[first_indices] != labels
        return pa.table(
            {"doc_id": labels[changed], "group": new_labels[first_indices][changed]}
        )

    joined = tiles.join(sets.select("set_id", "signature", "shingles"), _SET)
    return joined.groupBy("leader", "tile").applyInArrow(
        find_tile_edges, "doc_id bigint, group bigint"
    )
