"""Assign node ids in a trie built over a distributed set of strings."""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.sources.scratch import materialize
from hireloom.sources.tables import create_local_df

# A node id is the id of the partition that created it, followed by a counter of this many bits.
_COUNTER_BITS = 40


def with_trie_path(df: DataFrame, string_col: Column, output_col: str) -> DataFrame:
    """Add an array of trie node ids for each row's string, from the root to its terminal node.

    Two strings share a node at a given depth if and only if they share a prefix of that length.
    Terminal node ids follow the strings' code point order. The cost is linear in string length.

    Strings are sorted into balanced range partitions, so common prefixes don't cause skew. Each
    partition assigns its own node ids. Only nodes on the path of its first string can be shared
    with earlier partitions, and those are remapped to the ids assigned there.
    """
    keyed = df.select(string_col.alias("string"), F.struct("*").alias("row"))
    schema = f"{keyed.schema.toDDL()}, path array<bigint>"
    partitioned = keyed.repartitionByRange("string").sortWithinPartitions("string")
    local_paths = materialize(partitioned.mapInArrow(_assign_node_ids, schema))
    local_paths = local_paths.withColumn("own_root", F.col("path")[0])

    def resolve_node_id(node_id: Column, depth: Column) -> Column:
        is_on_first_path = node_id == F.col("own_root") + depth
        return F.coalesce(F.when(is_on_first_path, F.get("inherited", depth)), node_id)

    # Safe to broadcast: one row per shuffle partition.
    joined = local_paths.join(
        F.broadcast(_resolve_boundary_nodes(local_paths)), "own_root"
    )
    return joined.select(
        "row.*", F.transform("path", resolve_node_id).alias(output_col)
    )


def _assign_node_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assign node ids in a sorted partition, reusing the previous string's shared prefix nodes."""
    root_id = TaskContext.get().partitionId() << _COUNTER_BITS
    prev_string = ""
    path = [root_id]
    next_id = root_id + 1
    for batch in batches:
        paths = []
        for string in batch["string"].to_pylist():
            prefix_len = len(commonprefix([prev_string, string]))
            new_ids = range(next_id, next_id + len(string) - prefix_len)
            prev_string = string
            path = [*path[: prefix_len + 1], *new_ids]
            next_id = new_ids.stop
            paths.append(path)
        yield batch.append_column("path", pa.array(paths, pa.list_(pa.int64())))


def _resolve_boundary_nodes(local_paths: DataFrame) -> DataFrame:
    """Return the global ids of the nodes each partition shares with the previous partition."""
    bounds = local_paths.groupBy("own_root").agg(
        F.min("string"), F.max(F.struct("string", "path"))
    )
    boundary_nodes = []
    prev_string = ""
    prev_path = []
    for root_id, first_string, (last_string, last_path) in sorted(bounds.collect()):
        inherited_ids = prev_path[: len(commonprefix([prev_string, first_string])) + 1]
        id_map = dict(enumerate(inherited_ids, start=root_id))
        prev_string = last_string
        prev_path = [id_map.get(node_id, node_id) for node_id in last_path]
        boundary_nodes.append((root_id, inherited_ids))
    return create_local_df(
        local_paths.sparkSession,
        boundary_nodes,
        "own_root bigint, inherited array<bigint>",
    )
