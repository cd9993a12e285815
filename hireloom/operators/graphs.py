"""Graph algorithms that traverse paths of any length in a logarithmic number of joins."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.functions.text import fill_null
from hireloom.operators.joins import skew_join
from hireloom.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`left`, `right`) with its `component`.

    The label is one of the component's nodes. Nodes with only self-loops are omitted.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into its
    neighbour with the lowest hash, which is expected to remove at least a quarter of the nodes
    regardless of topology. Fully contracted components drop out, so each iteration is smaller.
    """
    mappings: list[DataFrame] = []
    edges = materialize(_normalize_edges(edges))
    while not edges.isEmpty():
        mappings.append(_find_min_neighbours(edges, seed=len(mappings)))
        contracted = _relabel(
            _relabel(edges, "left", mappings[-1]), "right", mappings[-1]
        )
        edges = materialize(_normalize_edges(contracted))

    if not mappings:
        return edges.toDF("node", "component")
    return reduce(
        lambda acc, mapping: _relabel(mapping, "component", acc), reversed(mappings)
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("left", "right").alias("left"), F.greatest(
        "left", "right"
    ).alias("right")
    return edges.filter(F.col("left") != F.col("right")).select(*endpoints).distinct()


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def rank_node(column: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), column).alias("rank"), F.col(column).alias("node")
        )

    endpoints = edges.select(
        F.explode(F.array("left", "right")).alias("node"),
        F.least(rank_node("left"), rank_node("right")).alias("lower"),
    )
    return endpoints.groupBy("node").agg(F.min("lower")["node"].alias("component"))


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    label_lookup = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    joined = skew_join(df, label_lookup, [column], "left")
    return joined.withColumn(column, F.coalesce("_label", column)).select(df.columns)


def find_roots(parents: DataFrame) -> DataFrame:
    """Return the `root` and `depth` of each `node`, given one `parent` per node.

    Both are null for nodes that are on a cycle or descend from one.

    Uses pointer jumping: each iteration moves a node's pointer to its ancestor's ancestor, doubling
    the distance covered. The unresolved node nearest a root always resolves, so an iteration that
    makes no progress leaves only cycles and their descendants.
    """
    pointers = parents.select(
        "node",
        F.col("parent").alias("root"),
        F.lit(1).cast("bigint").alias("depth"),
        F.lit(True).alias("is_open"),
    )
    is_unresolved = F.col("is_open")
    previous_count = None
    resolved: list[DataFrame] = []
    while True:
        unresolved = pointers.filter(is_unresolved)
        ancestors = reduce(DataFrame.union, resolved, unresolved).select(
            F.col("node").alias("root"),
            F.struct("root", "depth", "is_open").alias("above"),
        )
        next_pointers = skew_join(unresolved, ancestors, ["root"], "left").select(
            "node",
            F.coalesce("above.root", "root").alias("root"),
            (F.col("depth") + fill_null("above.depth", 0)).alias("depth"),
            fill_null("above.is_open", False).alias("is_open"),
        )
        pointers = materialize(next_pointers)
        unresolved_count = pointers.filter(is_unresolved).count()
        if unresolved_count in (0, previous_count):
            break
        resolved.append(pointers.filter(~is_unresolved))
        previous_count = unresolved_count

    return reduce(DataFrame.union, resolved, pointers).select(
        "node",
        *(
            F.when(~is_unresolved, F.col(name)).alias(name)
            for name in ("root", "depth")
        ),
    )
