"""Group transitively linked records into connected components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from catalogflow.operators.joins import with_group_aggregates
from catalogflow.storage.scratch import pin, scratch_scope

# Two contraction steps towards the minimum node collapse any star graph, regardless of its degree.
_STEPS_IN_NODE_ORDER = 2


def shared_key_components(node_keys: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` that shares a ``key`` with another node. Null keys are ignored.

    Each key's nodes are connected to its minimum node rather than pairwise, so a key with n nodes
    produces n - 1 edges.
    """
    non_null_keys = node_keys.filter(col("key").isNotNull())
    node_bounds = F.min("node").alias("other"), F.max("node").alias("greatest")
    shared_keys = with_group_aggregates(
        non_null_keys, "key", *node_bounds, having=col("other") < col("greatest")
    )
    return connected_components(shared_keys.select("node", "other"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated node in an edge list (``node``, ``other``) with a representative node as ``component``.

    Each step merges every node into the node with the lowest hash among itself and its neighbours. This
    contracts even a path graph by a constant factor, so it takes O(log n) steps and the total work amounts
    to a few passes over the data (Bögeholz, Brand and Todor, "In-database connected component analysis").
    """
    with scratch_scope(edges.sparkSession) as keep:
        contractions = []
        edges = pin(_simplify_edges(edges))
        while not edges.isEmpty():
            contraction = pin(_find_min_neighbours(edges, step=len(contractions)))
            contractions.append(contraction)
            relabelled_edges = edges.join(contraction, "node").join(
                contraction.toDF("other", "other_merged"), "other"
            )
            edges = pin(
                _simplify_edges(
                    relabelled_edges.select("merged", "other_merged").toDF(
                        "node", "other"
                    )
                )
            )

        labels = edges.limit(0).toDF("node", "component")
        for contraction in reversed(contractions):
            joined = contraction.join(
                labels.withColumnRenamed("node", "merged"), "merged", "left"
            )
            labels = joined.select(
                "node", coalesce("component", "merged").alias("component")
            )
        return keep(labels)


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoints = least("node", "other").alias("node"), greatest("node", "other").alias(
        "other"
    )
    return edges.filter(col("node") != col("other")).select(*endpoints).distinct()


def _find_min_neighbours(edges: DataFrame, step: int) -> DataFrame:
    """Map each ``node`` to ``merged``, the node with the lowest sort key among itself and its neighbours."""

    def build_sort_key(endpoint: str) -> Column:
        rank = lit(0) if step < _STEPS_IN_NODE_ORDER else xxhash64(lit(step), endpoint)
        return struct(rank.alias("rank"), col(endpoint).alias("end"))

    min_endpoint = least(build_sort_key("node"), build_sort_key("other"))
    candidates = edges.select(
        explode(array("node", "other")).alias("node"), min_endpoint.alias("least")
    )
    return candidates.groupBy("node").agg(F.min("least")["end"].alias("merged"))
