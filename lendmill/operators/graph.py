"""Connected components and root finding, each in a logarithmic number of join-and-aggregate iterations.

Each iteration is materialized to shared storage, which truncates the query plan and limits recomputation after
an executor failure to one iteration.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmill.functions.columns import explode_records, coalesce_zero, build_struct
from lendmill.operators.joins import lookup_join, union_all
from lendmill.runtime import release_materialized, materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return the `component` of every `node` connected to another, given undirected (node, neighbour) edges.

    Each component is identified by one of its nodes. Uses randomised contraction (Bögeholz, Brand and
    Todor, 2020): every node merges into the node with the lowest hash among itself and its neighbours. This
    removes a constant fraction of the nodes per iteration regardless of graph shape, and a high-degree node
    costs only a partial aggregation.
    """
    active_edges_df = materialize(_symmetrize_edges(edges_df))
    mappings: list[DataFrame] = []
    while not mappings or not active_edges_df.isEmpty():
        mapping_df = materialize(
            _find_min_neighbours(active_edges_df, seed=len(mappings))
        )
        mappings.append(mapping_df)
        contracted_df = _relabel(
            _relabel(active_edges_df.filter("node < neighbour"), "node", mapping_df),
            "neighbour",
            mapping_df,
        )
        previous_edges_df = active_edges_df
        active_edges_df = materialize(_symmetrize_edges(contracted_df))
        release_materialized(previous_edges_df)
    release_materialized(active_edges_df)

    components_df = mappings.pop()
    for mapping_df in reversed(mappings):
        components_df = _relabel(mapping_df, "component", components_df)
    return components_df


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    node = F.col("node")
    neighbour = F.col("neighbour")
    both_directions = explode_records(
        [
            build_struct(node=node, neighbour=neighbour),
            build_struct(node=neighbour, neighbour=node),
        ]
    )
    return edges_df.filter(node != neighbour).select(both_directions).distinct()


def _find_min_neighbours(edges_df: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(node_col: str) -> Column:
        return build_struct(draw=F.xxhash64(F.lit(seed), node_col), id=F.col(node_col))

    return edges_df.groupBy("node").agg(
        F.min(F.least(build_sort_key("node"), build_sort_key("neighbour")))["id"].alias(
            "component"
        )
    )


def _relabel(df: DataFrame, node_col: str, mapping_df: DataFrame) -> DataFrame:
    """Replace the node IDs in `node_col` using `mapping_df`, leaving unmapped IDs unchanged."""
    labelled_df = lookup_join(df, mapping_df.toDF(node_col, "_label"), [node_col])
    return labelled_df.withColumn(node_col, F.coalesce("_label", node_col)).drop(
        "_label"
    )


def find_roots(parents_df: DataFrame) -> DataFrame:
    """Return each `node`'s `root` and `depth` (distance to the root), given one (node, parent) row per node.

    A root is an ID without a parent. Both columns are null for a node whose ancestor chain contains a cycle.
    Uses pointer jumping: each iteration doubles the distance covered by moving to the current ancestor's
    farthest known ancestor.
    """
    pending_df = materialize(
        parents_df.select(
            "node",
            F.col("parent").alias("root"),
            F.lit(1).cast("bigint").alias("depth"),
        )
    )
    resolved_dfs: list[DataFrame] = []
    # Each iteration resolves a chain's shallowest pending node, so if none is resolved, only cycles remain.
    while not resolved_dfs or not resolved_dfs[-1].isEmpty():
        ancestors_df = union_all(
            [pending_df.withColumn("at_root", F.lit(False)), *resolved_dfs]
        )
        next_hop_df = ancestors_df.toDF("root", "next_root", "next_depth", "at_root")
        updated_df = materialize(
            lookup_join(pending_df, next_hop_df, ["root"]).select(
                "node",
                F.coalesce("next_root", "root").alias("root"),
                (F.col("depth") + coalesce_zero("next_depth")).alias("depth"),
                F.coalesce("at_root", F.lit(True)).alias("at_root"),
            )
        )
        resolved_dfs.append(updated_df.filter("at_root"))
        pending_df = updated_df.filter("NOT at_root").drop("at_root")
    return union_all([*resolved_dfs, pending_df.select("node")]).drop("at_root")
