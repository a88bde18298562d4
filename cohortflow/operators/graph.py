"""Connected components for graphs of any size and topology.

Every join here reads materialized tables and is followed by a write or a shuffle on a different key,
so AQE skew join handling can split the partitions of a high-degree node or a giant component.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.sources.scratch import materialize


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node a ``leader``: the node with the lowest hash among itself and its neighbours."""

    def hash_node(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    min_hash_node = F.when(
        hash_node("left") < hash_node("right"), F.col("left")
    ).otherwise(F.col("right"))
    candidates = edges.select(
        F.explode(F.array("left", "right")).alias("node"), min_hash_node.alias("leader")
    )
    return candidates.groupBy("node").agg(
        F.min_by("leader", hash_node("leader")).alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, then drop self-loops and duplicate edges."""
    edges_with_leaders = edges
    for endpoint in ("left", "right"):
        edges_with_leaders = edges_with_leaders.join(
            leaders.toDF(endpoint, f"{endpoint}_leader"), endpoint
        )
    leader_cols = ("left_leader", "right_leader")
    canonical_edges = edges_with_leaders.select(
        F.least(*leader_cols).alias("left"), F.greatest(*leader_cols).alias("right")
    )
    return canonical_edges.filter(F.col("left") != F.col("right")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component``, identified by its minimum node ID.

    Randomised contraction (Bögeholz, Brand and Todor, 2020) merges every node into a neighbour
    chosen by hash until no edges remain. Each iteration removes a constant fraction of the nodes on
    average, so the iteration count is logarithmic in path length, and the edge list never grows.
    """
    edges = materialize(edges.toDF("left", "right"))
    leader_mappings = []
    while not leader_mappings or not edges.isEmpty():
        leader_mappings.append(
            materialize(_choose_leaders(edges, seed=len(leader_mappings)))
        )
        edges = materialize(_contract_edges(edges, leader_mappings[-1]))

    labels = leader_mappings.pop().toDF("node", "component")
    for leaders in reversed(leader_mappings):
        propagated_labels = leaders.join(
            labels.toDF("leader", "component"), "leader", "left"
        )
        labels = materialize(
            propagated_labels.select(
                "node", F.coalesce("component", "leader").alias("component")
            )
        )
    min_nodes = materialize(
        labels.groupBy("component").agg(F.min("node").alias("lowest"))
    )
    return labels.join(min_nodes, "component").select(
        "node", F.col("lowest").alias("component")
    )
