"""Graph reachability at any depth in a logarithmic number of iterations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lit,
    min_by,
    struct,
    xxhash64,
    zeroifnull,
)

from stackwarden.operators.frames import union_by_name
from stackwarden.operators.joins import salted_join, with_group_totals
from stackwarden.workspace import materialize, scratch_scope


def shared_key_edges(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build edges connecting every `node` with the same keys, as a star rather than a clique.

    The hub is the node that `connected_components` picks first, so each star contracts in one
    iteration.
    """
    hashed_node = struct(xxhash64(lit(0), "node").alias("hash"), "node")
    nodes_with_hubs = with_group_totals(df, keys, "node", hub=(F.min, hashed_node))
    return nodes_with_hubs.select("node", col("hub.node").alias("neighbor"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph with edges `(node, neighbor)`.

    Returns `node, cluster_id, cluster_size` for components of two or more nodes; the id is the
    minimum node. Each iteration contracts every node into the neighbor with the lowest hash, which
    roughly halves even a path graph, and drops completed components (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020). No task holds a node's full adjacency list.
    """
    with scratch_scope(edges.sparkSession) as retain:
        assignments = retain(_final_representatives(edges))
    return with_group_totals(
        assignments,
        "leader",
        "node",
        cluster_id=(F.min, "node"),
        cluster_size=(F.sum, lit(1)),
    ).drop("leader")


def _final_representatives(edges: DataFrame) -> DataFrame:
    """Return `node, leader`, where `leader` is the final representative of the node's component."""
    remaining_edges = materialize(_symmetrize_edges(edges))
    contractions: list[DataFrame] = []
    while True:
        representatives = materialize(
            _choose_representatives(remaining_edges, seed=len(contractions))
        )
        contractions.append(representatives)
        remaining_edges = materialize(
            _symmetrize_edges(_contract_edges(remaining_edges, representatives))
        )
        if remaining_edges.isEmpty():
            break

    assignments = contractions.pop()
    for contraction in reversed(contractions):
        final_mapping = assignments.toDF("leader", "final")
        assignments = salted_join(
            contraction, final_mapping, "leader", "node", "left"
        ).select("node", coalesce("final", "leader").alias("leader"))
    return assignments


def follow_successors(links: DataFrame) -> DataFrame:
    """Resolve each node to its terminal node, given one `(node, successor)` row per node.

    Returns `node, terminal, hops`; the last two are null if the path reaches a cycle. Uses pointer
    jumping: each iteration doubles the distance covered by the active paths. A terminating path
    implies one of every shorter length, so once an iteration completes no paths, all remaining
    paths lead to cycles.
    """
    with scratch_scope(links.sparkSession) as retain:
        return retain(_traverse_links(links))


def _traverse_links(links: DataFrame) -> DataFrame:
    active_paths = materialize(
        links.select("node", "successor", lit(1).cast("bigint").alias("hops"))
    )
    completed_paths: list[DataFrame] = []
    while True:
        known_paths = union_by_name(
            [active_paths.withColumn("ends", lit(False)), *completed_paths]
        )
        successor_paths = known_paths.toDF(
            "successor", "onward", "onward_hops", "onward_ends"
        )
        extended_paths = materialize(
            salted_join(
                active_paths, successor_paths, "successor", "node", "left"
            ).select(
                "node",
                coalesce("onward", "successor").alias("successor"),
                (col("hops") + zeroifnull("onward_hops")).alias("hops"),
                coalesce("onward_ends", lit(True)).alias("ends"),
            )
        )
        completed_paths.append(extended_paths.where("ends"))
        active_paths = extended_paths.where(~col("ends")).drop("ends")
        if completed_paths[-1].isEmpty():
            break
    paths = union_by_name(completed_paths).select(
        "node", col("successor").alias("terminal"), "hops"
    )
    return union_by_name([paths, active_paths.select("node")])


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward = struct("node", "neighbor")
    backward = struct(col("neighbor").alias("node"), col("node").alias("neighbor"))
    without_self_loops = edges.where(col("node") != col("neighbor"))
    return without_self_loops.select(inline(array(forward, backward))).distinct()


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    candidates = edges.select(
        "node", explode(array("node", "neighbor")).alias("candidate")
    )
    min_hash_candidate = min_by("candidate", xxhash64(lit(seed), "candidate"))
    return candidates.groupBy("node").agg(min_hash_candidate.alias("leader"))


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    contracted = edges.where(col("node") < col("neighbor"))
    for endpoint, other_endpoint in (("node", "neighbor"), ("neighbor", "node")):
        contracted = salted_join(
            contracted,
            representatives.toDF(endpoint, "leader"),
            endpoint,
            other_endpoint,
        )
        contracted = contracted.drop(endpoint).withColumnRenamed("leader", endpoint)
    return contracted
