"""Iterative graph operators. Periodic checkpoints limit recomputation to a few iterations if an executor is lost."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.operators.joins import null_safe_join, join_dimension
from tidemart.operators.keyed import union_by_name, sum_by
from tidemart.session import materialize, new_scratch_path, materialize_as_parquet
from tidemart.sinks.files import Folder

CHECKPOINT_INTERVAL = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` of the undirected edges (`src`, `dst`) to `root`, the smallest node in its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). The edge count never grows, and a path graph converges in a logarithmic number of steps.
    """
    links = edges.filter("src != dst").selectExpr(
        "greatest(src, dst) AS node", "least(src, dst) AS other"
    )
    checkpoint_dir = Folder(edges.sparkSession, new_scratch_path(edges.sparkSession))
    step = 0
    links = materialize_as_parquet(links.distinct(), f"{checkpoint_dir.path}/{step}")
    while not _is_star_forest(links):
        links = materialize_as_parquet(
            _small_star(_large_star(links)), f"{checkpoint_dir.path}/{step + 1}"
        )
        checkpoint_dir.delete(str(step))
        step += 1
    return links.withColumnRenamed("other", "root")


def _get_min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("other").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    with_min_neighbour = join_dimension(
        links, _get_min_neighbours(links).withColumnRenamed("node", "other"), "other"
    )
    return with_min_neighbour.selectExpr("node", "coalesce(least, other) AS other")


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_min_neighbour = join_dimension(
        links, _get_min_neighbours(links), "node", "inner"
    )
    return with_min_neighbour.selectExpr(
        "IF(other = least, node, other) AS node", "least AS other"
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return True if no node has two smaller neighbours, or both a smaller and a larger one."""
    endpoints = union_by_name(
        links.selectExpr("node", "1L AS lesser"),
        links.selectExpr("other AS node", "1L AS greater"),
    )
    return (
        sum_by(endpoints, ["node"])
        .filter("lesser > 1 OR (lesser = 1 AND greater > 0)")
        .isEmpty()
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute the weighted PageRank `score` of each `node` from distinct edges (`src`, `dst`, `weight`).

    Teleportation and dangling nodes contribute equally to every node. This base score is stored once under a
    null sentinel node, so each iteration needs only one join and one aggregation. The sentinel links to all
    other nodes, so its join key is salted to avoid skew.
    """
    node_count = max(nodes.count(), 1)
    salt_count = nodes.sparkSession.sparkContext.defaultParallelism
    transitions = _build_transition_weights(nodes, edges, damping, node_count)
    transitions = materialize(
        transitions.withColumn(
            "salt", F.expr(f"IF(node IS NULL, pmod(hash(dst), {salt_count}), 0)")
        )
    )
    scores = transitions.filter("node IS NULL AND dst IS NULL").select(
        "node", F.lit(1 / node_count).alias("score")
    )
    for remaining in reversed(range(iterations)):
        salted_scores = scores.selectExpr(
            "*", f"explode(sequence(0, IF(node IS NULL, {salt_count - 1}, 0))) AS salt"
        )
        contributions = (
            null_safe_join(transitions, salted_scores, ["node", "salt"])
            .groupBy("dst")
            .agg(F.sum(F.col("share") * F.col("score")))
        )
        scores = contributions.toDF("node", "score")
        if remaining % CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
    base_score = scores.filter("node IS NULL").agg(F.sum("score")).scalar()
    return join_dimension(nodes, scores, "node").withColumn(
        "score", F.coalesce("score", F.lit(0.0)) + base_score
    )


def _build_transition_weights(
    nodes: DataFrame, edges: DataFrame, damping: float, node_count: int
) -> DataFrame:
    """Return the `share` of its score that each `node` contributes to each `dst`; null represents the base score."""
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    edge_transitions = join_dimension(edges, out_weights, "src", "inner").select(
        "src", "dst", (damping * F.col("weight") / F.col("out_weight")).alias("share")
    )
    teleport_prob = (
        F.when(F.col("out_weight").isNull(), 1).otherwise(1 - damping) / node_count
    )
    teleports = join_dimension(
        nodes.selectExpr("node AS src"), out_weights, "src"
    ).select("src", teleport_prob.alias("share"))
    transitions = union_by_name(edge_transitions, teleports).withColumnRenamed(
        "src", "node"
    )
    # Every node has the base score, so the sentinel's transition weights are the sum over all nodes.
    return union_by_name(transitions, sum_by(transitions.drop("node"), ["dst"]))
