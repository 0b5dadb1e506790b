"""Graph algorithms implemented as DataFrame joins. Node IDs are non-negative longs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.frames import (
    materialize,
    materialize_with_metrics,
    create_local_df,
)
from tillstream.operators.joins import Dimension, join_dimension
from tillstream.schemas import build_schema
from tillstream.session import get_shuffle_partitions

_ITERATIONS_PER_CHECKPOINT = 5
_TRANSITIONS_PER_TASK = 10_000

# The virtual node through which `page_rank` redistributes score uniformly.
_POOL_NODE_ID = -1
_TRANSITION_SCHEMA = build_schema(source="long", node="long", share="double")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node in two-column `edges`. A root is its component's smallest node.

    Alternates the large-star and small-star steps of Kiveris et al. (SoCC 2014), so that even a long
    chain takes few iterations and the number of edges never grows.
    """
    src, dst = map(F.col, edges.columns)
    oriented_edges = edges.filter(src != dst).select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    # Any change lowers the sum of all edge endpoints, so an unchanged sum means the graph has converged to stars.
    endpoint_sum = F.sum(F.col("high").cast("decimal(20,0)") + F.col("low"))
    graph = Dimension.of(oriented_edges, end_sum=endpoint_sum)
    previous_sum = None
    while graph.measures["end_sum"] != previous_sum:
        previous_sum = graph.measures["end_sum"]
        graph = Dimension.of(_small_star(_large_star(graph)), end_sum=endpoint_sum)
    return graph.rows.toDF("node", "root")


def _get_min_neighbours(edges: Dimension) -> Dimension:
    return edges.bounding(edges.rows.groupBy("high").agg(F.min("low").alias("least")))


def _large_star(edges: Dimension) -> Dimension:
    """Reconnect each node's larger neighbours to its smallest neighbour, if that is smaller than the node."""
    joined = join_dimension(
        edges.rows, _get_min_neighbours(edges).renamed("low", "least"), "low", "left"
    )
    return edges.bounding(
        materialize(joined.select("high", F.coalesce("least", "low").alias("low")))
    )


def _small_star(edges: Dimension) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    return (
        join_dimension(edges.rows, _get_min_neighbours(edges), "high")
        .select(high, "least")
        .toDF("high", "low")
        .distinct()
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return (node, score) after `iterations` steps of weighted PageRank from a uniform distribution.

    `nodes` has the column `node`; `edges` has `source`, `target` and `weight`. A dangling node distributes its
    score across all nodes. To limit each iteration to one join and one sum, any score sent to a dangling node
    is also sent to a virtual pool node, which therefore holds their total and has an edge to every node.
    """
    weights = nodes.select("node", F.lit(0).alias("weight")).union(
        edges.select("source", "weight")
    )
    out_weights = Dimension.of(
        weights.groupBy("node").agg(F.sum("weight").alias("outflow"))
    )
    if not out_weights.count:
        return nodes.select("node", F.lit(0.0).alias("score"))

    # Partitioning by target node avoids reshuffling the transitions as long as the scores can be broadcast.
    # Adaptive execution doesn't coalesce cached partitions, so the partition count is set here.
    transitions, metrics = materialize_with_metrics(
        _build_transitions(edges, out_weights), rows=F.count("*")
    )
    num_partitions = min(
        get_shuffle_partitions(nodes.sparkSession),
        metrics["rows"] // _TRANSITIONS_PER_TASK + 1,
    )
    transitions = transitions.repartition(num_partitions, "node").persist()
    # The pool node's outgoing transitions split a total of 1 evenly, which gives the uniform initial scores.
    scores = transitions.filter(F.col("source") == _POOL_NODE_ID).select(
        "node", F.col("share").alias("score")
    )
    outgoing_score = damping * F.col("score") + F.when(
        F.col("source") == _POOL_NODE_ID, 1 - damping
    ).otherwise(0)
    incoming_score = F.sum(outgoing_score * F.col("share")).alias("score")
    try:
        for iteration in range(1, iterations + 1):
            source_scores = out_weights.bounding(scores.toDF("source", "score"))
            scores = (
                join_dimension(transitions, source_scores, "source")
                .groupBy("node")
                .agg(incoming_score)
            )
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                scores = materialize(scores)
    finally:
        transitions.unpersist()
    return scores.filter(F.col("node") != _POOL_NODE_ID)


def _build_transitions(edges: DataFrame, out_weights: Dimension) -> DataFrame:
    """Build `_TRANSITION_SCHEMA` rows: the fraction of each source's score sent to each node, including the pool."""
    edge_transitions = join_dimension(
        edges, out_weights.renamed("source", "outflow"), "source"
    ).select(
        F.col("target").alias("node"),
        "source",
        (F.col("weight") / F.col("outflow")).alias("share"),
    )
    pool_transitions = out_weights.rows.withColumns(
        {"source": F.lit(_POOL_NODE_ID), "share": F.lit(1 / out_weights.count)}
    )
    targets = F.when(
        F.col("outflow") == 0, F.array("node", F.lit(_POOL_NODE_ID))
    ).otherwise(F.array("node"))
    # A zero-weight self-loop keeps the pool node in the scores when there are no dangling nodes.
    pool_self_loop = create_local_df(
        edges.sparkSession, [(_POOL_NODE_ID, _POOL_NODE_ID, 0.0)], _TRANSITION_SCHEMA
    )
    return (
        join_dimension(edge_transitions, out_weights, "node")
        .unionByName(pool_transitions)
        .select("source", F.explode(targets).alias("node"), "share")
        .union(pool_self_loop)
        .groupBy("source", "node")
        .agg(F.sum("share").alias("share"))
    )
