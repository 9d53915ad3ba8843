"""Centrality scores for the words in the connection graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordwake.operators.edges import weighted_edges
from wordwake.operators.joins import Lookup, RepeatedJoin
from wordwake.workspace import checkpoint, materialize


def pagerank(
    connections: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank over the positive totals between distinct words, returning ``word, score``.

    A dangling node (one without outgoing edges) distributes its score uniformly over all nodes. Most nodes
    are dangling, as they are terms that were never tracked, and only their total score matters: 1 minus the
    sum of the other scores. All iterations but the last therefore run on the much smaller non-dangling subgraph.
    """
    graph = weighted_edges(connections)
    node_count = graph.select(F.explode(F.array("word", "term"))).distinct().count()
    uniform_score = 1.0 / max(node_count, 1)
    source_nodes = Lookup.stored(
        graph.groupBy("word").agg(F.sum("total").alias("outgoing"))
    )
    edges = source_nodes.join(graph, "word").select(
        "word", "term", F.expr("total / outgoing").alias("share")
    )
    # A zero-weight self-loop keeps a source node in the result even if it has no incoming edges.
    edges = edges.union(source_nodes.rows.select("word", "word", F.lit(0.0)))

    incoming_score = damping * F.sum(F.col("score") * F.col("share"))
    base_score = uniform_score * (1 - damping * F.sum("score"))

    def update_scores(contributions: DataFrame, scores: DataFrame) -> DataFrame:
        received = contributions.groupBy(F.col("term").alias("word")).agg(
            incoming_score.alias("received")
        )
        return received.select(
            "word", (scores.agg(base_score).scalar() + F.col("received")).alias("score")
        )

    scores = source_nodes.bounding(
        source_nodes.rows.select("word", F.lit(uniform_score).alias("score"))
    )
    non_dangling_edges = materialize(
        source_nodes.select(term="word").join(edges, "term", "left_semi")
    )
    with RepeatedJoin(non_dangling_edges, "word") as edge_join:
        for _ in range(iterations - 1):
            scores = source_nodes.bounding(
                checkpoint(update_scores(edge_join.join(scores), scores.rows))
            )
    return update_scores(scores.join(edges, "word"), scores.rows)
