"""Group words into connected components."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordwake.operators.association import mutual_connections
from wordwake.operators.edges import symmetrize_edges, compose_contractions, merge_nodes
from wordwake.operators.joins import Lookup
from wordwake.operators.ranking import TOP
from wordwake.workspace import materialize, temporary_steps


def topic_components(connections: DataFrame, k: int = TOP) -> DataFrame:
    """Return ``word, topic, topic_size``, where topics are the connected components of the mutual top-`k` graph."""
    edges = mutual_connections(connections, k).select(
        F.col("word_a").alias("a"), F.col("word_b").alias("b")
    )
    return label_components(connections.select("word").distinct(), edges, "topic")


def label_components(words: DataFrame, edges: DataFrame, label_col: str) -> DataFrame:
    """Label each word with its component's smallest word and size: ``word, <label_col>, <label_col>_size``."""
    members = connected_components(edges).withColumnRenamed("node", "word")
    size_col = f"{label_col}_size"
    components = members.groupBy("leader").agg(
        F.min("word").alias(label_col), F.count("*").alias(size_col)
    )
    return words.join(
        Lookup(components).join(members, "leader"), "word", "left"
    ).select(
        "word",
        F.coalesce(label_col, "word").alias(label_col),
        F.coalesce(size_col, F.lit(1)).alias(size_col),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` that has a neighbour to the ``leader`` representing its connected component.

    Uses randomised contraction (Bögeholz et al., 2020): every node maps to the node with the lowest hash
    among itself and its neighbours. Each iteration removes a roughly constant fraction of the nodes, so the
    first few do most of the work, and even a long path needs only logarithmically many iterations.
    """
    contractions: list[Lookup] = []
    with temporary_steps(edges.sparkSession):
        for step in count():
            edges = materialize(edges.filter(F.col("a") != F.col("b")))
            leader = F.min(
                F.least(_random_priority("a", step), _random_priority("b", step))
            )["node"].alias("leader")
            contraction = Lookup.stored(
                symmetrize_edges(edges).groupBy(F.col("a").alias("node")).agg(leader)
            )
            if not contraction.count:
                break
            contractions.append(contraction)
            endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
            edges = merge_nodes(edges, contraction).select(*endpoints).distinct()
    return compose_contractions(contractions or [contraction]).rows


def _random_priority(node_col: str, step: int) -> Column:
    # Codegen passes string literals by reference, so every iteration reuses the same compiled code.
    return F.struct(
        F.xxhash64(node_col, F.lit(str(step))).alias("draw"),
        F.col(node_col).alias("node"),
    )
