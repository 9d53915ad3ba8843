"""Edge table transformations shared by the graph algorithms.

Undirected *edges* have the endpoints ``a`` and ``b``. A *contraction* maps every ``node`` to a ``leader``;
nodes with the same leader are merged into one node of a smaller graph.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordwake.operators.joins import Lookup


def weighted_edges(connections: DataFrame) -> DataFrame:
    """Return ``word, term, total`` for the connections with a positive total, excluding self-loops."""
    is_edge = (F.col("total") > 0) & (F.col("word") != F.col("term"))
    return connections.filter(is_edge).select("word", "term", "total")


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    return edges.unionByName(edges.withColumns({"a": F.col("b"), "b": F.col("a")}))


def merge_nodes(edges: DataFrame, contraction: Lookup) -> DataFrame:
    """Replace both endpoints of each edge with their leaders."""
    with_leader_a = contraction.select(a="node", new_a="leader").join(edges, "a")
    with_both_leaders = contraction.select(b="node", new_b="leader").join(
        with_leader_a, "b"
    )
    return with_both_leaders.drop("a", "b").withColumnsRenamed(
        {"new_a": "a", "new_b": "b"}
    )


def compose_contractions(contractions: list[Lookup]) -> Lookup:
    """Compose a sequence of contractions into one, working backwards from the last, which is the smallest."""
    *earlier, composed = contractions
    for contraction in reversed(earlier):
        joined = composed.select(leader="node", last="leader").join(
            contraction.rows, "leader", "left"
        )
        leaders = joined.select("node", F.coalesce("last", "leader").alias("leader"))
        composed = Lookup.stored(leaders)
    return composed
