"""Community detection on the connection graph.

Implements the Louvain method (Blondel et al., 2008) with synchronous node moves. Within a level, nodes
move to the neighbouring community with the highest modularity gain. Each community is then contracted into
one node of the next level's graph, with its internal weight as a self-loop. The algorithm is deterministic:
the same input always produces the same communities.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordwake.operators.components import label_components
from wordwake.operators.edges import (
    symmetrize_edges,
    compose_contractions,
    merge_nodes,
    weighted_edges,
)
from wordwake.operators.joins import Lookup, RepeatedJoin
from wordwake.workspace import materialize

# Further digits depend on summation order and must not affect whether a level is kept.
_MODULARITY_DECIMALS = 9


def topic_communities(
    connections: DataFrame, sweeps: int = 4, min_gain: float = 0.02
) -> DataFrame:
    """Return ``word, community, community_size`` for every stored word.

    Runs `sweeps` sweeps per level, adding levels until the modularity gain is at most `min_gain`. Communities
    left disconnected by synchronous moves are then split into components, which can only increase modularity.
    """
    words = Lookup.stored(connections.select("word").distinct())
    word_edges = words.select(term="word").join(
        weighted_edges(connections), "term", "left_semi"
    )
    edges = materialize(
        word_edges.withColumnsRenamed({"word": "a", "term": "b", "total": "weight"})
    )

    level = base_level = _Level(symmetrize_edges(edges))
    contractions: list[Lookup] = []
    while level.total_weight:
        contraction = level.communities(sweeps)
        next_level = _Level(merge_nodes(level.graph, contraction))
        gain = next_level.modularity - level.modularity
        if gain > 0:
            contractions.append(contraction)
        if gain <= min_gain:
            break
        level = next_level

    communities = compose_contractions(contractions or [base_level.nodes])
    labelled_edges = communities.select("leader", a="node").join(edges, "a")
    internal_edges = communities.select("leader", b="node").join(
        labelled_edges, ["b", "leader"]
    )
    return label_components(words.rows, internal_edges.select("a", "b"), "community")


class _Level:
    """One Louvain level: a symmetric weighted graph and its modularity with every node in its own community."""

    def __init__(self, edges: DataFrame):
        self.graph = materialize(
            edges.groupBy("a", "b").agg(F.sum("weight").alias("weight"))
        )
        loop_weight = F.when(F.col("a") == F.col("b"), F.col("weight")).otherwise(0)
        degrees = self.graph.groupBy(F.col("a").alias("node")).agg(
            F.sum("weight").alias("degree"), F.sum(loop_weight).alias("loop")
        )
        self.nodes = Lookup.stored(degrees.withColumn("leader", F.col("node")))

        total, loop_sum, sum_squares = self.nodes.rows.agg(
            F.sum("degree"), F.sum("loop"), F.sum(F.col("degree") ** 2)
        ).first()
        self.total_weight = total or 0
        self.modularity = (
            round(loop_sum / total - sum_squares / total**2, _MODULARITY_DECIMALS)
            if total
            else 0.0
        )

    def communities(self, sweeps: int) -> Lookup:
        """Return the contraction after `sweeps` local-move sweeps, starting from singleton communities."""
        # Real self-loops move with their node, so drop them. A zero-weight one marks the node's current community.
        self_loops = self.nodes.select(a="node", b="node").rows.withColumn(
            "weight", F.lit(0)
        )
        edges = self.graph.filter(F.col("a") != F.col("b")).unionByName(self_loops)
        members = self.nodes.select("node", "degree", "leader")
        with RepeatedJoin(
            self.nodes.select("degree", a="node").join(edges, "a"), "b"
        ) as edge_join:
            for sweep in range(sweeps):
                labelled_edges = edge_join.join(members.select("leader", b="node"))
                members = Lookup(
                    materialize(
                        self._move(members, labelled_edges, upwards=sweep % 2 == 0)
                    )
                )
        return members.select("node", "leader")

    def _move(
        self, members: Lookup, labelled_edges: DataFrame, upwards: bool
    ) -> DataFrame:
        """Choose each node's next leader, given its edges labelled with the neighbour's ``leader``.

        Each sweep allows moves in only one direction of the leaders' hash order, so nodes cannot swap communities.
        """
        candidates = labelled_edges.groupBy(
            F.col("a").alias("node"), "degree", "leader"
        ).agg(
            F.sum("weight").alias("weight"),
            F.bool_or(F.col("a") == F.col("b")).alias("is_own"),
        )
        volumes = members.bounding(
            members.rows.groupBy("leader").agg(F.sum("degree").alias("volume"))
        )
        volume_without_node = F.col("volume") - F.when(
            F.col("is_own"), F.col("degree")
        ).otherwise(0)
        gain = (
            F.col("weight") - F.col("degree") / self.total_weight * volume_without_node
        )

        best = F.max(F.struct(gain, "is_own", "leader"))["leader"]
        current = F.max(F.when(F.col("is_own"), F.col("leader")))
        next_leader = F.when(
            (F.xxhash64(best) > F.xxhash64(current)) == upwards, best
        ).otherwise(current)
        return (
            volumes.join(candidates, "leader")
            .groupBy("node", "degree")
            .agg(next_leader.alias("leader"))
        )
