"""Breadth-first traversal of the connection graph from a set of seed words."""

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordwake.operators.counts import (
    StopList,
    mention_counts,
    pretokenize_posts,
    term_counts,
)
from wordwake.operators.edges import weighted_edges
from wordwake.operators.joins import Lookup, RepeatedJoin
from wordwake.operators.matching import match_keywords
from wordwake.operators.ranking import TOP, top_items
from wordwake.workspace import materialize

# Materialize the visited search levels into one table at this interval to keep query plans small.
_LEVELS_PER_MERGE = 8


def iter_frontiers(
    seeds: DataFrame,
    get_connections: Callable[[DataFrame], DataFrame],
    hops: int,
    k: int = TOP,
) -> Iterator[DataFrame]:
    """Yield the seeds and then, for each hop, the unvisited words among the previous frontier's top `k` terms.

    Each DataFrame has ``word`` and ``degree``. `get_connections` returns ``word, term, total`` for the given words.
    """
    visited = frontier = seeds.select("word", F.lit(0).alias("degree"))
    yield frontier
    for hop in range(1, hops + 1):
        top_terms = top_items(get_connections(frontier.select("word")), "term", k)
        new_words = (
            top_terms.select(F.col("term").alias("word"))
            .distinct()
            .join(visited, "word", "left_anti")
        )
        frontier = materialize(new_words.withColumn("degree", F.lit(hop)))
        visited = visited.unionByName(frontier)
        yield frontier


def snowball(
    posts: DataFrame, seeds: DataFrame, stop: StopList, hops: int = 3, k: int = TOP
) -> DataFrame:
    """Expand a keyword set by counting each hop's new words over all posts: ``word, degree, posts``."""
    tokenized = pretokenize_posts(posts.select("text"))
    frontiers = iter_frontiers(
        seeds,
        lambda words: term_counts(match_keywords(tokenized, words), stop),
        hops,
        k,
    )
    words = reduce(DataFrame.unionByName, frontiers)
    mentions = mention_counts(match_keywords(tokenized, words.select("word")))
    return words.join(mentions, "word", "left").fillna({"posts": 0})


def degrees_of_separation(connections: DataFrame, seeds: DataFrame) -> DataFrame:
    """Run a multi-source breadth-first search from the seeds with no depth limit: ``word, degree, origin``.

    ``origin`` is the nearest seed, the smallest on ties. Most terms have no outgoing edges, so the search
    runs on the edges between stored words and adds these sink nodes in one final hop. Only the frontier
    is joined with the edges; while it is small enough to broadcast, the edges are never shuffled.
    """
    edges = weighted_edges(connections).drop("total")
    non_sink_terms = Lookup.stored(edges.select(F.col("word").alias("term")).distinct())
    frontier = Lookup(
        seeds.select("word", F.lit(0).alias("degree"), F.col("word").alias("origin"))
    )
    visited = frontier.rows
    with RepeatedJoin(
        materialize(non_sink_terms.join(edges, "term", "left_semi")), "word"
    ) as out_edges:
        for degree in count(1):
            frontier = Lookup.stored(
                _keep_shortest_paths(_advance_one_hop(out_edges.join(frontier))).join(
                    visited, "word", "left_anti"
                )
            )
            if not frontier.count:
                break
            visited = visited.unionByName(frontier.rows)
            if degree % _LEVELS_PER_MERGE == 0:
                visited = materialize(visited)
    return _keep_shortest_paths(
        visited.unionByName(_advance_one_hop(Lookup(visited).join(edges, "word")))
    )


def _advance_one_hop(paths: DataFrame) -> DataFrame:
    return paths.select(
        F.col("term").alias("word"), (F.col("degree") + 1).alias("degree"), "origin"
    )


def _keep_shortest_paths(paths: DataFrame) -> DataFrame:
    return (
        paths.groupBy("word")
        .agg(F.min(F.struct("degree", "origin")).alias("best"))
        .select("word", "best.*")
    )
