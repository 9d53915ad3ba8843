from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.helpers import make_df, read_table, rows, make_words_df
from wordwake.operators.centrality import pagerank
from wordwake.operators.communities import topic_communities
from wordwake.operators.components import connected_components
from wordwake.operators.threads import thread_roots
from wordwake.operators.traversal import degrees_of_separation
from wordwake.sources import schemas
from wordwake.sources.dataset import Dataset


def test_traversal_reaches_any_depth_and_breaks_ties_by_smallest_origin(spark):
    chain = [(f"n{n}", f"n{n + 1}", 1) for n in range(10)]
    edges = [
        ("a", "n0", 1),
        ("b", "n0", 9),
        ("n3", "a", 1),
        ("a", "unweighted", 0),
        ("island", "a", 1),
        *chain,
    ]
    result = degrees_of_separation(
        make_df(spark, schemas.CONNECTIONS, edges), make_words_df(spark, "b a alone")
    )
    seeds = [(word, 0, word) for word in ("a", "alone", "b")]
    assert rows(result) == sorted(seeds + [(f"n{n}", n + 1, "a") for n in range(11)])


def test_pagerank_matches_power_iteration(spark):
    edges = [
        ("a", "b", 3),
        ("a", "c", 1),
        ("b", "a", 2),
        ("d", "a", 5),
        ("a", "a", 99),
        ("c", "a", None),
    ]
    transition_matrix = np.array(
        [[0, 0.75, 0.25, 0], [1, 0, 0, 0], [0.25] * 4, [1, 0, 0, 0]]
    )
    expected = np.full(4, 0.25)
    for _ in range(3):
        expected = 0.15 / 4 + 0.85 * expected @ transition_matrix
    scores = dict(
        rows(pagerank(make_df(spark, schemas.CONNECTIONS, edges), iterations=3))
    )
    assert scores == pytest.approx(dict(zip("abcd", expected)))


def test_long_chain_and_star_each_form_one_component(spark):
    edges = [(n, n + 1) for n in range(150)] + [(1000, 1000 + n) for n in range(1, 300)]
    components = defaultdict(set)
    for node, component_id in rows(
        connected_components(make_df(spark, "a long, b long", edges))
    ):
        components[component_id].add(node)
    assert sorted(components.values(), key=min) == [
        set(range(151)),
        set(range(1000, 1300)),
    ]


def test_thread_roots_resolves_deep_threads_and_excludes_cycles(spark):
    posts = [
        (0, 1, None),
        *((n, 1, n - 1) for n in range(1, 600)),
        (700, 1, 701),
        (701, 1, 700),
        (702, 1, 701),
    ]
    threads = thread_roots(
        make_df(spark, "post_id long, user_id long, reply_to_id long", posts)
    )
    assert rows(threads, "post_id", "root_id", "depth") == [
        (n, 0, n) for n in range(1, 600)
    ]


def test_weakly_linked_cliques_form_communities_regardless_of_partitioning(spark):
    cliques = [[f"{letter}{n}" for n in range(5)] for letter in "abc"]
    edges = [
        (src, dst, 10) for clique in cliques for src, dst in combinations(clique, 2)
    ]
    edges += [
        ("a4", "b0", 1),
        ("b4", "c0", 1),
        ("c4", "a0", 1),
        ("lone", "a0", None),
        ("lone", "term", 5),
    ]
    connections = make_df(spark, schemas.CONNECTIONS, edges).repartition(5)
    expected = [(word, clique[0], 5) for clique in cliques for word in clique] + [
        ("lone", "lone", 1)
    ]
    assert rows(topic_communities(connections)) == expected


def test_stored_graph_communities_are_connected_and_have_high_modularity(
    spark, data_dir
):
    folder = str(data_dir / "sf0.1")
    community_by_word = dict(
        rows(
            topic_communities(Dataset(spark, folder)["stored_connections"]),
            "word",
            "community",
        )
    )

    volume = Counter()
    internal_weight = 0
    neighbours = defaultdict(set)
    for row in read_table(folder, "stored_connections"):
        endpoints = {row["word"], row["term"]}
        if (
            len(endpoints) == 2
            and row["term"] in community_by_word
            and (row["total"] or 0) > 0
        ):
            for node in endpoints:
                volume[community_by_word[node]] += row["total"]
                if community_by_word[row["word"]] == community_by_word[row["term"]]:
                    internal_weight += row["total"]
                    neighbours[node] |= endpoints
    total_volume = sum(volume.values())
    assert (
        internal_weight / total_volume
        - sum((weight / total_volume) ** 2 for weight in volume.values())
        > 0.85
    )

    visited = frontier = set(community_by_word.values())
    while (
        frontier := {neighbour for word in frontier for neighbour in neighbours[word]}
        - visited
    ):
        visited |= frontier
    assert visited == set(community_by_word)
