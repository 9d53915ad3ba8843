"""Association metrics for words, tags and places: lift, co-occurrence and similarity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordwake.functions.text import distinct_tags
from wordwake.operators.counts import (
    POST_COUNT_SENTINEL,
    StopList,
    place_counts,
    explode_post_terms,
    term_counts,
)
from wordwake.operators.edges import weighted_edges
from wordwake.operators.joins import Lookup
from wordwake.operators.matching import match_keywords, matching_posts
from wordwake.operators.ranking import TOP, leaderboard_order, top_items, top_k
from wordwake.operators.reports import filter_by_keywords
from wordwake.workspace import materialize

# Round similarities to this many decimals for ranking, so that summation order cannot break ties.
_SIMILARITY_DECIMALS = 9


def connection_lift(
    posts: DataFrame, keywords: DataFrame, stop: StopList, min_together: int = 5
) -> DataFrame:
    """Compute the lift of each keyword-term pair: the ratio of observed to expected co-occurrences."""
    texts = posts.select("text").dropna()
    pairs = term_counts(
        match_keywords(texts, keywords), stop, mark_posts=True
    ).withColumnRenamed("total", "together")
    frequent_pairs = materialize(pairs.filter(F.col("together") >= min_together))
    word_posts = frequent_pairs.filter(F.col("term") == POST_COUNT_SENTINEL).select(
        "word", F.col("together").alias("word_posts")
    )
    term_posts = (
        explode_post_terms(texts, stop)
        .groupBy("term")
        .agg(F.count("*").alias("term_posts"))
    )
    lift = _lift("together", "word_posts", "term_posts", texts)
    # A term has at most one pair per keyword, so only the join on the keyword can be skewed.
    return (
        Lookup(word_posts)
        .join(frequent_pairs, "word")
        .join(term_posts.filter(F.col("term_posts") >= min_together), "term")
        .select(
            "word", "term", "together", "word_posts", "term_posts", lift.alias("lift")
        )
    )


def place_affinity(
    posts: DataFrame, keywords: DataFrame, min_posts: int = 3
) -> DataFrame:
    """Compute the ratio of a keyword's frequency in each place to its frequency across all places."""
    geotagged = posts.select("text", "place").dropna()
    pairs = materialize(
        place_counts(match_keywords(geotagged, keywords)).withColumnRenamed(
            "total", "posts"
        )
    )
    word_posts = pairs.groupBy("word").agg(F.sum("posts").alias("word_posts"))
    place_posts = geotagged.groupBy(F.lower("place").alias("place")).agg(
        F.count("*").alias("place_posts")
    )
    frequent_pairs = pairs.filter(F.col("posts") >= min_posts).join(
        place_posts, "place"
    )
    affinity = _lift("posts", "word_posts", "place_posts", geotagged)
    return (
        Lookup(word_posts)
        .join(frequent_pairs, "word")
        .select(
            "word",
            "place",
            "posts",
            "place_posts",
            "word_posts",
            affinity.alias("affinity"),
        )
    )


def co_occurrence(item_sets: DataFrame, prefix: str) -> DataFrame:
    """Count the posts containing each pair of items, given one array of distinct ``items`` per post.

    Returns ``<prefix>_a, <prefix>_b, together, posts_a, posts_b`` with the smaller item first. Every
    pair is returned, but pairs are not generated per post: each item is first grouped with the items
    that sort after it, which collapses identical arrays into one weighted row and distributes the
    items of a long array across tasks. The rows are exploded into pairs only after that.
    """
    later_items = F.slice("items", F.col("position") + 2, F.size("items"))
    suffix_counts = materialize(
        item_sets.select(F.sort_array("items").alias("items"))
        .select("items", F.posexplode_outer("items").alias("position", "a"))
        .filter(F.col("a").isNotNull())
        .groupBy("a", later_items.alias("later"))
        .agg(F.count("*").alias("posts"))
    )
    pairs = (
        suffix_counts.withColumn("b", F.explode("later"))
        .groupBy("a", "b")
        .agg(F.sum("posts").alias("together"))
    )
    totals = Lookup.stored(
        suffix_counts.groupBy("a").agg(F.sum("posts").alias("posts_a"))
    )
    return (
        totals.select(b="a", posts_b="posts_a")
        .join(totals.join(pairs, "a"), "b")
        .select(
            F.col("a").alias(f"{prefix}_a"),
            F.col("b").alias(f"{prefix}_b"),
            "together",
            "posts_a",
            "posts_b",
        )
    )


def hashtag_graph(posts: DataFrame) -> DataFrame:
    """Compute the `co_occurrence` of the lowercased hashtags stored with flattened posts."""
    return co_occurrence(posts.select(distinct_tags("hashtags").alias("items")), "tag")


def keyword_overlap(posts: DataFrame, keywords: DataFrame) -> DataFrame:
    """Compute the `co_occurrence` of keywords, with the ``jaccard`` index of their posts."""
    matched_posts = matching_posts(posts.select("message_id", "text"), keywords)
    pairs = co_occurrence(matched_posts.select(F.col("words").alias("items")), "word")
    union_size = F.col("posts_a") + F.col("posts_b") - F.col("together")
    return pairs.withColumn("jaccard", F.col("together") / union_size)


def mutual_connections(connections: DataFrame, k: int = TOP) -> DataFrame:
    """Return pairs of distinct words that are in each other's top `k`, with the total and rank in both directions."""
    is_forward = F.col("word") < F.col("term")
    directional_aggs = [
        F.max(F.when(condition, F.col(metric))).alias(f"{metric}_{suffix}")
        for suffix, condition in (("ab", is_forward), ("ba", ~is_forward))
        for metric in ("total", "rank")
    ]
    return (
        top_items(connections, "term", k)
        .groupBy(
            F.least("word", "term").alias("word_a"),
            F.greatest("word", "term").alias("word_b"),
        )
        .agg(*directional_aggs)
        .dropna()
    )


def similar_words(
    connections: DataFrame, keywords: DataFrame, k: int = TOP
) -> DataFrame:
    """Return the top `k` stored words for each keyword, by cosine similarity of their term-count vectors.

    Vectors are joined on term, so words with no terms in common are never compared.
    """
    vectors = weighted_edges(connections).select(
        "word", "term", F.col("total").cast("double").alias("weight")
    )
    norms = Lookup.stored(
        vectors.groupBy("word").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    )
    keyword_vectors = Lookup.stored(
        norms.join(filter_by_keywords(vectors, keywords), "word")
    )
    projections = (
        keyword_vectors.join(
            vectors.withColumnsRenamed(
                {"word": "other_word", "weight": "other_weight"}
            ),
            "term",
        )
        .filter(F.col("word") != F.col("other_word"))
        .groupBy("word", "other_word")
        .agg(
            (F.sum(F.col("weight") * F.col("other_weight")) / F.max("norm")).alias(
                "projection"
            ),
            F.count("*").alias("shared_terms"),
        )
    )
    cosine = F.least(F.col("projection") / F.col("norm"), F.lit(1.0))
    scored = (
        norms.select("norm", other_word="word")
        .join(projections, "other_word")
        .withColumn("similarity", cosine)
    )
    order = leaderboard_order("other_word", F.round("similarity", _SIMILARITY_DECIMALS))
    return top_k(scored, ["word"], order, k).select(
        "word", "rank", "other_word", "similarity", "shared_terms"
    )


def _lift(
    joint_count_col: str, count_a_col: str, count_b_col: str, population: DataFrame
) -> Column:
    population_size = population.agg(F.count("*")).scalar()
    return (
        F.col(joint_count_col).cast("double")
        * population_size
        / (F.col(count_a_col).cast("double") * F.col(count_b_col))
    )
