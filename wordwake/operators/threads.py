"""Resolve direct and nested replies to the root post of their thread."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordwake.operators.joins import Lookup
from wordwake.operators.matching import match_keywords
from wordwake.workspace import materialize


def thread_roots(posts: DataFrame) -> DataFrame:
    """Return the thread root and depth of each reply: ``post_id, user_id, root_id, depth``.

    A root is a post with no parent in the table. Uses pointer jumping: each iteration replaces a reply's
    pointer with its ancestor's, so a thread of depth d takes about log2(d) iterations. Replies that lead
    into a cycle never resolve and are dropped; the loop stops when an iteration resolves no new replies.
    """
    replies = (
        posts.filter(F.col("reply_to_id").isNotNull())
        .select("post_id", "user_id", F.col("reply_to_id").alias("ancestor"))
        .distinct()
    )
    post_ids = posts.select(F.col("post_id").alias("ancestor")).distinct()
    parent_ids = Lookup.stored(
        replies.select("ancestor").distinct().join(post_ids, "ancestor")
    )
    linked_replies = parent_ids.join(replies, "ancestor", "left_semi")
    pointers = Lookup.stored(
        linked_replies.withColumns(
            {"depth": F.lit(1).cast("long"), "home": F.lit(False)}
        )
    )

    unresolved_count = pointers.count
    while unresolved_count:
        pointers = pointers.bounding(materialize(_jump_pointers(pointers)))
        previous_count = unresolved_count
        unresolved_count = pointers.rows.filter(~F.col("home")).count()
        if unresolved_count == previous_count:
            break
    return pointers.rows.filter("home").select(
        "post_id", "user_id", F.col("ancestor").alias("root_id"), "depth"
    )


def reply_cascades(posts: DataFrame, keywords: DataFrame) -> DataFrame:
    """Compute reply count, distinct repliers and thread depth for each root post that mentions a keyword."""
    cascades = (
        thread_roots(posts)
        .groupBy("root_id")
        .agg(
            F.count("*").alias("replies"),
            F.count_distinct("user_id").alias("repliers"),
            F.max("depth").cast("int").alias("depth"),
        )
    )
    mentions = match_keywords(
        posts.select(F.col("post_id").alias("root_id"), "text"), keywords
    )
    return (
        mentions.select("word", "root_id")
        .distinct()
        .join(cascades, "root_id")
        .select("word", "root_id", "replies", "repliers", "depth")
    )


def _jump_pointers(pointers: Lookup) -> DataFrame:
    """Replace each unresolved reply's pointer with its ancestor's. ``home`` marks replies resolved to a root."""
    ancestor_pointers = pointers.select(
        ancestor="post_id", next="ancestor", further="depth", next_home="home"
    )
    advanced = ancestor_pointers.join(
        pointers.rows.filter(~F.col("home")), "ancestor", "left"
    ).select(
        "post_id",
        "user_id",
        F.coalesce("next", "ancestor").alias("ancestor"),
        (F.col("depth") + F.zeroifnull("further")).alias("depth"),
        F.coalesce("next_home", F.lit(True)).alias("home"),
    )
    return pointers.rows.filter("home").unionByName(advanced)
