"""Count the terms, hashtags and places that co-occur with each keyword.

The input is *matches*, one row per post and ``word``. Counts are grouped by word **and** item
and partially aggregated before the shuffle, so a hot keyword is spread across all tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordwake.functions.documents import evaluate_once
from wordwake.functions.text import counted_hashtags, terms, trim_space
from wordwake.operators.joins import Lookup

# Real terms are never empty. Adding this sentinel to every post counts a keyword's posts and terms in one pass.
POST_COUNT_SENTINEL = ""


def parse_word_list(lines: DataFrame) -> DataFrame:
    """Return the trimmed, non-empty ``line`` values of a word list as ``word``. There is no comment syntax."""
    return lines.select(trim_space("line").alias("word")).filter(F.col("word") != "")


class StopList:
    """Stop words to exclude from term counts. Matching is exact, so ``the,`` does not match ``the``."""

    def __init__(self, words: DataFrame):
        self._terms = Lookup(words.filter(F.col("word") != POST_COUNT_SENTINEL)).select(
            term="word"
        )

    def remove_from(self, df: DataFrame) -> DataFrame:
        """Drop the rows whose ``term`` is a stop word."""
        return self._terms.join(df, "term", "left_anti").select(*df.columns)

    def term_lists(self, posts: DataFrame) -> DataFrame:
        """Return ``message_id, terms`` with stop words removed, dropping posts that have no terms left.

        A small stop list is applied as an array filter. A large one is anti-joined, and the terms are then regrouped.
        """
        if (stop_rows := self._terms.literals()) is None:
            filtered_terms = explode_post_terms(
                posts.select("message_id", "text"), self
            )
            return filtered_terms.groupBy("message_id").agg(
                F.collect_list("term").alias("terms")
            )
        filtered_terms = F.filter(
            terms("text"), lambda term: ~term.isin([row.term for row in stop_rows])
        )
        return posts.select(
            "message_id", evaluate_once(filtered_terms).alias("terms")
        ).filter(F.size("terms") > 0)


def pretokenize_posts(posts: DataFrame) -> DataFrame:
    """Tokenize each post before keyword matching, so that `explode_post_terms` need not tokenize each match.

    This is worthwhile when there are so many keywords that the average post matches several.
    """
    return posts.withColumn("_terms", terms("text"))


def explode_post_terms(
    posts: DataFrame, stop: StopList, mark_posts: bool = False
) -> DataFrame:
    """Explode each post into one row per distinct non-stop ``term``, plus `POST_COUNT_SENTINEL` if `mark_posts`."""
    term_array = F.col("_terms") if "_terms" in posts.columns else terms("text")
    # A non-outer explode of a column would make Spark tokenize the text again to filter out empty arrays.
    term = F.explode_outer(
        F.array_append(term_array, POST_COUNT_SENTINEL) if mark_posts else term_array
    )
    return stop.remove_from(
        posts.withColumn("term", term).drop("text", "_terms").dropna(subset="term")
    )


def term_counts(
    matches: DataFrame,
    stop: StopList,
    by: Sequence[str] = (),
    include_self: bool = True,
    mark_posts: bool = False,
) -> DataFrame:
    """Count the posts containing each word-term pair, returning ``word, term, total``."""
    counts = _count_by_keys(
        explode_post_terms(matches, stop, mark_posts), [*by, "word", "term"]
    )
    return counts if include_self else counts.filter(F.col("term") != F.lower("word"))


def tag_counts(matches: DataFrame, tags: Column, by: Sequence[str] = ()) -> DataFrame:
    """Count the occurrences of each non-null element of the `tags` array per word, returning ``word, term, total``."""
    occurrences = matches.select(*by, "word", F.explode(tags).alias("term")).filter(
        F.col("term").isNotNull()
    )
    return _count_by_keys(occurrences, [*by, "word", "term"])


def hashtag_counts(matches: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `tag_counts` for the lowercased hashtags in the text, including repeats within a post."""
    return tag_counts(matches, counted_hashtags(F.lower("text")), by)


def place_mentions(matches: DataFrame) -> DataFrame:
    """Return the matches that have a place, with the place lowercased."""
    return matches.filter(F.col("place").isNotNull()).withColumn(
        "place", F.lower("place")
    )


def place_counts(matches: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the posts that mention each word in each place, returning ``word, place, total``."""
    return _count_by_keys(place_mentions(matches), [*by, "word", "place"])


def mention_counts(matches: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the ``posts`` that mention each word."""
    return matches.groupBy("word", *by).agg(F.count("*").alias("posts"))


def merge_counts(stored: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert a batch into the stored counts, summing by key. Null and missing counts are treated as 0."""
    df = stored.unionByName(batch, allowMissingColumns=True)
    return df.groupBy(*keys).agg(
        *[F.zeroifnull(F.sum(name)).alias(name) for name in df.drop(*keys).columns]
    )


def diff_counts(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compare two snapshots of a cumulative count table, returning each key's ``total``, ``added`` and ``change``."""
    previous_counts = before.select(*keys, F.zeroifnull("total").alias("_before"))
    delta = F.col("total") - F.zeroifnull("_before")
    change_type = (
        F.when(F.col("_before").isNull(), "inserted")
        .when(delta == 0, "kept")
        .otherwise("updated")
    )
    return after.join(previous_counts, list(keys), "left").select(
        *keys, "total", delta.alias("added"), change_type.alias("change")
    )


def union_count_tables(connections: DataFrame, places: DataFrame) -> DataFrame:
    """Union connection and place counts, with a ``kind`` discriminator and the term or place as ``item``."""

    def with_kind(df: DataFrame, kind: str, item_col: str) -> DataFrame:
        return df.select(F.lit(kind).alias("kind"), "*").withColumnRenamed(
            item_col, "item"
        )

    return with_kind(connections, "connection", "term").unionByName(
        with_kind(places, "place", "place")
    )


def _count_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.count("*").alias("total"))
