"""Match posts against keywords. A keyword matches a post if they share a token."""

import json
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordwake.functions.documents import evaluate_once
from wordwake.functions.text import tokens
from wordwake.operators.joins import Lookup
from wordwake.workspace import materialize

Tokenizer = Callable[[Column | str], Column]


class Matcher:
    """An inverted index from tokens to keywords, reusable across batches of posts.

    Each index row stores the keyword's preceding tokens, and a hit only counts if the post contains
    none of them. A multi-token keyword therefore matches once without a shuffle to deduplicate,
    and posts do not need an id.
    """

    def __init__(self, index: DataFrame, tokenizer: Tokenizer = tokens):
        self._index = Lookup(index)
        self._tokenizer = tokenizer

    @classmethod
    def of(cls, keywords: DataFrame, tokenizer: Tokenizer = tokens) -> "Matcher":
        """Build a matcher from the ``word`` column. Other columns are passed through to the matches."""
        return cls(
            _build_token_index(keywords.withColumn("_tokens", tokenizer("word"))),
            tokenizer,
        )

    def matches(self, posts: DataFrame) -> DataFrame:
        """Return one row per post and keyword row that matches its ``text``."""
        tokenized = posts.withColumn("_tokens", self._tokenizer("text"))
        # Both expressions keep Spark from inferring a filter on the token array, which would tokenize twice.
        token = F.explode_outer("_tokens").alias("_token")
        is_first_hit = (F.size("_earlier") == 0) | ~F.arrays_overlap(
            "_earlier", "_tokens"
        )
        if self._index.is_small or posts.isStreaming:
            hits = self._index.join(tokenized.select("*", token), "_token")
        else:
            # The join needs a shuffle, so pair each token with a row id rather than the whole post.
            with_row_id = materialize(
                tokenized.withColumn("_row", F.monotonically_increasing_id())
            )
            hits = self._index.join(with_row_id.select("_row", token), "_token").join(
                with_row_id, "_row"
            )
        return hits.filter(is_first_hit).drop("_row", "_token", "_tokens", "_earlier")

    def tracked_matches(self, posts: DataFrame) -> DataFrame:
        """Return matches where the post's ``arrived_at`` falls within the keyword's tracking period.

        A period includes ``valid_from`` and excludes ``valid_to``, which is null while it is open.
        """
        return self.matches(posts).filter(
            is_within(F.col("arrived_at"), F.col("valid_from"), F.col("valid_to"))
        )

    def matching_posts(self, posts: DataFrame) -> DataFrame:
        """Return each matching post once, with a sorted array of its keywords as ``words``.

        A small index is inlined as a map literal to avoid a shuffle. With a large index, matches are
        grouped by post, so the rows of `posts` must be unique, for example by including an id.
        """
        index_rows = self._index.literals()
        if not index_rows:
            return (
                self.matches(posts)
                .groupBy(*posts.columns)
                .agg(F.sort_array(F.collect_list("word")).alias("words"))
            )
        words_by_token = defaultdict(list)
        for row in index_rows:
            words_by_token[row["_token"]].append(row["word"])
        index = F.from_json(
            F.lit(json.dumps(words_by_token)), "map<string, array<string>>"
        )
        hits = F.filter(
            self._tokenizer("text"), lambda token: token.isin(list(words_by_token))
        )
        words = F.sort_array(
            F.array_distinct(F.flatten(F.transform(hits, lambda token: index[token])))
        )
        return posts.withColumn("words", evaluate_once(words)).filter(
            F.size("words") > 0
        )


def match_keywords(
    posts: DataFrame, keywords: DataFrame, tokenizer: Tokenizer = tokens
) -> DataFrame:
    """Return one row per post and distinct keyword it mentions, with the keyword as ``word``."""
    return Matcher.of(keywords, tokenizer).matches(posts)


def match_tracked(posts: DataFrame, periods: DataFrame) -> DataFrame:
    """Match each post against the keywords whose tracking period contains its ``arrived_at``."""
    return Matcher.of(periods).tracked_matches(posts)


def is_within(timestamp: Column, valid_from: Column, valid_to: Column) -> Column:
    """Return whether a timestamp falls within a tracking period."""
    return (timestamp >= valid_from) & (valid_to.isNull() | (timestamp < valid_to))


def matching_posts(posts: DataFrame, keywords: DataFrame) -> DataFrame:
    """Apply `Matcher.matching_posts` with the given keywords."""
    return Matcher.of(keywords).matching_posts(posts)


def query_hits(posts: DataFrame, queries: DataFrame) -> DataFrame:
    """Add ``posts``, ``first_seen`` and ``last_seen`` to each of a very large set of one-word queries.

    Joining posts directly to queries would fan out a popular word's posts once per saved query.
    Instead, posts are aggregated per token and queries are deduplicated by token set. A set's count
    is the pre-aggregated count of its most frequent token, plus the posts matched only by its rarer
    tokens. Only those few posts are matched individually.
    """
    token_stats = (
        posts.select(F.explode(tokens("text")).alias("token"), "arrived_at")
        .groupBy("token")
        .agg(
            F.count("*").alias("posts"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
    )
    keyed_queries = queries.withColumn(
        "token_set", F.array_join(F.sort_array(tokens("word")), " ")
    )
    query_tokens = (
        keyed_queries.select("token_set")
        .distinct()
        .withColumn("token", F.explode(F.split("token_set", " ")))
    )
    tokens_by_frequency = F.sort_array(
        F.collect_list(F.struct("posts", "token")), asc=False
    )["token"]
    token_sets = materialize(
        Lookup.stored(token_stats)
        .join(query_tokens, "token")
        .groupBy("token_set")
        .agg(
            tokens_by_frequency.alias("_tokens"),
            F.max("posts").alias("posts"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )

    rarer_tokens = _build_token_index(token_sets.select("token_set", "_tokens")).filter(
        F.size("_earlier") > 0
    )
    extra_counts = (
        Matcher(rarer_tokens).matches(posts.select("text")).groupBy("token_set").count()
    )
    hits = token_sets.join(extra_counts, "token_set", "left").select(
        "token_set",
        (F.col("posts") + F.zeroifnull("count")).alias("posts"),
        "first_seen",
        "last_seen",
    )
    return (
        Lookup.stored(hits)
        .join(keyed_queries, "token_set", "left")
        .drop("token_set")
        .fillna({"posts": 0})
    )


def _build_token_index(keywords: DataFrame) -> DataFrame:
    """Explode ``_tokens`` into one row per ``_token``, with the preceding tokens in ``_earlier``."""
    return (
        keywords.select("*", F.posexplode("_tokens").alias("_position", "_token"))
        .withColumn("_earlier", F.slice("_tokens", 1, F.col("_position")))
        .drop("_tokens", "_position")
    )
