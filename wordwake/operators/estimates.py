"""Bounded-size sketches and samples for aggregations whose exact state would grow with the data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordwake.functions.text import terms
from wordwake.functions.times import HOUR, floor_time, from_epoch_millis, utc_day
from wordwake.operators.counts import StopList, mention_counts, explode_post_terms
from wordwake.operators.joins import Lookup
from wordwake.operators.matching import match_keywords
from wordwake.operators.ranking import TOP, top_items, top_k
from wordwake.workspace import materialize

# HyperLogLog sketches have 2**bits registers, for a standard error of 1.04 / sqrt(2**bits).
_AUTHOR_SKETCH_BITS = 13
_TERM_SKETCH_BITS = 12

# A frequent-items sketch has a load factor of 3/4, and an error of at most 3.5 / slots times its total item count.
_SKETCH_LOAD = 0.75
_SKETCH_ERROR = 3.5
# Each keyword's map-side sketches are merged in two stages, with this many intermediate groups.
_MERGE_GROUPS = 64

_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000

ALL_DAYS = "all"


def author_sketches(posts: DataFrame, keywords: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the authors of archived posts, per ``word`` and UTC posting ``day``."""
    day = utc_day(from_epoch_millis(F.col("timestamp_ms")))
    return (
        match_keywords(
            posts.select("text", "user_id", day.alias("day")).dropna(), keywords
        )
        .groupBy("word", "day")
        .agg(F.hll_sketch_agg("user_id", _AUTHOR_SKETCH_BITS).alias("sketch"))
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate each word's distinct ``authors`` per ``period``: each day, plus an `ALL_DAYS` rollup."""
    periods = F.explode(F.array(F.col("day").cast("string"), F.lit(ALL_DAYS)))
    return (
        sketches.withColumn("period", periods)
        .groupBy("word", "period")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("authors"))
    )


def heavy_connections(
    posts: DataFrame,
    keywords: DataFrame,
    stop: StopList,
    k: int = TOP,
    error: float = 0.005,
    slots: int = 2**15,
) -> DataFrame:
    """Estimate each keyword's top `k` terms using sketches of `slots` counters: ``word, rank, term, estimate``.

    Every estimate is accurate to within `error` times the keyword's post count. A sketch's error grows with its
    total term count, so a first pass computes each keyword's average post length, and keywords with longer posts
    have their terms hash-partitioned across more sketches.
    """
    texts = posts.select("text")
    capacity = int(slots * _SKETCH_LOAD)
    # A sketch may omit a term whose frequency is up to twice its error bound.
    num_sketches = F.ceil(
        F.avg(F.size(terms("text"))) * 2 * _SKETCH_ERROR / (slots * error)
    )
    sketch_counts = materialize(
        match_keywords(texts, keywords)
        .groupBy("word")
        .agg(num_sketches.alias("sketches"))
    )

    sketch_no = F.pmod(F.xxhash64("term"), "sketches").alias("sketch_no")
    merge_group = F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS)).alias("group")
    # If all terms are that rare, any of them is acceptable, so keep a few fallback terms per sketch to pad the top k.
    bucket = F.pmod(F.hash("term"), F.lit(k)).alias("lot")
    bucket_cols = [f"lot_{n}" for n in range(k)]
    merged_sketches = (
        explode_post_terms(match_keywords(texts, sketch_counts), stop)
        .select("word", "term", sketch_no, merge_group, bucket)
        .groupBy("word", "sketch_no", "group")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("term"), F.lit(capacity)
            ).alias("sketch"),
            *[
                F.max(F.when(F.col("lot") == n, F.col("term"))).alias(name)
                for n, name in enumerate(bucket_cols)
            ],
        )
        .groupBy("word", "sketch_no")
        .agg(
            F.call_function(
                "approx_top_k_combine", F.col("sketch"), F.lit(capacity)
            ).alias("sketch"),
            F.array_compact(F.array(*map(F.max, bucket_cols))).alias("spare"),
        )
        .withColumn(
            "heaviest",
            F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(k)),
        )
    )
    fallbacks = F.array_except("spare", "heaviest.item")
    padding = F.transform(
        fallbacks,
        lambda term: F.struct(term.alias("item"), F.lit(1).cast("long").alias("count")),
    )
    counts = merged_sketches.select(
        "word", F.inline(F.concat("heaviest", padding)).alias("term", "total")
    )
    return top_items(counts, "term", k).withColumnRenamed("total", "estimate")


def approx_distinct_connections(posts: DataFrame, stop: StopList) -> DataFrame:
    """Count each term's ``posts`` exactly and estimate the number of distinct terms in them (``connections``).

    Term pairs are never generated. Each distinct term set is sketched once and the sketches are unioned per term,
    so the cost is linear rather than quadratic in post length, and replayed posts are not sketched again.
    """
    # Both aggregations on the digest share one shuffle.
    digest = F.unhex(F.sha2(F.array_join(F.sort_array("terms"), " "), 256)).alias(
        "digest"
    )
    term_sets = (
        stop.term_lists(posts)
        .groupBy(digest)
        .agg(F.count("*").alias("posts"), F.first("terms").alias("terms"))
    )
    # Merging a sketch with itself makes the estimate depend only on its registers, not on insertion order.
    union = F.hll_union_agg("sketch")
    return (
        term_sets.select("digest", "posts", F.explode("terms").alias("term"))
        .groupBy("digest", "posts")
        .agg(
            F.collect_list("term").alias("terms"),
            F.hll_sketch_agg("term", _TERM_SKETCH_BITS).alias("sketch"),
        )
        .select(F.explode("terms").alias("term"), "posts", "sketch")
        .groupBy("term")
        .agg(
            F.sum("posts").alias("posts"),
            F.hll_sketch_estimate(F.hll_union(union, union)).alias("connections"),
        )
    )


def lag_quantiles(posts: DataFrame) -> DataFrame:
    """Estimate quantiles of the posting-to-arrival lag of flattened posts, in milliseconds, per arrival hour."""
    lag_ms = F.unix_millis("arrived_at") - F.unix_millis(
        from_epoch_millis(F.col("time_ms"))
    )
    quantiles = F.percentile_approx(
        "lag", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        posts.select(
            floor_time("arrived_at", HOUR).alias("hour_start"), lag_ms.alias("lag")
        )
        .groupBy("hour_start")
        .agg(
            F.count("lag").alias("posts"),
            *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
            F.max("lag").alias("max_ms"),
        )
        .filter(F.col("posts") > 0)
    )


def sample_posts(
    posts: DataFrame, keywords: DataFrame, size: int = 20, seed: int = 0
) -> DataFrame:
    """Uniformly sample `size` posts per keyword, returning ``word, sample_no, message_id, text, matches``.

    Selects the posts with the lowest hashes of keyword, message ID and `seed`, so the sample does not depend on
    partitioning or retries. Text is joined back only for the sampled posts.
    """
    matches = materialize(
        match_keywords(posts.select("message_id", "text"), keywords).drop("text")
    )
    sample_hash = F.xxhash64(F.lit(seed), "word", "message_id")
    sampled = top_k(matches, ["word"], [sample_hash, F.col("message_id")], size).join(
        mention_counts(matches), "word"
    )
    return (
        Lookup.stored(sampled)
        .join(posts.select("message_id", "text"), "message_id")
        .select(
            "word",
            F.col("rank").alias("sample_no"),
            "message_id",
            "text",
            F.col("posts").alias("matches"),
        )
    )
