"""Queries that run the corpus operators with production settings. Each query takes ``(spark, folder)``.

The folder contains the Parquet tables ``documents``, ``labels``, ``benchmark`` and ``pages``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordwake.llm import mixing, quality_rules
from wordwake.llm.columns import in_fold
from wordwake.llm.decontamination import with_contamination
from wordwake.llm.language_model import LanguageModel
from wordwake.llm.quality_classifier import score_quality
from wordwake.llm.repeats import remove_repeats
from wordwake.llm.simhash import find_near_duplicates
from wordwake.llm.statistics import with_statistics
from wordwake.llm.token_store import TokenStore
from wordwake.llm.toxicity import score_toxicity
from wordwake.llm.url_filter import DigestIndex, classify_urls
from wordwake.workspace import new_folder

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2

# Crawl-specific URL rules as (host, path prefix, verdict).
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

# Fictional spam, gambling and adult domains, blocked when no URL rule applies.
BLOCKED_DOMAINS = [
    f"{site}.example.{tld}"
    for site in (
        "ads-track",
        "adult-x",
        "casino-win",
        "cheap-pills",
        "free-bets",
        "spam-farm",
    )
    for tld in ("com", "net", "org")
]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on the labels of two thirds of the ids."""
    held_out = in_fold(3, 1)
    train_labels = read_table(spark, folder, "labels").filter(~held_out)
    return _select_predictions(
        score_quality(read_table(spark, folder, "documents"), train_labels),
        held_out,
        0.5,
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's benchmark overlap, a count and digest of the matched items, and a contamination flag."""
    return with_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Run `stored_tokens` on all documents."""
    return stored_tokens(read_table(spark, folder, "documents"))


def stored_tokens(
    docs: DataFrame,
    path: str | None = None,
    order: Column | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write a token store and read back each document's offset, length and checksum.

    By default, `path` is a new location in the shared folder, `order` is by document id, and `tokenizer_dir`
    comes from the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    store = TokenStore.write(
        docs,
        path or new_folder(docs.sparkSession, "tokens"),
        tokenizer_path,
        EOS_TOKEN_ID,
        order=order,
    )
    return store.read().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"), "n_bytes"
    )


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate component."""
    hex_fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return find_near_duplicates(read_table(spark, folder, "documents")).withColumn(
        "fingerprint", hex_fingerprint
    )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Return a shuffled corpus of about the same size, weighting each source by the square root of its size."""
    docs = read_table(spark, folder, "documents")
    return mixing.mix_sources(docs, mixing.compute_temperature_weights(docs))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page as allowed or blocked, applying `URL_RULES` first and then `BLOCKED_DOMAINS`."""

    def build_index(entries: list[tuple[str, str, str]]) -> DigestIndex:
        rows = F.inline(F.array(*[F.struct(*map(F.lit, entry)) for entry in entries]))
        return DigestIndex.build(
            spark.range(1, numPartitions=1).select(rows).toDF("host", "path", "verdict")
        )

    blocklist = build_index([(domain, "", "block") for domain in BLOCKED_DOMAINS])
    classified_df = classify_urls(
        read_table(spark, folder, "pages"), build_index(URL_RULES), blocklist
    )
    return classified_df.select("page_id", "host", "path", "rule", "verdict", "listed")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being toxic, training on the labels of three quarters of the ids."""
    held_out = in_fold(4, 2)
    train_labels = read_table(spark, folder, "labels").filter(~held_out)
    return _select_predictions(
        score_toxicity(read_table(spark, folder, "documents"), train_labels),
        held_out,
        0.3,
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated passages of 400+ bytes and return per-document removal counts and a digest of the remainder."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics and whether it passes the document-level and source-level quality rules."""
    stat_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    stats_df = with_statistics(read_table(spark, folder, "documents")).select(
        "doc_id", "source", "n_lines", *stat_cols
    )
    return quality_rules.with_quality_verdicts(stats_df).select(
        "doc_id", *stat_cols, "base_failed", "kept", "host_rate"
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under unigram and neural models trained on four fifths of the corpus."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(5, 1)
    model = LanguageModel.fit(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def _select_predictions(
    scores: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
