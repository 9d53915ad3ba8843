"""Mix sources to target weights by Poisson resampling, using only built-in Spark functions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordwake.llm.columns import scratch_name, deterministic_uniform, with_struct_fields
from wordwake.operators.joins import Lookup
from wordwake.workspace import materialize

SEED = 0

# Maximum number of copies of a single document generated by one task.
_COPIES_PER_TASK = 4096
# Counts beyond this many standard deviations from the mean are too unlikely for a 53-bit uniform value to select.
_POISSON_TAIL_STDDEVS = 9


def mix_sources(
    docs_df: DataFrame,
    weights_df: DataFrame,
    total: float | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Upsample or downsample each source to its share of `total` rows, and return the rows in shuffled order.

    `weights_df` has columns ``source, weight``, and `total` defaults to the input row count. Each document's copy
    count is Poisson-distributed with its source's ``rate`` as the mean (see `compute_sampling_rates`), so shares are
    met in expectation. Each output row has that ``rate``, a zero-based ``copy`` index, and the ``shuffle_key`` by
    which the result is sorted. Existing columns with those names are replaced.

    Sampling is determined by the seed and ``doc_id``, or the text if the id is null. Reruns, retries and duplicate
    rows therefore get the same copy count, and increasing a source's weight only adds copies of its documents. Null,
    empty and long texts each count as one document. The result is empty if there are no rows or no positive weights.
    """
    mixed_df, metadata_col = _replicate(docs_df, weights_df, total, seed)
    return with_struct_fields(mixed_df, F.col(metadata_col)).drop(metadata_col)


def resample(
    docs_df: DataFrame,
    weights_df: DataFrame,
    total: float | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Return the same rows as `mix_sources`, in the same order, with only the unchanged input columns."""
    mixed_df, metadata_col = _replicate(docs_df, weights_df, total, seed)
    return mixed_df.drop(metadata_col)


def compute_temperature_weights(docs_df: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Weight each source by its row count raised to `exponent`: 1 keeps the current shares, 0 makes them uniform."""
    return docs_df.groupBy("source").agg(F.pow(F.count("*"), exponent).alias("weight"))


def compute_sampling_rates(
    docs_df: DataFrame, weights_df: DataFrame, total: float | None = None
) -> DataFrame:
    """Return ``source, documents, share, rate``, where ``rate`` is the mean copies per document to meet the share.

    Null is treated as a regular source. Multiple weights for a source are summed. A source with no positive weight
    gets rate 0, and the weight of a source with no documents is redistributed among the others.
    """
    weight = F.col("weight").cast("double")
    doc_counts_df = docs_df.select(
        "source", F.lit(1).alias("documents"), F.lit(0.0).alias("weight")
    )
    valid_weights_df = weights_df.filter((weight > 0) & (weight < float("inf"))).select(
        "source", F.lit(0).alias("documents"), weight
    )
    agg_exprs = [F.sum("documents").alias("documents"), F.sum("weight").alias("weight")]
    sources_df = materialize(
        doc_counts_df.unionByName(valid_weights_df)
        .groupBy("source")
        .agg(*agg_exprs)
        .filter(F.col("documents") > 0)
    )
    total_documents, total_weight = sources_df.agg(*agg_exprs).first()
    share = weight / (total_weight or 1)
    target_rows = (total_documents or 0) if total is None else total
    rate = share * target_rows / F.col("documents")
    return sources_df.select(
        "source", "documents", share.alias("share"), rate.alias("rate")
    )


def shuffle_key(doc_key: Column, copy_index: Column, seed: int = SEED) -> Column:
    """Build the deterministic sort key that positions a document copy in the shuffled output."""
    return F.xxhash64(
        F.lit(f"order {seed}"), doc_key.cast("long"), copy_index.cast("long")
    )


def _replicate(
    docs_df: DataFrame, weights_df: DataFrame, total: float | None, seed: int
) -> tuple[DataFrame, str]:
    """Return the sorted copies with a temporary ``rate, copy, shuffle_key`` struct column, and the column's name."""
    key_col, cdf_col, rate_col, count_col, chunk_start_col, copy_col, metadata_col = (
        map(
            scratch_name, ("source", "table", "rate", "count", "first", "copy", "mixed")
        )
    )
    rates_df = compute_sampling_rates(docs_df, weights_df, total).filter(
        F.col("rate") > 0
    )
    cdf_lookup = Lookup(
        materialize(_build_poisson_cdfs(rates_df).toDF(key_col, cdf_col))
    )

    doc_key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    uniform_sample = deterministic_uniform(F.lit(f"copies {seed}"), doc_key)
    num_copies = F.col(cdf_col)["least"] + F.size(
        F.filter(F.col(cdf_col)["cdf"], lambda prob: prob <= uniform_sample)
    )
    sampled_df = (
        cdf_lookup.join(docs_df.withColumn(key_col, F.struct("source")), key_col)
        .withColumns({rate_col: F.col(cdf_col)["rate"], count_col: num_copies})
        .drop(key_col, cdf_col)
    )
    chunk_starts = F.when(
        F.col(count_col) > 0,
        F.sequence(F.lit(0), F.col(count_col) - 1, F.lit(_COPIES_PER_TASK)),
    )
    chunks_df = sampled_df.withColumn(chunk_start_col, F.explode(chunk_starts))
    if not rates_df.filter(F.col("rate") > _COPIES_PER_TASK).isEmpty():
        chunks_df = chunks_df.repartition(doc_key, F.col(chunk_start_col))
    copy_indices = F.sequence(
        chunk_start_col,
        F.least(F.col(chunk_start_col) + _COPIES_PER_TASK, F.col(count_col)) - 1,
    )
    metadata = F.struct(
        F.col(rate_col).alias("rate"),
        F.col(copy_col).alias("copy"),
        shuffle_key(doc_key, F.col(copy_col), seed).alias("shuffle_key"),
    )
    copies_df = (
        chunks_df.withColumn(copy_col, F.explode(copy_indices))
        .withColumn(metadata_col, metadata)
        .drop(rate_col, count_col, chunk_start_col, copy_col)
    )
    # Duplicate rows share a shuffle key. Break ties by input partition id so many duplicates do not skew the sort.
    sorted_df = copies_df.withColumn(key_col, F.spark_partition_id()).orderBy(
        F.col(metadata_col)["shuffle_key"], key_col
    )
    return sorted_df.drop(key_col), metadata_col


def _build_poisson_cdfs(rates_df: DataFrame) -> DataFrame:
    """Return each source's ``rate`` and truncated Poisson ``cdf``, which starts at the minimum count ``least``.

    Each probability mass is the previous one times ``rate / count``. Accumulating in log space from the minimum
    count keeps the values finite for any rate.
    """
    rate, count = F.col("rate"), F.col("count")
    half_width = _POISSON_TAIL_STDDEVS * F.sqrt(rate)
    support = F.sequence(
        F.greatest(F.floor(rate - half_width), F.lit(0)),
        F.ceil(rate + half_width) + 2 * _POISSON_TAIL_STDDEVS,
    )
    source_window = Window.partitionBy("source")
    cumulative_window = source_window.orderBy("count")
    return (
        rates_df.select("source", "rate", F.explode(support).alias("count"))
        .withColumn(
            "mass",
            F.exp(
                F.sum(F.log(rate / F.greatest(count, F.lit(1)))).over(cumulative_window)
            ),
        )
        .withColumn(
            "below",
            F.sum("mass").over(cumulative_window) / F.sum("mass").over(source_window),
        )
        .groupBy("source", "rate")
        .agg(
            F.min("count").alias("least"),
            F.sort_array(F.collect_list("below")).alias("cdf"),
        )
        .select(F.struct("source"), F.struct("rate", "least", "cdf"))
    )
