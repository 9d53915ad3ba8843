"""Rank rows within groups without shuffling an entire large group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordwake.operators.joins import Lookup
from wordwake.workspace import materialize

# Number of items shown in a keyword's charts and leaderboards.
TOP = 10


def leaderboard_order(item_col: str, score: Column | str = "total") -> list[Column]:
    """Return the leaderboard sort order: score descending, then item descending by code point."""
    return [F.desc(score), F.desc(item_col)]


def top_k(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], k: int = TOP
) -> DataFrame:
    """Return the top `k` rows of each group, with a 1-based ``rank``.

    For `k` up to 1000, Spark plans this as a window group limit on both sides of the shuffle, so each
    map task emits at most `k` rows per group regardless of group size.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def top_items(counts: DataFrame, item_col: str, k: int = TOP) -> DataFrame:
    """Return each word's top `k` items as ``word, rank, <item_col>, total``, excluding null totals."""
    non_null_counts = counts.filter(F.col("total").isNotNull())
    return top_k(non_null_counts, ["word"], leaderboard_order(item_col), k).select(
        "word", "rank", item_col, "total"
    )


def rank_all(df: DataFrame, group_col: str, order_by: Sequence[Column]) -> DataFrame:
    """Add a 1-based ``rank`` to every row of each non-null group.

    Rows are range-partitioned by the full sort order, so a skewed group spans many partitions. Each
    partition is ranked independently, then offset by the group's row count in preceding partitions.
    At most one group per partition needs an offset. The partitions are materialized first because
    their boundaries are determined by sampling.
    """
    partitioned = materialize(
        df.repartitionByRange(group_col, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    preceding_window = (
        Window.partitionBy(group_col)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(group_col, "_range")
        .count()
        .select(
            group_col, "_range", F.sum("count").over(preceding_window).alias("_shift")
        )
        .filter(F.col("_shift") > 0)
    )
    local_rank = F.row_number().over(
        Window.partitionBy(group_col, "_range").orderBy(*order_by)
    )
    ranked = Lookup.stored(offsets).join(
        partitioned.withColumn("rank", local_rank), [group_col, "_range"], "left"
    )
    return ranked.select(
        *df.columns, (F.col("rank") + F.coalesce("_shift", F.lit(0))).alias("rank")
    )


def ranked_view(counts: DataFrame, item_col: str) -> DataFrame:
    """Rank all non-null counts per word in leaderboard order, as ``word, <item_col>, total, rank``."""
    non_null_counts = counts.filter(F.col("total").isNotNull()).select(
        "word", item_col, "total"
    )
    return rank_all(non_null_counts, "word", leaderboard_order(item_col))
