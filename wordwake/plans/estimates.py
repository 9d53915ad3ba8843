"""Approximate queries based on sketches and samples."""

from pyspark.sql import DataFrame, SparkSession

from wordwake.operators import estimates
from wordwake.sources.dataset import Dataset
from wordwake.sources.tables import replace_table
from wordwake.workspace import new_folder


def approx_keyword_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each keyword's distinct author count, per day and overall, from stored sketches."""
    dataset = Dataset(spark, folder)
    sketches = estimates.author_sketches(dataset["archived_posts"], dataset.keywords())
    return estimates.estimate_reach(
        replace_table(sketches, new_folder(spark, "sketches")).read()
    )


def approx_top_connections(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each keyword's ten most frequent connections without keeping a count for every pair."""
    dataset = Dataset(spark, folder)
    return estimates.heavy_connections(
        dataset["flat_posts"], dataset.keywords(), dataset.stop_list()
    )


def approx_connection_breadth(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate how many distinct terms co-occur with each term, to size its counts before tracking it."""
    dataset = Dataset(spark, folder)
    return estimates.approx_distinct_connections(
        dataset["flat_posts"], dataset.stop_list()
    )


def approx_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate hourly quantiles of the lag between posting time and arrival time."""
    return estimates.lag_quantiles(Dataset(spark, folder)["flat_posts"])


def sample_keyword_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Sample twenty random posts per keyword, for inspecting the posts behind its counts."""
    dataset = Dataset(spark, folder)
    return estimates.sample_posts(dataset["flat_posts"], dataset.keywords())
