"""Readers for line-oriented UTF-8 files: raw post archives and word lists."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordwake.operators.counts import StopList, parse_word_list


def read_lines(
    spark: SparkSession, paths: str | list[str], column: str = "line"
) -> DataFrame:
    """Read one row per line from the given files, searching folders recursively."""
    return spark.read.text(paths, recursiveFileLookup=True).toDF(column)


def read_word_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a file with one word per line and return each distinct ``word`` with its number of ``entries``."""
    return (
        parse_word_list(read_lines(spark, path))
        .groupBy("word")
        .agg(F.count("*").alias("entries"))
    )


def read_stop_list(spark: SparkSession, path: str | None = None) -> StopList:
    """Read a stop list from a word-list file. Defaults to Spark's English stop words plus the ``#`` token."""
    if path:
        return StopList(read_word_list(spark, path))
    stop_words = [*StopWordsRemover.loadDefaultStopWords("english"), "#"]
    return StopList(spark.range(1).select(F.explode(F.lit(stop_words)).alias("word")))
