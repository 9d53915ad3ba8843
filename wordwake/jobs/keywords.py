"""Jobs that submit, list, reset and expand tracked keywords."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordwake.operators.keywords import automatic_requests, list_typed_keywords
from wordwake.operators.ranking import TOP
from wordwake.operators.reports import expansion, filter_by_keywords
from wordwake.operators.traversal import iter_frontiers
from wordwake.sources.registry import KeywordRegistry
from wordwake.sources.tables import Table, replace_table
from wordwake.sources.topics import Topic


def submit(spark: SparkSession, words: str, requests: Topic) -> None:
    """Publish user-entered keywords as a single request on the keyword topic."""
    requests.publish(
        spark.range(1).select(
            F.xxhash64(F.lit(words), F.now()).alias("request_id"),
            F.now().alias("sent_at"),
            F.lit(True).alias("typed"),
            F.lit(words).alias("words"),
        )
    )


def get_typed_list_table(spark: SparkSession, output: str) -> Table:
    """Return the text table written by `write_typed_list`: one keyword per line, in entry order."""
    return Table(spark, output, "word string", file_format="text")


def write_typed_list(entries: DataFrame, output: str) -> DataFrame:
    """Write the keywords entered by users since the last reset, and return them with their entry numbers."""
    typed_keywords = list_typed_keywords(entries)
    get_typed_list_table(entries.sparkSession, output).replace(
        typed_keywords.orderBy("entry_no")
    )
    return typed_keywords


def apply_resets(registry: KeywordRegistry, resets: DataFrame) -> None:
    """Stop tracking all keywords at each reset and remove them from the user-entered list. Counts are unchanged."""
    registry.reset(resets)
    write_typed_list(registry.entries(), f"{registry.path}/typed_words")


def reset_at(registry: KeywordRegistry, reset_time: datetime) -> None:
    """Run `apply_resets` for a single reset, using its timestamp as the reset ID."""
    reset_cols = F.unix_micros(F.lit(reset_time)).alias("reset_id"), F.lit(
        reset_time
    ).alias("reset_at")
    apply_resets(registry, registry.spark.range(1).select(*reset_cols))


def expand(
    connections: DataFrame,
    seeds: DataFrame,
    requests: Topic,
    added_words_path: str,
    k: int = TOP,
) -> Table:
    """Start second-degree tracking: overwrite the added words with the `expansion` and publish requests for them."""
    added_words = replace_table(expansion(connections, seeds, k), added_words_path)
    requests.publish(automatic_requests(added_words.read(), F.now()))
    return added_words


def expand_frontier(
    connections: DataFrame,
    tracked_words: DataFrame,
    requests: Topic,
    hops: int = 3,
    k: int = TOP,
) -> DataFrame:
    """Traverse the tracked words' top connections breadth-first, publishing a request for the new words.

    Returns columns ``word, degree``.
    """
    seeds, *frontiers = iter_frontiers(
        tracked_words, lambda words: filter_by_keywords(connections, words), hops, k
    )
    for frontier in frontiers:
        requests.publish(automatic_requests(frontier, F.now()))
    return reduce(DataFrame.unionByName, frontiers, seeds)
