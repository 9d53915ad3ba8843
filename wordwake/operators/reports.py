"""Queries on the count tables: lookups, second-degree connections, chart series and the keyword report.

Counts are limited to each word's top `k` first, so joins and collected lists hold at most `k` rows per word.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordwake.operators.joins import Lookup
from wordwake.operators.ranking import TOP, top_items
from wordwake.workspace import materialize

# The charts expect this string, not a JSON null, on a slice that has no drilldown.
NO_DRILLDOWN = "null"


def filter_by_keyword(counts: DataFrame, word: str) -> DataFrame:
    """Return the rows that exactly match one keyword. The filter is pushed down to the file scan."""
    return counts.filter(F.col("word") == word)


def filter_by_keywords(counts: DataFrame, words: DataFrame) -> DataFrame:
    """Return the rows whose keyword is in `words`."""
    return Lookup(words.select("word")).join(counts, "word", "left_semi")


def top_with_share(counts: DataFrame, item_col: str, k: int = TOP) -> DataFrame:
    """Return each word's top items with their ``share`` of its total, which includes items outside the top `k`."""
    counts = materialize(counts)
    word_totals = counts.groupBy("word").agg(F.sum("total").alias("_all"))
    shares = top_items(counts, item_col, k).join(word_totals, "word")
    return shares.withColumn("share", F.col("total") / F.col("_all")).drop("_all")


def second_degree(connections: DataFrame, seeds: DataFrame, k: int = TOP) -> DataFrame:
    """Join each seed's top terms to their own top terms: ``word, rank, term, total, rank2, term2, total2``.

    A term with no counts of its own keeps one row, with ``rank2`` 0. Paths back to the seed are included.
    """
    first_hop = materialize(
        top_items(filter_by_keywords(connections, seeds), "term", k)
    )
    second_hop = top_items(
        filter_by_keywords(connections, first_hop.select(F.col("term").alias("word"))),
        "term",
        k,
    )
    return join_second_degree(first_hop, second_hop)


def join_second_degree(first_hop: DataFrame, second_hop: DataFrame) -> DataFrame:
    """Build `second_degree` paths from two `top_items` results, joining first-hop terms to second-hop words."""
    paths = first_hop.join(
        second_hop.toDF("term", "rank2", "term2", "total2"), "term", "left"
    )
    return paths.select(
        *first_hop.columns, F.zeroifnull("rank2").alias("rank2"), "term2", "total2"
    )


def expansion(connections: DataFrame, seeds: DataFrame, k: int = TOP) -> DataFrame:
    """Return the seeds' top terms that are not seeds themselves: ``word, sources, best_total``.

    The limit is applied before seeds are excluded, so a seed may contribute fewer than `k` new words.
    """
    candidates = (
        top_items(filter_by_keywords(connections, seeds), "term", k)
        .groupBy(F.col("term").alias("word"))
        .agg(F.count("*").alias("sources"), F.max("total").alias("best_total"))
    )
    return candidates.join(seeds, "word", "left_anti")


def chart_series(counts: DataFrame, item_col: str, k: int = TOP) -> DataFrame:
    """Collect each word's top items into ``data``, an array of ``name, y, drilldown`` structs in rank order."""
    points = _collect_in_rank_order(_chart_point(item_col, F.lit(NO_DRILLDOWN)))
    return top_items(counts, item_col, k).groupBy("word").agg(points.alias("data"))


def keyword_report(
    connections: DataFrame, places: DataFrame, seeds: DataFrame, k: int = TOP
) -> DataFrame:
    """Build one nested record per seed with its ``places``, its ``connections`` and their ``drilldown`` series."""
    child = F.struct(F.col("term2").alias("term"), F.col("total2").alias("count"))
    drilldown = F.struct(F.col("term").alias("name"), F.col("term").alias("id"), "data")
    connection_charts = (
        second_degree(connections, seeds, k)
        .groupBy("word", "rank", "term", "total")
        .agg(
            F.array_compact(
                _collect_in_rank_order(F.when(F.col("rank2") > 0, child), "rank2")
            ).alias("data")
        )
        .groupBy("word")
        .agg(
            _collect_in_rank_order(_chart_point("term", F.col("term"))).alias(
                "connections"
            ),
            _collect_in_rank_order(drilldown).alias("drilldown"),
        )
    )
    place_charts = chart_series(
        filter_by_keywords(places, seeds), "place", k
    ).withColumnRenamed("data", "places")
    report = seeds.join(place_charts, "word", "left").join(
        connection_charts, "word", "left"
    )
    charts = [
        F.coalesce(name, F.array()).alias(name)
        for name in ("places", "connections", "drilldown")
    ]
    return report.select("word", *charts)


def flatten_report(report: DataFrame) -> DataFrame:
    """Flatten a `keyword_report` into ``word, kind, via, rank, item, total``.

    ``via`` is the parent connection of a drilldown row. A word with empty charts gets one row of kind ``none``.
    """

    def to_entries(
        chart: Column, kind: str, via: Column, item_field: str, total_field: str
    ) -> Column:
        return F.transform(
            chart,
            lambda point, i: _entry(
                F.lit(kind), via, i + 1, point[item_field], point[total_field]
            ),
        )

    drilldowns = F.transform(
        "drilldown",
        lambda x: to_entries(x["data"], "drilldown", x["name"], "term", "count"),
    )
    entries = F.concat(
        to_entries(F.col("connections"), "connection", F.lit(""), "name", "y"),
        to_entries(F.col("places"), "place", F.lit(""), "name", "y"),
        F.flatten(drilldowns),
    )
    return report.select("word", F.inline_outer(entries)).fillna(
        {"kind": "none", "via": "", "rank": 0}
    )


def _entry(*values: Column) -> Column:
    return F.struct(
        *[
            value.alias(name)
            for value, name in zip(values, ("kind", "via", "rank", "item", "total"))
        ]
    )


def _chart_point(item_col: str, drilldown: Column) -> Column:
    return F.struct(
        F.col(item_col).alias("name"),
        F.col("total").alias("y"),
        drilldown.alias("drilldown"),
    )


def _collect_in_rank_order(entry: Column, rank_col: str = "rank") -> Column:
    return F.sort_array(F.collect_list(F.struct(rank_col, entry.alias("entry"))))[
        "entry"
    ]
