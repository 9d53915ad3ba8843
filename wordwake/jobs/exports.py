"""JSON exports for the charts. Each export atomically replaces the previous one."""

from pyspark.sql import DataFrame

from wordwake.operators.ranking import TOP
from wordwake.operators.reports import chart_series, keyword_report
from wordwake.sources.tables import Table, replace_table


def export_series(counts: DataFrame, item_col: str, output: str, k: int = TOP) -> Table:
    """Write one JSON record per word, with the `chart_series` of its top terms or places."""
    return replace_table(chart_series(counts, item_col, k), output, "json")


def export_report(
    connections: DataFrame,
    places: DataFrame,
    seeds: DataFrame,
    output: str,
    k: int = TOP,
) -> Table:
    """Write one nested JSON record per seed keyword, with all the data for its results page."""
    return replace_table(keyword_report(connections, places, seeds, k), output, "json")
