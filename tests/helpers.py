"""Helpers for building small test inputs and comparing results."""

import json
import math
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wordwake.operators.counts import StopList
from wordwake.sources import schemas
from wordwake.sources.dataset import TABLE_SCHEMAS

BASE_TIME = datetime(2024, 2, 27, tzinfo=timezone.utc)


def at(seconds: float) -> datetime:
    return BASE_TIME + timedelta(seconds=seconds)


def epoch_millis_at(seconds: float) -> str:
    return str(int(at(seconds).timestamp() * 1000))


def _to_arrow_table(schema: str, data) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in data
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, data) -> DataFrame:
    """Create a DataFrame from tuples or dicts, filling missing columns with null."""
    return spark.createDataFrame(_to_arrow_table(schema, data))


def make_words_df(spark: SparkSession, words: str) -> DataFrame:
    return make_df(spark, "word string", [(word,) for word in words.split()])


def stop_list(spark: SparkSession, words: str = "") -> StopList:
    return StopList(make_words_df(spark, words))


def flat_posts(spark: SparkSession, posts) -> DataFrame:
    """Create a flat posts DataFrame from (seconds after `BASE_TIME`, text, place) tuples."""
    data = [
        (n, at(offset), text, [], place, epoch_millis_at(offset))
        for n, (offset, text, place) in enumerate(posts, 1)
    ]
    return make_df(spark, schemas.FLAT_POSTS, data)


def make_payload(text, name="Oslo", country_code="NO", **fields) -> str:
    """Build a post's raw JSON payload in the feed format."""
    place = {"name": name, "country_code": country_code}
    return json.dumps(
        {
            "created_at": "today",
            "text": text,
            "place": place,
            "timestamp_ms": epoch_millis_at(0),
            **fields,
        }
    )


def make_delete_notice(id_str: str) -> str:
    return json.dumps({"delete": {"status": {"id_str": id_str}}})


def make_messages_df(
    spark: SparkSession, payloads, first_id: int = 1, time: float = 0
) -> DataFrame:
    """Create a DataFrame of feed messages that arrive one second apart."""
    return make_df(
        spark,
        schemas.MESSAGES,
        [(first_id + n, at(time + n), payload) for n, payload in enumerate(payloads)],
    )


def write_dataset(folder: Path, **tables) -> str:
    """Write each dataset table to `folder` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_table(folder: Path | str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def read_output_lines(*folders: str) -> list[str]:
    files = sorted(
        file
        for folder in folders
        for file in Path(folder).rglob("part-*")
        if file.is_file()
    )
    return [line for file in files for line in file.read_text().splitlines()]


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    def to_utc(value):
        if not isinstance(value, datetime):
            return value
        return (
            value.astimezone(timezone.utc)
            if value.tzinfo
            else value.replace(tzinfo=timezone.utc)
        )

    def sort_key(row):
        return [
            (
                value is not None,
                repr(value) if isinstance(value, (list, dict)) else value,
            )
            for value in row
        ]

    columns = [
        [to_utc(value) for value in column.to_pylist()] for column in table.columns
    ]
    return sorted(zip(*columns), key=sort_key)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `columns` (all by default) as sorted tuples, with nulls first and timestamps in UTC."""
    return _to_sorted_rows((df.select(*columns) if columns else df).toArrow())


def assert_matches_sql(df: DataFrame, query: str, folder: Path | str) -> int:
    """Assert that column names, types and values match the DuckDB query result, and return the row count."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        expected = pa.table(conn.sql(query))
    actual = df.toArrow()
    assert actual.column_names == expected.column_names
    # The SQL queries return timezone-naive timestamps that represent UTC.
    utc_type = pa.timestamp("us", "UTC")
    assert actual.schema.types == [
        utc_type if dtype == pa.timestamp("us") else dtype
        for dtype in expected.schema.types
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    return actual.num_rows


def _values_match(one, other) -> bool:
    return (
        math.isclose(one, other)
        if isinstance(one, float) and isinstance(other, float)
        else one == other
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
