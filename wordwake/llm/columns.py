"""Column expressions and DataFrame helpers shared by the corpus operators."""

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def scratch_name(purpose: str) -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"{purpose}_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns with the same names."""
    temp_col = scratch_name("record")
    df = df.withColumn(temp_col, struct_col)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating `value` once. Spark would otherwise re-evaluate it inside array functions."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def document_key() -> Column:
    """Build a non-null composite key that distinguishes documents even when ``doc_id`` is null or duplicated."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def row_order_key(df: DataFrame) -> Column:
    """Build a sort key that preserves the row order of a stored table or sorted result, even across task retries.

    Spark reads a table's files largest first, so the file name is needed to restore their order.
    """
    file_name = F.substring_index(F.input_file_name(), "/", -1)
    row_id = F.monotonically_increasing_id()
    file_order_key = F.struct(
        F.length(file_name), file_name, F.input_file_block_start(), row_id
    )
    try:
        df.select(file_order_key)
    except AnalysisException:
        # Joined rows have no single input file.
        return row_id
    return file_order_key


def deterministic_uniform(*keys: Column | str) -> Column:
    """Hash the keys to a uniform value in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(2**53)


def bounded_sample(df: DataFrame, limit: int, population_size: int) -> DataFrame:
    """Hash-sample at most `limit` distinct rows out of `population_size`, prefiltering to keep the shuffle small."""
    sample_key = deterministic_uniform(*df.columns)
    candidates_df = df.filter(
        sample_key < (1.25 * limit + 20) / max(population_size, 1)
    )
    return candidates_df.distinct().orderBy(sample_key).limit(limit)


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the decimal ``doc_id`` modulo `num_folds` equals `fold`. Null ids are in no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def get_valid_labels(labels_df: DataFrame, label_col: str) -> DataFrame:
    """Return one ``doc_id, label`` row per labelled id, ignoring values other than 0 and 1. Conflicts resolve to 1."""
    valid_df = labels_df.filter(
        F.col("doc_id").isNotNull() & F.col(label_col).isin(0, 1)
    )
    return valid_df.groupBy("doc_id").agg(F.max(label_col).cast("int").alias("label"))


def span(start: Column, end: Column) -> Column:
    """Build a struct for the half-open interval ``[start, end)``."""
    return F.struct(start.cast("long").alias("start"), end.cast("long").alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans into a sorted array of disjoint spans."""

    def merge_endpoints(endpoints: Column) -> Column:
        starts = endpoints["starts"]
        ends = endpoints["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
        )
        return F.zip_with(merged_starts, merged_ends, span)

    return let(
        F.struct(
            F.sort_array(spans["start"]).alias("starts"),
            F.sort_array(spans["end"]).alias("ends"),
        ),
        merge_endpoints,
    )


def total_span_length(spans: Column) -> Column:
    """Sum the lengths of disjoint spans."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
    )
