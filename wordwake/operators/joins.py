"""Joins that handle data skew by broadcasting or key salting."""

import copy
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from wordwake.workspace import checkpoint

BROADCAST_BYTES_SETTING = "spark.wordwake.broadcastBytes"
HOT_KEY_ROWS_SETTING = "spark.wordwake.hotKeyRows"
_DEFAULTS = {BROADCAST_BYTES_SETTING: 32 * 2**20, HOT_KEY_ROWS_SETTING: 1_000_000}

_SLOT_BYTES = 8
_MAX_LITERALS = 1000
# A stream cannot be counted in advance, so every streaming key gets this many salt buckets.
_STREAM_SALT_BUCKETS = 16

_KEY = "_wordwake_key"
_SLICES = "_wordwake_slices"
_SALT = "_wordwake_salt"


class Lookup:
    """The side of a join with few rows per key. Its size is estimated once and reused across joins.

    Lookups up to ``spark.wordwake.broadcastBytes`` are broadcast to avoid shuffling the other side.
    Above that, both sides are shuffled and the other side's hot keys are salted across several tasks.
    """

    def __init__(self, df: DataFrame):
        row_bytes = sum(
            _estimate_bytes(F.col(field.name), field.dataType) for field in df.schema
        )
        self.rows = df
        self.count, total_bytes = df.agg(F.count("*"), F.sum(row_bytes)).first()
        self.is_small = (total_bytes or 0) <= _get_int_setting(
            df.sparkSession, BROADCAST_BYTES_SETTING
        )

    @classmethod
    def stored(cls, df: DataFrame) -> "Lookup":
        """Create a checkpointed lookup, so an expensive `df` is not computed for both sizing and joining."""
        return cls(checkpoint(df))

    def bounding(self, df: DataFrame) -> "Lookup":
        """Create a lookup that reuses this size estimate. `df` must not have more or wider rows."""
        derived = copy.copy(self)
        derived.rows = df
        return derived

    def select(self, *columns: str, **aliases: str) -> "Lookup":
        """Return a lookup with only the selected columns. Pass ``new="old"`` to alias a column."""
        return self.bounding(
            self.rows.select(
                *columns, *[F.col(old).alias(new) for new, old in aliases.items()]
            )
        )

    def literals(self) -> list[Row] | None:
        """Collect the rows if they are few and small enough to inline as literals, otherwise return None."""
        return (
            self.rows.collect()
            if self.is_small and self.count <= _MAX_LITERALS
            else None
        )

    def join(
        self, df: DataFrame, keys: str | Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Compute ``df.join(lookup, keys, how)``. Supports inner, left, semi and anti joins."""
        keys = [keys] if isinstance(keys, str) else list(keys)
        if self.is_small:
            return df.join(F.broadcast(self.rows), keys, how)
        salter = _KeySalter(df, keys)
        return salter.join(salter.spread(df), self.rows, how)


class RepeatedJoin:
    """Context manager for the large side of a join in an iterative job.

    The first time a lookup is too large to broadcast, the large side is salted, partitioned, sorted
    and cached, so later iterations shuffle only their lookup.
    """

    def __init__(self, df: DataFrame, key: str):
        self._rows, self._key = df, key
        self._salts: _KeySalter | None = None
        self._partitioned: DataFrame | None = None

    def __enter__(self) -> "RepeatedJoin":
        return self

    def __exit__(self, *_) -> None:
        if self._partitioned is not None:
            self._partitioned.unpersist()

    def join(self, lookup: Lookup) -> DataFrame:
        """Inner join the large side with a lookup."""
        if lookup.is_small:
            return lookup.join(self._rows, self._key)
        if self._salts is None:
            self._salts = _KeySalter(self._rows, [self._key])
            salted = self._salts.spread(self._rows).repartition(self._key, _SALT)
            self._partitioned = salted.sortWithinPartitions(self._key, _SALT).persist()
            # The planner only knows a cache's partitioning after it is materialized.
            self._partitioned.count()
        return self._salts.join(self._partitioned, lookup.rows, "inner")


class _KeySalter:
    """Salts each join key with one bucket per ``spark.wordwake.hotKeyRows`` rows.

    Only the lookup rows of hot keys are replicated. A row's salt is derived from its input partition
    and values, never from randomness or row order, so it is deterministic across task retries.
    """

    def __init__(self, df: DataFrame, keys: list[str]):
        self._keys, self._hot = keys, None
        if not df.isStreaming:
            num_buckets = F.ceil(
                F.count("*") / _get_int_setting(df.sparkSession, HOT_KEY_ROWS_SETTING)
            ).cast("int")
            buckets_per_key = df.groupBy(F.xxhash64(*keys).alias(_KEY)).agg(
                num_buckets.alias(_SLICES)
            )
            self._hot = Lookup.stored(buckets_per_key.filter(F.col(_SLICES) > 1))

    def spread(self, df: DataFrame) -> DataFrame:
        """Assign each row to one of its key's salt buckets."""
        # Spark cannot hash map or variant types.
        has_unhashable_type = re.search(r"map<|variant", df.schema.simpleString())
        hash_input = (
            F.struct(df["*"]).cast("string")
            if has_unhashable_type
            else F.struct(df["*"])
        )
        return self._salted(
            df, F.pmod(F.hash(F.spark_partition_id(), hash_input), _SLICES)
        )

    def join(self, salted: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
        """Join salted rows with a lookup, replicating each lookup row across its key's salt buckets."""
        replicated = self._salted(
            lookup, F.explode(F.sequence(F.lit(0), F.col(_SLICES) - 1))
        )
        return salted.join(replicated.hint("merge"), [*self._keys, _SALT], how).drop(
            _SALT
        )

    def _salted(self, df: DataFrame, salt: Column) -> DataFrame:
        if self._hot is None:
            with_bucket_count = df.withColumn(_SLICES, F.lit(_STREAM_SALT_BUCKETS))
        else:
            hot_keys = (
                F.broadcast(self._hot.rows) if self._hot.is_small else self._hot.rows
            )
            with_bucket_count = df.withColumn(_KEY, F.xxhash64(*self._keys)).join(
                hot_keys, _KEY, "left"
            )
        return (
            with_bucket_count.withColumn(_SLICES, F.coalesce(_SLICES, F.lit(1)))
            .withColumn(_SALT, salt)
            .drop(_KEY, _SLICES)
        )


def _get_int_setting(spark: SparkSession, name: str) -> int:
    return int(spark.conf.get(name, str(_DEFAULTS[name])))


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's size in bytes within a hash table row."""
    if isinstance(data_type, (StringType, BinaryType)):
        data_bytes = F.octet_length(value)
    elif isinstance(data_type, ArrayType):
        zero = F.lit(0).cast("long")
        data_bytes = F.aggregate(
            value, zero, lambda acc, x: acc + _estimate_bytes(x, data_type.elementType)
        )
    elif isinstance(data_type, StructType):
        data_bytes = sum(
            _estimate_bytes(value[field.name], field.dataType) for field in data_type
        )
    else:
        return F.lit(_SLOT_BYTES)
    return F.coalesce(data_bytes, F.lit(0)) + _SLOT_BYTES
