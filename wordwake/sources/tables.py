"""File-based tables with atomic commits and idempotent retries.

Plain Parquet can neither replace a table atomically nor detect that a batch was already written. Each
write therefore goes to its own folder, a *part*, and becomes visible only once a manifest lists it.
"""

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wordwake.sources.files import Folder

# Once a tier has this many parts, they are compacted into one part in the next tier.
PARTS_PER_TIER = 8
# Superseded parts and manifests are retained for this many versions, for readers that are still using them.
VERSIONS_KEPT = 20

# The tier of a part written by a full overwrite, which later upserts never compact.
_BASE_TIER = -1
_MANIFESTS = "_manifests"


class TransactionId(NamedTuple):
    """Idempotency key for a write. Transaction numbers increase monotonically within each source."""

    source: str
    number: int = 0


@dataclass(frozen=True)
class Manifest:
    """One table version: its parts and their tiers, committed transactions, and writer metadata (`notes`)."""

    version: int = 0
    parts: dict[str, int] = field(default_factory=dict)
    changes: dict[str, int] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def holds(self, txn_id: TransactionId | None) -> bool:
        """Return whether the transaction has already been committed."""
        return (
            txn_id is not None and self.changes.get(txn_id.source, -1) >= txn_id.number
        )


class Table:
    """A versioned, merge-on-read table whose readers always see a consistent snapshot.

    `merge` maps each value column to the aggregate that combines two rows with the same key; all
    other columns form the key. An upsert writes only its own rows, which are merged on read, so
    the cost of a batch does not grow with the table. Without `merge`, rows are simply appended.
    With `cancels`, a row is dropped when that column merges to 0, so upserting its negation deletes it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge: Mapping[str, Callable[[str], Column]] | None = None,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        cancels: str | None = None,
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._merge, self._cancels = merge or {}, cancels
        self._format = file_format
        self._partition_by = list(partition_by)
        self._data = Folder(spark, path)
        self._manifests = Folder(spark, self._data / _MANIFESTS)
        self._last_seen = Manifest()
        # Maps each part and manifest written by this instance to the last version that referenced it.
        self._own_files: dict[str, int] = {}

    def manifest(self, version: int | None = None) -> Manifest:
        """Return the manifest for `version` (default: latest). Version 0 is the table before its first write."""
        if version is None:
            version = self._latest_version()
        if version == 0:
            return Manifest()
        if version != (manifest := self._last_seen).version:
            self._last_seen = manifest = Manifest(
                **json.loads(self._manifests.read_text(_manifest_name(version)))
            )
        return manifest

    def locations(self) -> list[str]:
        """Return the paths of the current parts, for consumers that read the files directly."""
        return [self._data / part for part in self.manifest().parts]

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of `version` (default: latest)."""
        return self._read_parts(list(self.manifest(version).parts))

    def merged(self, df: DataFrame) -> DataFrame:
        """Aggregate `df` to one row per key using this table's merge functions."""
        keys = [name for name in self.schema.names if name not in self._merge]
        df = df.groupBy(*keys).agg(
            *[agg_func(name).alias(name) for name, agg_func in self._merge.items()]
        )
        return df.filter(F.col(self._cancels) != 0) if self._cancels else df

    def replace(
        self, df: DataFrame, txn_id: TransactionId | None = None, **notes: Any
    ) -> None:
        """Overwrite the table with `df`. `notes` are stored as metadata in the manifest."""
        current = self.manifest()
        if not current.holds(txn_id):
            self._commit(
                current, {self._own(self._write(df)): _BASE_TIER}, txn_id, notes
            )

    def upsert(
        self, df: DataFrame, txn_id: TransactionId | None = None, **notes: Any
    ) -> None:
        """Merge `df`, which must have at most one row per key, into the table."""
        self.stage(df, txn_id, **notes)()

    def stage(
        self, df: DataFrame, txn_id: TransactionId | None = None, **notes: Any
    ) -> Callable[[], None]:
        """Write the data for an `upsert` and return a callback that commits it. Staging is thread-safe."""
        if self._partition_by:
            raise ValueError("a partitioned table can only be replaced")
        if self.manifest().holds(txn_id):
            return lambda: None
        return partial(self._add, self._write(df), txn_id, notes)

    def recreate(self) -> None:
        """Drop the table if it exists and recreate it with no rows or recorded transactions."""
        self._commit(Manifest(self.manifest().version), {}, None, {})

    def _add(self, part: str, txn_id: TransactionId | None, notes: dict) -> None:
        self._own(part)
        # Upserts are commutative, so a commit conflict can safely be retried with the next version.
        while True:
            current = self.manifest()
            if current.holds(txn_id):
                return
            with suppress(FileExistsError):
                return self._commit(
                    current,
                    self._merge_piled_parts({**current.parts, part: 0}),
                    txn_id,
                    notes,
                )

    def _latest_version(self) -> int:
        name = self._manifests.last_match("[0-9]*.json")
        return int(name.removesuffix(".json")) if name else 0

    def _merge_piled_parts(self, parts: dict[str, int]) -> dict[str, int]:
        tier = 0
        while (
            len(to_merge := [part for part in parts if parts[part] == tier])
            >= PARTS_PER_TIER
        ):
            tier += 1
            parts = {part: parts[part] for part in parts if part not in to_merge}
            # Sorted files let a lookup by the first column skip most row groups.
            parts[
                self._own(
                    self._write(
                        self._read_parts(to_merge).sortWithinPartitions(
                            self.schema.names[0]
                        )
                    )
                )
            ] = tier
        return parts

    def _read_parts(self, parts: list[str]) -> DataFrame:
        if parts:
            df = self.spark.read.load(
                [self._data / part for part in parts], self._format, self.schema
            )
        else:
            null_cols = [
                F.lit(None).cast(column.dataType).alias(column.name)
                for column in self.schema
            ]
            df = self.spark.range(1).select(*null_cols).limit(0)
        if self._merge and len(parts) > 1:
            df = self.merged(df)
        return df.select(*self.schema.names)

    def _write(self, df: DataFrame) -> str:
        part = f"part-{uuid.uuid4().hex}"
        cast_df = df.select(
            *[F.col(column.name).cast(column.dataType) for column in self.schema]
        )
        cast_df.write.save(
            self._data / part,
            self._format,
            partitionBy=self._partition_by,
            ignoreNullFields=False,
        )
        return part

    def _own(self, part: str) -> str:
        """Register a part for cleanup once unreferenced. Staged parts are not registered yet, so they never expire."""
        self._own_files[part] = self._last_seen.version + 1
        return part

    def _commit(
        self,
        current: Manifest,
        parts: dict[str, int],
        txn_id: TransactionId | None,
        notes: dict,
    ) -> None:
        transactions = current.changes | (
            {txn_id.source: txn_id.number} if txn_id else {}
        )
        new_manifest = Manifest(
            current.version + 1, parts, transactions, current.notes | notes
        )
        # Without this check, a stale writer could reuse the name of a manifest that has already been cleaned up.
        if self._latest_version() != current.version:
            raise FileExistsError(f"another writer has changed {self._data.path}")
        self._manifests.write_text(
            _manifest_name(new_manifest.version), json.dumps(asdict(new_manifest))
        )
        self._own_files[f"{_MANIFESTS}/{_manifest_name(new_manifest.version)}"] = (
            new_manifest.version
        )
        self._last_seen = new_manifest
        self._remove_old_files(new_manifest)

    def _remove_old_files(self, latest: Manifest) -> None:
        """Delete files written by this instance that no retained version references."""
        for name, last_used_version in list(self._own_files.items()):
            if name in latest.parts:
                self._own_files[name] = latest.version
            elif last_used_version + VERSIONS_KEPT < latest.version:
                self._data.remove(name)
                del self._own_files[name]


def replace_table(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> Table:
    """Create or overwrite the table at `path` with `df`."""
    table = Table(
        df.sparkSession,
        path,
        df.schema,
        file_format=file_format,
        partition_by=partition_by,
    )
    table.replace(df)
    return table


def _manifest_name(version: int) -> str:
    return f"{version:012d}.json"
