"""Raw archive of feed messages, stored as Parquet and partitioned by UTC arrival date."""

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordwake.operators.deletions import with_post_ids, drop_deleted_posts
from wordwake.operators.joins import Lookup
from wordwake.sources import schemas
from wordwake.sources.files import Folder
from wordwake.sources.tables import Table
from wordwake.workspace import materialize, temporary_steps

ARCHIVED_MESSAGES = f"{schemas.MESSAGES}, arrival_day date"

_REWRITTEN = "_rewritten"


class Archive:
    """The files committed by the archiving job, with purged files replaced by their rewritten versions."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._deleted = Table(spark, self._folder / "_deleted", "id_str string")

    def files(self) -> list[str]:
        """List the active data files, relative to the archive folder."""
        notes = self._deleted.manifest().notes
        return sorted(
            {*self._files_in(self._folder.path), *notes.get("added", [])}
            - {*notes.get("retired", [])}
        )

    def retired_files(self) -> list[str]:
        """List replaced files still on disk. They contain deleted posts; the owner is responsible for removing them."""
        return [
            name
            for name in self._deleted.manifest().notes.get("retired", [])
            if self._folder.has(name)
        ]

    def read(self) -> DataFrame:
        """Read the archived messages, excluding purged posts."""
        if not self._deleted.manifest().version:
            return self._spark.read.schema(ARCHIVED_MESSAGES).parquet(self._folder.path)
        return self._read_files(self.files()).drop("file")

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream messages as they are archived, excluding posts purged before the stream started.

        The stream reads the archiving job's original files, so it must process a retired file before it is deleted.
        """
        options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        messages = self._spark.readStream.load(
            self._folder.path, "parquet", ARCHIVED_MESSAGES, **options
        )
        return (
            drop_deleted_posts(messages, Lookup(self._deleted.read()))
            if self._deleted.manifest().version
            else messages
        )

    def purge(self) -> None:
        """Remove all copies of each post referenced by an archived delete notice, regardless of arrival order.

        Only files containing such posts are rewritten. They are swapped in a single atomic commit, so an interruption
        loses no messages and the archiving job can keep running. Do not run purges concurrently.
        """
        if not (files := {_relative_path(name): name for name in self.files()}):
            return
        with temporary_steps(self._spark):
            ids = materialize(
                with_post_ids(self._read_files(list(files.values()))).select(
                    "file", "id_str", "deletes"
                )
            )
            deleted_ids = Lookup(
                materialize(
                    ids.select(F.col("deletes").alias("id_str")).dropna().distinct()
                )
            )
            affected_df = (
                deleted_ids.join(ids.dropna(subset="id_str"), "id_str", "left_semi")
                .select("file")
                .distinct()
            )
            if affected_files := sorted(
                files[row.file] for row in affected_df.collect()
            ):
                self._swap(affected_files, deleted_ids)

    def _swap(self, affected_files: list[str], deleted_ids: Lookup) -> None:
        notes = self._deleted.manifest().notes
        subdir = f"{_REWRITTEN}/purge={uuid.uuid4()}"
        retained_df = drop_deleted_posts(
            self._read_files(affected_files).drop("file"), deleted_ids
        )
        retained_df.write.parquet(self._folder / subdir, partitionBy="arrival_day")
        added_files = [
            *notes.get("added", []),
            *(f"{subdir}/{name}" for name in self._files_in(self._folder / subdir)),
        ]
        self._deleted.replace(
            deleted_ids.rows,
            added=added_files,
            retired=[*notes.get("retired", []), *affected_files],
        )

    def _files_in(self, path: str) -> list[str]:
        return [
            _relative_path(uri)
            for uri in self._spark.read.schema(ARCHIVED_MESSAGES)
            .parquet(path)
            .inputFiles()
        ]

    def _read_files(self, file_names: Sequence[str]) -> DataFrame:
        """Read the given files, adding a ``file`` column with each row's partition directory and file name."""
        paths_by_root: dict[str, list[str]] = {}
        for name in file_names:
            root = (
                self._folder / _REWRITTEN
                if name.startswith(_REWRITTEN)
                else self._folder.path
            )
            paths_by_root.setdefault(root, []).append(self._folder / name)
        file_col = F.substring_index("_metadata.file_path", "/", -2).alias("file")
        columns = ["message_id", "arrived_at", "payload", "arrival_day", file_col]
        scans = [
            self._spark.read.load(
                paths, "parquet", ARCHIVED_MESSAGES, basePath=root
            ).select(*columns)
            for root, paths in paths_by_root.items()
        ]
        return reduce(DataFrame.union, scans)


def _relative_path(path: str) -> str:
    """Return the partition directory and file name, which uniquely identify a file within an archive."""
    return "/".join(path.split("/")[-2:])
