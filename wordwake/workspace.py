"""Storage for intermediate results that survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from wordwake.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_temporary_paths: ContextVar[list[str]] = ContextVar("temporary_paths")


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all nodes. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="wordwake-"))
        folder = sc.getCheckpointDir()
    return folder


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path under the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/wordwake/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder, truncating its lineage. Useful for iterative algorithms."""
    sc = rows.sparkSession.sparkContext
    folder = shared_folder(rows.sparkSession)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return rows.checkpoint()


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame to Parquet in the shared folder and read it back, truncating its lineage.

    This has slightly more overhead than `checkpoint`, but the result is compact, supports column pruning, and gives
    the optimizer accurate size statistics, whereas a checkpoint inherits estimates that multiply with every join.
    """
    spark = rows.sparkSession
    path = new_folder(spark, "step")
    rows.write.parquet(path, partitionBy=list(partition_by))
    _temporary_paths.get([]).append(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """On successful exit, delete the tables that `materialize` wrote inside the block."""
    paths: list[str] = []
    token = _temporary_paths.set(paths)
    try:
        yield
    finally:
        _temporary_paths.reset(token)
    for parent, _, name in (path.rpartition("/") for path in paths):
        Folder(spark, parent).remove(name)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across writes and unpersist it on exit. Lost blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
