"""Package distribution and shared storage access for Python tasks on executors."""

import io
import re
import uuid
import weakref
import zipfile
from pathlib import Path

from pyarrow.fs import FileSystem, SubTreeFileSystem
from pyspark.sql import SparkSession

from wordwake.sources.files import Folder
from wordwake.workspace import new_folder

_contexts_with_package = weakref.WeakSet()


def distribute_package(spark: SparkSession) -> None:
    """Make this library importable on the executors, once per application."""
    package_dir = Path(__file__).parents[1]
    # If the package was imported from an archive, it was already distributed with --py-files.
    if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for file in package_dir.rglob("*.py"):
            archive.write(file, file.relative_to(package_dir.parent))
    folder = Folder(spark, new_folder(spark, "code"))
    archive_name = f"wordwake-{uuid.uuid4().hex}.zip"
    folder.write_bytes(archive_name, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.uri()}/{archive_name}")
    _contexts_with_package.add(spark.sparkContext)


def open_filesystem(uri: str) -> FileSystem:
    """Open a PyArrow filesystem rooted at a Spark URI (mounted path, HDFS or object store) from within a task."""
    filesystem, base_path = FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
    return SubTreeFileSystem(base_path, filesystem)
