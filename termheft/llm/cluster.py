"""Distribute code and files to executors through the cluster's shared storage."""

import io
import re
import uuid
import zipfile
from functools import cache
from pathlib import Path
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession

from termheft.sources.filesystem import SharedPath
from termheft.sources.scratch import new_application_path

_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable in tasks, including on executors added later."""
    sc = spark.sparkContext
    if sc.applicationId not in _shipped_app_ids:
        sc.addPyFile(
            _add_spark_file(spark, _build_library_archive(), "termheft", ".zip")
        )
        _shipped_app_ids.add(sc.applicationId)


def ship_file(spark: SparkSession, content: bytes, label: str) -> str:
    """Distribute `content` as a file to every executor and return its name for `SparkFiles.get`."""
    path = _add_spark_file(spark, content, label, ".bin")
    spark.sparkContext.addFile(path)
    return path.rpartition("/")[2]


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Spark path to a PyArrow filesystem and path for use in tasks."""
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe="/:@"))


def read_file_bytes(path: str) -> bytes:
    filesystem, fs_path = resolve_filesystem(path)
    with filesystem.open_input_file(fs_path) as stream:
        return stream.read()


def write_file_atomic(path: str, content: bytes) -> None:
    """Write to a temporary file and rename it, so task retries never expose a partial file."""
    filesystem, fs_path = resolve_filesystem(path)
    tmp_path = f"{fs_path.rpartition('/')[0]}/_{uuid.uuid4().hex}"
    with filesystem.open_output_stream(tmp_path, compression=None) as stream:
        stream.write(content)
    filesystem.move(tmp_path, fs_path)


def _add_spark_file(
    spark: SparkSession, content: bytes, label: str, suffix: str
) -> str:
    path = new_application_path(spark, label) + suffix
    SharedPath(spark, path).write_bytes(content)
    return path


@cache
def _build_library_archive() -> bytes:
    package_dir = Path(__file__).parents[1]
    if package_dir.parent.is_file():
        return package_dir.parent.read_bytes()
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
