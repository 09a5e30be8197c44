"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of iterative jobs, and
can be measured or reread without recomputation.
"""

import re
import tempfile
import uuid
import warnings
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from termheft.sources.filesystem import ManagedFolder
from termheft.sources.tables import create_table_writer

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_PLAN_NODE = re.compile(r"^[ :+-]*(\w+)", re.MULTILINE)
_VIEW_NODES = {"Relation", "LocalRelation", "Range", "Project", "Filter", "Union"}
_block_scratch_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)
_application_folders: dict[str, str] = {}


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    is_local = sc.master.startswith("local")
    if root:
        if root.startswith("file:") and not is_local:
            warnings.warn(
                f"{root} works only if every executor mounts it", stacklevel=1
            )
        return root
    if not is_local:
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="termheft-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, deleted when the enclosing `scratch_block` or the application exits."""
    folder = _block_scratch_folder.get() or _get_application_folder(spark)
    return f"{folder}/{prefix}-{uuid.uuid4().hex}"


def new_application_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that lasts until the application exits, even in a `scratch_block`."""
    return f"{_get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_block(spark: SparkSession) -> Iterator[None]:
    """Provide a scratch directory for the `with` block and delete it on exit."""
    folder = _create_scratch_folder(spark)
    token = _block_scratch_folder.set(folder.qualified())
    try:
        yield
    finally:
        _block_scratch_folder.reset(token)
        folder.remove()


def materialize(
    df: DataFrame, prefix: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write `df` to a scratch Parquet table and read it back, using `spark` if given."""
    spark = spark or df.sparkSession
    path = new_scratch_path(spark, prefix)
    create_table_writer(df).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_if_needed(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize `df` unless its plan contains only scans, projections, filters and unions."""
    plan = df._jdf.queryExecution().optimizedPlan().treeString()
    return (
        df if set(_PLAN_NODE.findall(plan)) <= _VIEW_NODES else materialize(df, prefix)
    )


def _get_application_folder(spark: SparkSession) -> str:
    root = get_checkpoint_root(spark)
    if root not in _application_folders:
        _application_folders[root] = _create_scratch_folder(spark).qualified()
    return _application_folders[root]


def _create_scratch_folder(spark: SparkSession) -> ManagedFolder:
    return ManagedFolder(
        spark, f"{get_checkpoint_root(spark)}/termheft-{uuid.uuid4().hex}"
    )
