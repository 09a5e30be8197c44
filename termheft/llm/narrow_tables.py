"""Materialization of an operator's narrow intermediate tables, such as ids, pairs and counts."""

from pyspark.sql import DataFrame

from termheft.sizing import get_core_count
from termheft.sources.scratch import materialize

FILES_PER_CORE = 2


def materialize_narrow(df: DataFrame, label: str) -> DataFrame:
    """Coalesce `df` to a few files per core and materialize it.

    Shuffle partitions are sized for text data, so one file per partition would create tiny files.
    """
    return materialize(
        df.coalesce(FILES_PER_CORE * get_core_count(df.sparkSession)), label
    )
