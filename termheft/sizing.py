"""DataFrame size estimation, used to choose partition counts and broadcast joins."""

from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    lit,
    map_keys,
    map_values,
    octet_length,
    struct,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

FIELD_BYTES = 8
ROW_OVERHEAD_BYTES = 48
MIN_TASK_SETTING = "spark.termheft.minTaskBytes"
MIN_TASK_BYTES = 1 << 18
MAX_TASK_SETTING = "spark.termheft.maxTaskBytes"
MAX_TASK_BYTES = 1 << 27
SMALL_INPUT_BYTES_PER_CORE = 8 << 20

_measured_bytes_cache: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes for a stored table."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def measure_size_bytes(df: DataFrame) -> int:
    """Compute a stored table's in-memory size in a single scan and cache the result.

    File size is a poor proxy: sequentially numbered names compress 40x in Parquet.
    """
    if df not in _measured_bytes_cache:
        scan_df = (
            df.coalesce(1)
            if estimate_size_bytes(df) < SMALL_INPUT_BYTES_PER_CORE
            else df
        )
        row_bytes = lit(ROW_OVERHEAD_BYTES) + _value_bytes(struct("*"), df.schema)
        _measured_bytes_cache[df] = scan_df.agg(F.sum(row_bytes)).collect()[0][0] or 0
    return _measured_bytes_cache[df]


def fits_broadcast(df: DataFrame) -> bool:
    """Check if a stored table's in-memory size is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return threshold >= 0 and measure_size_bytes(df) <= threshold


def get_core_count(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(df: DataFrame) -> int:
    """Return a partition count for compute-heavy work that AQE would otherwise coalesce."""
    spark = df.sparkSession
    min_task_bytes = int(spark.conf.get(MIN_TASK_SETTING, str(MIN_TASK_BYTES)))
    return min(
        estimate_size_bytes(df) // min_task_bytes + 1, get_shuffle_partitions(spark)
    )


def get_max_task_bytes(spark: SparkSession) -> int:
    """Return the maximum bytes of text per task, a limit that may require extra partitions."""
    return int(spark.conf.get(MAX_TASK_SETTING, str(MAX_TASK_BYTES)))


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small input across the cores. Large inputs already have enough splits."""
    num_cores = get_core_count(df.sparkSession)
    if estimate_size_bytes(df) >= num_cores * SMALL_INPUT_BYTES_PER_CORE:
        return df
    return df.repartition(min(num_cores, estimate_task_count(df)))


def coalesce_small_files(df: DataFrame) -> DataFrame:
    """Coalesce a scan of many small files into a moderate number of tasks, without a shuffle."""
    spark = df.sparkSession
    tasks_by_size = (
        0 if df.isStreaming else estimate_size_bytes(df) // SMALL_INPUT_BYTES_PER_CORE
    )
    return df.coalesce(
        max(tasks_by_size, get_shuffle_partitions(spark), 2 * get_core_count(spark))
    )


def _value_bytes(value: Column, dtype: DataType) -> Column | int:
    if isinstance(dtype, StringType | BinaryType):
        return FIELD_BYTES + coalesce(octet_length(value).cast("long"), lit(0))
    if isinstance(dtype, StructType):
        return sum(
            (_value_bytes(value[field.name], field.dataType) for field in dtype),
            FIELD_BYTES,
        )
    if isinstance(dtype, MapType):
        key_bytes = _value_bytes(map_keys(value), ArrayType(dtype.keyType))
        return key_bytes + _value_bytes(map_values(value), ArrayType(dtype.valueType))
    if isinstance(dtype, ArrayType):
        header_bytes = lit(2 * FIELD_BYTES).cast("long")
        if isinstance(dtype.elementType, NumericType):
            return header_bytes + FIELD_BYTES * coalesce(
                array_size(value).cast("long"), lit(0)
            )
        array_bytes = aggregate(
            value, header_bytes, lambda acc, x: acc + _value_bytes(x, dtype.elementType)
        )
        return coalesce(array_bytes, header_bytes)
    return FIELD_BYTES
