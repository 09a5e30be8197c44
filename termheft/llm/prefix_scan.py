"""Distributed prefix sums over a global ordering, with one range partition per task."""

import json
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)
from pyspark.sql.types import ArrayType

from termheft.sources.scratch import materialize


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[Column | str], value_cols: Mapping[str, Column]
) -> DataFrame:
    """Add a column per entry of `value_cols`, holding its sum over all preceding rows.

    Rows are range-partitioned, sorted and materialized, so ties keep their order across task
    retries. One subtotal per partition is collected to compute the partition offsets. Values must
    not be null.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position_cols = {
        "scan_range": spark_partition_id(),
        "scan_place": monotonically_increasing_id(),
    }
    materialized = materialize(sorted_df.withColumns(position_cols), "ranges")
    subtotals = materialized.groupBy("scan_range").agg(
        *(F.sum(value).alias(name) for name, value in value_cols.items())
    )
    by_partition = {row.scan_range: row for row in subtotals.collect()}
    n_partitions = max(by_partition, default=0) + 1
    window = Window.partitionBy("scan_range").orderBy("scan_place")

    def build_prefix_sum(name: str) -> Column:
        sums = (
            by_partition[i][name] if i in by_partition else 0
            for i in range(n_partitions)
        )
        offsets_json = lit(json.dumps(list(accumulate(sums, initial=0))))
        offset = from_json(offsets_json, ArrayType(subtotals.schema[name].dataType))[
            col("scan_range")
        ]
        local_sum = F.sum(value_cols[name]).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return offset + coalesce(local_sum, lit(0))

    repartitioned = materialized.repartitionById(n_partitions, "scan_range")
    return repartitioned.withColumns(
        {name: build_prefix_sum(name) for name in value_cols}
    ).drop(*position_cols)
