"""Top-k selection and global row numbering without sorting a whole group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from termheft.functions.scalars import round_for_ranking
from termheft.sources.relations import DEFAULT_TOP_N
from termheft.sources.scratch import materialize
from termheft.sources.tables import create_literal_df

SortOrder = Sequence[Column | str]


def top_k(
    df: DataFrame, k: int, partition_by: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based `rank` that has no ties.

    Spark's window group limit reduces each input partition to `k` rows per group before the
    shuffle. When `k` exceeds that optimisation's threshold, a salted first pass does the same.
    """

    def limit_per_group(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
        return df.withColumn("rank", rank).filter(col("rank") <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = limit_per_group(
            df.withColumn("salt", spark_partition_id()), [*partition_by, "salt"]
        ).drop("salt")
    return limit_per_group(df, partition_by)


def top_k_by_score(
    df: DataFrame,
    k: int,
    partition_by: Sequence[str],
    score_col: str,
    tie_break_col: str,
) -> DataFrame:
    """Return each group's top `k` rows by rounded score, with ties by ascending `tie_break_col`."""
    return top_k(
        df, k, partition_by, [round_for_ranking(score_col).desc(), tie_break_col]
    )


def most_frequent_terms(counts: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return each document's `top_n` terms by count, breaking ties by ascending term."""
    term_counts = counts.select("doc_id", "term", "f")
    ranked = top_k(term_counts, top_n, ["doc_id"], [desc("f"), "term"])
    return ranked.select("doc_id", "rank", "term", "f")


def keywords(
    scores: DataFrame, top_n: int = DEFAULT_TOP_N, keep: Sequence[str] = ()
) -> DataFrame:
    """Return each document's `top_n` terms by TF-IDF, breaking ties by ascending term."""
    ranked = top_k_by_score(scores, top_n, ["doc_id"], "tfidf", "term")
    return ranked.select("doc_id", "rank", "term", *keep, "tfidf")


def global_top_k(df: DataFrame, k: int, order_by: SortOrder) -> DataFrame:
    """Return the first `k` rows overall, with a 1-based `position` as the first column."""
    position = row_number().over(Window.partitionBy(lit(0)).orderBy(*order_by))
    return (
        df.orderBy(*order_by).limit(max(k, 0)).select(position.alias("position"), "*")
    )


def list_scores(scores: DataFrame, k: int = 30) -> DataFrame:
    """Return the first `k` scores, ordered by document and then by descending TF-IDF."""
    return global_top_k(
        scores, k, ["doc_id", round_for_ranking("tfidf").desc(), "term"]
    )


def with_global_row_number(
    df: DataFrame, order_by: SortOrder, weight: str | None = None
) -> DataFrame:
    """Add a consecutive 0-based `position` in a total order, and the `running` sum of `weight`.

    Rows are range-partitioned, sorted and numbered within each partition. Only one subtotal per
    partition is collected to the driver, to compute the partition offsets.
    """
    sorted_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"range": spark_partition_id(), "serial": monotonically_increasing_id()}
        ),
        "ranges",
    )
    subtotals = sorted_df.groupBy("range").agg(
        F.min("serial").alias("first"),
        count("*").alias("n_rows"),
        F.sum(weight or lit(0)).alias("weight"),
    )
    partition_offsets = []
    row_offset = 0
    weight_offset = 0
    for subtotal in sorted(subtotals.collect()):
        partition_offsets.append(
            (subtotal.range, row_offset - subtotal.first, weight_offset)
        )
        row_offset += subtotal.n_rows
        weight_offset += subtotal.weight
    offsets = create_literal_df(
        df.sparkSession, partition_offsets, "range int, shift bigint, before bigint"
    )
    with_offsets = sorted_df.join(broadcast(offsets), "range")
    new_cols = [(col("serial") + col("shift")).alias("position")]
    if weight:
        running_sum = F.sum(weight).over(Window.partitionBy("range").orderBy("serial"))
        new_cols.append((col("before") + running_sum).alias("running"))
    return with_offsets.select(*df.columns, *new_cols)
