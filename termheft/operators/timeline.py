"""Term weights and vocabulary statistics over time.

The operators take a matrix that is grouped by `day`. They first aggregate it to one row per day and
term, so a window partition never holds more than one row per calendar day.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    lit,
    sequence,
    unix_date,
)

from termheft.operators.matrix import TermMatrix
from termheft.operators.ranking import top_k_by_score
from termheft.operators.weighting import apply_weights, with_idf
from termheft.sources.scratch import materialize

DAYS_PER_WEEK = 7


def compute_sliding_window_idf(
    matrix: TermMatrix, days: DataFrame, window_days: int = DAYS_PER_WEEK
) -> DataFrame:
    """Return `(day, term, n_docs, idf)` for each of the `days`, over the window ending that day."""

    def sliding_sum(daily: DataFrame, keys: list[str], measure: str) -> DataFrame:
        day_offset = explode(sequence(lit(0), lit(window_days - 1)))
        return (
            daily.withColumn("age", day_offset)
            .groupBy(date_add("day", "age").alias("day"), *keys)
            .agg(F.sum(measure).alias(measure))
        )

    doc_counts = sliding_sum(matrix.sizes, [], "n_docs").join(days, "day", "left_semi")
    masses = _join_daily_stats(sliding_sum(matrix.masses, ["term"], "mass"), doc_counts)
    return with_idf(masses, col("n_docs")).select("day", "term", "n_docs", "idf")


def compute_point_in_time_scores(matrix: TermMatrix) -> DataFrame:
    """Score each document with weights computed from strictly earlier days only."""

    def sum_prior_days(measure: str, *keys: str) -> Column:
        return F.sum(measure).over(
            _day_ordered_window(*keys).rowsBetween(Window.unboundedPreceding, -1)
        )

    doc_counts = matrix.sizes.withColumn("n_docs", sum_prior_days("n_docs"))
    masses = _join_daily_stats(
        matrix.masses.withColumn("mass", sum_prior_days("mass", "term")), doc_counts
    )
    weights = with_idf(masses, col("n_docs")).select("day", "term", "df", "idf")
    scores = apply_weights(matrix.cells, materialize(weights, "weights"), per=["day"])
    return scores.select("doc_id", "term", "day", "tfidf")


def compute_vocabulary_growth(matrix: TermMatrix, days: DataFrame) -> DataFrame:
    """Count tokens, terms and first-seen terms for each of the `days`, with running totals."""
    is_new = col("day") == F.min("day").over(Window.partitionBy("term"))
    daily = (
        matrix.masses.withColumn("is_new", is_new)
        .groupBy("day")
        .agg(
            F.sum("cf").alias("n_tokens"),
            count("*").alias("n_terms"),
            count_if("is_new").alias("n_new"),
        )
    )
    return (
        days.join(daily, "day", "left")
        .fillna(0)
        .withColumn("tokens_so_far", F.sum("n_tokens").over(_day_ordered_window()))
        .withColumn("terms_so_far", F.sum("n_new").over(_day_ordered_window()))
    )


def find_trending_terms(
    matrix: TermMatrix, k: int = 10, prior_days: int = DAYS_PER_WEEK
) -> DataFrame:
    """Return each day's top `k` terms by lift in document share over the previous `prior_days`."""

    def sum_prior_days(measure: str, *keys: str) -> Column:
        lookback_window = _day_ordered_window(*keys).rangeBetween(-prior_days, -1)
        return coalesce(F.sum(measure).over(lookback_window), lit(0))

    doc_counts = matrix.sizes.withColumn("prior_n", sum_prior_days("n_docs"))
    terms = _join_daily_stats(
        matrix.masses.withColumn("prior_df", sum_prior_days("df", "term")), doc_counts
    )
    lift = (col("df") / col("n_docs")) * (col("prior_n") + 1) / (col("prior_df") + 1)
    ranked = top_k_by_score(terms.withColumn("lift", lift), k, ["day"], "lift", "term")
    return ranked.select("day", "rank", "term", "df", "prior_df", "lift")


def _day_ordered_window(*keys: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(unix_date("day"))


def _join_daily_stats(df: DataFrame, daily_stats: DataFrame) -> DataFrame:
    """Broadcast-join daily statistics, which have one row per day regardless of corpus size."""
    return df.join(broadcast(daily_stats), "day")
