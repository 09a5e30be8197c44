"""Jobs that publish tables for downstream systems: weights, dictionary, index and vectors."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from termheft.functions.text import DEFAULT_TOKENIZER, Tokenizer
from termheft.operators import stopwords, timeline, vocabulary
from termheft.operators.blocks import choose_block_count
from termheft.operators.counting import count_whole_documents
from termheft.operators.matrix import TermMatrix
from termheft.operators.weighting import apply_weights, normalize_vectors, with_tf
from termheft.session import run_concurrently
from termheft.sources.scratch import materialize
from termheft.sources.tables import create_literal_df, publish_partitions, publish_table

WEIGHTS_TABLE = "weights"


def save_weights(matrix: TermMatrix, base: str) -> DataFrame:
    """Save a corpus's `(term, idf)` as the `weights` table, for scoring other corpora."""
    return publish_table(matrix.weights.select("term", "idf"), base, WEIGHTS_TABLE)


def load_weights(spark: SparkSession, base: str) -> DataFrame:
    """Load the `(term, idf)` table that `save_weights` wrote under `base`."""
    return spark.read.parquet(f"{base}/{WEIGHTS_TABLE}")


def score_with_saved_weights(
    docs: DataFrame, base: str, tokenizer: Tokenizer = DEFAULT_TOKENIZER
) -> DataFrame:
    """Score single-row documents. For multiline documents and files, use `plans.rescoring`.

    Out-of-vocabulary terms produce no rows but still count toward their document's total.
    """
    term_frequencies = with_tf(
        count_whole_documents(docs.select("doc_id", "text"), tokenizer)
    )
    scores = apply_weights(term_frequencies, load_weights(docs.sparkSession, base))
    return scores.select("doc_id", "term", "tfidf")


def publish_corpora(
    docs: DataFrame, base: str, tokenizer: Tokenizer = DEFAULT_TOKENIZER
) -> DataFrame:
    """Publish TF-IDF per `corpus` from `(corpus, doc_id, text)` lines and return the scores.

    `corpus_weights` and `corpus_scores` are partitioned by corpus. A run overwrites only the
    partitions of the corpora in its input, including those that no longer have any terms.
    """
    matrix = TermMatrix.from_lines(docs, tokenizer, per=["corpus"])
    scores = matrix.scores.select("corpus", "doc_id", "term", "idf", "tfidf")
    weights = matrix.weights.select("corpus", "term", "n_docs", "idf")
    input_corpora = docs.select("corpus").distinct()
    empty_partitions = materialize(
        input_corpora.subtract(weights.select("corpus").distinct()), "emptied"
    )
    return run_concurrently(
        matrix.spark,
        lambda: publish_partitions(scores, base, "corpus_scores", empty_partitions),
        lambda: publish_partitions(weights, base, "corpus_weights", empty_partitions),
    )[0]


def publish_daily_weights(
    docs: DataFrame,
    base: str,
    window_days: int = timeline.DAYS_PER_WEEK,
    days: Collection[date] | None = None,
    tokenizer: Tokenizer = DEFAULT_TOKENIZER,
) -> DataFrame:
    """Publish `daily_weights` over a sliding window of single-row `(doc_id, day, text)` documents.

    The table is partitioned by day. If `days` is given, only those partitions are computed and
    overwritten.
    """
    target_docs = docs
    target_days = docs.select("day").distinct()
    if days is not None:
        target_days = create_literal_df(docs.sparkSession, zip(days), "day date")
        target_docs = docs.filter(col("day").isin(list(days)))
        lookback_days = {
            day - timedelta(offset) for day in days for offset in range(window_days)
        }
        docs = docs.filter(col("day").isin(sorted(lookback_days)))
    matrix = TermMatrix.from_documents(docs, tokenizer, per=["day"])
    weights = timeline.compute_sliding_window_idf(
        matrix, target_docs.select("day").distinct(), window_days
    )
    weights = materialize(weights.hint("rebalance", "day"), "weights")
    empty_partitions = target_days.subtract(weights.select("day").distinct())
    return publish_partitions(weights, base, "daily_weights", empty_partitions)


def publish_dictionary(matrix: TermMatrix, base: str) -> DataFrame:
    """Publish each term's dense ID, statistics and coverage as the `dictionary` table."""
    return publish_table(vocabulary.dictionary(matrix), base, "dictionary")


def publish_index(
    matrix: TermMatrix, base: str, block_size: int = vocabulary.BLOCK_SIZE
) -> DataFrame:
    """Publish each term's sorted posting blocks as the `index` table."""
    return publish_table(
        vocabulary.build_posting_blocks(matrix.cells, block_size), base, "index"
    )


def publish_vectors(
    matrix: TermMatrix, base: str, min_df: int = 2, max_share: float = 0.5
) -> DataFrame:
    """Publish a pruned `vocabulary` and unit-length `vectors` over it, and return the vectors."""
    pruned_vocab = publish_table(
        vocabulary.prune_vocabulary(matrix, min_df, max_share), base, "vocabulary"
    )
    scores = apply_weights(matrix.cells, pruned_vocab).select(
        "doc_id", "term_id", "tfidf"
    )
    vectors = normalize_vectors(scores, choose_block_count(matrix.cells)).select(
        "doc_id", "term_id", "weight"
    )
    return publish_table(vectors, base, "vectors")


def publish_stop_list(matrix: TermMatrix, base: str) -> DataFrame:
    """Discover a corpus's stopwords and publish them as `stop_words` for `count_with_stop_list`."""
    stopwords_df = stopwords.discover_stopwords(matrix)
    publish_table(stopwords_df.select(col("term").alias("word")), base, "stop_words")
    return stopwords_df
