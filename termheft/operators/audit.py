"""Data quality checks for a run's results and saved weights."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exists,
    lit,
    when,
)

from termheft.functions.scalars import prevent_inlining
from termheft.functions.text import DEFAULT_TOKENIZER, Tokenizer
from termheft.operators.counting import has_terms
from termheft.operators.joins import lookup_join
from termheft.operators.matrix import TermMatrix
from termheft.operators.ranking import global_top_k, most_frequent_terms
from termheft.operators.weighting import exact_sum
from termheft.sources.relations import DEFAULT_TOP_N, Relation


def check_tf_sums(frequencies: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Check whether each document's term frequencies sum to 1."""
    sums = frequencies.groupBy("doc_id").agg(
        count("*").alias("n_lines"), F.sum("tf").alias("tf_sum")
    )
    return sums.withColumn("ok", F.abs(col("tf_sum") - 1) <= tolerance)


def reconcile_totals(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Compare each document's summed counts with its stored total."""
    counted = col("counted")
    stored = col("stored")
    status = (
        when(stored.isNull(), "no_total")
        .when(counted.isNull(), "no_counts")
        .when(stored == 0, "zero_total")
        .when(stored != counted, "mismatch")
        .otherwise("ok")
    )
    return (
        counts.unionByName(totals, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(exact_sum("f").alias("counted"), exact_sum("total").alias("stored"))
        .withColumn("status", status)
        .withColumns(
            {"counted": counted.try_cast("long"), "stored": stored.try_cast("long")}
        )
    )


def find_empty_documents(
    docs: DataFrame, tokenizer: Tokenizer = DEFAULT_TOKENIZER
) -> DataFrame:
    """Return line and stopword counts for documents with no terms, which appear in no output."""
    stopwords = F.filter(
        "tokens", lambda token: token.isin(sorted(tokenizer.stopwords))
    )
    has_term = coalesce(exists("tokens", tokenizer.keeps), lit(False))
    return (
        docs.select(
            "doc_id", prevent_inlining(tokenizer.tokens("text")).alias("tokens")
        )
        .withColumn("has_term", has_term)
        .withColumn("n_stopwords", when(~col("has_term"), array_size(stopwords)))
        .groupBy("doc_id")
        .agg(
            bool_or("has_term").alias("has_term"),
            count("*").alias("n_lines"),
            coalesce(F.sum("n_stopwords"), lit(0)).alias("n_stopwords"),
        )
        .filter(~col("has_term"))
        .drop("has_term")
    )


def inspect_documents(
    docs: DataFrame, doc_ids: Collection, tokenizer: Tokenizer = DEFAULT_TOKENIZER
) -> DataFrame:
    """Return each term's count, total and tf in the given documents, for manual spot checks."""
    selected_docs = docs.filter(col("doc_id").isin(list(doc_ids)))
    cells = TermMatrix.from_lines(selected_docs, tokenizer, read_once=True).cells
    return cells.select("doc_id", "term", "f", "total", "tf")


def list_top_terms(
    docs: DataFrame,
    k: int = 15,
    top_n: int = DEFAULT_TOP_N,
    tokenizer: Tokenizer = DEFAULT_TOKENIZER,
) -> DataFrame:
    """Return the first `k` rows of the top-terms report, ordered by document and rank.

    Every non-empty document has at least one row in the report, so only the first `k` are counted.
    """
    first_doc_ids = (
        docs.filter(has_terms("text", tokenizer)).select("doc_id").distinct()
    )
    first_doc_ids = broadcast(first_doc_ids.orderBy("doc_id").limit(max(k, 0)))
    terms = tokenizer.explode(docs.join(first_doc_ids, "doc_id", "left_semi"))
    counts = terms.groupBy("doc_id", "term").agg(count("*").alias("f"))
    return global_top_k(most_frequent_terms(counts, top_n), k, ["doc_id", "rank"])


def preview(df: DataFrame, relation: Relation, k: int = 10) -> DataFrame:
    """Return a relation's first `k` records, sorted by its fields, in a schema all relations share."""
    key_cols = [
        col(name) if name in relation.fields else lit(None).cast("string").alias(name)
        for name in ("doc_id", "term")
    ]
    value = col(relation.columns[-1]).cast("double").alias("value")
    first_rows = global_top_k(df, k, relation.columns)
    return first_rows.select(
        lit(relation.name).alias("relation"), "position", *key_cols, value
    )


def compare_weights(saved: DataFrame, fresh: DataFrame) -> DataFrame:
    """Report each term's IDF drift from the `saved` weights to the `fresh` ones."""
    old, new = col("saved_idf"), col("fresh_idf")
    status = when(old.isNull(), "new").when(new.isNull(), "gone").otherwise("both")
    return (
        saved.select("term", col("idf").alias("saved_idf"))
        .join(fresh.select("term", col("idf").alias("fresh_idf")), "term", "full")
        .select("term", status.alias("status"), old, new, (new - old).alias("drift"))
    )


def weight_coverage(
    cells: DataFrame, weights: DataFrame, group_cols: Collection[str]
) -> DataFrame:
    """Report the out-of-vocabulary rate of each group of documents against saved weights."""
    unknown_count = when(col("idf").isNull(), col("f")).otherwise(0)
    return (
        lookup_join(cells, weights, ["term"], "left")
        .groupBy(*group_cols, "doc_id")
        .agg(F.sum("f").alias("total"), F.sum(unknown_count).alias("unknown"))
        .groupBy(*group_cols)
        .agg(
            count("*").alias("n_docs"),
            F.sum("total").alias("n_tokens"),
            F.sum("unknown").alias("n_unknown"),
            count_if(col("unknown") == col("total")).alias("n_unscored"),
        )
        .withColumn("unknown_share", col("n_unknown") / col("n_tokens"))
    )
