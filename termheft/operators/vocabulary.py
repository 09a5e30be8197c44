"""Term-level views of a corpus: its dictionary, most common terms and inverted index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    floor,
    sort_array,
    struct,
)

from termheft.functions.scalars import round_for_ranking
from termheft.operators.joins import lookup_join
from termheft.operators.matrix import TermMatrix
from termheft.operators.ranking import (
    top_k_by_score,
    global_top_k,
    with_global_row_number,
)
from termheft.operators.weighting import with_idf
from termheft.sources.scratch import materialize

BLOCK_SIZE = 1000


def dictionary(matrix: TermMatrix) -> DataFrame:
    """Return each term's statistics, `coverage` and a dense `term_id` by descending frequency.

    Coverage is the cumulative share of all occurrences, up to and including this term.
    """
    n_tokens = matrix.weights.agg(F.sum("cf")).scalar()
    numbered = with_global_row_number(matrix.weights, [desc("cf"), "term"], weight="cf")
    return numbered.select(
        "term",
        col("position").alias("term_id"),
        "cf",
        "df",
        "mass",
        "idf",
        (col("running") / n_tokens).alias("coverage"),
    )


def prune_vocabulary(matrix: TermMatrix, min_df: int, max_df_ratio: float) -> DataFrame:
    """Return `(term_id, term, idf)` for terms within the `df` bounds, numbered in term order."""
    filtered = matrix.weights.filter(
        col("df").between(min_df, col("n_docs") * max_df_ratio)
    )
    numbered = with_global_row_number(filtered.select("term", "idf"), ["term"])
    return numbered.select(col("position").alias("term_id"), "term", "idf")


def get_lowest_idf_terms(matrix: TermMatrix, k: int = 20) -> DataFrame:
    """Return the `k` terms with the lowest IDF, which should be the most common."""
    weights = with_idf(matrix.masses, matrix.n_docs).select("term", "mass", "idf")
    lowest_idf_terms = global_top_k(weights, k, [round_for_ranking("idf"), "term"])
    return lowest_idf_terms.withColumnRenamed("position", "rank")


def get_top_documents_per_term(matrix: TermMatrix, k: int = 10) -> DataFrame:
    """Return the top `k` documents by tfidf for each term."""
    ranked = top_k_by_score(matrix.scores, k, ["term"], "tfidf", "doc_id")
    return ranked.select("term", "rank", "doc_id", "tfidf")


def build_posting_blocks(cells: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Build each term's sorted posting list, with counts, split into blocks of `block_size`.

    Postings are numbered with a single range-partitioned sort, so the list of a very common term
    spans many tasks, and no task collects more than one block at a time.
    """
    postings = with_global_row_number(
        cells.select("term", "doc_id", "f"), ["term", "doc_id"]
    )
    term_offsets = postings.groupBy("term").agg(
        F.min("position").alias("start"), count("*").alias("df")
    )
    block = floor((col("position") - col("start")) / block_size).cast("int")
    return (
        lookup_join(
            postings, materialize(term_offsets, "posting-lists"), ["term"], uses="df"
        )
        .groupBy("term", block.alias("block"), "df")
        .agg(sort_array(collect_list(struct("doc_id", "f"))).alias("postings"))
        .withColumns({"doc_ids": col("postings.doc_id"), "counts": col("postings.f")})
        .drop("postings")
    )
