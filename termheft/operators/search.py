"""Keyword search. `queries` are rows of `(search_id, text)`, tokenized like the documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    count,
    explode,
    lit,
    log,
    size,
)

from termheft.functions.text import DEFAULT_TOKENIZER, Tokenizer
from termheft.operators.joins import lookup_join
from termheft.operators.matrix import TermMatrix
from termheft.operators.ranking import top_k_by_score
from termheft.operators.weighting import aggregate_term_stats, with_idf, with_tf
from termheft.session import run_concurrently
from termheft.sources.scratch import materialize

DEFAULT_TOP_K = 10


def tokenize_searches(
    queries: DataFrame, tokenizer: Tokenizer = DEFAULT_TOKENIZER
) -> DataFrame:
    """Return `(search_id, n_terms, term)` for each distinct term of each query."""
    tokenized = queries.select(
        "search_id", array_distinct(tokenizer.terms("text")).alias("terms")
    )
    with_term_count = tokenized.withColumn("n_terms", size("terms"))
    return with_term_count.select(
        "search_id", "n_terms", explode("terms").alias("term")
    )


def by_tfidf(
    matrix: TermMatrix,
    queries: DataFrame,
    k: int = DEFAULT_TOP_K,
    tokenizer: Tokenizer = DEFAULT_TOKENIZER,
) -> DataFrame:
    """Return each query's top `k` documents by the summed TF-IDF of its terms."""
    query_terms, n_docs = run_concurrently(
        matrix.spark,
        lambda: _with_term_statistics(matrix, queries, tokenizer),
        lambda: matrix.n_docs,
    )
    return _rank_by_tfidf(matrix, with_idf(query_terms, n_docs), k)


def by_bm25(
    matrix: TermMatrix,
    queries: DataFrame,
    k: int = DEFAULT_TOP_K,
    k1: float = 1.2,
    b: float = 0.75,
    tokenizer: Tokenizer = DEFAULT_TOKENIZER,
) -> DataFrame:
    """Return each query's top `k` documents by Okapi BM25, which does not favour very short ones."""
    query_terms, (n_docs, avg_doc_length) = run_concurrently(
        matrix.spark,
        lambda: _with_term_statistics(matrix, queries, tokenizer),
        lambda: matrix.totals.agg(count("*"), avg("total")).first(),
    )
    term_count, doc_freq = col("f"), col("df")
    idf = log(1 + (n_docs - doc_freq + 0.5) / (doc_freq + 0.5))
    length_norm = k1 * (1 - b + b * col("total") / lit(avg_doc_length))
    return _rank_documents(
        matrix, query_terms, idf * (k1 + 1) * term_count / (term_count + length_norm), k
    )


def search_with_feedback(
    matrix: TermMatrix,
    queries: DataFrame,
    k: int = DEFAULT_TOP_K,
    expansion_rounds: int = 2,
    terms_per_round: int = 3,
    tokenizer: Tokenizer = DEFAULT_TOKENIZER,
) -> DataFrame:
    """Search by TF-IDF with pseudo-relevance feedback.

    Each round expands every query with the highest-scoring new terms from its top `k` hits.
    """
    weights = matrix.weights.select("term", "idf")
    initial_terms = tokenize_searches(queries, tokenizer).join(weights, "term")
    query_terms = materialize(
        initial_terms.select("search_id", "term", "idf"), "search-terms"
    )
    for _ in range(expansion_rounds):
        hits = materialize(
            _rank_by_tfidf(matrix, query_terms, k).select("search_id", "doc_id"), "hits"
        )
        candidate_terms = (
            lookup_join(matrix.cells, hits, ["doc_id"])
            .groupBy("search_id", "term")
            .agg(F.sum("tf").alias("tf"))
            .join(query_terms, ["search_id", "term"], "left_anti")
            .join(weights, "term")
            .withColumn("strength", col("tf") * col("idf"))
        )
        expansion_terms = top_k_by_score(
            candidate_terms, terms_per_round, ["search_id"], "strength", "term"
        )
        query_terms = materialize(
            query_terms.unionByName(expansion_terms.select(*query_terms.columns)),
            "search-terms",
        )
    return _rank_by_tfidf(matrix, query_terms, k)


def weighted_search_terms(
    queries: DataFrame, weights: DataFrame, tokenizer: Tokenizer = DEFAULT_TOKENIZER
) -> DataFrame:
    """Return the `tokenize_searches` rows with each term's saved `idf`, or 0 if it has none."""
    query_terms = tokenize_searches(queries, tokenizer)
    return lookup_join(
        query_terms, weights.select("term", "idf"), ["term"], "left"
    ).fillna({"idf": 0.0})


def match_all_terms(cells: DataFrame, query_terms: DataFrame) -> DataFrame:
    """Return `(search_id, doc_id, score)` for documents with all of a query's weighted terms."""
    return (
        lookup_join(with_tf(cells), query_terms, ["term"])
        .groupBy("search_id", "doc_id", "n_terms")
        .agg(count("*").alias("n_found"), F.sum(col("tf") * col("idf")).alias("score"))
        .filter(col("n_found") == col("n_terms"))
        .select("search_id", "doc_id", "score")
    )


def _with_term_statistics(
    matrix: TermMatrix, queries: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Return the query terms with `df` and `mass`, without aggregating the full vocabulary."""
    query_terms = tokenize_searches(queries, tokenizer)
    postings = lookup_join(
        matrix.cells, query_terms.select("term"), ["term"], "left_semi"
    )
    matched_terms = query_terms.join(aggregate_term_stats(postings), "term")
    return materialize(
        matched_terms.select("search_id", "term", "df", "mass"), "search-terms"
    )


def _rank_by_tfidf(matrix: TermMatrix, query_terms: DataFrame, k: int) -> DataFrame:
    return _rank_documents(matrix, query_terms, col("tf") * col("idf"), k)


def _rank_documents(
    matrix: TermMatrix, query_terms: DataFrame, term_score: Column, k: int
) -> DataFrame:
    matches = lookup_join(matrix.cells, query_terms, ["term"])
    scored = matches.groupBy("search_id", "doc_id").agg(
        F.sum(term_score).alias("score")
    )
    ranked = top_k_by_score(scored, k, ["search_id"], "score", "doc_id")
    return ranked.select("search_id", "rank", "doc_id", "score")
