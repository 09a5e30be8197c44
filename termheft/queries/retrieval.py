"""Retrieval queries: vocabulary, inverted index, document vectors, search and similarity."""

from pyspark.sql import DataFrame, SparkSession

from termheft.operators import search, similarity
from termheft.plans import products
from termheft.queries import sql
from termheft.queries.inputs import build_corpus_matrix, output_base
from termheft.sources.tables import read_input


def vocabulary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vocabulary with a dense ID, statistics and cumulative coverage for each term."""
    return products.publish_dictionary(
        build_corpus_matrix(spark, data_dir), output_base(spark)
    )


VOCABULARY_TABLE_SQL = f"""
    SELECT term, row_number() OVER ranked - 1 AS term_id, cf, df, mass, idf,
        sum(cf) OVER ranked / sum(cf) OVER () AS coverage
    FROM (SELECT DISTINCT ON (term) * FROM ({sql.CELLS}))
    WINDOW ranked AS (ORDER BY cf DESC, term)"""


def inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each term's posting list of document IDs and counts, in sorted blocks of 1000."""
    return products.publish_index(
        build_corpus_matrix(spark, data_dir), output_base(spark)
    )


INVERTED_INDEX_SQL = f"""
    SELECT term, block, df, list(doc_id ORDER BY doc_id) AS doc_ids,
        list(f ORDER BY doc_id) AS counts
    FROM (
        SELECT *,
            ((row_number() OVER (PARTITION BY term ORDER BY doc_id) - 1) // 1000)::INT AS block
        FROM ({sql.CELLS}))
    GROUP BY ALL"""


def doc_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build L2-normalized sparse TF-IDF vectors over a pruned, indexed vocabulary."""
    return products.publish_vectors(
        build_corpus_matrix(spark, data_dir), output_base(spark)
    )


DOC_VECTORS_SQL = f"""
    SELECT doc_id, dense_rank() OVER (ORDER BY term) - 1 AS term_id,
        tfidf / sqrt(sum(tfidf * tfidf) OVER (PARTITION BY doc_id)) AS weight
    FROM ({sql.CELLS}) WHERE df BETWEEN 2 AND n_docs / 2"""


def _hits_sql(search_terms: str, score_expr: str = "tfidf") -> str:
    scores = f"""
        SELECT search_id, doc_id, sum({score_expr}) AS score
        FROM ({search_terms}) JOIN cells USING (term) GROUP BY ALL"""
    ranked = sql.top_k_sql(scores, 10, "search_id", "round(score, 9) DESC, doc_id")
    return f"SELECT search_id, rank, doc_id, score FROM ({ranked})"


def search_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents for each search, ranked by summed TF-IDF."""
    return search.by_tfidf(
        build_corpus_matrix(spark, data_dir), read_input(spark, data_dir, "searches")
    )


SEARCH_TFIDF_SQL = f"WITH cells AS ({sql.CELLS}) {_hits_sql(sql.SEARCH_TERMS)}"


def search_bm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents for each search, ranked by BM25."""
    return search.by_bm25(
        build_corpus_matrix(spark, data_dir), read_input(spark, data_dir, "searches")
    )


_BM25 = """
    ln(1 + (n_docs - df + 0.5) / (df + 0.5)) * 2.2 * f
    / (f + 1.2 * (0.25 + 0.75 * total / mean_total))"""
SEARCH_BM25_SQL = f"""
    WITH cells AS (SELECT *, sum(f) OVER () / n_docs AS mean_total FROM ({sql.CELLS}))
    {_hits_sql(sql.SEARCH_TERMS, _BM25)}"""


def search_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents for each search after two rounds of pseudo-relevance feedback."""
    searches = read_input(spark, data_dir, "searches")
    return search.search_with_feedback(build_corpus_matrix(spark, data_dir), searches)


def _expanded_terms_sql(search_terms: str) -> str:
    candidate_terms = f"""
        SELECT search_id, term, sum(tfidf) AS strength
        FROM ({_hits_sql(search_terms)}) JOIN cells USING (doc_id)
        ANTI JOIN ({search_terms}) USING (search_id, term) GROUP BY ALL"""
    expansion_terms = sql.top_k_sql(
        candidate_terms, 3, "search_id", "round(strength, 9) DESC, term"
    )
    return f"{search_terms} UNION ALL SELECT search_id, term FROM ({expansion_terms})"


SEARCH_FEEDBACK_SQL = f"""
    WITH cells AS ({sql.CELLS}),
    asked AS ({sql.SEARCH_TERMS}),
    wider AS ({_expanded_terms_sql("FROM asked")}),
    widest AS ({_expanded_terms_sql("FROM wider")})
    {_hits_sql("FROM widest")}"""


def related_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all document pairs whose TF-IDF vectors have a cosine similarity of at least 0.5."""
    return similarity.find_similar_pairs(build_corpus_matrix(spark, data_dir))


ALL_COSINES_SQL = f"""
    WITH vectors AS ({sql.VECTORS})
    SELECT a.doc_id AS doc_a, b.doc_id AS doc_b, sum(a.weight * b.weight) AS cosine
    FROM vectors AS a JOIN vectors AS b ON a.term = b.term AND a.doc_id < b.doc_id GROUP BY ALL"""
RELATED_DOCUMENTS_SQL = (
    f"SELECT * FROM ({ALL_COSINES_SQL}) WHERE round(cosine, 9) >= 0.5"
)


def approx_nearest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to five nearest neighbors per document; low-similarity neighbors may be missed."""
    return similarity.nearest_neighbors(build_corpus_matrix(spark, data_dir))
