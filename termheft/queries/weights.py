"""Counts, weights, scores and top terms of a corpus, under each tokenizer option."""

from pyspark.sql import DataFrame, SparkSession

from termheft.functions.text import (
    UNFILTERED_TOKENIZER,
    DEFAULT_TOKENIZER,
    HashingTokenizer,
    PhraseTokenizer,
    Tokenizer,
)
from termheft.operators import counting, ranking, stopwords, vocabulary
from termheft.operators.matrix import TermMatrix
from termheft.operators.weighting import with_idf
from termheft.plans import products
from termheft.queries import sql
from termheft.queries.inputs import (
    read_deduplicated_arrivals,
    corpus_lines,
    build_corpus_matrix,
    output_base,
)
from termheft.sizing import repartition_small_input
from termheft.sources.tables import read_input

SCORE_COLUMNS = ("doc_id", "term", "tfidf")


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token occurrence, marking those that the stop list drops."""
    return counting.mark_tokens(corpus_lines(spark, data_dir))


TOKENIZE_SQL = f"""
    SELECT doc_id, term, {sql.IS_STOPWORD} AS is_stopword FROM ({sql.occurrences_sql(keep="true")})"""


def stopword_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token occurrence that survives the stop list."""
    return DEFAULT_TOKENIZER.explode(corpus_lines(spark, data_dir))


STOPWORD_FILTER_SQL = sql.occurrences_sql()


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each term occurs in each document, over all the document's lines."""
    return build_corpus_matrix(spark, data_dir, read_once=True).cells.select(
        "term", "doc_id", "f"
    )


TERM_COUNTS_SQL = f"SELECT term, doc_id, f FROM ({sql.CELLS})"


def doc_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of term occurrences in each document that has any."""
    return counting.count_totals(corpus_lines(spark, data_dir))


DOC_TOTALS_SQL = f"SELECT DISTINCT doc_id, total FROM ({sql.CELLS})"


def corpus_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """N, the number of documents that have a term."""
    return doc_totals(spark, data_dir).groupBy().count().toDF("n_docs")


CORPUS_SIZE_SQL = (
    f"SELECT count(DISTINCT doc_id) AS n_docs FROM ({sql.occurrences_sql()})"
)


def tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each term's share of its document."""
    return build_corpus_matrix(spark, data_dir, read_once=True).cells.select(
        "term", "doc_id", "tf"
    )


TF_SQL = f"SELECT term, doc_id, tf FROM ({sql.CELLS})"


def term_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each term's tf, summed over all documents."""
    return build_corpus_matrix(spark, data_dir, read_once=True).masses.select(
        "term", "mass"
    )


TERM_MASS_SQL = f"SELECT term, sum(tf) AS mass FROM ({sql.CELLS}) GROUP BY term"


def idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each term's default weight, ln(N / mass)."""
    matrix = build_corpus_matrix(spark, data_dir)
    return with_idf(matrix.masses, matrix.n_docs).select("term", "idf")


IDF_SQL = f"SELECT DISTINCT ON (term) term, idf FROM ({sql.CELLS})"


def idf_classical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each term's document frequency and classical weight, ln(N / df)."""
    matrix = build_corpus_matrix(spark, data_dir)
    return with_idf(matrix.masses, matrix.n_docs, "classical").select(
        "term", "df", "idf"
    )


IDF_CLASSICAL_SQL = (
    f"SELECT DISTINCT term, df, ln(n_docs / df) AS idf FROM ({sql.CELLS})"
)


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score of every term of every document, in a table of whole documents."""
    docs = repartition_small_input(read_input(spark, data_dir, "documents"))
    return TermMatrix.from_documents(docs).scores.select(*SCORE_COLUMNS)


TFIDF_SQL = f"SELECT doc_id, term, tfidf FROM ({sql.cells(sql.DOCUMENTS)})"


def tfidf_keep_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores with stopword removal switched off, which changes totals and N too."""
    return build_corpus_matrix(spark, data_dir, UNFILTERED_TOKENIZER).scores.select(
        *SCORE_COLUMNS
    )


TFIDF_KEEP_STOPWORDS_SQL = f"SELECT doc_id, term, tfidf FROM ({sql.cells(keep='true')})"


def tfidf_min_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores without one-character tokens, such as the remains of contractions."""
    return build_corpus_matrix(spark, data_dir, Tokenizer(min_length=2)).scores.select(
        *SCORE_COLUMNS
    )


TFIDF_MIN_LENGTH_SQL = f"""
    SELECT doc_id, term, tfidf FROM ({sql.cells(keep=sql.IS_TERM + " AND length(term) >= 2")})"""


def tfidf_custom_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores with the user's own stop list in place of the built-in one."""
    stop_list = read_input(spark, data_dir, "stop_words")
    matrix = stopwords.count_with_stop_list(corpus_lines(spark, data_dir), stop_list)
    return matrix.scores.select(*SCORE_COLUMNS)


TFIDF_CUSTOM_STOPWORDS_SQL = f"""
    WITH own AS (SELECT unnest({sql.tokenize_sql("word")}) FROM stop_words)
    SELECT doc_id, term, tfidf FROM ({sql.cells(keep="term NOT IN (FROM own)")})"""


def tfidf_hashed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores over a fixed number of hash buckets, so that the weight table cannot grow."""
    scores = build_corpus_matrix(spark, data_dir, HashingTokenizer()).scores
    return scores.select(*SCORE_COLUMNS).withColumnRenamed("term", "bucket")


def tfidf_per_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of many corpora in one run, each with its own N and weights."""
    return products.publish_corpora(
        corpus_lines(spark, data_dir, "corpus"), output_base(spark)
    )


TFIDF_PER_CORPUS_SQL = f"""
    SELECT corpus, doc_id, term, idf, tfidf FROM ({sql.cells(sql.CORPUS_LINES, per="corpus")})"""


def tfidf_saved_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the arrivals under weights that were fitted on the main corpus and saved."""
    base = output_base(spark)
    products.save_weights(build_corpus_matrix(spark, data_dir), base)
    return products.score_with_saved_weights(
        read_deduplicated_arrivals(spark, data_dir), base
    )


TFIDF_SAVED_IDF_SQL = f"""
    SELECT doc_id, term, tf * fitted.idf AS tfidf
    FROM ({sql.ARRIVAL_CELLS}) JOIN ({IDF_SQL}) AS fitted USING (term)"""


def top_terms_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most frequent terms of each conversation, whose turns are rows of a table."""
    turns = read_input(spark, data_dir, "conversations").withColumnRenamed(
        "conv_id", "doc_id"
    )
    return TermMatrix.from_lines(turns, read_once=True).top_terms()


TOP_TERMS_BY_COUNT_SQL = f"""
    SELECT doc_id, rank, term, f
    FROM ({sql.most_frequent_sql(sql.cells("SELECT conv_id AS doc_id, text FROM conversations"))})"""


def top_terms_by_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's five keywords."""
    return build_corpus_matrix(spark, data_dir).keywords()


TOP_TERMS_BY_TFIDF_SQL = f"SELECT doc_id, rank, term, tfidf FROM ({sql.KEYWORDS})"


def top_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's five key phrases, by the same weighting over pairs of adjacent words."""
    scores = build_corpus_matrix(spark, data_dir, PhraseTokenizer()).scores
    return ranking.keywords(scores, keep=["f"]).withColumnRenamed("term", "phrase")


TOP_PHRASES_SQL = f"""
    WITH lines AS (SELECT doc_id, {sql.tokenize_sql("line")} AS words FROM corpus_lines),
    adjacent AS (SELECT doc_id, unnest(words) AS head, unnest(words[2:]) AS tail FROM lines),
    phrases AS (
        SELECT doc_id, head || ' ' || tail AS term FROM adjacent
        WHERE head NOT IN {sql.STOPWORDS} AND tail NOT IN {sql.STOPWORDS})
    SELECT doc_id, rank, term AS phrase, f, tfidf
    FROM ({sql.keywords(sql.weigh("FROM phrases"))})"""


def top_docs_per_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents in which each term weighs most."""
    return vocabulary.get_top_documents_per_term(build_corpus_matrix(spark, data_dir))


TOP_DOCS_PER_TERM_SQL = f"""
    SELECT term, rank, doc_id, tfidf
    FROM ({sql.top_k_sql(sql.CELLS, 10, "term", "round(tfidf, 9) DESC, doc_id")})"""


def common_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 terms with the lowest weight, to confirm that common terms weigh least."""
    return vocabulary.get_lowest_idf_terms(build_corpus_matrix(spark, data_dir))


COMMON_TERMS_SQL = f"""
    WITH terms AS (SELECT DISTINCT ON (term) term, mass, idf FROM ({sql.CELLS}))
    SELECT rank, term, mass, idf
    FROM ({sql.top_k_sql("FROM terms", 20, "NULL", "round(idf, 9), term")})"""
