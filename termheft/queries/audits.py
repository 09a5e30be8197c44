"""Reports and data quality checks for stored runs, saved weights and corpora."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from termheft.functions.text import UNFILTERED_TOKENIZER, DEFAULT_TOKENIZER, Tokenizer
from termheft.operators import audit, profiling, ranking
from termheft.operators.counting import count_whole_documents
from termheft.queries import sql
from termheft.queries.inputs import (
    read_archived_relation,
    read_archived_weights,
    read_deduplicated_arrivals,
    corpus_lines,
    build_corpus_matrix,
)
from termheft.sources.relations import COUNTS, IDF, TF, TFIDF, TOTALS
from termheft.sources.tables import read_input


def tf_sum_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each document's stored term frequencies sum to 1."""
    return audit.check_tf_sums(read_archived_relation(spark, data_dir, "tf_lines", TF))


TF_SUM_CHECK_SQL = f"""
    SELECT doc_id, count(*) AS n_lines, sum(tf) AS tf_sum, abs(sum(tf) - 1) <= 1e-9 AS ok
    FROM ({sql.STORED_TF}) GROUP BY doc_id"""


def counts_totals_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored totals with counts to find documents that would be weighted incorrectly."""
    counts, totals = (
        read_archived_relation(spark, data_dir, "count_lines", relation)
        for relation in (COUNTS, TOTALS)
    )
    return audit.reconcile_totals(counts, totals)


COUNTS_TOTALS_AUDIT_SQL = f"""
    SELECT doc_id, counted, stored,
        CASE
            WHEN stored IS NULL THEN 'no_total'
            WHEN counted IS NULL THEN 'no_counts'
            WHEN stored = 0 THEN 'zero_total'
            WHEN stored <> counted THEN 'mismatch'
            ELSE 'ok'
        END AS status
    FROM (SELECT doc_id, sum(f)::BIGINT AS counted FROM ({sql.STORED_COUNTS}) GROUP BY 1)
    FULL JOIN (SELECT doc_id, sum(total)::BIGINT AS stored FROM ({sql.STORED_TOTALS}) GROUP BY 1)
    USING (doc_id)"""


def tfidf_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the first 30 stored scores, ordered by document and descending score."""
    return ranking.list_scores(
        read_archived_relation(spark, data_dir, "score_lines", TFIDF)
    )


_BY_DOCUMENT_AND_SCORE = "doc_id, round(tfidf, 9) DESC, term"
TFIDF_LISTING_SQL = f"""
    SELECT position, doc_id, term, tfidf
    FROM ({sql.top_k_sql(sql.STORED_SCORES, 30, "NULL", _BY_DOCUMENT_AND_SCORE, "position")})"""


def top_terms_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the first 15 rows of the top-terms report, ordered by document and rank."""
    return audit.list_top_terms(corpus_lines(spark, data_dir))


TOP_TERMS_LISTING_SQL = f"""
    SELECT position, doc_id, rank, term, f
    FROM ({sql.top_k_sql(sql.most_frequent_sql(sql.CELLS), 15, "NULL", "doc_id, rank", "position")})"""


def stage_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first ten records of each stored relation, in deterministic order."""
    tables = {
        COUNTS: "count_lines",
        TOTALS: "count_lines",
        TF: "tf_lines",
        IDF: "idf_lines",
        TFIDF: "score_lines",
    }
    previews = [
        audit.preview(
            read_archived_relation(spark, data_dir, table, relation), relation
        )
        for relation, table in tables.items()
    ]
    return reduce(DataFrame.union, previews)


STAGE_PREVIEW_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS relation, rank AS position, {columns}::DOUBLE AS value
    FROM ({sql.top_k_sql(source_sql, 10, "NULL", order_by)})"""
    for name, source_sql, columns, order_by in [
        ("counts", sql.STORED_COUNTS, "doc_id, term, f", "term, doc_id, f"),
        ("totals", sql.STORED_TOTALS, "doc_id, NULL, total", "doc_id, total"),
        ("tf", sql.STORED_TF, "doc_id, term, tf", "term, doc_id, tf"),
        ("idf", sql.STORED_IDF, "NULL, term, idf", "term, idf"),
        ("tfidf", sql.STORED_SCORES, "doc_id, term, tfidf", "doc_id, term, tfidf"),
    ]
)


def empty_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents with no terms after filtering, along with their line and stopword counts."""
    return audit.find_empty_documents(corpus_lines(spark, data_dir))


EMPTY_DOCS_SQL = f"""
    SELECT doc_id, count(*) AS n_lines,
        coalesce(sum(len({sql.tokenize_sql("line")})), 0)::BIGINT AS n_stopwords
    FROM corpus_lines ANTI JOIN ({sql.occurrences_sql()}) USING (doc_id) GROUP BY doc_id"""


def doc_spot_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, total and TF for the three lowest document IDs, for manual verification."""
    docs = read_input(spark, data_dir, "documents")
    sample_ids = [row.doc_id for row in docs.select("doc_id").orderBy("doc_id").take(3)]
    return audit.inspect_documents(docs, sample_ids)


DOC_SPOT_CHECK_SQL = f"""
    SELECT doc_id, term, f, total, tf
    FROM ({sql.cells(sql.DOCUMENTS + " ORDER BY doc_id LIMIT 3")})"""


def saved_idf_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the saved weights' out-of-vocabulary rate by day and feed, to decide when to refit."""
    feed = coalesce("feed", lit("unknown")).alias("feed")
    term_counts = count_whole_documents(
        read_deduplicated_arrivals(spark, data_dir, feed)
    )
    return audit.weight_coverage(
        term_counts, read_archived_weights(spark, data_dir), ["day", "feed"]
    )


SAVED_IDF_COVERAGE_SQL = f"""
    SELECT day, coalesce(feed, 'unknown') AS feed,
        count(DISTINCT doc_id) AS n_docs,
        sum(f)::BIGINT AS n_tokens,
        sum(if(saved_idf IS NULL, f, 0))::BIGINT AS n_unknown,
        count(DISTINCT doc_id)
            - count(DISTINCT doc_id) FILTER (saved_idf IS NOT NULL) AS n_unscored,
        n_unknown / n_tokens AS unknown_share
    FROM ({sql.ARRIVAL_CELLS}) LEFT JOIN ({sql.SAVED_WEIGHTS}) USING (term) GROUP BY 1, 2"""


def idf_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare saved weights with freshly fitted weights for each term."""
    fresh_weights = build_corpus_matrix(spark, data_dir).weights
    return audit.compare_weights(read_archived_weights(spark, data_dir), fresh_weights)


IDF_DRIFT_SQL = f"""
    SELECT term,
        if(saved_idf IS NULL, 'new', if(idf IS NULL, 'gone', 'both')) AS status,
        saved_idf, idf AS fresh_idf, idf - saved_idf AS drift
    FROM ({sql.SAVED_WEIGHTS})
    FULL JOIN (SELECT DISTINCT ON (term) term, idf FROM ({sql.CELLS})) USING (term)"""


def corpus_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact size statistics for each corpus and for the whole collection."""
    return profiling.profile_corpora(corpus_lines(spark, data_dir, "corpus"))


CORPUS_PROFILE_SQL = f"""
    WITH lines AS ({sql.CORPUS_LINES} UNION ALL SELECT '(all)', * FROM ({sql.LINES})),
    ids AS (
        SELECT coalesce(corpus, '(all)') AS corpus, count(DISTINCT doc_id) AS n_ids
        FROM corpus_lines GROUP BY ROLLUP (corpus_lines.corpus))
    SELECT corpus, n_ids, count(DISTINCT doc_id) AS n_docs, coalesce(sum(f), 0)::BIGINT AS n_tokens,
        count(DISTINCT term) AS n_terms, count(term) AS n_pairs,
        coalesce(max(total), 0) AS max_total
    FROM ids LEFT JOIN ({sql.cells("FROM lines", per="corpus")}) USING (corpus) GROUP BY 1, 2"""


def tokenizer_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each tokenizer option affects the corpus size and the top-term lists."""
    tokenizers = {
        "keep_stopwords": UNFILTERED_TOKENIZER,
        "default": DEFAULT_TOKENIZER,
        "min_length": Tokenizer(min_length=2),
    }
    return profiling.compare_tokenizers(
        corpus_lines(spark, data_dir), tokenizers, "default"
    )


TOKENIZER_SENSITIVITY_SQL = f"""
    WITH settings (setting) AS (VALUES ('keep_stopwords'), ('default'), ('min_length')),
    kept AS (
        SELECT * FROM ({sql.cells(keep="true")}) JOIN settings
        ON setting = 'keep_stopwords'
            OR ({sql.IS_TERM} AND (setting = 'default' OR length(term) > 1))),
    lists AS (
        SELECT setting, doc_id, list(term ORDER BY f DESC, term)[:5] AS top
        FROM kept GROUP BY 1, 2),
    usual AS (SELECT doc_id, top FROM lists WHERE setting = 'default')
    SELECT setting, count(DISTINCT doc_id) AS n_docs, coalesce(sum(f), 0)::BIGINT AS n_tokens,
        count(DISTINCT term) AS n_terms,
        (SELECT count(DISTINCT doc_id) FROM lists WHERE setting IN (settings.setting, 'default'))
        - (SELECT count(*) FROM lists JOIN usual USING (doc_id, top)
            WHERE setting = settings.setting) AS n_changed
    FROM settings LEFT JOIN kept USING (setting) GROUP BY settings.setting"""
