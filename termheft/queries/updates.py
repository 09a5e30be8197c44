"""Incremental and time-based IDF weights and term counts for a changing corpus."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from termheft.operators import keywords, timeline
from termheft.operators.changes import apply_changes
from termheft.plans import products
from termheft.plans.incremental import IncrementalTermStats, CountStore, WeightStore
from termheft.queries import sql
from termheft.queries.inputs import (
    read_deduplicated_arrivals,
    corpus_lines,
    build_corpus_matrix,
    build_daily_matrix,
    output_base,
)
from termheft.sources.tables import read_input
from termheft.streaming.backfill import assign_batch_number

BATCHES = 2

_CHANGED_CELLS = sql.cells(sql.CHANGED_LINES)
_DAILY = f"""
    cells AS ({sql.ARRIVAL_CELLS}),
    days AS (SELECT DISTINCT day AS today FROM ({sql.ARRIVALS}))"""


def idf_rolling_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return IDF weights after incrementally merging arrival batches into the corpus statistics."""
    term_stats = IncrementalTermStats(spark, output_base(spark))
    term_stats.add_lines("corpus", corpus_lines(spark, data_dir))
    for batch_name, arrivals in _split_into_batches(
        read_input(spark, data_dir, "arrivals")
    ):
        term_stats.add_documents(
            batch_name, arrivals.select("doc_id", "text").distinct()
        )
    return term_stats.weights().drop("df")


_CORPUS_AND_ARRIVALS = """
    SELECT 'old ' || doc_id AS doc_id, line AS text FROM corpus_lines
    UNION ALL SELECT DISTINCT 'new ' || doc_id, text FROM arrivals"""
IDF_ROLLING_UPDATE_SQL = f"""
    SELECT DISTINCT ON (term) term, mass, n_docs, idf FROM ({sql.cells(_CORPUS_AND_ARRIVALS)})"""


def counts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored term counts after merging all upserts and deletes in batches."""
    store = CountStore(spark, output_base(spark))
    _load_and_apply_changes(store, spark, data_dir)
    return store.counts()


COUNTS_UPSERT_SQL = f"SELECT doc_id, term, f FROM ({_CHANGED_CELLS})"


def idf_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored IDF weights after updates and deletes, retracting superseded versions."""
    store = WeightStore(spark, output_base(spark))
    _load_and_apply_changes(store, spark, data_dir)
    return store.weights()


IDF_AFTER_CHANGES_SQL = f"""
    SELECT DISTINCT ON (term) term, df, mass, n_docs, idf FROM ({_CHANGED_CELLS})"""


def keyword_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keywords a downstream index must add or drop after all updates and deletes."""
    before = build_corpus_matrix(spark, data_dir)
    after = apply_changes(before, read_input(spark, data_dir, "doc_changes"))
    return keywords.diff_keywords(before, after)


KEYWORD_CHANGES_SQL = f"""
    WITH earlier AS (SELECT doc_id, term FROM ({sql.KEYWORDS})),
    later AS (SELECT doc_id, term FROM ({sql.keywords(_CHANGED_CELLS)}))
    SELECT *, 'added' AS change FROM (FROM later EXCEPT FROM earlier)
    UNION ALL SELECT *, 'dropped' FROM (FROM earlier EXCEPT FROM later)"""


def idf_sliding_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily IDF weights over a seven-day sliding window, so that old terms expire."""
    return products.publish_daily_weights(
        read_deduplicated_arrivals(spark, data_dir), output_base(spark)
    )


IDF_SLIDING_WINDOW_SQL = f"""
    WITH {_DAILY},
    windows AS (
        SELECT today, term, tf, count(DISTINCT doc_id) OVER (PARTITION BY today) AS n_docs
        FROM days JOIN cells ON day BETWEEN today - 6 AND today)
    SELECT today AS day, term, n_docs, ln(n_docs / sum(tf)) AS idf FROM windows GROUP BY 1, 2, 3"""


def tfidf_as_of_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time TF-IDF scores for arrivals, as if IDF were refreshed nightly."""
    return timeline.compute_point_in_time_scores(build_daily_matrix(spark, data_dir))


TFIDF_AS_OF_ARRIVAL_SQL = f"""
    WITH {_DAILY},
    history AS (
        SELECT today, term, tf, count(DISTINCT doc_id) OVER (PARTITION BY today) AS n_docs
        FROM days JOIN cells ON day < today),
    nightly AS (
        SELECT today AS day, term, ln(n_docs / sum(tf)) AS weight
        FROM history GROUP BY today, term, n_docs)
    SELECT doc_id, term, day, tf * weight AS tfidf FROM cells JOIN nightly USING (day, term)"""


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily vocabulary growth, for sizing the IDF table."""
    days = read_deduplicated_arrivals(spark, data_dir).select("day").distinct()
    return timeline.compute_vocabulary_growth(build_daily_matrix(spark, data_dir), days)


VOCABULARY_GROWTH_SQL = f"""
    WITH {_DAILY}
    SELECT today AS day,
        coalesce(sum(f) FILTER (day = today), 0)::BIGINT AS n_tokens,
        count(DISTINCT term) FILTER (day = today) AS n_terms,
        count(DISTINCT term) - count(DISTINCT term) FILTER (day < today) AS n_new,
        coalesce(sum(f), 0)::BIGINT AS tokens_so_far,
        count(DISTINCT term) AS terms_so_far
    FROM days LEFT JOIN cells ON day <= today GROUP BY today"""


def trending_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top 10 terms by document frequency lift over the previous seven days."""
    return timeline.find_trending_terms(build_daily_matrix(spark, data_dir))


TRENDING_TERMS_SQL = f"""
    WITH {_DAILY},
    recent AS (SELECT * FROM days JOIN cells ON day BETWEEN today - 7 AND today),
    sizes AS (
        SELECT today, count(DISTINCT doc_id) FILTER (day = today) AS n,
            count(DISTINCT doc_id) FILTER (day < today) AS prior_n
        FROM recent GROUP BY 1),
    terms AS (
        SELECT today, term, count(*) FILTER (day = today) AS df,
            count(*) FILTER (day < today) AS prior_df
        FROM recent GROUP BY 1, 2),
    lifts AS (
        SELECT *, (df / n) * (prior_n + 1) / (prior_df + 1) AS lift
        FROM terms JOIN sizes USING (today) WHERE df > 0)
    SELECT today AS day, rank, term, df, prior_df, lift
    FROM ({sql.top_k_sql("FROM lifts", 10, "today", "round(lift, 9) DESC, term")})"""


def _split_into_batches(rows: DataFrame) -> Iterator[tuple[str, DataFrame]]:
    """Split rows into named batches by `arrived_at`, so duplicates land in the same batch."""
    batch_col = assign_batch_number(rows, "arrived_at", BATCHES)
    return (
        (f"batch {batch_id}", rows.filter(batch_col == batch_id))
        for batch_id in range(BATCHES)
    )


def _load_and_apply_changes(
    store: CountStore, spark: SparkSession, data_dir: str
) -> None:
    store.load(corpus_lines(spark, data_dir))
    for batch_name, changes in _split_into_batches(
        read_input(spark, data_dir, "doc_changes")
    ):
        store.apply(batch_name, changes)
