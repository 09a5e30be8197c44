"""The streaming jobs, each fed a table in several micro-batches and read once it has caught up."""

from pyspark.sql import DataFrame, SparkSession

from termheft.queries import sql
from termheft.queries.inputs import read_archived_weights, corpus_lines, output_base
from termheft.sources.relations import DEFAULT_TOP_N
from termheft.sources.tables import read_input
from termheft.streaming import counts, scoring
from termheft.streaming.backfill import replay_files, replay_table
from termheft.streaming.runner import StreamJob


def tfidf_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scores of arriving documents against frozen weights."""
    job = scoring.ScoringJob(
        spark, output_base(spark), read_archived_weights(spark, data_dir)
    )
    return _replay_and_get_result(data_dir, "arrivals", job)


TFIDF_STREAM_SQL = f"""
    SELECT doc_id, term, tf * saved_idf AS tfidf
    FROM ({sql.ARRIVAL_CELLS}) JOIN ({sql.SAVED_WEIGHTS}) USING (term)"""


def stream_search_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A scored alert for each arriving document that holds all terms of a standing search."""
    searches = read_input(spark, data_dir, "searches")
    weights = read_archived_weights(spark, data_dir)
    job = scoring.SearchAlertsJob(spark, output_base(spark), searches, weights)
    return _replay_and_get_result(data_dir, "arrivals", job)


STREAM_SEARCH_ALERTS_SQL = f"""
    WITH wanted AS (SELECT *, count(*) OVER (PARTITION BY search_id) AS n FROM ({sql.SEARCH_TERMS}))
    SELECT search_id, doc_id, sum(tf * coalesce(saved_idf, 0)) AS score
    FROM wanted JOIN ({sql.ARRIVAL_CELLS}) USING (term) LEFT JOIN ({sql.SAVED_WEIGHTS}) USING (term)
    GROUP BY search_id, doc_id, n HAVING count(*) = n"""


def stream_unknown_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The terms that live scoring drops for lack of a saved weight."""
    job = scoring.UnknownTermsJob(
        spark, output_base(spark), read_archived_weights(spark, data_dir)
    )
    return _replay_and_get_result(data_dir, "arrivals", job)


STREAM_UNKNOWN_TERMS_SQL = f"""
    SELECT term, cf, df, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
    FROM ({sql.ARRIVAL_CELLS}) ANTI JOIN ({sql.SAVED_WEIGHTS}) USING (term) GROUP BY ALL"""


def stream_idf_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """A live weight table over all documents that have arrived."""
    return _replay_and_get_result(
        data_dir, "arrivals", scoring.WeightUpdateJob(spark, output_base(spark))
    )


STREAM_IDF_UPDATE_SQL = f"""
    SELECT DISTINCT ON (term) term, mass, n_docs, idf FROM ({sql.ARRIVAL_CELLS})"""


def stream_daily_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent terms per day of writing. Late documents go to a side table."""
    base = output_base(spark)
    rankings = counts.DailyTopTermsJob(spark, f"{base}/daily", top_n=10)
    return _replay_and_get_result(
        data_dir, "arrivals", rankings, counts.LateDocumentsJob(spark, f"{base}/late")
    )


STREAM_DAILY_TOP_TERMS_SQL = f"""
    WITH daily AS (
        SELECT {sql.day_sql("written_at")} AS day, term, sum(f)::BIGINT AS cf, count(*) AS df
        FROM ({sql.ARRIVAL_CELLS})
        WHERE epoch_us(arrived_at) - epoch_us(written_at) <= 24 * 3600 * 1000000::BIGINT
        GROUP BY 1, 2)
    SELECT day, rank, term, cf, df FROM ({sql.top_k_sql("FROM daily", 10, "day", "cf DESC, term")})"""


def stream_doc_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top terms under a stream of edits and deletions that come out of order."""
    return _replay_and_get_result(
        data_dir, "doc_changes", counts.CdcTopTermsJob(spark, output_base(spark))
    )


STREAM_DOC_CHANGES_SQL = f"""
    WITH surviving AS (SELECT doc_id, change_id, text FROM ({sql.LATEST_CHANGES}) WHERE NOT removed)
    SELECT doc_id, rank, term, f, change_id
    FROM ({sql.most_frequent_sql(sql.cells("FROM surviving"))})"""


def stream_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's five most frequent terms, kept current while its lines trickle in."""
    job = counts.TopTermsJob(spark, output_base(spark), DEFAULT_TOP_N)
    replay_table(corpus_lines(spark, data_dir), job)
    return job.result()


STREAM_TOP_TERMS_SQL = (
    f"SELECT doc_id, rank, term, f FROM ({sql.most_frequent_sql(sql.CELLS)})"
)


def stream_folder_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and totals, kept current while text files land in watched folders."""
    job = counts.TermCountsJob(spark, output_base(spark))
    replay_files(read_input(spark, data_dir, "corpus_files"), job)
    return job.result()


def _replay_and_get_result(
    data_dir: str, table: str, job: StreamJob, *side_jobs: StreamJob
) -> DataFrame:
    rows = read_input(job.spark, data_dir, table)
    replay_table(rows, job, *side_jobs, time_column="arrived_at")
    return job.result()
