"""Whole runs, single stages, imports and exports. Results are read back from what was written."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import left, length, lit, substring_index

from termheft.operators.joins import lookup_join
from termheft.operators.weighting import apply_weights
from termheft.plans import exchange, stages, weigh
from termheft.plans.outputs import StageFailed
from termheft.plans.rescoring import score_corpus
from termheft.queries import sql
from termheft.queries.inputs import (
    read_deduplicated_arrivals,
    unpack_corpus_files,
    corpus_lines,
    build_corpus_matrix,
    output_base,
)
from termheft.sources import tsv
from termheft.sources.relations import (
    COUNTS,
    IDF,
    KEYWORDS,
    RESCORED,
    RUN_RELATIONS,
    TF,
    TFIDF,
    TOP,
    TOTALS,
)
from termheft.sources.tables import read_input

_IS_STORABLE = r"regexp_full_match(doc_id, '[^\x00-\x20]([^\t\r\n]*[^\x00-\x20])?')"
_STORABLE_CELLS = sql.cells(f"{sql.LINES} WHERE {_IS_STORABLE}")
_POOLED_COUNTS = sql.stored_relation_sql(
    "count_lines", "tfraw|doctotal", "term", "doc_id", "f"
)
_POOLED_TOTALS = sql.stored_relation_sql(
    "count_lines", "tfraw|doctotal", "doc_id", "total"
)


def weigh_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job from folders of text files to six tab-separated outputs."""
    folders = unpack_corpus_files(spark, data_dir)
    return weigh.weigh_folder(spark, folders, output_base(spark)).read_combined()


def weigh_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job from a table of lines to six typed tables."""
    lines = read_input(spark, data_dir, "corpus_lines")
    return weigh.weigh_table(
        lines, output_base(spark), "doc_id", "line"
    ).read_combined()


WEIGH_TABLE_SQL = f"""
    WITH cells AS ({sql.CELLS}),
    ranks AS (SELECT doc_id, term, rank FROM ({sql.most_frequent_sql("FROM cells")}))
    SELECT doc_id, term, f, total, tf, idf, tfidf, rank
    FROM cells LEFT JOIN ranks USING (doc_id, term)"""


def rerun_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """A recovery drill: the size of each output after an old run, a stopped run and its restart."""
    base = output_base(spark)
    lines = corpus_lines(spark, data_dir)

    def stop_after_tf(stage: str) -> None:
        if stage == IDF.name:
            raise InterruptedError("stopped by the drill")

    older = weigh.weigh_table(
        read_deduplicated_arrivals(spark, data_dir), base, top_n=3
    )
    try:
        weigh.weigh_table(lines, base, on_stage=stop_after_tf)
    except StageFailed as failure:
        if failure.stage != IDF.name:
            raise
    restarted = weigh.weigh_table(lines, base)
    return restarted.row_counts(*RUN_RELATIONS).union(older.row_counts(TOP))


RERUN_AFTER_STOP_SQL = f"""
    WITH cells AS ({sql.CELLS})
    SELECT unnest(['tfraw', 'step2_tf', 'step4_tfidf']) AS output, count(*) AS n_rows FROM cells
    UNION ALL SELECT 'doctotal', count(DISTINCT doc_id) FROM cells
    UNION ALL SELECT 'step3_idf', count(DISTINCT term) FROM cells
    UNION ALL SELECT 'top5_freq', count(*) FROM ({sql.most_frequent_sql("FROM cells")})
    UNION ALL SELECT 'top3_freq', count(*) FROM ({sql.top_k_sql(sql.ARRIVAL_CELLS, 3, "doc_id", "f")})"""


def count_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counting stage alone: counts and totals as two named text outputs."""
    outputs = stages.run_count_stage(corpus_lines(spark, data_dir), output_base(spark))
    joined = lookup_join(outputs.read(COUNTS), outputs.read(TOTALS), ["doc_id"])
    return joined.select("term", "doc_id", "f", "total")


COUNT_STEP_SQL = f"SELECT term, doc_id, f, total FROM ({_STORABLE_CELLS})"


def stage_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both outputs of the counting stage as one input, each line routed by its field count."""
    lines = tsv.read_lines(
        spark, read_input(spark, data_dir, "count_lines"), COUNTS, TOTALS
    )
    counts, totals = (
        tsv.parse_lines(lines, kind, lenient=True) for kind in (COUNTS, TOTALS)
    )
    return counts.unionByName(totals, allowMissingColumns=True)


STAGE_UNION_SQL = f"""
    SELECT term, doc_id, f, NULL AS total FROM ({_POOLED_COUNTS})
    UNION ALL SELECT NULL, doc_id, NULL, total FROM ({_POOLED_TOTALS})"""


def tf_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tf stage alone: stored counts divided by stored totals."""
    counts = read_input(spark, data_dir, "count_lines")
    return stages.tf_stage(spark, counts, output_base(spark), lenient=True).read(TF)


TF_STEP_SQL = f"""
    SELECT term, doc_id, f / total AS tf
    FROM ({_POOLED_COUNTS})
    JOIN (SELECT doc_id, sum(total) AS total FROM ({_POOLED_TOTALS}) GROUP BY 1) USING (doc_id)
    WHERE total <> 0"""


def idf_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """The idf stage alone: weights from stored tf lines and the number of stored totals."""
    run = read_input(spark, data_dir, "tf_lines")
    return stages.idf_stage(spark, run, run, output_base(spark), lenient=True).read(IDF)


IDF_STEP_SQL = f"""
    WITH size AS (SELECT count(*) AS n_docs FROM tf_lines WHERE file_name LIKE 'doctotal%')
    SELECT term, ln((FROM size) / sum(tf)) AS idf FROM ({sql.STORED_TF})
    GROUP BY term HAVING sum(tf) > 0 AND (FROM size) > 0"""


def tfidf_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scoring stage alone: stored term frequencies times stored weights."""
    tf = read_input(spark, data_dir, "tf_lines")
    weights = read_input(spark, data_dir, "idf_lines")
    return stages.tfidf_stage(
        spark, tf, weights, output_base(spark), lenient=True
    ).read(TFIDF)


TFIDF_STEP_SQL = f"""
    SELECT doc_id, term, tf * saved_idf AS tfidf
    FROM ({sql.STORED_TF}) JOIN ({sql.SAVED_WEIGHTS}) USING (term)"""


def top_terms_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranking stage alone: each document's five most frequent terms from stored counts."""
    counts = read_input(spark, data_dir, "count_lines")
    return stages.top_terms_stage(spark, counts, output_base(spark), lenient=True).read(
        TOP
    )


TOP_TERMS_STEP_SQL = (
    f"SELECT doc_id, rank, term, f FROM ({sql.most_frequent_sql(sql.STORED_COUNTS)})"
)


def top_terms_from_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A keyword stage for a finished run: each document's five best terms by stored tfidf."""
    scores = read_input(spark, data_dir, "score_lines")
    return stages.keywords_stage(spark, scores, output_base(spark), lenient=True).read(
        KEYWORDS
    )


TOP_TERMS_FROM_SCORES_SQL = f"""
    SELECT doc_id, rank, term, tfidf FROM ({sql.keywords(sql.STORED_SCORES)})"""


def resume_from_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rest of a run that stopped after counting, from its stored counts alone."""
    counts = read_input(spark, data_dir, "count_lines")
    outputs = stages.resume(spark, output_base(spark), counts, lenient=True)
    scores = apply_weights(outputs.read(TF), outputs.read(IDF))
    return scores.select("doc_id", "term", "tf", "idf", "tfidf")


RESUME_FROM_COUNTS_SQL = f"""
    WITH size AS (SELECT count(*) AS n_docs FROM count_lines WHERE file_name LIKE 'doctotal%'),
    massed AS (SELECT *, sum(tf) OVER (PARTITION BY term) AS mass FROM ({TF_STEP_SQL}))
    SELECT doc_id, term, tf, ln((FROM size) / mass) AS idf, tf * ln((FROM size) / mass) AS tfidf
    FROM massed WHERE mass > 0 AND (FROM size) > 0"""


def score_with_earlier_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """A folder of files and a table of lines, each scored with an earlier run's weight files."""
    archive = read_input(spark, data_dir, "idf_lines")
    weights = tsv.restore_lines(archive, IDF, f"{output_base(spark)}/{IDF.folder}")
    corpora = {
        "folder": unpack_corpus_files(spark, data_dir),
        "table": corpus_lines(spark, data_dir),
    }
    scores = [
        score_corpus(spark, corpus, weights, output_base(spark), lenient=True)
        .read(RESCORED)
        .select(lit(source).alias("source"), "*")
        for source, corpus in corpora.items()
    ]
    return reduce(DataFrame.union, scores)


def export_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """A finished run's typed tables as flat text, read back through the patterns that tools use."""
    run = weigh.weigh_table(corpus_lines(spark, data_dir), output_base(spark))
    exported = exchange.export_run(spark, run.base, output_base(spark))
    number = substring_index("line", "\t", -1)
    fields = left("line", length("line") - length(number) - 1)
    lines = [
        exported.lines(relation).select(
            lit(exported.pattern(relation)).alias("pattern"), "line"
        )
        for relation in RUN_RELATIONS
    ]
    pooled = reduce(DataFrame.union, lines)
    return pooled.select(
        "pattern", fields.alias("fields"), number.cast("double").alias("value")
    )


EXPORT_RUN_SQL = f"""
    WITH everything AS MATERIALIZED ({sql.CELLS}), cells AS (FROM everything WHERE {_IS_STORABLE})
    SELECT pattern, array_to_string(fields, chr(9)) AS fields, value FROM (
        SELECT 'step1/tfraw-*' AS pattern, [term, doc_id] AS fields, f::DOUBLE AS value FROM cells
        UNION ALL SELECT DISTINCT 'step1/doctotal-*', [doc_id], total FROM cells
        UNION ALL SELECT 'step2_tf/part-*', [term, doc_id], tf FROM cells
        UNION ALL SELECT 'step3_idf/part-*', [term], min(idf) FROM everything GROUP BY term
        UNION ALL SELECT 'step4_tfidf/part-*', [doc_id, term], tfidf FROM cells
        UNION ALL SELECT 'top5_freq/part-*', [doc_id, rank::VARCHAR, term], f
        FROM ({sql.most_frequent_sql("FROM cells")}))"""


def corpus_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folders of plain and compressed text files as a table of lines."""
    return exchange.import_corpus(
        spark, unpack_corpus_files(spark, data_dir), output_base(spark)
    )


def stage_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored scores as a typed table."""
    scores = read_input(spark, data_dir, "score_lines")
    return exchange.import_relation(
        spark, scores, TFIDF, output_base(spark), lenient=True
    )


STAGE_SCAN_SQL = f"SELECT doc_id, term, tfidf FROM ({sql.STORED_SCORES})"


def tsv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of the exported top-terms report, as downstream tools read them."""
    report = build_corpus_matrix(spark, data_dir).top_terms()
    outputs = exchange.export_relation(report, TOP, output_base(spark))
    return spark.read.text(outputs.path(TOP)).toDF("line")


TSV_SINK_SQL = f"""
    SELECT concat_ws(chr(9), doc_id, rank, term, f) AS line
    FROM ({sql.most_frequent_sql(_STORABLE_CELLS)})"""


def malformed_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored line that cannot be used, with its place and the reason."""
    expected = {
        "count_lines": (COUNTS, TOTALS),
        "tf_lines": (TF, TOTALS),
        "score_lines": (TFIDF,),
        "idf_lines": (IDF,),
    }
    archives = {
        name: (read_input(spark, data_dir, name), held)
        for name, held in expected.items()
    }
    return exchange.validate_archives(spark, archives, output_base(spark))


MALFORMED_FILTER_SQL = f"""
    WITH lines AS (
        SELECT 'count_lines' AS source, * FROM count_lines
        UNION ALL SELECT 'tf_lines', * FROM tf_lines
        UNION ALL SELECT 'score_lines', * FROM score_lines
        UNION ALL SELECT 'idf_lines', * FROM idf_lines),
    expected (holder, prefix, n_fields, pattern) AS (VALUES
        ('count_lines', 'tfraw', 3, '{sql.INTEGER}'),
        ('count_lines', 'doctotal', 2, '{sql.INTEGER}'),
        ('tf_lines', 'doctotal', 2, '{sql.INTEGER}'),
        ('tf_lines', 'part-', 3, '{sql.DECIMAL}'),
        ('score_lines', 'part-', 3, '{sql.DECIMAL}'),
        ('idf_lines', 'part-', 2, '{sql.DECIMAL}'))
    SELECT source, file_name, byte_offset, line,
        CASE
            WHEN holder IS NULL THEN 'stray_file'
            WHEN fields = [''] THEN 'blank'
            WHEN len(fields) <> n_fields THEN 'field_count'
            WHEN NOT {sql.is_parsable_sql("pattern")} THEN 'number'
        END AS reason
    FROM ({sql.split_lines_sql("lines")})
    LEFT JOIN expected ON source = holder AND starts_with(file_name, prefix)
    WHERE reason IS NOT NULL"""
