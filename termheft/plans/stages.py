"""Standalone pipeline stages, each of which reads and writes text files.

A location is a directory, a glob or a DataFrame of stored lines. A stage fails on an unparseable
number, or on a newline inside a field that it would write. If `lenient` is set, the stage continues
and writes those lines to `quarantine/<stage>/<relation>` instead.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from termheft.functions.text import DEFAULT_TOKENIZER, Tokenizer
from termheft.operators.ranking import keywords, most_frequent_terms
from termheft.operators.weighting import (
    apply_weights,
    join_totals,
    aggregate_term_stats,
    with_idf,
)
from termheft.plans.outputs import Outputs, stage
from termheft.plans.weigh import publish_counts
from termheft.session import run_concurrently
from termheft.sources.relations import (
    COUNTING_FOLDER,
    COUNTS,
    DEFAULT_TOP_N,
    IDF,
    KEYWORDS,
    TF,
    TFIDF,
    TOP,
    TOTALS,
    Relation,
)
from termheft.sources.scratch import materialize, scratch_block
from termheft.sources.tables import publish_table
from termheft.sources.tsv import (
    PARSE_ERRORS,
    Location,
    validate_lines,
    parse_lines,
    parse_weights,
    read_lines,
)

QUARANTINE = "quarantine"


def run_count_stage(
    docs: DataFrame,
    output_base: str,
    tokenizer: Tokenizer = DEFAULT_TOKENIZER,
    sizes: DataFrame | None = None,
) -> Outputs:
    """Compute term counts and the total count for each `(doc_id, text)` document."""
    outputs = Outputs(docs.sparkSession, output_base)
    with stage("count"), scratch_block(outputs.spark):
        publish_counts(docs.select("doc_id", "text"), outputs, tokenizer, sizes)
    return outputs


def tf_stage(
    spark: SparkSession, counts: Location, output_base: str, lenient: bool = False
) -> Outputs:
    """Compute term frequencies by dividing stored counts by stored totals.

    Both named outputs are read as a single input and distinguished by their number of fields.
    """
    outputs = Outputs(spark, output_base)
    with stage(TF.name), scratch_block(spark):
        lines = read_lines(spark, counts, COUNTS, TOTALS)
        tf_df = join_totals(
            *(
                parse_lines(lines, relation, lenient, TF)
                for relation in (COUNTS, TOTALS)
            )
        )
        _write_stage_outputs(
            outputs, TF, tf_df, {COUNTS: lines, TOTALS: lines}, lenient
        )
    return outputs


def idf_stage(
    spark: SparkSession,
    tf: Location,
    totals: Location,
    output_base: str,
    lenient: bool = False,
) -> Outputs:
    """Compute IDF weights from stored TF lines. N is the number of lines in the totals files."""
    outputs = Outputs(spark, output_base)
    with stage(IDF.name):
        n_docs = read_lines(spark, totals, TOTALS).count()
        lines = read_lines(spark, tf, TF)
        idf_df = with_idf(
            aggregate_term_stats(parse_lines(lines, TF, lenient, IDF)), n_docs
        )
        _write_stage_outputs(outputs, IDF, idf_df, {TF: lines}, lenient)
    return outputs


def tfidf_stage(
    spark: SparkSession,
    tf: Location,
    weights: Location,
    output_base: str,
    lenient: bool = False,
) -> Outputs:
    """Multiply stored term frequencies by stored weights. Terms without a weight are dropped."""
    outputs = Outputs(spark, output_base)
    with stage(TFIDF.name), scratch_block(spark):
        tf_lines = read_lines(spark, tf, TF)
        idf_lines = read_lines(spark, weights, IDF)
        idf_df = materialize(parse_weights(idf_lines, lenient), "weights")
        tfidf_df = apply_weights(parse_lines(tf_lines, TF, lenient, TFIDF), idf_df)
        _write_stage_outputs(
            outputs, TFIDF, tfidf_df, {TF: tf_lines, IDF: idf_lines}, lenient
        )
    return outputs


def top_terms_stage(
    spark: SparkSession,
    counts: Location,
    output_base: str,
    top_n: int = DEFAULT_TOP_N,
    lenient: bool = False,
) -> Outputs:
    """Rank each document's most frequent terms from stored counts."""
    outputs = Outputs(spark, output_base, top_n)
    with stage(TOP.name):
        lines = read_lines(spark, counts, COUNTS)
        top_terms_df = most_frequent_terms(
            parse_lines(lines, COUNTS, lenient, TOP), top_n
        )
        _write_stage_outputs(outputs, TOP, top_terms_df, {COUNTS: lines}, lenient)
    return outputs


def keywords_stage(
    spark: SparkSession,
    scores: Location,
    output_base: str,
    top_n: int = DEFAULT_TOP_N,
    lenient: bool = False,
) -> Outputs:
    """Rank each document's terms by their stored TF-IDF scores."""
    outputs = Outputs(spark, output_base, top_n)
    with stage(KEYWORDS.name):
        lines = read_lines(spark, scores, TFIDF)
        keywords_df = keywords(parse_lines(lines, TFIDF, lenient, KEYWORDS), top_n)
        _write_stage_outputs(outputs, KEYWORDS, keywords_df, {TFIDF: lines}, lenient)
    return outputs


def resume(
    spark: SparkSession,
    output_base: str,
    counts: Location | None = None,
    top_n: int = DEFAULT_TOP_N,
    lenient: bool = False,
) -> Outputs:
    """Resume a run from its stored counts, without reading the corpus or modifying the counts."""
    if counts is None:
        counts = f"{output_base}/{COUNTING_FOLDER}"
    outputs = Outputs(spark, output_base, top_n)
    with stage("input"):
        n_docs = read_lines(spark, counts, TOTALS).count()
    outputs.withdraw(TF, IDF, TFIDF, TOP)
    tf_df = tf_stage(spark, counts, output_base, lenient).read(TF)
    with stage(IDF.name):
        outputs.write(IDF, with_idf(aggregate_term_stats(tf_df), n_docs))
    with stage(TFIDF.name), scratch_block(spark):
        outputs.write(TFIDF, apply_weights(tf_df, outputs.read(IDF)))
    return top_terms_stage(spark, counts, output_base, top_n, lenient)


def quarantine_unreadable(
    lines: DataFrame,
    relation: Relation,
    base: str,
    job: str,
    target: Relation | None = None,
) -> DataFrame:
    """Quarantine and return the lines that would fail a strict run, with their source locations."""
    malformed_df = validate_lines(lines, relation, target).filter(
        col("reason").isin(*PARSE_ERRORS)
    )
    quarantine_dir = f"{base}/{QUARANTINE}/{job}"
    return publish_table(
        malformed_df.select(*lines.columns), quarantine_dir, relation.name
    )


def _write_stage_outputs(
    outputs: Outputs,
    target: Relation,
    df: DataFrame,
    inputs: Mapping[Relation, DataFrame],
    lenient: bool,
) -> None:
    write_tasks = [partial(outputs.write, target, df)]
    if lenient:
        write_tasks += [
            partial(
                quarantine_unreadable,
                lines,
                relation,
                outputs.base,
                target.name,
                target,
            )
            for relation, lines in inputs.items()
        ]
    run_concurrently(outputs.spark, *write_tasks)
