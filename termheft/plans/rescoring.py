"""Score a new corpus using the weights published by a previous run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from termheft.functions.text import DEFAULT_TOKENIZER, Tokenizer
from termheft.operators.counting import count_lines
from termheft.operators.weighting import apply_weights, with_tf
from termheft.plans.outputs import Outputs, stage
from termheft.plans.stages import quarantine_unreadable
from termheft.plans.weigh import report_unread
from termheft.sources import tsv
from termheft.sources.filesystem import SharedPath
from termheft.sources.relations import IDF, RESCORED
from termheft.sources.scratch import materialize, scratch_block
from termheft.sources.text_files import read_corpus, read_file_sizes


def score_corpus(
    spark: SparkSession,
    corpus: str | DataFrame,
    weights: str,
    output_base: str,
    tokenizer: Tokenizer = DEFAULT_TOKENIZER,
    lenient: bool = False,
) -> Outputs:
    """Write `(doc_id, term, tf, tfidf)` to the Parquet table `step4_tfidf`, without refitting.

    `corpus` is a directory or glob of text files, or a DataFrame of `(doc_id, text)` lines.
    `weights` is the path to a previous run's `step3_idf`, as TSV or Parquet, and is not modified.
    Terms without a weight produce no rows but still count toward their document's total. A
    malformed weight fails the job, or is written to `quarantine/score/idf` if `lenient` is set.
    Skipped files are listed in `step1/unread_files`.
    """
    outputs = Outputs(spark, output_base, format="parquet")
    with scratch_block(spark):
        with stage("input"):
            idf = _load_published_weights(spark, weights, output_base, lenient)
            if isinstance(corpus, str):
                lines, file_sizes = read_corpus(spark, corpus), read_file_sizes(
                    spark, corpus
                )
            else:
                lines, file_sizes = (
                    corpus.select("doc_id", "text").filter(isnotnull("doc_id")),
                    None,
                )
        with stage(RESCORED.name):
            term_counts = count_lines(lines, tokenizer, file_sizes, read_once=True)
            outputs.write(RESCORED, apply_weights(with_tf(term_counts), idf))
    if isinstance(corpus, str):
        report_unread(corpus, outputs)
    return outputs


def _load_published_weights(
    spark: SparkSession, location: str, output_base: str, lenient: bool
) -> DataFrame:
    if location and SharedPath(spark, f"{location}/*.parquet").has_matches():
        tsv.raise_if_stale(spark, location)
        return spark.read.parquet(location).select(*IDF.columns)
    lines = tsv.read_lines(spark, location, IDF)
    if lenient:
        quarantine_unreadable(lines, IDF, output_base, RESCORED.name)
    return materialize(tsv.parse_weights(lines, lenient), "weights")
