"""Command-line interface: `python -m termheft <job> ...`."""

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from termheft.functions.text import STOPWORDS, Tokenizer
from termheft.plans import exchange, stages
from termheft.plans.outputs import FORMATS, Outputs, StageFailed, stage
from termheft.plans.rescoring import score_corpus
from termheft.plans.weigh import report_unread, weigh_folder, weigh_table
from termheft.session import build_session
from termheft.sources.relations import DEFAULT_TOP_N
from termheft.sources.text_files import read_corpus, read_file_sizes


def build_parser() -> argparse.ArgumentParser:
    text_opts = argparse.ArgumentParser(add_help=False)
    text_opts.add_argument(
        "--keep-stopwords", action="store_true", help="count stopwords as terms"
    )
    text_opts.add_argument(
        "--min-length", type=int, default=1, help="drop tokens shorter than this"
    )
    read_opts = argparse.ArgumentParser(add_help=False)
    read_opts.add_argument(
        "--lenient",
        action="store_true",
        help="quarantine unreadable numbers instead of failing",
    )

    parser = argparse.ArgumentParser(
        prog="termheft", description="Weigh the terms of a corpus."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")

    def add_job(
        name: str, summary: str, parents: list, *inputs: str, top_n: bool = False
    ):
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        for path_arg in (*inputs, "output_base"):
            subparser.add_argument(path_arg)
        if top_n:
            subparser.add_argument("top_n", type=int, nargs="?", default=DEFAULT_TOP_N)
        return subparser

    folder_parser = add_job(
        "weigh-folder", "run all stages on text files", [text_opts], "input", top_n=True
    )
    folder_parser.add_argument("--format", choices=FORMATS, default="tsv")
    table_parser = add_job(
        "weigh-table",
        "run all stages on a Parquet table",
        [text_opts],
        "input",
        top_n=True,
    )
    table_parser.add_argument("--format", choices=FORMATS, default="parquet")
    table_parser.add_argument("--id-column", default="doc_id")
    table_parser.add_argument("--text-column", default="text")
    add_job("count", "count the terms of text files", [text_opts], "input")
    add_job("tf", "divide stored counts by stored totals", [read_opts], "counts")
    add_job("idf", "weigh the terms of stored frequencies", [read_opts], "tf", "totals")
    add_job(
        "tfidf",
        "multiply stored frequencies by stored weights",
        [read_opts],
        "tf",
        "weights",
    )
    add_job(
        "top",
        "rank each document's terms by stored count",
        [read_opts],
        "counts",
        top_n=True,
    )
    add_job(
        "keywords",
        "rank each document's terms by stored score",
        [read_opts],
        "scores",
        top_n=True,
    )
    add_job(
        "resume", "finish a run that stopped after counting", [read_opts], top_n=True
    )
    add_job(
        "score",
        "score text files with earlier weights",
        [text_opts, read_opts],
        "input",
        "weights",
    )
    add_job(
        "export", "write a finished run's typed tables as text", [], "run", top_n=True
    )
    return parser


def run(spark: SparkSession, job: str, **kwargs) -> Outputs:
    """Run one job with its parsed command-line arguments."""
    stored_input_jobs = {
        "tf": stages.tf_stage,
        "idf": stages.idf_stage,
        "tfidf": stages.tfidf_stage,
        "top": stages.top_terms_stage,
        "keywords": stages.keywords_stage,
        "resume": stages.resume,
        "export": exchange.export_run,
    }
    if job in stored_input_jobs:
        return stored_input_jobs[job](spark, **kwargs)

    input_path = kwargs.pop("input")
    stopwords = () if kwargs.pop("keep_stopwords") else STOPWORDS
    kwargs["tokenizer"] = Tokenizer(stopwords, kwargs.pop("min_length"))
    if job == "score":
        return score_corpus(spark, input_path, **kwargs)
    if job == "count":
        with stage("input"):
            docs = read_corpus(spark, input_path)
            file_sizes = read_file_sizes(spark, input_path)
        outputs = stages.run_count_stage(docs, sizes=file_sizes, **kwargs)
        report_unread(input_path, outputs)
        return outputs

    kwargs.update(output_format=kwargs.pop("format"), on_stage=_log_stage_start)
    if job == "weigh-folder":
        return weigh_folder(spark, input_path, **kwargs)
    with stage("input"):
        input_df = spark.read.parquet(input_path)
    return weigh_table(input_df, **kwargs)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI. Return 0 on success, or report the failed stage on stderr and return 1."""
    args = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        outputs = run(spark, **vars(args))
    except StageFailed as exc:
        print(exc, file=sys.stderr)
        return 1
    print(f"{args.job} is finished; the results are under {outputs.base}")
    return 0


def _log_stage_start(name: str) -> None:
    print(f"stage '{name}' begins", file=sys.stderr)
