from pathlib import Path

import pytest

from termheft import Outputs, StageFailed, cli, score_corpus
from termheft.plans import stages
from termheft.sources.relations import TF, TOTALS
from termheft.sources.tables import create_literal_df
from termheft.sources.tsv import StaleOutputError, read_relation
from tests.support import (
    GOLDEN_LINES,
    GOLDEN_RESULT,
    assert_tables_equal,
    documents,
    collect_sorted,
    write_files,
)

RUN_FOLDERS = {"step1", "step2_tf", "step3_idf", "step4_tfidf", "top5_freq"}


@pytest.fixture
def corpus(tmp_path) -> str:
    files = {
        name: "\n".join(text for doc_id, text in GOLDEN_LINES if doc_id == name)
        for name, _ in GOLDEN_LINES
    }
    return write_files(tmp_path / "corpus", files)


@pytest.fixture
def base(tmp_path) -> Path:
    return tmp_path / "out"


def read_output_lines(folder: Path, pattern: str = "part-*") -> list[str]:
    return sorted(
        line for part in folder.glob(pattern) for line in part.read_text().splitlines()
    )


def fail_at_stage(name: str):
    def on_stage(stage: str) -> None:
        if stage == name:
            raise InterruptedError("stopped by the test")

    return on_stage


def test_stages_require_side_inputs(spark, base):
    tf_path = write_files(base / "tf", {"part-0": "t\td\t1.0"})
    with pytest.raises(StageFailed, match="no location is given for the stored totals"):
        stages.idf_stage(spark, tf_path, None, str(base))
    with pytest.raises(StageFailed, match="no location is given for the stored idf"):
        stages.tfidf_stage(spark, tf_path, "", str(base))


def test_malformed_number_fails_stage_or_is_quarantined(spark, tmp_path, base):
    # The count "many" is deliberately malformed.
    counts_path = write_files(
        tmp_path / "in", {"tfraw-0": "a\td\t1\nb\td\tmany", "doctotal-0": "d\t4"}
    )
    with pytest.raises(StageFailed, match="unreadable number"):
        stages.tf_stage(spark, counts_path, str(base))
    with pytest.raises(StaleOutputError):
        Outputs(spark, str(base)).read(TF)
    outputs = stages.tf_stage(spark, counts_path, str(base), lenient=True)
    assert collect_sorted(outputs.read(TF)) == [("a", "d", 0.25)]
    quarantined_df = spark.read.parquet(str(base / "quarantine" / "tf" / "counts"))
    assert collect_sorted(quarantined_df, "line") == [("b\td\tmany",)]


def test_running_stages_individually_matches_full_run(spark, corpus, base):
    for command in [
        ["count", corpus],
        ["tf", f"{base}/step1"],
        ["idf", f"{base}/step2_tf", f"{base}/step1"],
        ["tfidf", f"{base}/step2_tf", f"{base}/step3_idf"],
        ["top", f"{base}/step1"],
        ["keywords", f"{base}/step4_tfidf"],
    ]:
        assert cli.main([*command, str(base)]) == 0
    assert_tables_equal(Outputs(spark, str(base)).read_combined(), GOLDEN_RESULT)
    assert read_output_lines(base / "top5_tfidf")[0].startswith(
        "one.txt\t1\tmat\t0.62122"
    )


@pytest.mark.parametrize("weights", ["", "nowhere", "faulty"])
def test_scoring_requires_valid_weights(spark, corpus, tmp_path, base, weights):
    # The weight "heavy" is deliberately malformed.
    write_files(tmp_path, {"faulty/part-0": "cat\theavy"})
    with pytest.raises(StageFailed, match="stage 'input' failed"):
        score_corpus(spark, corpus, weights and str(tmp_path / weights), str(base))


@pytest.mark.parametrize("job", ["count", "score"])
def test_standalone_jobs_report_skipped_files(spark, tmp_path, base, job):
    # z.bz2 is deliberately not a valid bzip2 file.
    write_files(
        tmp_path, {"in/d": "cat", "in/z.bz2": "plain text", "idf/part-0": "cat\t2"}
    )
    if job == "count":
        assert cli.main([job, str(tmp_path / "in"), str(base)]) == 0
    else:
        score_corpus(spark, str(tmp_path / "in"), str(tmp_path / "idf"), str(base))
    assert collect_sorted(spark.read.parquet(str(base / "step1" / "unread_files"))) == [
        ("z.bz2", "no_lines")
    ]


def test_embedded_newline_fails_stage_or_is_quarantined(spark, base):
    # The term in the second record deliberately contains a newline.
    lines = [
        ("tfraw-0", "a\td\t1\n"),
        ("tfraw-0", "to\nrn\td\t1"),
        ("doctotal-0", "d\t4"),
    ]
    archive_df = create_literal_df(spark, lines, "file_name string, line string")
    with pytest.raises(StageFailed, match="line break within a field in tfraw-0"):
        stages.tf_stage(spark, archive_df, str(base))
    outputs = stages.tf_stage(spark, archive_df, str(base), lenient=True)
    assert collect_sorted(outputs.read(TF)) == [("a", "d", 0.25)]
    assert collect_sorted(
        spark.read.parquet(str(base / "quarantine" / "tf" / "counts"))
    ) == [lines[1]]


def test_cli_accepts_tokenizer_options_and_top_n(spark, corpus, base):
    options = ["--keep-stopwords", "--min-length", "3"]
    assert cli.main(["weigh-folder", corpus, str(base), "1", *options]) == 0
    assert "stop.txt\t1\tand\t1" in read_output_lines(base / "top1_freq")
    assert ("stop.txt", 2) in collect_sorted(Outputs(spark, str(base)).read(TOTALS))


def test_cli_reports_failed_stage(spark, base, capsys):
    assert cli.main(["tf", f"{base}/step1", str(base)]) == 1
    assert "stage 'tf' failed" in capsys.readouterr().err
    assert cli.main(["resume", str(base)]) == 1
    assert "stage 'input' failed" in capsys.readouterr().err
