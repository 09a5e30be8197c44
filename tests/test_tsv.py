"""Test TSV validation, import and export. The malformed lines are synthetic test data."""

import pytest
from pyspark.sql.functions import col, lit

from termheft.plans import exchange
from termheft.sources import tsv
from termheft.sources.relations import COUNTS, IDF, KEYWORDS, RUN_RELATIONS, TOTALS
from termheft.sources.tables import create_literal_df
from tests.support import collect_sorted, settings, write_files


def make_stored_lines_df(spark, *lines):
    records = [("tfraw-0", offset, line) for offset, line in enumerate(lines)]
    return create_literal_df(
        spark, records, "file_name string, byte_offset bigint, line string"
    )


def get_rejection_reasons(spark, relation, lines):
    validated_df = tsv.validate_lines(make_stored_lines_df(spark, *lines), relation)
    return {
        line: reason for line, reason in collect_sorted(validated_df, "line", "reason")
    }


def test_validates_count_lines(spark):
    expected = {
        "a\td\t1": None,
        "\x01 c\td\t-2\t\r": None,
        "a\t\t+007": None,
        None: "blank",
        " \t ": "blank",
        "d\t7": "field_count",
        "e\td\t3\t4": "field_count",
        "g\td\tx": "number",
        "g\td\t 1": "number",
        "g\td\t1.0": "number",
        "g\td\t1\x85": "number",
        "g\td\t" + "1" * 19: "number",
    }
    assert get_rejection_reasons(spark, COUNTS, expected) == expected


def test_decimals_must_be_well_formed_and_finite(spark):
    valid = ["1", "-.5", "+5.", "1.0E-4", "1e-999"]
    invalid = ["NaN", "Infinity", "1e999", "1d", ".", "1,5"]
    expected = {
        f"t\t{text}": None if text in valid else "number" for text in valid + invalid
    }
    assert get_rejection_reasons(spark, IDF, expected) == expected


def test_malformed_number_raises_unless_lenient(spark):
    lines_df = make_stored_lines_df(spark, " a\td\t1\t", "torn", "g\td\tx")
    assert collect_sorted(tsv.parse_lines(lines_df, COUNTS, lenient=True)) == [
        ("a", "d", 1)
    ]
    with pytest.raises(Exception, match="unreadable number in tfraw-0"):
        tsv.parse_lines(lines_df, COUNTS).count()


def test_is_storable_accepts_only_tsv_safe_ids(spark):
    valid = ["a b", '"q"', "back\\slash", "é\x85"]
    invalid = ["", " a", "a ", "a\tb", "a\rb", "a\n"]
    ids_df = create_literal_df(
        spark, [[doc_id] for doc_id in valid + invalid], "doc_id string"
    )
    assert collect_sorted(ids_df.filter(tsv.is_storable(col("doc_id")))) == [
        (doc_id,) for doc_id in sorted(valid)
    ]


@pytest.mark.parametrize("relation", [*RUN_RELATIONS, KEYWORDS], ids=lambda r: r.name)
def test_relation_round_trips_through_export_and_import(spark, tmp_path, relation):
    values = {
        "string": '"null", 007 \\ é',
        "int": 3,
        "bigint": 2**40,
        "double": 1 / 30000,
    }
    row = tuple(values[dtype] for dtype in relation.fields.values())
    schema = ", ".join(f"{name} {dtype}" for name, dtype in relation.fields.items())
    outputs = exchange.export_relation(
        create_literal_df(spark, [row], schema), relation, str(tmp_path)
    )
    imported_df = exchange.import_relation(
        spark, outputs.path(relation), relation, str(tmp_path)
    )
    assert (
        collect_sorted(imported_df) == collect_sorted(outputs.read(relation)) == [row]
    )


def test_export_writes_unquoted_lines_and_reports_invalid_ids(spark, tmp_path):
    totals_df = create_literal_df(
        spark, [('say "é"', 12), ("a\tb", 1)], "doc_id string, total bigint"
    )
    exchange.export_relation(totals_df, TOTALS, str(tmp_path))
    part_files = (tmp_path / "step1" / "doctotal").glob("part-*")
    assert (
        b"".join(part.read_bytes() for part in part_files) == 'say "é"\t12\n'.encode()
    )
    assert collect_sorted(spark.read.parquet(str(tmp_path / "set_aside"))) == [
        ("a\tb",)
    ]


def test_selects_files_by_folder_glob_name_or_prefix(spark, tmp_path):
    files = {"tfraw-0": "a\td\t1\n", "tfraw-1": "b\td\t2\n", "notes": "c\td\t3\n"}
    folder = write_files(tmp_path, files)
    expected = [("a", "d", 1), ("b", "d", 2)]
    assert collect_sorted(tsv.read_relation(spark, folder, COUNTS)) == expected
    assert (
        collect_sorted(tsv.read_relation(spark, f"{folder}/tfr*", COUNTS)) == expected
    )
    assert collect_sorted(tsv.read_relation(spark, f"{folder}/notes", COUNTS)) == [
        ("c", "d", 3)
    ]
    imported_df = exchange.import_relation(
        spark, folder, COUNTS, f"{folder}/out", prefix="no"
    )
    assert collect_sorted(imported_df) == [("c", "d", 3)]


def test_keeps_last_weight_per_term_across_files_and_splits(spark, tmp_path):
    descending_weights = "".join(f"t\t{value}\n" for value in range(2000, 0, -1))
    folder = write_files(
        tmp_path, {"part-0": "t\t9\nu\t4\n", "part-1": descending_weights}
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        weights = collect_sorted(tsv.parse_weights(tsv.read_lines(spark, folder, IDF)))
    assert weights == [("t", 1.0), ("u", 4.0)]


def test_each_archived_line_is_either_accepted_or_rejected(spark, tmp_path):
    lines_df = make_stored_lines_df(
        spark, "a\td\t1", "a\td\t1", None, "torn", "b\td\tx"
    )
    lines_df = lines_df.union(
        make_stored_lines_df(spark, "c\td\t1").withColumn("file_name", lit("_x.tmp"))
    )
    rejected_df = exchange.validate_archives(
        spark, {"old": (lines_df, [COUNTS])}, str(tmp_path)
    )
    assert collect_sorted(rejected_df, "reason") == [
        ("blank",),
        ("field_count",),
        ("number",),
        ("stray_file",),
    ]
    assert (
        collect_sorted(spark.read.parquet(str(tmp_path / "old" / "counts")))
        == [("a", "d", 1)] * 2
    )
