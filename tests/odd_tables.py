"""Small input tables covering edge cases. All data, including malformed lines, is synthetic."""

import gzip
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from termheft.sources.tables import INPUT_SCHEMAS, create_literal_df


def timestamp_at(hours: float) -> datetime:
    return datetime(2025, 3, 1, tzinfo=timezone.utc) + timedelta(hours=hours)


def generate_documents(
    n_docs: int, n_subjects: int = 3, length: int = 30, seed: int = 7
) -> list[tuple]:
    """Generate `(doc_id, text)` rows, where document `i` has subject `i % n_subjects`."""
    rng = random.Random(seed)

    def sample_word(subject: int) -> str:
        prefix = rng.choices(["common", f"s{subject}w", "rare"], [3, 5, 2])[0]
        return f"{prefix}{rng.randrange(2000 if prefix == 'rare' else 15)}"

    return [
        (f"doc{i:04d}", " ".join(sample_word(i % n_subjects) for _ in range(length)))
        for i in range(n_docs)
    ]


def make_stored_line_rows(files: dict[str, list[str | None]]) -> list[tuple]:
    return [
        (name, 100 * i, line)
        for name, lines in files.items()
        for i, line in enumerate(lines)
    ]


_LINES = [
    *[
        (doc_id, f"set{i % 2}", text)
        for i, (doc_id, text) in enumerate(generate_documents(24))
    ],
    *[
        ("journal", f"set{i % 2}", text)
        for i, (_, text) in enumerate(generate_documents(20, seed=8))
    ],
    *[(f"copy{i}", "007", "twin words twin s0w1") for i in range(8)],
    ("doubled", "007", "twin words twin s0w1 TWIN WORDS TWIN S0W1"),
    ("tab\tname", "a/b=c", "İstanbul Kelvin Café Straße 3.14 it's a_b"),
    (" leading", "", "x y z x y x"),
    ("", "", "common1 " + "long" * 800),
    ("Case", "set0", "s1w1 s1w2 s1w3"),
    ("case", "set0", "s1w1 s1w2 s1w3 s1w3"),
    ("\U0001f642", "set1", "s2w1"),
    ("Ａ", "set1", "s2w1"),
    ("stop", "silent", "The and OF it"),
    ("stop", "silent", None),
    ("blank", "silent", ""),
    ("foreign", "set0", "日本語"),
]
_ARRIVALS = [
    *[
        (
            doc_id,
            ["desk", "wire", None][i % 3],
            timestamp_at(13 * i - 2),
            timestamp_at(13 * i),
            text,
        )
        for i, (doc_id, text) in enumerate(generate_documents(20, seed=9))
    ],
    ("just in time", "unknown", timestamp_at(0), timestamp_at(24), "s0w1 punctual"),
    ("late", "desk", timestamp_at(0), timestamp_at(24.001), "s0w1 tardy"),
    ("undated", None, None, timestamp_at(30), "s1w1 never"),
    ("ahead", "wire", timestamp_at(900), timestamp_at(31), "s2w2 future"),
    ("unknown only", "post", timestamp_at(40), timestamp_at(41), "zzz yyy"),
    ("no text", "desk", timestamp_at(500), timestamp_at(500), None),
    ("after a gap", "desk", timestamp_at(700), timestamp_at(700), "s0w1 common1"),
    ("stopwords", "desk", timestamp_at(730), timestamp_at(730), "the the"),
]
_CHANGES = [
    (9, "doc0001", timestamp_at(5), timestamp_at(6), False, "newest s0w1"),
    (12, "doc0001", timestamp_at(1), timestamp_at(300), False, "older but late"),
    (3, "doc0002", timestamp_at(9), timestamp_at(10), True, "deleted with text"),
    (
        4,
        "doc0002",
        timestamp_at(8),
        timestamp_at(290),
        False,
        "late edit before the deletion",
    ),
    (5, "doc0003", timestamp_at(2), timestamp_at(3), True, None),
    (6, "doc0003", timestamp_at(200), timestamp_at(201), False, "back again s1w1"),
    (8, "doc0004", timestamp_at(7), timestamp_at(8), False, "tie winner"),
    (7, "doc0004", timestamp_at(7), timestamp_at(280), False, "tie loser"),
    (10, "journal", timestamp_at(7), timestamp_at(150), False, None),
    (11, "nobody", timestamp_at(7), timestamp_at(150), True, None),
    (13, "brand new", timestamp_at(7), timestamp_at(9), False, "short lived"),
    (14, "brand new", timestamp_at(250), timestamp_at(251), False, "the"),
    (15, "stop", timestamp_at(7), timestamp_at(150), False, "finally words"),
]

EDGE_CASE_TABLES = {
    "corpus_lines": [
        (doc_id, corpus, "box", offset, text)
        for offset, (doc_id, corpus, text) in [*enumerate(_LINES), (0, _LINES[0])]
    ],
    "corpus_files": [
        ("a/plain.txt", timestamp_at(0), b"The cat sat\non the mat\n"),
        ("b/plain.txt", timestamp_at(300), b"cat again\r\n\r\nold\rmac"),
        (
            "a/a b+c%20#,[1].txt",
            timestamp_at(1),
            b"\xef\xbb\xbfmarked ab\xffcd \xed\xa0\x80",
        ),
        ("b/zipped.txt.gz", timestamp_at(150), gzip.compress(b"packed cat\n")),
        ("b/ spaced.txt", timestamp_at(151), b"unstorable cat"),
        ("b/empty.txt", timestamp_at(2), b""),
        ("b/_hidden", timestamp_at(3), b"unseen"),
        ("b/_k=v", timestamp_at(3), b"unseen"),
        ("b/.hidden", timestamp_at(4), b"unseen"),
        ("b/k=v/nested.txt", timestamp_at(5), b"unseen"),
    ],
    "arrivals": _ARRIVALS + _ARRIVALS[::4] + _ARRIVALS[:1] * 12,
    "doc_changes": _CHANGES + _CHANGES[::3],
    "doc_topics": [
        *[(f"doc{i:04d}", f"subject{i % 3}") for i in range(20)],
        ("doc0000", "subject0"),
        ("doc0001", "subject2"),
        ("doc0002", None),
        ("doc0022", None),
        ("stop", "about nothing"),
        ("nobody", "about nobody"),
    ],
    "count_lines": make_stored_line_rows(
        {
            "tfraw-r-00000": [
                *[
                    "cat\td1\t2",
                    " dog\td1\t+6\t",
                    "cat\td1\t2",
                    "low\td1\t-1",
                    "zero\td1\t0",
                ],
                *[
                    "cat\tD1\t1",
                    "cat\td2\t1",
                    "cat\td3\t1",
                    "cat\tbig\t" + "9" * 18,
                    "d1\t5",
                ],
                *[
                    "",
                    None,
                    "e\td1\t3\t4",
                    "g\td1\tx",
                    "h\td1\t1.0",
                    "i\td1\t1234567890123456789",
                ],
                *["j d1 3", "k\td1\t٣", "m\t d1\t3", "n\t\t3", "null\t007\t007"],
            ],
            "doctotal-r-00000": [
                *[
                    "d1\t3",
                    "d2\t4",
                    "d2\t-4",
                    "orphan\t9",
                    "007\t7",
                    "stray\td1\t1",
                    "d4\tmany",
                ],
                *["big\t999999999999999999"] * 2,
                *[None, " "],
            ],
            "_tfraw.tmp": ["ghost\td1\t50"],
        }
    ),
    "tf_lines": make_stored_line_rows(
        {
            "part-r-00000": [
                *[
                    "s0w1\td1\t0.5",
                    "dog\td1\t.5",
                    "s0w1\td2\t1.0E-4",
                    "s0w1\td2\t1.0E-4",
                ],
                *[
                    "neg\td2\t-0.25",
                    "nil\td2\t0",
                    "twin\td3\t1.",
                    "bad\td3\tNaN",
                    "bad\td3\t1e999",
                ],
                *["bad\td3\t0x1p3", "bad\td3\t1d", "bad\td3\t 1", "torn\td3", None],
            ],
            "doctotal-r-00000": ["d1\t2", "d2\t5", None, "junk"],
            "_part.tmp": ["ghost\td1\t0.5"],
        }
    ),
    "score_lines": make_stored_line_rows(
        {
            "part-m-00000": [
                *[f"d{i % 5}\tt{i}\t{i / 40}" for i in range(40)],
                *["d0\tsmall\t9.0E-4", "d0\tb\t2.0000000001", "d0\ta\t2", "d0\ta\t2"],
                *[
                    "nan\tnull\t-1",
                    '"quoted"\tback\\slash\t1',
                    "d0\tbad\tInfinity",
                    "d0\t1",
                ],
            ]
        }
    ),
    "idf_lines": make_stored_line_rows(
        {
            "part-r-00001": [
                "s0w1\t3",
                "s0w1\t2.5",
                "s0w1\tbad",
                "dog\t0",
                "neg\t-1",
                "Twin\t1",
            ],
            "part-r-00000": [
                *[f"common{i}\t{i / 7}" for i in range(10)],
                "s0w1\t9",
                "a\tb\t1",
            ],
            "_part.tmp": ["s0w1\t100"],
        }
    ),
    "searches": list(
        enumerate(
            [
                "s0w1",
                "S0W1, s0w1",
                "twin words",
                "the of",
                "",
                None,
                "absent",
                "s0w1 tardy",
                "s0w1",
            ]
        )
    ),
    "stop_words": [
        ("COMMON1",),
        (" common2 twin\t",),
        (None,),
        ("",),
        ("common1",),
        ("of",),
    ],
    "documents": [
        (5, "same text"),
        (-1, None),
        (2, "same text"),
        (7, "the"),
        (9, "İ x X y"),
    ],
    "conversations": [
        (1, "ab"),
        *[(1, "cd ab")] * 2,
        (1, None),
        (2, "the"),
        (3, "g f e d c b"),
    ],
}

# The corpus has a single term, so all weights and vectors are zero.
UNIFORM_TABLES = {
    "corpus_lines": [(f"d{i}", "set", "box", 0, "x " * (i + 1)) for i in range(6)],
    "doc_topics": [(f"d{i}", "only") for i in range(6)],
    "searches": [(1, "x")],
}


def write_tables(
    spark: SparkSession, data_dir: Path, tables: dict[str, list[tuple]]
) -> Path:
    """Write every input table as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        table = create_literal_df(spark, tables.get(name, []), schema).toArrow()
        pq.write_table(table, data_dir / f"{name}.parquet")
    return data_dir
