from collections import Counter
from hashlib import sha256

import corpus_pipeline
from termheft.sources.scratch import materialize
from termheft.sources.tables import create_literal_df
from tests.llm.support import DOCUMENT_SCHEMA, generate_text, with_conflicting_columns
from tests.support import collect_sorted

CLEAN_DOCS = [
    (i, generate_text(i, 80, lang), lang, f"source{i % 3}", 0)
    for i, lang in enumerate(["aa", "bb", "cc", "aa"] * 15)
]


def test_each_stage_processes_previous_stage_output(spark):
    # This is a fake password, used only as test data.
    text_with_secret = f"{generate_text(99, 80)} password = hunter2hunter2"
    edge_case_docs = [
        (100, None, None, None, None),
        (101, "", "aa", "source0", 0),
        (102, "12 34", "aa", "source0", 5),
        (103, CLEAN_DOCS[0][1], None, "source1", 0),
        (104, CLEAN_DOCS[1][1] + " tail", "bb", "source2", 0),
        (105, text_with_secret, "aa", None, len(text_with_secret)),
        (None, generate_text(98, 80), "aa", None, None),
        CLEAN_DOCS[2],
    ]
    docs_df = with_conflicting_columns(
        create_literal_df(spark, CLEAN_DOCS + edge_case_docs, DOCUMENT_SCHEMA),
        "score",
        "size",
        "ids",
    )
    results = [docs_df]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], ""), name))
    _, filtered_df, deduplicated_df, redacted_df, mixed_df, encoded_df = results
    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])

    def count_ids(df) -> Counter:
        return Counter(row.doc_id for row in df.collect())

    assert count_ids(filtered_df) == Counter([*range(60), 2, 103, 104, 105, None])
    assert (
        count_ids(deduplicated_df)
        == count_ids(redacted_df)
        == Counter([*range(60), 105, None])
    )
    changed_rows = set(collect_sorted(redacted_df, "doc_id", "text")) - set(
        collect_sorted(deduplicated_df, "doc_id", "text")
    )
    assert changed_rows == {
        (105, text_with_secret.replace("hunter2hunter2", "[REDACTED]"))
    }
    assert redacted_df.filter("n_chars != length(text)").isEmpty()
    source_counts = Counter(row.source for row in mixed_df.collect())
    assert source_counts == {"source0": 35, "source1": 14, "source2": 7, None: 6}
    assert Counter(
        (row.doc_id, row.decoded_sha256) for row in encoded_df.collect()
    ) == Counter(
        (row.doc_id, sha256(row.text.encode()).hexdigest())
        for row in mixed_df.collect()
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    create_literal_df(spark, [], DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
