import random
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from termheft.llm.collection_bwt import NO_SUFFIX, iter_sorted_suffixes
from termheft.llm.minimizers import MinimizerSplitter
from termheft.llm.parcels import unpack_records
from termheft.llm.repeated_spans import _DedupStages, remove_repeated_spans
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted
from tests.support import settings as spark_settings


@settings(deadline=None)
@given(
    strings=st.lists(
        st.lists(st.sampled_from([1, 2, 255]), max_size=9), min_size=1, max_size=8
    ),
    block_rows=st.integers(1, 40),
)
def test_suffix_index_matches_naive_suffix_sort(tmp_path_factory, strings, block_rows):
    index_dir = tmp_path_factory.mktemp("index")
    min_length = 3
    matrix = np.array(
        [string + [0] * (9 - len(string)) for string in strings], np.uint8
    )
    lengths = np.array(list(map(len, strings)))
    blocks = iter_sorted_suffixes(
        matrix, lengths, min_length, f"file:{index_dir}", block_rows
    )
    bwt, lcp, suffix_ids = (np.concatenate(column).tolist() for column in zip(*blocks))

    positions = [
        (i, start)
        for i, string in enumerate(strings)
        for start in range(len(string) + 1)
    ]
    eligible_positions = [
        (i, start) for i, start in positions if len(strings[i]) - start >= min_length
    ]
    positions.sort(key=lambda pos: (strings[pos[0]][pos[1] :], pos[0]))
    suffixes = [tuple(strings[i][start:]) for i, start in positions]
    assert bwt == [strings[i][start - 1] if start else 0 for i, start in positions]
    assert lcp == [
        0,
        *(len(commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])),
    ]
    assert suffix_ids == [
        eligible_positions.index(pos) if pos in eligible_positions else NO_SUFFIX
        for pos in positions
    ]
    assert not list(index_dir.iterdir())


def generate_overlapping_texts(n_docs: int) -> list[str]:
    """Generate texts by joining substrings of one source, with lengths near the match threshold."""
    rng = random.Random(0)
    source = generate_text(0, 900, "bb")
    starts = [rng.sample(range(len(source)), rng.randrange(8)) for _ in range(n_docs)]
    return [
        "".join(source[start : start + rng.randint(20, 90)] for start in doc_starts)
        for doc_starts in starts
    ]


@pytest.mark.parametrize(
    "width, hot_anchor", [(50, 1 << 14), (50, 2), (9, 30), (200, 1 << 14)]
)
def test_removed_spans_match_brute_force(spark, width, hot_anchor):
    long_text = generate_text(1, 12_000)
    rng = random.Random(1)
    low_entropy_texts = ["".join(rng.choices("ab", [9, 1], k=300)) for _ in range(20)]
    corpus = [
        *EDGE_CASE_TEXTS * 2,
        *generate_overlapping_texts(200),
        long_text,
        long_text[777:],
        "x" * 49,
        *low_entropy_texts,
    ]
    docs = list(zip(rng.sample(range(-20, 1000), len(corpus)), corpus))
    result_df = remove_repeated_spans(
        make_texts_df(spark, docs), width, group_bytes=20_000, hot_anchor=hot_anchor
    )
    assert collect_sorted(result_df) == brute_force.without_repeats(docs, width)


def test_match_requires_full_window_in_one_earlier_document(spark):
    text = generate_text(1, 30)[:100]
    docs = [(1, text[:49]), (2, text[49:]), (3, text), (4, text[:50] + "|" + text[:49])]
    assert collect_sorted(
        remove_repeated_spans(make_texts_df(spark, docs)), "doc_id", "spans"
    ) == [
        (1, []),
        (2, []),
        (3, [(49, 100)]),
        (4, [(0, 50)]),
    ]


def test_handles_null_ids_duplicate_ids_and_conflicting_columns(spark):
    text = generate_text(1, 30)[:80]
    docs = [(None, text), (1, text), (1, text), (2, text), (2, text)]
    result_df = remove_repeated_spans(
        with_conflicting_columns(make_texts_df(spark, docs), "target", "parcel", "kept")
    )
    text_bytes = text.encode()
    assert collect_sorted(result_df, "doc_id", "kept") == [
        *[(1, text_bytes)] * 2,
        *[(2, b"")] * 2,
        (None, text_bytes),
    ]
    assert remove_repeated_spans(make_texts_df(spark, [])).isEmpty()


def test_heavily_duplicated_row_is_spread_across_partitions(spark):
    text = generate_text(1, 30)[:80]
    result_df = remove_repeated_spans(
        make_texts_df(spark, [(1, text), *[(2, text + "!")] * 2000])
    )
    assert collect_sorted(result_df, "doc_id", "kept") == [
        (1, text.encode()),
        *[(2, b"!")] * 2000,
    ]
    partition_sizes = [
        n for _, n in collect_sorted(result_df.groupBy(spark_partition_id()).count())
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_group_assignment_of_shuffled_rows_is_stable_without_exchange_reuse(spark):
    docs = list(enumerate(generate_overlapping_texts(200)))
    shuffled_df = (
        make_texts_df(spark, docs).repartition(5, "doc_id").repartition(3, "text")
    )
    with spark_settings(spark, {"spark.sql.exchange.reuse": "false"}):
        assert collect_sorted(
            remove_repeated_spans(shuffled_df)
        ) == brute_force.without_repeats(docs, 50)


def test_text_is_shuffled_once(spark, data_root):
    result_df = remove_repeated_spans(
        spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    )
    result_df.collect()
    assert (
        get_physical_plan(result_df).split("== Initial Plan ==")[0].count("FileScan")
        == 1
    )


def test_phrase_shared_by_all_documents_is_balanced_across_collections():
    stages = _DedupStages(MinimizerSplitter(50), n_groups=64, hot_anchor=50, folder="")
    key = (pa.scalar(0),)
    phrase = generate_text(0, 10)[:45]
    corpus = [
        generate_text(i, 3)[:12] + phrase + generate_text(-i, 3, "bb")[:12]
        for i in range(1, 3000)
    ]
    group = pa.table({"doc_id": range(len(corpus)), "text": corpus})
    occurrences = stages.announce(key, group)
    replies = [
        stages.reply((target,), occurrences.slice(i, 1))
        for i, target in enumerate(occurrences["target"])
    ]
    messages = stages.send(key, group, pa.concat_tables(replies)).filter(
        pc.field("target") >= 0
    )
    record_counts = [
        len(unpack_records(messages.slice(i, 1), stages.string_type))
        for i in range(len(messages))
    ]
    collection_sizes = np.bincount(messages["target"], record_counts)
    assert collection_sizes.max() < 1.5 * collection_sizes.mean()
