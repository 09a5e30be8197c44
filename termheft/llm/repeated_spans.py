"""Exact substring deduplication across documents, using suffix arrays over partitioned fragments.

A single suffix array over the whole corpus cannot be distributed across a cluster. However, all
occurrences of a window lie in fragments with the same anchor (see `minimizers`), so fragments can
be partitioned by anchor into collections of bounded size, each indexed independently:

1. Rows are hash-partitioned into groups by row position, so that even heavily duplicated rows are
   spread evenly. Each group emits its anchor counts.
2. An anchor that occurs once cannot be part of a repeat. The rest are sent back to their groups.
3. Each group shuffles the fragments with those anchors to their collections.
4. Each collection sorts its suffixes column by column (see `collection_bwt`). Suffixes with a long
   enough common prefix start identical windows, which are marked in all but the earliest document.
5. Each group removes the marked bytes from its documents.

Hashes are only used to route fragments; windows are compared byte for byte. The text is shuffled
once, and the shuffle output is reused in steps 1, 3 and 5.
"""

from dataclasses import dataclass
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.group import GroupedData

from termheft.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    run_start_mask,
    mix64,
)
from termheft.llm.cluster import ship_library
from termheft.llm.collection_bwt import compute_window_ids
from termheft.llm.columns import sanitize_text
from termheft.llm.minimizers import FRAGMENT_DTYPE, MinimizerSplitter
from termheft.llm.parcels import PAYLOAD_SCHEMA, pack_records, unpack_records
from termheft.sizing import get_core_count
from termheft.sources.filesystem import SharedPath
from termheft.sources.scratch import new_scratch_path, materialize_if_needed

MIN_BYTES = 50
GROUP_BYTES = 1 << 22
HOT_ANCHOR_THRESHOLD = 1 << 14
ROW_BYTES = 32
GROUPS_PER_TASK = 4
STRINGS_PER_INDEX = 1 << 14
FRAGMENTS_PER_CHUNK = 1 << 13

ANCHOR_COUNT_DTYPE = np.dtype([("tag", "<u4"), ("count", "<u4"), ("group", "<u4")])
REPLY_DTYPE = np.dtype([("key", "<u8"), ("is_hot", "?")])
# Marked windows inherit the repeat status at offset `model`; `model == start` is a definite repeat.
MARK_DTYPE = np.dtype([("start", "<u4"), ("n_windows", "u1"), ("model", "<u4")])


def remove_repeated_spans(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    group_bytes: int = GROUP_BYTES,
    hot_anchor: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Return `(doc_id, n_bytes, spans, kept)` for each `(doc_id, text)` row, in UTF-8 bytes.

    A byte is removed if it lies in a substring of `min_bytes` that also occurs in a document with
    a smaller id. `spans` holds the maximal removed ranges (end-exclusive) and `kept` the remaining
    bytes; a span boundary may split a multibyte character. `group_bytes` and `hot_anchor` (the
    occurrence count at which an anchor's fragments are split further) only affect partitioning.

    A null text is treated as empty. Rows with the same id are not deduplicated against each other,
    and rows with a null id are excluded from matching and returned intact. Other columns are
    ignored, and empty input yields no rows.
    """
    spark = docs.sparkSession
    ship_library(spark)
    scratch_dir = SharedPath(spark, new_scratch_path(spark, "suffixes"))
    scratch_dir.make_folder()
    # Materialize so that row positions are deterministic across reads and task retries.
    docs = materialize_if_needed(
        docs.select(col("doc_id").cast("long"), "text"), "texts"
    )
    n_bytes, n_rows = docs.agg(F.sum(octet_length("text")), count("*")).first()
    n_groups = max(
        ((n_bytes or 0) + n_rows * ROW_BYTES) // group_bytes + 1,
        2 * get_core_count(spark),
    )
    stages = _DedupStages(
        MinimizerSplitter(min_bytes), n_groups, hot_anchor, scratch_dir.qualified()
    )

    def group_by_target(rows: DataFrame) -> GroupedData:
        n_tasks = max(n_groups // GROUPS_PER_TASK, get_core_count(spark))
        return rows.repartitionById(n_tasks, "target").groupBy("target")

    def group_docs() -> GroupedData:
        row_hash = xxhash64(monotonically_increasing_id())
        target = pmod(row_hash, lit(n_groups)).cast("int").alias("target")
        return group_by_target(
            docs.select(target, "doc_id", sanitize_text().alias("text"))
        )

    anchor_counts = group_docs().applyInArrow(
        lambda key, rows: stages.announce(key, rows), PAYLOAD_SCHEMA
    )
    repeated_anchors = group_by_target(anchor_counts).applyInArrow(
        lambda key, rows: stages.reply(key, rows), PAYLOAD_SCHEMA
    )
    fragments = (
        group_docs()
        .cogroup(group_by_target(repeated_anchors))
        .applyInArrow(
            lambda key, rows, payloads: stages.send(key, rows, payloads), PAYLOAD_SCHEMA
        )
    )
    marks = group_by_target(fragments).applyInArrow(
        lambda key, rows: stages.mark(key, rows), PAYLOAD_SCHEMA
    )
    schema = "doc_id long, n_bytes long, spans array<struct<start long, end long>>, kept binary"
    docs_with_marks = group_docs().cogroup(group_by_target(marks))
    return docs_with_marks.applyInArrow(
        lambda rows, payloads: _remove_marked_spans(rows, payloads, min_bytes), schema
    )


class _TextGroup:
    """A group's texts, concatenated into one buffer in a deterministic order."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.doc_ids = rows["doc_id"].combine_chunks()
        self.content, self.offsets = flatten_bytes(rows["text"].combine_chunks())

    def fragments(self, splitter: MinimizerSplitter) -> np.ndarray:
        """Return the fragments of the documents with a non-null id, which sort first."""
        offsets = self.offsets[: len(self.offsets) - self.doc_ids.null_count]
        return splitter.fragments(self.content[: offsets[-1]], offsets)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1


@dataclass(frozen=True)
class _DedupStages:
    """Executor-side stages. A hash's high 32 bits select its target; the low 32 are its `tag`."""

    cutter: MinimizerSplitter
    n_groups: int
    hot_anchor: int
    folder: str

    @property
    def string_type(self) -> np.dtype:
        """The dtype of a shuffled fragment: its origin, and its bytes (each plus one), zero-padded."""
        origin_fields = [
            ("doc_id", "<i8"),
            ("group", "<u4"),
            ("start", "<u4"),
            ("n_windows", "u1"),
        ]
        padded_width = 8 * ceil(self.cutter.longest / 8)
        return np.dtype(
            [("symbols", "u1", padded_width), ("tag", "<u4"), *origin_fields]
        )

    def announce(self, key: tuple, rows: pa.Table) -> pa.Table:
        anchors = _TextGroup(rows).fragments(self.cutter)["anchor"]
        keys, counts = np.unique(self._keys(anchors), return_counts=True)
        anchor_counts = np.empty(len(keys), ANCHOR_COUNT_DTYPE)
        anchor_counts["tag"], anchor_counts["count"], anchor_counts["group"] = (
            keys,
            counts,
            key[0].as_py(),
        )
        return pack_records(anchor_counts, keys >> 32)

    def reply(self, key: tuple, payloads: pa.Table) -> pa.Table:
        anchor_counts = unpack_records(payloads, ANCHOR_COUNT_DTYPE)
        _, anchor_ids = np.unique(anchor_counts["tag"], return_inverse=True)
        totals = np.bincount(anchor_ids, anchor_counts["count"])[anchor_ids]
        anchor_counts = anchor_counts[totals > 1]
        totals = totals[totals > 1]
        repeated_anchors = np.empty(len(totals), REPLY_DTYPE)
        repeated_anchors["key"] = anchor_counts["tag"] | np.uint64(key[0].as_py() << 32)
        repeated_anchors["is_hot"] = totals >= self.hot_anchor
        return pack_records(repeated_anchors, anchor_counts["group"])

    def send(self, key: tuple, rows: pa.Table, payloads: pa.Table) -> pa.Table:
        """Route the fragments with repeated anchors to their collections.

        Two measures limit skew from passages that occur in many documents. Identical fragments
        within a group are sent only once; the duplicates become local marks, addressed back to the
        group. Fragments with a hot anchor are split into single windows, which are partitioned by
        a hash of their full content.
        """
        group, group_id = _TextGroup(rows), key[0].as_py()
        repeated_anchors = unpack_records(payloads, REPLY_DTYPE)
        fragments = group.fragments(self.cutter)
        fragments = fragments[
            _is_in(self._keys(fragments["anchor"]), repeated_anchors["key"])
        ]
        distinct_indices, strings, _, local_marks = self._spell(
            group, group_id, fragments
        )
        fragments = fragments[distinct_indices]
        keys = self._keys(fragments["anchor"])
        is_hot = _is_in(keys, repeated_anchors["key"][repeated_anchors["is_hot"]])
        outputs = [local_marks, self._to_collections(strings[~is_hot], keys[~is_hot])]

        hot_fragments = fragments[is_hot]
        for start in range(0, len(hot_fragments), FRAGMENTS_PER_CHUNK):
            chunk = hot_fragments[start : start + FRAGMENTS_PER_CHUNK]
            windows = np.ones(chunk["n_windows"].sum(), FRAGMENT_DTYPE)
            windows["start"] = concat_ranges(chunk["start"], chunk["n_windows"])
            _, strings, hashes, local_marks = self._spell(group, group_id, windows)
            outputs += [local_marks, self._to_collections(strings, self._keys(hashes))]
        return pa.concat_tables(outputs)

    def mark(self, key: tuple, payloads: pa.Table) -> pa.Table:
        """Mark the repeated windows in a collection and route the marks to their groups.

        Identical strings are indexed once, for the earliest document; copies in later documents
        are marked in full. Strings can only match within a tag, so tags that cover a single
        document are skipped. Local marks, which have negative targets, are simply forwarded.
        """
        if key[0].as_py() < 0:
            return payloads.set_column(0, "target", pc.bit_wise_not(payloads["target"]))
        strings = unpack_records(payloads, self.string_type)
        strings = strings[
            np.lexsort((strings["doc_id"], _hash_strings(strings), strings["tag"]))
        ]
        is_first, _, is_in_later_doc = _find_duplicate_strings(strings)
        repeat_batches = [strings[is_in_later_doc]]

        strings = strings[~is_in_later_doc]
        is_first = is_first[~is_in_later_doc]
        tag_ids = np.cumsum(run_start_mask(strings["tag"])) - 1
        has_multiple_docs = (
            np.bincount(tag_ids, run_start_mask(tag_ids, strings["doc_id"]))[tag_ids]
            > 1
        )
        strings = strings[has_multiple_docs]
        is_first = is_first[has_multiple_docs]
        tag_starts = np.flatnonzero(run_start_mask(strings["tag"]))
        index_starts = tag_starts[run_start_mask(tag_starts // STRINGS_PER_INDEX)]
        for start, end in pairwise([*index_starts, len(strings)]):
            repeat_batches.append(
                self._repeated_parts(strings[start:end], is_first[start:end])
            )

        repeats = np.concatenate(repeat_batches)
        return pack_records(_build_marks(repeats, repeats["start"]), repeats["group"])

    def _repeated_parts(self, strings: np.ndarray, is_first: np.ndarray) -> np.ndarray:
        """Return the runs of windows in `strings` that also occur in a document with a smaller id."""
        width = self.cutter.width
        n_windows = strings["n_windows"].astype(np.int64)
        lengths = n_windows + width - 1
        window_ids = compute_window_ids(
            strings["symbols"][is_first], lengths[is_first], width, self.folder
        )
        window_ids = window_ids[
            concat_ranges(
                lengths_to_offsets(n_windows[is_first])[np.cumsum(is_first) - 1],
                n_windows,
            )
        ]
        string_ids = np.repeat(np.arange(len(strings)), n_windows)
        doc_ids = strings["doc_id"][string_ids]
        min_doc_ids = np.full(len(window_ids), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, window_ids, doc_ids)

        is_repeat = doc_ids > min_doc_ids[window_ids]
        starts = np.flatnonzero(run_start_mask(string_ids, is_repeat))
        starts, ends = np.stack([starts, np.append(starts[1:], len(window_ids))])[
            :, is_repeat[starts]
        ]
        runs = strings[string_ids[starts]]
        runs["start"] = (
            runs["start"] + starts - lengths_to_offsets(n_windows)[string_ids[starts]]
        )
        runs["n_windows"] = ends - starts
        return runs

    def _spell(
        self, group: _TextGroup, group_id: int, fragments: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Table]:
        """Return the distinct fragments' indices, strings and hashes, and marks for the duplicates."""
        strings = np.empty(len(fragments), self.string_type)
        padded_width = strings["symbols"].shape[1]
        strings["group"], strings["start"] = group_id, fragments["start"]
        strings["n_windows"] = fragments["n_windows"]
        strings["doc_id"] = group.doc_ids.drop_null().to_numpy()[
            group.rows_at(fragments["start"])
        ]
        symbols = sliding_window_view(
            np.pad(group.content + 1, (0, padded_width)), padded_width
        )
        lengths = fragments["n_windows"] + (self.cutter.width - 1)
        is_in_fragment = np.arange(padded_width, dtype=np.uint8) < lengths[:, None]
        strings["symbols"] = symbols[fragments["start"]] * is_in_fragment

        strings["tag"] = hashes = _hash_strings(strings)
        order = np.lexsort((strings["doc_id"], hashes))
        strings = strings[order]
        is_first, first_indices, is_in_later_doc = _find_duplicate_strings(strings)
        ref_starts = np.where(
            is_in_later_doc, strings["start"], strings["start"][first_indices]
        )
        local_marks = _build_marks(strings, ref_starts)[~is_first]
        payload = pack_records(local_marks, np.full(len(local_marks), ~group_id))
        return order[is_first], strings[is_first], hashes[order[is_first]], payload

    def _to_collections(self, strings: np.ndarray, keys: np.ndarray) -> pa.Table:
        strings["tag"] = keys
        return pack_records(strings, keys >> 32)

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 32) * self._n_collections >> 32 << 32 | hashes & 0xFFFFFFFF

    @property
    def _n_collections(self) -> int:
        return ceil(self.n_groups / 2)


def _is_in(keys: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(pa.array(keys), pa.array(value_set)).to_numpy(zero_copy_only=False)


def _as_uint64_columns(strings: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(strings["symbols"]).view(np.uint64).T


def _hash_strings(strings: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(strings), np.uint64)
    for column in _as_uint64_columns(strings):
        hashes = mix64(hashes + column)
    return hashes


def _find_duplicate_strings(
    strings: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find duplicates in sorted `strings`.

    For each string, return whether it is the first occurrence, the index of the first occurrence,
    and whether that occurrence has a smaller `doc_id`.
    """
    is_first = run_start_mask(strings["tag"], *_as_uint64_columns(strings))
    first_indices = np.flatnonzero(is_first)[np.cumsum(is_first) - 1]
    return is_first, first_indices, strings["doc_id"] > strings["doc_id"][first_indices]


def _build_marks(strings: np.ndarray, ref_starts: np.ndarray) -> np.ndarray:
    marks = np.empty(len(strings), MARK_DTYPE)
    marks["start"], marks["n_windows"] = strings["start"], strings["n_windows"]
    marks["model"] = ref_starts
    return marks


def _repeated_window_mask(marks: np.ndarray, n_bytes: int) -> np.ndarray:
    """Return a mask of the byte offsets at which a repeated window starts.

    A `model` reference may point to windows with references of their own, so these take two passes.
    """
    is_repeat = np.zeros(n_bytes, bool)
    is_definite = marks["model"] == marks["start"]
    for pass_marks in (marks[is_definite], marks[~is_definite], marks[~is_definite]):
        for chunk in np.array_split(
            pass_marks, len(pass_marks) // FRAGMENTS_PER_CHUNK + 1
        ):
            windows, ref_windows = (
                concat_ranges(chunk[name], chunk["n_windows"])
                for name in ("start", "model")
            )
            is_repeat[windows] |= is_repeat[ref_windows] | (ref_windows == windows)
    return is_repeat


def _remove_marked_spans(rows: pa.Table, payloads: pa.Table, width: int) -> pa.Table:
    group = _TextGroup(rows)
    is_repeat = _repeated_window_mask(
        unpack_records(payloads, MARK_DTYPE), len(group.content)
    )
    starts, stops = np.flatnonzero(np.diff(is_repeat, prepend=False)).reshape(-1, 2).T
    byte_ends = stops + width - 1
    row_ids = group.rows_at(starts)
    is_span_start = run_start_mask(row_ids) | (starts > np.roll(byte_ends, 1))
    starts = starts[is_span_start]
    ends = byte_ends[np.roll(is_span_start, -1)]
    row_ids = row_ids[is_span_start]

    segment_lengths = np.diff(
        [0, *np.stack([starts, ends], axis=1).ravel(), len(group.content)]
    )
    kept_bytes = group.content[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    span_offsets = lengths_to_offsets(
        np.bincount(row_ids, minlength=len(group.doc_ids))
    )
    n_bytes = np.diff(group.offsets)
    spans = pa.StructArray.from_arrays(
        [starts - group.offsets[row_ids], ends - group.offsets[row_ids]],
        ["start", "end"],
    )
    columns = {
        "doc_id": group.doc_ids,
        "n_bytes": n_bytes,
        "spans": to_list_array(spans, span_offsets),
        "kept": to_binary_array(
            kept_bytes,
            lengths_to_offsets(n_bytes - row_sums(ends - starts, span_offsets)),
        ),
    }
    return pa.table(columns)
