"""Read and write token id files, compressed with one Huffman code built from corpus-wide counts.

A directory contains `codebook.bin`, which stores a one-byte code length per id; the shard files,
whose names sort in document order; and the Parquet table `manifest`, which is written last and
records each shard's size, checksum and global offset. The shard layout is, all little-endian:

    magic        8 bytes
    header       3 x int64    document count, id count, ids per block
    doc_ids      int64 per document
    lengths      int64 per document: number of token ids
    checkpoints  uint64 per block: starting bit offset
    has_id       one byte per document: 0 if its doc_id is null
    stream       uint32 words
"""

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    substring,
    xxhash64,
)

from termheft.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
)
from termheft.llm.batches import rebatch_by_size, iter_slices
from termheft.llm.cluster import read_file_bytes, ship_library, write_file_atomic
from termheft.llm.huffman import CanonicalCode, compute_code_lengths
from termheft.llm.prefix_scan import with_prefix_sums
from termheft.llm.token_ids import id_type
from termheft.sizing import get_core_count
from termheft.sources.filesystem import SharedPath
from termheft.sources.scratch import materialize, scratch_block, new_scratch_path

MAGIC = b"THUFF\x00\x00\x01"
CODEBOOK, MANIFEST = "codebook.bin", "manifest"
MAX_CODE_LENGTH = 18
BLOCK_IDS = 256
SHARD_IDS = 1 << 21
SHARDS_PER_TASK = 8


class Shard(NamedTuple):
    """The sections of one shard file."""

    block_ids: int
    doc_ids: np.ndarray
    lengths: np.ndarray
    checkpoints: np.ndarray
    has_id: np.ndarray
    words: np.ndarray

    @classmethod
    def from_bytes(cls, content: bytes) -> "Shard":
        if not content.startswith(MAGIC):
            raise ValueError("this is no shard of token ids")
        n_docs, n_ids, block_ids = np.frombuffer(content, "<i8", 3, len(MAGIC)).tolist()
        n_blocks = -(-n_ids // block_ids)
        layout = (
            ("<i8", n_docs),
            ("<i8", n_docs),
            ("<u8", n_blocks),
            ("?", n_docs),
            ("<u4", -1),
        )
        sections, offset = [], len(MAGIC) + 24
        for dtype, count in layout:
            sections.append(np.frombuffer(content, dtype, count, offset))
            offset += sections[-1].nbytes
        return cls(block_ids, *sections)

    def to_bytes(self) -> bytes:
        header = np.array(
            [len(self.doc_ids), self.lengths.sum(), self.block_ids], "<i8"
        )
        return b"".join(
            [MAGIC, *(section.tobytes() for section in (header, *self[1:]))]
        )

    def ids(self, code: CanonicalCode, start: int, end: int) -> np.ndarray:
        """Return the ids in the range `[start, end)`, decoding only the blocks that contain them."""
        first_block, n_skipped = divmod(start, self.block_ids)
        checkpoints = self.checkpoints[first_block : -(-end // self.block_ids)]
        return code.decode(self.words, checkpoints, self.block_ids).ravel()[n_skipped:][
            : end - start
        ]


def write_token_files(
    tokens: DataFrame,
    folder: str,
    vocabulary_size: int,
    max_code_length: int = MAX_CODE_LENGTH,
    block_ids: int = BLOCK_IDS,
    shard_ids: int = SHARD_IDS,
) -> None:
    """Write `(doc_id, packed_ids)` rows to a new `folder` on shared storage, sorted by `doc_id`.

    The input is evaluated once. Every row is written as a document: null `doc_id`s sort last, and
    ties are broken by the first 32 bytes of `packed_ids`, then by a hash of the full value. Null
    `packed_ids` are treated as empty, other columns are ignored, and an empty input produces no
    shards. Each shard contains whole documents and about `shard_ids` token ids.
    """
    spark = tokens.sparkSession
    target = SharedPath(spark, folder)
    if target.exists():
        raise FileExistsError(folder)
    folder, dtype = target.qualified(), id_type(vocabulary_size)
    ship_library(spark)

    with scratch_block(spark):
        packed = coalesce("packed_ids", lit(b"")).alias("packed_ids")
        rows = tokens.select(col("doc_id").cast("long"), packed)
        path = new_scratch_path(spark, "ids")
        rows.write.option("parquet.enable.dictionary", "false").parquet(
            path, compression="zstd"
        )
        staged_df = spark.read.schema(rows.schema).parquet(path)
        code_lengths = compute_code_lengths(
            _count_ids(staged_df, vocabulary_size), max_code_length
        )
        SharedPath(spark, f"{folder}/{CODEBOOK}").write_bytes(code_lengths.tobytes())

        def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            code = CanonicalCode(code_lengths)
            shard_bytes = shard_ids * dtype.itemsize
            for shard_index, docs in enumerate(
                rebatch_by_size(batches, "packed_ids", shard_bytes)
            ):
                shard = _encode_shard(docs, dtype, code, block_ids)
                name = f"shard-{TaskContext.get().partitionId():07d}-{shard_index:06d}.huff"
                write_file_atomic(f"{folder}/{name}", content := shard.to_bytes())
                entry = (
                    name,
                    docs.num_rows,
                    int(shard.lengths.sum()),
                    zlib.crc32(content),
                )
                yield pa.record_batch(
                    list(zip(entry)), ["shard", "n_docs", "n_tokens", "crc32"]
                )

        tiebreakers = substring("packed_ids", 1, 32), xxhash64("packed_ids")
        sort_keys = [asc_nulls_last("doc_id"), *tiebreakers]
        # Add a unique row id so that a run of duplicate rows can be split across range partitions.
        partitioned_df = staged_df.repartitionByRange(
            *sort_keys, monotonically_increasing_id()
        )
        shards = partitioned_df.sortWithinPartitions(*sort_keys).mapInArrow(
            write_shards, "shard string, n_docs long, n_tokens long, crc32 long"
        )
        manifest = with_prefix_sums(
            materialize(shards, "shards"), ["shard"], {"start": col("n_tokens")}
        )
        manifest.write.parquet(f"{folder}/{MANIFEST}")


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Return `(doc_id, start, n_tokens, ids)` per document, where `start` is its global token offset.

    `ids` is an array or, if `packed` is set, a binary value of little-endian unsigned 32-bit
    integers. A shard checksum mismatch fails the job.
    """
    ship_library(spark)
    folder = SharedPath(spark, folder).qualified()
    manifest = spark.read.parquet(f"{folder}/{MANIFEST}")

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = CanonicalCode(
            np.frombuffer(read_file_bytes(f"{folder}/{CODEBOOK}"), np.uint8)
        )
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            content = read_file_bytes(f"{folder}/{entry['shard']}")
            if zlib.crc32(content) != entry["crc32"]:
                raise ValueError(f"{entry['shard']} is damaged")
            shard = Shard.from_bytes(content)
            offsets = lengths_to_offsets(shard.lengths)
            ids = shard.ids(code, 0, offsets[-1])
            columns = {
                "doc_id": pa.array(shard.doc_ids, mask=~shard.has_id),
                "start": entry["start"] + offsets[:-1],
                "n_tokens": shard.lengths,
                "ids": (
                    to_binary_array(ids, offsets)
                    if packed
                    else to_list_array(ids.view(np.int32), offsets)
                ),
            }
            yield pa.record_batch(columns)

    n_tasks = max(manifest.count() // SHARDS_PER_TASK, get_core_count(spark))
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return manifest.repartition(n_tasks).mapInArrow(read_shards, schema)


def _count_ids(tokens: DataFrame, vocabulary_size: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocabulary_size, np.int64)
        for chunk in (
            chunk
            for batch in batches
            for chunk in iter_slices(batch["packed_ids"], 1 << 20)
        ):
            ids = flatten_bytes(chunk)[0].view(id_type(vocabulary_size))
            counts += np.bincount(ids, minlength=vocabulary_size)
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = tokens.select("packed_ids").mapInArrow(
        count_partition, "id long, n long"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(vocabulary_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _encode_shard(
    docs: pa.RecordBatch, dtype: np.dtype, code: CanonicalCode, block_ids: int
) -> Shard:
    content, offsets = flatten_bytes(docs["packed_ids"])
    words, checkpoints = code.encode(content.view(dtype), block_ids)
    doc_ids = docs["doc_id"].fill_null(0).to_numpy()
    has_id = docs["doc_id"].is_valid().to_numpy(zero_copy_only=False)
    return Shard(
        block_ids,
        doc_ids,
        np.diff(offsets) // dtype.itemsize,
        checkpoints,
        has_id,
        words,
    )
