"""Count tokens per document in flat, separator-delimited token id files that have no index.

Files are split into blocks. Tasks read each block by byte range and find its separators with one
vectorised comparison. A prefix sum over the per-block document counts assigns global document
numbers. Only the first and last segment of a block can belong to a document that crosses a block
boundary, so only those segments are aggregated by document, regardless of document length.
"""

from collections.abc import Iterator
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    inline,
    lit,
    sequence,
    size,
    struct,
    transform,
)

from termheft.llm.cluster import resolve_filesystem, ship_library
from termheft.llm.prefix_scan import with_prefix_sums
from termheft.sizing import get_core_count
from termheft.sources.scratch import materialize

BLOCK_IDS = 1 << 22
BLOCKS_PER_TASK = 8


def count_tokens(
    spark: SparkSession,
    path: str,
    separator: int,
    dtype: str = "<u2",
    block_ids: int = BLOCK_IDS,
) -> DataFrame:
    """Return `(document, file, start, n_tokens, terminated)` for the files in a directory or glob.

    Documents are numbered from 0 in file path order. `start` is the document's offset in its file,
    measured in ids. `n_tokens` excludes the separator, so two consecutive separators delimit an
    empty document. Ids after a file's last separator form a document with `terminated` set to
    false. Empty files yield no documents, and a file truncated in the middle of an id fails the job.
    """
    ship_library(spark)
    block_bytes = block_ids * np.dtype(dtype).itemsize
    files = spark.read.format("binaryFile").load(path).filter(col("length") > 0)
    offsets = sequence(lit(0), col("length") - 1, lit(block_bytes))
    blocks = files.select(
        col("_metadata.file_path").alias("uri"), "length", explode(offsets)
    )
    n_bytes = files.agg(F.sum("length")).first()[0] or 0
    n_tasks = max(n_bytes // (BLOCKS_PER_TASK * block_bytes), get_core_count(spark))

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, length, offset in zip(*batch.to_pydict().values()):
                filesystem, file_path = resolve_filesystem(unquote(uri))
                with filesystem.open_input_file(file_path) as stream:
                    content = stream.read_at(min(block_bytes, length - offset), offset)
                ids = np.frombuffer(content, dtype)
                yield _scan_block(ids, separator, unquote(uri), offset, length)

    schema = (
        "file string, first long, cuts array<int>, n_separators long, n_closed long"
    )
    scanned = materialize(
        blocks.repartition(n_tasks).mapInArrow(scan_blocks, schema), "blocks"
    )
    numbered = with_prefix_sums(
        scanned, ["file", "first"], {"n_before": col("n_closed")}
    )

    index, boundaries = col("index"), col("cuts")
    segment_indices = sequence(lit(0), size(boundaries) - 2)
    spans = transform(
        segment_indices, lambda i: struct(i, boundaries[i] + 1, boundaries[i + 1])
    )
    segments = numbered.select(
        "*", inline(spans).alias("index", "begin", "end")
    ).select(
        (col("n_before") + index).alias("document"),
        "file",
        (col("first") + col("begin")).alias("start"),
        (col("end") - col("begin")).cast("long").alias("n_tokens"),
        (index < col("n_separators")).alias("terminated"),
        ((index == 0) | (index == col("n_separators"))).alias("at_edge"),
    )
    boundary_docs = (
        segments.filter("at_edge")
        .groupBy("document", "file")
        .agg(F.min("start"), F.sum("n_tokens"), F.max("terminated"))
    )
    return segments.filter(~col("at_edge")).drop("at_edge").union(boundary_docs)


def _scan_block(
    ids: np.ndarray, separator: int, file: str, offset: int, file_bytes: int
) -> pa.RecordBatch:
    """Find a block's segment boundaries (`cuts`) and count the documents ending in it (`n_closed`)."""
    separator_positions = np.flatnonzero(ids == separator)
    is_unterminated = bool(ids[-1] != separator)
    boundaries = np.concatenate(
        [[-1], separator_positions, [len(ids)] * is_unterminated]
    ).astype(np.int32)
    block = {
        "file": file,
        "first": offset // ids.itemsize,
        "cuts": boundaries,
        "n_separators": len(separator_positions),
        "n_closed": len(separator_positions)
        + (is_unterminated and offset + ids.nbytes == file_bytes),
    }
    return pa.RecordBatch.from_pylist([block])
