"""Batching of many small records for a shuffle, as one compressed payload per source and target."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from termheft.llm.arrays import run_start_mask

PAYLOAD_SCHEMA = "target int, parcel binary"


def pack_records(records: np.ndarray, targets: np.ndarray) -> pa.Table:
    """Serialize a structured array into one compressed, columnar payload per target."""
    order = np.argsort(targets, kind="stable")
    starts = np.flatnonzero(run_start_mask(targets[order]))
    fields = [records[name][order] for name in records.dtype.names]
    compress = zstandard.ZstdCompressor(level=1).compress
    payloads = [
        compress(b"".join(field[start:end].tobytes() for field in fields))
        for start, end in pairwise([*starts, len(order)])
    ]
    distinct_targets = targets[order[starts]].astype(np.int32)
    return pa.table(
        {"target": distinct_targets, "parcel": pa.array(payloads, pa.binary())}
    )


def unpack_records(payloads: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Deserialize all payloads into one structured array, in no particular order."""
    frames = payloads["parcel"].to_pylist()
    counts = [zstandard.frame_content_size(frame) // dtype.itemsize for frame in frames]
    records, start = np.empty(sum(counts), dtype), 0
    decompress = zstandard.ZstdDecompressor().decompress
    for frame, count in zip(frames, counts):
        buffer = decompress(frame)
        for name, (field_dtype, offset) in dtype.fields.items():
            records[name][start : start + count] = np.frombuffer(
                buffer, field_dtype, count, offset * count
            )
        start += count
    return records
