"""Pack many short integer rows into one Spark row to reduce shuffle and storage costs.

A *bundle* holds compressed rows for one `address`, plus a `tag` identifying their record type.
Within a task, rows are represented as an int64 matrix of shape (columns, rows).
"""

import struct
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tradeloom.llm import arrays

SCHEMA = "address long, tag long, data binary"
_BUNDLE_ROWS = 1 << 16
# Number of rows a task buffers before partitioning them, so each address gets a large batch.
_MAX_BUFFERED_ROWS = 1 << 19
# Values in [0, threshold) take three bytes before compression. Others are appended at full width.
_LARGE_VALUE_THRESHOLD = (1 << 24) - 1


def pack(
    addresses: np.ndarray | int,
    tag: int,
    columns: Sequence[np.ndarray],
    order: np.ndarray | None = None,
) -> pa.RecordBatch:
    """Pack rows into bundles by address, in input order or following the row indices in `order`."""
    addresses = np.broadcast_to(np.asarray(addresses, np.int64), len(columns[0]))
    codes, unique_addresses = pd.factorize(addresses, size_hint=256)
    group_offsets = arrays.lengths_to_offsets(np.bincount(codes))
    codes = codes.astype(np.min_scalar_type(len(unique_addresses)))
    if order is None:
        order = np.argsort(codes, kind="stable")
    else:
        order = order[np.argsort(codes[order], kind="stable")]
    offsets = np.union1d(group_offsets, np.arange(0, len(order), _BUNDLE_ROWS))
    bundle_rows = (order[start:end] for start, end in pairwise(offsets))
    data = [
        _compress(np.array([column[rows] for column in columns], np.int64))
        for rows in bundle_rows
    ]
    return pa.record_batch(
        {
            "address": addresses[order[offsets[:-1]]],
            "tag": np.full(len(data), tag, np.int64),
            "data": pa.array(data, pa.binary()),
        }
    )


def iter_bundles(
    bundles: pa.Table | pa.RecordBatch, num_cols: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each bundle's tag and its `num_cols` decompressed columns."""
    for tag, data in zip(bundles["tag"].to_pylist(), bundles["data"]):
        yield tag, _decompress(data.as_py()).reshape(num_cols, -1)


def unpack(bundles: pa.Table, tag: int, num_cols: int) -> np.ndarray:
    """Decompress all bundles with the given tag into one matrix of shape (`num_cols`, rows)."""
    matching = bundles.filter(pc.equal(bundles["tag"], tag))
    sizes = [
        struct.unpack_from("<I", data.as_buffer())[0] // num_cols
        for data in matching["data"]
    ]
    result = np.empty((num_cols, sum(sizes)), np.int64)
    for (start, end), (_, columns) in zip(
        pairwise(arrays.lengths_to_offsets(sizes)), iter_bundles(matching, num_cols)
    ):
        result[:, start:end] = columns
    return result


def coalesce_chunks(
    chunks: Iterable[Sequence[np.ndarray]],
) -> Iterator[list[np.ndarray]]:
    """Concatenate consecutive chunks of matrices into batches big enough to partition efficiently."""
    buffer, num_rows = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        num_rows += sum(matrix.shape[1] for matrix in chunk)
        if num_rows >= _MAX_BUFFERED_ROWS:
            batch = list(map(np.hstack, zip(*buffer)))
            buffer = []
            num_rows = 0
            yield batch
    if buffer:
        yield list(map(np.hstack, zip(*buffer)))


def _compress(columns: np.ndarray) -> bytes:
    values = columns.ravel().view(np.uint64)
    clipped = np.minimum(values, np.uint64(_LARGE_VALUE_THRESHOLD)).astype("<u4")
    byte_planes = clipped.view(np.uint8).reshape(-1, 4).T[:3].copy()
    raw = (
        byte_planes.tobytes()
        + values[clipped == _LARGE_VALUE_THRESHOLD].astype("<u8").tobytes()
    )
    return struct.pack("<II", len(values), len(raw)) + pa.compress(
        raw, "zstd", asbytes=True
    )


def _decompress(data: bytes) -> np.ndarray:
    count, size = struct.unpack_from("<II", data)
    raw = pa.decompress(data[8:], size, "zstd", asbytes=True)
    low, middle, high = (
        np.frombuffer(raw, np.uint8, 3 * count).reshape(3, -1).astype(np.int32)
    )
    values = (low | middle << 8 | high << 16).astype(np.int64)
    values[values == _LARGE_VALUE_THRESHOLD] = np.frombuffer(raw[3 * count :], "<i8")
    return values
