"""Batched messages for counting words or n-grams across a corpus without one Spark row per key.

Each block of documents pre-aggregates its keys, so even a heavily skewed key costs only one entry
per block. The block then hash-partitions its keys and emits one message row per shard. Spark groups
the messages by shard; each shard sums the counts and can respond to each block in request order,
so responses need not include keys. Integers are stored as byte planes, which compress well.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from postlens.llm.ragged import RaggedArray, concat_ranges, mark_run_starts
from postlens.llm.tasks import Columns

MESSAGE_SCHEMA = "receiver long, sender long, size long, widths binary, planes binary"

_ARRAY_HEADER = struct.Struct("<QB")


def _to_byte_planes(numbers: np.ndarray) -> np.ndarray:
    """Split integers into byte planes, least significant first, dropping all-zero high planes."""
    unsigned = numbers.astype("<u8")
    width = max(1, (int(unsigned.max(initial=0)).bit_length() + 7) // 8)
    return np.ascontiguousarray(unsigned.view(np.uint8).reshape(-1, 8).T[:width])


def pack(*arrays: np.ndarray) -> bytes:
    """Serialise integer arrays into a single binary column value."""
    return b"".join(
        _ARRAY_HEADER.pack(planes.shape[1], len(planes)) + planes.tobytes()
        for planes in map(_to_byte_planes, arrays)
    )


def unpack(packed: pa.Scalar) -> list[np.ndarray]:
    """Deserialise the output of :func:`pack` into 64-bit integer arrays."""
    buffer, offset, arrays = packed.as_buffer(), 0, []
    while offset < len(buffer):
        size, width = _ARRAY_HEADER.unpack_from(buffer, offset)
        offset += _ARRAY_HEADER.size
        planes = np.frombuffer(buffer, np.uint8, size * width, offset)
        value_bytes = np.zeros((size, 8), np.uint8)
        value_bytes[:, :width] = planes.reshape(width, size).T
        arrays.append(value_bytes.view("<i8").ravel())
        offset += len(planes)
    return arrays


def send(sender: int, receivers: np.ndarray, *columns: np.ndarray) -> Columns:
    """Encode integer ``columns``, already sorted by receiver, as ``MESSAGE_SCHEMA`` rows."""
    starts = np.flatnonzero(mark_run_starts(receivers))
    offsets = np.append(starts, len(receivers))
    planes = [
        [RaggedArray(plane, offsets).to_binary() for plane in _to_byte_planes(c)]
        for c in columns
    ]
    payloads = pc.binary_join_element_wise(
        *sum(planes, []), pa.scalar(b"", pa.large_binary())
    )
    widths = pa.repeat(bytes(map(len, planes)), len(starts))
    return (
        receivers[starts],
        np.full(len(starts), sender),
        np.diff(offsets),
        widths,
        payloads,
    )


def receive(messages: pa.Table, n_columns: int) -> list[np.ndarray]:
    """Decode messages into a sender column followed by the payload columns, sorted by sender."""
    order = np.argsort(messages["sender"].to_numpy())
    senders, sizes = (messages[name].to_numpy()[order] for name in ("sender", "size"))
    widths, payloads = (
        RaggedArray.of_bytes(messages[n].combine_chunks()) for n in ("widths", "planes")
    )
    cursors = concat_ranges(payloads.offsets[order], sizes)
    strides = np.repeat(sizes, sizes)
    columns = [np.repeat(senders, sizes)]
    for width in widths.values.reshape(-1, n_columns)[order].T:
        value_bytes = np.zeros((len(cursors), 8), np.uint8)
        for byte in range(width.max(initial=0)):
            has_byte = (
                slice(None) if byte < width.min() else np.repeat(byte < width, sizes)
            )
            value_bytes[has_byte, byte] = payloads.values[cursors[has_byte]]
            cursors[has_byte] += strides[has_byte]
        columns.append(value_bytes.view("<i8").ravel())
    return columns


@dataclass(frozen=True)
class ShardRequests:
    """The sender and shard-local key index of each lookup request that a shard received."""

    senders: np.ndarray
    places: np.ndarray

    @classmethod
    def unpack(cls, packed: pa.Scalar) -> ShardRequests:
        senders, sizes, key_indices = unpack(packed)
        return cls(np.repeat(senders, sizes), key_indices)

    def pack(self) -> bytes:
        return pack(*np.unique(self.senders, return_counts=True), self.places)

    def answer(self, shard: int, *values_by_key: np.ndarray) -> Columns:
        return send(
            shard, self.senders, *(values[self.places] for values in values_by_key)
        )


def totals(indices: np.ndarray, values: np.ndarray, size: int = 0) -> np.ndarray:
    """Sum integer ``values`` grouped by index."""
    return np.bincount(indices, values, size).astype(np.int64)
