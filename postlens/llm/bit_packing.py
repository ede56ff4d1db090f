"""A file format for fixed-width, bit-packed token ids.

All numbers are little-endian. A file contains, in order:

- byte-aligned blocks of packed ids; eight ids occupy exactly ``bits`` bytes;
- the block table: each block's starting token position and byte offset, then an end sentinel;
- the document table: each document's id, id validity flag and token count;
- a trailer: the block count, document count, bit width and magic bytes.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from postlens.llm.encoding import ID_TYPE
from postlens.llm.ragged import RaggedArray, lengths_to_offsets

_MAGIC = b"PLTOKEN1"
_TRAILER = struct.Struct("<QQQ8s")
_BLOCK_DTYPE = np.dtype([("position", "<i8"), ("byte", "<i8")])
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("length", "<u4")])
_IDS_PER_GROUP = 8


def get_bit_width(vocabulary_size: int) -> int:
    """Return the minimum number of bits needed to encode every id in the vocabulary."""
    return max(1, (vocabulary_size - 1).bit_length())


def _iter_bit_offsets(bits: int) -> Iterator[tuple[int, int, int]]:
    """Yield (lane index, byte offset, bit offset) for each id in a group."""
    return ((lane, *divmod(lane * bits, 8)) for lane in range(_IDS_PER_GROUP))


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Pack ids least significant bit first, zero-padding the last group of eight."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"id {ids.max()} does not fit in {bits} bits")
    groups = np.pad(ids, (0, -len(ids) % _IDS_PER_GROUP)).reshape(-1, _IDS_PER_GROUP)
    packed = np.zeros((len(groups), bits), np.uint8)
    for lane, byte_offset, bit_offset in _iter_bit_offsets(bits):
        shifted = groups[:, lane].astype(np.uint64) << bit_offset
        for i in range((bit_offset + bits + 7) // 8):
            packed[:, byte_offset + i] |= (shifted >> 8 * i).astype(np.uint8)
    return packed.tobytes()


def unpack_bits(packed: bytes, bits: int) -> np.ndarray:
    """Unpack token ids from complete groups of eight."""
    n_groups = len(packed) // bits
    padded = packed + bytes(bits + 8)
    ids = np.empty((n_groups, _IDS_PER_GROUP), ID_TYPE)
    for lane, byte_offset, bit_offset in _iter_bit_offsets(bits):
        words = np.ndarray(n_groups, "<u8", padded, byte_offset, (bits,))
        ids[:, lane] = words >> bit_offset & (1 << bits) - 1
    return ids.ravel()


class TokenWriter:
    """Appends documents to a stream, one block per call."""

    def __init__(self, stream: pa.NativeFile, bits: int) -> None:
        self._stream = stream
        self._bits = bits
        self._blocks = [(0, 0)]
        self._documents: list[np.ndarray] = []
        self.n_tokens = self.n_documents = 0

    def append(self, doc_ids: pa.Array, token_ids: RaggedArray) -> None:
        self._stream.write(pack_bits(token_ids.values, self._bits))
        self.n_tokens += len(token_ids.values)
        self.n_documents += len(token_ids)
        self._blocks.append((self.n_tokens, self._stream.tell()))
        columns = [doc_ids.fill_null(0), doc_ids.is_valid(), token_ids.lengths]
        self._documents.append(
            np.rec.fromarrays(list(map(np.asarray, columns)), _DOCUMENT_DTYPE)
        )

    def size(self) -> int:
        """Estimate the file size in bytes if it were finalised now."""
        return self._stream.tell() + self.n_documents * _DOCUMENT_DTYPE.itemsize

    def finish(self) -> None:
        for table in (np.array(self._blocks, _BLOCK_DTYPE), *self._documents):
            self._stream.write(table.tobytes())
        n_blocks = len(self._blocks) - 1
        self._stream.write(
            _TRAILER.pack(n_blocks, self.n_documents, self._bits, _MAGIC)
        )


class TokenReader:
    """Random-access token file reader. It does not need Spark, so training loops can use it."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        trailer_offset = file.size() - _TRAILER.size
        trailer = file.read_at(_TRAILER.size, max(trailer_offset, 0))
        if trailer_offset < 0 or not trailer.endswith(_MAGIC):
            raise ValueError("not a complete token file")
        n_blocks, n_documents, self.bits, _ = _TRAILER.unpack(trailer)
        block_table_bytes = (n_blocks + 1) * _BLOCK_DTYPE.itemsize
        metadata_bytes = block_table_bytes + n_documents * _DOCUMENT_DTYPE.itemsize
        metadata = file.read_at(metadata_bytes, trailer_offset - metadata_bytes)
        self._blocks = np.frombuffer(metadata, _BLOCK_DTYPE, n_blocks + 1)
        doc_table = np.frombuffer(
            metadata, _DOCUMENT_DTYPE, n_documents, block_table_bytes
        )
        self.doc_ids = pa.array(doc_table["doc_id"].copy(), mask=~doc_table["has_id"])
        self.offsets = lengths_to_offsets(doc_table["length"])

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids at positions ``[start, stop)``, fetching only the required bytes."""
        positions = self._blocks["position"]
        if not 0 <= start <= stop <= positions[-1]:
            raise IndexError(f"ids {start} to {stop} are not in the file")
        chunks = [np.empty(0, ID_TYPE)]
        while start < stop:
            block = np.searchsorted(positions, start, "right") - 1
            count = min(stop, positions[block + 1]) - start
            group, n_skipped = divmod(start - positions[block], _IDS_PER_GROUP)
            n_bytes = -(-(n_skipped + count) // _IDS_PER_GROUP) * self.bits
            packed = self._file.read_at(
                n_bytes, self._blocks["byte"][block] + group * self.bits
            )
            chunks.append(unpack_bits(packed, self.bits)[n_skipped : n_skipped + count])
            start += count
        return np.concatenate(chunks)

    def documents(self, doc_slice: slice) -> RaggedArray:
        """Read the token ids of the documents at indices ``[doc_slice.start, doc_slice.stop)``."""
        offsets = self.offsets[doc_slice.start : doc_slice.stop + 1]
        return RaggedArray(self.read(offsets[0], offsets[-1]), offsets - offsets[0])
