"""Pack tokenised documents into training sequences using online, bounded-space bin packing.

Each partition keeps a fixed number of bins open. A chunk goes into the bin it fits most
tightly; if it fits in none, the fullest bin is emitted and a new one is opened (bounded
best fit; Csirik and Johnson, 2001). Only the bins still open at the end of a partition are
shuffled, to be merged with those of neighbouring partitions.
"""

from __future__ import annotations

import bisect
import itertools
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_sort, col, collect_list, expr, lit, rpad, struct

from postlens.llm.encoding import ID_TYPE, Encoder
from postlens.llm.ragged import RaggedArray
from postlens.llm.tables import materialise_table
from postlens.llm.tasks import (
    Batches,
    Columns,
    select_id_and_text,
    map_groups,
    map_partitions,
)

_SCHEMA = """
    doc_id long, start long, length long, doc_tokens long, ids binary,
    sequence_id long, offset long, leftover boolean
"""
_PARTITIONS_PER_MERGE = 16
_WINDOWS_PER_BATCH = 256

# A sequence ID stores the partition ID in its high bits; the next bit down flags merged bins.
_PARTITION_SHIFT = 32
_MERGED_FLAG = 1 << 31


class DocumentChunk(NamedTuple):
    """A contiguous slice of one document's token IDs."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


class SequenceBin(NamedTuple):
    """The chunks of one sequence, and whether the bin was still open at the end of the input."""

    pieces: list[DocumentChunk]
    leftover: bool


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    length: int = 2048,
    open_windows: int = 64,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack all documents into sequences of at most ``length`` tokens, returning one row per chunk.

    A document is encoded as its token IDs followed by ``end_id``, and is split only if it exceeds
    a full sequence. Each chunk has ``doc_id``, its ``start`` in the document, its ``length``, the
    document's ``doc_tokens``, its ``ids`` as little-endian 32-bit integers, and its assigned
    ``sequence_id`` and ``offset``. Sequence IDs are unique but not consecutive.

    A null or empty text encodes as just ``end_id``. Duplicate rows and rows with a null ID are
    packed like any other. Ties between bins go to the oldest.
    """
    if length < 1 or open_windows < 1:
        raise ValueError("length and open_windows must be positive")
    encoder = Encoder(tokenizer_path)

    def pack_partition(batches: Batches) -> Iterator[Columns]:
        chunks = _split_documents(encoder.encode(batches, end_id), length)
        first_id = TaskContext.get().partitionId() << _PARTITION_SHIFT
        numbered_bins = enumerate(pack_best_fit(chunks, length, open_windows), first_id)
        while bins := list(itertools.islice(numbered_bins, _WINDOWS_PER_BATCH)):
            yield _bins_to_columns(bins)

    def merge_leftovers(leftovers: pa.Table) -> Columns:
        chunks = [
            DocumentChunk(**row)
            for row in leftovers.select(DocumentChunk._fields).to_pylist()
        ]
        chunks.sort(
            key=lambda chunk: (-chunk.length, chunk.ids, chunk.doc_id or 0, chunk.start)
        )
        bins = pack_best_fit(chunks, length, open_windows * _PARTITIONS_PER_MERGE)
        first_id = leftovers["neighbours"][0].as_py() << _PARTITION_SHIFT | _MERGED_FLAG
        return _bins_to_columns(enumerate(bins, first_id))

    texts = select_id_and_text(documents, id_column, text_column)
    packed = materialise_table(
        map_partitions(texts, pack_partition, _SCHEMA), "packed-pieces"
    )
    merge_group = expr(
        f"shiftright(sequence_id, {_PARTITION_SHIFT}) DIV {_PARTITIONS_PER_MERGE}"
    )
    leftovers = packed.filter("leftover").withColumn("neighbours", merge_group)
    merged = map_groups(leftovers, ["neighbours"], merge_leftovers, _SCHEMA)
    return packed.filter("NOT leftover").unionByName(merged).drop("leftover")


def assemble_sequences(chunks: DataFrame, pad_id: int, length: int = 2048) -> DataFrame:
    """Concatenate chunks into rows of ``sequence_id``, ``n_tokens``, chunk ``offsets`` and ``ids``.

    A sequence is padded to ``length`` unless its own length is a power of two.
    """
    padding = lit(pad_id.to_bytes(ID_TYPE.itemsize, "little"))
    token_ids = expr(
        "aggregate(pieces.ids, X'', (joined, more) -> concat(joined, more))"
    )
    byte_length = expr(
        f"IF(bit_count(n_tokens) = 1, int(n_tokens), {length}) * {ID_TYPE.itemsize}"
    )
    return (
        chunks.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            array_sort(collect_list(struct("offset", "ids"))).alias("pieces"),
        )
        .select(
            "sequence_id",
            "n_tokens",
            col("pieces.offset").alias("offsets"),
            rpad(token_ids, byte_length, padding).alias("ids"),
        )
    )


def pack_best_fit(
    chunks: Iterable[DocumentChunk], length: int, open_windows: int
) -> Iterator[SequenceBin]:
    """Pack chunks in input order using best fit, keeping at most ``open_windows`` bins open."""
    open_bins: list[tuple[int, int, list[DocumentChunk]]] = []
    for chunk_index, chunk in enumerate(chunks):
        best_fit_index = bisect.bisect_left(open_bins, (chunk.length,))
        if best_fit_index < len(open_bins):
            free_space, opened_at, bin_chunks = open_bins.pop(best_fit_index)
        else:
            free_space = length
            opened_at = chunk_index
            bin_chunks = []
        bin_chunks.append(chunk)
        if chunk.length == free_space:
            yield SequenceBin(bin_chunks, False)
            continue
        if len(open_bins) == open_windows:
            yield SequenceBin(open_bins.pop(0)[2], False)
        bisect.insort(open_bins, (free_space - chunk.length, opened_at, bin_chunks))
    for _, _, bin_chunks in open_bins:
        yield SequenceBin(bin_chunks, True)


def _split_documents(
    encoded: Iterable[tuple[pa.Array, RaggedArray]], length: int
) -> Iterator[DocumentChunk]:
    for doc_ids, documents in encoded:
        for doc_id, token_ids in zip(doc_ids.to_pylist(), documents):
            for start in range(0, len(token_ids), length):
                chunk_tokens = token_ids[start : start + length]
                yield DocumentChunk(
                    doc_id,
                    start,
                    len(chunk_tokens),
                    len(token_ids),
                    chunk_tokens.tobytes(),
                )


def _bins_to_columns(bins: Iterable[tuple[int, SequenceBin]]) -> Columns:
    rows = []
    for sequence_id, sequence_bin in bins:
        offset = 0
        for chunk in sequence_bin.pieces:
            rows.append((*chunk, sequence_id, offset, sequence_bin.leftover))
            offset += chunk.length
    return list(zip(*rows))
