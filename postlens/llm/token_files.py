"""Write and read a corpus as bit-packed token ids, in parallel across executors.

The output folder holds files in the :mod:`postlens.llm.bit_packing` format and a Parquet manifest
that lists them in order. Each task attempt uses unique file names, and Spark commits the manifest
last, so orphaned files from failed or duplicate attempts are never read.
"""

from __future__ import annotations

import itertools
import posixpath
import uuid
from collections.abc import Iterator

import numpy as np
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id, xxhash64

from postlens.llm.bit_packing import TokenReader, TokenWriter, get_bit_width
from postlens.llm.encoding import Encoder
from postlens.llm.tasks import (
    Batches,
    Columns,
    select_id_and_text,
    map_partitions,
    slice_by_size,
)
from postlens.session import get_shuffle_partitions
from postlens.sources.files import read_files, write_files
from postlens.sources.folders import Folder

_MANIFEST_NAME = "manifest"
_MANIFEST_SCHEMA = "file string, n_documents long, n_tokens long"
_IDS_PER_BATCH = 2**20


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    file_bytes: int = 256 * 2**20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Write each document's token ids and ``end_id`` to a new folder, by ascending document id.

    Token ids use the minimum bit width for the vocabulary, and files roll over once they reach
    ``file_bytes``. ``path`` must be on a file system that both Spark and PyArrow can open.

    A null or empty text produces only ``end_id``, and an empty table produces an empty manifest.
    Null document ids sort first. Rows with duplicate ids are all written, ordered by the
    ``xxhash64`` of their text, which also spreads a skewed id across multiple tasks.
    """
    folder = Folder(documents.sparkSession, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    folder.create()
    uri = folder.uri()
    encoder = Encoder(tokenizer_path)
    bit_width = get_bit_width(max(encoder.vocabulary_size, end_id + 1))

    def write_partition(batches: Batches) -> Iterator[Columns]:
        fs, root = FileSystem.from_uri(uri)
        partition_id = TaskContext.get().partitionId()
        blocks = encoder.encode(batches, end_id)
        for file_index, first_block in enumerate(blocks):
            file_name = f"{partition_id:08}-{file_index:06}-{uuid.uuid4().hex}.tokens"
            with fs.open_output_stream(posixpath.join(root, file_name)) as stream:
                writer = TokenWriter(stream, bit_width)
                for block in itertools.chain([first_block], blocks):
                    writer.append(*block)
                    if writer.size() >= file_bytes:
                        break
                writer.finish()
            yield [file_name], [writer.n_documents], [writer.n_tokens]

    # Salt with the source partition id so that many identical rows can also be split across tasks.
    sorted_df = (
        select_id_and_text(documents, id_column, text_column)
        .withColumns({"text_hash": xxhash64("text"), "origin": spark_partition_id()})
        .repartitionByRange("doc_id", "text_hash", "origin")
        .sortWithinPartitions("doc_id", "text_hash")
        .select("doc_id", "text")
    )
    write_files(
        map_partitions(sorted_df, write_partition, _MANIFEST_SCHEMA),
        folder.child(_MANIFEST_NAME),
    )


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return each ``file`` with ``n_documents``, ``n_tokens`` and global token offset ``start``."""
    manifest = read_files(spark, posixpath.join(path, _MANIFEST_NAME), _MANIFEST_SCHEMA)
    return manifest.selectExpr(
        "*", "sum(n_tokens) OVER (ORDER BY file) - n_tokens AS start"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` from the token files.

    ``start`` is the document's global token offset; ``ids`` are little-endian 32-bit integers.
    """
    uri = Folder(spark, path).uri()

    def read_partition(batches: Batches) -> Iterator[Columns]:
        fs, root = FileSystem.from_uri(uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with fs.open_input_file(posixpath.join(root, entry["file"])) as file:
                reader = TokenReader(file)
                starts = reader.offsets + entry["start"]
                for span in slice_by_size(np.diff(starts), _IDS_PER_BATCH):
                    ids = reader.documents(span)
                    yield reader.doc_ids[span], starts[
                        span
                    ], ids.lengths, ids.to_binary()

    manifest = read_manifest(spark, path).repartition(get_shuffle_partitions(spark))
    return map_partitions(
        manifest, read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )
