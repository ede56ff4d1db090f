"""Tokenise a corpus once and store it as size-bounded blocks of dictionary-encoded documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from postlens.llm.parcels import MESSAGE_SCHEMA, pack, unpack
from postlens.llm.ragged import RaggedArray, lengths_to_offsets
from postlens.llm.tables import materialise_bucketed_table
from postlens.llm.tasks import (
    Batches,
    Columns,
    map_cogroups,
    map_partitions,
    map_rows,
    split_text_batches,
    sanitise_text,
)

_SCHEMA = (
    "block long, n_words long, doc_ids array<long>, tags array<long>, content binary"
)
_BLOCK_BYTES = 12 * 2**20
_MIN_SHARDS = 8


@dataclass(frozen=True)
class Block:
    """Whole documents, encoded as indices into the block's ``vocabulary`` of 64-bit word hashes.

    The block's ``number`` plus a document's position in the block is globally unique.
    """

    number: int
    doc_ids: pa.Array
    tags: np.ndarray
    vocabulary: np.ndarray
    texts: RaggedArray

    @classmethod
    def of(cls, row: pa.Table | pa.RecordBatch) -> Block:
        vocabulary, word_indices, doc_lengths = unpack(row["content"][0])
        return cls(
            row["block"][0].as_py(),
            row["doc_ids"][0].values,
            row["tags"][0].values.to_numpy(),
            vocabulary.view(np.uint64),
            RaggedArray(word_indices.astype(np.int32), lengths_to_offsets(doc_lengths)),
        )


class WordBlocks:
    """Bucketed blocks that exchange messages with ``n_shards`` shards without being shuffled.

    Text is split on ASCII whitespace, with A-Z lower-cased. ``tag`` is an integer stored with each
    document. The shard count is chosen to give each shard about ``words_per_shard`` words.
    """

    def __init__(
        self,
        documents: DataFrame,
        id_column: str,
        text_column: str,
        tag: Column,
        words_per_shard: int = 2**20,
    ) -> None:
        texts_df = documents.select(
            col(id_column).cast("long").alias("doc_id"),
            tag.cast("long").alias("tag"),
            sanitise_text(text_column),
        )
        self._rows = materialise_bucketed_table(
            map_partitions(texts_df, _encode_blocks, _SCHEMA), "block", "word-blocks"
        )
        n_words = self._rows.selectExpr("ifnull(sum(n_words), 0)").first()[0]
        self.n_shards = max(_MIN_SHARDS, n_words // words_per_shard)

    def ask(self, build_requests: Callable[[Block], Columns]) -> DataFrame:
        """Return the messages produced by applying ``build_requests`` to each block."""
        return map_rows(
            self._rows, lambda row: build_requests(Block.of(row)), MESSAGE_SCHEMA
        )

    def hear(
        self,
        responses_df: DataFrame,
        handler: Callable[[Block, pa.Table], Columns],
        schema: str,
    ) -> DataFrame:
        """Cogroup each block with the responses addressed to it and apply ``handler``."""
        keys = ("block", "receiver")
        return map_cogroups(
            self._rows,
            responses_df,
            keys,
            lambda row, messages: handler(Block.of(row), messages),
            schema,
        )


def _encode_blocks(batches: Batches) -> Iterator[Columns]:
    block_number = TaskContext.get().partitionId() << 33
    for batch in split_text_batches(batches, _BLOCK_BYTES):
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(batch["text"]))
        encoded = tokens.values.dictionary_encode()
        unique_tokens = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        vocabulary = np.fromiter(
            map(xxhash.xxh3_64_intdigest, unique_tokens), np.uint64
        )
        # Leading or trailing whitespace produces an empty token.
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        doc_lengths = RaggedArray(is_word, tokens.offsets.to_numpy()).sums()
        content = pack(vocabulary, encoded.indices.to_numpy()[is_word], doc_lengths)
        doc_ids = batch["doc_id"].to_pylist()
        tags = batch["tag"].to_pylist()
        yield [block_number], [doc_lengths.sum()], [doc_ids], [tags], [content]
        block_number += len(batch)
