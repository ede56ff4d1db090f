"""Exact unigram and bigram counts for a corpus, stored in shards of bounded size.

Only documents tagged 1 are counted, but all documents send lookup requests so that each can be
scored later. A text's tokens are its words plus an end-of-sequence (EOS) token, which also serves
as the context of the first token.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa

from postlens.llm.parcels import (
    MESSAGE_SCHEMA,
    ShardRequests,
    pack,
    receive,
    send,
    totals,
    unpack,
)
from postlens.llm.ragged import RaggedArray, splitmix64
from postlens.llm.tables import materialise_bucketed_table
from postlens.llm.tasks import Columns, map_cogroups, map_groups, map_rows
from postlens.llm.word_blocks import Block, WordBlocks

# A word id stores its rank within the shard in this many low bits, and the shard in the high bits.
RANK_BITS = 32
# A pair's lookup index is 0 if unseen and 1 if seen once; repeated pairs start at this index.
FIRST_REPEATED = 2

_END_HASH = np.uint64(0)
_WORD_COUNTS_SCHEMA = (
    "shard long, n_tokens long, n_types long, uses binary, questions binary"
)
_PAIR_COUNTS_SCHEMA = "shard long, single binary, repeated binary, questions binary"


class PairCounts:
    """Corpus totals and three count tables, each with one row of packed arrays per shard.

    - ``words``: each word's count (``uses``) and the blocks' word lookup requests (``questions``).
    - ``dishes``: the ``repeated`` pairs, stored as word ids, each pair's context and word indices
      into those ids, and its count; and the blocks' pair lookup requests (``questions``).
    - ``settled``: each word's count, and the number of singleton pairs it starts and ends.
    """

    def __init__(self, blocks: WordBlocks) -> None:
        requests = blocks.ask(functools.partial(_build_word_requests, blocks.n_shards))
        word_counts = map_groups(
            requests, ["receiver"], _count_words, _WORD_COUNTS_SCHEMA
        )
        self.words = materialise_bucketed_table(word_counts, "shard", "word-counts")
        self.n_tokens, self.n_types = self.words.selectExpr(
            "ifnull(sum(n_tokens), 0)", "ifnull(sum(n_types), 0)"
        ).first()

        ranks = map_rows(
            self.words.select("shard", "questions"),
            _build_rank_responses,
            MESSAGE_SCHEMA,
        )
        requests = blocks.hear(
            ranks,
            functools.partial(_build_pair_requests, blocks.n_shards),
            MESSAGE_SCHEMA,
        )
        pair_counts = map_groups(
            requests, ["receiver"], _count_pairs, _PAIR_COUNTS_SCHEMA
        )
        self.dishes = materialise_bucketed_table(pair_counts, "shard", "pair-counts")

        singletons = map_rows(
            self.dishes.select("shard", "single"),
            _send_singleton_counts,
            MESSAGE_SCHEMA,
        )
        counts = self.words.select("shard", "uses")
        keys = ("shard", "receiver")
        word_stats = map_cogroups(
            counts,
            singletons,
            keys,
            _add_singleton_counts,
            "shard long, settled binary",
        )
        self.settled = materialise_bucketed_table(word_stats, "shard", "single-pairs")


def get_block_tokens(block: Block) -> RaggedArray:
    """Return each text's word indices followed by EOS, whose index is the block's vocabulary size."""
    return block.texts.ended_by(len(block.vocabulary))


def shard_words(block: Block, n_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted shard ids of a block's words, and the word indices in that order."""
    return _sort_by_shard(np.append(block.vocabulary, _END_HASH), n_shards)


def shard_pairs(block: Block, n_shards: int) -> tuple[np.ndarray, ...]:
    """Return the shard, context and word of each distinct pair, and each token's pair index."""
    hashes = np.append(block.vocabulary, _END_HASH)
    tokens = get_block_tokens(block).values
    keys = np.roll(tokens, 1).astype(np.int64) * len(hashes) + tokens
    keys, pair_indices = np.unique(keys, return_inverse=True)
    contexts, words = (part.astype(np.int32) for part in np.divmod(keys, len(hashes)))
    shards, order = _sort_by_shard(
        splitmix64(hashes)[contexts] + hashes[words], n_shards
    )
    inverse_order = np.empty(len(order), np.int32)
    inverse_order[order] = np.arange(len(order))
    return shards, contexts[order], words[order], inverse_order[pair_indices]


def _sort_by_shard(hashes: np.ndarray, n_shards: int) -> tuple[np.ndarray, np.ndarray]:
    shards = (hashes % n_shards).astype(np.min_scalar_type(n_shards))
    order = np.argsort(shards, kind="stable")
    return shards[order], order


def _get_training_mask(block: Block) -> np.ndarray:
    """Return a boolean mask of the tokens that belong to training documents."""
    return np.repeat(block.tags > 0, block.texts.lengths + 1)


def _build_word_requests(n_shards: int, block: Block) -> Columns:
    shards, order = shard_words(block, n_shards)
    counts = np.bincount(
        get_block_tokens(block).values[_get_training_mask(block)], minlength=len(order)
    )
    return send(
        block.number,
        shards,
        np.append(block.vocabulary, _END_HASH)[order],
        counts[order],
    )


def _count_words(parcels: pa.Table) -> Columns:
    senders, hashes, counts = receive(parcels, 2)
    ranks = np.unique(hashes, return_inverse=True)[1]
    counts = totals(ranks, counts)
    row = (
        counts.sum(),
        np.count_nonzero(counts),
        pack(counts),
        ShardRequests(senders, ranks).pack(),
    )
    return [[value] for value in (parcels["receiver"][0].as_py(), *row)]


def _build_rank_responses(row: pa.RecordBatch) -> Columns:
    requests = ShardRequests.unpack(row["questions"][0])
    return send(row["shard"][0].as_py(), requests.senders, requests.places)


def _build_pair_requests(n_shards: int, block: Block, answers: pa.Table) -> Columns:
    word_shards, ranks = receive(answers, 1)
    ids = np.empty_like(ranks)
    ids[shard_words(block, n_shards)[1]] = word_shards << RANK_BITS | ranks
    shards, contexts, words, pair_indices = shard_pairs(block, n_shards)
    counts = np.bincount(pair_indices[_get_training_mask(block)], minlength=len(shards))
    return send(block.number, shards, ids[contexts], ids[words], counts)


def _count_pairs(parcels: pa.Table) -> Columns:
    senders, contexts, words, counts = receive(parcels, 3)
    ids, indices = np.unique(np.concatenate([contexts, words]), return_inverse=True)
    keys = indices[: len(counts)] * len(ids) + indices[len(counts) :]
    keys, indices = np.unique(keys, return_inverse=True)
    counts, pairs = totals(indices, counts), np.stack(np.divmod(keys, len(ids)))

    singleton_counts = [
        np.bincount(word_indices, minlength=len(ids))
        for word_indices in pairs[:, counts == 1]
    ]
    is_repeated = counts > 1
    used_words, pairs = np.unique(pairs[:, is_repeated].ravel(), return_inverse=True)
    repeated = pack(ids[used_words], *np.split(pairs, 2), counts[is_repeated])
    lookup_indices = np.where(
        is_repeated, FIRST_REPEATED + np.cumsum(is_repeated) - 1, counts
    )
    row = (
        pack(ids, *singleton_counts),
        repeated,
        ShardRequests(senders, lookup_indices[indices]).pack(),
    )
    return [[value] for value in (parcels["receiver"][0].as_py(), *row)]


def _send_singleton_counts(row: pa.RecordBatch) -> Columns:
    ids, *singleton_counts = unpack(row["single"][0])
    return send(
        row["shard"][0].as_py(), *np.divmod(ids, 2**RANK_BITS), *singleton_counts
    )


def _add_singleton_counts(row: pa.Table, reports: pa.Table) -> Columns:
    (word_counts,) = unpack(row["uses"][0])
    _, ranks, *singleton_counts = receive(reports, 3)
    sums = (totals(ranks, counts, len(word_counts)) for counts in singleton_counts)
    return [row["shard"][0].as_py()], [pack(word_counts, *sums)]
