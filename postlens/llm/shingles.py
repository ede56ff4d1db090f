"""Per-document word shingle sets, pruned by prefix filtering for a Jaccard similarity join.

Two sets can reach a Jaccard threshold only if their prefixes overlap under a common global
ordering (Xiao et al., "Efficient Similarity Joins", 2008). Shingles are ordered by ascending
document frequency. A shingle unique to one document cannot match, so most documents are pruned
immediately and only the shared shingles of the remaining candidates are stored.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from postlens.llm.parcels import MESSAGE_SCHEMA, ShardRequests, receive, send, totals
from postlens.llm.ragged import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    mark_run_starts,
)
from postlens.llm.survivors import hash_text
from postlens.llm.tables import materialise_table
from postlens.llm.tasks import Columns, map_groups
from postlens.llm.word_blocks import Block, WordBlocks

_PROFILE_SCHEMA = """
    row long, doc_id long, text_hash long, n_shingles long,
    n_probed int, n_indexed int, set_digest binary, home long, shared array<long>
"""
_WORD_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_32_BITS_MASK = 2**32 - 1


def build_shingle_profiles(
    documents: DataFrame,
    id_column: str,
    text_column: str,
    shingle_size: int,
    threshold: Fraction,
) -> DataFrame:
    """Materialise one profile per document, with a unique ``row`` number and its ``n_shingles``.

    Candidate documents also have a 128-bit ``set_digest`` and their ``shared`` shingles, rarest
    first. Any match must overlap the first ``n_probed`` of these, and any match of equal or larger
    size must overlap the first ``n_indexed``. ``home`` is one of the most frequent shingles in the
    indexed prefix, chosen so that near duplicates usually get the same value.
    """
    blocks = WordBlocks(documents, id_column, text_column, hash_text(text_column))
    n_shards = blocks.n_shards

    def to_sharded_keys(shingles: np.ndarray) -> np.ndarray:
        # Key collisions only overestimate shingle frequencies, so no matches are missed.
        return (shingles >> 32) % n_shards << 32 | shingles & _LOW_32_BITS_MASK

    def request_frequencies(block: Block) -> Columns:
        keys, counts = np.unique(
            to_sharded_keys(build_shingle_sets(block, shingle_size).values),
            return_counts=True,
        )
        return send(block.number, keys >> 32, keys & _LOW_32_BITS_MASK, counts)

    def aggregate_frequencies(requests: pa.Table) -> Columns:
        senders, keys, counts = receive(requests, 2)
        key_indices = np.unique(keys, return_inverse=True)[1]
        log_freqs = np.ceil(np.log2(totals(key_indices, counts))).astype(np.uint8)
        return ShardRequests(senders, key_indices).answer(
            requests["receiver"][0].as_py(), log_freqs
        )

    def profile_block(block: Block, responses: pa.Table) -> Columns:
        log_freqs = receive(responses, 1)[1].astype(np.uint8)
        shingle_sets = build_shingle_sets(block, shingle_size)
        key_indices = np.unique(
            to_sharded_keys(shingle_sets.values), return_inverse=True
        )[1]
        return _profiles(
            block,
            shingle_sets,
            RaggedArray(log_freqs[key_indices], shingle_sets.offsets),
            threshold,
        )

    responses = map_groups(
        blocks.ask(request_frequencies),
        ["receiver"],
        aggregate_frequencies,
        MESSAGE_SCHEMA,
    )
    return materialise_table(
        blocks.hear(responses, profile_block, _PROFILE_SCHEMA), "shingle-profiles"
    )


def build_shingle_sets(block: Block, shingle_size: int) -> RaggedArray:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A text with fewer than ``shingle_size`` words yields one shingle, or none if it has no words.
    """
    texts = block.texts
    padded = np.insert(
        block.vocabulary[texts.values], np.repeat(texts.offsets[1:], shingle_size), 0
    )
    hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for step in range(shingle_size):
        hashes += padded[step : step + len(hashes)]
        hashes *= _WORD_HASH_MULTIPLIER
    counts = np.maximum(texts.lengths - shingle_size + 1, np.minimum(texts.lengths, 1))
    starts = texts.offsets[:-1] + shingle_size * np.arange(len(texts))
    shingles = RaggedArray(
        hashes[concat_ranges(starts, counts)], lengths_to_offsets(counts)
    )
    for doc_shingles in shingles:
        doc_shingles.sort()
    is_new = mark_run_starts(shingles.values)
    is_new[shingles.offsets[:-1][counts > 0]] = True
    return RaggedArray(
        shingles.values[is_new],
        lengths_to_offsets(RaggedArray(is_new, shingles.offsets).sums()),
    )


def compute_min_overlap(ratio: Fraction, sizes: np.ndarray | int) -> np.ndarray | int:
    """Return ``ceil(ratio * size)`` for each size, using integer arithmetic."""
    return -(-sizes * ratio.numerator // ratio.denominator)


def _profiles(
    block: Block, shingle_sets: RaggedArray, log_freqs: RaggedArray, threshold: Fraction
) -> Columns:
    sizes = shingle_sets.lengths
    n_shared = RaggedArray(log_freqs.values > 0, shingle_sets.offsets).sums()
    n_probed = np.where(
        sizes > 0, n_shared + 1 - compute_min_overlap(threshold, sizes), 0
    )
    n_indexed = (
        n_shared + 1 - compute_min_overlap(2 * threshold / (1 + threshold), sizes)
    )
    offsets = lengths_to_offsets(n_shared * (n_probed > 0))
    shared = RaggedArray(np.empty(offsets[-1], np.int64), offsets)
    digests = [None] * len(shingle_sets)
    home_shingles = np.zeros(len(shingle_sets), np.int64)
    for doc_index in np.flatnonzero(n_probed > 0):
        order = np.argsort(log_freqs[doc_index], kind="stable")[-n_shared[doc_index] :]
        shared[doc_index][:] = shingle_sets[doc_index].view(np.int64)[order]
        digests[doc_index] = xxhash.xxh3_128_digest(shingle_sets[doc_index].tobytes())
        prefix_log_freqs = log_freqs[doc_index][order[: max(n_indexed[doc_index], 1)]]
        home_shingles[doc_index] = shared[doc_index][prefix_log_freqs.argmax()]
    id_columns = block.number + np.arange(len(shingle_sets)), block.doc_ids, block.tags
    return (
        *id_columns,
        sizes,
        n_probed,
        n_indexed,
        digests,
        home_shingles,
        shared.to_list(),
    )
