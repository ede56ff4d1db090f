"""Count byte-pair encoding (BPE) tokens without materialising the token sequences.

Each word starts as a linked list of symbols, with mergeable adjacent pairs in a heap ordered by
rank. Each merge removes one symbol, so the token count is the initial symbol count minus the
number of merges. Counting runs within each input partition and needs no shuffle.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterator, Mapping
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from postlens.llm.encoding import BATCH_BYTES, Encoder, WordCache, load_tokenizer
from postlens.llm.ragged import RaggedArray
from postlens.llm.tasks import (
    Batches,
    Columns,
    select_id_and_text,
    map_partitions,
    split_text_batches,
)

_UNSUPPORTED_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_STEM_CACHE_SIZE = 100_000


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row.

    ``tokenizer_path`` is a byte-level BPE file from the ``tokenizers`` library. Counts match that
    library's: special tokens in the text count as one token each, and none are added. Null and
    empty texts have zero bytes and tokens. Duplicate rows and rows with null ids are also counted.
    """
    encoder = Encoder(tokenizer_path)
    config = json.loads(encoder.definition)
    model = config["model"]
    is_byte_level = model["type"] == "BPE" and "ByteLevel" in json.dumps(
        config["pre_tokenizer"]
    )
    if not is_byte_level or any(model.get(option) for option in _UNSUPPORTED_OPTIONS):
        raise ValueError(f"{tokenizer_path} is not a plain byte-level BPE tokenizer")

    def count_partition_tokens(batches: Batches) -> Iterator[Columns]:
        cache = _get_token_count_cache(encoder.definition, encoder.separators)
        for batch in split_text_batches(batches, BATCH_BYTES):
            counts, word_indices = cache.look_up(batch["text"])
            totals = RaggedArray(
                counts.values[word_indices.values], word_indices.offsets
            ).sums()
            yield batch["doc_id"], pc.binary_length(batch["text"]), totals

    texts = select_id_and_text(documents, id_column, text_column)
    return map_partitions(
        texts, count_partition_tokens, "doc_id long, n_bytes long, n_tokens long"
    )


def count_merged_symbols(
    symbols: list[str], ranks: Mapping[tuple[str, str], int]
) -> int:
    """Count the symbols left after BPE merging, lowest rank first and leftmost first on ties."""
    size = len(symbols)
    get_rank = ranks.get
    initial_ranks = enumerate(map(get_rank, zip(symbols, symbols[1:])))
    heap = [(rank, left) for left, rank in initial_ranks if rank is not None]
    heapify(heap)
    # An empty sentinel symbol, which never merges, makes the linked list circular.
    symbols = [*symbols, ""]
    next_index = [*range(1, size + 1), 0]
    prev_index = [size, *range(size)]
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ""
        previous = prev_index[left]
        following = next_index[right]
        next_index[left], prev_index[following] = following, left
        n_merges += 1
        if (rank := get_rank((symbols[previous], merged))) is not None:
            heappush(heap, (rank, previous))
        if (rank := get_rank((merged, symbols[following]))) is not None:
            heappush(heap, (rank, left))
    return size - n_merges


@functools.lru_cache(maxsize=1)
def _get_token_count_cache(definition: str, separators: bytes) -> WordCache:
    """Return a cache of per-word token counts.

    The ``tokenizers`` library only normalises and pre-tokenizes; BPE merges are applied here.
    """
    tokenizer = load_tokenizer(definition)
    normalise = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    config = json.loads(definition)
    word_suffix = config["model"].get("end_of_word_suffix") or ""
    ranks = {
        tuple(pair.split(" ") if isinstance(pair, str) else pair): rank
        for rank, pair in enumerate(config["model"]["merges"])
    }
    special_tokens = sorted(
        (token["content"] for token in config["added_tokens"]), key=len
    )
    special_pattern = re.compile(
        "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
    )

    @functools.lru_cache(_STEM_CACHE_SIZE)
    def count_subwords(pre_token: str) -> int:
        return count_merged_symbols(
            [*pre_token[:-1], pre_token[-1] + word_suffix], ranks
        )

    def count_word_tokens(word: str) -> int:
        plain_parts = special_pattern.split(word)
        total = len(plain_parts) - 1
        for part in plain_parts:
            for pre_token, _ in pre_tokenize(normalise(part)):
                total += count_subwords(pre_token)
        return total

    def count_batch_tokens(words: list[str]) -> RaggedArray:
        return RaggedArray(
            np.fromiter(map(count_word_tokens, words), np.int32),
            np.arange(len(words) + 1),
        )

    return WordCache(count_batch_tokens, separators)
