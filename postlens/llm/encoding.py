"""Encode texts as token IDs, caching results so each distinct word is tokenized only once."""

from __future__ import annotations

import functools
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from postlens.llm.ragged import RaggedArray
from postlens.llm.tasks import Batches, slice_by_size, split_text_batches

ID_TYPE = np.dtype("<u4")
BATCH_BYTES = 8 * 2**20

_CACHED_WORDS = 1_000_000
_CACHED_BYTES = 24 * 2**20
_WORDS_PER_CALL = 5_000
_WORDS_PER_OUTPUT = 200_000
_TRIAL_TEXT = "It's one of  the 12 tests,\n\n  isn't it?\nDéjà vu.\n\nYes;\nno ... \n"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def split_words(
    texts: pa.Array, separators: bytes = b" "
) -> tuple[pa.Array, RaggedArray]:
    """Split texts at safe token boundaries: between a visible character and a separator.

    Returns the distinct words, with whitespace preserved, and each text as indices into them.
    Only printable ASCII and two-byte characters from U+00C0 count as visible; a missed
    boundary only produces a longer word.
    """
    text_bytes = RaggedArray.of_bytes(texts)
    data = text_bytes.values
    sep_indices = np.flatnonzero(
        functools.reduce(np.logical_or, (data == b for b in separators))
    )
    prev_byte = data[sep_indices - 1]
    lead_byte = data.take(sep_indices - 2, mode="clip")
    is_visible = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | (
        (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[sep_indices[is_visible]] = is_boundary[text_bytes.offsets] = True
    bounds = np.flatnonzero(is_boundary)
    encoded = RaggedArray(data, bounds).to_binary().dictionary_encode()
    return encoded.dictionary, RaggedArray(
        encoded.indices.to_numpy(), np.searchsorted(bounds, text_bytes.offsets)
    )


def get_safe_separators(definition: str) -> bytes:
    """Return the separators that are safe to split on: spaces and, for most tokenizers, newlines."""
    encode = functools.partial(
        load_tokenizer(definition).encode, add_special_tokens=False
    )
    for separators in (b" \n", b" "):
        words, word_indices = split_words(pa.array([_TRIAL_TEXT]), separators)
        ids_per_word = [
            encode(word.decode()).ids
            for word in words.take(word_indices.values).to_pylist()
        ]
        if sum(ids_per_word, []) == encode(_TRIAL_TEXT).ids:
            return separators
    raise ValueError("this tokenizer reads a text differently from its words")


class WordCache:
    """Cache of the values that ``convert`` returns for each word.

    When full, it evicts the words that have had no cache hit since the last eviction.
    """

    def __init__(
        self, convert: Callable[[list[str]], RaggedArray], separators: bytes
    ) -> None:
        self._convert = convert
        self._separators = separators
        self._state = pa.array([], pa.large_binary()), convert([]), np.empty(0, bool)

    def look_up(self, texts: pa.Array) -> tuple[RaggedArray, RaggedArray]:
        """Return all cache entries and, for each text, the entry indices of its words."""
        cached_words, entries, is_reused = self._state
        if len(cached_words) > _CACHED_WORDS or cached_words.nbytes > _CACHED_BYTES:
            cached_words = cached_words.filter(is_reused)
            entries = entries.filter(is_reused)
            is_reused = np.zeros(len(cached_words), bool)
        words, word_indices = split_words(texts, self._separators)
        matches = pc.index_in(cached_words, words)
        is_hit = np.asarray(matches.is_valid())
        entry_indices = np.full(len(words), -1)
        entry_indices[matches.drop_null().to_numpy()] = np.flatnonzero(is_hit)

        new_words = words.filter(entry_indices < 0)
        entry_indices[entry_indices < 0] = len(cached_words) + np.arange(len(new_words))
        strings = new_words.cast(pa.large_string())
        new_entries = [
            self._convert(strings[start : start + _WORDS_PER_CALL].to_pylist())
            for start in range(0, len(strings), _WORDS_PER_CALL)
        ]
        entries = RaggedArray.joined([entries, *new_entries])
        is_reused = np.pad(is_reused | is_hit, (0, len(new_words)))
        self._state = pa.concat_arrays([cached_words, new_words]), entries, is_reused
        return entries, RaggedArray(
            entry_indices[word_indices.values], word_indices.offsets
        )


class Encoder:
    """A ``tokenizers`` JSON definition serialised with the job, so executors need no local file.

    Raises ``ValueError`` if tokenizing word by word differs from tokenizing the whole text.
    """

    def __init__(self, path: str) -> None:
        self.definition = Path(path).read_text(encoding="utf-8")
        self.separators = get_safe_separators(self.definition)
        self.vocabulary_size = (
            max(load_tokenizer(self.definition).get_vocab().values()) + 1
        )

    def encode(
        self, batches: Batches, end_id: int
    ) -> Iterator[tuple[pa.Array, RaggedArray]]:
        """Encode ``(doc_id, text)`` batches as document IDs and token IDs ending in ``end_id``."""
        cache = _get_token_id_cache(self.definition, self.separators)
        for batch in split_text_batches(batches, BATCH_BYTES):
            entries, entry_indices = cache.look_up(batch["text"])
            for span in slice_by_size(entry_indices.lengths, _WORDS_PER_OUTPUT):
                yield batch["doc_id"][span], entries.expand(
                    entry_indices.part(span)
                ).ended_by(end_id)


@functools.lru_cache(maxsize=1)
def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer once per process, single-threaded by default to suit a Spark task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@functools.lru_cache(maxsize=1)
def _get_token_id_cache(definition: str, separators: bytes) -> WordCache:
    tokenizer = load_tokenizer(definition)

    def encode_words(words: list[str]) -> RaggedArray:
        encodings = tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return RaggedArray.of_lists([encoding.ids for encoding in encodings], ID_TYPE)

    return WordCache(encode_words, separators)
