"""Language identification with bit-sliced Bloom filters over character n-grams.

Each language has a Bloom filter of its n-grams. The filters share their hash functions
and are stored side by side, one bit per language in each slot, so that the AND of an n-gram's
slots is the mask of all languages that contain it. A text is assigned the language with the
most hits, after correcting for expected false positives.
"""

from __future__ import annotations

import functools
import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    count,
    expr,
    lit,
    xxhash64,
)

from postlens.llm.ragged import RaggedArray, lengths_to_offsets
from postlens.llm.tasks import (
    Batches,
    Columns,
    map_partitions,
    ship_library,
    slice_texts_by_bytes,
    sanitise_text,
)
from postlens.primitives.joins import measure_size, skew_safe_join
from postlens.primitives.reuse import materialise

UNDETERMINED = "und"

_MAX_LANGUAGES = 512
_HASH_BITS = 32
_MIN_SLOT_BITS = 20
# Keeps the false positive rate at about 3% or less.
_SLOTS_PER_NGRAM = 8
# Odd multipliers: one per Bloom hash function, and one for mixing characters into an n-gram hash.
_SLOT_HASH_MULTIPLIERS = (0x2C1B3C6D, 0x297A2D39, 0x7FEB352D)
_NGRAM_HASH_MULTIPLIER = 0x9E3779B1
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_BATCH_BYTES = 2 * 2**20


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters for all languages: bit ``i % 8`` of ``slots[i // 8]`` belongs to language ``i``.

    Every eight languages use the greater of 1 MiB and 8 to 16 bytes per n-gram of the largest language.
    """

    languages: tuple[str, ...]
    slots: np.ndarray
    gram_length: int

    @functools.cached_property
    def false_positive_rates(self) -> np.ndarray:
        """The estimated false positive rate of each language's Bloom filter."""
        set_bits = [
            np.bincount(plane, minlength=256) @ _BITS_OF_BYTE for plane in self.slots
        ]
        return (np.ravel(set_bits)[: len(self.languages)] / self.slots.shape[1]) ** len(
            _SLOT_HASH_MULTIPLIERS
        )

    def coverage(self, ngrams: RaggedArray) -> np.ndarray:
        """Estimate the fraction of each text's n-grams that occur in each language."""
        indices = [
            ngrams.values * factor >> _count_unused_hash_bits(self.slots)
            for factor in _SLOT_HASH_MULTIPLIERS
        ]
        bin_offsets = ngrams.owners() * 256
        popcounts = []
        for plane in self.slots:
            masks = functools.reduce(np.bitwise_and, map(plane.take, indices))
            histogram = np.bincount(bin_offsets + masks, minlength=256 * len(ngrams))
            popcounts.append(histogram.reshape(-1, 256) @ _BITS_OF_BYTE)
        hits = np.hstack(popcounts)[:, : len(self.languages)]
        fp_rates = self.false_positive_rates
        return (hits / np.maximum(ngrams.lengths, 1)[:, None] - fp_rates) / (
            1 - fp_rates
        )

    def decide(self, texts: pa.Array) -> pa.StructArray:
        ngrams = hash_char_ngrams(texts, self.gram_length)
        label_indices = np.full(len(ngrams), len(self.languages))
        scores = np.zeros(len(ngrams))
        if self.languages:
            coverage = self.coverage(ngrams)
            label_indices = np.where(
                ngrams.lengths > 0, coverage.argmax(axis=1), label_indices
            )
            scores = coverage.max(axis=1).clip(0, 1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(label_indices)
        columns = [labels, pa.array(scores), pa.array(ngrams.lengths)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "n_letters"])


def train_language_filters(
    documents: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    gram_length: int = 4,
    min_ratio: float = 0.1,
) -> LanguageFilters:
    """Count the n-grams of all labelled texts and build a Bloom filter per language.

    There is no minimum count: the filters are sized to hold every n-gram. An n-gram is added to a
    language if its relative frequency there is at least ``min_ratio`` of its highest in any language,
    so quotations and mislabelled texts count towards the language they are written in.

    Rows with no label or no letters are ignored; a text is counted once per distinct label.
    """
    if gram_length < 2:
        raise ValueError("gram_length must be at least 2")

    def count_ngrams(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for span in slice_texts_by_bytes(texts, _BATCH_BYTES):
                    hashes = hash_char_ngrams(texts[span], gram_length).values
                    ngrams, frequencies = np.unique(hashes, return_counts=True)
                    yield pa.repeat(language, len(ngrams)), ngrams, frequencies

    label = col(language_column).cast("string").alias("lang")
    labelled = documents.select(label, sanitise_text(text_column)).filter(
        "lang IS NOT NULL"
    )
    partial_counts = map_partitions(
        _deduplicate_texts(labelled), count_ngrams, "lang string, gram long, uses long"
    )
    counts = materialise(
        partial_counts.groupBy("lang", "gram").agg(F.sum("uses").alias("uses"))
    )
    language_stats = (
        counts.groupBy("lang").agg(F.sum("uses"), count("*")).take(_MAX_LANGUAGES + 1)
    )
    if len(language_stats) > _MAX_LANGUAGES:
        raise ValueError(
            f"{language_column} names more than {_MAX_LANGUAGES} languages"
        )
    totals = {language: total for language, total, _ in sorted(language_stats)}
    max_ngrams = max((n_distinct for _, _, n_distinct in language_stats), default=0)
    slots = _populate_filter_slots(counts, totals, max_ngrams, min_ratio)
    return LanguageFilters(tuple(totals), slots, gram_length)


def detect_language(
    spark: SparkSession, filters: LanguageFilters, text_column: str = "text"
) -> Column:
    """Return a struct of ``lang_pred``, ``score`` and ``n_letters``, based only on the full text.

    The score, from 0 to 1, is the fraction of the text's n-grams found in the language, corrected
    for false positives. Ties are broken by language name. The result is ``und`` with score 0 if
    the text is null or has no letters, or if no languages were trained.
    """
    ship_library(spark)
    filters_bc = spark.sparkContext.broadcast(filters)

    @arrow_udf("lang_pred string, score double, n_letters long")
    def predict_language(texts: pa.Array) -> pa.Array:
        results = [
            filters_bc.value.decide(texts[span])
            for span in slice_texts_by_bytes(texts, _BATCH_BYTES)
        ]
        return pa.concat_arrays(results)

    return predict_language(sanitise_text(text_column))


def filter_by_language_score(
    documents: DataFrame,
    filters: LanguageFilters,
    min_score: float = 0.2,
    text_column: str = "text",
) -> DataFrame:
    """Return, unchanged, the rows whose text contains a letter and scores at least ``min_score``.

    If no languages were trained, scores are uninformative and only the letter check applies.
    """
    prediction = detect_language(documents.sparkSession, filters, text_column)
    threshold = min_score if filters.languages else 0
    return documents.filter(
        (prediction["n_letters"] > 0) & (prediction["score"] >= threshold)
    )


def hash_char_ngrams(texts: pa.Array, length: int) -> RaggedArray:
    """For each letter, hash the ``length`` characters starting one position before it.

    Letters are lower-cased. Non-letters and text boundaries all map to the same blank value.
    A CJK character is a whole syllable or word, and longer sequences rarely recur across
    texts, so its n-gram is just the character itself and the preceding one.
    """
    strings = texts.to_pylist()
    padding = " " * length
    code_points = np.frombuffer(
        f" {padding.join(strings)}{padding}".encode("utf-32-le"), np.uint32
    )
    lowercased = _get_lowercase_table().take(code_points)
    n_windows = len(lowercased) - length + 1
    hashes = np.zeros(n_windows, np.uint32)
    starts = np.flatnonzero(lowercased[1:] != 0)
    cjk_starts = np.flatnonzero(_get_cjk_mask().take(code_points[1:]))
    for offset in range(length):
        hashes += lowercased[offset : offset + n_windows]
        hashes *= _NGRAM_HASH_MULTIPLIER
        hashes ^= hashes >> 15
        if offset < 2:
            bigram_hashes = hashes[cjk_starts]
    hashes[cjk_starts] = bigram_hashes
    text_offsets = lengths_to_offsets([len(string) + length for string in strings])
    return RaggedArray(hashes[starts], np.searchsorted(starts, text_offsets))


@functools.cache
def _get_lowercase_table() -> np.ndarray:
    """Return a lookup table from code point to lower-case code point, with 0 for non-letters."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(c.lower()[0]) if c.isalpha() else 0 for c in characters), np.uint32
    )


@functools.cache
def _get_cjk_mask() -> np.ndarray:
    """Return a boolean mask, indexed by code point, of wide East Asian (CJK) letters."""
    is_cjk = _get_lowercase_table() != 0
    letters = np.flatnonzero(is_cjk)
    is_cjk[letters] = [
        unicodedata.east_asian_width(chr(code_point)) == "W" for code_point in letters
    ]
    return is_cjk


def _deduplicate_texts(labelled: DataFrame) -> DataFrame:
    """Deduplicate on ``lang`` and ``text``, comparing full texts only for rows that share a hash."""
    keyed = labelled.withColumn("key", xxhash64("lang", "text"))
    duplicate_keys = measure_size(
        keyed.groupBy("key").count().filter("count > 1").select("key")
    )
    unique_rows = skew_safe_join(keyed, duplicate_keys, ["key"], "anti")
    candidate_duplicates = skew_safe_join(keyed, duplicate_keys, ["key"], "semi")
    return unique_rows.unionByName(candidate_duplicates.distinct()).drop("key")


def _count_unused_hash_bits(slots: np.ndarray) -> int:
    """Return the number of low-order hash bits not needed to index a slot."""
    return _HASH_BITS - (slots.shape[1] - 1).bit_length()


def _populate_filter_slots(
    counts: DataFrame, totals: dict[str, int], max_ngrams: int, min_ratio: float
) -> np.ndarray:
    """Set each language's bit in the slots of its n-grams, collecting eight slots per row."""
    slot_bits = min(
        max((max_ngrams * _SLOTS_PER_NGRAM).bit_length(), _MIN_SLOT_BITS), _HASH_BITS
    )
    slots = np.zeros((-(-len(totals) // 8), 2**slot_bits), np.uint8)
    if not totals:
        return slots
    language_index = array_position(lit(list(totals)), col("lang")).cast("int") - 1
    shift = _count_unused_hash_bits(slots)
    slot_exprs = [
        f"shiftright(gram * {factor} % {2**_HASH_BITS}, {shift})"
        for factor in _SLOT_HASH_MULTIPLIERS
    ]
    packed_masks = (
        counts.withColumn("language", language_index)
        .withColumn("share", col("uses") / lit(list(totals.values()))[col("language")])
        .withColumn("ratio", expr("share / max(share) OVER (PARTITION BY gram)"))
        .filter(col("ratio") >= min_ratio)
        .selectExpr("language", f"explode(array({', '.join(slot_exprs)})) AS slot")
        .groupBy(expr(f"((language DIV 8) * {2**slot_bits} + slot) DIV 8 AS place"))
        .agg(expr("bit_or(shiftleft(1L, int(slot % 8) * 8 + language % 8)) AS masks"))
        .toArrow()
    )
    slots.ravel().view("<i8")[packed_masks["place"].to_numpy()] = packed_masks[
        "masks"
    ].to_numpy()
    return slots
