"""Tests for token counts, sequence packing and token files against the reference tokenizer."""

import itertools
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from postlens.llm import encoding
from postlens.llm.bit_packing import TokenReader, get_bit_width, pack_bits, unpack_bits
from postlens.llm.encoding import WordCache, split_words, resolve_tokenizer_path
from postlens.llm.packing import (
    DocumentChunk,
    assemble_sequences,
    pack_best_fit,
    pack_documents,
)
from postlens.llm.ragged import RaggedArray
from postlens.llm.reports import BYTE_TOKENIZER, WORD_TOKENIZER
from postlens.llm.token_counts import count_tokens, count_merged_symbols
from postlens.llm.token_files import read_manifest, read_token_files, write_token_files
from postlens.session import SHUFFLE_PARTITIONS, overridden
from tests.llm.corpora import (
    collect_row_counts,
    serialize_token_ids,
    reference_token_ids,
)

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\u00a0",
    "\u2003",
    "a",
    "É",
    "\u0301",
    "'s",
    "7",
    "<|endoftext|>",
]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=3)
)
def test_per_word_tokenisation_matches_full_text(texts):
    words, encoded_texts = split_words(pa.array(texts), b" \n")
    for name, (text, word_indices) in itertools.product(
        [BYTE_TOKENIZER, WORD_TOKENIZER], list(zip(texts, encoded_texts))
    ):
        ids_per_word = [
            reference_token_ids(name, words[index].as_py().decode())
            for index in word_indices
        ]
        assert sum(ids_per_word, []) == reference_token_ids(name, text)


def test_cache_eviction_retains_recurring_words(monkeypatch):
    cache_misses = []

    def encode_words(words):
        cache_misses.extend(words)
        return RaggedArray.of_lists([word.encode() for word in words], np.uint8)

    monkeypatch.setattr(encoding, "_CACHED_WORDS", 3)
    cache = WordCache(encode_words, b" ")
    for text in ("the a b", "the c", "", "the d a"):
        entries, words = cache.look_up(pa.array([text]))
        assert entries.expand(words).values.tobytes() == text.encode()
    assert cache_misses == ["the", " a", " b", " c", " d", " a"]


def test_bpe_merges_apply_by_rank_then_left_to_right():
    assert (
        count_merged_symbols(
            list("abc"), {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}
        )
        == 2
    )
    assert count_merged_symbols(list("aaa"), {("a", "a"): 0, ("aa", "a"): 1}) == 1
    assert count_merged_symbols(list("aaa"), {("a", "a"): 0, ("a", "aa"): 1}) == 2


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_token_counts_match_reference_tokenizer(documents, rows, name):
    counts_df = count_tokens(documents, resolve_tokenizer_path(name))
    assert collect_row_counts(counts_df, "doc_id", "n_bytes", "n_tokens") == Counter(
        (doc_id, len((text or "").encode()), len(reference_token_ids(name, text)))
        for doc_id, text in rows
    )


def test_best_fit_selects_tightest_window_and_emits_fullest():
    chunks = [DocumentChunk(0, 0, length, length, b"") for length in (6, 7, 2, 5, 4)]
    windows = pack_best_fit(chunks, length=10, open_windows=2)
    assert [([chunk.length for chunk in w.pieces], w.leftover) for w in windows] == [
        ([7, 2], False),
        ([6, 4], False),
        ([5], True),
    ]


def test_packs_each_token_once_without_gaps_and_with_little_padding(documents, rows):
    length = 1024
    chunks_df = pack_documents(
        documents, resolve_tokenizer_path(BYTE_TOKENIZER), 1, length, open_windows=16
    )
    expected = Counter()
    for doc_id, text in rows:
        ids = [*reference_token_ids(BYTE_TOKENIZER, text), 1]
        for start in range(0, len(ids), length):
            expected[
                doc_id,
                start,
                len(ids),
                serialize_token_ids(ids[start : start + length]),
            ] += 1
    assert (
        collect_row_counts(chunks_df, "doc_id", "start", "doc_tokens", "ids")
        == expected
    )

    ids_by_sequence = defaultdict(bytes)
    for chunk in chunks_df.orderBy("offset").collect():
        assert (4 * chunk.offset, 4 * chunk.length) == (
            len(ids_by_sequence[chunk.sequence_id]),
            len(chunk.ids),
        )
        ids_by_sequence[chunk.sequence_id] += chunk.ids
    sizes = [len(ids) // 4 for ids in ids_by_sequence.values()]
    assert max(sizes) == length
    assert sum(sizes) > 0.98 * length * len(sizes)

    for sequence in assemble_sequences(chunks_df, pad_id=7, length=length).collect():
        pad_length = (
            0 if sequence.n_tokens.bit_count() == 1 else length - sequence.n_tokens
        )
        assert sequence.ids == ids_by_sequence[
            sequence.sequence_id
        ] + serialize_token_ids([7] * pad_length)


def test_merges_partial_sequences_across_partitions(spark):
    documents = spark.range(0, 8, 1, 8).selectExpr("id AS doc_id", "'short' AS text")
    chunks_df = pack_documents(documents, resolve_tokenizer_path(BYTE_TOKENIZER), 1)
    (sequence,) = assemble_sequences(chunks_df, pad_id=0).collect()
    assert (sequence.n_tokens, len(sequence.ids)) == (16, 16 * 4)


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_round_trips_at_every_width(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 37).astype(np.uint32)
    packed = pack_bits(ids, bits)
    assert len(packed) == 5 * bits
    assert int.from_bytes(packed, "little") == sum(
        int(x) << i * bits for i, x in enumerate(ids)
    )
    assert unpack_bits(packed, bits)[:37].tolist() == ids.tolist()


def test_bit_width_is_minimal_and_overflow_is_rejected():
    assert [get_bit_width(size) for size in (1, 2, 3, 32_000, 65_536, 65_537)] == [
        1,
        1,
        2,
        15,
        16,
        17,
    ]
    with pytest.raises(ValueError, match="does not fit"):
        pack_bits(np.array([8], np.uint32), 3)


def place_in_files(row):
    doc_id, text = row
    digest = xxhash.xxh64_digest((text or "").encode(), seed=42)
    return doc_id is not None, doc_id or 0, int.from_bytes(digest, signed=True)


def test_token_files_support_sequential_and_random_access(
    spark, documents, rows, tmp_path
):
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER)
    write_token_files(
        documents, str(tmp_path), tokenizer_path, end_id=70_000, file_bytes=1
    )
    (tmp_path / "00000000-000000-lost.tokens").write_bytes(b"left by a lost executor")

    expected, token_stream = Counter(), []
    for doc_id, text in sorted(rows, key=place_in_files):
        ids = [*reference_token_ids(BYTE_TOKENIZER, text), 70_000]
        expected[doc_id, len(token_stream), len(ids), serialize_token_ids(ids)] += 1
        token_stream += ids
    actual_df = read_token_files(spark, str(tmp_path))
    assert (
        collect_row_counts(actual_df, "doc_id", "start", "n_tokens", "ids") == expected
    )

    for entry in read_manifest(spark, str(tmp_path)).collect():
        reader = TokenReader(pa.memory_map(str(tmp_path / entry.file)))
        assert reader.bits == 17
        for start, stop in np.sort(
            np.random.default_rng(0).integers(0, entry.n_tokens, (20, 2))
        ):
            expected_ids = token_stream[entry.start + start : entry.start + stop]
            assert reader.read(start, stop).tolist() == expected_ids
    with pytest.raises(FileExistsError):
        write_token_files(documents, str(tmp_path), tokenizer_path, end_id=2)


@pytest.mark.parametrize("text, partitions", [("string(id)", 1), ("'the same'", 16)])
def test_skewed_doc_id_is_spread_across_write_tasks(spark, tmp_path, text, partitions):
    range_df = spark.range(0, 1600, 1, partitions)
    documents = range_df.selectExpr(
        "IF(id % 2 = 0, 801, id) AS doc_id", f"{text} AS text"
    )
    with overridden(
        spark, {SHUFFLE_PARTITIONS: 8, "spark.sql.adaptive.enabled": False}
    ):
        write_token_files(
            documents, str(tmp_path), resolve_tokenizer_path(BYTE_TOKENIZER), 2
        )
    assert (
        max(file.n_documents for file in read_manifest(spark, str(tmp_path)).collect())
        < 400
    )

    output_rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    input_rows = documents.collect()
    assert [row.doc_id for row in output_rows] == sorted(
        row.doc_id for row in input_rows
    )
    assert Counter((row.doc_id, row.ids) for row in output_rows) == Counter(
        (
            row.doc_id,
            serialize_token_ids([*reference_token_ids(BYTE_TOKENIZER, row.text), 2]),
        )
        for row in input_rows
    )


def test_empty_input_produces_empty_outputs(spark, no_documents, tmp_path):
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER)
    assert count_tokens(no_documents, tokenizer_path).isEmpty()
    assert pack_documents(no_documents, tokenizer_path, 1).isEmpty()
    write_token_files(no_documents, str(tmp_path), tokenizer_path, 2)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
