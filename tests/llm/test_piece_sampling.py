"""Tests that sampled segmentations are distinct, round-trip and have the reported probabilities."""

import itertools
import math
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from postlens.llm import piece_sampling
from postlens.llm.encoding import split_words, resolve_tokenizer_path
from postlens.llm.piece_lattice import Lattice, load_pieces
from postlens.llm.piece_sampling import decode_piece_ids, sample_segmentations
from postlens.llm.reports import PIECE_MODEL
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, serialize_token_ids

WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"


@pytest.fixture(scope="module")
def model() -> str:
    return resolve_tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_file=model)


def deserialize_token_ids(row) -> tuple[int, ...]:
    return tuple(np.frombuffer(row.ids, "<u4").tolist())


def compute_segmentation_probabilities(
    model, processor, text, alpha
) -> dict[tuple, float]:
    scores = load_pieces(Path(model).read_bytes()).scores

    def iter_segmentations(suffix):
        if not suffix:
            yield ()
        for length in range(1, len(suffix) + 1):
            if (
                piece_id := processor.piece_to_id(suffix[:length])
            ) != processor.unk_id():
                yield from (
                    (piece_id, *tail) for tail in iter_segmentations(suffix[length:])
                )

    segmentations = iter_segmentations(processor.normalize(text))
    weights = {ids: math.exp(alpha * scores[list(ids)].sum()) for ids in segmentations}
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def test_samples_are_distinct_and_decode_to_original_text(
    spark, documents, rows, model, library
):
    samples_df = sample_segmentations(documents, model, samples=3)
    samples_by_doc = defaultdict(list)
    for row in samples_df.withColumn("text", decode_piece_ids(spark, model)).collect():
        assert row.lossless and row.text == (
            library.decode(list(deserialize_token_ids(row))) or ""
        )
        assert max(row.log_probability, row.log_inclusion) <= 1e-9
        samples_by_doc[row.doc_id, row.text].append(deserialize_token_ids(row))
    row_counts = Counter((doc_id, text or "") for doc_id, text in rows)
    assert samples_by_doc.keys() == row_counts.keys()
    for (doc_id, text), segmentations in samples_by_doc.items():
        assert len(segmentations) == len(set(segmentations)) * row_counts[doc_id, text]
        assert len(set(segmentations)) == 3 or len(text) < 10


def test_short_text_yields_all_segmentations_with_inclusion_probability_one(
    spark, model, library
):
    expected = compute_segmentation_probabilities(model, library, "tea at", 0.3)
    actual = sample_segmentations(
        create_documents_df(spark, [(1, "tea at")]), model, 100, 0.3
    ).collect()
    assert len(actual) == len(expected) > 20
    assert {
        deserialize_token_ids(r): math.exp(r.log_probability) for r in actual
    } == pytest.approx(expected)
    assert {row.log_inclusion for row in actual} == {0}


@pytest.mark.parametrize("steps_per_expansion", [1, 64])
def test_samples_without_replacement_with_unbiased_inclusion_scores(
    model, library, monkeypatch, steps_per_expansion
):
    monkeypatch.setattr(piece_sampling, "_STEPS_PER_EXPANSION", steps_per_expansion)
    trials = 20_000
    probabilities = compute_segmentation_probabilities(model, library, "to be", 0.15)
    keys = np.random.default_rng(0).integers(0, 2**62, trials)
    batch = pa.record_batch({"doc_id": keys, "key": keys, "text": ["to be"] * trials})
    pieces = load_pieces(Path(model).read_bytes())
    words, texts = split_words(pieces.normalise(batch["text"]))
    columns = piece_sampling._build_sample_rows(
        pieces, Lattice(pieces, words, 0.15), batch, texts, 3
    )
    frequencies, estimates = Counter(), Counter()
    for log_probability, log_inclusion, ids in zip(
        *columns[2:4], columns[4].to_pylist()
    ):
        frequencies[ids] += 1 / trials
        estimates[ids] += math.exp(log_probability - log_inclusion) / trials

    inclusion_probs = Counter()
    for sample in itertools.permutations(probabilities, 3):
        a, b, c = (probabilities[ids] for ids in sample)
        inclusion_probs.update(dict.fromkeys(sample, a * b / (1 - a) * c / (1 - a - b)))
    for ids, probability in probabilities.items():
        assert frequencies[serialize_token_ids(ids)] == pytest.approx(
            inclusion_probs[ids], abs=0.012
        )
        assert estimates[serialize_token_ids(ids)] == pytest.approx(
            probability, abs=0.008
        )


def test_samples_depend_only_on_seed_and_row(spark, documents, model):
    def collect_samples(df, seed):
        samples_df = sample_segmentations(df, model, seed=seed).filter("doc_id > 9000")
        return sorted(samples_df.select("doc_id", "sample", "ids").collect())

    subset_df = create_documents_df(spark, EDGE_CASE_ROWS).repartition(5)
    assert (
        collect_samples(documents, 1)
        == collect_samples(subset_df, 1)
        != collect_samples(subset_df, 2)
    )


def test_handles_edge_case_ids_boundary_marker_and_empty_input(
    spark, no_documents, model, library
):
    id_lists = [[], [1, *library.encode("hi"), 2], [library.piece_to_id("<0xE2>")]]
    ids_df = spark.createDataFrame(
        [(None,), *((serialize_token_ids(ids),) for ids in id_lists)], "ids binary"
    )
    decoded = [
        row[0] for row in ids_df.select(decode_piece_ids(spark, model)).collect()
    ]
    assert decoded == [None, "", "hi", "\N{REPLACEMENT CHARACTER}"]
    assert (
        not sample_segmentations(
            create_documents_df(spark, [(1, f"a{WORD_BOUNDARY_MARKER}b")]), model
        )
        .first()
        .lossless
    )
    assert sample_segmentations(no_documents, model).isEmpty()
