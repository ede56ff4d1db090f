"""Tests for language detection with n-gram Bloom filters and false-positive correction."""

import numpy as np
import pyarrow as pa
import pytest

from postlens.llm.language_id import (
    LanguageFilters,
    detect_language,
    train_language_filters,
    hash_char_ngrams,
    filter_by_language_score,
)
from postlens.llm.ragged import RaggedArray
from postlens.llm.tables import read_table
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df


@pytest.fixture(scope="module")
def filters(spark, small_tables):
    return train_language_filters(read_table(spark, small_tables, "documents"))


def predict_languages(documents_df, filters):
    predictions_df = documents_df.select(
        "text", detect_language(documents_df.sparkSession, filters).alias("found")
    )
    return predictions_df.select("text", "found.*").collect()


def test_one_ngram_per_letter_regardless_of_case_or_adjacent_texts():
    ngrams = hash_char_ngrams(pa.array(["Été, 42 là", "", "?!", "éTÉ     LÀ"]), 4)
    assert ngrams.lengths.tolist() == [5, 0, 0, 5]
    assert ngrams[0].tolist() == ngrams[3].tolist()


def test_coverage_corrects_for_false_positives():
    rng = np.random.default_rng(0)
    dense_slots = (rng.random((1, 2**20)) < 0.8).astype(np.uint8)
    filters = LanguageFilters(("crowded", "empty"), dense_slots, 4)
    unseen_ngrams = RaggedArray(
        rng.integers(0, 2**32, 50_000, np.uint32), np.array([0, 50_000])
    )
    assert filters.false_positive_rates == pytest.approx([0.8**3, 0], abs=0.01)
    assert filters.coverage(unseen_ngrams)[0] == pytest.approx([0, 0], abs=0.02)


def test_supports_more_languages_than_fit_in_one_mask_byte(spark):
    # Synthetic languages, each with two unique letters.
    rows = [
        (f"l{n:02}", f"{chr(97 + 2 * n) * 3}{chr(98 + 2 * n)} " * 5) for n in range(11)
    ]
    invalid_rows = [(None, "zz"), ("x", None)]
    documents_df = spark.createDataFrame(
        rows + invalid_rows, "lang string, text string"
    )
    predictions = {
        row.text: row.lang_pred
        for row in predict_languages(documents_df, train_language_filters(documents_df))
    }
    assert all(predictions[text] == lang for lang, text in rows)
    assert predictions["zz"] == "l00"


def test_only_texts_without_letters_are_undetermined(spark, filters):
    predictions = predict_languages(create_documents_df(spark, EDGE_CASE_ROWS), filters)
    assert len(predictions) == len(EDGE_CASE_ROWS)
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (filters.languages if has_letter else ["und"])
        assert 0 <= row.score <= has_letter


def test_long_text_is_scored_without_truncation(spark, small_tables, filters):
    rows = read_table(spark, small_tables, "documents").collect()
    english, french = (
        " ".join(r.text for r in rows if r.lang == lang) for lang in ("en", "fr")
    )
    mixed_df = create_documents_df(spark, [(1, english[:20_000] + french[:40_000])])
    assert predict_languages(mixed_df, filters)[0].lang_pred == "fr"


def test_keeps_prose_and_rejects_unknown_scripts(spark, sample_rows, filters):
    invalid_rows = [
        (-1, None),
        (-2, "1234"),
        (-3, "これは日本語です"),
        (-4, "zxqj kvwz qqqx"),
    ]
    documents_df = create_documents_df(spark, [*sample_rows, *invalid_rows])
    filtered_df = filter_by_language_score(documents_df, filters)
    assert filtered_df.columns == documents_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        doc_id for doc_id, _ in sample_rows
    ]


def generate_zipf_texts(first_letter, alphabet_size, n_texts):
    """Generate 500-letter texts by sampling a large alphabet with a Zipf distribution."""
    weights = 1 / np.arange(1, alphabet_size + 1)
    samples = np.random.default_rng(0).choice(
        alphabet_size, (n_texts, 500), p=weights / weights.sum()
    )
    return [
        "".join(map(chr, code_points))
        for code_points in (samples + ord(first_letter)).tolist()
    ]


def create_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string")


@pytest.mark.parametrize(
    "alphabet", [("一", 5_000), ("ᐁ", 600)], ids=["han", "syllabics"]
)
def test_retains_large_alphabet_corpus_of_over_a_million_letters(spark, alphabet):
    documents_df = create_labelled_df(
        spark, [("large", text) for text in generate_zipf_texts(*alphabet, 2_400)]
    )
    filters = train_language_filters(documents_df)
    assert filter_by_language_score(documents_df, filters).count() == 2_400
    assert {row.score for row in predict_languages(documents_df, filters)} == {1}
    assert filters.false_positive_rates.max() < 0.031
    unknown_script_df = create_labelled_df(
        spark, [(None, text) for text in generate_zipf_texts("가", 2_000, 20)]
    )
    assert filter_by_language_score(unknown_script_df, filters).isEmpty()


def test_recognises_unseen_texts_in_large_alphabet(spark):
    texts = generate_zipf_texts("一", 5_000, 800)
    rows = [("zh" if i % 4 else None, text) for i, text in enumerate(texts)]
    documents_df = create_labelled_df(spark, rows)
    assert filter_by_language_score(
        documents_df, train_language_filters(documents_df)
    ).count() == len(rows)


def test_duplicate_training_texts_do_not_change_filters(spark):
    rows = [("en", "the night train"), ("en", "click here"), ("fr", "le train de nuit")]
    baseline = train_language_filters(create_labelled_df(spark, rows))
    with_duplicates = train_language_filters(
        create_labelled_df(spark, rows + [rows[1]] * 500)
    )
    assert np.array_equal(baseline.slots, with_duplicates.slots)


def test_training_without_labels_predicts_undetermined_and_keeps_texts_with_letters(
    spark,
):
    documents_df = spark.createDataFrame(
        [(None, "words"), (None, "")], "lang string, text string"
    )
    for training_df in (documents_df, documents_df.limit(0)):
        filters = train_language_filters(training_df)
        assert {
            (r.lang_pred, r.score) for r in predict_languages(documents_df, filters)
        } == {("und", 0)}
        assert filter_by_language_score(documents_df, filters).count() == 1
        assert predict_languages(documents_df.limit(0), filters) == []
