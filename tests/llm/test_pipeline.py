"""Tests that each corpus pipeline stage drops exactly the expected documents."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from postlens.llm.reports import BYTE_TOKENIZER
from postlens.llm.tables import SCHEMAS, read_table
from postlens.sources.files import write_and_read_back
from tests.llm.corpora import CONFLICTING_COLUMNS, reference_token_ids


@pytest.fixture(scope="module")
def corpus(spark, small_tables):
    """Return twelve clean documents plus synthetic invalid, duplicate and near-duplicate ones."""
    sample_rows = (
        read_table(spark, small_tables, "documents").filter("n_chars > 2000").collect()
    )
    clean_rows = [
        (doc_id, row.text, row.lang) for doc_id, row in enumerate(sample_rows[:12])
    ]
    texts = [text for _, text, _ in clean_rows]
    invalid_rows = [
        (20, None, "en"),
        (21, "", None),
        (22, "12 34", "en"),
        (23, "日本語です", None),
    ]
    duplicates = [(30, texts[0], None), (None, texts[1], None), clean_rows[2]]
    near_duplicates = [
        (40, texts[3] + " the end", None),
        (41, (texts[4] + " ") * 50, None),
    ]
    rows = [
        (*row, None, None)
        for row in [*clean_rows, *invalid_rows, *duplicates, *near_duplicates]
    ]
    return spark.createDataFrame(rows, SCHEMAS["documents"])


def test_filter_stages_retain_clean_rows_unchanged(spark, corpus, tmp_path):
    documents_df = corpus.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS}
    )
    input_rows = set(documents_df.collect())
    expected = [
        [*range(12), 30, None, 2, 40, 41],
        [*range(1, 12), 30, 40, 41],
        [*range(1, 12), 30],
    ]
    for (name, stage), expected_ids in zip(corpus_pipeline.STAGES, expected):
        documents_df = write_and_read_back(
            stage(spark, documents_df, ""), str(tmp_path / name)
        )
        output_rows = documents_df.collect()
        assert sorted((row.doc_id for row in output_rows), key=str) == sorted(
            expected_ids, key=str
        )
        assert set(output_rows) <= input_rows


@pytest.mark.parametrize("empty", [False, True])
def test_pipeline_packs_all_retained_documents(spark, corpus, tmp_path, empty):
    documents_df = corpus.filter(lit(not empty))
    documents_df.write.parquet(str(tmp_path / "documents.parquet"))
    token_counts_df = (
        corpus_pipeline.run(spark, str(tmp_path)).groupBy("doc_id").sum("length")
    )
    assert dict(token_counts_df.collect()) == {
        row.doc_id: len(reference_token_ids(BYTE_TOKENIZER, row.text)) + 1
        for row in documents_df.filter(
            "doc_id BETWEEN 1 AND 11 OR doc_id = 30"
        ).collect()
    }
