"""Tests that the corpus reports match their reference SQL queries."""

import os
import zlib

import duckdb
import pyarrow as pa
import pytest

from postlens.llm import reports
from postlens.llm.__main__ import main
from postlens.llm.tables import SCHEMAS
from postlens.session import overridden
from tests.comparison import assert_same_rows


@pytest.mark.parametrize(
    ("report", "statement"),
    [
        (reports.near_copies, reports.NEAR_COPIES_SQL),
        (reports.language_model_scores, reports.WORD_FREQUENCY_SCORES_SQL),
        (reports.url_verdicts, reports.URL_VERDICTS_SQL),
        (reports.exact_copies, reports.EXACT_COPIES_SQL),
        (reports.nearest_vectors, reports.NEAREST_VECTORS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_report_matches_reference_sql(spark, medium_tables, report, statement):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = os.path.join(medium_tables, f"{name}.parquet")
            connection.read_parquet(path).create_view(name)
        ids = [
            doc_id
            for (doc_id,) in connection.sql("SELECT doc_id FROM documents").fetchall()
        ]
        held_out_ids = [
            doc_id for doc_id in ids if zlib.crc32(str(doc_id).encode()) % 7 == 2
        ]
        connection.register("held_out_documents", pa.table({"doc_id": held_out_ids}))
        expected = connection.sql(statement).to_arrow_table()
    with overridden(spark, {"spark.sql.codegen.wholeStage": "true"}):
        assert_same_rows(
            report(spark, medium_tables).select(expected.column_names), expected
        )


def test_detects_language_of_held_out_documents(spark, medium_tables):
    ground_truth_df = spark.read.parquet(
        os.path.join(medium_tables, "documents.parquet")
    )
    predictions_df = reports.document_languages(spark, medium_tables).join(
        ground_truth_df, "doc_id"
    )
    accuracy, min_score, max_score = (
        predictions_df.filter("held_out")
        .selectExpr("avg(int(lang = lang_pred))", "min(score)", "max(score)")
        .first()
    )
    assert accuracy > 0.97
    assert 0 <= min_score <= max_score <= 1


def test_cli_writes_report(spark, small_tables, tmp_path):
    main(["url_verdicts", small_tables, str(tmp_path / "out")])
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert_same_rows(output_df, reports.url_verdicts(spark, small_tables))
