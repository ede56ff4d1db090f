"""Tests that each report with a reference SQL query returns the same rows as that query."""

import pyarrow.parquet as pq
import pytest

from postlens.plans.catalogue import get_reports, get_sql_statements
from postlens.schemas import TABLES
from postlens.session import overridden
from tests.comparison import assert_same_rows, run_sql

# Together, these reports cover every code path specific to large word lists, large joins and hot keys.
REPORTS_WITH_SIZE_LIMITS = [
    "posts_to_facts",
    "scored_posts",
    "route_posts",
    "word_totals_join",
    "collocation_scorer",
    "early_retweets",
    "word_trends",
    "trends_job",
    "sentiment_job",
]
# The test session disables whole-stage codegen for speed on small inputs, but users run with it enabled.
CODEGEN_REPORTS = [
    "trends_job",
    "ingest_topics_job",
    "sentiment_job",
    "preview_job",
    "archive_job",
]
SENSITIVE_TO_EMPTY_INPUT = [
    "trends_job",
    "trends_backfill",
    "land_feed_posts",
    "archive_job",
    "collect_until",
    "route_posts",
    "sentiment_timeline",
    "hashtag_communities",
    "word_hashtag_rollup",
    "approx_heavy_pairs",
    "keyword_rank",
    "sentiment_classifier",
    "topic_clusters",
]


def assert_report_matches_sql(spark, name, data_dir):
    assert_same_rows(
        get_reports()[name](spark, data_dir),
        run_sql(get_sql_statements()[name], data_dir),
    )


@pytest.fixture(scope="module")
def empty_tables(small_tables, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty-tables")
    for name in TABLES:
        schema = pq.read_schema(f"{small_tables}/{name}.parquet")
        pq.write_table(schema.empty_table(), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("name", get_sql_statements())
def test_report_matches_sql(spark, odd_tables, name):
    assert_report_matches_sql(spark, name, odd_tables)


@pytest.mark.parametrize("name", REPORTS_WITH_SIZE_LIMITS)
def test_report_matches_sql_with_large_data_strategies(
    spark, odd_tables, as_if_huge, name
):
    assert_report_matches_sql(spark, name, odd_tables)


@pytest.mark.parametrize("name", CODEGEN_REPORTS)
def test_report_matches_sql_with_whole_stage_codegen(spark, odd_tables, name):
    with overridden(spark, {"spark.sql.codegen.wholeStage": "true"}):
        assert_report_matches_sql(spark, name, odd_tables)


@pytest.mark.parametrize("name", SENSITIVE_TO_EMPTY_INPUT)
def test_report_returns_no_rows_for_empty_input(spark, empty_tables, name):
    assert get_reports()[name](spark, empty_tables).isEmpty()
