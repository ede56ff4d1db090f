"""Tests for persisted tables: idempotent reruns and replays, write failures and partitioning."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from postlens.operators import trends
from postlens.operators.landing import LandingReport, LandingZone
from postlens.plans import ingestion, sentiment, text
from postlens.plans.trends import ordered_rollup
from postlens.primitives.windows import SlidingWindow
from postlens.schemas import MESSAGE_VALUE, conform_to_schema
from postlens.session import overridden
from postlens.streaming.tables import UpsertTable, PaneLog, TimeIndexedLog
from postlens.streaming.windowed import WindowedReport
from tests.builders import at, create_dataframe, make_feed_line, collect_tuples
from tests.comparison import assert_same_rows

KEY_VALUE_SCHEMA = "key int, value int"
PANE_SCHEMA = "pane bigint, n bigint"
TOKENISED_SCHEMA = "received_at timestamp, words array<string>, hashtags array<string>, is_retweet boolean"


def list_parquet_files(folder):
    return sorted(folder.rglob("*.parquet"))


def list_input_files(df):
    return sorted(Path(urlparse(file).path) for file in df.inputFiles())


def test_upsert_table_compacts_old_batches_and_ignores_replays(spark, tmp_path):
    expected = {}
    for batch_id in range(18):
        rows = [(batch_id % 5, batch_id), (100 + batch_id, batch_id)]
        table = UpsertTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
        table.upsert(create_dataframe(spark, rows, KEY_VALUE_SCHEMA), batch_id)
        expected.update(rows)
    table.upsert(create_dataframe(spark, [(0, -1)], KEY_VALUE_SCHEMA), 17)

    assert sorted(collect_tuples(table.read())) == sorted(expected.items())
    folders = {file.parent.name for file in list_input_files(table.read())}
    assert folders == {"batch=15", "batch=16", "batch=17"}
    assert table.superseded() == list(range(15))
    assert sorted(collect_tuples(table.changes(15))) == [(0, 15), (115, 15)]
    assert collect_tuples(table.read(before=15, where="key = 0")) == [(0, 10)]


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    UpsertTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"]).upsert(
        create_dataframe(spark, [(1, 1)], KEY_VALUE_SCHEMA), 0
    )
    failing_df = spark.range(0, 2, 1, 2).selectExpr(
        "int(id) AS key", "IF(id = 0, 0, raise_error('made-up failure')) AS value"
    )
    with pytest.raises(Exception, match="made-up failure"):
        UpsertTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"]).upsert(
            failing_df, 1
        )

    table = UpsertTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    assert collect_tuples(table.read()) == [(1, 1)]
    assert spark.read.parquet(str(tmp_path)).count() == 1
    table.upsert(create_dataframe(spark, [(1, 2)], KEY_VALUE_SCHEMA), 1)
    assert collect_tuples(table.read()) == [(1, 2)]


def test_time_indexed_log_finds_batches_by_folder_name(spark, tmp_path):
    for batch_id, times in enumerate([[-5, 10], [], [30, 40], [8, 35]]):
        df = create_dataframe(spark, [(time,) for time in times], "time bigint")
        TimeIndexedLog(spark, str(tmp_path), "time bigint", "time").append(df, batch_id)
    log = TimeIndexedLog(spark, str(tmp_path), "time bigint", "time")
    assert (log.span(0), log.span(1)) == ((-5, 10), None)
    assert log.overlapping(11, 30) == [2, 3]


def test_micro_batch_reads_stay_bounded_as_history_grows(spark, tmp_path):
    window, reads = SlidingWindow(20, 1), []

    def compute_totals(panes_df, batch_window):
        reads.append(
            (
                len({file.parent for file in list_input_files(panes_df)}),
                panes_df.count(),
                batch_window,
            )
        )
        return batch_window.totals(panes_df, [], ["n"])

    schema = "window_start timestamp, n bigint"
    table = UpsertTable(spark, f"{tmp_path}/table", schema, ["window_start"])
    report = WindowedReport(
        window, PaneLog(spark, f"{tmp_path}/panes", PANE_SCHEMA), compute_totals, table
    )
    for batch_id in range(33):
        report.update(create_dataframe(spark, [(batch_id, 1)], PANE_SCHEMA), batch_id)

    assert all(
        folder_count <= 17 and row_count <= 20 for folder_count, row_count, _ in reads
    )
    assert all(
        batch_window.last - batch_window.first < 20 for *_, batch_window in reads
    )
    assert all(
        len(list(tmp_path.glob(f"{name}/batch=*"))) <= 18 for name in ("table", "panes")
    )
    all_panes_df = create_dataframe(
        spark, [(pane, 1) for pane in range(33)], PANE_SCHEMA
    )
    assert_same_rows(table.read(), window.totals(all_panes_df, [], ["n"]))


def test_landing_reconciles_line_counts_and_is_idempotent(spark, tmp_path):
    # The second line is intentionally malformed.
    lines = [
        make_feed_line(1, 0, {"text": "a"}),
        make_feed_line(2, 0, "{"),
        make_feed_line(3, 0, ""),
    ]
    lines.append(make_feed_line(4, 3600, {"text": "b"}))
    zone = LandingZone(spark, str(tmp_path))
    assert zone.land(create_dataframe(spark, lines, "feed_lines")) == LandingReport(
        4, 2, 1, 1
    )
    files = list_parquet_files(tmp_path)
    assert {file.parent.name for file in files} == {
        "hour=2024-03-09_23",
        "hour=2024-03-10_00",
    }

    assert zone.land(create_dataframe(spark, lines, "feed_lines")) == LandingReport(
        4, 2, 1, 1
    )
    assert list_parquet_files(tmp_path) == files

    zone.land(
        create_dataframe(spark, [make_feed_line(5, 1, {"text": "c"})], "feed_lines")
    )
    assert sorted(collect_tuples(zone.posts.read(), "line_id")) == [(1,), (4,), (5,)]
    assert collect_tuples(zone.quarantine.read(), "line_id", "payload") == [(2, "{")]


def test_landing_raises_on_line_count_mismatch(spark, tmp_path):
    lines_df = create_dataframe(
        spark, [make_feed_line(1, 0, {"text": "a"})], "feed_lines"
    )
    zone = LandingZone(spark, str(tmp_path))
    zone.land(lines_df)
    zone.posts.append(zone.posts.read())
    with pytest.raises(RuntimeError, match="do not add up"):
        zone.land(lines_df)


def test_backfill_overwrites_only_overlapping_hours(spark, tmp_path):
    def make_posts(word):
        rows = [(at(seconds), [word], [""], False) for seconds in (0, 3600, 6000, 7200)]
        return create_dataframe(spark, rows, TOKENISED_SCHEMA)

    trends.backfill(make_posts("old"), str(tmp_path))
    result_df = trends.backfill(
        trends.filter_to_overlapping_hours(make_posts("new"), at(4000), at(5000)),
        str(tmp_path),
    )
    assert sorted(collect_tuples(result_df, "window_start", "word")) == [
        (at(0), "old"),
        (at(3600), "new"),
        (at(5400), "new"),
        (at(7200), "old"),
    ]


def test_report_row_order_is_preserved_across_files(spark, small_tables):
    multi_file_conf = {
        "spark.sql.shuffle.partitions": 6,
        "spark.sql.adaptive.enabled": False,
    }
    with overridden(spark, multi_file_conf):
        files = list_input_files(ordered_rollup(spark, small_tables))
    for partition in ("report=all", "report=originals"):
        parts = [
            pq.ParquetFile(file).read()
            for file in files
            if file.parent.name == partition
        ]
        positions = [
            position for part in parts for position in part["position"].to_pylist()
        ]
        assert len(parts) > 1 and positions == list(range(1, len(positions) + 1))


def test_routing_writes_full_posts_partitioned_by_list_id(spark, small_tables):
    routed_df = ingestion.route_posts(spark, small_tables)
    files = list_input_files(routed_df)
    partitions = {
        f"list_id={list_id}" for (list_id,) in collect_tuples(routed_df, "list_id")
    }
    assert {file.parent.name for file in files} == partitions
    assert {"body", "user_id"} <= set(pq.read_schema(files[0]).names)


def test_joined_sentiment_views_match_fact_table(spark, odd_tables):
    sentiment.fact_table(spark, odd_tables)
    sentiment.distinct_posts(spark, odd_tables)
    joined_df = spark.sql(
        """SELECT post_id, word, hashtag, polarity, is_retweet FROM sentiment_posts
        JOIN sentiment_words USING (post_id) JOIN sentiment_hashtags USING (post_id)"""
    )
    assert_same_rows(joined_df, spark.table("sentiment_facts"))


def test_schema_is_validated_by_column_name(spark):
    assert conform_to_schema(
        spark.sql("SELECT true retweet, 'a' text"), MESSAGE_VALUE
    ).first() == ("a", True)
    with pytest.raises(ValueError, match="text:string, retweet:boolean"):
        conform_to_schema(spark.sql("SELECT 1 text"), MESSAGE_VALUE)


def test_word_hashtag_facts_are_registered_as_view(spark, small_tables):
    facts_df = text.word_hashtag_facts(spark, small_tables)
    assert_same_rows(spark.table("word_hashtag_facts"), facts_df)
