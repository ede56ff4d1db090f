"""Tests for limits on rows per task, driver fetch size and output size, using synthetic posts."""

import gzip
import json
import pickle
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, spark_partition_id

from postlens.operators import trends
from postlens.plans.corpus import Corpus
from postlens.plans.text import posts_to_facts
from postlens.primitives.windows import SlidingWindow
from postlens.session import ROWS_PER_TASK, overridden
from postlens.streaming.trends import CurrentTrendsJob, TrendsJob
from tests.builders import (
    FileStreamSource,
    at,
    create_dataframe,
    make_post,
    collect_tuples,
)
from tests.comparison import assert_same_rows

TOKENISED_SCHEMA = "received_at timestamp, is_retweet boolean, words array<string>, hashtags array<string>"


def max_group_size(df, group_key):
    return df.groupBy(group_key).count().agg(F.max("count")).first()[0]


def test_displayed_trends_are_complete_with_small_driver_fetch(
    spark, small_tables, tmp_path, monkeypatch
):
    row_sizes, outputs = [], []
    dataframe_cls = type(spark.range(0))
    to_local_iterator = dataframe_cls.toLocalIterator

    def track_row_sizes(df):
        for row in to_local_iterator(df):
            row_sizes.append(len(pickle.dumps(row)))
            yield row

    monkeypatch.setattr(dataframe_cls, "toLocalIterator", track_row_sizes)
    tags = [f"#tag{i:03}é" for i in range(200)]
    posts = [make_post(1, 0, " ".join(["tea", "jam", *tags])), make_post(2, 0, "tea")]
    corpus = Corpus(spark, small_tables)
    text_resources = corpus.stop_words(), corpus.stemmer()
    job = CurrentTrendsJob(
        spark,
        f"{tmp_path}/job",
        *text_resources,
        SlidingWindow(900, 15),
        show=outputs.append,
    )
    job.run(FileStreamSource(spark, tmp_path, "posts").deliver(posts))

    hashtag_counts = [
        {"hashtag": tag, "is_retweet": False, "count": 1} for tag in ["", *tags]
    ]
    expected = [
        {"rank": 1, "word": "tea", "total_count": 201, "hashtags": hashtag_counts},
        {"rank": 2, "word": "jam", "total_count": 200, "hashtags": hashtag_counts[1:]},
    ]
    blocks = [
        (header, [*map(json.loads, lines)])
        for header, *lines in map(str.splitlines, outputs)
    ]
    starts = map(at, range(-885, 15, 15))
    assert blocks == [
        (f"--- {start:%Y-%m-%d %H:%M:%S} UTC ---", expected) for start in starts
    ]
    assert 0 < sum(row_sizes) < sum(map(len, outputs)) / 20


@pytest.mark.parametrize("k", [3, None])
def test_aggregation_and_ranking_parallelism_scales_with_pane_size(spark, k):
    rows = [
        (at(n / 100), n % 2 == 0, ["tea", f"word{n}"], ["#a", f"#{n % 7}"])
        for n in range(600)
    ]
    posts_df = create_dataframe(spark, rows, TOKENISED_SCHEMA)
    window = SlidingWindow(60, 15)
    with overridden(spark, {ROWS_PER_TASK.key: 200}):
        counts_df = trends.count_period_facts(posts_df, window.pane())
        ranked_df = trends.word_trends(posts_df, window, k)
        history_df = trends.compute_trend_history(posts_df)
    assert max_group_size(counts_df, spark_partition_id()) <= 400
    assert k is None or ranked_df.rdd.getNumPartitions() > 6
    assert_same_rows(ranked_df, trends.word_trends(posts_df, window, k))
    assert_same_rows(history_df, trends.compute_trend_history(posts_df))


def test_aggregation_parallelism_scales_with_batch_size(spark, small_tables, tmp_path):
    posts = [make_post(n, n / 100, f"tea jam #all #tag{n}") for n in range(600)]
    corpus = Corpus(spark, small_tables)
    text_resources = corpus.stop_words(), corpus.stemmer()
    job = TrendsJob(spark, f"{tmp_path}/job", *text_resources, SlidingWindow(60, 60))
    with overridden(spark, {ROWS_PER_TASK.key: 200}):
        job.run(FileStreamSource(spark, tmp_path, "posts").deliver(posts))
    assert max_group_size(job.pane_log.changes(0), input_file_name()) <= 400
    rows = collect_tuples(
        job.result(), "word", "total_count", "size(hashtags)", "hashtags[0].count"
    )
    assert sorted(rows) == [("jam", 1200, 601, 600), ("tea", 1200, 601, 600)]


def test_facts_are_stored_as_compressed_json_lines(spark, small_tables):
    facts_df = posts_to_facts(spark, small_tables)
    compressed = b"".join(
        Path(urlparse(file).path).read_bytes() for file in facts_df.inputFiles()
    )
    decompressed = gzip.decompress(compressed)
    columns = "id", "word", "hashtag", "is_retweet"
    written_rows = [
        tuple(map(json.loads(line).get, columns)) for line in decompressed.splitlines()
    ]
    assert sorted(written_rows) == sorted(collect_tuples(facts_df, *columns))
    assert len(compressed) < len(decompressed) / 5
