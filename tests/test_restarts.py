"""Tests that streaming jobs match batch results despite late data, restarts and replayed batches."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from postlens.plans.catalogue import get_sql_statements
from postlens.plans.corpus import Corpus
from postlens.streaming import (
    collection,
    debuts,
    hashtags,
    ingest,
    sentiment,
    trends,
    upserts,
)
from tests.builders import FileStreamSource
from tests.comparison import assert_same_rows, run_sql

# Maps each report name to its source table, job class and loaders for the job's word lists.
JOBS = {
    "trends_job": ("posts", trends.TrendsJob, Corpus.stop_words, Corpus.stemmer),
    "current_trends": (
        "posts",
        trends.CurrentTrendsJob,
        Corpus.stop_words,
        Corpus.stemmer,
    ),
    "preview_job": ("posts", trends.PreviewJob),
    "archive_job": ("posts", collection.ArchiveJob),
    "running_post_count": ("posts", collection.RunningCountJob),
    "first_deliveries": ("posts", upserts.FirstDeliveryJob),
    "early_retweets": ("posts", debuts.EarlyRetweetJob),
    "new_words": ("posts", debuts.NewWordJob, Corpus.stop_words),
    "event_time_hashtag_counts": ("posts", hashtags.CreationTimeJob),
    "hashtag_episodes": ("posts", hashtags.EpisodeJob),
    "decayed_hashtag_scores": ("posts", hashtags.DecayedScoreJob),
    "ingest_location_job": ("feed_lines", ingest.IngestJob),
    "archive_merge": ("feed_lines", upserts.PostStateJob),
    "decode_bus_messages": ("bus_messages", ingest.DecodeJob),
    "bus_resume_offsets": ("bus_messages", upserts.BusProgressJob),
    "window_post_count": ("bus_messages", upserts.MessageCountJob),
    "sentiment_job": (
        "bus_messages",
        sentiment.SentimentJob,
        Corpus.stop_words,
        Corpus.lexicon,
    ),
    "negative_sentiment_alerts": (
        "bus_messages",
        sentiment.NegativeSentimentAlertJob,
        Corpus.lexicon,
    ),
    "word_totals_upsert": ("split_posts", upserts.WordTotalsJob),
    "windowed_hashtag_counts": ("split_posts", trends.HashtagCountJob),
    "trending_hashtags": ("split_posts", trends.TopHashtagJob),
}


def make_out_of_order_batches(data_dir, table):
    """Split a table into three batches: the latest two thirds, the earliest third and random late rows."""
    rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    rows.sort(key=lambda row: row.get("received_at") or row["msg_time"])
    rng = random.Random(7)
    late_rows = [rows.pop(rng.randrange(len(rows))) for _ in range(6)]
    return rows[len(rows) // 3 :], rows[: len(rows) // 3], late_rows


def inject_failure_before_commit(job):
    """Make a job fail after writing a batch but before Spark commits it to the checkpoint."""
    original_process = job.process

    def process_then_fail(batch_df, batch_id):
        original_process(batch_df, batch_id)
        raise RuntimeError("made-up crash")

    job.process = process_then_fail
    return job


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_batch_result_after_restarts(spark, odd_tables, tmp_path, name):
    table, job_class, *word_list_loaders = JOBS[name]
    job_args = [load(Corpus(spark, odd_tables)) for load in word_list_loaders]
    source = FileStreamSource(spark, tmp_path, table)
    first_batch, second_batch, third_batch = make_out_of_order_batches(
        odd_tables, table
    )

    def create_job():
        return job_class(spark, str(tmp_path / "job"), *job_args)

    create_job().run(source.deliver(first_batch))
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        inject_failure_before_commit(create_job()).run(source.deliver(second_batch))
    finished_job = create_job().run(source.deliver(third_batch))
    if isinstance(finished_job, sentiment.NegativeSentimentAlertJob):
        finished_job.close()

    assert_same_rows(
        create_job().result(), run_sql(get_sql_statements()[name], odd_tables)
    )
