"""Tests for streaming job side effects: limits, progress logs, handlers and side outputs."""

import json
import logging

import pytest
from pyspark.errors import StreamingQueryException

from postlens.operators import word_lists
from postlens.operators.english import EnglishStemmer
from postlens.operators.stemming import RuleStemmer
from postlens.operators.topics import TopicIndex, parse_topics
from postlens.primitives.windows import SlidingWindow
from postlens.schemas import POSTS
from postlens.sources.files import stream_files
from postlens.streaming.collection import ArchiveJob, CollectJob, RunningCountJob
from postlens.streaming.debuts import EarlyRetweetJob, NewWordJob
from postlens.streaming.hashtags import CreationTimeJob, EpisodeJob
from postlens.streaming.ingest import DecodeJob, IngestJob
from postlens.streaming.sentiment import (
    SentimentSummaryJob,
    NegativeSentimentAlertJob,
    SentimentJob,
    run_end_to_end,
)
from postlens.streaming.trends import CurrentTrendsJob, PreviewJob, TrendsJob
from postlens.streaming.upserts import (
    BusProgressJob,
    FirstDeliveryJob,
    MessageCountJob,
    PostStateJob,
)
from tests.builders import (
    FileStreamSource,
    at,
    create_dataframe,
    make_feed_line,
    make_bus_message,
    epoch_millis_string,
    make_post,
    make_retweet,
    collect_tuples,
)

MINUTE_WINDOW = SlidingWindow(60, 60)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def inbox(spark, tmp_path):
    return lambda table: FileStreamSource(spark, tmp_path, table)


@pytest.fixture
def totals(caplog):
    """Return a function that lists the running totals logged so far."""
    caplog.set_level(logging.INFO, "postlens")
    return lambda: [
        record.args[0] for record in caplog.records if "so far" in record.msg
    ]


@pytest.fixture(scope="module")
def stop_words(spark):
    return word_lists.build_stop_word_lookup(word_lists.load_english_stop_words(spark))


@pytest.fixture(scope="module")
def lexicon(spark):
    return word_lists.build_lexicon_lookup(word_lists.load_starter_lexicon(spark))


@pytest.fixture(scope="module")
def tea(spark):
    return TopicIndex(
        parse_topics(create_dataframe(spark, [(1, "tea")], "topic_lists"))
    )


def read_json_lines(directory):
    files = sorted(directory.glob("batch=*/**/*.json"))
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


def test_trends_job_filters_by_topic_writes_json_and_stops_above_limit(
    spark, inbox, output, tmp_path, stop_words, tea, totals
):
    stemmer = RuleStemmer(
        create_dataframe(spark, [], "suffix_rules"),
        create_dataframe(spark, [], "irregular_forms"),
    )
    source = inbox("posts")
    source.deliver(
        [
            make_post(1, 0, "the tea #Hot"),
            make_retweet(2, 1, 1, "tea"),
            make_post(3, 2, "coffee"),
        ]
    )
    source.deliver([make_post(4, 5, "tea again")])
    job = TrendsJob(
        spark, output, stop_words, stemmer, MINUTE_WINDOW, topics=tea, limit=1
    )
    job.run(source.stream(), every_seconds=0.1)

    assert totals() == [2]
    breakdown = [
        {"hashtag": "", "is_retweet": True, "count": 1},
        {"hashtag": "#Hot", "is_retweet": False, "count": 1},
    ]
    assert read_json_lines(tmp_path / "job" / "table") == [
        {
            "window_start": "2024-03-09T23:00:00.000000Z",
            "rank": 1,
            "word": "tea",
            "total_count": 2,
            "hashtags": breakdown,
            "revision": 0,
        }
    ]


def test_running_total_persists_across_restarts_and_empty_batches_are_not_logged(
    spark, inbox, output, totals
):
    source = inbox("posts")
    for batch_size in (3, 0, 2):
        RunningCountJob(spark, output).run(
            source.deliver([make_post(1, 0, None)] * batch_size)
        )
    assert totals() == [3, 5]


def test_restart_rejects_incompatible_state_or_missing_checkpoint(
    spark, inbox, output, tmp_path
):
    stream = inbox("bus_messages").stream()
    MessageCountJob(spark, output, MINUTE_WINDOW).run(stream)
    for incompatible_job in (MessageCountJob(spark, output), DecodeJob(spark, output)):
        with pytest.raises(ValueError, match="was written with"):
            incompatible_job.run(stream)
    (tmp_path / "job" / "checkpoint").rename(tmp_path / "elsewhere")
    with pytest.raises(ValueError, match="lost its checkpoint"):
        MessageCountJob(spark, output, MINUTE_WINDOW).run(stream)


@pytest.mark.parametrize(
    "job, other",
    [
        (MessageCountJob, {"topic": "staging"}),
        (MessageCountJob, {"max_delay_seconds": 60}),
        (DecodeJob, {"topic": "staging"}),
    ],
)
def test_consumer_restart_rejects_changed_topic_or_watermark_delay(
    spark, inbox, output, job, other
):
    stream = inbox("bus_messages").stream()
    job(spark, output).run(stream)
    with pytest.raises(ValueError, match="was written with"):
        job(spark, output, **other).run(stream)


def test_collect_job_stops_after_completing_interval_that_reaches_limit(
    spark, inbox, output, totals
):
    source = inbox("posts")
    for times in ([0, 1, 2], [10, 11, 15], [19, 20], [30]):
        source.deliver([make_post(time, time) for time in times])
    CollectJob(spark, output, limit=5).run(source.stream(), every_seconds=0.1)
    restarted_job = CollectJob(spark, output, limit=5).run(
        source.deliver([make_post(16, 16)])
    )

    assert totals() == [3, 6, 7]
    total_by_id = dict(collect_tuples(restarted_job.result(), "id", "total"))
    assert total_by_id == {0: 3, 1: 3, 2: 3, 10: 5, 11: 5, 15: 7, 19: 7}


def test_archive_writes_configured_file_count_and_can_be_replayed(
    spark, inbox, output, tmp_path
):
    source = inbox("posts")
    source.deliver([make_post(id, id / 10, "two\nlines") for id in range(30)])
    source.deliver([make_post(99, 20)])
    ArchiveJob(spark, output, limit=10, files_per_interval=3).run(source.stream(), 0.1)

    archive_dir = tmp_path / "job" / "posts"
    assert len(list(archive_dir.glob("batch=*/interval=*/*.json"))) == 3
    assert sorted(row["id"] for row in read_json_lines(archive_dir)) == list(range(30))
    replay_stream = stream_files(spark, str(archive_dir), POSTS, "json")
    recount_job = RunningCountJob(spark, str(tmp_path / "recount")).run(replay_stream)
    assert collect_tuples(recount_job.result()) == [(at(0), 30, 30)]


def test_archive_partitions_backlog_by_interval_and_stops_at_limit(
    spark, inbox, output, tmp_path
):
    backlog = inbox("posts").deliver([make_post(id, id) for id in range(500)])
    job = ArchiveJob(spark, output, limit=100).run(backlog)
    assert sorted(collect_tuples(job.result(), "id")) == [(id,) for id in range(110)]
    assert len(list((tmp_path / "job" / "posts").rglob("part-*.json"))) == 11


def test_job_does_not_resume_after_exceeding_limit(spark, inbox, output):
    source = inbox("posts")
    for id in range(2):
        job = ArchiveJob(spark, output, limit=0).run(
            source.deliver([make_post(id, 10 * id)])
        )
        assert collect_tuples(job.result(), "id") == [(0,)]
    with pytest.raises(ValueError, match="was written with"):
        ArchiveJob(spark, output, limit=None).run(source.stream())


def test_preview_prints_each_window_with_timestamp_header(spark, inbox, output, tea):
    posts = [
        make_post(2, 6, "more tea"),
        make_retweet(1, 1, 0, "Tea!"),
        make_post(3, 1, "coffee"),
    ]
    printed = []
    PreviewJob(spark, output, topics=tea, show=printed.append).run(
        inbox("posts").deliver(posts)
    )
    assert printed == [
        "--- 2024-03-09 22:59:55 UTC ---\nTea!",
        "--- 2024-03-09 23:00:00 UTC ---\nTea!\nmore tea",
        "--- 2024-03-09 23:00:05 UTC ---\nmore tea",
    ]


# Synthetic feed lines: an on-topic post, an off-topic post, a keep-alive and deliberately truncated JSON.
FEED = [
    make_feed_line(
        1, 0, {"id": 1, "text": "RT", "retweeted_status": {"text": "great tea ☕"}}
    ),
    make_feed_line(2, 0, {"id": 2, "text": "coffee"}),
    make_feed_line(3, 0, "\r\n"),
    make_feed_line(4, 0, '{"text": "tea'),
]


def test_ingest_publishes_unkeyed_json_and_quarantines_malformed_lines(
    spark, inbox, output, tea
):
    job = IngestJob(spark, output, tea).run(inbox("feed_lines").deliver(FEED))
    expected_value = '{"text":"great tea ☕","retweet":true}'.encode()
    published = collect_tuples(job.published.read(), "topic", "msg_key", "msg_value")
    assert published == [("tweets", None, expected_value)]
    assert collect_tuples(job.quarantine.read(), "line_id", "payload") == [
        (4, '{"text": "tea')
    ]


def test_ingest_logs_payloads_when_publishing_is_disabled(
    spark, inbox, output, tea, caplog
):
    caplog.set_level(logging.INFO, "postlens")
    job = IngestJob(spark, output, tea, publish=False).run(
        inbox("feed_lines").deliver(FEED)
    )
    assert job.result().isEmpty()
    assert collect_tuples(job.payloads.read()) == [(1, FEED[0]["payload"])]
    assert FEED[0]["payload"] in caplog.text


def test_table_is_deduplicated_on_disk_and_duplicates_do_not_rewrite_files(
    spark, inbox, output
):
    source = inbox("posts")

    def upsert_and_read(rows):
        FirstDeliveryJob(spark, output).run(source.deliver(rows))
        return spark.read.parquet(f"{output}/table")

    initial_files = set(
        upsert_and_read([make_post(id, 10) for id in range(20)]).inputFiles()
    )
    assert (
        set(upsert_and_read([make_post(1, 10), make_post(2, 90_000)]).inputFiles())
        == initial_files
    )
    table_df = upsert_and_read([make_post(3, 5, "earlier"), make_post(20, 10)])
    texts = sorted(collect_tuples(table_df, "id", "text"))
    assert texts == [(id, "earlier" if id == 3 else "words") for id in range(21)]
    assert len(initial_files - set(table_df.inputFiles())) == 1


def test_deleted_text_is_purged_from_parquet_files(spark, inbox, output, tmp_path):
    source = inbox("feed_lines")
    source.deliver(FEED)
    PostStateJob(spark, output).run(
        source.deliver([make_feed_line(9, 5, {"delete": {"status": {"id": 2}}})])
    )
    files = map(str, (tmp_path / "job" / "table").rglob("*.parquet"))
    assert sorted(collect_tuples(spark.read.parquet(*files), "id", "text")) == [
        (1, "RT"),
        (2, None),
    ]


def test_stopped_consumer_resumes_from_checkpoint(spark, inbox, output):
    source = inbox("bus_messages")
    source.deliver([make_bus_message(5, 0, None), make_bus_message(6, 0, None)])
    stream = source.deliver([make_bus_message(9, 0, None)])
    stopped_job = BusProgressJob(spark, output)
    stopped_job.stop_after(0)
    progress_columns = ("messages", "next_offset", "missing_offsets")
    assert collect_tuples(
        stopped_job.run(stream, every_seconds=10**8).result(), *progress_columns
    ) == [(2, 7, 0)]
    assert collect_tuples(
        BusProgressJob(spark, output).run(stream).result(), *progress_columns
    ) == [(3, 10, 2)]


def test_deleted_post_stays_deleted_and_malformed_lines_are_quarantined(
    spark, inbox, output
):
    source = inbox("feed_lines")
    source.deliver([make_feed_line(9, 5, {"delete": {"status": {"id": 2}}})])
    job = PostStateJob(spark, output).run(source.deliver(FEED))
    states = collect_tuples(job.result(), "id", "deleted", "text")
    assert sorted(states) == [(1, False, "RT"), (2, True, None)]
    assert collect_tuples(job.quarantine.result(), "line_id") == [(4,)]


def test_producer_and_consumer_resume_independently(spark, inbox, output, tea, lexicon):
    def create_jobs():
        producer = IngestJob(spark, f"{output}/producer", tea)
        return producer, SentimentSummaryJob(
            spark, f"{output}/consumer", lexicon, MINUTE_WINDOW
        )

    source = inbox("feed_lines")
    run_end_to_end(source.deliver(FEED), *create_jobs())
    create_jobs()[0].run(source.deliver([make_feed_line(5, 30, {"text": "bad tea"})]))
    run_end_to_end(
        source.deliver([make_feed_line(6, 60, {"text": "tea"})]), *create_jobs()
    )
    assert sorted(collect_tuples(create_jobs()[1].result())) == [
        (at(0), 2, 1, 0.1),
        (at(60), 1, 0, 0.0),
    ]


def test_live_jobs_run_concurrently_until_one_fails(
    spark, inbox, output, tea, stop_words, lexicon
):
    def failing_handler(window):
        raise RuntimeError(f"made-up failure after {window.messages} message")

    producer = IngestJob(spark, f"{output}/producer", tea)
    consumer = SentimentJob(
        spark, f"{output}/consumer", stop_words, lexicon, handler=failing_handler
    )
    with pytest.raises(StreamingQueryException, match="after 1 message"):
        run_end_to_end(
            inbox("feed_lines").deliver(FEED), producer, consumer, every_seconds=0.2
        )
    assert not spark.streams.active


def test_handler_receives_each_window_with_message_count_and_sorted_words(
    spark, inbox, output, stop_words, lexicon
):
    messages = [
        make_bus_message(0, 0, "good tea #a #b"),
        make_bus_message(1, 1, "tea"),
        make_bus_message(2, 61, b"\xff"),
    ]
    handled_windows = []

    def handler(window):
        assert window.leading_words == collect_tuples(window.words())
        handled_windows.append((window.start, window.messages, window.leading_words))

    job = SentimentJob(
        spark, output, stop_words, lexicon, MINUTE_WINDOW, handler=handler
    )
    job.run(inbox("bus_messages").deliver(messages))
    assert handled_windows == [
        (at(0), 2, [("tea", 3, 1.2, 0), ("good", 2, 1.2, 0)]),
        (at(60), 1, []),
    ]
    assert collect_tuples(job.quarantine.read(), "msg_offset", "msg_value") == [
        (2, b"\xff")
    ]


def test_invalid_messages_are_quarantined_with_offset_and_raw_bytes(
    spark, inbox, output
):
    messages = [
        make_bus_message(0, 0, ""),
        make_bus_message(1, 0, b'{"text": 1}'),
        make_bus_message(2, 0, b"?", topic="staging"),
    ]
    job = DecodeJob(spark, output).run(inbox("bus_messages").deliver(messages))
    assert collect_tuples(job.quarantine.read()) == [
        ("tweets", 9, 1, at(0), b'{"text": 1}')
    ]


def test_watermark_drops_late_messages_when_max_delay_is_set(spark, inbox, output):
    source = inbox("bus_messages")
    for offset, seconds in enumerate([0, 600, 601, 1]):
        source.deliver([make_bus_message(offset, seconds, None)])
    watermarked_job = MessageCountJob(
        spark, output, MINUTE_WINDOW, max_delay_seconds=60
    ).run(source.stream())
    assert dict(
        collect_tuples(watermarked_job.result(), "window_start", "messages")
    ) == {at(0): 1, at(600): 2}


def test_alerts_are_emitted_on_window_close_and_updated_by_late_posts(
    spark, inbox, output, lexicon
):
    source = inbox("bus_messages")
    net_neutral_posts = [(0, "awful #sun"), (1, "perfect #sun")]
    on_time_posts = [(120, "awful #rain"), (121, "awful #rain"), (180, "awful #fog")]
    late_posts = [(122, "awful #rain"), (60, "awful #rain")]
    for offset, (seconds, text) in enumerate(
        [*net_neutral_posts, *on_time_posts, *late_posts]
    ):
        source.deliver([make_bus_message(offset, seconds, text)])
    for _ in range(2):
        job = NegativeSentimentAlertJob(
            spark, output, lexicon, MINUTE_WINDOW, min_posts=1
        )
        job.run(source.stream()).close()

    alerts_df = spark.read.parquet(f"{output}/alerts").orderBy("entry", "window_start")
    assert collect_tuples(alerts_df, "action", "hashtag", "window_start", "posts") == [
        ("raised", "#rain", at(120), 2),
        ("corrected", "#rain", at(120), 3),
        ("raised", "#rain", at(60), 1),
        ("withdrawn", "#rain", at(120), 3),
        ("raised", "#fog", at(180), 1),
    ]
    assert sorted(collect_tuples(job.result())) == [
        (at(60), "#rain", 1, -1.0),
        (at(180), "#fog", 1, -1.0),
    ]


def test_restart_rejects_changed_thresholds(spark, inbox, output, lexicon):
    stream = inbox("bus_messages").stream()
    NegativeSentimentAlertJob(spark, output, lexicon).run(stream)
    for overrides in ({"min_posts": 1}, {"threshold": 0}):
        with pytest.raises(ValueError, match="was written with"):
            NegativeSentimentAlertJob(spark, output, lexicon, **overrides).run(stream)
    assert "max_delay" in CreationTimeJob(spark, output).fixed_settings()


def test_current_trends_are_printed_and_expire_when_any_post_advances_time(
    spark, inbox, output, stop_words
):
    source, printed = inbox("posts"), []

    def run_and_read_trends(*rows):
        tokeniser_args = stop_words, EnglishStemmer()
        job = CurrentTrendsJob(
            spark, output, *tokeniser_args, SlidingWindow(60, 30), show=printed.append
        )
        job.run(source.deliver(list(rows)))
        return sorted(
            collect_tuples(
                spark.read.parquet(f"{output}/current"), "window_end", "rank", "word"
            )
        )

    assert run_and_read_trends(make_post(1, 0, "tea")) == [(at(30), 1, "tea")]
    header, row = printed[-1].splitlines()
    assert (header, json.loads(row)["word"]) == (
        "--- 2024-03-09 23:00:00 UTC ---",
        "tea",
    )
    assert run_and_read_trends(make_post(2, 31, "jam"), make_post(3, 60, None)) == [
        (at(90), 1, "jam")
    ]
    assert run_and_read_trends(make_post(4, 1, "late")) == [(at(90), 1, "jam")]


def test_late_and_undated_posts_are_quarantined_with_reason(spark, inbox, output):
    posts = [
        make_post(1, 600, "#a", timestamp_ms=epoch_millis_string(0)),
        make_post(2, 600.001, "#a", timestamp_ms=epoch_millis_string(0)),
        make_post(3, 0, "#a", timestamp_ms="soon"),
    ]
    job = CreationTimeJob(spark, output, MINUTE_WINDOW).run(
        inbox("posts").deliver(posts)
    )
    assert sorted(collect_tuples(job.set_aside.read(), "id", "reason")) == [
        (2, "late"),
        (3, "undated"),
    ]
    assert collect_tuples(job.result()) == [(at(0), "#a", 1, 0)]


def test_late_post_merges_two_episodes(spark, inbox, output):
    source = inbox("posts")
    source.deliver(
        [make_post(1, 0.5, "#a"), make_post(2, 600.5, "#a"), make_post(3, 901, "#a")]
    )
    job = EpisodeJob(spark, output).run(
        source.deliver([make_retweet(4, 300.5, 1, "#A")])
    )
    assert sorted(collect_tuples(job.result())) == [
        ("#a", at(0.5), at(600.5), 3, 1),
        ("#a", at(901), at(901), 1, 0),
    ]


def test_late_post_updates_first_occurrence_without_duplicate_announcement(
    spark, inbox, output, stop_words
):
    source = inbox("posts")
    source.deliver(
        [
            make_post(5, 500, "comet"),
            make_post(6, 1000, "comet"),
            make_post(7, 5000, "comet"),
        ]
    )
    source.deliver([make_post(9, 0, "comet nova"), make_post(8, 0, "comet")])
    job = NewWordJob(spark, output, stop_words).run(
        source.deliver([make_post(1, 9000, "nova")])
    )
    assert sorted(collect_tuples(job.result())) == [
        ("comet", at(0), 8, 3),
        ("nova", at(0), 9, 1),
    ]
    announcements = collect_tuples(
        spark.read.parquet(f"{output}/announcements"), "word", "first_id"
    )
    assert sorted(announcements) == [("comet", 5), ("nova", 9)]


def test_duplicate_with_earlier_timestamp_reclassifies_post(spark, inbox, output):
    source = inbox("posts")
    source.deliver(
        [
            make_post(1, 5000),
            make_retweet(2, 5010, 1),
            make_post(3, 5020),
            make_retweet(4, 10, 9),
        ]
    )
    source.deliver([make_retweet(2, 20, 9), make_retweet(3, 30, 9)])
    job = EarlyRetweetJob(spark, output).run(source.deliver([make_post(9, 15)]))
    assert sorted(collect_tuples(job.result())) == [
        (1, at(5000), 0, None),
        (9, at(15), 2, at(20)),
    ]
