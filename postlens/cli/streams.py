"""CLI commands for streaming jobs. Each resumes when restarted with the same output directory."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable

from pyspark.sql import SparkSession

from postlens.cli import options
from postlens.cli.options import Command, Option
from postlens.functions.times import MINUTE
from postlens.models.classifier import SentimentClassifier
from postlens.operators.sentiment import SENTIMENT_WINDOW
from postlens.operators.trends import TOP_TRENDS, TREND_WINDOW
from postlens.primitives.windows import SlidingWindow
from postlens.streaming import (
    collection,
    debuts,
    hashtags,
    ingest,
    sentiment,
    trends,
    upserts,
)
from postlens.streaming.job import StreamJob


def run_trends(spark: SparkSession, args: Namespace) -> None:
    """Write each sliding window's top words as JSON, and all words in the latest as Parquet."""
    trends.CurrentTrendsJob(
        spark,
        args.output,
        options.stop_words(spark, args),
        options.stemmer(spark, args),
        SlidingWindow(args.window, args.slide),
        args.top,
        options.topics(spark, args),
        args.limit,
        print if args.show else None,
    ).run(
        options.stream(spark, args, "posts"),
        options.get_trigger_seconds(args, args.slide),
    )


def run_preview(spark: SparkSession, args: Namespace) -> None:
    """Print the first posts of the last ten seconds, every five seconds."""
    job = trends.PreviewJob(spark, args.output, topics=options.topics(spark, args))
    job.run(options.stream(spark, args, "posts"), options.get_trigger_seconds(args))


def _build_ingest_job(
    spark: SparkSession, args: Namespace, output_dir: str, publish: bool
) -> ingest.IngestJob:
    topics = options.topics(spark, args)
    return ingest.IngestJob(
        spark, output_dir, topics, args.box, args.bus_topic, args.kafka, publish
    )


def run_ingest(spark: SparkSession, args: Namespace) -> None:
    """Publish posts from the raw feed, filtered by topic or, without topics, by bounding box."""
    job = _build_ingest_job(spark, args, args.output, publish=not args.log_only)
    job.run(
        options.stream(spark, args, "feed_lines"), options.get_trigger_seconds(args)
    )


def _build_sentiment_window(args: Namespace) -> SlidingWindow:
    return SlidingWindow(args.window_minutes * MINUTE, args.slide_seconds)


def run_sentiment(spark: SparkSession, args: Namespace) -> None:
    """Track each sliding window's message count and per-word statistics, polarity and retweets."""
    sentiment.SentimentJob(
        spark,
        args.output,
        options.stop_words(spark, args),
        options.lexicon(spark, args),
        _build_sentiment_window(args),
        args.bus_topic,
        sentiment.print_window if args.show else None,
    ).run(
        options.read_bus_stream(spark, args),
        options.get_trigger_seconds(args, args.slide_seconds),
    )


def run_feed_to_sentiment(spark: SparkSession, args: Namespace) -> None:
    """Run ingest and a consumer together, from raw feed lines to per-window sentiment."""
    producer = _build_ingest_job(spark, args, f"{args.output}/producer", publish=True)
    consumer = sentiment.SentimentSummaryJob(
        spark,
        f"{args.output}/consumer",
        options.lexicon(spark, args),
        _build_sentiment_window(args),
        args.bus_topic,
    )
    lines_df = options.stream(spark, args, "feed_lines")
    trigger_seconds = options.get_trigger_seconds(args, args.slide_seconds)
    sentiment.run_end_to_end(lines_df, producer, consumer, trigger_seconds)


def run_archive(spark: SparkSession, args: Namespace) -> None:
    """Archive full post records as JSON lines, grouped by interval."""
    job = collection.ArchiveJob(
        spark, args.output, args.limit, args.interval, args.files
    )
    job.run(options.stream(spark, args, "posts"), options.get_trigger_seconds(args))


def run_collect(spark: SparkSession, args: Namespace) -> None:
    """Collect posts as JSON lines and stop after the batch that exceeds the limit."""
    job = collection.CollectJob(spark, args.output, args.limit, args.interval)
    job.run(options.stream(spark, args, "posts"), options.get_trigger_seconds(args))


def run_classify(spark: SparkSession, args: Namespace) -> None:
    """Label posts with a saved sentiment classifier."""
    job = sentiment.LabellingJob(
        spark, args.output, SentimentClassifier.load(args.model)
    )
    job.run(options.stream(spark, args, "posts"), options.get_trigger_seconds(args))


# Job registry for the ``follow`` command: name -> (source table, job class, word list loaders).
_STREAM_JOBS: dict[str, tuple[str, type[StreamJob], tuple[Callable, ...]]] = {
    "post-count": ("posts", collection.RunningCountJob, ()),
    "first-deliveries": ("posts", upserts.FirstDeliveryJob, ()),
    "early-retweets": ("posts", debuts.EarlyRetweetJob, ()),
    "new-words": ("posts", debuts.NewWordJob, (options.stop_words,)),
    "hashtags-by-creation": ("posts", hashtags.CreationTimeJob, ()),
    "hashtag-episodes": ("posts", hashtags.EpisodeJob, ()),
    "hashtag-scores": ("posts", hashtags.DecayedScoreJob, ()),
    "post-states": ("feed_lines", upserts.PostStateJob, ()),
    "word-totals": ("split_posts", upserts.WordTotalsJob, ()),
    "hashtag-counts": ("split_posts", trends.HashtagCountJob, ()),
    "top-hashtags": ("split_posts", trends.TopHashtagJob, ()),
    "vocabulary-size": ("split_posts", trends.VocabularySizeJob, ()),
    "decoded-messages": ("bus_messages", ingest.DecodeJob, ()),
    "message-counts": ("bus_messages", upserts.MessageCountJob, ()),
    "bus-progress": ("bus_messages", upserts.BusProgressJob, ()),
    "negative-turns": (
        "bus_messages",
        sentiment.NegativeSentimentAlertJob,
        (options.lexicon,),
    ),
}


def run_follow(spark: SparkSession, args: Namespace) -> None:
    """Run any other streaming job with its default settings."""
    table, job_class, word_list_loaders = _STREAM_JOBS[args.job]
    job = job_class(
        spark, args.output, *(load(spark, args) for load in word_list_loaders)
    )
    if not options.reads_kafka(args):
        job.run(options.stream(spark, args, table), options.get_trigger_seconds(args))
    elif table == "bus_messages":
        job.run(args.kafka.stream(spark), options.get_trigger_seconds(args))
    else:
        raise SystemExit(f"{args.job} reads {table} from files, not from the bus")


_IO_OPTIONS = (*options.INPUT, options.OUTPUT)
_PRODUCER_OPTIONS = (
    *_IO_OPTIONS,
    options.TOPICS,
    options.BOUNDING_BOX,
    options.BROKERS,
    options.BUS_TOPIC,
)
_WINDOW_MINUTES = SENTIMENT_WINDOW.length // MINUTE
_SENTIMENT_OPTIONS = (
    Option("--window-minutes", "window length", type=int, default=_WINDOW_MINUTES),
    Option(
        "--slide-seconds",
        "time between windows",
        type=int,
        default=SENTIMENT_WINDOW.slide,
    ),
    *options.WORD_LISTS,
    *options.build_trigger_options(None),
)
_TRENDS_OPTIONS = (
    Option(
        "--window", "window length in seconds", type=int, default=TREND_WINDOW.length
    ),
    Option("--slide", "seconds between windows", type=int, default=TREND_WINDOW.slide),
    Option(
        "--top",
        "words per window, or 'none' for all",
        type=options.bound,
        default=TOP_TRENDS,
    ),
    options.limit(collection.COLLECT_LIMIT),
    options.ROOTS,
    *options.WORD_LISTS,
    *options.build_trigger_options(None),
)
_ARCHIVE_OPTIONS = (
    options.limit(collection.ARCHIVE_LIMIT),
    Option("--files", "files per interval", type=int, default=1),
    *options.build_trigger_options(collection.ARCHIVE_SECONDS),
)
_TRIGGER_OPTIONS = options.build_trigger_options(collection.BATCH_SECONDS)
_LOG_ONLY_OPTION = Option(
    "--log-only", "log payloads instead of publishing", action="store_true"
)
_SHOW_OPTION = Option("--show", "print each window that changes", action="store_true")
_LIMIT_OPTION = Option(
    "--limit", "posts to exceed", type=int, default=collection.COLLECT_LIMIT
)
_MODEL_OPTION = Option("--model", "folder of the saved classifier", required=True)
_JOB_OPTION = Option("job", "what to keep current", choices=list(_STREAM_JOBS))
_BUS_OPTIONS = (*options.BUS_INPUT, options.OUTPUT)

COMMANDS = (
    Command(
        "trends",
        run_trends,
        (*_IO_OPTIONS, options.TOPICS, _SHOW_OPTION, *_TRENDS_OPTIONS),
    ),
    Command("preview", run_preview, (*_IO_OPTIONS, options.TOPICS, *_TRIGGER_OPTIONS)),
    Command(
        "ingest",
        run_ingest,
        (*_PRODUCER_OPTIONS, _LOG_ONLY_OPTION, *options.build_trigger_options(1)),
    ),
    Command(
        "sentiment",
        run_sentiment,
        (*_BUS_OPTIONS, options.BUS_TOPIC, _SHOW_OPTION, *_SENTIMENT_OPTIONS),
    ),
    Command(
        "feed-to-sentiment",
        run_feed_to_sentiment,
        (*_PRODUCER_OPTIONS, *_SENTIMENT_OPTIONS),
    ),
    Command("archive", run_archive, (*_IO_OPTIONS, *_ARCHIVE_OPTIONS)),
    Command("collect", run_collect, (*_IO_OPTIONS, _LIMIT_OPTION, *_TRIGGER_OPTIONS)),
    Command("classify", run_classify, (*_IO_OPTIONS, _MODEL_OPTION, *_TRIGGER_OPTIONS)),
    Command(
        "follow",
        run_follow,
        (_JOB_OPTION, *_BUS_OPTIONS, *options.WORD_LISTS, *_TRIGGER_OPTIONS),
    ),
)
