"""CLI commands for batch jobs."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from postlens.cli import options
from postlens.cli.options import Command, Option
from postlens.models import classifier
from postlens.operators import messages, posts, tokens, topics, trends
from postlens.operators.archive import FILE_BYTES, Archive
from postlens.operators.landing import LandingZone
from postlens.plans.catalogue import get_reports
from postlens.schemas import TABLES
from postlens.sources.bus import OffsetRange
from postlens.sources.files import read_files, write_files
from postlens.streaming.trends import read_current_trends


def _deliver(df: DataFrame, args: Namespace) -> None:
    if args.output:
        write_files(df, args.output)
    else:
        df.show(args.rows, truncate=80)


def run_report(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in report on a directory of tables."""
    _deliver(get_reports()[args.name](spark, args.tables), args)


def run_current(spark: SparkSession, args: Namespace) -> None:
    """Show the latest window written by the trends command, without starting a stream."""
    _deliver(read_current_trends(spark, args.trends).orderBy("rank"), args)


def run_compact(spark: SparkSession, args: Namespace) -> None:
    """Compact an archive's small JSON files into a few files per hour."""
    Archive(spark, args.archive).compact(args.file_bytes)


def run_replay(spark: SparkSession, args: Namespace) -> None:
    """Read an offset range from one message bus partition."""
    offsets = OffsetRange(
        args.bus_topic, args.partition, args.first_offset, args.end_offset
    )
    if options.reads_kafka(args):
        messages_df = args.kafka.read(spark, offsets)
    else:
        messages_df = offsets.select(options.read(spark, args, "bus_messages"))
    _deliver(messages.inspect_messages(messages_df).orderBy("msg_offset"), args)


def run_backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the 15-minute trend history from archived posts."""
    tokenised_df = tokens.tokenise_for_trends(
        trends.filter_to_overlapping_hours(
            posts.resolve_posts(options.read(spark, args, "posts")),
            args.start,
            args.end,
        ),
        options.stop_words(spark, args),
        options.stemmer(spark, args),
    )
    trends.backfill(tokenised_df, args.output)


def run_land(spark: SparkSession, args: Namespace) -> None:
    """Parse raw feed lines into a typed posts table partitioned by arrival hour."""
    LandingZone(spark, args.output).land(options.read(spark, args, "feed_lines"))


def run_route(spark: SparkSession, args: Namespace) -> None:
    """Write each collector's posts to a separate directory."""
    topic_lists_df = read_files(spark, args.topic_lists, TABLES["topic_lists"])
    routed_df = topics.route(
        posts.resolve_posts(options.read(spark, args, "posts")),
        topic_lists_df,
        args.box,
    )
    topics.write_partitioned_by_list(routed_df, args.output)


def run_train(spark: SparkSession, args: Namespace) -> None:
    """Train and save a sentiment classifier, then label the posts outside the training set."""
    labels_df = read_files(spark, args.labels, TABLES["post_labels"])
    rated_df = posts.with_ratings(
        posts.resolve_posts(options.read(spark, args, "posts")), labels_df
    )
    write_files(
        classifier.label_remaining_posts(rated_df, args.output),
        f"{args.output}/predictions",
    )


_IO_OPTIONS = (*options.INPUT, options.OUTPUT)
_RESULT_OPTIONS = (
    Option(
        "--output",
        "new folder to write the result to as Parquet, instead of printing it",
    ),
    Option("--rows", "rows to print", type=int, default=100),
)
_REPORT_OPTIONS = (
    Option(
        "name", "one of: %(choices)s", choices=sorted(get_reports()), metavar="NAME"
    ),
    Option("--tables", "folder that holds the tables as <name>.parquet", required=True),
)
_OFFSET_RANGE_OPTIONS = (
    Option("--partition", "partition number", type=int, default=OffsetRange.partition),
    Option(
        "--first-offset", "first offset to read", type=int, default=OffsetRange.first
    ),
    Option(
        "--end-offset", "first offset not to read", type=int, default=OffsetRange.end
    ),
)
_TIME_RANGE_OPTIONS = (
    Option(
        "--start",
        "ISO time to begin at, UTC unless it says otherwise",
        type=options.utc_time,
    ),
    Option("--end", "ISO time to stop before", type=options.utc_time),
)
_TOPIC_LISTS_OPTION = Option(
    "--topic-lists", "Parquet table of each collector's topics", required=True
)
_LABELS_OPTION = Option("--labels", "Parquet table of human ratings", required=True)
_TRENDS_DIR_OPTION = Option("trends", "output folder of the trends command")
_COMPACT_OPTIONS = (
    Option("archive", "output folder of the archive command"),
    Option(
        "--file-bytes", "bytes of JSON per compacted file", type=int, default=FILE_BYTES
    ),
)

COMMANDS = (
    Command("current", run_current, (_TRENDS_DIR_OPTION, *_RESULT_OPTIONS)),
    Command("compact", run_compact, _COMPACT_OPTIONS),
    Command("report", run_report, (*_REPORT_OPTIONS, *_RESULT_OPTIONS)),
    Command(
        "replay",
        run_replay,
        (
            *options.BUS_INPUT,
            options.BUS_TOPIC,
            *_OFFSET_RANGE_OPTIONS,
            *_RESULT_OPTIONS,
        ),
    ),
    Command(
        "backfill",
        run_backfill,
        (*_IO_OPTIONS, *_TIME_RANGE_OPTIONS, options.ROOTS, *options.WORD_LISTS),
    ),
    Command("land", run_land, _IO_OPTIONS),
    Command(
        "route", run_route, (*_IO_OPTIONS, _TOPIC_LISTS_OPTION, options.BOUNDING_BOX)
    ),
    Command("train", run_train, (*_IO_OPTIONS, _LABELS_OPTION)),
)
