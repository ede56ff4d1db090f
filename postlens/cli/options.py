"""Shared CLI options and helpers that resolve their values."""

from __future__ import annotations

import os
from argparse import Namespace
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from postlens.functions.places import WORLD, BoundingBox
from postlens.operators import feed, word_lists
from postlens.operators.english import EnglishStemmer
from postlens.operators.stemming import RuleStemmer, Stemmer, LookupStemmer
from postlens.operators.topics import TopicIndex, parse_topics
from postlens.primitives.word_table import WordLookup
from postlens.schemas import TABLES
from postlens.sources.bus import POSTS_TOPIC, Kafka
from postlens.sources.files import FORMATS, read_files, stream_files
from postlens.sources.raw_feed import TEXT_SCHEMA, to_feed_lines
from postlens.sources.tables import TableReader

TOPICS_ENV_VAR = "POSTLENS_TOPICS"
STOP_WORDS_ENV_VAR = "POSTLENS_STOP_WORDS"


class Option:
    """A CLI flag and its ``argparse`` keyword arguments."""

    def __init__(self, flag: str, help: str, **kwargs: Any) -> None:
        self.flag = flag
        self.details = {"help": help, **kwargs}


@dataclass(frozen=True)
class Command:
    name: str
    run: Callable[[SparkSession, Namespace], object]
    options: tuple[Option, ...]


def box(text: str) -> BoundingBox:
    return BoundingBox(*map(float, text.split(",")))


def utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def bound(text: str) -> int | None:
    return None if text == "none" else int(text)


FORMAT = Option(
    "--format", "input format; text is raw feed", choices=FORMATS, default="parquet"
)
INPUT = (Option("--input", "file or folder to read", required=True), FORMAT)
OUTPUT = Option("--output", "folder for everything the command writes", required=True)
BROKERS = Option("--brokers", "Kafka bootstrap servers", type=Kafka, dest="kafka")
BUS_TOPIC = Option(
    "--bus-topic", "the bus topic that carries posts", default=POSTS_TOPIC
)
BUS_INPUT = (
    Option("--input", "bus messages in files, instead of --brokers"),
    FORMAT,
    BROKERS,
)
TOPICS = Option(
    "topics", f"topics to follow, else those in ${TOPICS_ENV_VAR}", nargs="*"
)
BOUNDING_BOX = Option(
    "--box", "WEST,SOUTH,EAST,NORTH, used without topics", type=box, default=WORLD
)
ROOTS = Option(
    "--roots", "Parquet table of each token's root word, to use instead of a stemmer"
)
WORD_LISTS = (
    Option(
        "--word-lists",
        "folder of word list tables to use instead of the built-in English",
    ),
    Option(
        "--stop-words", f"comma-separated extra stop words, else ${STOP_WORDS_ENV_VAR}"
    ),
)


def build_trigger_options(default_seconds: int | None) -> tuple[Option, ...]:
    help_text = "seconds between batches" + (
        "" if default_seconds else ", else one batch per slide"
    )
    return (
        Option("--interval", help_text, type=int, default=default_seconds),
        Option("--once", "work off what has arrived, then end", action="store_true"),
        Option("--files-per-batch", "most input files to take per batch", type=int),
    )


def limit(default: int) -> Option:
    help_text = "stop once more than this many posts are in, or 'none'"
    return Option("--limit", help_text, type=bound, default=default)


def get_trigger_seconds(
    args: Namespace, slide_seconds: int | None = None
) -> int | None:
    if args.once:
        return None
    return slide_seconds if args.interval is None else args.interval


def _load_input(
    args: Namespace, table: str, load: Callable[[str], DataFrame]
) -> DataFrame:
    """Load the input with the schema of ``table``; ``load`` reads the files given a schema."""
    if args.format != "text":
        return load(TABLES[table])
    if table not in ("feed_lines", "posts"):
        raise SystemExit(f"{table} cannot be read from raw feed text")
    lines_df = to_feed_lines(load(TEXT_SCHEMA))
    return (
        lines_df
        if table == "feed_lines"
        else feed.extract_posts(feed.parse_lines(lines_df))
    )


def read(spark: SparkSession, args: Namespace, table: str) -> DataFrame:
    return _load_input(
        args, table, lambda schema: read_files(spark, args.input, schema, args.format)
    )


def stream(spark: SparkSession, args: Namespace, table: str) -> DataFrame:
    def load(schema: str) -> DataFrame:
        return stream_files(
            spark, args.input, schema, args.format, args.files_per_batch
        )

    return _load_input(args, table, load)


def reads_kafka(args: Namespace) -> bool:
    if bool(args.kafka) == bool(args.input):
        raise SystemExit("give either --input or --brokers")
    return bool(args.kafka)


def read_bus_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    if reads_kafka(args):
        return args.kafka.stream(spark, args.bus_topic)
    return stream(spark, args, "bus_messages")


def topics(spark: SparkSession, args: Namespace) -> TopicIndex | None:
    """Index the configured topics; return None if they contain no terms (e.g. a blank setting)."""
    topics_csv = ",".join(args.topics) or os.environ.get(TOPICS_ENV_VAR, "")
    topics_df = parse_topics(
        spark.createDataFrame([(0, topics_csv)], TABLES["topic_lists"])
    )
    return (
        None
        if topics_df.filter("terms IS NOT NULL").isEmpty()
        else TopicIndex(topics_df)
    )


def stop_words(spark: SparkSession, args: Namespace) -> WordLookup:
    custom_words = args.stop_words or os.environ.get(STOP_WORDS_ENV_VAR, "")
    if args.word_lists:
        stop_words_df = TableReader(spark, args.word_lists).read("stop_words")
    else:
        stop_words_df = word_lists.load_english_stop_words(spark)
    return word_lists.build_stop_word_lookup(stop_words_df, custom_words.split(","))


def lexicon(spark: SparkSession, args: Namespace) -> WordLookup:
    if args.word_lists:
        return word_lists.build_lexicon_lookup(
            TableReader(spark, args.word_lists).read("lexicon")
        )
    return word_lists.build_lexicon_lookup(word_lists.load_starter_lexicon(spark))


def stemmer(spark: SparkSession, args: Namespace) -> Stemmer:
    if args.roots:
        return LookupStemmer(read_files(spark, args.roots, "token string, word string"))
    if not args.word_lists:
        return EnglishStemmer()
    reader = TableReader(spark, args.word_lists)
    return RuleStemmer(reader.read("suffix_rules"), reader.read("irregular_forms"))
