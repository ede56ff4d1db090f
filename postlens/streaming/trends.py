"""Streaming jobs for word and hashtag trends."""

from __future__ import annotations

import itertools
from collections.abc import Callable
from contextlib import nullcontext
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct, to_json

from postlens.operators import posts, sketches, tokens, trends
from postlens.operators.stemming import Stemmer
from postlens.operators.topics import TopicIndex
from postlens.primitives.fetching import fetch_lines
from postlens.primitives.reuse import cached
from postlens.primitives.windows import SlidingWindow
from postlens.primitives.word_table import WordLookup
from postlens.sources.files import read_files, write_files
from postlens.sources.folders import Folder
from postlens.streaming.job import BatchMetadataStore, PostCounter
from postlens.streaming.tables import get_time_range
from postlens.streaming.windowed import WindowJob

DisplayCallback = Callable[[str], object]

_WINDOWS_PER_CHUNK = 32
_CURRENT_FOLDER = "current"
_CURRENT_TRENDS_SCHEMA = trends.TRENDS_SCHEMA.replace("window_start", "window_end")


def _show_windows(
    df: DataFrame,
    window: SlidingWindow,
    order_col: str,
    line_expr: Column,
    show: DisplayCallback,
    *similarity_cols: str,
) -> None:
    """Display each window's lines under a header with its start time.

    Assumes few lines per window, and similar text in rows that share ``similarity_cols`` values.
    """
    sort_cols = expr("unix_seconds(window_start) AS start"), col(order_col).alias(
        "place"
    )
    lines_df = df.select(*sort_cols, line_expr.alias("line"), *similarity_cols)
    sorted_rows = fetch_lines(
        lines_df, _WINDOWS_PER_CHUNK * window.slide, similarity_cols
    )
    for start, window_rows in itertools.groupby(sorted_rows, key=lambda row: row[0]):
        header = f"--- {datetime.fromtimestamp(start, UTC):%Y-%m-%d %H:%M:%S} UTC ---"
        show("\n".join([header, *(text for _, _, text in window_rows)]))


class TrendsJob(WindowJob):
    """Reads raw posts and writes each window's top words by hashtag and retweet status as JSONL.

    If ``limit`` is set, the job stops after the five-second interval in which the post count
    exceeds it. ``show`` receives the top ten rows, as JSON, of every window a batch updates.
    """

    pane_schema = trends.PANE_FACTS_SCHEMA
    schema = trends.TRENDS_SCHEMA
    keys = ("window_start", "rank")
    file_format = "json"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        stop_words: WordLookup,
        stemmer: Stemmer,
        window: SlidingWindow = trends.TREND_WINDOW,
        top: int | None = trends.TOP_TRENDS,
        topics: TopicIndex | None = None,
        limit: int | None = None,
        show: DisplayCallback | None = None,
    ) -> None:
        super().__init__(spark, output, window)
        self._stop_words = stop_words
        self._stemmer = stemmer
        self._top = top
        self._topics = topics
        self._show = show
        self._tally = PostCounter(self, limit)

    def fixed_settings(self) -> dict[str, object]:
        return {**super().fixed_settings(), "top": self._top, **self._tally.settings()}

    def prepare(self, stream: DataFrame) -> DataFrame:
        return posts.resolve_posts(stream).select("received_at", "body", "is_retweet")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with (
            cached(self._topics.filter(batch_df))
            if self._topics
            else nullcontext(batch_df)
        ) as filtered_df:
            accepted_df = self._tally.admit(filtered_df, batch_id)
            super().process(
                filtered_df.limit(0) if accepted_df is None else accepted_df, batch_id
            )
        if self._show:
            top_trends_df = self.table.changes(batch_id).filter(
                f"rank <= {trends.TOP_TRENDS}"
            )
            json_expr = to_json(struct("rank", "word", "total_count", "hashtags"))
            _show_windows(
                top_trends_df, self.window, "rank", json_expr, self._show, "word"
            )

    def panes(self, batch_df: DataFrame) -> DataFrame:
        tokenised_df = tokens.tokenise_for_trends(
            batch_df, self._stop_words, self._stemmer
        )
        return trends.count_period_facts(tokenised_df, self.window.pane())

    def report(self, panes_df: DataFrame, window: SlidingWindow) -> DataFrame:
        return trends.compute_trends_from_panes(panes_df, window, self._top)


class CurrentTrendsJob(TrendsJob):
    """A :class:`TrendsJob` that also snapshots all words of the latest window to ``current``.

    The snapshot is a plain Parquet folder, replaced after each batch. The latest window is the
    first to end after the most recent input record, so even a record without text expires old words.
    """

    @cached_property
    def _clock(self) -> BatchMetadataStore:
        return BatchMetadataStore(self.spark, self.path("clock"), latest=None)

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.output)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("received_at", "text", "retweeted_status")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        super().process(super().prepare(batch_df), batch_id)
        time_range = get_time_range(
            self._tally.in_time(batch_df, batch_id), "received_at"
        )
        latest_time = self._clock.advance(
            batch_id, "latest", time_range and time_range[1]
        )
        if latest_time is None:
            return
        length = self.window.length
        slide = self.window.slide
        start = self.window.starting(
            latest_time - length + 1, latest_time - length + slide
        ).first
        ranked_df = trends.compute_single_window_trends(
            self.pane_log.between(start, start + length - 1)
        )
        snapshot_df = ranked_df.selectExpr(
            f"timestamp_seconds({start + length}) AS window_end", "*"
        )
        staging_path = self._folder.draft()
        write_files(snapshot_df, staging_path)
        self._folder.retire(_CURRENT_FOLDER)
        self._folder.publish(staging_path, _CURRENT_FOLDER)

    def result(self) -> DataFrame:
        return read_current_trends(self.spark, self.output)


def read_current_trends(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest :class:`CurrentTrendsJob` snapshot under ``output`` (empty if none exists)."""
    folder = Folder(spark, output)
    return read_files(
        spark,
        folder.child(_CURRENT_FOLDER) if folder.has(_CURRENT_FOLDER) else [],
        _CURRENT_TRENDS_SCHEMA,
    )


class PreviewJob(WindowJob):
    """Reads raw posts and keeps the first few of each short window to preview a filter's output.

    ``show`` receives one printable block for every window that a batch adds posts to.
    """

    pane_schema = "pane bigint, id bigint, received_at timestamp, body string"
    schema = "window_start timestamp, position int, id bigint, text string"
    keys = ("window_start", "position")

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        window: SlidingWindow = posts.PREVIEW_WINDOW,
        topics: TopicIndex | None = None,
        show: DisplayCallback | None = print,
    ) -> None:
        super().__init__(spark, output, window)
        self._topics = topics
        self._show = show

    def prepare(self, stream: DataFrame) -> DataFrame:
        return posts.resolve_posts(stream).select("id", "received_at", "body")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        is_replay = self.table.has(batch_id)
        super().process(
            self._topics.filter(batch_df) if self._topics else batch_df, batch_id
        )
        if self._show and not is_replay:
            changes_df = self.table.changes(batch_id)
            _show_windows(changes_df, self.window, "position", col("text"), self._show)

    def panes(self, batch_df: DataFrame) -> DataFrame:
        return posts.get_first_posts_per_pane(batch_df, self.window)

    def report(self, panes_df: DataFrame, window: SlidingWindow) -> DataFrame:
        return posts.build_preview(panes_df, window)


class HashtagCountJob(WindowJob):
    """Counts facts per hashtag and window from pre-tokenised posts."""

    pane_schema = "pane bigint, hashtag string, facts bigint"
    schema = "window_start timestamp, hashtag string, facts bigint"
    keys = ("window_start", "hashtag")

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        window: SlidingWindow = trends.HASHTAG_WINDOW,
    ) -> None:
        super().__init__(spark, output, window)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return tokens.normalise_split_posts(stream).select(
            "received_at", "words", "hashtags"
        )

    def panes(self, batch_df: DataFrame) -> DataFrame:
        return trends.count_hashtag_facts_per_pane(batch_df, self.window)

    def report(self, panes_df: DataFrame, window: SlidingWindow) -> DataFrame:
        return window.totals(panes_df, ["hashtag"], ["facts"])


class TopHashtagJob(HashtagCountJob):
    """Ranks each window's top ten hashtags by fact count from pre-tokenised posts."""

    schema = "window_start timestamp, rank int, hashtag string, facts bigint"
    keys = ("window_start", "rank")

    def report(self, panes_df: DataFrame, window: SlidingWindow) -> DataFrame:
        return window.most_frequent(panes_df, "hashtag", "facts", trends.TOP_TRENDS)


class VocabularySizeJob(WindowJob):
    """Estimates each window's distinct word and hashtag counts from pre-tokenised posts."""

    pane_schema = sketches.VOCABULARY_PANES_SCHEMA
    schema = "window_start timestamp, posts bigint, distinct_words bigint, distinct_hashtags bigint"
    keys = ("window_start",)

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        window: SlidingWindow = trends.TREND_WINDOW,
    ) -> None:
        super().__init__(spark, output, window)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return tokens.normalise_split_posts(stream).select(
            "received_at", "words", "hashtags"
        )

    def panes(self, batch_df: DataFrame) -> DataFrame:
        return sketches.sketch_vocabulary_per_pane(batch_df, self.window)

    def report(self, panes_df: DataFrame, window: SlidingWindow) -> DataFrame:
        return sketches.estimate_window_vocabulary(panes_df, window)
