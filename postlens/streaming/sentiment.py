"""Streaming sentiment analysis of posts from the message bus."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from typing import Self

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, desc, expr

from postlens.models.classifier import SentimentClassifier
from postlens.operators import messages, posts, sentiment, tokens
from postlens.primitives.joins import skew_safe_join
from postlens.primitives.ranking import get_first_per_group, top_k
from postlens.primitives.reuse import cached
from postlens.primitives.windows import SlidingWindow
from postlens.primitives.word_table import WordLookup
from postlens.sources.bus import POSTS_TOPIC
from postlens.streaming.ingest import IngestJob
from postlens.streaming.job import BatchMetadataStore, StreamJob, run_concurrently
from postlens.streaming.tables import (
    BatchLog,
    UpsertTable,
    PaneLog,
    TimeIndexedLog,
    get_time_range,
)
from postlens.streaming.windowed import WindowedReport, WindowJob

TOP_WORD_COUNT = 10


@dataclass(frozen=True)
class SentimentWindow:
    """A window's results, as passed to a handler. Only :meth:`words` needs an extra query."""

    start: datetime
    messages: int
    leading_words: list[Row]
    _table: UpsertTable

    def words(self) -> DataFrame:
        """Return all words in the window, ordered by descending fact count."""
        words_df = self._table.read(where=col("window_start") == self.start)
        return words_df.drop("window_start").orderBy(desc("facts"), "word")


WindowHandler = Callable[[SentimentWindow], object]


def print_window(window: SentimentWindow) -> None:
    """Print a window's start time, message count and top words. Usable as a window handler."""
    print(f"--- {window.start:%Y-%m-%d %H:%M:%S} UTC: {window.messages} messages ---")
    for word, facts, polarity_sum, retweets in window.leading_words:
        print(
            f"{word}: {facts} facts, {retweets} in retweets, polarity {polarity_sum:+.3f}"
        )


class SentimentJob(StreamJob):
    """Aggregates bus messages into windowed counts and per-word fact, polarity and retweet totals.

    Messages that are not valid posts go to ``quarantine``; any other error fails the job.
    ``handler`` is called for every window a batch updates, and again if that batch is replayed.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        stop_words: WordLookup,
        lexicon: WordLookup,
        window: SlidingWindow = sentiment.SENTIMENT_WINDOW,
        topic: str = POSTS_TOPIC,
        handler: WindowHandler | None = None,
    ) -> None:
        super().__init__(spark, output)
        self._stop_words = stop_words
        self._lexicon = lexicon
        self._window = window
        self._topic = topic
        self._handler = handler
        self.quarantine = BatchLog(
            spark, self.path("quarantine"), messages.INVALID_MESSAGES_SCHEMA
        )
        self.counts = UpsertTable(
            spark,
            self.path("counts"),
            "window_start timestamp, window_messages bigint",
            ["window_start"],
        )
        self.words = UpsertTable(
            spark,
            self.path("words"),
            f"window_start timestamp, {sentiment.WORD_SUMS_SCHEMA}",
            ["window_start", "word"],
            file_order=["window_start", desc("facts"), "word"],
        )
        self._count_report = WindowedReport(
            window,
            PaneLog(spark, self.path("count_panes"), "pane bigint, count bigint"),
            lambda panes_df, target_window: target_window.merge(
                panes_df, [], expr("sum(count) AS window_messages")
            ),
            self.counts,
        )
        self._word_report = WindowedReport(
            window,
            PaneLog(
                spark,
                self.path("word_panes"),
                f"pane bigint, {sentiment.WORD_SUMS_SCHEMA}",
            ),
            sentiment.word_sums,
            self.words,
        )

    def fixed_settings(self) -> dict[str, object]:
        return {**asdict(self._window), "topic": self._topic}

    def prepare(self, stream: DataFrame) -> DataFrame:
        return messages.decode(messages.filter_by_topic(stream, self._topic))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as decoded_df:
            self.quarantine.append_any(
                messages.get_invalid_messages(decoded_df), batch_id
            )
            counts_df = decoded_df.groupBy(self._window.pane("msg_time")).count()
            self._count_report.update(counts_df, batch_id)
            tokenised_df = tokens.tokenise_for_sentiment(
                messages.get_valid_posts(decoded_df), self._stop_words, self._lexicon
            )
            self._word_report.update(
                sentiment.aggregate_words_per_pane(tokenised_df, self._window), batch_id
            )
        if self._handler:
            self._hand_over(batch_id)

    def result(self) -> DataFrame:
        return skew_safe_join(self.words.read(), self.counts.read(), ["window_start"])

    def _hand_over(self, batch_id: int) -> None:
        """Call the handler for each updated window in one pass, fetching a partition at a time."""
        top_words_df = top_k(
            self.words.changes(batch_id),
            ["window_start"],
            [desc("facts"), "word"],
            TOP_WORD_COUNT,
        )
        word_struct = (
            "struct(rank, struct(word, facts, polarity_sum, retweets) AS sums)"
        )
        word_lists_df = top_words_df.groupBy("window_start").agg(
            expr(f"sort_array(collect_list({word_struct})).sums AS words")
        )
        changes_df = self.counts.changes(batch_id).join(
            word_lists_df, "window_start", "left"
        )
        windows_df = changes_df.orderBy("window_start").selectExpr(
            "unix_seconds(window_start)", "window_messages", "ifnull(words, array())"
        )
        for start_seconds, message_count, words in windows_df.toLocalIterator():
            start = datetime.fromtimestamp(start_seconds, UTC)
            self._handler(SentimentWindow(start, message_count, words, self.words))


class SentimentSummaryJob(WindowJob):
    """Computes each window's post count, retweet count and mean polarity from bus messages."""

    pane_schema = "pane bigint, posts bigint, retweets bigint, polarity_sum double"
    schema = (
        "window_start timestamp, posts bigint, retweets bigint, mean_polarity double"
    )
    keys = ("window_start",)

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        lexicon: WordLookup,
        window: SlidingWindow = sentiment.SENTIMENT_WINDOW,
        topic: str = POSTS_TOPIC,
    ) -> None:
        super().__init__(spark, output, window)
        self._lexicon = lexicon
        self._topic = topic

    def fixed_settings(self) -> dict[str, object]:
        return {**super().fixed_settings(), "topic": self._topic}

    def prepare(self, stream: DataFrame) -> DataFrame:
        decoded_df = messages.decode(messages.filter_by_topic(stream, self._topic))
        return messages.get_valid_posts(decoded_df).drop("post_id")

    def panes(self, batch_df: DataFrame) -> DataFrame:
        return sentiment.aggregate_sentiment_per_pane(
            tokens.score(batch_df, self._lexicon), self.window
        )

    def report(self, panes_df: DataFrame, window: SlidingWindow) -> DataFrame:
        return sentiment.merge_sentiment_panes(panes_df, window)


class NegativeSentimentAlertJob(SentimentSummaryJob):
    """Reads bus messages and alerts on windows in which a hashtag's sentiment turns negative.

    Each alert is appended to ``alerts`` once, as ``raised``, when a later message shows that its
    window has closed. If a late post changes or invalidates it, a ``corrected`` or ``withdrawn``
    row is appended. Call :meth:`close` after the stream ends to raise alerts for the final windows.
    """

    alert_schema = (
        "window_start timestamp, hashtag string, posts bigint, mean_polarity double"
    )
    pane_schema = f"{SentimentSummaryJob.pane_schema}, hashtag string"
    schema = f"{alert_schema}, turned boolean"
    keys = ("window_start", "hashtag")
    looks_back = True

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        lexicon: WordLookup,
        window: SlidingWindow = sentiment.SENTIMENT_WINDOW,
        topic: str = POSTS_TOPIC,
        min_posts: int = 3,
        threshold: float = -0.2,
    ) -> None:
        super().__init__(spark, output, lexicon, window, topic)
        self._min_posts = min_posts
        self._threshold = threshold
        self._clock = BatchMetadataStore(spark, self.path("clock"), closed=None)
        log_schema = f"{self.alert_schema}, action string, entry bigint"
        self.alerts = TimeIndexedLog(
            spark, self.path("alerts"), log_schema, "window_start"
        )

    def fixed_settings(self) -> dict[str, object]:
        alert_settings = {"min_posts": self._min_posts, "threshold": self._threshold}
        return {**super().fixed_settings(), **alert_settings}

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as cached_df:
            super().process(cached_df, batch_id)
            time_range = get_time_range(cached_df, "received_at")
        was_closed = _window_started_predicate(self._clock.before(batch_id)["closed"])
        watermark = self._clock.advance(
            batch_id, "closed", time_range and time_range[1] - self.window.length
        )
        newly_closed_df = self.table.read(
            where=f"{_window_started_predicate(watermark)} AND NOT {was_closed}"
        )
        late_updates_df = self.table.changes(batch_id).filter(was_closed)
        # Odd entry IDs are reserved for close() calls between batches.
        self._announce(newly_closed_df.union(late_updates_df), 2 * batch_id)

    def close(self) -> Self:
        """Emit alerts for open windows as if they were complete. A later run may correct them."""
        batch_count = self.table.batch_count()
        if batch_count:
            is_closed = _window_started_predicate(
                self._clock.before(batch_count)["closed"]
            )
            self._announce(
                self.table.read(where=f"NOT {is_closed}"), 2 * batch_count - 1
            )
        return self

    def panes(self, batch_df: DataFrame) -> DataFrame:
        scored_df = tokens.score(batch_df, self._lexicon)
        hashtags_df = tokens.explode_hashtags(
            scored_df, "received_at", "is_retweet", "polarity"
        )
        return sentiment.aggregate_sentiment_per_pane(
            hashtags_df, self.window, "hashtag"
        )

    def report(self, panes_df: DataFrame, window: SlidingWindow) -> DataFrame:
        return sentiment.detect_negative_shifts(
            panes_df, window, self._min_posts, self._threshold
        )

    def result(self) -> DataFrame:
        """Return the latest version of each alert, excluding withdrawn alerts."""
        return self._standing(self.alerts.read())

    def _standing(self, alert_log_df: DataFrame) -> DataFrame:
        latest_df = get_first_per_group(alert_log_df, self.keys, [desc("entry")])
        return latest_df.filter("action != 'withdrawn'").drop("action", "entry")

    def _announce(self, sentiment_df: DataFrame, entry_id: int) -> None:
        """Compare closed windows' sentiment with the active alerts and append any changes."""
        time_range = get_time_range(sentiment_df, "window_start")
        if time_range is None:
            return
        active_alerts_df = self._standing(
            self.alerts.read(self.alerts.overlapping(*time_range))
        )
        active_alerts_df = active_alerts_df.selectExpr(
            *self.keys, "struct(posts, mean_polarity) AS told"
        )
        action_expr = """
            CASE
                WHEN told IS NULL THEN IF(turned, 'raised', NULL)
                WHEN NOT turned THEN 'withdrawn'
                WHEN told != struct(posts, mean_polarity) THEN 'corrected'
            END AS action
        """
        joined_df = sentiment_df.join(active_alerts_df, list(self.keys), "left")
        changes_df = joined_df.selectExpr(
            "*", action_expr, f"{entry_id}L AS entry"
        ).filter("action IS NOT NULL")
        with cached(changes_df):
            self.alerts.append_any(changes_df, entry_id)


def _window_started_predicate(epoch_seconds: int | None) -> str:
    return (
        "false"
        if epoch_seconds is None
        else f"(window_start <= timestamp_seconds({epoch_seconds}))"
    )


class LabellingJob(StreamJob):
    """Predicts the sentiment of each raw post using a trained classifier."""

    def __init__(
        self, spark: SparkSession, output: str, classifier: SentimentClassifier
    ) -> None:
        super().__init__(spark, output)
        self._classifier = classifier
        labels_schema = (
            "id bigint, received_at timestamp, predicted string, confidence double"
        )
        self._labels = BatchLog(spark, self.path("labels"), labels_schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return self._classifier.predict(
            posts.resolve_posts(stream).select("id", "received_at", "body")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._labels.append(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._labels.read()


def run_end_to_end(
    lines_df: DataFrame,
    producer: IngestJob,
    consumer: StreamJob,
    every_seconds: float | None = None,
) -> None:
    """Run a producer and a consumer that share only the message bus, with separate checkpoints.

    With ``every_seconds``, both run concurrently. Otherwise, the producer processes the available
    lines first, then the consumer processes the published messages.
    """
    if every_seconds is None:
        consumer.run(producer.run(lines_df).topic_stream())
    else:
        run_concurrently(
            [(producer, lines_df), (consumer, producer.topic_stream())], every_seconds
        )
