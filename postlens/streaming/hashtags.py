"""Streaming hashtag metrics: event-time windows, sessions and time-decayed scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, when

from postlens.functions.times import seconds_between
from postlens.operators import hashtags, posts
from postlens.operators.sentiment import SENTIMENT_WINDOW
from postlens.primitives.reuse import cached
from postlens.primitives.windows import SlidingWindow
from postlens.streaming.job import StreamJob
from postlens.streaming.tables import BatchLog, UpsertTable, get_time_range
from postlens.streaming.upserts import UpsertJob
from postlens.streaming.windowed import WindowJob

MAX_DELAY = 600


class CreationTimeJob(WindowJob):
    """Counts hashtags in deliveries over event-time windows based on post creation time.

    Posts that have no creation time, or arrive more than ``max_delay`` seconds after it, are
    quarantined in ``set_aside`` with a reason. This check depends only on the post, whereas a
    watermark would depend on read order and could be advanced by a single future-dated post.
    """

    pane_schema = "pane bigint, hashtag string, posts bigint, retweets bigint"
    schema = "window_start timestamp, hashtag string, posts bigint, retweets bigint"
    keys = ("window_start", "hashtag")

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        window: SlidingWindow = SENTIMENT_WINDOW,
        max_delay: int = MAX_DELAY,
    ) -> None:
        super().__init__(spark, output, window)
        self._max_delay = max_delay
        quarantine_schema = "id bigint, received_at timestamp, timestamp_ms string, body string, reason string"
        self.set_aside = BatchLog(spark, self.path("set_aside"), quarantine_schema)

    def fixed_settings(self) -> dict[str, object]:
        return {**super().fixed_settings(), "max_delay": self._max_delay}

    def prepare(self, stream: DataFrame) -> DataFrame:
        delay = seconds_between("created_at", "received_at")
        reason = when(isnull("created_at"), "undated").when(
            delay > self._max_delay, "late"
        )
        return posts.with_creation_time(posts.resolve_posts(stream)).select(
            *("id", "received_at", "timestamp_ms", "created_at", "body", "is_retweet"),
            reason.alias("reason"),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.set_aside.append(batch.filter("reason IS NOT NULL"), batch_id)
        super().process(batch.filter("reason IS NULL"), batch_id)

    def panes(self, batch: DataFrame) -> DataFrame:
        return hashtags.count_hashtags_by_pane(batch, self.window, "created_at")

    def report(self, panes: DataFrame, window: SlidingWindow) -> DataFrame:
        return window.totals(panes, ["hashtag"], ["posts", "retweets"])


class EpisodeJob(StreamJob):
    """Sessionises deliveries by hashtag, ending a session after over ``gap`` seconds of inactivity.

    Each batch is merged with the stored sessions (episodes) close to it in time. A late post can
    extend a session or merge two, in which case the superseded one is soft-deleted as ``absorbed``.
    """

    def __init__(
        self, spark: SparkSession, output: str, gap: int = hashtags.SESSION_GAP_SECONDS
    ) -> None:
        super().__init__(spark, output)
        self._gap = gap
        self._keys = ["hashtag", "first_at"]
        sessions_schema = """
            hashtag string, first_at timestamp, last_at timestamp, posts bigint, retweets bigint,
            absorbed boolean
        """
        self._table = UpsertTable(
            spark,
            self.path("episodes"),
            sessions_schema,
            self._keys,
            merged_order=["last_at"],
        )

    def fixed_settings(self) -> dict[str, object]:
        return {"gap": self._gap}

    def prepare(self, stream: DataFrame) -> DataFrame:
        return posts.resolve_posts(stream).select("received_at", "body", "is_retweet")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(hashtags.aggregate_activity_spans(batch, self._gap)) as spans:
            existing = self._episodes_near(spans, batch_id)
            merged = hashtags.sessionise_spans(spans.unionByName(existing), self._gap)
            tombstones = existing.join(merged, self._keys, "anti").selectExpr(
                "*", "true AS absorbed"
            )
            current = merged.selectExpr("*", "false AS absorbed")
            self._table.upsert(current.unionByName(tombstones), batch_id)

    def result(self) -> DataFrame:
        return _standing(self._table.read())

    def _episodes_near(self, spans: DataFrame, batch_id: int) -> DataFrame:
        start, end = get_time_range(spans, "first_at", "last_at") or (0, 0)
        scan_filter = f"""
            last_at >= timestamp_seconds({start - self._gap})
            AND first_at < timestamp_seconds({end + self._gap + 1})
        """
        existing = _standing(self._table.read(before=batch_id, where=scan_filter))
        return existing.join(spans.select("hashtag").distinct(), "hashtag", "semi")


def _standing(sessions: DataFrame) -> DataFrame:
    return sessions.filter("NOT absorbed").drop("absorbed")


class DecayedScoreJob(UpsertJob):
    """Scores hashtags in deliveries, with each post adding a weight of 1 that decays over time.

    The state store sums weights per hashtag and time bucket, so batches need no table reads.
    """

    schema = (
        "hashtag string, start timestamp, posts bigint, last_at timestamp, score double"
    )
    keys = ("hashtag", "start")

    def __init__(
        self, spark: SparkSession, output: str, half_life: int = hashtags.HALF_LIFE
    ) -> None:
        super().__init__(spark, output)
        self._half_life = half_life

    def fixed_settings(self) -> dict[str, object]:
        return {"half_life": self._half_life}

    def prepare(self, stream: DataFrame) -> DataFrame:
        return hashtags.compute_partial_decayed_scores(
            posts.resolve_posts(stream), self._half_life
        )

    def result(self) -> DataFrame:
        return hashtags.merge_decayed_scores(self.table.read(), self._half_life)
