"""Streaming jobs that measure early activity for new words and new posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr

from postlens.functions.times import (
    HOUR,
    QUARTER_HOUR,
    floor_timestamp,
    seconds_between,
)
from postlens.operators import posts, retweets, tokens
from postlens.primitives.joins import SizedDataFrame, measure_size, skew_safe_join
from postlens.primitives.reuse import materialise
from postlens.primitives.word_table import WordLookup
from postlens.streaming.job import StreamJob
from postlens.streaming.tables import BatchLog, UpsertTable, PaneLog, get_time_range
from postlens.streaming.upserts import UpsertJob, get_earliest_delivery_updates

# A batch with more distinct hours than this is treated as a backlog and read as one time range.
_MAX_TIME_RANGES = 24


class NewWordJob(StreamJob):
    """Finds each word's first delivery and counts its posts in the next ``horizon`` seconds.

    The state store tracks each word's first occurrence, and the first batch containing a word
    appends it to ``announcements``. Late data can only move a first occurrence earlier, so
    occurrences beyond the horizon can never be counted and are discarded.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        stop_words: WordLookup,
        horizon: int = QUARTER_HOUR,
    ) -> None:
        super().__init__(spark, output)
        self._stop_words = stop_words
        self._horizon = horizon
        first_seen_schema = "word string, first_at timestamp, first_id bigint"
        occurrences_schema = "pane bigint, word string, received_at timestamp"
        self.announcements = BatchLog(
            spark, self.path("announcements"), first_seen_schema
        )
        self._debuts = UpsertTable(
            spark,
            self.path("words"),
            f"{first_seen_schema}, early_posts long",
            ["word"],
        )
        self._sightings = PaneLog(spark, self.path("sightings"), occurrences_schema)

    def fixed_settings(self) -> dict[str, object]:
        return {"horizon": self._horizon}

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Union all word occurrences with the earliest known occurrence of each of those words."""
        tokenised = tokens.tokenise_for_sentiment(
            posts.resolve_posts(stream), self._stop_words
        )
        words = tokens.explode_words(
            tokenised, "received_at", "id", current_timestamp().alias("read_at")
        )
        earliest = words.groupBy("word").agg(
            expr("min(struct(received_at AS first_at, id AS first_id)) AS debut"),
            expr("min(read_at) AS known_at"),
        )
        first_seen = earliest.selectExpr(
            "word", "debut.*", "known_at = current_timestamp() AS novel"
        )
        return first_seen.unionByName(
            words.select("word", "received_at"), allowMissingColumns=True
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        df = materialise(batch)
        self.announcements.append_any(df.filter("novel"), batch_id)
        first_seen = measure_size(
            df.filter("novel IS NOT NULL").select("word", "first_at", "first_id")
        )
        occurrences = df.filter("novel IS NULL").selectExpr(
            "word", "received_at", "unix_seconds(received_at) AS pane"
        )
        self._sightings.append(self._early(occurrences, first_seen), batch_id)
        start, end = self._sightings.span(batch_id) or (0, 0)
        scan_range = start - self._horizon, end + self._horizon
        counts = (
            self._early(
                self._sightings.between(*scan_range, with_revision=True), first_seen
            )
            .groupBy("word", "first_at", "first_id")
            .agg(expr("count(*) AS early_posts"), expr("max(revision) AS changed_by"))
        )
        self._debuts.upsert(counts.filter(f"changed_by = {batch_id}"), batch_id)

    def result(self) -> DataFrame:
        return self._debuts.read()

    def _early(self, occurrences: DataFrame, first_seen: SizedDataFrame) -> DataFrame:
        joined = skew_safe_join(occurrences, first_seen, ["word"])
        return joined.filter(seconds_between("first_at", "received_at") < self._horizon)


class EarlyRetweetJob(UpsertJob):
    """Counts the retweets delivered within ``horizon`` seconds of each original post's arrival.

    The state store keeps each post's earliest delivery. Each batch recounts only the affected
    originals, using stored posts close to it in time, so originals and retweets may arrive late or
    out of order.
    """

    schema = """
        id bigint, received_at timestamp, is_retweet boolean, retweeted_id bigint,
        last_received_at timestamp
    """
    keys = ("id",)
    merged_order = ("received_at",)

    def __init__(
        self, spark: SparkSession, output: str, horizon: int = QUARTER_HOUR
    ) -> None:
        super().__init__(spark, output)
        self._horizon = horizon
        counts_schema = "id bigint, received_at timestamp, retweets bigint, first_retweet_at timestamp"
        self._counts = UpsertTable(spark, self.path("originals"), counts_schema, ["id"])

    def fixed_settings(self) -> dict[str, object]:
        return {"horizon": self._horizon}

    def prepare(self, stream: DataFrame) -> DataFrame:
        last_received = expr("max(received_at) AS last_received_at")
        return get_earliest_delivery_updates(
            stream, posts.retweet_flag(), "retweeted_id", also=[last_received]
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        super().process(batch, batch_id)
        changed = self.table.changes(batch_id)
        time_ranges = _get_affected_time_ranges(changed)
        scan_filter = " OR ".join(
            f"""last_received_at >= timestamp_seconds({start - self._horizon})
            AND received_at < timestamp_seconds({end + self._horizon + 1})"""
            for start, end in time_ranges
        )
        current = self.table.read(where=scan_filter)
        previous = self.table.read(before=batch_id, where=scan_filter).join(
            changed, "id", "semi"
        )

        lookback_filter = " OR ".join(
            f"unix_seconds(received_at) BETWEEN {start - self._horizon} AND {end}"
            for start, end in time_ranges
        )
        originals = current.filter(f"NOT is_retweet AND ({lookback_filter})")
        if batch_id > 0:
            originals = originals.join(
                _get_referenced_post_ids(changed.union(previous)), "id", "semi"
            )
        counts = retweets.early_retweets(
            originals, current.filter("is_retweet"), self._horizon
        )

        # An earlier delivery can reclassify an original as a retweet. Its row is then replaced
        # with a tombstone that contains only the ID.
        reclassified = previous.filter("NOT is_retweet").join(
            changed.filter("is_retweet"), "id", "semi"
        )
        updates = counts.unionByName(
            reclassified.select("id"), allowMissingColumns=True
        )
        self._counts.upsert(updates, batch_id)

    def result(self) -> DataFrame:
        return self._counts.read().filter("received_at IS NOT NULL")


def _get_affected_time_ranges(changed: DataFrame) -> list[tuple[int, int]]:
    """Return epoch-second ranges covering the changed posts' current and previous arrival times."""
    hourly_ranges = changed.groupBy(
        floor_timestamp("received_at", HOUR).alias("hour")
    ).agg(
        expr("unix_seconds(min(received_at))"),
        expr("unix_seconds(max(last_received_at))"),
    )
    time_ranges = hourly_ranges.drop("hour").take(_MAX_TIME_RANGES + 1)
    if 0 < len(time_ranges) <= _MAX_TIME_RANGES:
        return time_ranges
    return [get_time_range(changed, "received_at", "last_received_at") or (0, 0)]


def _get_referenced_post_ids(deliveries: DataFrame) -> DataFrame:
    """Return the distinct IDs of the given posts and of the posts they retweet."""
    return deliveries.selectExpr("explode(array(id, retweeted_id)) AS id").distinct()
