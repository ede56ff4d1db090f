"""Ingestion reports: the raw feed, the message bus, archives and routing."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from postlens.functions.times import DAY
from postlens.operators import feed, messages, posts, topics
from postlens.operators.archive import summarise_by_hour
from postlens.operators.landing import LandingZone
from postlens.plans import sql_parts as sql
from postlens.plans.corpus import Corpus
from postlens.schemas import BUS_MESSAGES
from postlens.sources.bus import OffsetRange
from postlens.sources.files import stream_files, write_files
from postlens.streaming.collection import ArchiveJob, CollectJob, RunningCountJob
from postlens.streaming.ingest import DecodeJob, IngestJob
from postlens.streaming.upserts import (
    BusProgressJob,
    FirstDeliveryJob,
    MessageCountJob,
    PostStateJob,
)


def ingest_topics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed, publish the posts matching any followed topic, and return those messages."""
    corpus = Corpus(spark, folder)
    job = IngestJob(spark, corpus.output("ingest-topics"), corpus.topic_index())
    return job.run(corpus.replay("feed_lines")).result().drop("lon", "lat")


INGEST_TOPICS_JOB_SQL = f"""
WITH {sql.FEED_POSTS}, {sql.TOPICS}
SELECT line_id, body AS text, is_retweet AS retweet FROM post SEMI JOIN matched USING (pid)
"""


def ingest_location_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed with no topics set, publish the geotagged posts, and return them."""
    corpus = Corpus(spark, folder)
    job = IngestJob(spark, corpus.output("ingest-location"))
    return job.run(corpus.replay("feed_lines")).result()


INGEST_LOCATION_JOB_SQL = f"""
WITH {sql.FEED_POSTS}
SELECT line_id, body AS text, is_retweet AS retweet, lon, lat FROM post WHERE {sql.VALID_COORDINATES}
"""


def land_feed_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Write feed posts to a typed landing table partitioned by arrival hour, and return it."""
    corpus = Corpus(spark, folder)
    landing_zone = LandingZone(spark, corpus.output("landing"))
    landing_zone.land(corpus.read_wide("feed_lines"))
    return landing_zone.posts.read()


LAND_FEED_POSTS_SQL = f"""
WITH {sql.FEED_POSTS}
SELECT line_id, {sql.floored("received_at", 3600)} AS arrival_hour,
    {sql.json_number("doc", "$.id")} AS id, {sql.json_number("doc", "$.user.id")} AS user_id,
    make_timestamptz({sql.CREATED_MS} * 1000) AS created_at,
    {sql.json_string("doc", "$.lang")} AS lang, text, is_retweet, retweeted_text, lon, lat
FROM (SELECT *, {sql.json_string("doc", "$.timestamp_ms")} AS timestamp_ms FROM post)
"""


def feed_health(spark: SparkSession, folder: str) -> DataFrame:
    """Count posts, notices, keep-alives and malformed lines per connection and minute."""
    return feed.count_lines(Corpus(spark, folder).feed())


FEED_HEALTH_SQL = rf"""
WITH {sql.LINES}
SELECT connection_id, {sql.floored("received_at", 60)} AS minute_start,
    CASE WHEN payload IS NULL OR regexp_full_match(payload, '[ \t\r\n]*') THEN 'blank'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN text <> '' THEN 'post'
        WHEN json_type(doc, '$.delete') = 'OBJECT' THEN 'delete'
        WHEN json_type(doc, '$.limit') = 'OBJECT' THEN 'limit'
        ELSE 'other' END AS kind,
    count(*) AS lines
FROM line GROUP BY ALL
"""


def rate_limit_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Measure feed completeness as posts delivered and withheld per 15-minute interval."""
    return feed.count_withheld_posts(Corpus(spark, folder).feed())


RATE_LIMIT_LOSSES_SQL = f"""
WITH {sql.LINES},
quarter AS (
    SELECT connection_id, {sql.floored("received_at", 900)} AS interval_start,
        count(*) FILTER (text <> '') AS delivered, greatest(max(track), 0) AS track
    FROM (SELECT *, {sql.json_number("doc", "$.limit.track")} AS track FROM line)
    WHERE text <> '' OR track >= 0 GROUP BY 1, 2),
peak AS (
    SELECT *, max(track) OVER (PARTITION BY connection_id ORDER BY interval_start) AS highest
    FROM quarter)
SELECT connection_id, interval_start, delivered,
    highest - lag(highest, 1, 0) OVER (PARTITION BY connection_id ORDER BY interval_start)
        AS withheld,
    delivered / nullif(delivered + withheld, 0) AS coverage
FROM peak
"""


def archive_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the feed stream into a table with one row per post, applying delete notices."""
    corpus = Corpus(spark, folder)
    job = PostStateJob(spark, corpus.output("post-states"))
    return job.run(corpus.replay("feed_lines")).result()


ARCHIVE_MERGE_SQL = f"""
WITH {sql.LINES},
delivered AS (
    SELECT {sql.json_number("doc", "$.id")} AS id, count(*) AS deliveries,
        min(received_at) AS first_received_at, first(text ORDER BY received_at, line_id) AS kept
    FROM line WHERE text <> '' AND id IS NOT NULL GROUP BY 1),
withdrawn AS (
    SELECT DISTINCT {sql.json_number("doc", "$.delete.status.id")} AS id, true AS gone
    FROM line WHERE id IS NOT NULL)
SELECT id, coalesce(deliveries, 0) AS deliveries, first_received_at, gone IS NOT NULL AS deleted,
    CASE WHEN gone IS NULL THEN kept END AS text
FROM delivered FULL JOIN withdrawn USING (id)
"""


def decode_bus_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the posts topic, validating and decoding each message and assigning a stable id."""
    corpus = Corpus(spark, folder)
    return (
        DecodeJob(spark, corpus.output("decoded"))
        .run(corpus.replay("bus_messages"))
        .result()
    )


DECODE_BUS_MESSAGES_SQL = f"""
WITH {sql.MESSAGES}
SELECT post_id, msg_time, text IS NOT NULL AS valid, text,
    CASE WHEN text IS NOT NULL THEN is_retweet END AS is_retweet
FROM message
"""


def read_offset_range(spark: SparkSession, folder: str) -> DataFrame:
    """Replay offsets 0 to 99 of the posts topic's first partition, for inspection."""
    return messages.inspect_messages(
        OffsetRange().select(Corpus(spark, folder).read("bus_messages"))
    )


READ_OFFSET_RANGE_SQL = f"""
WITH {sql.MESSAGES}
SELECT msg_offset, msg_time, octet_length(msg_value)::INT AS value_bytes, text
FROM message WHERE partition_no = 0 AND msg_offset >= 0 AND msg_offset < 100
"""


def bus_resume_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate a consumer restart on the bus log, and return every partition's progress.

    The first consumer reads half of the log's files and is stopped. A second resumes using only
    the stored progress and reads the rest. A single-file log is first split into two files.
    """
    corpus = Corpus(spark, folder)
    bus_log = corpus.read("bus_messages")
    path = corpus.path("bus_messages")
    num_files = len(bus_log.inputFiles())
    if num_files < 2:
        num_files, path = 2, corpus.output("bus-segments")
        write_files(bus_log.repartition(num_files), path)
    stream = stream_files(
        spark, path, BUS_MESSAGES, files_per_batch=math.ceil(num_files / 2)
    )

    output_path = corpus.output("bus-progress")
    interrupted_job = BusProgressJob(spark, output_path)
    interrupted_job.stop_after(0)
    # The first micro-batch starts immediately, and the job stops long before the next trigger.
    interrupted_job.run(stream, every_seconds=DAY)
    return BusProgressJob(spark, output_path).run(stream).result()


BUS_RESUME_OFFSETS_SQL = """
SELECT topic, partition_no, count(*) AS messages, min(msg_offset) AS first_offset,
    max(msg_offset) + 1 AS next_offset, next_offset - first_offset - messages AS missing_offsets,
    max(msg_time) AS last_time
FROM bus_messages GROUP BY topic, partition_no
"""


def window_post_count(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the posts topic and count its messages per sliding 5-minute window."""
    corpus = Corpus(spark, folder)
    job = MessageCountJob(spark, corpus.output("message-counts"))
    return job.run(corpus.replay("bus_messages")).result()


WINDOW_POST_COUNT_SQL = f"""
WITH {sql.window_cte("spread", "bus_messages", 300, 30, "msg_time")}
SELECT window_start, window_start + INTERVAL 300 SECONDS AS window_end, count(*) AS messages
FROM spread WHERE topic = 'tweets' GROUP BY ALL
"""


def archive_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream every delivery into a JSON archive, then read the archive back."""
    corpus = Corpus(spark, folder)
    return (
        ArchiveJob(spark, corpus.output("archive")).run(corpus.replay("posts")).result()
    )


ARCHIVE_JOB_SQL = f"""
SELECT {sql.floored("received_at", 10)} AS interval_start, id, received_at, timestamp_ms, user_id,
    lang, text, retweeted_status IS NOT NULL AS is_retweet, retweeted_status.text AS retweeted_text,
    retweeted_id, retweeted_user_id,
    coordinates.coordinates[1] AS lon, coordinates.coordinates[2] AS lat
FROM posts
"""


def archive_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every delivery, compact the small files by hour, and return an hourly summary."""
    corpus = Corpus(spark, folder)
    archive = (
        ArchiveJob(spark, corpus.output("archive")).run(corpus.replay("posts")).archive
    )
    archive.compact()
    return summarise_by_hour(archive.read())


ARCHIVE_COMPACTION_SQL = f"""
SELECT {sql.floored("received_at", 3600)} AS hour_start, count(*) AS deliveries,
    count(DISTINCT id) AS posts, count(DISTINCT {sql.floored("received_at", 10)}) AS intervals,
    count(retweeted_status) AS retweets, coalesce(sum(strlen(text)), 0)::BIGINT AS text_bytes,
    min(received_at) AS first_at, max(received_at) AS last_at
FROM posts GROUP BY ALL
"""


def running_post_count(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the deliveries and return the running total after each 5-second batch."""
    corpus = Corpus(spark, folder)
    return (
        RunningCountJob(spark, corpus.output("post-count"))
        .run(corpus.replay("posts"))
        .result()
    )


RUNNING_POST_COUNT_SQL = f"""
SELECT *, (sum(batch_posts) OVER (ORDER BY batch_start))::BIGINT AS total
FROM (SELECT {sql.floored("received_at", 5)} AS batch_start, count(*) AS batch_posts
      FROM posts GROUP BY ALL)
"""


def collect_until(spark: SparkSession, folder: str) -> DataFrame:
    """Collect deliveries in 5-second batches until the total exceeds 60,000, and return them."""
    corpus = Corpus(spark, folder)
    return (
        CollectJob(spark, corpus.output("collected"))
        .run(corpus.replay("posts"))
        .result()
    )


COLLECT_UNTIL_SQL = f"""
SELECT id, received_at, batch_start, total
FROM posts JOIN ({RUNNING_POST_COUNT_SQL}) ON batch_start = {sql.floored("received_at", 5)}
WHERE total - batch_posts <= 60000
"""


def first_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the deliveries into a table deduplicated by post id, keeping the earliest arrival."""
    corpus = Corpus(spark, folder)
    job = FirstDeliveryJob(spark, corpus.output("first-deliveries"))
    return job.run(corpus.replay("posts")).result()


FIRST_DELIVERIES_SQL = """
SELECT DISTINCT ON (id) id, received_at, user_id, text, retweeted_status IS NOT NULL AS is_retweet
FROM posts ORDER BY id, received_at
"""


def route_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Route posts to collectors, write them partitioned by list, and return the assignments."""
    corpus = Corpus(spark, folder)
    routed = topics.route(corpus.posts(), corpus.read("topic_lists"))
    stored = topics.write_partitioned_by_list(routed, corpus.output("routed"))
    return stored.select("list_id", "id", "received_at", "route")


ROUTE_POSTS_SQL = f"""
WITH {sql.POSTS}, {sql.TOPICS}
SELECT list_id, id, received_at, 'topic' AS route
FROM (SELECT DISTINCT pid, list_id FROM matched) JOIN post USING (pid)
UNION ALL
SELECT list_id, id, received_at, 'location'
FROM (FROM topic_lists ANTI JOIN followed USING (list_id)) JOIN post ON {sql.VALID_COORDINATES}
"""


def filter_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Return archived posts that match any followed topic, with their matching topics."""
    corpus = Corpus(spark, folder)
    matched_posts = (
        corpus.topic_index().label(corpus.posts()).filter("size(matches) > 0")
    )
    return matched_posts.selectExpr(
        "id", "received_at", "body", "sort_array(matches) AS topics"
    )


FILTER_TOPICS_SQL = f"""
WITH {sql.POSTS}, {sql.TOPICS}
SELECT id, received_at, body, list_sort(list(DISTINCT topic)) AS topics
FROM post JOIN matched USING (pid) GROUP BY pid, id, received_at, body
"""


def filter_bbox(spark: SparkSession, folder: str) -> DataFrame:
    """Return archived posts with valid coordinates, using a worldwide bounding box."""
    geotagged_posts = posts.filter_by_bbox(Corpus(spark, folder).posts())
    return geotagged_posts.select("id", "received_at", "body", "lon", "lat")


FILTER_BBOX_SQL = f"""
WITH {sql.POSTS} SELECT id, received_at, body, lon, lat FROM post WHERE {sql.VALID_COORDINATES}
"""
