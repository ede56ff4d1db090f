"""Declared schemas of the input tables and of the JSON documents inside them."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)

POSTS = """
    id bigint, received_at timestamp, timestamp_ms string, user_id bigint, lang string,
    text string, retweeted_status struct<text: string>, retweeted_id bigint,
    retweeted_user_id bigint, coordinates struct<coordinates: array<double>>
"""
FEED_LINES = (
    "line_id bigint, connection_id bigint, received_at timestamp, payload string"
)
BUS_MESSAGES = """
    msg_offset bigint, partition_no bigint, topic string, msg_time timestamp,
    msg_key binary, msg_value binary
"""
SPLIT_POSTS = """
    post_uuid string, received_at timestamp, words array<string>, hashtags array<string>,
    is_retweet string
"""

TABLES = {
    "posts": POSTS,
    "feed_lines": FEED_LINES,
    "bus_messages": BUS_MESSAGES,
    "split_posts": SPLIT_POSTS,
    "post_labels": "post_id bigint, sentiment string",
    "topic_lists": "list_id bigint, topics string",
    "stop_words": "word string, origin string",
    "lexicon": "word string, polarity double, intensity double, is_modifier boolean",
    "suffix_rules": "stage int, suffix string, replacement string, min_stem_len int",
    "irregular_forms": "form string, root string",
    "common_words": "word_rank bigint, word string",
}

_STATUS = (
    StructType()
    .add("id", LongType())
    .add("text", StringType())
    .add("user", StructType().add("id", LongType()))
)
FEED_PAYLOAD = (
    StructType(list(_STATUS))
    .add("lang", StringType())
    .add("timestamp_ms", StringType())
    .add("coordinates", StructType().add("coordinates", ArrayType(DoubleType())))
    .add("retweeted_status", _STATUS)
    .add("limit", StructType().add("track", LongType()))
    .add("delete", StructType().add("status", StructType().add("id", LongType())))
)

MESSAGE_VALUE = StructType().add("text", StringType()).add("retweet", BooleanType())

SENTIMENT_FACT = (
    StructType()
    .add("post_id", StringType())
    .add("word", StringType())
    .add("hashtag", StringType())
    .add("polarity", DoubleType())
    .add("is_retweet", BooleanType())
)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select columns by name in schema order; raise if one is missing or has the wrong type."""
    dtypes = dict(df.dtypes)
    mismatched = [
        f.simpleString()
        for f in schema
        if dtypes.get(f.name) != f.dataType.simpleString()
    ]
    if mismatched:
        raise ValueError(
            f"expected {', '.join(mismatched)} in {df.schema.simpleString()}"
        )
    return df.select(schema.names)
