"""Post propagation reports: arrival lag, retweets, and author and keyword centrality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.operators import networks, retweets, sketches
from postlens.plans import sql_parts as sql
from postlens.plans.corpus import Corpus
from postlens.streaming.debuts import EarlyRetweetJob


def approx_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate post arrival lag per 15-minute interval, to help choose a watermark delay."""
    return sketches.estimate_arrival_lag(Corpus(spark, folder).read("posts"))


def most_retweeted(spark: SparkSession, folder: str) -> DataFrame:
    """Return each hour's ten most retweeted posts, whether or not the originals were received."""
    return retweets.most_retweeted(Corpus(spark, folder).read("posts"))


MOST_RETWEETED_SQL = f"""
WITH counted AS (
    SELECT {sql.floored("received_at", 3600)} AS hour_start, retweeted_id,
        count(DISTINCT id) AS retweets, count(DISTINCT user_id) AS authors,
        min(nullif(retweeted_status.text, '')) AS text
    FROM posts WHERE retweeted_status IS NOT NULL AND retweeted_id IS NOT NULL GROUP BY 1, 2)
SELECT hour_start,
    (row_number() OVER (PARTITION BY hour_start ORDER BY retweets DESC, retweeted_id))::INT AS rank,
    retweeted_id, retweets, authors, text
FROM counted QUALIFY rank <= 10
"""


def early_retweets(spark: SparkSession, folder: str) -> DataFrame:
    """Stream posts and count each original's retweets within 15 minutes of its arrival."""
    corpus = Corpus(spark, folder)
    job = EarlyRetweetJob(spark, corpus.output("early-retweets"))
    return job.run(corpus.replay("posts")).result()


EARLY_RETWEETS_SQL = """
WITH earliest AS (SELECT DISTINCT ON (id) * FROM posts ORDER BY id, received_at)
SELECT original.id, original.received_at, count(echo.id) AS retweets,
    min(echo.received_at) AS first_retweet_at
FROM earliest original LEFT JOIN (FROM earliest WHERE retweeted_status IS NOT NULL) echo
    ON echo.retweeted_id = original.id AND echo.received_at >= original.received_at
    AND echo.received_at < original.received_at + INTERVAL 900 SECONDS
WHERE original.retweeted_status IS NULL GROUP BY ALL
"""


def author_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Rank authors in the retweet graph, weighting retweets from influential authors higher."""
    return networks.compute_author_influence(Corpus(spark, folder).read("posts"))


def keyword_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank words by centrality in the word co-occurrence graph rather than by frequency."""
    return networks.keyword_rank(Corpus(spark, folder).split_posts())


def polarity_propagation(spark: SparkSession, folder: str) -> DataFrame:
    """Propagate human sentiment labels through the hashtag graph to score unlabelled hashtags."""
    return networks.propagate_polarity(Corpus(spark, folder).rated_posts())
