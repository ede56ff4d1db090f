"""Hashtag reports: co-occurrence, growth, top-k streaks, sessions, regions and reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.operators import hashtags, networks, sketches, tokens
from postlens.plans import sql_parts as sql
from postlens.plans.corpus import Corpus
from postlens.sources.files import write_and_read_back
from postlens.streaming.hashtags import CreationTimeJob, DecayedScoreJob, EpisodeJob

_TAGGED_SQL = f"{sql.POSTS}, {sql.TAGGED}"
_WINDOW_POSTS_SQL = f"""{_TAGGED_SQL}, {sql.window_cte("spread", "tagged", 900, 15)},
counted AS (SELECT window_start, hashtag, count(*) AS posts FROM spread GROUP BY ALL)"""


def hashtag_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the co-occurrence count and Jaccard similarity of hashtag pairs."""
    return hashtags.compute_cooccurrence(
        hashtags.count_hashtag_sets(Corpus(spark, folder).posts())
    )


HASHTAG_COOCCURRENCE_SQL = f"""
WITH {_TAGGED_SQL}, {sql.HASHTAG_PAIRS}
SELECT hashtag_a, hashtag_b, together, together / either AS jaccard FROM pair
"""


def hashtag_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Group hashtags into connected components, linking pairs that frequently co-occur."""
    return networks.hashtag_communities(Corpus(spark, folder).posts())


HASHTAG_COMMUNITIES_SQL = f"""
WITH RECURSIVE {_TAGGED_SQL}, {sql.HASHTAG_PAIRS},
link AS MATERIALIZED (
    SELECT unnest([hashtag_a, hashtag_b]) AS src, unnest([hashtag_b, hashtag_a]) AS dst
    FROM pair WHERE together >= 2 AND 20 * together >= either),
reach AS (
    SELECT hashtag, hashtag AS other FROM used
    UNION
    SELECT hashtag, dst FROM reach JOIN link ON src = other)
SELECT hashtag, min(other) AS community, count(*) OVER (PARTITION BY min(other)) AS community_size
FROM reach GROUP BY hashtag
"""


def rising_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top hashtags by growth against the preceding 15 minutes, rather than by volume."""
    return hashtags.find_rising_hashtags(Corpus(spark, folder).posts())


RISING_HASHTAGS_SQL = f"""
WITH {_WINDOW_POSTS_SQL},
compared AS (
    SELECT now.*, coalesce(earlier.posts, 0) AS previous_posts,
        pow(now.posts - previous_posts, 2) / (previous_posts + 1) AS score
    FROM counted now LEFT JOIN counted earlier ON earlier.hashtag = now.hashtag
        AND earlier.window_start = now.window_start - INTERVAL 900 SECONDS)
SELECT window_start,
    (row_number() OVER (PARTITION BY window_start ORDER BY score DESC, hashtag))::INT AS rank,
    hashtag, posts, previous_posts, score
FROM compared WHERE posts > previous_posts QUALIFY rank <= 10
"""


def trend_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Return the start, length and best rank of each hashtag's streaks in the top ten."""
    return hashtags.find_top_k_streaks(Corpus(spark, folder).posts())


TREND_SPELLS_SQL = f"""
WITH {_WINDOW_POSTS_SQL},
leader AS (
    SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY posts DESC, hashtag) AS rank
    FROM counted QUALIFY rank <= 10)
SELECT hashtag, min(window_start) AS first_window, max(window_start) AS last_window,
    count(*) AS windows, min(rank)::INT AS best_rank, max(posts) AS peak_posts
FROM (SELECT *, row_number() OVER (PARTITION BY hashtag ORDER BY window_start) AS nth FROM leader)
GROUP BY hashtag, epoch(window_start) - 15 * nth
"""


def hashtag_signature_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most distinctive words in each hashtag's posts, ranked by TF-IDF."""
    corpus = Corpus(spark, folder)
    tokenised = tokens.with_words(
        tokens.with_sentiment_tokens(corpus.posts()), corpus.stop_words()
    )
    return hashtags.find_distinctive_words(tokenised)


HASHTAG_SIGNATURE_WORDS_SQL = f"""
WITH {_TAGGED_SQL}, {sql.TOKENS}, {sql.WORDS}, {sql.POST_WORDS},
scored AS (
    SELECT hashtag, word, count(*) AS together,
        together * ln((SELECT count(*) FROM post) / holders) AS score
    FROM tagged JOIN holder USING (pid)
    JOIN (SELECT word, count(*) AS holders FROM holder GROUP BY word) USING (word)
    GROUP BY hashtag, word, holders)
SELECT hashtag,
    (row_number() OVER (PARTITION BY hashtag ORDER BY round(score, 6) DESC, word))::INT AS rank,
    word, together, score
FROM scored QUALIFY rank <= 5
"""


def local_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten hashtags per five-degree grid cell and hour."""
    return hashtags.find_top_hashtags_by_cell(Corpus(spark, folder).posts())


LOCAL_HASHTAGS_SQL = f"""
WITH {_TAGGED_SQL},
counted AS (
    SELECT {sql.floored("received_at", 3600)} AS hour_start, (floor(lon / 5) * 5)::INT AS cell_lon,
        (floor(lat / 5) * 5)::INT AS cell_lat, hashtag, count(*) AS posts
    FROM tagged WHERE {sql.VALID_COORDINATES} GROUP BY ALL)
SELECT hour_start, cell_lon, cell_lat, (row_number() OVER region)::INT AS rank, hashtag, posts
FROM counted
WINDOW region AS (PARTITION BY hour_start, cell_lon, cell_lat ORDER BY posts DESC, hashtag)
QUALIFY rank <= 10
"""


def hashtag_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Measure author concentration to detect trends driven by one account or only by retweets."""
    return hashtags.compute_author_concentration(Corpus(spark, folder).posts())


HASHTAG_CONCENTRATION_SQL = f"""
WITH {_TAGGED_SQL},
busiest AS (
    SELECT DISTINCT ON (hashtag) hashtag, user_id AS top_user_id, count(*) AS own
    FROM tagged WHERE user_id IS NOT NULL GROUP BY hashtag, user_id
    ORDER BY hashtag, own DESC, user_id)
SELECT hashtag, count(*) AS posts, count(*) FILTER (is_retweet) AS retweets,
    count(DISTINCT user_id) AS authors, top_user_id, own / count(*) AS top_user_share
FROM tagged LEFT JOIN busiest USING (hashtag) GROUP BY hashtag, top_user_id, own
"""


def approx_hashtag_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Store hourly sketches of each hashtag's authors, and estimate its reach from them alone."""
    corpus = Corpus(spark, folder)
    return sketches.estimate_reach(
        write_and_read_back(
            sketches.sketch_hourly_reach(corpus.posts()), corpus.output("reach")
        )
    )


def event_time_hashtag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the posts and count hashtags by event time, excluding late posts."""
    corpus = Corpus(spark, folder)
    job = CreationTimeJob(spark, corpus.output("creation-time"))
    return job.run(corpus.replay("posts")).result()


EVENT_TIME_HASHTAG_COUNTS_SQL = f"""
WITH {_TAGGED_SQL},
timely AS (
    SELECT *, make_timestamptz({sql.CREATED_MS} * 1000) AS created_at FROM tagged
    WHERE received_at <= created_at + INTERVAL 600 SECONDS),
{sql.window_cte("spread", "timely", 300, 30, "created_at")}
SELECT window_start, hashtag, count(*) AS posts, count(*) FILTER (is_retweet) AS retweets
FROM spread GROUP BY ALL
"""


def hashtag_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the posts and sessionise each hashtag's activity on gaps of over five minutes."""
    corpus = Corpus(spark, folder)
    return (
        EpisodeJob(spark, corpus.output("episodes"))
        .run(corpus.replay("posts"))
        .result()
    )


HASHTAG_EPISODES_SQL = f"""
WITH {_TAGGED_SQL},
spaced AS (
    SELECT *, received_at - lag(received_at) OVER (PARTITION BY hashtag ORDER BY received_at) AS gap
    FROM tagged),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 300 SECONDS)
        OVER (PARTITION BY hashtag ORDER BY received_at) AS episode
    FROM spaced)
SELECT hashtag, min(received_at) AS first_at, max(received_at) AS last_at, count(*) AS posts,
    count(*) FILTER (is_retweet) AS retweets
FROM numbered GROUP BY hashtag, episode
"""


def decayed_hashtag_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the posts and maintain a decaying score per hashtag with a 15-minute half-life."""
    corpus = Corpus(spark, folder)
    job = DecayedScoreJob(spark, corpus.output("decayed-scores"))
    return job.run(corpus.replay("posts")).result()


DECAYED_HASHTAG_SCORES_SQL = f"""
WITH {_TAGGED_SQL}
SELECT hashtag, count(*) AS posts, last_at,
    sum(pow(0.5, (epoch_us(last_at) - epoch_us(received_at)) / 900e6)) AS score
FROM (SELECT *, max(received_at) OVER (PARTITION BY hashtag) AS last_at FROM tagged)
GROUP BY hashtag, last_at
"""
