"""Trend reports: streaming and batch word and hashtag counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.functions.text import explode_distinct
from postlens.operators import posts, sketches, totals, trends
from postlens.operators.sentiment import SENTIMENT_WINDOW
from postlens.plans import sql_parts as sql
from postlens.plans.corpus import Corpus
from postlens.sources.files import write_and_read_back
from postlens.streaming.debuts import NewWordJob
from postlens.streaming.trends import (
    CurrentTrendsJob,
    HashtagCountJob,
    PreviewJob,
    TopHashtagJob,
    TrendsJob,
    VocabularySizeJob,
)
from postlens.streaming.upserts import WordTotalsJob


def word_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the top ten words per sliding 15-minute window in batch.

    Each word's count is broken down by hashtag and retweet status.
    """
    return trends.word_trends(Corpus(spark, folder).trend_posts())


WORD_TRENDS_SQL = f"""
WITH {sql.TREND_FACTS}, {sql.window_cte("spread", "fact", 900, 15)},
winner AS (
    SELECT window_start, word, count(*) AS total_count,
        (row_number() OVER (PARTITION BY window_start ORDER BY total_count DESC, word))::INT AS rank
    FROM spread GROUP BY window_start, word QUALIFY rank <= 10)
SELECT window_start, rank, word, total_count, {sql.BREAKDOWN} AS hashtags
FROM (SELECT winner.*, hashtag, is_retweet, count(*) AS facts
      FROM spread JOIN winner USING (window_start, word) GROUP BY ALL)
GROUP BY ALL
"""


def trends_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream posts, maintain the :func:`word_trends` output as JSON, and return the final state."""
    corpus = Corpus(spark, folder)
    job = TrendsJob(
        spark, corpus.output("trends"), corpus.stop_words(), corpus.stemmer()
    )
    return job.run(corpus.replay("posts")).result()


TRENDS_JOB_SQL = WORD_TRENDS_SQL


def current_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Stream posts, print each window's top words, and return all words in the latest window."""
    corpus = Corpus(spark, folder)
    text_resources = corpus.stop_words(), corpus.stemmer()
    job = CurrentTrendsJob(
        spark, corpus.output("current-trends"), *text_resources, show=print
    )
    return job.run(corpus.replay("posts")).result()


CURRENT_TRENDS_SQL = f"""
WITH {sql.TREND_FACTS},
newest AS (
    SELECT {sql.floored("max(received_at)", 15)} + INTERVAL 15 SECONDS AS window_end FROM posts)
SELECT window_end, (row_number() OVER (ORDER BY sum(facts) DESC, word))::INT AS rank,
    word, sum(facts)::BIGINT AS total_count, {sql.BREAKDOWN} AS hashtags
FROM (SELECT window_end, word, hashtag, is_retweet, count(*) AS facts
      FROM fact JOIN newest ON received_at >= window_end - INTERVAL 900 SECONDS GROUP BY ALL)
GROUP BY window_end, word
"""


def trends_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill every word's rank and breakdown per 15-minute window, partitioned by hour."""
    corpus = Corpus(spark, folder)
    return trends.backfill(corpus.trend_posts(), corpus.output("trend-history"))


TRENDS_BACKFILL_SQL = f"""
WITH {sql.TREND_FACTS}
SELECT window_start,
    (row_number() OVER (PARTITION BY window_start ORDER BY sum(facts) DESC, word))::INT AS rank,
    word, sum(facts)::BIGINT AS total_count, {sql.BREAKDOWN} AS hashtags
FROM (SELECT {sql.floored("received_at", 900)} AS window_start, word, hashtag, is_retweet,
          count(*) AS facts
      FROM fact GROUP BY ALL)
GROUP BY window_start, word
"""


def ranked_words(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all words by fact count in each sliding 15-minute window, with no top-k limit."""
    tokenised_df = Corpus(spark, folder).trend_posts()
    return trends.rank_all_words(
        trends.compute_word_totals(tokenised_df, trends.TREND_WINDOW)
    )


RANKED_WORDS_SQL = f"""
WITH {sql.TREND_FACTS}, {sql.window_cte("spread", "fact", 900, 15)}
SELECT window_start,
    (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, word))::INT AS rank,
    word, count(*) AS total_count
FROM spread GROUP BY window_start, word
"""


def preview_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream posts; print and store the first ten in each 10-second window."""
    corpus = Corpus(spark, folder)
    return (
        PreviewJob(spark, corpus.output("preview")).run(corpus.replay("posts")).result()
    )


PREVIEW_JOB_SQL = f"""
WITH {sql.POSTS}, {sql.window_cte("spread", "post", 10, 5)}
SELECT window_start,
    (row_number() OVER (PARTITION BY window_start ORDER BY received_at, id))::INT AS "position",
    id, body AS text
FROM spread QUALIFY "position" <= 10
"""


def recent_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Return all posts per 10-second window (5-second slide), without the preview's row limit."""
    return posts.assign_posts_to_windows(
        posts.resolve_posts(Corpus(spark, folder).read("posts"))
    )


RECENT_POSTS_SQL = f"""
WITH {sql.POSTS}, {sql.window_cte("spread", "post", 10, 5)}
SELECT window_start, id, received_at, body FROM spread
"""


def word_post_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 words by bus post count in each sliding 5-minute window."""
    return trends.get_most_used_words(
        Corpus(spark, folder).tokenised_bus_posts(), SENTIMENT_WINDOW
    )


def _most_used_sql(source: str, length: int, slide: int, k: int) -> str:
    return f"""{sql.window_cte("spread", source, length, slide)},
    winner AS (
        SELECT window_start, (row_number() OVER by_use)::INT AS rank, word, count(*) AS posts
        FROM spread GROUP BY window_start, word
        WINDOW by_use AS (PARTITION BY window_start ORDER BY count(*) DESC, word)
        QUALIFY rank <= {k})"""


_BUS_WINNERS_SQL = f"""
{sql.BUS_POSTS}, {sql.TOKENS}, {sql.WORDS}, {sql.POST_WORDS}, {_most_used_sql("holder", 300, 30, 20)}
"""

WORD_POST_COUNTS_SQL = f"WITH {_BUS_WINNERS_SQL} SELECT * FROM winner"


def top_word_occurrences(spark: SparkSession, folder: str) -> DataFrame:
    """Drill down from each window's top 20 words to the bus posts that contain them."""
    tokenised_df = Corpus(spark, folder).tokenised_bus_posts()
    posts_df = trends.get_posts_for_top_words(tokenised_df, SENTIMENT_WINDOW, "post_id")
    return posts_df.select("window_start", "word", "post_id", "posts")


TOP_WORD_OCCURRENCES_SQL = f"""
WITH {_BUS_WINNERS_SQL}
SELECT window_start, word, post_id, posts FROM spread JOIN winner USING (window_start, word)
"""


def top_word_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hashtags of the posts that contain each window's top 20 words."""
    tokenised_df = Corpus(spark, folder).tokenised_bus_posts()
    posts_df = trends.get_posts_for_top_words(
        tokenised_df, SENTIMENT_WINDOW, "post_id", "hashtags"
    )
    hashtag = explode_distinct("hashtags").alias("hashtag")
    return posts_df.select("window_start", "word", "post_id", hashtag)


TOP_WORD_HASHTAGS_SQL = f"""
WITH {_BUS_WINNERS_SQL}, {sql.TAGS_OR_NONE}
SELECT DISTINCT window_start, word, post_id, hashtag
FROM spread JOIN winner USING (window_start, word) JOIN tag USING (pid)
"""


def hashtags_per_word(spark: SparkSession, folder: str) -> DataFrame:
    """Collect the hashtags of all posts that contain each word, per sliding 5-minute window."""
    tokenised_df = Corpus(spark, folder).tokenised_bus_posts()
    return trends.expand_hashtag_counts(
        trends.count_hashtag_uses_per_word(tokenised_df, SENTIMENT_WINDOW)
    )


HASHTAGS_PER_WORD_SQL = f"""
WITH {sql.BUS_POSTS}, {sql.TOKENS}, {sql.WORDS}, {sql.POST_WORDS}, {sql.TAGS_OR_NONE},
{sql.window_cte("spread", "holder", 300, 30)}
SELECT window_start, word, list_sort(list(hashtag)) AS hashtags
FROM spread JOIN tag USING (pid) GROUP BY ALL
"""


def uncommon_word_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Return each window's top ten words, excluding the 10,000 most common to highlight names."""
    corpus = Corpus(spark, folder)
    filtered_df = corpus.vocabulary().remove(corpus.split_posts(), "words", "words")
    return trends.get_most_used_words(
        filtered_df, trends.TREND_WINDOW, trends.TOP_TRENDS
    )


UNCOMMON_WORD_TRENDS_SQL = f"""
WITH {sql.SPLIT_POSTS}, {sql.POST_WORDS},
uncommon AS (
    FROM holder WHERE word NOT IN (SELECT word FROM common_words WHERE word_rank <= 10000)),
{_most_used_sql("uncommon", 900, 15, 10)}
SELECT * FROM winner
"""


def windowed_hashtag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream split posts and store hashtag fact counts per 15-minute window (5-second slide)."""
    corpus = Corpus(spark, folder)
    job = HashtagCountJob(spark, corpus.output("hashtag-counts"))
    return job.run(corpus.replay("split_posts")).result()


WINDOWED_HASHTAG_COUNTS_SQL = f"""
WITH {sql.SPLIT_POSTS}, {sql.FACTS},
moment AS (SELECT received_at, hashtag, count(*) AS facts FROM fact GROUP BY ALL),
{sql.window_cte("spread", "moment", 900, 5)}
SELECT window_start, hashtag, sum(facts)::BIGINT AS facts FROM spread GROUP BY ALL
"""


def trending_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Stream split posts and store the top ten hashtags per 15-minute window (5-second slide)."""
    corpus = Corpus(spark, folder)
    job = TopHashtagJob(spark, corpus.output("trending-hashtags"))
    return job.run(corpus.replay("split_posts")).result()


TRENDING_HASHTAGS_SQL = f"""
SELECT window_start,
    (row_number() OVER (PARTITION BY window_start ORDER BY facts DESC, hashtag))::INT AS rank,
    hashtag, facts
FROM ({WINDOWED_HASHTAG_COUNTS_SQL}) QUALIFY rank <= 10
"""


def new_words(spark: SparkSession, folder: str) -> DataFrame:
    """Stream posts and record each word's first post and its post count in the first 15 minutes."""
    corpus = Corpus(spark, folder)
    job = NewWordJob(spark, corpus.output("new-words"), corpus.stop_words())
    return job.run(corpus.replay("posts")).result()


NEW_WORDS_SQL = f"""
WITH {sql.POSTS}, {sql.TOKENS}, {sql.WORDS}, {sql.POST_WORDS},
debut AS (
    SELECT DISTINCT ON (word) word, received_at AS first_at, id AS first_id
    FROM holder ORDER BY word, received_at, id)
SELECT word, first_at, first_id, count(*) AS early_posts
FROM holder JOIN debut USING (word) WHERE received_at < first_at + INTERVAL 900 SECONDS
GROUP BY ALL
"""


def approx_window_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Stream split posts and estimate distinct word and hashtag counts per 15-minute window."""
    corpus = Corpus(spark, folder)
    job = VocabularySizeJob(spark, corpus.output("vocabulary-sizes"))
    return job.run(corpus.replay("split_posts")).result()


def approx_heavy_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy-hitter (word, hashtag) pairs without maintaining a count for every pair."""
    return sketches.find_heavy_hitter_pairs(Corpus(spark, folder).split_posts())


def word_totals_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Stream split posts, upsert all-time word totals into a table, and return the table."""
    corpus = Corpus(spark, folder)
    job = WordTotalsJob(spark, corpus.output("word-totals"))
    return job.run(corpus.replay("split_posts")).result()


WORD_TOTALS_UPSERT_SQL = f"""
WITH {sql.SPLIT_POSTS}, {sql.FACTS}
SELECT word, count(*) AS facts, count(DISTINCT pid) AS posts,
    count(DISTINCT pid) FILTER (is_retweet) AS retweets,
    min(received_at) AS first_seen, max(received_at) AS last_seen
FROM fact GROUP BY word
"""


def top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten words by fact count across all split posts."""
    return totals.top_words(Corpus(spark, folder).split_posts())


TOP_WORDS_SQL = f"""
SELECT (row_number() OVER (ORDER BY facts DESC, word))::INT AS rank, word, facts, posts
FROM ({WORD_TOTALS_UPSERT_SQL}) QUALIFY rank <= 10
"""


def top_word_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Write the top two words with their full breakdown as JSON and return them."""
    corpus = Corpus(spark, folder)
    breakdown_df = totals.get_top_word_breakdown(corpus.split_posts())
    return write_and_read_back(breakdown_df, corpus.output("top-words"), "json")


TOP_WORD_BREAKDOWN_SQL = f"""
WITH {sql.SPLIT_POSTS}, {sql.FACTS}
SELECT word, sum(facts)::BIGINT AS total_count, {sql.BREAKDOWN} AS hashtags
FROM (SELECT word, hashtag, is_retweet, count(*) AS facts FROM fact GROUP BY ALL)
GROUP BY word ORDER BY total_count DESC, word LIMIT 2
"""


def word_totals_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts per word, hashtag and retweet status, with the word's total and their share."""
    return totals.compute_word_shares(Corpus(spark, folder).split_posts())


WORD_TOTALS_JOIN_SQL = f"""
WITH {sql.SPLIT_POSTS}, {sql.FACTS}
SELECT *, (sum(facts) OVER (PARTITION BY word))::BIGINT AS total_count, facts / total_count AS share
FROM (SELECT word, hashtag, is_retweet, count(*) AS facts FROM fact GROUP BY ALL)
"""


def word_hashtag_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Count facts by word and hashtag, with subtotals per word and a grand total."""
    return totals.rollup(Corpus(spark, folder).split_posts())


def _rollup_sql(condition: str) -> str:
    return f"""
    WITH {sql.SPLIT_POSTS}, {sql.FACTS}
    SELECT grouping(word, hashtag)::INT AS level, word, hashtag, count(*) AS facts
    FROM fact WHERE {condition} GROUP BY ROLLUP (word, hashtag) HAVING count(*) > 0
    """


WORD_HASHTAG_ROLLUP_SQL = _rollup_sql("true")


def originals_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Compute :func:`word_hashtag_rollup` excluding retweets."""
    return totals.rollup(totals.exclude_retweets(Corpus(spark, folder).split_posts()))


ORIGINALS_ROLLUP_SQL = _rollup_sql("NOT is_retweet")


def ordered_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Write sorted word and hashtag reports for all posts and for original posts only.

    Output is partitioned by report; reading a partition's files in name order preserves the sort.
    """
    corpus = Corpus(spark, folder)
    reports_df = totals.build_ordered_reports(corpus.split_posts()).orderBy(
        "report", "position"
    )
    return write_and_read_back(
        reports_df, corpus.output("reports"), folders_by=["report"]
    )


ORDERED_ROLLUP_SQL = f"""
WITH {sql.SPLIT_POSTS}, {sql.FACTS}
SELECT report,
    row_number() OVER (PARTITION BY report ORDER BY word, facts DESC, hashtag DESC) AS "position",
    word, hashtag, facts
FROM (SELECT 'all' AS report, word, hashtag, count(*) AS facts FROM fact GROUP BY ALL
      UNION ALL
      SELECT 'originals', word, hashtag, count(*) FROM fact WHERE NOT is_retweet GROUP BY ALL)
"""


def retweet_amplification(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each word's retweet share and its lift over the overall retweet rate."""
    return totals.compute_retweet_amplification(Corpus(spark, folder).split_posts())


RETWEET_AMPLIFICATION_SQL = f"""
WITH {sql.SPLIT_POSTS}, {sql.POST_WORDS}
SELECT word, count(*) FILTER (NOT is_retweet) AS originals,
    count(*) FILTER (is_retweet) AS retweets, retweets / count(*) AS retweet_share,
    retweet_share / (SELECT nullif(avg(is_retweet::INT), 0) FROM post) AS lift
FROM holder GROUP BY word
"""
