"""Lexicon-based sentiment reports by post, word, hashtag, topic, location and time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from postlens.functions.scores import round_polarity
from postlens.operators import sentiment, sketches, tokens
from postlens.plans import sql_parts as sql
from postlens.plans.corpus import Corpus
from postlens.streaming.ingest import IngestJob
from postlens.streaming.sentiment import (
    SentimentSummaryJob,
    NegativeSentimentAlertJob,
    SentimentJob,
    print_window,
    run_end_to_end,
)

_SCORED_POSTS_SQL = f"{sql.POSTS}, {sql.TOKENS}, {sql.POLARITY}"
_SCORED_FACTS_SQL = f"""
{sql.BUS_POSTS}, {sql.TOKENS}, {sql.POLARITY}, {sql.WORDS}, {sql.TAGS_OR_NONE}, {sql.FACTS}
"""
_MOOD_COUNTS_SQL = """count(*) FILTER (shown > 0) AS positive,
    count(*) FILTER (shown = 0) AS neutral, count(*) FILTER (shown < 0) AS negative"""


def sentiment_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the bus; print and store message counts, words and polarity per 5-minute window."""
    corpus = Corpus(spark, folder)
    text_resources = corpus.stop_words(), corpus.lexicon()
    job = SentimentJob(
        spark, corpus.output("sentiment"), *text_resources, handler=print_window
    )
    return job.run(corpus.replay("bus_messages")).result()


SENTIMENT_JOB_SQL = f"""
WITH {_SCORED_FACTS_SQL}, {sql.window_cte("spread", "fact", 300, 30)},
{sql.window_cte("traffic", "message", 300, 30, "msg_time")}
SELECT window_start, word, count(*) AS facts, round(sum(polarity), 9) AS polarity_sum,
    count(*) FILTER (is_retweet) AS retweets, window_messages
FROM spread JOIN mood USING (pid)
JOIN (SELECT window_start, count(*) AS window_messages FROM traffic GROUP BY ALL)
    USING (window_start)
GROUP BY ALL
"""


def word_polarity_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the per-word aggregates of :func:`sentiment_job` in batch from an archived log."""
    tokenised_df = Corpus(spark, folder).tokenised_bus_posts(scored=True)
    window = sentiment.SENTIMENT_WINDOW
    return sentiment.word_sums(
        sentiment.aggregate_words_per_pane(tokenised_df, window), window
    )


WORD_POLARITY_SUMS_SQL = (
    f"SELECT * EXCLUDE (window_messages) FROM ({SENTIMENT_JOB_SQL})"
)


def feed_to_sentiment_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest feed lines into the bus and consume them to compute sentiment per window."""
    corpus = Corpus(spark, folder)
    producer = IngestJob(spark, corpus.output("producer"), corpus.topic_index())
    consumer = SentimentSummaryJob(spark, corpus.output("consumer"), corpus.lexicon())
    run_end_to_end(corpus.replay("feed_lines"), producer, consumer)
    return consumer.result()


FEED_TO_SENTIMENT_JOB_SQL = f"""
WITH {sql.FEED_POSTS}, {sql.TOPICS}, {sql.TOKENS}, {sql.POLARITY},
{sql.window_cte("spread", "post", 300, 30)}
SELECT window_start, count(*) AS posts, count(*) FILTER (is_retweet) AS retweets,
    round(avg(polarity), 9) AS mean_polarity
FROM spread JOIN mood USING (pid) SEMI JOIN matched USING (pid) GROUP BY ALL
"""


def negative_sentiment_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the bus and emit an alert each time a hashtag's sentiment turns negative."""
    corpus = Corpus(spark, folder)
    job = NegativeSentimentAlertJob(spark, corpus.output("alerts"), corpus.lexicon())
    return job.run(corpus.replay("bus_messages")).close().result()


NEGATIVE_SENTIMENT_ALERTS_SQL = f"""
WITH {sql.BUS_POSTS}, {sql.TOKENS}, {sql.POLARITY}, {sql.TAGGED},
{sql.window_cte("spread", "tagged", 300, 30)},
gloomy AS (
    SELECT window_start, hashtag, count(*) AS posts, round(avg(polarity), 9) AS mean_polarity
    FROM spread JOIN mood USING (pid) GROUP BY ALL HAVING count(*) >= 3 AND mean_polarity <= -0.2)
SELECT now.* FROM gloomy now ANTI JOIN gloomy earlier
    ON earlier.hashtag = now.hashtag
    AND earlier.window_start = now.window_start - INTERVAL 30 SECONDS
"""


def scored_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Score the polarity of every bus message, accounting for modifiers and negation."""
    corpus = Corpus(spark, folder)
    return tokens.score(corpus.bus_posts(), corpus.lexicon()).select(
        "post_id",
        "clean_text",
        tokens.sentiment_hashtags().alias("hashtags"),
        "is_retweet",
        round_polarity("polarity").alias("polarity"),
    )


SCORED_POSTS_SQL = f"""
WITH {sql.BUS_POSTS}, {sql.TOKENS}, {sql.POLARITY}
SELECT post_id, {sql.SENTIMENT_TEXT} AS clean_text, {sql.FOUND_HASHTAGS_OR_NONE} AS hashtags,
    is_retweet, shown AS polarity
FROM post JOIN mood USING (pid)
"""


def filtered_polarity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each post after removing hashtags and stop words, which include negations."""
    corpus = Corpus(spark, folder)
    filtered_df = tokens.with_trend_tokens(corpus.posts(), corpus.stop_words())
    return tokens.with_polarity(filtered_df, corpus.lexicon()).select(
        "id",
        "received_at",
        array_join("tokens", " ").alias("filtered_text"),
        round_polarity("polarity").alias("polarity"),
    )


FILTERED_POLARITY_SQL = f"""
WITH {sql.POSTS}, {sql.TREND_TOKENS}, {sql.POLARITY}
SELECT id, received_at, coalesce(joined, '') AS filtered_text, shown AS polarity
FROM post JOIN mood USING (pid)
LEFT JOIN (SELECT pid, string_agg(token, ' ' ORDER BY place) AS joined FROM token GROUP BY pid)
    USING (pid)
"""


def fact_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per bus post, word and hashtag, also as temp view ``sentiment_facts``."""
    facts_df = sentiment.fact_table(
        Corpus(spark, folder).tokenised_bus_posts(scored=True)
    )
    facts_df.createOrReplaceTempView("sentiment_facts")
    return facts_df


FACT_TABLE_SQL = f"""
WITH {_SCORED_FACTS_SQL}
SELECT post_id, word, hashtag, shown AS polarity, is_retweet FROM fact JOIN mood USING (pid)
"""


def distinct_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Write the facts as normalised tables and count each post's words and hashtags.

    The tables are registered for SQL as ``sentiment_posts``, ``sentiment_words`` and
    ``sentiment_hashtags``.
    """
    corpus = Corpus(spark, folder)
    normalised_facts = sentiment.NormalisedFacts.of(
        corpus.tokenised_bus_posts(scored=True)
    )
    return normalised_facts.publish(corpus.output("relations")).post_sizes()


DISTINCT_POSTS_SQL = f"""
SELECT post_id, polarity, is_retweet,
    count(DISTINCT word) AS word_count, count(DISTINCT hashtag) AS hashtag_count
FROM ({FACT_TABLE_SQL}) GROUP BY ALL
"""


def word_polarity(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per bus post and word, with the post's polarity."""
    return sentiment.get_word_polarity(
        Corpus(spark, folder).tokenised_bus_posts(scored=True)
    )


WORD_POLARITY_SQL = f"SELECT DISTINCT post_id, word, polarity FROM ({FACT_TABLE_SQL})"


def hashtag_polarity(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per bus post and hashtag with its polarity, excluding posts without words."""
    return sentiment.get_hashtag_polarity(
        Corpus(spark, folder).tokenised_bus_posts(scored=True)
    )


HASHTAG_POLARITY_SQL = (
    f"SELECT DISTINCT post_id, hashtag, polarity FROM ({FACT_TABLE_SQL})"
)


def polarity_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute polarity summary statistics per word and sliding 5-minute window."""
    return sentiment.compute_polarity_stats(
        Corpus(spark, folder).tokenised_bus_posts(scored=True)
    )


POLARITY_STATS_SQL = f"""
WITH {_SCORED_FACTS_SQL}, {sql.window_cte("spread", "holder", 300, 30)}
SELECT window_start, word, count(*) AS posts, round(avg(polarity), 9) AS mean,
    round(stddev_samp(polarity), 9) AS stdev, round(var_samp(polarity), 9) AS variance,
    min(shown) AS minimum, max(shown) AS maximum
FROM spread JOIN mood USING (pid) GROUP BY ALL
"""


def root_polarity(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sentiment by word root, so that inflected forms are grouped together."""
    corpus = Corpus(spark, folder)
    scored_df = tokens.score(corpus.bus_posts(), corpus.lexicon())
    return sentiment.aggregate_polarity_by_root(
        scored_df, corpus.stop_words(), corpus.stemmer()
    )


ROOT_POLARITY_SQL = f"""
WITH {sql.BUS_POSTS}, {sql.TOKENS}, {sql.POLARITY}, {sql.ROOTS}, {sql.POST_WORDS}
SELECT word AS root, forms, count(*) AS posts, round(avg(polarity), 9) AS mean_polarity
FROM holder JOIN mood USING (pid)
JOIN (SELECT word, count(*) AS forms FROM rooted GROUP BY word) USING (word)
GROUP BY ALL
"""


def hashtag_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute post counts by sentiment, mean polarity and divisiveness for each hashtag."""
    return sentiment.aggregate_sentiment_by_hashtag(
        Corpus(spark, folder).scored_posts()
    )


HASHTAG_SENTIMENT_SQL = f"""
WITH {_SCORED_POSTS_SQL}, {sql.TAGGED}
SELECT hashtag, {_MOOD_COUNTS_SQL}, round(avg(polarity), 9) AS mean_polarity,
    2 * least(positive, negative) / count(*) AS divisiveness
FROM tagged JOIN mood USING (pid) GROUP BY hashtag
"""


def extreme_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each hashtag's most positive and most negative post to illustrate its score."""
    return sentiment.get_extreme_posts(Corpus(spark, folder).scored_posts())


EXTREME_POSTS_SQL = f"""
WITH {_SCORED_POSTS_SQL}, {sql.TAGGED}
SELECT hashtag, first(id ORDER BY shown DESC, id) AS best_id, max(shown) AS best_polarity,
    first(id ORDER BY shown, id) AS worst_id, min(shown) AS worst_polarity
FROM tagged JOIN mood USING (pid) GROUP BY hashtag
"""


def approx_polarity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the lower, middle and upper polarity quantiles for each hashtag."""
    return sketches.estimate_polarity_quantiles(Corpus(spark, folder).scored_posts())


def topic_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the post count and mean polarity per tracked topic and 5-minute interval."""
    corpus = Corpus(spark, folder)
    return sentiment.aggregate_sentiment_by_topic(
        corpus.scored_posts(), corpus.topic_index()
    )


TOPIC_SENTIMENT_SQL = f"""
WITH {_SCORED_POSTS_SQL}, {sql.TOPICS}
SELECT topic, {sql.floored("received_at", 300)} AS interval_start, count(*) AS posts,
    round(avg(polarity), 9) AS mean_polarity
FROM (SELECT DISTINCT pid, topic FROM matched) JOIN post USING (pid) JOIN mood USING (pid)
GROUP BY ALL
"""


def sentiment_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Build a per-minute sentiment series, including empty minutes, with a 5-minute moving mean."""
    return sentiment.build_timeline(Corpus(spark, folder).scored_posts())


SENTIMENT_TIMELINE_SQL = f"""
WITH {_SCORED_POSTS_SQL},
timed AS (
    SELECT {sql.floored("received_at", 60)} AS minute_start, * FROM post JOIN mood USING (pid)),
calendar AS (
    SELECT unnest(generate_series(min(minute_start), max(minute_start), INTERVAL 1 MINUTE))
        AS minute_start
    FROM timed)
SELECT minute_start, {_MOOD_COUNTS_SQL},
    round(sum(sum(polarity)) OVER recent / sum(count(polarity)) OVER recent, 9) AS moving_mean
FROM calendar LEFT JOIN timed USING (minute_start) GROUP BY minute_start
WINDOW recent AS (ORDER BY minute_start ROWS 4 PRECEDING)
"""


def geo_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count and mean polarity of geotagged posts per one-degree grid cell."""
    return sentiment.aggregate_sentiment_by_grid_cell(
        Corpus(spark, folder).scored_posts()
    )


GEO_SENTIMENT_SQL = f"""
WITH {_SCORED_POSTS_SQL}
SELECT floor(lon)::INT AS cell_lon, floor(lat)::INT AS cell_lat, count(*) AS posts,
    round(avg(polarity), 9) AS mean_polarity
FROM post JOIN mood USING (pid) WHERE {sql.VALID_COORDINATES} GROUP BY ALL
"""


def lexicon_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report per language how many tokens remain after cleaning and how many the lexicon scores."""
    corpus = Corpus(spark, folder)
    return sentiment.compute_lexicon_coverage(
        corpus.posts(), corpus.lexicon(), corpus.stop_words()
    )


LEXICON_COVERAGE_SQL = f"""
WITH {sql.POSTS}, {sql.TOKENS},
sized AS (
    SELECT pid, coalesce(lang, 'und') AS lang, count(token) AS every,
        count(*) FILTER ({sql.IS_STOP_WORD}) AS stops,
        count(*) FILTER (token IN (SELECT word FROM lexicon WHERE NOT is_modifier)) AS found
    FROM post LEFT JOIN token USING (pid) GROUP BY 1, 2)
SELECT lang, count(*) AS posts, count(*) FILTER (every = 0) AS emptied,
    count(*) FILTER (found > 0) AS scored, sum(every)::BIGINT AS tokens,
    sum(stops)::BIGINT AS stop_tokens, sum(found)::BIGINT AS hits
FROM sized GROUP BY lang
"""


def lexicon_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the confusion matrix of lexicon predictions against human labels."""
    corpus = Corpus(spark, folder)
    return sentiment.compute_confusion_matrix(
        tokens.score(corpus.rated_posts("inner"), corpus.lexicon())
    )


LEXICON_EVALUATION_SQL = f"""
WITH {sql.deduplicated_posts_cte()}, {sql.TOKENS}, {sql.POLARITY}
SELECT sentiment,
    CASE WHEN shown > 0 THEN 'positive' WHEN shown < 0 THEN 'negative' ELSE 'neutral' END
        AS predicted,
    count(*) AS posts, count(*) / sum(count(*)) OVER (PARTITION BY sentiment) AS share
FROM post JOIN mood USING (pid) WHERE sentiment IS NOT NULL GROUP BY sentiment, predicted
"""
