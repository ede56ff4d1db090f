"""Sentiment reports on scored posts, which have a ``polarity`` column."""

from __future__ import annotations

import posixpath
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, sqrt

from postlens.functions.places import grid_cell
from postlens.functions.scores import classify_polarity, round_polarity
from postlens.functions.text import explode_distinct
from postlens.functions.times import DAY, MINUTE, floor_timestamp
from postlens.operators.posts import filter_by_bbox
from postlens.operators.stemming import Stemmer
from postlens.operators.tokens import (
    explode_facts,
    explode_hashtags,
    explode_words,
    with_lexicon_scores,
    with_sentiment_tokens,
)
from postlens.operators.topics import TopicIndex
from postlens.primitives.reuse import materialise
from postlens.primitives.windows import SlidingWindow
from postlens.primitives.word_table import WordLookup
from postlens.schemas import SENTIMENT_FACT, conform_to_schema
from postlens.sources.files import write_and_read_back

SENTIMENT_WINDOW = SlidingWindow(5 * MINUTE, 30)
SENTIMENT_LABELS = ("positive", "neutral", "negative")

WORD_SUMS_SCHEMA = "word string, facts bigint, polarity_sum double, retweets bigint"


def _count_and_mean_aggs() -> list[Column]:
    return [
        expr("count(*) AS posts"),
        round_polarity(avg("polarity")).alias("mean_polarity"),
    ]


def _sentiment_count_aggs() -> list[Column]:
    return [
        expr(f"count_if(mood = '{label}') AS {label}") for label in SENTIMENT_LABELS
    ]


def fact_table(tokenised: DataFrame) -> DataFrame:
    """Build one row per post, word and hashtag, validated against the fact schema."""
    polarity = round_polarity("polarity").alias("polarity")
    return conform_to_schema(
        explode_facts(tokenised, "post_id", polarity, "is_retweet"), SENTIMENT_FACT
    )


class NormalisedFacts(NamedTuple):
    """The fact table normalised into three tables; joining them on ``post_id`` restores it."""

    posts: DataFrame
    words: DataFrame
    hashtags: DataFrame

    @classmethod
    def of(cls, tokenised: DataFrame) -> NormalisedFacts:
        """Build the tables from posts that have words, avoiding a word-hashtag cross product."""
        polarity = round_polarity("polarity").alias("polarity")
        projected = tokenised.select(
            "post_id", polarity, "is_retweet", "words", "hashtags"
        )
        posts = materialise(projected).filter("size(words) > 0")
        return cls(
            posts.select("post_id", "polarity", "is_retweet"),
            explode_words(posts, "post_id"),
            posts.select("post_id", explode_distinct("hashtags").alias("hashtag")),
        )

    def publish(self, output_dir: str, prefix: str = "sentiment") -> NormalisedFacts:
        """Write each table under ``output_dir`` and register a ``<prefix>_<name>`` temp view."""
        tables = {}
        for name, df in self._asdict().items():
            tables[name] = write_and_read_back(df, posixpath.join(output_dir, name))
            tables[name].createOrReplaceTempView(f"{prefix}_{name}")
        return NormalisedFacts(**tables)

    def post_sizes(self) -> DataFrame:
        """Return each post with its ``word_count`` and ``hashtag_count``."""
        terms = self.words.unionByName(self.hashtags, allowMissingColumns=True)
        counts = terms.groupBy("post_id").agg(
            expr("count(word) AS word_count"), expr("count(hashtag) AS hashtag_count")
        )
        return self.posts.join(counts, "post_id")


def get_word_polarity(tokenised: DataFrame) -> DataFrame:
    """Return one row per post and distinct word, with the post's polarity."""
    words = explode_words(
        tokenised, "post_id", round_polarity("polarity").alias("polarity")
    )
    return words.select("post_id", "word", "polarity")


def get_hashtag_polarity(tokenised: DataFrame) -> DataFrame:
    """Return one row per post and distinct hashtag, with polarity. Skips posts without words."""
    hashtag = explode_distinct(expr("IF(size(words) > 0, hashtags, NULL)")).alias(
        "hashtag"
    )
    return tokenised.select(
        "post_id", hashtag, round_polarity("polarity").alias("polarity")
    )


def aggregate_words_per_pane(tokenised: DataFrame, window: SlidingWindow) -> DataFrame:
    """Compute the fact count, polarity sum and retweet fact count per pane and word."""
    weight = expr("size(array_distinct(hashtags)) AS weight")
    return (
        explode_words(tokenised, window.pane(), weight, "polarity", "is_retweet")
        .groupBy("pane", "word")
        .agg(
            expr("sum(weight) AS facts"),
            expr("sum(weight * polarity) AS polarity_sum"),
            expr("sum(IF(is_retweet, weight, 0)) AS retweets"),
        )
    )


def word_sums(panes: DataFrame, window: SlidingWindow) -> DataFrame:
    """Merge the output of :func:`aggregate_words_per_pane` into per-window totals."""
    return window.merge(
        panes,
        ["word"],
        expr("sum(facts) AS facts"),
        round_polarity(F.sum("polarity_sum")).alias("polarity_sum"),
        expr("sum(retweets) AS retweets"),
    )


def compute_polarity_stats(
    tokenised: DataFrame, window: SlidingWindow = SENTIMENT_WINDOW
) -> DataFrame:
    """Compute polarity count, mean, sample stdev and variance, min and max per window and word."""
    panes = (
        explode_words(
            tokenised,
            window.pane(),
            "polarity",
            round_polarity("polarity").alias("shown"),
        )
        .groupBy("pane", "word")
        .agg(
            expr("count(*) AS posts"),
            expr("sum(polarity) AS total"),
            expr("sum(polarity * polarity) AS squares"),
            expr("min(shown) AS minimum"),
            expr("max(shown) AS maximum"),
        )
    )
    window_stats = window.merge(
        panes,
        ["word"],
        *(expr(f"sum({name}) AS {name}") for name in ("posts", "total", "squares")),
        expr("min(minimum) AS minimum"),
        expr("max(maximum) AS maximum"),
    )
    # Sums of squares leave floating-point error when all values are equal, and sqrt amplifies it.
    # Sample variance never exceeds half the squared range, so clamping to that removes the error.
    variance = expr("""IF(posts = 1, NULL, least(
            greatest((squares - total * total / posts) / (posts - 1), 0d),
            (maximum - minimum) * (maximum - minimum) / 2
        ))""")
    return window_stats.select(
        "window_start",
        "word",
        "posts",
        round_polarity(expr("total / posts")).alias("mean"),
        round_polarity(sqrt(variance)).alias("stdev"),
        round_polarity(variance).alias("variance"),
        "minimum",
        "maximum",
    )


def aggregate_polarity_by_root(
    scored: DataFrame, stop_words: WordLookup, stemmer: Stemmer
) -> DataFrame:
    """Compute the number of inflected ``forms``, post count and mean polarity per word root."""
    posts = materialise(
        stop_words.remove(scored, "tokens", "tokens").select("tokens", "polarity")
    )
    root_stats = (
        explode_words(stemmer.reduce(posts, "tokens", "words"), "polarity")
        .groupBy("word")
        .agg(*_count_and_mean_aggs())
    )
    vocabulary = posts.select(explode_distinct("tokens").alias("token")).distinct()
    stemmed = stemmer.reduce(
        vocabulary.selectExpr("array(token) AS tokens"), "tokens", "words"
    )
    form_counts = explode_words(stemmed).groupBy("word").agg(expr("count(*) AS forms"))
    return form_counts.join(root_stats.hint("merge"), "word").withColumnRenamed(
        "word", "root"
    )


def aggregate_sentiment_by_hashtag(scored: DataFrame) -> DataFrame:
    """Compute post counts by sentiment, mean polarity and divisiveness per hashtag.

    ``divisiveness`` measures how evenly the posts split into positive and negative.
    """
    return (
        explode_hashtags(
            scored, "polarity", classify_polarity("polarity").alias("mood")
        )
        .groupBy("hashtag")
        .agg(
            *_sentiment_count_aggs(),
            round_polarity(avg("polarity")).alias("mean_polarity"),
        )
        .selectExpr(
            "*",
            "2 * least(positive, negative) / (positive + neutral + negative) AS divisiveness",
        )
    )


def get_extreme_posts(scored: DataFrame) -> DataFrame:
    """Return each hashtag's most positive and most negative post, breaking ties by lowest id."""
    return (
        explode_hashtags(scored, "id", round_polarity("polarity").alias("polarity"))
        .groupBy("hashtag")
        .agg(
            expr("min_by(id, struct(-polarity, id)) AS best_id"),
            expr("max(polarity) AS best_polarity"),
            expr("min_by(id, struct(polarity, id)) AS worst_id"),
            expr("min(polarity) AS worst_polarity"),
        )
    )


def aggregate_sentiment_by_topic(
    scored: DataFrame, topics: TopicIndex, interval: int = 5 * MINUTE
) -> DataFrame:
    """Compute the post count and mean polarity per topic and interval."""
    interval_start = floor_timestamp("received_at", interval).alias("interval_start")
    topic_posts = topics.label(scored).select(
        explode_distinct("matches").alias("topic"), interval_start, "polarity"
    )
    return topic_posts.groupBy("topic", "interval_start").agg(*_count_and_mean_aggs())


def aggregate_sentiment_by_grid_cell(scored: DataFrame, degrees: int = 1) -> DataFrame:
    """Compute the count and mean polarity of geotagged posts per grid cell."""
    cell_cols = [
        grid_cell(axis, degrees).alias(f"cell_{axis}") for axis in ("lon", "lat")
    ]
    return filter_by_bbox(scored).groupBy(*cell_cols).agg(*_count_and_mean_aggs())


def build_timeline(scored: DataFrame, moving_avg_minutes: int = 5) -> DataFrame:
    """Count posts by sentiment per minute, zero-filling gaps, with a trailing mean polarity."""
    minute_stats = materialise(
        scored.withColumn("mood", classify_polarity("polarity"))
        .groupBy(SlidingWindow(MINUTE, MINUTE).pane())
        .agg(
            *_sentiment_count_aggs(),
            expr("count(*) AS posts"),
            expr("sum(polarity) AS total"),
        )
    )
    time_spine = (
        minute_stats.selectExpr("min(pane) AS first", "max(pane) AS last")
        .selectExpr("last", f"explode(sequence(first, last, {DAY})) AS day")
        .selectExpr(
            f"explode(sequence(day, least(day + {DAY - 1}, last), {MINUTE})) AS minute"
        )
    )
    lookback_seconds = (moving_avg_minutes - 1) * MINUTE
    trailing_panes = minute_stats.selectExpr(
        "*", f"explode(sequence(pane, pane + {lookback_seconds}, {MINUTE})) AS minute"
    )
    timeline_stats = trailing_panes.groupBy("minute").agg(
        *(
            expr(f"sum(IF(pane = minute, {label}, 0)) AS {label}")
            for label in SENTIMENT_LABELS
        ),
        round_polarity(expr("sum(total) / sum(posts)")).alias("moving_mean"),
    )
    return time_spine.join(timeline_stats, "minute", "left").selectExpr(
        "timestamp_seconds(minute) AS minute_start",
        *(f"ifnull({label}, 0) AS {label}" for label in SENTIMENT_LABELS),
        "moving_mean",
    )


def compute_lexicon_coverage(
    posts: DataFrame, lexicon: WordLookup, stop_words: WordLookup
) -> DataFrame:
    """Count the posts and tokens left after cleaning, and their lexicon matches, per language."""
    posts_with_hits = with_lexicon_scores(with_sentiment_tokens(posts), lexicon)
    token_counts = stop_words.keep(posts_with_hits, "tokens", "stops").selectExpr(
        "ifnull(lang, 'und') AS lang",
        *(f"size({name}) AS {name}" for name in ("tokens", "stops", "hits")),
    )
    return token_counts.groupBy("lang").agg(
        expr("count(*) AS posts"),
        expr("count_if(tokens = 0) AS emptied"),
        expr("count_if(hits > 0) AS scored"),
        expr("sum(tokens) AS tokens"),
        expr("sum(stops) AS stop_tokens"),
        expr("sum(hits) AS hits"),
    )


def compute_confusion_matrix(rated_and_scored: DataFrame) -> DataFrame:
    """Compute the distribution of predicted labels for each human ``sentiment`` rating."""
    counts = rated_and_scored.groupBy(
        "sentiment", classify_polarity("polarity").alias("predicted")
    ).agg(expr("count(*) AS posts"))
    sentiment_total = F.sum("posts").over(Window.partitionBy("sentiment"))
    return counts.withColumn("share", col("posts") / sentiment_total)


def aggregate_sentiment_per_pane(
    scored: DataFrame, window: SlidingWindow, *keys: str
) -> DataFrame:
    """Aggregate ``posts``, ``retweets`` and ``polarity_sum`` by pane and ``keys``."""
    return scored.groupBy(window.pane(), *keys).agg(
        expr("count(*) AS posts"),
        expr("count_if(is_retweet) AS retweets"),
        expr("sum(polarity) AS polarity_sum"),
    )


def merge_sentiment_panes(
    panes: DataFrame, window: SlidingWindow, *keys: str
) -> DataFrame:
    """Merge :func:`aggregate_sentiment_per_pane` output into window counts and mean polarity."""
    return window.merge(
        panes,
        keys,
        expr("sum(posts) AS posts"),
        expr("sum(retweets) AS retweets"),
        round_polarity(expr("sum(polarity_sum) / sum(posts)")).alias("mean_polarity"),
    )


def detect_negative_shifts(
    panes: DataFrame, window: SlidingWindow, min_posts: int, threshold: float
) -> DataFrame:
    """Return sentiment per hashtag and window with at least ``min_posts`` posts, flagging shifts.

    ``panes`` is the output of :func:`aggregate_sentiment_per_pane` grouped by hashtag.
    ``turned`` flags a window whose mean is at or below ``threshold`` when the previous was not.
    """
    window_stats = merge_sentiment_panes(panes, window, "hashtag").filter(
        f"posts >= {min_posts}"
    )
    is_negative = f"mean_polarity <= {threshold}d"
    prev_is_negative = f"""
        lag(IF({is_negative}, unix_seconds(window_start), NULL))
            OVER (PARTITION BY hashtag ORDER BY window_start)
        <=> unix_seconds(window_start) - {window.slide}
    """
    return window_stats.selectExpr(
        "*", f"{is_negative} AND NOT ({prev_is_negative}) AS turned"
    )
