"""Derive ``words``, ``hashtags``, ``polarity`` and fact rows from a post's ``body``.

A *tokenised* post has the arrays ``words`` and ``hashtags``; an untagged one has a placeholder as
its only hashtag. A *fact* pairs one distinct word of a post with one of its distinct hashtags.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, expr

from postlens.functions import text
from postlens.functions.scores import hit_scores
from postlens.operators.stemming import Stemmer
from postlens.primitives.reuse import with_column_evaluated_once
from postlens.primitives.word_table import WordLookup

MIN_WORD_LENGTH = 3


def with_trend_tokens(posts: DataFrame, stop_words: WordLookup) -> DataFrame:
    """Add ``tokens`` for trend analysis, excluding stop words and hashtags."""
    raw_tokens = text.split_tokens(text.trend_text("body"))
    tokens = F.filter(raw_tokens, lambda token: ~token.startswith("#"))
    return stop_words.remove(posts.withColumn("tokens", tokens), "tokens", "tokens")


def with_sentiment_tokens(posts: DataFrame) -> DataFrame:
    """Add ``clean_text`` and its ``tokens`` for sentiment analysis, retaining stop words."""
    cleaned = posts.withColumn("clean_text", text.sentiment_text("body"))
    return cleaned.withColumn("tokens", text.split_tokens("clean_text"))


def with_words(posts: DataFrame, stop_words: WordLookup) -> DataFrame:
    """Add ``words`` by filtering short tokens and stop words out of ``tokens``."""
    filtered_tokens = expr(
        f"filter(tokens, token -> length(token) >= {MIN_WORD_LENGTH})"
    )
    return stop_words.remove(
        posts.withColumn("words", filtered_tokens), "words", "words"
    )


def with_lexicon_scores(posts: DataFrame, lexicon: WordLookup) -> DataFrame:
    """Add ``hits``: the scores of the sentiment words in ``tokens``."""
    return lexicon.derive(posts, "tokens", "hits", hit_scores)


def with_polarity(posts: DataFrame, lexicon: WordLookup) -> DataFrame:
    """Add ``polarity`` in [-1, 1]: the mean score of lexicon matches in ``tokens``, 0 if none."""
    mean_score = expr(
        "aggregate(hits, 0d, (total, hit) -> total + hit) / greatest(size(hits), 1)"
    )
    return with_column_evaluated_once(
        with_lexicon_scores(posts, lexicon), "polarity", mean_score
    ).drop("hits")


def score(posts: DataFrame, lexicon: WordLookup) -> DataFrame:
    """Add the ``polarity`` of each ``body``, accounting for negations and modifiers."""
    return with_polarity(with_sentiment_tokens(posts), lexicon)


def trend_hashtags() -> Column:
    return text.fill_empty_hashtags(text.typed_hashtags("body"), text.TREND_UNTAGGED)


def sentiment_hashtags() -> Column:
    return text.fill_empty_hashtags(
        text.found_hashtags("body"), text.SENTIMENT_UNTAGGED
    )


def tokenise_for_trends(
    posts: DataFrame, stop_words: WordLookup, stemmer: Stemmer
) -> DataFrame:
    """Tokenise into stemmed words and verbatim hashtags."""
    stemmed = stemmer.reduce(with_trend_tokens(posts, stop_words), "tokens", "words")
    return stemmed.withColumn("hashtags", trend_hashtags())


def tokenise_for_sentiment(
    posts: DataFrame, stop_words: WordLookup, lexicon: WordLookup | None = None
) -> DataFrame:
    """Tokenise into unstemmed words and lower-case hashtags, and score if given a lexicon."""
    with_tokens = score(posts, lexicon) if lexicon else with_sentiment_tokens(posts)
    return with_words(with_tokens, stop_words).withColumn(
        "hashtags", sentiment_hashtags()
    )


def normalise_split_posts(pretokenised: DataFrame) -> DataFrame:
    """Normalise external tokeniser output: remove array nulls and make ``is_retweet`` boolean."""
    hashtags = text.fill_empty_hashtags(array_compact("hashtags"), text.TREND_UNTAGGED)
    return pretokenised.withColumns(
        {
            "words": expr("ifnull(array_compact(words), array())"),
            "hashtags": hashtags,
            "is_retweet": expr("is_retweet <=> 'true'"),
        }
    )


def restrict_to_vocabulary(tokenised: DataFrame, vocabulary: WordLookup) -> DataFrame:
    """Add the in-vocabulary words as ``kept_words`` and the count of the rest as ``dropped``."""
    filtered = vocabulary.keep(tokenised, "words", "kept_words")
    return filtered.selectExpr("*", "size(words) - size(kept_words) AS dropped")


def explode_words(tokenised: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per post and distinct ``word``, with ``columns``."""
    return tokenised.select(*columns, "words").selectExpr(
        "* EXCEPT (words)", "explode(array_distinct(words)) AS word"
    )


def explode_hashtags(posts: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per post and distinct lower-case ``hashtag`` in ``body``, with ``columns``."""
    hashtag = text.explode_distinct(text.found_hashtags("body")).alias("hashtag")
    return posts.filter("contains(body, '#')").select(hashtag, *columns)


def explode_facts(tokenised: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per fact, with ``columns``. Posts without words yield none, even if tagged."""
    hashtag_posts = tokenised.select(
        *columns, "words", text.explode_distinct("hashtags").alias("hashtag")
    )
    return hashtag_posts.selectExpr(
        "* EXCEPT (words, hashtag)", "explode(array_distinct(words)) AS word", "hashtag"
    )
