"""Per-post text processing: bodies, cleaned text, tokens, roots, facts and features."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct

from postlens.functions.scores import local_mutual_information
from postlens.functions.text import sentiment_text, trend_text
from postlens.functions.times import HOUR, floor_timestamp
from postlens.operators import collocations, custom, posts, tokens
from postlens.operators.english import EnglishStemmer
from postlens.operators.stemming import count_tokens
from postlens.plans import sql_parts as sql
from postlens.plans.corpus import Corpus
from postlens.sources.files import GZIP_OPTIONS, write_and_read_back


def resolved_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each post's resolved text, retweet flag, creation time and arrival lag."""
    posts_df = posts.with_creation_time(
        posts.resolve_posts(Corpus(spark, folder).read("posts"))
    )
    return posts_df.select(
        "id", "received_at", "body", "is_retweet", "created_at", "lag_ms"
    )


RESOLVED_POSTS_SQL = f"""
WITH {sql.POSTS}
SELECT id, received_at, body, is_retweet, make_timestamptz({sql.CREATED_MS} * 1000) AS created_at,
    epoch_us(received_at) // 1000 - {sql.CREATED_MS} AS lag_ms
FROM post
"""


def clean_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Clean each post's text for trends (hashtags kept) and for sentiment (hashtags removed)."""
    columns = trend_text("body").alias("trend_text"), sentiment_text("body").alias(
        "sentiment_text"
    )
    return Corpus(spark, folder).posts().select("id", "received_at", *columns)


CLEAN_TEXTS_SQL = f"""
WITH {sql.POSTS}
SELECT id, received_at, {sql.TREND_TEXT} AS trend_text, {sql.SENTIMENT_TEXT} AS sentiment_text
FROM post
"""


def extract_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each post's distinct hashtags, as raw tokens and as lowercased substring matches."""
    trend_tags = array_distinct(tokens.trend_hashtags()).alias("typed_hashtags")
    sentiment_tags = array_distinct(tokens.sentiment_hashtags()).alias("found_hashtags")
    return (
        Corpus(spark, folder)
        .posts()
        .select("id", "received_at", trend_tags, sentiment_tags)
    )


EXTRACT_HASHTAGS_SQL = f"""
WITH {sql.POSTS}
SELECT id, received_at,
    [h FOR h, i IN typed IF list_position(typed, h) = i] AS typed_hashtags,
    [h FOR h, i IN found IF list_position(found, h) = i] AS found_hashtags
FROM (SELECT *, {sql.TYPED_HASHTAGS} AS typed, {sql.FOUND_HASHTAGS_OR_NONE} AS found FROM post)
"""


def _count_trend_tokens(corpus: Corpus) -> DataFrame:
    return count_tokens(
        tokens.with_trend_tokens(corpus.posts(), corpus.stop_words()), "tokens"
    )


def stem_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Write a lookup table of each token's stem and root, for reuse by ``LookupStemmer``."""
    corpus = Corpus(spark, folder)
    return write_and_read_back(
        corpus.stemmer().roots(_count_trend_tokens(corpus)), corpus.output("roots")
    )


STEM_VOCABULARY_SQL = (
    f"WITH {sql.POSTS}, {sql.TREND_TOKENS}, {sql.ROOTS} SELECT * FROM rooted"
)


def english_word_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Map each token to its stem and root using the full English stemmer instead of rule tables."""
    return EnglishStemmer().roots(_count_trend_tokens(Corpus(spark, folder)))


def posts_to_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Write the (root, hashtag) facts used for trend counts as gzip JSON Lines and return them."""
    corpus = Corpus(spark, folder)
    facts_df = tokens.explode_facts(
        corpus.trend_posts(), "id", "received_at", "is_retweet"
    )
    output_df = facts_df.select("id", "received_at", "word", "hashtag", "is_retweet")
    return write_and_read_back(
        output_df, corpus.output("facts"), "json", **GZIP_OPTIONS
    )


POSTS_TO_FACTS_SQL = f"""
WITH {sql.TREND_FACTS} SELECT id, received_at, word, hashtag, is_retweet FROM fact
"""


def tokenised_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenise each bus message into one record with its id, words and hashtags in text order."""
    tokenised_df = Corpus(spark, folder).tokenised_bus_posts()
    return tokenised_df.select("post_id", "words", "hashtags", "is_retweet")


TOKENISED_POSTS_SQL = f"""
WITH {sql.BUS_POSTS}, {sql.TOKENS}, {sql.WORDS}
SELECT post_id, coalesce(words, []) AS words, {sql.FOUND_HASHTAGS_OR_NONE} AS hashtags, is_retweet
FROM post LEFT JOIN (SELECT pid, list(word ORDER BY place) AS words FROM word GROUP BY pid)
    USING (pid)
"""


def word_hashtag_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Explode split posts into facts and register them as temp view ``word_hashtag_facts``."""
    facts_df = tokens.explode_facts(
        Corpus(spark, folder).split_posts(), "post_uuid", "is_retweet"
    )
    output_df = facts_df.select("post_uuid", "word", "hashtag", "is_retweet")
    output_df.createOrReplaceTempView("word_hashtag_facts")
    return output_df


WORD_HASHTAG_FACTS_SQL = f"""
WITH {sql.SPLIT_POSTS}, {sql.FACTS} SELECT post_uuid, word, hashtag, is_retweet FROM fact
"""


def vocabulary_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Filter each split post to the 10,000 most common words and count the dropped words."""
    corpus = Corpus(spark, folder)
    deduplicated_df = corpus.split_posts().select("post_uuid", "words").distinct()
    return tokens.restrict_to_vocabulary(deduplicated_df, corpus.vocabulary()).drop(
        "words"
    )


VOCABULARY_FILTER_SQL = f"""
WITH {sql.SPLIT_POSTS},
kept AS (
    SELECT pid, list(word ORDER BY place) AS listed FROM word
    WHERE word IN (SELECT word FROM common_words WHERE word_rank <= 10000) GROUP BY pid)
SELECT DISTINCT post_uuid, coalesce(listed, []) AS kept_words,
    (len(words) - len(kept_words))::INT AS dropped
FROM post LEFT JOIN kept USING (pid)
"""


def custom_post_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Apply a Python tokeniser to all posts and return one row per token with its kind and offset.

    Unlike the built-in tokenisers, it preserves case, non-Latin scripts, links, mentions and emoji.
    """
    pattern = re.compile(
        r"(?P<link>https?://\S+)|(?P<mention>@\w+)|(?P<hashtag>#\w+)"
        r"|(?P<word>\w+(?:'\w+)*)|(?P<symbol>[^\w\s])"
    )

    def tokenise(post: custom.Record) -> Iterator[custom.Record]:
        for match in pattern.finditer(post["body"]):
            yield post | {
                "offset": match.start(),
                "kind": match.lastgroup,
                "token": match[0],
            }

    schema = "id bigint, received_at timestamp, offset int, kind string, token string"
    posts_df = Corpus(spark, folder).posts().select("id", "received_at", "body")
    return posts_df.transform(custom.expand_rows(tokenise, schema))


def bigram_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 200 bus post bigrams by chi-square, among those seen at least five times."""
    top_df = collocations.find_top_bigrams(
        Corpus(spark, folder).tokenised_bus_posts(), min_count=5
    )
    return top_df.withColumnRenamed("score", "chi_sq")


def _pair_counts_sql(group_expr: str) -> str:
    """Build the ``counted`` CTE: bigram (p), unigram (a, b) and total (n) counts per ``scope``."""
    return f"""step AS (
        SELECT {group_expr} AS scope, word AS w1, lead(word) OVER (PARTITION BY pid ORDER BY place) AS w2
        FROM word JOIN post USING (pid)),
    single AS (SELECT scope, w1 AS word, count(*)::DOUBLE AS uses FROM step GROUP BY ALL),
    counted AS (
        SELECT pair.*, one.uses AS a, two.uses AS b, n
        FROM (SELECT scope, w1, w2, count(*) AS p FROM step GROUP BY ALL) pair
        JOIN single one ON one.scope = pair.scope AND one.word = w1
        JOIN single two ON two.scope = pair.scope AND two.word = w2
        JOIN (SELECT scope, sum(uses) AS n FROM single GROUP BY ALL) whole
            ON whole.scope = pair.scope)"""


_CHI_SQUARE_SQL = "n * pow(p * n - a * b, 2) / (a * b * (n - a) * (n - b))"

BIGRAM_COLLOCATIONS_SQL = f"""
WITH {sql.BUS_POSTS}, {sql.TOKENS}, {sql.WORDS}, {_pair_counts_sql("'all'")}
SELECT (row_number() OVER (ORDER BY round(chi_sq, 6) DESC, w1, w2))::INT AS rank, *
FROM (SELECT w1, w2, p AS pair_count, {_CHI_SQUARE_SQL} AS chi_sq
      FROM counted WHERE p >= 5 AND a < n AND b < n)
QUALIFY rank <= 200
"""


def bigram_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build bag-of-words features for each bus post: all its words plus its own top 200 bigrams."""
    return collocations.build_feature_bags(Corpus(spark, folder).tokenised_bus_posts())


BIGRAM_FEATURES_SQL = f"""
WITH {sql.BUS_POSTS}, {sql.TOKENS}, {sql.WORDS}, {_pair_counts_sql("pid")},
feature AS (
    SELECT pid, word AS feature FROM word
    UNION
    SELECT scope, w1 || ' ' || w2 FROM counted WHERE a < n AND b < n
    QUALIFY row_number() OVER (
        PARTITION BY scope ORDER BY round({_CHI_SQUARE_SQL}, 6) DESC, w1, w2) <= 200)
SELECT pid AS post_id, list(feature ORDER BY feature) AS features FROM feature GROUP BY pid
"""


def collocation_scorer(spark: SparkSession, folder: str) -> DataFrame:
    """Return each hour's top 200 bigrams using a custom scorer (local mutual information)."""
    hour_start = floor_timestamp("received_at", HOUR).alias("hour_start")
    split_posts_df = Corpus(spark, folder).split_posts()
    return collocations.find_top_bigrams(
        split_posts_df, local_mutual_information, [hour_start]
    )


COLLOCATION_SCORER_SQL = f"""
WITH {sql.SPLIT_POSTS}, {_pair_counts_sql(sql.floored("received_at", 3600))}
SELECT scope AS hour_start,
    (row_number() OVER (PARTITION BY scope ORDER BY round(score, 6) DESC, w1, w2))::INT AS rank,
    w1, w2, p AS pair_count, score
FROM (SELECT *, p * log2(p * n / (a * b)) AS score FROM counted)
QUALIFY rank <= 200
"""
