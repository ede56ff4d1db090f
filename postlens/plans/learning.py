"""Machine learning reports built from posts and their ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.functions import text
from postlens.models import classifier, contexts, lexicon, suggestions, themes
from postlens.operators import posts, tokens
from postlens.plans import sql_parts as sql
from postlens.plans.corpus import Corpus
from postlens.primitives.word_table import WordLookup
from postlens.session import scoped_shuffle_partitions
from postlens.sources.files import write_and_read_back


def sentiment_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train a sentiment classifier on rated posts' unigrams and bigrams, and label the rest."""
    corpus = Corpus(spark, folder)
    return classifier.label_remaining_posts(
        corpus.rated_posts(), corpus.output("classifier")
    )


def learned_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    """Learn and store a sentiment weight per word, to find slang missing from the lexicon."""
    corpus = Corpus(spark, folder)
    rated_posts = tokens.tokenise_for_sentiment(
        corpus.rated_posts("inner"), corpus.stop_words()
    )
    return write_and_read_back(
        lexicon.learn_weights(rated_posts, corpus.read("lexicon")),
        corpus.output("weights"),
    )


LEARNED_LEXICON_SQL = f"""
WITH {sql.deduplicated_posts_cte()}, {sql.TOKENS}, {sql.WORDS}, {sql.POST_WORDS},
counted AS (
    SELECT word, count(*) FILTER (sentiment = 'positive') AS positive,
        count(*) FILTER (sentiment = 'negative') AS negative
    FROM holder GROUP BY word HAVING positive + negative >= 5)
SELECT *,
    round(ln((positive + 1) / (SELECT count(*) + 2 FROM post WHERE sentiment = 'positive'))
        - ln((negative + 1) / (SELECT count(*) + 2 FROM post WHERE sentiment = 'negative')), 9)
        AS weight,
    word IN (SELECT word FROM lexicon) AS in_lexicon
FROM counted
"""


def hashtag_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Learn word-hashtag associations, and suggest three hashtags per remaining original post."""
    corpus = Corpus(spark, folder)
    original_posts = posts.resolve_posts(corpus.read("posts")).filter("NOT is_retweet")
    return suggestions.suggest_for_remaining_posts(
        posts.deduplicate_deliveries(original_posts, "body"), corpus.output("suggester")
    )


def topic_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster posts into themes and return each post's theme, labelled with words and hashtags."""
    corpus = Corpus(spark, folder)
    deduplicated = posts.deduplicate_deliveries(
        posts.resolve_posts(corpus.read("posts")), "body"
    ).withColumns(
        {
            "tokens": text.extract_prose_terms("body"),
            "hashtags": text.found_hashtags("body"),
        }
    )
    return themes.discover_themes(tokens.with_words(deduplicated, corpus.stop_words()))


def related_topic_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest ten words used in the same contexts as each followed topic, to broaden the filter."""
    corpus = Corpus(spark, folder)
    bodies = corpus.posts().select("body")
    with_tokens = bodies.distinct().withColumn(
        "tokens", text.extract_subject_terms("body")
    )
    topics = corpus.topics()
    topic_terms = topics.selectExpr("explode(terms) AS word")
    # Keep followed topic terms even if they are short or are stop words.
    with_words = tokens.with_words(with_tokens, corpus.stop_words())
    with_terms = WordLookup.of_words(topic_terms).keep(with_words, "tokens", "terms")
    tokenised = with_terms.selectExpr(
        "array_intersect(tokens, concat(words, terms)) AS words"
    )
    with scoped_shuffle_partitions(spark, bodies.count()):
        associations = contexts.compute_associations(tokenised, needed=topic_terms)
    return contexts.find_related_terms(
        contexts.build_word_vectors(associations), topics
    )
