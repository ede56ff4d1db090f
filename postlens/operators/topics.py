"""Match posts to tracked topics and route them to topic lists.

A topic is a set of terms. It matches a post that contains all of them, ignoring order and case.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_sort,
    col,
    explode_outer,
    expr,
    flatten,
    forall,
    inline_outer,
    size,
    split,
    transform,
    when,
)

from postlens.functions import text
from postlens.functions.places import WORLD, BoundingBox
from postlens.operators.posts import with_coordinates
from postlens.primitives.reuse import with_column_evaluated_once
from postlens.primitives.word_table import WordLookup
from postlens.sources.files import write_and_read_back

# Sentinel term that routes geotagged posts to lists without topics. Never extracted from text.
_GEOTAGGED = "<geotagged>"


def parse_topics(topic_lists: DataFrame) -> DataFrame:
    """Return one row per list and topic, with sorted ``terms`` and their joined form ``topic``.

    Entries without terms are ignored. A list with no valid topics yields one row with null terms.
    """
    entries = transform(
        split("topics", ","),
        lambda entry: array_sort(array_distinct(text.extract_terms(entry))),
    )
    topics = array_distinct(F.filter(entries, lambda terms: size(terms) > 0))
    return topic_lists.select(
        "list_id", explode_outer(topics).alias("terms")
    ).withColumn("topic", array_join("terms", " "))


class TopicIndex:
    """An inverted index that matches topics with one lookup per term, regardless of topic count."""

    def __init__(self, topics: DataFrame, label_col: Column | str = "topic") -> None:
        """Index each :func:`parse_topics` row by its longest term, likely the most selective."""
        longest_term_sql = "array_max(transform(terms, term -> struct(length(term), term AS term))).term"
        entries = (
            topics.filter("terms IS NOT NULL")
            .select(label_col, "terms")
            .toDF("label", "terms")
        )
        self._table = WordLookup(
            entries.groupBy(expr(f"{longest_term_sql} AS word")).agg(
                expr("collect_set(struct(label, terms)) AS value")
            )
        )

    def label(self, posts: DataFrame, terms: Column | None = None) -> DataFrame:
        """Add ``matches``: distinct labels of the topics in ``terms`` if given, else ``body``."""

        def match_topics(
            post_terms: Column, lookup_topics: Callable[[Column], Column]
        ) -> Column:
            candidates = flatten(array_compact(transform(post_terms, lookup_topics)))
            matched_topics = F.filter(
                array_distinct(candidates),
                lambda topic: forall(
                    topic["terms"], lambda term: array_contains(post_terms, term)
                ),
            )
            return array_distinct(matched_topics["label"])

        with_terms = with_column_evaluated_once(
            posts, "_terms", text.extract_terms("body") if terms is None else terms
        )
        return self._table.derive(with_terms, "_terms", "matches", match_topics).drop(
            "_terms"
        )

    def filter(self, posts: DataFrame) -> DataFrame:
        """Filter to posts that match at least one topic, without duplicating rows."""
        return self.label(posts).filter("size(matches) > 0").drop("matches")


def route(
    posts: DataFrame, topic_lists: DataFrame, box: BoundingBox = WORLD
) -> DataFrame:
    """Return one row per post and matching list, in a single pass over the posts.

    ``route`` is ``topic`` for a list with topics, and ``location`` for a list without any, which
    receives the geotagged posts inside ``box``.
    """
    subscriptions = parse_topics(topic_lists).selectExpr(
        "struct(list_id, IF(terms IS NULL, 'location', 'topic') AS route) AS target",
        f"ifnull(terms, array('{_GEOTAGGED}')) AS terms",
    )
    geo_term = when(box.contains(col("lon"), col("lat")), _GEOTAGGED).otherwise("")
    post_terms = array_append(text.extract_terms("body"), geo_term)
    labelled = TopicIndex(subscriptions, "target").label(
        with_coordinates(posts), post_terms
    )
    return labelled.select(inline_outer("matches"), *posts.columns).filter(
        "route IS NOT NULL"
    )


def write_partitioned_by_list(routed_posts: DataFrame, output_dir: str) -> DataFrame:
    """Write routed posts partitioned by ``list_id``, rebalancing skewed lists across tasks."""
    return write_and_read_back(
        routed_posts.hint("rebalance", "list_id"), output_dir, folders_by=["list_id"]
    )
