"""Load and prepare report inputs from a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from postlens.operators import feed, messages, posts, tokens, topics, word_lists
from postlens.operators.stemming import RuleStemmer
from postlens.primitives.word_table import WordLookup
from postlens.sources.folders import new_run_folder
from postlens.sources.tables import TableReader


class Corpus(TableReader):
    """Reader for posts at each processing stage and their associated word lists."""

    def output(self, name: str) -> str:
        """Return a new report output path in the cluster's shared folder."""
        return new_run_folder(self.spark, name)

    def stop_words(self) -> WordLookup:
        return word_lists.build_stop_word_lookup(self.read("stop_words"))

    def lexicon(self) -> WordLookup:
        return word_lists.build_lexicon_lookup(self.read("lexicon"))

    def vocabulary(self) -> WordLookup:
        return word_lists.build_vocabulary_lookup(self.read("common_words"))

    def stemmer(self) -> RuleStemmer:
        return RuleStemmer(self.read("suffix_rules"), self.read("irregular_forms"))

    def topics(self) -> DataFrame:
        return topics.parse_topics(self.read("topic_lists"))

    def topic_index(self) -> topics.TopicIndex:
        return topics.TopicIndex(self.topics())

    def feed(self) -> DataFrame:
        """Return the parsed feed lines."""
        return feed.parse_lines(self.read_wide("feed_lines"))

    def posts(self) -> DataFrame:
        """Return a resolved post for every delivery that has text."""
        return posts.resolve_posts(self.read_wide("posts"))

    def rated_posts(self, how: str = "left") -> DataFrame:
        return posts.with_ratings(
            posts.resolve_posts(self.read("posts")), self.read("post_labels"), how
        )

    def scored_posts(self) -> DataFrame:
        return tokens.score(self.posts(), self.lexicon())

    def trend_posts(self) -> DataFrame:
        return tokens.tokenise_for_trends(
            self.posts(), self.stop_words(), self.stemmer()
        )

    def split_posts(self) -> DataFrame:
        return tokens.normalise_split_posts(self.read_wide("split_posts"))

    def bus_posts(self) -> DataFrame:
        """Return a resolved post for every valid message on the posts topic."""
        topic_messages = messages.filter_by_topic(self.read_wide("bus_messages"))
        return messages.get_valid_posts(messages.decode(topic_messages))

    def tokenised_bus_posts(self, scored: bool = False) -> DataFrame:
        lexicon = self.lexicon() if scored else None
        return tokens.tokenise_for_sentiment(
            self.bus_posts(), self.stop_words(), lexicon
        )
