"""Tests that results do not depend on word list size, rule count or post length."""

import pytest
from pyspark.sql.functions import when

from postlens.operators import collocations, posts, tokens, word_lists
from postlens.operators.english import EnglishStemmer
from postlens.operators.stemming import RuleStemmer
from postlens.session import INLINE_WORDS
from tests.builders import FileStreamSource, create_dataframe, make_post, collect_tuples

POSTS = [
    make_post(1, 0, "not very good ponies"),
    make_post(2, 0, "the awful meetings"),
    make_post(3, 0, "?"),
]


@pytest.fixture
def on_a_stream(spark, tmp_path):
    """Return a function that applies an operator to a stream of POSTS and collects one column."""

    def run(operator, column):
        stream = operator(
            posts.resolve_posts(
                FileStreamSource(spark, tmp_path, "posts").deliver(POSTS)
            )
        )
        writer = stream.writeStream.trigger(availableNow=True)
        query = writer.start(
            str(tmp_path / "out"), checkpointLocation=str(tmp_path / "progress")
        )
        query.awaitTermination()
        return [
            row[column]
            for row in sorted(spark.read.load(str(tmp_path / "out")).collect())
        ]

    return run


@pytest.mark.parametrize("padding", [0, INLINE_WORDS.default + 1])
def test_stream_scoring_is_independent_of_lexicon_size(spark, on_a_stream, padding):
    padding_df = spark.range(padding).selectExpr(
        "concat('unused', id)", "0.1d", "1d", "false"
    )
    lexicon = word_lists.build_lexicon_lookup(
        word_lists.load_starter_lexicon(spark).union(padding_df)
    )
    scores = on_a_stream(lambda stream: tokens.score(stream, lexicon), "polarity")
    assert scores == pytest.approx([-0.39, -1, 0])


@pytest.mark.parametrize("padding", [0, 201])
def test_stream_stemming_is_independent_of_rule_count(spark, on_a_stream, padding):
    rules = [(1, "s", "", 2), (1, "ies", "i", 2), (2, "ing", "", 2), (4, "i", "y", 3)]
    rules += [(3, f"unused{number}", "", 1) for number in range(padding)]
    stemmer = RuleStemmer(
        create_dataframe(spark, rules, "suffix_rules"),
        create_dataframe(spark, [], "irregular_forms"),
    )
    stop_words = word_lists.build_stop_word_lookup(
        word_lists.load_english_stop_words(spark)
    )
    words = on_a_stream(
        lambda stream: tokens.tokenise_for_trends(stream, stop_words, stemmer), "words"
    )
    assert words == [["good", "pony"], ["awful", "meet"], []]


def test_english_stemmer_supports_streaming(spark, on_a_stream):
    tokeniser_args = (
        word_lists.build_stop_word_lookup(word_lists.load_english_stop_words(spark)),
        EnglishStemmer(),
    )
    words = on_a_stream(
        lambda stream: tokens.tokenise_for_trends(stream, *tokeniser_args), "words"
    )
    assert words == [["good", "poni"], ["meet"], []]


def test_custom_score_function_applies_to_short_and_long_posts(spark):
    rows = [("short", ["a", "b", "a", "b"]), ("long", ["a", "b", "a", "b", "c", "d"])]
    feature_bags_df = collocations.build_feature_bags(
        create_dataframe(spark, rows, "post_id string, words array<string>"),
        score=lambda pair_count, first_count, second_count, total: when(
            pair_count > 1, pair_count
        ),
        k=3,
    )
    assert dict(collect_tuples(feature_bags_df)) == {
        "short": ["a", "a b", "b"],
        "long": ["a", "a b", "b", "c", "d"],
    }
