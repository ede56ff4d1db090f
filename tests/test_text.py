"""Tests for post bodies, text cleaning, hashtags, polarity, topic matching and bigrams."""

import pytest
from pyspark.sql.functions import col

from postlens.functions import text
from postlens.functions.places import BoundingBox
from postlens.operators import collocations, posts, tokens, topics, word_lists
from tests.builders import (
    create_dataframe,
    make_point,
    make_post,
    make_retweet,
    collect_tuples,
)

# Synthetic posts as (body, trend text, typed hashtags, sentiment text, found hashtags).
TEXT_PARSING_CASES = [
    (
        "RT @bob: Hi #Spark! http://a.example",
        "bob hi #spark",
        ["#Spark!"],
        " hi  ",
        ["#spark!"],
    ),
    ("I'm a plain post", "im a plain post", [], "im a plain post", []),
    ("mail a@b.example now", "mail abexample now", [], "mail a now", []),
    ("one #A\ntwo #B", "one #atwo #b", ["#A", "#B"], "one two ", ["#a", "#b"]),
    ("#Go #go", "#go #go", ["#Go", "#go"], " ", ["#go", "#go"]),
    ("see http://a.example/p#top", "see", [], "see ", ["#top"]),
    ("café 100%…", "caf 100", [], "caf 100", []),
    ("# c#sharp", "# c#sharp", ["#"], " c", ["#", "#sharp"]),
    ("@a kept #b\tc", "#bc", ["#b\tc"], "kept c", ["#b"]),
]

LEXICON = [
    ("good", 0.6, 1.0, False),
    ("bad", -0.6, 1.0, False),
    ("great", 0.8, 2.0, False),
    ("very", 0.2, 1.5, True),
]
EXPECTED_POLARITIES = {
    "good": 0.6,
    "not good": -0.3,
    "very bad": -0.9,
    "very great": 1.0,
    "NOT very good": -0.45,
    "never very great": -0.5,
    "not very very good": 0.9,
    "not that good": 0.6,
    "great good": 0.7,
    "good good bad": 0.2,
    "very": 0.0,
    "": 0.0,
}


def create_body_df(spark, bodies):
    return create_dataframe(spark, [(body,) for body in bodies], "body string")


def test_retweet_resolves_to_original_text_when_present(spark):
    rows = [
        make_post(1, 0, "own words"),
        make_retweet(2, 0, 1, "full text"),
        make_retweet(3, 0, 1, ""),
        make_post(4, 0, "RT typed by hand"),
        make_post(5, 0, ""),
        make_post(6, 0, None, retweeted_status={"text": "orphan"}),
    ]
    assert collect_tuples(
        posts.resolve_posts(create_dataframe(spark, rows, "posts")),
        "id",
        "body",
        "is_retweet",
    ) == [
        (1, "own words", False),
        (2, "full text", True),
        (3, "RT @someone: cut…", True),
        (4, "RT typed by hand", False),
    ]


def test_text_parsing_for_trends_and_sentiment(spark):
    parsers = (
        text.trend_text,
        text.typed_hashtags,
        text.sentiment_text,
        text.found_hashtags,
    )
    df = create_body_df(spark, [case[0] for case in TEXT_PARSING_CASES])
    assert (
        collect_tuples(df.select("body", *(parse("body") for parse in parsers)))
        == TEXT_PARSING_CASES
    )


def test_polarity_applies_modifiers_and_negation(spark, either_strategy):
    lexicon = word_lists.build_lexicon_lookup(
        create_dataframe(spark, LEXICON, "lexicon")
    )
    scored_df = tokens.score(create_body_df(spark, EXPECTED_POLARITIES), lexicon)
    assert dict(collect_tuples(scored_df, "body", "polarity")) == pytest.approx(
        EXPECTED_POLARITIES
    )


def test_stop_words_are_trimmed_and_preserve_case(spark, either_strategy):
    stop_words_df = create_dataframe(
        spark, [("the", "english"), ("the", "custom")], "stop_words"
    )
    lookup = word_lists.build_stop_word_lookup(stop_words_df, [" via ", "Today", ""])
    df = create_body_df(spark, ["The fox via today ox fox"] * 2 + ["!"])
    rows = collect_tuples(
        tokens.tokenise_for_sentiment(df, lookup), "words", "hashtags"
    )
    assert sorted(rows) == [([], ["NONE"])] + [(["fox", "today", "fox"], ["NONE"])] * 2


def test_topic_requires_all_terms_as_whole_words_in_any_order(spark, either_strategy):
    rows = [(1, " Night Train ,#Café,,!!!"), (2, "train night"), (3, None)]
    topic_lists_df = create_dataframe(spark, rows, "topic_lists")
    expected = {
        "TRAIN at night": ["night train"],
        "night trains": [],
        "café, then the night-train": ["café", "night train"],
        "cafés !!!": [],
    }
    labelled_df = topics.TopicIndex(topics.parse_topics(topic_lists_df)).label(
        create_body_df(spark, expected)
    )
    assert dict(collect_tuples(labelled_df, "body", "sort_array(matches)")) == expected


def test_bounding_box_can_cross_antimeridian(spark):
    points = [(175, 0), (-170, 10), (0, 0), (181, 0), (175, 10.1)]
    rows = [
        make_post(post_id, 0, coordinates=make_point(*point))
        for post_id, point in enumerate(points)
    ]
    filtered_df = posts.filter_by_bbox(
        create_dataframe(spark, rows, "posts"), BoundingBox(170, -10, -170, 10)
    )
    assert collect_tuples(filtered_df, "id") == [(0,), (1,)]
    with pytest.raises(ValueError):
        BoundingBox(0, 10, 10, -10)


def test_bigram_chi_square_scores(spark):
    words_df = create_dataframe(
        spark, [("red fox red fox red dog".split(),)], "words array<string>"
    )
    bigrams_df = collocations.find_top_bigrams(words_df).orderBy("rank")
    assert collect_tuples(bigrams_df, "w1", "w2", "round(score, 6)") == [
        ("fox", "red", 3.0),
        ("red", "fox", 3.0),
        ("red", "dog", 1.2),
    ]


def test_bigrams_support_custom_scorer_and_nullable_group_keys(spark):
    rows = [("en", ["a", "b", "a", "b"]), ("en", ["c"]), (None, ["b", "a"])]
    words_df = create_dataframe(spark, rows, "lang string, words array<string>")

    def encode_counts(pair_count, first_count, second_count, total_count):
        return pair_count * 1000 + first_count * 100 + second_count * 10 + total_count

    bigrams_df = collocations.find_top_bigrams(
        words_df, encode_counts, [col("lang")], k=1
    )
    assert set(collect_tuples(bigrams_df, "lang", "w1", "w2", "score")) == {
        ("en", "a", "b", 2225),
        (None, "b", "a", 1112),
    }


def test_feature_bag_keeps_only_top_bigrams(spark):
    rows = [
        ("long", "red fox red fox red dog".split()),
        ("short", ["a", "b"]),
        ("one", ["a"] * 9),
    ]
    features_df = collocations.build_feature_bags(
        create_dataframe(spark, rows, "post_id string, words array<string>"), k=2
    )
    assert dict(collect_tuples(features_df)) == {
        "long": ["dog", "fox", "fox red", "red", "red fox"],
        "short": ["a", "a b", "b"],
        "one": ["a"],
    }
