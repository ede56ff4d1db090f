"""Tests for the rule-based, lookup-based and English stemmers."""

import pytest

from postlens.operators.english import EnglishStemmer, with_singular, with_stem
from postlens.operators.stemming import RuleStemmer, LookupStemmer
from postlens.plans.text import english_word_roots, stem_vocabulary
from tests.builders import create_dataframe, collect_tuples
from tests.comparison import assert_same_rows

RULES = [
    (1, "s", "", 2),
    (1, "ss", "ss", 1),
    (1, "ies", "i", 2),
    (1, "'${x}\\", "", 1),
    (2, "ing", "", 2),
    (4, "i", "y", 3),
]
EXPECTED_BASE_FORMS = {
    "ponies": ("poni", "pony"),
    "ties": ("tie", "tie"),
    "glass": ("glass", "glass"),
    "meetings": ("meet", "meet"),
    "going": ("go", None),
    "oxens": ("oxen", "ox"),
    "odd'${x}\\": ("odd", "odd"),
}

STEMS = """
    caresses:caress ponies:poni ties:tie cries:cri died:die gas:gas gaps:gap kiwis:kiwi bus:bus
    agreed:agre feed:feed plastered:plaster bled:bled motoring:motor sing:sing hopping:hop
    hoping:hope falling:fall sized:size troubled:troubl luxuriating:luxuri exceedingly:exceed
    happy:happi cry:cri by:by say:say saying:say yes:yes boyish:boyish sky:sky skies:sky
    dying:die news:news innings:inning proceeds:proceed succeeded:succeed only:onli
    relational:relat conditional:condit rational:ration organization:organ operator:oper
    feudalism:feudal decisiveness:decis hopefulness:hope sensibility:sensibl analogy:analog
    quickly:quick fluently:fluentli hopelessly:hopeless electricity:electr goodness:good
    formative:format allowance:allow adjustable:adjust replacement:replac agreement:agreement
    adoption:adopt opinion:opinion communism:communism generously:generous generate:generat
    arsenal:arsenal controlling:control roll:roll cease:ceas rate:rate knives:knive knightly:knight
    consolingly:consol conspiracy:conspiraci dog's:dog 2024:2024
"""
SINGULARS = """
    cats:cat boxes:box churches:church cities:city movies:movie wolves:wolf knives:knife
    heroes:hero shoes:shoe women:woman firemen:fireman grandchildren:grandchild people:person
    feet:foot mice:mouse analyses:analysis matrices:matrix criteria:criterion glass:glass
    status:status basis:basis news:news specimen:specimen sheep:sheep
"""


def parse_word_pairs(text):
    return dict(entry.split(":") for entry in text.split())


def vocabulary(spark, tokens):
    return create_dataframe(spark, [(token,) for token in tokens], "token string")


@pytest.mark.parametrize("padding", [0, 201])
def test_each_stage_replaces_longest_matching_suffix_once(
    spark, either_strategy, padding
):
    rules = RULES + [(3, f"z{i}", "", 1) for i in range(padding)]
    irregular_df = create_dataframe(spark, [("oxen", "ox")], "irregular_forms")
    stemmer = RuleStemmer(create_dataframe(spark, rules, "suffix_rules"), irregular_df)
    base_forms = collect_tuples(stemmer.roots(vocabulary(spark, EXPECTED_BASE_FORMS)))
    assert {
        token: (stem, word) for token, stem, word in base_forms
    } == EXPECTED_BASE_FORMS


def test_english_stems(spark):
    expected = parse_word_pairs(STEMS)
    assert (
        dict(collect_tuples(with_stem(vocabulary(spark, expected), "token", "stem")))
        == expected
    )


def test_english_singulars(spark):
    expected = parse_word_pairs(SINGULARS)
    assert (
        dict(collect_tuples(with_singular(vocabulary(spark, expected), "token", "one")))
        == expected
    )


def test_english_stemmer_preserves_order_and_drops_short_stems(spark):
    df = create_dataframe(
        spark, [(["running", "going", "women", "runs"],)], "tokens array<string>"
    )
    stemmed_df = EnglishStemmer().reduce(df, "tokens", "words")
    assert collect_tuples(stemmed_df, "words") == [(["run", "woman", "run"],)]


def test_lookup_stemmer_maps_tokens_and_drops_unmapped(spark):
    lookup_df = create_dataframe(
        spark, [("ponies", "pony"), ("going", None)], "token string, word string"
    )
    df = create_dataframe(
        spark, [(["going", "ponies", "unseen"],)], "tokens array<string>"
    )
    assert collect_tuples(
        LookupStemmer(lookup_df).reduce(df, "tokens", "words"), "words"
    ) == [(["pony"],)]


def test_english_stemmer_covers_entire_vocabulary(spark, odd_tables):
    english_df = english_word_roots(spark, odd_tables).filter("stem IS NOT NULL")
    rule_based_df = stem_vocabulary(spark, odd_tables)
    assert_same_rows(
        *(df.select("token", "occurrences") for df in (english_df, rule_based_df))
    )
