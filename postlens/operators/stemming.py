"""Stemmers that reduce tokens to roots using tables of suffix rules and irregular forms.

Each token is stemmed, dropped if its stem is too short, and then singularised.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import Protocol

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    explode_outer,
    expr,
    flatten,
    get,
    left,
    length,
    lit,
    right,
    transform,
    when,
    zip_with,
)

from postlens.primitives.word_table import Lookup, WordLookup

MIN_STEM_LENGTH = 3
STEM_STAGES = (1, 2, 3)
SINGULAR_STAGE = 4

# Above this many rules, a CASE WHEN chain costs more than looking up each suffix of a token.
_MAX_CASE_WHEN_RULES = 200


class Stemmer(Protocol):
    def reduce(self, df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        """Set ``output_col`` to the roots of the token array ``input_col``, preserving order."""


def count_tokens(df: DataFrame, input_col: str) -> DataFrame:
    """Count the ``occurrences`` of each ``token`` in an array column."""
    tokens = df.select(explode_outer(input_col).alias("token")).filter(
        "token IS NOT NULL"
    )
    return tokens.groupBy("token").agg(expr("count(*) AS occurrences"))


class LookupStemmer:
    """A stemmer that looks up roots in a ``(token, word)`` table and drops unmatched tokens."""

    def __init__(self, roots: DataFrame) -> None:
        self._roots = WordLookup(roots.selectExpr("token AS word", "word AS value"))

    def reduce(self, df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        return self._roots.translate(df, input_col, output_col)


class ArrayStemmer(ABC):
    """Base class for stemmers that transform token arrays row by row, in batch or streaming."""

    @abstractmethod
    def stem(self, df: DataFrame, words_col: str) -> DataFrame:
        """Replace each element of the array column ``words_col`` with its stem."""

    @abstractmethod
    def singularise(self, df: DataFrame, words_col: str) -> DataFrame:
        """Replace each element of the array column ``words_col`` with its singular form."""

    def reduce(self, df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        return self._finish(
            self.stem(df.withColumn(output_col, col(input_col)), output_col), output_col
        )

    def roots(self, vocabulary: DataFrame) -> DataFrame:
        """Add each ``token``'s ``stem`` and root ``word``; the root is null for too-short stems."""
        stemmed = self.stem(vocabulary.withColumn("stem", array("token")), "stem")
        with_roots = self._finish(stemmed.withColumn("word", col("stem")), "word")
        return with_roots.withColumns({name: get(name, 0) for name in ("stem", "word")})

    def _finish(self, df: DataFrame, stems_col: str) -> DataFrame:
        valid_stems = expr(f"filter({stems_col}, w -> length(w) >= {MIN_STEM_LENGTH})")
        return self.singularise(df.withColumn(stems_col, valid_stems), stems_col)


class RuleStemmer(ArrayStemmer):
    """A stemmer driven by ``suffix_rules`` and ``irregular_forms`` tables of any size.

    Each stage replaces the longest suffix that leaves at least ``min_stem_len`` characters.
    """

    def __init__(self, suffix_rules: DataFrame, irregular_forms: DataFrame) -> None:
        rules = suffix_rules.take(_MAX_CASE_WHEN_RULES + 1)
        use_case_when = len(rules) <= _MAX_CASE_WHEN_RULES
        self._rules = (
            _CaseWhenRules(rules) if use_case_when else _SuffixLookupRules(suffix_rules)
        )
        self._irregular = WordLookup(
            irregular_forms.selectExpr("form AS word", "root AS value")
        )

    def stem(self, df: DataFrame, words_col: str) -> DataFrame:
        for stage in STEM_STAGES:
            df = self._rules.apply(df, words_col, stage, words_col)
        return df

    def singularise(self, df: DataFrame, words_col: str) -> DataFrame:
        def resolve_singulars(stems: Column, lookup_irregular: Lookup) -> Column:
            return zip_with(
                stems,
                "_regular",
                lambda stem, regular: coalesce(lookup_irregular(stem), regular),
            )

        df = self._rules.apply(df, words_col, SINGULAR_STAGE, "_regular")
        return self._irregular.derive(df, words_col, words_col, resolve_singulars).drop(
            "_regular"
        )


class _CaseWhenRules:
    """A small rule set, compiled into one CASE expression per stage."""

    def __init__(self, rules: list[Row]) -> None:
        self._rules = sorted(rules, key=lambda rule: -len(rule.suffix))

    def apply(
        self, df: DataFrame, input_col: str, stage: int, output_col: str
    ) -> DataFrame:
        when_clauses = " ".join(
            _build_when_clause(rule) for rule in self._rules if rule.stage == stage
        )
        transform_sql = (
            f"transform({input_col}, w -> CASE {when_clauses} ELSE w END)"
            if when_clauses
            else input_col
        )
        return df.withColumn(output_col, expr(transform_sql))


class _SuffixLookupRules:
    """A large rule set, applied by looking up each suffix of a word, longest first."""

    def __init__(self, rules: DataFrame) -> None:
        self._longest = rules.selectExpr("ifnull(max(length(suffix)), 1)").first()[0]
        value_sql = "struct(length(suffix) AS size, replacement, min_stem_len) AS value"
        self._table = WordLookup(
            rules.selectExpr("concat(stage, ':', suffix) AS word", value_sql)
        )

    def apply(
        self, df: DataFrame, input_col: str, stage: int, output_col: str
    ) -> DataFrame:
        suffix_lengths = expr(f"sequence({self._longest}, 1)")

        def build_suffix_keys(word: Column) -> Column:
            return transform(
                suffix_lengths, lambda n: concat(lit(f"{stage}:"), right(word, n))
            )

        def replace_suffix(word: Column, rule: Column) -> Column:
            stem_length = length(word) - rule["size"]
            meets_min_length = stem_length >= rule["min_stem_len"]
            return when(
                meets_min_length, concat(left(word, stem_length), rule["replacement"])
            )

        def apply_rules(_: Column, lookup_rule: Lookup) -> Column:
            def apply_longest_match(word: Column) -> Column:
                candidates = transform(
                    build_suffix_keys(word),
                    lambda key: replace_suffix(word, lookup_rule(key)),
                )
                return coalesce(get(array_compact(candidates), 0), word)

            return transform(input_col, apply_longest_match)

        with_suffix_keys = df.withColumn(
            "_endings", flatten(transform(input_col, build_suffix_keys))
        )
        return self._table.derive(
            with_suffix_keys, "_endings", output_col, apply_rules
        ).drop("_endings")


def _quote_sql_string(value: str) -> str:
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def _build_when_clause(rule: Row) -> str:
    suffix_length = len(rule.suffix)
    return (
        f"WHEN endswith(w, {_quote_sql_string(rule.suffix)}) AND length(w) >= {suffix_length + rule.min_stem_len} "
        f"THEN concat(left(w, length(w) - {suffix_length}), {_quote_sql_string(rule.replacement)})"
    )
