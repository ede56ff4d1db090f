"""Word lookup tables that are applied to every token of every post."""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    arrow_udf,
    col,
    crc32,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    pmod,
    sha2,
    to_json,
    transform,
    try_element_at,
    unhex,
)

from postlens.functions.text import explode_distinct
from postlens.primitives.joins import measure_size, skew_safe_join
from postlens.primitives.reuse import materialise, with_column_evaluated_once
from postlens.session import BROADCAST_BYTES, INLINE_WORDS
from postlens.sources.files import write_files
from postlens.sources.folders import Folder, new_run_folder

Lookup = Callable[[Column], Column]

_WORDS_PER_BUCKET = 2


class WordLookup:
    """A word-to-value lookup applied within token arrays, keeping one row per post.

    A table of up to ``spark.postlens.inlineWords`` entries is inlined as a query literal. A larger
    one is joined to the distinct texts. A streaming query cannot re-aggregate after a join, so it
    instead reads the entries that each batch of rows needs from a sorted copy in the shared folder.
    """

    def __init__(self, entries: DataFrame) -> None:
        """``entries`` must have the columns ``word`` and ``value``, with one value per word."""
        entries = entries.select("word", "value").dropna()
        self._lookup = _compile_literal_lookup(entries)
        self._entries = (
            None if self._lookup else measure_size(entries.dropDuplicates(["word"]))
        )

    @classmethod
    def of_words(cls, words: DataFrame) -> WordLookup:
        """Build a set-membership lookup from the ``word`` column."""
        return cls(words.selectExpr("word", "true AS value"))

    def derive(
        self,
        df: DataFrame,
        tokens_col: str,
        output_col: str,
        build_expr: Callable[[Column, Lookup], Column],
    ) -> DataFrame:
        """Set ``output_col`` to ``build_expr(tokens, lookup)`` for the tokens in ``tokens_col``.

        ``lookup`` returns the value for any token of the row, or null if it is not in the table.
        """
        if self._lookup:
            return df.withColumn(output_col, build_expr(col(tokens_col), self._lookup))
        add_entries = self._fetched if df.isStreaming else self._joined
        expr = build_expr(
            col(tokens_col), lambda token: try_element_at("_listed", token)
        )
        return add_entries(df, tokens_col).withColumn(output_col, expr).drop("_listed")

    def keep(self, df: DataFrame, tokens_col: str, output_col: str) -> DataFrame:
        """Set ``output_col`` to the tokens in the table, preserving order and duplicates."""
        return self.derive(
            df,
            tokens_col,
            output_col,
            lambda tokens, lookup: F.filter(tokens, lambda t: isnotnull(lookup(t))),
        )

    def remove(self, df: DataFrame, tokens_col: str, output_col: str) -> DataFrame:
        """Set ``output_col`` to the tokens not in the table, preserving order and duplicates."""
        return self.derive(
            df,
            tokens_col,
            output_col,
            lambda tokens, lookup: F.filter(tokens, lambda t: isnull(lookup(t))),
        )

    def translate(self, df: DataFrame, tokens_col: str, output_col: str) -> DataFrame:
        """Set ``output_col`` to the values of matching tokens, preserving order and duplicates."""
        return self.derive(
            df,
            tokens_col,
            output_col,
            lambda tokens, lookup: array_compact(transform(tokens, lookup)),
        )

    def _joined(self, df: DataFrame, tokens_col: str) -> DataFrame:
        """Add ``_listed``, a map of the entries matching each row's tokens, using a join."""
        keyed = materialise(
            df.withColumn("_text", unhex(sha2(to_json(tokens_col), 256)))
        )
        distinct_texts = keyed.select("_text", tokens_col).dropDuplicates(["_text"])
        words = distinct_texts.select(
            "_text", explode_distinct(tokens_col).alias("word")
        )
        entries_by_text = (
            skew_safe_join(words, self._entries, ["word"])
            .groupBy("_text")
            .agg(
                F.expr("map_from_entries(collect_list(struct(word, value))) AS _listed")
            )
        )
        return skew_safe_join(keyed, entries_by_text, ["_text"], "left").drop("_text")

    def _fetched(self, df: DataFrame, tokens_col: str) -> DataFrame:
        """Add ``_listed`` by reading the sorted copy in a UDF, without a shuffle or any state."""
        uri = self._sorted_copy

        @arrow_udf("array<string>")
        def fetch_entries(token_lists: pa.Array) -> pa.Array:
            word_filter = pc.field("word").isin(token_lists.values.unique())
            matches = pq.read_table(uri, filters=word_filter, use_threads=False)
            words, entries = (column.combine_chunks() for column in matches.columns)
            token_entries = entries.take(pc.index_in(token_lists.values, words))
            return pa.ListArray.from_arrays(token_lists.offsets, token_entries)

        schema = self._entries.rows.schema
        entries = array_compact(fetch_entries(array_distinct(tokens_col)))
        entry_map = map_from_entries(
            transform(entries, lambda entry: from_json(entry, schema))
        )
        return with_column_evaluated_once(df, "_listed", entry_map)

    @cached_property
    def _sorted_copy(self) -> str:
        entries = self._entries.rows.selectExpr(
            "word", "to_json(struct(word, value)) AS entry"
        )
        path = new_run_folder(entries.sparkSession, "word-table")
        write_files(entries.orderBy("word"), path)
        return Folder(entries.sparkSession, path).uri()


def _compile_literal_lookup(entries: DataFrame) -> Lookup | None:
    """Compile a small table into an expression; return None if it has too many entries or bytes.

    Spark looks up map keys with a linear scan, so the entries are hash-bucketed into many
    small maps.
    """
    spark = entries.sparkSession
    max_entries = INLINE_WORDS.of(spark)
    rows = [row.asDict(recursive=True) for row in entries.take(max_entries + 1)]
    if len(rows) > max_entries:
        return None
    buckets = [{} for _ in range(len(rows) // _WORDS_PER_BUCKET + 1)]
    for row in rows:
        buckets[zlib.crc32(row["word"].encode()) % len(buckets)][row["word"]] = row[
            "value"
        ]
    buckets_json = json.dumps(buckets)
    if len(buckets_json) > BROADCAST_BYTES.of(spark):
        return None
    value_type = entries.schema["value"].dataType.simpleString()
    table = from_json(
        lit(buckets_json), f"array<map<string, {value_type}>>", {"mode": "FAILFAST"}
    )

    def lookup(token: Column) -> Column:
        bucket_index = pmod(crc32(token), len(buckets)).cast("int")
        return try_element_at(get(table, bucket_index), token)

    return lookup
