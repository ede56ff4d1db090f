"""Exact deduplication using content-defined chunking, in pure Spark SQL.

Texts are split into chunks at content-defined boundaries. The distinct chunks are shuffled once
and compared byte for byte, so that each chunk ID maps to exactly one chunk. Each document is then
represented by its recipe, the ordered list of its chunk IDs, and two texts are equal if and only
if their recipes are. Hash collisions cannot affect the result, and documents are never shuffled whole.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    regexp_extract_all,
    sha2,
    xxhash64,
)

from postlens.llm.survivors import hash_text
from postlens.primitives.joins import skew_safe_join
from postlens.primitives.reuse import materialise

Fingerprint = Callable[[Column], Column]

# Matches up to a full stop or newline, or 2,000 characters without one. No character is skipped.
_SENTENCE_PATTERN = r"[^.\n]{1,2000}+[.\n]?|[.\n]"
_DOCUMENT_COLUMNS = ["doc_id", "text_sha256", "text_hash", "n_bytes"]


def find_exact_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    sentences_per_chunk: int = 32,
    fingerprint: Fingerprint = xxhash64,
) -> DataFrame:
    """Group rows with byte-identical texts and mark the one with the largest ID as retained.

    Each row has ``doc_id``, the retained row's ``keep_id``, ``group_size``, ``kept``, ``text_sha256``
    and ``text_hash``, which :func:`postlens.llm.survivors.filter_retained_documents` uses to match
    source rows. Neither the mean chunk size nor the ``fingerprint`` function affects the result.

    Null texts are treated as empty. Null IDs rank lowest. Repeated rows are each counted and
    returned, and exactly one row per group is ``kept``, even if the largest ID is tied.
    """
    text = coalesce(col(text_column), lit(""))
    texts = documents.select(
        col(id_column).cast("long").alias("doc_id"),
        sha2(text, 256).alias("text_sha256"),
        hash_text(text_column),
        octet_length(text).alias("n_bytes"),
        text.alias("text"),
    )
    chunks = split_into_chunks(texts, sentences_per_chunk)
    recipes = materialise(_build_chunk_recipes(_assign_chunk_ids(chunks, fingerprint)))
    duplicate_groups = (
        recipes.groupBy("recipe")
        .agg(F.max("doc_id").alias("keep_id"), F.sum("repeats").alias("group_size"))
        .filter("group_size > 1")
    )
    return (
        skew_safe_join(recipes, duplicate_groups, ["recipe"], "left")
        .withColumn("keep_id", coalesce("keep_id", "doc_id"))
        .withColumn("repeat", expr("explode(sequence(1L, repeats))"))
        .selectExpr(
            "doc_id",
            "keep_id",
            "ifnull(group_size, 1) AS group_size",
            "doc_id <=> keep_id AND repeat = 1 AS kept",
            "text_sha256",
            "text_hash",
        )
    )


def split_into_chunks(texts: DataFrame, sentences_per_chunk: int) -> DataFrame:
    """Explode ``text`` into ``position`` and ``chunk`` rows; an empty text yields one chunk.

    A chunk ends after each sentence whose hash is a multiple of ``sentences_per_chunk``, so an
    edit affects only the chunk that contains it. Invalid UTF-8 is hex-encoded before splitting,
    because regex matching would not preserve its bytes.
    """
    other_columns = [name for name in texts.columns if name != "text"]
    valid_text = expr("IF(is_valid_utf8(text), text, hex(text))")
    boundaries_sql = f"""
        array_compact(transform(sentences, (sentence, i) ->
            IF(xxhash64(sentence) % {sentences_per_chunk} = 0 AND i + 1 < size(sentences),
               i + 1, NULL)))
    """
    chunks_sql = """
        transform(sequence(1, size(cuts) - 1), i ->
            concat_ws('', slice(sentences, cuts[i - 1] + 1, cuts[i] - cuts[i - 1])))
    """
    return (
        texts.withColumn(
            "sentences", regexp_extract_all(valid_text, lit(_SENTENCE_PATTERN), 0)
        )
        .withColumn(
            "cuts", expr(f"concat(array(0), {boundaries_sql}, array(size(sentences)))")
        )
        .selectExpr(*other_columns, f"posexplode({chunks_sql}) AS (position, chunk)")
    )


def _assign_chunk_ids(chunks: DataFrame, fingerprint: Fingerprint) -> DataFrame:
    """Replace each chunk with an ID: its fingerprint plus a variant number to resolve collisions."""
    chunks = chunks.withColumn("fingerprint", fingerprint(col("chunk")))
    contents = chunks.select("fingerprint", "chunk")
    collisions = contents.distinct().groupBy("fingerprint").count().filter("count > 1")
    variants = (
        skew_safe_join(
            contents, collisions.select("fingerprint"), ["fingerprint"], "semi"
        )
        .distinct()
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY fingerprint ORDER BY chunk) AS variant",
        )
    )
    return skew_safe_join(
        chunks, variants, ["fingerprint", "chunk"], "left"
    ).selectExpr(
        *_DOCUMENT_COLUMNS,
        "position",
        "struct(fingerprint, ifnull(variant, 0) AS variant) AS identifier",
    )


def _build_chunk_recipes(chunks: DataFrame) -> DataFrame:
    """Build the ``recipe`` for each distinct row and count its occurrences as ``repeats``."""
    return chunks.groupBy(*_DOCUMENT_COLUMNS).agg(
        expr("count_if(position = 0) AS repeats"),
        expr("""struct(
                n_bytes, array_sort(collect_set(struct(position, identifier))).identifier AS chunks
            ) AS recipe"""),
    )
