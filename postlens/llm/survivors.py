"""Apply deduplication decisions to the source documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, struct, to_json, xxhash64

from postlens.primitives.joins import measure_size, skew_safe_join
from postlens.primitives.ranking import get_first_per_group


def hash_text(text_column: str) -> Column:
    """Return the ``text_hash`` column, used to distinguish rows that share an id."""
    return xxhash64(coalesce(col(text_column), lit(""))).alias("text_hash")


def filter_retained_documents(
    documents: DataFrame,
    decisions: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the retained rows of ``documents``, preserving all columns regardless of name.

    ``decisions`` has ``doc_id``, ``text_hash`` and ``kept`` for each row. Id matching is null-safe.
    When several rows share an id and text and only one is retained, the remaining columns break
    the tie, so the result is deterministic.
    """
    aliases = [f"column_{index}" for index in range(len(documents.columns))]
    join_key = struct(
        col(id_column).cast("long").alias("doc_id"), hash_text(text_column)
    )
    keyed_df = documents.select("*", join_key).toDF(*aliases, "key")
    affected_keys = measure_size(
        decisions.groupBy(struct("doc_id", "text_hash").alias("key"))
        .agg(expr("bool_or(kept) AS one_stays"), expr("bool_and(kept) AS all_stay"))
        .filter("NOT all_stay")
    )
    unaffected_df = skew_safe_join(keyed_df, affected_keys, ["key"], "anti")
    duplicates_df = skew_safe_join(
        keyed_df, affected_keys.rows.filter("one_stays"), ["key"], "semi"
    )
    deduplicated_df = get_first_per_group(
        duplicates_df, ["key"], [to_json(struct(*aliases))]
    )
    return (
        unaffected_df.unionByName(deduplicated_df)
        .select(*aliases)
        .toDF(*documents.columns)
    )
