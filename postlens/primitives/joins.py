"""An equi-join that handles heavily skewed join keys on the large side."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from postlens.primitives.reuse import materialise
from postlens.session import BROADCAST_BYTES, ROWS_PER_SLICE

# Any key beyond this many hottest keys holds under 1/10,000 of the rows and needs no salting.
_MAX_SALTED_KEYS = 10_000
_ROW_OVERHEAD_BYTES = 16


@dataclass(frozen=True)
class SizedDataFrame:
    """A DataFrame and whether its measured size is small enough to broadcast."""

    rows: DataFrame
    small: bool

    def named(self, *columns: str) -> SizedDataFrame:
        """Return the same data with renamed columns, for reuse in another join."""
        return SizedDataFrame(self.rows.toDF(*columns), self.small)


def _field_size_sql(field: StructField) -> str:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return f"8 + ifnull(octet_length(`{field.name}`), 0)"
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        return f"8 + 2 * ifnull(octet_length(to_json(`{field.name}`)), 0)"
    return "8"


def measure_size(df: DataFrame) -> SizedDataFrame:
    """Materialise ``df`` and compare its estimated size with ``spark.postlens.broadcastBytes``."""
    df = materialise(df)
    row_size_sql = " + ".join(
        [str(_ROW_OVERHEAD_BYTES), *map(_field_size_sql, df.schema)]
    )
    size_bytes = df.selectExpr(f"ifnull(sum({row_size_sql}), 0)").first()[0]
    return SizedDataFrame(df, size_bytes <= BROADCAST_BYTES.of(df.sparkSession))


def skew_safe_join(
    df: DataFrame,
    lookup: DataFrame | SizedDataFrame,
    join_keys: list[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to ``lookup``, which has few rows per key.

    ``lookup`` is broadcast if it is small enough. Otherwise both sides are shuffled, with hot
    keys salted. ``how`` is ``inner``, ``left``, ``semi`` or ``anti``.
    """
    if not isinstance(lookup, SizedDataFrame):
        lookup = measure_size(lookup)
    if lookup.small:
        return df.join(broadcast(lookup.rows), join_keys, how)
    return _salted_join(df, lookup.rows, join_keys, how)


def _salted_join(
    df: DataFrame, lookup: DataFrame, join_keys: list[str], how: str
) -> DataFrame:
    """Run a shuffle join that salts hot keys and replicates their lookup rows per salt value."""
    rows_per_slice = ROWS_PER_SLICE.of(df.sparkSession)
    hot_keys = materialise(
        df.groupBy(join_keys)
        .agg(expr(f"int(ceil(count(*) / {rows_per_slice})) AS _slices"))
        .filter("_slices > 1")
        .orderBy(desc("_slices"), *join_keys)
        .limit(_MAX_SALTED_KEYS)
    )

    def add_salt(side: DataFrame, salt_sql: str) -> DataFrame:
        with_counts = side.join(broadcast(hot_keys), join_keys, "left").fillna(
            {"_slices": 1}
        )
        return with_counts.withColumn("_slice", expr(salt_sql)).drop("_slices")

    # Hashing the columns spreads a partition's rows; the partition ID spreads identical rows.
    hashable_cols = [
        f"`{name}`" for name, dtype in df.dtypes if not re.search("map<|variant", dtype)
    ]
    left = add_salt(
        df, f"pmod(hash(spark_partition_id(), {', '.join(hashable_cols)}), _slices)"
    )
    right = add_salt(lookup, "explode(sequence(0, _slices - 1))")
    return left.join(right.hint("merge"), [*join_keys, "_slice"], how).drop("_slice")
