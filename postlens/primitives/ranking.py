"""Ranks and running totals that never shuffle a whole group into a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, row_number

from postlens.functions.times import DAY, floor_timestamp
from postlens.primitives.joins import skew_safe_join
from postlens.primitives.reuse import materialise

Order = Sequence[Column | str]


def top_k(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    k: int,
    output_col: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows per group, or overall if ungrouped, with their 1-based rank.

    Each task limits its rows to ``k`` per group before the shuffle. Spark does this for
    ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, by default 1000.
    """
    if not group_cols:
        df = df.orderBy(*order_by).limit(k)
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(output_col, rank).filter(f"{output_col} <= {k}")


def get_first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order
) -> DataFrame:
    """Return the first row of each group."""
    return top_k(df, group_cols, order_by, 1, "_rank").drop("_rank")


def with_row_number(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, for groups of any size.

    Rows are range-partitioned and sorted. A row's number is its position within its group in its
    partition, plus the group's row count in all preceding partitions.
    """
    sorted_df = materialise(
        df.repartitionByRange(*group_cols, *order_by)
        .sortWithinPartitions(*group_cols, *order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS _part",
            "monotonically_increasing_id() AS _row",
        )
    )
    running_count = F.sum("_length").over(
        Window.partitionBy(*group_cols).orderBy("_part")
    )
    offsets = (
        sorted_df.groupBy(*group_cols, "_part")
        .agg(expr("count(*) AS _length"), expr("max(_row) AS _last"))
        .select(*group_cols, "_part", (running_count - col("_last")).alias("_shift"))
    )
    with_offsets = skew_safe_join(sorted_df, offsets, [*group_cols, "_part"])
    return with_offsets.select(*df.columns, expr("_row + _shift").alias(output_col))


def with_running_total(
    df: DataFrame, time_col: str, count_col: str, output_col: str
) -> DataFrame:
    """Add the sum of ``count_col`` up to and including each row, given one row per interval.

    Each day is summed separately, so the unpartitioned window sees only one row per day.
    """
    with_day = df.withColumn("_day", floor_timestamp(time_col, DAY))
    prior_totals = (
        with_day.groupBy("_day")
        .agg(F.sum(count_col).alias("_count"))
        .selectExpr("_day", "sum(_count) OVER (ORDER BY _day) - _count AS _carried")
    )
    intraday_total = F.sum(count_col).over(Window.partitionBy("_day").orderBy(time_col))
    return with_day.join(prior_totals.hint("merge"), "_day").select(
        *df.columns, (intraday_total + col("_carried")).alias(output_col)
    )
