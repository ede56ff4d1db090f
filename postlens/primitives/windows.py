"""Pane-based sliding window aggregation.

*Panes* are the non-overlapping intervals that make up every window. Rows are aggregated once per
pane and key, and only those aggregates are exploded into windows, so the cost of overlap depends on
the number of keys and not on the number of rows. A ``pane`` column holds epoch seconds.

To bound group sizes however long the history is, time is also bucketed into *blocks* of one
window's length and *chunks* (``_piece``) of a few slides. Where a method takes ``tasks``, it is the
number of shuffle partitions, which defaults to the session's.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    desc,
    expr,
    lead,
    sort_array,
    struct,
)

from postlens.primitives.joins import SizedDataFrame, skew_safe_join
from postlens.primitives.ranking import Order, top_k
from postlens.session import get_shuffle_partitions

_WINDOWS_PER_CHUNK = 10
_BLOCKS_PER_MERGE = 16
_START = "unix_seconds(window_start)"


def _floor(seconds_sql: str, step: int) -> str:
    return f"({seconds_sql} - pmod({seconds_sql}, {step}))"


@dataclass(frozen=True)
class SlidingWindow:
    """Epoch-aligned, end-exclusive windows of ``length`` seconds, one every ``slide`` seconds."""

    length: int
    slide: int

    def __post_init__(self) -> None:
        if not 0 < self.slide <= self.length:
            raise ValueError(f"a window needs 0 < slide <= length: {self}")

    @property
    def overlap(self) -> int:
        """The maximum number of windows that contain a given instant."""
        return math.ceil(self.length / self.slide)

    def starting(self, first: int, last: int) -> WindowRange:
        """Restrict to windows that start from epoch second ``first`` to ``last``, inclusive."""
        aligned_bounds = first + -first % self.slide, last - last % self.slide
        return WindowRange(self.length, self.slide, *aligned_bounds)

    def pane(self, time_col: str = "received_at") -> Column:
        """Return the ``pane`` that a timestamp column falls in."""
        pane_seconds = math.gcd(self.length, self.slide)
        return expr(f"{_floor(f'unix_seconds(`{time_col}`)', pane_seconds)} AS pane")

    def spread(self, panes: DataFrame) -> DataFrame:
        """Explode each row into its pane's windows, replacing ``pane`` with ``window_start``."""
        return self._per_window(panes, self._first_start, self._last_start).drop("pane")

    def merge(
        self, panes: DataFrame, keys: Sequence[str], *aggregates: Column
    ) -> DataFrame:
        """Merge per-pane aggregates into one row per ``window_start`` and key.

        A pane is shuffled to the one or two large blocks of windows it belongs to, and exploded
        into its windows only after the shuffle.
        """
        block_seconds = _BLOCKS_PER_MERGE * self._block
        first, last = self._first_start, self._last_start
        blocks_sql = (
            f"sequence({_floor(first, block_seconds)}, {last}, {block_seconds})"
        )
        partitioned = self._place(
            panes.selectExpr("*", f"explode({blocks_sql}) AS _block"), keys
        )
        exploded = self._per_window(
            partitioned,
            f"greatest({first}, _block)",
            f"least({last}, _block + {block_seconds - 1})",
        )
        return (
            exploded.groupBy("_block", "window_start", *keys)
            .agg(*aggregates)
            .drop("_block")
        )

    def runs(
        self,
        panes: DataFrame,
        keys: Sequence[str],
        count_cols: Sequence[str],
        tasks: int | None = None,
    ) -> DataFrame:
        """Return window sums of the integer ``count_cols``, as runs of windows with constant sums.

        A pane's counts are added at the first window that contains it and subtracted after the
        last, so a running sum gives every window's total from three rows per pane, regardless of
        overlap. The sum restarts at every block of windows, which bounds each sorted group.
        A run covers the window starts from ``run_start`` inclusive to ``run_end`` exclusive. Runs
        whose first count is zero are dropped.
        """
        block_seconds = self._block
        first = self._first_start
        end = f"({self._last_start} + {self.slide})"
        last_block_start = _floor(self._last_start, block_seconds)
        deltas = panes.selectExpr(
            *keys,
            *count_cols,
            f"""stack(3,
                {first}, 1,
                IF({first} < {last_block_start}, {last_block_start}, NULL), 1,
                IF(pmod({end}, {block_seconds}) > 0, {end}, NULL), -1
            ) AS (run_start, _sign)""",
        ).filter("run_start IS NOT NULL")
        with_block = deltas.selectExpr(
            "*", f"{_floor('run_start', block_seconds)} AS _block"
        )
        partitioned = self._place(with_block, keys, tasks)

        window_spec = Window.partitionBy(*keys, "_block").orderBy("run_start")
        running_frame = window_spec.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        run_end = coalesce(
            lead("run_start").over(window_spec), expr(f"_block + {block_seconds}")
        )
        return partitioned.select(
            *keys,
            *(
                expr(f"sum(_sign * {col})").over(running_frame).alias(col)
                for col in count_cols
            ),
            "run_start",
            run_end.alias("run_end"),
        ).filter(f"run_start < run_end AND {count_cols[0]} != 0")

    def totals(
        self, panes: DataFrame, keys: Sequence[str], count_cols: Sequence[str]
    ) -> DataFrame:
        """Sum the integer ``count_cols`` into one row per ``window_start`` and key."""
        return self._unroll(self.runs(panes, keys, count_cols))

    def top(self, runs: DataFrame, order_by: Order, k: int) -> DataFrame:
        """Return the exact top ``k`` keys of each window, with their ``rank``.

        Runs are split at fixed chunk boundaries. A key outranked by ``k`` others over an identical
        range cannot be in the top ``k`` of any window in it, so nearly all keys are pruned before
        runs are exploded into windows.
        """
        candidates = top_k(self._pieces(runs), ["run_start", "run_end"], order_by, k)
        return top_k(
            self._unroll(candidates.drop("rank", "_piece")),
            ["window_start"],
            order_by,
            k,
        )

    def most_frequent(
        self,
        panes: DataFrame,
        key: str,
        count_col: str,
        k: int,
        tasks: int | None = None,
    ) -> DataFrame:
        """Return each window's top ``k`` keys by summed ``count_col``, breaking ties by key."""
        ranked = self.top(
            self.runs(panes, [key], [count_col], tasks), [desc(count_col), key], k
        )
        return ranked.select("window_start", "rank", key, count_col)

    def breakdowns(
        self,
        panes: DataFrame,
        key: str,
        dimensions: Sequence[str],
        count_col: str,
        top_keys: SizedDataFrame | None = None,
        tasks: int | None = None,
    ) -> DataFrame:
        """Build a sorted ``breakdown`` array of ``dimensions`` and counts per window and ``key``.

        Runs are shuffled once per chunk and only then exploded into windows, so no group holds
        more than its own output row. If ``top_keys`` is given, only its windows and keys are
        returned, and its columns are added.
        """
        if top_keys:
            panes = self._won(
                self._in_block(panes), top_keys, key, "_block", self._blocks_of_window
            )
        chunks = self._pieces(self.runs(panes, [key, *dimensions], [count_col], tasks))
        if top_keys:
            chunks = self._won(
                chunks, top_keys, key, "_piece", _floor(_START, self._piece)
            )

        partitioned = chunks.repartition(
            tasks or get_shuffle_partitions(panes.sparkSession), key, "_piece"
        )
        # Presorting the runs once makes each window's array sort almost free.
        exploded = self._unroll(
            partitioned.sortWithinPartitions(key, "_piece", *dimensions)
        )
        nested = (
            exploded.groupBy("window_start", key, "_piece")
            .agg(
                sort_array(collect_list(struct(*dimensions, count_col))).alias(
                    "breakdown"
                )
            )
            .drop("_piece")
        )
        return (
            skew_safe_join(nested, top_keys, ["window_start", key])
            if top_keys
            else nested
        )

    def drill_down(self, df: DataFrame, top_keys: DataFrame, key: str) -> DataFrame:
        """Join each row to the ``top_keys`` rows for its key whose window contains its ``pane``.

        The join is on key and time block, so rows of other keys are never replicated.
        """
        keys_by_block = top_keys.selectExpr("*", f"{self._blocks_of_window} AS _block")
        joined = skew_safe_join(self._in_block(df), keys_by_block, [key, "_block"])
        in_window_sql = f"pane - {_START} BETWEEN 0 AND {self.length - 1}"
        return joined.filter(in_window_sql).drop("_block", "pane")

    @property
    def _block(self) -> int:
        return self.overlap * self.slide

    @property
    def _piece(self) -> int:
        return _WINDOWS_PER_CHUNK * self.slide

    @property
    def _first_start(self) -> str:
        return f"({_floor(f'(pane - {self.length})', self.slide)} + {self.slide})"

    @property
    def _last_start(self) -> str:
        return _floor("pane", self.slide)

    @property
    def _blocks_of_window(self) -> str:
        """SQL that generates a row for each of the one or two blocks that a window overlaps."""
        first = _floor(_START, self._block)
        last = f"{_START} + {self.length - 1}"
        return f"explode(sequence({first}, {last}, {self._block}))"

    def _in_block(self, df: DataFrame) -> DataFrame:
        return df.selectExpr("*", f"{_floor('pane', self._block)} AS _block")

    @staticmethod
    def _won(
        df: DataFrame,
        top_keys: SizedDataFrame,
        key: str,
        bucket_col: str,
        bucket_sql: str,
    ) -> DataFrame:
        """Semi-join ``df`` to ``top_keys`` on key and the time bucket derived by ``bucket_sql``."""
        key_buckets = SizedDataFrame(
            top_keys.rows.selectExpr(key, f"{bucket_sql} AS {bucket_col}"),
            top_keys.small,
        )
        return skew_safe_join(df, key_buckets, [key, bucket_col], "semi")

    def _pieces(self, runs: DataFrame) -> DataFrame:
        """Split runs at chunk boundaries, adding each chunk's start as ``_piece``."""
        chunks_sql = (
            f"sequence({_floor('run_start', self._piece)}, run_end - 1, {self._piece})"
        )
        return runs.selectExpr("*", f"explode({chunks_sql}) AS _piece").selectExpr(
            "* EXCEPT (run_start, run_end)",
            "greatest(run_start, _piece) AS run_start",
            f"least(run_end, _piece + {self._piece}) AS run_end",
        )

    def _per_window(self, df: DataFrame, first: str, last: str) -> DataFrame:
        starts_sql = f"explode(sequence({first}, {last}, {self.slide})) AS _start"
        return df.selectExpr(starts_sql, "*").selectExpr(
            "timestamp_seconds(_start) AS window_start", "* EXCEPT (_start)"
        )

    def _unroll(self, runs: DataFrame) -> DataFrame:
        return self._per_window(runs, "run_start", "run_end - 1").drop(
            "run_start", "run_end"
        )

    @staticmethod
    def _place(
        df: DataFrame, keys: Sequence[str], tasks: int | None = None
    ) -> DataFrame:
        """Repartition by key and block without coalescing, as a small input fans out later."""
        return df.repartition(
            tasks or get_shuffle_partitions(df.sparkSession), *keys, "_block"
        )


@dataclass(frozen=True)
class WindowRange(SlidingWindow):
    """Windows that start from ``first`` to ``last``. Every input pane must fall in one of them."""

    first: int
    last: int

    @property
    def _first_start(self) -> str:
        return f"greatest({super()._first_start}, {self.first})"

    @property
    def _last_start(self) -> str:
        return f"least({super()._last_start}, {self.last})"
