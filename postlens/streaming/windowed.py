"""Incrementally updated sliding-window reports that accept arbitrarily late data."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Callable
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from postlens.primitives.joins import skew_safe_join
from postlens.primitives.windows import SlidingWindow
from postlens.streaming.job import StreamJob
from postlens.streaming.tables import UpsertTable, PaneLog


class WindowedReport:
    """Maintains a table of per-window rows equal to ``report`` over all panes seen so far.

    Each batch stores its pane aggregates and recomputes only the affected windows. Unlike a
    streaming aggregation, this can rank within a window, holds no state per overlapping window,
    and needs no watermark to stay bounded. It works best with one batch per slide interval.
    """

    def __init__(
        self,
        window: SlidingWindow,
        pane_log: PaneLog,
        report: Callable[[DataFrame, SlidingWindow], DataFrame],
        table: UpsertTable,
        uses_previous_window: bool = False,
    ) -> None:
        """Set ``uses_previous_window`` if a window's rows also depend on the preceding window.

        ``report`` takes panes, possibly several rows per pane and key, and the windows to compute.
        Additional input may update or add rows in its result, but must not remove any.
        """
        self._window = window
        self._panes = pane_log
        self._report = report
        self._table = table
        self._knock_on = window.slide if uses_previous_window else 0

    def update(self, panes_df: DataFrame, batch_id: int) -> None:
        self._panes.append(panes_df, batch_id)
        if not self._table.has(batch_id):
            self._table.upsert(self._revise(batch_id), batch_id)

    def _revise(self, batch_id: int) -> DataFrame:
        """Recompute the rows of the windows affected by a batch's panes."""
        span = self._panes.span(batch_id)
        if span is None:
            return self._table.read(before=0)
        min_start = span[0] - self._window.length + 1
        max_start = span[1] + self._knock_on
        windows = self._window.starting(min_start - self._knock_on, max_start)
        panes_df = self._panes.between(windows.first, windows.last + windows.length - 1)
        if batch_id > 0 and span[1] - span[0] >= windows.length:
            return self._revise_scattered(
                self._panes.changes(batch_id), panes_df, windows
            )
        return self._report(panes_df, windows).filter(
            f"unix_seconds(window_start) >= {min_start}"
        )

    def _revise_scattered(
        self, changes_df: DataFrame, panes_df: DataFrame, windows: SlidingWindow
    ) -> DataFrame:
        """Recompute only near changed panes, so a late row does not rebuild all later windows."""
        block = f"floor(pane / {windows.length + self._knock_on})"
        blocks_df = changes_df.selectExpr(
            f"explode(sequence({block} - 1, {block} + 1)) AS _near"
        )
        keyed_panes_df = panes_df.selectExpr("*", f"{block} AS _near")
        nearby_df = skew_safe_join(
            keyed_panes_df, blocks_df.distinct(), ["_near"], "semi"
        ).drop("_near")
        affected_df = changes_df.selectExpr(
            f"explode(array(pane, pane + {self._knock_on})) AS pane"
        )
        starts_df = self._window.spread(affected_df.distinct()).distinct()
        return skew_safe_join(
            self._report(nearby_df, windows), starts_df, ["window_start"], "semi"
        )


class WindowJob(StreamJob):
    """Maintains one :class:`WindowedReport` in the ``panes`` and ``table`` directories."""

    pane_schema: str
    schema: str
    keys: tuple[str, ...]
    file_format = "parquet"
    looks_back = False

    def __init__(self, spark: SparkSession, output: str, window: SlidingWindow) -> None:
        super().__init__(spark, output)
        self.window = window
        self.table = UpsertTable(
            spark, self.path("table"), self.schema, self.keys, self.file_format
        )
        self.pane_log = PaneLog(spark, self.path("panes"), self.pane_schema)
        self._windows = WindowedReport(
            window, self.pane_log, self.report, self.table, self.looks_back
        )

    def fixed_settings(self) -> dict[str, object]:
        return asdict(self.window)

    @abstractmethod
    def panes(self, batch_df: DataFrame) -> DataFrame:
        """Aggregate a batch by pane."""

    @abstractmethod
    def report(self, panes_df: DataFrame, window: SlidingWindow) -> DataFrame:
        """Compute the rows of the given windows from the panes of any number of batches."""

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._windows.update(self.panes(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self.table.read()
