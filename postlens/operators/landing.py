"""Ingestion of raw feed lines into a typed landing table, with row count reconciliation."""

from __future__ import annotations

import logging
import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from postlens.operators import feed
from postlens.primitives.reuse import cached
from postlens.sources.hourly import HourlyTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LandingReport:
    """Input line counts: total, landed as posts, quarantined as malformed, and skipped."""

    lines: int
    landed: int
    quarantined: int
    skipped: int


class LandingZone:
    """The ``posts`` and ``quarantine`` tables under one directory, partitioned by arrival hour."""

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self.posts = HourlyTable(
            spark,
            posixpath.join(base_path, "posts"),
            feed.TYPED_POSTS_SCHEMA,
            "arrival_hour",
        )
        self.quarantine = HourlyTable(
            spark,
            posixpath.join(base_path, "quarantine"),
            feed.MALFORMED_LINES_SCHEMA,
            "received_at",
        )

    def land(self, lines: DataFrame) -> LandingReport:
        """Append lines that are not already stored, then reconcile row counts with the input.

        Reruns are idempotent, and an hour may be loaded across several calls.
        """
        with cached(feed.parse_lines(lines)) as parsed_df:
            total, skipped, *time_range = parsed_df.selectExpr(
                "count(*)",
                "count_if(kind NOT IN ('post', 'malformed'))",
                "ifnull(min(unix_seconds(received_at)), 0)",
                "ifnull(max(unix_seconds(received_at)), 0)",
            ).first()
            landed_df = _append_new_rows(
                self.posts, feed.extract_typed_posts(parsed_df), time_range
            )
            quarantined_df = _append_new_rows(
                self.quarantine, feed.get_malformed_lines(parsed_df), time_range
            )
            landed, quarantined = (
                landed_df.selectExpr("line_id", "true AS landed")
                .union(quarantined_df.selectExpr("line_id", "false"))
                .join(lines, "line_id", "semi")
                .selectExpr("count_if(landed)", "count_if(NOT landed)")
                .first()
            )
        report = LandingReport(total, landed, quarantined, skipped)
        if landed + quarantined + skipped != total:
            raise RuntimeError(f"the stored lines do not add up to the input: {report}")
        log.info("%s", report)
        return report


def _append_new_rows(
    table: HourlyTable, df: DataFrame, time_range: list[int]
) -> DataFrame:
    """Append rows with a new ``line_id``, then read back the partitions covering ``time_range``."""
    if table.exists():
        df = df.join(table.read_hours(*time_range), "line_id", "anti")
    table.append(df)
    return table.read_hours(*time_range)
