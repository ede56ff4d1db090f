"""Train/holdout splitting and evaluation metric reporting."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from postlens.sources.folders import Folder

log = logging.getLogger(__name__)


def is_held_out() -> Column:
    """Return whether a post is in the 20% holdout set, which is scored but never trained on."""
    return expr("id % 5 = 0")


def report_success_rate(
    outcomes_df: DataFrame, metric: str, output_dir: str
) -> float | None:
    """Log the fraction of rows where ``success`` is true and write it to ``<metric>.json``."""
    n_posts, rate = outcomes_df.selectExpr("count(*)", "avg(int(success))").first()
    log.info("%s on %d held-out posts: %s", metric, n_posts, rate)
    Folder(outcomes_df.sparkSession, output_dir).write_record(
        f"{metric}.json", {"posts": n_posts, metric: rate}
    )
    return rate
