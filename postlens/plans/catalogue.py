"""Look up reports and their SQL statements by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from postlens.plans import (
    hashtags,
    ingestion,
    learning,
    sentiment,
    spread,
    text,
    trends,
)

Report = Callable[[SparkSession, str], DataFrame]

_MODULES = (ingestion, text, trends, hashtags, sentiment, spread, learning)


def get_reports() -> dict[str, Report]:
    """Return all reports, keyed by function name."""
    return {
        name: value
        for module in _MODULES
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and inspect.getmodule(value) is module
        and name[0] != "_"
    }


def get_sql_statements() -> dict[str, str]:
    """Return the SQL statement of every report that has one, keyed by report name."""
    statements = {
        name: getattr(inspect.getmodule(report), f"{name.upper()}_SQL", None)
        for name, report in get_reports().items()
    }
    return {name: statement for name, statement in statements.items() if statement}
