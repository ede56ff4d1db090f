"""Epoch-based time arithmetic, so that results do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    pmod,
    timestamp_millis,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

MINUTE = 60
QUARTER_HOUR = 900
HOUR = 3600
DAY = 86400


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round an integer down to the nearest multiple of ``step``."""
    return value - pmod(value, step)


def floor_timestamp(timestamp: Column | str, interval_seconds: int) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned interval."""
    return timestamp_seconds(
        floor_to_multiple(unix_seconds(timestamp), interval_seconds)
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1e6


def parse_epoch_millis(millis_str: Column) -> Column:
    """Parse 1 to 13 ASCII digits as an epoch-millisecond timestamp; return null otherwise."""
    return timestamp_millis(
        when(millis_str.rlike(r"\A\d{1,13}\z"), millis_str.try_cast("bigint"))
    )
