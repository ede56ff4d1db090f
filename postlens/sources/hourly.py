"""Parquet tables partitioned by UTC hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.sources.files import read_files
from postlens.sources.folders import Folder


def hour_partition_sql(epoch_seconds: int | str) -> str:
    """Return a SQL expression for the UTC hour partition value, such as ``2024-03-09_22``."""
    utc_time_sql = f"timestampadd(SECOND, {epoch_seconds}, TIMESTAMP_NTZ'1970-01-01')"
    return f"date_format({utc_time_sql}, 'yyyy-MM-dd_HH')"


class HourlyTable:
    """A table partitioned by the UTC hour of ``time_col``, such as ``hour=2024-03-09_22``."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, time_col: str
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = f"{schema}, hour string"
        self._time = time_col

    def exists(self) -> bool:
        return Folder(self._spark, self._path).exists()

    def read(self) -> DataFrame:
        return read_files(self._spark, self._path, self._schema).drop("hour")

    def read_hours(self, start: int, end: int) -> DataFrame:
        """Read the full hours covering an inclusive epoch-second range, using partition pruning."""
        df = read_files(self._spark, self._path, self._schema)
        return df.filter(
            f"hour BETWEEN {hour_partition_sql(start)} AND {hour_partition_sql(end)}"
        ).drop("hour")

    def append(self, df: DataFrame) -> None:
        self._write(df, "append")

    def replace_hours(self, df: DataFrame) -> None:
        """Overwrite only the hour partitions present in ``df``."""
        self._write(df, "overwrite")

    def _write(self, df: DataFrame, mode: str) -> None:
        hour_sql = hour_partition_sql(f"unix_seconds({self._time})")
        # Rebalance so that a small hour is written as one file and a skewed hour uses many tasks.
        rebalanced = df.selectExpr("*", f"{hour_sql} AS hour").hint("rebalance", "hour")
        writer = rebalanced.write.mode(mode).option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("hour").parquet(self._path)
