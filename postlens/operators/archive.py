"""Archive of full posts: ingested as small JSON files, then compacted into hourly partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, expr, unix_seconds
from pyspark.sql.types import StructType

from postlens.functions.times import HOUR, floor_timestamp
from postlens.primitives.joins import SizedDataFrame, measure_size, skew_safe_join
from postlens.primitives.reuse import cached
from postlens.schemas import POSTS
from postlens.session import ROWS_PER_SLICE, overridden, get_shuffle_partitions
from postlens.sources.files import read_files, write_files
from postlens.sources.folders import Folder
from postlens.sources.hourly import hour_partition_sql
from postlens.sources.swapped import PartitionSwapTable

ARCHIVE_SECONDS = 10
FILE_BYTES = 256 * 2**20

_COLUMNS_JSON = "to_json(struct(* EXCEPT (batch, hour)), map('timeZone', 'UTC'))"
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class Archive:
    """A post archive stored under a single root directory.

    Recent posts are stored as JSON lines in ``posts/batch=<id>/interval=<epoch second>/``.
    Compacted posts are stored as Parquet in ``compacted/hour=<UTC hour>/`` with a ``batch`` column.

    Until a batch's JSON directory is retired, it takes precedence over that batch's compacted
    rows. Compaction can therefore be interrupted at any point without data loss or duplicates.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        root = Folder(spark, path)
        self._recent = Folder(spark, root.child("posts"))
        self._hours = PartitionSwapTable(
            spark, root.child("compacted"), f"{POSTS}, batch long", "hour"
        )

    def add(
        self,
        posts: DataFrame,
        batch_id: int,
        seconds: int = ARCHIVE_SECONDS,
        files: int = 1,
    ) -> None:
        """Write a batch idempotently, with ``files`` files per interval (more if very large)."""
        batch_dir = f"batch={batch_id}"
        if self._recent.has(batch_dir):
            return
        interval = unix_seconds(floor_timestamp("received_at", seconds)).alias(
            "interval"
        )
        interval_df = posts.select(*StructType.fromDDL(POSTS).names, interval)
        file_count_sql = f"greatest({files}, ceil(count(*) / {ROWS_PER_SLICE.of(self._spark)})) AS files"
        file_counts = measure_size(
            interval_df.groupBy("interval").agg(expr(file_count_sql))
        )
        staging_path = self._recent.draft()
        write_files(
            _in_files(interval_df, "interval", file_counts),
            staging_path,
            "json",
            ["interval"],
        )
        self._recent.publish(staging_path, batch_dir)

    def read(self) -> DataFrame:
        """Return all archived posts, one row per delivery."""
        self._hours.finish()
        batches = self._uncompacted()
        return _overwrite_batches(
            self._hours.read(), self._load(batches), batches
        ).drop("batch", "hour")

    def compact(self, file_bytes: int = FILE_BYTES) -> None:
        """Compact all JSON files into hourly partitions, with one file per ``file_bytes`` of JSON.

        Unaffected partitions are not rewritten. Nothing is replaced until each rewritten partition
        has been read back and validated against the source row count and checksum.
        """
        self._hours.finish()
        batches = self._uncompacted()
        if not batches:
            return
        with cached(self._load(batches)) as recent_df:
            affected_hours = [
                row.hour for row in recent_df.select("hour").distinct().collect()
            ]
            merged_df = _overwrite_batches(
                self._hours.read_parts(affected_hours), recent_df, batches
            )
            expected = measure_size(_compute_hourly_checksums(merged_df))

            def validate_checksums(written_df: DataFrame) -> None:
                if mismatch := expected.rows.subtract(
                    _compute_hourly_checksums(written_df)
                ).first():
                    raise RuntimeError(
                        f"hour {mismatch.hour} differs from its sources once written"
                    )

            file_counts = expected.rows.selectExpr(
                "hour", f"ceil(bytes / {file_bytes}) AS files"
            )
            repartitioned_df = _in_files(
                merged_df, "hour", SizedDataFrame(file_counts, expected.small)
            )
            self._hours.replace_parts(repartitioned_df, validate_checksums)
        for batch_id in batches:
            self._recent.retire(f"batch={batch_id}")

    def _uncompacted(self) -> list[int]:
        return [
            int(name.removeprefix("batch=")) for name in self._recent.visible_names()
        ]

    def _load(self, batches: list[int]) -> DataFrame:
        paths = [self._recent.child(f"batch={batch_id}") for batch_id in batches]
        with overridden(
            self._spark, {_LISTING_TASKS: self._spark.sparkContext.defaultParallelism}
        ):
            df = read_files(
                self._spark, paths, POSTS, "json", recursiveFileLookup="true"
            )
        return df.selectExpr(
            "*",
            "bigint(regexp_extract(input_file_name(), '.*/batch=([0-9]+)/')) AS batch",
            f"{hour_partition_sql('unix_seconds(received_at)')} AS hour",
        )


def summarise_by_hour(posts: DataFrame, seconds: int = ARCHIVE_SECONDS) -> DataFrame:
    """Compute hourly summary statistics for archived posts."""
    return posts.groupBy(floor_timestamp("received_at", HOUR).alias("hour_start")).agg(
        expr("count(*) AS deliveries"),
        expr("count(DISTINCT id) AS posts"),
        count_distinct(floor_timestamp("received_at", seconds)).alias("intervals"),
        expr("count(retweeted_status) AS retweets"),
        expr("ifnull(sum(octet_length(text)), 0) AS text_bytes"),
        expr("min(received_at) AS first_at"),
        expr("max(received_at) AS last_at"),
    )


def _overwrite_batches(
    compacted_df: DataFrame, recent_df: DataFrame, batches: list[int]
) -> DataFrame:
    return compacted_df.filter(~col("batch").isin(batches)).unionByName(recent_df)


def _compute_hourly_checksums(rows: DataFrame) -> DataFrame:
    serialised_df = rows.selectExpr(
        "hour", f"{_COLUMNS_JSON} AS json", "received_at", "batch"
    )
    return serialised_df.groupBy("hour").agg(
        expr("count(*) AS posts"),
        expr("sum(octet_length(json)) AS bytes"),
        expr(
            "sum(CAST(xxhash64(json, received_at, batch) AS decimal(28))) AS checksum"
        ),
    )


def _in_files(
    rows: DataFrame, partition_col: str, file_counts: SizedDataFrame
) -> DataFrame:
    """Repartition so each output partition spans ``files`` tasks, as given by ``file_counts``."""
    max_files = file_counts.rows.selectExpr("ifnull(max(files), 1)").first()[0]
    num_tasks = max(max_files, get_shuffle_partitions(rows.sparkSession))
    # Salt with the Spark partition id so that large numbers of identical posts are also split.
    file_index_sql = "pmod(hash(id, received_at, spark_partition_id()), files)"
    task_sql = f"int(pmod(bigint(hash(`{partition_col}`)) + {file_index_sql}, {num_tasks})) AS task"
    assigned_df = skew_safe_join(rows, file_counts, [partition_col], "left").selectExpr(
        "*", task_sql
    )
    return assigned_df.repartitionById(num_tasks, "task").select(rows.columns)
