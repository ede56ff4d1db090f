"""Readers and writers for Parquet and JSON Lines files. Reads always use an explicit schema."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from postlens.sources.folders import Folder

# JSON writes keep microseconds, which Spark truncates by default. Reads fail on malformed lines.
_WRITE_OPTIONS = {
    "parquet": {},
    "json": {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"},
}
_READ_OPTIONS = {
    "parquet": {},
    "json": {"mode": "FAILFAST", "timeZone": "UTC"},
    "text": {"lineSep": "\n"},
}
FORMATS = tuple(_READ_OPTIONS)

# Write options for large JSON Lines output. Gzip is not splittable, so cap the records per file.
GZIP_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": "1000000"}


def read_files(
    spark: SparkSession,
    paths: str | list[str],
    schema: StructType | str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read files or directories into one DataFrame, which is empty if ``paths`` is empty."""
    if not paths:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.load(
        paths, file_format, schema, **_READ_OPTIONS[file_format], **options
    )


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream files from a directory and its subdirectories, or replay a single file."""
    options = {**_READ_OPTIONS[file_format], "recursiveFileLookup": "true"}
    if files_per_batch:
        options["maxFilesPerTrigger"] = str(files_per_batch)
    if Folder(spark, path).is_file():
        # The streaming file source accepts a directory or a glob, but not a plain file path.
        parent_dir, file_name = posixpath.split(path)
        path = posixpath.join(parent_dir, "{" + file_name + "}")
    if file_format == "text":
        return _stream_in_fixed_splits(spark, path, schema, options)
    return spark.readStream.load(path, file_format, schema, **options)


def _stream_in_fixed_splits(
    spark: SparkSession, path: str, schema: StructType | str, options: dict[str, str]
) -> DataFrame:
    """Follow text files, split only at multiples of ``spark.sql.files.maxPartitionBytes``.

    A streamed line's id comes from its split, which must not move with the number of cores or the
    batch's other files. The setting that ensures this is made in a session of the source's own.
    """
    source_session = spark.newSession()
    inherited_conf = source_session.conf.getAll
    for key, value in spark.conf.getAll.items() - inherited_conf.items():
        source_session.conf.set(key, value)
    split_size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    source_session.conf.set("spark.sql.files.openCostInBytes", split_size)
    view_name = f"postlens_{uuid.uuid4().hex}"
    lines = source_session.readStream.load(path, "text", schema, **options)
    lines.select("*", "_metadata").createGlobalTempView(view_name)
    stream = spark.table(
        f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
    )
    spark.catalog.dropGlobalTempView(view_name)
    return stream


def write_files(
    rows: DataFrame,
    path: str,
    file_format: str = "parquet",
    folders_by: Sequence[str] = (),
    **options: str,
) -> None:
    """Write rows, partitioned by ``folders_by``, to a path that must not already exist."""
    options = {**_WRITE_OPTIONS[file_format], **options}
    rows.write.save(path, file_format, partitionBy=list(folders_by), **options)


def write_and_read_back(
    rows: DataFrame,
    path: str,
    file_format: str = "parquet",
    folders_by: Sequence[str] = (),
    **options: str,
) -> DataFrame:
    """Write rows to a new path and return a DataFrame backed by the written files."""
    write_files(rows, path, file_format, folders_by, **options)
    return read_files(rows.sparkSession, path, rows.schema, file_format).select(
        rows.columns
    )
