"""Read corpus tables and materialise intermediate tables on the cluster's shared storage."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

from postlens.session import get_shuffle_partitions
from postlens.sources.files import read_files
from postlens.sources.folders import new_run_folder
from postlens.sources.tables import repartition_small_file

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with enough partitions for expensive per-row processing."""
    path = posixpath.join(folder, f"{name}.parquet")
    return repartition_small_file(read_files(spark, path, SCHEMAS[name]), path)


def materialise_table(df: DataFrame, name: str) -> DataFrame:
    """Materialise ``df`` as compressed Parquet so the result survives executor loss."""
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path, compression="zstd")
    return read_files(df.sparkSession, path, df.schema)


def materialise_bucketed_table(df: DataFrame, key: str, name: str) -> DataFrame:
    """Materialise ``df`` bucketed by ``key``, so grouping by that key avoids a shuffle."""
    spark = df.sparkSession
    table_name = f"postlens_{uuid.uuid4().hex}"
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    writer = df.write.bucketBy(min(get_shuffle_partitions(spark), max_buckets), key)
    writer.saveAsTable(table_name, "parquet", path=new_run_folder(spark, name))
    bucketed_df = spark.table(table_name)
    # The resolved plan retains the file and bucket metadata, so the catalog entry can be dropped.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df
