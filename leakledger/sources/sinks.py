"""Sinks: the columnar raw store, the capture metadata log and the notice store.

All writers append or replace whole partitions; none updates files in place.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARQUET_STORE_SCHEMA = T.StructType([
    T.StructField("sha256", T.StringType()),
    T.StructField("length", T.LongType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("body", T.BinaryType()),
    T.StructField("date", T.StringType()),
    T.StructField("web_type", T.StringType()),
    T.StructField("sitename", T.StringType()),
])

STORE_KEYS = ["date", "web_type", "sitename"]


def clustered_for_write(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows grouped by the output partition keys, with hot keys split over tasks.

    The rebalance hint shuffles by the keys, so each task writes few files per output
    partition; adaptive execution then splits a key holding far more rows than the
    advisory partition size over several tasks and merges small ones, so one busy day
    and site is not written by a single task.
    """
    return df.hint("rebalance", *keys)


def write_raw_store(captures: DataFrame, target: str, mode: str = "append") -> None:
    """Bodies unchanged, partitioned by day, category and site."""
    (clustered_for_write(captures, STORE_KEYS)
     .write.mode(mode).partitionBy(*STORE_KEYS).parquet(target))


def append_capture_meta(meta: DataFrame, target: str, stored_at: str) -> None:
    """Capture metadata with one store time for the write, appended to the log."""
    meta.withColumn("timestamp_store", F.lit(stored_at)).write.mode("append").parquet(target)


def append_notices(notices: DataFrame, target: str, stored_at: str,
                   fmt: str = "parquet", options: dict | None = None,
                   partition_by: tuple[str, ...] = ()) -> None:
    """Notices plus one timestamp_store for the batch, appended; a re-run repeats rows.

    fmt and options go to the DataFrame writer, so a document-store connector on the
    classpath can be the target as well.
    """
    out = notices.withColumn("timestamp_store", F.lit(stored_at))
    out.write.format(fmt).options(**(options or {})).mode("append") \
        .partitionBy(*partition_by).save(target)


def replace_partitions(df: DataFrame, target: str, keys: list[str]) -> None:
    """Overwrite only the partitions present in df; others stay as they are."""
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        clustered_for_write(df, keys).write.mode("overwrite").partitionBy(*keys).parquet(target)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def folder_names(spark, path: str) -> list[str]:
    """Names of what lies in a folder; none if there is no such folder."""
    fs, hpath, _ = _fs_and_path(spark, path)
    return [f.getPath().getName() for f in fs.listStatus(hpath)] if fs.exists(hpath) else []


def partition_values(spark, target: str, key: str) -> set[str]:
    """Values of the partition column that a stored table has folders for."""
    unescape = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName
    return {unescape(name.partition("=")[2]) for name in folder_names(spark, target)
            if name.startswith(f"{key}=")}


def empty_partition(df: DataFrame, target: str, key: str, value: str) -> None:
    """Overwrite one partition of a stored table with no rows of df's columns."""
    folder = df.sparkSession._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils \
        .getPartitionPathString(key, value)
    df.drop(key).limit(0).write.mode("overwrite").parquet(f"{target.rstrip('/')}/{folder}")


def _fs_and_path(spark, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def replace_text(spark, path: str, text: str) -> None:
    """Put a small text file in place of another in one step, so no reader finds none."""
    folder, name = path.rsplit("/", 1)
    fs, pointer, jvm = _fs_and_path(spark, path)
    staged = jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}.{uuid.uuid4().hex}")
    out = fs.create(staged, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    overwrite = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    overwrite[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    qualified = [fs.makeQualified(p) for p in (staged, pointer)]
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        qualified[0].toUri(), spark._jsc.hadoopConfiguration()).rename(*qualified, overwrite)


def read_text(spark, path: str) -> str | None:
    """A small text file's first line, or None if there is no such file."""
    fs, pointer, jvm = _fs_and_path(spark, path)
    if not fs.exists(pointer):
        return None
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(pointer), "UTF-8"))
    line = reader.readLine()
    reader.close()
    return line


def write_snapshot(df: DataFrame, table_root: str) -> str:
    """Write df as a new snapshot folder and switch the table's pointer to it.

    Readers resolve the pointer (read_snapshot) and so see the old or the new rows,
    never a mix. The pointer is replaced by writing a new file and renaming it over the
    old one. Returns the snapshot path.
    """
    root = table_root.rstrip("/")
    snapshot = f"{root}/snapshot-{uuid.uuid4().hex}"
    df.write.mode("error").parquet(snapshot)
    replace_text(df.sparkSession, f"{root}/_CURRENT", os.path.basename(snapshot))
    return snapshot


def current_snapshot(spark, table_root: str) -> str | None:
    root = table_root.rstrip("/")
    name = read_text(spark, f"{root}/_CURRENT")
    return name and f"{root}/{name}"


def read_snapshot(spark, table_root: str, schema=None) -> DataFrame | None:
    path = current_snapshot(spark, table_root)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)
