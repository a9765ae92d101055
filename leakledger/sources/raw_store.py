"""The raw page store: one file per capture under data/raw/<day>/<category>/<site>/.

The store reaches the jobs as a file listing with contents (path, modification_time,
length, content) - the shape of Spark's binaryFile source - either read from the file
tree itself or from a table that holds the same listing. Slices of one day, category and
site are expressed as path-prefix filters, which Parquet and binaryFile prune on.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakledger.functions.ids import (CAPTURE_PATH, file_name, is_capture_path,
                                      path_part)
from leakledger.functions.text import utf8_text

STORE_PREFIX = "data/raw"
#: Bytes of files that a task passes on together.
READ_AT_ONCE = 8 << 20


def slice_prefix(date: str | None = None, web_type: str | None = None,
                 sitename: str | None = None) -> str | None:
    """The longest path prefix fixed by the given slice keys, for pruning."""
    parts = [STORE_PREFIX]
    for key in (date, web_type, sitename):
        if key is None:
            break
        parts.append(key)
    return "/".join(parts) + "/" if len(parts) > 1 else None


def capture_files(raw_files: DataFrame, date: str | None = None,
                  web_type: str | None = None, sitename: str | None = None) -> DataFrame:
    """Capture files of the listing with their id and path keys.

    Other files (temporary names, wrong depth) are left out. Optional exact filters on
    day, category and site keep only that slice; the path-prefix filter they imply is
    pushed to the scan.
    """
    df = raw_files
    prefix = slice_prefix(date, web_type, sitename)
    if prefix is not None:
        df = df.where(F.col("path").startswith(prefix))
    df = df.where(is_capture_path(F.col("path"))).select(
        "*",
        path_part(F.col("path"), 4).alias("sha256"),
        path_part(F.col("path"), 1).alias("date"),
        path_part(F.col("path"), 2).alias("web_type"),
        path_part(F.col("path"), 3).alias("sitename"),
    )
    for key, value in (("date", date), ("web_type", web_type), ("sitename", sitename)):
        if value is not None:
            df = df.where(F.col(key) == value)
    return df


def scan_raw_pages(raw_files: DataFrame, date: str | None = None,
                   web_type: str | None = None, sitename: str | None = None) -> DataFrame:
    """One row of decoded text per capture file: sha256, date, web_type, sitename, value."""
    return capture_files(raw_files, date, web_type, sitename).select(
        "sha256", "date", "web_type", "sitename",
        utf8_text(F.col("content")).alias("value"))


def _site_folders(root: str, keys: tuple[str | None, ...]) -> list[str]:
    """Folders of the chosen days, categories and sites below root, from data/raw on."""
    store, base = fs.FileSystem.from_uri(root)
    found = [STORE_PREFIX]
    for key in keys:
        found = [f"{folder}/{entry.base_name}" for folder in found
                 for entry in store.get_file_info(fs.FileSelector(f"{base}/{folder}", allow_not_found=True))
                 if entry.type == fs.FileType.Directory and key in (None, entry.base_name)]
    return found


def read_store_tree(spark: SparkSession, root: str, date: str | None = None,
                    web_type: str | None = None,
                    sitename: str | None = None) -> DataFrame | None:
    """Read an on-disk one-file-per-capture store as a listing with relative paths.

    `root` is the folder that holds `data/raw`, as an absolute path or a URI that Arrow's file
    systems know (local, HDFS, S3, GCS), the same on every machine. Only the folders of the
    requested slice are listed. Spark's driver sees their names; tasks list the files in them
    and deal these out by path, so that a busy site's files are read by many tasks. Zero-byte
    files are kept. None if the slice has no folder.
    """
    root = root.rstrip("/")
    folders = _site_folders(root, (date, web_type, sitename))
    if not folders:
        return None

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(root)
        for batch in batches:
            for folder in batch.column(0).to_pylist():
                for part in store.get_file_info(fs.FileSelector(f"{base}/{folder}")):
                    if part.type == fs.FileType.Directory:
                        found = [x for x in store.get_file_info(fs.FileSelector(part.path))
                                 if x.type == fs.FileType.File]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([f"{folder}/{part.base_name}/{x.base_name}" for x in found], pa.string()),
                             pa.array([x.mtime for x in found], pa.timestamp("us", "UTC"))],
                            names=["path", "modification_time"])

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(root)
        for batch in batches:
            start, size, read = 0, 0, []
            for at, path in enumerate(batch.column(0).to_pylist(), 1):
                with store.open_input_stream(f"{base}/{path}") as file:
                    read.append(file.read())
                size += len(read[-1])
                if size >= READ_AT_ONCE or at == len(batch):
                    yield pa.RecordBatch.from_arrays(
                        [*batch.slice(start, len(read)).columns, pa.array(map(len, read), pa.int64()),
                         pa.array(read, pa.binary())],
                        names=["path", "modification_time", "length", "content"])
                    start, size, read = at, 0, []

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    listed = spark.createDataFrame([(f,) for f in folders], "folder string").repartition(tasks, "folder") \
        .mapInArrow(files, "path string, modification_time timestamp")
    return listed.repartition(tasks, "path").mapInArrow(
        contents, "path string, modification_time timestamp, length long, content binary")


def read_parquet_store(spark: SparkSession, path: str, date: str | None = None,
                       web_type: str | None = None, sitename: str | None = None) -> DataFrame:
    """Read the columnar store written by raw_store_to_parquet, pruning partitions."""
    from leakledger.sources.sinks import PARQUET_STORE_SCHEMA
    df = spark.read.schema(PARQUET_STORE_SCHEMA).parquet(path)
    for key, value in (("date", date), ("web_type", web_type), ("sitename", sitename)):
        if value is not None:
            df = df.where(F.col(key) == value)
    return df


__all__ = ["CAPTURE_PATH", "capture_files", "file_name", "read_parquet_store",
           "read_store_tree", "scan_raw_pages", "slice_prefix"]
