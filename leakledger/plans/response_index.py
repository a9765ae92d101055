"""An index of the stored responses without their bodies, for reports that need none."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leakledger.plans.common import load, row_fingerprint
from leakledger.schemas import RESPONSES
from leakledger.session import checkpoint_root
from leakledger.sources.parts import PART, read_parts, replace_parts

#: Parts of an index; files are dealt out to them by a hash of their path.
BUCKETS = 64

#: Where a row comes from, the hash of all its columns, the columns themselves but for body and
#: request headers, and what reports ask of a body.
INDEXED = T.StructType(
    [T.StructField("file", T.StringType()), T.StructField("version", T.StringType()),
     T.StructField("row_hash", T.StringType())]
    + [f for f in RESPONSES if f.name not in ("body", "request_headers")]
    + [T.StructField("body_length", T.LongType()), T.StructField("body_hash", T.StringType())])


def response_index(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """The index of the folder's responses, after adding what is new.

    Bodies are read and hashed once, when their file is first seen; a file is known by its
    path, size and time. Files that are gone leave the index. By default it lies in the
    checkpoint folder under a name made from the folder's, so all reports share it.
    """
    responses = load(spark, folder, "responses")
    if store is None:
        name = hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:16]
        store = f"{checkpoint_root(spark)}/response-index-{name}"
    meta = F.col("_metadata")
    source = [meta["file_path"].alias("file"),
              F.concat_ws(" ", meta["file_size"], F.unix_micros(meta["file_modification_time"])).alias("version")]
    bucket = F.pmod(F.xxhash64("file"), F.lit(BUCKETS)).cast("string")
    stored = read_parts(spark, store, INDEXED)
    # one row for each file
    files = responses.select(*source).distinct().withColumn("now", F.lit(1)) \
        .join(stored.select("file", "version").distinct().withColumn("known", F.lit(1)),
              ["file", "version"], "full_outer").where("now is null or known is null")
    touched = [r[0] for r in files.select(bucket).distinct().collect()]
    if touched:
        new = files.where("known is null").select("file", "version")
        rows = responses.select("*", *source).join(new, ["file", "version"], "left_semi")
        rows = rows.select("*", row_fingerprint(rows).alias("row_hash"), F.length("body").cast("long").alias("body_length"),
                           F.sha2("body", 256).alias("body_hash")).select(*INDEXED.names)
        kept = read_parts(spark, store, INDEXED, touched).join(
            files.select("file", "version"), ["file", "version"], "left_anti").select(*INDEXED.names)
        replace_parts(rows.unionByName(kept).withColumn(PART, bucket), store, touched)
    return read_parts(spark, store, INDEXED)


def distinct_responses(spark: SparkSession, folder: str, *columns: str | Column,
                       where: Column | None = None, keep_key: bool = False) -> DataFrame:
    """Columns of the response index, with exact repeated responses counted once.

    The condition comes first, so rows that fail it are not shuffled; repeats agree in every
    column, so the result is the same. A response is known by the hash of all its columns
    (row_hash, kept with keep_key).
    """
    rows = response_index(spark, folder)
    if where is not None:
        rows = rows.where(where)
    out = rows.select("row_hash", *columns).dropDuplicates(["row_hash"])
    return out if keep_key else out.drop("row_hash")
