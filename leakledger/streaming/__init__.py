"""Structured Streaming jobs over arriving responses.

Every query has its own checkpoint folder and its own sink folder, and no batch job
writes into a stream's folders. Exact redeliveries of a response are dropped by a
streaming dropDuplicates on a fingerprint of the whole row. Sinks are either Spark's
file sink (exactly once through its commit log) or a foreachBatch writer that writes
batch N to its own partition in overwrite mode, so replaying a batch after a restart
rewrites the same files.

The *_job functions run a query over what is available in a table folder and return
the resulting table, which is how the jobs are exercised on stored data.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from leakledger.operators.captures import CAPTURE_COLUMNS, build_captures, is_capture
from leakledger.operators.notices import notices_by_profile
from leakledger.plans.captures import captures_batch_ingest
from leakledger.plans.common import load, row_fingerprint
from leakledger.functions.ids import parse_iso_time, raw_path, visit_timestamp_text
from leakledger.functions.text import utf8_text
from leakledger.schemas import NOTICE_COLUMNS, NOTICES, RESPONSES
from leakledger.session import drop_scratch, make_folder, scratch_dir, scratch_table, use_utc
from leakledger.sources.tables import stream_path
from leakledger.sources.parts import (PART, read_parts, replace_parts, table_notes,
                                      unused_writes)

STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _prepare(spark: SparkSession) -> None:
    """UTC times; deduplication state on disk (RocksDB) unless the cluster chose already."""
    use_utc(spark)
    current = spark.conf.get(STATE_STORE_KEY, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_STORE_KEY, ROCKSDB_PROVIDER)


def responses_stream(spark: SparkSession, source: str, file_glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Responses arriving as Parquet files in a folder, read in arrival order."""
    _prepare(spark)
    reader = spark.readStream.schema(RESPONSES)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def stored_responses(spark: SparkSession, folder: str) -> str:
    """Where a stream finds the folder's responses; a missing table is an error."""
    load(spark, folder, "responses")
    return stream_path(folder, "responses")


def without_redeliveries(responses: DataFrame) -> DataFrame:
    """Each exactly repeated response once, across batches and restarts."""
    return responses.withColumn("_row", row_fingerprint(responses)) \
        .dropDuplicates(["_row"]).drop("_row")


def _trigger(writer, trigger: str):
    if trigger == "availableNow":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def _batch_time():
    return F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


# ------------------------------------------------------------ captures


def stored_captures(responses: DataFrame) -> DataFrame:
    """The columns that the capture store keeps for each response."""
    return build_captures(responses).select(
        *[c for c in CAPTURE_COLUMNS if c != "raw_path"], "fetched_at", "meta", "body")


def store_schema(spark: SparkSession):
    """Schema of the capture store; declared, so that days and names stay text and an empty
    store can be read.
    """
    none = spark.createDataFrame([], RESPONSES)
    return StructType([StructField(f.name, f.dataType) for f in stored_captures(none).schema])


def start_capture_store(responses: DataFrame, out_root: str,
                        trigger: str = "60 seconds", write_buckets: int = 4) -> StreamingQuery:
    """Bodies of new captures, appended to the raw store partitioned by day/category/site.

    The store rows also carry each capture's metadata document, which the metadata-log
    query reads back from this sink, so a document is never logged before its body.
    Each micro-batch is clustered by (day, category, site) and one of write_buckets
    buckets of the capture id before the sink, so a batch writes at most write_buckets
    files per store folder instead of one per task, and a busy day and site is still
    written by several tasks (adaptive execution does not run inside streams).
    """
    rows = stored_captures(without_redeliveries(responses.where(is_capture(responses))))
    bucket = F.pmod(F.xxhash64(F.col("sha256")), F.lit(write_buckets))
    rows = rows.repartition(F.col("date"), F.col("web_type"), F.col("sitename"), bucket)
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .partitionBy("date", "web_type", "sitename")
              .option("checkpointLocation", f"{out_root}/_checkpoints/store")
              .option("path", f"{out_root}/store"))
    return _trigger(writer, trigger).start()


def start_capture_log(spark: SparkSession, out_root: str, schema,
                      trigger: str = "60 seconds") -> StreamingQuery:
    """Metadata documents of committed store rows, appended with their store time."""
    stored = spark.readStream.schema(schema).parquet(f"{out_root}/store")
    docs = stored.select("meta.*").withColumn("timestamp_store", _batch_time())
    writer = (docs.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", f"{out_root}/_checkpoints/meta")
              .option("path", f"{out_root}/meta"))
    return _trigger(writer, trigger).start()


def captures_stream_ingest(spark: SparkSession, source: str, out_root: str,
                           file_glob: str | None = None,
                           trigger: str = "60 seconds") -> list[StreamingQuery]:
    """Start (or resume) capture ingest: the store query, then the metadata-log query.

    With trigger 'availableNow' both run to completion in order and stop.
    """
    responses = responses_stream(spark, source, file_glob)
    store_q = start_capture_store(responses, out_root, trigger)
    if trigger == "availableNow":
        store_q.awaitTermination()
    else:
        make_folder(spark, f"{out_root}/store")
    meta_q = start_capture_log(spark, out_root, store_schema(spark), trigger)
    if trigger == "availableNow":
        meta_q.awaitTermination()
    return [store_q, meta_q]


def read_captures(spark: SparkSession, out_root: str) -> DataFrame:
    """The flat capture columns of everything the ingest stored."""
    stored = spark.read.schema(store_schema(spark)).parquet(f"{out_root}/store")
    return stored.withColumn(
        "raw_path", raw_path(F.col("date"), F.col("web_type"), F.col("sitename"),
                             F.col("sha256"))).select(*CAPTURE_COLUMNS)


def captures_stream_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    out = scratch_dir(spark, "captures-stream")
    captures_stream_ingest(spark, stored_responses(spark, folder), out, trigger="availableNow")
    return read_captures(spark, out)


# ------------------------------------------------------------ notices


def stream_notices(responses: DataFrame, profiles: DataFrame) -> DataFrame:
    """Notices of new distinct item captures, normalised by each site's profile.

    Keeps fetched_at beside the notice columns.
    """
    captures = build_captures(without_redeliveries(responses.where(is_capture(responses))))
    files = captures.select("sha256", "sitename", "length", "fetched_at",
                            utf8_text(F.col("body")).alias("value"))
    return notices_by_profile(files, profiles, keep=("fetched_at",))


def start_notices_stream(spark: SparkSession, source: str, profiles: DataFrame, out_root: str,
                         file_glob: str | None = None,
                         trigger: str = "60 seconds") -> StreamingQuery:
    """Append notices with a store time to the notice store as pages arrive."""
    notices = stream_notices(responses_stream(spark, source, file_glob), profiles)
    rows = notices.select(*NOTICE_COLUMNS, "fetched_at",
                          _batch_time().alias("timestamp_store"))
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", f"{out_root}/_checkpoints/notices")
              .option("path", f"{out_root}/notices"))
    return _trigger(writer, trigger).start()


def notices_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    out = scratch_dir(spark, "notices-stream")
    start_notices_stream(spark, stored_responses(spark, folder), load(spark, folder, "site_profiles"),
                         out, trigger="availableNow").awaitTermination()
    return spark.read.schema(NOTICES).parquet(f"{out}/notices")


# ------------------------------------------------------------ availability

AVAILABILITY = "sitename string, window_start timestamp, rows long, ok long, batch_id long"


def _batch_partition_writer(target: str):
    """foreachBatch writer: batch N replaces partition batch_id=N, so replays are idempotent."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(target))
    return write


def latest_per_key(updates: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """The newest update (greatest batch_id) of each key."""
    latest = updates.groupBy(*keys).agg(
        F.max_by(F.struct(*columns), F.col("batch_id")).alias("v"))
    return latest.select(*keys, *[F.col("v")[c].alias(c) for c in columns])


def start_site_availability(spark: SparkSession, source: str, out_root: str,
                            file_glob: str | None = None,
                            trigger: str = "60 seconds") -> StreamingQuery:
    """Ten-minute response and success counts per site, updated as rows arrive.

    No watermark: a late row updates its own window whenever it comes. The state is one
    pair of counters per site and window.
    """
    r = responses_stream(spark, source, file_glob)
    counts = r.groupBy("sitename", F.window("fetched_at", "10 minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("status").between(200, 299), 1)).alias("ok"))
    rows = counts.select("sitename", F.col("w.start").alias("window_start"), "rows", "ok")
    writer = (rows.writeStream.outputMode("update")
              .foreachBatch(_batch_partition_writer(f"{out_root}/updates"))
              .option("checkpointLocation", f"{out_root}/_checkpoints/availability"))
    return _trigger(writer, trigger).start()


def read_site_availability(spark: SparkSession, out_root: str) -> DataFrame:
    updates = read_updates(spark, out_root, AVAILABILITY)
    return latest_per_key(updates, ["sitename", "window_start"], ["rows", "ok"])


def site_availability_job(spark: SparkSession, folder: str) -> DataFrame:
    out = scratch_dir(spark, "availability-stream")
    start_site_availability(spark, stored_responses(spark, folder), out,
                            trigger="availableNow").awaitTermination()
    return read_site_availability(spark, out)


# ------------------------------------------------------------ state by company

#: Hash buckets that state about companies is split into.
KEY_BUCKETS = 64

ALERTED = "sitename string, company_key string, batch_id long"
ALERTS = ("sitename string, company_key string, company string, sha256 string, "
          "first_seen timestamp, batch_id long")
SIGHTINGS = ("sitename string, company_key string, t string, sha256 string, c long, "
                       "lo timestamp, hi timestamp")
REGISTRY = ("sitename string, company_key string, company string, first_seen timestamp, "
                      "last_seen timestamp, notices long, captures long")


def key_bucket():
    """The bucket of a row's site and company."""
    return F.pmod(F.xxhash64("sitename", "company_key"), F.lit(KEY_BUCKETS)).cast("string")


# ------------------------------------------------------------ alerts


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored table, or None if nothing was stored yet. Any other error is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_updates(spark: SparkSession, out_root: str, schema: str) -> DataFrame:
    """Updates that a stream's batches stored; no rows if none had any."""
    stored = read_or_none(spark, f"{out_root}/updates")
    return spark.createDataFrame([], schema) if stored is None else stored


def read_alerts(spark: SparkSession, out_root: str) -> DataFrame:
    updates = read_updates(spark, out_root, ALERTS)
    return latest_per_key(updates, ["sitename", "company_key"],
                          ["company", "sha256", "first_seen"])


# ------------------------------------------------------------ registry

#: Folders no longer in use that a running stream keeps, so that readers of them can finish.
KEPT_WRITES = 3


def read_registry(spark: SparkSession, out_root: str) -> DataFrame:
    """The registry as of the last finished batch."""
    return read_parts(spark, f"{out_root}/registry", REGISTRY)


def registry_stream_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    out = scratch_dir(spark, "registry-stream")
    return read_registry(spark, out)


__all__ = ["captures_batch_ingest", "captures_stream_ingest", "captures_stream_ingest_job",
           "notices_stream_job", "read_alerts", "read_captures",
           "read_registry", "read_site_availability", "registry_stream_upsert_job", "responses_stream",
           "site_availability_job", "start_notices_stream",
           "start_site_availability", "stream_notices",
           "visit_timestamp_text", "without_redeliveries"]
