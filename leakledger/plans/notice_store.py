"""The notice store: notices kept in step with the page store, so that reports parse no pages."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leakledger.functions.text import utf8_text
from leakledger.operators.notices import PROFILE_COLUMNS, notice_lists
from leakledger.plans.common import load
from leakledger.schemas import NOTICE_COLUMNS, NOTICES
from leakledger.session import checkpoint_root, drop_scratch, scratch_table, use_utc
from leakledger.sources.parts import PART, part_name, read_parts, replace_parts, table_notes
from leakledger.sources.raw_store import capture_files

#: One row for each capture file, also if it gave no notices. profile is a hash of the site's
#: profile (NULL without one), run the number of the refresh that read the file.
STORED = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()), T.StructField("profile", T.LongType()),
    T.StructField("run", T.IntegerType()), T.StructField("notices", T.ArrayType(NOTICES))])


def refresh_notice_store(spark: SparkSession, store: str, raw_files: DataFrame,
                         profiles: DataFrame) -> DataFrame:
    """Bring the notices stored under `store` in step with the page store, and read them.

    Only capture files that are new, or whose time, length or site profile changed, are
    parsed; their earlier notices are replaced, and those of files that are gone go. Files are
    compared by their listing, without their contents. Days of the store with such a file are
    written anew, all others stay as they are. Readers see the store before or after the
    refresh; one that stopped halfway left no trace and can be repeated. Without a change
    nothing is written and no run is counted.
    """
    use_utc(spark)
    profile = profiles.select("sitename", F.xxhash64("data_type", *PROFILE_COLUMNS).alias("profile"),
                              "data_type")
    listed = capture_files(raw_files.drop("content")) \
        .select("path", "modification_time", "length", "sitename", part_name(F.col("date")).alias(PART)) \
        .join(profile, "sitename", "left")
    stored = read_parts(spark, store, STORED)
    known = stored.select("path", F.struct("modification_time", "length", "profile").alias("state"))
    now = F.struct("modification_time", "length", "profile")
    both = listed.withColumn("now", now).join(known, "path", "full_outer").select(
        "path", PART, "now", "data_type",
        F.when(F.col("now").isNull(), "gone").when(F.col("state").isNull(), "new")
        .when(~F.col("now").eqNullSafe(F.col("state")), "changed").alias("change")).where("change is not null")
    changes, changes_path = scratch_table(
        both.withColumn(PART, F.coalesce(PART, part_name(F.split("path", "/")[2]))), "store-changes")
    touched = [r[0] for r in changes.select(PART).distinct().collect()]
    if touched:
        run = table_notes(spark, store).get("run", 0) + 1
        fresh = changes.where("change <> 'gone'")
        files = capture_files(raw_files).join(fresh.select("path"), "path", "left_semi") \
            .withColumn("value", utf8_text(F.col("content"))).drop("content")
        read = notice_lists(files, profiles, keep=("path",))
        # other sites' files are remembered without notices
        unread = fresh.where(~F.coalesce(F.col("data_type").isin("html", "json"), F.lit(False))) \
            .select("path", F.array().cast(STORED["notices"].dataType).alias("notices"))
        rows = read.unionByName(unread).join(fresh.select("path", "now.*", PART), "path") \
            .withColumn("run", F.lit(run))
        kept = read_parts(spark, store, STORED, touched).join(changes.select("path"), "path", "left_anti") \
            .withColumn(PART, part_name(F.split("path", "/")[2]))
        replace_parts(rows.unionByName(kept).select(*STORED.names, PART), store, touched, {"run": run})
    drop_scratch(spark, changes_path)
    return read_notice_store(spark, store)


def read_notice_store(spark: SparkSession, store: str) -> DataFrame:
    """The stored notices with path, modification_time and run, one row each."""
    rows = read_parts(spark, store, STORED).select("path", "modification_time", "run",
                                                   F.explode("notices").alias("n"))
    return rows.select(*(F.col("n")[c].alias(c) for c in NOTICE_COLUMNS), "path", "modification_time", "run")


def current_notices(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Notices of the folder's page store, read from a notice store that is refreshed first.

    By default the store lies in the checkpoint folder under a name made from the folder's, so
    the reports on one page store share it and each capture is parsed once for all of them.
    """
    if store is None:
        name = hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:16]
        store = f"{checkpoint_root(spark)}/notice-store-{name}"
    return refresh_notice_store(spark, store, load(spark, folder, "raw_files"),
                                load(spark, folder, "site_profiles"))
