"""Session helpers: UTC time, scratch folders under the cluster's checkpoint dir."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "leakledger", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session configured the way the jobs expect: UTC, AQE on, UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.sql.execution.arrow.maxRecordsPerBatch", "512")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """All day boundaries and text renderings of times are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    On a cluster this setting names shared storage and is used as is; if it is unset
    there, the job stops with an error rather than write state to one machine's disk.
    Only a local session (a test, a laptop run) without it gets a private folder, which
    is recorded in the session.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_KEY} must name shared storage (HDFS, S3, ...) "
                               "for jobs that checkpoint or keep intermediate tables")
        root = tempfile.mkdtemp(prefix="leakledger-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder below the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    path = f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"
    make_folder(spark, path)
    return path


def make_folder(spark: SparkSession, path: str) -> None:
    """Make a folder in whatever file system its path names."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(hpath)


def scratch_table(df: DataFrame, purpose: str) -> tuple[DataFrame, str]:
    """Write df as Parquet to a fresh folder under the checkpoint root and read it back.

    Cuts the lineage like a checkpoint and survives lost executors, since the folder is
    the cluster's shared checkpoint storage. Unlike a checkpoint, the re-read table
    carries its real size, so the planner's size estimates (a join is estimated as the
    product of its inputs) do not compound from one round of an iterative job to the
    next. Returns the table and its folder, which drop_scratch removes once unused.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path), path


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """scratch_table without the folder name, for tables kept until the job ends."""
    return scratch_table(df, purpose)[0]


def drop_scratch(spark: SparkSession, path: str) -> None:
    """Remove a folder that scratch_table made in this run and nothing reads any more."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark._jsc.hadoopConfiguration()).delete(hpath, True)
