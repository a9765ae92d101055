"""Stored tables that are replaced part by part, such as day by day.

A table's folder holds the Parquet folders of its writes and one small file, _PARTS, which
names the folder that each part is read from. A write adds a folder with the new rows of some
parts and then replaces that file in one step. So readers see the table before or after it,
and parts that a write doesn't touch are neither read nor copied. Folders that no part uses
any more stay until the owner of the table removes them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leakledger.sources.sinks import clustered_for_write, read_text, replace_text

#: Column that names a row's part: letters, digits, - and _ only, as it becomes a folder's name.
PART = "part"


def part_name(value) -> F.Column:
    """A text column as a part's name; other than plain texts are given by their bytes."""
    return F.when(value.rlike(r"^[0-9A-Za-z_-]+\z"), value) \
        .otherwise(F.concat(F.lit("bytes-"), F.hex(F.encode(F.coalesce(value, F.lit("")), "UTF-8"))))


def _state(spark: SparkSession, root: str) -> dict:
    text = read_text(spark, f"{root.rstrip('/')}/_PARTS")
    return json.loads(text) if text else {"parts": {}, "notes": {}}


def table_notes(spark: SparkSession, root: str) -> dict:
    """What the last write noted about the table, such as the number of its run."""
    return _state(spark, root)["notes"]


def read_parts(spark: SparkSession, root: str, schema: StructType | str,
               parts: list[str] | None = None) -> DataFrame:
    """The table's rows, or those of some parts; none if it was never written."""
    stored = _state(spark, root)["parts"]
    paths = [f"{root.rstrip('/')}/{path}" for name, path in sorted(stored.items())
             if parts is None or name in parts]
    if not paths:
        # createDataFrame([]) would start Python processes on the executors
        return spark.range(0).select(F.from_json(F.lit("{}"), schema).alias("row")).select("row.*")
    return spark.read.schema(schema).parquet(*paths)


def unused_writes(spark: SparkSession, root: str, writes: list[str]) -> list[str]:
    """Those of the given folders that no part is read from any more."""
    used = {path.partition("/")[0] for path in _state(spark, root)["parts"].values()}
    return [path for path in writes if path.rpartition("/")[2] not in used]


def replace_parts(df: DataFrame, root: str, touched: list[str], notes: dict | None = None) -> str:
    """Make df the rows of the touched parts, which are named by its column part.

    A touched part without rows is emptied. notes replace those of the table. Returns the
    folder of the write.
    """
    spark, root = df.sparkSession, root.rstrip("/")
    state, folder = _state(spark, root), f"write-{uuid.uuid4().hex}"
    clustered_for_write(df, [PART]).write.partitionBy(PART).parquet(f"{root}/{folder}")
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/{folder}")
    written = [f.getPath().getName() for f in path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)]
    parts = {name: at for name, at in state["parts"].items() if name not in set(touched)}
    parts.update((name.partition("=")[2], f"{folder}/{name}") for name in written if name.startswith(f"{PART}="))
    replace_text(spark, f"{root}/_PARTS", json.dumps({"parts": parts, "notes": notes or {}}))
    return f"{root}/{folder}"
