"""Mixing sources to target weights that change over the course of training."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leakledger.session import materialize

#: No source is repeated more often than this.
MAX_PASSES = 3
#: Rows of a source that one task adds up in order.
BUCKET_ROWS = 2_048

_RUNNING = (Window.unboundedPreceding, Window.currentRow)


@dataclass(frozen=True)
class Schedule:
    """A source's weight over training time 0 to 1: straight lines between (time, weight)."""
    knots: tuple[tuple[float, float], ...]

    def integrals(self) -> list[float]:
        """Area up to each knot; the last is the source's weight over the whole training."""
        total = [0.0]
        for (t0, w0), (t1, w1) in zip(self.knots, self.knots[1:]):
            total.append(total[-1] + (t1 - t0) * (w0 + w1) / 2)
        return total


def shares(sizes: list[int], weights: list[float], passes: int = MAX_PASSES) -> list[float]:
    """Split the sum of sizes by weight, each part at most passes times its size.

    What a full source can't take goes to the others by weight, until none is above.
    """
    targets, open_ones = [0.0] * len(sizes), [i for i, n in enumerate(sizes) if n > 0]
    left = float(sum(sizes))
    while open_ones:
        whole = sum(weights[i] for i in open_ones)
        full = [i for i in open_ones if left * weights[i] / whole >= passes * sizes[i]]
        if not full:
            for i in open_ones:
                targets[i] = left * weights[i] / whole
            break
        for i in full:
            targets[i] = float(passes * sizes[i])
        left -= sum(targets[i] for i in full)
        open_ones = [i for i in open_ones if i not in full]
    return targets


def _time_of(share: Column) -> Column:
    """Training time by which a share (0 to 1) of a source's demand is used up."""
    area = share * F.element_at("area", -1)
    last = F.size("knots") - 1
    i = F.greatest(F.lit(1), F.least(last, F.size(F.filter("area", lambda x: x <= area))))
    here, there = F.element_at("knots", i), F.element_at("knots", i + 1)
    rest, width = area - F.element_at("area", i), there["t"] - here["t"]
    slope = (there["w"] - here["w"]) / width
    root = F.sqrt(F.greatest(F.lit(0.0), here["w"] * here["w"] + 2 * slope * rest))
    step = F.when(here["w"] + root > 0, 2 * rest / (here["w"] + root)).otherwise(F.lit(0.0))
    return here["t"] + F.least(width, step)


def text_hash() -> Column:
    """Hash of the column text; a null text has one too."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def mix(documents: DataFrame, schedules: list[Schedule]) -> DataFrame:
    """How often, and when, training sees each document.

    Returns doc_id, source, size (words), source_size, target (words wanted from the source),
    taken (size times the number of passes that include the document) and positions (0 to 1,
    one for each time it is taken).

    Sources in the order of their code points, null last, take the schedules in turn. A
    schedule's integral is the source's weight; all targets add up to the size of all
    documents, none above 3 times its source. Documents follow each other in the order of a
    hash of their id (of their text if they have none), rows that share an id in the order of
    text_hash, which is returned too, so that reruns agree. The words before a document, over all passes, are a share of the
    source's demand, and the inverse of the integrated schedule turns that into a training
    position. Whole documents are taken, so a source misses its target by at most half a
    document. Null texts have size 0 and are taken by the same rule.

    There is one row for each source on the driver, as sources are named in a configuration.
    Within a source, words are added up in buckets of about 2,000 rows, so a large source is
    spread over many tasks.
    """
    spark = documents.sparkSession
    rows = materialize(documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
        .cast("long").alias("size"), text_hash().alias("text_hash"))
        .withColumn("order", F.when(F.col("doc_id").isNull(), F.col("text_hash")).otherwise(F.xxhash64("doc_id"))),
        "mix-sizes")
    sources = sorted(rows.groupBy("source").agg(F.sum("size").alias("n"), F.count("*").alias("rows"))
                     .collect(), key=lambda r: (r["source"] is None, r["source"] or ""))
    if not sources:
        return rows.selectExpr("doc_id", "source", "size", "size source_size",
                               "double(size) target", "size taken",
                               "cast(array() as array<double>) positions", "text_hash")
    plans = [schedules[i % len(schedules)] for i in range(len(sources))]
    sizes = [r["n"] for r in sources]
    targets = shares(sizes, [p.integrals()[-1] for p in plans])
    plan = spark.createDataFrame(
        [(r["source"], n, t, [{"t": float(a), "w": float(b)} for a, b in p.knots], p.integrals())
         for r, n, t, p in zip(sources, sizes, targets, plans)],
        "source string, source_size long, target double, "
        "knots array<struct<t: double, w: double>>, area array<double>")
    halvings = max(0, (max(r["rows"] for r in sources) // BUCKET_ROWS).bit_length())
    bucket = F.shiftright("order", 64 - halvings) if halvings else F.lit(0).cast("long")
    rows = rows.withColumn("bucket", bucket)
    by_source = Window.partitionBy("source").orderBy("bucket").rowsBetween(*_RUNNING)
    before = rows.groupBy("source", "bucket").agg(F.sum("size").alias("words")).select(
        F.col("source").alias("s"), F.col("bucket").alias("b"),
        (F.sum("words").over(by_source) - F.col("words")).alias("before"))
    in_bucket = Window.partitionBy("source", "bucket").orderBy("order", "doc_id", "text_hash") \
        .rowsBetween(*_RUNNING)
    placed = rows.withColumn("upto", F.sum("size").over(in_bucket)) \
        .join(before, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b"))) \
        .join(plan.withColumnRenamed("source", "p"), F.col("source").eqNullSafe(F.col("p")))
    middle = F.col("before") + F.col("upto") - F.col("size") / 2
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))) \
        .otherwise(F.lit(0))
    times = (passes + (middle < F.col("target") - passes * F.col("source_size")).cast("int")) \
        .cast("int")
    at = lambda k: _time_of(F.least(F.lit(1.0), (F.col("middle") + k * F.col("source_size"))
                                    / F.col("target")))
    return placed.withColumn("middle", middle).withColumn("times", times).select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("size") * F.col("times")).alias("taken"),
        F.when(F.col("times") > 0, F.transform(F.sequence(F.lit(0), F.col("times") - 1), at))
        .otherwise(F.expr("cast(array() as array<double>)")).alias("positions"), "text_hash")


def in_training_order(documents: DataFrame, mixed: DataFrame) -> DataFrame:
    """The documents' rows as training sees them: repeated as often as taken, sorted by
    position over all partitions. Documents never taken are left out. Rows that repeat a
    doc_id and text each take the positions of one of its rows in mixed.
    """
    # in a struct, a missing doc_id equals another; the hash is never null on either side, else
    # Spark would deal the texts out once more for the join
    key = F.struct(F.col("doc_id").cast("long").alias("doc_id"),
                   F.coalesce("text_hash", F.lit(0)).alias("text_hash")).alias("id")
    at = mixed.groupBy(key).agg(F.collect_list("positions").alias("lists"))
    # one column holds the whole row, so that no name of documents is taken for another
    rows = documents.select(F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("row"),
                            F.struct(F.col("doc_id").cast("long").alias("doc_id"),
                                     text_hash().alias("text_hash")).alias("id"))
    nth = F.row_number().over(Window.partitionBy("id").orderBy("id"))
    return rows.withColumn("nth", nth).join(at, "id") \
        .select("row", "id", F.explode(F.get("lists", F.col("nth") - 1)).alias("position")) \
        .orderBy("position", "id").select("row.*")


def stored_order(documents: DataFrame, *columns: str) -> DataFrame:
    """Columns of rows read from files that Spark wrote, with training_position: their place,
    from 0 on, in the frame that was written. Spark reads files in another order than it wrote
    them in. Rows that come from no files are numbered in the order they have.
    """
    columns = [F.col(f"`{c}`") for c in columns]
    try:
        documents.select("_metadata.file_name", "_metadata.row_index").schema
    except AnalysisException:
        return documents.select(*columns, F.monotonically_increasing_id().alias("training_position"))
    # the writer numbers its tasks, and the files of each task
    number = lambda pattern: F.regexp_extract(F.col("_metadata.file_name"), pattern, 1).try_cast("long")
    file = F.struct(number(r"^part-(\d+)").alias("task"), number(r"-c(\d+)\.").alias("number")).alias("file")
    # one row for each file
    earlier = F.sum("n").over(Window.orderBy("file").rowsBetween(*_RUNNING)) - F.col("n")
    before = documents.groupBy(file).agg(F.count(F.lit(1)).alias("n")).select("file", earlier.alias("earlier"))
    return documents.select(*columns, file, F.col("_metadata.row_index").alias("row")) \
        .join(F.broadcast(before), "file") \
        .select(*columns, (F.col("earlier") + F.col("row")).alias("training_position"))
