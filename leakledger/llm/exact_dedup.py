"""Exact deduplication by sorting contents: equal texts become neighbours."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakledger.session import materialize

#: Runs of these count as one space when texts are compared.
WHITE_SPACE = r"[\x20\x09-\x0D]+"

#: Characters of a text that decide its place before its digest does.
BEGINNING = 32

_RUNS = ("doc_id long, first_id long, rows long, text_sha256 string, part int, at_edge boolean")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of equal neighbours in a sorted partition, one row per document.

    Holds one text and the ids of the current run. The first and the last run may go on in
    the neighbouring partitions and are marked.
    """
    from pyspark import TaskContext

    part = TaskContext.get().partitionId()
    names = ["doc_id", "first_id", "rows", "text_sha256", "part", "at_edge"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int32(), pa.bool_()]
    current, digest, ids, first_run = None, None, [], True

    def closed(edge: bool) -> list[list]:
        n = len(ids)
        return [ids, [ids[0]] * n, [n] * n, [digest] * n, [part] * n, [edge] * n]

    for batch in batches:
        done = [[] for _ in names]
        for doc_id, text, sha in zip(*(batch.column(i).to_pylist() for i in range(3))):
            if text == current:
                ids.append(doc_id)
                continue
            if ids:
                for column, values in zip(done, closed(first_run)):
                    column += values
                first_run = False
            current, digest, ids = text, sha, [doc_id]
        yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(done, kinds)], names)
    if ids:
        yield pa.RecordBatch.from_arrays(
            [pa.array(v, k) for v, k in zip(closed(True), kinds)], names)


def equal_texts(documents: DataFrame, partitions: int | None = None) -> DataFrame:
    """Each document's group of equal texts: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical once every run of ASCII white space is one space; a null
    text is an empty one. The row with the smallest doc_id of a group is kept; one without a
    doc_id is kept only if no row of its group has any. Repeated rows
    count one by one; of rows that share text and id, all carry kept.

    Sampled splitters range-partition the rows by the text's beginning, its digest and the id,
    so a text that a third of all rows hold is spread over many tasks, and the sample that
    reaches the driver holds no whole texts. Each task sorts its share on disk and compares
    neighbours in full. A run cut by a partition's edge is joined up from the at most two
    edge runs of each partition. Those rows hold no text and are written to the checkpoint
    folder first.
    """
    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.regexp_replace(F.coalesce("text", F.lit("")), WHITE_SPACE, " ").alias("text")) \
        .withColumn("text_sha256", F.sha2("text", 256))
    order = [F.substring("text", 1, BEGINNING), "text_sha256",
             F.col("doc_id").asc_nulls_last()]
    count = partitions or int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = materialize(
        rows.repartitionByRange(count, *order).sortWithinPartitions(*order)
        .mapInArrow(_runs, _RUNS), "equal-texts")
    # at most two runs for each partition
    edges = runs.where("at_edge").groupBy("part", "text_sha256") \
        .agg(F.min("first_id").alias("first_id"), F.first("rows").alias("rows")) \
        .groupBy("text_sha256").agg(F.min("first_id").alias("edge_id"),
                                    F.sum("rows").alias("edge_rows"))
    keep = F.coalesce(F.when(F.col("at_edge"), F.col("edge_id")), F.col("first_id"))
    size = F.coalesce(F.when(F.col("at_edge"), F.col("edge_rows")), F.col("rows"))
    return runs.join(F.broadcast(edges), "text_sha256", "left").select(
        "doc_id", keep.alias("keep_id"), size.alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256")
