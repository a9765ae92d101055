"""Drawing documents that resemble a target: importance weights of hashed word n-grams."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakledger.llm.common import append_columns
from leakledger.session import materialize

#: Buckets that n-grams are hashed into.
BUCKETS = 10_000
#: Bytes of text whose words are held at once; a longer text is taken alone.
AT_ONCE = 1 << 22

#: What separates words once A to Z are in lower case: ASCII signs and controls.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _parts(texts: pa.Array) -> Iterator[pa.Array]:
    """texts in runs of about AT_ONCE bytes."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + AT_ONCE, "right")))
        yield texts.slice(at, end - at)
        at = end


def feature_buckets(texts: pa.Array, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket of every run of 1 to longest words of the texts, repeats included.

    Arrow kernels lower, split and flatten the texts and number their distinct words. A longer
    run is the number of the run before it, shifted by one word, and its last word's. Every
    distinct run is joined and checksummed once.
    """
    lists = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), _SEPARATORS)
    rows, words = pc.list_parent_indices(lists), pc.list_flatten(lists)
    real = pc.not_equal(words, "")
    rows = rows.filter(real).to_numpy(zero_copy_only=False).astype(np.int64)
    coded = pc.dictionary_encode(words.filter(real))
    ids = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    names = coded.dictionary.cast(pa.binary())
    single, found = names, []
    word, run = ids, ids
    for length in range(1, longest + 1):
        if length > 1:
            # a run goes on with the word after it, if that is in the same text
            goes_on = np.flatnonzero(rows[length - 1:] == rows[:len(rows) - length + 1])
            before = run_at[goes_on]
            pairs, run = np.unique(before * (len(single) or 1) + word[goes_on + length - 1],
                                   return_inverse=True)
            names = pc.binary_join_element_wise(names.take(pa.array(pairs // (len(single) or 1))),
                                                single.take(pa.array(pairs % (len(single) or 1))), b" ")
            where = goes_on
        else:
            where = np.arange(len(ids))
        checks = np.fromiter((zlib.crc32(n) % BUCKETS for n in names.to_pylist()), np.int64, len(names))
        found.append((rows[where], checks[run]))
        run_at = np.zeros(len(ids), np.int64)
        run_at[where] = run
    return tuple(np.concatenate(x) for x in zip(*found))


def bucket_counts(texts: DataFrame, longest: int) -> np.ndarray:
    """How many n-grams of all texts (column text) fall into each bucket.

    Each task adds up its rows first, so at most BUCKETS rows leave it.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in _parts(batch.column(0)):
                total += np.bincount(feature_buckets(part, longest)[1], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in texts.select("text").mapInArrow(count, "bucket long, n long") \
            .groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def gains(own: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of how much more frequent each bucket is in the target than in
    the documents, rounded down; one is added to each count.
    """
    s, t = int(own.sum()), int(wanted.sum())
    return np.array([math.floor(1000 * math.log((b + 1) * (s + BUCKETS) / ((a + 1) * (t + BUCKETS))))
                     for a, b in zip(own.tolist(), wanted.tolist())], np.int64)


def weigh(documents: DataFrame, gain: np.ndarray, longest: int) -> DataFrame:
    """documents with n_features and weight, the sum of the gains of a text's n-grams."""
    sent = documents.sparkSession.sparkContext.broadcast(gain)

    def run(texts: list) -> tuple:
        sizes, weights = [], []
        for part in _parts(pa.array(texts, pa.string())):
            rows, buckets = feature_buckets(part, longest)
            order = np.argsort(rows, kind="stable") if longest > 1 else slice(None)
            # differences of running sums give each text's share
            total = np.concatenate(([0], np.cumsum(sent.value[buckets[order]])))
            size = np.bincount(rows, minlength=len(part))
            ends = np.cumsum(size)
            sizes.append(size)
            weights.append(total[ends] - total[ends - size])
        return (np.concatenate(sizes), np.concatenate(weights)) if sizes else ([], [])

    return append_columns(documents, "text", run, "n_features long, weight long")


def resample(documents: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20,
             longest: int = 1, seed: str = "2024") -> DataFrame:
    """Draw a share of the documents without replacement, likelier the more they resemble target.

    documents: doc_id, text; target: text. Returns for every document doc_id, n_features,
    weight, score and rank. Features are runs of 1 to longest words (letters and digits, and
    anything beyond ASCII; A to Z count as lower case). score is the weight plus noise of the
    Gumbel distribution, taken from a hash of seed and doc_id, so that the highest scores are a
    weighted sample and reruns agree. Of the documents with at least least_words words, percent
    in 100 are drawn, rounded down; rank numbers them from the highest score on, ties by
    smaller doc_id, and is null for all others.

    Null and empty texts have no features and weight 0. Documents without a doc_id are hashed
    as if it were empty and come last among ties; repeated rows count one by one.

    Ranks need no global sort in one task: rows are split by ranges of the score, and each
    range starts after the sizes of those before it.
    """
    gain = gains(bucket_counts(documents, longest), bucket_counts(target, longest))
    word = F.regexp_count(F.col("text"), F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"))
    rows = documents.select("doc_id", "text")
    if longest > 1:
        rows = rows.withColumn("words", F.coalesce(word, F.lit(0)).cast("long"))
    rows = weigh(rows, gain, longest).drop("text")
    if longest == 1:
        rows = rows.withColumn("words", F.col("n_features"))
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(
        F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296.0)))
    scored = materialize(rows.withColumn("score", F.col("weight") + noise), "scored-documents")
    able = F.col("words") >= least_words
    drawn = scored.where(able).count() * percent // 100
    order = [F.desc("score"), F.col("doc_id").asc_nulls_last(), F.col("weight")]
    tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(scored.where(able).repartitionByRange(tasks, *order).sortWithinPartitions(*order)
                         .select("*", F.spark_partition_id().alias("part"),
                                 F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("nth")),
                         "ranked-documents")
    # one row for each task
    sizes, starts, at = dict(ranged.groupBy("part").count().collect()), [], 0
    for part in sorted(sizes):
        starts.append((part, at))
        at += sizes[part]
    offsets = documents.sparkSession.createDataFrame(starts, "part int, before long")
    rank = F.col("before") + F.col("nth") + 1
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranged.join(F.broadcast(offsets), "part") \
        .select(*columns, F.when(rank <= drawn, rank).alias("rank")) \
        .unionByName(scored.where(~able).select(*columns, F.lit(None).cast("long").alias("rank")))
