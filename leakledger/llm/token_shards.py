"""Token ids in wavelet-matrix shards: small files that answer queries without unpacking."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leakledger.llm import tokens
from leakledger.llm.common import per_worker

#: A shard is closed once it holds so many ids.
SHARD_TOKENS = 1 << 21
#: Bits between two stored ranks.
BLOCK = 512
#: Stored in place of a missing doc_id.
NO_ID = -1 << 63

_HEAD = "<4sB3xII"


class WaveletMatrix:
    """A sequence of ids as bit-planes, highest bit first, with sampled ranks.

    Each plane holds one bit of every id. After each plane the ids with a 0 go before those
    with a 1, in their old order, so an id's occurrences end up side by side.
    """

    def __init__(self, planes: list[np.ndarray], ranks: list[np.ndarray], size: int):
        self.planes, self.ranks, self.size = planes, ranks, size
        self.zeros = [size - int(r[-1]) for r in ranks]

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        planes, ranks, size = [], [], len(ids)
        width = max(1, int(ids.max(initial=0)).bit_length())
        ids = ids.astype(np.uint16 if width <= 16 else np.uint32)
        for bit in reversed(range(width)):
            ones = (ids & ids.dtype.type(1 << bit)).astype(bool)
            plane = np.packbits(ones, bitorder="little")
            inside = np.bitwise_count(np.pad(plane, (0, -len(plane) % (BLOCK // 8)))
                                      .reshape(-1, BLOCK // 8)).sum(1, dtype=np.uint32)
            planes.append(plane)
            ranks.append(np.concatenate(([0], np.cumsum(inside))).astype("<u4"))
            ids = np.concatenate((ids[~ones], ids[ones]))
        return cls(planes, ranks, size)

    def _rank1(self, level: int, at: int) -> int:
        """Ones before a place of a plane."""
        block, plane = at // BLOCK, self.planes[level]
        part = plane[block * BLOCK // 8:at // 8]
        rest = int(plane[at // 8]) & (1 << at % 8) - 1 if at % 8 else 0
        return int(self.ranks[level][block]) + int(np.bitwise_count(part).sum()) + rest.bit_count()

    def _select(self, level: int, bit: int, k: int) -> int:
        """Place of the k-th (from 0) zero or one of a plane."""
        low, high = 0, self.size
        while high - low > 1:
            middle = (low + high) // 2
            ones = self._rank1(level, middle)
            if (ones if bit else middle - ones) <= k:
                low = middle
            else:
                high = middle
        return low

    def access(self, at: int) -> int:
        """The id at a place."""
        value = 0
        for level, plane in enumerate(self.planes):
            bit, ones = int(plane[at // 8]) >> at % 8 & 1, self._rank1(level, at)
            at = self.zeros[level] + ones if bit else at - ones
            value = value << 1 | bit
        return value

    def _range(self, token: int, low: int, high: int) -> tuple[int, int]:
        if token < 0 or token >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            a, b = self._rank1(level, low), self._rank1(level, high)
            if token >> len(self.planes) - 1 - level & 1:
                low, high = self.zeros[level] + a, self.zeros[level] + b
            else:
                low, high = low - a, high - b
        return low, high

    def count(self, token: int, low: int = 0, high: int | None = None) -> int:
        """Occurrences of an id from one place up to another."""
        a, b = self._range(token, low, self.size if high is None else high)
        return b - a

    def occurrence(self, token: int, k: int) -> int:
        """Place of an id's k-th occurrence, from 0."""
        low, high = self._range(token, 0, self.size)
        if not 0 <= k < high - low:
            raise IndexError(k)
        at = low + k
        for level in reversed(range(len(self.planes))):
            bit = token >> len(self.planes) - 1 - level & 1
            at = self._select(level, bit, at - self.zeros[level] * bit)
        return at

    def ids(self) -> np.ndarray:
        """All ids in their order."""
        values = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level in reversed(range(len(self.planes))):
            ones = np.unpackbits(self.planes[level], count=self.size, bitorder="little").view(bool)
            before = np.empty_like(values)
            before[~ones] = values[:self.zeros[level]]
            before[ones] = values[self.zeros[level]:] | values.dtype.type(1 << len(self.planes) - 1 - level)
            values = before
        return values.astype(np.uint32)


def pack(doc_ids: list[int | None], lengths: list[int], ids: np.ndarray) -> bytes:
    """A shard's file: the documents' ids and lengths, then each plane with its ranks.

    The planes are stored as they are, so any of them can be read without the others.
    """
    matrix = WaveletMatrix.of(ids)
    named = np.array([NO_ID if d is None else d for d in doc_ids], "<i8")
    return b"".join([struct.pack(_HEAD, b"WMT2", len(matrix.planes), len(ids), len(doc_ids)),
                     named.tobytes(), np.array(lengths, "<u4").tobytes(),
                     *(x.tobytes() for pair in zip(matrix.ranks, matrix.planes) for x in pair)])


def unpack(data: bytes) -> tuple[np.ndarray, np.ndarray, WaveletMatrix]:
    """Documents' ids (NO_ID for a missing one) and lengths, and the ids' matrix.

    Nothing is copied: all of them are views of the file's bytes.
    """
    magic, levels, size, docs = struct.unpack_from(_HEAD, data)
    if magic != b"WMT2":
        raise ValueError("not a token shard")
    at = struct.calcsize(_HEAD)
    doc_ids, lengths = np.frombuffer(data, "<i8", docs, at), np.frombuffer(data, "<u4", docs, at + 8 * docs)
    at, width, blocks = at + 12 * docs, (size + 7) // 8, -(-size // BLOCK) + 1
    ranks, planes = [], []
    for _ in range(levels):
        ranks.append(np.frombuffer(data, "<u4", blocks, at))
        planes.append(np.frombuffer(data, np.uint8, width, at + 4 * blocks))
        at += 4 * blocks + width
    return doc_ids, lengths, WaveletMatrix(planes, ranks, size)


def write_shards(documents: DataFrame, path: str, tokenizer_path: str, end_id: int,
                 shard_tokens: int = SHARD_TOKENS, partitions: int | None = None) -> None:
    """Encode whole texts and store them in shards, by ascending doc_id.

    Each text is followed by end_id; a null text is empty. Documents without a doc_id come
    first. Spark commits the shards as binary
    rows, one for each shard, so they may lie in any store it writes to and a lost task
    leaves no half shard. Ids are split over tasks by sampled ranges of doc_id.
    """
    spark = documents.sparkSession
    count = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    end = np.array([end_id], "<u4").tobytes()

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode = per_worker("encoder", tokenizer_path, lambda: tokens.Encoder(
            tokens.library_encode(tokens.load_tokenizer(tokenizer_path))))
        number, docs, parts, size = TaskContext.get().partitionId() << 32, [], [], 0

        def shard() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), "<u4")
            data = pack(docs, [len(p) // 4 for p in parts], ids)
            return pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.array([len(ids)]), pa.array([data], pa.binary())],
                names=["shard", "n_tokens", "data"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                docs.append(doc_id)
                parts.append(encode(text) + end)
                size += len(parts[-1]) // 4
                if size >= shard_tokens:
                    yield shard()
                    number, docs, parts, size = number + 1, [], [], 0
        if docs:
            yield shard()

    documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text") \
        .repartitionByRange(count, "doc_id").sortWithinPartitions("doc_id") \
        .mapInArrow(shards, "shard long, n_tokens long, data binary") \
        .write.option("compression", "none").parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """What the shards hold: doc_id, start (ids of all documents before it), n_tokens and
    ids_crc32 (of the ids as little-endian unsigned 32-bit integers), end ids included.
    """
    shards = spark.read.parquet(path)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                docs, lengths, matrix = unpack(data.as_buffer())
                ids, ends = matrix.ids().astype("<u4").tobytes(), np.cumsum(lengths, dtype=np.int64)
                starts = ends - lengths
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number] * len(docs), pa.int64()), pa.array(docs, mask=docs == NO_ID),
                     pa.array(starts),
                     pa.array(lengths.astype(np.int64)),
                     pa.array([zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(starts, ends)],
                              pa.int64())],
                    names=["shard", "doc_id", "at", "n_tokens", "ids_crc32"])

    found = shards.select("shard", "data").mapInArrow(
        documents, "shard long, doc_id long, at long, n_tokens long, ids_crc32 long")
    # sums of whole tasks first, so that no window holds more than a task's shards
    upto = lambda size, *by: F.sum(size).over(Window.partitionBy(*by[:-1]).orderBy(by[-1]).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)) - F.col(size)
    sizes = shards.select("shard", "n_tokens", F.shiftright("shard", 32).alias("task"))
    tasks = sizes.groupBy("task").agg(F.sum("n_tokens").alias("all")).select("task", upto("all", "task").alias("earlier"))
    offsets = sizes.withColumn("in_task", upto("n_tokens", "task", "shard")).join(tasks, "task") \
        .select("shard", (F.col("earlier") + F.col("in_task")).alias("before"))
    return found.join(offsets, "shard").select(
        "doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")
