"""SimHash near-duplicates: 64-bit fingerprints of word shingles, linked by bit distance."""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakledger.llm.common import append_columns
from leakledger.llm.components import roots
from leakledger.session import materialize

#: Bits of a fingerprint that stay free inside a bucket; 2**FREE_BITS bounds its members.
FREE_BITS = 12
#: Reference fingerprints of the distance tables.
PIVOTS = np.random.default_rng(64).integers(0, 1 << 64, 16, dtype=np.uint64)

_HASHED_AT_ONCE = 1 << 14


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of a text's word shingles; 0 for a text without words.

    Letters A to Z count as lower case; words are runs of anything but ASCII white space. A
    text with fewer words than a shingle is one shingle. A bit is set if more than half of
    the shingles' XXH64 hashes (seed 42), repeats included, have it.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    flat = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[:n].tolist()
    ends = ends[min(shingle, len(words)) - 1:].tolist()
    bits = np.zeros(64, np.int64)
    for at in range(0, n, _HASHED_AT_ONCE):
        parts = (flat[s:e] for s, e in zip(starts[at:at + _HASHED_AT_ONCE],
                                           ends[at:at + _HASHED_AT_ONCE]))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(42)), np.uint64)
        bits += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * bits > n, bitorder="little").view(np.uint64)[0])


def fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and fp, the fingerprint's bits as a long."""
    def compute(texts: list) -> tuple:
        return (np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64),)

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return append_columns(rows, "text", compute, "fp long").select("doc_id", "fp")


def _blocks(max_bits: int) -> list[int]:
    """Masks of bit blocks such that any max_bits of them hold at most FREE_BITS bits."""
    width = max(1, FREE_BITS // max(1, max_bits))
    edges = [*range(0, 64, width), 64]
    return [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]


def linked_groups(members: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint of a sorted bucket, the smallest one it is connected to.

    Each fingerprint's distances to the pivots are computed once. Distances of two
    fingerprints to the same pivot differ by at most their own distance, so a pair whose
    largest difference exceeds max_bits is discarded; the rest is verified bit by bit.
    """
    bits = members.view(np.uint64)
    table = np.bitwise_count(bits[:, None] ^ PIVOTS).astype(np.int8)
    left, right = [], []
    for i in range(len(bits) - 1):
        near = np.flatnonzero(np.abs(table[i + 1:, 0] - table[i, 0]) <= max_bits) + i + 1
        near = near[np.abs(table[near] - table[i]).max(1, initial=0) <= max_bits]
        near = near[np.bitwise_count(bits[near] ^ bits[i]) <= max_bits]
        left.append(np.full(len(near), i))
        right.append(near)
    label = np.arange(len(bits))
    left, right = (np.concatenate(x) if x else np.zeros(0, int) for x in (left, right))
    while True:
        new = label.copy()
        np.minimum.at(new, right, label[left])
        np.minimum.at(new, left, label[right])
        new = new[new]
        if (new == label).all():
            return np.stack((members, members[label]))
        label = new


def near_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links a, b that connect all fingerprints (fp, distinct) at max_bits or fewer bits.

    Two fingerprints that differ in at most max_bits bits agree outside some max_bits of the
    bit blocks, so each is filed under its bits outside every such choice of blocks and no
    pair is missed. The members of a bucket differ in at most FREE_BITS bits, which bounds
    it to 4,096 however many documents there are. Buckets return one link for each member,
    not their pairs.
    """
    if max_bits <= 0:
        return prints.select(F.col("fp").alias("a"), F.col("fp").alias("b")).limit(0)
    # as signed longs
    masks = [-1 - sum(free) if sum(free) < 1 << 63 else (1 << 64) - 1 - sum(free)
             for free in combinations(_blocks(max_bits), max_bits)]
    keys = F.array(*(F.struct(F.lit(i).cast("short").alias("choice"),
                              F.col("fp").bitwiseAND(F.lit(m)).alias("bits"))
                     for i, m in enumerate(masks)))
    # fingerprints are few bytes but make many keys: spread them before they multiply
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = prints.repartition(tasks).select("fp", F.explode(keys).alias("bucket")) \
        .groupBy("bucket").agg(F.collect_list("fp").alias("members")) \
        .where(F.size("members") > 1).select(F.sort_array("members").alias("members")).distinct()

    def compute(batch: list) -> tuple:
        found = [linked_groups(np.array(m, np.int64), max_bits) for m in batch]
        return ([[{"a": a, "b": b} for a, b in zip(*x.tolist()) if a != b] for x in found],)

    return append_columns(buckets, "members", compute, "links array<struct<a: long, b: long>>") \
        .select(F.inline("links")).distinct()


def near_duplicates(documents: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every document.

    Documents whose fingerprints differ in at most max_bits bits are linked; component_id is
    the smallest doc_id reachable over links, the document's own included. Null, empty and
    blank texts have fingerprint 0 and are linked like others. Equal fingerprints are merged
    before links are searched.
    """
    prints = materialize(fingerprints(documents, shingle), "fingerprints")
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("least_id"))
    root = roots(near_links(distinct.select("fp"), max_bits))
    grouped = distinct.join(root, distinct["fp"] == root["node"], "left") \
        .select("fp", F.coalesce("root", "fp").alias("root"), "least_id")
    least = grouped.groupBy("root").agg(F.min("least_id").alias("component_id"))
    found = materialize(grouped.join(least, "root").select("fp", "component_id"), "components")
    return prints.join(found, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
