"""Auditing filters that run one after another: what each removes in every order."""

from __future__ import annotations

from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leakledger.llm.common import append_columns
from leakledger.session import materialize

#: Names of the filters, in the order of their bits; the last one finds repeated texts.
FILTERS = "ABCDE"


def text_failures(text: Column) -> Column:
    """Bits of the filters A to D that a text fails.

    A: under 200 words. B: fewer than half of its words are distinct. C: more than 3 in 100
    characters are capitals A to Z. D: it holds one of # $ % & * |. Words are runs of anything
    but ASCII white space; a null text is an empty one.
    """
    text = F.coalesce(text, F.lit(""))
    # bound once, as each is named twice
    words = F.array_remove(F.split(F.translate(text, "\t\n\x0b\x0c\r", " " * 5), " "), "")
    measured = F.transform(F.array(words), lambda w: F.struct(
        F.size(w).alias("n"), F.size(F.array_distinct(w)).alias("distinct")))
    capitals = F.length(text) - F.length(F.translate(text, "".join(map(chr, range(65, 91))), ""))
    bits = lambda m: (m["n"] < 200).cast("int") + 2 * (100 * m["distinct"] < 50 * m["n"]).cast("int")
    return F.element_at(F.transform(measured, bits), 1) \
        + 4 * (100 * capitals.cast("long") > 3 * F.length(text)).cast("int") \
        + 8 * text.rlike(r"[#$%&*|]").cast("int")


def shapley(removed: list[int], filters: int) -> list[Fraction]:
    """Each filter's mean share of what all remove together, over all orders.

    removed[S] is what the filters of the bit set S remove. The shares are those of the linear
    model that fits all sets best under the Shapley kernel while adding up to the whole. Its
    normal equations are solved in fractions, so the shares are exact.
    """
    whole = (1 << filters) - 1
    rows = [[Fraction(0)] * (filters + 2) for _ in range(filters + 1)]
    for chosen in range(1, whole):
        size = chosen.bit_count()
        weight = Fraction(filters - 1, comb(filters, size) * size * (filters - size))
        members = [i for i in range(filters) if chosen >> i & 1]
        for i in members:
            for j in members:
                rows[i][j] += weight
            rows[i][-1] += weight * (removed[chosen] - removed[0])
    for i in range(filters):
        rows[i][filters] = rows[filters][i] = Fraction(1)
    rows[filters][-1] = Fraction(removed[whole] - removed[0])
    for i in range(filters + 1):
        pivot = next(r for r in range(i, filters + 1) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(filters + 1):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i])]
    return [rows[i][-1] for i in range(filters)]


def _removed(counts: list[int]) -> list[int]:
    """For each set of filters, how many documents fail at least one of them, from how many
    fail exactly each set.
    """
    return [sum(n for failed, n in enumerate(counts) if failed & chosen) for chosen in range(len(counts))]


def order_table(every: list[int], good: list[int], toxic: list[int]) -> list[dict]:
    """A row for each order of the filters and each step in it.

    Each argument counts the documents that fail exactly the filters of a bit set.
    """
    n = len(every).bit_length() - 1
    whole, total = len(every) - 1, sum(every)
    removed, lost_good, lost_toxic = map(_removed, (every, good, toxic))
    shares = [int(x * factorial(n)) for x in shapley(removed, n)]
    rows = []
    for order in permutations(range(n)):
        before = 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            here = removed[after] - removed[before]
            rows.append({
                "filter_order": "".join(FILTERS[k] for k in order), "step": step,
                "kept": total - removed[after], "removed": here, "redundant": removed[1 << i] - here,
                "unique_fails": removed[whole] - removed[whole ^ 1 << i],
                "good_lost": lost_good[after] - lost_good[before],
                "toxic_lost": lost_toxic[after] - lost_toxic[before], "shapley": shares[i]})
            before = after
    return rows


def failure_counts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """part, failed (bit set), good, toxic and n: documents counted by the filters they fail.

    A document fails E if its text is also that of a smaller doc_id. Only the first document
    of each text passes, so these are found by an aggregation instead of a join.
    """
    known = labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("labelled")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    read = materialize(documents.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), text_failures(F.col("text")).alias("failed"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest")), "filter-failures")
    no = F.lit(False)
    kind = ["part", "failed", "good", "toxic"]
    rows = read.join(known, F.col("doc_id") == F.col("labelled"), "left") \
        .select("digest", "doc_id", "part", "failed", F.coalesce("good", no).alias("good"),
                F.coalesce("toxic", no).alias("toxic")) \
        .groupBy("digest", "doc_id", *kind).agg(F.count(F.lit(1)).alias("n"))
    rows = materialize(rows, "filter-failures")
    first = rows.groupBy("digest").agg(F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id",
                                                      *kind, "n")).alias("x")).select("x.*")
    passed = first.groupBy(*kind).agg(F.sum("n").alias("first"))
    repeat = 1 << len(FILTERS) - 1
    counted = rows.groupBy(*kind).agg(F.sum("n").alias("n")).join(passed, kind, "left") \
        .withColumn("first", F.coalesce("first", F.lit(0)))
    return counted.select("part", "good", "toxic", F.inline(F.array(
        F.struct(F.col("failed"), F.col("first").alias("n")),
        F.struct((F.col("failed") + repeat).alias("failed"), (F.col("n") - F.col("first")).alias("n")))))


def audit(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """What each of five filters removes, in each part of the documents and every order.

    documents: doc_id, text, lang; labels: doc_id, quality, toxic. Filters A to D are those of
    text_failures, E drops texts that a smaller doc_id has too. Returns for each part (value of
    lang; null and empty are one), filter_order (such as BADCE) and step: the documents kept
    after the step, removed by it, failing its filter but removed before (redundant), failing
    its filter alone (unique_fails), good and toxic ones it removes, and shapley, the filter's
    removals added up over all orders.

    A document without a doc_id comes after all others. Rows that repeat id, text and lang
    pass or fail E together; if only lang differs, one lang passes. Unlabelled documents are
    neither good nor toxic. No documents, no rows.

    Only the 32 sets of filters that a document may fail are counted; the orders follow from
    these counts, part by part.
    """
    size = 1 << len(FILTERS)
    count = lambda i, which: F.coalesce(F.sum(F.when((F.col("failed") == i) & which, F.col("n"))), F.lit(0))
    table = lambda which: F.array(*(count(i, which) for i in range(size)))
    parts = failure_counts(documents, labels).groupBy("part").agg(F.struct(
        table(F.lit(True)).alias("every"), table(F.col("good")).alias("good"),
        table(F.col("toxic")).alias("toxic")).alias("counts"))

    def compute(batch: list) -> tuple:
        return ([order_table(x["every"], x["good"], x["toxic"]) for x in batch],)

    fields = "filter_order string, step int, " + ", ".join(f"{c} long" for c in (
        "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"))
    return append_columns(parts, "counts", compute, f"orders array<struct<{fields}>>") \
        .select("part", F.inline("orders"))
