"""Benchmark passages in training documents, found by winnowed word n-grams.

Both sides keep the least n-gram hash of every stretch of words as long as a passage, so a
shared passage always shares a kept hash. Hashes that meet only tell where to look: the
words around them are then compared in full. All of it is SQL functions and joins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leakledger.session import materialize

#: Words of a passage that counts as copied, and words of the hashed n-grams.
PASSAGE, GRAM = 10, 4

_UPPER = "".join(map(chr, range(65, 91)))
_SIGNS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())
_ALL = 1 << 30
#: Low bits of a kept n-gram that hold its place in the text; the others hold its hash.
_PLACE_BITS = 31


def words_of(text: Column) -> Column:
    """Runs of ASCII letters and digits and of anything beyond ASCII, A to Z in lower case."""
    plain = F.translate(F.coalesce(text, F.lit("")), _UPPER + _SIGNS,
                        _UPPER.lower() + " " * len(_SIGNS))
    return F.array_remove(F.split(plain, " "), "")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value computed once however often use names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _gram_hashes(hashes: Column, size: int) -> Column:
    """Hashes of all runs of size words, from the words' hashes. Runs that the end of the
    text cuts short are among them.
    """
    found = hashes
    for i in range(1, size):
        found = F.zip_with(found, F.slice(hashes, i + 1, _ALL), lambda a, b: F.xxhash64(a, b))
    return found


def _least_of_each(values: Column, width: int) -> Column:
    """The least of every width neighbouring values (fewer at the end)."""
    if width == 1:
        return values
    half = width // 2 + width % 2
    return _with(_least_of_each(values, half), lambda v: F.zip_with(
        v, F.slice(v, width - half + 1, _ALL), lambda a, b: F.least(a, b)))


def kept_grams(words: Column, passage: int, gram: int) -> Column:
    """Hash and place, in one number, of the n-grams with the least hash (the first of equal
    ones) among all that lie in some run of passage words.
    """
    placed = _with(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: F.transform(
        _gram_hashes(hashes, gram), lambda h, i: F.shiftleft(h, _PLACE_BITS).bitwiseOR(i.cast("long"))))
    return F.array_distinct(_least_of_each(placed, passage - gram + 1))


def _marks(texts: DataFrame, words: str, kept: str, key: str, passage: int,
           short: list[int]) -> DataFrame:
    """key, length, hash and at: where a passage of length words may be looked for.

    Passages of the full length are found by their kept n-grams, shorter ones by themselves.
    """
    place = (1 << _PLACE_BITS) - 1
    found = texts.select(key, F.explode(kept).alias("k")).select(
        key, F.lit(passage).alias("length"), F.shiftright("k", _PLACE_BITS).alias("hash"),
        F.col("k").bitwiseAND(F.lit(place)).cast("int").alias("at"))
    for size in short:
        whole = F.transform(_with(F.transform(words, lambda w: F.xxhash64(w)),
                                  lambda hashes: _gram_hashes(hashes, size)),
                            lambda h, i: F.struct(F.lit(size).alias("length"), h.alias("hash"),
                                                  i.cast("int").alias("at")))
        found = found.unionByName(texts.select(key, F.inline(whole)))
    return found


def _passages(items: DataFrame, passage: int) -> DataFrame:
    """item, length and words of each run of passage words of an item, or of all it has."""
    length = F.least(F.size("words"), F.lit(passage))
    runs = F.transform(F.sequence(F.lit(1), F.size("words") - length + 1),
                       lambda i: F.array_join(F.slice("words", i, length), " "))
    return items.select("item", length.alias("length"), F.explode(runs).alias("run")).distinct()


def contaminated(documents: DataFrame, benchmark: DataFrame, passage: int = PASSAGE,
                 gram: int = GRAM) -> DataFrame:
    """Where documents hold passages of benchmark items.

    documents: doc_id, text; benchmark: item_id, text. Returns for every document doc_id,
    n_words, spans (start and end, in words, of the stretches covered by passages; they don't
    overlap) and items (ids as text, in order, of the items with a passage in the document).

    A passage is any run of 10 words of an item, or the whole item if it has fewer. Letters A
    to Z count as lower case, all other ASCII signs separate words. Null, empty and wordless
    texts hold nothing and no item without words is ever found. An item without an id covers
    words but is not listed. Repeated documents are returned one by one; other columns are
    ignored.

    Equal texts are compared once. The kept n-grams are stored with their texts' digests;
    only texts that share one with an item are read again. Tables of items and matches are
    joined without hints: Spark broadcasts what is small by its stored size.
    """
    items = materialize(benchmark.select(F.col("item_id").cast("string").alias("item"),
                                         words_of(F.col("text")).alias("words"))
                        .where("size(words) > 0"), "benchmark-words")
    runs = materialize(_passages(items, passage), "benchmark-passages")
    short = sorted(r[0] for r in runs.where(F.col("length") < passage)
                   .select("length").distinct().collect())
    whole = F.size("words") >= passage
    in_full = _with(F.transform("words", lambda w: F.xxhash64(w)), lambda hashes: F.aggregate(
        F.slice(hashes, 2, _ALL), F.element_at(hashes, 1), lambda a, b: F.xxhash64(a, b)))
    wanted = materialize(
        _marks(items.where(whole).withColumn("kept", kept_grams(F.col("words"), passage, gram)),
               "words", "kept", "item", passage, []).select("length", "hash")
        .unionByName(items.where(~whole).select(F.size("words").alias("length"), in_full.alias("hash")))
        .distinct(), "benchmark-marks")

    texts = documents.select(F.col("doc_id"), "text", F.md5(F.coalesce("text", F.lit(""))).alias("digest"))
    read = materialize(texts.select("doc_id", "digest", _with(words_of(F.col("text")), lambda w: F.struct(
        F.size(w).alias("n_words"), kept_grams(w, passage, gram).alias("kept"),
        (w if short else F.lit(None).cast("array<string>")).alias("words"))).alias("x"))
        .select("doc_id", "digest", "x.*"), "document-marks")

    # one document stands for all with its text
    met = _marks(read, "words", "kept", "digest", passage, short) \
        .join(wanted, ["length", "hash"], "left_semi").distinct()
    first = F.when(F.col("length") == passage, F.greatest(F.lit(0), F.col("at") - (passage - gram))) \
        .otherwise(F.col("at"))
    places = materialize(met.select("digest", "length", F.explode(F.sequence(first, "at")).alias("start"))
                         .groupBy("digest").agg(F.collect_set(F.struct("length", "start")).alias("places")),
                         "passage-places")
    one = read.join(places.select("digest"), "digest", "left_semi") \
        .groupBy("digest").agg(F.min(F.struct("doc_id")).alias("one"))
    chosen = materialize(places.join(one, "digest"), "passage-places")
    compared = texts.withColumn("one", F.struct("doc_id")).join(chosen, ["digest", "one"]).select(
        "digest", F.inline(_with(words_of(F.col("text")), lambda w: F.transform("places", lambda p: F.struct(
            p["start"].alias("start"), p["length"].alias("length"),
            F.array_join(F.slice(w, p["start"] + 1, p["length"]), " ").alias("run"))))))
    hits = materialize(compared.join(runs.select("length", "run").distinct(), ["length", "run"], "left_semi")
                       .distinct(), "passage-hits")

    # both windows hold the hits of one text
    order = Window.partitionBy("digest").orderBy("start", "length")
    before = F.max(F.col("start") + F.col("length")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    spans = hits.withColumn("new", F.coalesce(F.col("start") > before, F.lit(True)).cast("int")) \
        .withColumn("span", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0))) \
        .groupBy("digest", "span").agg(F.min("start").alias("start"),
                                       F.max(F.col("start") + F.col("length")).alias("end")) \
        .groupBy("digest").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))
    found = hits.select("digest", "length", "run").distinct().join(runs, ["length", "run"]) \
        .groupBy("digest").agg(F.array_sort(F.collect_set("item")).alias("items"))
    matches = materialize(spans.join(found, "digest"), "contaminated-texts")
    return read.select("doc_id", "digest", "n_words").join(matches, "digest", "left").select(
        "doc_id", "n_words",
        F.coalesce("spans", F.array().cast("array<struct<start: int, end: int>>")).alias("spans"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))
