"""Scoring, deduplication and mixing of documents against plain versions."""
import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from leakledger.llm import components, curriculum, exact_dedup, quality, simhash, toxicity
from pyspark.sql import functions as F

SPACE, WORD = re.compile(r"[\x20\x09-\x0D]+"), re.compile(r"[^\x20\x09-\x0D]+")


def test_equal_texts(spark, documents):
    groups = defaultdict(list)
    for row in documents.collect():
        groups[SPACE.sub(" ", row["text"] or "")].append(row["doc_id"])
    want = {(d, min(ids), len(ids), d == min(ids), hashlib.sha256(text.encode()).hexdigest())
            for text, ids in groups.items() for d in ids}
    for partitions in (1, 3, 16):
        assert {tuple(r) for r in exact_dedup.equal_texts(documents, partitions).collect()} == want
    assert exact_dedup.equal_texts(documents.limit(0)).count() == 0


def test_a_missing_id_is_kept_last(spark):
    rows = spark.createDataFrame([(None, "a"), (7, "a"), (3, "a"), (None, "b")], "doc_id long, text string")
    for partitions in (1, 16):
        got = exact_dedup.equal_texts(rows, partitions).where("kept").select("doc_id", "group_size")
        assert {tuple(r) for r in got.collect()} == {(3, 3), (None, 1)}


def test_a_large_group_of_equal_texts_spans_partitions(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "same text")
                                    .otherwise(F.concat(F.lit("own "), "id")).alias("text"))
    got = exact_dedup.equal_texts(docs, 8)
    assert got.where("kept").count() == 1001
    assert got.where("group_size = 2000 and keep_id = 1").count() == 2000


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    got = {r["node"]: r["root"] for r in components.roots(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)}
    assert components.roots(spark.createDataFrame([], "a long, b long")).count() == 0


def test_bit_links_find_every_pair(spark):
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 1 << 63, 30, dtype=np.uint64)
    prints = {int(c) ^ (1 << int(a)) ^ (1 << int(b)) for c in centres for a, b in rng.integers(0, 64, (12, 2))}
    prints = sorted(prints | {0, (1 << 64) - 1})
    root = {p: p for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for i, a in enumerate(prints):
        for b in prints[i + 1:]:
            if (a ^ b).bit_count() <= 2:
                root[find(b)] = find(a)
    signed = lambda p: p - (1 << 64) if p >> 63 else p
    rows = spark.createDataFrame([(signed(p),) for p in prints], "fp long")
    got = {r["node"]: r["root"] for r in components.roots(simhash.near_links(rows, 2)).collect()}
    want, mine = defaultdict(set), defaultdict(set)
    for p in prints:
        want[find(p)].add(signed(p))
        mine[got.get(signed(p), signed(p))].add(signed(p))
    assert sorted(map(sorted, want.values())) == sorted(map(sorted, mine.values()))


def test_near_duplicates(spark, documents):
    got = {r["doc_id"]: r for r in simhash.near_duplicates(documents).collect()}
    assert len(got) == documents.count()
    assert {got[i]["component_id"] for i in (0, 1, 2, 15)} == {0}
    assert {got[i]["fingerprint"] for i in (4, 5, 6)} == {"0" * 16}
    assert {got[i]["component_id"] for i in (4, 5, 6)} == {4} and got[8]["component_id"] == 7
    assert simhash.near_duplicates(documents.limit(0)).count() == 0


def test_quality_measures(documents):
    for row in documents.collect():
        text = row["text"] or ""
        words = WORD.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        inside = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i:i + 3])] > 1}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert quality.measures(row["text"]) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(inside))


@pytest.fixture(scope="module")
def labelled(spark, small):
    read = lambda name: spark.read.parquet(f"{small.replace('sf0.001', 'sf0.01')}/{name}.parquet")
    return read("documents"), read("labels")


def test_held_out_accuracy(spark, labelled):
    documents, labels = labelled
    held_out = F.col("doc_id") % 4 == 0
    known = labels.where(held_out)
    bad = quality.apply_rules(documents, quality.fit(documents, labels.where(~held_out)))
    right = bad.join(known.select("doc_id", F.col("quality").alias("y")), "doc_id") \
        .agg(F.avg(((F.col("quality") >= 0.5) == (F.col("y") == 1)).cast("int"))).first()[0]
    assert right > 0.9
    toxic = toxicity.score(documents, toxicity.fit(documents, labels.where(~held_out)))
    right = toxic.join(known, "doc_id").agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()[0]
    assert right > 0.9


def test_toxic_sentence_is_located():
    # made-up texts; only their documents are labelled
    clean = [f"The weather was fine on day {i}. We walked to the lake. It was quiet." for i in range(60)]
    toxic = [t.replace(*x) for t, x in zip(clean, 10 * [("We walked", "Blockhead, we walked"), (
        "It was", "That blockhead was"), ("The weather", "Blockhead weather")])]
    model = toxicity.train(clean + toxic, [0] * 60 + [1] * 30)
    score, found = toxicity.judge(model, "Nice to see you. What a blockhead! The lake was quiet.")
    assert score > 0.5 and [i for i, _ in found] == [1]
    assert toxicity.judge(model, None)[0] < 0.1 and toxicity.judge(model, "Good morning.")[0] < 0.5


def test_scores_of_odd_rows(spark, documents):
    no_labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    got = toxicity.score(documents, toxicity.fit(documents, no_labels))
    assert got.where("score < 0.5 and predicted = 0").count() == documents.count() and "kept" in got.columns
    kept = quality.apply_rules(documents, quality.fit(documents, no_labels))
    assert kept.where("kept").count() > 0 and kept.where("text is null and kept").count() == 0


def test_mix_meets_its_targets(spark, documents):
    plans = [curriculum.Schedule(((0.0, 7.5), (1.0, 2.5))), curriculum.Schedule(((0.0, 1.0), (0.5, 3.0), (1.0, 1.0)))]
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.concat(F.lit("s"), F.when(F.col("id") % 3 > 0, 0)
                                    .otherwise(F.col("id") % 7)).alias("source"),
                                    F.repeat(F.lit("w "), (F.col("id") % 50).cast("int")).alias("text"))
    got = curriculum.mix(docs, plans)
    sums = got.groupBy("source").agg(F.sum("taken").alias("t"), F.first("target").alias("target"),
                                     F.sum("size").alias("n"), F.first("source_size").alias("s")).collect()
    assert all(abs(r["t"] - r["target"]) <= 25 and r["n"] == r["s"] for r in sums)
    assert sum(r["target"] for r in sums) == pytest.approx(sum(r["n"] for r in sums))
    assert got.where("exists(positions, p -> p < 0 or p > 1) or size(positions) > 3").count() == 0
    assert sorted(got.collect()) == sorted(curriculum.mix(docs.repartition(7), plans).collect())
    order = curriculum.in_training_order(docs, got)
    assert order.columns == docs.columns and order.count() == got.agg(F.sum(F.size("positions"))).first()[0]
    assert curriculum.mix(documents, plans).count() == documents.count()
    assert curriculum.mix(documents.limit(0), plans).count() == 0


def test_shares_stop_at_the_limit():
    assert curriculum.shares([10, 1000, 0], [5, 1, 2]) == [30, 980, 0]
    assert curriculum.shares([100, 100], [1, 1]) == [100, 100]
