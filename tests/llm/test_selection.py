"""Resampling, the audit of filters and benchmark passages against plain Python."""
import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from leakledger.llm import contamination, filter_audit, jobs, resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(UPPER))


@pytest.fixture(scope="module")
def benchmark(spark):
    """Made-up items: long, short, repeated, blank and without an id."""
    long = " ".join(f"word{i % 37} and{i % 11}" for i in range(8, 30))
    rows = [(0, long), (1, "café NAÏVE"), (2, "one"), (3, None), (4, " !?"), (None, "nul sep"),
            (5, "x y x y x y x y x y x y"), (6, long), (7, "it s a b"), (10, "a " * 9 + "c d e f")]
    return spark.createDataFrame(rows, "item_id long, text string")


def overlap(documents, items):
    """Per document: words, words in a passage, ids of the items found."""
    runs = defaultdict(set)
    for item, text in items:
        own = words(text)
        size = min(10, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            runs[tuple(own[i:i + size])].add(item)
    sizes, out = {len(r) for r in runs}, []
    for doc, text in documents:
        own, hit, found = words(text), set(), set()
        for size in sizes:
            for i in range(len(own) - size + 1):
                if (run := tuple(own[i:i + size])) in runs:
                    hit |= set(range(i, i + size))
                    found |= runs[run]
        ids = sorted(str(i) for i in found if i is not None)
        out.append((doc, len(own), len(hit), len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(),
                    bool(hit)))
    return sorted(out, key=str)


def plain(df, *columns):
    return [tuple(r) for r in df.select(*columns).collect()]


@pytest.fixture(scope="module")
def odd_folder(spark, documents, benchmark, tmp_path_factory):
    """The made-up tables as stored ones, with a repeated row, nulls and labels of every kind."""
    folder = str(tmp_path_factory.mktemp("tables"))
    docs = documents.selectExpr("*", "case when doc_id % 4 > 0 then 'l' || doc_id % 2 end lang")
    nulls = spark.createDataFrame([(None,) * 6], docs.schema)
    docs.unionByName(docs.where("doc_id = 3")).unionByName(nulls).write.parquet(f"{folder}/documents.parquet")
    benchmark.write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(0, 1, 0), (1, 1, 1), (2, None, 1), (3, 0, 0), (12, 1, 1), (None, 1, 1), (3, 1, 0)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(params=["odd_folder", "small"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_benchmark_passages(spark, folder):
    got = jobs.benchmark_overlap(spark, folder)
    want = overlap(*(plain(spark.read.parquet(f"{folder}/{t}.parquet"), i, "text")
                     for t, i in (("documents", "doc_id"), ("benchmark", "item_id"))))
    assert sorted(plain(got, *got.columns[:6]), key=str) == want
    assert any(row[5] for row in want) and not all(row[5] for row in want)


def test_no_documents_or_no_benchmark(spark, documents, benchmark):
    assert contamination.contaminated(documents.limit(0), benchmark).count() == 0
    assert contamination.contaminated(documents, benchmark.limit(0)).where("size(spans) > 0").count() == 0


def test_every_shared_passage_is_found(spark):
    """Passages of exactly the guaranteed length, at any place and among few distinct words."""
    pick = np.random.default_rng(11)
    draw = lambda n, kinds: [f"w{i}" for i in pick.integers(0, kinds, n)]
    items = [(i, " ".join(draw(30, 3 if i % 2 else 500))) for i in range(30)]
    docs = []
    for i, (_, text) in enumerate(items * 4):
        at, own = int(pick.integers(0, 21)), draw(60, 900)
        own[i % 60:i % 60] = text.split()[at:at + (10 if i % 3 else 9)]
        docs.append((i, " ".join(own)))
    got = contamination.contaminated(spark.createDataFrame(docs, "doc_id long, text string"),
                                     spark.createDataFrame(items, "item_id long, text string")).collect()
    want = {row[0]: row for row in overlap(docs, items)}
    for row in got:
        assert sum(e - s for s, e in row["spans"]) == want[row["doc_id"]][2]
        assert len(row["items"]) == want[row["doc_id"]][3]


def resampled(documents, target, percent=10):
    """doc_id, n_features, weight, score and rank, by the definition."""
    bucket = lambda w: zlib.crc32(w.encode()) % 10_000
    s, t = (Counter(bucket(w) for text in texts for w in words(text))
            for texts in ([text for _, text in documents], target))
    n, m = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (n + 10_000) / ((s[b] + 1) * (m + 10_000))))
    rows = []
    for doc, text in documents:
        own = [bucket(w) for w in words(text)]
        h = int(hashlib.sha256(f"2024:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, own))
        rows.append((doc, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + .5) / 2**32)))))
    able = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[3], r[0] is None, r[0], r[2]))
    drawn = len(able) * percent // 100
    out = [(*r, i if i <= drawn else None) for i, r in enumerate(able, 1)]
    return sorted(out + [(*r, None) for r in rows if r[1] < 20], key=str)


def test_resampling(spark, folder):
    got = jobs.resampled_documents(spark, folder)
    docs = plain(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id", "text")
    target = [r[0] for r in plain(spark.read.parquet(f"{folder}/benchmark.parquet"), "text")]
    assert sorted(plain(got, "doc_id", "n_features", "weight", "score", "rank"), key=str) == resampled(docs, target)


def test_resampling_half_of_odd_rows(spark, documents, benchmark):
    got = resampling.resample(documents, benchmark, percent=50, least_words=1).where("rank is not null")
    assert sorted(r["rank"] for r in got.collect()) == list(range(1, documents.where(
        "text rlike '[a-zA-Z0-9é日]'").count() // 2 + 1))
    assert resampling.resample(documents.limit(0), benchmark).count() == 0
    assert resampling.resample(documents, benchmark.limit(0)).count() == documents.count()


@pytest.mark.parametrize("longest", [1, 2, 3])
def test_features_are_runs_of_words(longest):
    texts = ["a b a b c", None, "", "B a", "é,É-x1", "one", "a b a"]
    rows, buckets = resampling.feature_buckets(pa.array(texts, pa.string()), longest)
    want = Counter()
    for i, text in enumerate(texts):
        own = words(text)
        want.update((i, zlib.crc32(" ".join(own[k:k + n]).encode()) % resampling.BUCKETS)
                    for n in range(1, longest + 1) for k in range(len(own) - n + 1))
    assert Counter(zip(rows.tolist(), buckets.tolist())) == want


def audited(documents, labels):
    """The audit by running the filters one after another, in every order."""
    good, toxic = ({d for d, *y in labels if d is not None and y[k] == 1} for k in (0, 1))
    by_text = defaultdict(list)
    for doc, text, _ in documents:
        by_text[text or ""].append(math.inf if doc is None else doc)
    parts = defaultdict(list)
    for doc, text, lang in documents:
        text = text or ""
        own = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(own) < 200, "B": 100 * len(set(own)) < 50 * len(own),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                 "E": min(by_text[text]) < (math.inf if doc is None else doc)}
        parts[lang or ""].append((doc, {f for f, failed in fails.items() if failed}))
    rows = []
    for part, docs in parts.items():
        total, steps = Counter(), []
        for order in permutations("ABCDE"):
            left = docs
            for step, f in enumerate(order, 1):
                gone = [d for d, failed in left if f in failed]
                left = [x for x in left if f not in x[1]]
                total[f] += len(gone)
                steps.append((part, "".join(order), step, len(left), len(gone),
                              sum(f in x for _, x in docs) - len(gone), sum(x == {f} for _, x in docs),
                              sum(d in good for d in gone), sum(d in toxic for d in gone), f))
        rows += [(*x[:-1], total[x[-1]]) for x in steps]
    return sorted(rows)


def test_filter_audit(spark, folder):
    got = jobs.filter_interactions(spark, folder)
    read = lambda t, *c: plain(spark.read.parquet(f"{folder}/{t}.parquet"), *c)
    want = audited(read("documents", "doc_id", "text", "lang"), read("labels", "doc_id", "quality", "toxic"))
    assert got.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                           "good_lost", "toxic_lost", "shapley"]
    assert sorted(map(tuple, got.collect())) == want


def test_filter_audit_of_nothing(spark, small):
    read = lambda t: spark.read.parquet(f"{small}/{t}.parquet").limit(0)
    assert filter_audit.audit(read("documents"), read("labels")).count() == 0
