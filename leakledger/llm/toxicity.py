"""Toxicity by multiple-instance learning: a document is a bag of sentences.

Only documents carry labels. Each sentence gets a probability from hashed word and n-gram
features; a document is toxic unless all its sentences are clean (noisy-or), so training
on document labels finds the sentences that explain them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakledger.llm import ngrams
from leakledger.llm.common import append_columns

#: Byte n-grams; they cover inflected and compound forms that training never saw.
ORDERS = (4, 6)

# ends of sentences become line feeds, other ASCII signs become spaces
_TABLE = bytes(10 if chr(c) in ".!?\n" else 32 if c < 128 and not chr(c).isalnum() else c
               for c in range(256))


@dataclass
class SentenceModel:
    weights: np.ndarray
    bias: float


def _plain(text: str | None) -> bytes:
    return (text or "").lower().encode("utf-8", "replace").translate(_TABLE)


def _sentence_starts(data: bytes) -> np.ndarray:
    ends = np.flatnonzero(np.frombuffer(data, np.uint8) == ngrams.NEWLINE) + 1
    return np.concatenate(([0], ends[ends < len(data)]))


def _softplus(z: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, z)


def train(texts: list[str | None], labels: list[int], class_weight: tuple[float, float] = (1, 1),
          rounds: int = 400, rate: float = 0.3, decay: float = 2e-3) -> SentenceModel:
    """Fit sentence weights to document labels through the noisy-or.

    Only features that are clearly more frequent in toxic documents get a weight; the rest
    can't locate a toxic sentence. Without both labels the model finds nothing toxic.
    class_weight makes up for classes sampled at different rates (clean, toxic).
    """
    y = np.asarray(labels, float)
    n_slots = 1 << ngrams.SLOTS_LOG2
    if not 0 < y.sum() < len(y):
        return SentenceModel(np.zeros(n_slots, np.float32), -20.0)
    seen, slots, sentences, bags, count = np.zeros((2, n_slots)), [], [], [], 0
    for doc, text in enumerate(texts):
        own = []
        for data, size in ngrams.chunks(_plain(text), b"\n"):
            starts = _sentence_starts(data[:size])
            for found, where in ngrams.features(data, size, ORDERS):
                place = np.arange(size)[where] if isinstance(where, slice) else where
                slots.append(found)
                sentences.append((np.searchsorted(starts, place, "right") - 1 + count)
                                 .astype(np.int32))
                own.append(found)
            bags += [doc] * len(starts)
            count += len(starts)
        if own:
            seen[int(y[doc]), np.unique(np.concatenate(own))] += 1
    if not count:
        return SentenceModel(np.zeros(n_slots, np.float32), -20.0)
    toxic, clean = seen[1] / y.sum(), seen[0] / (len(y) - y.sum())
    useful = (seen[1] >= 3) & (toxic > 3 * clean)
    slots, sentences = np.concatenate(slots), np.concatenate(sentences)
    of_use = useful[slots]
    # a feature counts once per sentence
    pairs = np.unique(sentences[of_use].astype(np.int64) << ngrams.SLOTS_LOG2 | slots[of_use])
    slots, sentences = pairs & (n_slots - 1), pairs >> ngrams.SLOTS_LOG2
    names, slots = np.unique(slots, return_inverse=True)
    bags = np.asarray(bags)
    cost = np.where(y == 1, class_weight[1], class_weight[0]) / len(y)
    w, b, sums, sum_b = np.zeros(len(names)), -6.0, np.full(len(names), 1e-8), 1e-8
    for _ in range(rounds):
        z = b + np.bincount(sentences, w[slots], count)
        p = 1 / (1 + np.exp(-z))
        clean_log = -np.bincount(bags, _softplus(z), len(y))
        odds = np.exp(clean_log) / np.maximum(-np.expm1(clean_log), 1e-9)
        g = np.where(y == 1, -odds, 1.0)[bags] * p * cost[bags]
        gw = np.bincount(slots, g[sentences], len(names)) + decay * w / len(y)
        gb = g.sum()
        sums += gw * gw
        sum_b += gb * gb
        w -= rate * gw / np.sqrt(sums)
        b -= rate * gb / np.sqrt(sum_b)
    weights = np.zeros(n_slots, np.float32)
    weights[names] = w
    return SentenceModel(weights, float(b))


def judge(model: SentenceModel, text: str | None,
          report: float = 0.5) -> tuple[float, list[tuple[int, float]]]:
    """A text's score, and number and score of each sentence that reaches report."""
    clean_log, found, count = 0.0, [], 0
    for data, size in ngrams.chunks(_plain(text), b"\n"):
        starts = _sentence_starts(data[:size])
        z = model.bias + np.add.reduceat(ngrams.weights_at(data, size, ORDERS, model.weights), starts)
        clean_log -= float(_softplus(z).sum())
        for i in np.flatnonzero(z >= np.log(report / (1 - report))):
            found.append((count + int(i), float(1 / (1 + np.exp(-z[i])))))
        count += len(starts)
    return float(-np.expm1(clean_log)), found


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str,
                    per_class: int) -> tuple[list, list, tuple[float, float]]:
    """Texts and labels of at most per_class documents of each class, in the order of a hash
    of their id, and the weights that restore the classes' shares.

    Only the bounded list of ids is broadcast and only its texts reach the driver.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()) \
        .groupBy("doc_id").agg(F.max(label).cast("int").alias("y"))
    sizes = {r["y"]: r["count"] for r in known.groupBy("y").count().collect()}
    spread = F.xxhash64("doc_id")
    chosen = None
    for y in (0, 1):
        part = known.where(F.col("y") == y).orderBy(spread, "doc_id").limit(per_class)
        chosen = part if chosen is None else chosen.unionByName(part)
    rows = sorted(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").collect(),
                  key=lambda r: (r["doc_id"], r["text"] is not None, r["text"]))
    got = [sum(r["y"] == y for r in rows) for y in (0, 1)]
    weight = tuple(sizes.get(y, 0) / max(1, got[y]) for y in (0, 1))
    mean = sum(w * n for w, n in zip(weight, got)) / max(1, len(rows)) or 1.0
    return [r["text"] for r in rows], [r["y"] for r in rows], \
        (weight[0] / mean, weight[1] / mean)


def fit(documents: DataFrame, labels: DataFrame, per_class: int = 2_000) -> SentenceModel:
    """Train on at most per_class toxic and as many clean labelled documents.

    labels: doc_id, toxic (0 or 1; other values and unlabelled documents are ignored).
    """
    texts, y, weight = labelled_sample(documents, labels, "toxic", per_class)
    return train(texts, y, weight)


def score(documents: DataFrame, model: SentenceModel) -> DataFrame:
    """documents with score (0 to 1), predicted (1 from a score of 0.5 on) and
    toxic_sentences: position in the text and score of each sentence scored 0.5 or more.

    Sentences end at . ! ? or a line feed. A null text is scored like an empty one: 0.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def compute(texts: list) -> tuple:
        scores, found = zip(*(judge(sent.value, t) for t in texts)) if texts else ((), ())
        return (scores, [int(s >= 0.5) for s in scores],
                [[{"sentence": i, "score": p} for i, p in x] for x in found])

    return append_columns(documents, "text", compute, "score double, predicted int, "
                          "toxic_sentences array<struct<sentence: int, score: double>>")
