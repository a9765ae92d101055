"""Quality rules for documents: word counts, repetition, and a classifier trained on
labelled rows over hashed words and byte n-grams.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from leakledger.llm import ngrams
from leakledger.llm.common import append_columns
from leakledger.llm.toxicity import labelled_sample

ORDERS = (3, 5)
SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\v\f\r"
_TABLE = bytes(32 if c in SPACES else c for c in range(256))

#: Fixed limits of the rules.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_PROBABILITY = 0.5


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def probability(self, text: str | None) -> float:
        """Calibrated probability that a text is of good quality."""
        total, count = 0.0, 0
        for data, size in ngrams.chunks((text or "").encode("utf-8", "replace").translate(_TABLE), b" "):
            values = ngrams.weights_at(data, size, ORDERS, self.weights)
            total, count = total + float(values.sum()), count + len(values)
        z = self.slope * (self.bias + total / max(1, count)) + self.shift
        return float(1 / (1 + np.exp(-np.clip(z, -50, 50))))


def _descend(gradient, size: int, rounds: int, rate: float) -> np.ndarray:
    """Adagrad from zero."""
    w, sums = np.zeros(size), np.full(size, 1e-12)
    for _ in range(rounds):
        g = gradient(w)
        sums += g * g
        w -= rate * g / np.sqrt(sums)
    return w


def train(texts: list[str | None], labels: list[int], class_weight: tuple[float, float] = (1, 1),
          rounds: int = 80, decay: float = 1e-6) -> QualityModel:
    """Logistic regression on a text's mean feature weight; every fifth row is held back to
    fit the calibration (slope and shift of the log-odds). Without both labels every text
    counts as good.
    """
    y = np.asarray(labels, float)
    n_slots = 1 << ngrams.SLOTS_LOG2
    if not 0 < y.sum() < len(y):
        return QualityModel(np.zeros(n_slots, np.float32), 0.0, 0.0, 20.0)
    rows, slots, values = [], [], []
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "replace").translate(_TABLE)
        found = [s for part in ngrams.chunks(data, b" ") for s, _ in ngrams.features(*part, ORDERS)]
        if found:
            slot, times = np.unique(np.concatenate(found), return_counts=True)
            rows.append(np.full(len(slot), i, np.int32))
            slots.append(slot)
            values.append((times / len(data)).astype(np.float32))
    if not rows:
        return QualityModel(np.zeros(n_slots, np.float32), 0.0, 0.0, 20.0)
    rows, slots, values = map(np.concatenate, (rows, slots, values))
    names, slots = np.unique(slots, return_inverse=True)
    cost = np.where(y == 1, class_weight[1], class_weight[0])
    held = np.arange(len(y)) % 5 == 4
    if len(set(y[~held])) < 2 or len(set(y[held])) < 2:
        held[:] = False
    fit_cost = np.where(held, 0, cost) / max(1, (~held).sum())

    def logits(w: np.ndarray) -> np.ndarray:
        return w[-1] + np.bincount(rows, w[slots] * values, len(y))

    def gradient(w: np.ndarray) -> np.ndarray:
        g = (1 / (1 + np.exp(-np.clip(logits(w), -50, 50))) - y) * fit_cost
        return np.append(np.bincount(slots, g[rows] * values, len(names)) + decay * w[:-1],
                         g.sum())

    w = _descend(gradient, len(names) + 1, rounds, 0.5)
    z, use = logits(w), held if held.any() else ~held

    def calibration(ab: np.ndarray) -> np.ndarray:
        p = 1 / (1 + np.exp(-np.clip((1 + ab[0]) * z + ab[1], -50, 50)))
        g = (p - y) * cost * use / use.sum()
        return np.array([(g * z).sum() + 1e-3 * ab[0], g.sum() + 1e-3 * ab[1]])

    slope, shift = _descend(calibration, 2, 300, 0.1)
    weights = np.zeros(n_slots, np.float32)
    weights[names] = w[:-1]
    return QualityModel(weights, float(w[-1]), 1 + float(slope), float(shift))


def fit(documents: DataFrame, labels: DataFrame, per_class: int = 1_000) -> QualityModel:
    """Train on at most per_class good and as many bad labelled documents.

    labels: doc_id, quality (0 or 1; other values and unlabelled documents are ignored).
    """
    return train(*labelled_sample(documents, labels, "quality", per_class))


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window which the text holds twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    covered, upto = 0, 0
    for i, window in enumerate(windows):
        if times[window] > 1:
            covered += i + 3 - max(i, upto)
            upto = i + 3
    return covered


def measures(text: str | None) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a text.

    Words are runs of anything but ASCII white space; n_dup_lines counts lines with a word
    that equal an earlier line.
    """
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    lines = [x for x in data.split(b"\n") if x.strip()]
    without = lambda signs: len(data) - len(data.translate(None, signs))
    return (len(words), len(text or "") - without(SPACES), without(SYMBOLS),
            len(lines) - len(set(lines)), repeated_words(words))


def apply_rules(documents: DataFrame, model: QualityModel) -> DataFrame:
    """documents with their measures, base_failed, quality (probability) and kept.

    base_failed: fewer than 50 words, or more than half of them in repeated windows. Other
    documents are kept if the model gives them a probability of 0.5 or more. A null text
    counts as empty and fails.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def compute(texts: list) -> tuple:
        columns = [[] for _ in range(8)]
        for text in texts:
            found = measures(text)
            failed = found[0] < MIN_WORDS or 100 * found[4] > MAX_REPEATED_PERCENT * found[0]
            p = sent.value.probability(text)
            for column, value in zip(columns, (*found, failed, p,
                                               not failed and p >= MIN_PROBABILITY)):
                column.append(value)
        return tuple(columns)

    return append_columns(
        documents, "text", compute,
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, quality double, kept boolean")
