"""A quality scorer for texts that learns without labels.

Several simple labellers each vote on a text: good, bad or no opinion. Their
accuracies aren't known, but they overlap, so expectation-maximisation finds
them from how often every pattern of votes occurs in the whole corpus. The
resulting probabilities of good quality label a bounded sample of texts, and a
linear scorer over hashed byte trigrams and word shapes learns them. It scores
every text, also those on which no labeller has an opinion.

Null and empty texts have no features and get the scorer's constant alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marlin.llm.texts import add_columns

BUCKETS = 1 << 15
LABELLERS = ("repetition", "marks", "capitals", "separators", "sentences", "echoes")
_MARKS, _UPPER = b"*#$%&!|<>^~=+", bytes(range(65, 91))


def measures(text: bytes) -> tuple[float, ...]:
    """What the labellers look at: one number for each of LABELLERS."""
    words = text.split()
    n, size = max(len(words), 1), max(len(text), 1)
    share = lambda chars: len(text) - len(text.translate(None, chars))
    equal = lambda gap: sum(map(bytes.__eq__, words, words[gap:])) / n
    return (equal(1), share(_MARKS) / n, share(_UPPER) / size, text.count(b" | ") / n, text.count(b".") / n, equal(2))


def votes(measured: tuple[float, ...]) -> list[int]:
    """1 for good, 0 for bad and 2 for no opinion, from each labeller."""
    repetition, marks, capitals, separators, sentences, echoes = measured
    between = lambda value, good, bad: 1 if value <= good else 0 if value >= bad else 2
    return [
        between(repetition, 0.02, 0.15),
        between(marks, 0.05, 0.35),
        between(capitals, 0.08, 0.3),
        between(separators, 0.01, 0.2),
        1 if 0.03 <= sentences <= 0.35 else 0 if sentences < 0.005 else 2,
        between(echoes, 0.05, 0.15),
    ]


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Probability of good quality for each pattern of votes, and how each labeller votes on both kinds.

    The second result is (kind, labeller, vote). The start takes every labeller to be right in most of
    its votes, which settles which kind is the good one.
    """
    n = patterns.shape[1]
    vote = np.stack([patterns == v for v in range(3)], axis=2).astype(float)
    table = np.tile(np.array([[0.3, 0.3, 0.4], [0.02, 0.6, 0.38]])[:, None, :], (1, n, 1))
    good = 0.8
    for _ in range(rounds):
        logs = np.einsum("plv,klv->pk", vote, np.log(table)) + np.log([1 - good, good])
        chance = 1 / (1 + np.exp(np.clip(logs[:, 0] - logs[:, 1], -50, 50)))
        weight = np.stack([1 - chance, chance]) * counts
        table = np.einsum("kp,plv->klv", weight, vote) + 0.5
        table /= table.sum(axis=2, keepdims=True)
        good = float(np.clip(weight[1].sum() / counts.sum(), 0.001, 0.999))
    return chance, table


def hashed(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and their weights, which have unit length: byte trigrams and coarse measures."""
    b = np.frombuffer(text, np.uint8).astype(np.uint32)
    if len(b) < 3:
        return np.empty(0, np.int64), np.empty(0)
    code = (b[:-2] * np.uint32(0x9E3779B1) ^ b[1:-1] * np.uint32(0x85EBCA77) ^ b[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(17)
    counts = np.bincount(code, minlength=BUCKETS)
    at = np.flatnonzero(counts)
    weight = np.sqrt(counts[at])
    shapes = [hash_name(name, min(int(m * 20), 20)) for name, m in zip(LABELLERS[:5], measures(text))]
    return np.append(at, shapes), np.append(weight / np.sqrt(len(code)), np.full(len(shapes), 0.5))


def hash_name(name: str, level: int) -> int:
    """Feature number, beyond those of trigrams, of a measure at one of 21 levels."""
    return BUCKETS + LABELLERS.index(name) * 21 + level


@dataclass
class QualityModel:
    """Weights by feature number, the constant, and the probability of good quality by pattern of votes."""

    weights: np.ndarray
    constant: float
    patterns: dict[int, float]

    def scores(self, texts: list[bytes]) -> list[float]:
        out = []
        for text in texts:
            at, weight = hashed(text)
            out.append(float(1 / (1 + np.exp(-np.clip(self.weights[at] @ weight + self.constant, -30, 30)))))
        return out


def _pattern(text: bytes) -> int:
    return sum(v * 3**k for k, v in enumerate(votes(measures(text))))


def train(docs: DataFrame, text: str = "text", texts: int = 4000, longest: int = 20_000, passes: int = 12) -> QualityModel:
    """Fit a model to ``docs`` without labels.

    Votes are counted over all texts. The scorer learns from up to ``texts`` of them, half with each
    verdict where there are enough, chosen by a hash of the text among those of at most ``longest`` bytes.
    """
    field = [T.StructField("pattern", T.IntegerType())]
    voted = add_columns(docs, [], text, field, lambda: lambda batch: [[_pattern(t) for t in batch]])
    found = voted.groupBy("pattern").count().collect()  # at most 3^6 rows
    if not found:
        return QualityModel(np.zeros(BUCKETS + 21 * len(LABELLERS)), 0.0, {})
    codes = np.array([r["pattern"] for r in found])
    chance, _ = estimate(codes[:, None] // 3 ** np.arange(len(LABELLERS)) % 3, np.array([r["count"] for r in found]))
    patterns = dict(zip(codes.tolist(), chance.tolist()))
    share = 2 * texts / sum(r["count"] for r in found)
    sample = docs.select(docs[text].alias("text")).where((F.octet_length("text") <= longest) & (F.octet_length("text") > 0))
    sample = sample.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(share * (1 << 30))).distinct()
    sample = [r["text"].encode() for r in sample.orderBy(F.xxhash64("text"), "text").limit(4 * texts).collect()]
    labels = np.array([patterns.get(_pattern(t), 0.5) for t in sample])
    chosen = [k for side in (labels >= 0.5, labels < 0.5) for k in np.flatnonzero(side)[: texts // 2]]
    rows = [(*hashed(sample[k]), labels[k]) for k in chosen]
    weights, constant = np.zeros(BUCKETS + 21 * len(LABELLERS)), 0.0
    order = np.random.default_rng(7)
    squares = np.full(len(weights), 1e-2)
    for _ in range(passes):
        for k in order.permutation(len(rows)):
            at, weight, target = rows[k]
            slope = 1 / (1 + np.exp(-np.clip(weights[at] @ weight + constant, -30, 30))) - target
            squares[at] += (slope * weight) ** 2
            weights[at] -= 0.3 * slope * weight / np.sqrt(squares[at])
            constant -= 0.02 * slope
    return QualityModel(weights, constant, patterns)


def score(docs: DataFrame, model: QualityModel, keep: list[str], text: str = "text") -> DataFrame:
    """``keep`` columns of ``docs`` and the quality ``score`` (0 to 1) of each whole text."""
    return add_columns(docs, keep, text, [T.StructField("score", T.DoubleType())], lambda: lambda texts: [model.scores(texts)])
