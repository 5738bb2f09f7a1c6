"""Line labelling of texts as content or boilerplate, and retention by content share.

A linear-chain conditional random field with two labels reads the features of
each line and of the change from line to line. Viterbi decoding marks every
line; a text stays if at least half of its words stand in content lines and it
passes two plain rules (enough words, not too much repetition).

Null and empty texts have no words, so they fail the first rule. If the training rows don't hold both
labels, all lines count as content.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marlin.llm.texts import add_columns, keep_rows

BLANKS, SYMBOLS = b" \t\n\x0b\x0c\r", b"#*$%&|<>"
_UPPER, _LOWER, _DIGITS = bytes(range(65, 91)), bytes(range(97, 123)), b"0123456789"
_MARKS = b"!?*#$%&|<>~^=+_/\\{}[]@"
_CONTINUATION = bytes(range(0x80, 0xC0))

#: Words in a window that counts as repeated when it occurs again.
REPEAT_WINDOW = 8
#: Lines in one training sequence; longer texts give several.
CHAIN = 48


def repeated_words(words: list[bytes]) -> int:
    """How many words stand in 8-word windows that occur at least twice in the text."""
    n = len(words) - REPEAT_WINDOW + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    rolled = np.zeros(n, np.uint64)
    for k in range(REPEAT_WINDOW):
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + (codes[k : k + n] ^ (codes[k : k + n] >> np.uint64(29)))
    order = np.argsort(rolled, kind="stable")
    same = rolled[order[1:]] == rolled[order[:-1]]
    if not same.any():
        return 0
    twice = np.zeros(n, bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    cover = np.zeros(len(words) + 1, np.int64)
    at = np.flatnonzero(twice)
    np.add.at(cover, at, 1)
    np.add.at(cover, at + REPEAT_WINDOW, -1)
    return int((np.cumsum(cover) > 0).sum())


def line_features(line: bytes, words: list[bytes], seen: bool) -> tuple[float, ...]:
    """What the field sees of a line with words: shares of characters and words, length, shape."""
    n, k = len(line), len(words)
    count = lambda chars: n - len(line.translate(None, chars))
    upper, marks = count(_UPPER), count(_MARKS)
    return (
        1.0,
        min(k, 60) / 60,
        min((n - k + 1) / k, 20) / 20,
        upper / n,
        min(marks / k, 2.0),
        min(count(_DIGITS) / n, 0.5),
        1 - len(set(words)) / k,
        float(line[-1:] in b".!?:;\"'"),
        float(seen),
    )


N_FEATURES = 9


@dataclass
class LineModel:
    """Weights of the field: ``line`` scores label 1 (boilerplate) from features, ``change`` scores label pairs."""

    line: np.ndarray
    change: np.ndarray
    start: np.ndarray

    def boilerplate(self, features: list[tuple[float, ...]]) -> list[int]:
        """The most likely labels of consecutive lines (Viterbi)."""
        if not features:
            return []
        scores = (np.array(features) @ self.line).tolist()
        (stay0, to1), (to0, stay1) = self.change.tolist()
        zero, one = self.start[0], self.start[1] + scores[0]
        back = []
        for score in scores[1:]:
            from0, from1 = (zero + stay0 < one + to0), (zero + to1 < one + stay1)
            back.append((from0, from1))
            zero, one = (one + to0 if from0 else zero + stay0), (one + stay1 if from1 else zero + to1) + score
        label = int(one > zero)
        labels = [label]
        for step in reversed(back):
            label = int(step[label])
            labels.append(label)
        return labels[::-1]


def _lines(text: bytes) -> tuple[list[tuple[float, ...]], list[int], int]:
    """Features and number of words of each line that has words; how many of them repeat an earlier one."""
    features, sizes, seen = [], [], set()
    for line in text.split(b"\n"):
        words = line.split()
        if words:
            features.append(line_features(line, words, line in seen))
            sizes.append(len(words))
            seen.add(line)
    return features, sizes, len(sizes) - len(seen)


def fit_chain(x: np.ndarray, lengths: np.ndarray, labels: np.ndarray, steps: int = 120, ridge: float = 1e-3) -> LineModel:
    """Maximise the mean conditional log-likelihood of label chains by gradient steps (Adam).

    ``x`` is (chains, lines, features), padded after ``lengths`` lines; ``labels`` is (chains, lines).
    """
    n, most, f = x.shape
    inside = np.arange(most) < lengths[:, None]
    pair_inside = inside[:, 1:]
    rows = np.arange(n)
    true_pairs = np.zeros((2, 2))
    np.add.at(true_pairs, (labels[:, :-1][pair_inside], labels[:, 1:][pair_inside]), 1)
    true_line = np.einsum("ntf,nt->f", x, labels * inside)
    true_start = np.bincount(labels[:, 0], minlength=2).astype(float)
    theta, m, v = np.zeros(f + 6), np.zeros(f + 6), np.zeros(f + 6)
    total = inside.sum()
    for step in range(1, steps + 1):
        line, change, start = theta[:f], theta[f : f + 4].reshape(2, 2), theta[f + 4 :]
        emit = np.zeros((n, most, 2))
        emit[:, :, 1] = x @ line
        ahead, behind = np.zeros((n, most, 2)), np.zeros((n, most, 2))
        ahead[:, 0] = start + emit[:, 0]
        for t in range(1, most):
            ahead[:, t] = np.logaddexp(ahead[:, t - 1, :1] + change[0], ahead[:, t - 1, 1:] + change[1]) + emit[:, t]
        for t in range(most - 2, -1, -1):
            after = behind[:, t + 1] + emit[:, t + 1]
            new = np.logaddexp(change[:, 0] + after[:, :1], change[:, 1] + after[:, 1:])
            behind[:, t] = np.where(inside[:, t + 1, None], new, 0)
        norm = np.logaddexp(*ahead[rows, lengths - 1].T)
        one = np.exp(ahead[:, :, 1] + behind[:, :, 1] - norm[:, None]) * inside
        pairs = ahead[:, :-1, :, None] + change + (behind + emit)[:, 1:, None, :] - norm[:, None, None, None]
        expected = (np.exp(np.where(pair_inside[:, :, None, None], pairs, -np.inf))).sum(axis=(0, 1))
        first = np.array([n - one[:, 0].sum(), one[:, 0].sum()])
        slope = np.concatenate(
            (true_line - np.einsum("ntf,nt->f", x, one), (true_pairs - expected).ravel(), true_start - first)
        ) / total - ridge * theta
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
        theta = theta + 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return LineModel(theta[:f], theta[f : f + 4].reshape(2, 2), theta[f + 4 :])


def train(labelled: DataFrame, text: str = "text", label: str = "quality", texts: int = 1000, longest: int = 20_000) -> LineModel:
    """Fit the field to a bounded sample: up to ``texts`` good (label 1) and bad (0) texts, chosen by hash.

    Lines of bad texts are taken as boilerplate and lines of good texts as content. Texts in the sample
    have at most ``longest`` bytes.
    """
    rows = labelled.select(labelled[text].alias("text"), labelled[label].alias("label")).distinct()
    rows = rows.where((F.octet_length("text") <= longest) & (F.octet_length("text") > 0))
    chains, marks = [], []
    for value in (0, 1):
        sample = rows.where(F.col("label") == value).orderBy(F.xxhash64("text"), "text").limit(texts).collect()
        for row in sample:
            features = _lines(row["text"].encode())[0]
            for k in range(0, len(features), CHAIN):
                chains.append(features[k : k + CHAIN])
                marks.append(1 - value)
    if len(set(marks)) < 2:
        return LineModel(np.zeros(N_FEATURES), np.zeros((2, 2)), np.array([1.0, 0.0]))
    lengths = np.array([len(c) for c in chains])
    x = np.zeros((len(chains), max(lengths), N_FEATURES))
    for row, chain in zip(x, chains):
        row[: len(chain)] = chain
    return fit_chain(x, lengths, np.repeat(np.array(marks)[:, None], max(lengths), axis=1))


FIELDS = [
    *(T.StructField(c, T.LongType()) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
    T.StructField("base_failed", T.BooleanType()),
    T.StructField("kept", T.BooleanType()),
    T.StructField("content_share", T.DoubleType()),
]


def examine(text: bytes, model: LineModel) -> tuple:
    """The values of FIELDS for one UTF-8 text."""
    words = text.split()
    features, sizes, n_dup_lines = _lines(text)
    visible = text.translate(None, BLANKS)
    n_repeat = repeated_words(words)
    failed = len(words) < 20 or 100 * n_repeat > 30 * len(words)
    labels = model.boilerplate(features)
    share = sum(n for n, bad in zip(sizes, labels) if not bad) / len(words) if words else 0.0
    return (
        len(words),
        len(visible.translate(None, _CONTINUATION)),
        len(visible) - len(visible.translate(None, SYMBOLS)),
        n_dup_lines,
        n_repeat,
        failed,
        not failed and share >= 0.5,
        share,
    )


def assess(docs: DataFrame, model: LineModel, keep: list[str], text: str = "text") -> DataFrame:
    """``keep`` columns of ``docs`` and, for each whole text, its counts, the verdict ``kept`` and content_share."""
    return add_columns(docs, keep, text, FIELDS, lambda: lambda texts: zip(*[examine(t, model) for t in texts]))


def drop_boilerplate(docs: DataFrame, model: LineModel, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that the rules and the line labels keep."""
    kept = [f.name for f in FIELDS].index("kept")
    return keep_rows(docs, text, lambda: lambda texts: [examine(t, model)[kept] for t in texts])
