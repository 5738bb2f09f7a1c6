"""Toxic texts by compression distance to two zstandard dictionaries.

Both dictionaries hold the same ordinary running text; the toxic one also holds
the word stems that toxic documents have far more often. A window of a text
that the toxic dictionary packs into fewer bytes therefore contains such stems.
A logistic curve, calibrated on labelled documents that had no part in the
dictionaries, turns the windows' differences into a score.

Null and empty texts have no windows and get the score of a text without any
difference. Without toxic documents to learn from, every text gets a score below one half.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marlin.llm.texts import add_columns, keep_rows

#: Bytes in a window at least; it ends with the word that is open there.
WINDOW = 96
#: Bytes of ordinary running text in both dictionaries.
SHARED_TEXT = 100_000


def normalised(text: bytes) -> bytes:
    """The words of a text in lower case (A-Z), each between single spaces."""
    return b" " + b" ".join(text.lower().split()) + b" "


def windows(text: bytes) -> list[bytes]:
    """A normalised text cut at spaces into stretches of WINDOW bytes or a little more."""
    cuts, at, n = [0], 0, len(text)
    while at < n:
        at = text.find(b" ", at + WINDOW)
        at = n if at < 0 else at
        cuts.append(at)
    return [text[a:b] for a, b in zip(cuts, cuts[1:])]


def _stems(texts: list[bytes]) -> Counter:
    """In how many texts each beginning of 4 to 12 bytes of a word occurs."""
    found: Counter = Counter()
    for text in texts:
        found.update({w[:k] for w in set(text.split()) for k in range(4, min(len(w), 12) + 1)})
    return found


def typical_stems(toxic: list[bytes], ordinary: list[bytes], least_z: float = 5.0) -> list[bytes]:
    """Stems that a larger share of toxic than of ordinary texts has, the most significant last.

    A stem is left out if it begins, or begins with, one that is more significant.
    """
    here, there = _stems(toxic), _stems(ordinary)
    n, m, scores = len(toxic), len(ordinary), {}
    for stem, a in here.items():
        b = there[stem] if stem in there else 0
        share = (a + b) / (n + m)
        if a >= 4 and share < 1:
            z = (a / n - b / m) / math.sqrt(share * (1 - share) * (1 / n + 1 / m))
            if z > least_z:
                scores[stem] = z
    kept: list[bytes] = []
    for stem in sorted(scores, key=lambda s: (-scores[s], -len(s), s)):
        if not any(stem.startswith(k) or k.startswith(stem) for k in kept):
            kept.append(stem)
    return kept[::-1]


def without_copies(texts: list[bytes]) -> list[bytes]:
    """Texts of which at least four fifths of the four-word sequences are new, so that copies count once."""
    seen, out = set(), []
    for text in texts:
        words = text.split()
        own = {hash(tuple(words[k : k + 4])) for k in range(max(1, len(words) - 3))}
        if 5 * len(own & seen) < len(own):
            out.append(text)
        seen |= own
    return out


def _packer(dictionary: bytes) -> zstandard.ZstdCompressor:
    options = zstandard.ZstdCompressionParameters(
        window_log=19, hash_log=19, chain_log=18, search_log=6, min_match=5, target_length=64,
        strategy=zstandard.STRATEGY_LAZY2, write_content_size=0, write_checksum=0, write_dict_id=0,
    )
    data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    data.precompute_compress(compression_params=options)
    return zstandard.ZstdCompressor(dict_data=data, compression_params=options)


@dataclass
class ToxicityModel:
    """Two dictionaries and the weights of the logistic curve over ``signals``."""

    ordinary: bytes
    toxic: bytes
    weights: np.ndarray

    def scorer(self):
        """A function from UTF-8 texts to scores between 0 and 1."""
        signals = _signals(self.ordinary, self.toxic)
        return lambda texts: 1 / (1 + np.exp(-np.clip(signals(texts) @ self.weights, -30, 30)))


def _signals(ordinary: bytes, toxic: bytes):
    """A function from texts to rows of: 1, largest difference, windows with one, their share, length."""
    plain, other = _packer(ordinary).compress, _packer(toxic).compress

    def signals(texts: list[bytes]) -> np.ndarray:
        out = np.zeros((len(texts), 5))
        for row, text in zip(out, texts):
            parts = windows(normalised(text))
            gains = [len(plain(w)) - len(other(w)) for w in parts]
            clear = sum(g > 0 for g in gains)
            row[:] = 1, min(max(gains), 12) / 4, min(math.log1p(clear), 3), clear / len(parts), math.log(len(parts)) / 4
        return out

    return signals


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.05, steps: int = 30) -> np.ndarray:
    """Weights of a logistic regression by Newton's method, with a small penalty on their size."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + ridge * w
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), slope)
    return w


def train(labelled: DataFrame, text: str = "text", label: str = "toxic", toxic_texts: int = 2000, ordinary_texts: int = 4000, longest: int = 20_000) -> ToxicityModel:
    """Fit a model to a bounded sample of ``labelled`` rows, whose label is 1 for toxic texts.

    The sample holds up to ``toxic_texts`` and ``ordinary_texts`` different texts of at most ``longest``
    bytes, chosen by hash. Three quarters make the dictionaries; one quarter calibrates the score.
    """
    rows = labelled.select(labelled[text].alias("text"), labelled[label].alias("label"))
    rows = rows.where((F.octet_length("text") <= longest) & (F.octet_length("text") > 0))
    rows = rows.distinct().orderBy(F.xxhash64("text"), "text")
    pick = lambda value, n: [normalised(r["text"].encode()) for r in rows.where(F.col("label") == value).limit(n).collect()]
    toxic, ordinary = without_copies(pick(1, toxic_texts)), without_copies(pick(0, ordinary_texts))
    split = lambda texts: ([t for k, t in enumerate(texts) if k % 4], texts[::4])
    (toxic, toxic_rest), (ordinary, ordinary_rest) = split(toxic), split(ordinary)
    stems = typical_stems(toxic, ordinary) if toxic and ordinary else []
    shared = b"".join(ordinary)[:SHARED_TEXT] or b" no text to learn from "
    model = ToxicityModel(shared, b"".join(b" " + s for s in stems) + b" " + shared, np.array([-3.0, 0, 0, 0, 0]))
    if toxic_rest and ordinary_rest:
        x = _signals(model.ordinary, model.toxic)(toxic_rest + ordinary_rest)
        model.weights = fit_logistic(x, np.repeat([1.0, 0.0], [len(toxic_rest), len(ordinary_rest)]))
    return model


def score(docs: DataFrame, model: ToxicityModel, keep: list[str], text: str = "text") -> DataFrame:
    """``keep`` columns of ``docs`` and the toxicity ``score`` of each whole text."""

    def make():
        scorer = model.scorer()
        return lambda texts: [scorer(texts)]

    return add_columns(docs, keep, text, [T.StructField("score", T.DoubleType())], make)


def drop_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``."""

    def make():
        scorer = model.scorer()
        return lambda texts: scorer(texts) < threshold

    return keep_rows(docs, text, make)
