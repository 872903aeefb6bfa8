"""Text quality by a generalised additive model: boosted lookup tables for features and pairs of features."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Labelled texts that a model learns from, at most about so many.
FIT_TEXTS = 20_000
BINS, PAIR_BINS, PAIRS = 32, 12, 8
FEATURES = ["length", "words", "word_length", "letters", "upper", "digits", "marks", "symbols", "not_ascii",
            "ends_in_mark", "distinct_words", "repeated_next", "top_word", "line_length", "repeated_lines"]

_KIND = np.zeros(256, np.uint8)  # 0 other control, 1 lower, 2 upper, 3 digit, 4 space, 5 usual mark, 6 symbol, 7 not ASCII
_KIND[33:127] = 6
_KIND[ord("a"):ord("z") + 1] = 1
_KIND[ord("A"):ord("Z") + 1] = 2
_KIND[ord("0"):ord("9") + 1] = 3
_KIND[[9, 10, 11, 12, 13, 32]] = 4
_KIND[[ord(c) for c in ".,;:'\"()?-"]] = 5
_KIND[128:] = 7


def measure(text: str | None) -> list[float]:
    """The features of one whole text, in the order of :data:`FEATURES`; all zero for an empty one."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    if not words:
        return [0.0] * len(FEATURES)
    kinds = np.bincount(_KIND[np.frombuffer(raw, np.uint8)], minlength=8)
    n, size, letters = len(words), len(raw), max(kinds[1] + kinds[2] + kinds[7], 1)
    distinct, lines = set(words), raw.split(b"\n")
    hashed = np.fromiter(map(hash, words), np.int64, n)
    ordered = np.sort(hashed)
    edges = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1], True])
    ends = sum(map(raw.count, (b". ", b", ", b".\n")))
    return [np.log(size), np.log(n), size / n, letters / size, kinds[2] / letters, kinds[3] / size, kinds[5] / n,
            kinds[6] / n, kinds[7] / letters, ends / n, len(distinct) / n ** 0.8, np.mean(hashed[1:] == hashed[:-1]) if n > 1 else 0.0,
            np.diff(edges).max() / n, np.log(size / len(lines)), 1 - len(set(lines)) / len(lines)]


def _best_cut(g: np.ndarray, h: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best cut of a row of gradient and curvature sums."""
    gl, hl = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    gain = gl**2 / (hl + 1) + (g.sum() - gl)**2 / (h.sum() - hl + 1) - g.sum()**2 / (h.sum() + 1)
    at = int(np.argmax(gain))
    return float(gain[at]), at + 1


def shallow_tree(g: np.ndarray, h: np.ndarray, leaves: int = 3) -> np.ndarray:
    """Values per bin of a tree with few leaves, grown on one feature's sums."""
    parts = [(0, len(g))]
    while len(parts) < leaves:
        cuts = [(*_best_cut(g[a:b], h[a:b]), a, b) for a, b in parts if b - a > 1]
        if not cuts or max(cuts)[0] <= 1e-9:
            break
        _, at, a, b = max(cuts)
        parts.remove((a, b))
        parts += [(a, a + at), (a + at, b)]
    out = np.zeros(len(g))
    for a, b in parts:
        out[a:b] = g[a:b].sum() / (h[a:b].sum() + 1)
    return out


def pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and table of a tree that cuts one feature of a pair and then the other on each side."""
    best = (-1.0, np.zeros_like(g))
    for turned in (False, True):
        a, b = (g.T, h.T) if turned else (g, h)
        _, at = _best_cut(a.sum(axis=1), b.sum(axis=1))
        table, gain = np.zeros_like(a), -(a.sum()**2 / (b.sum() + 1))
        for half in (slice(0, at), slice(at, None)):
            values = shallow_tree(a[half].sum(axis=0), b[half].sum(axis=0), leaves=2)
            table[half] = values
            gain += float((values * a[half].sum(axis=0)).sum())
        if gain > best[0]:
            best = (gain, table.T if turned else table)
    return best


class QualityModel:
    """Lookup tables per feature and per pair of features; their sum is the log odds of label 1."""

    def __init__(self, x: np.ndarray, y: np.ndarray, rounds: int = 120, rate: float = 0.15):
        self.edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) if len(c) else np.zeros(0) for c in x.T]
        self.coarse = [e[:: -(-len(e) // (PAIR_BINS - 1)) or 1] if len(e) else e for e in self.edges]
        rate_1 = (y.sum() + 1) / (len(y) + 2)
        self.start = float(np.log(rate_1 / (1 - rate_1)))
        self.single, self.pairs = np.zeros((len(self.edges), BINS)), {}
        if not len(y) or y.min() == y.max():
            return
        fine, rough = self._binned(x, self.edges), self._binned(x, self.coarse)
        odds = np.full(len(y), self.start)
        for _ in range(rounds):  # each feature in turn gets a small tree, so none can crowd out the others
            for j, bins in enumerate(fine):
                g, h = self._slopes(odds, y)
                step = rate * shallow_tree(np.bincount(bins, g, BINS), np.bincount(bins, h, BINS))
                self.single[j] += step
                odds += step[bins]
        grid = lambda i, j, w: np.bincount(rough[i] * PAIR_BINS + rough[j], w, PAIR_BINS**2).reshape(PAIR_BINS, -1)
        g, h = self._slopes(odds, y)
        gains = {(i, j): pair_tree(grid(i, j, g), grid(i, j, h))[0] for i, j in combinations(range(len(fine)), 2)}
        self.pairs = {p: np.zeros((PAIR_BINS, PAIR_BINS)) for p in sorted(gains, key=gains.get)[-PAIRS:]}
        for _ in range(rounds // 2):
            for (i, j), table in self.pairs.items():
                g, h = self._slopes(odds, y)
                step = rate * pair_tree(grid(i, j, g), grid(i, j, h))[1]
                table += step
                odds += step[rough[i], rough[j]]

    @staticmethod
    def _slopes(odds: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-odds))
        return y - p, p * (1 - p)

    @staticmethod
    def _binned(x: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
        return [np.searchsorted(e, c, side="right") for e, c in zip(edges, x.T)]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        fine, rough = self._binned(x, self.edges), self._binned(x, self.coarse)
        odds = self.start + sum(table[bins] for table, bins in zip(self.single, fine))
        odds = odds + sum(table[rough[i], rough[j]] for (i, j), table in self.pairs.items())
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _features(texts: pd.Series) -> np.ndarray:
    return np.array([measure(t) for t in texts], np.float64).reshape(len(texts), len(FEATURES))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
        fit_texts: int = FIT_TEXTS) -> QualityModel:
    """Learn from the texts of at most about ``fit_texts`` labelled rows, chosen by a hash of their id.

    Null labels and labels without a document are passed over.  With no labels, or only one kind, every
    text gets the same score.
    """
    known = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    share = int(min(1.0, fit_texts / max(known.count(), 1)) * 1_000_000)
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share)

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "x": list(_features(batch["text"]))})

    # The chosen labels are bounded by fit_texts, so they can go to every executor.
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
            .select("text", F.col("label").cast("double").alias("label")).mapInPandas(measured, "label double, x array<double>").toPandas())
    x = np.stack(rows["x"]) if len(rows) else np.zeros((0, len(FEATURES)))
    order = np.lexsort([*x.T, rows["label"]])  # the same model whatever order the rows arrive in
    return QualityModel(x[order], rows["label"].to_numpy()[order])


def score(model: QualityModel, text: Column) -> Column:
    """Quality of a whole text from 0 to 1; null counts as an empty text, which has a score too."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(_features(texts)))

    return of(text)
