"""Language identification: per-word scores, narrowed by script, and a Viterbi path over each text."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.texts import Memory, blocks

UNKNOWN = "und"
WORD = re.compile(r"[^\W\d_]+")
FEATURES = 1 << 16
#: Labelled texts that a model learns from, about so many per language at most.
FIT_TEXTS = 2000
#: Cost of changing the language between two words, in units of log likelihood.
SWITCH = 6.0
#: No single word may speak more strongly than this against a language.
FLOOR = -6.0
CACHED_WORDS = 250_000
#: Words of a text that are labelled one after the other; longer texts are cut.
SEGMENT = 1024
#: New words that are scored at once, which bounds a task's memory.
NEW_WORDS = 20_000

#: First code point of each script's main blocks; what lies between belongs to the script before it.
SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "indic"), (0x0E00, "southeast asian"), (0x10A0, "georgian"), (0x1100, "hangul"),
    (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"), (0x3100, "han"),
    (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "latin"), (0xFB13, "other"), (0x20000, "han"),
]
NAMES = sorted({name for _, name in SCRIPTS})
_STARTS = np.array([start for start, _ in SCRIPTS])
_CODES = np.array([NAMES.index(name) for _, name in SCRIPTS])


def script_of(words: list[str]) -> np.ndarray:
    """Number of each word's script, by its first letter."""
    return _CODES[np.searchsorted(_STARTS, [ord(w[0]) for w in words], side="right") - 1]


def features(word: str) -> list[int]:
    """Hashed pieces of three letters, with word ends marked, and the word itself."""
    marked = f"^{word}$".encode("utf-32-le", "surrogatepass")  # four bytes a letter, whatever the script
    return [crc32(marked) % FEATURES, *(crc32(marked[i:i + 12]) % FEATURES for i in range(0, len(marked) - 8, 4))]


class LanguageModel:
    """Log likelihoods of hashed features per language, and the scripts each language is written in."""

    def __init__(self, languages: list[str], counts: np.ndarray, scripts: np.ndarray):
        self.languages = languages
        smooth = counts + 0.5
        self.weights = np.log(smooth / smooth.sum(axis=0, keepdims=True)).astype(np.float32)
        self.written = scripts >= 0.01 * np.maximum(scripts.sum(axis=0, keepdims=True), 1)
        self.new: list[str] = []
        self.numbers = Memory(self._number, CACHED_WORDS)
        self.scores = np.zeros((0, len(languages)), np.float32)
        self.legible = np.zeros(0, bool)

    def __reduce__(self):
        return _restored, (self.languages, self.weights, self.written)

    def _number(self, word: str) -> int:
        """The word's place in :attr:`scores`, or -1 for numerals such as ½, which hold no letter."""
        if not any(map(str.isalpha, word)):
            return -1
        self.new.append(word)
        return len(self.scores) + len(self.new) - 1

    def _score_new(self) -> None:
        """Add each word met for the first time to :attr:`scores` and, if a language has its script, :attr:`legible`."""
        parts = [self.new[i:i + NEW_WORDS] for i in range(0, len(self.new), NEW_WORDS)]
        self.scores = np.concatenate([self.scores, *map(self._scores_of, parts)])
        self.legible = np.concatenate([self.legible, *(self.written.any(axis=1)[script_of(words)] for words in parts)])
        self.new = []

    def _scores_of(self, words: list[str]) -> np.ndarray:
        cut = [features(w) for w in words]
        sizes = np.array([len(x) for x in cut])
        sums = np.add.reduceat(self.weights[np.concatenate(cut)], np.r_[0, np.cumsum(sizes)[:-1]], axis=0)
        sums *= (np.minimum(sizes, 4) / sizes)[:, None]  # overlapping pieces repeat the same evidence
        fits = self.written[script_of(words)]
        lead = np.where(fits, sums, -np.inf).max(axis=1, keepdims=True)
        known = np.isfinite(lead)  # else no language has this script, and the word says nothing
        sums = np.where(fits, np.maximum(sums - np.where(known, lead, 0), FLOOR), 4 * FLOOR)
        return np.where(known, sums, 0).astype(np.float32)

    def label(self, texts: pd.Series) -> pd.DataFrame:
        """Language, score, spans and share of legible words of each text of a block."""
        if self.numbers.trim():
            self.scores, self.legible = self.scores[:0], self.legible[:0]
        number = self.numbers.__getitem__
        numbers = [np.fromiter(map(number, WORD.findall(t.lower())), np.int32) if self.languages else np.zeros(0, np.int32) for t in texts]
        self._score_new()
        numbers = [x[x >= 0] for x in numbers]
        lengths = [len(x) for x in numbers]
        out = pd.DataFrame({"lang": UNKNOWN, "score": 0.0, "spans": [[] for _ in numbers], "legible": 0.0}, index=texts.index)
        order = np.argsort(-np.array(lengths), kind="stable")
        order = order[: int(np.count_nonzero(lengths))]
        if not len(order):
            return out
        words = np.concatenate([numbers[i] for i in order])
        sizes = np.array(lengths)[order]
        starts = np.r_[0, np.cumsum(sizes)[:-1]]
        path = best_path(self.scores, words, starts, sizes)
        k = len(self.languages)
        shares = np.bincount(np.repeat(np.arange(len(order)), sizes) * k + path, minlength=len(order) * k).reshape(-1, k)
        totals = np.add.reduceat(self.scores[words].astype(np.float64), starts, axis=0)
        lead = np.where(shares == shares.max(axis=1, keepdims=True), totals, -np.inf).argmax(axis=1)  # ties: likelier language
        odds = np.exp(np.maximum(totals - totals.max(axis=1, keepdims=True), -50))
        at = np.arange(len(order))
        share = shares[at, lead] / sizes
        score = np.where(share < 1, share, (odds / odds.sum(axis=1, keepdims=True))[at, lead])
        turns = np.flatnonzero(np.r_[True, path[1:] != path[:-1]] | np.isin(np.arange(len(path)), starts))
        runs = np.diff(np.r_[turns, len(path)])
        owner = np.searchsorted(starts, turns, side="right") - 1
        spans = [(self.languages[path[t]], int(t - starts[o]), int(n)) for t, n, o in zip(turns, runs, owner)]
        cuts = np.searchsorted(owner, np.arange(len(order) + 1))
        rows = texts.index[order]
        out.loc[rows, "lang"] = np.array(self.languages, object)[lead]
        out.loc[rows, "score"] = score
        out.loc[rows, "legible"] = np.add.reduceat(self.legible[words].astype(np.int64), starts) / sizes
        out.loc[rows, "spans"] = pd.Series([spans[a:b] for a, b in zip(cuts, cuts[1:])], index=rows)
        return out


def _restored(languages: list[str], weights: np.ndarray, written: np.ndarray) -> LanguageModel:
    model = LanguageModel(languages, np.zeros((1, len(languages))), written.astype(float))
    model.weights = weights
    return model


def advance(scores: np.ndarray, words: np.ndarray, starts: np.ndarray, sizes: np.ndarray, entry: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Best score of each run of words per last language, and the steps back; runs come longest first.

    ``entry`` is the language before a run, or -1 where it starts a text.
    """
    k = scores.shape[1]
    active = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")  # runs longer than t
    switched = (entry[:, None] >= 0) & (entry[:, None] != np.arange(k))
    best = scores[words[starts]] - np.float32(SWITCH) * switched
    stay, back = np.arange(k, dtype=np.uint8), [np.zeros((0, k), np.uint8)]
    for t in range(1, int(sizes[0])):
        m = active[t]
        now = best[:m]
        lead = now.argmax(axis=1)
        moved = now[np.arange(m), lead][:, None] - SWITCH
        keep = now >= moved
        back.append(np.where(keep, stay, lead[:, None]).astype(np.uint8))
        best[:m] = np.where(keep, now, moved) + scores[words[starts[:m] + t]]
    return best, back


def best_path(scores: np.ndarray, words: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Viterbi labels of all words of texts with these ``starts`` and ``sizes``.

    Texts are cut into runs of ``SEGMENT`` words, which all advance together, each later run once for every
    language that the run before it can end with; chaining the runs then gives the best path of the whole text.
    """
    k = scores.shape[1]
    runs = -(-sizes // SEGMENT)
    first = np.cumsum(runs) - runs
    text = np.repeat(np.arange(len(sizes)), runs)
    number = np.arange(len(text)) - first[text]
    ways = np.where(number > 0, k, 1)
    row = np.cumsum(ways) - ways  # first of a run's rows
    run = np.repeat(np.arange(len(text)), ways)
    begin, length = starts[text] + number * SEGMENT, np.minimum(sizes[text] - number * SEGMENT, SEGMENT)
    entry = np.where(number[run] > 0, np.arange(len(run)) - row[run], -1)
    order = np.argsort(-length[run], kind="stable")
    place = np.empty(len(run), np.int64)
    place[order] = np.arange(len(run))
    ends, back = advance(scores, words, begin[run][order], length[run][order], entry[order])

    chosen, state = place[row], np.empty(len(text), np.int64)  # each run's row and last language on the best path
    single = runs == 1
    state[first[single]] = ends[chosen[first[single]]].argmax(axis=1)
    for one in np.flatnonzero(~single):
        own, came = np.arange(first[one], first[one] + runs[one]), []
        total = ends[chosen[own[0]]].astype(np.float64)
        for later in own[1:]:
            through = total[:, None] + ends[place[row[later]:row[later] + k]]
            came.append(through.argmax(axis=0))
            total = through.max(axis=0)
        at = int(total.argmax())
        for later, via in zip(own[:0:-1], reversed(came)):
            state[later] = at
            at = int(via[at])
            chosen[later] = place[row[later] + at]
        state[own[0]] = at

    path = np.empty(len(words), np.int64)
    order = np.argsort(chosen, kind="stable")  # longest first
    chosen, state, begin, length = chosen[order], state[order], begin[order], length[order]
    for t in range(int(length[0]) - 1, -1, -1):
        m = np.searchsorted(-length, -t, side="left")
        path[begin[:m] + t] = state[:m]
        if t:
            state[:m] = back[t][chosen[:m], state[:m]]
    return path


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", fit_texts: int = FIT_TEXTS) -> LanguageModel:
    """Learn from labelled texts, at most about ``fit_texts`` of each language, drawn row by row.

    Rows with a null text or language are passed over.  Without any labelled text the model knows no
    language and calls every text ``und``.
    """
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    sizes = {r[0]: r[1] for r in rows.groupBy(lang_col).count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((FEATURES, 0)), np.zeros((len(NAMES), 0)))
    share = F.create_map(*[x for lang in languages for x in (F.lit(lang), F.lit(int(min(1.0, fit_texts / sizes[lang]) * 1e6)))])
    draw = F.pmod(F.xxhash64(text_col, F.monotonically_increasing_id()), F.lit(1_000_000))
    chosen = rows.where(draw < share[F.col(lang_col)])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                words = Counter(w for text in texts for w in WORD.findall(text.lower()))
                if words:
                    n = np.array(list(words.values()))
                    cut = [features(w) for w in words]
                    seen = np.bincount(np.concatenate(cut), np.repeat(n, [len(x) for x in cut]), FEATURES)
                    seen = np.r_[seen, np.bincount(script_of(list(words)), n, len(NAMES))]
                    at = np.flatnonzero(seen)
                    yield pd.DataFrame({"lang": lang, "feature": at, "n": seen[at].astype(np.int64)})

    counted = (chosen.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
               .mapInPandas(count, "lang string, feature int, n bigint").groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas())
    table = np.zeros((FEATURES + len(NAMES), len(languages)))
    table[counted["feature"], counted["lang"].map(languages.index)] = counted["n"]
    return LanguageModel(languages, table[:FEATURES], table[FEATURES:])


def identify(model: LanguageModel, text: Column) -> Column:
    """Struct of ``lang``, ``score`` (0 to 1), ``spans`` (language, first word, words) and ``legible`` of a text.

    A null text or one without letters is ``und`` with score 0.  Whole texts are labelled; in mixed text
    the language with the most words leads, and the score is its share.  ``legible`` is the share of words
    in a script that one of the model's languages uses; where it is 0, ``lang`` says nothing.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, spans array<struct<lang:string,first_word:int,words:int>>, legible double")
    def labels(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in parts:
            done = [shared.value.label(block) for block in blocks(part, 4_000_000)]
            yield pd.concat(done) if done else pd.DataFrame({"lang": [], "score": [], "spans": [], "legible": []})

    return labels(text)
