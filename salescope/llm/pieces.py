"""SentencePiece encoding and decoding: an Aho-Corasick automaton over the pieces drives a Viterbi pass."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from math import inf

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.texts import Memory, blocks

SPACE = "▁"
CHUNK = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
#: An unknown character costs so much more than the worst piece.
UNKNOWN_COST = 10.0
CACHED_CHUNKS = 200_000
#: Longer runs without a space are not remembered, and no more text than this is worked on at once.
LONGEST_CACHED, BLOCK_CHARS = 64, 400_000


class PieceModel:
    """Pieces with their scores; encodes to the ids with the highest sum of scores.

    For a unigram model that is the likeliest split.  The scores of a BPE model are merge ranks, so its ids can
    differ from those that merging gives; they decode to the same text.
    """

    def __init__(self, pieces: list[str], scores: list[float], kinds: list[str]):
        self.pieces, self.scores, self.kinds = pieces, scores, kinds
        self.automaton = None

    @classmethod
    def load(cls, model_file: str) -> PieceModel:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        kinds = ["byte" if model.is_byte(i) else "unknown" if model.is_unknown(i) else
                 "control" if model.is_control(i) or model.is_unused(i) else "normal" for i in ids]
        return cls([model.id_to_piece(i) for i in ids], [model.get_score(i) for i in ids], kinds)

    def __reduce__(self):
        return PieceModel, (self.pieces, self.scores, self.kinds)

    def _prepare(self) -> None:
        self.automaton = ahocorasick.Automaton()
        self.known = Memory(self._packed, CACHED_CHUNKS)
        normal = [i for i, kind in enumerate(self.kinds) if kind == "normal"]
        for i in normal:
            self.automaton.add_word(self.pieces[i], (len(self.pieces[i]), i, self.scores[i]))
        self.automaton.make_automaton()
        self.bytes = {int(self.pieces[i][3:5], 16): i for i, kind in enumerate(self.kinds) if kind == "byte"}
        self.unknown = self.kinds.index("unknown") if "unknown" in self.kinds else 0
        self.worst = min((self.scores[i] for i in normal), default=0.0) - UNKNOWN_COST
        self.singles = {self.pieces[i] for i in normal if len(self.pieces[i]) == 1}
        # If no piece goes on over a space, each word can be encoded, and remembered, by itself.
        self.by_word = not any(SPACE in self.pieces[i].lstrip(SPACE) for i in normal)
        self.raw = [b"" if kind in ("control", "unknown") else bytes([int(p[3:5], 16)]) if kind == "byte" else
                    p.replace(SPACE, " ").encode("utf-8", "surrogatepass") for p, kind in zip(self.pieces, self.kinds)]

    def _packed(self, chunk: str) -> bytes:
        return array("i", self.best_pieces(chunk)).tobytes()

    def best_pieces(self, text: str) -> list[int]:
        """Ids of the best split of a normalised text, in one pass over the automaton's matches."""
        if self.automaton is None:
            self._prepare()
        plain = self.singles.issuperset(text)
        best, back, reached = [0.0] + [-inf] * len(text), [-1] * (len(text) + 1), 0
        for end, (length, piece, score) in self.automaton.iter(text):  # output links give all pieces that end here
            if not plain and reached < end:
                reached = self._pass_unknown(text, best, back, reached, end)
            total = best[end + 1 - length] + score
            if total > best[end + 1]:
                best[end + 1], back[end + 1] = total, piece
        if not plain:
            self._pass_unknown(text, best, back, reached, len(text))
        out, at = [], len(text)
        while at:
            piece = back[at]
            if piece >= 0:
                out.append(piece)
                at -= len(self.pieces[piece])
                continue
            if self.bytes:
                out += [self.bytes[b] for b in reversed(text[at - 1].encode("utf-8", "surrogatepass"))]
            else:
                out.append(self.unknown)
            at -= 1
        return out[::-1]

    def _pass_unknown(self, text: str, best: list[float], back: list[int], reached: int, end: int) -> int:
        """Step over characters that no piece stands for alone, at a high cost, up to ``end``."""
        for at in range(reached, end):
            if text[at] not in self.singles and best[at] + self.worst > best[at + 1]:
                best[at + 1], back[at + 1] = best[at] + self.worst, -1
        return end

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text; a space is put before it and spaces are kept as they are."""
        if self.automaton is None:
            self._prepare()
        if not text:
            return np.zeros(0, np.int32)
        marked = SPACE + text.replace(" ", SPACE)
        if not self.by_word:
            return np.array(self.best_pieces(marked), np.int32)
        self.known.trim()
        ids = lambda chunk: self.known[chunk] if len(chunk) <= LONGEST_CACHED else self._packed(chunk)
        return np.frombuffer(b"".join(map(ids, CHUNK.findall(marked))), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, without the space that encoding put before it; broken bytes become U+FFFD."""
        if self.automaton is None:
            self._prepare()
        joined = b"".join(map(self.raw.__getitem__, ids.tolist()))
        return joined.removeprefix(b" ").decode("utf-8", "replace")


def encode(text: Column, model: PieceModel) -> Column:
    """Struct of a whole text's piece ``ids`` and ``round_trip``: whether decoding them gives the text back.

    Null and empty texts have no ids.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("ids array<int>, round_trip boolean")
    def of(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for block in (block for part in parts for block in blocks(part, BLOCK_CHARS)):
            ids = [shared.value.encode(t) for t in block]
            yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "round_trip": [shared.value.decode(i) == t for i, t in zip(ids, block)]})

    return of(text)


def decode(ids: Column, model: PieceModel) -> Column:
    """The text of an array of piece ids; null for null."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def of(arrays: pd.Series) -> pd.Series:
        return pd.Series([None if a is None else shared.value.decode(a) for a in arrays], dtype=object)

    return of(ids)


def encode_documents(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's ``ids``, their number, and whether decoding them gives the text back (null: as empty)."""
    model = PieceModel.load(model_file)
    done = docs.select(F.col(id_col), encode(F.col(text_col), model).alias("found"))
    return done.select(id_col, F.size("found.ids").alias("n_pieces"), "found.ids", "found.round_trip")
