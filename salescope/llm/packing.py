"""Pack tokenised documents into sequences of fixed size with hardly any padding."""

from __future__ import annotations

import os
from unicodedata import normalize

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.texts import Memory, blocks

#: Documents that are packed together, on average.
GROUP_DOCS = 2048
CACHED_WORDS = 200_000
END_ID = 1
MARKS = ".,;:!?#$%&*"

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks already use all cores


class WordIds:
    """Token ids of texts through the ids of their words, which are remembered.

    For byte-level tokenizers that lower-case, drop white space and never join a letter to what isn't one:
    a text's ids are then those of its words in a row.
    """

    def __init__(self, tokenizer_json: str):
        self.json, self.known = tokenizer_json, None

    def __reduce__(self):
        return WordIds, (self.json,)

    def _find(self, word: str) -> bytes:
        stem = word.rstrip(MARKS)
        if stem != word and stem.lower()[-1:].isalpha():  # marks after a letter, in lower case too, are tokens of their own
            return self.known[stem] + self.known[word[len(stem):]]
        plain = word.lower() if word.isascii() else "".join(map(str.lower, normalize("NFC", word)))
        if plain.isalpha():  # one run of letters: the merges alone do, without the costly steps before them
            ids = [t.id for t in self.tokenizer.model.tokenize(plain if plain.isascii() else self.as_bytes(plain)[0][0])]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        if self.known is None:
            from tokenizers import Tokenizer
            from tokenizers.pre_tokenizers import ByteLevel

            self.tokenizer = Tokenizer.from_str(self.json)
            self.as_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
            self.known = Memory(self._find, CACHED_WORDS)
        self.known.trim()
        ids = self.known.__getitem__
        # Lower-casing ahead is only safe where no combining marks can follow and no special token can arise.
        plain = lambda t: t.lower() if t.isascii() and "<|" not in t else t
        return [b"".join(map(ids, plain(t).replace("\n", " ").split(" "))) for t in texts]


def token_ids(text: Column, tokenizer_json: str) -> Column:
    """Ids of a whole text, closed by the id 1, as packed unsigned 16-bit numbers (32-bit if the vocabulary needs it)."""
    shared = SparkSession.active().sparkContext.broadcast(WordIds(tokenizer_json))
    kind = id_type(tokenizer_json)

    @F.pandas_udf("binary")
    def of(texts: pd.Series) -> pd.Series:
        out = []
        for block in blocks(texts, 400_000):
            out += [np.append(np.frombuffer(x, "<u4"), END_ID).astype(kind).tobytes() for x in shared.value.encode(block.to_list())]
        return pd.Series(out, dtype=object)

    return of(text)


def id_type(tokenizer_json: str) -> str:
    from tokenizers import Tokenizer

    return "<u2" if Tokenizer.from_str(tokenizer_json).get_vocab_size() <= 1 << 16 else "<u4"


def first_fit(lengths: list[int], size: int) -> list[int]:
    """Bin of each length: the first bin with room, found in a tournament tree of free room."""
    leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    room, bins = [size] * (2 * leaves), []
    for length in lengths:
        node = 1
        while node < leaves:
            node *= 2
            node += room[node] < length
        bins.append(node - leaves)
        room[node] -= length
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins


def close_gaps(bins: list[list[tuple[int, int, int]]], size: int) -> list[list[tuple[int, int, int]]]:
    """Cut up the emptiest bins to fill the others; what is left goes to bins whose sizes are powers of two."""
    fill = [sum(p[2] for p in b) for b in bins]
    order = sorted(range(len(bins)), key=fill.__getitem__)
    low, high = 0, len(order) - 1
    while low < high:
        giver, taker = order[low], order[high]
        if fill[taker] == size:
            high -= 1
        elif not fill[giver]:
            low += 1
        else:
            item, start, length = bins[giver].pop()
            part = min(length, size - fill[taker])
            bins[taker].append((item, start + length - part, part))
            if part < length:
                bins[giver].append((item, start, length - part))
            fill[giver] -= part
            fill[taker] += part
    out = []
    for pieces, total in zip(bins, fill):
        while total:
            want = size if total == size else 1 << (total.bit_length() - 1)
            total -= want
            out.append([])
            while want:
                item, start, length = pieces.pop()
                part = min(length, want)
                out[-1].append((item, start, part))
                want -= part
                if part < length:
                    pieces.append((item, start + part, length - part))
    return out


def pack_group(lengths: list[int], size: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of (document, start, length) that hold every token once: first fit, longest rests first."""
    whole = [[(i, start, size)] for i, n in enumerate(lengths) for start in range(0, n - size + 1, size)]
    rests = sorted(((n % size, i) for i, n in enumerate(lengths) if n % size), reverse=True)
    bins: list[list[tuple[int, int, int]]] = []
    for (rest, i), at in zip(rests, first_fit([r for r, _ in rests], size)):
        if at == len(bins):
            bins.append([])
        bins[at].append((i, lengths[i] - rest, rest))
    return whole + close_gaps(bins, size)


def pack(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text", size: int = 2048) -> DataFrame:
    """Pieces of documents in sequences of at most ``size`` tokens (a power of two).

    Returns ``id_col``, ``start``, ``length``, ``ids`` (unsigned 32-bit little-endian), ``doc_tokens``,
    ``sequence_id`` and ``offset``.  Documents are dealt at random into groups that are packed on their
    own, repeated rows too, so a group's tokens are all that one task holds.  Null and empty texts have one token, the
    closing id.  Sequences are full but for at most one small set a group, whose sizes are powers of two.
    """
    groups = max(1, round(docs.count() / GROUP_DOCS))
    kind = id_type(tokenizer_json)
    rows = docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), token_ids(F.col(text_col), tokenizer_json).alias("ids"))
    rows = rows.withColumn("group", F.expr(f"pmod(xxhash64(id, row), {groups})")).drop("row")

    def packed(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["id"], kind="stable")
        tokens = [np.frombuffer(x, kind) for x in group["ids"]]
        ids, out = group["id"].to_list(), []
        for number, pieces in enumerate(pack_group([len(t) for t in tokens], size)):
            offset = 0
            for i, start, length in pieces:
                cut = tokens[i][start:start + length].astype("<u4").tobytes()
                out.append((ids[i], start, length, cut, len(tokens[i]), (int(key[0]) << 32) + number, offset))
                offset += length
        return pd.DataFrame(out, columns=["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    kind_of_id = docs.schema[id_col].dataType.simpleString()
    return (rows.groupBy("group").applyInPandas(
        packed, f"id {kind_of_id}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")
        .withColumnRenamed("id", id_col))
