"""Phrases whose words stand together more often than chance, counted by dynamic itemset counting.

The corpus is dealt into shards that are scanned in a cycle.  Single words are counted from the first scan on.
Once both parts of a longer phrase have reached the threshold, it is counted from the next scan on, while others
are still being counted, until it has seen each shard once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from salescope.llm.texts import Memory, byte_table
from salescope.llm.tops import top_rows
from salescope.session import run_dir

#: Stands for the end of a piece of text; this byte never occurs in UTF-8.
BREAK = b"\xff"
PIECES = byte_table({b"\t": ord(" "), b".,;:!?\n\x0b\x0c\r": BREAK[0]})
MAX_WORDS = 3
#: Which scan a phrase's own longer phrases can start with is looked up by hash; phrases in one place share the earliest.
#: More frequent phrases than places only make more candidates.
PLACES = 1 << 24
NEVER = 255
BLOCK_BYTES = 4_000_000
#: Words that a task numbers, and phrases that it holds, before it passes its counts on.
HELD_WORDS, HELD_PHRASES = 400_000, 3_000_000
#: Room for the numbers of three words in 63 bits.
BITS = 21


def word_runs(data: bytes) -> Iterator[list[bytes]]:
    """Words and breaks of joined texts, block by block; each block starts with the last two of the one before."""
    data = data.translate(PIECES).replace(BREAK, b" " + BREAK + b" ")
    at, last = 0, [BREAK, BREAK]
    while at < len(data):
        end = data.find(b" ", at + BLOCK_BYTES)
        end = len(data) if end < 0 else end
        words = last + data[at:end].split()
        yield words
        at, last = end, words[-2:]


def place_of(hashes: list[np.ndarray], places: int) -> np.ndarray:
    """Which of ``places`` (a power of two) phrases of one or two words have, from their words' hashes."""
    mixed = hashes[0] if len(hashes) == 1 else (hashes[0] << np.uint64(23) | hashes[0] >> np.uint64(41)) ^ hashes[1]
    return (mixed ^ mixed >> np.uint64(29)).astype(np.int64) & (places - 1)


def hash_of(word: bytes) -> int:
    return xxh64_intdigest(word)


class Counts:
    """What one task has counted in one scan, with phrases as packed numbers of words."""

    def __init__(self, scan: int, shards: int, starts: list[np.ndarray]):
        self.scan, self.shards, self.starts = scan, shards, starts
        self.new: list[bytes] = []
        self.numbers = Memory(self._number, HELD_WORDS)
        self._forget()

    def _number(self, word: bytes) -> int:
        self.new.append(word)
        return len(self.numbers)

    def _forget(self) -> None:
        self.numbers.clear()
        self.new, self.names = [], []
        self.hashes = np.zeros(0, np.uint64)
        self.held, self.size = defaultdict(list), 0
        self.numbers[BREAK]

    def _learn(self) -> None:
        """Hash the words met for the first time, and look up from which scan on they can have longer phrases."""
        self.names += self.new
        self.hashes = np.concatenate([self.hashes, np.fromiter(map(hash_of, self.new), np.uint64, len(self.new))])
        self.new = []
        self.first = self.starts[0][place_of([self.hashes], len(self.starts[0]))].astype(np.int16)
        self.first[0] = NEVER

    def pair_start(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """From which scan on longer phrases with these pairs can be counted."""
        start = np.maximum(self.first[a], self.first[b])
        both = np.flatnonzero(start < NEVER)
        places = place_of([self.hashes[a[both]], self.hashes[b[both]]], len(self.starts[1]))
        start[both] = np.maximum(start[both], self.starts[1][places])
        return start

    def _keep(self, group, words: int, keys: np.ndarray) -> None:
        found, n = np.unique(keys, return_counts=True)
        self.held[group, words].append((found, n))
        self.size += len(found)

    def add(self, group, words: list[bytes]) -> None:
        """Count a block's phrases that are in their cycle; its first two words only lead in."""
        a = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        self._learn()
        now = lambda start: (start <= self.scan) & (self.scan < start + self.shards)
        if self.scan < self.shards:
            single = a[2:][a[2:] > 0]
            self._keep(group, 1, single)
            self.held[group, 0].append((np.zeros(1, np.int64), np.array([len(single)])))
        x, y = a[1:-1], a[2:]
        at = now(np.maximum(self.first[x], self.first[y]))
        self._keep(group, 2, x[at] << BITS | y[at])
        pair = self.pair_start(a[:-1], a[1:])
        at = now(np.maximum(pair[:-1], pair[1:]))
        self._keep(group, 3, (a[:-2][at] << BITS | a[1:-1][at]) << BITS | a[2:][at])

    def full(self) -> bool:
        return self.size > HELD_PHRASES or len(self.numbers) > HELD_WORDS

    def batches(self) -> Iterator[pa.RecordBatch]:
        """The counts so far, which are then forgotten."""
        names = pa.array(self.names, pa.binary())
        for (group, n), parts in self.held.items():
            keys, at = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
            counts = np.bincount(at, np.concatenate([c for _, c in parts]), len(keys)).astype(np.int64)
            words = [keys >> BITS * (n - 1 - i) & (1 << BITS) - 1 for i in range(n)]
            start = (np.zeros(len(keys), np.int16) if n < 2 else np.maximum(self.first[words[0]], self.first[words[1]]) if n == 2 else
                     np.maximum(self.pair_start(*words[:2]), self.pair_start(*words[1:])))
            for i in range(0, len(keys), 50_000):
                part = slice(i, i + 50_000)
                texts = [names.take(pa.array(w[part])) for w in words]
                phrase = pc.binary_join_element_wise(*texts, pa.scalar(b" ", pa.binary())) if n else pa.array([b""], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([group] * len(phrase), pa.string()), pa.array(np.full(len(phrase), n, np.int16)), phrase,
                     pa.array(start[part]), pa.array(counts[part])], ["lang", "n", "phrase", "start", "f"])
        self._forget()


def scanner(scan: int, shards: int, starts) -> Callable:
    """Function for ``mapInArrow`` that counts a shard's phrases in one scan."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counts(scan, shards, starts.value)
        for batch in batches:
            for group in pc.unique(batch["lang"]):
                texts = batch["text"].filter(pc.equal(batch["lang"], group)).to_pylist()
                for words in word_runs(BREAK.join(texts)):
                    counts.add(group.as_py(), words)
                    if counts.full():
                        yield from counts.batches()
        yield from counts.batches()

    return count


def frequent_places(phrases: DataFrame, size_of_table: int) -> list[np.ndarray]:
    """Places of phrases of one and of two words, brought together as bits of a table."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [p.split(b" ") for p in batch["phrase"].to_pylist()]
            n = np.array([len(w) for w in words])
            for size in (1, 2):
                at = np.flatnonzero(n == size)
                hashes = [np.array([hash_of(words[i][k]) for i in at], np.uint64) for k in range(size)]
                found = np.unique(place_of(hashes, size_of_table))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), size)), pa.array(found)], ["size", "place"])

    bits = (phrases.select("phrase").mapInArrow(places, "size bigint, place bigint").groupBy("size", F.expr("place div 64").alias("block"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(place % 64 as int)))").alias("bits")).toPandas())
    out = []
    for size in (1, 2):
        table = np.zeros(size_of_table // 64, np.int64)
        own = bits[bits["size"] == size]
        table[own["block"]] = own["bits"]
        out.append(np.flatnonzero(np.unpackbits(table.view(np.uint8), bitorder="little")))
    return out


def count_phrases(texts: DataFrame, least: int = 10, shards: int = 2) -> DataFrame:
    """Exact counts ``f`` of all phrases of one to three words that occur ``least`` times in their language.

    ``texts`` has ``lang`` and ``text``, neither null.  The result has ``lang``, ``n`` words, ``phrase`` and ``f``,
    and for each language a row with ``n`` 0 and the number of all its words.  Shards and the counts of each scan
    are stored, so a lost executor costs a part of one scan.
    """
    spark, folder = texts.sparkSession, run_dir(texts.sparkSession, "phrases")
    dealt = texts.select("lang", F.col("text").cast("binary").alias("text"), (F.monotonically_increasing_id() % shards).alias("shard"))
    dealt.write.partitionBy("shard").option("compression", "zstd").parquet(f"{folder}/shards")
    stored = spark.read.schema("lang string, text binary, shard int").parquet(f"{folder}/shards")
    starts = [np.full(PLACES, NEVER, np.uint8) for _ in range(MAX_WORDS - 1)]
    scan = last = 0
    while scan < last + shards:
        shared = spark.sparkContext.broadcast(starts)
        found = stored.where(F.col("shard") == scan % shards).select("lang", "text").mapInArrow(
            scanner(scan, shards, shared), "lang string, n smallint, phrase binary, start smallint, f bigint")
        if scan:  # phrases in the midst of their cycle
            found = found.union(spark.read.parquet(f"{folder}/scan={scan - 1}").where(F.col("start") + shards > scan))
        found = found.groupBy("lang", "n", "phrase", "start").agg(F.sum("f").alias("f"))
        found.where((F.col("start") + shards - 1 > scan) | (F.col("f") >= least) | (F.col("n") == 0)).write.parquet(f"{folder}/scan={scan}")
        reached = spark.read.parquet(f"{folder}/scan={scan}").where((F.col("f") >= least) & F.col("n").between(1, MAX_WORDS - 1))
        for table, places in zip(starts, frequent_places(reached, PLACES)):
            new = places[table[places] == NEVER]
            table[new] = scan + 1
            last = scan + 1 if len(new) else last
        shared.destroy()
        scan += 1
    done = spark.read.option("basePath", folder).parquet(*[f"{folder}/scan={i}" for i in range(scan)])
    return done.where(F.col("start") + shards - 1 == F.col("scan")).select("lang", "n", F.col("phrase").cast("string").alias("phrase"), "f")


def collocations(docs: DataFrame, least: int = 10, covered: int = 50, k: int = 2000, text_col: str = "text", lang_col: str = "lang",
                 shards: int = 2) -> DataFrame:
    """Each language's ``k`` phrases of two or three words that hold together best.

    A phrase that occurs ``a`` times is cut in two parts, with ``l`` and ``r`` occurrences, where a * a / (l * r) is
    least; that value in millionths is its ``score``.  Phrases inside a longer one that makes up ``covered`` percent of
    their occurrences are left out.  ``n`` counts all words of the language.  Null languages count as ``und``, null
    texts as empty; repeated rows count each time.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    counts = count_phrases(texts, least, shards)
    known = counts.where("n > 0").select("lang", "phrase", "f")
    cut = counts.where("n > 1").withColumn("words", F.split("phrase", " ")).select("lang", "phrase", F.col("f").alias("a"), F.explode(F.expr(
        "transform(sequence(1, n - 1), k -> struct(k, array_join(slice(words, 1, k), ' ') as left, array_join(slice(words, k + 1, n), ' ') as right))")).alias("cut"))
    for side, name in (("left", "l"), ("right", "r")):
        part = known.select("lang", F.col("phrase").alias(side), F.col("f").alias(name))
        cut = cut.withColumn(side, F.col(f"cut.{side}")).join(part, ["lang", side])
    exact = "cast({} as decimal(13, 0))".format  # products fit up to ten million million occurrences
    score = F.expr(f"(cast(1000000 as decimal(7, 0)) * {exact('a')} * {exact('a')}) div ({exact('l')} * {exact('r')})")
    scored = cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), F.col("cut.k").alias("k"), "l", "r")).alias("least"))
    inner = counts.where(F.col("n") == MAX_WORDS).withColumn("words", F.split("phrase", " ")).select(
        "lang", "f", F.explode(F.expr("array(array_join(slice(words, 1, 2), ' '), array_join(slice(words, 2, 2), ' '))")).alias("phrase"))
    inner = inner.groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    free = scored.join(inner, ["lang", "phrase"], "left").where(F.expr(f"longer is null or 100 * longer < {covered} * a"))
    best = top_rows(free, "lang", "phrase", [F.desc("least.score"), F.desc("a"), F.asc("phrase")], k)
    words = counts.where("n = 0").groupBy("lang").agg(F.sum("f").alias("n"))
    return best.join(words, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "least.l", "least.r", "n", "least.score")
