"""Rank documents for query items by their shared terms: tiles of term weights times tiles of document impacts."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.texts import WORDS
from salescope.llm.tops import top_rows
from salescope.session import run_dir

#: Items that are scored together, and the distinct terms they may have (one item may have more).
BLOCK_ITEMS, BLOCK_TERMS = 512, 16_384
#: Documents and terms in one dense tile.
TILE_DOCS, TILE_TERMS = 1024, 4096
#: Sums of whole numbers below this are exact in double precision.
EXACT = 2**53
#: No impact of a term on a document is higher; length counts for a quarter of the damping.
FULL_IMPACT = 1_000_000
LENGTH_SHARE = 25


def term_counts(text: bytes | None) -> Counter:
    """How often each term stands in a text: lower-case runs of ASCII letters and digits and of all other characters."""
    return Counter((text or b"").translate(WORDS).split())


def item_blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[tuple[list, list[Counter]]]:
    """Ids and term counts of the items, in blocks of bounded size."""
    texts = items.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).distinct()
    joined = texts.groupBy("id").agg(F.array_sort(F.collect_list("text")).alias("texts"))
    ids, counts, terms = [], [], set()
    for row in joined.toLocalIterator():
        found = sum((term_counts(bytes(t)) for t in row.texts), Counter())
        if ids and (len(ids) == BLOCK_ITEMS or len(terms | found.keys()) > BLOCK_TERMS):
            yield ids, counts
            ids, counts, terms = [], [], set()
        ids.append(row.id)
        counts.append(found)
        terms |= found.keys()
    if ids:
        yield ids, counts


def counted(docs: DataFrame, terms: list[bytes], id_col: str, text_col: str) -> DataFrame:
    """Each document's ``id``, its number of terms ``n``, and which of ``terms`` it holds (``at``) how often (``tf``)."""
    shared = docs.sparkSession.sparkContext.broadcast({t: i for i, t in enumerate(terms)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = shared.value
        for batch in batches:
            n, at, tf = [], [], []
            for text in batch["text"]:
                found = term_counts(text.as_py())
                known = found.keys() & place.keys()
                n.append(found.total())
                at.append(np.fromiter(map(place.__getitem__, known), np.uint32, len(known)).tobytes())
                tf.append(np.fromiter(map(found.__getitem__, known), np.uint32, len(known)).tobytes())
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(n, pa.int64()), pa.array(at, pa.binary()), pa.array(tf, pa.binary())],
                                             ["id", "n", "at", "tf"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return texts.mapInArrow(count, f"id {docs.schema[id_col].dataType.simpleString()}, n bigint, at binary, tf binary")


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All packed numbers of a column, and the row each comes from."""
    parts = [np.frombuffer(x, np.uint32) for x in column.to_pylist()]
    return np.concatenate([np.zeros(0, np.uint32), *parts]), np.repeat(np.arange(len(parts)), [len(p) for p in parts])


def document_frequencies(rows: DataFrame, terms: int) -> np.ndarray:
    """In how many documents each term stands."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(terms, np.int64)
        for batch in batches:
            held += np.bincount(_flat(batch["at"])[0], minlength=terms)
        at = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(held[at])], ["term", "df"])

    found = rows.select("at").mapInArrow(add, "term bigint, df bigint").groupBy("term").agg(F.sum("df").alias("df")).toPandas()
    out = np.zeros(terms, np.int64)
    out[found["term"]] = found["df"]
    return out


def term_tiles(weights: np.ndarray) -> Iterator[slice]:
    """Runs of terms whose weighted impacts cannot add up to more than ``EXACT`` for any item; a longer run is one term."""
    start, total = 0, 0
    for at, most in enumerate(weights.max(axis=0, initial=0).tolist()):
        if at > start and (at - start == TILE_TERMS or total + most * FULL_IMPACT >= EXACT):
            yield slice(start, at)
            start, total = at, 0
        total += most * FULL_IMPACT
    if start < weights.shape[1]:
        yield slice(start, weights.shape[1])


def tile_scores(weights: np.ndarray, at: np.ndarray, doc: np.ndarray, impact: np.ndarray, docs: int) -> np.ndarray:
    """Whole-number scores, items x documents: dense products of term tiles in double precision, added up as integers."""
    scores = np.zeros((len(weights), docs), np.int64)
    order = np.argsort(at, kind="stable")
    at, doc, impact = at[order], doc[order], impact[order]
    for tile in term_tiles(weights):
        part = slice(*np.searchsorted(at, [tile.start, tile.stop]))
        kind = np.float64 if weights[:, tile].max(initial=0) * FULL_IMPACT < EXACT else np.int64
        dense = np.zeros((tile.stop - tile.start, docs), kind)
        dense[at[part] - tile.start, doc[part]] = impact[part]
        scores += (weights[:, tile].astype(kind) @ dense).astype(np.int64)
    return scores


def first_of_each(found: pa.Table, k: int) -> pa.Table:
    """The ``k`` rows of each item with the highest score, equal scores by id, null ids last."""
    found = found.take(pc.sort_indices(found, [("item", "ascending"), ("score", "descending"), ("id", "ascending")], null_placement="at_end"))
    items = found["item"].to_numpy()
    return found.filter(pa.array(np.arange(len(items)) - np.searchsorted(items, items) < k))


def tile_ranker(weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> Callable:
    """Function for ``mapInArrow`` that keeps the ``k`` best documents of its partition for each item."""

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = None
        for batch in batches:
            for start in range(0, batch.num_rows, TILE_DOCS):
                tile = batch.slice(start, TILE_DOCS)
                (at, doc), tf = _flat(tile["at"]), _flat(tile["tf"])[0].astype(np.int64)
                damping = 100 - LENGTH_SHARE + LENGTH_SHARE * tile["n"].to_numpy() * n_docs // max(n_terms, 1)
                impact = 1000 * FULL_IMPACT * tf // (1000 * tf + 12 * damping[doc])
                scores = tile_scores(weights, at, doc, impact, tile.num_rows)
                last = np.partition(scores, -k, axis=1)[:, -k, None] if tile.num_rows > k else 0
                item, row = np.nonzero((scores >= last) & (scores > 0))  # all ties with the last place
                found = pa.table({"item": item, "id": tile["id"].take(pa.array(row)), "score": scores[item, row]})
                best = first_of_each(found if best is None else pa.concat_tables([best, found]), k)
        if best is not None:
            yield from best.combine_chunks().to_batches()

    return rank


def top_documents(docs: DataFrame, items: DataFrame, k: int = 20, id_col: str = "doc_id", item_col: str = "item_id",
                  text_col: str = "text") -> DataFrame:
    """The ``k`` documents with the highest score for each item: ``item_col``, ``rank`` from 1, ``id_col`` and ``score``.

    A shared term counts by its rarity and, damped by the document's length, by how often it stands there; all
    arithmetic is in whole numbers.  Documents without a shared term get no place, equal scores go by id.  Null
    texts have no terms.  Repeated documents are ranked one by one.  Texts that share an item id are read as one
    item, repeated ones once.  Documents are counted and then scored from a stored table, block of items by block.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "ranking")
    kinds = [df.schema[c].dataType.simpleString() for df, c in ((items, item_col), (docs, id_col))]
    ranked = spark.createDataFrame([], f"item {kinds[0]}, id {kinds[1]}, score bigint")
    for block, (ids, counts) in enumerate(item_blocks(items, item_col, text_col)):
        terms = sorted(set().union(*counts))
        counted(docs, terms, id_col, text_col).write.parquet(f"{folder}/{block}")
        rows = spark.read.parquet(f"{folder}/{block}")
        n_docs, n_terms = rows.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        df = document_frequencies(rows, len(terms))
        place = {t: i for i, t in enumerate(terms)}
        weights = np.zeros((len(ids), len(terms)), np.int64)
        for row, found in zip(weights, counts):
            for term, n in found.items():
                row[place[term]] = n * floor(1000 * log((2 * n_docs + 2) / (2 * int(df[place[term]]) + 1)))
        best = rows.mapInArrow(tile_ranker(weights, n_docs, n_terms, k), f"item bigint, id {kinds[1]}, score bigint")
        names = spark.createDataFrame(list(enumerate(ids)), f"item bigint, name {kinds[0]}")
        ranked = ranked.union(best.join(names, "item").select("name", "id", "score"))
    ranked = top_rows(ranked, "item", "id", [F.desc("score"), F.asc_nulls_last("id")], k)
    return ranked.select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")
