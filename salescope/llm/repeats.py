"""Cut passages that an earlier document already holds, found in sorted suffixes of document pieces.

1. Each run of ``width`` bytes has an anchor, the least hash of the short byte runs in it.  Equal runs have
   equal anchors, so runs whose anchor occurs in one document only need no further look.
2. The other runs go, as short strings of neighbours with one anchor, to the task of their anchor.  There
   the suffixes of all strings are sorted together, column by column from the right: each round inserts
   one symbol per string and updates the Burrows-Wheeler transform and the common prefixes.
3. Suffixes that share ``width`` bytes form one class, whose smallest document keeps the passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Documents that are read together, on average.
GROUP_DOCS = 1024
#: Groups of documents for each task that looks at anchors or sorts strings.
GROUPS_PER_BUCKET = 4
GRAM = 24
BLOCK = 1 << 14
HIGH = np.uint64(0xFFFFFFFF00000000)
#: Strings that are sorted together, unless one anchor has more.
COLLECTION = 10_000
#: An anchor found in more groups than this is split by its runs, so that no task gets all its strings.
BUSY_GROUPS = 2000
NO_ID = np.iinfo(np.int64).max


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` bytes."""
    out = np.empty(max(len(data) - size + 1, 0), np.uint64)
    for begin in range(0, len(out), BLOCK):  # small blocks stay in the processor's cache
        out[begin:begin + BLOCK] = _block_hashes(data[begin:begin + BLOCK + size - 1], size)
    return out


def _block_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hashes put together from those of runs of 1, 2, 4, ... bytes."""
    part = (np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))[data]
    power, width, out, done = 0xD6E8FEB86659FD93, 1, None, 0
    while True:
        if size & width:
            if out is None:
                out = part
            else:
                n = len(data) - done - width + 1
                out = out[:n] * np.uint64(power) + part[done:done + n]
            done += width
        if done == size:
            break
        part = part[:-width] * np.uint64(power) + part[width:]
        power, width = power * power % 2**64, 2 * width
    out = out ^ (out >> np.uint64(32))
    out *= np.uint64(0x9E3779B97F4A7C15)
    out ^= out >> np.uint64(29)
    return out


def sliding_least(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` neighbouring values."""
    width = 1
    while 2 * width <= size:
        values, width = np.minimum(values[:-width], values[width:]), 2 * width
    return values if width == size else np.minimum(values[:width - size], values[size - width:])


class Texts:
    """The texts of one group of documents as bytes in a row, in order of their ids."""

    def __init__(self, table: pa.Table, id_col: str, text_col: str):
        # The same order in every pass, whatever order the shuffle delivers the rows in.
        self.table = table.sort_by([(id_col, "ascending"), (text_col, "ascending")])
        self.ids = self.table[id_col].cast(pa.int64()).fill_null(NO_ID).to_numpy()
        texts = self.table[text_col].cast(pa.large_binary()).fill_null(b"").combine_chunks()
        texts = texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts
        _, offsets, data = texts.buffers()
        self.bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        self.data = np.frombuffer(data, np.uint8)[self.bounds[0]:self.bounds[-1]] if data else np.zeros(0, np.uint8)
        self.bounds = self.bounds - self.bounds[0]

    def anchored(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Spans of neighbouring runs with one anchor: first run, number of runs, anchor's hash, document."""
        none = np.zeros(0, np.int64)
        if len(self.data) < width:
            return none, none, none.astype(np.uint64), none
        # Runs that would cross into the next document, and documents without an id, have no part in this.
        inside = np.zeros(len(self.data) + 1, np.int8)
        usable = (np.diff(self.bounds) >= width) & (self.ids != NO_ID)
        inside[self.bounds[:-1][usable]] += 1
        np.subtract.at(inside, self.bounds[1:][usable] - width + 1, 1)
        inside = np.cumsum(inside, dtype=np.int8).astype(bool)
        found = []
        for begin in range(0, len(self.data) - width + 1, BLOCK):
            hashes = _block_hashes(self.data[begin:begin + BLOCK + width - 1], GRAM)
            place = sliding_least((hashes & HIGH) | np.arange(len(hashes), dtype=np.uint64), width - GRAM + 1)
            place = (place & ~HIGH).astype(np.int64)
            here = inside[begin:begin + len(place)]
            starts = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]) | (here[1:] != here[:-1])])
            sizes = np.diff(np.r_[starts, len(place)])
            keep = here[starts]
            found.append((starts[keep] + begin, sizes[keep], hashes[place[starts[keep]]]))
        starts, sizes, keys = map(np.concatenate, zip(*found))
        return starts, sizes, keys, np.searchsorted(self.bounds, starts, side="right") - 1


def _bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)


def _short(keys: np.ndarray, buckets: int) -> np.ndarray:
    """A key's bucket and its lower half; tasks of one bucket need to exchange the lower half only."""
    return (_bucket(keys, buckets).astype(np.uint64) << np.uint64(32)) | (keys & np.uint64(0xFFFFFFFF))


def _by_bucket(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket that has keys, with the places of its keys in their order."""
    which = _bucket(keys, buckets)
    order = np.argsort(which, kind="stable")
    cuts = np.flatnonzero(np.diff(which[order])) + 1
    for part in np.split(order, cuts):
        if len(part):
            yield int(which[part[0]]), part


def group_anchors(texts: Texts, width: int, buckets: int) -> Iterator[tuple[int, bytes]]:
    """A group's anchors by bucket; an anchor that more of its documents hold comes more than once."""
    _, _, anchors, docs = texts.anchored(width)
    order = np.argsort(anchors, kind="stable")  # documents stay in order within an anchor
    anchors, docs = anchors[order], docs[order]
    first = np.r_[True, anchors[1:] != anchors[:-1]][: len(anchors)]
    second = np.zeros(len(anchors), bool)
    second[1:] = (docs[1:] != docs[:-1]) & ~first[1:]
    found = np.concatenate([anchors[first], anchors[second]])
    for bucket, part in _by_bucket(found, buckets):
        yield bucket, found[part].astype(np.uint32).tobytes()


def shared_anchors(lists: list[np.ndarray], busy: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each group's list of anchors those that another document holds, and of these the busy ones."""
    every = np.concatenate(lists)
    order = np.argsort(every)
    edges = np.flatnonzero(np.r_[True, every[order][1:] != every[order][:-1], True])
    counts = np.empty(len(every), np.int64)
    counts[order] = np.repeat(np.diff(edges), np.diff(edges))
    for anchors, n in zip(lists, np.split(counts, np.cumsum([len(x) for x in lists])[:-1])):
        yield anchors[n > 1], anchors[n > busy]


class Strings:
    """The distinct strings of a group that may hold a repeated run, and where they stand."""

    def __init__(self, texts: Texts, width: int, buckets: int, shared: np.ndarray, busy: np.ndarray):
        starts, sizes, keys, docs = texts.anchored(width)
        found = np.isin(_short(keys, buckets), shared)
        starts, sizes, keys, docs = starts[found], sizes[found], keys[found], docs[found]
        split = np.isin(_short(keys, buckets), busy)
        if split.any():  # one string for each run, dealt out by its own hash
            n = np.where(split, sizes, 1)
            step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            starts, docs, single = np.repeat(starts, n) + step, np.repeat(docs, n), np.repeat(split, n)
            sizes, keys = np.where(single, 1, np.repeat(sizes, n)), np.repeat(keys, n)
            keys = np.where(single, gram_hashes(texts.data, width)[starts], keys)
        raw = texts.data.tobytes()
        cut = np.empty(len(starts), object)
        cut[:] = [raw[a:b] for a, b in zip(starts.tolist(), (starts + sizes + width - 1).tolist())]
        self.starts, self.sizes, self.docs = starts, sizes, docs
        self.codes, self.strings = pd.factorize(cut) if len(cut) else (np.zeros(0, np.int64), cut)
        first = np.full(len(self.strings), len(cut))
        np.minimum.at(first, self.codes, np.arange(len(cut)))
        self.keys, self.ids = keys[first], texts.ids[docs[first]]  # documents come by id, so the first is the least


def sorted_suffixes(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All suffixes of the strings in order: string number, length, and common prefix with the one before.

    Built from the right, one symbol of every string a round.  ``left`` is the transform so far: the symbol
    before each suffix, 0 at a string's start.  A stable sort of it by symbol tells where the new, longer
    suffixes go, since those that start with one symbol stand in the order of what follows it.  The common
    prefix of two such neighbours is one more than the least between what follows them.
    """
    m = len(strings)
    sizes = np.array([len(s) for s in strings])
    ends = np.cumsum(sizes + 1) - 1
    text = np.frombuffer(b"\xff" + b"\xff".join(strings), np.uint8) + np.uint8(1)  # 0xff is never in UTF-8
    # One number a suffix, so that each insertion moves one array: string and length, common prefix, left symbol.
    state = (np.arange(m) << 24) | text[ends]
    latest = np.arange(m)
    while True:
        left, common = np.ascontiguousarray(state.view(np.uint8)[::8]), np.append(state.view(np.uint8)[1::8], np.uint8(0))
        latest = latest[left[latest] != 0]
        if not len(latest):
            return state >> 24, (state >> 16) & 255, common[:-1]
        new = np.zeros(len(left), bool)
        new[latest] = True
        order = np.argsort(left, kind="stable")[np.count_nonzero(left == 0):]
        at = np.flatnonzero(new[order])
        longer = (state[order[at]] >> 16) + 1
        touched = np.zeros(len(order) + 1, bool)  # the new suffixes and those right behind them
        touched[at] = touched[at + 1] = True
        touched = np.flatnonzero(touched[:-1])
        here, before = order[touched], order[np.maximum(touched, 1) - 1]
        same = (left[here] == left[before]) & (touched > 0)
        value = np.zeros(len(touched), np.int64)
        down = np.flatnonzero(same)[np.argsort(-here[same])]  # from the back, where reduceat passes over no gaps
        if len(down):
            spans = np.column_stack([before[down] + 1, here[down] + 1]).ravel()
            value[down] = np.minimum.reduceat(common, spans)[::2] + 1
        latest = at + m
        wider, old = np.empty(len(state) + len(at), np.int64), np.ones(len(state) + len(at), bool)
        old[latest] = False
        wider[old] = state
        wider[latest] = (longer << 16) | text[ends[longer >> 8] - (longer & 255)]
        wider[touched + m] = (wider[touched + m] & ~0xFF00) | (value << 8)
        state = wider


def run_owners(strings: list[bytes], ids: np.ndarray, width: int) -> np.ndarray:
    """For each string and each run of ``width`` bytes in it the least id of a string with the same run."""
    number, length, common = sorted_suffixes(strings)
    long_ = length >= width
    # A shorter suffix between two long ones always breaks their common prefix below the width.
    classes = np.cumsum(common < width)[long_]
    number, length = number[long_], length[long_]
    starts = np.flatnonzero(np.r_[True, classes[1:] != classes[:-1]])
    least = np.repeat(np.minimum.reduceat(ids[number], starts), np.diff(np.r_[starts, len(classes)]))
    sizes = np.array([len(s) for s in strings])
    out = np.full((len(strings), int(sizes.max()) - width + 1), NO_ID)
    out[number, sizes[number] - length] = least
    return out


def alike(strings: list[bytes], width: int) -> np.ndarray:
    """True for each string that shares a run of ``width`` bytes with another (hashes; rarely one too many)."""
    sizes = np.array([len(s) for s in strings]) - width + 1
    out, begin = np.zeros(len(strings), bool), np.cumsum(sizes + width - 1) - sizes - width + 1
    owner = np.repeat(np.arange(len(strings)), sizes)
    hashes = gram_hashes(np.frombuffer(b"".join(strings), np.uint8), width)
    hashes = hashes[np.arange(len(owner)) + np.repeat(begin - np.cumsum(sizes) + sizes, sizes)]
    order = np.argsort(hashes, kind="stable")
    same = np.flatnonzero((hashes[order][1:] == hashes[order][:-1]) & (owner[order][1:] != owner[order][:-1]))
    out[owner[order[same]]] = out[owner[order[same + 1]]] = True
    return out


def earlier_runs(keys: np.ndarray, strings: np.ndarray, ids: np.ndarray, width: int) -> np.ndarray:
    """A bit mask per string: which of its runs a document with a smaller id than the string's own holds.

    Equal strings are taken once.  Those that share no run with a different string need no sorting.
    """
    codes, distinct = pd.factorize(strings)
    least, key = np.full(len(distinct), NO_ID), np.zeros(len(distinct), keys.dtype)
    np.minimum.at(least, codes, ids)
    key[codes] = keys
    owners = np.repeat(least[:, None], max(map(len, distinct)) - width + 1, axis=1)
    order = np.argsort(key, kind="stable")
    next_same = np.r_[key[order][1:] == key[order][:-1], False]
    order = order[next_same | np.roll(next_same, 1)]
    order = order[alike(distinct[order], width)] if len(order) else order
    edges = np.r_[np.flatnonzero(np.r_[True, key[order][1:] != key[order][:-1]][: len(order)]), len(order)]
    start = 0
    while start < len(order):  # equal runs have equal keys, so a collection may end wherever the key changes
        end = edges[min(np.searchsorted(edges, start + COLLECTION), len(edges) - 1)]
        part = order[start:end]
        found = run_owners(list(distinct[part]), least[part], width)
        owners[part, : found.shape[1]] = found
        start = end
    masks = np.zeros(len(strings), np.uint64)
    for i in range(owners.shape[1]):
        masks |= (owners[codes, i] < ids).astype(np.uint64) << np.uint64(i)
    return masks


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 50,
                busy_groups: int = BUSY_GROUPS) -> DataFrame:
    """Remove every byte covered by a run of ``width`` bytes that also starts in a document with a smaller id.

    Returns the columns of ``docs`` without the text, then ``<text>_bytes`` (its size), ``<text>_kept`` (the
    bytes left, as binary) and ``<text>_removed`` (start and length of each removed stretch).  Null texts
    count as empty.  Documents with a null id are neither cut nor a reason to cut; those that share an
    id are not cut for each other.  Matches are judged on the input, never across documents.
    """
    if not GRAM <= width < GRAM + 64:  # a string's runs are marked in 64 bits
        raise ValueError(f"width must be from {GRAM} to {GRAM + 63}")
    groups = max(1, -(-docs.count() // GROUP_DOCS))
    buckets = max(1, -(-groups // GROUPS_PER_BUCKET))
    names = [f"c{i}" for i in range(len(docs.columns))]  # own names, so that no column can clash
    id_name, text_name = names[docs.columns.index(id_col)], names[docs.columns.index(text_col)]
    rows = docs.toDF(*names).withColumn("group", F.expr(f"pmod(xxhash64({id_name}, length({text_name})), {groups})"))

    def send(columns: dict, schema: pa.Schema) -> pa.Table:
        return pa.table(columns, schema=schema)

    anchor_row = pa.schema([("bucket", pa.int32()), ("group", pa.int64()), ("data", pa.binary())])
    answer_row = pa.schema([("group", pa.int64()), ("bucket", pa.int32()), ("kind", pa.string()), ("data", pa.binary())])
    string_row = pa.schema([("bucket", pa.int32()), ("group", pa.int64()), ("keys", pa.binary()), ("ids", pa.binary()),
                            ("sizes", pa.binary()), ("data", pa.binary())])

    def find_anchors(key: tuple, table: pa.Table) -> pa.Table:
        found = list(group_anchors(Texts(table, id_name, text_name), width, buckets))
        return send({"bucket": [b for b, _ in found], "group": [key[0].as_py()] * len(found), "data": [d for _, d in found]}, anchor_row)

    def find_shared(key: tuple, table: pa.Table) -> pa.Table:
        lists = [np.frombuffer(x, np.uint32) for x in table["data"].to_pylist()]
        out = []
        for group, (shared, busy) in zip(table["group"].to_pylist(), shared_anchors(lists, busy_groups)):
            out += [(group, key[0].as_py(), kind, x.tobytes()) for kind, x in (("shared", shared), ("busy", busy)) if len(x)]
        return send(dict(zip(answer_row.names, zip(*out))) if out else {n: [] for n in answer_row.names}, answer_row)

    def strings_of(texts: Texts, answers: pa.Table) -> Strings:
        found = {kind: [np.zeros(0, np.uint64)] for kind in ("shared", "busy", "masks")}
        for kind, bucket, data in zip(*(answers[n].to_pylist() for n in ("kind", "bucket", "data"))):
            if kind != "masks":
                found[kind].append(np.frombuffer(data, np.uint32) | np.uint64(bucket << 32))
        return Strings(texts, width, buckets, np.concatenate(found["shared"]), np.concatenate(found["busy"]))

    def find_strings(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        out = {n: [] for n in string_row.names}
        if len(table):
            found = strings_of(Texts(table, id_name, text_name), answers)
            for bucket, part in _by_bucket(found.keys, buckets):
                strings = found.strings[part]
                values = (bucket, key[0].as_py(), found.keys[part].astype(np.uint32).tobytes(), found.ids[part].tobytes(),
                          np.array([len(s) for s in strings], np.uint8).tobytes(), b"".join(strings))
                for name, value in zip(out, values):
                    out[name].append(value)
        return send(out, string_row)

    def sort_strings(key: tuple, table: pa.Table) -> pa.Table:
        strings, counts = [], []
        for sizes, data in zip(table["sizes"].to_pylist(), table["data"].to_pylist()):
            ends = np.cumsum(np.frombuffer(sizes, np.uint8), dtype=np.int64).tolist()
            strings += [data[a:b] for a, b in zip([0, *ends], ends)]
            counts.append(len(ends))
        held = np.empty(len(strings), object)
        held[:] = strings
        joined = {n: b"".join(table[n].to_pylist()) for n in ("keys", "ids")}
        masks = earlier_runs(np.frombuffer(joined["keys"], np.uint32), held, np.frombuffer(joined["ids"], np.int64), width)
        data = [x.tobytes() for x in np.split(masks, np.cumsum(counts)[:-1])]
        return send({"group": table["group"], "bucket": table["bucket"], "kind": ["masks"] * len(data), "data": data}, answer_row)

    kept_as = {c: docs.schema[c].dataType.simpleString() for c in docs.columns if c != text_col}
    outer = [n for n in names if n != text_name]

    def cut(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        texts = Texts(table, id_name, text_name)
        found = strings_of(texts, answers)
        masks = np.zeros(len(found.strings), np.uint64)
        replies = {b: d for b, k, d in zip(*(answers[n].to_pylist() for n in ("bucket", "kind", "data"))) if k == "masks"}
        for bucket, part in _by_bucket(found.keys, buckets):
            masks[part] = np.frombuffer(replies[bucket], np.uint64)
        change = np.zeros(len(texts.data) + 1, np.int32)
        later = texts.ids[found.docs] > found.ids[found.codes]  # an earlier document of this group has the whole string
        for i in range(int(found.sizes.max(initial=0))):
            hit = (found.sizes > i) & (later | ((masks[found.codes] >> np.uint64(i)) & np.uint64(1)).astype(bool))
            np.add.at(change, found.starts[hit] + i, 1)
            np.add.at(change, found.starts[hit] + i + width, -1)
        gone = np.cumsum(change[:-1]) > 0
        kept, removed = [], []
        for a, b in zip(texts.bounds, texts.bounds[1:]):
            inner = gone[a:b]
            edges = np.flatnonzero(np.diff(np.r_[False, inner, False]))
            kept.append(texts.data[a:b][~inner].tobytes() if len(edges) else texts.data[a:b].tobytes())
            removed.append([{"start": int(s), "length": int(e - s)} for s, e in zip(edges[::2], edges[1::2])])
        spans = pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())])))
        done = texts.table.select(outer)
        for name, values in (("size", pa.array(np.diff(texts.bounds))), ("kept", pa.array(kept, pa.binary())), ("removed", spans)):
            done = done.append_column(name, values)
        return done

    by_group = rows.groupBy("group")
    anchors = by_group.applyInArrow(find_anchors, "bucket int, group bigint, data binary")
    answer = "group bigint, bucket int, kind string, data binary"
    shared = anchors.groupBy("bucket").applyInArrow(find_shared, answer)
    strings = by_group.cogroup(shared.groupBy("group")).applyInArrow(
        find_strings, "bucket int, group bigint, keys binary, ids binary, sizes binary, data binary")
    masks = strings.groupBy("bucket").applyInArrow(sort_strings, answer)
    schema = ", ".join(f"{n} {kept_as[c]}" for n, c in zip(names, docs.columns) if c != text_col)
    done = by_group.cogroup(shared.union(masks).groupBy("group")).applyInArrow(
        cut, f"{schema}, size bigint, kept binary, removed array<struct<start:bigint,length:bigint>>")
    return done.toDF(*kept_as, f"{text_col}_bytes", f"{text_col}_kept", f"{text_col}_removed")


def readable(kept: Column) -> Column:
    """Bytes as text, without characters that a cut has left in part."""
    @F.pandas_udf("string")
    def of(values: pd.Series) -> pd.Series:
        return pd.Series([None if v is None else bytes(v).decode("utf-8", "ignore") for v in values], dtype=object)

    return of(kept)
