import random

import numpy as np
import pytest

from salescope.llm import repeats

WIDTH = 50


def expected(rows, width=WIDTH):
    """Kept bytes and number of removed ones per (id, text), by looking at every run of every text."""
    texts = [(i, (t or "").encode()) for i, t in rows]
    least = {}
    for i, b in texts:
        for a in range(len(b) - width + 1 if i is not None else 0):
            run = b[a:a + width]
            least[run] = min(least.get(run, i), i)
    out = []
    for i, b in texts:
        gone = bytearray(len(b))
        for a in range(len(b) - width + 1 if i is not None else 0):
            if least[b[a:a + width]] < i:
                gone[a:a + width] = b"\1" * width
        out.append((i, bytes(x for x, g in zip(b, gone) if not g), sum(gone)))
    return sorted(out, key=str)


def made_up_rows(n=60):
    """Invented texts that share passages in many positions."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé ") for _ in range(rng.randint(2, 9)))
    passages = [" ".join(word() for _ in range(rng.randint(8, 40))) for _ in range(6)]
    rows = [(i, " ".join(rng.choice([word(), word(), rng.choice(passages)]) for _ in range(rng.randint(0, 12)))) for i in range(n)]
    return [*rows, (100, None), (101, ""), (102, rows[3][1]), (103, rows[3][1] * 2), (104, "x" * 5000), (105, "x" * 49),
            (106, "x" * 50), (None, rows[3][1]), (107, rows[4][1]), (107, rows[4][1]), (108, "\0" * 80), (109, "\0" * 70)]


def test_cut_matches_brute_force_and_passes_columns_through(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, str(i), 1) for i, t in rows], "doc_id bigint, text string, `group` string, kept int")
    for busy in (2000, 0):  # with 0 every shared anchor counts as busy and is split by its runs
        cut = repeats.cut_repeats(docs, busy_groups=busy).collect()
        got = [(r.doc_id, bytes(r.text_kept), sum(x["length"] for x in r.text_removed)) for r in cut]
        assert sorted(got, key=str) == expected(rows)
        assert all(r["group"] == str(r.doc_id) and r.kept == 1 for r in cut)


def test_many_groups_agree_with_one(spark, monkeypatch):
    rows = made_up_rows()
    monkeypatch.setattr(repeats, "GROUP_DOCS", 7)
    monkeypatch.setattr(repeats, "COLLECTION", 10)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = [(r.doc_id, bytes(r.text_kept), sum(x["length"] for x in r.text_removed)) for r in repeats.cut_repeats(docs).collect()]
    assert sorted(got, key=str) == expected(rows)


def test_smallest_and_largest_width(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    for width in (repeats.GRAM, repeats.GRAM + 63):
        got = [(r.doc_id, bytes(r.text_kept), sum(x["length"] for x in r.text_removed)) for r in repeats.cut_repeats(docs, width=width).collect()]
        assert sorted(got, key=str) == expected(rows, width)
    for width in (repeats.GRAM - 1, repeats.GRAM + 64):
        with pytest.raises(ValueError, match="width"):
            repeats.cut_repeats(docs, width=width)


def test_empty_table(spark):
    assert repeats.cut_repeats(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_suffixes_are_sorted_with_right_common_prefixes():
    rng = random.Random(2)
    for _ in range(50):
        strings = [bytes(rng.choice(b"ab\0") for _ in range(rng.randint(1, 12))) for _ in range(20)]
        number, length, common = repeats.sorted_suffixes(strings)
        found = [strings[i][len(strings[i]) - n:] for i, n in zip(number, length)]
        assert found == sorted(found) and len(found) == sum(len(s) + 1 for s in strings)
        for a, b, n in zip(found, found[1:], common[1:]):
            assert a[:n] == b[:n] and a[n:n + 1] != b[n:n + 1] or a == b == a[:n]


def test_readable_drops_broken_characters(spark):
    df = spark.createDataFrame([(bytearray("é1".encode()[1:]),), (None,)], "kept binary")
    assert [r[0] for r in df.select(repeats.readable(df.kept)).collect()] == ["1", None]
    assert repeats.gram_hashes(np.zeros(3, np.uint8), 5).size == 0
