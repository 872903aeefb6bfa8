import random

import numpy as np
import pandas as pd
import pytest
import xxhash

from salescope.llm import graph, search, simhash, vectors


def reach(nodes, links):
    """Smallest node each one reaches, by repeated union."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_chains_stars_and_cycles(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(0, 60)] + [(500, i) for i in range(200, 260)] + [(90, 91), (91, 92), (92, 90), (7000, 7000)]
    links += [(rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(300)]
    got = {r.node: r.component for r in graph.components(spark.createDataFrame(links, "u bigint, v bigint").repartition(7)).collect()}
    want = reach({x for link in links for x in link}, links)
    assert {n: got.get(n, n) for n in want} == want


def plain_fingerprint(text, words=4):
    found = (text or "").encode().lower().split()
    shingles = [b" ".join(found[i:i + words]) for i in range(max(len(found) - words + 1, 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_documents_match_all_pairs(spark, monkeypatch):
    rng = random.Random(3)
    texts = [None, "", " \t ", "One", "one", "É é", "a b c", "A B c d"]
    for _ in range(40):  # invented texts with near copies
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.randint(60, 400))]
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 4)):
            copy = list(base)
            copy[rng.randrange(len(copy))] = "changed"
            texts.append("\n".join(copy))
    rows = list(enumerate(texts)) + [(None, "one")]
    prints = [plain_fingerprint(t) for _, t in rows]
    near = [(i, j) for i in range(len(rows)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4]
    root = reach(range(len(rows)), near)
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id bigint, text string, fp int")
    for bucket_rows in (4096, 2):  # with 2 nearly every bucket is cut into tiles
        monkeypatch.setattr(simhash, "BUCKET_ROWS", bucket_rows)
        got = {r.doc_id: (r.fp % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect()}
        assert got == {d: (prints[i], root[i]) for i, (d, _) in enumerate(rows)}


def test_documents_that_share_a_fingerprint_stay_whole(spark):
    # made-up texts: half of them empty, the others all different
    table = spark.createDataFrame([(i, "" if i % 2 else " ".join(f"w{i}x{j}" for j in range(40))) for i in range(600)], "doc_id bigint, text string")
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(table, distance=0).collect()}
    assert got == {i: 1 if i % 2 else i for i in range(600)}


@pytest.mark.parametrize("distance", [0, 1, 3, 6])
def test_fingerprint_links_at_any_distance(spark, distance):
    rng = random.Random(distance)
    fps = set()
    for _ in range(60):
        fp = rng.getrandbits(64)
        for _ in range(4):
            fps.add(fp - 2**64 if fp >= 2**63 else fp)
            for _ in range(rng.randint(0, 3)):
                fp ^= 1 << rng.randrange(64)
    fps = sorted(fps)
    near = [(a, b) for a in fps for b in fps if a < b and ((a ^ b) % 2**64).bit_count() <= distance]
    links = simhash.near_links(spark.createDataFrame([(f,) for f in fps], "fp bigint"), distance).collect()
    assert reach(fps, [(r.u, r.v) for r in links]) == reach(fps, near)


def test_thresholds_add_up_and_cost_least():
    cost, chosen = simhash.allocate([[5, 9, 20], [1, 2, 30], [100, 200, 300]], 4)
    assert sum(chosen) == 4 - 3 + 1 and (cost, chosen) == (22, [2, 1, -1])


def odd_vectors():
    rng = np.random.default_rng(4)
    base = rng.normal(size=(300, 16))
    near = np.concatenate([base[:60] + rng.normal(size=(60, 16)) * 0.05, base[:3].repeat(30, 0) + rng.normal(size=(90, 16)) * 0.03])
    rows = [(int(i), [float(x) for x in v]) for i, v in enumerate(np.concatenate([base, near]))]
    rows += [(1000 + i, rows[5][1]) for i in range(40)]  # many equal vectors
    return [*rows, (2000, None), (2001, [0.0] * 16), (2002, [1.0, None]), (2003, [float("nan")] * 16), (2004, []),
            (2005, [float("inf")] * 16), (2006, [2 * x for x in rows[0][1]]), (2007, [1e300] * 16)]


def test_near_vectors_match_all_pairs(spark, monkeypatch):
    rows = odd_vectors()
    good = {i: np.array(v) / np.abs(v).max() for i, v in rows if v and len(v) == 16 and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    unit = {i: v / np.linalg.norm(v) for i, v in good.items()}
    near = [(a, b) for a in unit for b in unit if a < b and unit[a] @ unit[b] >= 0.95]
    root = reach([i for i, _ in rows], near)
    links = pd.Series([x for link in near for x in link]).value_counts()
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    for cell_rows in (2048, 60):  # the small one makes several cells, and tiles within them
        monkeypatch.setattr(vectors, "CELL_ROWS", cell_rows)
        got = {r.vec_id: r for r in vectors.near_duplicates(table).collect()}
        assert len(got) == len(rows)
        assert {i: r.component_id for i, r in got.items()} == root
        assert all(r.n_links == links.get(i, 0) and r.kept == (i == root[i]) for i, r in got.items())
    assert vectors.near_duplicates(table.where("vec_id < 0")).count() == 0


def test_vectors_that_many_rows_share_or_lack(spark):
    # made-up vectors: a third equal, a third missing, the others at right angles
    kinds = [lambda i: [1.0] * 200, lambda i: None, lambda i: [float(j == i // 3) for j in range(200)]]
    table = spark.createDataFrame([(i, kinds[i % 3](i)) for i in range(600)], "vec_id bigint, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_duplicates(table).collect()}
    assert got == {i: (i % 3 == 0 and 199 or 0, 0 if i % 3 == 0 else i) for i in range(600)}


def test_no_link_just_above_the_threshold_is_lost(spark, monkeypatch):
    rng = np.random.default_rng(11)
    scaled = lambda m: m / np.linalg.norm(m, axis=1, keepdims=True)
    one, side = scaled(rng.normal(size=(4000, 24))), rng.normal(size=(4000, 24))
    side = scaled(side - (side * one).sum(axis=1, keepdims=True) * one)
    cosine = rng.uniform(0.9501, 0.96, (4000, 1))
    both = np.concatenate([one, cosine * one + np.sqrt(1 - cosine**2) * side])
    monkeypatch.setattr(vectors, "CELL_ROWS", 200)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(both)], "vec_id bigint, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_duplicates(table).collect()}
    assert (both @ both.T >= 0.95).sum() == 16000  # each vector with itself and its partner only
    assert got == {i: (1, i % 4000) for i in range(8000)}


def test_top_products_match_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(9)
    rows = [(int(i), [float(x) for x in rng.integers(-3, 4, 5)]) for i in range(150)] + [(200, [1.0]), (201, [])]
    rows += [(300 + i, [2.0] * 5) for i in range(30)]  # ties
    frame = lambda r: spark.createDataFrame(r, "id bigint, vector array<double>")
    for tile_rows, extra in ((2048, []), (20, []), (64, [(900, [2.0**60] * 5), (901, [-2.0**60] * 5)])):
        monkeypatch.setattr(search, "TILE_ROWS", tile_rows)
        every = rows + extra
        queries = [r for r in every if r[0] % 25 == 0]
        product = lambda a, b: max(-2**63, min(2**63 - 1, sum(int(x) * int(y) for x, y in zip(a, b))))
        want = {(q, rank, i, -s) for q, v in queries for rank, (s, i) in
                enumerate(sorted((-product(v, w), i) for i, w in every if i != q)[:5], 1)}
        got = {tuple(r) for r in search.top_products(frame(queries), frame(every), 5).collect()}
        assert got == want
    assert search.top_products(frame(rows[:0]), frame(rows), 5).count() == 0
    assert len(search.top_products(frame(rows[:1]), frame(rows[:3]), 5).collect()) == 2


def test_top_products_count_a_repeated_id_once(spark, monkeypatch):
    rows = [(i, [float(i % 17), float(i % 5)]) for i in range(60)]
    rows += [(50, [9.0, 9.0])] * 9 + [(7, [8.0, 30.0])] * 3  # more own rows than places, and an id with two vectors
    queries = [r for r in rows if r[0] in (50, 3)]
    best = {}
    for q, v in queries:
        for i, w in rows:
            if i != q:
                best[q, i] = max(best.get((q, i), 0), int(v[0] * w[0] + v[1] * w[1]))
    want = {(q, rank, i, -s) for q in (50, 3) for rank, (s, i) in
            enumerate(sorted((-s, i) for (p, i), s in best.items() if p == q)[:5], 1)}
    frame = lambda r: spark.createDataFrame(r, "id bigint, vector array<double>")
    for tile_rows in (2048, 20):
        monkeypatch.setattr(search, "TILE_ROWS", tile_rows)
        got = [tuple(r) for r in search.top_products(frame(queries), frame(rows), 5).collect()]
        assert len(got) == 10 and set(got) == want
