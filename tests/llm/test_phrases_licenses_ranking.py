import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from salescope.llm import jobs, licenses, phrases, ranking

ODD = [None, "", " \t\n", "É é Éa", "a.b,c;d:e!f?g\rh", "x y x y", "\u0001 \u0001", "ALL Caps all caps"]
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def sample_texts(rng, n=200, distinct=10):
    """Invented texts in which some words like to stand together."""
    words = [f"w{i}" for i in range(distinct)] + ["new york", "new york city", "Ice cream", "é ü"]
    return [" ".join(rng.choice(words) + rng.choice(["", "", "", ".", ",\n"]) for _ in range(rng.randint(0, 80))) for _ in range(n)]


def plain_collocations(rows, least, k):
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts.update((lang, *words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    found = []
    for (lang, *p), a in counts.items():
        if a < least or len(p) < 2:
            continue
        if len(p) == 2 and any(100 * f >= 50 * a for (g, *q), f in counts.items() if g == lang and len(q) == 3 and p in (q[:2], q[1:])):
            continue
        cuts = [(1_000_000 * a * a // (counts[lang, *p[:i]] * counts[lang, *p[i:]]), i, counts[lang, *p[:i]], counts[lang, *p[i:]]) for i in range(1, len(p))]
        score, _, left, right = min(cuts)
        found.append((lang, -score, -a, " ".join(p).encode(), left, right))
    out, rank = set(), Counter()
    for lang, score, a, p, left, right in sorted(found):
        rank[lang] += 1
        if rank[lang] <= k:
            out.add((lang, rank[lang], p.decode(), -a, left, right, total[lang], -score))
    return out


@pytest.mark.parametrize("shards", [1, 2, 5])
def test_collocations_match_plain_counting(spark, monkeypatch, shards):
    rng = random.Random(shards)
    rows = [(rng.choice(["en", "en", "de", None]), t) for t in sample_texts(rng) + ODD * 2] + [("en", "same old text here. " * 40)] * 12
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n int, phrase string").repartition(5)
    want = plain_collocations(rows, 10, 60)
    assert {tuple(r) for r in phrases.collocations(docs, k=60, shards=shards).collect()} == want and len(want) > 90
    if shards == 2:
        monkeypatch.setattr(phrases, "PLACES", 64)  # crowded places change nothing
        assert {tuple(r) for r in phrases.collocations(docs, k=60, shards=shards).coalesce(1).collect()} == want
        assert phrases.collocations(docs.limit(0)).count() == 0


def test_counts_do_not_depend_on_blocks_or_hand_over(monkeypatch):
    texts = [t.encode() for t in sample_texts(random.Random(4)) + ODD[1:] + ["w1 w2 w3 " * 300]]
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * len(texts), "text": texts})
    starts = type("Shared", (), {"value": [np.zeros(64, np.uint8)] * 2})  # everything is counted from the first scan on

    def counts():
        found = Counter()
        for part in phrases.scanner(0, 1, starts)([batch]):
            for row in part.to_pylist():
                found[row["n"], row["phrase"]] += row["f"]
        return found

    want = counts()
    assert want[3, b"w1 w2 w3"] >= 300 and want[0, b""] == sum(f for (n, _), f in want.items() if n == 1)
    for name, value in (("BLOCK_BYTES", 50), ("HELD_PHRASES", 200), ("HELD_WORDS", 5)):
        monkeypatch.setattr(phrases, name, value)
        assert counts() == want


def test_base_notices_match_plain_search(spark):
    texts = [*ODD, "MIT License, mit-license! mit license", "The Apache\n License and the GNU General Public License (general public license)",
             "permit license", "mit licenses", "Lesser General Public License", "mit " * 5000 + "license", "émit license"]
    got = licenses.scan_documents(spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id int, text string, labels string")).collect()
    assert len(got) == len(texts)
    for row in got:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (texts[row.doc_id] or "").translate(LOWER))
        places = [(i, label) for phrase, label in licenses.BASE.items() for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
        at = [i for i, _ in places]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(words), len(at), min(at, default=None), max(at, default=None))
        base = {label for _, label in places}
        assert row.base_labels == ",".join(sorted(base)) and base <= {*row.labels.split(",")} and 0 <= row.score <= 1


@pytest.mark.parametrize(("line", "expression", "labels", "free"), [
    ("MIT", "MIT", "mit", True),
    ("GPL-2.0-only OR MIT and more", "GPL-2.0-only OR MIT", "gpl,mit", True),
    ("GPL-2.0-only AND MIT OR Apache-2.0.", "GPL-2.0-only AND MIT OR Apache-2.0", "apache,gpl,mit", True),
    ("GPL-2.0-only AND (MIT OR Apache-2.0) */", "GPL-2.0-only AND ( MIT OR Apache-2.0 )", "apache,gpl,mit", False),
    ("GPL-3.0+ WITH Classpath-exception-2.0 the rest", "GPL-3.0+ WITH Classpath-exception-2.0", "gpl", True),
    ("BSD-3-Clause AND CC-BY-NC-4.0", "BSD-3-Clause AND CC-BY-NC-4.0", "bsd,cc-by-nc", False),
])
def test_expressions_behind_tags(line, expression, labels, free):
    row = dict(zip(licenses.COLUMNS, licenses.NoticeFinder().scan(f"/* é SPDX-License-Identifier: {line}\n next".encode())))
    assert (row["expressions"], row["labels"], row["free"]) == ([expression], labels, free) and row["score"] > 0.9


@pytest.mark.parametrize("broken", ["", "(MIT", "MIT)", "OR MIT", "()", "MIT (GPL-2.0)"])
def test_broken_expressions_have_no_value(broken):
    tokens = [t for t in re.split(r"\s+|(?<=\()|(?=[()])", broken) if t]
    assert licenses.NoticeFinder().value_of(tokens) is None


def plain_ranking(docs, items, k):
    terms = lambda t: [x.translate(LOWER) for x in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", t or "")]
    held = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_terms = sum(1 for _, c in held if c), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = set()
    for item, text in items:
        scored = []
        for i, c in held:
            m = 75 + 25 * c.total() * n_docs // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text))
            if score:
                scored.append((-score, i))
        out |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k], 1)}
    return out


def test_ranking_matches_plain_scores(spark, monkeypatch):
    rng = random.Random(8)
    texts = sample_texts(rng, 150, 30) + ODD + ["w1 w2 city"] * 40  # many equal scores
    docs = list(enumerate(texts))
    items = [(i, " ".join(rng.choices([f"w{j}" for j in range(40)] + ["city", "city", "É", "none"], k=rng.randint(0, 12)))) for i in range(25)] + [(50, None)]
    table = spark.createDataFrame([(*r, 1, "x") for r in docs], "doc_id bigint, text string, score int, item string").repartition(6)
    asked = spark.createDataFrame(items + items[:3], "item_id bigint, text string")
    want = plain_ranking(docs, items, 7)
    assert {tuple(r) for r in ranking.top_documents(table, asked, 7).collect()} == want
    monkeypatch.setattr(ranking, "BLOCK_ITEMS", 10)
    assert {tuple(r) for r in ranking.top_documents(table, asked, 7).collect()} == want
    assert ranking.top_documents(table.limit(0), asked).count() == 0 == ranking.top_documents(table, asked.limit(0)).count()


def test_tiles_add_up_exactly(monkeypatch):
    rng = np.random.default_rng(3)
    weights, impact = rng.integers(0, 30_000, (9, 40)), rng.integers(0, 10**6, (40, 25))
    weights[0, 3] = 2**35  # beyond double precision on its own
    at, doc = np.nonzero(impact)
    want = weights @ impact
    for terms, exact in ((4096, 2**53), (7, 2**53), (4096, 2**37)):
        monkeypatch.setattr(ranking, "TILE_TERMS", terms)
        monkeypatch.setattr(ranking, "EXACT", exact)
        assert (ranking.tile_scores(weights, at, doc, impact[at, doc], 25) == want).all()


def test_small_document_tiles_keep_all_ties(monkeypatch):
    docs = [Counter({0: 1 + i % 3, 1: i % 2}) for i in range(90)]
    packed = [[np.array(x, np.uint32).tobytes() for x in ([t for t in d if d[t]], [n for n in d.values() if n])] for d in docs]
    batch = pa.RecordBatch.from_pydict({"id": list(range(90))[::-1], "n": [d.total() for d in docs], "at": [p[0] for p in packed], "tf": [p[1] for p in packed]})
    run = lambda: [r for part in ranking.tile_ranker(np.array([[5, 3], [0, 2]]), 90, 200, 8)([batch]) for r in part.to_pylist()]
    want = run()
    assert len(want) == 16
    monkeypatch.setattr(ranking, "TILE_DOCS", 4)
    assert run() == want


def test_jobs_return_their_columns(spark, sf001):
    found = jobs.scan_licenses(spark, sf001)
    assert found.columns[:8] == ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    assert found.where("n_base > 0").count() > 0
    assert jobs.rank_documents(spark, sf001).columns == ["item_id", "rank", "doc_id", "score"]
    assert jobs.mine_phrases(spark, sf001).columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
