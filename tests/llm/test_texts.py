import os
import random
import re

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from salescope.llm import jobs, language, packing, pieces, quality
from pyspark.sql import functions as F

ODD_TEXTS = [None, "", " ", "\n\n", "A  b\tc\u00a0d", "İstanbul ΑΣ ΣΑ", "H\u0331x e\u0301", "it's we'll 12.5%!!", "梦 日本語 \u0001", "Ünïted,. x..y", "a" * 3000,
             "\u2581x", "𝒳 🙂", "mark.\u0301 no"]


@pytest.fixture(scope="module")
def docs(spark, sf01):
    return spark.read.parquet(f"{sf01}/documents.parquet")


def test_word_ids_equal_the_tokenizer(docs):
    path = jobs.tokenizer_file("word_bpe_49k.json")
    texts = [t or "" for t in ODD_TEXTS] + [r.text or "" for r in docs.limit(200).collect()]
    want = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(x, "<u4").tolist() for x in packing.WordIds(open(path).read()).encode(texts)] == want


def test_packing_holds_every_token_once(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_DOCS", 8)
    path = jobs.tokenizer_file("word_bpe_49k.json")
    texts = [*ODD_TEXTS, *["the car and the dealer " * n for n in (1, 300, 409, 700, 2000)]]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = packing.pack(table, open(path).read()).toPandas()
    tokenizer = Tokenizer.from_file(path)
    for doc, text in enumerate(texts):
        own = got[got.doc_id == doc].sort_values("start")
        ids = np.concatenate([np.frombuffer(x, "<u4") for x in own.ids]).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert list(own.start) == [0, *np.cumsum(own.length)[:-1]] and set(own.doc_tokens) == {len(ids)}
    for _, row in got.groupby("sequence_id"):
        row = row.sort_values("offset")
        assert list(row.offset) == [0, *np.cumsum(row.length)[:-1]]
        total = row.length.sum()
        assert total <= 2048 and total & (total - 1) == 0  # no padding at all
    assert packing.pack(table.limit(0), open(path).read()).count() == 0


def test_first_fit_takes_the_first_bin_with_room():
    rng = random.Random(1)
    lengths = sorted((rng.randint(1, 100) for _ in range(200)), reverse=True)
    room, want = [], []
    for n in lengths:
        at = next((i for i, r in enumerate(room) if r >= n), len(room))
        if at == len(room):
            room.append(100)
        room[at] -= n
        want.append(at)
    assert packing.first_fit(lengths, 100) == want and packing.first_fit([], 100) == []


def plain_best(model, text):
    """Highest score of any split, by trying every piece at every place."""
    scores = {p: s for p, s, k in zip(model.pieces, model.scores, model.kinds) if k == "normal"}
    best = [0.0]
    for end in range(1, len(text) + 1):
        options = [best[end - n] + scores[text[end - n:end]] for n in range(1, min(end, 16) + 1) if text[end - n:end] in scores]
        if text[end - 1] not in scores:
            options.append(best[end - 1] + min(scores.values()) - pieces.UNKNOWN_COST)
        best.append(max(options))
    return best[-1]


def test_pieces_are_the_best_split_and_decode(docs):
    path = jobs.tokenizer_file("piece_bpe_32k.model")
    model, library = pieces.PieceModel.load(path), SentencePieceProcessor(model_file=path)
    texts = [t for t in ODD_TEXTS if t] + [r.text[:3000] for r in docs.where("text is not null").limit(60).collect()]
    cost = lambda i: model.scores[i] if model.kinds[i] == "normal" else 0.0
    for text in texts:
        ids = model.encode(text)
        if "\u2581" not in text:
            assert model.decode(ids) == text == library.decode(ids.tolist())
        marked = "\u2581" + text.replace(" ", "\u2581")
        unknown = sum(c not in model.singles for c in marked)
        total = sum(map(cost, ids.tolist())) + unknown * model.worst
        assert total == pytest.approx(plain_best(model, marked))


def test_piece_columns_on_odd_rows(spark):
    path = jobs.tokenizer_file("piece_bpe_32k.model")
    table = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id bigint, text string")
    got = pieces.encode_documents(table, path).toPandas()
    assert list(got.n_pieces[:2]) == [0, 0] and all(r.round_trip == ("\u2581" not in (ODD_TEXTS[r.doc_id] or "")) for r in got.itertuples())


def test_languages_on_held_out_and_mixed_texts(spark, sf01, docs):
    found = jobs.identify_languages(spark, sf01).join(docs.select("doc_id", "lang", "text"), "doc_id").toPandas()
    held = found[found.held_out & found.lang.notna() & found.text.str.contains(r"[^\W\d_]", na=False)]
    assert (held.lang == held.lang_pred).mean() > 0.98 and found.score.between(0, 1).all()
    model = language.fit(docs)
    by = {lang: next(" ".join(r.text.split()[:80]) for r in docs.where(F.col("lang") == lang).collect() if len(r.text.split()) > 200) for lang in ("de", "es")}
    rows = [by["de"] + " " + by["es"], None, "", "12 !!", "ΑΒΓ"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in rows], "t string").coalesce(1).select(language.identify(model, F.col("t"))).collect()]
    assert [s.lang for s in got[0].spans] == ["de", "es"] and 0.4 < got[0].score < 0.7
    assert [r.lang for r in got[1:4]] == ["und"] * 3 and got[4].lang in model.languages
    assert language.fit(docs.limit(0)).languages == []


def test_quality_on_held_out_texts(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    got = jobs.score_quality(spark, sf01).join(labels, "doc_id").toPandas()
    assert (got[got.held_out].quality == got[got.held_out].predicted).mean() > 0.95 and got.score.between(0, 1).all()
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id bigint, text string")
    model = quality.fit(docs, labels.limit(0))
    assert {r[0] for r in docs.select(quality.score(model, docs.text)).collect()} == {0.5}


def test_model_finds_a_pair_that_neither_feature_shows():
    x = np.random.default_rng(1).uniform(size=(4000, 4))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality.QualityModel(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.9
    assert re.match("length", quality.FEATURES[0]) and os.path.basename(jobs.tokenizer_file("x", "/a")) == "x"
