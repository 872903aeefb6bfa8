import itertools
import random
import time

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from salescope.llm import jobs, language, packing, pieces, search


def test_word_ids_equal_the_tokenizer_on_random_texts():
    path, rng = jobs.tokenizer_file("word_bpe_49k.json"), random.Random(6)
    parts = ["İ", "i", "TÜRKİYE", "́", "̇", "e", "É", ".", ",", "!?", "'s", "'", " ", " ", "\n", "\t", " ", "<|endoftext|>", "<|ENDOFTEXT|>", "<|EndOfText|>",
             "<|startoftext|>", "<|", "|>", "9", "½", "ß", "ΑΣ", "ﬁ", "中", "\U0001f600", "x", "Abc"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(20_000)]
    want = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    got = [np.frombuffer(x, "<u4").tolist() for x in packing.WordIds(open(path).read()).encode(texts)]
    assert [t for t, a, b in zip(texts, got, want) if a != b] == []


@pytest.mark.parametrize("segment", [1, 2, 3, 100])
def test_best_path_matches_all_paths(monkeypatch, segment):
    monkeypatch.setattr(language, "SEGMENT", segment)
    rng = np.random.default_rng(segment)
    scores = rng.uniform(-9, 0, (40, 3)).astype(np.float32)
    sizes = np.array([7, 6, 6, 4, 2, 1, 1])
    words, starts = rng.integers(0, 40, sizes.sum()), np.cumsum(sizes) - sizes
    path = language.best_path(scores, words, starts, sizes)
    for start, size in zip(starts, sizes):
        total = lambda p: sum(float(scores[w, x]) for w, x in zip(words[start:start + size], p)) - language.SWITCH * sum(a != b for a, b in zip(p, p[1:]))
        assert total(path[start:start + size]) == pytest.approx(max(map(total, itertools.product(range(3), repeat=size))), abs=1e-4)


def made_up_model():
    counts = np.random.default_rng(2).integers(0, 9, (language.FEATURES, 3)).astype(float)
    written = np.zeros((len(language.NAMES), 3))
    written[language.NAMES.index("latin")] = 1
    return language.LanguageModel(["a", "b", "c"], counts, written)


def test_numerals_are_no_letters_and_keep_words_in_place():
    got = made_up_model().label(pd.Series(["½ ² ①", "12", "house ½ garden", "house garden"]))
    assert list(got.lang[:2]) == ["und", "und"] and got.lang[2] == got.lang[3] != "und" and got.spans[2] == got.spans[3]


def test_one_long_text_takes_about_as_long_as_short_ones():
    rng, model = random.Random(1), made_up_model()
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(600)]
    short = pd.Series([" ".join(rng.choices(words, k=500)) for _ in range(800)])
    took = []
    for texts in (short, short, pd.Series([" ".join(short)])):
        began = time.process_time()
        model.label(texts)
        took.append(time.process_time() - began)
    assert took[2] < 8 * took[1] + 0.5


def test_piece_blocks_and_long_runs_change_nothing(spark):
    model = pieces.PieceModel.load(jobs.tokenizer_file("piece_bpe_32k.model"))
    texts = ["a b", None, "x" * 70_000, "word " * 90_000, ""] * 3 + ["the end"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").coalesce(1)
    got = df.select("doc_id", pieces.encode(df.text, model).alias("f")).select("doc_id", "f.*").collect()
    assert all(r.round_trip and r.ids == model.encode(texts[r.doc_id] or "").tolist() for r in got) and len(got) == 16


def test_rows_without_an_id_take_no_part_and_large_ids_stay_exact(spark):
    rows = [(None, [9.0]), (2**60 + 1, [1.0]), (2**60 + 3, [2.0]), (5, [3.0])]
    df = spark.createDataFrame(rows, "id bigint, vector array<double>")
    got = {tuple(r) for r in search.top_products(df, df, 1).collect()}
    assert got == {(2**60 + 1, 1, 5, 3), (2**60 + 3, 1, 5, 6), (5, 1, 2**60 + 3, 6)}
