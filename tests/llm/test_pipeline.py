import pytest

import corpus_pipeline
from salescope.llm import simhash

WORDS = "the old house by the river was sold last spring and its garden has been open to all since then".split()


def prose(seed, n=80):
    """Invented text: words in an order that only ``seed`` decides."""
    return " ".join(WORDS[(seed * 7 + i * i * (seed + 3) + i // 5) % len(WORDS)] + str((seed * i) % 11) * (i % 4 == 0) for i in range(n))


def test_one_row_of_each_group_stays(spark):
    a, b, c = prose(1), prose(2), prose(5)
    rows = [(3, a, "x"), (3, a, "x"), (1, a, "y"), (None, a, "z"), (None, b, "z"), (None, b, "z"), (7, c, "x"), (7, a, "x"), (9, None, "x"), (8, "", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, k1 string").repartition(3)
    kept = sorted(map(tuple, simhash.one_of_each_group(docs).collect()), key=str)
    assert kept == sorted([(1, a, "y"), (None, b, "z"), (7, c, "x"), (8, "", None)], key=str)
    assert simhash.one_of_each_group(docs.where("false")).count() == 0


@pytest.mark.parametrize("empty", [False, True])
def test_whole_pipeline_on_odd_rows(spark, tmp_path, empty):
    texts = [prose(i) for i in range(12)]
    rows = [(i, t, "en", "web", len(t), i) for i, t in enumerate(texts)]
    rows += [(20, texts[3], "en", "web", 1, 0), (20, texts[3], "en", "web", 1, 0), (21, None, None, None, None, None), (22, "", "en", None, 0, 1),
             (23, "12 + 34", "en", "web", 7, 1), (None, prose(30), "en", "web", 5, 2)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, ids int")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(12)] + [(None, 1, 0), (3, None, 0)], "doc_id bigint, quality int, toxic int")
    for name, table in (("documents", docs), ("labels", labels)):
        (table.where("false") if empty else table).write.parquet(f"{tmp_path}/{name}.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == (set() if empty else {*range(12), None})
    tokens = {r.doc_id: r.doc_tokens for r in packed}
    assert sum(r.length for r in packed) == sum(tokens.values())


def test_texts_in_a_script_of_no_language_go(spark):
    texts = [(i, prose(i), "en") for i in range(12)]
    texts += [(20, "这是 一段 中文", None), (21, "Это русский текст", None), (22, "the house 中文", None), (23, "12 + 34", None), (24, None, None)]  # invented
    docs = spark.createDataFrame(texts, "doc_id bigint, text string, lang string")
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert kept == {*range(12), 22}
