"""Jobs that apply the package's operators to whole tables; each takes ``(spark, data_dir)``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm import (chat, language, licenses, packing, phrases, pieces, quality, ranking, repeats, search, simhash, urls,
                           vectors)
from salescope.sources.tables import load_table

#: Hosts and paths that may or may not be crawled.
URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]
MIN_QUALITY = 0.3


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder`` or, without one, in the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    return F.crc32(doc_id.cast("string")) % folds == fold


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, with a third of the documents held out from learning."""
    docs = load_table(spark, data_dir, "documents")
    held_out = _in_fold(F.col("doc_id"), 3, 1)
    model = language.fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.identify(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.spans")


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, with a fifth of the documents held out from learning."""
    docs, held_out = load_table(spark, data_dir, "documents"), _in_fold(F.col("doc_id"), 5, 0)
    model = quality.fit(docs, load_table(spark, data_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings with the highest whole-number inner product for every fiftieth one."""
    rows = load_table(spark, data_dir, "embeddings").where(search.usable(F.col("embedding")))
    rows = rows.select(F.col("vec_id").alias("id"), F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * 256).cast("double")).alias("vector"))
    top = search.top_products(rows.where("id % 50 = 0"), rows, 5)
    return top.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as tokens in training sequences of at most 2048, one row per piece."""
    tokenizer = Path(tokenizer_file("word_bpe_49k.json")).read_text()
    packed = packing.pack(load_table(spark, data_dir, "documents"), tokenizer)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def link_near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more, one representative kept from each."""
    return vectors.near_duplicates(load_table(spark, data_dir, "embeddings"))


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge(load_table(spark, data_dir, "pages"), rules)


def group_near_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash of every document and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(load_table(spark, data_dir, "documents"), words=4, distance=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without the 50-byte runs that a document before it already has."""
    cut = repeats.cut_repeats(load_table(spark, data_dir, "documents"), width=50)
    removed = F.aggregate("text_removed", F.lit(0).cast("bigint"), lambda total, x: total + x["length"])
    return cut.select("doc_id", F.col("text_bytes").alias("n_bytes"), removed.alias("n_removed"),
                      F.size("text_removed").cast("bigint").alias("n_spans"), F.sha2("text_kept", 256).alias("kept_sha256"))


def format_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training text of every logged conversation that no longer one repeats."""
    return chat.format_conversations(load_table(spark, data_dir, "conversations"))


def encode_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, with the outcome of decoding them again."""
    return pieces.encode_documents(load_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def mine_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of two and three words that hold together best in each language."""
    return phrases.collocations(load_table(spark, data_dir, "documents"))


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices and licence expressions of every document, and whether they leave use free."""
    return licenses.scan_documents(load_table(spark, data_dir, "documents"))


def rank_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best by their shared terms."""
    return ranking.top_documents(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "benchmark"))
