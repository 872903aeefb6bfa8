"""From raw documents to training sequences: filter, deduplicate and pack a corpus, one stored stage at a time."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm import language, packing, quality, repeats, simhash
from salescope.llm.jobs import MIN_QUALITY, tokenizer_file
from salescope.session import run_dir
from salescope.sources.tables import load_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one of the corpus's own languages; null texts and those without a word in a script of these go."""
    model = language.fit(docs)
    return docs.where(language.identify(model, F.col("text"))["legible"] > 0)


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model, learned from the labels of those still here, does not reject."""
    model = quality.fit(docs, load_table(spark, data_dir, "labels"))
    return docs.where(quality.score(model, F.col("text")) >= MIN_QUALITY)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    return simhash.one_of_each_group(docs, words=4, distance=4)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents without the passages of 50 bytes or more that an earlier one already has."""
    cut = repeats.cut_repeats(docs, width=50).withColumn("text", repeats.readable(F.col("text_kept")))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast("bigint"))
    return cut.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens in sequences of at most 2048, one row per piece, ids included."""
    return packing.pack(docs, Path(tokenizer_file("word_bpe_49k.json")).read_text())


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over the table ``documents``; each writes Parquet that the next one reads."""
    docs, folder = load_table(spark, data_dir, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
