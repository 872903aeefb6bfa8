"""Ordinary least squares on numbers and categories, exact for any number of levels in one of them.

The category with the most levels (the dealers) never becomes columns.  For given other coefficients, the best
effect of a dealer is the mean of what they leave over in its rows, so sums per dealer take the dealers out of the
normal equations.  What is left is a small system, whatever the number of dealers, which is solved once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions.columns import qcol
from salescope.operators.joins import join_measured
from salescope.session import ensure_checkpoint

TERMS = "kind string, name string, level string, value double, scale double"


def cross_products(df: DataFrame, cols: Sequence[Column]) -> np.ndarray:
    """Sums of the products of all pairs of ``cols``; each task adds up its own rows first."""
    names = [f"c{i}" for i in range(len(cols))]

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(names), len(names)))
        for batch in batches:
            rows = batch.to_numpy(np.float64)
            total += rows.T @ rows
        yield pd.DataFrame({"at": np.arange(total.size), "product": total.ravel()})

    sums = df.select(*[c.cast("double").alias(n) for c, n in zip(cols, names)]).mapInPandas(add, "at int, product double")
    found = sums.groupBy("at").agg(F.sum("product").alias("product")).toPandas()
    out = np.zeros(len(names) ** 2)
    out[found["at"]] = found["product"]
    return out.reshape(len(names), -1)


@dataclass
class LinearModel:
    """A fitted model as a small table of ``terms`` and a table of ``effects``, one per level of ``absorbed``.

    Terms have a ``kind``: ``number`` (coefficient ``value`` per unit, and the ``scale`` that was subtracted), ``level``
    of a category, ``absorbed`` (the column's name, and the effect of a level that was not seen).
    """

    terms: list[tuple[str, str, str | None, float, float]]
    effects: DataFrame
    n_effects: int

    def save(self, spark: SparkSession, path: str) -> None:
        """Store the model as two tables below ``path``."""
        spark.createDataFrame(self.terms, TERMS).coalesce(1).write.parquet(f"{path}/terms")
        self.effects.write.parquet(f"{path}/effects")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        terms = [tuple(r) for r in spark.read.schema(TERMS).parquet(f"{path}/terms").collect()]
        effects = spark.read.parquet(f"{path}/effects")
        return cls(terms, effects, effects.count())

    def levels(self, spark: SparkSession) -> DataFrame:
        """All levels the model knows, as ``name`` and ``level``."""
        own = [(name, level) for kind, name, level, _, _ in self.terms if kind == "level"]
        absorbed = next(name for kind, name, *_ in self.terms if kind == "absorbed")
        return spark.createDataFrame(own, "name string, level string").union(self.effects.select(F.lit(absorbed), "level"))

    def predict(self, df: DataFrame, column: str = "predicted") -> DataFrame:
        """Add the prediction; an unseen level adds nothing, an unseen absorbed one the mean effect.  Null numbers give null."""
        total, levels = F.lit(0.0), {}
        for kind, name, level, value, scale in self.terms:
            if kind == "number":
                total = total + (qcol(name).cast("double") - scale) * value
            elif kind == "level":
                levels.setdefault(name, []).extend([F.lit(level), F.lit(value)])
            else:
                absorbed, unseen = name, value
        for name, pairs in levels.items():
            total = total + F.coalesce(F.element_at(F.create_map(*pairs), qcol(name)), F.lit(0.0))
        effects = self.effects.select(F.col("level").alias(absorbed), F.col("effect").alias("_effect"))
        return join_measured(df, effects, [absorbed], "left", self.n_effects).withColumn(
            column, total + F.coalesce("_effect", F.lit(unseen))).select(*df.columns, column)


def fit(df: DataFrame, numbers: Sequence[str], categories: Sequence[str], absorbed: str, target: str) -> LinearModel:
    """Least squares of ``target`` on ``numbers``, one indicator per level of ``categories`` and of ``absorbed``.

    No value may be null.  ``categories`` have few levels; ``absorbed`` may have any number.  ``df`` is read four
    times, so pass a stored table.  Predictions are unique for rows like those fitted; where columns depend on
    each other, the smallest coefficients are taken.
    """
    spark = df.sparkSession
    stats = df.agg(*[f(qcol(c)) for c in (*numbers, target) for f in (F.avg, F.stddev_pop)]).first()
    if stats[0] is None:
        return LinearModel([*[("number", c, None, 0.0, 0.0) for c in numbers], ("absorbed", absorbed, None, 0.0, 0.0)],
                           spark.createDataFrame([], "level string, effect double"), 0)
    means, spreads = stats[::2], [s or 1.0 for s in stats[1::2]]
    levels = [(c, r[0]) for c in categories for r in df.select(c).distinct().orderBy(c).collect()]
    cols = [(qcol(c) - F.lit(float(m))) / F.lit(float(s)) for c, m, s in zip((*numbers, target), means, spreads)]
    cols[-1:-1] = [(qcol(c) == F.lit(level)).cast("double") for c, level in levels]
    p = len(cols) - 1

    groups = df.groupBy(F.col(absorbed).alias("level")).agg(F.count("*").alias("n"), *[F.sum(c).alias(f"s{i}") for i, c in enumerate(cols)])
    ensure_checkpoint(spark)
    groups = groups.checkpoint()  # one short row a level, read twice
    within = cross_products(df, cols) - cross_products(groups, [F.col(f"s{i}") / F.sqrt("n") for i in range(p + 1)])
    beta = np.linalg.lstsq(within[:p, :p], within[:p, p], rcond=1e-11)[0]

    left = F.col(f"s{p}")
    for i, b in enumerate(beta):
        left = left - F.col(f"s{i}") * float(b)
    scale = float(spreads[-1])
    effects = groups.select("level", "n", (left / F.col("n") * scale + float(means[-1])).alias("effect"))
    n_effects, unseen = effects.agg(F.count("*"), F.sum(F.col("n") * F.col("effect")) / F.sum("n")).first()
    terms = [("number", c, None, float(b) * scale / float(s), float(m)) for c, b, m, s in zip(numbers, beta, means, spreads)]
    terms += [("level", c, level, float(b) * scale, 0.0) for (c, level), b in zip(levels, beta[len(numbers):])]
    return LinearModel([*terms, ("absorbed", absorbed, None, float(unseen), 0.0)], effects.select("level", "effect"), n_effects)
