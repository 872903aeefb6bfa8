"""Headed CSV folders that round-trip text exactly.

Writing keeps outer white space (Spark trims it by default), quotes by
doubling (RFC 4180) and allows line breaks inside values.  Reading turns the
usual missing-value tokens and empty cells into nulls and applies a declared
schema with ``try_cast``, so a stray token never fails the read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.functions.columns import qcol

# Cell texts read as missing, in addition to the empty cell.
NULL_TOKENS = ("NA", "NaN", "null", "None", "N/A")

_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, rows_per_file: int = 250_000) -> None:
    """Write a headed CSV folder, replacing what was there.

    A file whose values may hold line breaks is read whole by one task, so no file gets more than ``rows_per_file`` rows.
    """
    df.write.mode("overwrite").options(**_OPTIONS, maxRecordsPerFile=rows_per_file).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str | T.StructType | None = None,
             null_tokens: Sequence[str] = NULL_TOKENS, multi_line: bool = True) -> DataFrame:
    """Read a headed CSV folder; missing tokens become null, then types apply.

    With ``schema`` the columns are cast to it; without, each column becomes
    long, double or string by one aggregate that checks which casts succeed.
    Where no value holds a line break, ``multi_line=False`` lets Spark split large files among tasks.
    """
    raw = spark.read.options(**_OPTIONS, multiLine=str(multi_line).lower()).option("inferSchema", "false").csv(path)
    tokens = F.array(*[F.lit(t) for t in null_tokens])
    cleaned = raw.select(*[
        F.when((qcol(c) == "") | F.array_contains(tokens, qcol(c)), F.lit(None).cast("string"))
        .otherwise(qcol(c)).alias(c)
        for c in raw.columns
    ])
    if schema is None:
        return cleaned.select(*[qcol(c).try_cast(t).alias(c) if t != "string" else qcol(c)
                                for c, t in infer_types(cleaned).items()])
    st = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return cleaned.select(*[qcol(f.name).try_cast(f.dataType).alias(f.name) for f in st.fields])


def infer_types(df: DataFrame) -> dict[str, str]:
    """long when every non-null value casts to long, else double, else string."""
    checks = []
    for i, c in enumerate(df.columns):
        checks.append(F.count_if(qcol(c).isNotNull() & qcol(c).try_cast("bigint").isNull()).alias(f"_l{i}"))
        checks.append(F.count_if(qcol(c).isNotNull() & qcol(c).try_cast("double").isNull()).alias(f"_d{i}"))
    row = df.agg(*checks).first()
    out = {}
    for i, c in enumerate(df.columns):
        out[c] = "bigint" if row[f"_l{i}"] == 0 else ("double" if row[f"_d{i}"] == 0 else "string")
    return out
