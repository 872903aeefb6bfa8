"""Seeded pseudo-random draws that depend only on a key, never on row order.

``u = first 8 hex digits of md5("seed:salt:key") / 2**32`` lies in [0, 1).
The same draw is computed on every executor, in any partitioning, and by any
engine with an md5 function, so faults and splits are reproducible at any size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def draw(seed: int, salt: str, *keys: Column) -> Column:
    """Uniform [0, 1) draw fixed by ``seed``, ``salt`` and the key columns."""
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(salt), *[k.cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)
