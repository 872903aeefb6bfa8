"""Helpers for texts inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa


def blocks(texts: pd.Series, chars: int) -> Iterator[pd.Series]:
    """Consecutive runs of whole texts of about ``chars`` characters, nulls as empty texts."""
    pa.default_memory_pool().release_unused()  # what earlier batches held; workers live on from task to task
    texts = texts.fillna("")
    if len(texts):
        which = np.cumsum(texts.str.len().to_numpy(np.int64)) // chars
        for cut in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(which)) + 1):
            yield texts.iloc[cut]


class Memory(dict):
    """Finds a value for each new key once; starts afresh when it has grown beyond ``limit`` keys."""

    def __init__(self, find: Callable, limit: int):
        super().__init__()
        self.find, self.limit = find, limit

    def __missing__(self, key):
        value = self[key] = self.find(key)
        return value

    def trim(self) -> bool:
        """Forget everything if there is too much; tells whether it did."""
        full = len(self) > self.limit
        if full:
            self.clear()
        return full


def byte_table(marks: dict[bytes, int]) -> bytes:
    """For ``bytes.translate``: A-Z become lower case, and each group of bytes becomes its mark."""
    table = bytearray(range(256))
    for byte in range(ord("A"), ord("Z") + 1):
        table[byte] = byte + 32
    for group, mark in marks.items():
        for byte in group:
            table[byte] = mark
    return bytes(table)


#: Turns UTF-8 into lower-case words between spaces; words are runs of ASCII letters and digits and of all other characters.
WORDS = byte_table({bytes(b for b in range(128) if not chr(b).isalnum()): ord(" ")})
