"""Text expressions: Unicode white-space trimming and title-casing.

Spark's ``trim`` only removes ASCII spaces and ``initcap`` only breaks words on
spaces, so both are rebuilt here from built-in expressions (``btrim`` with the
full Unicode white-space set; ``initcap`` where it agrees, a letter-run split
elsewhere) that run inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property: tab to carriage return,
# space, next line, no-break space, ogham space mark, en quad to hair space,
# line and paragraph separators, narrow no-break space, medium mathematical
# space and ideographic space.  ``btrim`` removes any of them from both ends
# without a regular expression (and stays in generated code).
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def strip_space(col: Column) -> Column:
    """Remove leading and trailing Unicode white space; nulls stay null."""
    # Most values start and end with a visible ASCII character; looking at these two is faster than trimming.
    text = col.cast("string")
    last = F.substring(text, -1, 1)
    bare = (text >= "!") & (text < "\x80") & (last >= "!") & (last < "\x80")
    return F.when(bare, text).otherwise(F.btrim(text, F.lit(WHITESPACE_CHARS)))


def has_outer_space(col: Column) -> Column:
    """True when the value starts or ends with Unicode white space."""
    return col != strip_space(col)


def normal_key(col: Column) -> Column:
    """Trimmed, lower-cased form used to spot case and padding variants."""
    return F.lower(strip_space(col))


def title_case(col: Column, acronym_len: int = 4) -> Column:
    """Title-case a (trimmed) value.

    A value of at most ``acronym_len`` characters that has a letter and no
    lower-case letter is kept (``EAST``, ``CNG``).  Otherwise every maximal run
    of letters gets an upper-case first letter and a lower-case rest, and all
    other characters stay (``i10 neo`` -> ``I10 Neo``, ``s-cross`` -> ``S-Cross``).
    """
    # Where no letter follows a character other than a letter or a space,
    # capitalising each run of letters is exactly Spark's ``initcap``; only
    # the remaining values take the slower split-and-rejoin path.
    simple = ~col.rlike(r"[^\p{L} ]\p{L}")
    runs = F.regexp_extract_all(col, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(
        runs,
        F.initcap,  # the same casing rules as for whole values
    )
    keep = (
        (F.length(col) <= acronym_len)
        & col.rlike(r"\p{L}")
        & ~col.rlike(r"\p{Ll}")
    )
    return (F.when(col.isNull(), F.lit(None).cast("string"))
            .when(keep, col)
            .when(simple, F.initcap(col))
            .otherwise(F.array_join(cased, "")))
