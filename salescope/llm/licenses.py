"""Find licence notices and licence expressions in texts, and tell what they allow."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.texts import WORDS

#: Phrases that are always looked for, with their labels.
BASE = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Further wordings of licence notices.
NOTICES = {
    "licensed under mit": "mit", "apache 2 0": "apache", "gnu gpl": "gpl", "lesser general public license": "lgpl",
    "affero general public license": "agpl", "bsd license": "bsd", "mozilla public license": "mpl",
    "eclipse public license": "epl", "isc license": "isc", "boost software license": "bsl", "unlicense": "unlicense",
    "cc0": "cc0", "cc by": "cc-by", "cc by sa": "cc-by-sa", "cc by nc": "cc-by-nc", "cc by nd": "cc-by-nd",
}
LABELS = {*BASE.values(), *NOTICES.values()}
#: Tags that an expression of licence identifiers follows.
TAGS = ("spdx license identifier", "license expression")
#: Labels that leave use and changes free, and an exception that does the same for the licence it stands with.
FREE = frozenset({"mit", "apache", "bsd", "isc", "bsl", "unlicense", "cc0", "cc-by", "classpath-exception"})

RANKS = {"or": 1, "and": 2, "with": 3}
TOKEN = re.compile(rb"[ \t]*([()]|[A-Za-z0-9][A-Za-z0-9.+-]*)")
WORD = re.compile(rb"[^ ]+")
VERSION = re.compile(r"(-v?[0-9][0-9.]*)?(-only|-or-later|-clause|\+)*$")


def label_of(identifier: str) -> str:
    """Label of a licence identifier: lower case, without its version (``GPL-2.0-or-later``: ``gpl``)."""
    return VERSION.sub("", identifier.lower()) or identifier.lower()


def expression_at(text: bytes, at: int) -> list[str]:
    """Tokens of the licence expression that starts at ``at``, after a colon if there is one; prose behind it ends it."""
    at += len(text[at:at + 3]) - len(text[at:at + 3].lstrip(b" :="))
    tokens: list[str] = []
    while found := TOKEN.match(text, at):
        token = found[1].decode()
        after_operand = bool(tokens) and tokens[-1] != "(" and tokens[-1].lower() not in RANKS
        named = token.islower() and label_of(token) not in LABELS  # identifiers with neither capital nor digit are known ones
        if after_operand != (token == ")" or token.lower() in RANKS) or not after_operand and token != "(" and named:
            break
        tokens.append(token)
        at = found.end()
    if tokens and tokens[-1].lower() in RANKS:  # "MIT and more": the last word belongs to the prose
        tokens.pop()
    return [*tokens[:-1], tokens[-1].rstrip(".-")] if tokens else []


def evaluate(tokens: Iterable[str], value: Callable, combine: dict[str, Callable]):
    """Value of an expression with brackets and the operators of ``RANKS``, by two stacks; None if it is malformed."""
    values, waiting, operand = [], [], True

    def settle(rank: int) -> None:
        while waiting and RANKS.get(waiting[-1], 0) >= rank:
            right, left = values.pop(), values.pop()
            values.append(combine[waiting.pop()](left, right))

    for token in tokens:
        name = token.lower()
        if operand == (name in RANKS or name == ")"):
            return None
        if name == "(":
            waiting.append(name)
        elif name == ")":
            settle(1)
            if not waiting:
                return None
            waiting.pop()
        elif name in RANKS:
            settle(RANKS[name])
            waiting.append(name)
            operand = True
        else:
            values.append(value(token))
            operand = False
    if operand:
        return None
    settle(1)
    return None if waiting else values[0]


class NoticeFinder:
    """An automaton of notice phrases and tags, and the labels that count as free."""

    def __init__(self, base: dict[str, str] = BASE, notices: dict[str, str] = NOTICES, tags: Iterable[str] = TAGS,
                 free: Iterable[str] = FREE):
        self.base, self.notices, self.tags, self.free = dict(base), dict(notices), tuple(tags), frozenset(free)
        self.automaton = None

    def __reduce__(self):
        return NoticeFinder, (self.base, self.notices, self.tags, self.free)

    def _prepare(self) -> None:
        self.automaton = ahocorasick.Automaton()
        for phrase in {*self.base, *self.notices, *self.tags}:
            self.automaton.add_word(f" {phrase} ", phrase)
        self.automaton.make_automaton()

    def value_of(self, expression: list[str]) -> tuple[set[str], bool] | None:
        """Labels in an expression, and whether it leaves a choice in which everything is free."""
        return evaluate(expression, lambda x: ({label_of(x)}, label_of(x) in self.free), {
            "or": lambda a, b: (a[0] | b[0], a[1] or b[1]),
            "and": lambda a, b: (a[0] | b[0], a[1] and b[1]),
            "with": lambda a, b: (a[0], a[1] or b[1])})

    def scan(self, text: bytes | None) -> tuple:
        """What :func:`scan` returns for one text."""
        if self.automaton is None:
            self._prepare()
        text = text or b""
        spaced = text.translate(WORDS)
        words = spaced.split()
        joined = f" {b' '.join(words).decode('latin-1')} "  # phrases are ASCII, so bytes can stand for characters
        places, own, found, free, expressions, ends = [], set(), set(), [], [], None
        notices = {}  # by first word, so that the longest wording counts
        number, seen = 0, 0
        for end, phrase in self.automaton.iter(joined):
            start = end - len(phrase) - 1
            number += joined.count(" ", seen, start) if start >= seen else -joined.count(" ", start, seen)
            seen = start
            if phrase in self.base:
                places.append(number)
                own.add(self.base[phrase])
                free.append(self.base[phrase] in self.free)
            if phrase in self.notices:
                notices[number] = self.notices[phrase]
            if phrase in self.tags:
                ends = ends or [m.end() for m in WORD.finditer(spaced)]
                expression = expression_at(text, ends[number + phrase.count(" ")])
                if value := self.value_of(expression):
                    found |= value[0]
                    free.append(value[1])
                    expressions.append(" ".join(expression))
        found |= set(notices.values())
        free += [label in self.free for label in notices.values()]
        evidence = len(free) + 3 * len(expressions)
        return (len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(own)),
                ",".join(sorted(own | found)), 1 - 0.5 ** min(evidence, 50), all(free) if free else None, expressions)


COLUMNS = {"n_words": "bigint", "n_base": "bigint", "first_word": "bigint", "last_word": "bigint", "base_labels": "string",
           "labels": "string", "score": "double", "free": "boolean", "expressions": "array<string>"}


def scan(text: Column, finder: NoticeFinder) -> Column:
    """Struct of the licence notices of a whole text.

    ``n_words`` counts its words; ``n_base`` the places of base phrases, whose smallest and largest first
    word are ``first_word`` and ``last_word``.  ``base_labels`` and ``labels`` list the labels of base phrases
    and of everything found.  ``score`` is how sure it is that the text states a licence: each notice halves
    the doubt, an expression behind a tag leaves a sixteenth.  ``free`` tells whether all statements leave use
    free, null without any.  A null text counts as empty.
    """
    shared = SparkSession.active().sparkContext.broadcast(finder)

    @F.pandas_udf(", ".join(f"{name} {kind}" for name, kind in COLUMNS.items()))
    def of(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = pd.DataFrame([shared.value.scan(t) for t in part], columns=list(COLUMNS))
            yield rows.astype({"first_word": "Int64", "last_word": "Int64", "free": "boolean"})

    return of(text.cast("binary"))


def scan_documents(docs: DataFrame, finder: NoticeFinder | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the columns of :func:`scan`; repeated rows and null ids are kept as they are."""
    return docs.select(F.col(id_col), scan(F.col(text_col), finder or NoticeFinder()).alias("found")).select(id_col, "found.*")
