"""Licence notices in documents: phrase search and licence expressions.

An Aho-Corasick automaton finds all notice phrases in one pass over a text's
words. Where it finds an SPDX identifier tag, the expression behind the tag is
read from the original text and evaluated with a shunting-yard parser.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Phrases whose places are counted, as lower-case words.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
# Further notices; they add labels only.
NOTICE_PHRASES = {
    "apache license": "apache",
    "mit license": "mit",
    "bsd license": "bsd",
    "mozilla public license": "mpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc0": "cc0",
    "public domain": "public-domain",
}
TAG = "spdx license identifier"

# How much a licence restricts reuse as training text, from 0 (not at all) to 1.
RESTRICTION = {
    "cc0": 0.0, "public-domain": 0.0, "unlicense": 0.0, "0bsd": 0.0,
    "mit": 0.1, "bsd": 0.1, "apache": 0.1, "isc": 0.1, "zlib": 0.1,
    "cc-by": 0.2, "mpl": 0.4, "lgpl": 0.4, "cc-by-sa": 0.5,
    "gpl": 0.6, "agpl": 0.7, "cc-by-nd": 0.8, "cc-by-nc": 0.9, "reserved": 1.0,
}
UNKNOWN = 0.5
EXCEPTION_RELIEF = 0.5

SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
_TO_WORDS = bytes.maketrans(bytes(range(65, 91)) + SEPARATORS, bytes(range(97, 123)) + b" " * len(SEPARATORS))
_EXPRESSION = re.compile(r"spdx[^0-9a-z\n]+license[^0-9a-z\n]+identifier[^0-9a-z(\n]*([^\n]*)", re.ASCII)
_TOKEN = re.compile(r"\(|\)|[0-9a-z][0-9a-z.+:-]*", re.ASCII)
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}


@cache
def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrases, base in ((NOTICE_PHRASES, False), (BASE_PHRASES, True), ({TAG: None}, False)):
        for phrase, label in phrases.items():
            automaton.add_word(f" {phrase} ", (phrase, label, base))
    automaton.make_automaton()
    return automaton


def licence_family(identifier: str) -> str:
    """The family of an SPDX identifier: ``gpl-2.0-only`` is ``gpl``; an unknown one stays as it is."""
    known = [family for family in RESTRICTION if re.match(rf"{re.escape(family)}(?![a-z])", identifier)]
    return max(known, key=len, default=identifier)


def postfix(expression: str) -> list[str] | None:
    """Order a licence expression's tokens for evaluation; None if it is malformed.

    ``with`` binds tighter than ``and``, and ``and`` tighter than ``or``. The
    expression ends where two identifiers follow each other, as in a comment.
    """
    output: list[str] = []
    pending: list[str] = []
    operand_due = True
    for token in _TOKEN.findall(expression.lower()):
        if token in _PRECEDENCE:
            if operand_due:
                return None
            while pending and pending[-1] != "(" and _PRECEDENCE[pending[-1]] >= _PRECEDENCE[token]:
                output.append(pending.pop())
            pending.append(token)
            operand_due = True
        elif token == ")":
            if operand_due or "(" not in pending:
                return None
            while pending[-1] != "(":
                output.append(pending.pop())
            pending.pop()
        elif not operand_due:
            break
        elif token == "(":
            pending.append(token)
        else:
            output.append(token)
            operand_due = False
    if operand_due or "(" in pending:
        return None
    return output + pending[::-1]


def evaluate(tokens: list[str]) -> tuple[float, set[str]]:
    """Restriction and licence families of an ordered expression.

    ``or`` leaves the choice of the freer side, ``and`` binds to the stricter
    one, and an exception after ``with`` halves the restriction.
    """
    values: list[float] = []
    labels: set[str] = set()
    names: list[str | None] = []
    for token in tokens:
        if token not in _PRECEDENCE:
            values.append(RESTRICTION.get(licence_family(token), UNKNOWN))
            names.append(licence_family(token))
            continue
        right, right_name = values.pop(), names.pop()
        left, left_name = values.pop(), names.pop()
        if token == "with":
            values.append(left * EXCEPTION_RELIEF)
            names.append(left_name)
            continue
        labels |= {name for name in (left_name, right_name) if name}
        values.append(min(left, right) if token == "or" else max(left, right))
        names.append(None)
    return values[-1], labels | {name for name in names if name}


def scan_text(text: str | None) -> tuple:
    """One text's word count, base places, first and last of them, labels and restriction."""
    words = (text or "").encode("utf-8", "replace").translate(_TO_WORDS).split()
    line = f" {b' '.join(words).decode('utf-8')} "
    places, base, labels, restriction, tagged = [], set(), set(), 0.0, False
    for end, (phrase, label, counts) in _automaton().iter(line):
        if label is None:
            tagged = True
            continue
        if counts:
            places.append(end - len(phrase) - 1)
            base.add(label)
        labels.add(label)
        restriction = max(restriction, RESTRICTION[label])
    if tagged:
        for match in _EXPRESSION.finditer(text.lower()):
            tokens = postfix(match[1])
            if tokens:
                value, found = evaluate(tokens)
                restriction, labels = max(restriction, value), labels | found
            else:
                restriction, labels = max(restriction, UNKNOWN), labels | {"unreadable"}
    first = line.count(" ", 0, min(places)) if places else None
    last = line.count(" ", 0, max(places)) if places else None
    return len(words), len(places), first, last, ",".join(sorted(base)), ",".join(sorted(labels)), restriction


_RESULT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()),
                     ("first_word", pa.int64()), ("last_word", pa.int64()), ("base_labels", pa.string()),
                     ("labels", pa.string()), ("score", pa.float64())])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [scan_text(text.as_py()) for text in batch.column("text")]
        columns = list(zip(*rows)) if rows else [()] * 7
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c, f.type) for c, f in zip(columns, list(_RESULT)[1:]))],
            schema=_RESULT)


def licence_scan(docs: DataFrame) -> DataFrame:
    """Find licence notices in every text; one row per row of ``docs``.

    Words are runs of ASCII letters and digits and of non-ASCII characters,
    with A-Z lower-cased. Returns ``doc_id``, ``n_words``, ``n_base`` (places
    of the base phrases), ``first_word`` and ``last_word`` (smallest and
    largest start of a place, in words from 0), ``base_labels``, ``labels``
    (distinct, sorted, comma-joined) and ``score`` (the strictest notice's
    restriction, 0 if there is none).

    A null or empty text has no words and no labels. A malformed expression
    behind an identifier tag is labelled ``unreadable``. Other columns are
    ignored; a null ``doc_id`` and repeated rows are passed on as they are.
    """
    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(_scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, "
                               "base_labels string, labels string, score double"))
