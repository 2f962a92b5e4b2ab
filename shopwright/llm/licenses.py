"""Licence notices and licence expressions in documents.

An Aho-Corasick automaton finds all notice phrases and identifier tags in one pass
over a document's words. The text after an identifier tag is a licence expression
such as ``(MIT OR GPL-2.0-only WITH Classpath-exception-2.0) AND Zlib``; a
shunting-yard parser evaluates it.

A null or empty text has no words, places or labels and the score 0.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

#: The notices that every report counts, and their labels.
NOTICES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
#: Further notices, which only add labels.
MORE_NOTICES = {
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "isc license": "isc",
    "creative commons attribution": "cc-by",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc0": "cc0",
    "all rights reserved": "proprietary",
}
#: Identifiers in expressions begin with these words and stand for these labels.
IDENTIFIERS = {
    "mit": "mit",
    "apache": "apache",
    "gpl": "gpl",
    "lgpl": "lgpl",
    "agpl": "agpl",
    "mpl": "mpl",
    "bsd": "bsd",
    "isc": "isc",
    "zlib": "zlib",
    "unlicense": "unlicense",
    "0bsd": "bsd",
    "bsl": "boost",
    "epl": "epl",
    "cddl": "cddl",
    "eupl": "eupl",
    "cc0": "cc0",
    "cc-by-nc": "cc-by-nc",
    "cc-by-nd": "cc-by-nd",
    "cc-by-sa": "cc-by-sa",
    "cc-by": "cc-by",
}
#: How freely a text under the licence may be used: 1 for almost any use, 0 for none.
FREEDOM = {
    "mit": 1.0,
    "apache": 1.0,
    "bsd": 1.0,
    "isc": 1.0,
    "zlib": 1.0,
    "unlicense": 1.0,
    "boost": 1.0,
    "cc0": 1.0,
    "cc-by": 0.9,
    "mpl": 0.7,
    "epl": 0.6,
    "cddl": 0.6,
    "lgpl": 0.6,
    "cc-by-sa": 0.5,
    "gpl": 0.4,
    "eupl": 0.4,
    "agpl": 0.3,
    "cc-by-nd": 0.2,
    "cc-by-nc": 0.2,
    "proprietary": 0.0,
}
#: What an exception after WITH adds to the freedom of its licence.
EXCEPTION_BONUS = 0.2
TAG = "spdx license identifier"
TAG_PATTERN = re.compile(r"spdx-license-identifier\s*:[ \t]*([^\r\n]*)", re.IGNORECASE)
TOKEN = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+:-]*")
PRECEDENCE = {"or": 1, "and": 2, "with": 3}

#: Keeps digits, lower-cased letters and bytes beyond ASCII; all else separates words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
SCHEMA = ("n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
          "base_labels string, labels string, expression string, score double")


def label_of(identifier: str) -> str | None:
    """The label of an identifier such as GPL-2.0-or-later, or None for a word of prose.

    An unknown name with a hyphen or a digit, such as LicenseRef-Shop, is its own label.
    """
    whole = name = identifier.lower().rstrip("+.:-")
    while name and name not in IDENTIFIERS:
        name = name.rpartition("-")[0]
    return IDENTIFIERS.get(name) or (whole if re.search(r"[-\d]", whole) else None)


def evaluate(expression: str) -> tuple[set[str], float, str] | None:
    """Labels, freedom and the read part of a licence expression.

    OR lets the user choose, so the freest side counts; AND binds to both, so the
    strictest does; WITH eases the licence before it. An unknown licence grants nothing. Reading stops at the first
    token that cannot continue the expression, as prose may follow; an expression
    that is then incomplete or names no licence gives None.
    """
    values: list[tuple[set[str], float]] = []
    operators: list[str] = []
    best: tuple[set[str], float, str] | None = None
    depth = 0
    operand_next = True

    def reduce(stack: list[str], out: list[tuple[set[str], float]]) -> None:
        right, left, operator = out.pop(), out.pop(), stack.pop()
        if operator == "with":
            out.append((left[0], min(1.0, left[1] + EXCEPTION_BONUS)))
        else:
            out.append((left[0] | right[0], (max if operator == "or" else min)(left[1], right[1])))

    for found in TOKEN.finditer(expression):
        token = found[0]
        word = token.lower()
        if operand_next:
            if token == "(":
                operators.append("(")
                depth += 1
                continue
            exception = bool(operators) and operators[-1] == "with"
            label = label_of(token)
            if token == ")" or word in PRECEDENCE or (label is None and not exception):
                break
            values.append((set(), 0.0) if exception else ({label}, FREEDOM.get(label, 0.0)))
            operand_next = False
        elif token == ")":
            if not depth:
                break
            while operators[-1] != "(":
                reduce(operators, values)
            operators.pop()
            depth -= 1
        elif word in PRECEDENCE:
            while operators and operators[-1] != "(" and PRECEDENCE[operators[-1]] >= PRECEDENCE[word]:
                reduce(operators, values)
            operators.append(word)
            operand_next = True
            continue
        else:
            break
        if not depth:
            rest, stack = values.copy(), operators.copy()
            while stack:
                reduce(stack, rest)
            best = (*rest[0], expression[: found.end()].strip())
    return best


def automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in {**NOTICES, **MORE_NOTICES, TAG: ""}:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan(text: bytes, phrases: ahocorasick.Automaton) -> tuple:
    """The columns of SCHEMA for one text."""
    words = text.translate(WORD_BYTES).split()
    joined = b" ".join([b"", *words, b""]).decode("latin-1")
    starts, base, labels, tagged = [], set(), set(), False
    at = number = 0  # a place in `joined` and the words before it
    for end, phrase in phrases.iter(joined):
        if phrase in NOTICES:
            start = end - len(phrase)
            number += joined.count(" ", at, start) if start >= at else -joined.count(" ", start, at)
            at = start
            starts.append(number - 1)
            base.add(NOTICES[phrase])
        elif phrase == TAG:
            tagged = True
        else:
            labels.add(MORE_NOTICES[phrase])
    scores = [FREEDOM[label] for label in base | labels]
    read = []
    if tagged:
        for tag in TAG_PATTERN.finditer(text.decode("utf-8", "replace")):
            if value := evaluate(tag[1]):
                labels |= value[0]
                scores.append(value[1])
                read.append(value[2])
    return (len(words), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)),
            ",".join(sorted(base | labels)), "; ".join(read) or None, min(scores, default=0.0))


def find_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its words, the places of the main notices, all labels, and a score.

    `n_base`, `first_word` and `last_word` describe the places where a phrase of
    NOTICES stands; `expression` holds the licence expressions that were read. All
    notices and expressions of a document bind together, so `score` is the freedom
    of the strictest, and 0 when nothing grants a use.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = automaton()
        names = ["id", *(field.split()[0] for field in SCHEMA.split(", "))]
        kinds = [{"bigint": pa.int64(), "string": pa.string(), "double": pa.float64()}[f.split()[1]] for f in SCHEMA.split(", ")]
        for batch in batches:
            rows = [scan(text.as_buffer().to_pybytes() if text.is_valid else b"", phrases) for text in batch.column(1)]
            columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], names)

    kind = docs.schema[id_column].dataType.simpleString()
    out = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text")).mapInArrow(run, f"id {kind}, {SCHEMA}")
    return out.withColumnRenamed("id", id_column)
