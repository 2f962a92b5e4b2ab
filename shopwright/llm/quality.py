"""Quality rules as a cascade: the rules that reject most for their cost run first.

Every document is measured for size, symbols and repetition. Those that fail the
basic limits are out; the others go through further rules, and a document that
one rule rejects is not shown to the next. Only the order of the rules, and so
the cost, depends on the sample they are timed on: a document is kept when no
rule rejects it.

A null or empty text has no words and is rejected. Rows are judged one by one, so
repeated rows and ids get repeated answers.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shopwright.llm.text import NOT_SPACE, Texts, byte_class, chunks, covered, map_texts, repeated, rolling

SYMBOLS = byte_class(b"#*$%&|<>")
CAPITALS = byte_class(bytes(range(65, 91)))
#: ASCII letters and every byte of a character beyond ASCII.
LETTERS = byte_class(bytes([*range(65, 91), *range(97, 123), *range(128, 256)]))
CONTINUATION = byte_class(bytes(range(0x80, 0xC0)))
MEASURES = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"
WINDOW = 8


class Rule(NamedTuple):
    """`rejects` flags the documents of a run that the rule turns down."""

    name: str
    rejects: Callable[[Texts], np.ndarray]


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


def many_symbols(texts: Texts) -> np.ndarray:
    """Over one markup symbol for every four words."""
    return _share(texts.per_document(SYMBOLS[texts.data]), np.diff(texts.words()[2])) > 0.25


def shouting(texts: Texts) -> np.ndarray:
    """Over half of the letters are capitals."""
    return _share(texts.per_document(CAPITALS[texts.data]), texts.per_document(LETTERS[texts.data])) > 0.5


def few_letters(texts: Texts) -> np.ndarray:
    """Under 70 % of the words hold a letter."""
    starts, ends, first = texts.words()
    letters = np.concatenate(([0], np.cumsum(LETTERS[texts.data])))
    held = np.concatenate(([0], np.cumsum(letters[ends] > letters[starts])))[first]
    return _share(np.diff(held), np.diff(first)) < 0.7


def odd_word_lengths(texts: Texts) -> np.ndarray:
    """The mean word has under 2 or over 20 characters."""
    characters = texts.per_document(NOT_SPACE[texts.data] & ~CONTINUATION[texts.data])
    mean = _share(characters, np.diff(texts.words()[2]))
    return (mean < 2) | (mean > 20)


RULES = (
    Rule("few_letters", few_letters),
    Rule("many_symbols", many_symbols),
    Rule("odd_word_lengths", odd_word_lengths),
    Rule("shouting", shouting),
)


def measure(texts: Texts) -> dict[str, np.ndarray]:
    """Size and repetition of each document.

    n_words, word_chars (characters in words), n_symbols, n_dup_lines (lines with a
    word that equal an earlier line) and n_repeat_words (words in 8-word windows
    that the document holds twice or more).
    """
    starts, ends, first = texts.words()
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(first))
    salt = np.arange(len(texts), dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)

    windows = rolling(texts.hashes(starts, ends), WINDOW)
    whole = np.flatnonzero(owner[: len(windows)] == owner[WINDOW - 1 :]) if len(windows) else np.zeros(0, np.int64)
    twice = whole[repeated(windows[whole] + salt[owner[whole]])]
    repeats = np.concatenate(([0], np.cumsum(covered(twice, WINDOW, len(starts)))))[first]

    breaks = np.union1d(np.flatnonzero(texts.data == 10) + 1, texts.bounds)
    line_ends = breaks[1:] - (texts.data[breaks[1:] - 1] == 10) if len(breaks) > 1 else breaks[1:]
    filled = np.searchsorted(starts, breaks[1:]) > np.searchsorted(starts, breaks[:-1]) if len(breaks) > 1 else []
    line_starts, line_ends = breaks[:-1][filled], line_ends[filled]
    document = np.searchsorted(texts.bounds, line_starts, "right") - 1
    keys = texts.hashes(line_starts, line_ends) + salt[document]
    order = np.argsort(keys)
    again = document[order[1:][np.diff(keys[order]) == 0]]

    words = NOT_SPACE[texts.data]
    return {
        "n_words": np.diff(first),
        "word_chars": texts.per_document(words & ~CONTINUATION[texts.data]),
        "n_symbols": texts.per_document(SYMBOLS[texts.data]),
        "n_dup_lines": np.bincount(again, minlength=len(texts)),
        "n_repeat_words": np.diff(repeats),
    }


def fails_basics(measures: dict[str, np.ndarray]) -> np.ndarray:
    """Under 20 words, or over 30 % of the words in repeated windows."""
    return (measures["n_words"] < 20) | (100 * measures["n_repeat_words"] > 30 * measures["n_words"])


def cheapest_first(docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 500,
                   text_column: str = "text") -> list[Rule]:
    """The rules by documents rejected per second, as timed on at most `sample_rows` documents.

    The sample decides nothing but the order.
    """

    def trial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seconds, rejected = np.zeros(len(rules)), np.zeros(len(rules))
        for batch in batches:
            for texts in chunks(batch.column(0)):
                for k, rule in enumerate(rules):
                    began = time.process_time()
                    rejected[k] += np.count_nonzero(rule.rejects(texts))
                    seconds[k] += time.process_time() - began
        yield pa.RecordBatch.from_arrays([pa.array(range(len(rules)), pa.int32()), pa.array(seconds), pa.array(rejected)],
                                         ["rule", "seconds", "rejected"])

    sample = docs.select(docs[text_column].alias("text")).limit(sample_rows)
    rows = sample.mapInArrow(trial, "rule int, seconds double, rejected double").groupBy("rule").sum("seconds", "rejected").collect()
    gain = {row[0]: row[2] / max(row[1], 1e-6) for row in rows}
    return [rules[k] for k in sorted(range(len(rules)), key=lambda k: (-gain.get(k, 0), k))]


def verdicts(texts: Texts, rules: Sequence[Rule]) -> dict[str, np.ndarray]:
    """The measures, `base_failed` and `kept`; a rule sees only what the ones before it left."""
    measures = measure(texts)
    failed = fails_basics(measures)
    left, survivors = np.flatnonzero(~failed), texts.take(~failed)
    for rule in rules:
        rejected = rule.rejects(survivors)
        if rejected.any():
            left, survivors = left[~rejected], survivors.take(~rejected)
    kept = np.zeros(len(texts), bool)
    kept[left] = True
    return measures | {"base_failed": failed, "kept": kept}


def judge(docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 500,
          id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: the measures, `base_failed` for the basic limits, and `kept`."""
    ordered = cheapest_first(docs, rules, sample_rows, text_column)
    return map_texts(docs, lambda texts: verdicts(texts, ordered), f"{MEASURES}, base_failed boolean, kept boolean",
                     id_column, text_column)


def keep_good(docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 500, text_column: str = "text") -> DataFrame:
    """The documents that pass, with all their columns as they were."""
    ordered = cheapest_first(docs, rules, sample_rows, text_column)
    place = docs.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [verdicts(texts, ordered)["kept"] for texts in chunks(batch.column(place))]
            yield batch.filter(pa.array(np.concatenate(kept) if kept else [], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
