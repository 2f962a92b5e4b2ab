"""Whole columns of text as numpy arrays: words, hashes and repeats without a Python loop over words.

An Arrow string column is one run of UTF-8 bytes with offsets. The functions here
work on that run, a few megabytes of whole documents at a time, inside Spark's
tasks. Hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 20
SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 2**64))

#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def byte_class(members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


NOT_SPACE = ~byte_class(SPACES)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection that spreads every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int, base: np.uint64 = BASE) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Texts:
    """A run of whole documents: `data` holds their bytes, document i lies at bounds[i]:bounds[i + 1]."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, first: int = 0):
        self.data, self.bounds, self.first = data, bounds, first

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def rows(self) -> slice:
        """The rows of the column that these documents are."""
        return slice(self.first, self.first + len(self))

    def take(self, wanted: np.ndarray) -> Texts:
        """Only the flagged documents."""
        lengths = np.diff(self.bounds)
        return Texts(self.data[np.repeat(wanted, lengths)], np.concatenate(([0], np.cumsum(lengths[wanted]))))

    def lowered(self) -> Texts:
        return Texts(LOWER[self.data], self.bounds, self.first)

    def per_document(self, flags: np.ndarray) -> np.ndarray:
        """How many of the flagged bytes lie in each document."""
        return np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[self.bounds])

    def words(self, inside: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the maximal runs of `inside` bytes, and each document's first word.

        Words of document i have the numbers first[i]:first[i + 1].
        """
        held = np.zeros(len(self.data) + 2, bool)
        held[1:-1] = inside[self.data]
        starts, ends = held[1:] & ~held[:-1], ~held[1:] & held[:-1]
        edges = self.bounds[1:-1]
        both = edges[held[edges] & held[edges + 1]]
        starts[both] = ends[both] = True
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
        return starts, ends, np.searchsorted(starts, self.bounds)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of each of the byte ranges, which come in order and do not overlap."""
        if not len(starts):
            return np.zeros(0, np.uint64)
        lengths = ends - starts
        filled = np.flatnonzero(lengths)
        total = np.concatenate(([0], np.cumsum(lengths)))
        at = np.arange(total[-1]) - np.repeat(total[:-1], lengths)
        terms = BYTE_VALUES[self.data[at + np.repeat(starts, lengths)]] * powers(int(lengths.max()))[at]
        out = np.zeros(len(starts), np.uint64)
        if len(filled):
            out[filled] = np.add.reduceat(terms, total[:-1][filled])
        return mix(out + lengths.astype(np.uint64) * BASE)


def rolling(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of every `width` consecutive values, whatever their position."""
    if len(values) < width:
        return np.zeros(0, np.uint64)
    up = powers(len(values))
    sums = np.concatenate((np.zeros(1, np.uint64), np.add.accumulate(values * up[:-1])))
    return mix((sums[width:] - sums[:-width]) * powers(len(values) - width, BASE_INVERSE))


def chunks(column: pa.Array, most: int = CHUNK_BYTES) -> Iterator[Texts]:
    """The column in runs of whole documents of about `most` bytes; a null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        last = min(last, len(column))
        yield Texts(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], first)
        first = last


def repeated(hashes: np.ndarray) -> np.ndarray:
    """Which of the hashes occur more than once."""
    order = np.argsort(hashes)
    same = np.diff(hashes[order]) == 0
    out = np.zeros(len(hashes), bool)
    out[order[1:][same]] = out[order[:-1][same]] = True
    return out


def covered(starts: np.ndarray, width: int | np.ndarray, length: int) -> np.ndarray:
    """Which of `length` places lie in one of the ranges that begin at `starts`."""
    depth = np.bincount(starts, minlength=length + 1) - np.bincount(starts + width, minlength=length + 1)
    return np.cumsum(depth[:length]) > 0


def map_texts(docs: DataFrame, function: Callable[[Texts], dict[str, np.ndarray]], schema: str,
              id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id and the columns that `function` computes for a run of documents."""
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in chunks(batch.column(1)):
                made = function(texts)
                ids = batch.column(0)[texts.rows]
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(made[n]) for n in names)], ["id", *names])

    kind = docs.schema[id_column].dataType.simpleString()
    out = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text")).mapInArrow(run, f"id {kind}, {schema}")
    return out.withColumnRenamed("id", id_column)


def small(frame: DataFrame, most_rows: int = 20_000) -> DataFrame:
    """Marks a stored table for broadcasting if it has few rows; else Spark joins it as any other."""
    return F.broadcast(frame) if frame.count() <= most_rows else frame
