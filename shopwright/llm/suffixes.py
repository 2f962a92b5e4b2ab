"""Long byte strings that occur more than once, found with a family of suffix arrays.

A suffix array puts suffixes with the same beginning next to each other. This one is
sparse: of each document it holds the suffixes at the least K-byte hash of every
window of LEAST bytes, so equal windows are found through equal suffixes, and it is
sorted by the hash of the suffixes' first K bytes. Every batch of documents gets an
array of its own, which is scanned against the existing ones; arrays of one size merge
before the next batch comes, so there are never more than a logarithm of them.

The scan leaves the few places that share a suffix with another place. Their windows
are then compared in full.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwright.llm.shared import SPREAD, pack, shared_keys, unpack
from shopwright.llm.text import BASE_INVERSE, BYTE_VALUES, Texts, chunks, covered, mix, powers, small
from shopwright.session import shared_dir

K = 100
ENTRY = "key bigint, row bigint, run bigint, span bigint"
ARRAY = "bucket int, found boolean, keys binary, rows binary, runs binary, spans binary, told binary"
NAMES = [field.split()[0] for field in ARRAY.split(", ")]
KINDS = (pa.int32(), pa.bool_(), *[pa.binary()] * 5)


class _Sums:
    """Hashes of any byte range of a run of documents, from its prefix sums."""

    def __init__(self, data: np.ndarray):
        values = BYTE_VALUES[data]
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.add.accumulate(values * powers(len(data))[:-1])))
        self.back = powers(len(data), BASE_INVERSE)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts] + (ends - starts).astype(np.uint64))

    def rolling(self, width: int) -> np.ndarray:
        found = (self.sums[width:] - self.sums[:-width]) * self.back[: len(self.sums) - width]
        return (found ^ (found >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)


def _sliding(function: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The minimum or maximum of every `width` consecutive values, by doubling."""
    step = 1
    while 2 * step <= width:
        values = function(values[:-step], values[step:])
        step *= 2
    rest = width - step
    return function(values[:-rest], values[rest:]) if rest else values


def sampled_runs(texts: Texts, least: int) -> tuple[np.ndarray, ...]:
    """Runs of windows of `least` bytes whose smallest K-byte hash is the same.

    Gives for each run that hash, its document, its first window, its last one, and a hash of all its bytes.
    """
    n = len(texts.data)
    if n < least:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    sums = _Sums(texts.data)
    width = min(K, least)
    hashes, wanted = sums.rolling(width), least - width + 1
    low = _sliding(np.minimum, hashes, wanted)
    document = np.repeat(np.arange(len(texts)), np.diff(texts.bounds))[: len(low)]
    inside = np.arange(len(low)) + least <= texts.bounds[document + 1]
    begins = np.concatenate(([True], (np.diff(low) != 0) | (np.diff(document) != 0) | (inside[1:] != inside[:-1])))
    first = np.flatnonzero(begins)
    last = np.concatenate((first[1:], [len(low)])) - 1
    first, last = first[inside[first]], last[inside[first]]
    key, span = low[first].view(np.int64), sums.hashes(first, last + least).view(np.int64)

    # Where the smallest hash stands twice in a run, as in "ha ha ha", windows of the run may equal each other.
    # Such a run is listed again under another span, so that its windows are compared.
    high = _sliding(np.maximum, np.concatenate((np.zeros(wanted - 1, np.uint64), low, np.zeros(wanted - 1, np.uint64))), wanted)
    places = np.flatnonzero(hashes == high)
    ties = np.concatenate(([0], np.cumsum(np.concatenate(([False], np.diff(hashes[places]) == 0)))))
    begin, end = np.searchsorted(places, first), np.searchsorted(places, last + wanted)
    again = np.flatnonzero(ties[end] > ties[np.minimum(begin + 1, end)])
    listed = np.concatenate((np.arange(len(first)), again))
    span = np.concatenate((span, ~span[again]))
    start = texts.bounds[document[first[listed]]]
    return key[listed], document[first[listed]], first[listed] - start, last[listed] - start, span


def _array(bucket: int, found: bool, entries: np.ndarray, told: np.ndarray) -> tuple:
    return bucket, found, *(pack(column) for column in entries), np.packbits(told).tobytes()


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(KINDS)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, KINDS, strict=True)], NAMES)


def _read(keys: bytes, rows: bytes, runs: bytes, spans: bytes, told: bytes) -> tuple[np.ndarray, np.ndarray]:
    entries = np.stack([unpack(column) for column in (keys, rows, runs, spans)])
    return entries, np.unpackbits(np.frombuffer(told, np.uint8), count=entries.shape[1]).astype(bool)


def merged(entries: np.ndarray, told: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One sorted array with a suffix per key, whether that one was reported, and what is new to report.

    Of suffixes with the same beginning all are reported; one stays to meet those still to come.
    """
    order = np.argsort(entries[0], kind="stable")
    entries, told = entries[:, order], told[order]
    first = np.flatnonzero(np.concatenate(([True], np.diff(entries[0]) != 0))) if len(order) else order
    counts = np.diff(np.concatenate((first, [len(order)])))
    known = np.logical_or.reduceat(told, first) | (counts > 1) if len(first) else np.zeros(0, bool)
    return entries[:, first], known, entries[:, np.repeat(known, counts) & ~told]


class Scratch:
    """Stored tables that last for a `with` block. Being compressed, they take less room than checkpoints."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.names: list[str] = []

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *error: object) -> None:
        for name in self.names:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def store(self, frame: DataFrame, bucket: str | None = None, buckets: int = 0) -> str:
        name = f"scratch_{uuid.uuid4().hex}"
        self.names.append(name)
        (frame.write.bucketBy(buckets, bucket) if bucket else frame.write).saveAsTable(name)
        return name

    def keep(self, frame: DataFrame) -> DataFrame:
        return self.spark.table(self.store(frame))


class SuffixFamily:
    """Suffix arrays of growing size, each a stored table with one sorted array per bucket of keys.

    `matches` gives the places found so far that share a suffix with another place.
    """

    def __init__(self, scratch: Scratch, least: int):
        self.scratch, self.spark, self.least = scratch, scratch.spark, least
        spark = self.spark
        self.partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[tuple[int, str]] = []
        self.found: list[DataFrame] = []

    def _store(self, arrays: DataFrame) -> str:
        """Both sides of a later scan lie in equal buckets, so it needs no shuffle."""
        return self.scratch.store(arrays, "bucket", self.partitions)

    def _level(self, name: str) -> DataFrame:
        return self.spark.table(name).where("not found")

    def _side_by_side(self, left: str, right: str, how: str) -> DataFrame:
        pair = self._level(left).alias("a").join(self._level(right).alias("b"), "bucket", how)
        return pair.select("bucket", *(F.col(f"{side}.{name}").alias(f"{side}_{name}") for side in "ab" for name in NAMES[2:]))

    def add(self, docs: DataFrame) -> None:
        """Indexes a batch of documents, given by `row` and `text`, and finds what it shares with itself and the others."""
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (size, right), (_, left) = self.levels.pop(), self.levels.pop()
            self.levels.append((2 * size, self._store(self._side_by_side(left, right, "full").mapInArrow(_merge_levels, ARRAY))))
        least, buckets = self.least, self.partitions * SPREAD

        def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                parts = []
                for texts in chunks(batch.column(1)):
                    key, document, first, last, span = sampled_runs(texts, least)
                    parts.append(np.stack((key, batch.column(0)[texts.rows].to_numpy()[document], first << 32 | last, span)))
                if parts:
                    entries, known, new = merged(np.concatenate(parts, 1), np.zeros(sum(p.shape[1] for p in parts), bool))
                    home = int(new[0, 0] & 0xFFFF) if new.shape[1] else 0
                    rows = [_array((home + k) % buckets, True, part, np.zeros(0, bool))
                            for k, part in enumerate(np.array_split(new, 1 + new.shape[1] // 10_000, 1))]
                    bucket = ((entries[0].view(np.uint64) >> np.uint64(33)) % np.uint64(buckets)).astype(np.int64)
                    order = np.argsort(bucket, kind="stable")
                    edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
                    for k in np.flatnonzero(np.diff(edges)):
                        part = order[edges[k] : edges[k + 1]]
                        rows.append(_array(int(k), False, entries[:, part], known[part]))
                    yield _batch(rows)

        arrays = docs.select("row", "text").mapInArrow(send, ARRAY).repartition(self.partitions, "bucket").mapInArrow(_build, ARRAY)
        name = self._store(arrays)
        self.found.append(self.spark.table(name).where("found").mapInArrow(_entries, ENTRY))
        self.found += [self._side_by_side(level, name, "inner").mapInArrow(_scan, ENTRY) for _, level in self.levels]
        self.levels.append((1, name))

    def matches(self) -> DataFrame:
        out = self.found[0]
        for frame in self.found[1:]:
            out = out.unionByName(frame)
        return out.distinct()


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One array per bucket from the parts that the tasks sent; matches pass through."""
    held: dict[int, list] = {}
    for batch in batches:
        yield batch.filter(batch.column(1))
        for bucket, found, *columns in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if not found:
                held.setdefault(bucket, []).append(_read(*columns))
    for bucket in sorted(held):
        parts = held.pop(bucket)
        entries, known, new = merged(np.concatenate([p[0] for p in parts], 1), np.concatenate([p[1] for p in parts]))
        yield _batch([_array(bucket, False, entries, known), _array(bucket, True, new, np.zeros(0, bool))])


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Both arrays of a bucket as one."""
    for batch in batches:
        for bucket, *columns in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            sides = [_read(*side) for side in (columns[:5], columns[5:]) if side[0] is not None]
            yield bucket, np.concatenate([s[0] for s in sides], 1), np.concatenate([s[1] for s in sides]), sides[0][0].shape[1]


def _table(entries: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column) for column in entries], ["key", "row", "run", "span"])


def _merge_levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for bucket, entries, told, _ in _pairs(batches):
        entries, known, _ = merged(entries, told)
        yield _batch([_array(bucket, False, entries, known)])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the two arrays have in common; each holds a key once, so keys that come twice are common."""
    for _, entries, told, split in _pairs(batches):
        _, left, right = np.intersect1d(entries[0, :split], entries[0, split:], assume_unique=True, return_indices=True)
        both = np.concatenate((left, right + split))
        yield _table(entries[:, both[~told[both]]])


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for columns in zip(*(column.to_pylist() for column in batch.columns[2:6]), strict=True):
            yield _table(np.stack([unpack(column) for column in columns]))


def _equal_windows(docs: DataFrame, runs: DataFrame, least: int) -> DataFrame:
    """Rows of (row, at) for the windows in the given runs (row, run, open) that equal another of them; only of `open` runs."""
    listed = runs.groupBy("row").agg(F.collect_list("run").alias("runs"), F.collect_list("open").alias("open"))
    chosen = docs.join(small(runs.select("row").distinct().checkpoint(), 500_000), "row", "left_semi").join(listed, "row")

    def hashes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
        rows = batch.column(0).to_numpy()
        for texts in chunks(batch.column(1)):
            sums = _Sums(texts.data)
            for k in range(len(texts)):
                run = batch.column(2)[texts.first + k].values.to_numpy()
                wanted = batch.column(3)[texts.first + k].values.to_numpy(zero_copy_only=False)
                first, counts = run >> 32, (run & 0xFFFFFFFF) - (run >> 32) + 1
                total = np.cumsum(counts) - counts
                at = np.arange(counts.sum()) + np.repeat(first - total, counts)
                start = at + texts.bounds[k]
                found.append((sums.hashes(start, start + least), rows[texts.first + k] ^ at, at << 1 | np.repeat(wanted, counts)))
        return tuple(np.concatenate(part) for part in zip(*found, strict=True))

    # The owner of a window is its place, as a document may repeat itself.
    found = shared_keys(chosen.select("row", "text", "runs", "open"), hashes).where("(note & 1) = 1")
    at = F.shiftright("note", 1)
    return found.select(F.col("owner").bitwiseXOR(at).alias("row"), at.alias("at"))


def remove_repeats(docs: DataFrame, least: int = 200, batches: int = 4, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents' bytes without every string of `least` bytes that also starts anywhere else.

    One row per document: its id, `n_bytes`, `n_removed`, `n_spans` (the maximal runs
    that went) and `kept` (binary, as a cut may split a character). All occurrences go,
    within a document too. A null text counts as empty. Rows that agree in id and text
    repeat each other like any other documents. The documents are indexed in
    `batches` parts; the result does not depend on it.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    rows = docs.select(F.xxhash64(docs[id_column], docs[text_column]).alias("row"), docs[id_column].alias("id"),
                       F.coalesce(docs[text_column], F.lit("")).alias("text"))
    with Scratch(spark) as results:
        with Scratch(spark) as arrays:
            family = SuffixFamily(arrays, least)
            for part in range(batches):
                family.add(rows.where(F.pmod("row", F.lit(batches)) == part))
            entries = results.keep(family.matches())

        # A run whose bytes occur twice is repeated as a whole. Where a key has other runs too, their windows are compared.
        spans = results.keep(entries.groupBy("key", "span").agg(F.count("*").alias("n"), F.min(F.struct("row", "run")).alias("one")))
        mixed = spans.groupBy("key").agg(F.count("*").alias("spans"), F.min("n").alias("least")).where("spans > 1 and least = 1").select("key")
        open_runs = results.keep(spans.join(mixed, "key").select("one.row", "one.run", (F.col("n") == 1).alias("open")))
        windows = _equal_windows(rows.select("row", "text"), open_runs, least)
        twice = entries.join(spans.where("n > 1").select("key", "span"), ["key", "span"], "left_semi").select("row", "run")
        ranges = twice.unionByName(windows.select("row", F.shiftleft("at", 32).bitwiseOR(F.col("at")).alias("run")))
        # Rows with one hash are a single document to the search, though all their windows are repeated.
        copies = rows.groupBy("row").agg(F.count("*").alias("n"), F.max(F.octet_length("text")).cast("long").alias("size"))
        ranges = ranges.unionByName(copies.where(f"n > 1 and size >= {least}").select("row", (F.col("size") - least).alias("run")))
        ranges = ranges.groupBy("row").agg(F.collect_list("run").alias("runs")).checkpoint()

    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts:
            out = []
            for text, runs in zip(batch.column(1), batch.column(2), strict=True):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                run = runs.values.to_numpy()
                gone = covered(run >> 32, (run & 0xFFFFFFFF) - (run >> 32) + least, len(data))
                begins = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[0])
                out.append((len(data), np.count_nonzero(gone), begins, data[~gone].tobytes()))
            columns = zip(*out, strict=True) if out else [[]] * 4
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                                             ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    touched = small(ranges.select("row"), 500_000)
    kind = docs.schema[id_column].dataType.simpleString()
    changed = rows.join(touched, "row", "left_semi").join(ranges, "row").select("id", "text", "runs").mapInArrow(
        cut, f"id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    whole = rows.join(touched, "row", "left_anti").select(
        "id", F.octet_length("text").cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"),
        F.lit(0).cast("long").alias("n_spans"), F.col("text").cast("binary").alias("kept"))
    return changed.unionByName(whole).withColumnRenamed("id", id_column)
