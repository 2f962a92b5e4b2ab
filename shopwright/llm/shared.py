"""Which of very many hashes occur with more than one owner, anywhere in a corpus.

Looking for repeated content produces a hash for every few words, nearly all of
which occur once. They travel packed, many to a row, to the task that holds their
range, and only those found twice come back as rows. A hash that a batch already
holds twice is reported at once; one of its owners goes on to tell other batches, so
even the most common hash sends one entry per batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Packed rows per batch and partition; several, so that partitions come out even.
SPREAD = 4
PACKED = "bucket int, known boolean, keys binary, owners binary, notes binary, told binary"


def pack(values: np.ndarray) -> bytes:
    """Byte planes: the high bytes of small numbers become runs of zeros, which compress away."""
    return np.ascontiguousarray(values, np.int64).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.int64).ravel()


def _groups(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order by key and owner, the first place of each key in it, and the keys' numbers of places."""
    order = np.lexsort((owners, keys))
    first = np.flatnonzero(np.concatenate(([True], np.diff(keys[order]) != 0))) if len(keys) else np.zeros(0, np.int64)
    return order, first, np.diff(np.concatenate((first, [len(keys)])))


def scatter(keys: np.ndarray, owners: np.ndarray, notes: np.ndarray, buckets: int, every: bool = False) -> pa.RecordBatch:
    """Packed rows for one batch's hashes, once per key and owner or, with `every`, as often as given."""
    keys, owners, notes = (x.astype(np.int64, copy=False) for x in (keys, owners, notes))
    order, _, _ = _groups(keys, owners)
    again = np.concatenate(([False], (np.diff(keys[order]) == 0) & (np.diff(owners[order]) == 0))) if len(keys) else np.zeros(0, bool)
    if not every:
        order, again = order[~again], again[~again]
    keys, owners, notes = keys[order], owners[order], notes[order]
    leads = np.concatenate(([True], np.diff(keys) != 0)) if len(keys) else np.zeros(0, bool)
    first = np.flatnonzero(leads)
    counts = np.diff(np.concatenate((first, [len(keys)])))
    common = np.repeat(np.add.reduceat(~again, first, dtype=np.int64) > 1, counts) if len(keys) else leads
    rows: list[tuple] = []
    if common.any():
        found = np.flatnonzero(common)
        home = int(keys[found[0]] & 0xFFFF)
        for k, part in enumerate(np.array_split(found, min(buckets, 1 + len(found) // 10_000))):
            rows.append(((home + k) % buckets, True, pack(keys[part]), pack(owners[part]), pack(notes[part]), b""))
    first = np.flatnonzero(leads | ~common)
    sent = keys[first]
    bucket = ((sent.view(np.uint64) >> np.uint64(33)) % np.uint64(buckets)).astype(np.int64)
    by_bucket = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[by_bucket], np.arange(buckets + 1))
    for k in np.flatnonzero(np.diff(edges)):
        part = first[by_bucket[edges[k] : edges[k + 1]]]
        rows.append((int(k), False, pack(keys[part]), pack(owners[part]), pack(notes[part]), np.packbits(common[part]).tobytes()))
    kinds = (pa.int32(), pa.bool_(), *[pa.binary()] * 4)
    columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                      [field.split()[0] for field in PACKED.split(", ")])


def _table(keys: np.ndarray, owners: np.ndarray, notes: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(owners), pa.array(notes)], ["key", "owner", "note"])


def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The entries of the keys that have two owners or more."""
    held: list[tuple] = []
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            _, known, *packed, told = row
            keys, owners, notes = map(unpack, packed)
            if known:
                yield _table(keys, owners, notes)
            else:
                held.append((keys, owners, notes, np.unpackbits(np.frombuffer(told, np.uint8), count=len(keys)).astype(bool)))
    if not held:
        return
    keys, owners, notes, told = (np.concatenate(part) for part in zip(*held, strict=True))
    held.clear()
    order, first, counts = _groups(keys, owners)
    more = np.maximum.reduceat(told[order], first)
    differ = np.concatenate(([False], (np.diff(keys[order]) == 0) & (np.diff(owners[order]) != 0)))
    wanted = order[np.repeat(more | np.logical_or.reduceat(differ, first), counts)]
    wanted = wanted[~told[wanted]]
    for part in np.array_split(wanted, 1 + len(wanted) // 100_000):
        yield _table(keys[part], owners[part], notes[part])


def shared_keys(docs: DataFrame, hashes: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]],
                every: bool = False) -> DataFrame:
    """Rows of (key, owner, note) for every key with two owners or more.

    `hashes` gives a batch's keys, the owner of each and a number to keep with it. An
    owner that has a key several times keeps one number, or all with `every`. An entry
    may come back more than once.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield scatter(*hashes(batch), partitions * SPREAD, every)

    packed = docs.mapInArrow(send, PACKED).repartition(partitions, "bucket")
    return packed.mapInArrow(gather, "key bigint, owner bigint, note bigint")
