"""Documents with nearly the same word shingles, found exactly, by parity sketches.

A document is its set of word shingles. Two sets with a Jaccard similarity of t or
more differ in at most (1 - t) / (1 + t) of their sizes' sum. Each shingle is
XOR-hashed into one of slightly more parts than that, so at least one part of a
linked pair is untouched and has equal sketches: joining on the parts' sketches finds
every pair. A second sketch of one parity bit per place then bounds the difference
from below (it is never smaller than the bits that differ). In long texts so many
shingles share a bit that this says little, so pairs are held against longer sketches,
sized by the text, before what is left is compared shingle by shingle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwright.llm.shared import shared_keys
from shopwright.llm.text import Texts, chunks, mix, rolling, small
from shopwright.operators.components import connected_components
from shopwright.session import shared_dir

BITS = 1024
#: Ratio of the sizes at the ends of a band.
BAND = 2
#: Members of one part's sketch that a task compares with each other; larger groups are cut into blocks.
BLOCK = 2000
PAIRS = 200_000


def shingle_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each document, and where each document's begin.

    ASCII capitals count as small letters. With fewer than `width` words the whole
    sequence is one shingle.
    """
    texts = texts.lowered()
    starts, ends, first = texts.words()
    words, counts = texts.hashes(starts, ends), np.diff(first)
    owner = np.repeat(np.arange(len(texts)), counts)
    shingles = rolling(words, width)
    whole = owner[: len(shingles)] == owner[width - 1 :] if len(shingles) else np.zeros(0, bool)
    shingles, owner = shingles[whole], owner[: len(whole)][whole]
    for n in range(1, width):
        short = np.flatnonzero(counts == n)
        if len(short):
            hashes = rolling(words, n)[first[short]]
            shingles, owner = np.concatenate((shingles, mix(hashes + np.uint64(n)))), np.concatenate((owner, short))
    order = np.argsort(shingles + owner.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    same = np.concatenate(([False], (np.diff(shingles[order]) == 0) & (np.diff(owner[order]) == 0))) if len(order) else np.zeros(0, bool)
    order = order[~same]
    order = order[np.argsort(owner[order], kind="stable")]
    return shingles[order], np.concatenate(([0], np.cumsum(np.bincount(owner[order], minlength=len(texts)))))


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate((np.zeros(1, np.uint64), np.add.accumulate(values)))
    return total[bounds[1:]] - total[bounds[:-1]]


def set_hashes(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Equal for equal sets; 0 for empty ones."""
    return _sums(mix(shingles ^ np.uint64(0xA5A5A5A5)), bounds).view(np.int64)


def parity_bits(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A sketch per document: each shingle flips one of BITS bits."""
    n = len(bounds) - 1
    owner = np.repeat(np.arange(n), np.diff(bounds))
    flips = np.bincount(owner * BITS + (shingles >> np.uint64(20)).astype(np.int64) % BITS, minlength=n * BITS)
    return np.packbits((flips & 1).astype(bool).reshape(n, BITS), axis=1)


def long_sketches(shingles: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """Parity bits as above, but at least two for each shingle of the document; their number is a power of two."""
    sketches = []
    for first, last in zip(bounds[:-1], bounds[1:], strict=True):
        count = max(BITS, 1 << int(2 * (last - first)).bit_length())
        places, flips = np.unique((shingles[first:last] >> np.uint64(20)) & np.uint64(count - 1), return_counts=True)
        bits = np.zeros(count, bool)
        bits[places[flips % 2 == 1].astype(np.int64)] = True
        sketches.append(np.packbits(bits).tobytes())
    return sketches


def bits_apart(left: bytes, right: bytes) -> int:
    """How many bits of two long sketches differ, the longer one folded to the length of the other."""
    short, long = sorted((np.frombuffer(left, np.uint8), np.frombuffer(right, np.uint8)), key=len)
    return int(np.bitwise_count(short ^ np.bitwise_xor.reduce(long.reshape(-1, len(short)), axis=0)).sum())


def band_limits(band: np.ndarray) -> np.ndarray:
    """The smallest size in each band."""
    return np.ceil(BAND ** band.astype(float) - 1e-9).astype(np.int64)


def part_sketches(shingles: np.ndarray, bounds: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """The sketches of the parts by which each document can be found, and their documents.

    A document stands in the band of its own size and in the next one if a linked
    partner may lie there. The band sets the number of parts. How many of them a linked
    partner can touch depends on the document's own size; it keeps one more than that,
    those with the most shingles. Of two linked documents, take the one that keeps only
    the fuller parts: one of these is untouched, so the other one keeps it as well.
    """
    sizes = np.diff(bounds)
    own = np.floor(np.log(np.maximum(sizes, 1)) / math.log(BAND) + 1e-9).astype(np.int64)
    own += (band_limits(own + 1) <= sizes).astype(np.int64) - (band_limits(own) > sizes)
    keys, owners = [], []
    for step in range(1 + math.ceil(-math.log(similarity) / math.log(BAND))):
        band = own + step
        docs = np.flatnonzero((sizes > 0) & (band_limits(band) * similarity <= sizes + 1e-9))
        if not len(docs):
            continue
        lengths, largest = sizes[docs], band_limits(band[docs] + 1) - 1
        apart = (1 - similarity) / (1 + similarity)
        differ = np.floor((lengths + np.minimum(lengths / similarity, largest)) * apart + 1e-9).astype(np.int64)
        parts = np.ceil(2.4 * largest * apart).astype(np.int64) + 1
        places = np.concatenate(([0], np.cumsum(parts)))
        total = np.concatenate(([0], np.cumsum(lengths)))
        inside = np.arange(total[-1]) - np.repeat(total[:-1] - bounds[docs], lengths)
        values = shingles[inside]
        at = np.repeat(places[:-1], lengths) + ((values >> np.uint64(32)) % np.repeat(parts, lengths).astype(np.uint64)).astype(np.int64)
        order = np.argsort(at, kind="stable")
        filled, begin = np.unique(at[order], return_index=True)
        sketch = np.zeros(places[-1], np.uint64)
        sketch[filled] = np.bitwise_xor.reduceat(mix(values[order]), begin)
        held = np.bincount(at, minlength=places[-1])
        owner = np.repeat(np.arange(len(docs)), parts)
        # Each document keeps the parts with more shingles than `least`, the largest number that leaves `differ` + 1 parts.
        by_size = np.lexsort((held, owner))
        least = held[by_size][places[:-1] + (parts - differ - 1)]
        kept = held >= least[owner]
        keys.append(mix(sketch[kept] + mix((band[docs][owner[kept]] * 1_000_003 + (np.arange(places[-1]) - places[:-1][owner])[kept]).astype(np.uint64))))
        owners.append(docs[owner[kept]])
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(keys), np.concatenate(owners)


def most_different(left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    """By how many shingles linked sets of these sizes differ at most."""
    return (left + right) * (100 - percent) // (100 + percent)


def _close_pairs(batches: Iterator[pa.RecordBatch], percent: int, nearest_only: bool) -> Iterator[pa.RecordBatch]:
    """Pairs within a group whose sizes and parity bits allow a link."""
    held = [batch for batch in batches if len(batch)]
    if not held:
        return
    table = pa.Table.from_batches(held)
    group, node, size, label = (table[name].to_numpy() for name in ("group", "set", "n", "label"))
    data = table["bits"].combine_chunks().cast(pa.large_binary())
    bits = np.frombuffer(data.buffers()[2], np.uint64).reshape(len(table), -1)
    order = np.lexsort((node, group))
    group, node, size, label, bits = group[order], node[order], size[order], label[order], bits[order]
    ends = np.searchsorted(group, group, "right")
    partners = ends - np.arange(len(group)) - 1
    total = np.concatenate(([0], np.cumsum(partners)))
    first = 0
    seen: list[np.ndarray] = []
    while first < len(group):
        last = max(first + 1, int(np.searchsorted(total, total[first] + PAIRS, "right")) - 1)
        count = partners[first:last]
        left = np.repeat(np.arange(first, last), count)
        right = left + 1 + np.arange(len(left)) - np.repeat(total[first:last] - total[first], count)
        close = (label[left] != label[right]) & (100 * np.minimum(size[left], size[right]) >= percent * np.maximum(size[left], size[right]))
        left, right = left[close], right[close]
        apart = np.bitwise_count(bits[left] ^ bits[right]).sum(1, dtype=np.int64)
        near = apart <= most_different(size[left], size[right], percent)
        left, right = left[near], right[near]
        if nearest_only and len(right):
            # The closest partner of each member, from either side of the pairs.
            one, other = np.concatenate((left, right)), np.concatenate((right, left))
            closest = np.lexsort((node[other], np.tile(apart[near], 2), one))
            closest = closest[np.concatenate(([True], np.diff(one[closest]) != 0))]
            left, right = np.minimum(one, other)[closest], np.maximum(one, other)[closest]
        seen.append(np.stack((node[left], node[right])))
        first = last
    pairs = np.unique(np.concatenate(seen, 1), axis=1)
    yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])


def _plausible(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs of sets (a, b) whose long sketches allow a link."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch.column(1)):
                shingles, bounds = shingle_sets(part, width)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[part.rows], pa.array(np.diff(bounds)), pa.array(long_sketches(shingles, bounds), pa.binary())],
                    ["set", "n", "bits"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(2).to_numpy() + batch.column(3).to_numpy()
            apart = [bits_apart(left.as_py(), right.as_py()) for left, right in zip(batch.column(4), batch.column(5), strict=True)]
            near = np.array(apart, np.int64) <= most_different(sizes, np.zeros_like(sizes), percent)
            yield batch.select(["a", "b"]).filter(pa.array(near))

    drawn = texts.select("set", "text").mapInArrow(draw, "set bigint, n bigint, bits binary").dropDuplicates(["set"]).checkpoint()
    both = pairs.join(drawn.toDF("a", "n_a", "bits_a"), "a").join(drawn.toDF("b", "n_b", "bits_b"), "b")
    return both.select("a", "b", "n_a", "n_b", "bits_a", "bits_b").mapInArrow(run, "a bigint, b bigint").checkpoint()


def _verified(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs of sets (a, b) that are linked, by their shingles."""
    texts = texts.select("set", "text")
    both = pairs.join(texts.withColumnsRenamed({"set": "a", "text": "text_a"}), "a").join(
        texts.withColumnsRenamed({"set": "b", "text": "text_b"}), "b").select("a", "b", "text_a", "text_b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = []
            for column in batch.columns[2:]:
                sets: list[np.ndarray] = []
                for part in chunks(column):
                    shingles, bounds = shingle_sets(part, width)
                    sets += np.split(shingles, bounds[1:-1])
                sides.append(sets)
            linked = []
            for left, right in zip(*sides, strict=True):
                common = len(np.intersect1d(left, right, assume_unique=True))
                linked.append(100 * common >= percent * (len(left) + len(right) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return both.mapInArrow(run, "a bigint, b bigint")


def _grouped(docs: DataFrame, width: int, percent: int, id_column: str, text_column: str) -> DataFrame:
    """Per document (row, id, n, component, component_id): `row` hashes its id and text, `component` is any key of its group."""
    shared_dir(docs.sparkSession)
    rows = docs.select(F.xxhash64(docs[id_column], docs[text_column]).alias("row"), docs[id_column].cast("long").alias("id"),
                       docs[text_column].alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in chunks(batch.column(2)):
                shingles, bounds = shingle_sets(texts, width)
                bits = parity_bits(shingles, bounds)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[texts.rows], batch.column(1)[texts.rows], pa.array(np.diff(bounds)),
                     pa.array(set_hashes(shingles, bounds)), pa.array([flags.tobytes() for flags in bits], pa.binary())],
                    ["row", "id", "n", "set", "bits"])

    def sketches(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        for texts in chunks(batch.column(0)):
            shingles, bounds = shingle_sets(texts, width)
            keys, owners = part_sketches(shingles, bounds, percent / 100)
            found.append((keys, set_hashes(shingles, bounds)[owners]))
        keys, owners = (np.concatenate(part) for part in zip(*found, strict=True))
        return keys, owners, np.zeros(len(keys), np.int64)

    described = rows.mapInArrow(describe, "row bigint, id bigint, n bigint, set bigint, bits binary").checkpoint()
    classes = described.where("n > 0").groupBy("set").agg(F.min("id").alias("id"), F.first("n").alias("n"), F.first("bits").alias("bits"))
    members = shared_keys(rows.select("text"), sketches).select("key", F.col("owner").alias("set")).distinct().checkpoint()

    # Near copies agree in most of their parts, so many keys have the very same sets. One key of each kind is compared.
    kinds = members.groupBy("key").agg(F.count("*").alias("sets"), F.bit_xor(F.xxhash64("set")).alias("one"),
                                       F.bit_xor(F.xxhash64("set", F.lit(1))).alias("two"))
    kinds = kinds.groupBy("sets", "one", "two").agg(F.min("key").alias("key"))
    blocks = F.ceil(F.col("sets") / BLOCK)
    placed = members.join(kinds, "key").select(
        "key", "set", F.pmod(F.xxhash64("set"), blocks).alias("block"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    placed = placed.select(F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")).alias("group"), "set").checkpoint()

    def candidates(labels: DataFrame | None, nearest_only: bool) -> DataFrame:
        """Close pairs of sets with different labels; only groups that still hold two labels are compared."""
        known = classes.select("set", "n", "bits", F.col("set").alias("label"))
        rest = placed
        if labels is not None:
            known = known.drop("label").join(labels.withColumnRenamed("node", "set"), "set", "left").select(
                "set", "n", "bits", F.coalesce("component", "set").alias("label")).checkpoint()
            open_groups = placed.join(known.select("set", "label"), "set").groupBy("group").agg(
                F.min("label").alias("low"), F.max("label").alias("high")).where("low < high").select("group")
            rest = placed.join(open_groups, "group", "left_semi")
        partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        grouped = rest.join(known, "set").select("group", "set", "n", "label", "bits").repartition(partitions, "group")
        return grouped.mapInArrow(lambda batches: _close_pairs(batches, percent, nearest_only), "a bigint, b bigint").distinct().checkpoint()

    def involved(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.col("a").alias("set")).union(pairs.select("b")).distinct()

    def verified(pairs: DataFrame) -> DataFrame:
        chosen = described.where("n > 0").join(involved(pairs), "set").groupBy("set").agg(F.min("row").alias("row")).checkpoint()
        pairs = _plausible(pairs, rows.join(small(chosen, 500_000), "row"), width, percent)
        chosen = chosen.join(involved(pairs), "set", "left_semi").checkpoint()
        texts = rows.join(small(chosen, 500_000), "row").dropDuplicates(["set"])
        return _verified(pairs, texts, width, percent).checkpoint()

    # Each set is held against the closest one of every group, which joins nearly all of a component. Then all
    # close pairs that are still apart are compared, so no link between components is missed.
    links = verified(candidates(None, True))
    links = links.unionByName(verified(candidates(connected_components(links), False)))
    labels = connected_components(links).checkpoint()
    named = classes.select("set", "id").join(labels.withColumnRenamed("node", "set"), "set", "left").select(
        "set", "id", F.coalesce("component", "set").alias("component"))
    names = named.groupBy("component").agg(F.min("id").alias("component_id"))
    named = named.join(names, "component").select("set", "component", "component_id").checkpoint()
    return described.join(named, "set", "left").select(
        "row", "id", "n", "component", F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, `n_shingles` and `component_id`.

    Documents are linked when their sets of `width`-word shingles have a Jaccard
    similarity of `percent` or more; `component_id` is the smallest id that a
    document reaches by links. Documents without words are linked with nothing. The
    ids must be integers; rows with a null id take part but lend no name, so a
    component of such rows alone has the id null. Repeated rows are alike in all.
    """
    found = _grouped(docs, width, percent, id_column, text_column)
    return found.select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), "component_id")


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One document of each group of near duplicates, with all its columns: the one with the smallest id.

    Documents without words all stay. Ids may repeat: each row is judged by its own text. Rows
    that agree in id and text cannot be told apart and stay or go together. A null id comes last.
    """
    found = _grouped(docs, width, percent, id_column, text_column).where("n > 0").select("row", "id", "component").checkpoint()
    kept = found.groupBy("component").agg(F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")).alias("first"))
    dropped = found.select("row").distinct().join(kept.select("first.row"), "row", "left_anti").checkpoint()
    dropped = small(dropped, 500_000)
    return docs.join(dropped, F.xxhash64(docs[id_column], docs[text_column]) == dropped["row"], "left_anti")
