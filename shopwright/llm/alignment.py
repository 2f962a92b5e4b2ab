"""Which tokens of two tokenizers lie over the same bytes of each document, and how common each such pair is.

Every document is encoded once by a byte-level tokenizer (A) and by one of pieces
(B). Tokens of either side are ranges of the same bytes, so an as-of join finds, for
the start of each token, the token of the other side that covers it; both directions
together are all overlaps. Bytes where tokens of both sides end cut them into groups.

Encoded documents are stored in blocks, each with its distinct pairs. The pairs are
counted over the corpus by a join on the pair and come back to their block, so no
task holds more than one block, and nothing is sent to all executors but the two
vocabularies.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopwright.llm.text import Texts, chunks
from shopwright.session import run_dir

#: Bytes of text per block.
BLOCK_BYTES = 16 << 20
#: Different words that a worker remembers with their tokens, some 100 bytes each.
MOST_UNITS = 1_000_000
ENDS = np.array([",", "|", ";", ""])
BLOCKS = "block bigint, doc string, a binary, b binary, pairs array<bigint>, documents array<bigint>"
ALIGNED = "doc string, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups string"


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible characters of Latin-1 stand for themselves, other bytes for the characters from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(0x100 + k): byte for k, byte in enumerate(hidden)}


class Ragged:
    """Runs of numbers: their values one after another, and each run's size."""

    def __init__(self, values: np.ndarray, sizes: np.ndarray):
        self.values, self.sizes = values, sizes

    @property
    def bounds(self) -> np.ndarray:
        return np.append(0, np.cumsum(self.sizes))

    def take(self, runs: np.ndarray) -> Ragged:
        sizes = self.sizes[runs]
        shift = self.bounds[runs] - np.append(0, np.cumsum(sizes))[:-1]
        return Ragged(self.values[np.arange(sizes.sum()) + np.repeat(shift, sizes)], sizes)

    def append(self, other: Ragged) -> Ragged:
        return Ragged(np.append(self.values, other.values), np.append(self.sizes, other.sizes))


class Vocabulary:
    """The bytes of each token of one tokenizer."""

    def __init__(self, entries: list[bytes]):
        self.entries = pa.array(entries, pa.large_binary())
        self.lengths = np.array([len(entry) for entry in entries], np.int64)

    def __len__(self) -> int:
        return len(self.entries)

    def as_list(self) -> list[bytes]:
        return self.entries.to_pylist()

    def joined(self, ids: Ragged) -> list[bytes]:
        """The bytes of each run of tokens."""
        data = self.entries.take(pa.array(ids.values)).buffers()[2].to_pybytes() if len(ids.values) else b""
        ends = np.append(0, np.cumsum(self.lengths[ids.values]))[np.append(0, np.cumsum(ids.sizes))].tolist()
        return [data[start:end] for start, end in zip(ends, ends[1:], strict=False)]


def units(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the parts of each text between single spaces, and each text's first part.

    Only a space between visible ASCII characters or letters of two bytes parts a text, as
    other white space next to it could belong to the same token. Empty texts have no parts.
    """
    padded = np.concatenate(([32, 32], texts.data, [32]))
    before, earlier, after = padded[1:-2], padded[:-3], padded[3:]
    letter = lambda lead: (lead > 0xC2) & (lead < 0xE0)
    visible = lambda byte: (byte > 32) & (byte < 127)
    cut = (texts.data == 32) & (visible(before) | ((before > 127) & (before < 0xC0) & letter(earlier))) & (visible(after) | letter(after))
    at_edge = np.unique(texts.bounds[:-1][np.diff(texts.bounds) > 0])
    cut[at_edge] = False
    last = texts.bounds[1:][np.diff(texts.bounds) > 0]
    cut[last - 1] = False
    spaces = np.flatnonzero(cut)
    starts, ends = np.sort(np.append(at_edge, spaces + 1)), np.sort(np.append(last, spaces))
    return starts, ends, np.searchsorted(starts, texts.bounds)


class Tokenizers:
    """Both tokenizers: `byte_level` is a JSON file's content, `pieces` that of a sentencepiece model."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.byte_level = tokenizers.Tokenizer.from_str(byte_level.decode())
        self.byte_level.encode_special_tokens = True
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        of_character = byte_characters()
        names = self.byte_level.get_vocab()
        entries = [b""] * (max(names.values()) + 1)
        for name, number in names.items():
            entries[number] = bytes(of_character[c] for c in name) if all(c in of_character for c in name) else name.encode()
        self.a = Vocabulary(entries)
        numbers = range(self.pieces.get_piece_size())
        self.b = Vocabulary([bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(number) else piece.replace("▁", " ").encode()
                             for number in numbers for piece in [self.pieces.id_to_piece(number)]])
        self.texts = pa.array(np.char.add(np.repeat(np.arange(max(len(self.a), len(self.b))).astype(str), 4), np.tile(ENDS, max(len(self.a), len(self.b)))),
                              pa.large_string())

        crossing = re.compile(r"\S ")
        if any(crossing.search(entry.decode(errors="replace")) for entry in self.a.as_list() + self.b.as_list()):
            raise ValueError("texts cannot be cut before a space: a token goes on after one")
        self.forget()

    def forget(self) -> None:
        """Empties the memory of encoded units."""
        self.known, self.order = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.units = [Ragged(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in range(2)]

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each unit, and whether it is known."""
        if not len(self.known):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        near = np.minimum(np.searchsorted(self.known, keys, sorter=self.order), len(self.known) - 1)
        return self.order[near], self.known[self.order[near]] == keys

    def encode(self, texts: Texts) -> list[Ragged]:
        """The tokens of each text on both sides; none where the tokens do not give back a space and the text.

        No token of either side goes on behind a word and a space, so the parts between
        such spaces are encoded apart, each different one once.
        """
        starts, ends, first = units(texts)
        keys, example, place = np.unique(texts.hashes(starts, ends), return_index=True, return_inverse=True)
        new = np.flatnonzero(~self._find(keys)[1])
        if len(new):
            if len(self.known) > MOST_UNITS:
                self.forget()
                new = np.arange(len(keys))
            self._learn(texts, keys[new], starts[example[new]], ends[example[new]])
        at = self._find(keys)[0][place]
        # a unit that a side does not give back has no tokens there, and takes those of its text away
        lost = np.zeros(len(texts) + 1, np.int64)
        owner = np.repeat(np.arange(len(texts)), np.diff(first))
        np.add.at(lost, owner[self.units[0].sizes[at] == 0], 1)
        at, owner = at[lost[owner] == 0], owner[lost[owner] == 0]
        out = []
        for side in self.units:
            taken = side.take(at)
            out.append(Ragged(taken.values, np.bincount(owner, taken.sizes, len(texts)).astype(np.int64)))
        return out

    def _learn(self, texts: Texts, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        data = texts.data.tobytes()
        parts = [data[start:end] for start, end in zip(starts.tolist(), ends.tolist(), strict=True)]
        names = [part.decode() for part in parts]
        a = [found.ids for found in self.byte_level.encode_batch_fast([" " + name for name in names], add_special_tokens=False)]
        b = self.pieces.encode(names, num_threads=1)
        sides = [Ragged(np.fromiter(chain.from_iterable(side), np.int64), np.array([len(ids) for ids in side], np.int64)) for side in (a, b)]
        wanted = [b" " + part for part in parts]
        back = np.array([one == part == other for one, part, other in
                         zip(self.a.joined(sides[0]), wanted, self.b.joined(sides[1]), strict=True)], bool)
        for k, side in enumerate(sides):
            kept = Ragged(side.values[np.repeat(back, side.sizes)], np.where(back, side.sizes, 0))
            self.units[k] = self.units[k].append(kept)
        self.known = np.append(self.known, keys)
        self.order = np.argsort(self.known)


@lru_cache(maxsize=1)
def load(byte_level: bytes, pieces: bytes) -> Tokenizers:
    return Tokenizers(byte_level, pieces)


class Links:
    """The overlaps and groups of a run of documents, given their tokens on both sides."""

    def __init__(self, tools: Tokenizers, encoded: list[Ragged]):
        self.tools, self.documents = tools, len(encoded[0].sizes)
        self.sizes, self.ids = [side.sizes for side in encoded], [side.values for side in encoded]
        self.owner = np.repeat(np.arange(self.documents), self.sizes[0])
        # the documents lie one after another, so a byte's place tells its document as well
        ends = [np.cumsum(vocabulary.lengths[ids]) for vocabulary, ids in zip((tools.a, tools.b), self.ids, strict=True)]
        starts = [end - vocabulary.lengths[ids] for end, vocabulary, ids in zip(ends, (tools.a, tools.b), self.ids, strict=True)]
        frames = [pd.DataFrame({"place": start, f"token_{side}": np.arange(len(start)), f"start_{side}": start})
                  for side, start in zip("ab", starts, strict=True)]
        over_a = pd.merge_asof(frames[0], frames[1], on="place")
        over_b = pd.merge_asof(frames[1], frames[0], on="place")
        over_b = over_b[over_b["start_a"] != over_b["start_b"]]  # equal starts were found from the other side
        self.a, self.b = (np.concatenate((over_a[name], over_b[name])).astype(np.int64) for name in ("token_a", "token_b"))
        self.pairs = self.ids[0][self.a] * len(tools.b) + self.ids[1][self.b]
        self.cuts = np.intersect1d(*ends, assume_unique=True)
        self.group = [np.searchsorted(self.cuts, end) for end in ends]

    def distinct_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Each pair and the number of documents that hold it."""
        span = len(self.tools.a) * len(self.tools.b)
        held = np.sort(self.owner[self.a] * span + self.pairs)
        return np.unique(held[np.diff(held, prepend=-1) > 0] % span, return_counts=True)

    def per_document(self, values: np.ndarray) -> np.ndarray:
        """The sum of a value of each link, by document."""
        total = np.zeros(self.documents, np.int64)
        np.add.at(total, self.owner[self.a], values)
        return total

    def n_groups(self) -> np.ndarray:
        last = np.cumsum(self.sizes[0]) - 1
        until = np.where(last >= 0, np.append(self.group[0], -1)[last] + 1, 0)
        return np.diff(until, prepend=0)

    def groups(self) -> pa.Array:
        """Each document's groups as text: the tokens of A, a bar, those of B, and a semicolon between groups."""
        a, b = self.group
        place = [np.arange(len(a)) + np.searchsorted(b, a, "left"), np.arange(len(b)) + np.searchsorted(a, b, "right")]
        codes = np.zeros(len(a) + len(b), np.int64)
        for side, group in enumerate(self.group):
            last = np.append(group[1:] != group[:-1], True) if len(group) else np.zeros(0, bool)
            end = np.where(last, side + 1, 0)
            if side:
                end[np.cumsum(self.sizes[1])[self.sizes[1] > 0] - 1] = 3
            codes[place[side]] = self.ids[side] * 4 + end
        joined = self.tools.texts.take(pa.array(codes))
        _, offsets, data = joined.buffers() if len(codes) else (None, pa.py_buffer(np.zeros(1, np.int64)), pa.py_buffer(b""))
        bounds = np.frombuffer(offsets, np.int64)[np.concatenate(([0], np.cumsum(self.sizes[0] + self.sizes[1])))]
        return pa.LargeStringArray.from_buffers(self.documents, pa.py_buffer(bounds), data).cast(pa.string())


def _merge(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = (np.concatenate(part) for part in zip(*parts, strict=True))
    distinct, place = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(place, counts, len(distinct)).astype(np.int64)


def align(docs: DataFrame, byte_level: bytes, pieces: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: tokens, groups and links, how common its links are, and the groups themselves.

    `n_best` counts the links whose pair is the most common one of its A token, ties
    included; a pair counts once per document. `count_sum` adds the counts of all
    links. `groups` reads `a1,a2|b1;a3|b2,b3`. A text that is null or empty, or that
    the tokens of a side do not give back, has no tokens: zeros and empty groups.
    Repeated rows are documents of their own. The text with its leading space is
    encoded whole, special tokens' names included as plain text.
    """
    spark = docs.sparkSession
    files = spark.sparkContext.broadcast((byte_level, pieces))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = load(*files.value)
        kinds = [np.min_scalar_type(len(vocabulary)) for vocabulary in (tools.a, tools.b)]
        block, held, parts = TaskContext.get().partitionId() << 32, 0, []
        names = [field.split()[0] for field in BLOCKS.split(", ")]

        def distinct() -> pa.RecordBatch:
            pairs, documents = _merge(parts)
            return pa.RecordBatch.from_arrays(
                [pa.array([block]), *(pa.array([None], kind) for kind in (pa.string(), pa.binary(), pa.binary())),
                 *(pa.array([values], pa.list_(pa.int64())) for values in (pairs, documents))], names)

        for batch in batches:
            for run in chunks(batch.column(1)):
                encoded = tools.encode(run)
                parts.append(Links(tools, encoded).distinct_pairs())
                stored = [pa.BinaryArray.from_buffers(pa.binary(), len(run), [None, pa.py_buffer((side.bounds * kind.itemsize).astype(np.int32)),
                                                                              pa.py_buffer(side.values.astype(kind))])
                          for side, kind in zip(encoded, kinds, strict=True)]
                nothing = pa.nulls(len(run), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(run), block)), batch.column(0)[run.rows], *stored, nothing, nothing], names)
                held += len(run.data)
                if held >= BLOCK_BYTES:
                    yield distinct()
                    block, held, parts = block + 1, 0, []
        if parts:
            yield distinct()

    def finish(documents: pa.Table, counts: pa.Table) -> pa.Table:
        tools = load(*files.value)
        kinds = [np.min_scalar_type(len(vocabulary)) for vocabulary in (tools.a, tools.b)]
        order = np.argsort(counts["pair"].to_numpy())
        pairs, found, best = (counts[name].to_numpy()[order] for name in ("pair", "found", "best"))
        out = []
        sizes = np.cumsum([len(tokens) for tokens in documents["a"].to_pylist()]) // (1 << 20)
        edges = [0, *(np.flatnonzero(np.diff(sizes)) + 1), len(sizes)]
        for first, last in zip(edges, edges[1:], strict=False):
            part = documents.slice(first, last - first)
            sides = []
            for name, kind in zip("ab", kinds, strict=True):
                runs = part[name].to_pylist()
                sides.append(Ragged(np.frombuffer(b"".join(runs), kind).astype(np.int64), np.array([len(run) // kind.itemsize for run in runs], np.int64)))
            links = Links(tools, sides)
            at = np.searchsorted(pairs, links.pairs)
            columns = [*links.sizes, links.n_groups(), links.per_document(np.ones(len(at), np.int64)),
                       links.per_document(best[at].astype(np.int64)), links.per_document(found[at])]
            out.append(pa.Table.from_arrays([part["doc"].combine_chunks(), *map(pa.array, columns), links.groups()],
                                            [field.split()[0] for field in ALIGNED.split(", ")]))
        return pa.concat_tables(out)

    kind = docs.schema[id_column].dataType
    folder = run_dir(spark, "alignment")
    texts = docs.select(docs[id_column].cast("string").alias("doc"), docs[text_column].alias("text"))
    texts.mapInArrow(encode, BLOCKS).write.option("compression", "zstd").parquet(folder)
    held = spark.read.schema(BLOCKS).parquet(folder).where("pairs IS NOT NULL").select("block", F.explode(F.arrays_zip("pairs", "documents")).alias("held"))
    held = held.select("block", F.col("held.pairs").alias("pair"), F.col("held.documents").alias("documents"))
    a_token = F.expr(f"pair div {len(load(byte_level, pieces).b)}")
    # at most one row for each token of B in a window
    counted = held.groupBy("pair").agg(F.sum("documents").alias("found")).withColumn(
        "best", F.col("found") == F.max("found").over(Window.partitionBy(a_token)))
    counts = held.select("block", "pair").join(counted, "pair")
    encoded = spark.read.schema(BLOCKS).parquet(folder).where("pairs IS NULL").select("block", "doc", "a", "b")
    aligned = encoded.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(finish, ALIGNED)
    return aligned.withColumn("doc", F.col("doc").cast(kind)).withColumnRenamed("doc", id_column)
