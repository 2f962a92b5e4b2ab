"""Phrases whose words come together more often than chance, per language, from exact counts of the whole corpus.

Texts become runs of word numbers, stored in blocks. Phrases then grow by one word a
round: the frequent ones so far form a double-array trie, which every task gets; numpy
moves the states of all places of a block through it, one word at a time. A longer
phrase can only be frequent if the phrases without its last and without its first word
are, so only places where both are accepted are counted, by state and next word, and
the blocks' counts are summed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopwright.llm.shared import pack, unpack
from shopwright.llm.text import Texts, byte_class, chunks, mix
from shopwright.operators.constraints import assign_identity
from shopwright.session import run_dir

BREAKS = b".,;:!?\n\v\f\r"
IN_WORD, IS_BREAK = ~byte_class(b" \t" + BREAKS), byte_class(BREAKS)
#: Bytes of text whose words are counted together, and words of a stored block.
BLOCK_BYTES, BLOCK_WORDS = 4 << 20, 500_000
#: Words that a task looks up at a time, 12 bytes each; more are numbered in several passes.
VOCABULARY_WORDS = 8_000_000
#: Phrases in one broadcast trie, some 30 bytes each; more are looked for in several passes.
TRIE_PHRASES = 4_000_000


class Trie:
    """Phrases of word numbers from 1 on: the child of state s by word w is base[s] + w if check of that is s.

    A single word's state is its own number; `number` holds the phrase that ends in a state, or -1.
    """

    def __init__(self, words: np.ndarray, numbers: np.ndarray, top: int):
        """`words` has one row per phrase, all of one length; `top` is the highest word number."""
        self.base = np.zeros(top + 1, np.int64)
        self.check = np.zeros(top + 1, np.int64)
        order = np.lexsort(words.T[::-1])
        words, numbers = words[order], numbers[order]
        states = words[:, 0].astype(np.int64)
        for depth in range(1, words.shape[1]):
            fresh = np.flatnonzero(np.append(True, (states[1:] != states[:-1]) | (words[1:, depth] != words[:-1, depth])))
            parents, labels = states[fresh], words[fresh, depth].astype(np.int64)
            placed = self._place(parents, labels)
            states = np.repeat(placed, np.diff(np.append(fresh, len(states))))
        self.number = np.full(len(self.base), -1, np.int64)
        self.number[states] = numbers

    def _place(self, parents: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """States for the children, which come grouped by parent and in order of their labels."""
        first = np.flatnonzero(np.append(True, parents[1:] != parents[:-1]))
        sizes = np.diff(np.append(first, len(parents)))
        begin = len(self.base)
        free = np.ones(2 * len(parents) + int(labels.max()) + 1, bool)
        out, low = np.zeros(len(parents), np.int64), 0
        for k in np.flatnonzero(sizes > 1)[np.argsort(-sizes[sizes > 1], kind="stable")]:
            children = labels[first[k] : first[k] + sizes[k]] - labels[first[k]]
            while True:
                if low + 4096 + children[-1] >= len(free):
                    free = np.append(free, np.ones(len(free) + 4096 + int(children[-1]), bool))
                starts = low + np.flatnonzero(free[low : low + 4096])[:64]
                fits = free[starts[:, None] + children].all(1)
                if fits.any():
                    break
                low = int(starts[-1]) + 1 if len(starts) else low + 4096
            place = starts[fits.argmax()] + children
            free[place] = False
            out[first[k] : first[k] + sizes[k]] = place
        single = first[sizes == 1]
        gaps = np.flatnonzero(free)[: len(single)]
        if len(gaps) < len(single):
            gaps = np.append(gaps, len(free) + np.arange(len(single) - len(gaps)))
        out[single] = gaps
        out += begin
        more = int(out.max()) + 1 - begin
        self.base, self.check = np.append(self.base, np.zeros(more, np.int64)), np.append(self.check, np.zeros(more, np.int64))
        self.base[parents] = out - labels
        self.check[out] = parents
        return out

    def step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The next states; 0 where there is none."""
        to = self.base[states] + words
        to[(to < 0) | (to >= len(self.check))] = 0
        return np.where((self.check[to] == states) & (states > 0) & (words > 0), to, 0)

    def accepted(self, words: np.ndarray, length: int) -> np.ndarray:
        """The phrase of `length` words that begins at each place, or -1."""
        states = words
        for ahead in range(1, length):
            states = self.step(states, np.append(words[ahead:], np.zeros(min(ahead, len(words)), np.int64)))
        return np.where(states > 0, self.number[states], -1)


def _language_key(name: str) -> np.uint64:
    return np.uint64(int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little"))


def _words(run: Texts, langs: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Starts, ends and keys of all words of a lower-cased run, and each one's language; keys tell languages apart."""
    starts, ends, first = run.words(IN_WORD)
    coded = langs.dictionary_encode()
    lang = np.repeat(coded.indices.to_numpy(), np.diff(first))
    salts = np.array([_language_key(name) for name in coded.dictionary.to_pylist()], np.uint64)
    return starts, ends, mix(run.hashes(starts, ends) ^ salts[lang]) | np.uint64(1), coded.dictionary.take(pa.array(lang))


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word occurs in a block of texts; a null word stands for all words of its language."""
    held: list[tuple] = []

    def finish() -> Iterator[pa.RecordBatch]:
        keys, counts = (np.concatenate([part[k] for part in held]) for k in (0, 1))
        langs, texts = (pa.concat_arrays([part[k] for part in held]) for k in (2, 3))
        _, first, place = np.unique(keys, return_index=True, return_inverse=True)
        found = np.bincount(place, counts, len(first)).astype(np.int64)
        table = pa.table({"lang": langs.take(pa.array(first)), "word": texts.take(pa.array(first)), "found": found})
        totals = table.group_by("lang").aggregate([("found", "sum")])
        all_words = pa.table({"lang": totals["lang"], "word": pa.nulls(len(totals), pa.string()), "found": totals["found_sum"]})
        yield from pa.concat_tables([all_words, table]).to_batches(max_chunksize=50_000)
        held.clear()

    size = 0
    for batch in batches:
        for run in chunks(batch.column(0)):
            run = run.lowered()
            starts, ends, keys, langs = _words(run, batch.column(1)[run.rows])
            distinct, example, counts = np.unique(keys, return_index=True, return_counts=True)
            data = run.data.tobytes()
            texts = pa.array([data[a:b] for a, b in zip(starts[example].tolist(), ends[example].tolist(), strict=True)], pa.binary())
            held.append((distinct, counts, langs.take(pa.array(example)), texts.cast(pa.string())))
            size += len(run.data)
            if size >= BLOCK_BYTES:
                yield from finish()
                size = 0
    if held:
        yield from finish()


def key_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The key of each word, with a 0 where a piece begins, and room for the words' numbers."""
    for batch in batches:
        for run in chunks(batch.column(0)):
            run = run.lowered()
            starts, _, keys, _ = _words(run, batch.column(1)[run.rows])
            if len(keys):
                piece = np.cumsum(IS_BREAK[run.data])[starts] + np.searchsorted(run.bounds, starts, "right")
                keys = np.insert(keys, np.flatnonzero(np.diff(piece, prepend=-1)), 0)
                yield pa.RecordBatch.from_arrays([pa.array([keys.tobytes()], pa.binary()), pa.array([bytes(4 * len(keys))], pa.binary())], ["keys", "words"])


class Vocabulary:
    """The numbers of some words, looked up by key."""

    def __init__(self, langs: pa.Array, words: pa.Array, numbers: np.ndarray):
        run = next(chunks(words, most=1 << 62))
        coded = langs.dictionary_encode()
        salts = np.array([_language_key(name) for name in coded.dictionary.to_pylist()], np.uint64)
        keys = mix(run.hashes(run.bounds[:-1], run.bounds[1:]) ^ salts[coded.indices.to_numpy()]) | np.uint64(1)
        order = np.argsort(keys)
        self.keys, self.numbers = keys[order], numbers[order].astype(np.int32)

    def fill(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, words in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                wanted = np.frombuffer(keys, np.uint64)
                near = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
                numbers = np.where(self.keys[near] == wanted, self.numbers[near], np.frombuffer(words, np.int32))
                yield pa.RecordBatch.from_arrays([pa.array([keys], pa.binary()), pa.array([numbers.tobytes()], pa.binary())], ["keys", "words"])


def trim(words: np.ndarray) -> np.ndarray:
    """The words that have a frequent neighbour; all between two runs of them becomes one 0."""
    held = words > 0
    near = held[1:] & held[:-1]
    kept = np.append(near, False) | np.insert(near, 0, False)
    return np.where(kept, words, 0)[kept | np.insert(kept[:-1], 0, False)]


def join_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts' words without what is in no phrase, many texts to a block."""
    held: list[np.ndarray] = []
    size = 0
    for batch in batches:
        for data in batch.column(1):
            words = trim(np.frombuffer(data.as_buffer(), np.int32))
            held += [words, np.zeros(1, np.int32)]
            size += len(words) + 1
            if size > BLOCK_WORDS:
                yield pa.RecordBatch.from_arrays([pa.array([np.concatenate(held).tobytes()], pa.binary())], ["words"])
                held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array([np.concatenate(held).tobytes()], pa.binary())], ["words"])


def _number_texts(texts: DataFrame, words: DataFrame, folder: str) -> DataFrame:
    """Blocks of the numbers of frequent words, as many words at a time as a task should hold."""
    spark, size = texts.sparkSession, words.count()
    parts = max(1, -(-size // VOCABULARY_WORDS))
    frame, first = texts, key_texts
    for part in range(parts):
        held = words.where(F.col("id") % parts == part).select("lang", "word", "id").toArrow().combine_chunks()
        fill = iter
        if held.num_rows:
            shared = spark.sparkContext.broadcast(Vocabulary(held["lang"].combine_chunks(), held["word"].combine_chunks(), held["id"].to_numpy()))
            fill = lambda batches, shared=shared: shared.value.fill(batches)
        last = part == parts - 1
        # one Python worker does all steps on a batch
        run = lambda batches, first=first, fill=fill, then=join_blocks if last else iter: then(fill(first(batches)))
        path = f"{folder}/blocks" if last else f"{folder}/numbered_{part}"
        frame.mapInArrow(run, "words binary" if last else "keys binary, words binary").write.option("compression", "zstd").parquet(path)
        frame, first = spark.read.parquet(path), iter
    return frame


def _extensions(blocks: DataFrame, trie, length: int, part: int, parts: int, least: int, buckets: int) -> DataFrame:
    """The next words that follow a phrase of `length` words at least `least` times, summed over all blocks.

    A block's counts travel packed, sorted by key, to the task that holds their bucket.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                words = np.frombuffer(data.as_py(), np.int32).astype(np.int64)
                if len(words) <= length:
                    continue
                phrase = trie.value.accepted(words, length) if length > 1 else np.where(words > 0, words, -1)
                last = words[length:]
                start, after = phrase[: len(last)], phrase[1 : len(last) + 1]
                # a rest that begins with another part's word may be frequent
                wanted = (start >= 0) & (last > 0) & ((after >= 0) | (words[1 : len(last) + 1] % parts != part))
                keys, found = np.unique(start[wanted] << 31 | last[wanted], return_counts=True)
                bucket = (mix(keys.astype(np.uint64)) % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
                rows = [(k, pack(np.diff(keys[some], prepend=0)), pack(found[some])) for k in np.flatnonzero(np.diff(edges)).tolist()
                        for some in [order[edges[k] : edges[k + 1]]]]
                if rows:
                    columns = zip(*rows, strict=True)
                    yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, (pa.int64(), pa.binary(), pa.binary()), strict=True)],
                                                     ["bucket", "keys", "found"])

    def add(table: pa.Table) -> pa.Table:
        keys = np.concatenate([np.cumsum(unpack(data)) for data in table["keys"].to_pylist()])
        found = np.concatenate([unpack(data) for data in table["found"].to_pylist()])
        distinct, place = np.unique(keys, return_inverse=True)
        total = np.bincount(place, found, len(distinct)).astype(np.int64)
        frequent = total >= least
        distinct = distinct[frequent]
        return pa.table({"number": distinct >> 31, "id": distinct & ((1 << 31) - 1), "found": total[frequent]})

    return blocks.mapInArrow(count, "bucket bigint, keys binary, found binary").groupBy("bucket").applyInArrow(
        add, "number bigint, id bigint, found bigint")


def frequent_phrases(docs: DataFrame, longest: int, least: int, lang_column: str, text_column: str) -> tuple[DataFrame, DataFrame]:
    """All phrases of 1 to `longest` words that occur `least` times, and the number of words per language."""
    spark = docs.sparkSession
    folder = run_dir(spark, "collocations")
    texts = docs.select(docs[text_column].alias("text"), F.coalesce(docs[lang_column], F.lit("und")).alias("lang"))
    counts = texts.mapInArrow(count_words, "lang string, word string, found bigint").groupBy("lang", "word").agg(F.sum("found").alias("found"))
    counts.where(F.col("word").isNull() | (F.col("found") >= least)).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    totals = counts.where("word IS NULL").select("lang", F.col("found").alias("n"))
    common = counts.where("word IS NOT NULL").withColumn("rarity", -F.col("found"))
    assign_identity(common, ["rarity", "lang", "word"], name="id").select("id", "lang", "word", "found").write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    blocks = _number_texts(texts, words, folder)
    held = words.agg(F.max("id"), F.sum("found")).first()
    top, buckets = held[0] or 0, max(int(spark.conf.get("spark.sql.shuffle.partitions")), (held[1] or 0) // BLOCK_WORDS)
    phrases = words.select(F.col("id").alias("number"), F.array("id").alias("ids"), "lang", F.col("word").alias("phrase"), "found")
    levels = [phrases]
    for length in range(1, longest):
        size = phrases.count()
        if not size:
            break
        parts = 1 if length == 1 else -(-size // TRIE_PHRASES)
        grown = []
        for part in range(parts):
            trie = None
            if length > 1:
                held = phrases.where(F.col("ids")[0] % parts == part).select("number", *(F.col("ids")[k].alias(f"w{k}") for k in range(length))).toArrow()
                if not held.num_rows:
                    continue
                columns = [column.to_numpy() for column in held.columns]
                trie = spark.sparkContext.broadcast(Trie(np.stack(columns[1:], 1), columns[0], top))
            grown.append(_extensions(blocks, trie, length, part, parts, least, buckets))
        longer = reduce(DataFrame.unionAll, grown).join(phrases.select("number", "ids", "lang", "phrase"), "number").join(
            words.select("id", "word"), "id").select(F.concat("ids", F.array("id")).alias("ids"), "lang",
                                                     F.concat_ws(" ", "phrase", "word").alias("phrase"), "found")
        assign_identity(longer, ["ids"], name="number").select(
            F.col("number").cast("bigint").alias("number"), "ids", "lang", "phrase", "found").write.parquet(f"{folder}/phrases_{length + 1}")
        phrases = spark.read.parquet(f"{folder}/phrases_{length + 1}")
        levels.append(phrases)
    return reduce(DataFrame.unionAll, levels).select("ids", "lang", "phrase", "found"), totals


def score() -> Column:
    """floor(1000 * a * n / (l * r)), exact for counts of up to 18 digits whose product with 1000 has up to 38."""
    a, n, l, r = (f"CAST({name} AS DECIMAL(18, 0))" for name in "anlr")
    return F.expr(f"CAST(1000 * {a} AS DECIMAL(20, 0)) * {n} div ({l} * {r})")


def collocations(docs: DataFrame, longest: int = 5, least: int = 100, percent: int = 100, most: int = 2000,
                 lang_column: str = "lang", text_column: str = "text") -> DataFrame:
    """Each language's `most` best phrases of 2 to `longest` words, with rank, counts and score.

    A-Z are lower-cased. Phrases do not cross `.,;:!?` or line ends. `a` counts a phrase,
    overlaps included, `n` all words of its language. Of the cuts into a first part
    found `l` times and a rest found `r` times, the one with the lowest score
    floor(1000 * a * n / (l * r)) counts, of equals the first. Phrases found fewer than
    `least` times do not count, nor do those inside a longer one that is found at least
    `percent` % as often. Ties in rank go to the higher `a`, then to the phrase first in
    byte order. A null text is empty, a null language is called `und`, repeated rows count each.
    """
    found, totals = frequent_phrases(docs, longest, least, lang_column, text_column)
    known = found.select("ids", "found")
    phrases = found.where(F.size("ids") > 1)
    lengths = F.sequence(F.lit(2), F.size("ids") - 1)
    inner = F.flatten(F.transform(lengths, lambda size: F.transform(
        F.sequence(F.lit(1), F.size("ids") - size + 1), lambda at: F.slice("ids", at, size))))
    longer = phrases.where(F.size("ids") > 2).select(F.explode(inner).alias("ids"), "found").groupBy("ids").agg(F.max("found").alias("longer"))
    own = phrases.join(longer, "ids", "left").where(F.col("longer").isNull() | (100 * F.col("longer") < percent * F.col("found")))
    cuts = own.select("ids", "lang", "phrase", F.col("found").alias("a"), F.explode(F.sequence(F.lit(1), F.size("ids") - 1)).alias("cut"))
    cuts = cuts.withColumn("first", F.slice("ids", F.lit(1), F.col("cut"))).withColumn("rest", F.slice("ids", F.col("cut") + 1, F.size("ids")))
    cuts = cuts.join(known.select(F.col("ids").alias("first"), F.col("found").alias("l")), "first").join(
        known.select(F.col("ids").alias("rest"), F.col("found").alias("r")), "rest").join(totals, "lang")
    best = cuts.withColumn("score", score()).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score").withColumn("rank", F.row_number().over(order).cast("bigint"))
    return ranked.where(F.col("rank") <= most).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
