"""Token counts per section of a document, from one encoding of the whole document.

Cutting a text before it is encoded changes its tokens at every cut. Here the
fields of a document are joined and encoded once; the byte range of each token
then tells the section that it belongs to.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

#: How texts are cut into pieces before their bytes are merged.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer runs of white space are encoded apart: the pattern would need a stack as deep as the run is long.
LONG_SPACE = 10_000
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
RULES = ("first", "largest")
SECTION = pa.struct([("field", pa.string()), ("line", pa.int64()), ("n_tokens", pa.int64())])


def read_ranks(path: str) -> bytes:
    """The rank file of a byte-level tokenizer: a token in base64 and its number on each line."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def encoder(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The tokenizer and the number of bytes of each of its tokens."""
    tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    lengths = np.zeros(max(tokens.values()) + 1, np.int64)
    lengths[list(tokens.values())] = [len(token) for token in tokens]
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=tokens, special_tokens={}), lengths


def encode(encoding: tiktoken.Encoding, text: str, longest: int = LONG_SPACE) -> list[int]:
    """The tokens of a text, however long its runs of white space.

    The pattern makes one piece of a run, less its last character if more text follows, so cutting
    there changes no token.
    """
    out, at = [], 0
    for run in re.finditer(f"[{WHITE_SPACE}]{{{longest},}}", text):
        end = run.end() - (run.end() < len(text))
        out += encoding.encode_ordinary(text[at : run.start()])
        out += encoding._encode_single_piece(text[run.start() : end])
        at = end
    return out + encoding.encode_ordinary(text[at:])


def attribute(lengths: np.ndarray, starts: np.ndarray, rule: str = "first") -> tuple[np.ndarray, int]:
    """Tokens per section, and how many tokens cross a boundary.

    `lengths` are the bytes of consecutive tokens; section k begins at byte
    starts[k], and starts[0] is 0. A token that crosses a boundary counts once: for
    the section where it begins ("first") or the one that holds most of its bytes,
    the earlier of equals ("largest").
    """
    ends = np.cumsum(lengths)
    begins = ends - lengths
    owner = np.searchsorted(starts, begins, "right") - 1
    crossing = np.flatnonzero(np.searchsorted(starts, ends - 1, "right") - 1 > owner)
    if rule == "largest":
        for k in crossing:
            last = np.searchsorted(starts, ends[k] - 1, "right")
            edges = np.concatenate(([begins[k]], starts[owner[k] + 1 : last], [ends[k]]))
            owner[k] += int(np.argmax(np.diff(edges)))
    return np.bincount(owner, minlength=len(starts)), len(crossing)


def count_tokens(docs: DataFrame, ranks: bytes, fields: Sequence[str] = ("text",), rule: str = "first",
                 id_column: str = "doc_id") -> DataFrame:
    """One row per document: `n_tokens`, `n_crossing`, and the tokens of each line of each field.

    The fields are joined by line feeds, which belong to the line they end. A null
    field counts as empty; a document without any text has no tokens, and its
    sections count 0. `ranks` (see read_ranks) is sent to the executors, about a
    megabyte whatever the data.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, sizes = encoder(shared.value)
        for batch in batches:
            totals, crossings, counts, names, lines, bounds = [], [], [], [], [], [0]
            for values in zip(*(column.to_pylist() for column in batch.columns[1:]), strict=True):
                values = [value or "" for value in values]
                text = "\n".join(values)
                tokens = np.array(encode(encoding, text), np.int64)
                data = np.frombuffer(text.encode(), np.uint8)
                starts = np.concatenate(([0], np.flatnonzero(data == 10) + 1))
                per_section, crossing = attribute(sizes[tokens], starts, rule)
                totals.append(len(tokens))
                crossings.append(crossing)
                counts.append(per_section)
                for number, value in enumerate(values):
                    n = value.count("\n") + 1
                    names.append(np.full(n, number))
                    lines.append(np.arange(n))
                bounds.append(bounds[-1] + len(starts))
            flat = [np.concatenate(part) if part else np.zeros(0, np.int64) for part in (names, lines, counts)]
            field = pa.array(fields, pa.string()).take(pa.array(flat[0], pa.int64()))
            struct = pa.StructArray.from_arrays([field, pa.array(flat[1], pa.int64()), pa.array(flat[2], pa.int64())], fields=list(SECTION))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(totals, pa.int64()), pa.array(crossings, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), struct)],
                ["id", "n_tokens", "n_crossing", "sections"])

    kind = docs.schema[id_column].dataType.simpleString()
    columns = [docs[name].cast("string").alias(f"field_{k}") for k, name in enumerate(fields)]
    out = docs.select(docs[id_column].alias("id"), *columns).mapInArrow(
        run, f"id {kind}, n_tokens bigint, n_crossing bigint, sections array<struct<field: string, line: bigint, n_tokens: bigint>>")
    return out.withColumnRenamed("id", id_column)
