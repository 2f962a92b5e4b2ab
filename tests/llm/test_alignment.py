"""The overlaps of two tokenizers' tokens against a plain count; all texts are made up for the tests."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from shopwright.llm import alignment

TEXTS = ["The cat sat.\nThe end", "naïve café  costs 12€", "", None, "has ▁ inside", "<|endoftext|> and <s> are text", " ", "x", "The cat sat.\nThe end",
         "日本語のテキスト", "a\u0000b\ttab", "🙂" * 40, "word " * 400, " lead", "tail ",
         "two  spaces\u00a0 and \u00a0 hard ones \u3000 x \u2028 y\u0085 z", "él ñandú ß é", "it's 3 'll d' \t q", "a b\r\n c \x1c d", "  ", "a ▁b c"]


@pytest.fixture(scope="module")
def files():
    out = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
            out.append(file.read())
    return out


def _plain(files, texts):
    """For each text its links and groups, by comparing all ranges."""
    tools = alignment.load(*files)
    out = []
    for text in texts:
        a = np.array(tools.byte_level.encode(f" {text}", add_special_tokens=False).ids if text else [], int)
        b = np.array(tools.pieces.encode(text) if text else [], int)
        for ids, vocabulary in ((a, tools.a), (b, tools.b)):
            if text and b"".join(vocabulary.entries[k].as_py() for k in ids.tolist()) != f" {text}".encode():
                a = b = np.zeros(0, int)
        ranges = []
        for ids, vocabulary in ((a, tools.a), (b, tools.b)):
            at, held = 0, []
            for number in ids.tolist():
                end = at + len(vocabulary.entries[number].as_py())
                held.append((at, end, number))
                at = end
            ranges.append(held)
        links = [(x[2], y[2]) for x in ranges[0] for y in ranges[1] if x[0] < y[1] and y[0] < x[1]]
        cuts = sorted({x[1] for x in ranges[0]} & {y[1] for y in ranges[1]})
        groups = [[",".join(str(x[2]) for x in side if low < x[1] <= high) for side in ranges] for low, high in zip([0, *cuts], cuts, strict=False)]
        out.append((len(a), len(b), links, ";".join("|".join(group) for group in groups), len(cuts)))
    return out


def test_alignment_equals_a_comparison_of_all_ranges(spark, files, monkeypatch):
    plain = _plain(files, TEXTS)
    held = Counter(pair for *_, links, _, _ in plain for pair in set(links))
    best = defaultdict(int)
    for (a, _), n in held.items():
        best[a] = max(best[a], n)
    want = {k: (n_a, n_b, n, len(links), sum(held[p] == best[p[0]] for p in links), sum(held[p] for p in links), groups)
            for k, (n_a, n_b, links, groups, n) in enumerate(plain)}
    rows = [(k, text, "x", "y") for k, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block string, pairs string").repartition(3)
    got = alignment.align(docs, *files).collect()
    assert {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) for r in got} == want
    assert all(want[k][0] == 0 for k in (2, 3, 4)) and want[5][0] > 0


def test_alignment_of_repeated_rows_and_of_none(spark, files):
    docs = spark.createDataFrame([(1, "same"), (1, "same"), (None, "same"), (2, None)], "doc_id long, text string")
    got = alignment.align(docs, *files).collect()
    assert sorted((r.doc_id or 0, r.n_links > 0, r.count_sum == 3 * r.n_links) for r in got) == [(0, True, True), (1, True, True), (1, True, True), (2, False, True)]
    assert alignment.align(docs.limit(0), *files).count() == 0


def test_tokens_of_very_long_white_space_and_words(spark, files):
    docs = spark.createDataFrame([(1, "a" + "\n" * 1_200_000), (2, "b" * 300_000)], "doc_id long, text string")
    assert all(r.n_a > 0 and r.n_groups > 0 for r in alignment.align(docs, *files).select("n_a", "n_groups").collect())
