"""Collocations against a plain count of all phrases; all texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from shopwright.llm import collocations


def _plain(rows, least, percent, most, longest=5):
    found, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, longest + 1):
                found[lang].update(zip(*(words[k:] for k in range(size)), strict=False))
    out = []
    for lang, counts in found.items():
        held = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in held.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and 100 * a >= percent * counts[p[i:j]]}
        rows = []
        for p, a in held.items():
            if p not in inside:
                score, _, l, r = min((1000 * a * total[lang] // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, rank, p.decode(), -a, l, r, total[lang], -score) for rank, (score, a, p, l, r) in enumerate(sorted(rows)[:most], 1)]
    return sorted(out)


def _rows():
    pick = random.Random(4)
    words = ["new", "york", "city", "the", "of", "é", "Straße", "日本", "a", "b"]
    rows = [(" ".join(pick.choice(words) + pick.choice(["", "", "", ",", ".\n"]) for _ in range(pick.randrange(60))), pick.choice(["en", "de", None])) for _ in range(150)]
    return rows + [("New York City hall\t is big", "en")] * 30 + [(None, "en"), ("", None), ("x " * 300, ""), ("York new", "und"), ("\x0b!?", "de")]


def test_collocations_equal_a_plain_count(spark, monkeypatch):
    rows = _rows()
    docs = spark.createDataFrame([(*row, "x") for row in rows], "text string, lang string, found string").repartition(3)
    for most, phrases in ((2000, 1000), (7, 10)):
        monkeypatch.setattr(collocations, "TRIE_PHRASES", phrases)
        monkeypatch.setattr(collocations, "VOCABULARY_WORDS", phrases)
        got = collocations.collocations(docs, least=8, most=most)
        assert sorted(tuple(r) for r in got.collect()) == _plain(rows, 8, 100, most)
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_scores_beyond_64_bits_are_exact(spark):
    wide = spark.sql(f"SELECT {10**15 + 7}L a, {10**16 + 3}L n, {10**15 + 9}L l, {10**15 + 11}L r")
    assert wide.select(collocations.score()).first()[0] == 1000 * (10**15 + 7) * (10**16 + 3) // ((10**15 + 9) * (10**15 + 11))


def test_a_trie_accepts_its_phrases_only():
    rng = np.random.default_rng(3)
    words = np.unique(rng.zipf(1.3, (4000, 3)) % 300 + 1, axis=0)
    trie = collocations.Trie(words, np.arange(len(words)), 300)
    text = np.append(rng.zipf(1.3, 20_000) % 301, words.ravel())
    number = {tuple(row): k for k, row in enumerate(words.tolist())}
    got = trie.accepted(text, 3)
    assert got.tolist() == [number.get(tuple(text[k : k + 3].tolist()), -1) for k in range(len(text))]
