"""Collocations against a plain count of all phrases, on small made-up texts with odd ones among them."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from starforge.llm import collocations

SHAPE = "text string, lang string, word long, _rank string"


def plain(rows, least, shown):
    counts, n = Counter(), Counter()
    for text, lang in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for size in range(1, 5):
                for k in range(len(words) - size + 1):
                    counts[lang or "und", tuple(words[k:k + size])] += 1
    found = {}
    for (lang, words), a in counts.items():
        if len(words) > 1 and a >= least:
            score, k = min((2000000 * a // (counts[lang, words[:k]] + counts[lang, words[k:]]), k) for k in range(1, len(words)))
            found[lang, words] = (score, a, counts[lang, words[:k]], counts[lang, words[k:]])
    covered = {(lang, words[k:k + size]) for (lang, words), a in counts.items() for size in range(2, len(words))
               for k in range(len(words) - size + 1) if a >= least and 100 * a >= 80 * counts[lang, words[k:k + size]]}
    out = []
    for lang in n:
        own = sorted((-s, -a, " ".join(words).encode(), left, right) for (of, words), (s, a, left, right) in found.items()
                     if of == lang and (of, words) not in covered)
        out += [(lang, rank, p.decode(), -a, left, right, n[lang], -s) for rank, (s, a, p, left, right) in enumerate(own[:shown], 1)]
    return sorted(out)


def made_up_rows():
    rnd = random.Random(4)
    fixed = ["New York City", "de facto rule", "été à la", "x\x0by z", "one two"]
    rows = [(None, "en"), ("", None), (" . ", "de"), ("lone", "xx"), ("a b " * 3000, "en"), ("y" * 100000, "en")]
    for k in range(120):
        words = [rnd.choice(fixed) if rnd.random() < 0.2 else f"w{rnd.randrange(12)}{rnd.choice(['', '', ',', '.', chr(10)])}"
                 for _ in range(40)]
        rows.append((" ".join(words), ["en", "de", None][k % 3]))
    return rows + rows[-5:]


def test_collocations(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], SHAPE)
    for shown, most_phrases in ((2000, 1 << 20), (7, 300)):
        got = collocations.collocations(docs, min_count=5, shown=shown, most_phrases=most_phrases).collect()
        assert sorted(map(tuple, got)) == plain(rows, 5, shown)
    assert collocations.collocations(docs.limit(0)).count() == 0
    assert collocations.collocations(docs, min_count=10**9).count() == 0


def test_trie_accepts_its_phrases_only():
    rnd = np.random.default_rng(1)
    phrases = np.unique(rnd.integers(1, 60, (3000, 3)).astype(np.uint64), axis=0)
    trie = collocations.build_trie(phrases)
    text = rnd.integers(1, 70, 50000).astype(np.uint64)
    at, phrase = collocations._walk(trie, collocations._numbered(trie.vocabulary, text), np.arange(len(text), 0, -1), 3)
    known = {tuple(p): k for k, p in enumerate(phrases.tolist())}
    want = [(k, known[tuple(text[k:k + 3].tolist())]) for k in range(len(text) - 2) if tuple(text[k:k + 3].tolist()) in known]
    assert list(zip(at.tolist(), phrase.tolist(), strict=True)) == want
