"""Removal of repeated passages against a plain version, on made-up texts."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest

from starforge.llm import substring_dedup


def plain(rows, width):
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    first: dict = {}
    for (doc_id, _), own in zip(rows, words, strict=True):
        for k in range(len(own) - width + 1):
            first[tuple(own[k:k + width])] = min(doc_id, first.get(tuple(own[k:k + width]), doc_id))
    out = []
    for (doc_id, _), own in zip(rows, words, strict=True):
        gone = set()
        for k in range(len(own) - width + 1):
            if first[tuple(own[k:k + width])] < doc_id:
                gone.update(range(k, k + width))
        kept = " ".join(x for k, x in enumerate(own) if k not in gone)
        out.append((doc_id, len(own), len(gone), sha256(kept.encode()).hexdigest()))
    return sorted(out)


@pytest.mark.parametrize("width", [13, 30, 5])
def test_repeated_passages(spark, width):
    rnd = random.Random(width)

    def prose(n):
        return [rnd.choice(["Ab", "ab", "é é", "x,", "of"]) + str(rnd.randrange(30)) for _ in range(n)]

    shared = [prose(n) for n in (width - 1, width, width + 1, 3 * width, 200)]
    texts = [None, "", " \n", "one two", "same " * 40, "same " * 30, "y" * 50000, " ".join(shared[4]), " ".join(shared[4])]
    for _ in range(60):
        parts = [prose(rnd.randrange(30)) for _ in range(3)]
        parts.insert(1, rnd.choice(shared)[rnd.randrange(3):])
        texts.append(rnd.choice([" ", "\n", " \t"]).join(x for part in parts for x in part))
    texts += texts[-6:]
    ids = rnd.sample(range(1000), len(texts))
    rows = [*zip(ids, texts, strict=True), (ids[20], texts[20]), (ids[21], texts[30])]
    docs = spark.createDataFrame([(*r, "k", "w") for r in rows], "doc_id long, text string, key string, windows string")
    got = substring_dedup.remove_repeated_passages(docs, width=width)
    assert got.count() == len(rows)
    got = got.selectExpr("row.doc_id", "cut.n_words", "cut.n_removed", "sha2(cast(cut.text as binary), 256)").collect()
    assert sorted(map(tuple, got)) == plain(rows, width)
    assert substring_dedup.documents_without_copied_passages(docs.limit(0)).count() == 0


def test_texts_without_an_id_come_last(spark):
    passage = " ".join(f"w{k}" for k in range(20))
    docs = spark.createDataFrame([(None, passage), (7, passage + " end")], "doc_id long, text string")
    got = dict(substring_dedup.documents_without_copied_passages(docs).select("doc_id", "n_removed").collect())
    assert got == {None: 20, 7: 0}
