"""Spelling variants against a comparison of all pairs, on made-up words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from starforge.llm import spelling_variants


def one_apart(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    return a[k + 1:] == b[k + 1:] if len(a) == len(b) else a[k + 1:] == b[k:] if len(a) > len(b) else a[k:] == b[k + 1:]


def plain(texts, least_letters):
    low = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    counts = Counter(word for t in low for word in re.findall("[a-zÀ-ÿ]+", t))
    words = {word: n for word, n in counts.items() if len(word) >= least_letters and n >= 2}
    out, forms = [], {}
    for word, n in words.items():
        near = [x for x in words if one_apart(word, x)]
        best = min(near, key=lambda x: (-words[x], x), default=None)
        forms[word] = best if best and words[best] >= 10 * n else None
        out.append((word, n, len(near)))

    def root(word):
        return root(forms[word]) if forms[word] else word

    return sorted((word, forms[word], root(word), n, near, words.get(forms[word])) for word, n, near in out)


@pytest.mark.parametrize("least_letters,most_words", [(7, 1 << 17), (7, 20), (2, 1 << 17)])
def test_spelling_variants(spark, least_letters, most_words):
    rnd = random.Random(8)
    texts = [None, "", "1 2", "Étééééé étééééé", "e" * 40 + " " + "e" * 41 + " " + "e" * 39,
             ("z" * 70000 + " ") * 2]
    texts.append(texts[4].upper())
    for _ in range(60):
        word = "".join(rnd.choice("etaxbé") for _ in range(rnd.randrange(5, 12)))
        texts.append(f"{word} " * rnd.choice([1, 3, 40, 500]))
        for _ in range(5):
            at, other = rnd.randrange(len(word)), rnd.choice("etaxbé")
            changed = word[:at] + rnd.choice(["", other, other + word[at]]) + word[at + 1:]
            texts.append(f"{changed}. " * rnd.choice([1, 2, 4, 45]))
            word = rnd.choice([word, changed])
    docs = spark.createDataFrame([(t, 1, 2) for t in texts], "text string, n int, word int")
    got = spelling_variants.spelling_variants(docs, least_letters=least_letters, most_words=most_words).collect()
    assert sorted(map(tuple, got), key=lambda r: r[0]) == plain(texts, least_letters)
    assert spelling_variants.spelling_variants(docs.limit(0)).count() == 0
