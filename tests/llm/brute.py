"""Plain versions of the corpus operators, for texts that the tests make up."""

from __future__ import annotations

import math
import re
import string
from collections import Counter

_LOW = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def letters(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOW))


def visible(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOW))


def shingles(text: str | None, width: int = 5) -> frozenset:
    found = visible(text)
    return frozenset(tuple(found[k:k + width]) for k in range(max(1, len(found) - width + 1))) if found else frozenset()


def groups(rows: list[tuple]) -> list[tuple]:
    """(id, number of shingles, smallest id reachable by links) of each row, comparing all pairs."""
    sets = [shingles(text) for _, text in rows]
    parent = list(range(len(rows)))

    def root(k: int) -> int:
        while parent[k] != k:
            k = parent[k]
        return k

    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                parent[root(a)] = root(b)
    least: dict = {}
    for k, (name, _) in enumerate(rows):
        if name is not None:
            least[root(k)] = min(name, least.get(root(k), name))
    return [(name, len(s), least.get(root(k)) if s else name) for k, ((name, _), s) in enumerate(zip(rows, sets, strict=True))]


def domain_losses(texts: list, target: list, smoothing: float) -> list[tuple]:
    """Mean loss of each text under bigram models of ``target`` and of the texts themselves."""
    closed = [[[*letters(t), None] if letters(t) else [] for t in corpus] for corpus in (target, texts)]
    single = [Counter(x for own in corpus for x in own) for corpus in closed]
    pairs = [Counter(p for own in corpus for p in zip([None, *own], own, strict=False)) for corpus in closed]
    seen, size = min(s.total() for s in single), len(single[0] | single[1])
    out = []
    for own in closed[1]:
        loss = [0.0, 0.0]
        for before, word in zip([None, *own], own, strict=False):
            for k in (0, 1):
                scale = seen / single[k].total()
                share = (single[k][word] * scale + 1) / (seen + size)
                loss[k] -= math.log((pairs[k][before, word] * scale + smoothing * share) / (single[k][before] * scale + smoothing))
        out.append(tuple(x / max(len(own), 1) for x in loss))
    return out
