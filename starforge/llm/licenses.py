"""Licence statements in whole texts, found through a positional index of rare licence words.

Each licence has template sentences.  A template's words and places form a
small index.  The words of the templates are weighted by their inverse document
frequency over the whole corpus.  A text is searched only from its occurrences
of each template's highest-weighted words: such an occurrence fixes where the
template would begin, and the template's other words are compared at their
relative places.  A label is given if the aligned words carry enough of the
template's weight and its mandatory key phrase stands there word for word.

Exact phrases are templates that must align in full, so every place of theirs
is found.  NULL, empty and one-word texts simply have no matches; repeated rows
get the same result; columns other than the keys and the text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import words as w

# Phrases that settle a licence wherever they stand, and the label of each.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Usual sentences of licence notices: (label, sentence, the key phrase it must contain).
TEMPLATES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy", "hereby granted free of charge"),
    ("mit", "released under the mit license", "mit license"),
    ("apache-2", "licensed under the apache license version 2 0", "apache license version 2"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     "source and binary forms"),
    ("gpl-2", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    ("gpl-3", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    ("lgpl", "licensed under the gnu lesser general public license", "gnu lesser general public license"),
    ("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc0", "dedicated to the public domain under cc0", "public domain"),
]
LEAST_SHARE = 0.6
ANCHORS = 2


class _Template:
    def __init__(self, label: str, text: str, key: str, exact: bool):
        self.label, self.exact = label, exact
        self.words = w.hash_phrase(text)
        needle = w.hash_phrase(key)
        places = [k for k in range(len(self.words) - len(needle) + 1)
                  if (self.words[k:k + len(needle)] == needle).all()]
        if not places:
            raise ValueError(f"the sentence {text!r} lacks its key phrase {key!r}")
        self.key = np.arange(places[0], places[0] + len(needle))
        self.weight = np.ones(len(self.words)) / len(self.words)
        self.anchors = np.arange(min(ANCHORS, len(self.words)))

    def weigh(self, idf: Mapping[int, float]) -> None:
        weight = np.array([idf[int(x)] for x in self.words])
        self.weight = weight / weight.sum()
        # The key phrase is mandatory, so its rarest words are in every match.
        self.anchors = self.key[np.argsort(-weight[self.key], kind="stable")[:ANCHORS]]

    def find(self, found: w.Words, at: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, start and aligned weight of each match."""
        starts = None
        for anchor in self.anchors:
            own = at[int(self.words[anchor])] - anchor
            starts = own if starts is None else np.intersect1d(starts, own, assume_unique=True)
        row = np.searchsorted(found.bounds, starts + self.anchors[0], "right") - 1
        place = starts[:, None] + np.arange(len(self.words))
        inside = (place >= found.bounds[row][:, None]) & (place < found.bounds[row + 1][:, None])
        same = inside & (found.hashes[np.clip(place, 0, len(found.hashes) - 1)] == self.words)
        share = same @ self.weight
        good = same.all(axis=1) if self.exact else same[:, self.key].all(axis=1) & (share >= LEAST_SHARE)
        return row[good], starts[good] - found.bounds[row[good]], np.minimum(share[good], 1.0)


def _document_frequencies(docs: DataFrame, text: str, vocabulary: np.ndarray) -> tuple[np.ndarray, int]:
    """In how many texts each word stands, and the number of texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = np.zeros(len(vocabulary) + 1, np.int64)
            for _, texts in w.row_groups(batch.column(0)):
                found = w.words(texts)
                n[-1] += len(texts)
                place = np.flatnonzero(np.isin(found.hashes, vocabulary))
                row = np.searchsorted(found.bounds, place, "right") - 1
                word = np.searchsorted(vocabulary, found.hashes[place])
                n[:-1] += np.bincount(np.unique(row * len(vocabulary) + word) % len(vocabulary),
                                      minlength=len(vocabulary))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(n))), pa.array(n)], ["word", "n"])

    counted = docs.select(text).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n")).toArrow()
    total = np.zeros(len(vocabulary) + 1, np.int64)
    total[counted.column(0).to_numpy()] = counted.column(1).to_numpy()
    return total[:-1], int(total[-1])


def scan_licenses(docs: DataFrame, keys: list[str], text: str = "text", phrases: Mapping[str, str] = PHRASES,
                  templates: list[tuple[str, str, str]] = TEMPLATES) -> DataFrame:
    """Per document row: its ``keys``, n_words and ``matches`` of (label, start, share, exact), by start.

    ``exact`` matches are places of ``phrases``; the others are template
    sentences with the share of the sentence's weight that is there.
    """
    sought = [_Template(label, text_, text_, True) for text_, label in phrases.items()]
    sought += [_Template(*t, False) for t in templates]
    vocabulary = np.unique(np.concatenate([t.words for t in sought]))
    often, n = _document_frequencies(docs, text, vocabulary)
    idf = dict(zip(vocabulary.tolist(), np.log((n + 1.5) / (often + 0.5)), strict=True))
    for t in sought:
        t.weigh(idf)
    anchors = np.unique(np.concatenate([t.words[t.anchors] for t in sought]))

    def scan(column: pa.Array) -> pa.Array:
        parts = []
        for _, texts in w.row_groups(column):
            found = w.words(texts)
            place = np.flatnonzero(np.isin(found.hashes, anchors))
            at = {int(a): place[found.hashes[place] == a] for a in anchors}
            hits = [(k, *t.find(found, at)) for k, t in enumerate(sought)] if len(place) else []
            template = np.concatenate([np.full(len(h[1]), h[0]) for h in hits]) if hits else np.zeros(0, np.int64)
            row, start, share = (np.concatenate([h[k] for h in hits]) if hits else np.zeros(0) for k in (1, 2, 3))
            order = np.lexsort((template, start, row))
            template, row = template[order].astype(np.int64), row[order]
            matches = pa.StructArray.from_arrays(
                [pa.array([sought[k].label for k in template], pa.string()),
                 pa.array(start[order].astype(np.int64)), pa.array(share[order].astype(float)),
                 pa.array([sought[k].exact for k in template], pa.bool_())], ["label", "start", "share", "exact"])
            bounds = pa.array(np.searchsorted(row, np.arange(len(texts) + 1)), pa.int32())
            parts.append(pa.StructArray.from_arrays(
                [pa.array(found.counts().astype(np.int64)), pa.ListArray.from_arrays(bounds, matches)],
                ["n_words", "matches"]))
        return pa.concat_arrays(parts) if parts else pa.array([], result)

    result = pa.struct([("n_words", pa.int64()), ("matches", pa.list_(pa.struct(
        [("label", pa.string()), ("start", pa.int64()), ("share", pa.float64()), ("exact", pa.bool_())])))])
    scanned = F.arrow_udf(scan, "struct<n_words long, matches array<struct<label string, start long, "
                                "share double, exact boolean>>>")
    return docs.select(*keys, scanned(text).alias("_found")).select(*keys, "_found.*")


def license_report(docs: DataFrame) -> DataFrame:
    """Licence labels per document, with the number and range of the places of the settling phrases."""
    exact = F.filter("matches", lambda m: m.exact)
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda m: m.label))), ",")
    starts = F.transform(exact, lambda m: m.start)
    return scan_licenses(docs, ["doc_id"]).select(
        "doc_id", "n_words", F.size(exact).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(exact).alias("base_labels"), labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m.share)), F.lit(0.0)).alias("score"))
