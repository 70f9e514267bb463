"""Address rules, mixing, both classifiers and line removal against plain versions, on made-up rows."""

from __future__ import annotations

import math
import random
import re

import numpy as np
from pyspark.sql import functions as F

from starforge.llm import line_dedup, mixing, quality, toxicity, url_filter

from . import brute
from .test_operators import documents, prose


def test_every_address_gets_the_longest_rule(spark):
    rnd = random.Random(21)
    labels, paths = ["a", "b", "org", "com", ""], ["/", "/x", "/x/", "/x/y", "", "/é"]
    rules = {(".".join(rnd.choices(labels[:4], k=rnd.randrange(1, 4))), rnd.choice(paths)): rnd.choice(["allow", "block"]) for _ in range(25)}
    urls = [rnd.choice(["http://", "X://", "", "a://b://"]) + ".".join(rnd.choices([*labels, "A", "Org"], k=rnd.randrange(1, 5)))
            + rnd.choice([*paths, "/x/yz", "/X/"]) + rnd.choice(["", "?q=/x", "#a?b"]) for _ in range(500)]
    got = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"),
                                spark.createDataFrame([(h, p, v) for (h, p), v in rules.items()], "host string, path string, verdict string"))
    for row in got.collect():
        rest = urls[row.page_id].partition("://")[2]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host):])[0]
        host = host.lower()
        fits = [(len(h + p), len(h), v == "block", h + p, v) for (h, p), v in rules.items()
                if (host == h or host.endswith("." + h)) and path.startswith(p)]
        assert (row.host, row.path) == (host, path)
        assert (row.rule, row.verdict) == (max(fits)[3:] if fits else (None, "allow"))


def test_each_leaf_gives_whole_epochs_and_the_first_documents_of_the_next(spark):
    rnd = random.Random(22)
    docs = documents(spark, [prose(rnd, rnd.randrange(0, 30)) for _ in range(300)]).withColumn(
        "source", F.when(F.col("doc_id") % 3 == 0, "small").when(F.col("doc_id") % 7 > 0, "large"))
    weights = {("small",): 3.0, ("large",): 1.0}
    got = mixing.mix_sources(docs, {"source": F.col("source")}, weights, budget=4000, seed=5)
    chosen = sorted((r.doc_id, r.mix.epoch) for r in got.collect())
    rows = docs.select("doc_id", "text", "source", F.xxhash64(*docs.columns).alias("h"))
    rows = rows.select("*", *[F.xxhash64(F.lit(5), F.lit(e), "h").alias(f"p{e}") for e in range(1, 6)]).collect()
    leaves: dict = {}
    for r in rows:
        if r.text:
            leaves.setdefault((r.source,), []).append(r)
    size = {k: sum(len(r.text.split()) for r in own) for k, own in leaves.items()}
    want = []
    for leaf, share in mixing.allot({k: n * mixing.MOST_EPOCHS for k, n in size.items()}, weights, 4000).items():
        left, epoch = int(share + 1e-6), 1
        while left > 0 and epoch <= mixing.MOST_EPOCHS:
            for r in sorted(leaves[leaf], key=lambda r: r[f"p{epoch}"]):
                left -= len(r.text.split())
                if left < 0:
                    break
                want.append((r.doc_id, epoch))
            epoch += 1
    assert chosen == sorted(want)


def test_quality_scores_are_ratios_of_two_normal_densities(spark):
    rng = np.random.default_rng(23)
    d = quality.N_STATISTICS
    y = rng.integers(0, 2, 400)
    x = rng.normal(size=(400, d)) @ rng.normal(size=(d, d)) + y[:, None]
    table = spark.createDataFrame([(r.tolist(), int(c)) for r, c in zip(x, y, strict=True)], "statistics array<double>, label int")
    model = quality.fit(table.unionByName(table.limit(3).withColumn("label", F.lit(None).cast("int"))))
    spreads = [np.cov(x[y == c].T, bias=True) for c in (0, 1)]
    share = np.array([(y == 0).mean(), (y == 1).mean()])
    pooled = np.diag(np.diag(share[0] * spreads[0] + share[1] * spreads[1]) + 1e-6)
    density = []
    for c in (0, 1):
        s = (1 - quality.SHRINKAGE) * spreads[c] + quality.SHRINKAGE * pooled
        away = x - x[y == c].mean(0)
        density.append(-0.5 * (np.einsum("ij,jk,ik->i", away, np.linalg.inv(s), away) + np.linalg.slogdet(s)[1]))
    prior = ((y == 1).sum() + 0.5) / (len(y) + 1)
    want = 1 / (1 + np.exp(density[0] - density[1] + math.log((1 - prior) / prior)))
    assert np.allclose(model.score(x), want, atol=1e-9)
    got = [r[0] for r in table.select(model.probability("statistics")).collect()]
    assert np.allclose(sorted(got), sorted(want), atol=1e-9)


def _phrases(text: str) -> set:
    own = brute.letters(text)
    return {(0, x) for x in own} | {(gap, a, b) for gap in (1, 2) for a, b in zip(own, own[gap:], strict=False)}


def test_toxicity_weights_match_a_plain_learner(spark):
    rnd = random.Random(24)
    toxic = [k % 3 == 0 for k in range(240)]
    # Few different words, so that no two phrases share a hashed coordinate.
    texts = [prose(rnd, 12, 10) + (" vile slur" if bad else "") for bad in toxic]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(k, int(bad)) for k, bad in enumerate(toxic)], "doc_id long, toxic int")
    how = toxicity.Ftrl(l1=1.0, passes=3)
    z, n = {}, {}

    def weight(f):
        size = abs(z.get(f, 0.0)) - (how.l1 if f else 0)
        return -math.copysign(max(size, 0), z.get(f, 0.0)) / ((how.beta + math.sqrt(n.get(f, 0.0))) / how.alpha + (how.l2 if f else 0))

    def score(text):
        return 1 / (1 + math.exp(-sum(map(weight, [*_phrases(text), None]))))

    order = [r[0] for r in docs.orderBy(F.xxhash64("doc_id")).select("doc_id").collect()]
    for _ in range(how.passes):
        for k in order:
            slope = score(texts[k]) - toxic[k]
            steps = {f: weight(f) for f in [*_phrases(texts[k]), None]}
            for f, value in steps.items():
                before = n.get(f, 0.0)
                n[f] = before + slope * slope
                z[f] = z.get(f, 0.0) + slope - (math.sqrt(n[f]) - math.sqrt(before)) / how.alpha * value
    model = toxicity.fit(docs, labels, how=how)
    for row in docs.select("doc_id", model.probability("text").alias("score")).collect():
        assert abs(row.score - score(texts[row.doc_id])) < 1e-6


def test_lines_of_repeated_windows_go_except_at_their_first_place(spark):
    rnd = random.Random(25)
    parts = [[f"L{rnd.randrange(30)} x" for _ in range(rnd.randrange(3, 7))] for _ in range(12)]
    texts = ["\n".join(line for _ in range(rnd.randrange(1, 6)) for line in rnd.choice([*parts, ["", "own %d" % rnd.randrange(9)]]))
             for _ in range(80)]
    lines = [[own for own in map(brute.letters, text.split("\n")) if own] for text in texts]
    windows = [[tuple(map(tuple, own[k:k + 3])) for k in range(len(own) - 2)] for own in lines]
    first: dict = {}
    for doc, own in enumerate(windows):
        for window in own:
            first.setdefault(window, doc)
    removed = 0
    for row in line_dedup.documents_without_repeats(documents(spark, texts)).collect():
        own, stay, twice, earlier = windows[row.doc_id], set(), set(), set()
        for k, window in enumerate(own):
            place = {k, k + 1, k + 2}
            if first[window] < row.doc_id:
                earlier |= place
            elif own.index(window) < k:
                twice |= place
            elif own.count(window) > 1 or any(window in other for other in windows[row.doc_id + 1:]):
                stay |= place
        gone = earlier | (twice - stay)
        removed += len(gone)
        assert (row.n_lines, row.n_removed) == (len(lines[row.doc_id]), len(gone))
        assert brute.letters(row.text) == [x for k, line in enumerate(lines[row.doc_id]) if k not in gone for x in line]
    assert removed > 200
