"""Corpus operators against brute force on small made-up rows, with odd ones among them."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starforge.llm import (
    decontamination,
    domain_scores,
    licenses,
    line_dedup,
    mixing,
    near_duplicates,
    quality,
    toxicity,
    url_filter,
    vector_search,
)
from starforge.llm import words as w

from . import brute

SHAPE = "doc_id long, text string, lang string, source string, n_chars long"
ODD = [None, "", " \n\t", "é", "One", "one two three", "word " * 30000, "x" * 200000]


def documents(spark, texts, ids=None):
    ids = ids or range(len(texts))
    return spark.createDataFrame([(i, t, "en", "s", 9) for i, t in zip(ids, texts, strict=True)], SHAPE)


def prose(rnd, n, vocabulary=400):
    return " ".join(f"w{rnd.randrange(vocabulary)}" for _ in range(n))


@pytest.mark.parametrize("table,plain", [(w.LETTERS, brute.letters), (w.VISIBLE, brute.visible)])
def test_words_match_the_patterns(table, plain):
    texts = [*ODD, "A-b c'd É1 _x\x0by\u00a0z"]
    found = w.words(pa.array(texts), table)
    names: dict = {}
    for k, text in enumerate(texts):
        own = found.hashes[found.bounds[k]:found.bounds[k + 1]].tolist()
        assert len(own) == len(plain(text))
        for value, word in zip(own, plain(text), strict=True):
            assert names.setdefault(value, word) == word
    assert len(names) == len(set(names.values()))


def test_near_duplicate_groups(spark):
    rnd = random.Random(3)
    texts, ids = list(ODD), list(range(100, 100 + len(ODD)))
    for g in range(6):
        base = prose(rnd, 60 + 20 * g).split()
        for _ in range(12):
            copy = list(base)
            for _ in range(rnd.randrange(4)):
                copy[rnd.randrange(len(copy))] = f"edit{rnd.randrange(99)}"
            texts.append(" ".join(copy))
            ids.append(rnd.randrange(1000))
    texts += [texts[20], texts[21].upper(), texts[22]]
    ids += [ids[20], 2000, None]
    docs = documents(spark, texts, ids)
    got = [tuple(r)[:3] for r in near_duplicates.near_duplicate_groups(docs).collect()]
    assert sorted(got, key=str) == sorted(brute.groups(list(zip(ids, texts, strict=True))), key=str)
    kept = near_duplicates.keep_one_per_group(docs)
    rows = near_duplicates.near_duplicate_groups(docs).where("group is not null")
    without_words = 3
    assert kept.count() == rows.select("group").distinct().count() + without_words
    assert kept.columns == docs.columns
    assert near_duplicates.keep_one_per_group(docs.limit(0)).count() == 0


def test_copies_that_differ_too_much_stay_apart(spark):
    # Many made-up copies of one text, most of them 55 to 85 % alike, with a passage that other texts have too.
    rnd = random.Random(11)
    base, passage = prose(rnd, 150).split(), prose(rnd, 40)
    texts = [f"{prose(rnd, 80)} {passage}" for _ in range(20)]
    for _ in range(150):
        copy = list(base)
        for _ in range(rnd.randrange(1, 7)):
            copy[rnd.randrange(len(copy))] = f"edit{rnd.randrange(9)}"
        texts.append(" ".join(copy) + (f" {passage}" if rnd.random() < 0.3 else ""))
    got = [tuple(r)[:3] for r in near_duplicates.near_duplicate_groups(documents(spark, texts)).collect()]
    assert sorted(got) == sorted(brute.groups(list(enumerate(texts))))


def test_benchmark_passages(spark):
    rnd = random.Random(5)
    items = [(1, prose(rnd, 25)), (2, "short item"), (3, None), (4, ""), (5, "w1 w1 w1 w1 w1 w1 w1 w1 w1 w1 w1")]
    texts = [*ODD, items[0][1], "a " + items[0][1][:60] + " b", "Short, ITEM! short item", "w1 " * 15]
    texts += [prose(rnd, 50) + " " + " ".join(items[0][1].split()[k:k + 12]) + " end" for k in range(5)]
    got = decontamination.find_benchmark_passages(
        documents(spark, texts), spark.createDataFrame(items, "item_id long, text string"), ["doc_id"]).collect()
    windows: dict = {}
    for name, text in items:
        own = brute.letters(text)
        for k in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[k:k + 10]), set()).add(str(name))
    for row in got:
        own, hit, names = brute.letters(texts[row.doc_id]), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(own) - size + 1):
                if tuple(own[k:k + size]) in windows:
                    names |= windows[tuple(own[k:k + size])]
                    hit.update(range(k, k + size))
        assert (row.n_words, row.n_hit) == (len(own), len(hit))
        assert {p.item_id for p in row.phrases if p.exact} == names
    assert len(got) == len(texts)


def test_near_phrases_are_told_apart(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    docs = documents(spark, ["so " + item.replace("delta", "delta really"), item])
    rows = {r.doc_id: r for r in decontamination.find_benchmark_passages(
        docs, spark.createDataFrame([(7, item)], "item_id long, text string"), ["doc_id"]).collect()}
    assert rows[0].n_hit == 0 and [p.exact for p in rows[0].phrases] == [False]
    assert rows[1].n_hit == 10 and rows[1].phrases[0].exact


def test_license_places(spark):
    texts = [*ODD, "Under the MIT license, under the mit-license", "cc by nc cc by-nc",
             "Licensed under the GNU General Public License, version 3", "the mit license"]
    for row in licenses.license_report(documents(spark, texts)).collect():
        own = brute.letters(texts[row.doc_id])
        at = [(k, label) for phrase, label in licenses.PHRASES.items() for k in range(len(own))
              if own[k:k + len(phrase.split())] == phrase.split()]
        assert (row.n_words, row.n_base) == (len(own), len(at))
        assert (row.first_word, row.last_word) == ((min(at)[0], max(at)[0]) if at else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in at}))
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(",")) and 0 <= row.score <= 1
        if "GNU" in (texts[row.doc_id] or ""):
            assert row.labels == "gpl-3"


def test_repeated_lines(spark):
    part = "one two\nthree four\nfive six\n"
    # A line of its own without any line break inside.
    passage = " ".join(f"p{k}" for k in range(80))
    texts = {1: "aa\n" + part + "bb", 2: part + part + "tail", 3: "x\n" + part, 4: "q\n" * 6, 5: None, 6: "", 7: "few\nlines",
             8: "start here\n" + passage + "\nthe end", 9: "another start\n" + passage + "\nother end", 10: "clean\ntext\nof\nits own"}
    docs = documents(spark, list(texts.values()), list(texts)).withColumn("lines", F.lit("old"))
    got = {r.doc_id: r for r in line_dedup.documents_without_repeats(docs).collect()}
    assert got[1].text == texts[1] and got[2].text == "tail" and got[3].text == "x\n" and got[4].text == "q\nq\nq\n"
    assert all(got[k].text == texts[k] for k in (5, 6, 7, 8, 10))
    assert got[9].text == "another start\nother end"
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_url_rules(spark):
    urls = {1: None, 2: "", 3: "none", 4: "HTTP://ORG/", 5: "x://org", 6: "x://a.org?q=/", 7: "x://EXAMPLE.org/en/1\n?b",
            8: "x://www.example.org/es/#", 9: "x://y.com/de/://z", 10: "x://notexample.org/es/", 11: "x:///p"}
    pages = spark.createDataFrame([(k, u, "clash") for k, u in [*urls.items(), (4, urls[4])]], "page_id long, url string, host string")
    rows = url_filter.page_verdicts(pages).collect()
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows}
    assert len(rows) == 12
    assert got[1] == got[2] == got[3] == ("", "", None, "allow")
    assert got[4] == ("org", "/", "org/", "allow") and got[5] == ("org", "", None, "allow") and got[6][2] is None
    assert got[7] == ("example.org", "/en/1\n", "example.org/en/1", "block") and got[8][2:] == ("example.org/es/", "block")
    assert got[9] == ("y.com", "/de/://z", "com/de/", "block") and got[10][2:] == ("org/", "allow") and got[11][0] == ""
    no_rules = spark.createDataFrame([], "host string, path string, verdict string")
    assert url_filter.judge_urls(pages, no_rules).where("verdict = 'allow'").count() == 12


def test_nearest_vectors(spark):
    rng = np.random.default_rng(1)
    rows = [(k, rng.normal(size=6).round(2).tolist()) for k in range(300)]
    rows += [(50, rows[3][1]), (7, rows[7][1]), (1000, None), (1001, [None] * 6), (1002, [float("nan")] * 6), (1003, [float("inf")] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = sorted(tuple(r) for r in vector_search.nearest_vectors(table, F.col("vec_id") % 50 == 0, pivots=8).collect())
    x = np.floor(np.array([r[1] for r in rows[:302]], np.float32).astype(float) * 256)
    ids, want = np.array([r[0] for r in rows[:302]]), []
    for q in np.flatnonzero(ids % 50 == 0):
        order = [k for k in np.lexsort((ids, -(x @ x[q]))) if k != q][:5]
        want += [(int(ids[q]), n + 1, int(ids[k]), int(x[k] @ x[q])) for n, k in enumerate(order)]
    assert got == sorted(want)
    assert vector_search.nearest_embeddings(table.limit(0)).count() == 0


def test_budgets_go_to_siblings_first():
    supply = {("a", "x"): 10, ("a", "y"): 100, ("b", "x"): 100}
    assert mixing.allot(supply, {}, 100) == {("a", "x"): 10, ("a", "y"): 40, ("b", "x"): 50}
    given = mixing.allot(supply | {("a", "y"): 20}, {}, 100)
    assert given == {("a", "x"): 10, ("a", "y"): 20, ("b", "x"): 70}
    assert mixing.allot(supply, {("b",): 3.0}, 40) == {("a", "x"): 5, ("a", "y"): 5, ("b", "x"): 30}


def test_mix_takes_whole_epochs_and_a_prefix(spark):
    rnd = random.Random(9)
    docs = documents(spark, [*ODD[:3], *[prose(rnd, rnd.randrange(1, 40)) for _ in range(200)]]).withColumn("mix", F.lit(1))
    total = docs.agg(F.sum(mixing.token_count("text"))).first()[0]
    for budget in (total // 3, total * 5 // 2, total * 9):
        out = mixing.mix_sources(docs, {"lang": F.col("lang")}, {}, budget=budget).cache()
        taken = out.agg(F.sum("mix.n_tokens")).first()[0]
        wanted = min(budget, total * mixing.MOST_EPOCHS)
        assert wanted - 40 < taken <= wanted
        whole = out.groupBy("mix.epoch").agg(F.sum("mix.n_tokens").alias("n"))
        assert whole.where(f"n = {total}").count() == min(mixing.MOST_EPOCHS, budget // total)
    assert mixing.mix_documents(docs.limit(0)).count() == 0


def test_classifiers_on_held_out_rows(spark):
    rnd = random.Random(11)
    texts, labels = [], []
    for k in range(600):
        junk, toxic = rnd.random() < 0.3, rnd.random() < 0.3
        text = prose(rnd, rnd.randrange(20, 80))
        if toxic:
            text += " vile slur"
        texts.append(" ".join(x.upper() + "!!" for x in text.split()) if junk else text)
        labels.append((k, int(not junk), int(toxic)))
    ids = [*range(600), *range(900, 900 + len(ODD))]
    docs = documents(spark, texts + ODD, ids)
    marks = spark.createDataFrame([*labels, (1, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    for scores, column, folds, fold in ((quality.quality_scores, 1, 5, 0), (toxicity.toxicity_scores, 2, 3, 1)):
        rows = scores(docs, marks).collect()
        assert len(rows) == len(ids) and all(0 <= r.score <= 1 for r in rows)
        held = [r for r in rows if r.doc_id < 600 and zlib.crc32(str(r.doc_id).encode()) % folds == fold]
        assert all(r.held_out for r in held) and len(held) > 60
        assert sum(r.predicted == labels[r.doc_id][column] for r in held) > 0.95 * len(held)
        assert scores(docs, marks.limit(0)).where("score = 0.5").count() == len(ids)


def test_domain_scores_prefer_the_target(spark):
    rnd = random.Random(13)
    target = spark.createDataFrame([(prose(rnd, 50, 20),) for _ in range(40)] + [(None,)], "text string")
    texts = [*ODD[:3], *[prose(rnd, 50, 20) for _ in range(10)], *[prose(rnd, 50, 400) for _ in range(90)]]
    rows = {r.doc_id: r for r in domain_scores.domain_scores(documents(spark, texts), target, ["doc_id"]).collect()}
    assert [rows[k].score for k in range(3)] == [0, 0, 0]
    assert min(rows[k].score for k in range(3, 13)) > max(rows[k].score for k in range(13, 103))


@pytest.mark.parametrize("sent_values", [0, 300, 1 << 20])
def test_domain_scores_know_every_word(spark, sent_values):
    rnd = random.Random(17)
    target = [prose(rnd, 30, 3000) for _ in range(60)] + ["w1 rare0 w2"]
    texts = [*ODD, *[prose(rnd, 30, 3000) for _ in range(100)], "w1 rare0 w2", "w1 rare1 w2", "w1 rare0 w2"]
    rows = {r.doc_id: r for r in domain_scores.domain_scores(
        documents(spark, texts), spark.createDataFrame([(t,) for t in target], "text string"), ["doc_id"],
        sent_values=sent_values).collect()}
    want = brute.domain_losses(texts, target, domain_scores.SMOOTHING)
    assert len(rows) == len(texts)
    for k, losses in enumerate(want):
        assert rows[k].n_words == len(brute.letters(texts[k]))
        assert (rows[k].target_loss, rows[k].background_loss) == pytest.approx(losses, abs=1e-4)
    assert rows[len(texts) - 3].score > rows[len(texts) - 2].score


def test_passages_inside_long_lines_are_found(spark):
    rnd = random.Random(19)
    texts = {}
    for k in range(150):
        passage = " ".join(f"p{k}x{n}" for n in range(50))
        for copy in (k, 1000 + k):
            texts[copy] = " ".join([*(f"a{copy}x{n}" for n in range(rnd.randrange(1, 30))), passage,
                                    *(f"b{copy}x{n}" for n in range(rnd.randrange(1, 30)))])
    rows = line_dedup.documents_without_repeats(documents(spark, list(texts.values()), list(texts))).collect()
    assert all(r.n_removed == 0 if r.doc_id < 1000 else r.n_removed >= 3 for r in rows)


def test_the_next_line_stays_apart_when_the_end_of_a_long_line_goes(spark):
    passage, start = (" ".join(f"{c}{k}" for k in range(60)) for c in "ps")
    texts = [passage, f"{start} {passage}\nnext line\n\nlast"]
    got = {r.doc_id: r for r in line_dedup.documents_without_repeats(documents(spark, texts)).collect()}
    assert got[1].n_removed >= 3 and got[1].text.startswith(start)
    assert got[1].text.split("\n")[1:] == ["next line", "", "last"]


def test_columns_of_any_name_pass_through(spark):
    rnd = random.Random(2)
    texts = [prose(rnd, 60) for _ in range(4)]
    docs = documents(spark, [*texts, texts[0], None]).selectExpr(
        "*", *(f"'{k}' as {name}" for k, name in enumerate(["lines", "row", "cut", "_bad", "_id", "_mark", "_second", "_row", "key"])))
    items = spark.createDataFrame([(1, texts[1])], "item_id long, text string")
    for kept, ids in ((line_dedup.drop_repeated_lines(docs), {0, 1, 2, 3, 5}), (near_duplicates.keep_one_per_group(docs), {0, 1, 2, 3, 5}),
                      (decontamination.drop_contaminated(docs, items), {0, 2, 3, 4, 5})):
        assert kept.columns == docs.columns
        assert sorted(map(tuple, kept.collect())) == [tuple(r) for r in docs.orderBy("doc_id").collect() if r.doc_id in ids]


def test_copied_surroundings_do_not_keep_a_repeated_passage(spark):
    passage = "one two\nthree four\nfive six\n"
    texts = [passage, f"a\nb\n{passage}c\nd\n", f"a\nb\n{passage}c\nd\n"]
    got = {r.doc_id: r.text for r in line_dedup.documents_without_repeats(documents(spark, texts)).collect()}
    assert got == {0: passage, 1: "a\nb\nc\nd\n", 2: ""}


def test_large_benchmarks_are_searched_in_blocks(spark):
    rnd = random.Random(23)
    texts = [prose(rnd, 300) for _ in range(30)]
    items = [(k, " ".join(texts[k % 20].split()[3 * k:3 * k + 30])) for k in range(60)] + [(60, None), (61, "w1 w2"), (3, "w5")]
    docs, table = documents(spark, [*ODD, *texts]), spark.createDataFrame(items, "item_id long, text string")
    once, parts = ({r.doc_id: (r.n_words, r.n_hit, sorted(r.phrases)) for r in decontamination.find_benchmark_passages(
        docs, table, ["doc_id"], most_item_words=most).collect()} for most in (1000000, 50))
    assert len(once) == len(ODD) + 30 and sum(n for _, n, _ in once.values()) > 1000
    assert parts == once
