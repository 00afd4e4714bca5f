"""Periodic runs, hard negatives and main texts against plain versions, on small made-up rows that include odd ones."""

import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropwatch.llm import hard_negatives, main_text, periodic_runs, queries


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Runs by comparing all pairs of words."""
    found, n = [], len(words)
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            start = i
            while i + q < n and words[i] == words[i + q]:
                i += 1
            length = i - start + q
            smaller = any(all(words[k] == words[k + d] for k in range(start, start + length - d)) for d in range(1, q) if q % d == 0)
            if length >= max(6, 4 * q) and not smaller:
                found.append((start, length, q))
            i += 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def loops(rng: random.Random) -> list[int]:
    words = []
    for _ in range(rng.randint(0, 5)):
        unit = [rng.randint(0, rng.choice([1, 2, 5])) for _ in range(rng.randint(1, 9))]
        words += [unit[i % len(unit)] for i in range(rng.randint(0, len(unit) * 9))]
    return words


def test_runs_of_random_loops():
    rng = random.Random(3)
    for _ in range(800):
        words = loops(rng)
        assert periodic_runs.runs(np.array(words, "i8")) == plain_runs(words)


def test_texts_are_read_in_pieces(monkeypatch):
    monkeypatch.setattr(periodic_runs, "PIECE", 16)
    text = "a b\nc a  a bb \t" * 9 + "long" * 9
    known: dict[str, int] = {}
    assert periodic_runs.numbered(text.encode()).tolist() == [known.setdefault(w, len(known)) for w in text.split()]
    assert periodic_runs.collapsed(text.encode(), [(2, 3, 1)], len(text.split())).decode().split() == text.split()[:3] + text.split()[5:]


def test_runs_of_texts(spark):
    rng = random.Random(4)
    texts = [None, "", " \n", "a", "a a a a a", "a a a a a a", "x y\x1cz " * 9, "la\tla\n" * 40 + "end"]
    texts += [" ".join("wxyzuv"[w] for w in loops(rng)) for _ in range(60)]
    rows = [(i, t, "runs", "w") for i, t in enumerate(texts)] + [(None, "b " * 7, None, None), (5, texts[5], None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, `a.b` string")
    got = periodic_runs.find_runs(docs).collect()
    assert len(got) == len(rows)
    by_text = {(r.id, r.collapsed): r for r in got}
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        want, kept = plain_runs(words), [True] * len(words)
        for start, length, period in want:
            kept[start + period : start + length] = [False] * (length - period)
        r = by_text[doc_id, " ".join(w for w, k in zip(words, kept) if k)]
        assert r.n_words == len(words) and [tuple(x) for x in r.runs] == want
    described = {r.id: r for r in periodic_runs.describe_runs(periodic_runs.find_runs(docs)).collect()}
    assert (described[7].n_runs, described[7].start, described[7].length, described[7].period, described[7].exponent_milli) == (1, 0, 80, 1, 80000)
    assert described[0].n_runs == 0 and described[0].start is None
    assert periodic_runs.find_runs(docs.limit(0)).count() == 0


@pytest.mark.parametrize("shape", [(1, 1, 1), (5, 64, 7), (100, 64, 300), (130, 70, 99), (0, 64, 5), (40, 0, 3)])
def test_product_is_exact(shape):
    rng = np.random.default_rng(1)
    for top in (99, 1 << 40):
        a, b = rng.integers(-top, top, shape[:2]), rng.integers(-top, top, shape[1:])
        assert (hard_negatives.product(a, b) == a @ b).all()


def plain_negatives(rows: list[tuple]) -> list[tuple]:
    usable = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label, *_ in rows
              if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for anchor, label, v in usable:
        if anchor % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, other, w in usable)
        for score, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][:5]:
            fit = [s for s in scored if s[2] != label and 30 * -score <= 100 * -s[0] <= 90 * -score][:10]
            found += [(anchor, positive, k + 1, i, -score, -s) for k, (s, i, _) in enumerate(fit)]
    return sorted(found)


def test_hard_negatives(spark, monkeypatch):
    rng = random.Random(5)
    rows = [(i, [rng.uniform(-0.2, 1) for _ in range(12)], rng.randint(0, 3), "x") for i in range(150)]
    same = [0.5] * 12
    rows += [(i, same, i % 2, "x") for i in range(150, 240)]  # many ties
    rows += [(300, None, 1, "x"), (310, same, None, "x"), (320, [None] * 12, 1, "x"), (330, [math.nan] * 12, 1, "x"),
             (340, [math.inf] * 12, 1, "x"), (350, [], 1, "x"), (360, [0.7] * 3, 9, "x"), (None, same, 1, "x")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, id string").repartition(5)
    want = plain_negatives(rows)
    assert sorted(map(tuple, hard_negatives.mine(vectors, F.col("vec_id") % 10 == 0).collect())) == want
    monkeypatch.setattr(hard_negatives, "ROUND", 9)
    assert sorted(map(tuple, hard_negatives.mine(vectors, F.col("vec_id") % 10 == 0).collect())) == want
    assert hard_negatives.mine(vectors.limit(0), F.col("vec_id") % 10 == 0).count() == 0


# Pages made up for the test, with the main text that a reader would name.
ARTICLE = "It rained on the first day of the fair, and still the square was full long before noon when the band began to play."
PAGES = [
    (f"<!DOCTYPE html><title>T</title><nav><a href='/'>Home</a></nav><article><h1>Fair &amp; rain</h1><p>{ARTICLE}<p>Yes.\n <b>No</b>!"
     f"<script>if (a<b) '</p>'</script></article><footer>&copy; us</footer>", f"Fair & rain\n{ARTICLE}\nYes. No!"),
    (f"<div class='cookie-banner'>{ARTICLE}</div><main><p title='a > b'>{ARTICLE}</p><aside>{ARTICLE}</aside></main>", ARTICLE),
    (f"<div id=content><p>{ARTICLE}</p><form><label>Mail</label><input></form></div><div class=comments><article><p>{ARTICLE}</p></article></div>", ARTICLE),
    (f"<p><a href=1>One</a></p><p><a href=2>Two</a></p><p>{ARTICLE}</p><p>{ARTICLE}</p><p><a href=3>Three</a></p>", f"{ARTICLE}\n{ARTICLE}"),
    (f"<article><p>{ARTICLE} 1 < 2 <!-- no --> end</p><p class='ad'>Buy now</p><p>Cut o<b", f"{ARTICLE} 1 < 2 end\nCut o<b"),
    ("<article></article>", ""), ("", ""), (None, ""), ("<script>never closed <p>text", ""),
    ("<article><p>" + "word " * 300_000 + "</p></article>", ("word " * 300_000).strip()),
]


def test_main_text(spark):
    rows = [(i, "u", html, "t") for i, (html, _) in enumerate(PAGES)] + [(None, None, PAGES[0][0], None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {r.id: r.text for r in main_text.extract(pages).collect()}
    assert got == {**{i: text for i, (_, text) in enumerate(PAGES)}, None: PAGES[0][1]}
    assert main_text.extract(pages.limit(0)).count() == 0


def test_the_tree_learns_its_table_and_judges_pages_it_has_not_seen():
    x, y = main_text.labelled()
    assert (main_text.Tree(x, y).judge(x) == y).mean() > 0.95
    page = np.arange(len(y)) % 4 == 0
    assert (main_text.Tree(x[~page], y[~page]).judge(x[page]) == y[page]).mean() > 0.85


def test_main_texts_of_all_pages(spark, small_dir):
    for r in queries.main_texts(spark, small_dir).collect():
        assert r.n_chars == len(r.text) and "track(" not in r.text and not r.text.startswith("\n")
