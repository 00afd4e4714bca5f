"""The stages of the corpus pipeline, and the digests that the text jobs derive, against plain versions."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from dropwatch.llm import quality_rules, queries
from tests.llm.test_texts import WORD, sentences

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def corpus() -> list[tuple]:
    """Made-up documents: copies, near copies, a passage in two of them, junk, repeated lines, nulls and a repeated row."""
    base, passage = sentences(21, 160), sentences(22, 60)
    found = [base, base.replace(" ", "\n", 3), base + " one more", None, "", " \n ", "too short", "## || " * 90, sentences(23, 5000),
             f"{sentences(24, 80)} {passage} {sentences(25, 80)}", f"{sentences(26, 80)} {passage}", "the same line\n" * 60,
             *(sentences(30 + i, 60 + 9 * i) for i in range(8))]
    rows = [(i, t, "en", "made up", len(t) if t else None) for i, t in enumerate(found)]
    return [*rows, rows[12]]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landed"))
    spark.createDataFrame(corpus(), SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    return folder


def good(text: str | None) -> bool:
    words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
    windows, covered = Counter(zip(words, words[1:], words[2:])), set()
    for i in range(len(words) - 2):
        if windows[tuple(words[i : i + 3])] > 1:
            covered |= {i, i + 1, i + 2}
    if len(words) < 50 or 2 * len(covered) > len(words):
        return False
    measured = {
        "n_words": len(words), "n_lines": len(lines), "word_chars": sum(map(len, words)), "n_dup_lines": len(lines) - len(set(lines)),
        "n_symbols": sum(c in "#*$%&|<>" for c in text), "n_stop_words": sum(w in quality_rules.STOP_WORDS for w in words)}
    return all(r.low <= measured[r.measure] / measured[r.per] <= r.high for r in quality_rules.RULES)


def shingles(text: str) -> set[tuple]:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def without_copies(rows: list[tuple]) -> list[tuple]:
    first = {}
    for row in sorted(rows, key=lambda r: r[0]):
        first.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", row[1] or ""), row)
    return list(first.values())


def without_near_copies(rows: list[tuple]) -> list[tuple]:
    """Good for groups in which each row is like the first one, as here."""
    kept = []
    for row in sorted(rows, key=lambda r: r[0]):
        own = shingles(row[1])
        if not any(4 * len(own & other) >= 3 * len(own | other) for _, other in kept):
            kept.append((row, own))
    return [row for row, _ in kept]


def repeated_bytes(texts: list[bytes]) -> list[np.ndarray]:
    seen, found = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199)), []
    for t in texts:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - 199):
            if seen[t[i : i + 200]] > 1:
                gone[i : i + 200] = True
        found.append(gone)
    return found


def without_passages(rows: list[tuple]) -> list[tuple]:
    texts = [r[1].encode() for r in rows]
    clean = []
    for row, text, gone in zip(rows, texts, repeated_bytes(texts)):
        edge = np.flatnonzero(np.diff(np.r_[False, ~gone, False].astype("i1")))
        kept = "".join(text[a:b].decode("utf-8", "ignore") for a, b in zip(edge[::2], edge[1::2]))
        clean.append((row[0], kept, *row[2:4], len(kept)))
    return clean


def token_ids(vocabulary: Tokenizer, text: str | None) -> list[int]:
    return vocabulary.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def vocabulary():
    return Tokenizer.from_str(queries.vocabulary())


def test_stages_and_whole_run(spark, data_dir, vocabulary):
    rows = corpus()
    steps = [[r for r in rows if good(r[1])]]
    for plain in (without_copies, without_near_copies, without_passages):
        steps.append(plain(steps[-1]))
    assert [len(s) for s in steps] == sorted((len(s) for s in steps), reverse=True) and len(steps[2]) < len(steps[1]) < len(steps[0]) < len(rows)
    assert steps[3] != steps[2]
    given = rows
    for (name, apply), want in zip(corpus_pipeline.STAGES, steps):
        got = apply(spark, spark.createDataFrame(given, SCHEMA), data_dir)
        assert got.schema.simpleString() == spark.createDataFrame([], SCHEMA).schema.simpleString(), name
        assert sorted(map(tuple, got.collect())) == sorted(want), name
        given = want
    placed, full = Counter(), defaultdict(list)
    for r in corpus_pipeline.run(spark, data_dir).collect():
        placed[r.doc_id] += r.length
        full[r.sequence_id].append((r.offset, r.length))
    assert placed == {r[0]: len(token_ids(vocabulary, r[1])) + 1 for r in given}
    for places in full.values():
        assert sum(n for _, n in places) <= 2048
        assert [o for o, _ in sorted(places)] == np.cumsum([0, *(n for _, n in sorted(places))])[:-1].tolist()


def test_stages_on_an_empty_table(spark, data_dir):
    docs = spark.createDataFrame([], SCHEMA)
    for name, apply in corpus_pipeline.STAGES:
        assert apply(spark, docs, data_dir).count() == 0, name


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(content.encode() if isinstance(content, str) else content).hexdigest()


def test_digests_of_encoded_texts(spark, data_dir, vocabulary):
    want = []
    for doc_id, text, *_ in corpus():
        ids = token_ids(vocabulary, text)
        want.append((doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(vocabulary.decode(ids, skip_special_tokens=False))))
    assert sorted(tuple(r)[:4] for r in queries.encoded_texts(spark, data_dir).collect()) == sorted(want)


def test_digests_of_repeated_passages(spark, data_dir):
    texts, want = [(r[1] or "").encode() for r in corpus()], []
    for row, text, gone in zip(corpus(), texts, repeated_bytes(texts)):
        runs = int((np.diff(np.r_[False, gone].astype("i1")) == 1).sum())
        want.append((row[0], len(text), int(gone.sum()), runs, sha256(bytes(np.frombuffer(text, "u1")[~gone]))))
    assert sorted(tuple(r)[:5] for r in queries.repeated_passages(spark, data_dir).collect()) == sorted(want)


def test_verdicts_of_the_quality_rules(spark, data_dir):
    got = sorted((r.doc_id, r.kept) for r in queries.quality_verdicts(spark, data_dir).collect())
    assert got == sorted((r[0], good(r[1])) for r in corpus())
