"""The text operators against plain versions of themselves, on small rows that include odd ones."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from dropwatch.llm import (
    chunked_bpe, exact_dedup, hashing, license_scan, masked_lm, ngram_join, packing, passages, quality_rules, token_shards, tokens, warc,
)
from dropwatch.llm.tokens import TextEncoder, read_tokenizer

# Columns named like the operators' own, to show that they don't clash.
SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("id", T.StringType()),
    T.StructField("kept", T.StringType()), T.StructField("row", T.StringType()), T.StructField("spans", T.StringType()),
])
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sentences(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(["the", "of", "and", "tree", "Häuser", "river,", "stone", "été", "light", "a", "paper."]) + rng.choice(["", "", "s", "x"]) for _ in range(n))


def corpus() -> list[tuple]:
    """Made-up texts: copies, near copies, a shared passage, a long text, repeated characters, nulls and empty ones."""
    base, passage = sentences(1, 150), sentences(2, 70)
    found = [base, base, base.replace(" ", "\n\t"), base.upper(), base + " and one more word here", "start " + base, None, "", " \n\t",
             "one two", "One  Two", "a", "x" * 900, "ab" * 700, sentences(3, 9000), "kept " + passage + " tail", passage + " other end",
             "don't <|endoftext|> é \x1c ΣΑΣ 12½ 日本語\r\nx y", "### $$$ " * 60]
    found += [sentences(10 + i, 20 + 7 * i) for i in range(12)]
    rows = [(i, text, "i", "k", "r", None) for i, text in enumerate(found)]
    return [*rows, rows[0], (None, base, None, None, None, None), (None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def vocabulary():
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def expected_ids(vocabulary: str) -> list[tuple[int | None, list[int], str]]:
    tokenizer = Tokenizer.from_str(vocabulary)
    ids = [tokenizer.encode(row[1] or "", add_special_tokens=False).ids for row in corpus()]
    return [(row[0], x, tokenizer.decode(x, skip_special_tokens=False)) for row, x in zip(corpus(), ids)]


def key(row: tuple) -> str:
    return repr(row)


def test_exact_copies(docs):
    same = defaultdict(list)
    for doc_id, text, *_ in corpus():
        same[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    want = []
    for text, ids in same.items():
        first = min((i for i in ids if i is not None), default=None)
        want += [(i, first, len(ids), i == first, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    for bits in (1 << 20, 64):  # a full filter changes the path of the rows, not the result
        assert sorted(map(tuple, exact_dedup.find_copies(docs, filter_bits=bits).collect()), key=key) == sorted(want, key=key)
    kept = exact_dedup.drop_copies(docs, filter_bits=1 << 20)
    assert kept.schema == docs.schema
    assert sorted(r.doc_id for r in kept.collect()) == sorted(min(i for i in ids if i is not None) for ids in same.values())


def test_quality_rules(docs):
    judged = {r.id: r for r in quality_rules.judge(docs).collect() if r.id is not None}
    for doc_id, text, *_ in corpus():
        if doc_id is None:
            continue
        words, lines, covered = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)], set()
        windows = Counter(zip(words, words[1:], words[2:]))
        for i in range(len(words) - 2):
            if windows[tuple(words[i : i + 3])] > 1:
                covered |= {i, i + 1, i + 2}
        r = judged[doc_id]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert r.n_symbols == sum(c in quality_rules.SYMBOLS for c in text or "")
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
    good = quality_rules.keep_good(docs)
    assert good.schema == docs.schema
    assert {r.doc_id for r in good.collect()} - {None} == {i for i, r in judged.items() if r.kept}


def test_encoder_agrees_with_the_library(vocabulary):
    encoder, tokenizer = TextEncoder(vocabulary), Tokenizer.from_str(vocabulary)
    for _, text, *_ in corpus():
        assert encoder.ids(text).tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


def test_chunked_encoding(docs, vocabulary):
    got = [(r.id, r.ids, r.decoded) for r in chunked_bpe.encode(docs, vocabulary).collect()]
    assert sorted(got, key=key) == sorted(expected_ids(vocabulary), key=key)


def test_chunks_do_not_depend_on_neighbours():
    texts = [(t or "").encode() for _, t, *_ in corpus()]
    row, start, end, hashes, _ = chunked_bpe.chunks(np.frombuffer(b"".join(texts), "u1"), np.cumsum([len(t) for t in texts]))
    for i, text in enumerate(texts):
        _, alone, _, own, _ = chunked_bpe.chunks(np.frombuffer(text, "u1"), np.array([len(text)]))
        assert hashes[row == i].tolist() == own.tolist()


def test_repeated_passages(docs):
    texts = [(row[0], (row[1] or "").encode()) for row in corpus()]
    seen = Counter(t[i : i + 200] for _, t in texts for i in range(len(t) - 199))
    want = []
    for doc_id, text in texts:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 199):
            if seen[text[i : i + 200]] > 1:
                gone[i : i + 200] = True
        want.append((doc_id, len(text), bytes(np.frombuffer(text, "u1")[~gone])))
    got = [(r.id, r.n_bytes, bytes(r.kept)) for r in passages.without_repeats(docs).collect()]
    assert sorted(got, key=key) == sorted(want, key=key)
    clean = passages.remove_repeated(docs)
    assert clean.columns == docs.columns and clean.count() == docs.count()
    assert clean.where("text is null").count() == 2


def test_near_copies(docs):
    sets = []
    for doc_id, text, *_ in corpus():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append((doc_id, {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()))
    root = list(range(len(sets)))
    for _ in sets:
        for i, (_, a) in enumerate(sets):
            for j, (_, b) in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    want = []
    for i, (doc_id, found) in enumerate(sets):
        ids = [d for k, (d, _) in enumerate(sets) if root[k] == root[i] and d is not None]
        want.append((doc_id, len(found), min(ids) if found else doc_id))
    assert sorted(map(tuple, ngram_join.near_copies(docs).collect()), key=key) == sorted(want, key=key)


def test_shingles_of_texts_in_different_blocks_are_counted(spark):
    """Made-up texts, each so long that it is a block by itself, share a passage of 50 words."""
    passage = " ".join(f"shared{k}" for k in range(50))
    rows = [(i, " ".join(f"{i}-{k}" for k in range(150_000)) + " " + passage) for i in range(4)]
    docs = spark.createDataFrame([*rows, rows[0]], "id long, text string").coalesce(1)  # a copy counts once
    counts = ngram_join.sets_and_counts(docs).where("not doc").collect()
    assert [r.n for r in counts] == [4] * 46


def test_long_texts_are_hashed_in_pieces(monkeypatch):
    """Pieces far shorter than the text, and a word longer than a piece, change no hash and no row."""
    text = (sentences(5, 3000) + " " + "y" * 5000 + " " + sentences(5, 300)).encode()
    data, ends = np.frombuffer(text + b"short", "u1"), np.array([len(text), len(text) + 5])
    start, end = hashing.words(data, ends)
    for kind in (0, 1):
        whole = hashing.Hashes(data, kind).of(start, end)
        assert all((hashing.hashed(data, start, end, kind, piece) == whole).all() for piece in (64, 1000, 1 << 20))
    for piece in (300, 4096):
        assert all((a == b).all() for a, b in zip(passages.digits(data, ends, piece), passages.digits(data, ends)))
    whole = chunked_bpe.chunks(data, ends)
    monkeypatch.setattr(chunked_bpe, "BLOCK", 700)
    assert all((a == b).all() for a, b in zip(chunked_bpe.chunks(data, ends), whole))


def test_first_digits_are_smallest_and_blocks_share_powers(monkeypatch):
    hashing._block_powers.cache_clear()
    made, powers = [], hashing._powers
    monkeypatch.setattr(hashing, "_powers", lambda *a: made.append(a) or powers(*a))
    rng = np.random.default_rng(3)
    for _ in range(3):
        data, ends = rng.integers(97, 100, 1500, dtype="u1"), np.array([0, 700, 700, 1500])
        gram = hashing.Hashes(data, 0).of(np.arange(1451), np.arange(1451) + 50)
        found = {}
        for text, first, last, place, key in zip(*passages.digits(data, ends)):
            found |= {i: (text, place, key) for i in range(first, last + 1)}
        want = {i: i + int(np.argmin(gram[i : i + 151])) for i in [*range(501), *range(700, 1301)]}
        assert found == {i: (1 if i < 700 else 3, at, gram[at]) for i, at in want.items()}
    assert len(made) == 1


def test_word_cache_is_bounded_in_bytes(vocabulary, monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 20_000)
    encoder, tokenizer = TextEncoder(vocabulary), Tokenizer.from_str(vocabulary)
    text = " ".join(f"日本語{i}" * (1 + i % 40) for i in range(300)) + " " + sentences(1, 200)
    assert encoder.ids(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert encoder.words.held <= 20_000 and encoder.words.pieces.held <= 20_000 and len(encoder.words) < 200


def test_columns_with_odd_names_are_carried(spark):
    docs = spark.createDataFrame([(1, sentences(1, 90), "x"), (2, sentences(1, 90), None)], "doc_id long, text string, `a.b``c` string")
    for made in (exact_dedup.drop_copies(docs, filter_bits=64), quality_rules.keep_good(docs), passages.remove_repeated(docs), ngram_join.drop_near_copies(docs)):
        assert made.columns == docs.columns and made.where("doc_id = 1").first()[2] == "x"


def test_packing(docs, vocabulary):
    size = 256
    got = packing.pack(docs, vocabulary, end_id=0, size=size).collect()
    want = Counter()
    for doc_id, ids, _ in expected_ids(vocabulary):
        ids = [*ids, 0]
        for n, at in enumerate(range(0, len(ids), size)):
            part = ids[at : at + size]
            want[doc_id, n, at, len(part), zlib.crc32(np.array(part, "<u4").tobytes())] += 1
    assert Counter(tuple(r)[:5] for r in got) == want
    full = defaultdict(list)
    for r in got:
        full[r.sequence_id].append((r.offset, r.length))
    for places in full.values():
        assert [o for o, _ in sorted(places)] == np.cumsum([0, *(n for _, n in sorted(places))])[:-1].tolist()
        assert sum(n for _, n in places) <= size
    assert len(full) <= 1.1 * sum(r.length for r in got) / size + 1


def test_packing_plan_uses_every_piece():
    counts = np.zeros(513, "i8")
    counts[1:] = np.random.default_rng(3).poisson(40, 512)
    made = packing.plan(counts)
    used = Counter()
    for lengths, times in made:
        assert sum(lengths) <= 512
        used.update({n: k * times for n, k in Counter(lengths).items()})
    assert [used[n] for n in range(513)] == counts.tolist()
    assert sum(t for _, t in made) <= 1.02 * (counts * np.arange(513)).sum() / 512 + 1


def test_token_files(docs, vocabulary):
    folder = token_shards.new_shard_folder(docs)
    shards = token_shards.write_shards(docs, folder, vocabulary, end_id=2)
    got = sorted(token_shards.read_shards(shards, folder).collect(), key=lambda r: r.start)
    want = {(i, len(x) + 1, zlib.crc32(np.array([*x, 2], "<u4").tobytes())) for i, x, _ in expected_ids(vocabulary)}
    assert {(r.id, r.n_tokens, r.ids_crc32) for r in got} == want and len(got) == len(corpus())
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()
    assert [r.id for r in got if r.id is not None] == sorted(r.id for r in got if r.id is not None)
    first = shards.orderBy("part").first()
    for nth in range(first.docs):
        ids = token_shards.read_document(first.file, nth, folder)
        assert (len(ids), zlib.crc32(ids.tobytes())) == (got[nth].n_tokens, got[nth].ids_crc32)


def test_web_archives(spark):
    big = "<p>é" + "x" * 1200
    rows = [(1, "http://a/1?q=%20é", big), (2, None, big), (5, "http://a/5 b", big), (3, "u", "small"), (4, "u", "small"), (6, "u", None), (7, "u", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    runs = []
    for _ in range(2):
        folder = warc.new_archive_folder(pages)
        manifest = warc.write_archives(pages, folder, max_bytes=600)
        runs.append(sorted((os.path.basename(r.file), r.records, r.bytes) for r in manifest.collect()))
        got = {r.id: tuple(r)[1:] for r in warc.read_archives(manifest, folder).collect()}
    assert runs[0] == runs[1] and len(runs[0]) > 1
    for page_id, url, html in rows:
        payload = (html or "").encode()
        other = page_id in (1, 2)
        address = url and url.replace(" ", "%20")
        assert got[page_id] == (len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if other else "response", 5 if other else None, address)


def test_web_archives_are_the_same_in_every_run(spark, monkeypatch):
    """Enough pages for a sampling sort to cut them elsewhere; half of the ids lie close together."""
    monkeypatch.setattr(warc, "RANGE_BYTES", 2 << 20)
    pages = spark.range(40_000).select(
        F.when(F.col("id") % 2 == 0, F.col("id")).otherwise(F.col("id") * 10**12).alias("page_id"), F.lit("u").alias("url"),
        F.repeat(F.sha2(F.col("id").cast("string"), 256), 3).alias("html"))
    runs = []
    for parts in (3, 7):
        folder = warc.new_archive_folder(pages)
        made = warc.write_archives(pages.repartition(parts), folder, max_bytes=1 << 20).collect()
        runs.append({os.path.basename(r.file): hashlib.sha256(open(r.file, "rb").read()).hexdigest() for r in made})
    assert runs[0] == runs[1] and sum(r.records for r in made) == 40_000
    ranges = Counter()
    for r in made:
        ranges[os.path.basename(r.file)[:11]] += r.records
    assert len(ranges) >= 12 and max(ranges.values()) < 4_000


def test_licenses(spark):
    rows = [
        (1, "https://h/a/LICENSE", "<p>Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files</p>"),
        (2, "https://h/a/b/c.html?x=1", "<p>nothing here</p>"), (3, "https://h/a/b/d", "<h1>Licensed under the Apache License, Version 2.0.</h1><p>more</p>"),
        (4, "https://h/z", "plain"), (5, None, None), (6, "https://h/ab/x", "the license of the tree"),
    ]
    got = {r.id: (r.license, r.origin) for r in license_scan.scan(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: ("MIT", "own"), 2: ("MIT", "inherited"), 3: ("Apache-2.0", "own"), 4: (None, "none"), 5: (None, "none"), 6: (None, "none")}


def test_licenses_over_tags_and_line_ends(spark):
    """Made-up files with the usual wording of licences."""
    header = """/*
 * This program is free software{0} you can redistribute it and/or modify
 * it under the terms of the GNU {1}General Public License as published by
 * the Free Software Foundation{2} either version {3} of the License, or
 * (at your option) any later version.
 */
int main() {{ return 0; }}"""
    conditions = """Copyright (c) 2020, Somebody

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED."""
    third = """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
    cases = [
        ("a/x", '<p>Licensed under the <a href="/mit">MIT License</a></p>', "MIT"),
        ("a/y", "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met", "BSD-3-Clause"),
        ("a/3.c", header.format(":", "", ",", 3), "GPL-3.0"), ("a/2.c", header.format(";", "", ";", 2), "GPL-2.0"),
        ("a/l.c", header.format(":", "Lesser ", ",", 3), "LGPL-3.0"),
        ("a/n", "This work is licensed under the GNU General Public License, version 2", "GPL-2.0"),
        ("b/LICENSE", conditions.format(""), "BSD-2-Clause"), ("b/c/main.c", "int x;", "BSD-2-Clause"),
        ("d/LICENSE", conditions.format(third), "BSD-3-Clause"), ("a/z", "<p>Licensed</p><p>under the rule of the MIT</p>", None),
        ("e/COPYING", "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal\n"
         "in the Software without restriction, including without limitation the rights\nto use, copy, modify, merge, publish, distribute, sublicense, and/or sell\ncopies of the Software", "MIT"),
    ]
    rows = [(i, f"https://h/{path}", html) for i, (path, html, _) in enumerate(cases)]
    got = {r.id: r.license for r in license_scan.scan(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: name for i, (_, _, name) in enumerate(cases)}


def test_language_model_tells_prose_from_shuffled_words(spark):
    rng = random.Random(5)
    order = ["the", "old", "river", "runs", "to", "a", "stone", "house", "and", "sleeps"]
    prose = [" ".join(order[i % 10] for i in range(k, k + 60)) for k in range(40)]
    held_out = [(i, " ".join(order[j % 10] for j in range(i, i + 45))) for i in range(20)]
    mixed = [(100 + i, " ".join(rng.sample(text.split(), 45))) for i, text in held_out]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(prose)], "doc_id long, text string")
    model = masked_lm.train(docs)
    scored = {r.id: r for r in masked_lm.score(spark.createDataFrame([*held_out, *mixed, (999, None)], docs.schema), model).collect()}
    assert min(scored[i].mean_log_prob for i, _ in held_out) > max(scored[i].mean_log_prob for i, _ in mixed)
    assert (scored[999].n_words, scored[999].log_prob) == (0, 0.0)


def test_language_model_tells_words_of_one_class_apart(spark):
    """Made-up words: all end alike, so that only their counts differ."""
    names = [f"{a}{b}ing" for a in "bcdfghklmn" for b in "aeiouy"]
    corpus = [(i, f"so {name} so") for i, name in enumerate(names) for _ in range(3 if i % 2 else 9)] + [(99, "so zzing so")]
    docs = spark.createDataFrame(corpus, "doc_id long, text string").repartition(3)
    model = masked_lm.train(docs)
    assert {r.n for r in model.vocabulary.collect()} == {1, 3, 9, 2 * len(corpus)} and model.vocabulary.count() == len(names) + 2
    # The last names have no class of their own.
    held = set(model.frequent.tolist())
    assert len(held) == masked_lm.FREQUENT
    tried = spark.createDataFrame([(3, "so qqqing so"), (1, "so zzing so"), *((10 + i, f"so {n} so") for i, n in enumerate(names))], docs.schema)
    for common in (masked_lm.COMMON, 40, 0):
        got = {r.id: r.log_prob for r in masked_lm.score(tried, model, common=common).collect()}
        assert got[3] == pytest.approx(got[1])
        shared = [got[11 + i] - got[3] for i in range(0, len(names), 2)]
        assert sum(x == pytest.approx(np.log(3)) for x in shared) == len(names) + 1 - masked_lm.FREQUENT


def test_empty_tables(spark, docs, vocabulary):
    none = docs.where(F.lit(False))
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    folder = token_shards.new_shard_folder(none)
    archive = warc.new_archive_folder(pages)
    for made in (
        exact_dedup.find_copies(none, filter_bits=64), exact_dedup.drop_copies(none, filter_bits=64), quality_rules.keep_good(none),
        chunked_bpe.encode(none, vocabulary), passages.without_repeats(none), ngram_join.near_copies(none), packing.pack(none, vocabulary, end_id=0),
        token_shards.read_shards(token_shards.write_shards(none, folder, vocabulary, end_id=2), folder),
        warc.read_archives(warc.write_archives(pages, archive), archive), license_scan.scan(pages), masked_lm.score(none, masked_lm.train(none)),
    ):
        assert made.count() == 0
