"""Licences of the files of a site or code tree.

A file's visible text is compared with licence notices, source headers and licence texts by the cosine of
their TF-IDF word vectors. Notices are compared with single lines and with sentences, which may run over
inline tags and line ends. Headers and texts are compared with as many words of the file, from each place
on where they may begin, whatever tags and line ends lie between; they tell more than a notice and go
first. Text that names another version than a template doesn't match it. A file without a licence of its
own inherits that of the nearest directory above it that holds a licence file.

Only words of the templates need a document frequency, so the table that all tasks get has a fixed size.
Every other word counts as rare, which lowers the similarity of text that says more than a licence.

Cases: a null or empty page has no licence of its own, and a null address has no directory. Null ids and
repeated rows are treated like others. Of several licence files in one directory the most similar one
counts, then the first licence by name. An empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropwatch.llm.staging import stage
from dropwatch.llm.tokens import Rows, rows

_GNU = (
    "{program} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} "
    "as published by the Free Software Foundation; either version {version} of the License, or (at your option) any later version"
)
_GNU_ONLY = (
    "{program} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} "
    "version {version} as published by the Free Software Foundation"
)


def _gnu(name: str, version: str, date: str) -> list[str]:
    """Notices, title and source headers of a GNU licence."""
    return [
        f"This work is licensed under the GNU {name}, version {version}", f"Licensed under the GNU {name} version {version}",
        f"GNU {name} Version {version}, {date}",
        *(t.format(program=p, name=name, version=version) for t in (_GNU, _GNU_ONLY) for p in ("This program", "This library")),
    ]


def _creative_commons(kind: str, name: str, version: str) -> list[str]:
    area = {"4.0": "International", "3.0": "Unported"}.get(version, "Generic")
    return [f"Licensed under CC {kind} {version}", f"This work is licensed under a Creative Commons {name} {version} {area} License"]


_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
    "in the documentation and/or other materials provided with the distribution. "
)
_NO_ENDORSEMENT = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from "
    "this software without specific prior written permission. "
)
_BSD_END = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT '
    "LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."
)
#: Usual licence notices, source headers, and the texts of licences or their titles and first words.
TEMPLATES = {
    "AGPL-3.0": _gnu("Affero General Public License", "3", "19 November 2007"),
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "Apache License Version 2.0, January 2004",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at',
    ],
    "BSD-2-Clause": [_BSD + _BSD_END],
    "BSD-3-Clause": [
        "Use of this source code is governed by a BSD-style license",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        _BSD + _NO_ENDORSEMENT + _BSD_END,
    ],
    **{f"CC-BY-{v}": _creative_commons("BY", "Attribution", v) for v in ("2.0", "2.5", "3.0", "4.0")},
    **{f"CC-BY-NC-{v}": _creative_commons("BY-NC", "Attribution-NonCommercial", v) for v in ("2.0", "2.5", "3.0", "4.0")},
    **{f"CC-BY-SA-{v}": _creative_commons("BY-SA", "Attribution-ShareAlike", v) for v in ("2.0", "2.5", "3.0", "4.0")},
    "GPL-1.0": _gnu("General Public License", "1", "February 1989"),
    # A licence of this family without a version stands for all of its versions.
    "GPL-1.0-or-later": ["This work is licensed under the GNU General Public License", "Licensed under the GNU General Public License"],
    "GPL-2.0": _gnu("General Public License", "2", "June 1991"),
    "GPL-3.0": _gnu("General Public License", "3", "29 June 2007"),
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"],
    "LGPL-2.0": _gnu("Library General Public License", "2", "June 1991"),
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3", "29 June 2007"),
    "MIT": [
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ],
    "MPL-1.1": ["The contents of this file are subject to the Mozilla Public License Version 1.1", "Mozilla Public License Version 1.1"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0"],
}
#: Templates of so many words are headers or texts, not notices.
LONG = 24
#: Names of files that state the licence of their directory.
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|copyright|notice)([._-].*)?$"
HIDDEN = re.compile(r"<(script|style)\b.*?</\1\s*>|<!--.*?-->", re.DOTALL | re.IGNORECASE)
#: Tags that don't end a sentence, and those that stand for a line end.
INLINE = re.compile(r"</?(?:a|abbr|b|bdi|bdo|cite|code|em|font|i|kbd|mark|q|s|samp|small|span|strong|sub|sup|tt|u|var|wbr)(?:\s[^>]*)?/?>", re.IGNORECASE)
LINE_END = re.compile(r"<br\b[^>]*>|\r\n?", re.IGNORECASE)
TAG = re.compile(r"<[^>]*>")
SENTENCE = r"(?<=[^\d\s]\.)\s+(?=[A-Z])|(?<=\d\.)\s+(?=[A-Z])"
#: Tags, line ends and full stops before a capital end a stretch of text.
BREAK = re.compile(r"<[^>]*>|[\r\n]+|" + SENTENCE)
#: Of joined text, only lines without a word and such full stops do.
PARAGRAPH = re.compile(r"\n(?:[^\w\n]*\n)+|" + SENTENCE)
WORD = re.compile(r"[a-z0-9]+(?:[.-][a-z0-9]+)*")
VERSION = re.compile(r"v?(\d(?:\.\d)?)")


def visible(html: str | None) -> str:
    """Visible text without inline tags; other tags leave an empty line."""
    return TAG.sub("\n\n", LINE_END.sub("\n", INLINE.sub("", HIDDEN.sub("\n\n", html or ""))))


def stretches(html: str | None, text: str) -> Iterator[list[str]]:
    """Words of each line and of each sentence of visible text."""
    for part in (*BREAK.split(HIDDEN.sub("\n", html or "")), *PARAGRAPH.split(text)):
        if part and (found := WORD.findall(part.lower())):
            yield found


def versions(found: Iterable[str]) -> set[str]:
    """Version numbers among words; 3.0 is 3."""
    return {m[1].removesuffix(".0") for w in found if (m := VERSION.fullmatch(w))}


class Templates:
    """Template vectors, and the best match of a file among them."""

    def __init__(self, templates: dict[str, list[str]], frequency: dict[str, int], files: int, threshold: float) -> None:
        self.rare, self.threshold = math.log(files + 1) + 1, threshold
        self.idf = {w: math.log((files + 1) / (n + 1)) + 1 for w, n in frequency.items()}
        self.short, self.long, self.signs = [], [], set()
        for name, texts in templates.items():
            for text in texts:
                found = WORD.findall(text.lower())
                vector = self.vector(found)
                numbers = versions(found) if len(found) < LONG or "version" in found else set()
                (self.long if len(found) >= LONG else self.short).append((name, found, vector, numbers))
                # Text with none of a template's heaviest words can't reach the threshold.
                left = 1.0
                for w, x in sorted(vector.items(), key=lambda p: (-p[1], p[0])):
                    if left < threshold * threshold:
                        break
                    self.signs.add(w)
                    left -= x * x

    def vector(self, found: list[str]) -> dict[str, float]:
        weight = {w: n * self.idf.get(w, self.rare) for w, n in Counter(found).items()}
        norm = math.sqrt(sum(x * x for x in weight.values()))
        return {w: x / norm for w, x in weight.items()}

    def nearest(self, found: list[str], templates: list[tuple]) -> tuple[float, str]:
        """Similarity and name of the nearest template whose version the words name."""
        if self.signs.isdisjoint(found):
            return 0.0, ""
        vector, named = self.vector(found), versions(found)
        near = ((-sum(x * vector.get(w, 0.0) for w, x in template.items()), name) for name, _, template, numbers in templates if numbers <= named)
        value, name = min(near, default=(0.0, ""))
        return -value, name

    def best(self, html: str | None) -> tuple[float | None, str | None]:
        """Similarity and name of a file's licence, or nulls."""
        text = visible(html)
        words = WORD.findall(text.lower())
        if self.signs.isdisjoint(words) and self.signs.isdisjoint(WORD.findall((html or "").lower())):
            return None, None
        starts = defaultdict(list)
        for at, pair in enumerate(zip(words, words[1:])):
            starts[pair].append(at)
        whole = (self.nearest(words[at : at + len(t[1])], [t]) for t in self.long for at in starts.get((t[1][0], t[1][1]), ()))
        value, name = max(whole, default=(0.0, ""))
        if value < self.threshold:
            value, name = max((self.nearest(found, self.short + self.long) for found in stretches(html, text)), default=(0.0, ""))
        return (value, name) if value >= self.threshold else (None, None)


def scan(files: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
         templates: dict[str, list[str]] | None = None, threshold: float = 0.8) -> DataFrame:
    """``id, license, similarity, origin, directory`` per file; ``origin`` is own, inherited or none."""
    templates = templates or TEMPLATES
    known = {w for texts in templates.values() for text in texts for w in WORD.findall(text.lower())}
    path = F.regexp_replace(F.regexp_replace(F.col(url_col), r"[?#].*$", ""), r"^[a-zA-Z]+://", "")
    files = files.select(F.col(id_col).alias("id"), path.alias("path"), F.col(html_col).alias("html"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Counter()
        for (html,) in rows(batches, "html"):
            held.update(known.intersection(WORD.findall(visible(html).lower())))
            held[""] += 1
        yield pa.record_batch({"word": pa.array(held.keys(), pa.string()), "n": pa.array(held.values(), pa.int64())})

    # At most one row for each word of the templates.
    frequency = {w: n for w, n in files.select("html").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n")).collect()}
    matcher = Templates(templates, frequency, frequency.pop("", 0), threshold)
    id_type = files.schema["id"].dataType.simpleString()

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = Rows(pa.schema([batch.schema.field("id"), ("path", pa.string()), ("similarity", pa.float64()), ("license", pa.string())]))
            for file_id, where, html in rows([batch], "id", "path", "html"):
                yield from out.add(file_id, where, *matcher.best(html))
            yield from out.rest()

    own = stage(files.mapInArrow(match, f"id {id_type}, path string, similarity double, license string"), "own-licenses")
    own = own.withColumn("directory", F.regexp_extract("path", r"^(.*)/[^/]*$", 1))
    is_license = F.regexp_extract("path", r"([^/]*)$", 1).rlike(LICENSE_FILE) & F.col("license").isNotNull()
    stated = own.where(is_license).groupBy("directory").agg(F.min(F.struct(-F.col("similarity"), "license")).getField("license").alias("stated"))
    stated = stage(stated.withColumnRenamed("directory", "above"), "license-directories")
    # Each directory once, with all directories above it; the longest that states a licence is the nearest.
    steps = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    nearest = own.where(F.col("license").isNull() & (F.col("directory") != "")).select("directory").distinct().select("directory", F.explode(above).alias("above"))
    nearest = nearest.join(stated, "above").groupBy("directory").agg(F.max(F.struct(F.length("above"), "above", "stated")).alias("near"))
    nearest = stage(nearest.select("directory", "near.above", "near.stated"), "nearest-licenses")
    joined = own.join(nearest, "directory", "left")
    return joined.select(
        "id", F.coalesce("license", "stated").alias("license"), "similarity",
        F.when(F.col("license").isNotNull(), "own").when(F.col("stated").isNotNull(), "inherited").otherwise("none").alias("origin"),
        F.when(F.col("license").isNull(), F.col("above")).alias("directory"),
    )
