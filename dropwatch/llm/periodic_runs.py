"""Runs: stretches of a text in which the same words come round again and again.

A run of period ``q`` is a stretch of words in which words ``q`` apart are identical and that no neighbouring
word extends. ``q`` is its smallest period, and it holds at least four periods and six words. Seen as a table
of all pairs of places, a run is a diagonal at distance ``q`` from the main one, and it is found by seeds:

1. Distances go in octaves, from ``2**j`` up to ``2**(j + 1)``. Every run of such a period repeats all its
   stretches of ``3 * 2**j`` words one period later, so these are the octave's seeds. They get exact numbers,
   made from pairs of shorter ones; a stretch that occurs once in its text needs none.
2. Each seed is paired with its next occurrence in the same document only. A seed is as long as the period
   or longer, so within a run the next occurrence is exactly one smallest period away.
3. A pair is extended along its diagonal to both sides. How far each diagonal is covered is kept, and pairs
   in that part are passed over.

So the work grows little faster than the text, however repetitive it is. Documents stay where they are: there
is no shuffle.

Cases: a null or empty text has no words and no runs. Null ids, repeated rows and an empty table are treated
like any other. Other columns are ignored. A very long text is read in pieces; its words take some ten times
8 bytes each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropwatch.llm.tokens import Rows

#: A run holds so many periods and words at least.
PERIODS, SHORTEST = 4, 6
#: Bytes of a text that are split into words at a time.
PIECE = 1 << 20
SPACE = re.compile(rb"[ \t-\r]")


def pieces(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in order, some at a time."""
    at = 0
    while at < len(text):
        cut = SPACE.search(text, min(at + PIECE, len(text)))
        end = cut.start() if cut else len(text)
        yield text[at:end].split()
        at = end + 1


def numbered(text: bytes) -> np.ndarray:
    """The words of a text as numbers; equal words have equal numbers."""
    known: dict[bytes, int] = {}
    parts = [np.array([known.setdefault(w, len(known)) for w in words], "i8") for words in pieces(text)]
    return np.concatenate(parts) if parts else np.empty(0, "i8")


def _paired(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Numbers for pairs of numbers; -1 where a part has none or the pair occurs once."""
    out = np.full(len(right), -1)
    both = np.flatnonzero((left[: len(right)] >= 0) & (right >= 0))
    if len(both):
        _, name, count = np.unique(left[both] * (right.max() + 1) + right[both], return_inverse=True, return_counts=True)
        out[both] = np.where(count[name] > 1, name, -1)
    return out


def _reach(words: np.ndarray, at: int, lag: int) -> tuple[int, int]:
    """First and last but one place around ``at`` up to which words ``lag`` apart are identical."""
    low, high, step = at, at, 64
    while low > 0:
        begin = max(0, low - step)
        same = words[begin:low] == words[begin + lag : low + lag]
        if not same.all():
            low = begin + int(np.flatnonzero(~same)[-1]) + 1
            break
        low, step = begin, 2 * step
    last, step = len(words) - lag, 64
    while high < last:
        end = min(last, high + step)
        same = words[high:end] == words[high + lag : end + lag]
        if not same.all():
            high += int(np.argmin(same))
            break
        high, step = end, 2 * step
    return low, high


def runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """``start, length, period`` of every run among numbered words, by start, then period."""
    found, covered = [], {}
    # Numbers of all stretches of ``unit`` words, -1 for those that occur once.
    unit, name = 1, np.where(np.bincount(words)[words] > 1, words, -1) if len(words) else words
    while PERIODS * unit <= len(words) and (name >= 0).any():
        twice = _paired(name, name[unit:])
        seed = _paired(twice, name[2 * unit :])  # stretches of three units
        place = np.flatnonzero(seed >= 0)
        place = place[np.argsort(seed[place], kind="stable")]
        lag = np.diff(place)
        near = (seed[place[1:]] == seed[place[:-1]]) & (lag >= unit) & (lag < 2 * unit)
        at, lag = place[:-1][near], lag[near]
        order = np.argsort(at)
        at, lag = at[order], lag[order]
        fresh = np.r_[True, (np.diff(at) != 1) | (np.diff(lag) != 0)][: len(at)]  # neighbours lie on one diagonal
        for i, q in zip(at[fresh].tolist(), lag[fresh].tolist()):
            if i < covered.get(q, 0):
                continue
            low, high = _reach(words, i, q)
            covered[q] = high
            if high - low + q >= max(SHORTEST, PERIODS * q):
                found.append((low, high - low + q, q))
        unit, name = 2 * unit, twice
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapsed(text: bytes, found: list[tuple[int, int, int]], n_words: int) -> bytes:
    """The words of a text, one space between them, with only the first period of each run."""
    kept = np.ones(n_words, bool)
    for start, length, period in found:
        kept[start + period : start + length] = False
    parts, at = [], 0
    for words in pieces(text):
        parts += compress(words, kept[at : at + len(words)].tolist())
        at += len(words)
    return b" ".join(parts)


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_words, runs, collapsed`` per row: runs as ``start, length, period`` in words, by start, then period.

    ``collapsed`` is the text with one space between words and only the first period of each run.
    """
    plain = docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).cast("binary").alias("text"))
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schema = pa.schema([batch.schema.field("id"), ("n_words", pa.int64()), ("runs", pa.list_(run)), ("collapsed", pa.string())])
            out = Rows(schema, 200)
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                text = text.as_py()
                words = numbered(text)
                found = runs(words)
                yield from out.add(doc_id.as_py(), len(words), [dict(zip(("start", "length", "period"), r)) for r in found], collapsed(text, found, len(words)).decode())
            yield from out.rest()

    id_type = plain.schema["id"].dataType.simpleString()
    return plain.mapInArrow(search, f"id {id_type}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def describe_runs(found: DataFrame) -> DataFrame:
    """Per row of ``find_runs``: number of runs, the run with most periods, and digests of all runs and of the collapsed text."""

    def longer(best: Column, run: Column) -> Column:
        return F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)

    best = F.aggregate("runs", F.get("runs", F.lit(0)), longer)
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("best", best).select(
        "id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"), "n_words",
    )
