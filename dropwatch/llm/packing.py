"""Packing of documents into training sequences by length patterns.

Documents become pieces of at most ``size`` tokens. The driver sees only the histogram of piece
lengths, which has ``size`` entries however many documents there are. Patterns of one to three lengths
that fill a sequence exactly are fitted to the histogram by non-negative least squares; their counts
are rounded, and what is left is packed best-fit, longest first. The plan is a short list of runs
("the next 500 pieces of length 700 go to sequences 1000 to 1499 at offset 1348"), which the tasks
look up for each piece.

Cases: a null or empty text holds only the end id. Null ids and repeated rows are packed like others;
pieces of rows that repeat an id are told apart by their places. An empty table gives an empty result.
Other columns are ignored.
"""

from __future__ import annotations

import struct
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropwatch.llm.staging import stage, texts
from dropwatch.llm.tokens import Rows, encoder, rows

FIT_STEPS = 300
PIECES = pa.schema([(n, pa.int64()) for n in ("id", "piece", "start", "length", "ids_crc32", "task", "nth")])


def cut(docs: DataFrame, tokenizer_json: str, end_id: int, size: int) -> DataFrame:
    """Pieces of each document; ``nth`` numbers those of one length within a task."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end, task = encoder(tokenizer_json), struct.pack("<I", end_id), TaskContext.get().partitionId()
        out, seen = Rows(PIECES), Counter()
        for doc_id, text in rows(batches, "id", "text"):
            ids = encode.packed(text) + end
            for piece, at in enumerate(range(0, len(ids), 4 * size)):
                part = ids[at : at + 4 * size]
                length = len(part) // 4
                yield from out.add(doc_id, piece, at // 4, length, zlib.crc32(part), task, seen[length])
                seen[length] += 1
        yield from out.rest()

    return docs.mapInArrow(pieces, ", ".join(f"{n} long" for n in PIECES.names))


def patterns(counts: np.ndarray) -> np.ndarray:
    """Rows of three lengths, 0 for none, that occur in the histogram and fill a sequence exactly."""
    size = len(counts) - 1
    lengths = np.flatnonzero(counts)
    a, b = np.meshgrid(np.r_[0, lengths], np.r_[0, lengths], indexing="ij")
    c = size - a - b
    fits = (a <= b) & (b <= c) & (c > 0)
    a, b, c = a[fits], b[fits], c[fits]
    return np.stack([a, b, c], 1)[counts[c] > 0]


def fit(found: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often to use each pattern: non-negative least squares by accelerated projected gradient."""
    target, held = counts.astype(float), found > 0
    target[0] = 0
    uses = np.bincount(found[held], minlength=len(counts))
    step = 1.0 / max(1.0, 3.0 * uses.max())  # the squared norm is at most (most per column) x (most per row)
    x = y = np.zeros(len(found))
    t = 1.0
    for _ in range(FIT_STEPS):
        made = sum(np.bincount(found[:, k], weights=y, minlength=len(counts)) for k in range(3))
        gap = target - made
        gap[0] = 0
        new = np.maximum(0, y + step * gap[found].sum(1))
        t_new = (1 + (1 + 4 * t * t) ** 0.5) / 2
        x, y, t = new, new + (t - 1) / t_new * (new - x), t_new
    return x


def plan(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Patterns with their repeat counts that use up the whole histogram (``counts[length]``)."""
    size, left, made = len(counts) - 1, counts.copy(), []

    def take(lengths: tuple[int, ...], most: int) -> None:
        times = min([most, *(left[n] // k for n, k in Counter(lengths).items())])
        if times > 0:
            made.append((lengths, int(times)))
            for n in lengths:
                left[n] -= times

    if left[size]:
        take((size,), int(left[size]))
    found = patterns(left)
    if len(found):
        repeats = np.rint(fit(found, left)).astype(int)
        for i in np.argsort(-repeats, kind="stable"):
            if repeats[i] < 1:
                break
            take(tuple(int(n) for n in found[i] if n), int(repeats[i]))
    # Best fit for the rest: the longest piece, then again and again the longest that still fits.
    while left.any():
        lengths, room, free = [], size, left.copy()
        while (fitting := np.flatnonzero(free[: room + 1])).size:
            longest = int(fitting[-1])
            lengths.append(longest)
            free[longest] -= 1
            room -= longest
        take(tuple(lengths), int(left[lengths[0]]))
    return made


def runs(made: list[tuple[tuple[int, ...], int]]) -> dict[int, np.ndarray]:
    """For each length, rows of (first piece of the run, its sequence, its offset)."""
    used, found, sequence = Counter(), defaultdict(list), 0
    for lengths, times in made:
        offset = 0
        for n in lengths:
            found[n].append((used[n], sequence, offset))
            used[n] += times
            offset += n
        sequence += times
    return {n: np.array(r, "i8") for n, r in found.items()}


def pack(docs: DataFrame, tokenizer_json: str, end_id: int, size: int = 2048,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every piece: ``id, piece, start, length, ids_crc32, sequence_id, offset``."""
    pieces = stage(cut(texts(docs, id_col, text_col), tokenizer_json, end_id, size), "packing-pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("pieces"))
    by_task = stage(by_task, "packing-lengths")
    counts = np.zeros(size + 1, "i8")
    for length, n in by_task.groupBy("length").agg(F.sum("pieces")).collect():  # at most `size` rows
        counts[length] = n
    places = runs(plan(counts))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {n: batch.column(i) for i, n in enumerate(batch.schema.names)}
            length, nth = columns["length"].to_numpy(), columns.pop("nth").to_numpy()
            sequence, offset = np.empty(len(nth), "i8"), np.empty(len(nth), "i8")
            for n in np.unique(length):
                rows_of, run = length == n, places[int(n)]
                at = run[np.searchsorted(run[:, 0], nth[rows_of], "right") - 1]
                sequence[rows_of], offset[rows_of] = at[:, 1] + nth[rows_of] - at[:, 0], at[:, 2]
            yield pa.record_batch([*columns.values(), pa.array(sequence), pa.array(offset)], [*columns, "sequence_id", "offset"])

    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first = by_task.select("length", "task", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("first"))
    numbered = pieces.join(first, ["length", "task"]).select(
        "id", "piece", "start", "length", "ids_crc32", (F.col("first") + F.col("nth")).alias("nth")
    )
    return numbered.mapInArrow(place, "id long, piece long, start long, length long, ids_crc32 long, sequence_id long, offset long")
