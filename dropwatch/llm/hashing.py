"""Hashes of stretches of many texts at once, for blocks of rows inside a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Bytes that are hashed at a time; a longer text is taken by itself.
BLOCK = 1 << 21

_RANDOM = np.random.default_rng(7).integers(1 << 63, size=(2, 256), dtype="u8") * np.uint64(2) + np.uint64(1)
_BASES = (0x9E3779B97F4A7C15, 0xD1B54A32D192ED03)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(kind: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base, and of its inverse."""
    powers, back = np.full(n, _BASES[kind], "u8"), np.full(n, pow(_BASES[kind], -1, 1 << 64), "u8")
    powers[0] = back[0] = 1
    return np.cumprod(powers), np.cumprod(back)


@cache
def _block_powers(kind: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers enough for a block and a little more; every block of a task needs the same ones."""
    return _powers(kind, BLOCK + 1024)


class Hashes:
    """Hashes of any stretch of ``data`` from running sums of a polynomial modulo 2**64."""

    def __init__(self, data: np.ndarray, kind: int) -> None:
        n = len(data) + 1
        powers, self.back = _block_powers(kind) if n <= BLOCK + 1024 else _powers(kind, n)
        self.sums = np.zeros(n, "u8")
        np.cumsum(_RANDOM[kind][data] * powers[: n - 1], out=self.sums[1:])

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.back[start])


def hashed(data: np.ndarray, start: np.ndarray, end: np.ndarray, kind: int, piece: int = BLOCK) -> np.ndarray:
    """Hashes of stretches of ``data`` in order of ``start``, from sums over ``piece`` bytes at a time."""
    if len(data) <= piece:
        return Hashes(data, kind).of(start, end)
    found, at = np.empty(len(start), "u8"), 0
    while at < len(start):
        low = int(start[at])
        to = at + int(np.argmax(np.r_[end[at : at + piece] > low + piece, True]))
        if to == at:  # one long stretch
            found[at], to = _long_hash(data[low : int(end[at])], kind, piece), at + 1
        else:
            found[at:to] = Hashes(data[low : int(end[at:to].max())], kind).of(start[at:to] - low, end[at:to] - low)
        at = to
    return found


def _long_hash(data: np.ndarray, kind: int, piece: int) -> np.uint64:
    total = 0
    for at in range(0, len(data), piece):
        total += int(Hashes(data[at : at + piece], kind).sums[-1]) * pow(_BASES[kind], at, 1 << 64)
    return mixed(np.array([total % (1 << 64)], "u8"))[0]


def text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows whose texts have about ``BLOCK`` bytes together, these bytes, and where each text ends."""
    for batch in batches:
        content = batch.column(batch.schema.get_field_index("text")).cast(pa.binary())
        ends = np.cumsum([0, *(len(x) for x in (v.as_buffer() for v in content))])
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + BLOCK, "right")) - 1)
            data = b"".join(content.slice(at, to - at).to_pylist())
            yield batch.slice(at, to - at), np.frombuffer(data, "u1"), ends[at + 1 : to + 1] - ends[at]
            at = to


def map_blocks(docs: DataFrame, found: Callable, schema: str) -> DataFrame:
    """Apply ``found(rows, data, ends)``, which returns columns, to blocks of texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, ends in text_blocks(batches):
            columns = found(rows, data, ends)
            for at in range(0, len(next(iter(columns.values()))), 100_000):
                yield pa.record_batch({k: v[at : at + 100_000] for k, v in columns.items()})

    return docs.mapInArrow(run, schema)


def signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view("i8"))


def words(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word of the texts that end at ``ends`` in ``data``."""
    space = (data == 32) | ((data >= 9) & (data <= 13))
    edge = np.zeros(len(data) + 1, bool)
    edge[ends] = edge[0] = True
    start = np.flatnonzero(~space & (np.r_[True, space[:-1]][: len(data)] | edge[:-1]))
    end = np.flatnonzero(~space & (np.r_[space[1:], True][: len(data)] | edge[1:])) + 1
    return start, end
