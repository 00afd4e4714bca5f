"""Hard negatives for contrastive training: rows of another label that score almost like an anchor's own.

Vectors become whole numbers, so every score is an exact inner product, the same on any machine.

1. Anchors are taken in rounds of bounded size, which all tasks get. Each task multiplies the anchors with its
   own rows, tile by tile, by Strassen's method on 64-bit integers; tiles are filled up with zeros.
2. The first pass keeps a heap of the best rows of the same label for each anchor: its positives.
3. The second pass keeps a heap for each anchor and positive, of the rows of other labels whose score lies in a
   window below the positive's.
4. Heaps of different tasks are merged by anchor. A heap has a fixed size, so little moves, however large a label.

Every anchor meets every row. The rows themselves are scanned twice a round and never shuffled.

Cases: rows with a null id or label, a null vector, or a component that is null, NaN or infinite take no part.
Vectors of different lengths are compared as if zeros followed. Of anchors that repeat an id, that with the
smallest label and vector counts; other rows that repeat an id count each. Ids and labels must be integers.
Scores beyond 64 bits wrap around. An empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropwatch.llm.staging import stage

#: Anchors that all tasks get at a time.
ROUND = 1 << 14
#: Anchors and rows of one tile, and the side below which tiles are multiplied plainly.
TILE = 1024, 4096
LEAF = 32


def _plain(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A small product; by floating point where that is exact."""
    top = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype("f8") @ b.astype("f8")).astype("i8") if top < 2**53 else a @ b


def _strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Product of tiles whose sides halve evenly down to the leaves."""
    if min(*a.shape, b.shape[1]) < 2 * LEAF:
        return _plain(a, b)
    n, k, m = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:n, :k], a[:n, k:], a[n:, :k], a[n:, k:]
    b11, b12, b21, b22 = b[:k, :m], b[:k, m:], b[k:, :m], b[k:, m:]
    p1, p2 = _strassen(a11 + a22, b11 + b22), _strassen(a21 + a22, b11)
    p3, p4 = _strassen(a11, b12 - b22), _strassen(a22, b21 - b11)
    p5, p6 = _strassen(a11 + a12, b22), _strassen(a21 - a11, b11 + b12)
    p7 = _strassen(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact product of 64-bit integer matrices of any shape."""
    halvings = max(0, (min(*a.shape, b.shape[1]) // LEAF).bit_length() - 1)
    fill = [-side % (1 << halvings) for side in (*a.shape, b.shape[1])]
    filled = _strassen(np.pad(a, ((0, fill[0]), (0, fill[1]))), np.pad(b, ((0, fill[1]), (0, fill[2]))))
    return filled[: a.shape[0], : b.shape[1]]


class Heaps:
    """The best ``size`` entries of each slot: highest score first, then smallest id."""

    def __init__(self, slots: int, size: int) -> None:
        self.size = size
        self.slot, self.score, self.id = (np.empty(0, "i8") for _ in range(3))
        #: The last entry of each full heap; only better ones matter.
        self.least, self.last = np.full(slots, np.iinfo("i8").min), np.full(slots, np.iinfo("i8").max)

    def better(self, slots: np.ndarray, score: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Which of ``score``, a row for each slot and a column for each id, would enter their heaps."""
        least = self.least[slots, None]
        return (score > least) | ((score == least) & (ids < self.last[slots, None]))

    def add(self, slot: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        if not len(slot):
            return
        slot, score, ids = np.r_[self.slot, slot], np.r_[self.score, score], np.r_[self.id, ids]
        order = np.lexsort((ids, ~score, slot))  # ~x falls as x grows, without overflow
        slot, score, ids = slot[order], score[order], ids[order]
        first = np.r_[True, slot[1:] != slot[:-1]]
        place = np.arange(len(slot)) - np.maximum.accumulate(np.where(first, np.arange(len(slot)), 0))
        kept, full = place < self.size, place == self.size - 1
        self.least[slot[full]], self.last[slot[full]] = score[full], ids[full]
        self.slot, self.score, self.id = slot[kept], score[kept], ids[kept]


def _matrix(column: pa.ListArray, width: int = 0) -> np.ndarray:
    """Vectors of one column as rows of a matrix, filled up with zeros."""
    size = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(size), max(width, size.max(initial=0))), "i8")
    out[np.arange(out.shape[1]) < size[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _numbers(vectors: DataFrame, id_col: str, vector_col: str, label_col: str, scale: int) -> DataFrame:
    """``id, label, vector`` of the rows that take part, their components as whole numbers."""
    x = F.transform(F.col(f"`{vector_col}`"), lambda v: v.cast("double"))
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    whole = F.transform(x, lambda v: F.floor(v * scale))
    rows = vectors.where(usable & F.col(f"`{id_col}`").isNotNull() & F.col(f"`{label_col}`").isNotNull())
    return rows.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{label_col}`").cast("long").alias("label"), whole.alias("vector"))


def _search(rows: DataFrame, anchors: pa.Table, slots: dict[str, np.ndarray], size: int,
            wanted: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray], names: tuple[str, ...]) -> DataFrame:
    """The best ``size`` rows of each slot in each task; ``wanted`` tells which scores of a tile a slot may take.

    ``slots`` has the place of each slot's anchor, by which they are sorted, and the columns to return with its rows.
    """
    column = anchors["vector"].combine_chunks()
    sent = rows.sparkSession.sparkContext.broadcast((anchors["label"].to_numpy(), _matrix(column), slots))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels, matrix, slot = sent.value
        heaps, anchor = Heaps(len(slot["anchor"]), size), slot["anchor"]
        for batch in batches:
            for at in range(0, batch.num_rows, TILE[1]):
                part = batch.slice(at, TILE[1])
                ids, label, own = part.column(0).to_numpy(), part.column(1).to_numpy(), _matrix(part.column(2))
                width = max(own.shape[1], matrix.shape[1])
                own = np.pad(own, ((0, 0), (0, width - own.shape[1]))).T
                for low in range(0, len(matrix), TILE[0]):
                    tile = matrix[low : low + TILE[0]]
                    score = product(np.pad(tile, ((0, 0), (0, width - tile.shape[1]))), own)
                    same = labels[low : low + TILE[0], None] == label
                    here = np.arange(*np.searchsorted(anchor, [low, low + TILE[0]]))
                    for some in np.array_split(here, max(1, len(here) // TILE[0])):
                        scores = score[anchor[some] - low]
                        take = wanted(same[anchor[some] - low], scores, some) & heaps.better(some, scores, ids) & (slot["anchor_id"][some, None] != ids)
                        row, col = np.nonzero(take)
                        heaps.add(some[row], scores[row, col], ids[col])
        columns = [slot[n][heaps.slot] for n in names]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*columns, heaps.id, heaps.score)], names=[*names, "id", "score"])

    return rows.mapInArrow(multiply, ", ".join(f"{n} long" for n in (*names, "id", "score")))


def _best(found: DataFrame, keys: tuple[str, ...], size: int) -> DataFrame:
    """Merges the heaps of all tasks."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def mine(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
         scale: int = 256, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90)) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for the rows that ``is_anchor`` selects.

    ``positives`` rows of the anchor's label with the highest scores each get up to ``negatives`` rows of other
    labels, whose scores are ``window`` percent of the positive's. Equal scores go by id.
    """
    rows = _numbers(vectors, id_col, vector_col, label_col, scale)
    anchors = _numbers(vectors.where(is_anchor), id_col, vector_col, label_col, scale)
    anchors = stage(anchors.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("a")).select("id", "a.*"), "anchors")
    rounds = -(-anchors.count() // ROUND)
    low, high = window
    results = []
    for k in range(rounds):
        some = anchors.where(F.pmod(F.xxhash64("id"), F.lit(rounds)) == k).orderBy("id").toArrow()
        ids = some["id"].to_numpy()
        if not len(ids):
            continue
        alone = {"anchor": np.arange(len(ids)), "anchor_id": ids}
        found = _search(rows, some, alone, positives, lambda same, score, slot: same, ("anchor_id",))
        near = stage(_best(found, ("anchor_id",), positives), "positives").orderBy("anchor_id", "rank").toArrow()
        if not near.num_rows:
            continue
        pairs = {"anchor_id": near["anchor_id"].to_numpy(), "positive_id": near["id"].to_numpy(), "positive_score": near["score"].to_numpy()}
        pairs["anchor"] = np.searchsorted(ids, pairs["anchor_id"])
        least, most = -(-low * pairs["positive_score"] // 100), high * pairs["positive_score"] // 100

        def inside(same: np.ndarray, score: np.ndarray, slot: np.ndarray, least: np.ndarray = least, most: np.ndarray = most) -> np.ndarray:
            return ~same & (score >= least[slot, None]) & (score <= most[slot, None])

        keys = ("anchor_id", "positive_id", "positive_score")
        results.append(stage(_best(_search(rows, some, pairs, negatives, inside, keys), keys, negatives), "hard-negatives"))
    schema = "anchor_id long, positive_id long, positive_score long, id long, score long, rank int"
    whole = vectors.sparkSession.createDataFrame([], schema)
    for part in results:
        whole = whole.unionByName(part)
    return whole.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
