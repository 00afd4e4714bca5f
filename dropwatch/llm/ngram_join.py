"""Near copies: documents whose sets of five-word shingles have a Jaccard similarity of 0.75 or more.

The join is a product of the sparse document-by-shingle matrix with its transpose, taken in blocks of
columns. Two bounds keep it small: similar sets differ by a third in size at most, and when all
shingles are put in one order, rare ones first, similar sets share one of their first quarter.

1. Documents with equal sets form one node, so copies cost nothing further.
2. Only shingles that several nodes hold in their first quarter give entries ``(shingle, node)``. Of columns
   with the very same nodes, as those of a shared passage, the first one stays.
3. In each column, every node is paired with one hub, the node with the fewest rarer shingles. That links
   most near copies without listing the pairs among them.
4. Nodes of one column that are still unconnected are paired with each other, if the bounds on size
   and place leave them a chance. So no link between components is missed.

Overlaps are counted twice. First over blocks of columns: the smaller of two nodes' counts in each block, added
up, is the most that they can share, and most pairs end there. Only sets of the rest move as a whole, and their
overlap is exact. Shingles are compared by 64 bits of hash.

Cases: a document of one to four words has one shingle, the whole sequence. A null or empty text, or
one of white space, has none and no links. Null ids are allowed, and rows that repeat an id are linked
as copies. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropwatch.llm.bits import among, send_keys
from dropwatch.llm.components import components
from dropwatch.llm.hashing import hashed, map_blocks, mixed, signed, text_blocks, words
from dropwatch.llm.staging import stage, texts

WORDS = 5
#: For sorting, the text's row number in its block, the shingle's frequency level and the top of its hash share 64 bits.
ROW_BITS, LEVEL_BITS = 20, 5
#: Bits of a shingle by which repeated ones are looked for; a chance hit only adds an entry.
COUNTED = np.uint64((1 << 40) - 1)
#: Slots of the frequency table that all tasks get (2 MB).
SLOTS = 1 << 21
#: Shingles of one stretch of texts, which are counted together (32 MB).
STRETCH = 1 << 22
#: Shingles for each count of a profile, on average.
PER_COUNT = 4
#: Pairs of one hub that meet in one group; more are split.
GROUP = 256
_WEIGHTS = np.array([pow(0xA0761D6478BD642F, k + 1, 1 << 64) for k in range(WORDS)], "u8")
_LOWER = np.arange(256, dtype="u1")
_LOWER[65:91] += 32


def shingles(data: np.ndarray, ends: np.ndarray, levels: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text: row numbers and hashes, by row, frequency level and hash."""
    none = np.empty(0, "i8"), np.empty(0, "u8")
    start, end = words(data, ends)
    if not len(start):
        return none
    if len(ends) > 1 << ROW_BITS:
        raise ValueError("set spark.sql.execution.arrow.maxRecordsPerBatch to a million rows at most")
    word = mixed(hashed(_LOWER[data], start, end, 0) + (end - start).astype("u8"))
    row = np.searchsorted(ends, start, "right")
    padded, rows = np.r_[word, np.zeros(WORDS, "u8")], np.r_[row, np.full(WORDS, -1)]
    first = np.r_[True, row[1:] != row[:-1]]
    full = rows[WORDS - 1 : len(row) + WORDS - 1] == row
    kept = np.flatnonzero(full | first)  # a short text has only its first position
    value = np.zeros(len(kept), "u8")
    for k in range(WORDS):
        value += np.where(rows[kept + k] == row[kept], padded[kept + k] * _WEIGHTS[k], np.uint64(0))
    value = mixed(value)
    key = row[kept].astype("u8") << np.uint64(64 - ROW_BITS)
    if levels is not None:
        key |= levels[(value & np.uint64(SLOTS - 1)).astype("i8")].astype("u8") << np.uint64(64 - ROW_BITS - LEVEL_BITS)
    key |= value >> np.uint64(ROW_BITS + LEVEL_BITS)
    order = np.argsort(key)
    key, value = key[order], value[order]
    same = key[1:] == key[:-1]
    if (same & (value[1:] != value[:-1])).any():  # the rest of the hash decides
        order = np.lexsort((value, key))
        key, value = key[order], value[order]
        same = key[1:] == key[:-1]
    fresh = np.r_[True, ~same | (value[1:] != value[:-1])]
    return (key[fresh] >> np.uint64(64 - ROW_BITS)).astype("i8"), value[fresh]


def _nodes(row: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Rows that have shingles, where theirs begin, how many they are, and a hash of the whole set."""
    begin = np.flatnonzero(np.r_[True, row[1:] != row[:-1]][: len(row)])
    size = np.diff(np.r_[begin, len(row)])
    total = np.add.reduceat(mixed(value + np.uint64(1)), begin) if len(begin) else value
    return row[begin], begin, size, mixed(total + size.astype("u8"))


def sets_and_counts(docs: DataFrame) -> DataFrame:
    """Rows ``(id, n, key, doc)``: with ``doc`` the size and hash of a document's set, else a shingle and its count.

    The counts serve to put frequent shingles last. They cover shingles that several sets of one stretch of texts
    hold. A stretch is much longer than a block, so that a passage of a few dozen texts shows in some stretches.
    """
    id_type = docs.schema["id"].dataType.simpleString()

    def counted(sets: list[np.ndarray], ids: pa.DataType) -> Iterator[pa.RecordBatch]:
        value, count = np.unique(np.concatenate(sets), return_counts=True)
        value, count = value[count > 1], count[count > 1]
        for at in range(0, len(value), 100_000):
            key, n = value[at : at + 100_000], count[at : at + 100_000]
            yield pa.record_batch({"id": pa.nulls(len(n), ids), "n": pa.array(n), "key": signed(key), "doc": pa.array(np.zeros(len(n), bool))})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, known, held = [], np.empty(0, "u8"), 0
        for rows, data, ends in text_blocks(batches):
            row, value = shingles(data, ends)
            has, _, size, node = _nodes(row, value)
            n, key = np.zeros(rows.num_rows, "i8"), np.zeros(rows.num_rows, "u8")
            n[has], key[has] = size, node
            ids = rows.column(0)
            yield pa.record_batch({"id": ids, "n": pa.array(n), "key": signed(key), "doc": pa.array(np.ones(rows.num_rows, bool))})
            fresh = np.zeros(len(node), bool)
            fresh[np.unique(node, return_index=True)[1]] = True  # copies count once
            fresh &= ~np.isin(node, known)
            sets.append(value[np.repeat(fresh, size)])
            known, held = np.r_[known, node[fresh]], held + len(sets[-1])
            if held >= STRETCH:
                yield from counted(sets, ids.type)
                sets, known, held = [], known[:0], 0
        if held:
            yield from counted(sets, ids.type)

    return docs.mapInArrow(run, f"id {id_type}, n long, key long, doc boolean")


def _levels(counts: DataFrame) -> Broadcast:
    """Frequency of the shingles of each slot, as a power of two, for all tasks.

    If there are too many frequent shingles for the table, it keeps the most frequent ones.
    """
    total = counts.groupBy("key").agg(F.sum("n").alias("n")).where("n > 3")
    level = F.least(F.floor(F.log2("n")), F.lit(31)).cast("int")
    total = stage(total.select(F.col("key").bitwiseAND(F.lit(SLOTS - 1)).alias("slot"), level.alias("level")), "shingle-levels")
    lowest, room = 32, SLOTS // 2
    for found, n in sorted(total.groupBy("level").count().collect(), reverse=True):  # at most 30 rows
        room -= n
        if room < 0:
            break
        lowest = found
    slots = total.where(F.col("level") >= lowest).groupBy("slot").agg(F.max("level").alias("level")).toArrow()
    levels = np.zeros(SLOTS, "u1")
    levels[slots["slot"].to_numpy()] = slots["level"].to_numpy()
    return counts.sparkSession.sparkContext.broadcast(levels)


def entries(docs: DataFrame, levels: Broadcast) -> DataFrame:
    """``key, node, n, at``: each node's first shingles that other nodes have among theirs, with their place."""

    def first_quarter(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        row, value = shingles(data, ends, levels.value)
        _, begin, size, node = _nodes(row, value)
        one = np.sort(np.unique(node, return_index=True)[1])  # copies in a block speak once
        begin, size, node = begin[one], size[one], node[one]
        count = size - (3 * size + 3) // 4 + 1
        at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return value[np.repeat(begin, count) + at], np.repeat(node, count), np.repeat(size, count), at

    def keys(rows: pa.RecordBatch, data: np.ndarray, ends: np.ndarray) -> dict[str, pa.Array]:
        return {"key": signed(first_quarter(data, ends)[0] & COUNTED)}

    repeated = send_keys(map_blocks(docs, keys, "key long").groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))

    def shared(rows: pa.RecordBatch, data: np.ndarray, ends: np.ndarray) -> dict[str, pa.Array]:
        key, node, size, at = first_quarter(data, ends)
        kept = among(repeated.value, key)
        return {"key": signed(key[kept]), "node": signed(node[kept]), "n": pa.array(size[kept].astype("i4")), "at": pa.array(at[kept].astype("i4"))}

    return stage(map_blocks(docs, shared, "key long, node long, n int, at int").distinct(), "shingle-entries")


def columns(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The entries of columns with several nodes, and each column's hub, the node with the fewest rarer shingles.

    Neighbouring shingles of a shared passage have the very same nodes. Of such columns the first says it all.
    """
    shared = found.groupBy("key").agg(F.count(F.lit(1)).alias("count"), F.bit_xor("node").alias("nodes"), F.min("at").alias("at")).where("count > 1")
    first = send_keys(shared.groupBy("count", "nodes").agg(F.min(F.struct("at", "key")).alias("first")).select("first.key"))

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(among(first.value, batch.column(0).to_numpy())))

    kept = stage(found.mapInArrow(chosen, found.schema), "shared-entries")
    hubs = kept.groupBy("key").agg(F.min(F.struct("at", "node", "n")).alias("hub"), F.count(F.lit(1)).alias("count")).where("count > 1")
    return kept, stage(hubs.select("key", "hub.*"), "shingle-hubs")


def _may_link(a: str, b: str) -> Column:
    """The overlap that is left from these places on can still reach the threshold."""
    left = F.least(F.col(f"{a}.n") - F.col(f"{a}.at"), F.col(f"{b}.n") - F.col(f"{b}.at"))
    return 7 * left >= 3 * (F.col(f"{a}.n") + F.col(f"{b}.n"))


def _pairs(found: DataFrame) -> DataFrame:
    return found.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def _sets(docs: DataFrame, nodes: DataFrame, name: str, made: Callable[[np.ndarray], bytes]) -> DataFrame:
    """``node, n`` and what ``made`` gives for the node's shingles, for the nodes in the column ``key`` of ``nodes``."""
    wanted = send_keys(nodes)

    def whole(rows: pa.RecordBatch, data: np.ndarray, ends: np.ndarray) -> dict[str, pa.Array]:
        row, value = shingles(data, ends)
        _, begin, size, node = _nodes(row, value)
        one = np.unique(node, return_index=True)[1]
        one = one[among(wanted.value, node[one])]
        return {"node": signed(node[one]), "n": pa.array(size[one]), name: pa.array([made(value[b : b + n]) for b, n in zip(begin[one], size[one])], pa.binary())}

    found = map_blocks(docs, whole, f"node long, n long, {name} binary")
    return found.groupBy("node").agg(F.first("n").alias("n"), F.first(name).alias(name))


def _profile(value: np.ndarray) -> bytes:
    """How many shingles lie in each block of columns; longer sets have more blocks."""
    blocks = 1 << max(3, (len(value) // PER_COUNT).bit_length())
    return np.minimum(np.bincount((value & np.uint64(blocks - 1)).astype("i8"), minlength=blocks), 255).astype("u1").tobytes()


def _most_shared(a: np.ndarray, b: np.ndarray) -> int:
    """The overlap that two profiles allow at most: in each block, the smaller of two counts."""
    a, b = (a, b) if len(a) <= len(b) else (b, a)
    return int(np.minimum(a.astype("i4"), b.reshape(-1, len(a)).sum(0, dtype="i4")).sum())


def _overlap(a: np.ndarray, b: np.ndarray) -> int:
    return len(np.intersect1d(a.view("u8"), b.view("u8"), assume_unique=True))


def _reaching(pairs: DataFrame, sets: DataFrame, name: str, count: Callable[[np.ndarray, np.ndarray], int]) -> DataFrame:
    """The ``pairs`` of nodes whose overlap by ``count`` reaches the threshold.

    Each pair takes the set of ``b`` to ``a``, whose own set is there once for each group of its pairs.
    """
    groups = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / GROUP).cast("int").alias("groups"))
    dealt = pairs.join(groups, "a").withColumn("part", F.pmod(F.xxhash64("b"), F.col("groups")).cast("int")).select("a", "part", "b")
    of_b = dealt.join(sets.select(F.col("node").alias("b"), F.col("n").alias("n_b"), F.col(name).alias("of_b")), "b")
    of_a = groups.join(sets.select(F.col("node").alias("a"), F.col("n").alias("n_a"), F.col(name).alias("of_a")), "a")
    of_a = of_a.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)))
    both = of_b.join(of_a, ["a", "part"]).select("a", "b", "n_a", "n_b", "of_a", "of_b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = (batch.column(2).to_numpy() + batch.column(3).to_numpy()).tolist()
            content = ([np.frombuffer(v.as_buffer(), "u1") for v in batch.column(k)] for k in (4, 5))
            kept = [7 * count(a, b) >= 3 * n for a, b, n in zip(*content, size)]
            yield batch.select([0, 1]).filter(pa.array(kept, pa.bool_()))

    return both.mapInArrow(compare, "a long, b long")


def linked(docs: DataFrame, pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Those of the written ``pairs`` of nodes whose whole sets are similar."""
    likely = stage(_reaching(pairs, profiles, "profile", _most_shared), "likely-pairs")
    sets = _sets(docs, likely.select(F.explode(F.array("a", "b")).alias("key")), "shingles", np.ndarray.tobytes)
    return stage(_reaching(likely, sets, "shingles", _overlap), "similar-pairs")


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_shingles, component_id`` per row: the smallest id that links lead to, itself included."""
    plain = texts(docs, id_col, text_col)
    made = stage(sets_and_counts(plain), "shingle-counts")
    found = entries(plain, _levels(made.where("not doc").select("key", "n")))
    found, hubs = columns(found)
    pairs = found.alias("x").join(hubs.alias("y"), "key").where((F.col("x.node") != F.col("y.node")) & _may_link("x", "y"))
    tried = stage(_pairs(pairs), "candidate-pairs")
    profiles = stage(_sets(plain, found.select(F.col("node").alias("key")), "profile", _profile), "profiles")
    links = linked(plain, tried, profiles)
    roots = components(links)

    # Columns that still hold several components: those outside the hub's are compared with all others.
    placed = found.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    placed = stage(placed, "shingle-components")
    several = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    main = stage(several.join(hubs, "key").join(roots, "node", "left").select("key", F.coalesce("root", "node").alias("main")), "shingle-main")
    odd = stage(placed.join(main, "key").where("root != main"), "shingle-outsiders")
    once = (F.col("y.root") == F.col("x.main")) | (F.col("x.node") < F.col("y.node"))
    rest = odd.alias("x").join(placed.alias("y"), "key").where((F.col("x.root") != F.col("y.root")) & once & _may_link("x", "y"))
    more = linked(plain, stage(_pairs(rest).join(tried, ["a", "b"], "left_anti"), "candidate-pairs"), profiles)
    if not more.isEmpty():
        roots = components(links.unionByName(more))

    rows = made.where("doc").join(roots, F.col("key") == F.col("node"), "left").select(
        "id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.coalesce("root", "key")).alias("root")
    )
    rows = stage(rows, "document-components")
    smallest = stage(rows.where("root is not null").groupBy("root").agg(F.min("id").alias("component_id")), "smallest-ids")
    alone = rows.where("root is null").select("id", "n_shingles", F.col("id").alias("component_id"))
    return rows.join(smallest, "root").select("id", "n_shingles", "component_id").unionByName(alone)


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without near copies: of each component the row with the smallest id.

    Ids should be unique: rows that repeat a dropped id all go, rows that repeat a kept one all stay.
    """
    gone = near_copies(docs, id_col, text_col).where("id != component_id").select(F.col("id").alias("__gone")).distinct()
    return docs.join(stage(gone, "near-copies"), docs[id_col] == F.col("__gone"), "left_anti")
