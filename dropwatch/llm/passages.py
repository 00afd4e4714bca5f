"""Removal of passages that occur more than once in a corpus, byte for byte.

A byte goes if it lies in a string of ``WINDOW`` bytes that also starts anywhere else, in the same
document or another. The suffixes of all texts are grouped like in a radix sort that begins with the
most significant digit and stops at a depth of ``WINDOW`` bytes:

1. The first digit of a suffix is the ``GRAM``-byte string with the smallest hash among its first
   ``WINDOW`` bytes. Neighbouring suffixes share it, so a text has one row for some seventy of them.
2. The second digit covers all suffixes of such a row at once: the bytes from the first to the end of
   the last. Rows that agree hold only repeated strings and are done.
3. Only where rows agree in the first digit and differ in the second are suffixes told apart by their
   whole ``WINDOW`` bytes. One copy of each such stretch of bytes is enough, and neighbouring suffixes
   are dropped together when the bytes that they share occur only once.

After each pass, groups of one are dropped. Digits are compared by their 64-bit hashes.

Cases: a null or empty text has nothing to remove. A row that occurs twice repeats itself wholly.
Null ids are allowed. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropwatch.llm.bits import among, is_set, send_keys, words_of
from dropwatch.llm.hashing import BLOCK, Hashes, hashed, map_blocks, mixed, signed
from dropwatch.llm.staging import stage, texts, whole_row

WINDOW = 200
GRAM = 50
#: Strings that are ruled out together when the bytes they share are unique.
TOGETHER = 8
SPANS = T.ArrayType(T.StructType().add("start", "long").add("end", "long"))
#: Bits that tell which documents have spans (1 MB).
SPAN_BITS = 1 << 23
#: Low bits of a value that give way to its place in a block.
PLACE = (1 << (BLOCK + WINDOW).bit_length()) - 1


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Place of the smallest value in each stretch of ``width`` values; the first of those that agree in all but the low bits."""
    best, span = values & np.uint64(~PLACE & (1 << 64) - 1) | np.arange(len(values), dtype="u8"), 1
    while span < width:
        step = min(span, width - span)
        best = np.minimum(best[:-step], best[step:])
        span += step
    return (best & np.uint64(PLACE)).astype("i8")


def digits(data: np.ndarray, ends: np.ndarray, piece: int = BLOCK) -> tuple[np.ndarray, ...]:
    """First digits of all suffixes of the texts that end at ``ends`` in ``data``.

    Returns for each row: its text, the first and the last suffix, the digit's place and its hash.
    """
    none = np.empty(0, "i8")
    if len(data) < WINDOW:
        return none, none, none, none, none.astype("u8")
    # A long text is taken in pieces that overlap by one string; a row that spans two pieces is joined again.
    pieces = [_digits(data[at : at + piece + WINDOW - 1], at, ends) for at in range(0, len(data) - WINDOW + 1, piece)]
    text, first, last, place, gram = (np.concatenate(x) for x in zip(*pieces))
    new = np.r_[True, (place[1:] != place[:-1]) | (text[1:] != text[:-1])][: len(first)]
    begin = np.flatnonzero(new)
    return text[new], first[new], last[np.r_[begin[1:], len(first)][: len(begin)] - 1], place[new], gram[new]


def _digits(data: np.ndarray, at: int, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """The same for a piece of the data that begins at ``at``."""
    gram = Hashes(data, 0).of(slice(len(data) - GRAM + 1), slice(GRAM, None))
    place = _smallest(gram, WINDOW - GRAM + 1)
    suffix = at + np.arange(len(place))
    text = np.repeat(np.arange(len(ends)), np.diff(np.clip(ends, at, at + len(place)), prepend=at))
    whole = suffix + WINDOW <= ends[text]
    new = np.r_[True, (place[1:] != place[:-1]) | (text[1:] != text[:-1]) | (whole[1:] != whole[:-1])]
    first = np.flatnonzero(new)
    last = np.r_[first[1:], len(place)] - 1
    kept = whole[first]
    first, last = first[kept], last[kept]
    return text[first], at + first, at + last, at + place[first], gram[place[first]]


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``id, version, spans`` of texts with repeated strings; spans are (start, end) in bytes and may overlap."""

    def first_digits(rows: pa.RecordBatch, data: np.ndarray, ends: np.ndarray) -> dict[str, pa.Array]:
        keys, counts = np.unique(digits(data, ends)[4], return_counts=True)
        return {"key": signed(keys), "n": pa.array(counts)}

    repeated = map_blocks(docs, first_digits, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where("n > 1")
    shared = send_keys(repeated)

    def stretch_keys(data: np.ndarray, first: np.ndarray, last: np.ndarray, place: np.ndarray) -> np.ndarray:
        shape = (last - first).astype("u8") * np.uint64(1 << 20) + (place - first).astype("u8")
        return mixed(hashed(data, first, last + WINDOW, 1) + shape)

    def second_digits(rows: pa.RecordBatch, data: np.ndarray, ends: np.ndarray) -> dict[str, pa.Array]:
        text, first, last, place, gram = digits(data, ends)
        kept = among(shared.value, gram)
        text, first, last, place, gram = (x[kept] for x in (text, first, last, place, gram))
        start = np.r_[0, ends][text]
        return {
            "id": rows.column(0).take(pa.array(text)), "version": rows.column(1).take(pa.array(text)),
            "gram": signed(gram), "stretch": signed(stretch_keys(data, first, last, place)),
            "first": pa.array((first - start).astype("i4")), "last": pa.array((last - start).astype("i4")),
        }

    # Places fit 32 bits: one text is far below 2 GB.
    id_type = docs.schema["id"].dataType.simpleString()
    rows = stage(map_blocks(docs, second_digits, f"id {id_type}, version int, gram long, stretch long, first int, last int"), "passage-rows")
    stretches = stage(rows.groupBy("gram", "stretch").agg(F.count(F.lit(1)).alias("n")), "passage-stretches")
    several = stretches.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    differing = send_keys(several.select(F.col("gram").alias("key")))
    done = stretches.where("n > 1").select("stretch")

    def contents(rows: pa.RecordBatch, data: np.ndarray, ends: np.ndarray) -> dict[str, pa.Array]:
        _, first, last, place, gram = digits(data, ends)
        kept = among(shared.value, gram)
        kept[kept] = among(differing.value, gram[kept])
        first, last, place = first[kept], last[kept], place[kept]
        keys, one = np.unique(stretch_keys(data, first, last, place), return_index=True)
        return {"stretch": signed(keys), "digit": pa.array((place - first)[one].astype("i4")),
                "content": pa.array([data[a : b + WINDOW].tobytes() for a, b in zip(first[one], last[one])], pa.binary())}

    # Equal stretches hold the same strings: one of them speaks for all.
    stretch_bytes = map_blocks(docs, contents, "stretch long, digit int, content binary").groupBy("stretch").agg(
        F.first("digit").alias("digit"), F.first("content").alias("text")
    )
    stretch_bytes = stage(stretch_bytes, "passage-stretch-bytes")

    def strings_of(rows: pa.RecordBatch, data: np.ndarray, ends: np.ndarray) -> tuple[Hashes, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For each string: its row, its number there, its place in ``data``, and the hash of the bytes shared by its neighbours."""
        starts = np.r_[0, ends[:-1]]
        count = ends - starts - WINDOW + 1
        row = np.repeat(np.arange(len(count)), count)
        nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        digit = starts[row] + rows.column(1).to_numpy()[row]
        at = starts[row] + nth
        shared_start = digit - (digit - at) // TOGETHER * TOGETHER
        hashes = Hashes(data, 1)
        return hashes, row, nth, at, hashes.of(shared_start, shared_start - TOGETHER + 1 + WINDOW)

    def shared_bytes(rows: pa.RecordBatch, data: np.ndarray, ends: np.ndarray) -> dict[str, pa.Array]:
        _, row, _, _, core = strings_of(rows, data, ends)
        new = np.r_[True, (core[1:] != core[:-1]) | (row[1:] != row[:-1])][: len(core)]
        return {"key": signed(core[new])}

    cores = map_blocks(stretch_bytes, shared_bytes, "key long").groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    repeated_cores = send_keys(cores)

    def strings(known: Broadcast | None = None) -> DataFrame:
        def whole_strings(rows: pa.RecordBatch, data: np.ndarray, ends: np.ndarray) -> dict[str, pa.Array]:
            hashes, row, nth, at, core = strings_of(rows, data, ends)
            kept = among(repeated_cores.value, core)
            string, row, nth = hashes.of(at[kept], at[kept] + WINDOW), row[kept], nth[kept]
            if known is not None:
                kept = among(known.value, string)
                string, row, nth = string[kept], row[kept], nth[kept]
            return {"string": signed(string), "stretch": rows.column(0).take(pa.array(row)), "nth": pa.array(nth.astype("i4"))}

        return map_blocks(stretch_bytes, whole_strings, "string long, stretch long, nth int")

    common = strings().groupBy("string").agg(F.min("stretch").alias("a"), F.max("stretch").alias("b")).where("a != b").select("string")
    common = stage(common, "passage-common-strings")
    matched = strings(send_keys(common.withColumnRenamed("string", "key"))).join(common, "string")
    parts = matched.groupBy("stretch").agg(F.collect_set("nth").alias("nths"))
    # A stretch found twice is repeated from its first string to its last; of others, single strings are.
    found = done.withColumn("nths", F.lit(None).cast("array<int>")).unionByName(parts.join(done, "stretch", "left_anti"))
    found = stage(found, "passage-findings")
    spans = F.when(F.col("nths").isNull(), F.array(F.struct(F.col("first").alias("start"), (F.col("last") + WINDOW).alias("end")))).otherwise(
        F.transform("nths", lambda n: F.struct((F.col("first") + n).alias("start"), (F.col("first") + n + WINDOW).alias("end")))
    )
    return rows.join(found, "stretch").select("id", "version", spans.alias("spans")).groupBy("id", "version").agg(
        F.flatten(F.collect_list("spans")).alias("spans")
    )


def _cut(content: bytes, spans: list[dict] | None) -> tuple[list[bytes], list[dict]]:
    """The stretches of bytes outside all spans, and the spans with overlapping and touching ones joined."""
    joined: list[dict] = []
    for span in sorted(spans or [], key=lambda s: s["start"]):
        if joined and span["start"] <= joined[-1]["end"]:
            joined[-1]["end"] = max(joined[-1]["end"], span["end"])
        else:
            joined.append(dict(span))
    ends = [0, *(s["end"] for s in joined)]
    return [content[a:b] for a, b in zip(ends, [*(s["start"] for s in joined), len(content)])], joined


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", row_col: str | None = None) -> DataFrame:
    """``id, n_bytes, kept, spans`` per row: the bytes that stay, and where the others were.

    With ``row_col``, that column is carried along as ``row``, and ``kept`` is text: a character that
    a span cuts in two goes as a whole.
    """
    carried = [F.col(row_col).alias("row")] if row_col else []
    plain = texts(docs, id_col, text_col).withColumn("version", F.hash("text")).select("id", "version", "text")
    spans = stage(repeated_spans(plain), "passage-spans").select(F.col("id").alias("of"), F.col("version").alias("of_version"), "spans")
    text = F.coalesce(F.col(text_col), F.lit(""))
    whole = docs.select(F.col(id_col).alias("id"), F.hash(text).alias("version"), text.alias("text"), *carried)
    # Only texts that may have spans are shuffled to meet them; the others pass straight through.
    slot = lambda *key: F.pmod(F.xxhash64(*key), F.lit(SPAN_BITS))
    marked = stage(words_of(spans.select(slot("of", "of_version").alias("slot")), SPAN_BITS), "passage-documents")
    maybe = is_set(marked.scalar(), slot("id", "version"))
    joined = whole.where(maybe).join(spans, F.col("id").eqNullSafe(F.col("of")) & (F.col("version") == F.col("of_version")), "left")
    nothing = F.lit(None).cast(joined.schema["spans"].dataType).alias("spans")
    joined = joined.drop("of", "of_version").unionByName(whole.where(~maybe).select("*", nothing))
    names = ["id", *(["row"] if row_col else [])]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = pa.table(batch.slice(at, 512))
                content = part["text"].cast(pa.binary()).to_pylist()
                cut = [_cut(*x) for x in zip(content, part["spans"].to_pylist())]
                columns = {n: part[n].combine_chunks() for n in names}
                columns["n_bytes"] = pa.array([len(x) for x in content], pa.int64())
                if row_col:
                    columns["kept"] = pa.array(["".join(y.decode("utf-8", "ignore") for y in x[0]) for x in cut], pa.string())
                else:
                    columns["kept"] = pa.array([b"".join(x[0]) for x in cut], pa.binary())
                columns["spans"] = pa.array([x[1] for x in cut], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
                yield from pa.table(columns).to_batches()

    schema = T.StructType([joined.schema[n] for n in names])
    schema = schema.add("n_bytes", "long").add("kept", "string" if row_col else "binary").add("spans", SPANS)
    return joined.select(*names, "text", "spans").mapInArrow(apply, schema)


def remove_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the repeated passages taken out of its texts; a null text stays null."""
    packed = docs.select(whole_row(docs).alias("row"), docs[id_col].alias("id"), docs[text_col].alias("text"))
    clean = without_repeats(packed, "id", "text", row_col="row")
    return clean.select(*[
        F.when(F.col("row").getField(c).isNull(), F.lit(None)).otherwise(F.col("kept")).alias(c) if c == text_col else F.col("row").getField(c).alias(c)
        for c in docs.columns
    ])
