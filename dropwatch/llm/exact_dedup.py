"""Exact de-duplication of texts with a two-pass Bloom filter.

The first pass counts the filter slots that the text hashes hit and keeps, as one bit array, the
slots that two or more rows hit. In the second pass a row whose slots are all in that array may have
a twin and is shuffled to be grouped with equal texts; every other row is certainly unique and
passes straight through. Everything runs as built-in Spark expressions.

The bit array has a fixed size (``filter_bits``), so it can be shipped to every task. More rows than
it can tell apart only make more rows take the shuffle; the result never changes.

Cases: a null text counts as empty, and empty texts are copies of each other. A null id sorts after
all others, so such a row stays only if its whole group has no id. An empty table gives an empty
result. Other columns of any name are carried unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropwatch.llm.bits import BITS, is_set, words_of
from dropwatch.llm.staging import SPACES, stage, whole_row

SLOTS_PER_ROW = 3


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def _slots(key: Column, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(i)), F.lit(bits)) for i in range(SLOTS_PER_ROW)]


def repeated_slots(keys: DataFrame, bits: int) -> DataFrame:
    """One row with ``words``: the slots hit by two or more rows of ``keys.key``, 64 to a long."""
    hits = keys.select(F.explode(F.array_distinct(F.array(*_slots(F.col("key"), bits)))).alias("slot"))
    return words_of(hits.groupBy("slot").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1"), bits)


def may_repeat(key: Column, filter_row: DataFrame, bits: int) -> Column:
    """True where every slot of ``key`` was hit by two or more rows."""
    words, found = filter_row.scalar(), F.lit(True)
    for slot in _slots(key, bits):
        found = found & is_set(words, slot)
    return found


def _tagged(docs: DataFrame, id_col: str, text_col: str, filter_bits: int, row: Column | None = None) -> DataFrame:
    """Id and text digest of each row, with ``maybe`` true where the text may occur again."""
    hashed = docs.select(
        F.col(id_col).alias("id"),
        F.sha2(normalised(F.col(text_col)), 256).alias("digest"),
        *([row.alias("row")] if row is not None else []),
    )
    seen = stage(repeated_slots(hashed.select(F.col("digest").alias("key")), filter_bits), "repeated-slots")
    return hashed.withColumn("maybe", may_repeat(F.col("digest"), seen, filter_bits))


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                filter_bits: int = BITS) -> DataFrame:
    """Decide for every row whether it stays: ``id, keep_id, group_size, kept, digest``.

    Of equal texts the row with the smallest id stays. Rows that repeat an id decide alike.
    """
    # The digests are a small table: written once, so that no later step reads the texts again.
    tagged = stage(_tagged(docs, id_col, text_col, filter_bits), "text-digests")
    single = tagged.where(~F.col("maybe")).select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "digest"
    )
    repeated = tagged.where("maybe")
    groups = stage(
        repeated.groupBy("digest").agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")), "copy-groups"
    )
    grouped = repeated.join(groups, "digest").select(
        "id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
    )
    return single.unionByName(grouped)


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                filter_bits: int = BITS) -> DataFrame:
    """The rows of ``docs`` without copies: one row per distinct text, that with the smallest id."""
    tagged = _tagged(docs, id_col, text_col, filter_bits, whole_row(docs))
    first = F.min_by("row", F.struct(F.col("id").isNull(), F.col("id")))
    repeated = tagged.where("maybe").groupBy("digest").agg(first.alias("row"))
    return tagged.where(~F.col("maybe")).select("row.*").unionByName(repeated.select("row.*"))
