"""Which 64-bit keys may occur more than once, as a bit array of fixed size for every task.

A key outside the array is certainly unique, so its rows need no shuffle. The array doesn't grow with
the data: more repeated keys than it can tell apart only let more rows through to the exact steps.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 8 MB: separates some ten million repeated keys well.
BITS = 1 << 26


def send_keys(keys: DataFrame, bits: int = BITS) -> Broadcast:
    """Send the bits of the long column ``key`` to all tasks. The driver gets ``bits / 64`` rows at most."""
    slot = F.col("key").bitwiseAND(F.lit(bits - 1))
    words = keys.select(slot.alias("slot")).groupBy(F.expr("slot div 64").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("bits")
    ).toArrow()
    array = np.zeros(bits // 64, "i8")
    array[words["word"].to_numpy()] = words["bits"].to_numpy()
    return keys.sparkSession.sparkContext.broadcast(array.view("u1"))


def among(array: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """True for each 64-bit key whose bit is set."""
    slot = keys.view("u8") & np.uint64(8 * len(array) - 1)
    return (array[(slot >> np.uint64(3)).astype("i8")] >> (slot & np.uint64(7)).astype("u1")) & 1 == 1


def words_of(slots: DataFrame, bits: int = BITS) -> DataFrame:
    """One row with ``words``: the bits of the column ``slot``, 64 to a long, for use in Spark expressions."""
    hit = slots.groupBy(F.expr("slot div 64").alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("bits"))
    blank = slots.sparkSession.range(bits // 64).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits"))
    whole = hit.unionByName(blank).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    return whole.agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).getField("bits").alias("words"))


def is_set(words: Column, slot: Column) -> Column:
    """True where the bit ``slot`` of the array is set."""
    word = F.get(words, F.floor(slot / 64).cast("int"))
    return F.call_function("shiftrightunsigned", word, (slot % 64).cast("int")).bitwiseAND(F.lit(1).cast("long")) == 1
