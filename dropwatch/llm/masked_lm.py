"""Scores of texts by a small masked language model.

A model with one word of context on each side predicts every word of a text as if it were masked. The
sum of the log-probabilities is the text's score; prose that reads like the corpus scores high, lists,
shouting, shuffled words and words that the corpus hardly knows score low.

A word's probability has two factors. A network gives that of its class between the classes of its
neighbours: there are ``CLASSES`` classes, the most frequent words have one of their own, the others are
told apart by their endings. The network is fitted with numpy, on the Spark driver, to one table of
counts to which every task contributes. The second factor is the word's share of its class. It comes
from the vocabulary, a written table of all words of the corpus and their counts.

All tasks get the counts of up to ``COMMON`` common words; the others are looked up by a join. A word
that the corpus lacks counts like one that it holds once.

Cases: a null or empty text has no words and scores 0. Null ids and repeated rows are scored like others.
An empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropwatch.llm.hashing import Hashes, map_blocks, signed, text_blocks, words
from dropwatch.llm.staging import stage, texts

#: Classes of words. Class 0 stands for the edge of a text, the next ``FREQUENT`` for single words.
CLASSES = 96
FREQUENT = 47
#: Words whose counts all tasks get (16 MB).
COMMON = 1 << 20
HIDDEN = 32
STEPS = 400


class Model(NamedTuple):
    """``vocabulary`` has a row ``word, n`` for each word of the corpus, by its hash."""

    vocabulary: DataFrame
    frequent: np.ndarray
    log_p: np.ndarray
    class_size: np.ndarray


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n``: every word of the corpus by its hash, and how often it occurs."""

    def found(rows: pa.RecordBatch, data: np.ndarray, ends: np.ndarray) -> dict[str, pa.Array]:
        word, n = np.unique(Hashes(data, 0).of(*words(data, ends)), return_counts=True)
        return {"word": signed(word), "n": pa.array(n)}

    return stage(map_blocks(docs.select("text"), found, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "vocabulary")


def count_cells(docs: DataFrame, frequent: np.ndarray) -> np.ndarray:
    """How often each class stands between each two: each task adds its texts up before anything is shuffled."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES**3, "i8")
        for _, data, ends in text_blocks(batches):
            total += np.bincount(cells(*classes(data, ends, frequent)[:2]), minlength=len(total))
        cell = np.flatnonzero(total)
        for at in range(0, len(cell), 100_000):
            part = cell[at : at + 100_000]
            yield pa.record_batch({"cell": pa.array(part.astype("i4")), "n": pa.array(total[part])})

    found = docs.select("text").mapInArrow(task, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(CLASSES**3, "i8")
    total[found["cell"].to_numpy()] = found["n"].to_numpy()
    return total


def place(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted value stands in the sorted ``keys``, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), "i8"), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def classes(data: np.ndarray, ends: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, class and hash of every word; ``frequent`` has the sorted hashes of words with their own class."""
    start, end = words(data, ends)
    word = Hashes(data, 0).of(start, end).view("i8")
    at, own = place(frequent, word)
    last, before = data[end - 1].astype("i8"), np.where(end - start > 1, data[end - 2], 0).astype("i8")
    ending = 1 + FREQUENT + (31 * before + last) % (CLASSES - 1 - FREQUENT)
    return np.searchsorted(ends, start, "right"), np.where(own, 1 + at, ending), word


def cells(text: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The cell of the count table for each word between its neighbours."""
    same = text[1:] == text[:-1]
    left, right = np.zeros_like(word), np.zeros_like(word)
    left[1:], right[:-1] = np.where(same, word[:-1], 0), np.where(same, word[1:], 0)
    return (left * CLASSES + right) * CLASSES + word


def fit(counts: np.ndarray, seed: int = 7) -> np.ndarray:
    """Log-probability of each word class for each pair of neighbours, from a network fitted by Adam."""
    counts = counts.reshape(CLASSES * CLASSES, CLASSES).astype("f4")
    seen, share = counts.sum(1, keepdims=True), max(1.0, float(counts.sum()))
    left, right = np.divmod(np.arange(CLASSES * CLASSES), CLASSES)
    rng = np.random.default_rng(seed)
    weights = [rng.normal(0, s, shape).astype("f4") for s, shape in ((0.5, (CLASSES, HIDDEN)), (0.5, (CLASSES, HIDDEN)), (0.1, (HIDDEN, CLASSES)))]
    weights.append(np.log((counts.sum(0) + 1) / (counts.sum() + CLASSES)).astype("f4"))
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]

    def forward() -> tuple[np.ndarray, np.ndarray]:
        hidden = np.tanh(weights[0][left] + weights[1][right])
        logits = hidden @ weights[2] + weights[3]
        logits -= logits.max(1, keepdims=True)
        return hidden, logits - np.log(np.exp(logits).sum(1, keepdims=True))

    for step in range(1, STEPS + 1):
        hidden, log_p = forward()
        error = (np.exp(log_p) * seen - counts) / share
        back = (error @ weights[2].T) * (1 - hidden * hidden)
        grid = back.reshape(CLASSES, CLASSES, HIDDEN)
        for w, (m, v), g in zip(weights, moments, (grid.sum(1), grid.sum(0), hidden.T @ error, error.sum(0))):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return forward()[1].reshape(-1)


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Model:
    """The vocabulary and the network, from all texts."""
    plain = texts(docs, id_col, text_col)
    vocabulary = count_words(plain)
    top = vocabulary.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    frequent = np.sort(top["word"].to_numpy())
    counts = count_cells(plain, frequent)
    return Model(vocabulary, frequent, fit(counts), counts.reshape(-1, CLASSES).sum(0))


def common_words(vocabulary: DataFrame, most: int) -> tuple[int, np.ndarray, np.ndarray]:
    """The count from which on words are common, so that ``most`` are at most, and their sorted hashes and counts."""
    level = F.floor(F.log2("n")).cast("int")
    least, held = 63, 0
    for row in vocabulary.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        held += row["count"]
        if held > most:
            break
        least = row["level"]
    found = vocabulary.where(level >= least).toArrow()
    word, n = found["word"].to_numpy(), found["n"].to_numpy()
    order = np.argsort(word)
    return least, word[order], n[order]


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text", common: int = COMMON) -> DataFrame:
    """``id, n_words, log_prob, mean_log_prob`` per row."""
    plain = texts(docs, id_col, text_col)
    least, known, n_known = common_words(model.vocabulary, common)
    # A word's share of its class, with one count set aside for words that the corpus lacks.
    shared = docs.sparkSession.sparkContext.broadcast((model.frequent, model.log_p, np.log(model.class_size + 1), known, np.log(n_known)))

    def scored(rows: pa.RecordBatch, data: np.ndarray, ends: np.ndarray) -> dict[str, pa.Array]:
        frequent, log_p, log_size, known, log_n = shared.value
        text, kind, word = classes(data, ends, frequent)
        at, common = place(known, word)
        value = log_p[cells(text, kind)] - log_size[kind]
        value[common] += log_n[at[common]]
        n, total = (np.bincount(text, weights=w, minlength=rows.num_rows) for w in (None, value))
        rare, owner = word[~common], text[~common]
        row = rows.column(rows.schema.get_field_index("row"))
        return {
            "row": pa.concat_arrays([row, row.take(pa.array(owner))]),
            "id": pa.concat_arrays([rows.column(0), pa.nulls(len(rare), rows.column(0).type)]),
            "n_words": pa.concat_arrays([pa.array(n.astype("i8")), pa.nulls(len(rare), pa.int64())]),
            "log_prob": pa.concat_arrays([pa.array(total.astype("f8")), pa.nulls(len(rare), pa.float64())]),
            "word": pa.concat_arrays([pa.nulls(rows.num_rows, pa.int64()), pa.array(rare)]),
        }

    id_type = plain.schema["id"].dataType.simpleString()
    found = map_blocks(plain.withColumn("row", F.monotonically_increasing_id()), scored, f"row long, id {id_type}, n_words long, log_prob double, word long")
    found = stage(found, "word-scores")
    # The logarithm of one is 0, so words that occur once add nothing. Decimals add up the same in any order.
    others = model.vocabulary.where((F.col("n") > 1) & (F.floor(F.log2("n")) < least))
    added = found.where("word is not null").join(others, "word").groupBy("row").agg(F.sum(F.ln("n").cast("decimal(18,12)")).cast("double").alias("added"))
    log_prob = F.col("log_prob") + F.coalesce("added", F.lit(0.0))
    return found.where("word is null").join(added, "row", "left").select(
        "id", "n_words", log_prob.alias("log_prob"), (log_prob / F.greatest("n_words", F.lit(1))).alias("mean_log_prob")
    )
