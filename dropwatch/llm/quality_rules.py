"""Quality rules for text: a table of thresholds compiled into one Spark projection.

Each rule bounds one ratio of a document: word length, symbols, stop words or repeated lines. The
measures and the verdict are built-in Spark expressions over the row alone, so nothing is shuffled.

Cases: a null or empty text has no words and is rejected. A null id, repeated rows and other columns
are carried as they are. An empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropwatch.llm.staging import WORD, whole_row

#: Characters that mark tables, menus and markup rather than prose.
SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\x0b\x0c\r"

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in is that it for was on are as with be at this have from or by an not but "
    "le la les des et un une du que dans est pour qui sur par au de en ne pas "
    "der die das und den von zu mit sich ist im dem nicht ein eine auf für "
    "el los las y del se por con una su para es lo como más"
).split()


@dataclass(frozen=True)
class Rule:
    """Keep a document only while ``low <= measure / per <= high``."""

    name: str
    measure: str
    per: str
    low: float = 0.0
    high: float = float("inf")


RULES = (
    Rule("word_length", "word_chars", "n_words", low=2.0, high=20.0),
    Rule("symbols", "n_symbols", "n_words", high=0.1),
    Rule("stop_words", "n_stop_words", "n_words", low=0.02),
    Rule("repeated_lines", "n_dup_lines", "n_lines", high=0.5),
)


def _count_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def measures(docs: DataFrame, id_col: str, text_col: str, *carried: Column) -> DataFrame:
    """Counts per document that the rules compare.

    ``n_dup_lines`` counts lines with a word that equal an earlier line; ``n_repeat_words`` counts the
    words inside three-word windows that occur twice or more in the text.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = docs.select(
        F.col(id_col).alias("id"), *carried,
        F.regexp_extract_all(text, F.lit(WORD), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
        (F.length(text) - _count_of(text, WHITE_SPACE)).cast("long").alias("word_chars"),
        _count_of(text, SYMBOLS).cast("long").alias("n_symbols"),
    )
    kept = ["id", *words.columns[1:-4], "word_chars", "n_symbols"]
    counted = words.select(
        *kept,
        F.size("words").cast("long").alias("n_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("words", lambda w: w.isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    kept = [c for c in counted.columns if c != "hashes"]
    # Windows sorted by their hash: equal ones are neighbours, which keeps long texts at n log n.
    windows = counted.select(*kept, F.sort_array(F.transform(
        F.when(F.size("hashes") > 2, F.slice("hashes", 1, F.size("hashes") - 2)).otherwise(F.slice("hashes", 1, 0)),
        lambda h, i: F.struct(F.xxhash64(h, F.get("hashes", i + 1), F.get("hashes", i + 2)).alias("h"), i.alias("at")),
    )).alias("windows"))
    same = lambda w, i: F.coalesce(F.get("windows", i).getField("h") == w.getField("h"), F.lit(False))
    places = windows.select(*kept, F.sort_array(F.transform(
        F.filter("windows", lambda w, i: same(w, i - 1) | same(w, i + 1)), lambda w: w.getField("at")
    )).alias("places"))
    # Each repeated window adds the words up to the next one, three at most.
    added = F.transform("places", lambda p, i: F.least(F.lit(3), F.coalesce(F.get("places", i + 1) - p, F.lit(3))))
    return places.select(*kept, F.aggregate(added, F.lit(0).cast("long"), lambda a, b: a + b).alias("n_repeat_words"))


def passes(rules: tuple[Rule, ...] = RULES) -> Column:
    """The whole table of rules as one condition over the measures."""
    kept = F.lit(True)
    for rule in rules:
        ratio = F.try_divide(F.col(rule.measure), F.col(rule.per))
        kept = kept & F.coalesce(ratio.between(rule.low, rule.high), F.lit(False))
    return kept


def base_failed(min_words: int = 50, max_repeat_percent: int = 50) -> Column:
    """Too short, or mostly repeated phrases."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document: ``id``, its measures, ``base_failed`` and ``kept``."""
    judged = measures(docs, id_col, text_col).withColumn("base_failed", base_failed())
    return judged.withColumn("kept", ~F.col("base_failed") & passes(rules))


def keep_good(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` that pass, with their own columns."""
    row = whole_row(docs).alias("row")
    # A filter may not move below a column such as this one. Otherwise the planner would write the whole
    # computation of each measure into the condition, once for every use.
    measured = measures(docs, id_col, text_col, row).withColumn("place", F.monotonically_increasing_id())
    return measured.where((F.col("place") >= 0) & ~base_failed() & passes(rules)).select("row.*")
