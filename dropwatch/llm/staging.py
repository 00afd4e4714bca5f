"""Intermediate tables in shared storage, and the columns of a text table by role."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropwatch.session import new_state_dir

#: One run of the white space that separates words: space, tab, line feed, vertical tab, form feed, return.
SPACES = r"[ \t-\r]+"
#: One word.
WORD = r"[^ \t-\r]+"


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    The written table survives lost executors and cuts the lineage. It stays until the
    folder is cleaned, since later lazy reads need it.
    """
    path = new_state_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def column(name: str) -> Column:
    """The column of exactly this name, dots and backticks included."""
    return F.col("`" + name.replace("`", "``") + "`")


def whole_row(docs: DataFrame) -> Column:
    """All columns of ``docs`` as one struct."""
    return F.struct(*[column(c) for c in docs.columns])


def texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the id and the text of each row, as ``id`` and ``text``; a null text is empty."""
    return docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
