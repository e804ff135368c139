"""Helpers shared by the corpus operators: stored intermediate tables and choosing rows of a table."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs no earlier work, and values such as partition numbers stay
    what they were when written.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    store, inner = fs.FileSystem.from_uri(path)
    return store, inner.rstrip("/")


def text_of(name: str = "text") -> Column:
    """The text column, with null read as an empty text."""
    return F.coalesce(F.col(name), F.lit(""))


def text_key(name: str = "text") -> Column:
    """A 64-bit hash that, next to the document's id, tells rows with different texts apart."""
    return F.xxhash64(text_of(name))


def plain_words(text: Column) -> Column:
    """The words of a text: its longest runs of characters other than ASCII white space."""
    return F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def unused_name(df: DataFrame, wish: str) -> str:
    """``wish``, lengthened until no column of ``df`` has that name in either case."""
    taken = {c.lower() for c in df.columns}
    while wish.lower() in taken:
        wish += "_"
    return wish


def keep_rows(docs: DataFrame, chosen: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` named in ``chosen`` (``doc_id``, ``text_key``), each once, with all their columns.

    Rows repeated verbatim in id and text count as one row. Both the join and
    the removal of repeats use the same key, so texts are shuffled once.
    """
    a, b = unused_name(docs, "kept_id"), unused_name(docs, "kept_text")
    left = docs.withColumn(a, F.coalesce(F.col(id_col).cast("string"), F.lit("null"))).withColumn(b, text_key(text_col))
    right = chosen.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("null")).alias(a), F.col("text_key").alias(b))
    return left.join(right, [a, b], "left_semi").dropDuplicates([a, b]).drop(a, b)
