"""Token files: each document's ids in Parquet list columns that readers can skip or read selectively.

Files hold documents in ascending id order. Token ids are dictionary or delta
encoded, row groups and pages have a set size, and Parquet's page indexes let
a reader fetch a range of documents, or only the counts, without the ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tables import text_of
from tessera.llm.tokens import text_encoder, text_slices, tokenizer_definition

TOKEN_FILE_SCHEMA = "file_no int, doc_id long, start_in_file long, n_tokens long, token_ids array<int>"
IDS = "token_ids.list.element"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int = 0,
    encoding: str = "dictionary",
    row_group_bytes: int = 32 << 20,
    page_bytes: int = 256 << 10,
) -> None:
    """Encode every whole text of ``docs`` (``doc_id``, ``text``) and write token files to ``path``.

    tokenizer: path of a tokenizer file. ``end_id`` is appended to each
    document. encoding: ``dictionary`` or ``delta``, for the ids.

    A null text is an empty one and gives only the end id. Null doc_ids come
    first, equal doc_ids in the order of a hash of their texts. Repeated rows
    all stay. An empty table gives files without rows. Other columns of
    ``docs`` are not read.
    """
    if encoding not in ("dictionary", "delta"):
        raise ValueError(f"encoding must be dictionary or delta, not {encoding!r}")
    definition = tokenizer_definition(tokenizer)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, file_no, start = text_encoder(definition), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        for batch in text_slices(batches, 1):
            ids = [x + end for x in encoder(batch.column(1).to_pylist())]
            n = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
            bounds = np.concatenate([[0], np.cumsum(n)])
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
            columns = [pa.array(np.full(len(ids), file_no, np.int32)), batch.column(0), pa.array(start + bounds[:-1]), pa.array(n), lists]
            yield pa.RecordBatch.from_arrays(columns, ["file_no", "doc_id", "start_in_file", "n_tokens", "token_ids"])
            start += int(bounds[-1])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text"))
    order = ["doc_id", F.xxhash64("text")]
    (
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(encode, TOKEN_FILE_SCHEMA)
        .write.option("parquet.block.size", row_group_bytes)
        .option("parquet.page.size", page_bytes)
        .option("parquet.writer.version", "PARQUET_2_0")
        .option("parquet.enable.dictionary", "false")
        .option(f"parquet.enable.dictionary#{IDS}", str(encoding == "dictionary").lower())
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the token files: doc_id, start (ids of all documents before it), n_tokens, token_ids.

    Starts follow from the files' own counts. A query that leaves out
    ``token_ids`` reads only the small columns.
    """
    files = spark.read.schema(TOKEN_FILE_SCHEMA).parquet(path)
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    # one row for each file, so it may be broadcast and numbered in one task
    offsets = files.groupBy("file_no").agg(F.sum("n_tokens").alias("n")).select("file_no", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    return files.join(F.broadcast(offsets), "file_no").select("doc_id", (F.col("offset") + F.col("start_in_file")).alias("start"), "n_tokens", "token_ids")


def with_checksum(tokens: DataFrame, ids: str = "token_ids", name: str = "ids_crc32") -> DataFrame:
    """Replace the id list by its unsigned CRC-32 over little-endian 32-bit ids."""
    rest = [c for c in tokens.columns if c != ids]

    def checksum(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(len(rest))
            data = memoryview(np.ascontiguousarray(lists.values.to_numpy(zero_copy_only=False), "<i4")).cast("B")
            bounds = lists.offsets.to_numpy()
            sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sums, pa.int64())], [*rest, name])

    types = dict(tokens.dtypes)
    return tokens.select(*rest, ids).mapInArrow(checksum, ", ".join(f"`{c}` {types[c]}" for c in rest) + f", {name} long")
