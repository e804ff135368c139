"""Exact duplicates, found by merging sorted runs of text digests in a tree.

Every task sorts the digests of its own documents into a run with one entry
for each digest. In each round the tasks pass their runs to a partner, which
merges ``fan_in`` of them at once. Runs are split by digest range, so even the
last round is spread over many tasks, and a text that makes up a third of the
corpus is one entry of each run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import keep_rows, stored, text_key, text_of

RUN_SCHEMA = "node int, range int, digest binary, characters long, keep_id long, n long"


def find_copies(docs: DataFrame, keep: str = "smallest", fan_in: int = 8, ranges: int = 256) -> DataFrame:
    """One row for each row of ``docs`` (``doc_id``, ``text``), with the copy of its text that stays.

    keep: the ``smallest`` or the ``largest`` doc_id stays. Columns: doc_id,
    keep_id, group_size, kept, text_sha256, text_key.

    Texts are equal if they are identical; a null text equals an empty one. A
    null doc_id only stays if the group has no other. Of rows repeated with the
    same doc_id and text, one is kept. An empty table gives no rows. Other
    columns of ``docs`` are not read.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be smallest or largest, not {keep!r}")
    digest = F.unhex(F.sha2(text_of(), 256))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), digest.alias("digest"), F.length(text_of()).cast("long").alias("characters"), text_key().alias("text_key"))
    # stored, so that texts are read and hashed once
    rows = stored(rows.groupBy("digest", "characters", "text_key", "doc_id").agg(F.count("*").alias("repeats")), "digests")
    groups = merge_runs(rows, keep, fan_in, ranges)
    # a very common text has as many rows here as documents; adaptive execution splits its join
    joined = rows.join(groups, ["digest", "characters"]).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("repeats").cast("int"))))
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)
    return joined.select("doc_id", "keep_id", F.col("n").alias("group_size"), kept.alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"), "text_key")


def drop_copies(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """``docs`` with one row of each text, all columns as they were; see ``find_copies``."""
    return keep_rows(docs, find_copies(docs, keep).filter("kept"))


def merge_runs(rows: DataFrame, keep: str, fan_in: int, ranges: int) -> DataFrame:
    """Merge the tasks' runs until one run for each digest range is left: digest, characters, keep_id, n."""
    first = F.conv(F.hex(F.substring("digest", 1, 2)), 16, 10).cast("int")
    tagged = rows.select(
        F.spark_partition_id().alias("node"), F.floor(first * ranges / 65536).cast("int").alias("range"), "digest", "characters", F.col("doc_id").alias("keep_id"), F.col("repeats").alias("n")
    )
    order, merge = ["node", "range", "digest", "characters"], merge_equal(keep)
    runs = stored(tagged.sortWithinPartitions(*order).mapInArrow(merge, RUN_SCHEMA), "digest-runs")
    nodes = (runs.agg(F.max("node")).first()[0] or 0) + 1
    while nodes > 1:
        nodes = -(-nodes // fan_in)
        partner = F.floor(F.col("node") / fan_in).cast("int")
        runs = runs.withColumn("node", partner).repartition("node", "range").sortWithinPartitions(*order).mapInArrow(merge, RUN_SCHEMA)
    return runs.select("digest", "characters", "keep_id", "n")


def merge_equal(keep: str):
    """A function that joins neighbouring entries of equal digest and length in sorted Arrow batches."""
    best, worst = (np.minimum, np.iinfo(np.int64).max) if keep == "smallest" else (np.maximum, np.iinfo(np.int64).min)

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            if held is not None:
                table = pa.concat_tables([held, table])
            table = table.combine_chunks()
            digests = np.array(table["digest"].to_pylist(), "S32")
            same = np.ones(len(digests) - 1, bool)
            for values in (digests, table["characters"].to_numpy(), table["node"].to_numpy()):
                same &= values[1:] == values[:-1]
            first = np.flatnonzero(np.concatenate([[True], ~same]))
            keep_id = best.reduceat(table["keep_id"].fill_null(worst).to_numpy(), first)
            merged = table.take(pa.array(first))
            merged = merged.set_column(4, "keep_id", pa.array(keep_id, mask=keep_id == worst))
            merged = merged.set_column(5, "n", pa.array(np.add.reduceat(table["n"].to_numpy(), first)))
            # the last entry may go on in the next batch
            held = merged.slice(merged.num_rows - 1)
            yield from merged.slice(0, merged.num_rows - 1).to_batches()
        if held is not None:
            yield from held.to_batches()

    return merge
