"""Positions and rolling windows over ordered rows without a single-task window.

A window partitioned by a coarse key (one model, say) sends that key's whole
series through one task. Here the rows are range-partitioned on the full
ordering instead, so Spark balances the ranges by sampling however skewed the
keys are; each partition numbers its own rows, and a prefix sum over the
per-partition counts (one row per partition) turns those into global
positions. The sorted table is checkpointed first so that every later read
sees the same partitions.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_root


def global_position(df: DataFrame, order: Sequence[str], name: str = "position") -> DataFrame:
    """Add a 0-based position of each row in ``order`` (which should be a total order)."""
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = df.repartitionByRange(parts, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    tagged = ordered.withColumn("_part", F.spark_partition_id())
    local = tagged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)) - 1)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    # one row per partition: a size bound that holds at any scale
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_part", "_local", "_offset")
    )


def rolling_mean(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, rows: int,
    mean_name: str = "rolling_mean", size_name: str = "window_size",
) -> DataFrame:
    """Mean of ``value`` over each row and up to ``rows - 1`` rows before it within its key, in ``order``.

    Each row sends its value forward to the next ``rows - 1`` positions; one
    aggregation per target position then gives the mean and how many rows it
    covers. Keys are unique positions, so no group is larger than ``rows``.
    """
    positioned = global_position(df, [*keys, *order], "_pos")
    ahead = F.explode(F.sequence(F.lit(0), F.lit(rows - 1))).alias("_ahead")
    sent = positioned.select(*keys, "_pos", F.col(value).alias("_v"), ahead).select(
        *keys, (F.col("_pos") + F.col("_ahead")).alias("_pos"), "_v")
    windows = sent.groupBy(*keys, "_pos").agg(F.avg("_v").alias(mean_name), F.count(F.lit(1)).cast("int").alias(size_name))
    return positioned.join(windows, [*keys, "_pos"]).drop("_pos")
