"""Reading the project's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

IMAGE_RECORDS = "image_records"
MESSAGE_LINES = "message_lines"
SHARD_FILES = "shard_files"
PREDICTION_LOG = "prediction_log"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_written(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the columns of ``schema`` from a table that a job writes, in that order and without other partition columns.

    A table without any rows or files is empty, not an error.
    """
    names = (StructType.fromDDL(schema) if isinstance(schema, str) else schema).names
    try:
        return spark.read.schema(schema).parquet(path).select(*names)
    except AnalysisException as missing:
        # a stream writes its table with the first batch that has rows
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
