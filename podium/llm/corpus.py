"""Shared table access and small column helpers of the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.sources.parquet import materialize, shared_work_dir, table_path

#: Words are what spaces and the control characters from tab to return separate.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One table of a source folder, with the file's own schema."""
    return spark.read.parquet(table_path(source_dir, name))


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the cluster's shared work folder and read back.

    Later uses read the files, so the work before them runs once, and the loss
    of an executor repeats none of it.
    """
    return materialize(df, shared_work_dir(df.sparkSession, label))


def id_remainder(column: str, divisor: int) -> Column:
    """CRC-32 of an id's decimal text modulo ``divisor``: a stable split into folds."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % F.lit(divisor)
