"""Parquet scans of the raw tables and Parquet folders of the clean tables.

A source folder holds one Parquet path per raw table, named
``event_results.parquet``, ``athlete_bios.parquet`` and
``noc_regions.parquet``.  Scans are lazy: they read the footers for the schema,
check the required columns, and leave column pruning and filter pushdown to
Catalyst.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.operators.cleaning import clean_bios, clean_results
from podium.schemas import (
    CLEAN_BIOS_SCHEMA,
    CLEAN_RESULTS_SCHEMA,
    RAW_BIOS_COLUMNS,
    RAW_COMMITTEES_COLUMNS,
    RAW_RESULTS_COLUMNS,
    require_columns,
)

RESULTS_TABLE = "event_results"
BIOS_TABLE = "athlete_bios"
COMMITTEES_TABLE = "noc_regions"

SAVE_MODES = ("error", "errorifexists", "overwrite", "append", "ignore")


def table_path(source_dir: str, table: str) -> str:
    """Path of a raw table inside a source folder."""
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def scan_results(spark: SparkSession, path: str) -> DataFrame:
    """Raw result lines with the file's own schema; fails on missing required columns."""
    return require_columns(spark.read.parquet(path), RAW_RESULTS_COLUMNS, RESULTS_TABLE)


def scan_bios(spark: SparkSession, path: str) -> DataFrame:
    """Raw biographies with the file's own schema; fails on missing required columns."""
    return require_columns(spark.read.parquet(path), RAW_BIOS_COLUMNS, BIOS_TABLE)


def scan_committees(spark: SparkSession, path: str) -> DataFrame:
    """The committee list: code, country name and notes."""
    return require_columns(spark.read.parquet(path), RAW_COMMITTEES_COLUMNS, COMMITTEES_TABLE)


class RawTables:
    """Lazy access to the raw and clean tables of one source folder.

    Each table is built once per object: the file listing of a large input
    (many files) happens once, and every use shares one plan, so Spark can
    reuse its exchanges.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    @cached_property
    def raw_results(self) -> DataFrame:
        return scan_results(self.spark, table_path(self.source_dir, RESULTS_TABLE))

    @cached_property
    def raw_bios(self) -> DataFrame:
        return scan_bios(self.spark, table_path(self.source_dir, BIOS_TABLE))

    @cached_property
    def committees(self) -> DataFrame:
        return scan_committees(self.spark, table_path(self.source_dir, COMMITTEES_TABLE))

    @cached_property
    def results(self) -> DataFrame:
        return clean_results(self.raw_results)

    @cached_property
    def bios(self) -> DataFrame:
        return clean_bios(self.raw_bios)


def check_mode(mode: str | None) -> str:
    """Spark save mode for a caller's choice; ``None`` means fail if the target exists."""
    chosen = "errorifexists" if mode is None else mode.lower()
    if chosen not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}; use one of {', '.join(SAVE_MODES)}")
    return chosen


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any file system Spark can reach."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def save_clean_parquet(spark: SparkSession, source_dir: str, results_path: str,
                       bios_path: str, mode: str | None = None) -> DataFrame:
    """Clean both raw tables once and write each to its own Parquet folder.

    Reports can then read the typed tables instead of parsing text again.  An
    existing folder makes the write fail unless ``mode`` is ``overwrite``,
    ``append`` or ``ignore``.  Returns (table_name, row_count) as read back from
    the two folders.
    """
    save_mode = check_mode(mode)
    tables = RawTables(spark, source_dir)
    results, bios = tables.results, tables.bios
    if save_mode in ("error", "errorifexists"):
        # Both targets are checked before the first write.
        for path in (results_path, bios_path):
            if path_exists(spark, path):
                raise FileExistsError(f"{path} already exists; pass a mode to replace it")
    results.write.mode(save_mode).parquet(results_path)
    bios.write.mode(save_mode).parquet(bios_path)
    written = [("results", results_path), ("bios", bios_path)]
    counts = [
        spark.read.parquet(path).select(F.lit(name).alias("table_name"),
                                        F.count(F.lit(1)).alias("row_count"))
        for name, path in written
    ]
    return counts[0].unionByName(counts[1])


def read_clean_parquet(spark: SparkSession, results_path: str, bios_path: str
                       ) -> tuple[DataFrame, DataFrame]:
    """The clean results and bios tables from Parquet folders, with their declared schemas."""
    results = spark.read.schema(CLEAN_RESULTS_SCHEMA).parquet(results_path)
    bios = spark.read.schema(CLEAN_BIOS_SCHEMA).parquet(bios_path)
    return results, bios


def shared_work_dir(spark: SparkSession, label: str) -> str:
    """A new folder name under the cluster's shared checkpoint folder.

    The folder comes from the session (``spark.checkpoint.dir``, or the
    context's checkpoint directory); tables written there survive the loss
    of any executor and cut the lineage of what is read back from them.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
    return f"{base.rstrip('/')}/podium-{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once as Parquet at ``path`` and return it read back.

    Later uses read the files instead of recomputing ``df`` (or re-reading
    its source), and their lineage starts at the files.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_clean_tables(spark: SparkSession, source_dir: str, work_dir: str,
                             results_columns: tuple[str, ...] | None = None,
                             bios_columns: tuple[str, ...] | None = None
                             ) -> tuple[DataFrame, DataFrame]:
    """Clean both raw tables once into ``work_dir`` and return the typed tables read back.

    Jobs that use the clean tables several times (the report suite) then
    parse the raw text once instead of once per use.  Only the listed
    columns are computed and written (all of them by default): a column the
    jobs never read, such as the parsed dates, is never parsed.
    """
    tables = RawTables(spark, source_dir)
    results = tables.results.select(*(results_columns or tables.results.columns))
    bios = tables.bios.select(*(bios_columns or tables.bios.columns))
    return materialize(results, f"{work_dir}/results"), materialize(bios, f"{work_dir}/bios")
