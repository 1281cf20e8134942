"""Reading and writing the raw and clean tables: Parquet folders and JDBC databases."""
from podium.sources.parquet import (
    read_clean_parquet,
    save_clean_parquet,
    scan_bios,
    scan_committees,
    scan_results,
    table_path,
)

__all__ = [
    "read_clean_parquet",
    "save_clean_parquet",
    "scan_bios",
    "scan_committees",
    "scan_results",
    "table_path",
]
