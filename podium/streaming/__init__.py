"""Structured Streaming versions of the cleaning, publishing and running counts.

Raw Parquet files arriving in a folder are read with a declared schema.
Progress lives in the checkpoint folder the caller names, so a stopped job
resumes where it left off: files already committed are not read again, and
a batch that was interrupted is replayed with the same files.
"""

from podium.streaming.corrections import read_corrected_medals, running_corrected_medals
from podium.streaming.running import (
    read_medal_counts,
    read_participation_by_year,
    read_running_counts,
    running_medal_counts,
    running_participation_by_year,
)

__all__ = [
    "read_corrected_medals",
    "read_medal_counts",
    "read_participation_by_year",
    "read_running_counts",
    "running_corrected_medals",
    "running_medal_counts",
    "running_participation_by_year",
]
