"""The command line runs any job over a source folder."""

from __future__ import annotations

import os
import uuid

from podium.__main__ import jobs, main


def test_every_job_is_listed():
    names = jobs()
    for name in ("medals_by_country", "clean_results", "validation_summary",
                 "report_suite_from_raw"):
        assert name in names


def test_run_writes_the_rows(spark, scratch, tiny_dir):
    out = os.path.join(scratch, f"cli-{uuid.uuid4().hex}")
    assert main(["run", "position_parse", "--source", tiny_dir, "--output", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["pos", "place", "tied", "rows"]
    assert written.agg({"rows": "sum"}).first()[0] == \
        spark.read.parquet(f"{tiny_dir}/event_results.parquet").count()


def test_every_job_has_a_description():
    from podium.__main__ import describe

    assert all(describe(name) for name in jobs())
