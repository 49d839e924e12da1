"""Versioned outputs, the batch ledger and file manifests (made-up rows)."""

from __future__ import annotations

import pytest
from staylake.sources.sinks import committed_versions, export_stats, read_latest, write_parquet


def test_new_versions_replace_earlier_output_for_readers(spark, tmp_path):
    root = str(tmp_path / "table")
    write_parquet(spark.range(10), root, files=3)
    second = write_parquet(spark.range(4), root, files=2)
    assert len(committed_versions(spark, root)) == 2
    assert read_latest(spark, root).count() == 4
    assert len([f for f in spark.read.parquet(second).inputFiles() if f.endswith(".parquet")]) == 2
    assert export_stats(1000, 6) == {"total_rows": 1000, "files": 6, "rows_per_file": 166}
