"""Writing Parquet outputs that replace earlier output without deleting it.

Each run writes a new version folder ``v=<utc time>-<id>`` under the output
root. Spark's file commit protocol writes ``_SUCCESS`` only once a version is
complete, so readers take the newest version that has it; a run that stops
midway leaves an unfinished folder that no reader sees. Old versions stay in
place for a retention job to remove.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from staylake.sources.tables import list_dir, path_exists


def new_version_name() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"v={stamp}-{uuid.uuid4().hex[:8]}"


def write_parquet(df: DataFrame, root: str, files: int | None = 6, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version under ``root``; return its folder.

    ``files`` spreads rows round-robin over that many files (evenly filled);
    ``None`` keeps the data's own partitioning, which suits large outputs.
    """
    path = f"{root.rstrip('/')}/{new_version_name()}"
    out = df.repartition(files) if files else df
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    names = [n for n in list_dir(spark, root) if n.startswith("v=")]
    return [f"{root.rstrip('/')}/{n}" for n in names if path_exists(spark, f"{root.rstrip('/')}/{n}/_SUCCESS")]


def latest_version(spark: SparkSession, root: str) -> str | None:
    versions = committed_versions(spark, root)
    return versions[-1] if versions else None


def read_latest(spark: SparkSession, root: str) -> DataFrame:
    path = latest_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return spark.read.parquet(path)


def export_stats(total_rows: int, files: int = 6) -> dict[str, int]:
    """Total rows and rows per output file (total floor-divided by files)."""
    return {"total_rows": int(total_rows), "files": int(files), "rows_per_file": int(total_rows) // int(files)}
