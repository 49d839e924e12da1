"""Stored current tables of listings, calendar days and reviews, kept up to date file by file.

Each run takes the landed files it has not seen, and merges the records of
the intact ones into three stored tables. The newest-dated file that holds a
key decides its values, in whatever order the files arrive; so each stored
row also keeps the dates of the first and the last file that hold its key.

A run writes the changed tables as new versions and then one commit: every
file seen so far, with its state and the version of its table. A run that
stops before the commit leaves nothing that a reader or the next run uses.
If an earlier-fetched copy of a loaded file turns up, the tables of its kind
are built again from the copies that count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.sources.landed import EXPECTED_HEADERS, inflate_landed
from staylake.sources.sinks import latest_version, write_parquet
from staylake.sources.tables import fresh_output_dir, read_table

FILE_NAME = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})_(listings|calendar|reviews)\.csv\.gz$"
SEEN = "file_id long, landed_name string, kind string, snapshot_date date, fetched_at timestamp, state string, table_path string"
KEYS = {"listings": ("id",), "calendar": ("listing_id", "date"), "reviews": ("id",)}


def _read_key(column: str) -> Column:
    """A key column's value: a 64-bit whole number, or a date; null where the text is neither."""
    text = F.col(column)
    if column == "date":
        return F.when(text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), text.try_cast("date"))
    return F.when(text.rlike("^[+-]?[0-9]+$"), text.try_cast("long"))


def seen_files(spark: SparkSession, state_root: str) -> DataFrame:
    """Every file of the last commit, with its state and the version of its table."""
    path = latest_version(spark, f"{state_root}/commits")
    return spark.read.schema(SEEN).parquet(path) if path else spark.createDataFrame([], SEEN)


def counting_files(seen: DataFrame) -> DataFrame:
    """The copy that counts of each landed name: the first fetched of the intact ones."""
    best = seen.filter("state = 'ok'").groupBy("landed_name").agg(F.min(F.struct("fetched_at", "file_id")).alias("first"))
    return seen.join(best.select(F.col("first.file_id").alias("file_id")), "file_id", "left_semi")


def _merged(kind: str, current: DataFrame | None, records: DataFrame) -> DataFrame:
    """The current rows and new records, one row per key with the newest file's values."""
    keys, values = KEYS[kind], [c for c in EXPECTED_HEADERS[kind] if c not in KEYS[kind]]
    shape = [*keys, F.struct(*values).alias("row"), "first_date", "last_date", "position", "file_id"]
    rows = records.withColumns({"first_date": F.col("snapshot_date"), "last_date": F.col("snapshot_date")}).select(*shape)
    if current is not None:
        rows = rows.unionByName(current.withColumn("position", F.lit(-1).cast("long")).select(*shape))
    newest = F.max_by(F.struct("row", "file_id"), F.struct("last_date", "position")).alias("newest")
    merged = rows.groupBy(*keys).agg(newest, F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"))
    return merged.select(*keys, "newest.row.*", "first_date", "last_date", "newest.file_id")


def merge_files(landed: DataFrame, state_root: str) -> int:
    """Merge the files that earlier runs have not seen; return their number.

    Files count if their name is ``<date>_<kind>.csv.gz`` and their status
    200. Damaged files are kept in the commit with their state; records whose
    key does not read go to ``quarantine``.
    """
    spark = landed.sparkSession
    seen = seen_files(spark, state_root)
    named = landed.filter("status = 200").withColumns(
        {"kind": F.regexp_extract("landed_name", FILE_NAME, 2), "snapshot_date": F.regexp_extract("landed_name", FILE_NAME, 1).try_cast("date")}
    ).filter("kind <> '' AND snapshot_date IS NOT NULL")
    unseen = named.join(seen.select("file_id"), "file_id", "left_anti")
    fresh = inflate_landed(unseen)
    count = fresh.files.count()
    if not count:
        return 0
    about = unseen.select("file_id", "landed_name", "kind", "snapshot_date", "fetched_at")
    states = about.join(fresh.files.select("file_id", "state"), "file_id")
    known = spark.read.parquet(write_parquet(seen.unionByName(states.withColumn("table_path", F.lit(None).cast("string"))), f"{state_root}/seen", files=None))
    counting = counting_files(known)
    replaced = counting_files(seen).join(counting, "file_id", "left_anti").select("kind").distinct()
    again = {r["kind"] for r in replaced.collect()}  # at most three kinds
    old = counting.join(seen.select("file_id"), "file_id", "left_semi").filter(F.col("kind").isin(*again))
    sources = [fresh] + ([inflate_landed(landed.join(old.select("file_id"), "file_id", "left_semi"))] if again else [])

    paths = {r["kind"]: r["table_path"] for r in seen.filter("table_path IS NOT NULL").select("kind", "table_path").distinct().collect()}
    for kind, header in EXPECTED_HEADERS.items():
        wanted = counting.filter(F.col("kind") == kind).select("file_id", "landed_name", "snapshot_date")
        own = [s.only(wanted).records(header, keep_order=True) for s in sources]
        records = reduce(DataFrame.unionByName, own).join(wanted, "file_id")
        if not any(s.only(wanted).files.take(1) for s in sources):
            continue
        keys = {f"_{k}": _read_key(k) for k in KEYS[kind]}
        unread = reduce(Column.__or__, [F.col(k).isNull() for k in keys])
        read = records.withColumns(keys)
        bad = read.filter(unread).select(F.lit(kind).alias("kind"), "landed_name", "file_id", F.lit("key does not read").alias("reason"), F.to_json(F.struct(*header)).alias("record"))
        write_parquet(bad, f"{state_root}/quarantine", files=None)
        good = read.filter(~unread).drop(*KEYS[kind]).withColumnsRenamed({k: k[1:] for k in keys})
        current = spark.read.parquet(paths[kind]) if kind in paths and kind not in again else None
        paths[kind] = write_parquet(_merged(kind, current, good), f"{state_root}/{kind}", files=None)
    path = F.lit(None).cast("string")
    for kind, where in paths.items():
        path = F.when(F.col("kind") == kind, where).otherwise(path)
    write_parquet(known.withColumn("table_path", path), f"{state_root}/commits", files=1)
    return count


def current_table(spark: SparkSession, state_root: str, kind: str) -> DataFrame | None:
    """The stored rows of a kind as of the last commit; none before its first file."""
    path = seen_files(spark, state_root).filter((F.col("kind") == kind) & F.col("table_path").isNotNull()).select("table_path").first()
    return spark.read.parquet(path[0]) if path else None


def merge_report(spark: SparkSession, state_root: str) -> DataFrame:
    """What each counting file gave: keys that no earlier-dated file holds, and stored rows with its values."""
    files = counting_files(seen_files(spark, state_root)).select("kind", "snapshot_date", "file_id")
    for name, date in (("new_keys", "first_date"), ("current_rows", "last_date")):
        tables = [(kind, current_table(spark, state_root, kind)) for kind in KEYS]
        counts = [t.groupBy(F.col(date).alias("snapshot_date")).agg(F.count(F.lit(1)).alias(name)).withColumn("kind", F.lit(kind)) for kind, t in tables if t is not None]
        if not counts:
            return files.select("*", F.lit(0).cast("long").alias("new_keys"), F.lit(0).cast("long").alias("current_rows"))
        files = files.join(reduce(DataFrame.unionByName, counts), ["kind", "snapshot_date"], "left").fillna(0, [name])
    return files.select("kind", "snapshot_date", "file_id", "new_keys", "current_rows")


def merge_landed_scrapes(spark: SparkSession, table_dir: str, state_root: str | None = None) -> DataFrame:
    """Merge the newly landed files into the stored tables and report on every counting file.

    ``state_root`` is the folder that the runs share; without one, all files
    are merged into a new folder.
    """
    state_root = state_root or fresh_output_dir(spark, "merge_landed_scrapes")
    merge_files(read_table(spark, table_dir, "landed_files"), state_root)
    return merge_report(spark, state_root)
