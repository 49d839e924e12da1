"""From raw documents to a training mix, in five stages.

Each stage takes ``(spark, docs, table_dir)`` and returns the documents it
keeps with their columns; ``run`` writes each result as Parquet in the shared
folder and reads it back for the next stage, so a lost executor costs no more
than a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.llm import decontamination, language_id, line_dedup, mixing, near_dedup
from staylake.llm.tables import stored
from staylake.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Drop texts without letters and texts that are in none of the labelled languages."""
    row = F.struct("*").alias("document")
    judged = language_id.identify(docs, language_id.fit(docs), [row])
    return judged.filter("familiar").select("document.*")


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Cut multi-line chunks that an earlier document has; texts left without a word go."""
    cut = line_dedup.dedupe_lines(docs).filter(r"removed_chunks = 0 OR text RLIKE '\\S'").drop("removed_chunks")
    return cut.withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.remove_leaks(docs, read_table(spark, table_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Choose documents so that the sources meet their shares; ``mix_repeats`` says how often to read each."""
    return mixing.mix_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", cut_repeated_lines),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, table_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, table_dir), f"corpus-{name}")
    return docs
