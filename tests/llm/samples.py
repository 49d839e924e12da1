"""Small made-up documents for the corpus tests, odd rows included."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

# Extra columns named like columns that the operators use inside.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, row string, band long, cut string, hash long, digest long"
WORDS = [a + b for a in ("ba", "ko", "li", "mu", "ne", "ro", "sa", "ti", "vu", "za") for b in ("", "n", "r", "s", "lo", "mi", "té")]


def prose(seed: int, words: int, per_line: int = 12) -> str:
    rng = random.Random(seed)
    chosen = [rng.choice(WORDS) for _ in range(words)]
    return "\n".join(" ".join(chosen[i : i + per_line]) for i in range(0, words, per_line))


def documents(spark: SparkSession, texts: dict[int, str | None], langs: dict[int, str] | None = None, sources: dict[int, str] | None = None) -> DataFrame:
    rows = [(i, t, (langs or {}).get(i), (sources or {}).get(i), None, 1, "x", 2, "y", 3, 4) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts() -> dict[int, str | None]:
    """Null, empty, blank and very short texts, copies, and one long text."""
    return {90: None, 91: "", 92: " \n\t ", 93: "one", 94: "one", 95: prose(95, 30_000), 96: "日本 語 é 😀"}
