"""Exact token counts behind a digest cache.

A stored table maps (tokenizer digest, content digest) to a count. A run
looks its documents up there, encodes each distinct text that is missing
once, and appends the new counts. Nothing is encoded again for a text that
any earlier run has seen with the same tokenizer.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.sources.tables import fresh_output_dir, path_exists

CACHE_SCHEMA = "tokenizer string, content binary, n_tokens long"
# How byte-level BPE splits a text before merging.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_TEXT = 1 << 19


def _byte_letters() -> dict[str, int]:
    """Byte-level vocabularies write each byte as a printable character: itself, or one from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def _is_plain_byte_level(spec: dict) -> bool:
    model, before = spec["model"], spec["pre_tokenizer"] or {}
    quiet = not any(model.get(k) for k in ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
    marks = all(t["special"] and not (t["lstrip"] or t["rstrip"] or t["single_word"]) for t in spec["added_tokens"])
    level = before.get("type") == "ByteLevel" and before.get("use_regex") and not before.get("add_prefix_space")
    return model["type"] == "BPE" and quiet and marks and level and not spec["normalizer"] and not spec["truncation"]


@lru_cache
def token_counter(path: str) -> Callable[[list[str]], list[int]]:
    """Counts tokens as the library of the file at ``path`` does.

    ``.json`` belongs to tokenizers, ``.model`` to sentencepiece. No begin or
    end tokens are added. Plain byte-level BPE from a ``.json`` file runs
    through tiktoken on the same merges, five times faster with equal counts;
    texts long enough to strain its splitter go to the file's own library.
    """
    if path.endswith(".model"):
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]

    import tokenizers

    own = tokenizers.Tokenizer.from_file(path)
    own.no_padding()
    own.no_truncation()

    def by_library(texts: list[str]) -> list[int]:
        return [len(own.encode(text, add_special_tokens=False).ids) for text in texts]

    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    if not _is_plain_byte_level(spec):
        return by_library

    import tiktoken

    letters = _byte_letters()
    ranks = {bytes([b]): i for i, b in enumerate(letters.values())}
    for merge in spec["model"]["merges"]:
        merged = "".join(merge.split(" ") if isinstance(merge, str) else merge)
        ranks.setdefault(bytes(letters[c] for c in merged), len(ranks))
    marks = {t["content"]: len(ranks) + i for i, t in enumerate(spec["added_tokens"])}
    fast = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens=marks)
    return lambda texts: [len(fast.encode(t, allowed_special="all")) if len(t) < LONG_TEXT else by_library([t])[0] for t in texts]


def tokenizer_digest(path: str) -> str:
    with open(path, "rb") as file:
        return hashlib.sha256(file.read()).hexdigest()


def _encoder(path: str, version: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(path)
        for batch in batches:
            counts = count(batch.column("content").to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array([version] * len(counts), pa.string()), batch.column("digest"), pa.array(counts, pa.int64())], ["tokenizer", "content", "n_tokens"])

    return encode


def count_tokens(docs: DataFrame, tokenizer: str, cache: str | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for each whole text, one row per input row.

    ``tokenizer`` is a file's path, readable on every machine. ``cache`` is
    the folder of stored counts, made if it is not there; without one the
    run starts an empty cache in the shared folder. A null text is normalised
    to the empty text, the only change that no tokenizer can see. Repeated
    texts are encoded once; other columns are ignored.
    """
    spark = docs.sparkSession
    cache = cache or fresh_output_dir(spark, "token-cache")
    version = tokenizer_digest(tokenizer)
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(doc_id).alias("doc_id"), content.alias("content")).withColumn("digest", F.unhex(F.sha2("content", 256)))
    misses = rows.select("digest", "content").dropDuplicates(["digest"])
    if path_exists(spark, cache):
        known = spark.read.schema(CACHE_SCHEMA).parquet(cache).filter(F.col("tokenizer") == version)
        misses = misses.join(known.select(F.col("content").alias("digest")), "digest", "left_anti")
    misses.mapInArrow(_encoder(tokenizer, version), CACHE_SCHEMA).write.mode("append").parquet(cache)
    # Two runs at once may both have stored a text; their counts are equal.
    counts = spark.read.schema(CACHE_SCHEMA).parquet(cache).filter(F.col("tokenizer") == version)
    counts = counts.groupBy(F.col("content").alias("digest")).agg(F.max("n_tokens").alias("n_tokens"))
    sized = rows.select("doc_id", F.octet_length("content").cast("long").alias("n_bytes"), "digest")
    return sized.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens")
