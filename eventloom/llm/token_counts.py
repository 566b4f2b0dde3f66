"""Cached token counting, so that each text is encoded only once per tokenizer.

The cache is an append-only Parquet table with columns `content` (a digest of the text after
tokenizer normalization) and `n_tokens`, partitioned by `tokenizer` (a digest of the tokenizer file
and library version). Duplicate entries written by concurrent runs are harmless.
"""

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from eventloom.llm.corpus import (
    document_key,
    keep_documents,
    select_texts,
    text_or_empty,
)
from eventloom.llm.tasks import IntermediateTables, materialize, map_slices
from eventloom.llm.tokenizing import TokenizerFile
from eventloom.operators.frames import aggregate
from eventloom.operators.skew import lookup
from eventloom.sources import files

_CACHE_SCHEMA = "content binary, n_tokens long"
_KEY_SCHEMA = "key struct<doc_id: long, digest: binary>"


def count_tokens(
    docs: DataFrame, tokenizer: TokenizerFile, cache_dir: str
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8), `n_tokens` and `was_cached` for each document.

    Cache misses are deduplicated, encoded and appended to the cache in `cache_dir` before this
    function returns. Texts are encoded without special tokens or truncation. Null and empty texts
    have zero tokens. Duplicate input rows are preserved.
    """
    spark = docs.sparkSession
    partition_path = f"{cache_dir}/tokenizer={tokenizer.version}"
    digests = materialize(_compute_digests(docs, tokenizer))
    with IntermediateTables(spark) as scratch:
        distinct_digests = aggregate(digests, ["content"], "min(key) AS key")
        joined = scratch.keep(
            distinct_digests.join(_stored(spark, partition_path), "content", "left")
        )
        cache_misses = joined.filter("n_tokens IS NULL").select("key", "content")
        counts = joined.filter("n_tokens IS NOT NULL")
        counts = counts.selectExpr("content", "n_tokens", "true AS was_cached")
        if not cache_misses.isEmpty():
            uncached_docs = keep_documents(
                select_texts(docs), digests, cache_misses, scratch
            )
            new_counts = scratch.keep(
                cache_misses.join(_encode(uncached_docs, tokenizer), "key").drop("key")
            )
            new_counts.write.mode("append").parquet(partition_path)
            counts = counts.unionByName(
                new_counts.selectExpr("*", "false AS was_cached")
            )
        counts = materialize(counts)
    return lookup(digests, counts, "content").select(
        "key.doc_id", "n_bytes", "n_tokens", "was_cached"
    )


def _compute_digests(docs: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    def hash_batch(batch: pa.RecordBatch) -> dict:
        normalized_texts = map(
            tokenizer.encoder().normal_form, batch["text"].to_pylist()
        )
        return {
            "key": batch["key"],
            "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
            "content": [
                hashlib.sha256(text.encode()).digest() for text in normalized_texts
            ],
        }

    schema = f"{_KEY_SCHEMA}, n_bytes long, content binary"
    return map_slices(docs.select(document_key(), text_or_empty()), hash_batch, schema)


def _stored(spark: SparkSession, partition_path: str) -> DataFrame:
    paths = [partition_path] if files.exists(spark, partition_path) else []
    entries = spark.read.schema(_CACHE_SCHEMA).parquet(*paths)
    return aggregate(entries, ["content"], "min(n_tokens) AS n_tokens")


def _encode(texts: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> dict:
        _, offsets = tokenizer.encoder().encode(batch["text"])
        return {"key": batch["key"], "n_tokens": np.diff(offsets)}

    return map_slices(
        texts.select(document_key(), "text"),
        count_batch,
        f"{_KEY_SCHEMA}, n_tokens long",
    )
