"""Helpers for reading a corpus, hashing its texts and filtering documents by key."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from eventloom.llm.bloom import BloomFilter
from eventloom.operators.frames import aggregate
from eventloom.operators.skew import first_per_key, lookup, without_match
from eventloom.sources.scratch import ScratchSpace

_DIGEST_BYTES = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning only if it has fewer partitions than cores."""
    docs = read_table(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    return (
        docs
        if docs.rdd.getNumPartitions() >= parallelism
        else docs.repartition(parallelism)
    )


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def text_digest() -> Column:
    """Return the `digest` column: the text's SHA-256 truncated to 128 bits, used as a join key."""
    return substring(unhex(sha2(text_or_empty(), 256)), 1, _DIGEST_BYTES).alias(
        "digest"
    )


def document_id() -> Column:
    """Return the `doc_id` column cast to bigint."""
    return col("doc_id").cast("long").alias("doc_id")


def document_key() -> Column:
    """Return the `key` column: an (ID, digest) join key that works with null or duplicate IDs."""
    return struct(document_id(), text_digest()).alias("key")


def select_texts(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select `doc_id`, a non-null `text` and any `extra_columns`."""
    return docs.select(document_id(), text_or_empty(), *extra_columns)


def _might_contain(keys: DataFrame, key: Column) -> Column:
    """Test `key` against a Bloom filter of the single-column `keys`, with rare false positives."""
    return BloomFilter(keys.select(xxhash64(*keys.columns))).condition(xxhash64(key))


def drop_documents(docs: DataFrame, key: Column, rejected_keys: DataFrame) -> DataFrame:
    """Drop the documents whose `key` appears in the single-column `rejected_keys`.

    Only documents that match a Bloom filter of the rejected keys are joined. The rest avoid the
    shuffle.
    """
    is_candidate = _might_contain(rejected_keys, key)
    false_positives = without_match(
        _wrap_with_key(docs.filter(is_candidate), key), rejected_keys.toDF("key"), "key"
    )
    return docs.filter(~is_candidate).union(false_positives.select("doc.*"))


def join_documents(
    docs: DataFrame, selected: DataFrame, are_few: bool = False
) -> DataFrame:
    """Join one row of `docs`, as the struct `doc`, to each row of `selected`.

    `selected` must be unique by `document_key`. Set `are_few` when it is small, to prune `docs`
    with a Bloom filter before the join. Spark splits skewed keys. A key can match several rows only
    if IDs are duplicated, in which case each task deduplicates its matches.
    """
    candidates = (
        docs.filter(_might_contain(selected.select("key"), document_key()))
        if are_few
        else docs
    )
    joined = lookup(
        _wrap_with_key(candidates, document_key()),
        selected.withColumn("picked", lit(True)),
        "key",
    )
    matches = joined.filter("picked").drop("picked")
    if docs.groupBy(document_id()).count().filter("count > 1").isEmpty():
        return matches
    return first_per_key(matches, ["key"], "xxhash64(string(doc))")


def keep_documents(
    docs: DataFrame, all_keys: DataFrame, selected: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return one row of `docs` for each distinct `document_key` in `selected`.

    `all_keys` holds the key of every document. Joins on either the selected or the excluded keys,
    whichever are fewer, so most texts avoid the shuffle. The result reads a table in `scratch`.
    """
    selected = scratch.keep(selected.select("key"))
    if 2 * selected.count() <= all_keys.count():
        return join_documents(docs, selected, are_few=True).select("doc.*")
    count_deltas = all_keys.selectExpr("key", "1 AS n").union(
        selected.selectExpr("key", "-1 AS n")
    )
    key_counts = aggregate(
        count_deltas, ["key"], "sum(n) AS n_surplus", "min(n) < 0 AS is_chosen"
    )
    keys_to_drop = scratch.keep(key_counts.filter("n_surplus > 0"))
    retained_docs = drop_documents(docs, document_key(), keys_to_drop.select("key"))
    # Selected documents with duplicates (same ID and text) were dropped too, so restore one copy.
    duplicate_keys = keys_to_drop.filter("is_chosen").select("key")
    if duplicate_keys.isEmpty():
        return retained_docs
    return retained_docs.union(
        join_documents(docs, duplicate_keys, are_few=True).select("doc.*")
    )


def _wrap_with_key(docs: DataFrame, key: Column) -> DataFrame:
    """Nest the input columns in a `doc` struct alongside `key`, to avoid column name collisions."""
    return docs.select(struct("*").alias("doc"), key.alias("key"))
