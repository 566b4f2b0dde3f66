"""Predefined queries over a directory with the `documents`, `benchmark` and `labels` tables.

Each query applies one operator to all documents using production settings. Texts and token ids
are reported as checksums.
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from eventloom.llm.corpus import read_documents, read_table
from eventloom.llm.decontamination import flag_contaminated
from eventloom.llm.packing import pack_documents
from eventloom.llm.pii.certain import RULE_BASED_KINDS
from eventloom.llm.pii.detection import find_personal_data, fit_span_model
from eventloom.llm.quality_classifier import fit_quality_model, score_quality
from eventloom.llm.quality_rules import evaluate_documents
from eventloom.llm.sharding import assign_shards
from eventloom.llm.simhash import find_near_duplicates
from eventloom.llm.substring_dedup import remove_duplicate_substrings
from eventloom.llm.token_counts import count_tokens
from eventloom.llm.token_files import read_token_files, write_token_files
from eventloom.llm.tokenizing import TokenizerFile
from eventloom.sources.scratch import new_folder

TRAINING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
END_ID = 2
SEQUENCE_LENGTH = 4096
GOOD_SCORE = 0.7
N_SHARDS = 8


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing all duplicate substrings of at least 35 words."""
    return remove_duplicate_substrings(
        read_documents(spark, data_dir), min_words=35
    ).select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def substring_dedup_sql() -> str:
    """Return the DuckDB SQL equivalent of `substring_dedup`, used to cross-check results."""
    return files(__package__).joinpath("substring_dedup.sql").read_text()


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing a benchmark item, verbatim or with changed numbers, names or units."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return flag_contaminated(read_documents(spark, data_dir), benchmark)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a checksum of the rule-based matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    docs = read_documents(spark, data_dir)
    return find_personal_data(docs, fit_span_model(docs)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in RULE_BASED_KINDS
        ),
        sha2(format_spans(filter_spans(*RULE_BASED_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def mixture_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segments of packed training sequences that each match the corpus source mix."""
    tokenizer = TokenizerFile.read(TRAINING_TOKENIZER)
    segments = pack_documents(
        read_documents(spark, data_dir), tokenizer, END_ID, SEQUENCE_LENGTH
    )
    return describe_pieces(segments).drop("ids")


def describe_pieces(segments: DataFrame) -> DataFrame:
    """Return packed segments with a checksum of their token ids."""
    checksum = crc32("ids").alias("ids_crc32")
    document_columns = ["doc_id", "start", "length", checksum, "doc_tokens"]
    return segments.select(*document_columns, "sequence_id", "offset", "source", "ids")


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a quarter of the labels from training."""
    docs = read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
    scored = score_quality(docs, fit_quality_model(docs, labels.filter(~held_out)))
    predicted = (col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def token_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as binary token files, then read them back and summarize each document."""
    token_dir = output_dir or new_folder(spark, "tokens")
    tokenizer = TokenizerFile.read(TRAINING_TOKENIZER)
    write_token_files(read_documents(spark, data_dir), tokenizer, END_ID, token_dir)
    stored = read_token_files(spark, token_dir)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it and its source pass the quality rules."""
    return evaluate_documents(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "arrays_overlap(broken_rules, array('too_short', 'repeated_words')) AS base_failed",
        "kept",
        "array_join(broken_rules, ',') AS broken_rules",
        "host",
        "host_failure_rate",
        "host_rejected",
    )


def token_counts(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens. Without `cache_dir`, the cache starts empty."""
    docs = read_documents(spark, data_dir)
    tokenizer = TokenizerFile.read(COUNTING_TOKENIZER)
    counts = count_tokens(
        docs, tokenizer, cache_dir or new_folder(spark, "token-counts")
    )
    over_limit = col("n_tokens") > SEQUENCE_LENGTH
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate cluster."""
    clustered = find_near_duplicates(
        read_documents(spark, data_dir), shingle_words=3, max_distance=2
    )
    return clustered.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, co-locating exact duplicates.

    Adding a shard to a size-balanced layout requires a full reshard, so `grown_shard` is null.
    """
    manifest = assign_shards(read_table(spark, data_dir, "documents"), N_SHARDS)
    assignment_exprs = ["'bytes' AS law", "shard", "slot", "int(NULL) AS grown_shard"]
    return manifest.selectExpr("doc_id", "size", "text_crc32", *assignment_exprs)
