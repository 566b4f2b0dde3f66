"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory, and
processes the full output of the previous stage. Every stage but the last preserves its input
columns, including any extra ones. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from eventloom.llm.corpus import read_documents, read_table
from eventloom.llm.decontamination import drop_contaminated
from eventloom.llm.packing import pack_documents
from eventloom.llm.pii.detection import fit_span_model, mask_personal_data
from eventloom.llm.quality_rules import drop_low_quality
from eventloom.llm.queries import (
    END_ID,
    SEQUENCE_LENGTH,
    TRAINING_TOKENIZER,
    describe_pieces,
)
from eventloom.llm.simhash import drop_near_duplicates
from eventloom.llm.tasks import IntermediateTables
from eventloom.llm.tokenizing import TokenizerFile


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality, null and empty texts, and all documents from mostly low-quality sources."""
    return drop_low_quality(docs, host="source")


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of exact or near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a `benchmark` item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with tags and recompute `n_chars`. All rows are kept and nulls stay null."""
    return mask_personal_data(docs, fit_span_model(docs)).withColumn(
        "n_chars", length("text").cast("long")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split and pack documents into evenly mixed sequences. A null text yields only `END_ID`."""
    tokenizer = TokenizerFile.read(TRAINING_TOKENIZER)
    return describe_pieces(pack_documents(docs, tokenizer, END_ID, SEQUENCE_LENGTH))


STAGES = [
    ("quality_rules", filter_by_rules),
    ("simhash_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", mask),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed pieces.

    Intermediate results are written as Parquet to the shared directory and deleted at the end.
    This is safe because the result reads from the tokens materialized by the last stage.
    """
    *cleaning_stages, (_, packing_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    with IntermediateTables(spark) as intermediate_tables:
        for _, stage in cleaning_stages:
            docs = intermediate_tables.keep(stage(spark, docs, sf_dir))
        return packing_stage(spark, docs, sf_dir)
