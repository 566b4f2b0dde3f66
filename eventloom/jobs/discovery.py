"""Jobs that profile message traffic to help extend the mapping and size the topic."""

from pyspark.sql import DataFrame, SparkSession

from eventloom.jobs.inputs import open_output_warehouse, read_mapping, read_messages
from eventloom.operators import (
    audit,
    envelope,
    profiling,
    shredding,
    sketches,
    type_learning,
)
from eventloom.operators.frames import aggregate
from eventloom.operators.value_reports import measure_coverage
from eventloom.sources.tables import AUDIT_TABLE, read_table


def payload_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each JSON path and value type in each domain's payloads, at any depth."""
    return profiling.profile_payloads(read_messages(spark, data_dir))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming fields that are missing from the mapping, and when each was first seen."""
    return profiling.find_unmapped_fields(
        read_messages(spark, data_dir), read_mapping(spark, data_dir)
    )


def mapping_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each mapped column is populated, null or invalid for its type."""
    mapping = read_mapping(spark, data_dir)
    shredded = shredding.shred(read_messages(spark, data_dir), mapping)
    return measure_coverage(shredded, mapping)


def learn_attribute_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a logical type for each attribute, using mapped attributes as training data."""
    values = profiling.extract_scalar_attributes(read_messages(spark, data_dir))
    return type_learning.predict_types(values, read_mapping(spark, data_dir))


def approx_distinct_traffic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily sketches of each domain's IDs and funds, and estimate their distinct counts."""
    summaries = sketches.summarize_traffic(read_messages(spark, data_dir))
    saved_summaries = open_output_warehouse(spark, output_dir).replace(
        "traffic_summaries", summaries
    )
    return sketches.estimate_traffic(saved_summaries)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys that account for at least 1% of the topic's messages and cause partition skew."""
    return sketches.find_hot_keys(read_table(spark, data_dir, "event_messages"))


def approx_duplicate_screen(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a Bloom filter of completed event IDs and flag IDs needing an exact duplicate check."""
    bloom_filter = sketches.build_bloom_filter(
        audit.get_finished_events(read_table(spark, data_dir, AUDIT_TABLE))
    )
    saved_filter = open_output_warehouse(spark, output_dir).replace(
        "finished_id_filter", bloom_filter
    )
    events = envelope.read_events(read_messages(spark, data_dir))
    id_counts = aggregate(events, ["event_id"], "count(*) AS n_events")
    return sketches.probe_bloom_filter(id_counts, saved_filter, "maybe_finished")
