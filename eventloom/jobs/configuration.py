"""Jobs for the manually maintained configuration tables: the mapping and the error catalog."""

from pyspark.sql import DataFrame, SparkSession

from eventloom.operators import catalog, mapping_table
from eventloom.sources.tables import read_table


def _fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return mapping_table.clean_fields(read_table(spark, data_dir, "event_map"))


def mapping_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current mapping rows with values trimmed and cast, and delimited lists split."""
    current = _fields(spark, data_dir).filter("is_current")
    return current.select(
        "field_id",
        "domain_nm",
        "entity_name",
        "table_name",
        "attribute_name",
        "column_name",
        "logical_datatype",
        "parent_column",
        "is_root",
        "is_key_gen",
        "is_key_moveup",
        "parent_entity",
        "parent_spec_id",
        "key_members",
        "key_slots",
    )


def mapping_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each spec's JSON path through its parents, and report orphans and cycles."""
    return mapping_table.resolve_paths(_fields(spark, data_dir))


def mapping_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the target mapping row of each reference rule, key move-up and transfer."""
    return mapping_table.resolve_links(_fields(spark, data_dir))


def mapping_compile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe each spec's path, target, columns, key slots and reference rule."""
    return mapping_table.describe_specs(_fields(spark, data_dir))


def mapping_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List mapping errors so they can be fixed before a run."""
    return mapping_table.find_mapping_errors(_fields(spark, data_dir))


def exception_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the code and message used in error documents for each domain and error type."""
    return catalog.deduplicate_catalog(read_table(spark, data_dir, "event_exception"))
