"""A live consumer, described by a TOML file. `examples/consumer.toml` explains every key."""

from __future__ import annotations

import os
import tomllib
from dataclasses import dataclass, field
from pathlib import Path
from string import Template
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lower,
    regexp_extract,
    substring_index,
    trim,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from eventloom.consumer import Consumer, ConsumerSettings
from eventloom.operators.envelope import POSITION
from eventloom.operators.validation import CreationRule
from eventloom.plans.mapping import NO_TABLE
from eventloom.sources import kafka
from eventloom.sources.outputs import Outputs
from eventloom.sources.tables import AUDIT_TABLE, EXCLUSION_TABLE, ExternalTables
from eventloom.sources.warehouse import Warehouse
from eventloom.streaming import intake
from eventloom.streaming.replay import read_folder_stream

_REQUIRED_TABLES = {"event_map", "event_exception", EXCLUSION_TABLE, AUDIT_TABLE}

# The column sent as the Kafka message value for each output.
_PAYLOAD_COLUMNS = {
    "published": "notice",
    "suspense": "msg_value",
    "exception": "document",
}


class InvalidDeploymentError(ValueError):
    """Raised when the deployment config is incomplete or contains an unknown key."""


@dataclass(frozen=True)
class Deployment:
    """Configuration of a consumer's message source, input tables and sinks."""

    warehouse: str
    tables: dict[str, dict[str, str]] = field(repr=False)
    topic: str | None = None
    folder: str | None = None
    kafka: dict[str, str] = field(default_factory=dict, repr=False)
    output_topics: dict[str, str] = field(default_factory=dict)
    destinations: dict[str, str] = field(default_factory=dict)
    unique_keys: dict[str, str] = field(default_factory=dict)
    settings: ConsumerSettings = ConsumerSettings()

    def __post_init__(self) -> None:
        if (self.topic is None) == (self.folder is None):
            raise InvalidDeploymentError(
                "Name either a topic or a folder to read messages from."
            )
        if missing := _REQUIRED_TABLES - self.tables.keys():
            raise InvalidDeploymentError(
                f"No source is given for {', '.join(sorted(missing))}."
            )
        if unknown := self.output_topics.keys() - _PAYLOAD_COLUMNS.keys():
            raise InvalidDeploymentError(
                f"There is no output called {', '.join(sorted(unknown))}."
            )

    @classmethod
    def from_file(cls, path: str) -> Deployment:
        """Load a TOML config, expanding `${NAME}` environment variables in string values."""
        config = _expand_env_vars(tomllib.loads(Path(path).read_text()))
        settings = config.pop("settings", {})
        try:
            creation_rule = CreationRule(**settings.pop("creation_rule", {}))
            return cls(
                **config,
                settings=ConsumerSettings(**settings, creation_rule=creation_rule),
            )
        except TypeError as error:
            raise InvalidDeploymentError(f"{path}: {error}") from error

    def open_warehouse(self, spark: SparkSession) -> Warehouse:
        """Open the warehouse, seeded with the configured external tables."""
        return Warehouse(
            spark, self.warehouse, ExternalTables(spark, self.tables), self.unique_keys
        )

    def open_consumer(self, spark: SparkSession) -> Consumer:
        """Create a consumer from a snapshot of the current mapping."""
        tables = ExternalTables(spark, self.tables)
        kafka_sinks = {
            output_name: kafka.topic_output(
                topic, _PAYLOAD_COLUMNS[output_name], self.kafka
            )
            for output_name, topic in self.output_topics.items()
        }
        max_bytes = kafka.max_record_bytes(self.kafka)
        return Consumer(
            _lowercase_identifiers(tables["event_map"]),
            tables["event_exception"],
            self.open_warehouse(spark),
            Outputs(**kafka_sinks, max_bytes=max_bytes, tables=self.destinations),
            self.settings,
        )

    def open_stream(self, spark: SparkSession) -> DataStreamWriter:
        """Return a stream writer that resumes from the source's checkpoint when started."""
        if self.topic:
            messages_df = kafka.read_topic(spark, self.topic, self.kafka)
        else:
            # Repartition so that a single-file micro-batch isn't parsed on just one core.
            parallelism = spark.sparkContext.defaultParallelism
            messages_df = read_folder_stream(spark, self.folder).repartition(
                parallelism, *POSITION
            )
        return intake.consume(
            messages_df, self.open_consumer(spark), self.topic or self.folder
        )


def _expand_env_vars(value: Any) -> Any:
    if isinstance(value, dict):
        return {key: _expand_env_vars(item) for key, item in value.items()}
    try:
        return (
            Template(value).substitute(os.environ) if isinstance(value, str) else value
        )
    except KeyError as missing_var:
        raise InvalidDeploymentError(
            f"The environment variable {missing_var} is not set."
        ) from None


def _lowercase_identifiers(mapping_df: DataFrame) -> DataFrame:
    """Lowercase the mapping's table and column names to match `ExternalTables`."""
    table = col("table_name")
    column_prefix = regexp_extract("key_moveup_feilds", "(?s)(.*[|])", 1)
    field_name = substring_index("key_moveup_feilds", "|", -1)
    return mapping_df.withColumns(
        {
            "table_name": when(trim(table) == NO_TABLE, table).otherwise(lower(table)),
            "column_name": lower("column_name"),
            "key_moveup_feilds": concat(lower(column_prefix), field_name),
        }
    )
