"""Kafka source and sinks for the consumer.

Requires the spark-sql-kafka package. `options` are passed through to the connector, for example
`kafka.bootstrap.servers`, `kafka.security.protocol` and the `kafka.ssl.*` settings.
"""

import re
from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from eventloom.functions.times import to_utc
from eventloom.sources.outputs import Output, OutputUnavailable

_READ_DEFAULTS = {
    "startingOffsets": "earliest",
    "maxOffsetsPerTrigger": "10000000",
    # Split a topic partition skewed by a hot key across several tasks.
    "maxRecordsPerPartition": "50000",
}

# Client errors for unreachable brokers, storage failures and rejected records. Other errors, such
# as authentication failures, would reject every event, so they stop the consumer instead.
_SEND_FAILURE_PATTERN = re.compile(
    r"org\.apache\.kafka\.common\.(errors\.)?"
    r"(Timeout|Network|KafkaStorage|NotEnoughReplicas\w*|Record\w*TooLarge|InvalidRecord)Exception"
)

# The producer's default request size limit, and the bytes reserved for a record's header overhead.
_MAX_REQUEST_BYTES = 1 << 20
_HEADER_BYTES = 128


def to_messages(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema, replacing invalid UTF-8 with U+FFFD."""
    return records_df.selectExpr(
        "offset AS msg_offset",
        "partition AS msg_partition",
        "topic AS topic_nm",
        "make_valid_utf8(CAST(key AS STRING)) AS msg_key",
        f"{to_utc('timestamp')} AS received_at",
        "make_valid_utf8(CAST(value AS STRING)) AS msg_value",
    )


def read_topic(
    spark: SparkSession, topic: str, options: Mapping[str, str]
) -> DataFrame:
    """Read a topic as a message stream, starting from the checkpointed or earliest offset."""
    read_options = {**_READ_DEFAULTS, **options}
    return to_messages(
        spark.readStream.load(format="kafka", subscribe=topic, **read_options)
    )


def max_record_bytes(options: Mapping[str, str]) -> int:
    """Return the maximum combined key and value size, in bytes, for these producer options."""
    return (
        int(options.get("kafka.max.request.size", _MAX_REQUEST_BYTES)) - _HEADER_BYTES
    )


def topic_output(topic: str, value_column: str, options: Mapping[str, str]) -> Output:
    """Create an output that writes `value_column` to a topic.

    Delivery is at least once. Records are keyed by event ID so that consumers can deduplicate.
    """

    def send(df: DataFrame, batch_no: int) -> None:
        records_df = df.selectExpr("event_id AS key", f"{value_column} AS value")
        try:
            records_df.write.save(format="kafka", mode="append", topic=topic, **options)
        except (Py4JJavaError, PySparkException) as error:
            if _SEND_FAILURE_PATTERN.search(str(error)):
                raise OutputUnavailable(topic) from error
            raise

    return send
