"""The audit trail, which records when each event starts processing and each message's outcome."""

from pyspark.sql import DataFrame

from eventloom.functions import sql
from eventloom.functions.times import UTC_NOW
from eventloom.operators.envelope import DEFAULT_DOMAIN

# Audit table status values.
STARTED = "Process Started"
FINISHED = "Process Finished"
REJECTED = "Process Rejected"

# Sentinel id for messages that have no event id.
UNKNOWN_ID = "-99"

# Audit table result messages. Downstream consumers depend on the exact spelling.
RESULT_TEXTS = {
    "STARTED": "In Progress",
    "PUBLISHED": "Successfully Finished",
    "SUSPENSE": "RI Validation Fail",
    "BAD_JSON": (
        "JSON event processing has been denied due to incorrect JSON format."
        "Please check the Log file"
    ),
    "NO_EVENT_ID": "JSON message can not process without EVENT ID-eventId TAG.",
    "NO_PAYLOAD_OR_DOMAIN": (
        "JSON message can not proceess without PAYLOAD-payload and DOMAIN_NAME-domainName TAG."
    ),
    "ETORECMISSING": "eventType or eventClass Not found - ",
    "DUP": "Duplicate Event ID - ",
    "EXCLUSION": "Exclusion - Validation Fail",
    "OOFORDR": "Out of Order - Validation Fail",
    "DB_INSERT_ERR": "Data Insertion Fail. Please check the Log file",
    "KAFKA_ERR": "Not Finished - Kafka Server down. Please check the Log file",
}
SUSPENSE_PUBLISH_FAILED_TEXT = "Not Finished - Event not publish successfully in suspense topic. Please check the Log file"

IS_START = f"stat = '{STARTED}'"
IS_CLOSING = f"stat <> '{STARTED}'"
IS_FINISH = f"stat = '{FINISHED}'"
IS_REJECTION = f"stat = '{REJECTED}'"

_HAS_POSITION = (
    r"partition_nm RLIKE r'^[0-9]{1,9}\z' AND offset_nm RLIKE r'^[0-9]{1,18}\z'"
)
_POSITION_AS_NUMBERS = (
    "try_cast(partition_nm AS INT) AS msg_partition",
    "try_cast(offset_nm AS BIGINT) AS msg_offset",
)
POSITION_EXPR = f"IF({_HAS_POSITION}, struct({', '.join(_POSITION_AS_NUMBERS)}), NULL)"


def get_finished_events(audit: DataFrame) -> DataFrame:
    """Return the `event_id` and `audit_ts` of every row that records a finished event."""
    finished = audit.filter(f"{IS_FINISH} AND evnt_id IS NOT NULL")
    return finished.selectExpr("evnt_id AS event_id", "audit_ts")


def get_newly_finished_ids(outcomes: DataFrame) -> DataFrame:
    """Return the ids of published events, sorted within partitions to enable data skipping."""
    published = outcomes.filter("outcome = 'PUBLISHED'").sortWithinPartitions(
        "event_id"
    )
    return published.selectExpr("event_id", f"{UTC_NOW} AS finished_at")


def parse_positions(audit: DataFrame) -> DataFrame:
    """Filter to audit rows with a valid partition and offset, adding both as numeric columns."""
    return audit.filter(_HAS_POSITION).selectExpr("*", *_POSITION_AS_NUMBERS)


def build_audit_rows(
    outcomes: DataFrame, job_name: str, suspense_failed_expr: str
) -> DataFrame:
    """Build audit rows from message outcomes.

    An event that fails to load gets a terminal row only if an invalid number caused the failure.
    `suspense_failed_expr` is a SQL predicate matching events that could not be published to the
    suspense output; these get a second rejection row.
    """

    def build_entry(
        condition: str, status: str, result: str, row_count: str = "0L"
    ) -> str:
        return f"IF({condition}, {sql.struct(stat=status, rslt=result, rec_pros=row_count)}, NULL)"

    result_literals = {
        outcome: sql.literal(text) for outcome, text in RESULT_TEXTS.items()
    }
    id_suffix = "IF(outcome IN ('ETORECMISSING', 'DUP'), event_id, '')"
    is_suspense_failure = f"outcome = 'SUSPENSE' AND {suspense_failed_expr}"
    entries = [
        build_entry(
            "domain_nm IS NOT NULL", sql.literal(STARTED), result_literals["STARTED"]
        ),
        build_entry(
            "outcome <> 'DB_INSERT_ERR' OR load_status = 'BAD_NUMBER'",
            f"IF(outcome = 'PUBLISHED', '{FINISHED}', '{REJECTED}')",
            f"concat({sql.case_when('outcome', result_literals, 'NULL')}, {id_suffix})",
            "row_count",
        ),
        build_entry(
            is_suspense_failure,
            sql.literal(REJECTED),
            sql.literal(SUSPENSE_PUBLISH_FAILED_TEXT),
        ),
    ]
    domain_expr = f"coalesce(domain_nm, '{DEFAULT_DOMAIN}')"
    return (
        outcomes.selectExpr("*", f"inline({sql.array(entries)})")
        .filter("stat IS NOT NULL")
        .selectExpr(
            "CAST(msg_partition AS STRING) AS partition_nm",
            "CAST(msg_offset AS STRING) AS offset_nm",
            "stat",
            f"coalesce(event_id, '{UNKNOWN_ID}') AS evnt_id",
            f"concat({sql.literal(job_name)}, '_', {domain_expr}) AS job_id",
            "topic_nm",
            f"{domain_expr} AS domain_nm",
            "rslt",
            "rec_pros",
            f"{UTC_NOW} AS audit_ts",
        )
    )
