"""Build structured log records for each message and format them as console lines."""

import json

from pyspark.sql import DataFrame

from eventloom.functions import sql, times
from eventloom.operators.audit import SUSPENSE_PUBLISH_FAILED_TEXT, RESULT_TEXTS
from eventloom.operators.envelope import MESSAGE_KEY, POSITION
from eventloom.operators.skew import lookup
from eventloom.operators.validation import FAILED_VERDICTS

# Log message for each reason a message can be rejected at intake.
_REJECTION_MESSAGES = {
    "BAD_JSON": "Event processing is denied due to incorrect JSON format",
    "NO_EVENT_ID": "JSON message cannot be processed without EVENT ID",
    "NO_PAYLOAD_OR_DOMAIN": "JSON message cannot be processed without PAYLOAD and DOMAIN_NAME",
}

# Processing stages in execution order, mapped to their failure outcomes.
_FAILURES_BY_STAGE = {
    "validation": FAILED_VERDICTS,
    "integrity": ("SUSPENSE",),
    "load": ("DB_INSERT_ERR",),
    "publish": ("KAFKA_ERR",),
}

# Size of the ID range that monotonically_increasing_id() reserves for each task.
_IDS_PER_TASK = 2**33

# Escape non-ASCII characters, because only pure ASCII lines are valid log records.
_JSON_OPTIONS = (
    "map('ignoreNullFields', 'false', 'writeNonAsciiCharacterAsCodePoint', 'true')"
)


def build_validation_records(
    validated_df: DataFrame, outcome_expr: str, environment: str
) -> DataFrame:
    """Build the intake and validation log records for each message.

    `outcome_expr` yields the rejection reason or failed verdict; any other value counts as valid.
    """

    def validation_steps(flag: str) -> list[str]:
        texts = (
            "Validation is started",
            f"Validation is completed with ValidationFlag = {flag}",
        )
        return [_step_expr("INFO", "validation", text) for text in texts]

    failure_step = _step_expr("ERROR", "validation", "Validation Failed")
    steps = {
        name: sql.array([*validation_steps(f"F|{name}"), failure_step])
        for name in FAILED_VERDICTS
    }
    steps_expr = sql.case_when(
        outcome_expr, steps | _rejection_steps(), sql.array(validation_steps("T|None"))
    )
    return _build_records(validated_df, steps_expr, environment, *POSITION)


def build_stage_records(
    routed_df: DataFrame,
    catalog_df: DataFrame,
    environment: str,
    suspense_failed_expr: str,
) -> DataFrame:
    """Build each message's log records for every consumer stage, stopping at the first failure.

    `suspense_failed_expr` is true for events that could not be written to the suspense output.
    """
    suspended_step = _step_expr(
        "INFO", "integrity", "Event is published in Suspense Topic = suspense"
    )
    load_failed_step = _step_expr("ERROR", "load", "Data insertion failed")
    final_steps_by_outcome = {
        **dict.fromkeys(FAILED_VERDICTS, []),
        "SUSPENSE": [
            _step_expr("ERROR", "integrity", "RI Validation failed"),
            f"IF({suspense_failed_expr}, {_step_expr('ERROR', 'integrity', SUSPENSE_PUBLISH_FAILED_TEXT)}, {suspended_step})",
        ],
        "DB_INSERT_ERR": [load_failed_step],
    }
    for name in ("PUBLISHED", "KAFKA_ERR"):
        audit_message = f"Audit table is inserted with status = {RESULT_TEXTS[name]}"
        final_steps_by_outcome[name] = [_step_expr("INFO", "audit", audit_message)]
    steps = {
        name: sql.array([*_stage_steps(name), *final_steps])
        for name, final_steps in final_steps_by_outcome.items()
    }
    # Domains in the catalog report load failures in an error document instead.
    catalog_steps = sql.array(_stage_steps("DB_INSERT_ERR"))
    steps["DB_INSERT_ERR"] = f"IF(is_listed, {catalog_steps}, {steps['DB_INSERT_ERR']})"
    steps_expr = sql.case_when("outcome", steps | _rejection_steps(), "NULL")
    domains_df = catalog_df.selectExpr("domain_nm", "true AS is_listed").distinct()
    return _build_records(
        lookup(routed_df, domains_df, "domain_nm"),
        steps_expr,
        environment,
        *MESSAGE_KEY,
    )


def to_log_lines(records_df: DataFrame, run_id: str) -> DataFrame:
    """Replace `log_record` with the `log_file`, `line_no` and `log_line` columns that `logs` reads.

    Each task writes its own log file, so a message's lines stay contiguous and ordered.
    """
    now = f"date_format({times.UTC_NOW}, 'yyyy-MM-dd HH:mm:ss,SSS')"
    return records_df.selectExpr(
        "* EXCEPT (log_record)",
        f"concat({sql.literal(run_id)}, '-', spark_partition_id(), '.log') AS log_file",
        f"monotonically_increasing_id() % {_IDS_PER_TASK} + 1 AS line_no",
        f"concat_ws(' - ', {now}, 'eventloom.consumer', log_level, log_record) AS log_line",
    )


def _step_expr(level: str, stage: str, message: str) -> str:
    """Build a log step struct, including the constant leading and trailing JSON fields."""
    caller = {"class": "Consumer", "method": stage, "file": None, "line": None}
    return sql.struct(
        log_level=sql.literal(level),
        log_message=sql.literal(message),
        opening=_json_fields_literal(message=message),
        closing=_json_fields_literal(
            caller=caller, level=level, logger=None, thread=None
        ),
    )


def _json_fields_literal(**fields: object) -> str:
    return sql.literal(json.dumps(fields, separators=(",", ":"))[1:-1])


def _rejection_steps() -> dict[str, str]:
    messages = _REJECTION_MESSAGES.items()
    return {
        name: sql.array([_step_expr("ERROR", "intake", message)])
        for name, message in messages
    }


def _stage_steps(outcome: str) -> list[str]:
    steps = []
    for stage, failures in _FAILURES_BY_STAGE.items():
        steps.append(_step_expr("INFO", stage, f"{stage} started"))
        if outcome in failures:
            return [*steps, _step_expr("ERROR", stage, f"{stage} failed")]
        steps.append(_step_expr("INFO", stage, f"{stage} completed"))
    return steps


def _build_records(
    messages_df: DataFrame, steps_expr: str, environment: str, *passthrough_cols: str
) -> DataFrame:
    null_literal = sql.literal(None)
    shared_struct = sql.struct(
        timestamp=f"date_format({times.UTC_NOW}, 'EEE dd-MMM-yyyy HH:mm:ss:SSS')",
        sequence=null_literal,
        application="domain_nm",
        environment=sql.literal(environment),
        host=null_literal,
        UBERFundId=null_literal,
        FundIdentifierText=null_literal,
        Identity="event_id",
    )
    shared_fields_expr = f"trim(BOTH '{{}}' FROM to_json({shared_struct}, {_JSON_OPTIONS})) AS shared_members"
    enriched_df = messages_df.selectExpr("*", shared_fields_expr)
    return enriched_df.selectExpr(
        "*", f"posexplode({steps_expr}) AS (index, step)"
    ).selectExpr(
        *passthrough_cols,
        "index + 1 AS step_no",
        "step.log_level",
        "step.log_message",
        "domain_nm AS application",
        "event_id",
        "concat('{', step.opening, ',', shared_members, ',', step.closing, '}') AS log_record",
    )
