"""Parse the consumer's console logs."""

from pyspark.sql import DataFrame

from eventloom.functions import sql, variant
from eventloom.functions.coerce import VARCHAR2, coerce_value
from eventloom.functions.times import micros_between
from eventloom.operators.envelope import DEFAULT_DOMAIN
from eventloom.operators.frames import aggregate
from eventloom.operators.skew import RunningAggregate, with_running_aggregates
from eventloom.sources.scratch import ScratchSpace

# A record is `YYYY-MM-DD HH:MM:SS,mmm - logger - LEVEL - ` followed by a JSON object.
_PREFIX = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3} - [^ ]+ - [^ ]+ - "
_STAGE_STATUS_PATTERN = r"^[^ ]+ (started|completed|failed)\z"

RECORD_COLUMNS = (
    "log_file",
    "line_no",
    "logged_at",
    "log_level",
    "log_message",
    "application",
    "event_id",
    "caller_method",
    "caller_line",
)


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse lines into `RECORD_COLUMNS` and deduplicate. Unparseable lines keep their `log_line`."""
    variant.allow_duplicate_keys(lines_df.sparkSession)
    tokens_expr = (
        f"IF(log_line RLIKE {sql.literal(_PREFIX)}, split(log_line, ' ', 8), NULL)"
    )
    parsed_struct = sql.struct(
        logged_at="try_cast(concat(words[0], ' ', replace(words[1], ',', '.')) AS TIMESTAMP_NTZ)",
        log_level="words[5]",
        record=variant.decode_members("words[7]"),
    )
    parsed_df = lines_df.selectExpr(
        "*", f"inline(array({sql.let('words', tokens_expr, parsed_struct)}))"
    )
    caller_line = variant.member("record.caller", "line")
    return parsed_df.selectExpr(
        "log_file",
        "line_no",
        "logged_at",
        "log_level",
        f"{coerce_value('record.message', VARCHAR2)} AS log_message",
        f"{coerce_value('record.application', VARCHAR2)} AS application",
        f"{coerce_value('record.Identity', VARCHAR2)} AS event_id",
        f"{coerce_value(variant.member('record.caller', 'method'), VARCHAR2)} AS caller_method",
        f"""IF(try_cast({caller_line} AS INT) IS NOT NULL AND schema_of_variant({caller_line}) = 'BIGINT',
               try_cast({caller_line} AS INT), NULL) AS caller_line""",
        "logged_at IS NOT NULL AND record IS NOT NULL AS is_record",
        "IF(is_record, NULL, log_line) AS log_line",
    ).distinct()


def compute_stage_durations(records_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Compute durations and completed, failed and open counts per application and stage.

    Each start is paired with the next step for the same file, event and stage.
    `records_df` is read twice.
    """
    steps_df = records_df.filter(
        f"event_id IS NOT NULL AND log_message RLIKE {sql.literal(_STAGE_STATUS_PATTERN)}"
    ).selectExpr(
        "log_file",
        "line_no",
        "logged_at",
        "event_id",
        f"coalesce(application, '{DEFAULT_DOMAIN}') AS application",
        "split_part(log_message, ' ', 1) AS stage",
        "split_part(log_message, ' ', 2) AS step",
    )
    with_next_step_df = with_running_aggregates(
        steps_df,
        ["log_file", "event_id", "stage"],
        "~line_no",
        scratch,
        following=RunningAggregate("min", "struct(line_no, step, logged_at)"),
    )
    elapsed_micros = micros_between("logged_at", "following.logged_at")
    duration_ms = f"IF(following.step = 'completed', {elapsed_micros} div 1000, NULL)"
    return aggregate(
        with_next_step_df.filter("step = 'started'"),
        ["application", "stage"],
        "count_if(following.step = 'completed') AS n_completed",
        "count_if(following.step = 'failed') AS n_failed",
        "count_if(coalesce(following.step, 'started') = 'started') AS n_open",
        f"sum({duration_ms}) AS total_ms",
        f"max({duration_ms}) AS max_ms",
    )
