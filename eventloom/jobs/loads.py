"""Jobs that shred events using the mapping, and load or maintain the target tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from eventloom.consumer import REJECTED_VALUES
from eventloom.functions.coerce import CHAR, NUMBER, VARCHAR2, VERBATIM
from eventloom.functions.sql import literal
from eventloom.functions.times import UTC_NOW
from eventloom.jobs.extracts import SHARE_CLASS_COLUMNS
from eventloom.jobs.inputs import (
    open_output_warehouse,
    open_warehouse,
    read_mapping,
    read_messages,
)
from eventloom.operators import compensation, merging, shredding
from eventloom.operators.envelope import ARRIVAL_ORDER, MESSAGE_KEY, POSITION
from eventloom.operators.extracting import shred_path
from eventloom.operators.frames import union_all
from eventloom.operators.loading import LOAD_INPUTS, Loader
from eventloom.operators.value_reports import list_bad_values, list_values
from eventloom.parallel import run_concurrently
from eventloom.plans.bindings import EVENT_ID, ChildField, ParentField
from eventloom.plans.targets import plan_targets
from eventloom.sources.scratch import ScratchSpace
from eventloom.sources.tables import (
    AUDIT_TABLE,
    STORED_TARGET_DOMAINS,
    read_table,
    row_identity,
)

# Maps each table to its (parent table, foreign key column).
_FOREIGN_KEYS = {
    "party_master": ("party_master", "parent_party_id"),
    "fund_master": ("party_master", "mgr_party_id"),
    "share_class": ("fund_master", "ub_fd_id"),
}


def shred_by_mapping(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Shred all events into one typed dataset per mapped target, without validation.

    Returns the values from all targets in long format, one row per value.
    """
    mapping = read_mapping(spark, data_dir)
    shredded = shredding.shred(read_messages(spark, data_dir), mapping)
    valid_rows = ScratchSpace(spark).keep(
        shredding.get_valid_rows(shredded).sortWithinPartitions("spec_no")
    )
    warehouse = open_output_warehouse(spark, output_dir)
    run_concurrently(
        spark,
        [
            partial(
                warehouse.replace,
                target.name,
                shredding.cast_to_target_schema(valid_rows, target),
            )
            for target in plan_targets(mapping)
        ],
    )
    return list_values(valid_rows, mapping)


def rows_per_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's load status and its counts of produced, dropped and blank rows."""
    mapping = read_mapping(spark, data_dir).for_judging()
    shredded = shredding.shred(read_messages(spark, data_dir), mapping)
    count_columns = ("row_count", "n_dropped", "n_blank")
    return shredded.select(*POSITION, "event_id", "load_status", *count_columns)


def row_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine mapped values that fail type conversion, to prevent silent data loss."""
    mapping = read_mapping(spark, data_dir).for_judging()
    shredded = shredding.shred(read_messages(spark, data_dir), mapping)
    rejects = list_bad_values(shredded, mapping)
    return open_output_warehouse(spark, output_dir).replace(REJECTED_VALUES, rejects)


def load_targets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all loadable events into the target tables without validation, and report per table.

    Events that can't be loaded go to `failed_events`, and unparseable values to `rejected_values`.
    Later runs into the same directory load only new messages and report cumulative totals.
    """
    mapping = read_mapping(spark, data_dir)
    warehouse = open_warehouse(spark, data_dir, output_dir)
    messages = read_messages(spark, data_dir)
    if (processed_keys := warehouse.read("offered_events")) is not None:
        messages = messages.join(processed_keys, [*MESSAGE_KEY], "left_anti")
    shredded = shredding.shred(messages, mapping)
    with warehouse.batches.new_batch() as batch, ScratchSpace(spark) as scratch:
        append = partial(warehouse.append, batch=batch)
        loader = Loader(mapping, warehouse, batch)
        event_columns = (*LOAD_INPUTS, "topic_nm", "load_status", "bad_values")
        events = scratch.keep(shredded.selectExpr(*event_columns))
        failed_events = events.filter("load_status <> 'OK'").select(
            *POSITION, "event_id", "load_status"
        )
        run_concurrently(
            spark,
            [
                lambda: loader.load(events, scratch, counts="load_counts"),
                lambda: append("offered_events", events.select(*MESSAGE_KEY)),
                lambda: append("failed_events", failed_events),
                lambda: append(REJECTED_VALUES, list_bad_values(events, mapping)),
            ],
        )
    return loader.report(warehouse.read("load_counts"))


def _extract_incoming_share_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return shred_path(
        read_messages(spark, data_dir),
        "FUND",
        "payload|ShareClasses",
        ub_fd_id=(ParentField("uBERFundId"), VARCHAR2),
        bn_event_id=(EVENT_ID, VERBATIM),
        **SHARE_CLASS_COLUMNS,
    )


def insert_ignore_duplicates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert new share classes, keeping the first row per key intact and ignoring duplicates."""
    incoming = _extract_incoming_share_classes(spark, data_dir).filter(
        "NOT has_bad_value"
    )
    merged = merging.insert_ignore(
        read_table(spark, data_dir, "share_class"),
        incoming.selectExpr("*", f"{UTC_NOW} AS ld_dt_tm"),
        "class_id",
        f"struct({ARRIVAL_ORDER}, indexes)",
    )
    merged = ScratchSpace(spark).keep(merged)
    open_output_warehouse(spark, output_dir).replace(
        "share_class", merged.drop("is_new")
    )
    return merged.drop("dealing_key", "ld_dt_tm")


def ignored_insert_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find updates to existing share classes that are lost when duplicate inserts are ignored."""
    return merging.find_ignored_updates(
        read_table(spark, data_dir, "share_class"),
        _extract_incoming_share_classes(spark, data_dir),
        "class_id",
        ["class_nm", "class_ccy", "hedged_ind", "min_invest"],
    )


def _extract_fund_states(
    spark: SparkSession, data_dir: str, **members: tuple[str, str]
) -> DataFrame:
    members = {"ub_fd_id": ("uBERFundId", VARCHAR2), **members}
    columns = {
        name: (ChildField("payload", key), data_type)
        for name, (key, data_type) in members.items()
    }
    return shred_path(read_messages(spark, data_dir), "FUND", "", **columns)


def fund_upsert_latest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each fund's latest state by event time, regardless of when the event arrived."""
    fund_states = _extract_fund_states(
        spark,
        data_dir,
        fd_nm=("fundName", VARCHAR2),
        open_ind=("isOpen", CHAR),
        tot_assets=("totalAssets", NUMBER),
    ).filter("event_time IS NOT NULL AND NOT has_bad_value")
    merged = merging.upsert(
        read_table(spark, data_dir, "fund_master"),
        fund_states.withColumnRenamed("event_id", "bn_event_id"),
        "ub_fd_id",
        f"struct(event_time, {ARRIVAL_ORDER})",
    )
    merged = ScratchSpace(spark).keep(merged)
    open_output_warehouse(spark, output_dir).replace(
        "fund_master", merged.drop("merge_action")
    )
    state_columns = ("fd_nm", "open_ind", "tot_assets", "bn_event_id")
    return merged.select("ub_fd_id", *state_columns, "merge_action")


def column_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill `risk_band` for existing funds from the latest retained event with a valid value."""
    risk_bands = _extract_fund_states(
        spark, data_dir, risk_band=("riskBand", NUMBER)
    ).dropna(subset="risk_band")
    backfilled = merging.backfill(
        read_table(spark, data_dir, "fund_master"),
        risk_bands.withColumnRenamed("event_id", "filled_from"),
        "ub_fd_id",
        ARRIVAL_ORDER,
        ["risk_band", "filled_from"],
    )
    backfilled = ScratchSpace(spark).keep(backfilled)
    open_output_warehouse(spark, output_dir).replace(
        "fund_master", backfilled.drop("filled_from")
    )
    return backfilled.select("ub_fd_id", "bn_event_id", "risk_band", "filled_from")


def _flag_deleted_target_rows(
    spark: SparkSession, data_dir: str
) -> dict[str, DataFrame]:
    unpublished = compensation.find_unpublished_events(
        read_table(spark, data_dir, AUDIT_TABLE)
    )
    failed_events = ScratchSpace(spark).keep(unpublished)
    return {
        table: compensation.flag_deleted(
            read_table(spark, data_dir, table), domain, failed_events
        )
        for table, domain in STORED_TARGET_DOMAINS.items()
    }


def compensating_delete(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the target tables without rows from events whose notification was never published."""
    targets = _flag_deleted_target_rows(spark, data_dir)
    warehouse = open_output_warehouse(spark, output_dir)
    run_concurrently(
        spark,
        [
            partial(warehouse.replace, table, df.filter("NOT deleted").drop("deleted"))
            for table, df in targets.items()
        ],
    )
    return union_all(
        df.selectExpr(*row_identity(table), "bn_event_id", "deleted")
        for table, df in targets.items()
    )


def compensation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rows removed by a compensating delete, and their transitive dependents."""
    dependencies = union_all(
        df.selectExpr(
            *row_identity(table),
            "deleted",
            f"{literal(_FOREIGN_KEYS[table][0])} AS parent_table",
            f"{_FOREIGN_KEYS[table][1]} AS parent_key",
        )
        for table, df in _flag_deleted_target_rows(spark, data_dir).items()
    )
    with ScratchSpace(spark) as scratch:
        return ScratchSpace(spark).keep(
            compensation.find_cascading_deletes(dependencies, scratch)
        )
