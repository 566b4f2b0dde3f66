"""Flattened, typed extracts of individual sections of fund, price and holding events.

Paths and columns are defined in code. These jobs only validate data types and do not deduplicate,
so resent events produce duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession

from eventloom.functions import keys
from eventloom.functions.coerce import (
    CHAR,
    CLOB,
    DATE,
    NUMBER,
    TIMESTAMP,
    VARCHAR2,
    VERBATIM,
)
from eventloom.functions.times import UTC_NOW
from eventloom.jobs.inputs import read_messages
from eventloom.operators.envelope import ARRIVAL_ORDER, POSITION
from eventloom.operators.extracting import shred_path, shred_scalars
from eventloom.operators.frames import aggregate
from eventloom.plans.bindings import (
    ENTITY_ID,
    EVENT_ID,
    AncestorField,
    Binding,
    ChildKey,
    CompositeKey,
    Field,
    ParentField,
    CrossBranchField,
)

_NODE_POSITION_COLUMNS = (*POSITION, "node_pos")

_SHARE_CLASSES_PATH = ("FUND", "payload|ShareClasses")
_FEES_PATH = ("FUND", "payload|ShareClasses|Fees")
_PRICES_PATH = ("PRICE", "payload|Prices")
_POSITIONS_PATH = ("HOLDING", "payload|Portfolios|Positions")

_FUND_ID = AncestorField("payload", "uBERFundId")
_CLASS_ID = AncestorField("ShareClasses", "classId")
_FEE_KEY = CompositeKey((_FUND_ID, _CLASS_ID), ("feeType", "basis"))

SHARE_CLASS_COLUMNS = {
    "class_id": (Field("classId"), VARCHAR2),
    "class_nm": (Field("className"), VARCHAR2),
    "class_ccy": (Field("currency"), VARCHAR2),
    "hedged_ind": (Field("isHedged"), CHAR),
    "min_invest": (Field("minInvestment"), NUMBER),
    "incept_dt": (Field("inceptionDate"), DATE),
}


def _extract_valid_rows(
    messages: DataFrame, domain: str | None, path: str, **columns: tuple[Binding, str]
) -> DataFrame:
    shredded = shred_path(messages, domain, path, **columns)
    return shredded.filter("NOT has_bad_value").select(
        *_NODE_POSITION_COLUMNS, *columns
    )


def _value_status(column: str) -> str:
    return f"IF(has_bad_value, 'BAD', nvl2({column}, 'OK', 'EMPTY')) AS value_status"


def coerce_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each fund's name and objective unchanged, except that null tokens become null."""
    return _extract_valid_rows(
        read_messages(spark, data_dir),
        "FUND",
        "payload",
        fund_name=(Field("fundName"), VARCHAR2),
        objective=(Field("objective"), CLOB),
    )


def coerce_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each price's `isFinal` flag, both raw and with known values normalized to Y or N."""
    return _extract_valid_rows(
        read_messages(spark, data_dir),
        *_PRICES_PATH,
        raw_text=(Field("isFinal"), VERBATIM),
        final_ind=(Field("isFinal"), CHAR),
    )


def coerce_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each position's market value as an exact decimal, flagging empty or invalid values."""
    positions = shred_path(
        read_messages(spark, data_dir),
        *_POSITIONS_PATH,
        market_val=(Field("marketValue"), NUMBER),
    )
    return positions.selectExpr(
        *_NODE_POSITION_COLUMNS, _value_status("market_val"), "market_val"
    )


def coerce_date_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valuation time as a date and a timestamp, flagging empty or invalid values."""
    valuations = shred_path(
        read_messages(spark, data_dir),
        "PRICE",
        "payload",
        valued_dt=(Field("valuedAt"), DATE),
        valued_ts=(Field("valuedAt"), TIMESTAMP),
    )
    return valuations.selectExpr(
        *_NODE_POSITION_COLUMNS, _value_status("valued_ts"), "valued_dt", "valued_ts"
    )


def shred_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one master row per event from its top-level attributes, across all domains."""
    return _extract_valid_rows(
        read_messages(spark, data_dir),
        None,
        "",
        evnt_id=(Field("eventId"), VARCHAR2),
        evnt_type=(Field("eventType"), VARCHAR2),
        evnt_class=(Field("eventClass"), VARCHAR2),
        domain_name=(Field("domainName"), VARCHAR2),
        bus_dt=(Field("businessDate"), DATE),
        schema_ver=(Field("schemaVersion"), NUMBER),
    ).drop("node_pos")


def shred_object(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each fund's nested domicile object into one row."""
    return _extract_valid_rows(
        read_messages(spark, data_dir),
        "FUND",
        "payload|Domicile",
        event_id=(EVENT_ID, VERBATIM),
        entity_id=(ENTITY_ID, VERBATIM),
        country_cd=(Field("countryCode"), VARCHAR2),
        regulator_nm=(Field("regulator"), VARCHAR2),
        registered_dt=(Field("registeredOn"), DATE),
    )


def shred_child_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per fund share class, dropping only the classes with invalid values."""
    return _extract_valid_rows(
        read_messages(spark, data_dir),
        *_SHARE_CLASSES_PATH,
        event_id=(EVENT_ID, VERBATIM),
        **SHARE_CLASS_COLUMNS,
    )


def shred_nested_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per fee tier, with its parent share class ID and fee type."""
    return _extract_valid_rows(
        read_messages(spark, data_dir),
        "FUND",
        "payload|ShareClasses|Fees|Tiers",
        class_id=(_CLASS_ID, VARCHAR2),
        fee_type=(ParentField("feeType"), VARCHAR2),
        tier_no=(Field("tierNo"), NUMBER),
        up_to=(Field("upTo"), NUMBER),
        tier_rate=(Field("rate"), NUMBER),
    )


def shred_scalar_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each fund's tags into one row per tag."""
    return shred_scalars(read_messages(spark, data_dir), "FUND", "tags", "tag")


def parent_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per price, with the fund ID and valuation time from its parent payload."""
    return _extract_valid_rows(
        read_messages(spark, data_dir),
        *_PRICES_PATH,
        class_id=(Field("classId"), VARCHAR2),
        nav_amt=(Field("nav"), NUMBER),
        ub_fd_id=(ParentField("uBERFundId"), VARCHAR2),
        valued_ts=(ParentField("valuedAt"), TIMESTAMP),
    )


def ancestor_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per position, with its holding and portfolio keys."""
    return _extract_valid_rows(
        read_messages(spark, data_dir),
        *_POSITIONS_PATH,
        ub_fd_id=(_FUND_ID, VARCHAR2),
        as_of_dt=(AncestorField("payload", "asOfDate"), DATE),
        portfolio_cd=(AncestorField("Portfolios", "portfolioCode"), VARCHAR2),
        sec_id=(Field("securityId"), VARCHAR2),
        qty=(Field("quantity"), NUMBER),
    )


def entity_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each position with the account and custodian from its event's custody branch."""
    accounts_path = ("payload", "Custody", "Accounts")
    return _extract_valid_rows(
        read_messages(spark, data_dir),
        *_POSITIONS_PATH,
        sec_id=(Field("securityId"), VARCHAR2),
        account_no=(CrossBranchField(accounts_path, "accountNo"), VARCHAR2),
        custodian_text=(CrossBranchField(accounts_path, "partyId"), VERBATIM),
    ).selectExpr("*", f"{keys.surrogate_key('custodian_text')} AS custodian_key")


def drop_all_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per fund rating, dropping rows where all non-metadata columns are null."""
    ratings = _extract_valid_rows(
        read_messages(spark, data_dir),
        "FUND",
        "payload|Ratings",
        agency_nm=(Field("agency"), VARCHAR2),
        grade_cd=(Field("grade"), VARCHAR2),
        rated_dt=(Field("ratedOn"), DATE),
        bn_event_id=(EVENT_ID, VERBATIM),
    )
    non_empty = ratings.dropna(how="all", subset=["agency_nm", "grade_cd", "rated_dt"])
    return non_empty.selectExpr("*", f"{UTC_NOW} AS ld_dt_tm")


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fee's composite key (fund, class, fee type, basis) and stable surrogate key."""
    fees = _extract_valid_rows(
        read_messages(spark, data_dir), *_FEES_PATH, key_text=(_FEE_KEY, VERBATIM)
    )
    return fees.selectExpr("*", f"{keys.surrogate_key('key_text')} AS fee_key")


def key_text_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct fee natural keys that collide when concatenated, such as `A-B` and `A`, `B`."""
    key_parts = {
        "fund": (CompositeKey((_FUND_ID,), ()), VERBATIM),
        "share_class": (CompositeKey((_CLASS_ID,), ()), VERBATIM),
        "fee_type": (Field("feeType"), VERBATIM),
        "basis": (Field("basis"), VERBATIM),
    }
    natural_keys = aggregate(
        shred_path(read_messages(spark, data_dir), *_FEES_PATH, **key_parts),
        list(key_parts),
        "count(*) AS n_nodes",
        f"min(struct({ARRIVAL_ORDER}, event_id)) AS first",
    )
    return aggregate(
        natural_keys,
        [f"{keys.key_text(key_parts)} AS key_text"],
        "count(*) AS n_natural_keys",
        "sum(n_nodes) AS n_nodes",
        "min(first).event_id AS first_event_id",
    ).filter("n_natural_keys > 1")


def key_move_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate to each share class the key of its last dealing terms in the same message."""
    share_classes = shred_path(
        read_messages(spark, data_dir),
        *_SHARE_CLASSES_PATH,
        class_id=(Field("classId"), VARCHAR2),
        offer=(ChildKey("Dealing", "classId", ("frequency",)), VERBATIM),
    )
    last_child_key = """max(IF(class_id IS NULL OR offer IS NULL, NULL, struct(indexes, offer)))
                    OVER (PARTITION BY msg_partition, msg_offset, class_id)"""
    with_child_key = share_classes.selectExpr(
        *_NODE_POSITION_COLUMNS,
        "class_id",
        f"({last_child_key}).offer AS moved_key_text",
    )
    return with_child_key.selectExpr(
        "*", f"{keys.surrogate_key('moved_key_text')} AS dealing_key"
    )
