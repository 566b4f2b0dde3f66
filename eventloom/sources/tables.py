"""The input tables and their declared schemas."""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

MESSAGE_SCHEMA = """
    msg_offset bigint, msg_partition int, topic_nm string, msg_key string,
    received_at timestamp_ntz, msg_value string"""

SCHEMAS = {
    "event_messages": MESSAGE_SCHEMA,
    "suspense_messages": MESSAGE_SCHEMA,
    "event_map": """
        field_id string, entity_name string, domain_name string, node_level string,
        table_name string, attribute_name string, logical_datatype string, parent_column string,
        is_key_gen string, feild_for_key string, key_transfer string, is_key_moveup string,
        field_for_entity_transfer string, column_name string, parent_node string,
        node_path string, root_flag int, ri_node string, key_fields string,
        entity_transfer string, current_ind string, key_moveup_feilds string""",
    "event_exclusion": "domain_name string, event_class string, event_type string",
    "event_exception": """
        entry_no bigint, domain_name string, exception_type string, exception_code string,
        exception_msg string, is_active string""",
    "audit_history": """
        evnt_id string, job_id string, topic_nm string, domain_nm string, stat string,
        rslt string, rec_pros bigint, partition_nm string, offset_nm string,
        audit_ts timestamp_ntz""",
    "consumer_log": "log_file string, line_no bigint, log_line string",
    "fund_master": """
        ub_fd_id string, fd_nm string, base_ccy string, mgr_party_id string, launch_dt date,
        open_ind string, tot_assets decimal(38,10), objective_txt string, domicile_key bigint,
        bn_event_id string, ld_dt_tm timestamp_ntz""",
    "share_class": """
        class_id string, ub_fd_id string, class_nm string, class_ccy string, hedged_ind string,
        min_invest decimal(38,10), incept_dt date, dealing_key bigint, bn_event_id string,
        ld_dt_tm timestamp_ntz""",
    "party_master": """
        party_id string, legal_nm string, party_role string, parent_party_id string,
        active_ind string, bn_event_id string, ld_dt_tm timestamp_ntz""",
    "security_master": "sec_id string, sec_nm string, asset_class string, sec_ccy string",
    "currency_codes": "ccy_cd string, ccy_nm string, minor_units int",
    "outages": """
        outage_no bigint, output_name string, down_from timestamp_ntz, down_until timestamp_ntz,
        over_bytes bigint""",
}
SCHEMAS |= {
    "event_map_next": SCHEMAS["event_map"],
    "fund_feed": SCHEMAS["fund_master"],
    "party_feed": SCHEMAS["party_master"],
}

AUDIT_TABLE = "audit_history"
EXCLUSION_TABLE = "event_exclusion"

# The `event_id` and `finished_at` of each finished event, which is all deduplication needs.
FINISHED_IDS = "finished_ids"

# Optional delivery timestamp in stored tables. A row isn't visible to messages received before it.
DELIVERED_AT = "src_delivered_at"

# The tables that exist before the first run, with their unique keys.
STORED_KEYS = {
    "fund_master": "ub_fd_id",
    "share_class": "class_id",
    "party_master": "party_id",
    "security_master": "sec_id",
    "currency_codes": "ccy_cd",
}

# The stored tables that events are loaded into, with the domain that feeds each.
STORED_TARGET_DOMAINS = {
    "fund_master": "FUND",
    "share_class": "FUND",
    "party_master": "PARTY",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `<data_dir>/<name>.parquet` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read several tables from `data_dir` and return them keyed by name."""
    return {name: read_table(spark, data_dir, name) for name in names}


class ExternalTables(Mapping[str, DataFrame]):
    """Tables read from the catalog (`table`) or any data source (`format` and its options).

    Each access reloads the source to pick up rows added by other feeds. Column names are
    lowercased, since databases often return them in uppercase. A table with a declared schema
    is cast to it.
    """

    def __init__(self, spark: SparkSession, sources: Mapping[str, Mapping[str, str]]):
        self._spark = spark
        self._sources = sources

    def __getitem__(self, name: str) -> DataFrame:
        options = dict(self._sources[name])
        if table := options.pop("table", None):
            self._spark.catalog.refreshTable(table)
            df = self._spark.read.options(**options).table(table)
        else:
            df = self._spark.read.load(**options)
        df = df.toDF(*map(str.lower, df.columns))
        schema = StructType.fromDDL(SCHEMAS[name]) if name in SCHEMAS else []
        return df.withColumns(
            {field.name: df[field.name].cast(field.dataType) for field in schema}
        )

    def __iter__(self) -> Iterator[str]:
        return iter(self._sources)

    def __len__(self) -> int:
        return len(self._sources)


def row_identity(table: str) -> list[str]:
    """Return the SQL expressions that uniquely identify a row across stored tables."""
    return [f"'{table}' AS table_name", f"{STORED_KEYS[table]} AS row_key"]


class FolderTables(Mapping[str, DataFrame]):
    """Named tables in a directory, reloaded on each access to pick up rows from other feeds."""

    def __init__(self, spark: SparkSession, data_dir: str, names: Sequence[str]):
        self._readers = {
            name: partial(read_table, spark, data_dir, name) for name in names
        }

    def __getitem__(self, name: str) -> DataFrame:
        return self._readers[name]()

    def __iter__(self) -> Iterator[str]:
        return iter(self._readers)

    def __len__(self) -> int:
        return len(self._readers)
