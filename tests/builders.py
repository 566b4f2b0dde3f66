"""Builders for small input tables. All names, IDs and events are synthetic."""

import json
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from eventloom.sources.tables import SCHEMAS

# Shortly before the spring daylight saving time gap in America/New_York.
START = datetime(2024, 3, 10, 1, 30)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(38,10)": pa.decimal128(38, 10),
}


def make_arrow_table(table_name, rows):
    """Build an Arrow table from dicts using an input table's schema. Omitted columns are null."""
    columns = (
        column.split() for column in " ".join(SCHEMAS[table_name].split()).split(", ")
    )
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_dataframe(spark, table_name, rows):
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_tables(data_dir, **tables):
    """Write all input tables as Parquet. Tables not provided are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{data_dir}/{name}.parquet"
        )


def event(event_id, domain, payload, event_type="UPDATE", **overrides):
    return {
        "eventId": event_id,
        "domainName": domain,
        "eventType": event_type,
        "eventClass": "Business",
        "eventTimestamp": 1710034200000,
        "payload": payload,
        **overrides,
    }


def messages(values, first_offset=0, interval=timedelta(seconds=20)):
    """Build message rows from events or raw strings, in arrival order, across three partitions."""
    return [
        {
            "msg_offset": offset,
            "msg_partition": offset % 3,
            "topic_nm": "events",
            "received_at": START + offset * interval,
            "msg_value": (
                value if value is None or isinstance(value, str) else json.dumps(value)
            ),
        }
        for offset, value in enumerate(values, first_offset)
    ]


def spec(spec_id, domain, entity, parent, table, *columns, **root_overrides):
    """Build one spec's mapping rows. Each column is `attribute column [TYPE] [field=value ...]`.

    `parent` is 0 for the event itself, 1 for a top-level field, or `Entity|spec_id`.
    """
    rows = []
    for index, column in enumerate(columns):
        attribute, column_name, *options = column.split(" ")
        rows.append(
            {
                "field_id": str(spec_id + index),
                "domain_name": domain,
                "entity_name": entity,
                "node_level": str(parent) if parent in (0, 1) else "2",
                "parent_node": "ROOT|0" if parent in (0, 1) else parent,
                "table_name": table,
                "attribute_name": attribute,
                "column_name": column_name,
                "logical_datatype": next(
                    (opt for opt in options if "=" not in opt), "VARCHAR2"
                ),
                "current_ind": "Y",
                **dict(opt.split("=") for opt in options if "=" in opt),
            }
        )
    rows[0].update(
        {"root_flag": 1, "node_path": entity if parent == 1 else None, **root_overrides}
    )
    return rows


METADATA_COLUMNS = ("eventId bn_event_id", "LD_DT_TM ld_dt_tm TIMESTAMP")


def make_audit_row(event_id, stat, position=(None, None), at=START, **overrides):
    partition, offset = (None if part is None else str(part) for part in position)
    return {
        "evnt_id": event_id,
        "job_id": "PreProcessor_FUND",
        "topic_nm": "events",
        "domain_nm": "FUND",
        "stat": stat,
        "rslt": "",
        "rec_pros": 0,
        "partition_nm": partition,
        "offset_nm": offset,
        "audit_ts": at,
        **overrides,
    }
