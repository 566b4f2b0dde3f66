"""A synthetic shop domain for tests, since the consumer must not depend on the fund domain."""

from eventloom.consumer import OUTCOMES, Consumer, ConsumerSettings
from eventloom.operators.validation import CreationRule
from eventloom.sources.outputs import Outputs
from eventloom.sources.tables import AUDIT_TABLE, EXCLUSION_TABLE
from eventloom.sources.warehouse import Warehouse
from tests.builders import (
    METADATA_COLUMNS,
    make_audit_row,
    event,
    make_dataframe,
    messages,
    spec,
)

CUSTOMER_SPEC = spec(
    100, "Customer", "payload", 1, "customer", "id id", "name name", *METADATA_COLUMNS
)
ADDRESS_SPEC = spec(
    200,
    "Customer",
    "Address",
    "payload|100",
    "address",
    "key address_key is_key_gen=T is_key_moveup=T key_transfer=KEY0 feild_for_key=city",
    "city city",
    *METADATA_COLUMNS,
    key_fields="payload.id",
    key_moveup_feilds="address_key|100",
)
ORDER_SPECS = [
    *spec(300, "Order", "payload", 1, "DUMMY", "customer id ri_node=100"),
    *spec(
        400,
        "Order",
        "Lines",
        "payload|300",
        "line",
        "qty qty NUMBER",
        *METADATA_COLUMNS,
    ),
]
MAPPING = CUSTOMER_SPEC + ADDRESS_SPEC + ORDER_SPECS

SETTINGS = ConsumerSettings(
    "Shop", "test", CreationRule("SIGN_UP", "id", "CUSTOMER", "customer", "id")
)


def make_sign_up_event(event_id, customer, city="Ashby", **extra_fields):
    payload = {
        "id": customer,
        "name": customer.title(),
        "Address": {"city": city},
        **extra_fields,
    }
    return event(event_id, "Customer", payload, "SIGN_UP")


def make_order_event(event_id, customer, *quantities):
    lines = [{"qty": quantity} for quantity in quantities]
    return event(event_id, "Order", {"customer": customer, "Lines": lines})


def make_batch(spark, *values, first_offset=0):
    return make_dataframe(spark, "event_messages", messages(values, first_offset))


def create_shop_consumer(spark, root, mapping=MAPPING, outputs=Outputs(), is_new=False):
    """Create a consumer seeded with one finished event and, unless `is_new`, one customer."""
    seeds = {
        AUDIT_TABLE: make_dataframe(
            spark, AUDIT_TABLE, [make_audit_row("old", "Process Finished")]
        ),
        EXCLUSION_TABLE: make_dataframe(spark, EXCLUSION_TABLE, []),
        "customer": spark.sql(
            "SELECT 'zoe' AS id, 'Zoe' AS name, 'left' AS bn_event_id"
        ),
    }
    if is_new:
        del seeds["customer"]
    catalog = [
        {
            "entry_no": 1,
            "domain_name": "Order",
            "exception_type": "DUP",
            "is_active": "Y",
        }
    ]
    return Consumer(
        make_dataframe(spark, "event_map", mapping),
        make_dataframe(spark, "event_exception", catalog),
        Warehouse(spark, str(root), seeds, {"customer": "id"}),
        outputs,
        SETTINGS,
    )


def column(warehouse, table, column_name):
    """Return the sorted values of a column, nulls first."""
    return [
        row[0]
        for row in warehouse.read(table)
        .select(column_name)
        .orderBy(column_name)
        .collect()
    ]


def read_outcomes(warehouse):
    return [
        row.outcome for row in warehouse.read(OUTCOMES).orderBy("msg_offset").collect()
    ]
