"""Synthetic input tables covering edge cases and malformed events.

IDs are drawn from small pools, so duplicates, key collisions and cross-event references are common.
The mapping covers cases missing from the sample: rules on non-key columns, multiple specs in one
domain targeting the same table, and field names that need quoting or differ only in case.
"""

import json
import random
from datetime import timedelta
from decimal import Decimal

from tests.builders import METADATA_COLUMNS, START, make_audit_row, spec, write_tables
from tests.model.consumer_jobs import RESULT_TEXTS

MAPPING = [
    *spec(
        1000,
        "Fund",
        "Event",
        0,
        "event_master",
        "eventId evnt_id",
        "eventID other_id",
        "businessDate bus_dt DATE",
        "schemaVersion schema_ver NUMBER",
        "eventId bn_event_id",
    ),
    *spec(
        1100,
        " fund",
        "payload",
        1,
        "fund_master",
        "uBERFundId ub_fd_id",
        "fundName fd_nm",
        "baseCurrency base_ccy ri_node=9000",
        "managerId mgr_party_id ri_node=4100",
        "isOpen open_ind CHAR",
        "totalAssets tot_assets NUMBER",
        "objective objective_txt CLOB",
        "riskBand risk_band NUMBER current_ind=N",
        *METADATA_COLUMNS,
    ),
    *spec(
        1200,
        "Fund",
        "Domicile",
        "payload|1100",
        "fund_domicile",
        "key domicile_key is_key_gen=T is_key_moveup=T key_transfer=KEY0"
        " feild_for_key=countryCode",
        "registeredOn registered_dt DATE",
        *METADATA_COLUMNS,
        key_fields="payload.uBERFundId",
        key_moveup_feilds="domicile_key|1100",
    ),
    *spec(
        1300,
        "Fund",
        "ShareClasses",
        "payload|1100",
        "share_class",
        "classId class_id",
        "fund ub_fd_id key_transfer=KEY0",
        "className class_nm",
        "isHedged hedged_ind CHAR",
        "inceptionDate incept_dt DATE",
        *METADATA_COLUMNS,
        key_fields="payload.uBERFundId",
    ),
    *spec(
        1400,
        "Fund",
        "Dealing",
        "ShareClasses|1300",
        "class_dealing",
        "key dealing_key is_key_gen=T is_key_moveup=T key_transfer=KEY0 feild_for_key=frequency",
        "class class_id parent_column=classId",
        *METADATA_COLUMNS,
        key_fields="ShareClasses.classId",
        key_moveup_feilds="dealing_key|1300",
    ),
    *spec(
        1500,
        "Fund",
        "Fees",
        "ShareClasses|1300",
        "class fee/../x",
        "key fee_key is_key_gen=T key_transfer=KEY0|KEY1|KEY7 feild_for_key=feeType|basis",
        "rate fee_rate NUMBER",
        "Rate capital_rate",
        "swing.factor swing",
        "it's\"`${x}\\ odd",
        *METADATA_COLUMNS,
        key_fields="payload.uBERFundId|ShareClasses.classId|nodot",
    ),
    *spec(
        1700,
        "Fund",
        "Ratings",
        "payload|1100",
        "fund_rating",
        "agency agency_nm",
        "ratedOn rated_dt DATE",
        "note note_txt NVARCHAR",
        *METADATA_COLUMNS,
    ),
    *spec(
        2000,
        "price",
        "Event",
        0,
        "event_master",
        "eventType evnt_type",
        "eventId evnt_id",
    ),
    *spec(2100, "price", "payload", 1, "DUMMY", "uBERFundId ub_fd_id ri_node=1100"),
    *spec(
        2200,
        "price",
        "Prices",
        "payload|2100",
        "class_price",
        "key price_key is_key_gen=T key_transfer=KEY0 feild_for_key=classId",
        "className class_nm ri_node=1302",
        "at valued_ts TIMESTAMP parent_column=valuedAt",
        "nav nav_amt NUMBER",
        "entityId entity_id",
        *METADATA_COLUMNS,
        key_fields="payload.valuedAt",
    ),
    *spec(
        3100,
        "Holding",
        "payload",
        1,
        "DUMMY",
        "uBERFundId ub_fd_id ri_node=1100",
        "asOfDate as_of_dt DATE ri_node=7777",
    ),
    *spec(3200, "Holding", "Custody", "payload|3100", "DUMMY", "region region_cd"),
    *spec(
        3300,
        "Holding",
        "Accounts",
        "Custody|3200",
        "party_master",
        "partyId party_id",
        "accountNo legal_nm",
        *METADATA_COLUMNS,
    ),
    *spec(
        3400,
        "Holding",
        "Portfolios",
        "payload|3100",
        "DUMMY",
        "portfolioCode portfolio_cd",
    ),
    *spec(
        3500,
        "Holding",
        "Positions",
        "Portfolios|3400",
        "fund_position",
        "day as_of_dt DATE key_transfer=KEY0",
        "securityId sec_id",
        "quantity qty NUMBER",
        "account account_no field_for_entity_transfer=ENT0",
        "custodian custodian_key NUMBER field_for_entity_transfer=ENT1",
        "lost lost_txt field_for_entity_transfer=ENT2",
        "far far_txt field_for_entity_transfer=E9",
        *METADATA_COLUMNS,
        key_fields="payload.asOfDate",
        entity_transfer="Accounts_accountNo_3300_F|Accounts_partyId_3300_T|Accounts_a_b_3300_F",
    ),
    *spec(
        4050,
        "Party",
        "Owned",
        "payload|4100",
        "party_master",
        "partyId party_id",
        "owner parent_party_id parent_column=partyId",
        *METADATA_COLUMNS,
    ),
    *spec(
        4100,
        "Party",
        "payload",
        1,
        "party_master",
        "partyId party_id",
        "legalName legal_nm",
        "parentPartyId parent_party_id ri_node=4100",
        *METADATA_COLUMNS,
    ),
    *spec(
        5300,
        "Ledger",
        "Notes",
        "Journals|5250",
        "ledger_note",
        "note note_txt",
        "memo note_txt",
    ),
    *spec(5400, "Ledger", "Batches", "Runs|5500", "DUMMY", "batchNo batch_no"),
    *spec(
        5500,
        "Ledger",
        "Runs",
        "Batches|5400",
        "DUMMY",
        "runNo run_no",
        key_moveup_feilds="5400",
    ),
    *spec(5550, "Ledger", "Lines", "Runs|5500", "ledger_line", "lineNo line_no"),
    *spec(5600, "Ledger", "Totals", None, "ledger_total", "total total_amt MONEY"),
    *spec(5700, "Ledger", "payload", 1, "ledger", "bookId book_id", node_path=" "),
    *spec(5800, None, "Self", "Self|5800", "ledger", "bookId book_id"),
    *spec(9000, "Lookup", "Currency", 1, "currency_codes", "code ccy_cd current_ind=N"),
]

NEXT_MAPPING = [
    *(
        {**row, "current_ind": "Y"} if row["column_name"] == "risk_band" else row
        for row in MAPPING
        if row["table_name"] != "fund_rating" and row["column_name"] != "objective_txt"
    ),
    *spec(
        1800,
        "Fund",
        "Tiers",
        "Fees|1500",
        "fee_tier",
        "tierNo tier_no NUMBER",
        *METADATA_COLUMNS,
    ),
]

_DAY = timedelta(days=1)
OUTAGES = [
    ("published", START - _DAY, START, None),
    ("published", START, None, 30_000),
    ("published", START + 2 * _DAY, START, None),
    ("Published", START, None, None),
    ("suspense", START, START + _DAY, None),
    ("suspense", START, START + _DAY, None),
    ("exception", START + _DAY, None, 500),
    (None, START, None, None),
]

EMPTY = [None, "", " ", "null", "nULL", "None"]
TEXTS = [
    "none",
    "  ",
    " null",
    "a|b",
    'l\'été "1" \\',
    "two\nlines",
    "基金 📈",
    "true",
    True,
    False,
    404,
    -7,
    10**25,
    {"en": "x"},
    [1, "a", None],
    "INF",
    "NaN",
]
FLAGS = [True, False, "T", "t", "yEs", "NO", "Y ", "n", "F", 1, 0, "TRUE"]
NUMBERS = [
    0,
    -3,
    12.5,
    3.7e-05,
    1.5e22,
    0.0001,
    "0.00001",
    " +007.50 ",
    ".5",
    "5.",
    "-1.005e0",
    "1.234E3",
    "1e-9999",
    "0.00000000005",
    "-0.00000000005",
    "9" * 28,
    10**27,
]
BAD_NUMBERS = [
    "1,000",
    "(3)",
    "5%",
    "  ",
    True,
    "9" * 29,
    1e28,
    "1e9999",
    "1e",
    ".",
    "5\n",
    "0x1F",
    "1d",
    "\t5",
    "NaN",
    [1],
    "٣",
]
TIMES = [
    "2024-03-10T02:30:00Z",
    "2024-02-29T23:59:59.999999Z",
    "0001-01-01T00:00:00.1Z",
    "1582-10-10T00:00:00Z",
    "9999-12-31T23:59:59.12Z",
    "1969-12-31T23:59:59.9995Z",
]
BAD_TIMES = [
    "2023-02-29T00:00:00Z",
    "2024-03-10T24:00:00Z",
    "2024-03-10T23:59:60Z",
    "2024-03-10",
    "2024-03-10T02:30:00",
    "2024-03-10T02:30:00.1234567Z",
    "0000-01-01T00:00:00Z",
    "2024-03-10T02:30:00Z\n",
    "2024-03-10T02:30:00+01:00",
    1710034200000,
]
EPOCHS = [0, -1, "+5", " 1710034200000 ", -62135596800000, 253402300799999]
BAD_EPOCHS = [
    None,
    "",
    1710034200000.0,
    "1.5",
    253402300800000,
    -62135596800001,
    10**30,
    True,
]
INVALID_MESSAGES = [
    None,
    "",
    " ",
    "null",
    "42",
    "NaN",
    "true",
    '"{}"',
    "[]",
    "{}",
    "{'eventId': 1}",
    '{"eventId": 1,}',
    '{"eventID": 1}',
    '{"eventId": null, "payload": 1}',
]


class _DataGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def chance(self, probability):
        return self.random.random() < probability

    def value(self, default, edge_cases=(), bad=()):
        for probability, pool in ((0.06, EMPTY), (0.15, edge_cases), (0.03, bad)):
            if pool and self.chance(probability):
                return self.pick(pool)
        return default

    def name(self, prefix, cardinality):
        return self.value(f"{prefix}{self.random.randrange(cardinality)}", bad=TEXTS)

    def number(self):
        return self.value(self.random.randrange(4) * 1.25 + 0.1, NUMBERS, BAD_NUMBERS)

    def time(self):
        return self.value(self.pick(TIMES), bad=BAD_TIMES)

    def node(self, **fields):
        return {name: value for name, value in fields.items() if not self.chance(0.04)}

    def nodes(self, factory, lone=0.2):
        if self.chance(lone):
            return factory()
        invalid_elements = [None, 3, "end", [factory()], {}]
        elements = [
            self.value(factory(), bad=invalid_elements)
            for _ in range(self.pick([0, 1, 1, 2, 2, 3]))
        ]
        return self.value(elements, bad=["n/a", json.dumps(elements)])

    def fund_id(self):
        return self.value(self.pick([str, int])(self.random.randrange(40)), bad=TEXTS)

    def fee(self):
        edge_case_fields = {
            "Rate": "capital",
            "swing.factor": "dotted",
            "it's\"`${x}\\": "quoted",
        }
        return self.node(
            feeType=self.value(self.pick(["A", "A-B"])),
            **({"basis": self.value("B")} if self.chance(0.5) else {}),
            rate=self.number(),
            Tiers=self.nodes(
                lambda: self.node(tierNo=1, upTo=self.number(), rate=self.number())
            ),
            **edge_case_fields,
        )

    def share_class(self):
        return self.node(
            classId=self.name("C", 25),
            className=self.name("N", 25),
            currency=self.name("X", 3),
            isHedged=self.value(self.pick(FLAGS)),
            minInvestment=self.number(),
            inceptionDate=self.time(),
            Dealing=self.nodes(
                lambda: self.node(frequency=self.name("D", 3)), lone=0.7
            ),
            Fees=self.nodes(self.fee),
        )

    def fund(self):
        return self.node(
            uBERFundId=self.fund_id(),
            fundName=self.value(self.name("Fund ", 99), TEXTS),
            baseCurrency=self.name("X", 3),
            managerId=self.name("P", 12),
            isOpen=self.value(self.pick(FLAGS)),
            totalAssets=self.number(),
            objective=self.value("long " * self.pick([1, 1, 30_000]), TEXTS),
            riskBand=self.number(),
            tags=self.nodes(lambda: self.pick(TEXTS)),
            Domicile=self.nodes(
                lambda: self.node(
                    countryCode=self.name("Q", 3), registeredOn=self.time()
                ),
                lone=0.7,
            ),
            Ratings=self.nodes(
                lambda: {"agency": self.pick(EMPTY + TEXTS), "note": "unread"}
            ),
            ShareClasses=self.nodes(self.share_class),
        )

    def price(self):
        return self.node(
            classId=self.name("C", 5),
            className=self.name("N", 25),
            nav=self.number(),
            isFinal=self.value(self.pick(FLAGS)),
            valuedAt=self.time(),
        )

    def prices(self):
        prices = self.nodes(self.price)
        return self.node(uBERFundId=self.fund_id(), valuedAt=self.time(), Prices=prices)

    def holding(self):
        def make_account():
            return self.node(
                partyId=self.name("P", 90), accountNo=self.value("A1", TEXTS)
            )

        def make_position():
            return self.node(
                securityId="S1", quantity=self.number(), marketValue=self.number()
            )

        def make_portfolio():
            return self.node(
                portfolioCode=self.name("K", 2), Positions=self.nodes(make_position)
            )

        return self.node(
            uBERFundId=self.fund_id(),
            asOfDate=self.time(),
            Custody=self.nodes(lambda: self.node(Accounts=self.nodes(make_account))),
            Portfolios=self.nodes(make_portfolio),
        )

    def party(self):
        return self.node(
            partyId=self.name("P", 30),
            legalName=self.value("Ltd", TEXTS),
            parentPartyId=self.name("P", 20),
            Owned=self.nodes(lambda: self.node(partyId=self.name("P", 30))),
        )

    def message_value(self, received_at):
        factories = [
            ("Fund", self.fund),
            ("price", self.prices),
            ("HOLDING", self.holding),
        ]
        domain, make_payload = self.pick(
            [*factories, factories[0], ("Party", self.party)]
        )
        delay = timedelta(minutes=self.pick([0, 1, 60, 61, 5000, -5]))
        epoch_ms = (received_at - delay - START) // timedelta(
            milliseconds=1
        ) + 1710034200000
        event = {
            "eventId": self.value(
                self.pick([str, int])(self.random.randrange(900)), bad=TEXTS
            ),
            "domainName": self.value(domain, bad=["Ledger", "Fund ", "straße"]),
            "eventType": self.value(
                self.pick(["FUND_ADD", "UPDATE", "UPDATE", "fund_add", "off"])
            ),
            "eventClass": self.value("Business"),
            "eventTimestamp": self.value(epoch_ms, EPOCHS, BAD_EPOCHS),
            "businessDate": self.time(),
            "schemaVersion": self.number(),
            "eventID": "not the id",
            "eventHeader": self.value(
                self.node(sourceEventId=7, publisherId=self.name("pub", 3))
            ),
            "trace": {"payload": "kept", "hops": [1, None, 2.5]},
            "payload": self.nodes(make_payload, lone=0.9),
        }
        body = json.dumps(
            {key: value for key, value in event.items() if not self.chance(0.01)}
        )
        duplicate_key_body = (
            '{"eventId": "first", "trace": {"a": 1, "a": 2},' + body[1:]
        )
        parseable = [f" \n{body}\t", body.replace("\\n", "\n"), duplicate_key_body]
        parseable.append(body.replace('"Fund"', r'"\u0046und"'))
        malformed = [
            body[:-1],
            f"[{body}]",
            *(body + suffix for suffix in (body, ",{}", "]", "é")),
        ]
        return self.value(body, parseable, malformed + INVALID_MESSAGES)

    def messages(self, count):
        received_at = START - timedelta(days=1)
        for offset in range(count):
            received_at += timedelta(
                minutes=self.pick([0, 0, 1, 30]), microseconds=self.pick([0, 0, 700])
            )
            yield {
                "msg_offset": offset * 3 % 1000 + offset // 1000 * 1000,
                "msg_partition": self.random.randrange(4),
                "topic_nm": "events",
                "msg_key": self.pick([None, "", "hot", f"K{offset}"]),
                "received_at": received_at,
                "msg_value": self.message_value(received_at),
            }

    def feed(self, key_column, keys):
        for key in keys:
            loaded_at = START + timedelta(hours=6 * self.random.randrange(-5, 16))
            yield {
                key_column: key,
                "bn_event_id": self.event_id(),
                "ld_dt_tm": loaded_at,
            }

    def event_id(self):
        return self.pick(
            [None, "-99", "", *(str(self.random.randrange(120)) for _ in range(20))]
        )

    def audit(self, count):
        end_statuses = [
            "Process Finished",
            "Process Rejected",
            "Process Rejected",
            "Finished Abnormally",
        ]
        results = [
            *RESULT_TEXTS.values(),
            *[RESULT_TEXTS["KAFKA_ERR"]] * 6,
            "odd\nresult",
        ]
        for _ in range(count):
            offset = self.random.randrange(300)
            offsets = [offset] * 9 + [
                f"00{offset}",
                offset << 14,
                None,
                "-1",
                "7\n",
                "9" * 19,
            ]
            common_fields = {
                "event_id": self.event_id(),
                "position": (
                    self.pick([0, 1, 2, "01", " 1", None]),
                    self.pick(offsets),
                ),
                "domain_nm": self.pick(["FUND", "FUND", "PARTY", "PARTY", "ALL", None]),
                "rec_pros": offset % 4,
            }
            started_at = START + timedelta(hours=self.random.randrange(-50, 3))
            start_statuses = ["Process Started"] * self.pick([0, 1, 1, 2])
            for status in start_statuses + [self.pick(end_statuses)] * self.pick(
                [0, 1, 1]
            ):
                audit_ts = started_at + timedelta(
                    microseconds=self.pick([0, 0, -5, 1500, 90_000, 10**9])
                )
                row = make_audit_row(
                    stat=status, at=audit_ts, rslt=self.pick(results), **common_fields
                )
                yield from [row] * self.pick([1, 1, 1, 2])

    def log(self, count):
        statuses = ["started", "completed", "failed"]
        caller_lines = [7, "7", 7.0, 2**31, None, True]
        for index in range(count):
            record = self.node(
                message=self.value(f"{self.pick('ab')} {self.pick(statuses)}"),
                application=self.value("FUND", ["a - b"]),
                Identity=self.name("E", 3),
                caller=self.value({"method": "run", "line": self.pick(caller_lines)}),
            )
            timestamp = (START + timedelta(milliseconds=37_001 * index)).isoformat(
                " ", "milliseconds"
            )
            line = f"{timestamp.replace('.', ',')} - log - INFO - {json.dumps(record)}"
            replacements = [("-03-", "-13-"), ("INFO", "IN FO"), ("log", "journalé")]
            edge_cases = ["", "Traceback:", line[:-2], line + " x", line[:40] + "[]"]
            edge_cases += [
                line.replace(*replacement, 1) for replacement in replacements
            ]
            row = {"log_file": self.pick("xy"), "line_no": index * 999}
            yield from [
                {**row, "log_line": self.pick([line] * 30 + edge_cases)}
            ] * self.pick([1, 1, 2])


def write_edge_case_tables(data_dir, seed=0):
    generator = _DataGenerator(seed)
    parent_ids = [None, "gone", *(f"P{index}" for index in range(4))]
    exclusions = [
        ("fund", "BUSINESS", "Off"),
        ("PRICE", "none", "OFF"),
        ("PARTY", None, "%"),
    ] * 2
    exceptions = [
        ("Fund", "DUP", "F1", "old", "Y"),
        (" FUND", "DUP ", None, " new ", "Y"),
        ("FUND", "OOFORDR", "F2", None, "Y"),
        ("FUND", "OOFORDR", "F3", "off", "y"),
        ("price", "dup", "P1", "é", "Y"),
        (None, "DUP", "N1", "nowhere", "Y"),
        ("HOLDING", " ", "H1", "untyped", "Y"),
    ]
    exception_columns = (
        "entry_no domain_name exception_type exception_code exception_msg is_active"
    )
    outage_columns = "outage_no output_name down_from down_until over_bytes".split()
    write_tables(
        data_dir,
        event_messages=generator.messages(900),
        suspense_messages=generator.messages(200),
        event_map=generator.random.sample(MAPPING, len(MAPPING)),
        event_exclusion=[
            dict(zip(("domain_name", "event_class", "event_type"), row))
            for row in exclusions
        ],
        event_exception=[
            dict(zip(exception_columns.split(), (index, *row)))
            for index, row in enumerate(exceptions)
        ],
        audit_history=generator.audit(500),
        consumer_log=generator.log(300),
        fund_master=[
            {
                "ub_fd_id": str(n),
                "mgr_party_id": generator.pick(parent_ids),
                "bn_event_id": generator.event_id(),
            }
            for n in range(10)
        ],
        share_class=[
            {
                "class_id": f"C{n}",
                "ub_fd_id": str(n * 2),
                "class_nm": generator.pick(["N1", "N2", None]),
                "min_invest": Decimal("0.1"),
                "bn_event_id": generator.event_id(),
            }
            for n in range(8)
        ],
        party_master=[
            {
                "party_id": f"P{n}",
                "parent_party_id": generator.pick(parent_ids),
                "bn_event_id": generator.event_id(),
            }
            for n in range(5)
        ],
        currency_codes=[{"ccy_cd": "X1"}],
        event_map_next=NEXT_MAPPING,
        outages=[
            dict(zip(outage_columns, (index, *row)))
            for index, row in enumerate(OUTAGES)
        ],
        fund_feed=generator.feed("ub_fd_id", [str(n) for n in range(5, 40, 2)]),
        party_feed=generator.feed("party_id", [f"P{n}" for n in range(3, 30, 2)]),
    )
