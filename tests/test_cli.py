"""Tests for the CLI and the consumer deployment config. All passwords are dummy values."""

import csv
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from eventloom import cli
from eventloom.deployment import Deployment, InvalidDeploymentError
from eventloom.jobs.registry import JOBS
from tests.builders import make_arrow_table, messages, write_tables
from tests.shop import MAPPING, make_order_event, make_sign_up_event

EXAMPLE_CONFIG_PATH = Path(__file__).parents[1] / "examples" / "consumer.toml"

SHOP = """
warehouse = "${SHOP}/warehouse"
folder = "${SHOP}/incoming"
unique_keys.customer = "id"

[settings]
creation_rule = { event_type = "SIGN_UP", member = "id", table = "customer", column = "id" }

[tables]
event_map = { format = "csv", path = "${SHOP}/mapping.csv", header = true }
event_exclusion = { format = "parquet", path = "${SHOP}/event_exclusion.parquet" }
event_exception = { format = "parquet", path = "${SHOP}/event_exception.parquet" }
audit_history = { format = "parquet", path = "${SHOP}/audit_history.parquet" }
customer = { table = "stored_customers" }
"""


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def write_upper_case_mapping(path):
    """Write the shop mapping as CSV with uppercase identifiers, mimicking a database export."""
    rows = make_arrow_table("event_map", MAPPING).to_pylist()
    identifier_columns = ("table_name", "column_name", "key_moveup_feilds")
    with path.open("w") as file:
        writer = csv.writer(file)
        writer.writerow(map(str.upper, rows[0]))
        for row in rows:
            writer.writerow(
                (
                    row
                    | {name: (row[name] or "").upper() for name in identifier_columns}
                ).values()
            )


def test_runs_consumer_from_config_and_exports_tables(spark, tmp_path, monkeypatch):
    monkeypatch.setenv("SHOP", str(tmp_path))
    config_path = tmp_path / "shop.toml"
    export_dir = tmp_path / "exported"
    config_path.write_text(SHOP)
    write_tables(tmp_path)
    write_upper_case_mapping(tmp_path / "mapping.csv")
    spark.sql("SELECT 'zoe' AS ID").createOrReplaceTempView("stored_customers")
    (tmp_path / "incoming").mkdir()
    message_rows = messages(
        [
            make_sign_up_event("c1", "ann"),
            make_sign_up_event("c2", "zoe"),
            make_order_event("o1", "ann", 2),
        ]
    )
    pq.write_table(
        make_arrow_table("event_messages", message_rows),
        tmp_path / "incoming" / "1.parquet",
    )

    with pytest.raises(SystemExit):
        cli.main(["replay", str(config_path)])
    cli.main(["consume", str(config_path), "--until-caught-up"])
    cli.main(["replay", str(config_path)])
    cli.main(["compact", str(config_path), "customer"])
    export_args = ["--format", "json", "--option", "path", str(export_dir)]
    cli.main(["export", str(config_path), "customer", *export_args])
    cli.main(["export", str(config_path), "customer", *export_args])

    _, latest_export = sorted(export_dir.iterdir())
    lines = [
        line
        for file in latest_export.glob("*.json")
        for line in file.read_text().splitlines()
    ]
    has_address = {row["id"]: "address_key" in row for row in map(json.loads, lines)}
    assert has_address == {"ann": True, "zoe": False}
    assert not (tmp_path / "warehouse" / "dummy").exists()


def test_run_command_writes_job_result(sample, tmp_path):
    cli.main(
        [
            "run",
            "exception_catalog",
            sample.folder,
            "--result",
            str(tmp_path / "result"),
        ]
    )
    assert pq.read_table(tmp_path / "result").num_rows == len(sample.catalog)


def test_jobs_command_lists_all_jobs(capsys):
    cli.main(["jobs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


def test_example_config_is_valid_and_repr_hides_password(monkeypatch):
    monkeypatch.setenv("DB_PASSWORD", "made-up")
    deployment = Deployment.from_file(str(EXAMPLE_CONFIG_PATH))
    assert deployment.tables["event_map"]["password"] == "made-up"
    assert "made-up" not in repr(deployment)


@pytest.mark.parametrize(
    ("old", "new", "complaint"),
    [
        ("folder =", "fodler =", "fodler"),
        ("folder =", 'topic = "t"\nfolder =', "either a topic or a folder"),
        ("event_map =", "mapping =", "event_map"),
        ("unique_keys.", "output_topics.", "no output called customer"),
        ("${SHOP}", "${NO_SUCH_SHOP}", "NO_SUCH_SHOP"),
    ],
)
def test_invalid_config_raises_descriptive_error(
    tmp_path, monkeypatch, old, new, complaint
):
    monkeypatch.setenv("SHOP", str(tmp_path))
    (tmp_path / "shop.toml").write_text(SHOP.replace(old, new))
    with pytest.raises(InvalidDeploymentError, match=complaint):
        Deployment.from_file(str(tmp_path / "shop.toml"))
