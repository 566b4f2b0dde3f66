"""Test that each relational job's output matches its SQL statement run in DuckDB."""

import duckdb
import pytest

from eventloom.jobs.sql import get_sql_statements
from eventloom.sources.tables import SCHEMAS
from tests.comparing import assert_same_rows


@pytest.mark.parametrize("job", sorted(get_sql_statements()))
@pytest.mark.parametrize("tables", ["awkward", "sample"])
def test_job_output_matches_duckdb(runs, tables, job):
    run = runs[tables]
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(f"{run.world.folder}/{table}.parquet").create_view(table)
        expected = conn.sql(get_sql_statements()[job])
        assert expected.columns == [column for column, _ in run.types(job)]
        assert_same_rows(run.rows(job), expected.fetchall())
