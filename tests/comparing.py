"""Helpers for comparing job results against the brute-force reference model."""

from collections import Counter
from concurrent.futures import wait

from pyspark import inheritable_thread_target
from pyspark.sql.types import StructType

from eventloom.jobs.inputs import open_warehouse
from eventloom.jobs.registry import JOBS, writes_tables
from eventloom.sources.warehouse import Warehouse
from tests.model import consumer_jobs, event_jobs, table_jobs

EXPECTED = {
    name: function
    for module in (consumer_jobs, event_jobs, table_jobs)
    for name, function in vars(module).items()
    if hasattr(function, "columns")
}


# These jobs return other outputs of the `consume_events` pipeline, so they can share its directory.
CONSUMER_OUTPUTS = """
    loaded_fund_master published_events suspense_events error_documents latest_error_per_domain
    audit_trail consumer_stage_log
""".split()


class JobResultCache:
    """Run each job once on a test dataset and cache the result for reuse across tests."""

    def __init__(self, spark, world, output_root, pool):
        self.world = world
        self._spark = spark
        self._output_root = output_root
        self._pool = pool
        self._started = {}

    def start(self, job_name):
        if job_name in CONSUMER_OUTPUTS:
            self.start("consume_events")
        if job_name not in self._started:
            run = inheritable_thread_target(self._spark)(self.run)
            self._started[job_name] = self._pool.submit(run, job_name)
        return self._started[job_name]

    def run(self, job_name):
        """Run a job synchronously and return its column types and rows."""
        options = (
            {"output_dir": self._folder(job_name)}
            if writes_tables(JOBS[job_name])
            else {}
        )
        result_df = JOBS[job_name](self._spark, self.world.folder, **options)
        return result_df.dtypes, result_df.collect()

    def finish(self):
        wait(self._started.values())

    def types(self, job_name):
        return self.start(job_name).result()[0]

    def rows(self, job_name):
        return self.start(job_name).result()[1]

    def written(self, job_name):
        """Return a warehouse of the tables written by a job."""
        self.start(job_name).result()
        return Warehouse(self._spark, self._folder(job_name))

    def loaded(self, job_name):
        """Return a warehouse combining the existing tables with the rows added by a job."""
        return open_warehouse(
            self._spark, self.world.folder, self.written(job_name).root
        )

    def _folder(self, job_name):
        if job_name in CONSUMER_OUTPUTS:
            return self.written("consume_events").root
        return f"{self._output_root}/{job_name}"


def _to_comparable(value):
    if isinstance(value, float):
        return round(value, 5)
    return tuple(value) if isinstance(value, list) else value


def assert_same_rows(actual, expected):
    actual, expected = (
        Counter(tuple(map(_to_comparable, row)) for row in rows)
        for rows in (actual, expected)
    )
    extra, missing = (
        sorted(rows, key=repr) for rows in (actual - expected, expected - actual)
    )
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:3]}\n{len(missing)} lacking: {missing[:3]}"


def assert_matches_model(world, job_name, dtypes, rows):
    model = EXPECTED[job_name]
    schema = StructType.fromDDL(
        ", ".join(filter(None, [model.columns, model.unchecked]))
    )
    assert sorted(dtypes) == sorted(
        (field.name, field.dataType.simpleString()) for field in schema
    )
    columns = StructType.fromDDL(model.columns).names
    assert_same_rows(
        ([row[column] for column in columns] for row in rows), model(world)
    )
