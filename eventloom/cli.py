"""Command-line interface for running jobs on a directory of tables and operating live consumers."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from eventloom.consumer import EmptyMappingError, SuspenseTableNotFoundError
from eventloom.deployment import Deployment, InvalidDeploymentError
from eventloom.jobs.registry import JOBS, writes_tables
from eventloom.session import build_session


class UsageError(Exception):
    """Raised when arguments are incompatible or refer to something that doesn't exist."""


def list_jobs(arguments: argparse.Namespace) -> None:
    """List the jobs and what each does."""
    width = max(map(len, JOBS))
    for name, job in JOBS.items():
        print(f"{name:{width}}  {inspect.getdoc(job).splitlines()[0]}")


def run_job(arguments: argparse.Namespace) -> None:
    """Run one job on a directory of Parquet tables."""
    job = JOBS[arguments.job]
    if arguments.output_dir and not writes_tables(job):
        raise UsageError(
            f"{arguments.job} writes no tables; use --result to keep its result."
        )
    if writes_tables(job) and not arguments.output_dir:
        raise UsageError(f"{arguments.job} writes tables; say where with --output-dir.")
    options = {"output_dir": arguments.output_dir} if writes_tables(job) else {}
    result_df = job(build_session(), arguments.data_dir, **options)
    if arguments.result:
        result_df.write.parquet(arguments.result)
    else:
        result_df.show()


def consume(arguments: argparse.Namespace) -> None:
    """Consume a topic or directory, resuming from its checkpoint."""
    writer = Deployment.from_file(arguments.deployment).open_stream(build_session())
    if arguments.until_caught_up:
        writer = writer.trigger(availableNow=True)
    writer.start().awaitTermination()


def replay(arguments: argparse.Namespace) -> None:
    """Reprocess the suspended events stored in the warehouse."""
    consumer = Deployment.from_file(arguments.deployment).open_consumer(build_session())
    consumer.replay_parked().groupBy("outcome").count().show()


def export(arguments: argparse.Namespace) -> None:
    """Export a warehouse table, as of the last committed batch, in any Spark output format."""
    warehouse = Deployment.from_file(arguments.deployment).open_warehouse(
        build_session()
    )
    df = warehouse.read(arguments.table)
    if df is None:
        raise UsageError(f"The warehouse has no table {arguments.table}.")
    options = {
        "path" if key.lower() == "path" else key: value
        for key, value in arguments.option
    }
    if "path" in options:
        # Write each export to a timestamped directory so files are never overwritten.
        options["path"] += f"/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
        print(options["path"])
    df.write.format(arguments.format).mode(arguments.mode).options(**options).save()


def compact(arguments: argparse.Namespace) -> None:
    """Compact warehouse tables fragmented by many small batches."""
    warehouse = Deployment.from_file(arguments.deployment).open_warehouse(
        build_session()
    )
    for table in arguments.tables:
        warehouse.compact(table)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("eventloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, needs_deployment: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        if needs_deployment:
            subparser.add_argument(
                "deployment", help="the TOML file that describes the consumer"
            )
        return subparser

    add_command("jobs", list_jobs)

    run_parser = add_command("run", run_job)
    run_parser.add_argument(
        "job", choices=JOBS, metavar="job", help="a name that `jobs` lists"
    )
    run_parser.add_argument("data_dir", help="the folder of input tables")
    run_parser.add_argument(
        "--output-dir", help="where the job writes its tables, if it does"
    )
    run_parser.add_argument(
        "--result", help="a new folder for the result; else its start is shown"
    )

    consume_parser = add_command("consume", consume, needs_deployment=True)
    consume_parser.add_argument(
        "--until-caught-up", action="store_true", help="don't wait for more"
    )

    add_command("replay", replay, needs_deployment=True)

    export_parser = add_command("export", export, needs_deployment=True)
    export_parser.add_argument("table")
    export_parser.add_argument(
        "--format", default="parquet", help="for example jdbc, csv or orc"
    )
    export_parser.add_argument(
        "--mode", default="error", help="for a database: append or overwrite"
    )
    export_parser.add_argument(
        "--option", nargs=2, action="append", required=True, metavar=("KEY", "VALUE")
    )

    add_command("compact", compact, needs_deployment=True).add_argument(
        "tables", nargs="+"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s - %(name)s - %(levelname)s - %(message)s")
    logging.getLogger("eventloom").setLevel(logging.INFO)
    try:
        arguments.action(arguments)
    except (
        UsageError,
        InvalidDeploymentError,
        EmptyMappingError,
        SuspenseTableNotFoundError,
    ) as error:
        parser.error(str(error))
