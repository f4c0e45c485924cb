"""The command line: list the jobs, run one, run a step of the study, or import CSV files."""

from __future__ import annotations

import argparse
import ast
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlift.catalogue import discover_jobs
from gridlift.plans.ingestion import import_csv_table
from gridlift.plans.study import STEPS, run_step
from gridlift.session import build_session
from gridlift.sources.schemas import TABLE_SCHEMAS
from gridlift.sources.stages import Workspace


def _parse_pair(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _run_job_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = discover_jobs()[options.job]
    workspace = Workspace(spark, options.out)
    output_kwargs = (
        {"out_dir": workspace.folder}
        if "out_dir" in inspect.signature(job).parameters
        else {}
    )
    job_kwargs = {name: ast.literal_eval(value) for name, value in options.set}
    result = workspace.write(
        "result", job(spark, options.data, **output_kwargs, **job_kwargs)
    )
    if options.csv:
        json_columns = {
            name: F.to_json(name)
            for name, dtype in result.dtypes
            if dtype.startswith("array")
        }
        workspace.write_csv("result_csv", result.withColumns(json_columns))
    return result


def _run_step_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return run_step(spark, options.data, options.out, options.step)


def _run_import_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return import_csv_table(
        spark, options.files, options.data, options.table, dict(options.rename)
    )


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--data", required=True, help="folder of the input tables")
    common.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    common.add_argument(
        "--conf",
        type=_parse_pair,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="Spark setting",
    )
    common.add_argument(
        "--show",
        type=int,
        default=10,
        metavar="ROWS",
        help="rows of the result to print",
    )
    output = argparse.ArgumentParser(add_help=False, parents=[common])
    output.add_argument(
        "--out", required=True, help="folder for the result, stages and reports"
    )

    parser = argparse.ArgumentParser(prog="gridlift", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")
    run_parser = commands.add_parser(
        "run", parents=[output], help="run a job and write its result"
    )
    run_parser.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run_parser.add_argument(
        "--csv", action="store_true", help="also write the result as CSV"
    )
    run_parser.add_argument(
        "--set",
        type=_parse_pair,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="argument of the job",
    )
    run_parser.set_defaults(action=_run_job_command)
    step_parser = commands.add_parser(
        "step", parents=[output], help="run one step of the study on its stored input"
    )
    step_parser.add_argument("step", choices=STEPS)
    step_parser.set_defaults(action=_run_step_command)
    import_parser = commands.add_parser(
        "import", parents=[common], help="store CSV files as an input table"
    )
    import_parser.add_argument(
        "table",
        choices=[table for table in TABLE_SCHEMAS if table != "model_leaves"],
        metavar="TABLE",
    )
    import_parser.add_argument(
        "files", help="a CSV file, a folder of them or a pattern"
    )
    import_parser.add_argument(
        "--rename",
        type=_parse_pair,
        action="append",
        default=[],
        metavar="HEADER=COLUMN",
    )
    import_parser.set_defaults(action=_run_import_command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        print(
            "\n".join(
                f"{name:32}{inspect.getdoc(job).splitlines()[0]}"
                for name, job in discover_jobs().items()
            )
        )
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("gridlift").setLevel(logging.INFO)
    options.action(build_session(options.master, dict(options.conf)), options).show(
        options.show
    )
