"""Run a corpus job from the command line: ``python -m gridlift.llm JOB --data TABLES --out FOLDER``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from gridlift.llm import jobs
from gridlift.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its result as Parquet."""
    functions = inspect.getmembers(
        jobs, lambda member: inspect.getmodule(member) is jobs
    )
    registry = {
        name: job
        for name, job in functions
        if name[0] != "_" and "data_dir" in inspect.signature(job).parameters
    }
    epilog = "\n".join(
        f"  {name}: {inspect.getdoc(job).splitlines()[0]}"
        for name, job in registry.items()
    )
    parser = argparse.ArgumentParser(
        "gridlift.llm", epilog=epilog, formatter_class=argparse.RawTextHelpFormatter
    )
    parser.add_argument("job", choices=registry, metavar="job")
    parser.add_argument("--data", required=True, help="the folder of the tables")
    parser.add_argument(
        "--out",
        required=True,
        help="a new folder for the result, and for any shards or token files",
    )
    options = parser.parse_args(argv)
    output_kwargs = (
        {"out_dir": f"{options.out}/files"}
        if "out_dir" in inspect.signature(registry[options.job]).parameters
        else {}
    )
    registry[options.job](build_session(), options.data, **output_kwargs).write.parquet(
        f"{options.out}/result"
    )


if __name__ == "__main__":
    main()
