"""The command line: list the jobs, or run one."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence

from trendlake.jobs import JOBS, JOB_GROUPS
from trendlake.session import build_session
from trendlake.sources.lake import Lake


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="trendlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show every job and what it does")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument(
        "--data", metavar="FOLDER", help="the folder of input tables"
    )
    run_parser.add_argument(
        "--lake", metavar="FOLDER", help="where tables and checkpoints are kept"
    )
    run_parser.add_argument(
        "--database", default="trendlake", help="the lake's name in the catalog"
    )
    run_parser.add_argument(
        "--set",
        dest="settings",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job; write numbers, lists and mappings as JSON",
    )
    run_parser.add_argument(
        "--attach",
        action="append",
        default=[],
        metavar="TABLE",
        help="first register a table of the lake, for a catalog that does not persist",
    )
    run_parser.add_argument(
        "--save", metavar="TABLE", help="store the result as a table of the lake"
    )
    run_parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows of the result to print"
    )
    return parser


def _list_jobs() -> None:
    for group, jobs in JOB_GROUPS.items():
        print(f"\n{group}")
        for job in jobs:
            print(f"  {job.__name__:<32}{inspect.getdoc(job).splitlines()[0]}")


def _parse_job_settings(job: Callable, settings: Sequence[str]) -> dict:
    """Parse NAME=VALUE pairs, keeping string parameters verbatim and decoding the rest as JSON."""
    parameters = inspect.signature(job).parameters
    job_kwargs = {}
    for setting in settings:
        name, _, raw_value = setting.partition("=")
        if name not in parameters or name in ("spark", "data_dir", "lake"):
            raise ValueError(f"{job.__name__} has no parameter {name!r}")
        is_string = parameters[name].annotation in (str, str | None)
        job_kwargs[name] = raw_value if is_string else json.loads(raw_value)
    return job_kwargs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI. The Spark master and catalog are configured through `spark-submit`."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _list_jobs()
        return

    job = JOBS[args.job]
    signature = inspect.signature(job)
    try:
        job_kwargs = _parse_job_settings(job, args.settings)
        if args.data:
            job_kwargs["data_dir"] = args.data
        if args.lake and "lake" in signature.parameters:
            job_kwargs["lake"] = args.lake
        signature.bind(spark=None, **job_kwargs)
        if (args.save or args.attach) and not args.lake:
            raise ValueError("--save and --attach need --lake")
    except (TypeError, ValueError) as error:
        parser.error(str(error))

    spark = build_session()
    lake = Lake(spark, args.lake, args.database) if args.lake else None
    for table_name in args.attach:
        lake.stored_table(table_name).register()
    if "lake" in job_kwargs:
        job_kwargs["lake"] = lake
    result_df = job(spark, **job_kwargs)
    if args.save:
        result_df = lake.table(args.save).write(result_df, "overwrite")
    if args.show:
        result_df.show(args.show)
