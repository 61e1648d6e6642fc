"""Command-line interface for running jobs by name and maintaining their warehouse tables."""

import inspect
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Sequence

import kerbwatch
from kerbwatch.jobs import discover_jobs
from kerbwatch.options import add_flags, build_job_kwargs
from kerbwatch.session import build_session
from kerbwatch.sources.csv_files import write_csv
from kerbwatch.store.table import Layout
from kerbwatch.store.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run one command. Spark configuration comes from ``spark-submit``."""
    parser = build_parser()
    flags = parser.parse_args(argv)
    if "job" in flags:
        try:
            flags.options = build_job_kwargs(flags, flags.job)
        except ValueError as error:
            parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(kerbwatch.__name__).setLevel(logging.INFO)
    flags.command(flags)


def build_parser() -> ArgumentParser:
    """Build the argument parser with the ``run``, ``export`` and ``obsolete`` subcommands."""
    parser = ArgumentParser(prog="kerbwatch", description=kerbwatch.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    run = subparsers.add_parser("run", help="run a job; 'run --help' lists them")
    job_subparsers = run.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        job_parser = job_subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=RawDescriptionHelpFormatter,
            allow_abbrev=False,
        )
        has_output = "output" in inspect.signature(job).parameters
        job_parser.add_argument(
            "--source", required=True, help="the folder of input tables"
        )
        job_parser.add_argument(
            "--output", required=has_output, help="the folder of kept tables"
        )
        job_parser.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
        add_flags(job_parser, job)
        job_parser.set_defaults(command=_run, job=job, writes=has_output)

    export = subparsers.add_parser("export", help="copy a kept table to plain files")
    export.add_argument("table")
    export.add_argument("--output", required=True, help="the folder of kept tables")
    export.add_argument("--to", required=True, help="a folder that does not exist yet")
    export.add_argument(
        "--format", choices=("parquet", "csv", "json"), default="parquet"
    )
    export.set_defaults(command=_export)

    obsolete = subparsers.add_parser(
        "obsolete", help="list the paths that no table uses any more"
    )
    obsolete.add_argument("--output", required=True, help="the folder of kept tables")
    obsolete.set_defaults(command=_list_obsolete)
    return parser


def _run(flags: Namespace) -> None:
    spark = build_session()
    if flags.writes:
        result_df = flags.job(spark, flags.source, flags.output, **flags.options)
    else:
        result_df = flags.job(spark, flags.source, **flags.options)
        if flags.output:
            result_df = Warehouse(spark, flags.output).publish(
                flags.job.__name__, result_df
            )
    if flags.show:
        result_df.show(flags.show, truncate=40)


def _export(flags: Namespace) -> None:
    df = Warehouse(build_session(), flags.output).read(flags.table)
    if flags.format == "csv":
        write_csv(df, flags.to)
    else:
        df.write.save(flags.to, flags.format)


def _list_obsolete(flags: Namespace) -> None:
    warehouse = Warehouse(build_session(), flags.output)
    for name in warehouse.names():
        for path in warehouse.table(Layout(name)).obsolete_paths():
            print(path)
