"""Command-line interface. See ``python -m quartier --help``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import os
import pkgutil
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

import quartier
from quartier import plans, streaming
from quartier.operators.demographics import AgeSexOptions
from quartier.operators.geocode import STANDARD_ROLES
from quartier.operators.layout import Layout
from quartier.plans.enrichment import (
    Enrichment,
    RunSettings,
    enrich_database,
    enrich_folder,
    publish_results,
)
from quartier.sources.database import Database
from quartier.sources.ingest import FAILED, ingest_folder
from quartier.sources.store import Store
from quartier.sources.tables import TABLE_NAMES, Tables
from quartier.toolkit.session import session_builder

_CREDENTIAL_ENV_VARS = {"user": "QUARTIER_DB_USER", "password": "QUARTIER_DB_PASSWORD"}


def available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover built-in jobs, keyed by name: public functions that take ``spark, data_dir`` and return a DataFrame."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                signature = inspect.signature(function)
                has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
                if (
                    has_job_params
                    and signature.return_annotation == "DataFrame"
                    and not name.startswith("_")
                ):
                    jobs[name] = function
    return jobs


def _get_spark_session() -> SparkSession:
    return session_builder().getOrCreate()


def _binding(choices: Collection[str], text: str) -> tuple[str, str]:
    key, _, name = text.partition("=")
    if key not in choices:
        raise argparse.ArgumentTypeError(
            f"expected one of {', '.join(choices)} before '='"
        )
    return key, name


def _build_database(url: str) -> Database:
    return Database(
        url,
        {
            key: os.environ[name]
            for key, name in _CREDENTIAL_ENV_VARS.items()
            if name in os.environ
        },
    )


def _build_run_settings(args: argparse.Namespace) -> RunSettings:
    age_sex_options = AgeSexOptions(
        declared_sex=args.declared_sex,
        declared_age=args.declared_age,
        guess_sex=not args.no_sex_guess,
        customer_key=args.customer_key,
        shrink=bool(args.shrink),
        shrink_by=args.shrink if isinstance(args.shrink, str) else None,
        current_year=args.year,
    )
    roles = replace(
        STANDARD_ROLES, **{role: column or None for role, column in args.role}
    )
    return RunSettings(age_sex_options, Layout(roles, args.full_names))


def _show_sheet_counts(df: DataFrame) -> None:
    df.groupBy("sheet").count().orderBy("sheet").show(truncate=False)


def _run(args: argparse.Namespace) -> int:
    spark = _get_spark_session()
    table_names = dict(args.table)
    lookups = (
        Tables.in_folder(spark, args.lookups, **table_names) if args.lookups else None
    )
    _show_sheet_counts(
        enrich_folder(
            spark,
            args.folder,
            args.output,
            _build_run_settings(args),
            lookups,
            **table_names,
        )
    )
    return 0


def _ingest(args: argparse.Namespace) -> int:
    database = _build_database(args.database) if args.database else None
    statuses = ingest_folder(
        args.folder, Store(_get_spark_session(), args.output), args.replace, database
    )
    for status in statuses:
        print(f"{status.file_name}: {status.error or f'{status.n_rows} rows'}")
    return int(any(status.status == FAILED for status in statuses))


def _enrich(args: argparse.Namespace) -> int:
    spark = _get_spark_session()
    table_names = dict(args.table)
    if args.source.startswith("jdbc:"):
        _show_sheet_counts(
            enrich_database(
                spark,
                _build_database(args.source),
                args.output,
                _build_run_settings(args),
                args.resume,
                **table_names,
            )
        )
    else:
        tables = Tables.in_folder(spark, args.source, **table_names)
        enrichment = Enrichment(
            tables.customers,
            tables,
            Store(spark, args.output),
            _build_run_settings(args),
        )
        enrichment.run(args.resume).show(truncate=False)
    return 0


def _publish(args: argparse.Namespace) -> int:
    publish_results(Store(_get_spark_session(), args.output), _build_database(args.url))
    return 0


def _job(args: argparse.Namespace) -> int:
    job = available_jobs()[args.name]
    if args.output and "output" not in inspect.signature(job).parameters:
        raise SystemExit(f"{args.name} keeps no store; use --save to write its result")
    result = job(
        _get_spark_session(),
        args.data_dir,
        **({"output": args.output} if args.output else {}),
    )
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()
    return 0


def _list_jobs(_args: argparse.Namespace) -> int:
    for name, job in available_jobs().items():
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
    return 0


def _add_run_options(parser: argparse.ArgumentParser) -> None:
    def add_binding_option(
        flag: str, choices: Collection[str], metavar: str, help_text: str
    ) -> None:
        parse = partial(_binding, choices)
        parser.add_argument(
            flag,
            type=parse,
            action="append",
            default=[],
            metavar=metavar,
            help=help_text,
        )

    def add_optional_column_flag(flag: str, help_text: str) -> None:
        parser.add_argument(
            flag, nargs="?", const=True, default=False, metavar="COLUMN", help=help_text
        )

    parser.add_argument(
        "--year",
        type=int,
        default=date.today().year,
        help="the year to which ages refer",
    )
    add_binding_option("--table", TABLE_NAMES, "PART=TABLE", "e.g. customers=clients")
    add_binding_option(
        "--role",
        asdict(STANDARD_ROLES),
        "ROLE=COLUMN",
        "e.g. 'cp=CP Client', or lieu_dit= if there is none",
    )
    add_optional_column_flag(
        "--full-names",
        "the role nom holds title and names: in all rows, or where COLUMN is 1",
    )
    add_optional_column_flag(
        "--shrink",
        "move each age halfway to the mean of all, or of its group by COLUMN",
    )
    parser.add_argument(
        "--declared-sex",
        metavar="COLUMN",
        help="keep the sexes that this column declares",
    )
    parser.add_argument(
        "--declared-age", metavar="COLUMN", help="take the ages from this column"
    )
    parser.add_argument(
        "--no-sex-guess", action="store_true", help="estimate nobody's sex"
    )
    parser.add_argument(
        "--customer-key",
        default="id",
        metavar="COLUMN",
        help="the column matched to id_client",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quartier", description=quartier.__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, action: Callable[[argparse.Namespace], int], help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(action=action)
        return subparser

    run = add_command(
        "run",
        _run,
        "load a folder of CSV files, enrich its customers and publish the reports",
    )
    ingest = add_command(
        "ingest", _ingest, "load a folder of CSV files into typed tables"
    )
    enrich = add_command(
        "enrich",
        _enrich,
        "enrich the customers of a data folder or database and publish the reports",
    )
    publish = add_command(
        "publish",
        _publish,
        "copy a store's three enriched tables to a relational database",
    )
    job = add_command("job", _job, "run one ready-made job on a Parquet data folder")
    add_command("jobs", _list_jobs, "list the ready-made jobs")

    job.add_argument(
        "name", choices=available_jobs(), metavar="name", help="see the command 'jobs'"
    )
    for subparser in (run, ingest):
        subparser.add_argument("folder", help="the folder of CSV files")
    enrich.add_argument(
        "source", help="the folder of Parquet tables, or the JDBC URL of a database"
    )
    job.add_argument("data_dir", help="the folder of Parquet tables")
    for subparser in (run, ingest, enrich, publish):
        subparser.add_argument("output", help="the location of the store")
    for subparser in (run, enrich):
        _add_run_options(subparser)
    run.add_argument(
        "--lookups",
        help="a folder of Parquet lookup tables, if they are not among the CSV files",
    )
    ingest.add_argument(
        "--database",
        metavar="URL",
        help="load into this database; the store keeps the manifest",
    )
    ingest.add_argument(
        "--replace",
        action="store_true",
        help="replace the tables instead of appending to them",
    )
    enrich.add_argument(
        "--resume",
        action="store_true",
        help="keep the stages that the last run finished",
    )
    publish.add_argument(
        "url",
        help=f"the JDBC URL; the login is in {' and '.join(_CREDENTIAL_ENV_VARS.values())}",
    )
    job.add_argument(
        "--output", help="the location of the store, for a job that keeps one"
    )
    job.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing its first rows",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("quartier").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    return args.action(args)
