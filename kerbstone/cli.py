"""Command-line interface for running a query, a single stage or the full pipeline."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from kerbstone.catalog import QUERIES
from kerbstone.functions.dates import DAY_FIRST_FORMAT
from kerbstone.operators.validation import SchemaError
from kerbstone.plans import intake, refresh, stages, years
from kerbstone.session import build_session
from kerbstone.sources.csv_lines import read_lines
from kerbstone.sources.database import open_database
from kerbstone.sources.files import parquet_writer
from kerbstone.sources.tables import ACCIDENT_ALIASES, read_features
from kerbstone.sources.versions import publish
from kerbstone.vocabulary import SEED

MAX_DISPLAY_ROWS = 50

# Optional subcommand arguments, keyed by the name of the parameter they set.
OPTIONS = {
    "output_dir": {
        "help": "where the query keeps its own tables; give the same folder again to resume"
    },
    "save": {
        "help": "write the whole result here as Parquet instead of showing its first rows"
    },
    "seed": {"type": int, "default": SEED, "help": "seed of the lighting draws"},
    "date_layout": {
        "default": DAY_FIRST_FORMAT,
        "help": "how dates are written, with yyyy, MM and dd",
    },
    "features_table": {
        "default": stages.FEATURES_TABLE,
        "help": "database table for the features",
    },
    "lookup_table": {
        "default": stages.LOOKUP_TABLE,
        "help": "database table for the lookup",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    master = options.pop("master")
    spark_conf = dict(options.pop("conf"))
    if command is None:
        for name, query in QUERIES.items():
            print(f"{name:30} {_get_doc_summary(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("kerbstone").setLevel(logging.INFO)
    try:
        command(build_session(master, spark_conf), **options)
    except (AnalysisException, FileExistsError, FileNotFoundError, SchemaError) as exc:
        raise SystemExit(f"kerbstone: {exc}") from exc


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="kerbstone", description="Prepare and analyse road-accident records."
    )
    parser.add_argument(
        "--master", help="Spark master URL, unless spark-submit supplies it"
    )
    parser.add_argument(
        "--conf",
        action="append",
        type=_parse_setting,
        default=[],
        metavar="KEY=VALUE",
        help="Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the queries.").set_defaults(command=None)

    def add_command(
        name: str, command: Callable, path_args: str, options: str = ""
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(command), description=inspect.getdoc(command)
        )
        subparser.set_defaults(command=command)
        for path_arg in path_args.split():
            subparser.add_argument(path_arg)
        for option in options.split():
            subparser.add_argument("--" + option.replace("_", "-"), **OPTIONS[option])
        return subparser

    query_parser = add_command("query", _run_query, "", "output_dir save")
    query_parser.add_argument("name", choices=QUERIES, metavar="name")
    query_parser.add_argument("data_dir")
    area_args = "england_path wales_path"
    feature_args = "features_path lookup_path"
    table_args = "features_table lookup_table"
    add_command(
        "ingest", _ingest, "files_path accepted_path quarantine_path", "date_layout"
    )
    add_command(
        "clean",
        stages.clean_and_transform,
        f"accidents_path {feature_args}",
        "seed date_layout",
    )
    add_command(
        "enrich",
        stages.enrich_with_education,
        f"{area_args} {feature_args} enriched_path enriched_lookup_path",
    )
    add_command(
        "enrich-mood",
        stages.enrich_with_mood,
        f"mood_path {feature_args} enriched_path",
    )
    add_command("load", _load, feature_args, table_args)
    add_command("reports", stages.write_reports, f"{feature_args} reports_dir")
    add_command(
        "run",
        _run_pipeline,
        f"accidents_path {area_args} output_dir",
        f"seed date_layout {table_args}",
    )
    add_command(
        "refresh",
        _refresh,
        f"accidents_path deliveries_path feed_path {area_args} output_dir",
    )
    mapping_args = "lookup_path levels_path"
    add_command(
        "encode-year",
        years.encode_with_saved_mappings,
        f"accidents_path {mapping_args} output_dir",
        "seed date_layout",
    )
    add_command("append-year", _append_year, "earlier_path features_path table_dir")
    return parser


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _get_doc_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _run_query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output_dir: str | None,
    save: str | None,
) -> None:
    """Run one query on a folder of Parquet tables."""
    query = QUERIES[name]
    if output_dir and "output_dir" not in inspect.signature(query).parameters:
        raise SystemExit(
            f"{name} keeps no tables of its own; use --save to write its result"
        )
    result = (
        query(spark, data_dir, output_dir=output_dir)
        if output_dir
        else query(spark, data_dir)
    )
    if save:
        publish(spark, {save: parquet_writer(result)})
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=False)


def _ingest(spark: SparkSession, files_path: str, **options: str) -> None:
    """Ingest CSV files into a typed table and quarantine malformed lines."""
    lines = intake.ingest_lines(
        read_lines(spark, files_path), aliases=ACCIDENT_ALIASES, **options
    )
    lines.groupBy("reject_reason").count().show()


def _load(spark: SparkSession, **options: str) -> None:
    """Stage 3: load the features and lookup tables into the database, skipping any that already exist."""
    with open_database(spark) as database:
        stages.load_tables(spark, database=database, **options)


def _run_pipeline(spark: SparkSession, **options) -> None:
    """Run all four stages, skipping those that are complete, and show the reports."""
    with open_database(spark, folder=f"{options['output_dir']}/database") as database:
        stages.run_stages(spark, database=database, **options).show(
            MAX_DISPLAY_ROWS, truncate=False
        )


def _refresh(spark: SparkSession, **options: str) -> None:
    """Ingest deliveries and late-arriving reports, rerun the stages, and show how each metric changed."""
    refresh.refresh(spark, **options).show(MAX_DISPLAY_ROWS, truncate=False)


def _append_year(
    spark: SparkSession, earlier_path: str, features_path: str, table_dir: str
) -> None:
    """Append a year's features to the multi-year table, which is initialised from the earlier features."""
    years.append_year(
        read_features(spark, earlier_path),
        read_features(spark, features_path),
        table_dir,
    )
