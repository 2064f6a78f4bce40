"""Run any job from the command line, directly or through ``spark-submit``.

    python -m chalkline ingest_plays --warehouse /lake --delivery /landing/pbp_2024.parquet --season 2024
    python -m chalkline team_page --warehouse /lake --team bxr27
    python -m chalkline warehouse_sql --warehouse /lake --query "SELECT season, count(*) FROM core.pbp GROUP BY 1"
    python -m chalkline drive_summary --data-dir /tables --output /reports/drives

A job's options are generated from its function signature. The result is printed, or written to ``--output``.
"""

import argparse
import inspect
import json
from collections.abc import Mapping, Sequence
from types import ModuleType, NoneType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chalkline.operators import changes
from chalkline.plans import (
    audit,
    backfill,
    ingest,
    injuries,
    integrity,
    maintenance,
    quality,
    rebuild,
    second_sources,
)
from chalkline.reports import (
    catalog,
    documents,
    games,
    models,
    operations,
    pages,
    players,
    plays,
    teams,
)
from chalkline.sources import landing, session_catalog
from chalkline.streaming import live

JOB_MODULES = (
    *(
        ingest,
        backfill,
        injuries,
        rebuild,
        integrity,
        maintenance,
        quality,
        second_sources,
        audit,
    ),
    *(changes, landing, session_catalog, live),
    *(pages, games, teams, players, plays, operations, catalog, models, documents),
)

# Maps a parameter's type annotation to the function that parses its command-line value.
OPTION_TYPES = {
    str: str,
    int: int,
    float: float,
    Mapping: json.loads,
    Mapping[str, str]: json.loads,
}

# These settings do not affect results. Resource sizing is left to spark-submit.
SESSION_SETTINGS = {
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load reuses a few hundred small plans, which exceeds the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def get_argument_kwargs(parameter: inspect.Parameter) -> dict | None:
    """Return the ``add_argument`` kwargs for a job parameter, or ``None`` if its type is unsupported."""
    param_type, kwargs = parameter.annotation, {}
    if NoneType in get_args(param_type):
        param_type = get_args(param_type)[0]
    if get_origin(param_type) is Sequence:
        param_type = get_args(param_type)[0]
        kwargs = {"nargs": "+"}
    if param_type not in OPTION_TYPES:
        return None
    if parameter.default is parameter.empty:
        return {**kwargs, "type": OPTION_TYPES[param_type], "required": True}
    return {
        **kwargs,
        "type": OPTION_TYPES[param_type],
        "default": parameter.default,
        "help": "default: %(default)s",
    }


def build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job.

    A job is a public function that takes ``spark`` first and whose other required parameters have supported types.
    """
    parser = argparse.ArgumentParser(
        "chalkline", description=__doc__, formatter_class=argparse.RawTextHelpFormatter
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for module in modules:
        for name, job in inspect.getmembers(module, inspect.isfunction):
            parameters = list(inspect.signature(job).parameters.values())
            if (
                name.startswith("_")
                or job.__module__ != module.__name__
                or not parameters
            ):
                continue
            options = {
                parameter.name: get_argument_kwargs(parameter)
                for parameter in parameters[1:]
            }
            required = [
                parameter.name
                for parameter in parameters[1:]
                if parameter.default is parameter.empty
            ]
            if parameters[0].name != "spark" or not all(
                options[option] for option in required
            ):
                continue

            summary = inspect.getdoc(job).splitlines()[0].replace("%", "%%")
            subparser = subparsers.add_parser(
                name, help=summary, description=inspect.getdoc(job)
            )
            subparser.set_defaults(job=job)
            for option, kwargs in options.items():
                if kwargs:
                    subparser.add_argument(f"--{option.replace('_', '-')}", **kwargs)
            subparser.add_argument(
                "--output",
                help="a new folder to write the result to, instead of showing it",
            )
            subparser.add_argument(
                "--format", default="parquet", choices=["parquet", "json", "csv"]
            )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    args = vars(build_parser(modules).parse_args(argv))
    job = args.pop("job")
    output_dir = args.pop("output")
    file_format = args.pop("format")
    spark = SparkSession.getActiveSession()
    if spark is None:
        spark = (
            SparkSession.builder.appName(f"chalkline {job.__name__}")
            .config(map=SESSION_SETTINGS)
            .getOrCreate()
        )

    result = job(spark, **args)

    sections = {"": result} if isinstance(result, DataFrame) else result
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(sections, dict) and any(
        isinstance(value, DataFrame) for value in sections.values()
    ):
        for name, df in sections.items():
            if output_dir:
                df.write.format(file_format).option("header", True).save(
                    f"{output_dir}/{name}"
                )
            else:
                print(name)
                df.show(50, truncate=60)
    elif result is not None:
        print(json.dumps(result, default=str))
        # Jobs that run several loads return statuses instead of raising. Exit non-zero so the scheduler sees failures.
        if isinstance(result, dict) and "fail" in result.values():
            raise SystemExit(1)


if __name__ == "__main__":
    main()
