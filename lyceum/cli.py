"""The command line: run a job, compute a query, read or compact a table, or relay an output to Kafka or a database."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import os
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lyceum.plans import relay
from lyceum.plans.changelog.rulebook import Route
from lyceum.plans.compaction import ROWS_PER_FILE, compact_feed
from lyceum.plans.registry import BATCH_JOBS, QUERIES, STREAMING_JOBS
from lyceum.session import build_session, get_checkpoint_dir
from lyceum.sources.connectors import JdbcSource, KafkaSource, Sink
from lyceum.sources.folders import Folder
from lyceum.sources.inputs import ParquetSource, Source, SplitSource
from lyceum.sources.schemas import DIMENSIONS
from lyceum.sources.tables import open_table
from lyceum.sources.warehouse import Warehouse
from lyceum.streaming.job import Job

JOBS = {**STREAMING_JOBS, **BATCH_JOBS}


def rule(text: str) -> Route:
    """Parse a JSON routing rule with ``source_table``, ``sink_table``, ``sink_columns`` and ``sink_pk``."""
    return Route(**json.loads(text))


def setting(text: str) -> tuple[str, str]:
    """Parse ``KEY=VALUE``. ``env:NAME`` values are read from the environment to keep secrets out of process lists."""
    key, value = text.split("=", 1)
    if (
        value.startswith("env:")
        and (value := os.environ.get(value.removeprefix("env:"))) is None
    ):
        raise argparse.ArgumentTypeError(
            f"{text} names an environment variable that is not set"
        )
    return key, value


# Job- and query-specific options, keyed by the name of the function parameter they set.
JOB_OPTIONS = {
    "seed": {
        "nargs": "*",
        "choices": DIMENSIONS,
        "metavar": "DIMENSION",
        "help": "stored dimensions to start from",
    },
    "recreate_on_update": {
        "action": argparse.BooleanOptionalAction,
        "help": "empty a table when its rule is updated",
    },
    "correct_flags": {
        "action": argparse.BooleanOptionalAction,
        "help": "apply the legacy new-visitor rules",
    },
    "missing": {
        "choices": ("keep", "drop", "fail"),
        "help": "what to do with an exam that lacks a dimension row",
    },
    "utc_offset": {
        "type": int,
        "metavar": "SECONDS",
        "help": "how far the local calendar is ahead of UTC",
    },
    "rule": {
        "type": rule,
        "metavar": "JSON",
        "help": "source_table, sink_table, sink_columns and sink_pk to backfill",
    },
}
QUERY_OPTIONS = {
    "cutoff": {
        "type": date.fromisoformat,
        "metavar": "DATE",
        "help": "only earlier days are learned or compacted",
    },
}


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run a CLI command, creating a Spark session if none is provided."""
    parser = _build_parser()
    args = parser.parse_args(arguments)
    for name in _get_options(args):
        if (
            name
            not in inspect.signature(
                (JOBS if args.command == "run" else QUERIES)[args.what]
            ).parameters
        ):
            parser.error(f"{args.what} takes no {_to_cli_flag(name)}")
    if args.command == "list":
        _list()
        return
    spark = spark or _start_session(args)
    spark.streams.resetTerminated()
    {
        "run": _run_job,
        "query": _run_query,
        "read": _read_table,
        "compact": _compact,
        "relay": _relay,
    }[args.command](spark, args)
    while getattr(args, "every", None) and spark.streams.active:
        # Raises if a query has failed, but also returns immediately for queries that finished after catching up.
        spark.streams.awaitAnyTermination()
        spark.streams.resetTerminated()


def _start_session(args: argparse.Namespace) -> SparkSession:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lyceum").setLevel(logging.INFO)
    return build_session(f"lyceum {args.what}", args.master, dict(args.conf))


def _list() -> None:
    for title, registry in {
        "Streaming jobs": STREAMING_JOBS,
        "Batch jobs": BATCH_JOBS,
        "Queries": QUERIES,
    }.items():
        print(f"\n{title}")
        for name, function in registry.items():
            print(f"  {name:28}{inspect.getdoc(function).splitlines()[0]}")


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    JOBS[args.what](
        _job(spark, args, args.what, _build_source(spark, args)), **_get_options(args)
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    _write_or_show(
        QUERIES[args.what](spark, args.source, **_get_options(args)), args.output
    )


def _read_table(spark: SparkSession, args: argparse.Namespace) -> None:
    table = open_table(spark, args.what)
    if args.superseded:
        for folder in table.superseded():
            print(folder.path)
    else:
        _write_or_show(table.read(), args.output)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    compact_feed(open_table(spark, args.what), args.cutoff, args.rows_per_file)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=40)


def _relay(spark: SparkSession, args: argparse.Namespace) -> None:
    job = _job(spark, args, f"relay_{args.what}", Warehouse(Folder(spark, args.target)))
    sink = (
        Sink.kafka(args.kafka) if args.kafka else Sink.jdbc(args.jdbc, args.what)
    ).with_options(dict(args.option))
    if args.kafka or args.what in relay.FEEDS:
        relay.relay_feed(job, args.what, sink, args.topic_prefix)
    else:
        relay.relay_summary(job, args.what, sink)


def _job(
    spark: SparkSession, args: argparse.Namespace, default_name: str, source: Source
) -> Job:
    checkpoint_dir = args.checkpoint or f"{get_checkpoint_dir(spark)}/lyceum-progress"
    timing_options = {
        name: getattr(args, name) for name in ("live", "lateness", "every", "max_ahead")
    }
    return Job(
        spark,
        args.name or default_name,
        source,
        args.target,
        checkpoint_dir,
        **timing_options,
    )


def _build_source(spark: SparkSession, args: argparse.Namespace) -> Source:
    def resolve_source(location: str, options: Sequence[tuple[str, str]]) -> Source:
        if location == "warehouse":
            return Warehouse(Folder(spark, args.target))
        if location.startswith("kafka://"):
            return KafkaSource(spark, location.removeprefix("kafka://"), dict(options))
        if location.startswith("jdbc:"):
            return JdbcSource(spark, location, dict(options))
        return ParquetSource(
            spark, location, args.files_per_batch, args.bytes_per_batch
        )

    topic_source = resolve_source(args.source, args.source_option)
    return SplitSource(
        topic_source,
        (
            resolve_source(args.dimensions, args.dimension_option)
            if args.dimensions
            else topic_source
        ),
    )


def _get_options(args: argparse.Namespace) -> dict[str, object]:
    option_specs = {"run": JOB_OPTIONS, "query": QUERY_OPTIONS}.get(args.command, {})
    return {
        name: value
        for name in option_specs
        if (value := getattr(args, name)) is not None
    }


def _to_cli_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _build_parser() -> argparse.ArgumentParser:
    key_value_spec = {
        "action": "append",
        "type": setting,
        "default": [],
        "metavar": "KEY=VALUE",
    }
    session_parser = argparse.ArgumentParser(add_help=False)
    session_parser.add_argument(
        "--master", help="Spark master, if not set by spark-submit"
    )
    session_parser.add_argument("--conf", **key_value_spec, help="a Spark setting")

    job_parser = argparse.ArgumentParser(add_help=False, parents=[session_parser])
    job_parser.add_argument("--target", required=True, help="the warehouse folder")
    job_parser.add_argument(
        "--checkpoint",
        help="folder for progress records (default: inside spark.checkpoint.dir)",
    )
    job_parser.add_argument(
        "--name", help="name of the progress record (default: that of the job)"
    )
    job_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running with a batch this often, such as '3 seconds'",
    )
    job_parser.set_defaults(live=False, lateness=Job.lateness, max_ahead=None)

    parser = argparse.ArgumentParser(prog="lyceum", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every job and query")

    run_parser = subparsers.add_parser(
        "run",
        parents=[job_parser],
        help="run one job, or 'all' for the eight core jobs in order",
    )
    run_parser.add_argument("what", choices=JOBS, metavar="JOB")
    run_parser.add_argument(
        "--source",
        required=True,
        help="a folder of Parquet inputs, kafka://SERVERS, or 'warehouse'",
    )
    run_parser.add_argument(
        "--dimensions",
        help="a folder, a jdbc: URL, or 'warehouse' (default: as --source)",
    )
    run_parser.add_argument(
        "--source-option",
        **key_value_spec,
        help="a connector option, such as startingOffsets=earliest",
    )
    run_parser.add_argument(
        "--dimension-option",
        **key_value_spec,
        help="the same for --dimensions, such as password=env:DB_PASSWORD",
    )
    limit_group = run_parser.add_mutually_exclusive_group()
    limit_group.add_argument(
        "--files-per-batch",
        type=int,
        help="work off a backlog of files in batches of this many",
    )
    limit_group.add_argument(
        "--bytes-per-batch", type=int, help="or in batches of about this size"
    )
    run_parser.add_argument(
        "--live",
        action="store_true",
        help="publish each window once it has closed and drop late rows",
    )
    run_parser.add_argument(
        "--lateness",
        default=Job.lateness,
        help="how long a live run waits for late rows",
    )
    run_parser.add_argument(
        "--max-ahead",
        type=int,
        metavar="SECONDS",
        help="quarantine rows further ahead of the clock",
    )
    for name, spec in JOB_OPTIONS.items():
        run_parser.add_argument(_to_cli_flag(name), **spec)

    output_parser = argparse.ArgumentParser(add_help=False, parents=[session_parser])
    output_parser.add_argument(
        "--output",
        help="new folder for the whole result (default: print the first rows)",
    )

    query_parser = subparsers.add_parser(
        "query",
        parents=[output_parser],
        help="compute one query over a folder of Parquet inputs",
    )
    query_parser.add_argument("what", choices=QUERIES, metavar="QUERY")
    query_parser.add_argument(
        "--source", required=True, help="the folder of Parquet inputs"
    )
    for name, spec in QUERY_OPTIONS.items():
        query_parser.add_argument(_to_cli_flag(name), **spec)

    read_parser = subparsers.add_parser(
        "read",
        parents=[output_parser],
        help="read the current rows of a table that a job wrote",
    )
    read_parser.add_argument("what", metavar="FOLDER")
    read_parser.add_argument(
        "--superseded",
        action="store_true",
        help="instead, list its folders that may be expired",
    )

    compact_parser = subparsers.add_parser(
        "compact",
        parents=[session_parser],
        help="merge the small files of a feed's closed days",
    )
    compact_parser.add_argument("what", metavar="FOLDER")
    compact_parser.add_argument(
        "--cutoff",
        required=True,
        type=date.fromisoformat,
        metavar="DATE",
        help="the first open day",
    )
    compact_parser.add_argument(
        "--rows-per-file",
        type=int,
        default=ROWS_PER_FILE,
        help="how many rows a file should hold",
    )

    relay_parser = subparsers.add_parser(
        "relay", parents=[job_parser], help="pass an output on to Kafka or a database"
    )
    relay_parser.add_argument(
        "what",
        metavar="OUTPUT",
        help=f"a daily summary table, or a feed: {', '.join(relay.FEEDS)}",
    )
    sink_group = relay_parser.add_mutually_exclusive_group(required=True)
    sink_group.add_argument("--kafka", metavar="SERVERS", help="where to send a feed")
    sink_group.add_argument(
        "--jdbc", metavar="URL", help="where to append a summary table or a feed"
    )
    relay_parser.add_argument(
        "--option",
        **key_value_spec,
        help="a connector option, such as user, password, driver or batchsize",
    )
    relay_parser.add_argument(
        "--topic-prefix", default="", help="put before every topic's name"
    )
    return parser
