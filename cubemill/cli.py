"""Command-line interface. Run with ``python -m cubemill <command>`` or ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields, replace

from pyspark.sql import SparkSession

from cubemill.jobs.catalog import JOBS
from cubemill.plans.config import load_config
from cubemill.schema import BATCH_SECONDS
from cubemill.session import session_builder
from cubemill.sinks.serving import CassandraStore, ParquetStore, ServingStore
from cubemill.sources.files import CsvFolder
from cubemill.sources.messages import DEFAULT_TOPICS, KafkaTopics, MessageLog
from cubemill.streaming.deployment import Deployment, Locations
from cubemill.streaming.file_loader import FileLoader
from cubemill.streaming.gates import BadLineError
from cubemill.streaming.history import ConsoleOutput
from cubemill.streaming.keyed_trips import KeyedTrips
from cubemill.streaming.status import status


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cubemill").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except BadLineError as error:
        raise SystemExit(str(error)) from error


def _get_spark_session() -> SparkSession:
    return session_builder().getOrCreate()


def _run_stream(arguments: argparse.Namespace) -> None:
    """Archive a topic's trips and keep the cubes up to date."""
    source = _build_source(arguments)
    deployment = _build_deployment(
        arguments,
        strict=arguments.strict,
        drop_resent=arguments.drop_resent,
        keep_trips=arguments.keep_trips,
        store=_build_serving_store(arguments),
        after=[ConsoleOutput()] if arguments.preview else [],
    )
    if arguments.once:
        deployment.catch_up(source, arguments.replay)
    else:
        deployment.start(
            source, arguments.trigger_seconds, arguments.replay
        ).awaitTermination()


def _upsert_trips(arguments: argparse.Namespace) -> None:
    """Upsert a topic's full trip records into a table keyed by total amount and pickup time."""
    trips = KeyedTrips(
        _get_spark_session(), arguments.root, _build_serving_store(arguments)
    )
    trips.start(
        _build_source(arguments), _get_trigger_seconds(arguments), arguments.drop
    ).awaitTermination()


def _load_files(arguments: argparse.Namespace) -> None:
    """Load a folder of CSV exports into the archive and the cubes, processing each file once."""
    loader = FileLoader(_get_spark_session(), _resolve_locations(arguments))
    folder = CsvFolder(arguments.folder, arguments.max_per_read)
    loader.watch(folder, _get_trigger_seconds(arguments)).awaitTermination()


def _show_status(arguments: argparse.Namespace) -> None:
    """Show what a deployment has archived, rejected and saved, along with its source backlog."""
    spark = _get_spark_session()
    deployment = Deployment.existing(spark, _resolve_locations(arguments))
    metrics = status(deployment, _build_source(arguments).snapshot(spark))
    for row in metrics.orderBy("topic", "partition_no", "metric").toLocalIterator():
        prefix = "" if row.topic is None else f"{row.topic}/{row.partition_no} "
        print(f"{prefix + row.metric:40} {row.metric_value}")
    if arguments.batches:
        cells_by_batch = deployment.cell_counts.report().groupBy("batch_start")
        per_cube = cells_by_batch.pivot("cube_name", list(deployment.cubes)).sum(
            "n_cells"
        )
        batches = (
            deployment.batch_counts.report()
            .join(per_cube, "batch_start", "left")
            .fillna(0)
        )
        batches.orderBy("batch_start", ascending=False).show(arguments.batches)


def _compact(arguments: argparse.Namespace) -> None:
    """Compact a stopped deployment's cubes and list the folders no longer in use."""
    deployment = _build_deployment(arguments)
    for cube in (*deployment.cubes.values(), *deployment.extra_cubes.values()):
        cube.compact()
        for folder in cube.unused_folders():
            print(folder)


def _run_job(arguments: argparse.Namespace) -> None:
    """Run a built-in job on a data folder."""
    job = JOBS[arguments.job]
    job_kwargs = {"output_dir": arguments.root} if arguments.root else {}
    if job_kwargs and "output_dir" not in inspect.signature(job).parameters:
        raise SystemExit(f"{arguments.job} stores nothing, so it takes no --root")
    result = job(_get_spark_session(), arguments.data, **job_kwargs)
    if arguments.result:
        result.write.parquet(arguments.result)
    else:
        result.show(truncate=False)


def _list_jobs(arguments: argparse.Namespace) -> None:
    """List the built-in jobs."""
    for name, job in JOBS.items():
        print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")


def _build_source(arguments: argparse.Namespace) -> KafkaTopics | MessageLog:
    topics = arguments.topics
    limit = arguments.max_per_read
    slice_bytes = arguments.slice_mb and int(arguments.slice_mb * 2**20)
    if arguments.brokers:
        return KafkaTopics(
            arguments.brokers, topics, limit, dict(arguments.kafka), slice_bytes
        )
    return MessageLog(
        arguments.log, topics, max_files_per_read=limit, slice_bytes=slice_bytes
    )


def _build_serving_store(arguments: argparse.Namespace) -> ServingStore | None:
    options = dict(
        table_names=dict(arguments.table), labelled_measures=arguments.labelled_measures
    )
    if arguments.keyspace:
        return CassandraStore(
            _get_spark_session(),
            arguments.keyspace,
            arguments.catalog,
            arguments.replication,
            **options,
        )
    return (
        ParquetStore(_get_spark_session(), arguments.store_dir, **options)
        if arguments.store_dir
        else None
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not key or not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return key, value


def _get_trigger_seconds(arguments: argparse.Namespace) -> float | None:
    return None if arguments.once else arguments.trigger_seconds


def _build_deployment(arguments: argparse.Namespace, **options) -> Deployment:
    spark = _get_spark_session()
    config = (
        load_config(spark.read.parquet(arguments.config)) if arguments.config else None
    )
    return Deployment(
        spark,
        _resolve_locations(arguments),
        extra_cubes=config.cubes if config else (),
        accumulate=arguments.accumulate,
        **options,
    )


def _resolve_locations(arguments: argparse.Namespace) -> Locations:
    paths = {field.name: getattr(arguments, field.name) for field in fields(Locations)}
    overrides = {name: path for name, path in paths.items() if path}
    return replace(Locations.under(arguments.root), **overrides)


def _build_parser() -> argparse.ArgumentParser:
    source_args = argparse.ArgumentParser(add_help=False)
    source_group = source_args.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--brokers", help="Kafka brokers, as host:port separated by commas"
    )
    source_group.add_argument("--log", help="a retained log kept as Parquet")
    source_args.add_argument(
        "--topics", default=DEFAULT_TOPICS, help="separated by commas"
    )
    source_args.add_argument(
        "--slice-mb", type=float, help="the size of the slices of a large backlog"
    )
    kv_options = {
        "type": _parse_key_value,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    source_args.add_argument(
        "--kafka",
        help="a source option, like kafka.security.protocol=SSL",
        **kv_options,
    )

    serving_args = argparse.ArgumentParser(add_help=False)
    store_group = serving_args.add_mutually_exclusive_group()
    store_group.add_argument(
        "--keyspace", help="also publish to this Cassandra keyspace"
    )
    store_group.add_argument(
        "--store-dir", help="also publish to keyed Parquet tables in this folder"
    )
    serving_args.add_argument(
        "--catalog", default="cassandra", help="the name of the Cassandra catalog"
    )
    serving_args.add_argument(
        "--replication", type=int, default=1, help="of a keyspace that is created"
    )
    serving_args.add_argument(
        "--table", help="the table for payment, location or trips", **kv_options
    )
    serving_args.add_argument(
        "--labelled-measures",
        action="store_true",
        help="columns are named like avg(total_amount)",
    )

    location_args = argparse.ArgumentParser(add_help=False)
    location_args.add_argument(
        "--root", required=True, help="the folder under which all stores lie"
    )
    for field in fields(Locations):
        location_args.add_argument(
            f"--{field.name}", metavar="DIR", help=f"instead of ROOT/{field.name}"
        )

    cube_args = argparse.ArgumentParser(add_help=False)
    cube_args.add_argument(
        "--accumulate", action="store_true", help="keep cells as running totals"
    )
    cube_args.add_argument(
        "--config", help="a Parquet table that describes further cubes"
    )

    trigger_args = argparse.ArgumentParser(add_help=False)
    trigger_args.add_argument("--trigger-seconds", type=float, default=BATCH_SECONDS)
    trigger_args.add_argument(
        "--once", action="store_true", help="read what is there now, then stop"
    )
    trigger_args.add_argument(
        "--max-per-read", type=int, help="the most files or Kafka messages per read"
    )

    parser = argparse.ArgumentParser(prog="cubemill")
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler, *parents) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=handler.__doc__)
        subparser.set_defaults(command=handler)
        return subparser

    stream_parser = add_command(
        "stream",
        _run_stream,
        source_args,
        location_args,
        cube_args,
        trigger_args,
        serving_args,
    )
    stream_parser.add_argument(
        "--replay", action="store_true", help="start from the earliest message"
    )
    stream_parser.add_argument(
        "--strict", action="store_true", help="stop at the first bad line"
    )
    stream_parser.add_argument(
        "--drop-resent", action="store_true", help="discard repeated trips"
    )
    stream_parser.add_argument(
        "--preview", action="store_true", help="print some cells of every read"
    )
    stream_parser.add_argument(
        "--keep-trips", action="store_true", help="also keep the keyed trip table"
    )

    upsert_parser = add_command(
        "keep-trips", _upsert_trips, source_args, trigger_args, serving_args
    )
    upsert_parser.add_argument(
        "--root", required=True, help="a folder for the table and its progress alone"
    )
    upsert_parser.add_argument(
        "--drop", action="store_true", help="empty the table and load it afresh"
    )

    add_command("load-files", _load_files, location_args, trigger_args).add_argument(
        "folder"
    )
    status_parser = add_command("status", _show_status, source_args, location_args)
    status_parser.add_argument(
        "--batches", type=int, default=10, help="how many of the latest to list"
    )
    status_parser.set_defaults(max_per_read=None)
    add_command("compact", _compact, location_args, cube_args)

    run_parser = add_command("run", _run_job)
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument(
        "--data", required=True, help="the folder that holds the tables"
    )
    run_parser.add_argument(
        "--root", help="keep the job's tables here instead of in the workspace"
    )
    run_parser.add_argument(
        "--result", help="write the result here as Parquet instead of showing it"
    )

    add_command("jobs", _list_jobs)
    return parser
