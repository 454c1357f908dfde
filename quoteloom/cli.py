"""Run the library's jobs, stream the service, and query its stored tables."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from quoteloom import schemas
from quoteloom.plans import (
    activity,
    application,
    audits,
    counts,
    enrichment,
    formats,
    ingest,
    intervals,
    learning,
    leverage,
    prices,
)
from quoteloom.runtime import build_session
from quoteloom.settings import Settings
from quoteloom.sources.inputs import read_file_stream
from quoteloom.streaming.application import (
    make_kafka_sender,
    read_post_feeds,
    run_from_kafka,
    run_from_logs,
    run_from_posts,
    start_publisher,
)
from quoteloom.streaming.intake import start_store_ingestion
from quoteloom.streaming.runner import wait_for
from quoteloom.tables.outputs import Outputs
from quoteloom.tables.stores import QuoteStores

_PLAN_MODULES = (
    application,
    ingest,
    formats,
    leverage,
    enrichment,
    counts,
    intervals,
    activity,
    prices,
    audits,
    learning,
)
_SERVICES = {"logs": run_from_logs, "posts": run_from_posts}
NO_ANSWER = 1


def get_available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the plan modules, keyed by name."""
    return {
        name: function
        for module in _PLAN_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _list(_: argparse.Namespace) -> int:
    for name, job in get_available_jobs().items():
        print(f"{name:26}{inspect.getdoc(job).splitlines()[0]}")
    return 0


def _parameter(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    return name, json.loads(value)


def _validate_parameters(
    parameters: dict[str, object], allowed_names: list[str], owner: str
) -> dict[str, object]:
    if unknown := [name for name in parameters if name not in allowed_names]:
        raise SystemExit(
            f"{owner} has no {', '.join(unknown)}; it takes {allowed_names}"
        )
    return parameters


def _run(arguments: argparse.Namespace) -> int:
    job = get_available_jobs()[arguments.job]
    parameters = dict(arguments.set)
    if arguments.output_dir:
        parameters["output_dir"] = arguments.output_dir
    _validate_parameters(
        parameters, list(inspect.signature(job).parameters)[2:], arguments.job
    )
    result = job(build_session(arguments.job), arguments.data_dir, **parameters)
    if arguments.result_dir:
        result.write.parquet(arguments.result_dir)
    else:
        result.show(truncate=False)
    return 0


def _build_settings(arguments: argparse.Namespace, **defaults: object) -> Settings:
    allowed_names = list(inspect.signature(Settings).parameters)
    return Settings(
        **defaults
        | _validate_parameters(dict(arguments.set), allowed_names, "the service")
    )


def _stream(arguments: argparse.Namespace) -> int:
    _SERVICES[arguments.source](
        build_session(),
        arguments.quotes_dir,
        arguments.leverage_dir,
        arguments.output_dir,
        arguments.progress_dir,
        arguments.every,
        _build_settings(arguments),
    )
    return 0


def _kafka(arguments: argparse.Namespace) -> int:
    run_from_kafka(
        build_session(),
        arguments.servers,
        arguments.output_dir,
        arguments.progress_dir,
        arguments.every,
        _build_settings(arguments, single_log=False),
        dict(arguments.option),
    )
    return 0


def _publish(arguments: argparse.Namespace) -> int:
    query = start_publisher(
        read_post_feeds(build_session(), arguments.quotes_dir, arguments.leverage_dir),
        arguments.output_dir,
        make_kafka_sender(arguments.servers, dict(arguments.option)),
        arguments.progress_dir,
        arguments.every,
        _build_settings(arguments),
    )
    wait_for(query)
    return 0


def _stores(arguments: argparse.Namespace) -> int:
    spark = build_session()
    settings = _build_settings(arguments)
    query = start_store_ingestion(
        read_file_stream(
            spark, arguments.quotes_dir, schemas.QUOTE_LOG, settings.max_batch_bytes
        ),
        QuoteStores(spark, arguments.output_dir, settings),
        arguments.progress_dir,
        arguments.every,
        arguments.maintain_every,
    )
    wait_for(query)
    return 0


def _maintain(arguments: argparse.Namespace) -> int:
    stores = QuoteStores(
        build_session(), arguments.output_dir, _build_settings(arguments)
    )
    for folder in stores.maintain():
        print(folder)
    return 0


def _print_reply(replies: DataFrame) -> int:
    row = replies.first()
    if row is None:
        return NO_ANSWER
    print(row.reply)
    return 0


def _leverage(arguments: argparse.Namespace) -> int:
    outputs = Outputs(build_session(), arguments.output_dir, _build_settings(arguments))
    return _print_reply(outputs.leverage_reply(arguments.symbol))


def _count(arguments: argparse.Namespace) -> int:
    outputs = Outputs(build_session(), arguments.output_dir, _build_settings(arguments))
    return _print_reply(
        outputs.count_reply(arguments.symbol, arguments.past_minutes, arguments.now_ms)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quoteloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, action: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(action=action)
        return subparser

    add_command("list", _list, "list the jobs")

    run = add_command("run", _run, "run one job on a folder of input tables")
    run.add_argument("job", choices=get_available_jobs(), metavar="job")
    run.add_argument("data_dir")
    run.add_argument("--output-dir", help="where the job stores its datasets")
    run.add_argument(
        "--result-dir", help="write the result here as Parquet instead of showing it"
    )

    stream = add_command(
        "stream", _stream, "run the service on two folders that files arrive in"
    )
    stream.add_argument("source", choices=_SERVICES, help="what the folders hold")
    kafka = add_command("kafka", _kafka, "run the service between its Kafka topics")
    publish = add_command(
        "publish", _publish, "send two folders of posts to the Kafka input topics"
    )
    for subparser in (stream, publish):
        subparser.add_argument("--quotes-dir", required=True)
        subparser.add_argument("--leverage-dir", required=True)
    for subparser in (kafka, publish):
        subparser.add_argument(
            "servers", help="the brokers to connect to, as host:port"
        )
        subparser.add_argument(
            "--option",
            type=lambda text: text.partition("=")[::2],
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="an option of Spark's Kafka source and sink, such as kafka.security.protocol=SSL",
        )
    stores = add_command(
        "stores", _stores, "feed totals, windows, bars, sessions and first arrivals"
    )
    stores.add_argument("--quotes-dir", required=True)
    stores.add_argument("--maintain-every", type=int, metavar="BATCHES")
    for subparser in (stream, kafka, publish, stores):
        subparser.add_argument("--output-dir", required=True)
        subparser.add_argument("--progress-dir", required=True)
        subparser.add_argument(
            "--every", help='keep running with this trigger, such as "30 seconds"'
        )

    lookup = add_command("leverage", _leverage, "print a symbol's current leverage")
    count = add_command(
        "count", _count, "print a symbol's quote count over the past minutes"
    )
    for subparser in (lookup, count):
        subparser.add_argument("symbol")
        subparser.add_argument(
            "--output-dir", required=True, help="the service's output folder"
        )
    count.add_argument("--past-minutes", type=int, required=True)
    count.add_argument(
        "--now-ms", type=int, help="the end of the look-back; by default, now"
    )

    maintain = add_command(
        "maintain", _maintain, "compact the stores and print the superseded folders"
    )
    maintain.add_argument(
        "--output-dir", required=True, help="the folder of the five quote stores"
    )

    for subparser in (run, stream, kafka, publish, stores, lookup, count, maintain):
        subparser.add_argument(
            "--set",
            type=_parameter,
            action="append",
            default=[],
            metavar="NAME=JSON",
            help="a parameter of the job or a setting of the service, such as width_ms=60000",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code, which is ``NO_ANSWER`` for an empty query result."""
    arguments = _build_parser().parse_args(argv)
    return arguments.action(arguments)
