"""The command line: one subcommand per job, for a scheduler or ``spark-submit`` to call."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from aerolag.jobs import (
    daily,
    deployment,
    distances,
    features,
    legs,
    requests,
    training,
)
from aerolag.jobs.site import SiteSummaries
from aerolag.models.regressor import REGRESSION_INPUT_COLUMNS
from aerolag.models.shipped import Scorer, load_exported_model, export_model
from aerolag.models.store import get_classifier_store
from aerolag.operators import search
from aerolag.operators.messages import RESPONSE_TABLE_SCHEMA
from aerolag.plans import distances as distance_plans
from aerolag.plans import features as feature_plans
from aerolag.plans import flights, models, monitoring, shipped, site, streams
from aerolag.plans import requests as request_plans
from aerolag.session import build_session, is_local_mode
from aerolag.sources.inputs import read_input, stream_input
from aerolag.sources.jsonl import read_numbered_lines
from aerolag.sources.tables import Collection
from aerolag.sources.topics import FolderTopic, KafkaTopic, Topic
from aerolag.streaming.deadlines import DeadlineWatch
from aerolag.streaming.intake import FormEnricher, MessageScreen, RequestArchiver
from aerolag.streaming.job import DEFAULT_PERIOD
from aerolag.streaming.responses import (
    LatestResponses,
    PredictionMix,
    ResponseTableBuilder,
)
from aerolag.streaming.scoring import (
    ConsoleMonitor,
    FormScorer,
    RequestScorer,
    Responder,
)
from aerolag.streaming.totals import HourlyDemand, RunningDistances
from aerolag.workspace import Workspace

PLANS = {
    name: function
    for module in (
        distance_plans,
        feature_plans,
        flights,
        models,
        monitoring,
        request_plans,
        shipped,
        site,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

STREAM_JOBS = {
    job.name: job
    for job in (
        FormEnricher,
        FormScorer,
        MessageScreen,
        RequestArchiver,
        RequestScorer,
        ConsoleMonitor,
        HourlyDemand,
        LatestResponses,
        ResponseTableBuilder,
        PredictionMix,
        DeadlineWatch,
        RunningDistances,
    )
}

Arguments = argparse.Namespace


def extract_features(workspace: Workspace, args: Arguments) -> None:
    """Replace the feature export with the features of a sample of raw flights."""
    features.build_features(
        workspace,
        _read_input_table(workspace, args, "flights"),
        args.fraction,
        args.seed,
        args.single_file,
    )


def import_features(workspace: Workspace, args: Arguments) -> None:
    """Replace the training table with a feature file."""
    features.import_features(workspace, _resolve_feature_path(workspace, args))


def export_distances(workspace: Workspace, args: Arguments) -> None:
    """Replace the export of mean route distances."""
    distances.export_distances(workspace, _read_input_table(workspace, args, "flights"))


def load_distances(workspace: Workspace, args: Arguments) -> None:
    """Upsert a distance file, by default the distance_lines table, into the distance table."""
    lines = (
        read_numbered_lines(workspace.spark, args.file)
        if args.file
        else _read_input_table(workspace, args, "distance_lines")
    )
    distances.load_distances(workspace, lines, args.strict)


def refresh_distances(workspace: Workspace, args: Arguments) -> None:
    """Upsert the flown distances into the distance table."""
    distances.refresh_distances(
        workspace, _read_input_table(workspace, args, "flights")
    ).groupBy("outcome").count().show()


def merge_reports(workspace: Workspace, args: Arguments) -> None:
    """Upsert a delivery of flight reports into the table of legs."""
    legs.upsert_flight_reports(workspace, _read_input_table(workspace, args, "flights"))


def rebuild_site(workspace: Workspace, args: Arguments) -> None:
    """Replace the summaries behind the site's pages."""
    summaries = SiteSummaries(workspace)
    reports = _read_input_table(workspace, args, "flights")
    summaries.rebuild_monthly_totals(reports)
    summaries.rebuild_histories(reports)
    summaries.rebuild_fleets(reports)
    summaries.rebuild_manufacturer_totals(
        _read_input_table(workspace, args, "airplanes")
    )


def train(workspace: Workspace, args: Arguments) -> None:
    """Train and publish the classifier, by default from the training_features table."""
    if args.table:
        training.train_from_table(workspace, args.table)
    elif args.file:
        training.train_from_file(workspace, args.file)
    elif args.from_flights:
        training.train_from_flights(
            workspace, _read_input_table(workspace, args, "flights")
        )
    else:
        training.train(
            workspace,
            _read_input_table(workspace, args, "training_features"),
            "training_features",
        )


def retrain(workspace: Workspace, args: Arguments) -> None:
    """Import a feature file and train from it, unless a model is ready."""
    training.retrain(workspace, _resolve_feature_path(workspace, args), args.force)


def tune(workspace: Workspace, args: Arguments) -> None:
    """Cross-validate forest depths and publish the best."""
    training.tune(
        workspace, _read_input_table(workspace, args, "training_features"), args.depths
    )


def train_regressor(workspace: Workspace, args: Arguments) -> None:
    """Train and publish the model that predicts the delay in minutes."""
    training.train_regressor(
        workspace, _read_input_table(workspace, args, "training_features"), args.inputs
    )


def ship_model(workspace: Workspace, args: Arguments) -> None:
    """Save the current classifier as plain MLlib stages."""
    export_model(get_classifier_store(workspace).load().model, args.folder)


def deploy_model(workspace: Workspace, args: Arguments) -> None:
    """Make shipped stages the deployed model."""
    deployment.deploy(workspace, args.folder)


def challenge_model(workspace: Workspace, args: Arguments) -> None:
    """Retrain, and deploy the new model if it predicts flown legs better than the deployed one."""
    deployment.run_champion_challenger(
        workspace,
        _read_input_table(workspace, args, "training_features"),
        _read_input_table(workspace, args, "flights"),
    )


def publish_forms(workspace: Workspace, args: Arguments) -> None:
    """Publish submitted forms as request messages."""
    forms = _read_input_table(workspace, args, "request_forms")
    known = distances.distance_table(workspace).read()
    requests.publish_forms(
        workspace,
        forms,
        known,
        _resolve_topic(workspace, args, args.requests),
        args.strict,
    )


def enqueue(workspace: Workspace, args: Arguments) -> None:
    """Add submitted forms, or tasks that are already enriched, to the queue for daily scoring."""
    if args.source == "tasks":
        requests.enqueue_tasks(
            workspace, _read_input_table(workspace, args, "prediction_tasks")
        )
    else:
        forms = _read_input_table(workspace, args, "request_forms")
        requests.enqueue_forms(
            workspace, forms, distances.distance_table(workspace).read()
        )


def fetch_days(workspace: Workspace, args: Arguments) -> None:
    """Extract the queued requests of some days into their folders."""
    daily.fetch_days(workspace, _read_request_queue(workspace, args), args.days)


def score_days(workspace: Workspace, args: Arguments) -> None:
    """Score the request folders of some days."""
    source = RequestArchiver(workspace).archive if args.archive else None
    daily.score_days(workspace, args.days, _load_shipped_model(workspace, args), source)


def load_days(workspace: Workspace, args: Arguments) -> None:
    """Append the result folders of some days to the results collection."""
    daily.load_daily_results(
        workspace, args.days, _resolve_result_collection(workspace, args)
    )


def backfill(workspace: Workspace, args: Arguments) -> None:
    """Fetch, score and load every queued day in a range that is new or has changed."""
    model = _load_shipped_model(workspace, args)
    results = _resolve_result_collection(workspace, args)
    daily.backfill(
        workspace,
        _read_request_queue(workspace, args),
        args.first_day,
        args.last_day,
        model=model,
        collection=results,
    )


def show_results(workspace: Workspace, args: Arguments) -> None:
    """Print the top of one day's page of the results collection."""
    daily.get_results_for_day(
        _resolve_result_collection(workspace, args), args.day
    ).show(truncate=False)


def status(workspace: Workspace, args: Arguments) -> None:
    """Print whether a real-time request has been answered, from the table of the latest-responses job."""
    LatestResponses(workspace).poll(args.request_id).show(truncate=False)


def stream(workspace: Workspace, args: Arguments) -> None:
    """Run a streaming job. Inputs for which no topic is given are streamed from the data folder."""
    kind = STREAM_JOBS[args.job]
    topics = {
        "request_messages": _resolve_topic(workspace, args, args.requests),
        "response_messages": _resolve_topic(workspace, args, args.responses),
    }
    if issubclass(kind, Responder):
        mirror = (
            _configure_collection(
                Collection(workspace.spark, None, RESPONSE_TABLE_SCHEMA), args.mirror
            )
            if args.mirror
            else None
        )
        job = kind(
            workspace,
            topics["response_messages"],
            args.echo,
            mirror,
            args.shipped_model,
        )
    else:
        job = kind(workspace)
    inputs = [
        (
            topics[name].subscribe()
            if topics.get(name)
            else stream_input(workspace.spark, args.data_dir, name)
        )
        for name in kind.inputs
    ]
    if args.catch_up:
        job.catch_up(*inputs)
    else:
        job.start(*inputs, every=args.every).awaitTermination()


def compact(workspace: Workspace, args: Arguments) -> None:
    """Fold the logs of the distance and leg tables, or of a stopped streaming job's tables."""
    if args.job:
        STREAM_JOBS[args.job](workspace).compact()
    else:
        distances.distance_table(workspace).compact()
        legs.leg_table(workspace).compact()


def find(workspace: Workspace, args: Arguments) -> None:
    """Print one page of a search of flights or airplanes."""
    run_search = (
        search.search_flights if args.table == "flights" else search.search_airplanes
    )
    run_search(
        _read_input_table(workspace, args, args.table), dict(args.terms), args.start
    ).show(truncate=False)


def plan(workspace: Workspace, args: Arguments) -> None:
    """Run a plan over the data folder, and print the top of its result or write all of it as Parquet."""
    result = PLANS[args.name](workspace.spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _read_input_table(workspace: Workspace, args: Arguments, table: str) -> DataFrame:
    return read_input(workspace.spark, args.data_dir, table)


def _resolve_feature_path(workspace: Workspace, args: Arguments) -> str:
    return args.file or features.feature_export_path(workspace)


def _resolve_topic(
    workspace: Workspace, args: Arguments, name: str | None
) -> Topic | None:
    if name is None:
        return None
    spark = workspace.spark
    options = dict(args.topic_options)
    return (
        KafkaTopic(spark, args.kafka, name, options)
        if args.kafka
        else FolderTopic(spark, name, options)
    )


def _load_shipped_model(workspace: Workspace, args: Arguments) -> Scorer | None:
    return (
        load_exported_model(workspace.spark, args.shipped_model, args.strict).model
        if args.shipped_model
        else None
    )


def _read_request_queue(workspace: Workspace, args: Arguments) -> DataFrame:
    return _configure_collection(requests.request_queue(workspace), args.queue).read()


def _resolve_result_collection(workspace: Workspace, args: Arguments) -> Collection:
    return _configure_collection(daily.result_collection(workspace), args.results)


def _configure_collection(
    default: Collection, terms: Sequence[tuple[str, str]]
) -> Collection:
    """The collection as it is, or behind the ``format``, ``path`` and connector options that the terms give."""
    if not terms:
        return default
    options = dict(terms)
    kind = options.pop("format", default.format)
    path = options.pop("path", None)
    partition_by = default.partition_by if path else ()
    return dataclasses.replace(
        default, path=path, format=kind, options=options, partition_by=partition_by
    )


def _term(text: str) -> tuple[str, str]:
    field, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"expected FIELD=VALUE, got {text!r}")
    return field, value


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="aerolag", description="Flight-delay analytics and prediction on Spark."
    )
    parser.add_argument(
        "--base-path",
        help="where jobs keep their tables and models; on one machine, ./workspace",
    )
    parser.add_argument("--data-dir", default=".", help="the folder of input tables")
    parser.add_argument(
        "--namespace",
        default=Workspace.namespace,
        help="the namespace of catalog tables",
    )
    parser.add_argument(
        "--table-format",
        default=Workspace.table_format,
        help="the format of catalog tables",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable[[Workspace, Arguments], None]) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        return added

    def settings(
        of_command: argparse.ArgumentParser, option: str, meaning: str
    ) -> None:
        of_command.add_argument(
            option,
            nargs="+",
            type=_term,
            default=(),
            metavar="NAME=VALUE",
            help=meaning,
        )

    extracting = command(extract_features)
    extracting.add_argument("--fraction", type=float, default=features.SAMPLE_FRACTION)
    extracting.add_argument("--seed", type=int, default=features.SAMPLE_SEED)
    extracting.add_argument("--single-file", action="store_true")
    importing = command(import_features)
    retraining = command(retrain)
    for reading_features in (importing, retraining):
        reading_features.add_argument(
            "--file", help="a JSON Lines file; by default the workspace's export"
        )
    retraining.add_argument(
        "--force", action="store_true", help="retrain even if a model is ready"
    )

    source = command(train).add_mutually_exclusive_group()
    source.add_argument("--table", help="a catalog table")
    source.add_argument("--file", help="a JSON Lines feature file")
    source.add_argument(
        "--from-flights",
        action="store_true",
        help="extract the features of all flights first",
    )
    command(tune).add_argument(
        "--depths", type=int, nargs="+", default=training.TUNED_DEPTHS
    )
    command(train_regressor).add_argument(
        "--inputs", nargs="+", default=REGRESSION_INPUT_COLUMNS
    )
    command(ship_model).add_argument("folder", help="a new folder for the stages")
    command(deploy_model).add_argument(
        "folder", help="a folder of MLlib stages or of stage tables"
    )

    loading = command(load_distances)
    loading.add_argument("--file", help="a JSON Lines file")
    loading.add_argument("--strict", action="store_true", help="fail on a bad line")
    for without_options in (
        export_distances,
        refresh_distances,
        merge_reports,
        rebuild_site,
        challenge_model,
    ):
        command(without_options)

    command(enqueue).add_argument("source", choices=["forms", "tasks"])
    fetching = command(fetch_days)
    scoring = command(score_days)
    collecting = command(load_days)
    for by_day in (fetching, scoring, collecting):
        by_day.add_argument("days", nargs="+", help="ISO dates or timestamps")
    scoring.add_argument(
        "--archive", action="store_true", help="score the archive of the request topic"
    )
    backfilling = command(backfill)
    backfilling.add_argument("--first-day")
    backfilling.add_argument("--last-day")
    showing = command(show_results)
    showing.add_argument("day", help="an ISO date or timestamp")
    for reading_queue in (fetching, backfilling):
        settings(
            reading_queue,
            "--queue",
            "format, path and options of the store of queued requests",
        )
    for using_results in (collecting, backfilling, showing):
        settings(
            using_results,
            "--results",
            "format, path and options of the results collection",
        )
    for scoring_days in (scoring, backfilling):
        scoring_days.add_argument(
            "--strict",
            action="store_true",
            help="fail on a value that shipped stages never saw",
        )

    publishing = command(publish_forms)
    streaming = command(stream)
    for with_topics in (publishing, streaming):
        with_topics.add_argument(
            "--requests", help="the request topic: a folder, or a name with --kafka"
        )
        with_topics.add_argument(
            "--kafka", metavar="SERVERS", help="Kafka bootstrap servers"
        )
        settings(
            with_topics,
            "--topic-options",
            "options such as maxOffsetsPerTrigger or startingOffsets",
        )
    publishing.add_argument(
        "--strict", action="store_true", help="fail on an unknown route"
    )
    streaming.add_argument("job", choices=STREAM_JOBS)
    streaming.add_argument(
        "--responses", help="the response topic: a folder, or a name with --kafka"
    )
    streaming.add_argument(
        "--every", default=DEFAULT_PERIOD, help="the period of micro-batches"
    )
    streaming.add_argument(
        "--catch-up", action="store_true", help="end after the input that has arrived"
    )
    streaming.add_argument(
        "--echo", action="store_true", help="print each batch of answers"
    )
    settings(
        streaming,
        "--mirror",
        "format, path and options of a store that also gets the response table",
    )
    for with_model in (scoring, backfilling, streaming):
        with_model.add_argument(
            "--shipped-model",
            help="stages, or their deployment, to use instead of the own model",
        )
    command(status).add_argument("request_id")
    command(compact).add_argument("job", nargs="?", choices=STREAM_JOBS)

    finding = command(find)
    finding.add_argument("table", choices=["flights", "airplanes"])
    finding.add_argument("terms", nargs="*", type=_term, metavar="FIELD=VALUE")
    finding.add_argument("--start", type=int, default=0, help="how many hits to skip")
    planning = command(plan)
    planning.add_argument(
        "name", choices=sorted(PLANS), metavar="NAME", help=", ".join(sorted(PLANS))
    )
    planning.add_argument("--output", help="a new folder for the result")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("aerolag").setLevel(logging.INFO)
    spark = build_session()
    if not args.base_path and not is_local_mode(spark):
        parser.error(
            "on a cluster, --base-path must name a folder that all executors share"
        )
    args.run(
        Workspace(
            spark, args.base_path or "workspace", args.namespace, args.table_format
        ),
        args,
    )
