"""Run Wardline's jobs from a shell or a scheduler."""

import argparse
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from functools import partial
from inspect import signature
from pkgutil import resolve_name

from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardline import __version__
from wardline.functions.draws import DEFAULT_SEED
from wardline.jobs import (
    alerts,
    intake,
    monitoring,
    patient_lists,
    radiographs,
    records,
    scoring,
    sheets,
)
from wardline.jobs.outside_scorer import TIMEOUT, ExternalScorer
from wardline.jobs.purge import purge_patients
from wardline.ml import datasets, evaluation, forms, images, network
from wardline.ml.registry import Registry
from wardline.ml.release import describe_release, release_models
from wardline.ml.serving import ModelScorer
from wardline.operators.groups import union_all
from wardline.operators.metrics import compute_class_metrics, confusion_matrix
from wardline.plans.catalog import all_plans, get_plan
from wardline.rules.rulebook import DEFAULT_RULES, load_rules
from wardline.session import build_session
from wardline.sources import keyed, landing, upkeep
from wardline.sources.large_csv import LargeCsvFiles
from wardline.sources.store import ConcurrentCommitError, Store
from wardline.sources.synthetic import generate_synthetic_forms
from wardline.sources.tables import (
    ADMISSIONS_TABLE,
    EVENTS_TABLE,
    PATIENTS_TABLE,
    stream_table,
)
from wardline.streaming import alerts as alert_streams
from wardline.streaming import monitoring as monitoring_streams
from wardline.streaming.board import keep_board, read_board
from wardline.streaming.error_rates import publish_error_rates
from wardline.streaming.landing import load_arrivals, stage_new_files
from wardline.streaming.progress import read_progress, recording_progress
from wardline.streaming.radiographs import classify_radiographs
from wardline.streaming.replay import replay_archive
from wardline.streaming.runner import run_with_restarts
from wardline.streaming.web_forms import archive_forms, process_forms
from wardline.vocabulary import CONDITIONS_FIELD, IMAGE_CLASSES, TRIAGE_CLASSES

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame | None]


def seed(spark: SparkSession, args: Arguments) -> None:
    """Write invented forms as CSV files into a landing folder."""
    invented = generate_synthetic_forms(spark, args.count, args.seed).drop("form_id")
    rows = invented.withColumn(CONDITIONS_FIELD, F.array_join(CONDITIONS_FIELD, "|"))
    folder = f"{args.landing}/patients/seed-{args.seed}-{args.count}"
    rows.write.option("maxRecordsPerFile", 100_000).csv(folder, header=True)
    print(folder)


def ingest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load and score the new CSV files of a landing folder."""
    rules = load_rules(args.rules)
    files = landing.read_landing_folder(spark, args.landing)
    now = _now()
    store = Store(spark, args.store)
    summaries = intake.ingest_files(
        store, files, rules, _scorer(spark, args), args.prefix, args.key, now
    )
    return summaries.where(F.col("started_at") == now).orderBy("file_key")


def watch(spark: SparkSession, args: Arguments) -> None:
    """Load and score the CSV files of a landing folder as they arrive: continuously, or once."""
    store = Store(spark, args.store)
    rules = load_rules(args.rules)
    _run_stream(
        partial(
            load_arrivals, store, args.landing, rules, _scorer(spark, args), args.prefix
        ),
        store,
        args,
    )


def replay(spark: SparkSession, args: Arguments) -> None:
    """Answer the archived web forms that the online intake never answered."""
    stores = (Store(spark, args.archive), Store(spark, args.store))
    rules = load_rules(args.rules)
    report = replay_archive(
        *stores,
        rules,
        _scorer(spark, args),
        args.first_day,
        args.last_day,
        args.request,
    )
    print(
        ", ".join(
            f"{name.replace('_', ' ')}: {count}" for name, count in vars(report).items()
        )
    )


def backfill(spark: SparkSession, args: Arguments) -> DataFrame:
    """Screen, load and score a CSV file of any size, or a folder of them, reading in parallel blocks."""
    rules = load_rules(args.rules)
    source = LargeCsvFiles(spark, args.path)
    summaries = intake.ingest_large_files(
        Store(spark, args.store), source, rules, _scorer(spark, args), _now()
    )
    return summaries.orderBy("file_key")


def ingest_images(spark: SparkSession, args: Arguments) -> DataFrame:
    """Store each distinct valid image of a folder tree once."""
    rules = load_rules(args.rules, "radiografia")
    files = radiographs.read_image_folder(spark, args.images)
    return (
        radiographs.ingest_images(Store(spark, args.store), files, rules)
        .groupBy("stored", "reasons")
        .count()
    )


def patients(spark: SparkSession, args: Arguments) -> DataFrame:
    """List a page of the newest patients."""
    page = patient_lists.get_patient_page(
        *patient_lists.read_patient_tables(Store(spark, args.store)),
        args.limit,
        args.offset,
    )
    if args.triage:
        page = page.where(F.col("triage_class") == args.triage)
    shown = (
        "position",
        "total",
        "pseudo_id",
        "edad",
        "sexo",
        "motivo_principal",
        "status",
        "triage_class",
        "disease",
    )
    return page.select(*shown).orderBy("position")


def patient(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show one patient with the number of admissions and the latest predictions."""
    tables = patient_lists.read_patient_tables(Store(spark, args.store), args.pseudo_id)
    record = patient_lists.details(*tables, args.pseudo_id).where("volume = 1")
    return record.select(
        "pseudo_id",
        "edad",
        "sexo",
        "admissions_total",
        "status",
        "triage_class",
        "disease",
    )


def board(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the board that the stream of that name keeps, or one patient's row of it."""
    return read_board(Store(spark, args.store), args.patient).orderBy("pseudo_id")


def purge(spark: SparkSession, args: Arguments) -> DataFrame:
    """Delete patients. Those with admissions or radiographs are refused unless the purge is authorised."""
    requests = [(pseudo_id, args.authorised) for pseudo_id in args.pseudo_ids]
    wanted = spark.createDataFrame(requests, "pseudo_id string, authorised boolean")
    return purge_patients(Store(spark, args.store), wanted, _now()).orderBy("pseudo_id")


def export_sheets(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the PDF sheets of all patients, or of one."""
    store = Store(spark, args.store)
    tables = patient_lists.read_patient_tables(store, args.patient)
    return sheets.export_sheets(store, *tables, args.patient).select(
        "pseudo_id", "pages", "path"
    )


def runs(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the runs with their state, or the events of one."""
    store = Store(spark, args.store)
    if args.run:
        return monitoring.read_run_timeline(store, args.run).orderBy("position")
    return monitoring.run_states(store.read(EVENTS_TABLE)).orderBy(
        F.desc("started_at"), "correlation_id"
    )


def scan_alerts(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge the store's recent warnings and errors into its alerts."""
    store = Store(spark, args.store)
    scan = alerts.scan_recent(
        store, store.read(EVENTS_TABLE), _now(), timedelta(minutes=args.minutes)
    )
    return scan.alerts.select("dedup_key", "inserted", "events_scanned", "last_payload")


def rescore(spark: SparkSession, args: Arguments) -> DataFrame:
    """Retry the forms that a scorer outage left pending."""
    return (
        scoring.rescore_pending(Store(spark, args.store), _now(), _scorer(spark, args))
        .groupBy("status")
        .count()
    )


def build_dataset(spark: SparkSession, args: Arguments) -> DataFrame:
    """Build the training set from the store's visits, or from invented forms."""
    store = Store(spark, args.store)
    if args.invent:
        examples = generate_synthetic_forms(spark, args.invent, args.seed)
        row_id = "form_id"
    else:
        examples = records.join_admissions_to_patients(
            store.read(ADMISSIONS_TABLE), store.read(PATIENTS_TABLE)
        )
        row_id = "admission_id"
    dataset = datasets.build_form_dataset(store, examples, row_id, args.seed)
    if dataset.isEmpty() or not dataset.where("NOT balanced").isEmpty():
        raise ValueError(
            f"a class is too rare, so nothing was published; see {datasets.REJECTED_FORM_MANIFEST}"
        )
    return dataset.groupBy("split", "target").count().orderBy("split", "target")


def train(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train, publish and evaluate the triage and disease models on the store's training set."""
    registry = Registry(spark, args.models)
    labelled = datasets.read_form_dataset(Store(spark, args.store))
    scores = []
    for task in forms.TASKS:
        forms.train(registry, task, labelled, _now().date(), args.seed)
        scores.append(evaluation.evaluate(registry, task, labelled))
        evaluation.permutation_importance(registry, task, labelled, seed=args.seed)
    return union_all(scores)


def release(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train boosted triage and disease models on the store's training set, review them, and publish both together."""
    registry = Registry(spark, args.models)
    labelled = datasets.read_form_dataset(Store(spark, args.store))
    versions = release_models(
        registry, labelled.drop("split"), _now().date(), args.seed
    )
    return describe_release(registry, versions).drop("confusion")


def train_images(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train, publish and evaluate an image model on a tree of labelled folders."""
    registry = Registry(spark, args.models)
    day = _now().date()
    examples = images.prepare_training_images(
        radiographs.read_image_folder(spark, args.images), args.seed
    )
    if args.network:
        scored = network.train_network(
            registry, examples, day, network.Schedule(seed=args.seed)
        )
    else:
        scored = images.train_head(registry, examples, day, args.seed)
    matrix = confusion_matrix(
        scored.where("split = 'test'"), "class_target", "predicted_class", IMAGE_CLASSES
    )
    return compute_class_metrics(matrix, IMAGE_CLASSES)


def stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job from a folder of tables into a store: continuously, or once over what has arrived."""
    tables, job, needs = _STREAMS[args.job]
    if "registry" in needs and not args.models:
        raise ValueError(f"the {args.job} stream needs --models")
    makers = {
        "rules": partial(load_rules, args.rules),
        "scorer": partial(_scorer, spark, args),
        "registry": partial(Registry, spark, args.models),
    }
    store = Store(spark, args.store)
    inputs = [stream_table(spark, args.data, table) for table in tables.split()]
    _run_stream(
        partial(job, store, *inputs, **{name: makers[name]() for name in needs}),
        store,
        args,
    )


def batches(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the batches that the store's streams have run, latest first, with their rows, state and duration."""
    return read_progress(Store(spark, args.store)).orderBy(F.desc("started_at"))


def plan(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a ready-made plan over a folder of tables."""
    chosen = get_plan(args.name)
    folders = {
        name: folder
        for name, folder in (("store_dir", args.store), ("models_dir", args.models))
        if folder
    }
    if unused := folders.keys() - signature(chosen).parameters.keys():
        raise ValueError(f"{args.name} takes no {' or '.join(sorted(unused))}")
    return chosen(spark, args.data, **folders)


def show(spark: SparkSession, args: Arguments) -> DataFrame | None:
    """Show one table of a store, or list its tables."""
    store = Store(spark, args.store)
    if not args.table:
        print("\n".join(store.tables()))
        return None
    rows = store.read(args.table).where(args.where)
    return rows.orderBy(F.desc(args.latest_by)) if args.latest_by else rows


def tidy(spark: SparkSession, args: Arguments) -> None:
    """Arrange or compact tables, enforce retention, and list the folders that may then be deleted."""
    store = Store(spark, args.store)
    if args.by_key:
        patient_lists.bucket_by_patient(store)
        store.transact(
            lambda commit: keyed.arrange(commit, EVENTS_TABLE, "correlation_id")
        )
    if args.expire:
        monitoring.enforce_retention(store, _now())
    if unknown := set(args.compact) - set(store.tables()):
        raise ValueError(f"the store has no table {', '.join(sorted(unknown))}")
    for table in args.compact:
        with store.commit() as commit:
            upkeep.compact(commit, table)
    print("\n".join(upkeep.find_unreferenced_folders(store)))


# Each stream's input tables, its job, and the options that the job takes.
_STREAMS = {
    "online-intake": ("web_forms", process_forms, ("rules", "scorer")),
    "raw-archive": ("web_forms", archive_forms, ()),
    "landing": ("landing_files", stage_new_files, ()),
    "radiographs": ("radiographs", classify_radiographs, ("registry",)),
    "alerts": ("system_events", alert_streams.upsert_alerts, ()),
    "throttled-alerts": ("system_events", alert_streams.throttle_alerts, ()),
    "incidents": ("system_events", alert_streams.follow_incidents, ()),
    "fault-counts": ("system_events", alert_streams.count_faults, ()),
    "covid-alerts": ("radiograph_scores", alert_streams.alert_on_covid, ()),
    "reject-rates": ("intake_rows", alert_streams.alert_on_reject_rate, ("rules",)),
    "run-states": ("system_events", monitoring_streams.follow_runs, ()),
    "daily-totals": ("system_events", monitoring_streams.total_days, ()),
    "latest-scores": ("form_scores", monitoring_streams.track_latest_scores, ()),
    "logs": ("container_logs", monitoring_streams.ship_logs, ()),
    "error-rates": ("container_logs", publish_error_rates, ()),
    "board": ("patients admissions form_scores", keep_board, ()),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    try:
        result = args.command(SparkSession.getActiveSession() or build_session(), args)
        if result is not None and args.output:
            result.write.parquet(args.output)
        elif result is not None:
            result.show(args.rows, truncate=False)
    except (
        ValueError,
        OSError,
        AnalysisException,
        StreamingQueryException,
        ConcurrentCommitError,
    ) as error:
        print(f"wardline: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wardline", description=__doc__)
    parser.add_argument("--version", action="version", version=__version__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    output, ruled, scorer, seeded, repeated = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    output.add_argument(
        "--rows", type=int, default=50, help="how many rows of the result to show"
    )
    output.add_argument(
        "--output", help="write the whole result to this new Parquet folder instead"
    )
    ruled.add_argument(
        "--rules", default=DEFAULT_RULES, help="a rule file in TOML, JSON or YAML"
    )
    scorer.add_argument(
        "--models",
        help="score with this registry's current models, not the clinical rules",
    )
    scorer.add_argument(
        "--scorer",
        metavar="MODULE:FUNCTION",
        help="score each form with this function of yours",
    )
    scorer.add_argument(
        "--timeout",
        type=float,
        default=TIMEOUT.total_seconds(),
        help="seconds to wait for it",
    )
    scored = argparse.ArgumentParser(add_help=False, parents=[scorer])
    scored.add_argument(
        "--no-scoring", action="store_true", help="load the forms without predictions"
    )
    seeded.add_argument("--seed", type=int, default=DEFAULT_SEED)
    repeated.add_argument(
        "--every",
        type=float,
        metavar="SECONDS",
        help="keep running, with a batch so often",
    )

    def add(
        command: Command,
        positionals: str,
        *shared: argparse.ArgumentParser,
        epilog: str = "",
    ) -> Callable:
        """Register a command, and return the function that adds its own arguments."""
        name = command.__name__.replace("_", "-")
        purpose = command.__doc__
        own = commands.add_parser(
            name, help=purpose, description=purpose, parents=shared, epilog=epilog
        )
        own.formatter_class = argparse.RawDescriptionHelpFormatter
        own.set_defaults(command=command)
        for positional in positionals.split():
            own.add_argument(positional)
        return own.add_argument

    add(seed, "landing", seeded)("--count", type=int, default=100)
    option = add(ingest, "landing store", ruled, scored, output)
    option("--prefix", default="patients/")
    option("--key", help="only the file with this path within the landing folder")
    add(watch, "landing store", ruled, scored, repeated)(
        "--prefix", default="patients/"
    )
    option = add(replay, "archive store", ruled, scored)
    option("--first-day", type=date.fromisoformat)
    option("--last-day", type=date.fromisoformat)
    option("--request", help="only the form with this correlation id")
    add(backfill, "path store", ruled, scored, output)
    add(ingest_images, "images store", ruled, output)
    option = add(patients, "store", output)
    option("--limit", type=int, default=50)
    option("--offset", type=int, default=0)
    option("--triage", choices=TRIAGE_CLASSES, help="keep only this class of the page")
    add(patient, "store pseudo_id", output)
    add(board, "store", output)("--patient", help="a pseudo id")
    option = add(purge, "store", output)
    option("pseudo_ids", nargs="+")
    option(
        "--authorised",
        action="store_true",
        help="also remove their admissions and unlink their radiographs",
    )
    add(export_sheets, "store", output)("--patient", help="a pseudo id")
    add(runs, "store", output)("--run", help="a run id")
    add(scan_alerts, "store", output)(
        "--minutes", type=float, default=10, help="the look-back"
    )
    add(rescore, "store", scorer, output)
    add(build_dataset, "store", seeded, output)(
        "--invent", type=int, metavar="COUNT", help="use invented forms"
    )
    add(train, "store models", seeded, output)
    add(release, "store models", seeded, output)
    add(train_images, "images models", seeded, output)(
        "--network", action="store_true", help="not the linear model"
    )
    add(stream, "data store", ruled, scored, repeated)("job", choices=_STREAMS)
    add(batches, "store", output)
    catalog = "\n".join(
        f"{name}\n    {function.__doc__}"
        for name, function in sorted(all_plans().items())
    )
    option = add(plan, "data", output, epilog=catalog)
    option("name", help="one of the plans below")
    option("--store", help="write into this store, not a new one in the shared folder")
    option("--models", help="publish to this registry, or use its current models")
    option = add(show, "store", output)
    option("table", nargs="?")
    option("--where", default="true", help="a Spark SQL condition")
    option(
        "--latest-by",
        metavar="COLUMN",
        help="show the rows with the greatest value first",
    )
    option = add(tidy, "store")
    option("--compact", nargs="+", default=[], metavar="TABLE")
    option(
        "--by-key",
        action="store_true",
        help="bucket records by patient and events by run, for quick lookups",
    )
    option(
        "--expire",
        action="store_true",
        help="drop events after 90 days and log lines after 168 hours",
    )
    return parser


def _scorer(spark: SparkSession, args: Arguments) -> scoring.Scorer | None:
    if getattr(args, "no_scoring", False):
        return None
    if args.scorer:
        try:
            return ExternalScorer(
                resolve_name(args.scorer),
                timedelta(seconds=args.timeout),
                version=args.scorer,
            )
        except (ImportError, AttributeError) as error:
            raise ValueError(f"cannot load the scorer: {error}") from error
    return (
        ModelScorer(Registry(spark, args.models))
        if args.models
        else scoring.rule_scorer
    )


def _run_stream(
    job: Callable[..., StreamingQuery], store: Store, args: Arguments
) -> None:
    with recording_progress(store):
        if args.every:
            every = timedelta(seconds=args.every)
            run_with_restarts(partial(job, every=every), pause=every)
        else:
            job(every=None).awaitTermination()


def _now() -> datetime:
    return datetime.now(UTC)
