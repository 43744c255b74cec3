"""Command-line interface. Run with ``python -m tillwise <command>`` or through ``spark-submit``."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwise import defaults
from tillwise.convergence import ConvergenceWarning, require_convergence
from tillwise.models.forecast import CustomerScorer
from tillwise.operators.baskets import Assortment
from tillwise.operators.cleaning import clean_sales
from tillwise.operators.profiling import first_customers
from tillwise.plans.deploy import select_models, score_customers
from tillwise.plans.layout import OutputLayout
from tillwise.plans.prepare import prepare_customers
from tillwise.plans.refresh import MatrixStore
from tillwise.plans.retain import predict_returns, return_report
from tillwise.plans.segment import segment_and_mine
from tillwise.plans.train import train_and_evaluate
from tillwise.plans.workflow import STAGES, run_stages
from tillwise.runtime import build_session
from tillwise.schemas import INVOICE_FEED, INVOICE_LINES, SEGMENTED_CUSTOMERS
from tillwise.sources.exports import validate_exports
from tillwise.sources.stage_tables import MissingInputError, read_input
from tillwise.streaming.baskets import ProductPairsStream
from tillwise.streaming.customers import CustomerFeaturesStream, CustomerScoresStream
from tillwise.streaming.sales import (
    CleanLinesStream,
    CountryRevenueStream,
    MonthlyRevenueStream,
)

_STREAMS = {
    "clean-lines": CleanLinesStream,
    "monthly-revenue": MonthlyRevenueStream,
    "country-revenue": CountryRevenueStream,
    "customer-features": CustomerFeaturesStream,
    "product-pairs": ProductPairsStream,
    "customer-scores": CustomerScoresStream,
}
_PATH_ARG_HELP = {
    "exports": "folder of headed CSV exports",
    "source": "folder of headed CSV exports, or a .parquet ledger",
    "ledger": "raw invoice lines (.parquet)",
    "feed": "invoice lines with line_id and sent_at (.parquet)",
    "matrix": "customer matrix of stage one",
    "sales": "clean lines of stage one",
    "customers": "labelled customers of stage two",
    "models": "the models folder in the output of choose-models",
    "features": "customers with the ten purchase features",
    "scorer": "file written by fit-scorer",
    "inbox": "folder in which files arrive",
    "output": "where the results go",
}
_MAX_DISPLAY_ROWS = 10


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillwise").setLevel(logging.INFO)
    try:
        with require_convergence() if args.strict else nullcontext():
            result = args.run(build_session(f"tillwise {args.command}"), args)
    except (MissingInputError, ConvergenceWarning) as error:
        parser.exit(2, f"tillwise: {error}\n")
    if result is not None:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


def _build_layout(args: Namespace) -> OutputLayout:
    return OutputLayout(args.output, args.parquet)


def _validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate CSV exports without loading them."""
    return validate_exports(spark, args.exports, args.output)


def _prepare(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stage one: profile and clean the raw lines, and build the customer matrix."""
    return first_customers(
        prepare_customers(spark, args.source, _build_layout(args), args.cutoff)
    )


def _segment(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stage two: segment the customers and mine association rules."""
    return first_customers(
        segment_and_mine(
            spark,
            args.matrix,
            args.sales,
            _build_layout(args),
            args.segments,
            args.radius,
        )
    )


def _train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stage three: fit and evaluate the seven models."""
    return train_and_evaluate(
        spark, args.customers, _build_layout(args), args.seed
    ).orderBy("task", "model")


def _run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run all three stages, or resume an interrupted run."""
    run_stages(spark, args.source, _build_layout(args), args.cutoff, args.start_at)
    return spark.read.csv(
        _build_layout(args).report("model_report"), header=True
    ).orderBy("task", "model")


def _choose_models(spark: SparkSession, args: Namespace) -> DataFrame:
    """Select the best spend regressor and high-value classifier by cross-validation, and save them."""
    return select_models(spark, args.customers, _build_layout(args), args.seed).orderBy(
        "task", "model"
    )


def _score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score customers with the models saved by choose-models."""
    return first_customers(
        score_customers(spark, args.models, args.features, _build_layout(args))
    )


def _predict_returns(spark: SparkSession, args: Namespace) -> DataFrame:
    """Predict which customers buy again after the cutoff."""
    return return_report(
        predict_returns(spark, args.ledger, _build_layout(args), args.cutoff, args.seed)
    )


def _create_matrix(spark: SparkSession, args: Namespace) -> DataFrame:
    """Save a customer matrix that can later be refreshed."""
    store = MatrixStore(spark, args.output)
    store.create(read_input(spark, args.ledger, INVOICE_LINES), args.cutoff)
    return first_customers(store.read())


def _refresh_matrix(spark: SparkSession, args: Namespace) -> DataFrame:
    """Refresh a saved customer matrix from an invoice feed."""
    store = MatrixStore(spark, args.output)
    store.apply(read_input(spark, args.feed, INVOICE_FEED))
    return first_customers(store.read())


def _fit_scorer(spark: SparkSession, args: Namespace) -> None:
    """Fit the segment centers and spend model of the customer-scores stream, and save them as one file."""
    CustomerScorer.fit(read_input(spark, args.customers, SEGMENTED_CUSTOMERS)).save(
        spark, args.output
    )


def _stream(spark: SparkSession, args: Namespace) -> DataFrame:
    job = args.job(spark, args.inbox, args.output, args.files_per_batch, args.interval)
    if isinstance(job, ProductPairsStream):
        query = job.start(
            Assortment.most_popular(
                clean_sales(read_input(spark, args.ledger, INVOICE_LINES))
            )
        )
    elif isinstance(job, CustomerScoresStream):
        query = job.start(args.scorer)
    else:
        query = job.start()
    query.awaitTermination()
    return job.read()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tillwise", description="Customer analytics for retail invoice ledgers."
    )
    parser.set_defaults(strict=False)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *path_args: str, summary: str | None = None
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            name,
            help=summary or handler.__doc__,
            description=summary or handler.__doc__,
        )
        command.set_defaults(run=handler)
        for path_arg in (*path_args, "output"):
            command.add_argument(path_arg, help=_PATH_ARG_HELP[path_arg])
        return command

    add_command("validate", _validate, "exports")
    prepare = add_command("prepare", _prepare, "source")
    segment = add_command("segment", _segment, "matrix", "sales")
    train = add_command("train", _train, "customers")
    run = add_command("run", _run, "source")
    choose = add_command("choose-models", _choose_models, "customers")
    score = add_command("score", _score, "models", "features")
    returns = add_command("predict-returns", _predict_returns, "ledger")
    create = add_command("create-matrix", _create_matrix, "ledger")
    add_command("refresh-matrix", _refresh_matrix, "feed")
    add_command("fit-scorer", _fit_scorer, "customers")

    segment.add_argument(
        "--segments", type=int, default=defaults.SEGMENTS, help="number of clusters"
    )
    segment.add_argument(
        "--radius",
        type=float,
        default=defaults.DBSCAN_RADIUS,
        help="DBSCAN radius, in z-scores",
    )
    run.add_argument("--start-at", choices=STAGES, help="first stage to run")
    for command in (train, choose, returns):
        command.add_argument(
            "--seed",
            type=int,
            default=defaults.SEED,
            help="seed of the split, folds and models",
        )
    for command in (segment, train, run, choose):
        command.add_argument(
            "--strict",
            action="store_true",
            help="stop, not just warn, if a fit does not converge",
        )
    for command in (prepare, run, create, returns):
        command.add_argument(
            "--cutoff",
            type=date.fromisoformat,
            default=defaults.CUTOFF,
            help="first day to predict",
        )
    for command in (prepare, segment, train, run, choose, score, returns):
        command.add_argument(
            "--parquet",
            action="store_true",
            help="save the tables as Parquet instead of CSV",
        )

    side_inputs = {ProductPairsStream: ["ledger"], CustomerScoresStream: ["scorer"]}
    for name, job in _STREAMS.items():
        stream = add_command(
            f"stream-{name}",
            _stream,
            *side_inputs.get(job, []),
            "inbox",
            summary=job.__doc__.splitlines()[0],
        )
        stream.set_defaults(job=job)
        stream.add_argument("--files-per-batch", type=int, default=job.files_per_batch)
        stream.add_argument(
            "--interval",
            help="keep running at this pace, such as '1 minute'; else stop when done",
        )
    return parser
