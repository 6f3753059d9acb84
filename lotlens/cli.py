"""Command-line interface with one subcommand per job, each taking its input and output paths."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from lotlens.catalog import get_all_queries
from lotlens.diagnostics.ablation import ablate_features
from lotlens.diagnostics.jobs import HealthChecks, Thresholds, run_diagnostics
from lotlens.evaluation.jobs import write_model_comparison
from lotlens.features.jobs import write_features
from lotlens.features.sales import SaleRules
from lotlens.features.table import FeatureRules
from lotlens.ingest import jobs as ingest_jobs
from lotlens.ingest.roll_store import RollStore
from lotlens.labeling.jobs import label_panel
from lotlens.labeling.labels import PeerRules
from lotlens.models import boosted_job, linear_job
from lotlens.models.forecast import forecast_labels
from lotlens.models.linear_scoring import score_with_linear_models
from lotlens.models.metrics import Scoring
from lotlens.models.out_of_fold import predict_out_of_fold
from lotlens.models.shelf import ModelShelf
from lotlens.models.training import Training
from lotlens.panel.jobs import merge_panel
from lotlens.plans.rebuild import RebuildPipeline
from lotlens.sampling.draws import SEED
from lotlens.serving import jobs as serving_jobs
from lotlens.serving.lots import DEMO_SIZE
from lotlens.serving.profiles import find_profile, write_profiles
from lotlens.session import session_builder
from lotlens.sources.external import read_external
from lotlens.sources.raw import RollFormat, RollSource, SalesFormat, SalesSource
from lotlens.storage import files
from lotlens.storage.workspace import write_table
from lotlens.streaming.arrivals import read_file_stream
from lotlens.streaming.base import StreamJob
from lotlens.streaming.lots import LookupStream, PeerScreenStream, ScoringStream
from lotlens.streaming.rolls import PanelStream, RollStream
from lotlens.streaming.sales import LotSalesStream, MonthlySalesStream
from lotlens.tuning.default_space import default_search_space
from lotlens.tuning.saves import summarize_progress
from lotlens.tuning.search import Retune, read_search_checkpoints

Command = Callable[[SparkSession, Namespace], object]


def _years(text: str) -> tuple[int, ...]:
    return tuple(sorted(set(map(int, text.split(",")))))


_OPTIONS = {
    "rolls": {"help": "raw roll lines"},
    "roll-format": {
        "choices": list(RollFormat),
        "type": RollFormat,
        "default": RollFormat.TABLE,
    },
    "sheets": {"help": "raw sales sheets"},
    "sheet-format": {
        "choices": list(SalesFormat),
        "type": SalesFormat,
        "default": SalesFormat.TABLE,
    },
    "delimiter": {"default": ",", "help": "delimiter of sheet exports"},
    "records": {
        "help": "the output of load-rolls, or a Parquet table of records with a record_id"
    },
    "panel": {"help": "the wide panel"},
    "labelled": {"help": "the labelled table"},
    "lots": {"help": "the lots to score, in the layout of the labelled table"},
    "sales": {"help": "the clean sales"},
    "boroughs": {"help": "the table of borough names"},
    "scores": {"help": "a table of held-out class probabilities"},
    "search-space": {
        "help": "a table of parameter values to try instead of the built-in grids"
    },
    "models": {"help": "the folder of saved models, searches and parameters"},
    "output": {"help": "where to write"},
    "threshold-pct": {
        "type": float,
        "default": PeerRules.threshold_pct,
        "help": "half width of the fair band",
    },
    "min-group-size": {"type": int, "default": PeerRules.min_group_size},
    "level": {
        "action": "append",
        "help": "comma-separated peer columns; repeat from finest to coarsest",
    },
    "min-price": {
        "type": float,
        "default": SaleRules.min_price,
        "help": "lowest price of a sale that counts",
    },
    "cutoff-year": {
        "type": int,
        "help": "last year whose sales count; by default the last history year",
    },
    "history-years": {
        "type": _years,
        "help": "comma-separated years that the features look back on",
    },
    "keep-unknown": {
        "action": "store_true",
        "help": "also cover the lots that have no class",
    },
    "features": {
        "help": "the output of the features job, to train on instead of --labelled and --sales"
    },
    "candidates": {"type": int, "help": "how many combinations a search tries"},
    "folds": {"type": int, "default": Training.n_folds},
    "scoring": {"choices": list(Scoring), "type": Scoring, "default": Training.scoring},
    "subsample": {"type": int, "help": "how many training rows a search uses"},
    "low-importance": {
        "type": int,
        "default": Thresholds.low_importance,
        "help": "fewer splits count as near zero",
    },
    "max-f1-gap": {"type": float, "default": Thresholds.max_f1_gap},
    "max-correlation": {"type": float, "default": Thresholds.max_correlation},
    "borderline": {
        "type": float,
        "default": Thresholds.borderline,
        "help": "lower confidence counts as borderline",
    },
    "low-coverage-pct": {"type": float, "default": Thresholds.low_coverage_pct},
    "profiles": {"help": "the output of profile-lots"},
    "bbl": {"help": "the key of one lot"},
    "retune": {"choices": list(Retune), "type": Retune, "default": Retune.CACHED},
    "family": {
        "default": boosted_job.FAMILY,
        "help": "the grid of the search space to use",
    },
    "size": {"type": int, "default": DEMO_SIZE},
    "seed": {"type": int, "default": SEED},
    "arrivals": {"help": "the folder in which Parquet files arrive"},
    "files-per-batch": {"type": int},
    "interval": {
        "help": "keep running at this interval, such as '5 minutes'; otherwise stop when caught up"
    },
    "name": {
        "choices": sorted(get_all_queries()),
        "metavar": "QUERY",
        "help": "one of: %(choices)s",
    },
    "data": {"help": "a folder of <table>.parquet"},
}
# Maps each option that points to a Parquet table to the table whose schema it follows.
_TABLE_OPTIONS = {
    "records": "assessments",
    "panel": "lot_panel",
    "labelled": "labeled_lots",
    "lots": "labeled_lots",
    "sales": "property_sales",
    "boroughs": "boroughs",
    "scores": "holdout_scores",
    "search_space": "search_space",
}
_ROLL_SOURCE_OPTIONS = "rolls roll-format?"
_SALES_SOURCE_OPTIONS = "sheets sheet-format? delimiter?"
_PEER_RULE_OPTIONS = "threshold-pct? min-group-size? level?"
_SALE_RULE_OPTIONS = "min-price? cutoff-year?"
_FEATURE_RULE_OPTIONS = f"{_SALE_RULE_OPTIONS} history-years?"
_SEARCH_OPTIONS = "search-space? retune? seed? candidates? folds? scoring?"
_TRAINING_OPTIONS = (
    f"labelled? sales? features? models {_SEARCH_OPTIONS} {_FEATURE_RULE_OPTIONS}"
)
_STREAM_OPTIONS = "arrivals output files-per-batch? interval?"

_COMMANDS: list[tuple[Command, list[str]]] = []


def _command(*options: str) -> Callable[[Command], Command]:
    """Register a subcommand with the given ``_OPTIONS`` keys. A trailing '?' marks an option as optional."""

    def register(handler: Command) -> Command:
        _COMMANDS.append((handler, " ".join(options).split()))
        return handler

    return register


def _table(spark: SparkSession, args: Namespace, option: str) -> DataFrame | None:
    """Read the table that ``option`` points to, or return None if the option is not set."""
    path = getattr(args, option)
    return read_external(spark, path, like=_TABLE_OPTIONS[option]) if path else None


def _build_peer_rules(args: Namespace) -> PeerRules:
    levels = (
        tuple(tuple(level.split(",")) for level in args.level)
        if args.level
        else PeerRules.levels
    )
    return PeerRules(args.threshold_pct, args.min_group_size, levels)


def _build_feature_rules(args: Namespace) -> FeatureRules:
    years = getattr(args, "history_years", None) or FeatureRules.history_years
    return FeatureRules(SaleRules(args.min_price, args.cutoff_year or years[-1]), years)


def _build_thresholds(args: Namespace) -> Thresholds:
    return Thresholds(
        **{
            field.name: getattr(args, field.name)
            for field in fields(Thresholds)
            if field.name in args
        }
    )


def _build_training(spark: SparkSession, args: Namespace) -> Training:
    if bool(args.labelled) == bool(args.features):
        raise SystemExit("give either --labelled or --features")
    return Training(
        _table(spark, args, "labelled"),
        _table(spark, args, "sales"),
        (
            _table(spark, args, "search_space")
            if args.search_space
            else default_search_space(spark)
        ),
        retune=args.retune,
        seed=args.seed,
        rules=_build_feature_rules(args),
        features_dir=args.features,
        n_candidates=args.candidates,
        n_folds=args.folds,
        scoring=args.scoring,
        subsample_size=getattr(args, "subsample", None),
    )


def _require_latest_version(spark: SparkSession, args: Namespace, kind: str) -> str:
    version = ModelShelf(spark, args.models, kind).latest()
    if version is None:
        raise SystemExit(f"{args.models} has no {kind} model; run train-{kind} first")
    return version


def _scorer(spark: SparkSession, args: Namespace) -> boosted_job.Scorer:
    return boosted_job.Scorer.load(
        spark,
        _require_latest_version(spark, args, boosted_job.KIND),
        _table(spark, args, "sales"),
    )


def _run_stream(job: StreamJob, args: Namespace) -> None:
    input_stream = read_file_stream(
        job.spark, args.arrivals, job.source_table, args.files_per_batch
    )
    job.start(input_stream, args.interval).awaitTermination()


@_command(_ROLL_SOURCE_OPTIONS, "output")
def _load_rolls(spark: SparkSession, args: Namespace) -> None:
    """Load raw rolls into one Parquet output per fiscal year, skipping completed years."""
    completed_years = RollStore(spark, args.output).finished_years()
    ingest_jobs.load_rolls(
        RollSource(args.rolls, args.roll_format).lines(spark, completed_years),
        args.output,
    )


@_command(_ROLL_SOURCE_OPTIONS, "output")
def _audit_rolls(spark: SparkSession, args: Namespace) -> None:
    """Count each roll file's lines by outcome and quarantine the rejected lines."""
    lines = RollSource(args.rolls, args.roll_format).lines(spark)
    write_table(
        ingest_jobs.audit_rolls(lines, f"{args.output}/quarantine"),
        f"{args.output}/audit",
    )


@_command(_SALES_SOURCE_OPTIONS, "output")
def _load_sales(spark: SparkSession, args: Namespace) -> None:
    """Clean raw sales sheets and load them into one table of market sales."""
    ingest_jobs.load_sales(
        SalesSource(args.sheets, args.sheet_format, args.delimiter).sheets(spark),
        args.output,
    )


@_command("records output")
def _merge_panel(spark: SparkSession, args: Namespace) -> None:
    """Build the wide panel by joining each current record to its lot's values from prior years."""
    store = RollStore(spark, args.records)
    merge_panel(
        store.read() if store.finished_years() else _table(spark, args, "records"),
        args.output,
    )


@_command("panel output", _PEER_RULE_OPTIONS)
def _label(spark: SparkSession, args: Namespace) -> None:
    """Label every lot relative to its peer group, for all years."""
    label_panel(_table(spark, args, "panel"), args.output, _build_peer_rules(args))


@_command("labelled sales? output keep-unknown?", _FEATURE_RULE_OPTIONS)
def _features(spark: SparkSession, args: Namespace) -> None:
    """Write the feature table, the feature list and the fitted encoders."""
    labelled = _table(spark, args, "labelled")
    sales = _table(spark, args, "sales")
    write_features(
        labelled,
        sales,
        args.output,
        rules=_build_feature_rules(args),
        keep_unknown=args.keep_unknown,
    )


@_command(
    _ROLL_SOURCE_OPTIONS,
    _SALES_SOURCE_OPTIONS,
    "output",
    _PEER_RULE_OPTIONS,
    _FEATURE_RULE_OPTIONS,
)
def _rebuild(spark: SparkSession, args: Namespace) -> None:
    """Run the pipeline from raw rolls and sales to features, resuming any previous run."""
    rolls = RollSource(args.rolls, args.roll_format)
    sales = SalesSource(args.sheets, args.sheet_format, args.delimiter)
    RebuildPipeline(
        spark,
        rolls,
        sales,
        args.output,
        _build_peer_rules(args),
        _build_feature_rules(args),
    ).run()


@_command(_TRAINING_OPTIONS, "subsample?")
def _train_linear(spark: SparkSession, args: Namespace) -> None:
    """Tune, train, compare and save the three linear models."""
    linear_job.train_linear_models(_build_training(spark, args), args.models).show()


@_command(_TRAINING_OPTIONS, "subsample? family?")
def _train_boosted(spark: SparkSession, args: Namespace) -> None:
    """Tune, train, evaluate and save the boosted model."""
    boosted_job.train_boosted_model(
        _build_training(spark, args), args.models, args.family
    )


@_command(_TRAINING_OPTIONS, "output")
def _predict_out_of_fold(spark: SparkSession, args: Namespace) -> None:
    """Write out-of-fold predictions for every lot, refitting the components in each fold."""
    predict_out_of_fold(_build_training(spark, args), args.models, args.output)


@_command("models")
def _search_status(spark: SparkSession, args: Namespace) -> None:
    """Show the progress of the hyperparameter searches in a model directory."""
    summarize_progress(
        read_search_checkpoints(spark, f"{args.models}/*/searches")
    ).orderBy("model_key").show(truncate=False)


@_command("lots sales? models output")
def _score(spark: SparkSession, args: Namespace) -> None:
    """Score lots with the latest boosted model and write their class probabilities."""
    write_table(_scorer(spark, args).score(_table(spark, args, "lots")), args.output)


@_command("labelled sales? models output")
def _score_linear(spark: SparkSession, args: Namespace) -> None:
    """Score lots with the latest linear models and write the scores and per-class test metrics."""
    labelled = _table(spark, args, "labelled")
    sales = _table(spark, args, "sales")
    score_with_linear_models(
        labelled,
        sales,
        _require_latest_version(spark, args, linear_job.KIND),
        args.output,
    )


@_command("labelled sales? models output history-years? cutoff-year? borderline?")
def _forecast(spark: SparkSession, args: Namespace) -> None:
    """Forecast next year's labels with the latest boosted model."""
    labelled = _table(spark, args, "labelled")
    sales = _table(spark, args, "sales")
    options = (args.history_years, args.cutoff_year, args.borderline)
    write_table(
        forecast_labels(
            labelled,
            sales,
            _require_latest_version(spark, args, boosted_job.KIND),
            *options,
        ),
        args.output,
    )


@_command("labelled sales? models output low-importance? max-correlation?")
def _ablate(spark: SparkSession, args: Namespace) -> None:
    """Measure the effect of dropping unused, collinear or sale features from the latest boosted model."""
    labelled = _table(spark, args, "labelled")
    sales = _table(spark, args, "sales")
    version = _require_latest_version(spark, args, boosted_job.KIND)
    write_table(
        ablate_features(labelled, sales, version, _build_thresholds(args)), args.output
    ).show()


@_command("scores output")
def _compare_models(spark: SparkSession, args: Namespace) -> None:
    """Rank the models in a table of held-out scores and write the ranking as CSV."""
    write_model_comparison(_table(spark, args, "scores"), args.output)


@_command(
    "labelled? sales? models output low-importance? max-f1-gap? max-correlation? borderline? low-coverage-pct?"
)
def _diagnose(spark: SparkSession, args: Namespace) -> None:
    """Run the six health checks, skipping those whose input is missing."""
    labelled, sales = (
        _table(spark, args, option) if path and files.exists(spark, path) else None
        for option, path in (("labelled", args.labelled), ("sales", args.sales))
    )
    checks = HealthChecks(spark, labelled, sales, args.models, _build_thresholds(args))
    run_diagnostics(checks, args.output).drop("details").show()


@_command("labelled boroughs output")
def _export_summary(spark: SparkSession, args: Namespace) -> None:
    """Export the JSON summary for the dashboard's borough pages."""
    serving_jobs.export_summary(
        _table(spark, args, "labelled"), _table(spark, args, "boroughs"), args.output
    )


@_command("labelled output size? seed?")
def _export_examples(spark: SparkSession, args: Namespace) -> None:
    """Export the JSON list of example lots for the lookup page."""
    serving_jobs.export_demo_lots(
        _table(spark, args, "labelled"), args.output, args.size, args.seed
    )


@_command("labelled boroughs output")
def _profile_lots(spark: SparkSession, args: Namespace) -> None:
    """Precompute and write every lot's full profile for the lookup page."""
    write_profiles(
        _table(spark, args, "labelled"), _table(spark, args, "boroughs"), args.output
    )


@_command("profiles bbl")
def _lookup(spark: SparkSession, args: Namespace) -> None:
    """Print the stored profile of one lot as JSON."""
    profile = find_profile(spark, args.profiles, args.bbl)
    if profile is None:
        raise SystemExit(f"lot {args.bbl!r} was not found")
    print(json.dumps(profile.asDict(), indent=2))


@_command(_STREAM_OPTIONS)
def _stream_rolls(spark: SparkSession, args: Namespace) -> None:
    """Load incoming roll lines into one output per fiscal year."""
    _run_stream(RollStream(spark, args.output), args)


@_command(_STREAM_OPTIONS)
def _stream_panel(spark: SparkSession, args: Namespace) -> None:
    """Update the wide panel as yearly records arrive."""
    _run_stream(PanelStream(spark, args.output), args)


@_command(_STREAM_OPTIONS, _SALE_RULE_OPTIONS)
def _stream_lot_sales(spark: SparkSession, args: Namespace) -> None:
    """Update per-lot sales aggregates as sales arrive."""
    _run_stream(
        LotSalesStream(spark, args.output, _build_feature_rules(args).sales), args
    )


@_command(_STREAM_OPTIONS)
def _stream_monthly_sales(spark: SparkSession, args: Namespace) -> None:
    """Update sales volume by borough and month as sales arrive."""
    _run_stream(MonthlySalesStream(spark, args.output), args)


@_command(_STREAM_OPTIONS, "labelled")
def _stream_peer_screen(spark: SparkSession, args: Namespace) -> None:
    """Compare incoming records with the medians for their borough and building class."""
    _run_stream(
        PeerScreenStream(spark, args.output, _table(spark, args, "labelled")), args
    )


@_command(_STREAM_OPTIONS, "labelled boroughs")
def _stream_lookups(spark: SparkSession, args: Namespace) -> None:
    """Process each incoming lookup request once."""
    _run_stream(
        LookupStream(
            spark,
            args.output,
            _table(spark, args, "labelled"),
            _table(spark, args, "boroughs"),
        ),
        args,
    )


@_command(_STREAM_OPTIONS, "sales? models")
def _stream_scores(spark: SparkSession, args: Namespace) -> None:
    """Score incoming lots with the latest boosted model."""
    _run_stream(ScoringStream(spark, args.output, _scorer(spark, args)), args)


@_command("name data output?")
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query against a data directory and write the result as Parquet or show its first rows."""
    result = get_all_queries()[args.name](spark, args.data)
    if args.output:
        write_table(result, args.output)
    else:
        result.show()


def build_parser() -> ArgumentParser:
    """Build the argument parser with all registered subcommands."""
    parser = ArgumentParser(
        prog="lotlens", description="Peer-relative analysis of property tax rolls."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in _COMMANDS:
        name = handler.__name__.strip("_").replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            flag = option.removesuffix("?")
            subparser.add_argument(
                f"--{flag}", required=flag == option, **_OPTIONS[flag]
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lotlens").setLevel(logging.INFO)
    args.run(session_builder().getOrCreate(), args)
