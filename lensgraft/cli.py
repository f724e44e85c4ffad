"""Train and run picture classifiers on Spark. Every location may be any URI that Spark can read and write."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lensgraft.operators.backbones import BACKBONES
from lensgraft.operators.candidates import Range
from lensgraft.operators.changes import files_as_changes
from lensgraft.operators.classifiers import FAMILIES
from lensgraft.operators.featurize import POOLINGS, Featurizer, Inference
from lensgraft.operators.manifest import class_catalog, get_class_files
from lensgraft.operators.models import Model
from lensgraft.operators.sampling import DEFAULT_SEED, DEFAULT_WEIGHTS, plan_dataset
from lensgraft.operators.search import DEFAULT_PARALLELISM, RANKING_SCORES
from lensgraft.plans import adoption, reports
from lensgraft.plans.corpus import ingest_folders, ingest_listed, pack_photos
from lensgraft.plans.features import build_feature_table, read_feature_table
from lensgraft.plans.scoring import ScoringOutputs, score_holdout, score_remaining
from lensgraft.plans.training import (
    TrainingOutputs,
    TrainingSettings,
    run_experiment,
    run_experiment_on_features,
)
from lensgraft.session import build_session
from lensgraft.sources import storage
from lensgraft.sources.corpus import LAYOUTS, list_entries, live_corpus, read_corpus
from lensgraft.sources.model_store import (
    import_classifier,
    load_model,
    read_saved_models,
    save_model,
)
from lensgraft.sources.networks import NetworkTable, read_backbones, read_networks
from lensgraft.sources.run_table import read_runs
from lensgraft.sources.tables import SCHEMAS, read_table
from lensgraft.sources.text_lines import read_lines
from lensgraft.streaming import runs, uploads
from lensgraft.streaming.feeds import read_feed

Summary = dict[str, Any]

_FAMILY_BY_ALIAS = {family.word: name for name, family in FAMILIES.items()}
# Per table that a stream keeps current: the columns of its feed, how to open the table, and the job.
_STREAMING_TABLES = {
    "corpus": (SCHEMAS["image_uploads"], live_corpus, uploads.upsert_corpus),
    "class-counts": (
        SCHEMAS["image_uploads"],
        uploads.class_counts,
        uploads.count_class_changes,
    ),
    "run-metrics": (
        runs.DAILY_METRICS_INPUT,
        runs.daily_metrics,
        runs.track_daily_metrics,
    ),
    "run-auroc": (runs.AUROC_INPUT, runs.running_auroc, runs.track_auroc),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print a summary of it as a line of JSON."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("lensgraft").setLevel(logging.INFO)
    spark = build_session(
        f"lensgraft {args.command}",
        dict(setting.split("=", 1) for setting in args.conf),
    )
    storage.require_disjoint_paths(spark, args.source, args.output)
    print(json.dumps(args.run(spark, args), default=str))


def plan(spark: SparkSession, args: Namespace) -> Summary:
    """Without opening a file, write a tree's class catalog and what training and scoring would use each file for."""
    entries = list_entries(spark, args.source)
    catalog = storage.overwrite_table(class_catalog(entries), f"{args.output}/classes")
    uses = plan_dataset(
        get_class_files(entries),
        args.images_per_class,
        args.count,
        tuple(args.weights),
        args.folds,
        args.seed,
    )
    manifest = storage.overwrite_table(uses, f"{args.output}/manifest")
    return {
        "n_classes": catalog.count(),
        **dict(manifest.groupBy("stage").count().collect()),
    }


def ingest(spark: SparkSession, args: Namespace) -> Summary:
    """Check the pictures of a tree of class folders and pack them into one table."""
    if args.listing:
        entries = storage.read_parquet(spark, args.listing, SCHEMAS["folder_entries"])
        packed = ingest_listed(entries, args.source, args.output, args.on_invalid)
    else:
        packed = ingest_folders(
            spark, args.source, args.output, args.on_invalid, args.layout
        )
    return {"n_pictures": packed.count()}


def pack(spark: SparkSession, args: Namespace) -> Summary:
    """Pack the photos of class folders, a table or a feed into one table, and report the files that are none."""
    listing = (
        storage.read_parquet(spark, args.listing, SCHEMAS["folder_entries"])
        if args.listing
        else None
    )
    read = {"table": storage.read_parquet, "feed": read_feed}.get(args.layout)
    source = (
        read(spark, args.source, SCHEMAS["photo_files"])
        if read and not listing
        else args.source
    )
    counts = dict(
        pack_photos(spark, source, args.output, listing)
        .groupBy("decoded")
        .count()
        .collect()
    )
    return {"n_photos": counts.get(True, 0), "n_rejected": counts.get(False, 0)}


def featurize(spark: SparkSession, args: Namespace) -> Summary:
    """Store every picture's vector under each of the featurizers."""
    featurizers = [_load_featurizer(spark, args, name) for name in args.featurizers]
    return {
        "n_vectors": build_feature_table(
            _load_corpus(spark, args), [featurizers], args.output
        ).count()
    }


def train(spark: SparkSession, args: Namespace) -> Summary:
    """Cross-validate featurizers and classifiers on a two-class corpus, save the winner and record the run."""
    ranges = {
        axis: Range(*given)
        for axis in _get_range_names()
        if (given := getattr(args, axis))
    }
    space = {
        family: {
            name: ranges[axis]
            for name, axis in FAMILIES[family].axes.items()
            if axis in ranges
        }
        for family in map(_FAMILY_BY_ALIAS.get, args.classifiers)
    }
    settings = TrainingSettings(
        space,
        images_per_class=args.images_per_class,
        weights=tuple(args.weights),
        folds=args.folds,
        seed=args.seed,
        rank_by=args.rank_by,
        areas_from_margin=args.areas_from_margin,
        parallelism=args.parallelism,
    )
    featurizers = [_load_featurizer(spark, args, name) for name in args.featurizers]
    outputs = TrainingOutputs.under(args.output, resumable=True)
    if args.from_features:
        by_name = {featurizer.name: featurizer for featurizer in featurizers}
        result = run_experiment_on_features(
            read_feature_table(spark, args.source), by_name, settings, outputs
        )
    else:
        result = run_experiment(
            spark, _load_corpus(spark, args), featurizers, settings, outputs
        )
    return {"model_path": result.model_path, **result.record.first().asDict()}


def score(spark: SparkSession, args: Namespace) -> Summary:
    """Classify a slice of each class with a saved model, export it as CSV and archive it."""
    model = _load_model(spark, args) if args.tables else args.model
    files = _load_corpus(spark, args)
    outputs = ScoringOutputs.under(args.output)
    skip_used = not args.include_used
    result = score_holdout(
        spark,
        files,
        model,
        args.offset,
        args.count,
        outputs,
        skip_used,
        _get_inference_config(args),
    )
    return {
        "model": result.model_name,
        "n_scored": result.predictions.count(),
        "seconds": result.elapsed_seconds,
    }


def score_all(spark: SparkSession, args: Namespace) -> Summary:
    """Classify every file of a corpus that the output has no result for yet."""
    return {
        "n_added": score_remaining(
            spark, _load_corpus(spark, args), _load_model(spark, args), args.output
        )
    }


def score_uploads(spark: SparkSession, args: Namespace) -> Summary:
    """Classify the pictures of a feed of uploads as they arrive."""
    feed = read_feed(spark, args.source, SCHEMAS["image_uploads"])
    table = f"{args.output}/table"
    uploads.score_uploads(
        feed, _load_model(spark, args), table, f"{args.output}/checkpoint", args.every
    ).awaitTermination()
    return {"n_rows": uploads.read_scored_uploads(spark, table).count()}


def follow(spark: SparkSession, args: Namespace) -> Summary:
    """Keep a table current from a feed of uploads or of test predictions."""
    columns, open_table, job = _STREAMING_TABLES[args.keep]
    table = open_table(spark, f"{args.output}/table")
    if args.keep == "corpus" and args.start_from and not table.has_base():
        table.replace(files_as_changes(read_corpus(spark, args.start_from, "table")))
    job(
        read_feed(spark, args.source, columns),
        table,
        f"{args.output}/checkpoint",
        args.every,
    ).awaitTermination()
    return {"n_rows": table.read().count(), "expired_folders": table.expired()}


def record_runs(spark: SparkSession, args: Namespace) -> Summary:
    """Add to a run table the finished runs of a folder of tables that it does not hold yet."""
    tables = (
        read_table(spark, args.source, name)
        for name in ("experiments", "scored_images", "fold_predictions")
    )
    reports.record_finished_runs(*tables, args.output)
    return {"n_runs": read_runs(spark, args.output).count()}


def import_model(spark: SparkSession, args: Namespace) -> Summary:
    """Save a bare MLlib classifier together with its featurizer and class names, ready for scoring."""
    model = import_classifier(
        spark,
        args.source,
        _load_featurizer(spark, args, args.featurizer),
        args.class_names,
    )
    return {"model_path": save_model(spark, model, args.output)}


def import_classifiers(spark: SparkSession, args: Namespace) -> Summary:
    """Complete every bare MLlib classifier of a folder with its network, and score a corpus with each."""
    networks = NetworkTable(read_table(spark, args.tables, "networks"))
    files = read_corpus(spark, args.corpus, args.layout)
    outputs = adoption.AdoptionOutputs.under(args.output)
    scored = adoption.import_classifiers(
        spark, args.source, networks, files, outputs, args.class_names
    )
    return dict(scored.groupBy("model_name").count().collect())


def import_logs(spark: SparkSession, args: Namespace) -> Summary:
    """Load the appended CSV logs of earlier training runs into one table."""
    return {
        "n_records": reports.import_log_files(spark, args.source, args.output).count()
    }


def import_exports(spark: SparkSession, args: Namespace) -> Summary:
    """Load the merged prediction files of earlier scoring runs into one table."""
    lines = read_lines(spark, args.source, "export_id")
    stored = reports.import_exports(
        lines, f"{args.output}/predictions", f"{args.output}/rejected"
    )
    return {"n_predictions": stored.count()}


def _load_corpus(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_corpus(spark, args.source, args.layout)


def _load_featurizer(spark: SparkSession, args: Namespace, name: str) -> Featurizer:
    if name in POOLINGS:
        return POOLINGS[name]
    if name in BACKBONES and args.backbones:
        return read_backbones(
            spark, args.backbones, [name], _get_inference_config(args)
        )[0]
    if args.tables:
        return replace(
            read_networks(read_table(spark, args.tables, "networks"), [name])[0],
            inference=_get_inference_config(args),
        )
    raise ValueError(
        f"Featurizer {name!r} is not built in; say where it is with --backbones or --tables"
    )


def _load_model(spark: SparkSession, args: Namespace) -> Model:
    if not args.tables:
        return load_model(spark, args.model, _get_inference_config(args))
    tables = (
        read_table(spark, args.tables, name) for name in ("saved_models", "networks")
    )
    (model,) = read_saved_models(*tables, [args.model])
    return replace(
        model,
        featurizer=replace(model.featurizer, inference=_get_inference_config(args)),
    )


def _get_inference_config(args: Namespace) -> Inference:
    return Inference(args.batch_size, tuple(args.providers))


def _get_range_names() -> list[str]:
    return [axis for family in FAMILIES.values() for axis in family.axes.values()]


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="lensgraft", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add(
        run: Callable, source: str, *shared: Callable[[ArgumentParser], None]
    ) -> Callable:
        """Declare a command that reads ``source`` and writes an output, and return how to add further options."""
        command = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        command.add_argument("source", help=source)
        command.add_argument("output", help="the folder to write into")
        command.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        for add_options in shared:
            add_options(command)
        return command.add_argument

    corpus = "the corpus"
    feed = "the folder that Parquet files arrive in"
    names = f"any of {', '.join([*BACKBONES, *POOLINGS])}, or a network of --tables"
    listing = "path, is_dir and size_bytes of the files in the class folders, so that they need not be listed"

    option = add(plan, "a tree of class folders", _split_options)
    option(
        "--count",
        type=int,
        default=0,
        help="how many further files of each class are to be scored",
    )

    option = add(ingest, corpus, _corpus_options)
    option(
        "--on-invalid",
        choices=("error", "drop"),
        default="error",
        help="what to do with undecodable files",
    )
    option("--listing", metavar="TABLE", help=listing)

    option = add(pack, "class folders, or a table or feed of path and content")
    option("--layout", choices=("folders", "table", "feed"), default="folders")
    option("--listing", metavar="TABLE", help=listing)

    option = add(featurize, corpus, _corpus_options, _featurizer_options)
    option("--featurizers", nargs="+", required=True, metavar="NAME", help=names)

    option = add(
        train,
        corpus,
        _corpus_options,
        _featurizer_options,
        _split_options,
        _search_options,
    )
    option("--featurizers", nargs="+", required=True, metavar="NAME", help=names)
    option(
        "--from-features",
        action="store_true",
        help="the source is the output of the command featurize",
    )
    option(
        "--areas-from-margin",
        action="store_true",
        help="give a LinearSVC winner test areas other than 0",
    )

    option = add(score, corpus, _corpus_options, _model_options)
    option(
        "--offset",
        type=int,
        default=0,
        help="how many files to pass over in each class",
    )
    option(
        "--count",
        type=int,
        required=True,
        help="how many files to take from each class",
    )
    option(
        "--include-used",
        action="store_true",
        help="also score files that the model's training run was given",
    )

    add(score_all, corpus, _corpus_options, _model_options)
    add(score_uploads, feed, _model_options, _stream_options)

    option = add(follow, feed, _stream_options)
    option(
        "--keep",
        choices=_STREAMING_TABLES,
        required=True,
        help="the table to keep current",
    )
    option(
        "--start-from",
        metavar="TABLE",
        help="the packed corpus that a new live corpus begins with",
    )

    add(
        record_runs,
        "a folder with the tables experiments, scored_images and fold_predictions",
    )

    option = add(import_model, "the folder of an MLlib classifier", _featurizer_options)
    option("--featurizer", required=True, metavar="NAME", help=names)
    option("--class-names", nargs=2, required=True, metavar=("CLASS0", "CLASS1"))

    option = add(
        import_classifiers,
        "a folder of MLlib classifiers named <network>_<family>",
        _corpus_options,
    )
    option("--corpus", required=True, help="the corpus to score")
    option(
        "--tables",
        required=True,
        metavar="FOLDER",
        help="a folder with the table networks",
    )
    option("--class-names", nargs=2, default=("0", "1"), metavar=("CLASS0", "CLASS1"))

    add(import_logs, "a log file, a folder of them or a pattern")
    add(import_exports, "an exported file, a folder of them or a pattern")
    return parser


def _corpus_options(command: ArgumentParser) -> None:
    layouts = "class folders; class folders as raw pixels from Spark's image source; a packed table; a live corpus"
    command.add_argument("--layout", choices=LAYOUTS, default="folders", help=layouts)


def _featurizer_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--backbones",
        metavar="FOLDER",
        help="a folder of model files such as vgg16.onnx",
    )
    command.add_argument(
        "--tables", metavar="FOLDER", help="a folder with the table networks"
    )
    _add_inference_options(command)


def _model_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--model", required=True, help="a model's folder, or with --tables its name"
    )
    command.add_argument(
        "--tables",
        metavar="FOLDER",
        help="a folder with the tables saved_models and networks",
    )
    _add_inference_options(command)


def _add_inference_options(command: ArgumentParser) -> None:
    option = command.add_argument_group("inference").add_argument
    option(
        "--batch-size",
        type=int,
        default=Inference.batch_size,
        help="how many pictures a network gets at once",
    )
    option(
        "--providers",
        nargs="+",
        default=Inference.providers,
        help="ONNX Runtime's execution providers, best first",
    )


def _split_options(command: ArgumentParser) -> None:
    option = command.add_argument_group("split").add_argument
    option(
        "--images-per-class",
        type=int,
        default=0,
        metavar="N",
        help="take the first N of each class; 0 takes all",
    )
    option(
        "--weights",
        type=float,
        nargs=2,
        default=DEFAULT_WEIGHTS,
        metavar=("TRAIN", "TEST"),
    )
    option("--folds", type=int, default=3)
    option("--seed", type=int, default=DEFAULT_SEED)


def _search_options(command: ArgumentParser) -> None:
    option = command.add_argument_group(
        "search", "A parameter without a range keeps MLlib's default."
    ).add_argument
    option("--classifiers", nargs="+", required=True, choices=_FAMILY_BY_ALIAS)
    for axis in _get_range_names():
        option(
            f"--{axis.replace('_', '-')}",
            type=float,
            nargs=3,
            metavar=("MIN", "MAX", "NUM"),
        )
    option(
        "--rank-by",
        choices=RANKING_SCORES,
        default="raw_prediction",
        help="the score whose AUROC decides",
    )
    option(
        "--parallelism",
        type=int,
        default=DEFAULT_PARALLELISM,
        help="how many fits share the cluster",
    )


def _stream_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '1 minute'; without it, catch up and end",
    )
