"""Command-line interface. Run with ``python -m fieldmark COMMAND ...`` or spark-submit."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fieldmark.functions.sampling import SEED
from fieldmark.jobs import loader, scorer, trainer
from fieldmark.layout import check_species
from fieldmark.plans import (
    exploration,
    prediction,
    preparation,
    scoring,
    steps,
    streams,
    training,
)
from fieldmark.session import get_session
from fieldmark.sources.dictionary import read_dictionary_files
from fieldmark.sources.folders import publish_table, require_path
from fieldmark.sources.text import INPUT_FORMATS

QUERY_REGISTRY: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (
        preparation,
        training,
        prediction,
        scoring,
        exploration,
        streams,
        steps,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and name[0] != "_"
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit code is 0 on success, 1 for bad input and 2 for bad arguments."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("fieldmark").setLevel(logging.INFO)
    try:
        args.command(SparkSession.getActiveSession() or get_session(), args)
    except (ValueError, FileNotFoundError, FileExistsError) as error:
        print(f"fieldmark: {error}", file=sys.stderr)
        return 1
    return 0


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit and save the four-model ensemble for one species."""
    options = {
        "form": args.form,
        "replace": args.replace,
        "strict": args.strict,
        "seed": args.seed,
    }
    trainer.train(spark, args.input, args.output, args.species, **options)


def _train_all(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit and save the ensemble of every species that does not have one yet."""
    options = {"form": args.form, "replace": args.replace, "seed": args.seed}
    metrics_df = trainer.train_all_species(spark, args.input, args.output, **options)
    metrics_df.orderBy("species_no").show()


def _predict(spark: SparkSession, args: argparse.Namespace) -> None:
    """Predict new events with saved models and write a result file."""
    options = {
        "form": args.form,
        "replace": args.replace,
        "every_model": args.every_model,
    }
    trainer.predict(spark, args.models, args.input, args.output, **options)


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score result files against the truth, line by line."""
    scores_df = scorer.score_by_position(
        spark, args.results, args.truth, form=args.form
    )
    if num_rejected := scores_df.filter(col("status") != "ok").count():
        raise ValueError(
            f"{num_rejected} of {scores_df.count()} result files were rejected"
        )


def _score_by_id(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score result files against the truth by event id, in any order."""
    scorer.score_by_id(
        spark, args.results, args.truth, form=args.form, strict=args.strict
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load wide text files into a typed Parquet table."""
    for path in args.dictionary:
        require_path(spark, path, "Dictionary")
    fields = read_dictionary_files(spark, args.dictionary)
    summary_df = loader.load_files(
        spark, args.input, fields, args.output, replace=args.replace
    )
    summary_df.orderBy("field_no").show()


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store saved models as the tables that the reports on stored models read."""
    trainer.export_tables(spark, args.models, args.tables, args.replace)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the ready-made jobs on a folder of tables."""
    query = QUERY_REGISTRY[args.job]
    cli_options = {"output": args.output, "species": args.species}
    options = {name: value for name, value in cli_options.items() if value is not None}
    if (
        unsupported_options := options.keys()
        - inspect.signature(query).parameters.keys()
    ):
        raise ValueError(f"{args.job} takes no --{min(unsupported_options)}")
    require_path(spark, args.tables, "Folder of tables")
    result_df = query(spark, args.tables, **options)
    if args.result:
        publish_table(result_df, args.result, args.replace)
    else:
        result_df.show(truncate=False)


def _species(text: str) -> int:
    try:
        return check_species(int(text))
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


_ARGUMENTS = {
    "input": {"help": "a wide file or a folder of them"},
    "output": {"help": "a folder that does not exist yet"},
    "models": {"help": "the output folder of a training run"},
    "species": {"type": _species, "help": "the field of the species' tally, 19 to 952"},
    "results": {"help": "a result file or a folder of them"},
    "truth": {"help": "the file of what was observed"},
    "tables": {"help": "a folder of <name>.parquet tables"},
    "job": {
        "choices": QUERY_REGISTRY,
        "metavar": "job",
        "help": "one of: " + ", ".join(QUERY_REGISTRY),
    },
    "--form": {
        "choices": INPUT_FORMATS,
        "default": "text",
        "help": "how the lines are stored",
    },
    "--replace": {
        "action": "store_true",
        "help": "set existing output aside instead of failing",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on lines that would be left out",
    },
    "--seed": {
        "type": int,
        "default": SEED,
        "help": "the seed of the split and the folds",
    },
    "--every-model": {
        "action": "store_true",
        "help": "also write each member's result file",
    },
    "--dictionary": {
        "nargs": "+",
        "required": True,
        "help": "the dictionaries, in field order",
    },
    "--output": {"help": "where the job puts what it writes"},
    "--species": {
        "type": _species,
        "help": "the field of the species' tally, 19 to 952",
    },
    "--result": {
        "help": "store the job's result here instead of showing its first rows"
    },
}

_COMMANDS = {
    "train": (_train, "input output species --form --replace --strict --seed"),
    "train-all": (_train_all, "input output --form --replace --seed"),
    "predict": (_predict, "models input output --form --replace --every-model"),
    "score": (_score, "results truth --form"),
    "score-by-id": (_score_by_id, "results truth --form --strict"),
    "load": (_load, "input output --dictionary --replace"),
    "export": (_export, "models tables --replace"),
    "run": (_run, "job tables --output --species --result --replace"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fieldmark", description="Species presence on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser
