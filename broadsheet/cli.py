"""Run the batch jobs from a shell or with spark-submit."""

import argparse
import json
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from broadsheet.operators.splitting import SEED
from broadsheet.plans import chain, explore, preprocess, scoring, training
from broadsheet.plans.resume import ResumablePreprocess
from broadsheet.roles import ColumnRoles
from broadsheet.sources.csv import CsvExtract
from broadsheet.sources.tables import is_parquet, write_table
from broadsheet.sources.workspace import materialize


def _load_roles(spark: SparkSession, args: argparse.Namespace) -> ColumnRoles:
    if args.roles is None:
        return ColumnRoles(target=args.target, ids=args.ids)
    path = args.roles
    roles_df = (
        spark.read.parquet(path)
        if is_parquet(path)
        else spark.read.csv(path, header=True)
    )
    return ColumnRoles.from_table(roles_df, args.target, args.ids)


def _run_suggest_roles(spark: SparkSession, args: argparse.Namespace) -> dict:
    extract = CsvExtract(spark, args.input)
    roles_df = materialize(
        explore.suggest_roles(extract.records(), ColumnRoles().text(extract.types))
    )
    if is_parquet(args.output):
        roles_df.write.parquet(args.output)
    else:
        roles_df.write.csv(args.output, header=True)
    return dict(roles_df.groupBy("column_role").count().collect())


def _profile(spark: SparkSession, args: argparse.Namespace) -> dict:
    profile_df = write_table(
        explore.profile_text(spark, args.input, _load_roles(spark, args)), args.output
    )
    return dict(profile_df.groupBy("kind").count().collect())


def _run_vocabulary(spark: SparkSession, args: argparse.Namespace) -> dict:
    records_df = CsvExtract(spark, args.input).records()
    vocabulary_df = explore.extract_vocabulary(
        records_df, args.output, _load_roles(spark, args)
    )
    return {"n_columns": vocabulary_df.select("column_name").distinct().count()}


def _run_preprocess(spark: SparkSession, args: argparse.Namespace) -> dict:
    roles = _load_roles(spark, args)
    if not args.resumable:
        preprocess.preprocess(spark, args.input, args.vocabulary, args.output, roles)
        return {"examples": args.output}
    job = ResumablePreprocess(spark, args.output)
    n_files = job.run(args.input, args.vocabulary, roles)
    return {"examples": job.examples_path(), "n_files_encoded": n_files}


def _run_train(spark: SparkSession, args: argparse.Namespace) -> dict:
    job = (
        training.train_evaluate_perceptron
        if args.perceptron
        else training.train_evaluate
    )
    evaluation = job(spark, args.input, seed=args.seed, positive=args.positive)
    evaluation.save(args.output)
    return {**evaluation.metrics, **evaluation.setting, "labels": evaluation.labels}


def _run_fit(spark: SparkSession, args: argparse.Namespace) -> dict:
    scoring.train_on_extract(
        spark, args.input, args.vocabulary, args.output, _load_roles(spark, args)
    )
    return {"scorer": args.output}


def _run_score(spark: SparkSession, args: argparse.Namespace) -> dict:
    scored_df = scoring.score_extract(
        spark, args.input, args.scorer, args.output, args.ids
    )
    return dict(scored_df.groupBy("status").count().collect())


def _run_all(spark: SparkSession, args: argparse.Namespace) -> dict:
    options = {"seed": args.seed, "positive": args.positive}
    report_df = chain.csv_to_model(
        spark, args.input, args.output, _load_roles(spark, args), **options
    )
    return report_df.first().asDict()


def _build_parser() -> argparse.ArgumentParser:
    path_parser = argparse.ArgumentParser(add_help=False)
    path_parser.add_argument(
        "input", help="text files, or a .parquet archive of their lines"
    )
    path_parser.add_argument("output", help="folder to write")

    roles_parser = argparse.ArgumentParser(add_help=False)
    roles_parser.add_argument(
        "--roles", help="CSV or .parquet table of column_name and column_role"
    )
    roles_parser.add_argument(
        "--target", default="target", help="outcome column (default: %(default)s)"
    )
    roles_parser.add_argument(
        "--ids", nargs="*", default=[], help="columns that are never features"
    )

    vocabulary_parser = argparse.ArgumentParser(add_help=False)
    vocabulary_parser.add_argument(
        "--vocabulary", required=True, help="saved vocabulary, as text or .parquet"
    )

    training_parser = argparse.ArgumentParser(add_help=False)
    training_parser.add_argument(
        "--seed", type=int, default=SEED, help="seed of the split and the model"
    )
    training_parser.add_argument(
        "--positive", type=float, help="label to tell from all the others"
    )

    parser = argparse.ArgumentParser(prog="broadsheet", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_command(
        name: str, job, help_text: str, *parents
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=help_text, parents=[path_parser, *parents]
        )
        command.set_defaults(job=job)
        return command

    add_command(
        "roles",
        _run_suggest_roles,
        "draft the column roles of CSV files from their content",
    )
    add_command(
        "profile",
        _profile,
        "class the text columns of CSV files by cardinality",
        roles_parser,
    )
    add_command(
        "vocabulary",
        _run_vocabulary,
        "save the labels of the category columns of CSV files",
        roles_parser,
    )
    preprocess_cmd = add_command(
        "preprocess",
        _run_preprocess,
        "encode CSV files as LIBSVM examples",
        roles_parser,
        vocabulary_parser,
    )
    preprocess_cmd.add_argument(
        "--resumable", action="store_true", help="skip files finished earlier"
    )
    train_cmd = add_command(
        "train",
        _run_train,
        "tune and evaluate a forest on LIBSVM examples",
        training_parser,
    )
    train_cmd.add_argument(
        "--perceptron", action="store_true", help="fit a perceptron instead"
    )
    add_command(
        "all",
        _run_all,
        "run every job from CSV to model, skipping finished ones",
        roles_parser,
        training_parser,
    )
    add_command(
        "fit",
        _run_fit,
        "save a forest fitted on all records of CSV files",
        roles_parser,
        vocabulary_parser,
    )
    score_cmd = add_command(
        "score", _run_score, "score CSV files with a forest saved by fit"
    )
    score_cmd.add_argument("--scorer", required=True, help="folder that fit wrote")
    score_cmd.add_argument(
        "--ids", nargs="+", required=True, help="columns to write beside the scores"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print a JSON summary of the result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = SparkSession.builder.appName("broadsheet").getOrCreate()
    print(json.dumps(args.job(spark, args)))
