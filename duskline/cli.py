"""Command-line interface."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from typing import get_args

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from duskline.functions.headers import FieldPatterns, HeaderRules
from duskline.functions.statistics import SEED
from duskline.plans.cluster_report import write_cluster_report
from duskline.plans.harmonise import harmonise
from duskline.plans.labelling import save_labelling_run, write_labels
from duskline.plans.load import load_incidents
from duskline.plans.prepare import prepare_table
from duskline.plans.report import RECORDED_FIELDS, ReportInputs, write_report
from duskline.plans.runs import load_run, write_run_report
from duskline.plans.study import run_study
from duskline.session import build_session
from duskline.sources.csv_records import AliasPolicy
from duskline.sources.files import read_delivery
from duskline.sources.tables import has_table


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and print its summary table."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("duskline").setLevel(logging.INFO)
    try:
        options.job(build_session(), options).show(50, truncate=False)
    except (AnalysisException, FileNotFoundError, ValueError) as exc:
        parser.exit(1, f"duskline: {exc}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "duskline", description="Audit, cluster and report on police incident records."
    )
    subparsers = parser.add_subparsers(required=True)
    io_args = argparse.ArgumentParser(add_help=False)
    io_args.add_argument("--data-dir", required=True, help="the folder to read")
    io_args.add_argument(
        "--output-dir", required=True, help="a new folder for the results"
    )

    report_args = argparse.ArgumentParser(add_help=False, parents=[io_args])
    pair_kwargs = {"nargs": 2, "action": "append", "default": []}
    pattern_kwargs = pair_kwargs | {"metavar": ("FIELD", "PATTERN")}
    report_args.add_argument(
        "--header",
        **pattern_kwargs,
        help="a regular expression for headers that hold a report field",
    )
    report_args.add_argument(
        "--bar",
        **pattern_kwargs,
        help="a regular expression for headers that never hold that field",
    )
    report_args.add_argument(
        "--by-substring",
        action="store_true",
        help="take the leftmost header with LAT, YEAR, ...",
    )

    study = subparsers.add_parser(
        "study",
        parents=[report_args],
        help="from raw CSV files to a champion clustering and report",
    )
    study.add_argument(
        "--coordinates",
        nargs="*",
        help="the numeric columns that are places and not measures",
    )
    study.add_argument(
        "--seed", type=int, default=SEED, help="the seed of every random draw"
    )
    study.set_defaults(job=_run_study_command)

    load = subparsers.add_parser(
        "load",
        parents=[io_args],
        help="combine raw CSV files into one typed incident table",
    )
    policies = get_args(AliasPolicy)
    load.add_argument(
        "--alias-rows",
        choices=policies,
        default="detect",
        help="when to drop a file's first record",
    )
    load.set_defaults(job=_run_load_command)

    report = subparsers.add_parser(
        "report",
        parents=[report_args],
        help="write the disparity tables, from tables or raw files",
    )
    report.set_defaults(job=_run_report_command)

    harmonise_parser = subparsers.add_parser(
        "harmonise",
        parents=[report_args],
        help="turn raw files into stop, force and arrest tables",
    )
    harmonise_parser.set_defaults(job=_run_harmonise_command)

    incident_args = argparse.ArgumentParser(add_help=False)
    incident_args.add_argument(
        "--incidents",
        required=True,
        help="a Parquet table of raw incidents with a record_id",
    )

    prepare = subparsers.add_parser(
        "prepare",
        parents=[incident_args],
        help="build scaled features from a table with any columns",
    )
    prepare.add_argument(
        "--output-dir",
        required=True,
        help="a new folder for the matrix, roles and ratio operands",
    )
    prepare.add_argument(
        "--role",
        **pair_kwargs,
        metavar=("COLUMN", "ROLE"),
        help="make a column numeric, geo or text",
    )
    prepare.set_defaults(job=_run_prepare_command)

    fit = subparsers.add_parser(
        "fit",
        parents=[incident_args],
        help="fit features and three cluster models, to label with later",
    )
    fit.add_argument("--run-dir", required=True, help="the folder to save the run in")
    fit.add_argument(
        "--clusters", type=int, required=True, help="the number of clusters"
    )
    fit.add_argument(
        "--seed", type=int, default=SEED, help="the seed of every random draw"
    )
    fit.set_defaults(job=_run_fit_command)

    label = subparsers.add_parser(
        "label",
        parents=[incident_args],
        help="label incidents with a saved run, fitting nothing",
    )
    label.add_argument(
        "--run-dir",
        required=True,
        help="the folder of 'fit', or the 'run' folder of a study",
    )
    label.add_argument(
        "--output-dir", required=True, help="a new folder for the labels"
    )
    label.set_defaults(job=_run_label_command)

    clusters = subparsers.add_parser(
        "clusters", help="describe the clusters of a saved run without recomputing it"
    )
    clusters.add_argument(
        "--run-dir", required=True, help="the 'run' folder of a study"
    )
    clusters.add_argument(
        "--output-dir",
        help="a new folder for the report's tables on the clusters and models",
    )
    clusters.set_defaults(job=_run_clusters_command)
    return parser


def _run_study_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return run_study(
        spark,
        options.data_dir,
        options.output_dir,
        options.seed,
        _build_header_rules(options),
        options.coordinates,
    )


def _run_load_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    load_result = load_incidents(
        read_delivery(spark, options.data_dir),
        options.output_dir,
        alias=options.alias_rows,
    )
    return load_result.audit.groupBy("status").agg(
        count("*").alias("n_files"), F.sum("n_records").alias("n_records")
    )


def _run_report_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if has_table(spark, options.data_dir, "incidents"):
        return write_report(
            ReportInputs.read(spark, options.data_dir), options.output_dir
        )
    load_result = load_incidents(
        read_delivery(spark, options.data_dir), f"{options.output_dir}/load"
    )
    inputs = ReportInputs.from_load(
        load_result,
        options.data_dir,
        f"{options.output_dir}/load",
        _build_header_rules(options),
    )
    return write_report(inputs, options.output_dir)


def _run_harmonise_command(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame:
    records_df = harmonise(
        spark, options.data_dir, options.output_dir, _build_header_rules(options)
    )
    return records_df.groupBy("incident_type", "race_header").agg(
        count("*").alias("n_records")
    )


def _run_prepare_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return prepare_table(
        spark.read.parquet(options.incidents), options.output_dir, dict(options.role)
    ).candidates


def _run_fit_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    save_labelling_run(
        spark.read.parquet(options.incidents),
        options.clusters,
        options.run_dir,
        options.seed,
    )
    return load_run(spark, options.run_dir).summary().orderBy("cluster")


def _run_label_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    labels_df = write_labels(
        spark.read.parquet(options.incidents), options.run_dir, options.output_dir
    )
    count_exprs = count("*").alias("n_records"), count_if("is_outlier").alias(
        "n_outliers"
    )
    return (
        labels_df.groupBy("kmeans_cluster").agg(*count_exprs).orderBy("kmeans_cluster")
    )


def _run_clusters_command(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame:
    run = load_run(spark, options.run_dir)
    if options.output_dir and "departments" in run.tables:
        return write_cluster_report(spark, options.run_dir, options.output_dir).orderBy(
            "model", "cluster"
        )
    return (
        write_run_report(run, options.output_dir)
        if options.output_dir
        else run.summary()
    ).orderBy("cluster")


def _build_header_rules(options: argparse.Namespace) -> HeaderRules:
    return HeaderRules(
        _group_patterns_by_field(options.header),
        _group_patterns_by_field(options.bar),
        options.by_substring,
    )


def _group_patterns_by_field(pairs: Sequence[Sequence[str]]) -> FieldPatterns:
    patterns: dict[str, list[str]] = {field: [] for field in RECORDED_FIELDS}
    for field, pattern in pairs:
        if field not in patterns:
            raise ValueError(
                f"{field} is not one of the fields {', '.join(RECORDED_FIELDS)}."
            )
        patterns[field].append(pattern)
    return patterns
