"""Convert, fuse, sample, train and evaluate from the command line."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from sensorfuse.operators.fusion import fuse, preview
from sensorfuse.plans.workflow import run_workflow
from sensorfuse.settings import (
    IMPURITIES,
    METRICS,
    PREVIEW_ROWS,
    TRAIN_FRACTION,
    TRIAL_FRACTION,
    ForestSettings,
    TuningSettings,
)
from sensorfuse.sources.conversion import MAX_FILES
from sensorfuse.sources.reports import read_report


def _build_parser() -> argparse.ArgumentParser:
    forest, grid = ForestSettings(), TuningSettings()
    parser = argparse.ArgumentParser(
        "sensorfuse",
        description=__doc__,
        formatter_class=argparse.ArgumentDefaultsHelpFormatter,
    )
    parser.add_argument("accel", help="Parquet folder of the accelerometer readings")
    parser.add_argument("gyro", help="Parquet folder of the gyroscope readings")
    parser.add_argument(
        "--convert-from",
        nargs=2,
        metavar=("ACCEL_CSV", "GYRO_CSV"),
        help="first make both folders from these files",
    )
    parser.add_argument(
        "--infer-types",
        action="store_true",
        help="convert with the types that the values suggest",
    )
    parser.add_argument(
        "--max-files",
        type=int,
        default=MAX_FILES,
        help="most Parquet files per converted folder",
    )
    parser.add_argument(
        "--fraction",
        type=float,
        default=TRIAL_FRACTION,
        help="share of the fused rows to use",
    )
    parser.add_argument(
        "--train-share",
        type=float,
        default=TRAIN_FRACTION,
        help="share of those to train on",
    )
    parser.add_argument(
        "--seed",
        type=int,
        default=forest.seed,
        help="seed of the sample, the split and the forest",
    )
    parser.add_argument(
        "--max-fit-rows",
        type=int,
        default=forest.max_fit_rows,
        help="most rows that a forest is fitted on",
    )
    parser.add_argument(
        "--max-bin-rows",
        type=int,
        help="most of those that its bins are taken from, if not all",
    )
    parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="write the report here instead of the checkpoint folder",
    )
    parser.add_argument(
        "--save-forest",
        metavar="FOLDER",
        help="write the fitted forest to this new folder",
    )

    fixed = parser.add_argument_group("fixed forest")
    fixed.add_argument(
        "--impurity",
        choices=IMPURITIES,
        default=forest.impurity,
        help="measure that splits reduce",
    )
    fixed.add_argument(
        "--max-depth",
        type=int,
        default=forest.max_depth,
        help="most levels below a root",
    )
    fixed.add_argument(
        "--num-trees", type=int, default=forest.num_trees, help="number of trees"
    )
    fixed.add_argument(
        "--max-bins", type=int, default=forest.max_bins, help="bins per feature"
    )

    tuned = parser.add_argument_group("tuned forest")
    tuned.add_argument(
        "--tune",
        action="store_true",
        help="choose the forest's settings by cross-validation",
    )
    tuned.add_argument(
        "--grid-impurity",
        nargs="+",
        choices=IMPURITIES,
        default=grid.impurity,
        help="values to try",
    )
    tuned.add_argument(
        "--grid-depth",
        nargs="+",
        type=int,
        default=grid.max_depth,
        help="values to try",
    )
    tuned.add_argument(
        "--grid-trees",
        nargs="+",
        type=int,
        default=grid.num_trees,
        help="values to try",
    )
    tuned.add_argument(
        "--grid-bins", nargs="+", type=int, default=grid.max_bins, help="values to try"
    )
    tuned.add_argument(
        "--folds", type=int, default=grid.folds, help="number of validation folds"
    )
    tuned.add_argument(
        "--metric",
        choices=METRICS,
        default=grid.metric,
        help="score that picks the winner",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the workflow and print its counts, previews, metrics and settings to stdout."""
    args = _build_parser().parse_args(argv)
    forest_params = (
        args.impurity,
        args.max_depth,
        args.num_trees,
        args.max_bins,
        args.seed,
    )
    settings = ForestSettings(
        *forest_params, max_fit_rows=args.max_fit_rows, max_bin_rows=args.max_bin_rows
    )
    param_grid = (args.grid_bins, args.grid_depth, args.grid_trees, args.grid_impurity)
    tuning = (
        TuningSettings(*map(tuple, param_grid), args.folds, args.metric)
        if args.tune
        else None
    )

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("sensorfuse").setLevel(logging.INFO)
    spark = SparkSession.builder.appName("sensorfuse").getOrCreate()
    run = run_workflow(
        spark,
        args.accel,
        args.gyro,
        convert_from=args.convert_from,
        infer_types=args.infer_types,
        max_files=args.max_files,
        fraction=args.fraction,
        train_share=args.train_share,
        settings=settings,
        tuning=tuning,
        output_dir=args.output,
    )
    if args.save_forest:
        run.training.forest.save(args.save_forest)
    preview(fuse(run.accel, run.gyro)).show(PREVIEW_ROWS)
    read_report(spark, run.output_dir, "preview").show(PREVIEW_ROWS)
    if tuning:
        read_report(spark, run.output_dir, "candidates").show(
            len(run.training.candidates)
        )
    read_report(spark, run.output_dir, "summary").show(truncate=False, vertical=True)
    run.summary().show()
