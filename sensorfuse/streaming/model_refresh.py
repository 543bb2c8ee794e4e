"""Refit the forest as labelled readings stream in, and promote the new model only if it is more accurate.

Examples are assigned to the training or holdout set by reading key, so no model is ever trained on
a holdout row, and the candidate and serving models are always evaluated on the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sensorfuse.functions.predicates import all_numbers
from sensorfuse.operators.cleaning import is_clean
from sensorfuse.operators.forest import Forest
from sensorfuse.operators.fusion import fuse
from sensorfuse.operators.labels import learn_class_names
from sensorfuse.operators.learning import fit_forest
from sensorfuse.operators.sampling import (
    TEST,
    TRAIN,
    split_train_test,
    stable_split_column,
)
from sensorfuse.operators.training import count_correct_predictions
from sensorfuse.schema import AXES
from sensorfuse.settings import LIGHT_FOREST, ForestSettings
from sensorfuse.sources.scratch import create_local_df
from sensorfuse.sources.store import Commit, Snapshot, Store
from sensorfuse.streaming.pairing import union_keyed_readings, pair_new_readings
from sensorfuse.streaming.runner import start_stream

EXAMPLES = "examples"
REFITS = "refits"
SPLIT_COUNTS = "side_counts"

_REFIT_SCHEMA = (
    "refit_no int, train_rows bigint, holdout_rows bigint, candidate_accuracy double, previous_accuracy double, "
    "promoted boolean, serving_refit_no int, serving_path string"
)


def read_refits(snapshot: Snapshot) -> DataFrame:
    """Return one row per refit with both models' holdout accuracy and the model selected for serving."""
    return snapshot.read(REFITS, empty=StructType.fromDDL(_REFIT_SCHEMA))


def _get_latest_refit(snapshot: Snapshot) -> Row | None:
    return read_refits(snapshot).orderBy(F.desc("refit_no")).first()


def load_serving_forest(store: Store) -> Forest | None:
    """Load the most recently promoted forest, or return ``None`` before the first fit."""
    last_refit = _get_latest_refit(store.latest())
    return (
        Forest.load(store.root.spark, last_refit.serving_path) if last_refit else None
    )


def start_model_refresh(
    accel: DataFrame,
    gyro: DataFrame,
    store: Store,
    every: str | None = None,
    settings: ForestSettings = LIGHT_FOREST,
    growth_factor: float = 1.0,
) -> StreamingQuery:
    """Append to ``EXAMPLES``, refit after every batch that adds training rows, and record each decision in ``REFITS``.

    With a ``growth_factor`` above 1, refitting is deferred until the training set has grown by that factor. This
    reduces the number of fits, but may delay training on the newest rows indefinitely.
    """
    spark = store.root.spark

    def merge_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy("side").agg(F.sum("count").alias("count"))

    def refresh_model(batch: DataFrame, commit: Commit) -> None:
        new_examples = commit.append(
            EXAMPLES,
            pair_new_readings(batch, commit, fuse).withColumn(
                "side", stable_split_column(seed=settings.seed)
            ),
        )
        commit.fold(
            SPLIT_COUNTS, new_examples.groupBy("side").count(), ["side"], merge_counts
        )
        split_counts = dict(commit.read(SPLIT_COUNTS).collect())
        last_refit = _get_latest_refit(commit)
        train_count = split_counts.get(TRAIN, 0)
        holdout_count = split_counts.get(TEST, 0)
        last_train_count = last_refit.train_rows if last_refit else 0
        if (
            not holdout_count
            or train_count == last_train_count
            or train_count < growth_factor * last_train_count
        ):
            return

        train, holdout = split_train_test(commit.read(EXAMPLES))
        candidate = fit_forest(train, learn_class_names(train), settings)
        candidate_accuracy = (
            count_correct_predictions(candidate, holdout) / holdout_count
        )
        previous_accuracy = (
            count_correct_predictions(
                Forest.load(spark, last_refit.serving_path), holdout
            )
            / holdout_count
            if last_refit
            else None
        )
        refit_no = last_refit.refit_no + 1 if last_refit else 1
        promoted = previous_accuracy is None or candidate_accuracy > previous_accuracy
        if promoted:
            serving_info = (refit_no, (commit.folder / "forest").path)
            candidate.save(serving_info[1])
        else:
            serving_info = (last_refit.serving_refit_no, last_refit.serving_path)
        refit_record = (
            refit_no,
            train_count,
            holdout_count,
            candidate_accuracy,
            previous_accuracy,
            promoted,
            *serving_info,
        )
        commit.append(REFITS, create_local_df(spark, [refit_record], _REFIT_SCHEMA))

    return start_stream(
        union_keyed_readings(accel, gyro, is_clean() & all_numbers(*AXES)),
        store,
        refresh_model,
        every,
    )
