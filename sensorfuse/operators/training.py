"""Random forest training pipeline: sample and split fused rows, fit or tune, and evaluate on the test set."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from sensorfuse.functions.predicates import all_numbers
from sensorfuse.operators.forest import Forest
from sensorfuse.operators.fusion import fuse_identified
from sensorfuse.operators.labels import class_index, collect_classes
from sensorfuse.operators.learning import TrainedForest, fit_trained_forest
from sensorfuse.operators.metrics import (
    INDEX_ERRORS,
    classification_scores,
    confusion_counts,
    index_errors,
)
from sensorfuse.operators.pair_sampling import counting_pays, sample_fused
from sensorfuse.operators.sampling import (
    TEST,
    TRAIN,
    in_sample,
    random_fold,
    random_split_column,
)
from sensorfuse.operators.tree_walks import MAX_SMALL_BATCH_ROWS
from sensorfuse.operators.tuning import (
    CandidateScore,
    best_candidate,
    cross_validate,
    grid_outgrows_mllib,
)
from sensorfuse.schema import FEATURES
from sensorfuse.settings import (
    METRICS,
    PREVIEW_ROWS,
    SEED,
    TRAIN_FRACTION,
    ForestSettings,
    TuningSettings,
)
from sensorfuse.sources.folders import Location
from sensorfuse.sources.reports import write_report
from sensorfuse.sources.scratch import (
    materialize,
    get_observed_metrics,
    create_local_df,
)

HOLDOUT_METRICS = (*METRICS, "test_error", *INDEX_ERRORS)
PREVIEW_COLUMNS = ("predicted_label", "activity", *FEATURES)
GRID_COLUMNS = "max_bins int, max_depth int, num_trees int, impurity string"


def grid_values(settings: ForestSettings) -> tuple:
    """Return the hyperparameter values in ``GRID_COLUMNS`` order."""
    return settings.max_bins, settings.max_depth, settings.num_trees, settings.impurity


@dataclass(frozen=True)
class ClassCount:
    """Row counts for one class in the sample (including rows with a NaN feature), training set and test set."""

    activity: str
    sample_rows: int
    train_rows: int
    test_rows: int


@dataclass(frozen=True)
class Split:
    """A materialized train/test split of sampled fused rows, with ``side`` and ``example_id`` columns."""

    examples: DataFrame
    fused_rows: int
    classes: tuple[ClassCount, ...]

    @property
    def train(self) -> DataFrame:
        return self.examples.filter(F.col("side") == TRAIN)

    @property
    def test(self) -> DataFrame:
        return self.examples.filter(F.col("side") == TEST)

    @property
    def sample_rows(self) -> int:
        return sum(count.sample_rows for count in self.classes)

    @property
    def train_rows(self) -> int:
        return sum(count.train_rows for count in self.classes)

    @property
    def test_rows(self) -> int:
        return sum(count.test_rows for count in self.classes)

    @property
    def example_rows(self) -> int:
        return self.train_rows + self.test_rows

    @property
    def class_names(self) -> list[str]:
        """All class names in the sample, ordered by descending frequency."""
        ranked = sorted(
            self.classes, key=lambda count: (-count.sample_rows, count.activity)
        )
        return [count.activity for count in ranked]

    @property
    def training_class_names(self) -> list[str]:
        """Class names in ``examples``, ordered by descending training frequency, with test-only classes last."""
        ranked = sorted(
            self.classes, key=lambda count: (-count.train_rows, count.activity)
        )
        return [
            count.activity for count in ranked if count.train_rows or count.test_rows
        ]


@dataclass(frozen=True)
class Evaluation:
    """Materialized test set ``predictions`` and their metrics. Metric values are ``None`` if no rows were scored."""

    predictions: DataFrame
    confusion: list[list[int]]
    correct_rows: int | None
    metrics: dict[str, float | None]

    def preview(self, num_rows: int = PREVIEW_ROWS) -> DataFrame:
        return _sample_examples(self.predictions, num_rows).select(*PREVIEW_COLUMNS)


@dataclass(frozen=True)
class TrainingRun:
    """The result of a training run. ``candidates`` is empty unless hyperparameters were tuned."""

    split: Split
    settings: ForestSettings
    grown: TrainedForest
    holdout: Evaluation
    candidates: tuple[CandidateScore, ...] = ()

    @property
    def forest(self) -> Forest:
        """The trained forest as a node table that can be saved."""
        return self.grown.table

    def write_report(self, output_dir: Location) -> None:
        """Write the ``summary``, the test set ``preview`` and, for tuned runs, the ``candidates`` scores.

        The summary contains row counts, all metrics, and a JSON ``fit`` column with all forest and learner settings.
        """
        split, spark = self.split, output_dir.spark
        counts = {
            name: getattr(split, name)
            for name in ("fused_rows", "sample_rows", "train_rows", "test_rows")
        }
        counts |= {
            "fitted_rows": self.grown.fit["fitted_rows"],
            "correct_rows": self.holdout.correct_rows,
        }
        columns = [
            *(f"{name} bigint" for name in counts),
            *(f"{name} double" for name in self.holdout.metrics),
        ]
        summary = (
            *counts.values(),
            *self.holdout.metrics.values(),
            json.dumps(self.grown.fit),
        )
        tables = {
            "summary": create_local_df(
                spark, [summary], ", ".join([*columns, "fit string"])
            )
        }
        if self.candidates:
            scores = (
                (*grid_values(result.settings), result.score, result.n_folds)
                for result in self.candidates
            )
            tables["candidates"] = create_local_df(
                spark, scores, f"{GRID_COLUMNS}, score double, n_folds int"
            )
        write_report(output_dir, preview=self.holdout.preview(), **tables)

    def as_model_run(self, run_id: int) -> DataFrame:
        """Return this run as a row of the ``model_runs`` table."""
        settings = self.settings
        row = (
            run_id,
            "single",
            settings.impurity,
            settings.max_depth,
            settings.num_trees,
            settings.max_bins,
        )
        return create_local_df(
            self.split.examples.sparkSession,
            [(*row, self.grown.class_names)],
            "run_id bigint, run_kind string, impurity string, max_depth int, num_trees int, max_bins int, "
            "class_names array<string>",
        )

    def as_prediction_log(self, run_id: int) -> DataFrame:
        """Return test predictions as ``prediction_log`` rows. The split must include ``subject`` and ``model``."""
        return self.holdout.predictions.select(
            F.col("example_id").alias("reading_id"),
            F.lit(run_id).cast("long").alias("run_id"),
            F.lit(None).cast("int").alias("fold"),
            F.current_timestamp().alias("scored_at"),
            "subject",
            "model",
            "label",
            "prediction",
            "probability",
        )


def split_examples(
    fused_df: DataFrame,
    fraction: float = 1.0,
    train_share: float = TRAIN_FRACTION,
    seed: int = SEED,
    passthrough_columns: Sequence[str] = (),
) -> Split:
    """Sample and materialize fused rows, splitting those with no NaN features into training and test sets.

    ``fused_df`` must come from ``fuse_identified``; any ``passthrough_columns`` are retained. This is the
    only training step that executes the join, and it does so once.
    """
    observation = Observation()
    examples_df = fused_df.select(
        *passthrough_columns,
        *FEATURES,
        "activity",
        F.col("pair_id").alias("example_id"),
    )
    split_col = F.when(
        all_numbers(*FEATURES),
        random_split_column("example_id", train_share=train_share, seed=seed),
    )
    sample_df = materialize(
        examples_df.observe(observation, F.count("*").alias("fused_rows"))
        .filter(in_sample("example_id", fraction=fraction, seed=seed))
        .withColumn("side", split_col)
    )
    class_counts_df = sample_df.groupBy("activity").agg(
        F.count("*"),
        F.count_if(F.col("side") == TRAIN),
        F.count_if(F.col("side") == TEST),
    )
    classes = tuple(ClassCount(*row) for row in collect_classes(class_counts_df))
    return Split(
        sample_df.filter(F.col("side").isNotNull()),
        get_observed_metrics(observation).get("fused_rows", 0),
        classes,
    )


def split_readings(
    accel: DataFrame,
    gyro: DataFrame,
    fraction: float = 1.0,
    train_share: float = TRAIN_FRACTION,
    seed: int = SEED,
) -> Split:
    """Fuse the readings and split them with ``split_examples``, sampling before the join when that is cheaper."""
    if not counting_pays(accel, gyro, fraction):
        return split_examples(
            fuse_identified(accel, gyro),
            fraction=fraction,
            train_share=train_share,
            seed=seed,
        )
    sample = sample_fused(accel, gyro, fraction, seed)
    return replace(
        split_examples(sample.rows, train_share=train_share, seed=seed),
        fused_rows=sample.fused_rows,
    )


def score_examples(forest: Forest | TrainedForest, examples_df: DataFrame) -> DataFrame:
    """Add the true class index ``label`` and the forest's prediction to labelled rows."""
    return forest.predict(
        examples_df.withColumn(
            "label", class_index(F.col("activity"), forest.class_names)
        )
    )


def is_correct_label() -> Column:
    return F.col("predicted_label") == F.col("activity")


def count_correct_predictions(forest: Forest, examples_df: DataFrame) -> int:
    """Count correctly classified examples. Examples with an unseen class count as incorrect."""
    with forest.on_executors() as predictor:
        return (
            predictor.predict(examples_df)
            .agg(F.count_if(is_correct_label()))
            .first()[0]
        )


def _sample_examples(examples_df: DataFrame, num_rows: int) -> DataFrame:
    """Return the examples with the lowest IDs. IDs are hashes, so this is a pseudorandom sample."""
    return examples_df.orderBy("example_id").limit(num_rows)


def preview_predictions(
    forest: Forest | TrainedForest, test_df: DataFrame, num_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return a random sample of test examples with their predictions."""
    predict = (
        forest.predict_few
        if isinstance(forest, TrainedForest) and num_rows <= MAX_SMALL_BATCH_ROWS
        else forest.predict
    )
    return predict(_sample_examples(test_df, num_rows)).select(*PREVIEW_COLUMNS)


def evaluate(forest: Forest | TrainedForest, test_df: DataFrame) -> Evaluation:
    """Score the test set once and compute all metrics from the confusion matrix."""
    predictions_df = materialize(score_examples(forest, test_df))
    counts = confusion_counts(predictions_df).collect()
    confusion_matrix = [[0] * len(forest.class_names) for _ in forest.class_names]
    for label, prediction, n_rows in counts:
        confusion_matrix[int(label)][int(prediction)] = n_rows
    if not counts:
        return Evaluation(
            predictions_df, confusion_matrix, None, dict.fromkeys(HOLDOUT_METRICS)
        )

    counts_df = create_local_df(
        test_df.sparkSession,
        ((TEST, *count) for count in counts),
        "side string, label double, prediction double, n_rows bigint",
    ).coalesce(1)
    metrics = (
        classification_scores(counts_df, ["side"])
        .join(index_errors(counts_df, ["side"]).drop("n_rows"), "side")
        .first()
    )
    correct_rows = sum(row[index] for index, row in enumerate(confusion_matrix))
    return Evaluation(
        predictions_df,
        confusion_matrix,
        correct_rows,
        {name: metrics[name] for name in HOLDOUT_METRICS},
    )


def train_forest(
    split: Split, settings: ForestSettings = ForestSettings()
) -> TrainingRun:
    """Fit a single forest on the training set and evaluate it on the test set."""
    forest = fit_trained_forest(split.train, split.class_names, settings)
    return TrainingRun(split, settings, forest, evaluate(forest, split.test))


def tune_forest(
    split: Split,
    tuning: TuningSettings = TuningSettings(),
    base_settings: ForestSettings = ForestSettings(),
) -> TrainingRun:
    """Cross-validate on the training set only, refit the best candidate on all of it, and evaluate on the test set."""
    class_names = split.training_class_names
    folds_df = split.train.withColumn(
        "fold", random_fold("example_id", folds=tuning.folds, seed=base_settings.seed)
    )
    candidates = cross_validate(folds_df, class_names, tuning, base_settings)
    on_executors = grid_outgrows_mllib(split.train_rows, tuning, base_settings)
    best_settings = best_candidate(candidates).settings
    forest = fit_trained_forest(
        split.train, class_names, best_settings, on_executors=on_executors
    )
    return TrainingRun(
        split, best_settings, forest, evaluate(forest, split.test), tuple(candidates)
    )
