"""Tests for the training jobs, using holdout accuracy and consistency checks."""

import json
from dataclasses import replace

import numpy as np
import pytest

from sensorfuse import cli
from sensorfuse.operators import learning, training as training_steps
from sensorfuse.operators.forest import Forest
from sensorfuse.schema import CSV_HEADER, FEATURES, READING_COLUMNS
from sensorfuse.settings import ForestSettings, TuningSettings
from tests.made_up import (
    NAN,
    make_reading,
    make_separable_readings,
    write_csv,
    write_study,
)

SMALL_FOREST_SETTINGS = ForestSettings(max_depth=5, num_trees=6, max_bins=16)
SMALL_GRID = TuningSettings(
    max_bins=(16,),
    max_depth=(0, 5),
    num_trees=(2, 6),
    impurity=("entropy", "gini"),
    folds=3,
)
N_ROWS = 900


@pytest.fixture(scope="module")
def separable(tmp_path_factory):
    """Write separable examples plus three edge-case pairs: a NaN axis, no label, and a label on only one sensor."""
    tables = make_separable_readings(N_ROWS)
    tables["phone_accel"] += [
        make_reading(-1, "sit", x=NAN),
        make_reading(-2, "null", x=6.0, y=0.0, z=0.0),
        make_reading(-3, None),
    ]
    tables["phone_gyro"] += [
        make_reading(-1, "sit"),
        make_reading(-2, None, x=0.0, y=6.0, z=0.0),
        make_reading(-3),
    ]
    return write_study(tmp_path_factory.mktemp("separable"), **tables)


@pytest.fixture
def fitted_on(monkeypatch):
    """Record the training rows of each fitted forest."""
    training_sets = []

    def record_training_rows(examples_df, *args, rows_to_fit=learning.rows_to_fit):
        training_sets.append(examples_df.collect())
        return rows_to_fit(examples_df, *args)

    monkeypatch.setattr(learning, "rows_to_fit", record_training_rows)
    return training_sets


def test_default_grid_has_sixteen_candidates_and_invalid_settings_are_rejected():
    assert len(set(TuningSettings().candidates())) == 16
    for settings, overrides in (
        (SMALL_GRID, {"metric": "mse"}),
        (SMALL_GRID, {"folds": 1}),
        (SMALL_FOREST_SETTINGS, {"max_depth": 31}),
    ):
        with pytest.raises(ValueError):
            replace(settings, **overrides)


def test_holdout_only_classes_are_ordered_last():
    counts = [("a", 9, 0, 9), ("b", 2, 1, 1), ("c", 3, 3, 0), ("only NaN", 50, 0, 0)]
    split = training_steps.Split(
        None, 64, tuple(training_steps.ClassCount(*count) for count in counts)
    )
    assert split.class_names == ["only NaN", "a", "c", "b"]
    assert split.training_class_names == ["c", "b", "a"]


def test_cli_converts_csv_once_and_can_rerun_from_parquet(spark, tmp_path, capsys):
    for table, rows in make_separable_readings(300).items():
        lines = (",".join(str(row[name]) for name in READING_COLUMNS) for row in rows)
        write_csv(tmp_path / f"{table}.csv.gz", [CSV_HEADER, *lines])
    base_args = [
        str(tmp_path / "accel"),
        str(tmp_path / "gyro"),
        "--fraction=1",
        "--num-trees=4",
        "--max-depth=4",
    ]
    convert_args = [
        "--convert-from",
        str(tmp_path / "phone_accel.csv.gz"),
        str(tmp_path / "phone_gyro.csv.gz"),
    ]

    cli.main([*base_args, *convert_args, "--save-forest", str(tmp_path / "forest")])
    first_output = capsys.readouterr().out
    assert (
        first_output.splitlines()[-3].count(" 300|") == 4
        and Forest.load(spark, str(tmp_path / "forest")).nodes.count() > 4
    )
    with pytest.raises(FileExistsError):
        cli.main([*base_args, *convert_args])
    cli.main(base_args)
    assert capsys.readouterr().out == first_output
    cli.main(
        [
            str(tmp_path / "accel2"),
            str(tmp_path / "gyro2"),
            *base_args[2:],
            *convert_args,
            "--infer-types",
        ]
    )
    assert capsys.readouterr().out == first_output

    grid_args = [
        "--grid-bins=8",
        "--grid-depth",
        "1",
        "4",
        "--grid-trees=3",
        "--grid-impurity=gini",
        "--folds=2",
    ]
    cli.main([*base_args, "--tune", "--metric=f1", *grid_args])
    assert '"max_depth": 4, "num_trees": 3, "max_bins": 8' in capsys.readouterr().out
