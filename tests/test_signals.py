"""Tests for resampling, calibration and spectral analysis on synthetic signals with known results."""

import math
import random

import pytest

from sensorfuse.operators import resampling
from sensorfuse.plans import signals, signals_sql
from sensorfuse.sources.reports import read_report
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.made_up import INF, NAN, make_reading, write_study

NANOS_PER_SECOND = 10**9


def at(time: int | None, x: float, gt: str | None = "walk", **overrides) -> dict:
    return make_reading(0, gt, creation_time=time, x=x, **overrides)


def test_resampling_averages_duplicate_timestamps_and_interpolates_only_short_gaps(
    spark, tmp_path
):
    accel = [
        at(-5, 0.0),
        at(-5, 2.0),
        at(15, 5.0),
        at(20, 7.0),
        at(31, 18.0, "sit"),
        at(60, 9.0),
    ]
    accel += [at(40, NAN), at(None, 1.0)]
    gyro = [at(time, float(time)) for time in range(-12, 90, 4)]
    study = write_study(tmp_path, phone_accel=accel, phone_gyro=gyro)
    resampled_df = signals.uniform_rate_resampling(
        spark, study, tick_ns=10, max_gap_ns=20
    )
    walk_rows = [
        (0, 2.0, 0.0, "walk"),
        (10, 4.0, 10.0, "walk"),
        (20, 7.0, 20.0, "walk"),
        (60, 9.0, 60.0, "walk"),
    ]
    assert_same_rows(
        resampled_df.select("tick_time", "x_a", "x_g", "activity"),
        [*walk_rows, (30, 17.0, 30.0, None)],
    )


@pytest.mark.parametrize(("tick_ns", "max_gap_ns"), [(7, 30), (40, 9), (1, 0)])
def test_blockwise_resampling_matches_reference_sql(
    spark, tmp_path, monkeypatch, tick_ns, max_gap_ns
):
    monkeypatch.setattr(resampling, "BLOCK_CELLS", 1)
    rng = random.Random(1)
    labels = ["walk"] * 9 + ["sit", "null", None]
    tables = {
        table: [
            at(
                rng.randrange(-3_000, 3_000),
                rng.random(),
                rng.choice(labels),
                subject=rng.choice("aab"),
            )
            for _ in range(1_500)
        ]
        for table in ("phone_accel", "phone_gyro")
    }
    study = write_study(tmp_path, **tables)
    resampled_df = signals.uniform_rate_resampling(spark, study, tick_ns, max_gap_ns)
    assert (
        resampled_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 3
    )
    assert_matches_sql(
        resampled_df,
        study,
        signals_sql.build_resampling_sql(tick_ns, max_gap_ns),
        at_least=20,
    )


def test_calibration_estimates_bias_and_scale_despite_outliers(spark, tmp_path):
    def make_rows(gt, *z_values, **overrides):
        return [make_reading(0, gt, x=0.0, y=0.0, z=z, **overrides) for z in z_values]

    uncalibrated_rows = (
        make_rows("lie", 0.0, device="dead")
        + make_rows("sit", 5.0, device="restless")
        + make_rows("lie", 5.0, device=None)
    )
    study = write_study(
        tmp_path,
        phone_accel=make_rows("lie", 19.62, -19.62, 1e200, 1.0, NAN)
        + make_rows("walk", 4.0, INF, None)
        + uncalibrated_rows,
        phone_gyro=make_rows("lie", 0.25, 0.5) + make_rows("walk", 1.0),
    )
    result_df = signals.handset_calibration(
        spark, study, ["lie"], str(tmp_path / "out")
    )
    assert_same_rows(
        result_df.select("z", "calibrated"),
        [
            (z, True)
            for z in (9.81, -9.81, 5e199, 0.5, NAN, 2.0, INF, None, 0.0, 0.25, 0.75)
        ]
        + [(z, False) for z in (0.0, 5.0, 5.0)],
    )
    report_df = read_report(spark, str(tmp_path / "out"), "handsets").select(
        "device", "rest_rows", "bias_z", "scale"
    )
    assert_same_rows(
        report_df, [("d", 4, None, 0.5), ("dead", 1, None, None), ("d", 2, 0.25, None)]
    )


def test_spectrum_finds_dominant_frequency_in_irregular_samples_but_not_constant_signal(
    spark, tmp_path
):
    times = random.Random(2).sample(range(4 * NANOS_PER_SECOND), 600)
    periodic_rows = [
        at(time, 3 * math.sin(2 * math.pi * 1.75 * time / NANOS_PER_SECOND))
        for time in times
    ]
    constant_rows = [at(time - 4 * NANOS_PER_SECOND, 1e12) for time in times] + [
        at(9 * NANOS_PER_SECOND, 1.0)
    ]
    study = write_study(tmp_path, phone_accel=periodic_rows + constant_rows)
    constant, periodic, single_sample = sorted(
        signals.motion_spectrum(
            spark, study, 4 * NANOS_PER_SECOND, [3, 1.75, 0.5]
        ).collect()
    )
    assert (periodic.n_rows, periodic.dominant_hz) == (
        600,
        1.75,
    ) and periodic.powers == pytest.approx([0, 9 / 4, 0], abs=0.3)
    assert [row[4:] for row in (constant, single_sample)] == [
        (-4 * NANOS_PER_SECOND, 600, [0] * 3, None),
        (8 * NANOS_PER_SECOND, 1, [0] * 3, None),
    ]
