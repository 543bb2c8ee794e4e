"""DuckDB reference queries for the jobs in ``signals``."""

from sensorfuse.plans.fusion_sql import HAS_RECORDING, READINGS

_FINITE = "isfinite(x) AND isfinite(y) AND isfinite(z)"
_TIMED_READINGS = f"(SELECT * FROM {READINGS} WHERE {HAS_RECORDING} AND creation_time IS NOT NULL AND {_FINITE})"
_STREAM_KEY = "sensor, subject, model, device"


def _format_per_axis(template: str, separator: str = ", ") -> str:
    return separator.join(template.format(axis) for axis in "xyz")


def _round_down(value: str, step: int) -> str:
    return f"({value} - ({value} % {step} + {step}) % {step})"


def build_resampling_sql(tick_ns: int, max_gap_ns: int) -> str:
    return f"""
WITH points AS (
    SELECT {_STREAM_KEY}, creation_time AS t, {_format_per_axis("avg({0}) AS {0}")},
           CASE WHEN count(DISTINCT gt) = 1 AND count(gt) = count(*) THEN nullif(min(gt), 'null') END AS gt
    FROM {_TIMED_READINGS} GROUP BY {_STREAM_KEY}, t
), spans AS (
    SELECT *, lead(t) OVER later AS next_t, lead(gt) OVER later AS next_gt,
           {_format_per_axis("lead({0}) OVER later AS next_{0}")}
    FROM points WINDOW later AS (PARTITION BY {_STREAM_KEY} ORDER BY t)
), ticks AS (
    SELECT *, unnest(range(
        -{_round_down("(-t)", tick_ns)}, if(next_t - t <= {max_gap_ns}, next_t, t + 1), {tick_ns}
    )) AS tick_time
    FROM spans
), at_ticks AS (
    SELECT {_STREAM_KEY}, tick_time, CASE WHEN tick_time = t OR gt = next_gt THEN gt END AS gt,
           {_format_per_axis("if(tick_time = t, {0}, {0} + (next_{0} - {0}) * (tick_time - t) / (next_t - t)) AS {0}")}
    FROM ticks
)
SELECT subject, model, device, tick_time, {_format_per_axis("a.{0} AS {0}_a")}, {_format_per_axis("g.{0} AS {0}_g")},
       CASE WHEN a.gt = g.gt THEN a.gt END AS activity
FROM at_ticks a JOIN at_ticks g USING (subject, model, device, tick_time)
WHERE a.sensor = 'accelerometer' AND g.sensor = 'gyroscope'
"""


UNIFORM_RATE_RESAMPLING = build_resampling_sql(20_000_000, 1_000_000_000)

HANDSET_CALIBRATION = f"""
WITH errors AS (
    SELECT sensor, model, device, {_format_per_axis("quantile_disc({0}, 0.5) AS bias_{0}")},
           quantile_disc(sqrt(x * x + y * y + z * z), 0.5) AS magnitude
    FROM {READINGS} WHERE gt IN ('sit', 'stand') AND {_FINITE}
    GROUP BY ALL HAVING sensor = 'gyroscope' OR magnitude > 0
)
SELECT sensor, sample_idx, arrival_time, creation_time,
       {_format_per_axis("coalesce(if(sensor = 'gyroscope', {0} - bias_{0}, {0} * (9.81 / magnitude)), {0}) AS {0}")},
       subject, model, device, gt, magnitude IS NOT NULL AS calibrated
FROM {READINGS} LEFT JOIN errors USING (sensor, model, device)
"""

MOTION_SPECTRUM = f"""
WITH centred AS (
    SELECT {_STREAM_KEY}, window_start, (creation_time - window_start) / 1e9 AS t,
           {_format_per_axis("{0} - avg({0}) OVER own AS {0}")}
    FROM (SELECT *, {_round_down("creation_time", 2_000_000_000)} AS window_start FROM {_TIMED_READINGS})
    WINDOW own AS (PARTITION BY {_STREAM_KEY}, window_start)
), lines AS (
    SELECT {_STREAM_KEY}, window_start, hz, count(*) AS n_rows,
           ({_format_per_axis("sum({0} * cos(angle)) ** 2 + sum({0} * sin(angle)) ** 2", " + ")}) / count(*) ** 2 AS power
    FROM (SELECT *, step / 4 AS hz, 2 * pi() * hz * t AS angle FROM centred, range(1, 21) AS steps(step))
    GROUP BY ALL
)
SELECT {_STREAM_KEY}, window_start, n_rows, list(power ORDER BY hz) AS powers,
       min(hz) FILTER (power >= 0.999999 * most AND most >= 1e-12) AS dominant_hz
FROM (SELECT *, max(power) OVER (PARTITION BY {_STREAM_KEY}, window_start) AS most FROM lines)
GROUP BY ALL
"""
