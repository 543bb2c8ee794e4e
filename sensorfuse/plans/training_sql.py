"""DuckDB reference query for the window summaries used to train the activity model."""

from sensorfuse.schema import FEATURES

_FINITE = " AND ".join(f"isfinite({alias}.{axis})" for alias in "ag" for axis in "xyz")

WINDOW_SUMMARIES = f"""
WITH pairs AS (
    SELECT subject, model, device, gt, a.x AS x_a, a.y AS y_a, a.z AS z_a, g.x AS x_g, g.y AS y_g, g.z AS z_g,
           a.creation_time - (a.creation_time % 2000000000 + 2000000000) % 2000000000 AS window_start
    FROM phone_accel a JOIN phone_gyro g USING (sample_idx, subject, model, device, gt)
    WHERE gt <> 'null' AND a.creation_time IS NOT NULL AND {_FINITE}
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY subject, model, device, window_start, gt) AS n_alike FROM pairs
)
SELECT subject, model, device, window_start, count(*) AS n_pairs, first(gt ORDER BY n_alike DESC, gt) AS activity,
       [{", ".join(f"avg({name})" for name in FEATURES)}] AS axis_means,
       [{", ".join(f"stddev_pop({name})" for name in FEATURES)}] AS axis_stddevs
FROM counted
GROUP BY subject, model, device, window_start
"""
