"""DuckDB reference queries for the exact (non-approximate) jobs in ``quality``."""

from sensorfuse.plans.fusion_sql import (
    EXAMPLES,
    FUSED,
    HAS_KEY,
    HAS_RECORDING,
    IS_CLEAN,
    JOINED,
    KEY,
    READINGS,
    KEY_JOIN_CONDITION,
)

_HAS_AXES = "x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL"

FUSION_FUNNEL = f"""
SELECT model,
       count(*) FILTER (sensor = 'accelerometer') AS accel_rows,
       count(*) FILTER (sensor = 'accelerometer' AND {_HAS_AXES}) AS accel_with_axes,
       count(*) FILTER (sensor = 'accelerometer' AND {IS_CLEAN}) AS accel_clean,
       count(*) FILTER (sensor = 'gyroscope') AS gyro_rows,
       count(*) FILTER (sensor = 'gyroscope' AND {_HAS_AXES}) AS gyro_with_axes,
       count(*) FILTER (sensor = 'gyroscope' AND {IS_CLEAN}) AS gyro_clean,
       (SELECT count(*) FROM {JOINED} p WHERE p.model = r.model) AS joined_rows,
       (SELECT count(*) FROM {FUSED} p WHERE p.model = r.model) AS fused_rows,
       (SELECT count(*) FROM {EXAMPLES} p WHERE p.model = r.model) AS example_rows
FROM {READINGS} r
GROUP BY model
"""

UNPAIRED_READINGS = f"""
WITH readings AS {READINGS}, clean AS (SELECT * FROM readings WHERE {IS_CLEAN})
SELECT sensor, {KEY}, gt,
       CASE WHEN NOT ({HAS_KEY}) THEN 'null_key'
            WHEN NOT EXISTS (
                SELECT 1 FROM readings g
                WHERE g.sensor <> a.sensor AND g.subject = a.subject AND g.model = a.model AND g.device = a.device
            ) THEN 'no_recording'
            WHEN NOT EXISTS (SELECT 1 FROM readings g WHERE g.sensor <> a.sensor AND {KEY_JOIN_CONDITION}) THEN 'no_counter'
            ELSE 'partner_unclean' END AS reason
FROM clean a
WHERE NOT EXISTS (SELECT 1 FROM clean g WHERE g.sensor <> a.sensor AND {KEY_JOIN_CONDITION})
"""

LABEL_CONFLICT_MATRIX = f"""
SELECT gt_a, gt_g, count(*) AS n_pairs, count(DISTINCT (subject, model, device)) AS n_recordings,
       count(*) / sum(count(*)) OVER (PARTITION BY gt_a) AS share
FROM {JOINED}
GROUP BY gt_a, gt_g
"""

REPEATED_KEY_REPORT = f"""
WITH per_key AS (
    SELECT {KEY},
           count(*) FILTER (sensor = 'accelerometer') AS accel_rows,
           count(*) FILTER (sensor = 'gyroscope') AS gyro_rows,
           count(DISTINCT (x, y, z, gt)) FILTER (sensor = 'accelerometer') AS accel_versions,
           count(DISTINCT (x, y, z, gt)) FILTER (sensor = 'gyroscope') AS gyro_versions
    FROM {READINGS}
    WHERE {IS_CLEAN} AND {HAS_KEY}
    GROUP BY ALL
)
SELECT *, accel_rows * gyro_rows AS joined_rows, (SELECT count(*) FROM {FUSED} g WHERE {KEY_JOIN_CONDITION}) AS fused_rows
FROM per_key a
WHERE accel_rows > 1 OR gyro_rows > 1
"""

HANDSET_QUALITY_PROFILE = f"""
SELECT sensor, model, device, count(*) AS n_rows,
       count(*) FILTER (NOT ({_HAS_AXES})) AS null_axis_rows,
       count(*) FILTER (isnan(x) OR isnan(y) OR isnan(z)) AS nan_axis_rows,
       count(*) FILTER (gt IS NULL) AS null_label_rows,
       count(*) FILTER (gt = 'null') AS unlabelled_rows,
       count(*) FILTER (NOT ({HAS_KEY})) AS null_key_rows,
       count(*) - count(DISTINCT (sample_idx, arrival_time, creation_time, x, y, z, subject, gt)) AS repeated_rows,
       count(DISTINCT subject) AS n_subjects
FROM {READINGS}
GROUP BY sensor, model, device
"""

HEAVY_RECORDINGS = f"""
SELECT sensor, subject, model, device, count(*) AS approx_rows,
       (sum(count(*)) OVER (PARTITION BY sensor))::BIGINT AS total_rows
FROM {READINGS}
WHERE {HAS_RECORDING}
GROUP BY sensor, subject, model, device
QUALIFY approx_rows * 100 >= total_rows
"""

# The exact counts that ``approx_distinct_keys`` estimates.
DISTINCT_KEYS = f"""
SELECT sensor, model, count(*) AS n_rows, count(DISTINCT ({KEY})) AS approx_keys,
       count(DISTINCT subject) AS approx_subjects
FROM {READINGS}
WHERE {HAS_KEY}
GROUP BY GROUPING SETS ((sensor, model), (sensor))
"""
