"""DuckDB reference queries for the jobs in ``timing``."""

from sensorfuse.plans.fusion_sql import FUSED, HAS_KEY, HAS_RECORDING, KEY, READINGS

_RECORDING_KEY = "subject, model, device"
_RECORDING_JOIN_CONDITION = (
    "a.subject = g.subject AND a.model = g.model AND a.device = g.device"
)

COUNTER_GAPS = f"""
SELECT sensor, {_RECORDING_KEY}, previous + 1 AS first_missing, sample_idx - 1 AS last_missing,
       sample_idx - previous - 1 AS n_missing
FROM (
    SELECT *, lag(sample_idx) OVER (PARTITION BY sensor, {_RECORDING_KEY} ORDER BY sample_idx) AS previous
    FROM {READINGS} WHERE {HAS_KEY}
)
WHERE sample_idx - previous > 1
"""

RECORDING_TIMING = f"""
WITH recorded AS (
    SELECT *, min(arrival_time) FILTER (creation_time IS NOT NULL) OVER (
        PARTITION BY sensor, {_RECORDING_KEY} ORDER BY creation_time DESC NULLS FIRST
        GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS first_later_arrival
    FROM {READINGS} WHERE {HAS_RECORDING}
), steps AS (
    SELECT sensor, {_RECORDING_KEY},
           creation_time - lag(creation_time) OVER (PARTITION BY sensor, {_RECORDING_KEY} ORDER BY creation_time) AS step
    FROM (SELECT DISTINCT sensor, {_RECORDING_KEY}, creation_time FROM recorded)
), intervals AS (
    SELECT sensor, {_RECORDING_KEY}, list(step ORDER BY step) AS sorted FROM steps WHERE step IS NOT NULL GROUP BY ALL
), counts AS (
    SELECT sensor, {_RECORDING_KEY}, count(*) AS n_rows,
           count(*) FILTER (arrival_time > first_later_arrival) AS late_rows
    FROM recorded GROUP BY ALL
)
SELECT sensor, {_RECORDING_KEY}, n_rows, sorted[(len(sorted) + 1) // 2] AS median_interval_ns,
       sorted[-1] AS max_interval_ns, 1e9 / median_interval_ns AS rate_hz, late_rows
FROM counts LEFT JOIN intervals USING (sensor, {_RECORDING_KEY})
"""

PAIR_CLOCK_OFFSET = f"""
SELECT model, device, n_pairs, timed_pairs, sorted[(timed_pairs + 1) // 2] AS median_offset_ns,
       sorted[(95 * timed_pairs + 99) // 100] AS p95_offset_ns, sorted[timed_pairs] AS max_offset_ns
FROM (
    SELECT model, device, count(*) AS n_pairs, count(apart) AS timed_pairs,
           list(apart ORDER BY apart NULLS LAST) AS sorted
    FROM (SELECT *, abs(time_a - time_g) AS apart FROM {FUSED})
    GROUP BY ALL
)
"""

NEAREST_TIME_PAIRING = f"""
WITH accel AS (SELECT * FROM phone_accel WHERE {HAS_KEY} AND creation_time IS NOT NULL),
gyro AS (
    SELECT {_RECORDING_KEY}, creation_time, min(sample_idx) AS sample_idx
    FROM phone_gyro WHERE {HAS_KEY} AND creation_time IS NOT NULL GROUP BY ALL
), behind AS (
    SELECT a.*, g.sample_idx AS behind_idx, g.creation_time - a.creation_time AS behind_ns
    FROM accel a ASOF LEFT JOIN gyro g ON {_RECORDING_JOIN_CONDITION} AND a.creation_time >= g.creation_time
), both_ways AS (
    SELECT a.*, g.sample_idx AS ahead_idx, g.creation_time - a.creation_time AS ahead_ns
    FROM behind a ASOF LEFT JOIN gyro g ON {_RECORDING_JOIN_CONDITION} AND a.creation_time < g.creation_time
)
SELECT {KEY}, creation_time,
       CASE WHEN behind_ns IS NULL OR ahead_ns < -behind_ns THEN ahead_idx ELSE behind_idx END AS gyro_idx,
       CASE WHEN behind_ns IS NULL OR ahead_ns < -behind_ns THEN ahead_ns ELSE behind_ns END AS offset_ns,
       gyro_idx = sample_idx AS same_counter
FROM both_ways
"""

ACTIVITY_SEGMENTS = f"""
WITH moments AS (
    SELECT {_RECORDING_KEY}, creation_time, nullif(gt, 'null') AS activity, count(*) AS n_rows
    FROM phone_accel WHERE {HAS_RECORDING} AND creation_time IS NOT NULL GROUP BY ALL
), flagged AS (
    SELECT *, CASE WHEN creation_time - lag(creation_time) OVER in_time <= 60000000000
                    AND activity IS NOT DISTINCT FROM lag(activity) OVER in_time THEN 0 ELSE 1 END AS opens
    FROM moments
    WINDOW in_time AS (PARTITION BY {_RECORDING_KEY} ORDER BY creation_time, activity NULLS FIRST)
), numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY {_RECORDING_KEY} ORDER BY creation_time, activity NULLS FIRST) AS segment_no
    FROM flagged
)
SELECT {_RECORDING_KEY}, segment_no::BIGINT AS segment_no, activity, min(creation_time) AS start_time,
       max(creation_time) AS end_time, sum(n_rows)::BIGINT AS n_rows
FROM numbered
GROUP BY ALL
"""
