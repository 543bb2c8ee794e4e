"""DuckDB reference queries for the jobs in ``sensor_store``."""

from sensorfuse.plans.fusion_sql import (
    FEATURES,
    HAS_KEY,
    KEY,
    READINGS,
    KEY_JOIN_CONDITION,
    build_joined_sql,
)

_COLUMNS = "sensor, sample_idx, arrival_time, creation_time, x, y, z, subject, model, device, gt"

LATEST_UPLOADS = f"""(
    SELECT *, count(*) OVER (PARTITION BY sensor, {KEY}) AS n_versions
    FROM (SELECT DISTINCT * FROM reading_uploads)
    WHERE sensor IN ('accelerometer', 'gyroscope') AND {HAS_KEY}
    QUALIFY row_number() OVER (PARTITION BY sensor, {KEY} ORDER BY uploaded_at DESC, upload_id DESC) = 1
)"""

SENSOR_STORE_UPSERT = f"""
SELECT {_COLUMNS}, upload_id FROM {LATEST_UPLOADS}
UNION ALL
SELECT {_COLUMNS}, NULL FROM {READINGS} a
WHERE NOT EXISTS (SELECT 1 FROM {LATEST_UPLOADS} g WHERE a.sensor = g.sensor AND {KEY_JOIN_CONDITION})
"""

FUSED_TABLE_REFRESH = f"""
WITH merged AS ({SENSOR_STORE_UPSERT}),
accel AS (SELECT * FROM merged WHERE sensor = 'accelerometer'),
gyro AS (SELECT * FROM merged WHERE sensor = 'gyroscope')
SELECT {KEY}, {FEATURES}, activity FROM {build_joined_sql("accel", "gyro")} WHERE gt_a = gt_g
"""
