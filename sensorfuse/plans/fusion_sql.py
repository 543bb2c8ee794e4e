"""DuckDB reference queries for the jobs in ``fusion``, and the join subqueries shared with other jobs."""

KEY_JOIN_CONDITION = "a.sample_idx = g.sample_idx AND a.subject = g.subject AND a.model = g.model AND a.device = g.device"
KEY = "sample_idx, subject, model, device"
FEATURES = "x_a, y_a, z_a, x_g, y_g, z_g"
IS_CLEAN = "x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL AND gt IS NOT NULL AND gt <> 'null'"
HAS_RECORDING = "subject IS NOT NULL AND model IS NOT NULL AND device IS NOT NULL"
HAS_KEY = f"sample_idx IS NOT NULL AND {HAS_RECORDING}"

READINGS = """(
    SELECT 'accelerometer' AS sensor, * FROM phone_accel
    UNION ALL BY NAME SELECT 'gyroscope' AS sensor, * FROM phone_gyro
)"""


def _all_features_match(condition: str) -> str:
    return " AND ".join(condition.format(name) for name in FEATURES.split(", "))


def build_pairs_sql(accel: str, gyro: str) -> str:
    return f"""(
        SELECT a.sample_idx, a.subject, a.model, a.device,
               a.x AS x_a, a.y AS y_a, a.z AS z_a, a.gt AS gt_a, a.creation_time AS time_a,
               g.x AS x_g, g.y AS y_g, g.z AS z_g, g.gt AS gt_g, g.creation_time AS time_g
        FROM {accel} a JOIN {gyro} g ON {KEY_JOIN_CONDITION}
    )"""


def build_joined_sql(accel: str, gyro: str) -> str:
    return f"""(
        SELECT *, gt_a AS activity FROM {build_pairs_sql(accel, gyro)}
        WHERE {_all_features_match("{0} IS NOT NULL")} AND gt_a <> 'null' AND gt_g <> 'null'
    )"""


PAIRS = build_pairs_sql("phone_accel", "phone_gyro")
JOINED = build_joined_sql("phone_accel", "phone_gyro")
FUSED = f"(SELECT * FROM {JOINED} WHERE gt_a = gt_g)"
EXAMPLES = f"(SELECT * FROM {FUSED} WHERE {_all_features_match('NOT isnan({0})')})"
FINITE_EXAMPLES = (
    f"(SELECT * FROM {FUSED} WHERE {_all_features_match('isfinite({0})')})"
)
SCORABLE_PAIRS = f"""(
    SELECT *, CASE WHEN gt_a = gt_g AND gt_a <> 'null' THEN gt_a END AS activity
    FROM {PAIRS} WHERE {_all_features_match("NOT isnan({0})")}
)"""

SENSOR_FUSION = f"""
SELECT {KEY}, x_a, y_a, z_a, gt_a, x_g, y_g, z_g, gt_g, true AS labels_agree, activity FROM {FUSED}
"""

SENSOR_JOIN = f"""
SELECT {KEY}, x_a, y_a, z_a, gt_a, x_g, y_g, z_g, gt_g, gt_a = gt_g AS labels_agree, activity FROM {JOINED}
"""

FUSED_EXAMPLE_COLUMNS = f"SELECT {KEY}, {FEATURES}, activity FROM {FUSED}"

FUSED_ROW_COUNT = f"SELECT count(*) AS fused_rows FROM {FUSED}"

FUSED_PREVIEW = f"""
SELECT row_number() OVER (ORDER BY subject, model, device, sample_idx, activity, {FEATURES})::INTEGER AS row_no,
       {KEY}, {FEATURES}, activity
FROM {FUSED}
QUALIFY row_no <= 100
"""

CLEAN_SENSOR_READINGS = (
    f"SELECT sensor, {KEY}, x, y, z, gt FROM {READINGS} WHERE {IS_CLEAN}"
)

LABEL_RECONCILE = f"""
SELECT {KEY}, gt_a, gt_g, gt_a = gt_g AS labels_agree, coalesce(gt_a, gt_g) AS activity FROM {PAIRS}
"""

FUSED_VIEW_COVERAGE = f"""
SELECT model, activity, count(*) AS joined_rows, count(*) FILTER (gt_a = gt_g) AS fused_rows,
       count(DISTINCT subject) FILTER (gt_a = gt_g) AS n_subjects
FROM {JOINED}
GROUP BY CUBE (model, activity)
"""
