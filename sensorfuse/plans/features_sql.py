"""DuckDB reference queries for the exact (non-approximate) jobs in ``features``."""

from sensorfuse.plans.fusion_sql import FEATURES, FINITE_EXAMPLES

_FEATURE_NAMES = FEATURES.split(", ")

_FEATURE_VALUES = "({})".format(
    " UNION ALL ".join(
        f"SELECT model, activity, '{name}' AS feature, {name} AS value FROM examples"
        for name in _FEATURE_NAMES
    )
)

AXIS_STATISTICS = f"""
WITH examples AS {FINITE_EXAMPLES}
SELECT activity, feature, count(*) AS n_rows, avg(value) AS mean_value, stddev_pop(value) AS stddev_value,
       min(value) AS min_value, list(value ORDER BY value)[(count(*) + 1) // 2] AS median_value,
       max(value) AS max_value
FROM {_FEATURE_VALUES}
GROUP BY activity, feature
"""

FEATURE_CORRELATION = f"WITH examples AS {FINITE_EXAMPLES} " + " UNION ALL ".join(
    f"""
    SELECT activity, '{feature_1}' AS feature_1, '{feature_2}' AS feature_2, count(*) AS n_rows,
           CASE WHEN min({feature_1}) < max({feature_1}) AND min({feature_2}) < max({feature_2})
                THEN corr({feature_1}, {feature_2}) END AS correlation
    FROM examples GROUP BY activity
    """
    for index, feature_1 in enumerate(_FEATURE_NAMES)
    for feature_2 in _FEATURE_NAMES[index + 1 :]
)

FEATURE_SPLIT_RANKING = f"""
WITH examples AS {FINITE_EXAMPLES},
counts AS (SELECT feature, value, activity, count(*) AS n FROM {_FEATURE_VALUES} GROUP BY ALL),
classes AS (SELECT feature, activity, sum(n)::DOUBLE AS overall FROM counts GROUP BY ALL),
sides AS (
    SELECT feature, value, overall,
           sum(coalesce(n, 0)) OVER (PARTITION BY feature, activity ORDER BY value)::DOUBLE AS on_left,
           overall - on_left AS on_right
    FROM (SELECT DISTINCT feature, value FROM counts)
    JOIN classes USING (feature) LEFT JOIN counts USING (feature, value, activity)
), shares AS (
    SELECT *, sum(on_left) OVER candidate AS l, sum(on_right) OVER candidate AS r
    FROM sides WINDOW candidate AS (PARTITION BY feature, value)
), gains AS (
    SELECT feature, value, l, r,
           sum(on_left ^ 2 / l + on_right ^ 2 / r - overall ^ 2 / (l + r)) / (l + r) AS gini,
           sum(on_left * log2(greatest(on_left, 1) / l) + on_right * log2(greatest(on_right, 1) / r)
               - overall * log2(overall / (l + r))) / (l + r) AS entropy
    FROM shares WHERE r > 0 GROUP BY feature, value, l, r
), best AS (
    SELECT * FROM (UNPIVOT (SELECT * RENAME (value AS threshold) FROM gains) ON gini, entropy
                   INTO NAME impurity VALUE gain)
    QUALIFY gain >= max(gain) OVER (PARTITION BY feature, impurity) - 1e-12
)
SELECT feature, impurity, threshold, gain, l::BIGINT AS left_rows, r::BIGINT AS right_rows
FROM best
QUALIFY row_number() OVER (PARTITION BY feature, impurity ORDER BY threshold) = 1
"""

PHONE_MODEL_SHIFT = f"""
WITH examples AS {FINITE_EXAMPLES},
counts AS (SELECT model, activity, feature, value, count(*) AS n FROM {_FEATURE_VALUES} GROUP BY ALL),
pooled AS (SELECT activity, feature, value, sum(n) AS everyone FROM counts GROUP BY ALL),
curves AS (
    SELECT model, activity, feature,
           sum(coalesce(n, 0)) OVER rising AS own, sum(everyone - coalesce(n, 0)) OVER rising AS others,
           sum(coalesce(n, 0)) OVER whole AS n_rows, sum(everyone - coalesce(n, 0)) OVER whole AS other_rows
    FROM (SELECT DISTINCT model, activity, feature FROM counts)
    JOIN pooled USING (activity, feature) LEFT JOIN counts USING (model, activity, feature, value)
    WINDOW whole AS (PARTITION BY model, activity, feature),
           rising AS (PARTITION BY model, activity, feature ORDER BY value)
)
SELECT model, activity, feature, n_rows::BIGINT AS n_rows, other_rows::BIGINT AS other_rows,
       max(abs(own / n_rows - others / nullif(other_rows, 0))) AS ks_distance
FROM curves
GROUP BY model, activity, feature, n_rows, other_rows
"""
