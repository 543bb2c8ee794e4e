"""DuckDB reference queries for the ``datasets`` jobs that do not use random sampling."""

from sensorfuse.plans.fusion_sql import EXAMPLES, FEATURES, FUSED, KEY


def _bucket(salt: str) -> str:
    return (
        f"(('0x' || md5(concat_ws('|', '{salt}', 5043, {KEY}))[1:8])::BIGINT % 10000)"
    )


STABLE_SPLIT_AND_FOLDS = f"""
SELECT {KEY}, activity,
       CASE WHEN {_bucket("split")} < 7000 THEN 'train' ELSE 'test' END AS side,
       CASE WHEN {_bucket("split")} < 7000 THEN ({_bucket("fold")} % 10)::INTEGER END AS fold
FROM {EXAMPLES}
"""

LABEL_VOCABULARY = f"""
SELECT activity, count(*) AS n_rows, (row_number() OVER (ORDER BY count(*) DESC, activity) - 1)::DOUBLE AS label
FROM {FUSED}
GROUP BY activity
"""

TRAINING_MATRIX = f"""
SELECT {KEY}, activity, label, [{FEATURES}] AS features
FROM {EXAMPLES} JOIN ({LABEL_VOCABULARY}) USING (activity)
"""
