"""DuckDB reference queries for the jobs in ``scoring``."""

from sensorfuse.plans.fusion_sql import FEATURES, KEY, SCORABLE_PAIRS

_FEATURE_VALUE = (
    "CASE feature "
    + " ".join(f"WHEN '{name}' THEN {name}" for name in FEATURES.split(", "))
    + " END"
)

# ``votes`` has one row per tree traversal that reaches a leaf. UNION deduplicates, so the recursion stops on cycles.
VOTES = f"""
WITH RECURSIVE pairs AS MATERIALIZED (SELECT *, row_number() OVER () AS pair_no FROM {SCORABLE_PAIRS}),
walks AS (
    SELECT pair_no, node_id AS root_id, node_id FROM pairs, forest_nodes WHERE node_depth = 0
    UNION
    SELECT pair_no, root_id, CASE WHEN {_FEATURE_VALUE} <= threshold THEN left_id WHEN {_FEATURE_VALUE} > threshold THEN right_id END
    FROM walks JOIN forest_nodes USING (node_id) JOIN pairs USING (pair_no)
    WHERE leaf_class IS NULL AND NOT isnan(threshold)
), votes AS (
    SELECT pair_no, node_id, leaf_class FROM walks JOIN forest_nodes USING (node_id) WHERE leaf_class IS NOT NULL
), winners AS (
    SELECT pair_no, leaf_class AS predicted_label, count(*) AS votes,
           sum(count(*)) OVER (PARTITION BY pair_no) AS n_voters
    FROM votes GROUP BY pair_no, leaf_class
    QUALIFY row_number() OVER (PARTITION BY pair_no ORDER BY count(*) DESC, leaf_class) = 1
)"""

STORED_FOREST_SCORING = f"""{VOTES}
SELECT {KEY}, {FEATURES}, predicted_label, coalesce(votes, 0)::INTEGER AS votes,
       coalesce(n_voters, 0)::INTEGER AS n_voters
FROM pairs LEFT JOIN winners USING (pair_no)
"""

STORED_FOREST_TIMELINE = f"""{VOTES},
timed AS (
    SELECT pair_no, subject, model, device, time_a - ((time_a % 2000000000) + 2000000000) % 2000000000 AS window_start,
           count(*) OVER (PARTITION BY subject, model, device, window_start) AS n_pairs
    FROM pairs WHERE time_a IS NOT NULL
)
SELECT subject, model, device, window_start, n_pairs, leaf_class AS predicted_label,
       count(*) / sum(count(*)) OVER (PARTITION BY subject, model, device, window_start) AS vote_share
FROM timed JOIN votes USING (pair_no)
GROUP BY subject, model, device, window_start, n_pairs, leaf_class
QUALIFY row_number() OVER (PARTITION BY subject, model, device, window_start ORDER BY count(*) DESC, leaf_class) = 1
"""

STORED_FOREST_LEAF_AUDIT = f"""{VOTES},
visits AS (
    SELECT node_id, activity, count(*) AS n FROM votes JOIN pairs USING (pair_no)
    WHERE activity IS NOT NULL GROUP BY ALL
)
SELECT node_id, tree_id, leaf_class, coalesce(sum(n), 0)::BIGINT AS n_rows,
       coalesce(sum(n) FILTER (activity = leaf_class), 0)::BIGINT AS correct_rows,
       first(activity ORDER BY n DESC, activity) AS top_activity
FROM forest_nodes LEFT JOIN visits USING (node_id)
WHERE leaf_class IS NOT NULL
GROUP BY node_id, tree_id, leaf_class
"""
