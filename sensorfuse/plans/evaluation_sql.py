"""DuckDB reference queries for the ``evaluation`` jobs that have exact results."""

SCORED = "(SELECT *, label = prediction AS correct FROM prediction_log WHERE isfinite(label) AND isfinite(prediction))"


def _is_valid_index(index: str, items: str) -> str:
    return f"({index} >= 0 AND {index} < len({items}) AND {index} = floor({index}))"


def _element_at(items: str, index: str) -> str:
    return f"CASE WHEN {_is_valid_index(index, items)} THEN {items}[try_cast({index} AS INTEGER) + 1] END"


_CLASS_SCORES = f"""(
    SELECT run_id, class_index,
           count(*) FILTER (label = class_index) AS true_rows,
           count(*) FILTER (prediction = class_index) AS predicted_rows,
           count(*) FILTER (label = class_index AND correct) AS correct_rows,
           coalesce(correct_rows / nullif(predicted_rows, 0), 0) AS class_precision,
           coalesce(correct_rows / nullif(true_rows, 0), 0) AS class_recall,
           2 * correct_rows / (true_rows + predicted_rows) AS class_f1
    FROM (SELECT run_id, label AS class_index FROM {SCORED} UNION SELECT run_id, prediction FROM {SCORED})
    JOIN {SCORED} USING (run_id)
    GROUP BY run_id, class_index
)"""

LABEL_DECODE = f"""
SELECT reading_id, run_id, {_element_at("class_names", "label")} AS activity,
       {_element_at("class_names", "prediction")} AS predicted_label,
       CASE WHEN class_names IS NULL THEN 'unknown_run'
            WHEN (label IS NOT NULL AND NOT {_is_valid_index("label", "class_names")})
              OR (prediction IS NOT NULL AND NOT {_is_valid_index("prediction", "class_names")})
            THEN 'bad_index' END AS problem
FROM prediction_log LEFT JOIN model_runs USING (run_id)
"""

CLASSIFICATION_METRICS = f"""
SELECT run_id, sum(true_rows)::BIGINT AS n_rows, sum(correct_rows) / sum(true_rows) AS accuracy,
       1 - accuracy AS test_error,
       sum(class_precision * true_rows) / sum(true_rows) AS weighted_precision,
       sum(class_recall * true_rows) / sum(true_rows) AS weighted_recall,
       sum(class_f1 * true_rows) / sum(true_rows) AS f1
FROM {_CLASS_SCORES}
GROUP BY run_id
"""

INDEX_ERROR_METRICS = f"""
SELECT run_id, count(*) AS n_rows, avg((prediction - label) ^ 2) AS mse, avg(abs(prediction - label)) AS mae,
       sqrt(mse) AS rmse, CASE WHEN min(label) < max(label) THEN 1 - mse / var_pop(label) END AS r2,
       avg((prediction - mean_label) ^ 2) AS explained_variance
FROM (SELECT *, avg(label) OVER (PARTITION BY run_id) AS mean_label FROM {SCORED})
GROUP BY run_id
"""

CONFUSION_MATRIX = f"""
SELECT run_id, label, prediction, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY run_id, label) AS label_share
FROM {SCORED}
GROUP BY run_id, label, prediction
"""

PER_CLASS_REPORT = f"""
SELECT run_id, class_index, {_element_at("class_names", "class_index")} AS activity, true_rows, predicted_rows,
       correct_rows, class_precision, class_recall, class_f1
FROM {_CLASS_SCORES} LEFT JOIN model_runs USING (run_id)
"""

ACCURACY_BY_SLICE = " UNION ALL ".join(f"""
    SELECT run_id, '{slice_col}' AS slice_kind, {slice_col} AS slice_value, count(*) AS n_rows,
           count(*) FILTER (correct) AS correct_rows, correct_rows / n_rows AS accuracy,
           any_value(overall) AS run_accuracy
    FROM (SELECT *, avg(correct::INTEGER) OVER (PARTITION BY run_id) AS overall FROM {SCORED})
    GROUP BY run_id, {slice_col}
    """ for slice_col in ("subject", "model"))

FOLD_SCORE_RANKING = f"""
WITH folds AS (
    SELECT run_id, fold, avg(correct::INTEGER) AS accuracy FROM {SCORED} WHERE fold IS NOT NULL GROUP BY ALL
),
runs AS (
    SELECT run_id, impurity, max_depth, num_trees, max_bins, count(*) AS n_folds, avg(accuracy) AS cv_accuracy,
           min(accuracy) AS worst_fold_accuracy
    FROM folds JOIN model_runs USING (run_id) WHERE run_kind = 'grid' GROUP BY ALL
)
SELECT *, place = 1 AS is_best
FROM (SELECT *, row_number() OVER (ORDER BY round(cv_accuracy, 9) DESC, run_id)::INTEGER AS place FROM runs)
"""

RUN_COMPARISON = f"""
WITH verdicts AS (SELECT run_id, reading_id, bool_and(correct) AS ok FROM {SCORED} GROUP BY ALL)
SELECT a.run_id AS run_a, b.run_id AS run_b, count(*) AS shared_readings,
       count(*) FILTER (a.ok AND b.ok) AS both_right,
       count(*) FILTER (a.ok AND NOT b.ok) AS only_a_right,
       count(*) FILTER (NOT a.ok AND b.ok) AS only_b_right,
       count(*) FILTER (NOT a.ok AND NOT b.ok) AS both_wrong,
       (only_a_right - only_b_right) ^ 2 / nullif(only_a_right + only_b_right, 0) AS mcnemar
FROM verdicts a JOIN verdicts b ON a.reading_id = b.reading_id AND a.run_id < b.run_id
GROUP BY a.run_id, b.run_id
"""

CONFIDENCE_CALIBRATION = f"""
SELECT run_id, least(floor(10 * confidence), 9)::INTEGER AS bin, count(*) AS n_rows,
       avg(confidence) AS mean_confidence, avg(correct::INTEGER) AS accuracy,
       avg(-ln(greatest(for_label, 1e-15))) AS log_loss
FROM (
    SELECT *, {_element_at("probability", "prediction")} AS confidence, {_element_at("probability", "label")} AS for_label
    FROM {SCORED}
    WHERE list_count(probability) = len(probability) AND list_min(probability) >= 0 AND list_max(probability) <= 1
)
WHERE confidence IS NOT NULL AND for_label IS NOT NULL
GROUP BY ALL
"""

ONE_VS_REST_AUC = """
WITH scores AS (
    SELECT run_id, label, (generate_subscripts(probability, 1) - 1)::INTEGER AS class_index,
           unnest(probability) AS score
    FROM prediction_log WHERE isfinite(label)
), ranked AS (
    SELECT *, label = class_index AS positive,
           rank() OVER (PARTITION BY run_id, class_index ORDER BY score)
           + (count(*) OVER (PARTITION BY run_id, class_index, score) - 1) / 2 AS mean_rank
    FROM scores WHERE isfinite(score)
)
SELECT run_id, class_index, count(*) FILTER (positive) AS positive_rows,
       count(*) FILTER (NOT positive) AS negative_rows,
       (sum(mean_rank) FILTER (positive) - positive_rows * (positive_rows + 1) / 2)
       / nullif(positive_rows * negative_rows, 0) AS auc
FROM ranked
GROUP BY run_id, class_index
"""
