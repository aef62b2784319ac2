"""DuckDB SQL equivalents of the grid and planned-run reports in ``sweeps``."""

from botsift.plans.preparation_sql import LABELLED_DOCUMENTS, VAL_FRACTION

SWEEP_GRID = f"""
WITH cells AS (
    SELECT (i + 1)::INTEGER AS cell, (i // 10 + 1)::INTEGER AS num_estimates,
           (5 + i // 2 - 5 * (i // 10)) / 10 AS consent_threshold,
           ['logreg', 'svc'][1 + (i & 1)] AS model_class,
           printf('%s-ne%d-ct%.1f', model_class, num_estimates, consent_threshold) AS run_name,
           i < 10 AS selected
    FROM range(50) numbers(i)),
sized AS (
    SELECT cells.*, count(is_bot) AS num_rows, count(*) FILTER (is_bot = 1) AS num_bots
    FROM cells LEFT JOIN ({LABELLED_DOCUMENTS})
        ON n_votes >= num_estimates AND agreement >= consent_threshold
    GROUP BY ALL)
SELECT *, ceil({VAL_FRACTION} * num_rows)::BIGINT AS val_rows, num_rows - val_rows AS train_rows
FROM sized
"""

PLANNED_RUN_ENTRIES = f"""
WITH cells AS (FROM ({SWEEP_GRID}) WHERE selected),
params AS (
    SELECT run_name, num_estimates::VARCHAR AS num_estimates,
           consent_threshold::VARCHAR AS consent_threshold, model_class AS model_type, model_class,
           '1.0' AS "model_params.C", 'balanced' AS "model_params.class_weight",
           if(model_class = 'logreg', '1000', NULL) AS "model_params.max_iter",
           if(model_class = 'logreg', 'lbfgs', NULL) AS "model_params.solver",
           if(model_class = 'svc', 'rbf', NULL) AS "model_params.kernel",
           '40000' AS "data_processing_params.tfidf_max_features",
           '2' AS "data_processing_params.tfidf_min_df",
           '1-2' AS "data_processing_params.tfidf_ngram"
    FROM cells),
metrics AS (
    SELECT run_name, train_rows::DOUBLE AS train_num_dialogs, val_rows::DOUBLE AS val_num_dialogs
    FROM cells)
SELECT run_name, 'param' AS kind, entry, param_value, NULL::DOUBLE AS metric_value
FROM params UNPIVOT (param_value FOR entry IN (COLUMNS(* EXCLUDE (run_name))))
UNION ALL
SELECT run_name, 'metric', entry, NULL, metric_value
FROM metrics UNPIVOT (metric_value FOR entry IN (train_num_dialogs, val_num_dialogs))
"""
