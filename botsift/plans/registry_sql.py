"""DuckDB SQL reference queries for the model registry operations in ``registry``."""

from botsift.plans.tracking_sql import ORDER_BY_BEST_RUN, CANDIDATE_RUNS

RUN_VERSIONS = """
SELECT r.run_id, model_name, max(version) AS version, count(version) AS num_versions
FROM (SELECT run_id, coalesce('model-' || params['model_class'], 'model') AS model_name
      FROM experiment_runs) r
LEFT JOIN model_versions v ON v.run_id = r.run_id AND name = model_name
GROUP BY r.run_id, model_name
"""

LATEST_VERSIONS = """
SELECT name, count(*) AS num_versions, max(version) AS latest_version,
       max(version) FILTER (current_stage = 'Production') AS production_version
FROM model_versions GROUP BY name
"""

NEW_VERSIONS = f"""
SELECT model_name AS name,
       coalesce(latest_version, 0) + row_number() OVER (
           PARTITION BY model_name ORDER BY end_time NULLS LAST, run_id) AS version,
       run_id, 'None' AS current_stage,
       coalesce(artifact_uri, 'runs:/' || run_id) || '/model' AS source
FROM experiment_runs JOIN ({RUN_VERSIONS}) r USING (run_id)
LEFT JOIN ({LATEST_VERSIONS}) l ON l.name = model_name
WHERE status = 3 AND lifecycle_stage = 'active' AND r.num_versions = 0
"""

RESOLVED_VERSIONS = f"""
WITH live AS (
    SELECT name, max(version) FILTER (alias = 'champion') AS champion,
           max(version) FILTER (alias = 'production') AS production,
           max(version) FILTER (alias = 'challenger') AS challenger
    FROM model_aliases SEMI JOIN model_versions USING (name, version) GROUP BY name)
SELECT name,
       coalesce(champion, production, challenger, production_version, latest_version) AS version,
       CASE WHEN champion IS NOT NULL THEN 'champion' WHEN production IS NOT NULL THEN 'production'
            WHEN challenger IS NOT NULL THEN 'challenger'
            WHEN production_version IS NOT NULL THEN 'stage' ELSE 'latest' END AS chosen_by,
       'models:/' || name || '/' || version AS model_uri,
       row_number() OVER (
           ORDER BY champion IS NULL, coalesce(champion, latest_version) DESC, name) AS serving_rank
FROM ({LATEST_VERSIONS}) LEFT JOIN live USING (name)
"""

SERVING_VERSION = f"""
SELECT * FROM ({RESOLVED_VERSIONS}) JOIN model_versions USING (name, version) WHERE serving_rank = 1
"""

SERVING_MODEL = f"""
SELECT name, version, chosen_by, model_uri, chosen_by <> 'champion' AS champion_set,
       num_terms, intercept
FROM ({SERVING_VERSION}) LEFT JOIN (
    SELECT source, count(*) FILTER (term <> '(intercept)') AS num_terms,
           coalesce(sum(coef) FILTER (term = '(intercept)'), 0) AS intercept
    FROM model_weights GROUP BY source) USING (source)
"""

ALIASES_WITH_CHAMPIONS = f"""
WITH added AS (
    SELECT name, 'champion' AS alias, version FROM ({RESOLVED_VERSIONS})
    WHERE chosen_by <> 'champion')
SELECT *, true AS changed FROM added
UNION ALL SELECT *, false FROM model_aliases ANTI JOIN added USING (name, alias)
"""

PROMOTIONS = f"""
WITH ranked AS (
    SELECT model_name, list(run_id {ORDER_BY_BEST_RUN}) AS runs, list(version {ORDER_BY_BEST_RUN}) AS versions
    FROM ({CANDIDATE_RUNS}) JOIN ({RUN_VERSIONS}) USING (run_id)
    WHERE experiment_name = 'bot-watch' GROUP BY model_name)
SELECT model_name, runs[1] AS best_run_id, runs[2] AS second_run_id,
       CASE WHEN len(runs) < 2 THEN 'too_few_runs'
            WHEN versions[1] + versions[2] IS NULL THEN 'no_version' ELSE 'promoted' END AS outcome,
       if(outcome = 'promoted', versions[1], a.version) AS champion_version,
       if(outcome = 'promoted', versions[2], b.version) AS challenger_version
FROM ranked
LEFT JOIN model_aliases a ON a.name = model_name AND a.alias = 'champion'
LEFT JOIN model_aliases b ON b.name = model_name AND b.alias = 'challenger'
"""
