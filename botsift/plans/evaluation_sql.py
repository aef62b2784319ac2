"""DuckDB SQL reference queries for the model quality reports in ``evaluation``."""

from botsift.plans.analysis_sql import LABELLED_MESSAGES
from botsift.plans.common_sql import ALL_MODELS, alias_version_query, scored
from botsift.plans.preparation_sql import NORMALIZED_MESSAGES, TRAINING_SET

_EPSILON = "2.220446049250313e-16"


def _metrics_query(predictions_query: str, group_by: str, count_alias: str) -> str:
    """Return SQL for count, log loss, accuracy, F1 and ROC AUC (from the bot class rank sum)."""
    return f"""
    WITH ranked AS (
        SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY round(p, 9))
                  + (count(*) OVER (PARTITION BY {group_by}, round(p, 9)) - 1) / 2 AS mid_rank
        FROM ({predictions_query})),
    sums AS (
        SELECT {group_by}, count(*) AS n, sum(is_bot) AS bots, sum(mid_rank * is_bot) AS rank_sum,
               avg(-ln(least(greatest(if(is_bot = 1, p, 1 - p), {_EPSILON}), 1 - {_EPSILON})))
                   AS logloss,
               avg(((p >= 0.5) = (is_bot = 1))::INTEGER) AS accuracy,
               count(*) FILTER (p >= 0.5 AND is_bot = 1) AS tp,
               count(*) FILTER ((p >= 0.5) <> (is_bot = 1)) AS wrong
        FROM ranked GROUP BY {group_by})
    SELECT {group_by}, n AS {count_alias}, logloss, accuracy,
           if(bots IN (0, n), 0, (rank_sum - bots * (bots + 1) / 2) / (bots * (n - bots)))
               AS roc_auc,
           if(bots IN (0, n), 0, 2 * tp / (2 * tp + wrong)) AS f1
    FROM sums
    """


SCORED_TRAINING_SET = scored(TRAINING_SET, "text_concat", ALL_MODELS)
_SCORED_BY_CHAMPION = scored(
    TRAINING_SET, "text_concat", alias_version_query("champion")
)

EVALUATION_REPORT = _metrics_query(
    f"""SELECT source, is_bot, p, unnest(['all', if(is_bot = 1, 'bot', 'human')]) AS subset
    FROM ({SCORED_TRAINING_SET})""",
    "source, subset",
    "num_dialogs",
)

CALIBRATION_TABLE = f"""
SELECT source, least(floor(10 * p), 9)::INTEGER AS score_bin, count(*) AS num_rows,
       avg(p) AS mean_probability, avg(is_bot) AS bot_rate
FROM ({SCORED_TRAINING_SET}) GROUP BY ALL
"""

THRESHOLD_METRICS = f"""
WITH judged AS (
    SELECT threshold_pct::INTEGER AS threshold_pct, is_bot, p >= threshold_pct / 100 AS flagged
    FROM range(101) thresholds(threshold_pct) LEFT JOIN ({_SCORED_BY_CHAMPION}) ON true)
SELECT threshold_pct,
       count(*) FILTER (flagged AND is_bot = 1) AS tp,
       count(*) FILTER (flagged AND is_bot = 0) AS fp,
       count(*) FILTER (NOT flagged AND is_bot = 1) AS fn,
       count(*) FILTER (NOT flagged AND is_bot = 0) AS tn,
       (tp + tn) / nullif(count(is_bot), 0) AS accuracy,
       if(count(DISTINCT is_bot) = 2, 2 * tp / (2 * tp + fp + fn), 0) AS f1
FROM judged GROUP BY threshold_pct
"""

_SCORED_MESSAGES = scored(
    f"FROM ({NORMALIZED_MESSAGES}) WHERE dataset = 'train'",
    "text",
    alias_version_query("champion"),
)

METRICS_BY_GRAIN = _metrics_query(
    f"""
    WITH singles AS ({_SCORED_MESSAGES}),
    means AS (SELECT dialog_id, participant_index, avg(p) AS p FROM singles GROUP BY ALL),
    labels AS (SELECT dialog_id, participant_index, is_bot FROM ({TRAINING_SET}))
    SELECT 'document' AS grain, is_bot, p FROM ({_SCORED_BY_CHAMPION})
    UNION ALL
    SELECT 'message', is_bot, p FROM labels JOIN singles USING (dialog_id, participant_index)
    UNION ALL
    SELECT 'mean', is_bot, p FROM labels JOIN means USING (dialog_id, participant_index)
    """,
    "grain",
    "num_cases",
)

_BINARY_LABELLED_MESSAGES = f"""
SELECT is_bot, coalesce(text, '') AS text FROM ({LABELLED_MESSAGES}) WHERE is_bot IN (0, 1)
"""

MESSAGE_LEVEL_METRICS = _metrics_query(
    scored(_BINARY_LABELLED_MESSAGES, "text", ALL_MODELS), "source", "num_messages"
)
