"""DuckDB reference queries for each stream's expected output after all input is processed."""

from botsift.plans.common_sql import scored
from botsift.plans.registry_sql import SERVING_VERSION
from botsift.plans.tracking_sql import LEADERBOARD
from botsift.plans.traffic_sql import VALIDATED_REQUESTS, MERGED_LOG, VALID_REQUESTS

TEXT_SCORES = f"""
SELECT request_no, p AS is_bot_probability
FROM ({scored(f"FROM ({VALIDATED_REQUESTS}) WHERE text IS NOT NULL", "text", SERVING_VERSION)})
"""

FULL_MESSAGE_LOG = (
    f"SELECT id, text, dialog_id, participant_index, created_at FROM ({MERGED_LOG})"
)

_LIVE_SPEAKERS = f"""
SELECT dialog_id, participant_index, count(*) AS num_messages, max(created_at) AS last_message_at,
       string_agg(text, ' ' ORDER BY created_at, id) AS context
FROM ({MERGED_LOG}) GROUP BY dialog_id, participant_index HAVING count(request_no) > 0
"""

LIVE_SCORES = f"""
SELECT dialog_id, participant_index, num_messages, last_message_at, p AS is_bot_probability
FROM ({scored(_LIVE_SPEAKERS, "context", SERVING_VERSION)})
"""

HOURLY_BOT_RATE = f"""
SELECT date_trunc('hour', r.received_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
       count(*) AS num_requests, count(*) - count(p) AS num_rejected,
       count(*) FILTER (p >= 0.5) AS num_flagged, avg((p >= 0.5)::INTEGER) AS bot_rate,
       avg(p) AS mean_probability
FROM incoming_messages r
LEFT JOIN ({scored(VALID_REQUESTS, "text", SERVING_VERSION)}) USING (request_no)
GROUP BY hour_start
"""

BEST_RUNS = f"""
SELECT experiment_id, model_class, place, run_id, val_logloss
FROM ({LEADERBOARD}) WHERE place <= 2 AND val_logloss IS NOT NULL
"""
