"""DuckDB SQL equivalents of the ``scoring`` plans."""

from botsift.plans.common_sql import alias_version_query, try_cast_integer, scored
from botsift.plans.preparation_sql import PARTICIPANT_TEXT, SCORING_SET

DOCUMENT_PROBABILITIES = f"""
SELECT dataset, dialog_id, participant_index, p AS is_bot_probability,
       (p >= 0.5)::INTEGER AS predicted
FROM ({scored(PARTICIPANT_TEXT, "text_concat", alias_version_query("champion"))})
"""

_REPLAYED_MESSAGES = f"""
SELECT dataset, dialog_id, pos, coalesce(message, 0) AS message, coalesce(text, '') AS text,
       {try_cast_integer("coalesce(participant_index, '0')")} AS participant_index
FROM dialog_messages
"""

REPLAYED_DIALOGS = f"""
SELECT dataset, dialog_id,
       row_number() OVER (
           PARTITION BY dataset, dialog_id ORDER BY message, pos, participant_index, text) AS turn,
       participant_index, text, p AS is_bot_probability
FROM ({scored(_REPLAYED_MESSAGES, "text", alias_version_query("champion"))})
WHERE participant_index IS NOT NULL
"""

SUBMISSION = f"""
SELECT nullif(id, '') AS id, p AS is_bot
FROM ({scored(SCORING_SET, "text_concat", alias_version_query("champion"))})
"""

SAVED_MODEL_SCORES = f"""
SELECT id, (SELECT max(version) + 1 FROM model_versions WHERE name = 'model-logreg') AS version,
       p AS probability_before, p AS probability_after
FROM ({scored(SCORING_SET, "text_concat", alias_version_query("champion"))})
"""
