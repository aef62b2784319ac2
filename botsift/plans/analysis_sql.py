"""DuckDB SQL reference queries for the corpus statistics in ``analysis``."""

from botsift.plans.common_sql import try_cast_integer
from botsift.plans.preparation_sql import TRAINING_SET

_TRAIN_MESSAGES = f"""
SELECT * FROM (
    SELECT * REPLACE ({try_cast_integer("participant_index")} AS participant_index) FROM dialog_messages)
WHERE dataset = 'train' AND participant_index IS NOT NULL
"""

LABELLED_MESSAGES = f"""
SELECT dialog_id, participant_index, pos, message, text, is_bot
FROM ({_TRAIN_MESSAGES}) JOIN train_labels USING (dialog_id, participant_index)
"""

_TEXT_MEASURES = """
coalesce(sum(length(text)), 0)::BIGINT AS num_chars, avg(length(text)) AS mean_chars,
avg(regexp_matches(text, '[,.]')::INTEGER) AS mean_punct, count(text) AS num_messages
"""

DIALOG_STATS = f"""
SELECT dialog_id, {_TEXT_MEASURES}, max(is_bot) AS has_bot, count(text) > 5 AS is_long
FROM ({LABELLED_MESSAGES}) GROUP BY dialog_id
"""

LONG_DIALOGS = f"SELECT * EXCLUDE (is_long) FROM ({DIALOG_STATS}) WHERE is_long"

_SUMMARY_MEASURES = """
count(dialog_id) AS num_dialogs, coalesce(sum(has_bot), 0)::BIGINT AS num_bot_dialogs,
count(*) FILTER (has_bot = 0) AS num_human_dialogs, avg(num_chars) AS avg_dialog_length,
avg(mean_chars) AS avg_text_length, avg(num_messages) AS avg_num_messages,
nullif(corr(mean_punct, has_bot), 'NaN'::DOUBLE) AS punctuation_is_bot_corr
"""

CORPUS_SUMMARY = f"SELECT {_SUMMARY_MEASURES} FROM ({LONG_DIALOGS})"

SUMMARY_BY_LENGTH = f"""
SELECT more_than, {_SUMMARY_MEASURES}
FROM unnest([0, 2, 5, 10, 20, 50]) bounds(more_than)
LEFT JOIN ({DIALOG_STATS}) ON num_messages > more_than
GROUP BY more_than
"""

LABEL_COVERAGE = f"""
WITH said AS (
    SELECT dialog_id, participant_index, count(*) AS m FROM ({_TRAIN_MESSAGES}) GROUP BY ALL),
labelled AS (
    SELECT dialog_id, participant_index, count(*) AS l, count(DISTINCT is_bot) AS classes
    FROM train_labels WHERE dialog_id IS NOT NULL AND participant_index IS NOT NULL GROUP BY ALL)
SELECT CASE WHEN l IS NULL THEN 'unlabelled' WHEN m IS NULL THEN 'silent'
            WHEN classes > 1 THEN 'conflicting' WHEN l > 1 THEN 'repeated' ELSE 'single'
       END AS status,
       count(*) AS num_speakers, coalesce(sum(m), 0)::BIGINT AS num_messages,
       coalesce(sum(l), 0)::BIGINT AS num_labels, coalesce(sum(m * l), 0)::BIGINT AS joined_rows
FROM said FULL JOIN labelled USING (dialog_id, participant_index) GROUP BY status
"""

CLASS_PROFILE = f"""
WITH speakers AS (
    SELECT dialog_id, participant_index, {_TEXT_MEASURES} FROM ({_TRAIN_MESSAGES}) GROUP BY ALL)
SELECT is_bot, count(*) AS num_speakers, avg(num_messages) AS avg_num_messages,
       avg(mean_chars) AS avg_text_length, avg(mean_punct) AS avg_punct
FROM ({TRAINING_SET}) JOIN speakers USING (dialog_id, participant_index) GROUP BY is_bot
"""
