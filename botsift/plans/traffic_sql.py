"""DuckDB SQL equivalents of the request and message log reports in ``traffic``."""

from botsift.plans.common_sql import (
    alias_version_query,
    try_cast_integer,
    scored,
    terms,
    utc_day,
)
from botsift.plans.registry_sql import SERVING_VERSION


def _json_string_field(field: str) -> str:
    return f"CASE WHEN json_type(doc, '$.{field}') = 'VARCHAR' THEN doc ->> '$.{field}' END"


def _json_uuid_field(field: str) -> str:
    groups = [
        "[0-9a-f]{8}",
        "[0-9a-f]{4}",
        "4[0-9a-f]{3}",
        "[89ab][0-9a-f]{3}",
        "[0-9a-f]{12}",
    ]
    pattern = f"{'-'.join(groups)}|{''.join(groups)}"
    return f"""CASE WHEN regexp_full_match(lower({_json_string_field(field)}), '{pattern}')
        THEN TRY_CAST({_json_string_field(field)} AS UUID)::VARCHAR END"""


VALIDATED_REQUESTS = f"""
WITH parsed AS (
    SELECT *, CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN body END AS doc
    FROM incoming_messages),
fields AS (
    SELECT *, {_json_string_field("text")} AS text, {_json_uuid_field("dialog_id")} AS dialog_id, {_json_uuid_field("id")} AS id,
           TRY_CAST(doc ->> '$.participant_index' AS DOUBLE) AS number,
           CASE WHEN json_type(doc, '$.participant_index') = 'VARCHAR'
                    THEN {try_cast_integer("(doc ->> '$.participant_index')")}
                WHEN number = floor(number) THEN TRY_CAST(number AS INTEGER)
           END AS participant_index
    FROM parsed)
SELECT *, CASE WHEN doc IS NULL THEN 'json' WHEN text IS NULL THEN 'text'
               WHEN dialog_id IS NULL THEN 'dialog_id' WHEN id IS NULL THEN 'id'
               WHEN participant_index IS NULL THEN 'participant_index' END AS reason
FROM fields
"""

VALID_REQUESTS = f"""
SELECT request_no, received_at, id, dialog_id, participant_index, text
FROM ({VALIDATED_REQUESTS}) WHERE reason IS NULL
"""

VALIDATION = f"""
SELECT request_no, reason, v.id, v.dialog_id, v.participant_index, v.text
FROM ({VALIDATED_REQUESTS}) LEFT JOIN ({VALID_REQUESTS}) v USING (request_no)
"""

PREDICTIONS = f"""
WITH hashed AS (
    SELECT *, md5('prediction/' || request_no || '/' || id) AS digest
    FROM ({scored(VALID_REQUESTS, "text", SERVING_VERSION)}))
SELECT request_no, (digest[:12] || '4' || digest[14:16] || '8' || digest[18:])::UUID::VARCHAR AS id,
       hashed.id AS message_id, dialog_id, participant_index, p AS is_bot_probability,
       true AS scored
FROM hashed
"""

MERGED_LOG = f"""
SELECT *, NULL::BIGINT AS request_no FROM message_log
UNION ALL BY NAME (
    SELECT * RENAME (received_at AS created_at)
    FROM ({VALID_REQUESTS}) ANTI JOIN message_log USING (id)
    QUALIFY request_no = min(request_no) OVER (PARTITION BY id))
"""

MERGE_OUTCOMES = f"""
SELECT r.request_no, r.id,
       CASE WHEN reason IS NOT NULL THEN 'invalid' WHEN r.request_no = m.request_no THEN 'inserted'
            WHEN r.text = m.text AND r.dialog_id = m.dialog_id
                 AND r.participant_index = m.participant_index THEN 'repeat'
            ELSE 'conflict' END AS outcome,
       created_at
FROM ({VALIDATION}) r LEFT JOIN ({MERGED_LOG}) m ON m.id = r.id
"""

DIALOG_HISTORY = """
SELECT dialog_id, row_number() OVER (PARTITION BY dialog_id ORDER BY created_at, id) AS turn,
       participant_index, text
FROM message_log
"""

SCORED_LOG = scored("FROM message_log", "text", SERVING_VERSION)

TEXT_SCORES = f"""
SELECT id, count(*) OVER (PARTITION BY text) AS copies, p AS is_bot_probability FROM ({SCORED_LOG})
"""

_CONTEXTS = """
SELECT id, dialog_id, participant_index, count(*) OVER so_far AS num_messages,
       string_agg(text, ' ') OVER so_far AS context
FROM message_log
WINDOW so_far AS (PARTITION BY dialog_id, participant_index ORDER BY created_at, id)
"""

CONTEXT_SCORES = f"""
SELECT id, dialog_id, participant_index, num_messages, p AS is_bot_probability
FROM ({scored(_CONTEXTS, "context", SERVING_VERSION)})
"""

_SPEAKERS = """
SELECT dialog_id, participant_index, count(*) AS said,
       string_agg(text, ' ' ORDER BY created_at, id) AS context
FROM message_log GROUP BY ALL
"""

DIALOG_VERDICTS = f"""
SELECT dialog_id, sum(said)::BIGINT AS num_messages, count(*) AS num_participants,
       count(*) FILTER (p >= 0.5) AS num_bots,
       first(participant_index ORDER BY round(p, 9) DESC, participant_index) AS suspect_index,
       first(p ORDER BY round(p, 9) DESC, participant_index) AS suspect_probability
FROM ({scored(_SPEAKERS, "context", SERVING_VERSION)}) GROUP BY dialog_id
"""

DAILY_DISAGREEMENT = f"""
SELECT {utc_day("a.created_at")} AS day, count(*) AS num_messages,
       count(*) FILTER (a.p >= 0.5) AS champion_flagged,
       count(*) FILTER (b.p >= 0.5) AS challenger_flagged,
       count(*) FILTER ((a.p >= 0.5) <> (b.p >= 0.5)) AS disagreements,
       avg(abs(a.p - b.p)) AS mean_gap, max(abs(a.p - b.p)) AS max_gap
FROM ({scored("FROM message_log", "text", alias_version_query("champion"))}) a
JOIN ({scored("FROM message_log", "text", alias_version_query("challenger"))}) b USING (id)
GROUP BY day
"""

DAILY_COVERAGE = f"""
WITH known AS (SELECT term FROM model_weights SEMI JOIN ({SERVING_VERSION}) USING (source)),
counted AS (
    SELECT id, count(*) AS seen, count(known.term) AS found
    FROM (SELECT id, unnest({terms("text")}) AS term FROM message_log) LEFT JOIN known USING (term)
    GROUP BY id)
SELECT {utc_day("created_at")} AS day, count(*) AS num_messages,
       count(*) FILTER (coalesce(found, 0) = 0) AS blind_messages,
       coalesce(sum(seen), 0)::BIGINT AS num_terms, coalesce(sum(found), 0)::BIGINT AS known_terms,
       sum(found) / sum(seen) AS coverage
FROM message_log LEFT JOIN counted USING (id) GROUP BY day
"""
