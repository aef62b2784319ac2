"""DuckDB SQL reference queries for the documents, splits and features in ``preparation``."""

from botsift.plans.common_sql import try_cast_integer, terms

NORMALIZED_MESSAGES = f"""
SELECT * FROM (
    SELECT dataset, dialog_id, pos, coalesce(message, 0) AS message,
           {try_cast_integer("participant_index")} AS participant_index, coalesce(text, '') AS text
    FROM dialog_messages)
WHERE participant_index IS NOT NULL
"""

PARTICIPANT_TEXT = f"""
SELECT dataset, dialog_id, participant_index, count(*) AS num_messages,
       string_agg(text, ' ' ORDER BY pos, text) AS text_concat
FROM ({NORMALIZED_MESSAGES}) GROUP BY dataset, dialog_id, participant_index
"""

LABELLED_DOCUMENTS = f"""
SELECT * FROM train_labels JOIN ({PARTICIPANT_TEXT}) USING (dialog_id, participant_index)
WHERE dataset = 'train' AND is_bot IN (0, 1) AND NOT isnan(agreement)
"""

TRAINING_SET = f"""
SELECT dialog_id, participant_index, text_concat, is_bot FROM ({LABELLED_DOCUMENTS})
WHERE n_votes >= 1 AND agreement >= 0.8::DOUBLE
"""

SCORING_SET = f"""
SELECT id, dialog_id, participant_index, coalesce(d.text_concat, '') AS text_concat,
       d.text_concat IS NOT NULL AS has_messages
FROM score_requests
LEFT JOIN (FROM ({PARTICIPANT_TEXT}) WHERE dataset = 'test') d USING (dialog_id, participant_index)
"""

VAL_FRACTION = (
    "greatest(0.1::DOUBLE, least(0.3::DOUBLE, 100::DOUBLE / greatest(100, num_rows)))"
)

SPLIT_PLAN = f"""
SELECT num_rows, num_classes, {VAL_FRACTION} AS val_fraction,
       ceil(val_fraction * num_rows)::BIGINT AS val_rows, num_rows - val_rows AS train_rows,
       num_classes > 1 AS stratified
FROM (SELECT count(*) AS num_rows, count(DISTINCT is_bot) AS num_classes FROM ({TRAINING_SET}))
"""

CLASS_WEIGHTS = f"""
SELECT dialog_id, participant_index, is_bot,
       count(*) OVER () / (count(DISTINCT is_bot) OVER () * count(*) OVER (PARTITION BY is_bot))
           AS weight
FROM ({TRAINING_SET})
"""

NGRAM_COUNTS = f"""
SELECT dataset, dialog_id, participant_index, term, count(*) AS term_count
FROM (SELECT dataset, dialog_id, participant_index, unnest({terms("text_concat")}) AS term
      FROM ({PARTICIPANT_TEXT}))
GROUP BY dataset, dialog_id, participant_index, term
"""

TERM_STATISTICS = f"""
SELECT term, count(*) AS doc_freq, sum(term_count)::BIGINT AS total_count
FROM ({NGRAM_COUNTS}) JOIN ({TRAINING_SET}) USING (dialog_id, participant_index)
WHERE dataset = 'train' GROUP BY term
"""

VOCABULARY = f"""
SELECT term, (row_number() OVER (ORDER BY term) - 1)::INTEGER AS term_index, doc_freq, total_count,
       ln((1 + (SELECT count(*) FROM ({TRAINING_SET}))) / (1 + doc_freq)) + 1 AS idf
FROM (FROM ({TERM_STATISTICS}) WHERE doc_freq >= 2 ORDER BY total_count DESC, term LIMIT 40000)
"""

_UNIT_VECTORS = f"""
SELECT *, term_count * idf / sqrt(sum((term_count * idf) ^ 2) OVER (
           PARTITION BY dataset, dialog_id, participant_index)) AS weight
FROM ({NGRAM_COUNTS}) JOIN ({VOCABULARY}) USING (term)
"""

TRAINING_VECTORS = f"""
SELECT dialog_id, participant_index, term, weight
FROM ({_UNIT_VECTORS}) SEMI JOIN ({TRAINING_SET}) USING (dialog_id, participant_index)
WHERE dataset = 'train'
"""

REQUEST_VECTORS = f"""
SELECT dialog_id, participant_index, term, term_index, weight
FROM ({_UNIT_VECTORS}) SEMI JOIN score_requests USING (dialog_id, participant_index)
WHERE dataset = 'test'
"""
