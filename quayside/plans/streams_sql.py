"""DuckDB SQL equivalents of the streaming job outputs after all available input is processed."""

from quayside.plans.evaluation_sql import CLASS_ROWS
from quayside.plans.features_sql import TOKEN_OCCURRENCES
from quayside.plans.preparation_sql import MODEL_TABLE
from quayside.plans.scoring_sql import REPLY_IS_VALID

MODEL_ROWS = f"SELECT * EXCLUDE bill_id FROM ({MODEL_TABLE})"

VOCABULARY_COUNTS = f"""
SELECT feature, token, count(*) AS n_rows, min(report_month) AS first_month, max(report_month) AS last_month
FROM ({TOKEN_OCCURRENCES}) GROUP BY ALL
"""

CONFUSION_COUNTS = f"""
SELECT model_name, split_name, true_class, predicted_class, count(*) AS n_rows FROM ({CLASS_ROWS}) GROUP BY ALL
"""

MATCHED_REPLIES = f"""
SELECT reply_id, request_id, received_at, (epoch_us(replied_at) - epoch_us(received_at)) // 1000 AS latency_ms,
       {REPLY_IS_VALID} AS is_sound, IF(is_sound, len(proba_delay), NULL)::INT AS n_predictions
FROM replies JOIN (SELECT DISTINCT request_id, received_at FROM requests) USING (request_id)
WHERE epoch_us(replied_at) - epoch_us(received_at) BETWEEN 0 AND 3600000000
"""
