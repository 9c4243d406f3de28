"""DuckDB reference SQL for the feature queries."""

from quayside.plans.preparation_sql import CLASS_LIST
from quayside.schema import TEXT_FEATURES

_FEATURE_LIST = str(list(TEXT_FEATURES))

TOKEN_OCCURRENCES = f"""
SELECT shipment_id, report_month, unnest({_FEATURE_LIST}) AS feature,
       coalesce(unnest([{", ".join(TEXT_FEATURES)}]), '(UNKNOWN)') AS token
FROM shipments
"""

TEXT_VOCABULARIES = f"""
SELECT feature, token,
       row_number() OVER (PARTITION BY feature ORDER BY count(shipment_id) > 0, token)::INT AS token_index,
       count(shipment_id) AS n_rows
FROM ({TOKEN_OCCURRENCES} UNION ALL SELECT NULL, NULL, unnest({_FEATURE_LIST}), '(UNKNOWN)')
GROUP BY feature, token
"""

FEATURE_SPEC = f"""
SELECT feature AS column_name, 'x' AS role, list_position({_FEATURE_LIST}, feature)::INT AS column_pos,
       'categorical_str_w_vocab' AS kind, list(token ORDER BY token_index) AS vocabulary
FROM ({TEXT_VOCABULARIES}) GROUP BY feature
UNION ALL VALUES ('weight_kg', 'x', 0, 'numeric_float', NULL), ('y_be_delayed', 'y', 0, 'binary', NULL),
                 ('y_dpd_delayed', 'y', 1, 'multiclass', {CLASS_LIST})
"""

SAVED_SPEC_COLUMNS = """
WITH documents AS (
    SELECT data_period, try_cast(spec_json AS JSON) AS document, unnest(['x', 'y']) AS role FROM feature_specs
), readable AS (
    SELECT data_period, role, (document -> role)::VARCHAR[] AS names, document -> ('type_' || role) AS kinds
    FROM documents WHERE json_type(document, 'x') = 'ARRAY' AND json_type(document, 'y') = 'ARRAY'
), listed AS (
    SELECT data_period, role, (generate_subscripts(names, 1) - 1)::INT AS column_pos, unnest(names) AS column_name
    FROM readable
), filed AS (
    SELECT data_period, role, kind, members,
           unnest(IF(json_type(members) = 'OBJECT', json_keys(members), members ->> '$[*]')) AS column_name
    FROM (SELECT *, kinds -> kind AS members FROM (SELECT *, unnest(json_keys(kinds)) AS kind FROM readable))
)
SELECT data_period, role, column_pos, column_name, kind, (members -> column_name)::VARCHAR[] AS vocabulary
FROM listed LEFT JOIN filed USING (data_period, role, column_name)
QUALIFY row_number() OVER (PARTITION BY data_period, role, column_pos ORDER BY kind) = 1
"""

_SAVED_VOCABULARY = f"""
SELECT feature, token, min(place)::INT AS token_index
FROM (
    SELECT feature, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
    FROM (
        SELECT feature, (document -> ('$.type_x.categorical_str_w_vocab.' || feature))::VARCHAR[] AS tokens
        FROM (
            SELECT try_cast(arg_max(spec_json, data_period) AS JSON) AS document, unnest({_FEATURE_LIST}) AS feature
            FROM feature_specs
        )
    )
) GROUP BY ALL
"""

EMBEDDING_SIZES = f"""
SELECT *, vocab_size * embedding_width AS n_parameters, (sum(embedding_width) OVER () + 1)::INT AS input_width
FROM (
    SELECT feature, count(*) AS n_tokens, count(*) + 1 AS vocab_size, floor(sqrt(count(*) + 1))::INT AS embedding_width
    FROM ({TEXT_VOCABULARIES}) GROUP BY feature
)
"""

EXACT_VOCABULARY_SIZES = f"""
SELECT feature, data_year, count(*) AS n_rows, count(DISTINCT token) AS n_tokens
FROM (SELECT *, unnest([(report_month // 100)::VARCHAR, 'all']) AS data_year FROM ({TOKEN_OCCURRENCES})) GROUP BY ALL
"""

UNSEEN_TOKEN_RATES = f"""
WITH marked AS (
    SELECT *, token <> '(UNKNOWN)' AND min(report_month) OVER (PARTITION BY feature, token) >= 202206 AS unseen
    FROM ({TOKEN_OCCURRENCES})
)
SELECT feature, report_month, count(*) AS n_rows, count(*) FILTER (unseen) AS n_unseen,
       count(DISTINCT token) FILTER (unseen) AS n_unseen_tokens, avg(unseen::INT) AS unseen_share
FROM marked WHERE report_month >= 202206 GROUP BY ALL
"""

VOCABULARY_CHANGES = f"""
SELECT feature, token, saved.token_index AS old_index, rebuilt.token_index AS new_index,
       CASE WHEN old_index IS NULL THEN 'added' WHEN new_index IS NULL THEN 'dropped' ELSE 'kept' END AS status,
       coalesce(n_rows, 0) AS n_rows
FROM ({_SAVED_VOCABULARY}) saved FULL JOIN ({TEXT_VOCABULARIES}) rebuilt USING (feature, token)
"""

MONTH_INDEXES = """
WITH known AS (
    SELECT report_month, row_number() OVER (ORDER BY report_month) AS place
    FROM shipments WHERE report_month < 202206 GROUP BY report_month
)
SELECT shipment_id, report_month, coalesce(place, 0)::INT AS token_index,
       (SELECT count(*) + 1 FROM known)::INT AS vocab_size
FROM shipments LEFT JOIN known USING (report_month)
"""

_INDEX_COLUMNS = ", ".join(
    f"coalesce(max(token_index) FILTER (feature = '{name}'), 0) AS {name}_index"
    for name in TEXT_FEATURES
)

ENCODED_WITH_SAVED_SPEC = f"""
SELECT indexed.*, y_be_delayed, [(label IS NOT DISTINCT FROM y_dpd_delayed)::INT FOR label IN {CLASS_LIST}] AS y_one_hot
FROM (
    SELECT shipment_id, {_INDEX_COLUMNS}
    FROM ({TOKEN_OCCURRENCES}) LEFT JOIN ({_SAVED_VOCABULARY}) USING (feature, token) GROUP BY shipment_id
) indexed JOIN shipments USING (shipment_id)
"""

_WEIGHTS = "SELECT shipment_id, report_month, IF(isfinite(weight_kg), weight_kg, 0) AS weight FROM shipments"

NORMALIZED_WEIGHTS = f"""
SELECT shipment_id, avg(weight) FILTER (report_month < 202206) OVER () AS weight_mean,
       var_pop(weight) FILTER (report_month < 202206) OVER () AS weight_variance,
       (weight - weight_mean) / greatest(sqrt(weight_variance), 1e-7) AS weight_norm
FROM ({_WEIGHTS})
"""

FEATURE_VECTORS = f"""
WITH slots AS (
    SELECT feature, token,
           row_number() OVER (ORDER BY feature, token_index) + dense_rank() OVER (ORDER BY feature) AS slot
    FROM ({TEXT_VOCABULARIES})
), hot AS (
    SELECT shipment_id, list(slot::INT ORDER BY slot) AS hot_slots
    FROM ({TOKEN_OCCURRENCES}) JOIN slots USING (feature, token) GROUP BY shipment_id
)
SELECT shipment_id, (SELECT max(slot) + 1 FROM slots)::INT AS vector_size,
       (weight - avg(weight) OVER ()) / greatest(stddev_pop(weight) OVER (), 1e-7) AS weight_norm, hot_slots
FROM ({_WEIGHTS}) JOIN hot USING (shipment_id)
"""

CLASS_BALANCE_WEIGHTS = f"""
WITH labels AS (
    SELECT 'y_be_delayed' AS target, unnest(['0', '1']) AS label
    UNION ALL SELECT 'y_dpd_delayed', unnest({CLASS_LIST})
), given AS (
    SELECT shipment_id, 'y_be_delayed' AS target, y_be_delayed::VARCHAR AS label FROM shipments
    UNION ALL SELECT shipment_id, 'y_dpd_delayed', y_dpd_delayed FROM shipments
)
SELECT *, n_rows / nullif(sum(n_rows) OVER same_target, 0) AS share,
       avg(n_rows) OVER same_target / nullif(n_rows, 0) AS weight_balanced, 1 / nullif(n_rows, 0) AS weight_inverse
FROM (SELECT target, label, count(shipment_id) AS n_rows FROM labels LEFT JOIN given USING (target, label) GROUP BY ALL)
WINDOW same_target AS (PARTITION BY target)
"""
