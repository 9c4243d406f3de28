"""DuckDB SQL equivalents of the preparation queries."""

_READ_COLUMNS = """
    report_month, arrival_date_estimate, IF(isnan(arrival_date_delay), NULL, arrival_date_delay) AS arrival_date_delay,
    carrier_code, container_id, container_type_of_service, place_of_receipt, port_of_lading, port_of_unlading,
    vessel_name, vessel_type, IF(isnan(weight_kg_outliers_off), NULL, weight_kg_outliers_off) AS weight_kg_outliers_off
"""
CLASS_LIST = "['[00]', '[01-03]', '[04-07]', '[08-14]', '[15-21]', '[22+]']"


def _clean_text_sql(column: str) -> str:
    whitespace = r"[\t-\r\x{85}\p{Z}]+"
    return f"regexp_replace(coalesce({column}, '(UNKNOWN)'), '^{whitespace}|{whitespace}$', '', 'g') AS {column}"


DISTINCT_BILLS = f"""
SELECT min(bill_id) AS bill_id, {_READ_COLUMNS}, count(*) AS n_rows, count(DISTINCT bill_id) AS n_bill_ids
FROM bills GROUP BY ALL
"""

_DERIVED_CTE = f"""
WITH derived AS (
    SELECT *, string_split(coalesce(container_id, ''), ', ') AS pieces,
           coalesce(arrival_date_delay > 0, false)::INT AS y_be_delayed,
           CASE WHEN arrival_date_delay > -360 AND arrival_date_delay <= 360
                THEN {CLASS_LIST}[len([edge FOR edge IN [-360, 0, 3, 7, 14, 21] IF edge < arrival_date_delay])]
           END AS y_dpd_delayed
    FROM ({DISTINCT_BILLS})
), modelled AS (SELECT * FROM derived WHERE vessel_type = 'container_ship')
"""

MODEL_TABLE = f"""
{_DERIVED_CTE}
SELECT bill_id, (place - 1)::INT AS container_pos,
       coalesce(upper(strftime(arrival_date_estimate, '%b')), '(UNKNOWN)') AS ade_month,
       {_clean_text_sql("carrier_code")},
       coalesce(nullif(nullif(regexp_extract(piece, '^[A-Za-z]*'), ''), 'NA'), '(UNKNOWN)') AS container_id_prefix,
       {_clean_text_sql("container_type_of_service")}, {_clean_text_sql("place_of_receipt")}, {_clean_text_sql("port_of_lading")},
       {_clean_text_sql("port_of_unlading")}, report_month, {_clean_text_sql("vessel_name")},
       coalesce(weight_kg_outliers_off, 0) AS weight_kg, y_be_delayed, y_dpd_delayed
FROM (SELECT *, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place FROM modelled)
"""

BILL_CONTAINERS = r"""
WITH listed AS (
    SELECT DISTINCT bill_id, string_split(coalesce(container_id, '(UNKNOWN)'), ', ') AS pieces FROM bills
), cut AS (
    SELECT *, regexp_extract(piece, '^[A-Za-z]*') AS letters,
           regexp_extract(piece, '^[A-Za-z]*(\p{Nd}*)', 1) AS digits
    FROM (SELECT bill_id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place FROM listed)
)
SELECT bill_id, (place - 1)::INT AS container_pos, piece AS container_id,
       IF(letters IN ('', 'NA'), '(UNKNOWN)', letters) AS container_id_prefix,
       IF(digits IN ('', '0'), '(UNKNOWN)', digits) AS container_id_number
FROM cut
"""

BILLS_COLUMN_PROFILE = """
WITH measured AS (
    SELECT count(*) AS n_rows, {
        'kind': lower(typeof(min(COLUMNS(*)))),
        'filled': count(IF(typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan', NULL, COLUMNS(*)))
    } FROM bills
)
SELECT column_name,
       CASE found.kind WHEN 'varchar' THEN 'string' WHEN 'integer' THEN 'int' WHEN 'timestamp' THEN 'timestamp_ntz'
            WHEN 'timestamp with time zone' THEN 'timestamp' ELSE found.kind END AS data_type,
       n_rows, found.filled AS n_filled, n_rows - found.filled AS n_missing
FROM (UNPIVOT measured ON COLUMNS(* EXCLUDE n_rows) INTO NAME column_name VALUE found)
"""

PREPARATION_ROW_COUNTS = f"""
{_DERIVED_CTE}
SELECT report_month, sum(n_rows)::BIGINT AS n_raw, count(*) AS n_distinct,
       count(*) FILTER (vessel_type = 'container_ship') AS n_container_ship,
       sum(IF(vessel_type = 'container_ship', len(pieces), 0))::BIGINT AS n_containers,
       sum(IF(vessel_type = 'container_ship' AND y_dpd_delayed IS NOT NULL, len(pieces), 0))::BIGINT AS n_labelled
FROM derived GROUP BY ALL
"""

UNLABELLED_BILLS = f"""
{_DERIVED_CTE}
SELECT bill_id, report_month, arrival_date_delay,
       CASE WHEN arrival_date_delay > 360 THEN 'too_late' WHEN arrival_date_delay <= -360 THEN 'too_early'
            ELSE 'missing' END AS reason,
       y_be_delayed, len(pieces)::INT AS n_containers
FROM modelled WHERE y_dpd_delayed IS NULL
"""

LATENESS_BY_PORT_MONTH = f"""
{_DERIVED_CTE}, grouped AS (
    SELECT {_clean_text_sql("port_of_unlading")}, report_month, count(DISTINCT bill_id) AS n_bills, count(*) AS n_containers,
           avg(y_be_delayed) AS late_share, histogram(y_dpd_delayed) AS classes,
           count(*) - count(y_dpd_delayed) AS n_unlabelled
    FROM (SELECT *, unnest(pieces) FROM modelled) GROUP BY ALL
)
SELECT port_of_unlading, report_month, n_bills, n_containers, late_share,
       [coalesce(classes[label], 0)::BIGINT FOR label IN {CLASS_LIST}] AS class_counts, n_unlabelled
FROM grouped
"""

LANE_DELAY_LISTS = f"""
{_DERIVED_CTE}
SELECT {_clean_text_sql("port_of_lading")}, {_clean_text_sql("port_of_unlading")}, list(arrival_date_delay) AS delays
FROM modelled WHERE y_dpd_delayed IS NOT NULL GROUP BY ALL
"""

MODEL_TABLE_FROM_CSV = """
SELECT IF(COLUMNS(*)::VARCHAR = '', NULL, COLUMNS(*)) AS "\\0" FROM shipments
"""

HOLDOUT_FROM_CSV = f"""
SELECT shipment_id, weight_kg, y_be_delayed,
       [(label IS NOT DISTINCT FROM y_dpd_delayed)::INT FOR label IN {CLASS_LIST}] AS y_one_hot,
       IF(y_dpd_delayed IN {CLASS_LIST}, y_dpd_delayed, NULL) AS y_dpd_delayed
FROM shipments
"""
