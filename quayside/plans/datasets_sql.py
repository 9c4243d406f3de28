"""DuckDB reference SQL for the dataset queries that involve no randomness."""

SPLIT_BY_MONTH = """
SELECT shipment_id, report_month,
       CASE report_month WHEN 202207 THEN 'test' WHEN 202206 THEN 'val' ELSE 'train' END AS split_name
FROM shipments WHERE report_month <= 202207
"""

ROWS_BY_POSITION = """
SELECT row_number() OVER (ORDER BY shipment_id) - 1 AS row_pos, * FROM shipments QUALIFY row_pos IN (0, 1, 2, 41)
"""
