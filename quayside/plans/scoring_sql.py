"""DuckDB SQL equivalents of the scoring queries that need neither a model nor request parsing."""

from quayside.plans.preparation_sql import CLASS_LIST

REPLY_IS_VALID = """coalesce(
    len(proba_delay) = len(dpd_delay)
    AND len([e FOR e IN proba_delay IF len(e) = 1 AND NOT isnan(e[1])]) = len(proba_delay)
    AND len([e FOR e IN dpd_delay IF len(e) = 6 AND len([p FOR p IN e IF NOT isnan(p)]) = 6]) = len(dpd_delay),
    false)
"""

RESPONSES_BY_INSTANCE = f"""
SELECT reply_id, request_id, struct_pack(proba_delay := ['proba'], dpd_delay := {CLASS_LIST}) AS target,
       [struct_pack(proba_delay := proba_delay[i], dpd_delay := dpd_delay[i]) FOR i IN range(1, len(dpd_delay) + 1)]
           AS prediction
FROM replies WHERE {REPLY_IS_VALID}
"""
