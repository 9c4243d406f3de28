"""DuckDB SQL equivalents of the training run queries."""

MERGED_RUN_METRICS = r"""
WITH lines AS (
    SELECT string_split(file_path, '/') AS path,
           string_split(unnest(regexp_split_to_array(file_text, '\r?\n')), ' ') AS fields
    FROM run_files
)
SELECT * REPLACE (IF(isnan(metric_value), NULL, metric_value) AS metric_value) FROM run_metrics
UNION
SELECT path[2], path[1], path[4], try_cast(fields[1] AS BIGINT) AS ts,
       try_cast(nullif(fields[2], 'nan') AS DOUBLE) AS number, try_cast(fields[3] AS INT) AS step
FROM lines
WHERE len(path) = 4 AND path[3] = 'metrics' AND list_min(path) <> '' AND ts IS NOT NULL AND step IS NOT NULL
  AND coalesce(isfinite(number), true)
  AND regexp_full_match(array_to_string(fields, ' '), '[+-]?\d+ (nan|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) [+-]?\d+')
"""


def _meta_text(name: str) -> str:
    first_match = f"[line FOR line IN meta IF starts_with(line, '{name}: ')][1]"
    return rf"regexp_replace({first_match}[{len(name) + 3}:], '^[\s\pZ]+|[\s\pZ]+$', '', 'g')"


def _meta_number(name: str, data_type: str) -> str:
    return rf"try_cast(regexp_extract({_meta_text(name)}, '^[+-]?\d+$') AS {data_type}) AS {name}"


RUN_CATALOG = f"""
WITH runs AS (
    SELECT path[1] AS experiment_id, path[2] AS run_id,
           max(file_text) FILTER (path[3:] = ['tags', 'run_name']) AS run_name,
           string_split(max(file_text) FILTER (path[3:] = ['meta.yaml']), chr(10)) AS meta,
           list(struct_pack(param_name := path[4], param_value := file_text) ORDER BY path[4])
               FILTER (len(path) = 4 AND path[3] = 'params') AS params
    FROM (SELECT string_split(file_path, '/') AS path, file_text FROM run_files) WHERE len(path) >= 3 GROUP BY ALL
)
SELECT experiment_id, run_id, run_name, {_meta_number("status", "INT")},
       {_meta_text("lifecycle_stage")} AS lifecycle_stage, {_meta_number("start_time", "BIGINT")},
       {_meta_number("end_time", "BIGINT")}, end_time - start_time AS duration_ms, coalesce(params, []) AS params
FROM runs
"""

TRAINING_HISTORY = """
WITH points AS (
    SELECT *, starts_with(metric, 'val_') AS validates FROM run_metrics WHERE NOT isnan(metric_value)
    QUALIFY row_number() OVER (PARTITION BY run_id, metric, step ORDER BY ts DESC, metric_value) = 1
), named AS (SELECT * REPLACE (IF(validates, metric[5:], metric) AS metric) FROM points)
SELECT run_id, metric, step, max(metric_value) FILTER (NOT validates) AS train_value,
       max(metric_value) FILTER (validates) AS val_value,
       0.99 * min(min(metric_value)) OVER series AS y_min, 1.01 * max(max(metric_value)) OVER series AS y_max
FROM named GROUP BY run_id, metric, step WINDOW series AS (PARTITION BY run_id, metric)
"""

EARLY_STOPPING_EPOCHS = """
WITH steps AS (
    SELECT run_id, step, IF(isnan(metric_value), NULL, metric_value) AS loss FROM run_metrics WHERE metric = 'val_loss'
    QUALIFY row_number() OVER (PARTITION BY run_id, step ORDER BY ts DESC, loss NULLS LAST) = 1
), judged AS (
    SELECT *, loss IS NOT NULL AND coalesce(loss < min(loss) OVER earlier, true) AS improves FROM steps
    WINDOW earlier AS (PARTITION BY run_id ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), stalls AS (
    SELECT *, count(*) FILTER (NOT improves) OVER (PARTITION BY run_id ORDER BY step ROWS 3 PRECEDING) = 4 AS stalled
    FROM judged
), stops AS (
    SELECT run_id, bool_or(stalled) AS stopped, coalesce(min(step) FILTER (stalled), max(step)) AS stop_step
    FROM stalls GROUP BY run_id
)
SELECT run_id, stopped, stop_step, max(step) FILTER (improves AND step <= stop_step) AS best_step,
       min(loss) FILTER (step <= stop_step) AS best_loss, (count(*) FILTER (step > stop_step))::INT AS epochs_saved
FROM judged JOIN stops USING (run_id) GROUP BY run_id, stopped, stop_step
"""

RUN_LEADERBOARD = """
WITH finals AS (
    SELECT * FROM run_metrics WHERE NOT isnan(metric_value)
    QUALIFY row_number() OVER (PARTITION BY experiment_id, run_id, metric ORDER BY step DESC, ts DESC, metric_value) = 1
)
SELECT experiment_id, run_id, val.step AS final_step, val.metric_value AS final_val_loss,
       train.metric_value AS final_loss,
       row_number() OVER (PARTITION BY experiment_id ORDER BY val.metric_value, run_id)::INT AS run_rank
FROM (SELECT * FROM finals WHERE metric = 'val_loss') val
LEFT JOIN (SELECT * FROM finals WHERE metric = 'loss') train USING (experiment_id, run_id)
"""
