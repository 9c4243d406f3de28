"""DuckDB reference SQL for the evaluation queries."""

from quayside.plans.preparation_sql import CLASS_LIST

_FLAG_IS_VALID = "y_be_delayed IN (0, 1) AND proba_delay BETWEEN 0 AND 1"
_CLASS_SCORES_ARE_VALID = (
    "len(dpd_delay) = 6 AND len([p FOR p IN dpd_delay IF p BETWEEN 0 AND 1]) = 6"
)
_CLASS_IS_VALID = f"y_dpd_delayed IN {CLASS_LIST} AND {_CLASS_SCORES_ARE_VALID}"

FLAG_ROWS = f"""
SELECT *, y_be_delayed AS y, proba_delay AS p, (proba_delay > 0.5)::INT AS predicted FROM scores WHERE {_FLAG_IS_VALID}
"""

CLASS_ROWS = f"""
SELECT *, y_dpd_delayed AS true_class, {CLASS_LIST}[list_position(dpd_delay, list_max(dpd_delay))] AS predicted_class
FROM scores WHERE {_CLASS_IS_VALID}
"""

_PER_CLASS_ROWS = f"""
SELECT *, (true_class = class_label)::INT AS y, (predicted_class = class_label)::INT AS predicted
FROM (SELECT *, unnest({CLASS_LIST}) AS class_label, unnest(dpd_delay) AS p FROM ({CLASS_ROWS}))
"""

_CONFUSION_COUNT_COLUMNS = """
    count(*) FILTER (y = 1 AND predicted = 1) AS tp, count(*) FILTER (y = 0 AND predicted = 1) AS fp,
    count(*) FILTER (y = 0 AND predicted = 0) AS tn, count(*) FILTER (y = 1 AND predicted = 0) AS fn
"""
_PRECISION_AND_RECALL = (
    "tp / nullif(tp + fp, 0) AS late_precision, tp / nullif(tp + fn, 0) AS late_recall"
)


def _mean_rank(score: str, partition_keys: str = "model_name, split_name") -> str:
    tie_count = f"count(*) OVER (PARTITION BY {partition_keys}, {score})"
    return f"rank() OVER (PARTITION BY {partition_keys} ORDER BY {score}) + ({tie_count} - 1) / 2"


def _auc(mean_rank: str) -> str:
    """Return a SQL expression for ROC AUC using the rank-sum (Mann-Whitney U) formula."""
    return f"(sum(y * {mean_rank}) - sum(y) * (sum(y) + 1) / 2) / nullif(sum(y) * sum(1 - y), 0)"


MODEL_EVALUATION = f"""
WITH flag_head AS (
    SELECT model_name, split_name, count(*) AS n_binary,
           avg(-ln(least(greatest(IF(y = 1, p, 1 - p), 1e-7), 1 - 1e-7))) AS binary_loss,
           avg((y = predicted)::INT) AS binary_accuracy, avg(abs(y - p)) AS binary_mae
    FROM ({FLAG_ROWS}) GROUP BY ALL
), class_head AS (
    SELECT model_name, split_name, count(*) // 6 AS n_class,
           avg(-ln(least(greatest(p, 1e-7), 1 - 1e-7))) FILTER (y = 1) AS class_loss,
           avg(abs(y - p)) AS class_mae, avg((y = p)::INT) AS exact_match_rate
    FROM ({_PER_CLASS_ROWS}) GROUP BY ALL
)
SELECT * REPLACE (coalesce(n_binary, 0) AS n_binary, coalesce(n_class, 0) AS n_class),
       list_sum([binary_loss, class_loss]) AS total_loss
FROM (SELECT DISTINCT model_name, split_name FROM scores)
LEFT JOIN flag_head USING (model_name, split_name) LEFT JOIN class_head USING (model_name, split_name)
"""

BINARY_CONFUSION = f"""
SELECT model_name, split_name, y_true, y_pred, count(*) FILTER (y = y_true AND predicted = y_pred) AS n_rows,
       coalesce(avg((predicted = y_pred)::INT) FILTER (y = y_true), 0) AS share_of_true
FROM (SELECT *, unnest([0, 0, 1, 1]) AS y_true, unnest([0, 1, 0, 1]) AS y_pred FROM ({FLAG_ROWS})) GROUP BY ALL
"""

BINARY_METRICS = f"""
SELECT *, (tp + tn) / (tp + fp + tn + fn) AS accuracy, {_PRECISION_AND_RECALL},
       2 * late_precision * late_recall / nullif(late_precision + late_recall, 0) AS late_f1
FROM (SELECT model_name, split_name, {_CONFUSION_COUNT_COLUMNS} FROM ({FLAG_ROWS}) GROUP BY ALL)
"""

BINARY_CONFUSION_LABELS = f"""
WITH captions AS (
    SELECT model_name, split_name, array_to_string([
        figure[1] || printf(' %.4f', round_even(round(1e4 * figure[2], 8), 0) / 1e4) FOR figure IN
        [('accuracy', accuracy), ('precision', late_precision), ('recall', late_recall), ('F1', late_f1)]
    ], chr(10)) AS caption
    FROM ({BINARY_METRICS})
)
SELECT model_name, split_name, y_true, y_pred,
       concat_ws(chr(10), IF(y_true = y_pred, 'T', 'F') || IF(y_pred = 1, 'P', 'N'), printf('%,d', n_rows),
                 printf('%.2f%%', round_even(round(1e4 * share_of_true, 8), 0) / 100)) AS cell_label, caption
FROM ({BINARY_CONFUSION}) JOIN captions USING (model_name, split_name)
"""

THRESHOLD_SWEEP = f"""
WITH judged AS (
    SELECT * REPLACE ((p > threshold_pct / 100)::INT AS predicted)
    FROM (SELECT *, unnest(range(101))::INT AS threshold_pct FROM ({FLAG_ROWS}))
)
SELECT *, {_PRECISION_AND_RECALL}
FROM (SELECT model_name, split_name, threshold_pct, {_CONFUSION_COUNT_COLUMNS} FROM judged GROUP BY ALL)
"""

_CLASS_CELLS = f"""
SELECT model_name, split_name, class_label AS true_class, other AS predicted_class,
       count(*) FILTER (y = 1 AND guess = other) AS n_rows, count(*) FILTER (y = 1) AS n_true,
       count(*) FILTER (guess = other) AS n_predicted, count(*) AS n_all, avg((guess = y_dpd_delayed)::INT) AS accuracy
FROM (SELECT *, predicted_class AS guess, unnest({CLASS_LIST}) AS other FROM ({_PER_CLASS_ROWS}))
GROUP BY model_name, split_name, class_label, other
"""

CLASS_CONFUSION = f"""
SELECT model_name, split_name, true_class, predicted_class, n_rows, n_rows / greatest(n_true, 1) AS share_by_true,
       n_rows / greatest(n_predicted, 1) AS share_by_pred, n_rows / n_all AS share_by_all, accuracy
FROM ({_CLASS_CELLS})
"""

CONFUSION_CELL_LABELS = f"""
SELECT model_name, split_name, true_class, predicted_class,
       printf('%,d', n_rows) || chr(10) || printf('%.2f%%', round_even(10000 * n_rows / greatest(n_true, 1), 0) / 100)
           AS cell_label
FROM ({_CLASS_CELLS})
"""

ONE_VS_REST_CONFUSION = f"""
SELECT model_name, split_name, class_label, tp, fp, fn, tn
FROM (
    SELECT model_name, split_name, class_label, {_CONFUSION_COUNT_COLUMNS}
    FROM (SELECT * REPLACE ((p > 0.5)::INT AS predicted) FROM ({_PER_CLASS_ROWS})) GROUP BY ALL
)
"""

_CLASS_COUNTS = f"SELECT model_name, split_name, class_label, {_CONFUSION_COUNT_COLUMNS} FROM ({_PER_CLASS_ROWS}) GROUP BY ALL"

CLASS_REPORT = f"""
WITH lines AS (
    SELECT model_name, split_name, class_label AS report_line, tp / greatest(tp + fp, 1) AS precision_score,
           tp / greatest(tp + fn, 1) AS recall_score,
           IF(tp = 0, 0, 2 * precision_score * recall_score / (precision_score + recall_score)) AS f1_score,
           tp + fn AS support, tp
    FROM ({_CLASS_COUNTS})
)
SELECT * EXCLUDE tp FROM lines
UNION ALL SELECT model_name, split_name, 'accuracy', NULL, NULL, sum(tp) / sum(support), sum(support)::BIGINT
FROM lines GROUP BY model_name, split_name
UNION ALL SELECT model_name, split_name, 'macro avg', avg(COLUMNS('_score')), sum(support)::BIGINT
FROM lines GROUP BY model_name, split_name
UNION ALL SELECT model_name, split_name, 'weighted avg', sum(COLUMNS('_score') * support) / sum(support),
                 sum(support)::BIGINT
FROM lines GROUP BY model_name, split_name
"""

HEAD_AGREEMENT = f"""
SELECT model_name, split_name, count(*) AS n_rows, count(*) FILTER (by_flag AND by_class) AS n_both,
       count(*) FILTER (by_flag AND NOT by_class) AS n_flag_only,
       count(*) FILTER (NOT by_flag AND by_class) AS n_class_only,
       count(*) FILTER (NOT by_flag AND NOT by_class) AS n_neither,
       avg(abs(proba_delay - (1 - dpd_delay[1]))) AS mean_gap
FROM (
    SELECT *, proba_delay > 0.5 AS by_flag, dpd_delay[1] < list_max(dpd_delay) AS by_class
    FROM scores WHERE proba_delay BETWEEN 0 AND 1 AND {_CLASS_SCORES_ARE_VALID}
) GROUP BY ALL
"""

MODEL_COMPARISON = f"""
WITH verdicts AS (SELECT DISTINCT row_id, model_name, split_name, p, y = predicted AS is_right FROM ({FLAG_ROWS}))
SELECT a.model_name AS model_a, b.model_name AS model_b, 'train' NOT IN (a.split_name, b.split_name) AS held_out,
       count(*) AS n_pairs, count(*) FILTER (a.is_right AND b.is_right) AS n_both_right,
       count(*) FILTER (a.is_right AND NOT b.is_right) AS n_only_a,
       count(*) FILTER (NOT a.is_right AND b.is_right) AS n_only_b,
       count(*) FILTER (NOT a.is_right AND NOT b.is_right) AS n_neither, avg(abs(a.p - b.p)) AS mean_gap
FROM verdicts a JOIN verdicts b ON a.row_id = b.row_id AND a.model_name < b.model_name GROUP BY ALL
"""

SEGMENT_METRICS = f"""
WITH segmented AS (
    SELECT *, unnest(['carrier_code', 'port_of_unlading', 'report_month']) AS segment_column,
           coalesce(unnest([carrier_code, port_of_unlading, report_month::VARCHAR]), '(UNKNOWN)') AS segment
    FROM ({FLAG_ROWS})
)
SELECT model_name, split_name, segment_column, segment, count(*) AS n_rows, avg(y) AS late_share,
       avg(p) AS mean_score, avg((y = predicted)::INT) AS accuracy, {_auc("place")} AS auc
FROM (SELECT *, {_mean_rank("p", "model_name, split_name, segment_column, segment")} AS place FROM segmented)
GROUP BY ALL
"""

ROC_POINTS = f"""
WITH levels AS (
    SELECT model_name, split_name, p AS threshold, sum(y) AS late, sum(1 - y) AS on_time FROM ({FLAG_ROWS}) GROUP BY ALL
    UNION ALL SELECT model_name, split_name, max(p) + 1, 0, 0 FROM ({FLAG_ROWS}) GROUP BY model_name, split_name
)
SELECT model_name, split_name, row_number() OVER falling - 1 AS point_no, threshold,
       (sum(late) OVER falling)::BIGINT AS tp, (sum(on_time) OVER falling)::BIGINT AS fp,
       tp / nullif(sum(late) OVER whole, 0) AS tpr, fp / nullif(sum(on_time) OVER whole, 0) AS fpr
FROM levels
WINDOW whole AS (PARTITION BY model_name, split_name), falling AS (whole ORDER BY threshold DESC)
"""

ROC_AUC = f"""
SELECT model_name, split_name, sum(y)::BIGINT AS n_late, sum(1 - y)::BIGINT AS n_on_time,
       round_even(1e5 * {_auc("place")}, 0) / 1e5 AS auc, round_even(1e5 * {_auc("hard_place")}, 0) / 1e5 AS auc_hard
FROM (SELECT *, {_mean_rank("p")} AS place, {_mean_rank("predicted")} AS hard_place FROM ({FLAG_ROWS})) GROUP BY ALL
"""

BINNED_AUC = f"""
WITH binned AS (SELECT *, 1 + len([k FOR k IN range(1, 199) IF k / 199 < p]) AS bin FROM ({FLAG_ROWS}))
SELECT model_name, split_name, {_auc("place")} AS auc_binned,
       sum(y * on_time_in_bin) / nullif(2 * sum(y) * sum(1 - y), 0) AS max_error
FROM (
    SELECT *, {_mean_rank("bin")} AS place, sum(1 - y) OVER (PARTITION BY model_name, split_name, bin) AS on_time_in_bin
    FROM binned
) GROUP BY ALL
"""

CLASS_AUC_HARD = f"""
WITH lines AS (
    SELECT model_name, split_name, class_label, tp / nullif(tp + fn, 0) AS tpr, fp / nullif(fp + tn, 0) AS fpr,
           (tpr + 1 - fpr) / 2 AS auc
    FROM ({_CLASS_COUNTS})
)
SELECT * FROM lines
UNION ALL SELECT model_name, split_name, 'macro', NULL, NULL, avg(auc) FROM lines GROUP BY model_name, split_name
"""

CLASS_AUC_SCORES = f"""
WITH lines AS (
    SELECT model_name, split_name, class_label, sum(y)::BIGINT AS support, {_auc("place")} AS auc
    FROM (SELECT *, {_mean_rank("p", "model_name, split_name, class_label")} AS place FROM ({_PER_CLASS_ROWS}))
    GROUP BY ALL
)
SELECT * FROM lines
UNION ALL SELECT model_name, split_name, 'macro', sum(support)::BIGINT, avg(auc) FROM lines GROUP BY ALL
UNION ALL SELECT model_name, split_name, 'weighted', sum(support)::BIGINT,
                 sum(auc * support) / sum(support) FILTER (auc IS NOT NULL)
FROM lines GROUP BY ALL
"""

SCORE_MEDIANS = f"""
SELECT *, max(median_score) FILTER (split_name = 'train') OVER (PARTITION BY model_name, y_be_delayed) AS train_median
FROM (
    SELECT model_name, split_name, y_be_delayed, count(*) AS n_rows, median(p) AS median_score,
           median(predicted) AS median_hard
    FROM ({FLAG_ROWS}) GROUP BY ALL
)
"""

SCORE_LISTS = f"SELECT model_name, split_name, y_be_delayed, list(p) AS scores FROM ({FLAG_ROWS}) GROUP BY ALL"

SCORE_CALIBRATION = f"""
SELECT model_name, split_name, score_bin, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY model_name, split_name) AS row_share,
       avg(p) AS mean_score, avg(y) AS late_share
FROM (SELECT *, len([k FOR k IN range(1, 10) IF k / 10 < p])::INT AS score_bin FROM ({FLAG_ROWS}))
GROUP BY model_name, split_name, score_bin
"""
