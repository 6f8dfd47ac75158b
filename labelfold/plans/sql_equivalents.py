"""Equivalent SQL (DuckDB dialect) for the reports, written independently of the Spark plans.

Each constant is a complete query over views named after the input tables. The SQL takes the
straightforward single-machine route (whole-class windows, pairwise AUC) that the Spark plans
avoid, which makes it a useful cross-check at small scale. Shared steps are common table
expressions composed below.
"""

ITEMS_CTE = """
parsed AS (
  SELECT path, length, modification_time, content,
         substr(path, 21) AS rel
  FROM image_files
  WHERE starts_with(path, 'file:/mnt/poses/raw/')
),
labelled AS (
  SELECT *, split_part(rel, '/', 1) AS label, substr(rel, strpos(rel, '/') + 1) AS name
  FROM parsed WHERE strpos(rel, '/') > 1
),
items AS (
  SELECT label || '/' || name AS item_id, label, name, path, length, modification_time, content
  FROM labelled
  WHERE strpos(name, '/') = 0
    AND NOT (starts_with(name, '_') OR starts_with(name, '.'))
    AND (lower(name) LIKE '%.jpg' OR lower(name) LIKE '%.jpeg' OR lower(name) LIKE '%.png'
         OR lower(name) LIKE '%.bmp')
    AND length > 0
),
selected AS (
  SELECT i.*, count(*) OVER (PARTITION BY i.label) AS n_class_items
  FROM items i
  WHERE i.label IN (SELECT label FROM class_catalog WHERE in_scope)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY label ORDER BY md5('42:' || item_id), item_id) AS rank
  FROM selected
),
split AS (
  SELECT *, CASE WHEN rank <= floor(n_class_items::DOUBLE * 0.8::DOUBLE) THEN 'train' ELSE 'test' END AS split
  FROM ranked
),
classes AS (
  SELECT l.label, (row_number() OVER (ORDER BY l.label) - 1)::INTEGER AS label_idx,
         coalesce(c.display_name, l.label) AS display_name
  FROM (SELECT DISTINCT label FROM selected) l LEFT JOIN class_catalog c USING (label)
)"""

CLEAN_CTE = """
calls AS (SELECT DISTINCT ON (response_id) * FROM scorer_responses),
ordered_calls AS (
  SELECT *,
         row_number() OVER (PARTITION BY model, path
                            ORDER BY (error IS NULL) DESC, requested_at DESC, response_id DESC) AS rn,
         count(*) OVER (PARTITION BY model, path) AS attempts,
         bool_or(error IS NULL) OVER (PARTITION BY model, path) AS any_ok
  FROM calls
),
used AS (SELECT * FROM ordered_calls WHERE rn = 1),
clean AS (
  SELECT model, path,
         CASE WHEN starts_with(path, 'file:/mnt/poses/raw/') THEN substr(path, 21) ELSE path END AS item_id,
         response_id, attempts,
         CASE WHEN NOT any_ok THEN 'failed'
              WHEN predictions IS NULL OR len(predictions) = 0 THEN 'invalid'
              WHEN len(list_filter(predictions, lambda p: p.probability IS NULL OR isnan(p.probability))) > 0 THEN 'invalid'
              WHEN len(list_distinct(list_transform(predictions, lambda p: p.tag_name))) < len(predictions) THEN 'invalid'
              ELSE 'valid' END AS status,
         CASE WHEN NOT any_ok THEN error
              WHEN predictions IS NULL OR len(predictions) = 0 THEN 'empty'
              WHEN len(list_filter(predictions, lambda p: p.probability IS NULL OR isnan(p.probability))) > 0 THEN 'bad_probability'
              WHEN len(list_distinct(list_transform(predictions, lambda p: p.tag_name))) < len(predictions) THEN 'repeated_tag'
              END AS error,
         predictions
  FROM used
),
predictions AS (
  SELECT c.model, s.item_id, s.label AS true_label, s.split, c.predictions,
         list_sort(list_transform(c.predictions, lambda p: {'neg': -p.probability, 'tag': p.tag_name}))[1] AS best
  FROM clean c JOIN split s USING (path)
  WHERE c.status = 'valid'
),
top AS (
  SELECT model, item_id, true_label, split, best.tag AS predicted_label, -best.neg AS confidence, predictions
  FROM predictions
),
test AS (SELECT * FROM top WHERE split = 'test')"""

PRELUDE = "WITH " + ITEMS_CTE.strip() + "," + CLEAN_CTE

SCAN_LABELED_FILES_SQL = "WITH " + ITEMS_CTE.strip() + """
SELECT item_id, label, name, path, length, modification_time FROM items"""

SELECT_CLASSES_SQL = "WITH " + ITEMS_CTE.strip() + """
SELECT item_id, label, path, n_class_items FROM selected"""

MISSING_CLASSES_SQL = "WITH " + ITEMS_CTE.strip() + """
SELECT label, coalesce(display_name, label) AS display_name
FROM class_catalog WHERE in_scope AND label NOT IN (SELECT label FROM items)"""

CLASS_INDEX_SQL = "WITH " + ITEMS_CTE.strip() + """
SELECT label, label_idx, display_name FROM classes"""

SEEDED_SHUFFLE_SQL = "WITH " + ITEMS_CTE.strip() + """
SELECT item_id, label, rank FROM ranked"""

STRATIFIED_SPLIT_SQL = "WITH " + ITEMS_CTE.strip() + """
SELECT item_id, label, path, split FROM split"""

SPLIT_SUMMARY_SQL = "WITH " + ITEMS_CTE.strip() + """,
per_class AS (
  SELECT label, count(*) AS n_total, count(*) FILTER (WHERE split = 'train') AS n_train,
         count(*) FILTER (WHERE split = 'test') AS n_test
  FROM split GROUP BY label
)
SELECT p.label, coalesce(c.display_name, p.label) AS display_name, n_total, n_train, n_test,
       1::BIGINT AS n_classes, false AS is_total
FROM per_class p LEFT JOIN class_catalog c USING (label)
UNION ALL
SELECT NULL, NULL, sum(n_total)::BIGINT, sum(n_train)::BIGINT, sum(n_test)::BIGINT, count(*)::BIGINT, true
FROM per_class"""

ASSIGN_BATCHES_SQL = "WITH " + ITEMS_CTE.strip() + """
SELECT item_id, label,
       ((row_number() OVER (PARTITION BY label ORDER BY item_id) - 1) // 64 + 1)::INTEGER AS batch_no
FROM split WHERE split = 'train'"""

FLAG_DUPLICATES_SQL = "WITH " + ITEMS_CTE.strip() + """,
train AS (SELECT item_id, label, sha256(content) AS h FROM split WHERE split = 'train')
SELECT item_id, label,
       CASE WHEN item_id = min(item_id) OVER (PARTITION BY h) THEN 'OK' ELSE 'OKDuplicate' END AS status,
       min(item_id) OVER (PARTITION BY h) AS kept_item_id
FROM train"""

DUPLICATE_CONTENT_GROUPS_SQL = "WITH " + ITEMS_CTE.strip() + """
SELECT sha256(content) AS content_sha256, count(*) AS n_items, count(DISTINCT label) AS n_labels,
       list_sort(list_distinct(list(label))) AS labels, min(item_id) AS first_item_id
FROM items GROUP BY 1 HAVING count(*) >= 2"""

CROSS_SPLIT_LEAKAGE_SQL = "WITH " + ITEMS_CTE.strip() + """,
hashed AS (SELECT item_id, label, split, sha256(content) AS h FROM split),
train AS (
  SELECT h, min(item_id) AS train_item_id, count(*) AS n_train_copies
  FROM hashed WHERE split = 'train' GROUP BY h
)
SELECT t.item_id, t.label, tr.train_item_id, split_part(tr.train_item_id, '/', 1) AS train_label,
       split_part(tr.train_item_id, '/', 1) = t.label AS same_label, tr.n_train_copies
FROM hashed t JOIN train tr USING (h) WHERE t.split = 'test'"""

UPLOAD_STATUS_SUMMARY_SQL = """
SELECT tag_name, status, count(DISTINCT upload_id) AS n_images, count(DISTINCT batch_id) AS n_batches
FROM upload_results GROUP BY tag_name, status
UNION ALL
SELECT NULL, status, count(DISTINCT upload_id), count(DISTINCT batch_id)
FROM upload_results GROUP BY status"""

UPLOAD_BATCH_REPORT_SQL = """
WITH lines AS (SELECT DISTINCT ON (upload_id) * FROM upload_results),
per_batch AS (
  SELECT tag_name, batch_id,
         count(*) FILTER (WHERE status = 'OK') AS n_ok,
         count(*) FILTER (WHERE status = 'OKDuplicate') AS n_duplicate,
         count(*) FILTER (WHERE status NOT IN ('OK', 'OKDuplicate')) AS n_other,
         min(uploaded_at) AS first_uploaded_at
  FROM lines GROUP BY tag_name, batch_id
)
SELECT * FROM per_batch
UNION ALL
SELECT NULL, NULL, sum(n_ok)::BIGINT, sum(n_duplicate)::BIGINT, sum(n_other)::BIGINT, NULL FROM per_batch"""

UPLOAD_RECONCILIATION_SQL = "WITH " + ITEMS_CTE.strip() + """,
lines AS (SELECT DISTINCT ON (upload_id) * FROM upload_results),
per_path AS (
  SELECT path, bool_or(status IN ('OK', 'OKDuplicate')) AS accepted,
         arg_max(status, (epoch_us(uploaded_at)::HUGEINT << 64) + upload_id) AS last_status,
         count(*) AS n_lines
  FROM lines GROUP BY path
)
SELECT s.item_id, s.label, s.split,
       CASE WHEN s.split = 'train' THEN 'train_not_accepted' ELSE 'test_uploaded' END AS kind,
       p.last_status, coalesce(p.n_lines, 0) AS n_lines
FROM split s LEFT JOIN per_path p USING (path)
WHERE (s.split = 'train' AND NOT coalesce(p.accepted, false)) OR (s.split = 'test' AND p.path IS NOT NULL)"""

SCORING_COVERAGE_SQL = PRELUDE + """
SELECT c.model, s.label AS true_label, count(*) AS n_attempted,
       count(*) FILTER (WHERE c.status = 'valid') AS n_scored,
       count(*) FILTER (WHERE c.status = 'failed') AS n_failed,
       count(*) FILTER (WHERE c.status = 'invalid') AS n_invalid
FROM clean c JOIN split s USING (path) WHERE s.split = 'test'
GROUP BY 1, 2"""

FAILED_SCORING_REPORT_SQL = """
WITH calls AS (SELECT DISTINCT ON (response_id) * FROM scorer_responses),
failed AS (SELECT * FROM calls WHERE error IS NOT NULL)
SELECT f.model, f.error, count(DISTINCT f.response_id) AS n_calls, count(DISTINCT f.path) AS n_paths,
       count(DISTINCT f.path) FILTER (WHERE EXISTS (
           SELECT 1 FROM calls s WHERE s.model = f.model AND s.path = f.path AND s.error IS NULL
             AND s.requested_at > f.requested_at)) AS n_recovered
FROM failed f GROUP BY 1, 2"""

ACCURACY_SQL = PRELUDE + """
SELECT model, count(*) AS n, count(*) FILTER (WHERE predicted_label = true_label) AS n_correct,
       (count(*) FILTER (WHERE predicted_label = true_label))::DOUBLE / count(*) AS accuracy
FROM test GROUP BY model"""

MISCLASSIFIED_SQL = PRELUDE + """
SELECT model, item_id, true_label, predicted_label, confidence FROM test WHERE predicted_label <> true_label"""

ERROR_RATE_SQL = PRELUDE + """
SELECT model, count(*) AS n, count(*) FILTER (WHERE predicted_label <> true_label) AS n_errors,
       (count(*) FILTER (WHERE predicted_label <> true_label))::DOUBLE / count(*) AS error_rate
FROM test GROUP BY model"""

CONFUSION_MATRIX_SQL = PRELUDE + """
SELECT m.model, t.label AS true_label, p.label AS predicted_label, t.label_idx AS true_idx,
       p.label_idx AS predicted_idx,
       (SELECT count(*) FROM test x WHERE x.model = m.model AND x.true_label = t.label
          AND x.predicted_label = p.label) AS n
FROM (SELECT DISTINCT model FROM test) m, classes t, classes p"""

CLASS_REPORT_CTE = """,
counts AS (
  SELECT m.model, c.label,
         (SELECT count(*) FROM test x WHERE x.model = m.model AND x.true_label = c.label AND x.predicted_label = c.label) AS tp,
         (SELECT count(*) FROM test x WHERE x.model = m.model AND x.true_label <> c.label AND x.predicted_label = c.label) AS fp,
         (SELECT count(*) FROM test x WHERE x.model = m.model AND x.true_label = c.label AND x.predicted_label <> c.label) AS fn
  FROM (SELECT DISTINCT model FROM test) m, classes c
),
report AS (
  SELECT model, label,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS precision,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS recall,
         CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1,
         tp + fn AS support, tp, fp, fn
  FROM counts
)"""

CLASS_REPORT_SQL = PRELUDE + CLASS_REPORT_CTE + """
SELECT * FROM report"""

REPORT_AVERAGES_SQL = PRELUDE + CLASS_REPORT_CTE + """
SELECT model, 'micro' AS average,
       CASE WHEN sum(tp) + sum(fp) = 0 THEN 0.0 ELSE sum(tp)::DOUBLE / (sum(tp) + sum(fp)) END AS precision,
       CASE WHEN sum(tp) + sum(fn) = 0 THEN 0.0 ELSE sum(tp)::DOUBLE / (sum(tp) + sum(fn)) END AS recall,
       CASE WHEN 2 * sum(tp) + sum(fp) + sum(fn) = 0 THEN 0.0
            ELSE 2.0 * sum(tp) / (2 * sum(tp) + sum(fp) + sum(fn)) END AS f1,
       sum(support)::BIGINT AS support
FROM report GROUP BY model
UNION ALL
SELECT model, 'macro', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM report GROUP BY model
UNION ALL
SELECT model, 'weighted',
       CASE WHEN sum(support) = 0 THEN NULL ELSE sum(precision * support) / sum(support) END,
       CASE WHEN sum(support) = 0 THEN NULL ELSE sum(recall * support) / sum(support) END,
       CASE WHEN sum(support) = 0 THEN NULL ELSE sum(f1 * support) / sum(support) END,
       sum(support)::BIGINT
FROM report GROUP BY model"""

TOP_CONFUSIONS_SQL = PRELUDE + """,
pairs AS (
  SELECT model, true_label, predicted_label, count(*) AS n FROM test
  WHERE predicted_label <> true_label GROUP BY 1, 2, 3
),
ranked_pairs AS (
  SELECT *, row_number() OVER (PARTITION BY model ORDER BY n DESC, true_label, predicted_label)::INTEGER AS rank
  FROM pairs
)
SELECT r.model, r.rank, r.true_label, r.predicted_label, r.n,
       coalesce(a.display_name, r.true_label) AS true_display,
       coalesce(b.display_name, r.predicted_label) AS predicted_display
FROM ranked_pairs r
LEFT JOIN class_catalog a ON a.label = r.true_label
LEFT JOIN class_catalog b ON b.label = r.predicted_label
WHERE r.rank <= 10"""

CLASS_ERROR_RATES_SQL = PRELUDE + """,
per_class AS (
  SELECT model, true_label, count(*) FILTER (WHERE predicted_label <> true_label) AS n_errors, count(*) AS n
  FROM test GROUP BY 1, 2 HAVING count(*) FILTER (WHERE predicted_label <> true_label) > 0
)
SELECT p.model, (row_number() OVER (PARTITION BY p.model ORDER BY p.n_errors DESC, p.true_label))::INTEGER AS rank,
       p.true_label, coalesce(c.display_name, p.true_label) AS display_name, p.n_errors, p.n,
       p.n_errors::DOUBLE / p.n AS error_rate
FROM per_class p LEFT JOIN class_catalog c ON c.label = p.true_label"""

COMPARE_CLASS_METRICS_SQL = PRELUDE + CLASS_REPORT_CTE + """,
b AS (SELECT label, f1, support FROM report WHERE model = 'quick-01'),
n AS (SELECT label, f1, support FROM report WHERE model = 'advanced-02')
SELECT coalesce(b.label, n.label) AS label, c.label_idx, b.f1 AS f1_base, n.f1 AS f1_new,
       n.f1 - b.f1 AS delta, b.support AS support_base, n.support AS support_new
FROM b FULL OUTER JOIN n ON b.label = n.label
LEFT JOIN classes c ON c.label = coalesce(b.label, n.label)"""

COMPARE_ACCURACY_SQL = PRELUDE + """,
acc AS (
  SELECT model, count(*) AS n, (count(*) FILTER (WHERE predicted_label = true_label))::DOUBLE / count(*) AS accuracy
  FROM test GROUP BY model
)
SELECT 'quick-01' AS base, 'advanced-02' AS new,
       (SELECT accuracy FROM acc WHERE model = 'quick-01') AS accuracy_base,
       (SELECT accuracy FROM acc WHERE model = 'advanced-02') AS accuracy_new,
       (SELECT accuracy FROM acc WHERE model = 'advanced-02') - (SELECT accuracy FROM acc WHERE model = 'quick-01') AS delta,
       coalesce((SELECT n FROM acc WHERE model = 'quick-01'), 0) AS n_base,
       coalesce((SELECT n FROM acc WHERE model = 'advanced-02'), 0) AS n_new"""

COMPARE_WITH_BASE_MODELS_SQL = PRELUDE + CLASS_REPORT_CTE + """,
pairs AS (SELECT model, base_model FROM model_versions WHERE base_model IS NOT NULL),
new_side AS (SELECT p.model, p.base_model, r.label, r.f1, r.support FROM pairs p JOIN report r ON r.model = p.model),
base_side AS (SELECT p.model, p.base_model, r.label, r.f1, r.support FROM pairs p JOIN report r ON r.model = p.base_model)
SELECT coalesce(n.model, b.model) AS model, coalesce(n.base_model, b.base_model) AS base_model,
       coalesce(n.label, b.label) AS label, b.f1 AS f1_base, n.f1 AS f1_new, n.f1 - b.f1 AS delta,
       b.support AS support_base, n.support AS support_new
FROM new_side n FULL OUTER JOIN base_side b ON n.model = b.model AND n.label = b.label"""

PREDICTION_FLIPS_SQL = PRELUDE + """
SELECT b.item_id, b.true_label, b.predicted_label AS predicted_base, n.predicted_label AS predicted_new,
       b.confidence AS confidence_base, n.confidence AS confidence_new,
       CASE WHEN b.predicted_label <> b.true_label AND n.predicted_label = b.true_label THEN 'fixed'
            WHEN b.predicted_label = b.true_label AND n.predicted_label <> b.true_label THEN 'broken'
            ELSE 'changed' END AS kind
FROM test b JOIN test n ON b.item_id = n.item_id
WHERE b.model = 'quick-01' AND n.model = 'advanced-02' AND b.predicted_label <> n.predicted_label"""

OVR_CTE = """,
ovr AS (
  SELECT t.model, t.item_id, c.label, t.true_label = c.label AS is_positive,
         coalesce(list_filter(t.predictions, lambda p: p.tag_name = c.label)[1].probability, 0.0) AS score
  FROM test t, classes c
)"""

ONE_VS_REST_SQL = PRELUDE + OVR_CTE + """
SELECT * FROM ovr"""

ROC_AUC_SQL = PRELUDE + OVR_CTE + """,
totals AS (
  SELECT model, label, count(*) FILTER (WHERE is_positive) AS n_pos, count(*) FILTER (WHERE NOT is_positive) AS n_neg
  FROM ovr GROUP BY 1, 2
),
pairs AS (
  SELECT p.model, p.label,
         sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS wins
  FROM ovr p JOIN ovr n ON p.model = n.model AND p.label = n.label AND p.is_positive AND NOT n.is_positive
  GROUP BY 1, 2
)
SELECT t.model, t.label,
       CASE WHEN t.n_pos > 0 AND t.n_neg > 0 THEN p.wins / (t.n_pos * t.n_neg) END AS auc, t.n_pos, t.n_neg
FROM totals t LEFT JOIN pairs p USING (model, label)"""

MACRO_AUC_SQL = ROC_AUC_SQL.replace(
    """SELECT t.model, t.label,
       CASE WHEN t.n_pos > 0 AND t.n_neg > 0 THEN p.wins / (t.n_pos * t.n_neg) END AS auc, t.n_pos, t.n_neg
FROM totals t LEFT JOIN pairs p USING (model, label)""",
    """, aucs AS (
  SELECT t.model, t.label, CASE WHEN t.n_pos > 0 AND t.n_neg > 0 THEN p.wins / (t.n_pos * t.n_neg) END AS auc
  FROM totals t LEFT JOIN pairs p USING (model, label)
)
SELECT model, CASE WHEN count(auc) = count(*) THEN avg(auc) END AS macro_auc, count(*) AS n_classes
FROM aucs GROUP BY model""",
)

STEPS_CTE = """,
steps0 AS (
  SELECT model, label, score, count(*) FILTER (WHERE is_positive) AS pos, count(*) FILTER (WHERE NOT is_positive) AS neg
  FROM ovr GROUP BY 1, 2, 3
),
steps AS (
  SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
         row_number() OVER (PARTITION BY model, label ORDER BY score DESC) AS i,
         lead(pos) OVER (PARTITION BY model, label ORDER BY score DESC) AS next_pos,
         lead(neg) OVER (PARTITION BY model, label ORDER BY score DESC) AS next_neg
  FROM steps0
  WINDOW w AS (PARTITION BY model, label ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)"""

AVERAGE_PRECISION_SQL = PRELUDE + OVR_CTE + STEPS_CTE + """
SELECT model, label, CASE WHEN sum(pos) > 0 THEN sum(pos * tp / (tp + fp)) / sum(pos) END AS average_precision
FROM steps GROUP BY 1, 2"""

ROC_CURVE_SQL = PRELUDE + OVR_CTE + STEPS_CTE + """,
totals AS (
  SELECT model, label, sum(pos) AS p, sum(neg) AS n FROM steps0 GROUP BY 1, 2
),
kept AS (
  SELECT * FROM steps
  WHERE NOT (i > 1 AND next_pos IS NOT NULL AND next_pos = pos AND next_neg = neg)
),
points AS (
  SELECT model, label, row_number() OVER (PARTITION BY model, label ORDER BY score DESC) AS point,
         score AS threshold, fp, tp FROM kept
  UNION ALL
  SELECT model, label, 0, NULL, 0, 0 FROM totals
)
SELECT x.model, x.label, x.point::INTEGER AS point, x.threshold, x.fp::BIGINT AS fp, x.tp::BIGINT AS tp,
       CASE WHEN t.n > 0 THEN x.fp::DOUBLE / t.n END AS fpr, CASE WHEN t.p > 0 THEN x.tp::DOUBLE / t.p END AS tpr
FROM points x JOIN totals t USING (model, label)"""

SCAN_REJECTS_SQL = """
WITH parsed AS (
  SELECT path, length, substr(path, 21) AS rel FROM image_files
),
parts AS (
  SELECT *, CASE WHEN strpos(rel, '/') > 1 THEN split_part(rel, '/', 1) END AS folder,
         CASE WHEN strpos(rel, '/') > 1 THEN substr(rel, strpos(rel, '/') + 1) END AS name
  FROM parsed
),
reasons AS (
  SELECT path, folder, length,
         CASE WHEN folder IS NULL OR NOT starts_with(path, 'file:/mnt/poses/raw/') THEN 'root_file'
              WHEN strpos(name, '/') > 0 THEN 'nested'
              WHEN starts_with(name, '_') OR starts_with(name, '.') THEN 'hidden_name'
              WHEN NOT (lower(name) LIKE '%.jpg' OR lower(name) LIKE '%.jpeg' OR lower(name) LIKE '%.png'
                        OR lower(name) LIKE '%.bmp') THEN 'wrong_extension'
              WHEN length <= 0 THEN 'empty' END AS reason
  FROM parts
)
SELECT path, CASE WHEN reason <> 'root_file' THEN folder END AS label, reason, length
FROM reasons WHERE reason IS NOT NULL"""

UPLOAD_TRAINING_SET_SQL = "WITH " + ITEMS_CTE.strip() + """,
train AS (SELECT item_id, label, sha256(content) AS h FROM split WHERE split = 'train')
SELECT item_id, label,
       ((row_number() OVER (PARTITION BY label ORDER BY item_id) - 1) // 64 + 1)::INTEGER AS batch_no,
       CASE WHEN item_id = min(item_id) OVER (PARTITION BY h) THEN 'OK' ELSE 'OKDuplicate' END AS status,
       min(item_id) OVER (PARTITION BY h) AS kept_item_id
FROM train"""

INGEST_SUMMARY_SQL = "WITH " + ITEMS_CTE.strip() + """,
train AS (SELECT item_id, label, sha256(content) AS h FROM split WHERE split = 'train'),
flagged AS (
  SELECT label,
         ((row_number() OVER (PARTITION BY label ORDER BY item_id) - 1) // 64 + 1)::INTEGER AS batch_no,
         item_id = min(item_id) OVER (PARTITION BY h) AS ok
  FROM train
)
SELECT label, batch_no, count(*) FILTER (WHERE ok) AS n_ok, count(*) FILTER (WHERE NOT ok) AS n_duplicate
FROM flagged GROUP BY 1, 2
UNION ALL
SELECT NULL, NULL, count(*) FILTER (WHERE ok), count(*) FILTER (WHERE NOT ok) FROM flagged"""

PREPARE_DATASET_SQL = "WITH " + ITEMS_CTE.strip() + """
SELECT item_id, label, split, length, content FROM split"""

MODEL_LEADERBOARD_SQL = PRELUDE + CLASS_REPORT_CTE + OVR_CTE + """,
acc AS (
  SELECT model, count(*) AS n, (count(*) FILTER (WHERE predicted_label = true_label))::DOUBLE / count(*) AS accuracy
  FROM test GROUP BY model
),
macro_f1 AS (SELECT model, avg(f1) AS macro_f1 FROM report GROUP BY model),
totals AS (
  SELECT model, label, count(*) FILTER (WHERE is_positive) AS n_pos, count(*) FILTER (WHERE NOT is_positive) AS n_neg
  FROM ovr GROUP BY 1, 2
),
pairs AS (
  SELECT p.model, p.label,
         sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS wins
  FROM ovr p JOIN ovr n ON p.model = n.model AND p.label = n.label AND p.is_positive AND NOT n.is_positive
  GROUP BY 1, 2
),
aucs AS (
  SELECT t.model, CASE WHEN t.n_pos > 0 AND t.n_neg > 0 THEN p.wins / (t.n_pos * t.n_neg) END AS auc
  FROM totals t LEFT JOIN pairs p USING (model, label)
),
macro_auc AS (SELECT model, CASE WHEN count(auc) = count(*) THEN avg(auc) END AS macro_auc FROM aucs GROUP BY model)
SELECT v.model, v.training_type, coalesce(a.n, 0) AS n, a.accuracy,
       CASE WHEN a.accuracy IS NOT NULL THEN f.macro_f1 END AS macro_f1,
       CASE WHEN a.accuracy IS NOT NULL THEN m.macro_auc END AS macro_auc,
       CASE WHEN a.accuracy IS NOT NULL
            THEN (row_number() OVER (PARTITION BY a.accuracy IS NOT NULL ORDER BY a.accuracy DESC, v.model))::INTEGER END AS rank
FROM model_versions v LEFT JOIN acc a USING (model) LEFT JOIN macro_f1 f USING (model) LEFT JOIN macro_auc m USING (model)"""

VALIDATION_METRICS_SQL = PRELUDE + """,
train_preds AS (SELECT * FROM top WHERE split = 'train'),
ovr AS (
  SELECT t.model, t.item_id, c.label, t.true_label = c.label AS is_positive,
         coalesce(list_filter(t.predictions, lambda p: p.tag_name = c.label)[1].probability, 0.0) AS score
  FROM train_preds t, classes c
),
counts AS (
  SELECT model, label,
         count(*) FILTER (WHERE score >= 0.5 AND is_positive) AS tp,
         count(*) FILTER (WHERE score >= 0.5 AND NOT is_positive) AS fp,
         count(*) FILTER (WHERE score < 0.5 AND is_positive) AS fn
  FROM ovr GROUP BY 1, 2
)""" + STEPS_CTE + """,
ap AS (
  SELECT model, label, CASE WHEN sum(pos) > 0 THEN sum(pos * tp / (tp + fp)) / sum(pos) END AS average_precision
  FROM steps GROUP BY 1, 2
),
per_class AS (SELECT * FROM counts JOIN ap USING (model, label))
SELECT model, label,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS recall,
       average_precision
FROM per_class
UNION ALL
SELECT model, NULL,
       CASE WHEN sum(tp) + sum(fp) = 0 THEN 0.0 ELSE sum(tp)::DOUBLE / (sum(tp) + sum(fp)) END,
       CASE WHEN sum(tp) + sum(fn) = 0 THEN 0.0 ELSE sum(tp)::DOUBLE / (sum(tp) + sum(fn)) END,
       CASE WHEN count(average_precision) = count(*) THEN avg(average_precision) END
FROM per_class GROUP BY model"""

LANGUAGE_PREDICTIONS_CTE = """
WITH docs AS (
  SELECT doc_id, lang, coalesce(text, '') AS text FROM documents WHERE lang IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY lang ORDER BY md5('42:' || doc_id::VARCHAR), doc_id) AS rank,
         count(*) OVER (PARTITION BY lang) AS n
  FROM docs
),
split AS (
  SELECT doc_id, lang, text, CASE WHEN rank <= floor(n::DOUBLE * 0.8::DOUBLE) THEN 'train' ELSE 'test' END AS split
  FROM ranked
),
versions AS (SELECT * FROM (VALUES ('v1', 4), ('v2', 12)) v(version, chars)),
letters AS (SELECT chr((97 + i)::INTEGER) AS letter, i FROM range(26) t(i)),
counted AS (
  SELECT s.doc_id, s.lang, s.split, v.version, l.letter,
         (length(lower(substr(s.text, 1, v.chars))) - length(replace(lower(substr(s.text, 1, v.chars)), l.letter, '')))::DOUBLE AS c
  FROM split s, versions v, letters l
),
class_letters AS (
  SELECT version, lang, letter, sum(c) AS s FROM counted WHERE split = 'train' GROUP BY 1, 2, 3
),
class_docs AS (
  SELECT version, lang, count(DISTINCT doc_id) AS n_c FROM counted WHERE split = 'train' GROUP BY 1, 2
),
totals AS (SELECT version, sum(n_c) AS n, count(*) AS k FROM class_docs GROUP BY 1),
theta AS (
  SELECT l.version, l.lang, l.letter,
         ln((l.s + 1) / (sum(l.s) OVER (PARTITION BY l.version, l.lang) + 26)) AS log_theta
  FROM class_letters l
),
prior AS (
  SELECT d.version, d.lang, ln((d.n_c + 1.0) / (t.n + t.k)) AS log_prior FROM class_docs d JOIN totals t USING (version)
),
joint AS (
  SELECT c.version, c.doc_id, c.lang AS true_lang, p.lang, p.log_prior + sum(c.c * th.log_theta) AS lj
  FROM counted c JOIN theta th ON th.version = c.version AND th.letter = c.letter
  JOIN prior p ON p.version = th.version AND p.lang = th.lang
  WHERE c.split = 'test'
  GROUP BY c.version, c.doc_id, c.lang, p.lang, p.log_prior
),
shifted AS (
  SELECT *, exp(lj - max(lj) OVER (PARTITION BY version, doc_id)) AS e FROM joint
),
scored AS (
  SELECT *, round(e / sum(e) OVER (PARTITION BY version, doc_id), 6) AS score FROM shifted
),
preds AS (
  SELECT version, doc_id, true_lang, arg_min(lang, (-score, lang)) AS predicted
  FROM scored GROUP BY 1, 2, 3
)"""

LANGUAGE_CLASSIFIER_REPORT_SQL = LANGUAGE_PREDICTIONS_CTE + """,
classes AS (SELECT DISTINCT version, lang FROM class_docs),
counts AS (
  SELECT c.version, c.lang,
         count(*) FILTER (WHERE p.true_lang = c.lang AND p.predicted = c.lang) AS tp,
         count(*) FILTER (WHERE p.true_lang <> c.lang AND p.predicted = c.lang) AS fp,
         count(*) FILTER (WHERE p.true_lang = c.lang AND p.predicted <> c.lang) AS fn
  FROM classes c JOIN preds p ON p.version = c.version GROUP BY 1, 2
),
acc AS (SELECT version, avg((predicted = true_lang)::INTEGER::DOUBLE) AS accuracy FROM preds GROUP BY 1)
SELECT c.version, c.lang,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1,
       tp + fn AS support, a.accuracy
FROM counts c JOIN acc a USING (version)"""

LANGUAGE_CONFUSIONS_SQL = LANGUAGE_PREDICTIONS_CTE + """,
pairs AS (
  SELECT version, true_lang, predicted AS predicted_lang, count(*) AS n
  FROM preds WHERE predicted <> true_lang GROUP BY 1, 2, 3
)
SELECT version, (row_number() OVER (PARTITION BY version ORDER BY n DESC, true_lang, predicted_lang))::INTEGER AS rank,
       true_lang, predicted_lang, n
FROM pairs"""

STALE_SCORING_CALLS_SQL = """
WITH calls AS (SELECT DISTINCT ON (response_id) * FROM scorer_responses)
SELECT c.model, v.model IS NOT NULL AS known_version, v.trained_at, count(*) AS n_calls,
       count(*) FILTER (WHERE c.requested_at < v.trained_at) AS n_before_training,
       count(DISTINCT c.path) FILTER (WHERE c.requested_at < v.trained_at) AS n_paths_before_training,
       min(c.requested_at) AS first_requested_at
FROM calls c LEFT JOIN model_versions v USING (model)
GROUP BY c.model, v.model, v.trained_at"""

LEAKAGE_EFFECT_SQL = PRELUDE + """,
hashed AS (SELECT item_id, split, sha256(content) AS h FROM split),
leaked AS (
  SELECT DISTINCT t.item_id FROM hashed t JOIN hashed tr ON t.h = tr.h
  WHERE t.split = 'test' AND tr.split = 'train'
),
flagged AS (
  SELECT x.*, x.item_id IN (SELECT item_id FROM leaked) AS is_leaked, x.predicted_label = x.true_label AS ok
  FROM test x
)
SELECT model, count(*) AS n, avg(ok::INTEGER::DOUBLE) AS accuracy, count(*) FILTER (WHERE is_leaked) AS n_leaked,
       avg(ok::INTEGER::DOUBLE) FILTER (WHERE is_leaked) AS accuracy_leaked,
       avg(ok::INTEGER::DOUBLE) FILTER (WHERE NOT is_leaked) AS accuracy_clean
FROM flagged GROUP BY model"""

SPLIT_DRIFT_SQL = "WITH " + ITEMS_CTE.strip() + """,
other AS (
  SELECT item_id,
         CASE WHEN row_number() OVER (PARTITION BY label ORDER BY md5('7:' || item_id), item_id)
                   <= floor(n_class_items::DOUBLE * 0.8::DOUBLE) THEN 'train' ELSE 'test' END AS other_seed
  FROM selected
)
SELECT s.label, count(*) AS n_items, count(*) FILTER (WHERE s.split = 'train') AS n_train,
       count(*) FILTER (WHERE s.split <> o.other_seed) AS n_moved_by_seed,
       count(*) FILTER (WHERE s.split <> CASE WHEN s.rank <= floor(s.n_class_items::DOUBLE * 0.7::DOUBLE)
                                              THEN 'train' ELSE 'test' END) AS n_moved_by_ratio
FROM split s JOIN other o USING (item_id)
GROUP BY s.label"""

CALIBRATION_REPORT_SQL = PRELUDE + """,
binned AS (
  SELECT model, least(floor(confidence * 10), 9)::INTEGER AS bin, confidence,
         (predicted_label = true_label)::INTEGER::DOUBLE AS ok
  FROM test
),
per_bin AS (
  SELECT model, bin, count(*) AS n, avg(ok) AS accuracy, avg(confidence) AS mean_confidence FROM binned GROUP BY 1, 2
),
per_model AS (
  SELECT model, sum(n * abs(accuracy - mean_confidence)) / sum(n) AS ece FROM per_bin GROUP BY 1
)
SELECT b.model, b.bin, b.bin / 10.0 AS lower, (b.bin + 1) / 10.0 AS upper, b.n, b.accuracy, b.mean_confidence, m.ece
FROM per_bin b JOIN per_model m USING (model)"""

CONFUSION_DRIFT_SQL = PRELUDE + """,
pairs AS (
  SELECT model, true_label, predicted_label, count(*) AS n FROM test
  WHERE predicted_label <> true_label GROUP BY 1, 2, 3
),
links AS (SELECT model, base_model FROM model_versions WHERE base_model IS NOT NULL),
new_side AS (SELECT l.model, l.base_model, p.true_label, p.predicted_label, p.n FROM links l JOIN pairs p ON p.model = l.model),
base_side AS (SELECT l.model, l.base_model, p.true_label, p.predicted_label, p.n FROM links l JOIN pairs p ON p.model = l.base_model)
SELECT coalesce(n.model, b.model) AS model, coalesce(n.base_model, b.base_model) AS base_model,
       coalesce(n.true_label, b.true_label) AS true_label, coalesce(n.predicted_label, b.predicted_label) AS predicted_label,
       coalesce(b.n, 0) AS n_base, coalesce(n.n, 0) AS n_new, coalesce(n.n, 0) - coalesce(b.n, 0) AS delta
FROM new_side n FULL OUTER JOIN base_side b
  ON n.model = b.model AND n.true_label = b.true_label AND n.predicted_label = b.predicted_label"""
