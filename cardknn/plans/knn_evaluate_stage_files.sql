-- 3-NN evaluation of the test hand-off files over the train files.
-- DuckDB SQL over the input tables registered as views under their names.
WITH s AS (
  SELECT line_id, file_name, string_split(line, ',') AS fl FROM stage_lines),
u AS (
  SELECT line_id, split_part(file_name, '/', 1) AS folder, fl,
         len(fl) = 30
         AND len(list_filter(fl, lambda x: NOT coalesce(regexp_matches(x, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(x AS DOUBLE)), false))) = 0
         AND TRY_CAST(fl[1] AS DOUBLE) = floor(TRY_CAST(fl[1] AS DOUBLE)) AS usable,
         file_name
  FROM s),
p AS (
  SELECT line_id AS txn_id, folder, fl[1]::DOUBLE::INTEGER AS label,
         list_transform(fl[2:30], lambda x: x::DOUBLE) AS features
  FROM u WHERE usable),
pairs AS (
  SELECT q.txn_id AS txn_id, q.label, t.txn_id AS neighbor_id, t.label AS neighbor_label,
         list_distance(q.features, t.features) AS distance
  FROM (SELECT * FROM p WHERE folder = 'stratified_test') q, (SELECT * FROM p WHERE folder = 'stratified_train') t ),
nearest AS (
  SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY distance, neighbor_id) AS rank
  FROM pairs QUALIFY rank <= 3),
tally AS (
  SELECT txn_id, label, neighbor_label, count(*) AS votes FROM nearest GROUP BY ALL),
predictions AS (
  SELECT txn_id, label, neighbor_label AS prediction FROM tally
  QUALIFY row_number() OVER (PARTITION BY txn_id, label ORDER BY votes DESC, neighbor_label) = 1),
confusion AS (
  SELECT count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
         count(*) FILTER (WHERE label <> 1 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND prediction <> 1) AS fn,
         count(*) FILTER (WHERE label <> 1 AND prediction <> 1) AS tn
  FROM predictions)
SELECT tp, fp, fn, tn,
       (tp + tn) / nullif(tp + fp + fn + tn, 0) AS accuracy,
       tp / nullif(tp + fp, 0) AS "precision",
       tp / nullif(tp + fn, 0) AS recall,
       2 * tp / nullif(2 * tp + fp + fn, 0) AS f_measure
FROM confusion
