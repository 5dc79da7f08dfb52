-- 3-NN evaluation of landed lines: scaled over all valid lines, then split by line id.
-- DuckDB SQL over the input tables registered as views under their names.
WITH l AS (
  SELECT line_id, line, regexp_replace(line, '\r$', '') AS t FROM txn_csv_lines),
s AS (
  SELECT *, string_split(t, ',') AS raw,
         list_transform(string_split(t, ','), lambda x: regexp_replace(trim(x, ' '), '^"(.*)"$', '\1')) AS fl
  FROM l),
c AS (
  SELECT *,
    CASE WHEN regexp_matches(t, '^\s*$') THEN 'blank'
         WHEN trim(raw[1], ' ') = 'elapsed_s' THEN 'header'
         WHEN len(raw) <> 31 THEN 'field_count'
         WHEN len(list_filter(fl[1:30], lambda x: NOT (regexp_matches(x, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(x AS DOUBLE))))) > 0 THEN 'bad_number'
         WHEN NOT (regexp_matches(fl[31], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(fl[31] AS DOUBLE))
                   AND TRY_CAST(fl[31] AS DOUBLE) = floor(TRY_CAST(fl[31] AS DOUBLE))
                   AND abs(TRY_CAST(fl[31] AS DOUBLE)) <= 2147483647) THEN 'bad_label'
         ELSE 'ok' END AS status
  FROM s),
v AS (
  SELECT line_id, fl[31]::DOUBLE::INTEGER AS label, list_transform(fl[1:29], lambda x: x::DOUBLE) AS f
  FROM c WHERE status = 'ok'),
stats AS (
  SELECT pos, count(x) AS n, avg(x) AS mu, stddev_samp(x) AS sd
  FROM (SELECT unnest(f) AS x, generate_subscripts(f, 1) AS pos FROM v)
  GROUP BY pos),
cells AS (SELECT line_id, label, unnest(f) AS x, generate_subscripts(f, 1) AS pos FROM v),
scaled AS (
  SELECT line_id, label,
         list(CASE WHEN s.sd > 0 THEN (x - s.mu) / s.sd ELSE 0 END ORDER BY pos) AS features
  FROM cells JOIN stats s USING (pos) GROUP BY ALL),
p AS (
  SELECT line_id AS txn_id, label, features,
         ('0x' || substr(md5('42:' || line_id), 1, 8))::BIGINT / 4294967296::DOUBLE < 0.7 AS train
  FROM scaled WHERE label IN (0, 1)),
pairs AS (
  SELECT q.txn_id AS txn_id, q.label, t.txn_id AS neighbor_id, t.label AS neighbor_label,
         list_distance(q.features, t.features) AS distance
  FROM (SELECT * FROM p WHERE NOT train) q, (SELECT * FROM p WHERE train) t),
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
