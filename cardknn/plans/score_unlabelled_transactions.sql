-- 3-NN fraud flags for unreviewed transactions over all reviewed ones.
-- DuckDB SQL over the input tables registered as views under their names.
WITH feed AS (
  SELECT * FROM card_txns
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingest_ts) = 1),
valid AS (
  SELECT txn_id, label, merchant_id, [elapsed_s, v1, v2, v3, v4, v5, v6, v7, v8, v9, v10, v11, v12, v13, v14, v15, v16, v17, v18, v19, v20, v21, v22, v23, v24, v25, v26, v27, v28]::DOUBLE[] AS f
  FROM feed
  WHERE label IN (0, 1)
    AND len(list_filter([elapsed_s, v1, v2, v3, v4, v5, v6, v7, v8, v9, v10, v11, v12, v13, v14, v15, v16, v17, v18, v19, v20, v21, v22, v23, v24, v25, v26, v27, v28]::DOUBLE[], lambda x: x IS NULL OR NOT isfinite(x))) = 0),
stats AS (
  SELECT pos, count(x) AS n, avg(x) AS mu, stddev_samp(x) AS sd
  FROM (SELECT unnest(f) AS x, generate_subscripts(f, 1) AS pos FROM valid)
  GROUP BY pos),
train AS (
  SELECT txn_id, label,
         list(CASE WHEN s.sd > 0 THEN (c.x - s.mu) / s.sd ELSE 0 END ORDER BY c.pos) AS features
  FROM (SELECT txn_id, label, unnest(f) AS x, generate_subscripts(f, 1) AS pos FROM valid) c
  JOIN stats s USING (pos)
  GROUP BY ALL),
unreviewed AS (
  SELECT txn_id, label, [elapsed_s, v1, v2, v3, v4, v5, v6, v7, v8, v9, v10, v11, v12, v13, v14, v15, v16, v17, v18, v19, v20, v21, v22, v23, v24, v25, v26, v27, v28]::DOUBLE[] AS f FROM feed WHERE label IS NULL AND len(list_filter([elapsed_s, v1, v2, v3, v4, v5, v6, v7, v8, v9, v10, v11, v12, v13, v14, v15, v16, v17, v18, v19, v20, v21, v22, v23, v24, v25, v26, v27, v28]::DOUBLE[], lambda x: x IS NULL OR NOT isfinite(x))) = 0),
todo AS (
  SELECT txn_id, label,
         list(CASE WHEN s.sd > 0 THEN (c.x - s.mu) / s.sd ELSE 0 END ORDER BY c.pos) AS features
  FROM (SELECT txn_id, label, unnest(f) AS x, generate_subscripts(f, 1) AS pos FROM unreviewed) c
  JOIN stats s USING (pos)
  GROUP BY ALL),
pairs AS (
  SELECT q.txn_id, t.txn_id AS neighbor_id, t.label AS neighbor_label,
         list_distance(q.features, t.features) AS distance
  FROM todo q, train t),
nearest AS (
  SELECT * FROM pairs
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY distance, neighbor_id) <= 3),
tally AS (SELECT txn_id, neighbor_label, count(*) AS votes FROM nearest GROUP BY ALL),
pred AS (
  SELECT txn_id, neighbor_label AS prediction FROM tally
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY votes DESC, neighbor_label) = 1)
SELECT p.txn_id, (SELECT count(*) FROM nearest n WHERE n.txn_id = p.txn_id AND n.neighbor_label = 1)::INTEGER AS fraud_votes,
       p.prediction
FROM pred p
