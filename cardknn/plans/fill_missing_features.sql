-- Every transaction with gaps filled by the mean of its 3 nearest complete transactions.
-- DuckDB SQL over the input tables registered as views under their names.
WITH feed AS (
  SELECT * FROM card_txns
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingest_ts) = 1),
packed AS (
  SELECT txn_id, list_transform([elapsed_s, v1, v2, v3, v4, v5, v6, v7, v8, v9, v10, v11, v12, v13, v14, v15, v16, v17, v18, v19, v20, v21, v22, v23, v24, v25, v26, v27, v28]::DOUBLE[], lambda x: CASE WHEN isfinite(x) THEN x END) AS f FROM feed),
counted AS (SELECT *, len(list_filter(f, lambda x: x IS NULL)) AS filled FROM packed),
cells AS (SELECT txn_id, filled, unnest(f) AS x, generate_subscripts(f, 1) AS pos FROM counted),
spread AS (SELECT pos, stddev_samp(x) AS s FROM cells WHERE filled = 0 GROUP BY pos),
distances AS (
  SELECT a.txn_id, b.txn_id AS neighbor_id,
         sqrt(sum(CASE WHEN a.x IS NOT NULL AND s > 0 THEN ((a.x - b.x) / s) ^ 2 ELSE 0 END)) AS distance
  FROM cells a JOIN cells b ON a.pos = b.pos AND a.filled BETWEEN 1 AND 28 AND b.filled = 0
  JOIN spread ON spread.pos = a.pos
  GROUP BY ALL),
nearest AS (
  SELECT * FROM distances
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY distance, neighbor_id) <= 3),
means AS (
  SELECT n.txn_id, pos, avg(x) AS mean FROM nearest n JOIN cells ON cells.txn_id = neighbor_id GROUP BY ALL)
SELECT txn_id, f AS features, filled::INTEGER AS filled FROM counted WHERE filled = 0
UNION ALL
SELECT txn_id, list(coalesce(x, mean) ORDER BY pos), filled::INTEGER
FROM cells JOIN means USING (txn_id, pos) GROUP BY txn_id, filled
