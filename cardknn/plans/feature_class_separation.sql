-- Per feature, the share of fraud/legitimate pairs in which the fraud has the higher value.
-- DuckDB SQL over the input tables registered as views under their names.
WITH feed AS (
  SELECT * FROM card_txns
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingest_ts) = 1),
valid AS (
  SELECT label, [elapsed_s, v1, v2, v3, v4, v5, v6, v7, v8, v9, v10, v11, v12, v13, v14, v15, v16, v17, v18, v19, v20, v21, v22, v23, v24, v25, v26, v27, v28]::DOUBLE[] AS f
  FROM feed
  WHERE label IN (0, 1)
    AND len(list_filter([elapsed_s, v1, v2, v3, v4, v5, v6, v7, v8, v9, v10, v11, v12, v13, v14, v15, v16, v17, v18, v19, v20, v21, v22, v23, v24, v25, v26, v27, v28]::DOUBLE[], lambda x: x IS NULL OR NOT isfinite(x))) = 0),
cells AS (SELECT label, unnest(f) AS x, generate_subscripts(f, 1) AS pos FROM valid),
areas AS (
  SELECT a.pos, avg(CASE WHEN a.x > b.x THEN 1 WHEN a.x = b.x THEN 0.5 ELSE 0 END) AS auc
  FROM cells a JOIN cells b ON a.pos = b.pos AND a.label = 1 AND b.label = 0
  GROUP BY a.pos)
SELECT n.pos::INTEGER AS pos, ['elapsed_s', 'v1', 'v2', 'v3', 'v4', 'v5', 'v6', 'v7', 'v8', 'v9', 'v10', 'v11', 'v12', 'v13', 'v14', 'v15', 'v16', 'v17', 'v18', 'v19', 'v20', 'v21', 'v22', 'v23', 'v24', 'v25', 'v26', 'v27', 'v28'][n.pos] AS feature, auc
FROM range(1, 30) n(pos) LEFT JOIN areas USING (pos)
