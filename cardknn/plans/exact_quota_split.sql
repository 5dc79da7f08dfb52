-- Per class, exactly floor(0.7 n) rows to train, the first by (u, txn_id).
-- DuckDB SQL over the input tables registered as views under their names.
WITH feed AS (
  SELECT * FROM card_txns
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingest_ts) = 1),
valid AS (
  SELECT txn_id, label, merchant_id, [elapsed_s, v1, v2, v3, v4, v5, v6, v7, v8, v9, v10, v11, v12, v13, v14, v15, v16, v17, v18, v19, v20, v21, v22, v23, v24, v25, v26, v27, v28]::DOUBLE[] AS f
  FROM feed
  WHERE label IN (0, 1)
    AND len(list_filter([elapsed_s, v1, v2, v3, v4, v5, v6, v7, v8, v9, v10, v11, v12, v13, v14, v15, v16, v17, v18, v19, v20, v21, v22, v23, v24, v25, v26, v27, v28]::DOUBLE[], lambda x: x IS NULL OR NOT isfinite(x))) = 0),
ranked AS (
  SELECT txn_id, label,
         row_number() OVER (PARTITION BY label ORDER BY ('0x' || substr(md5('42:' || txn_id), 1, 8))::BIGINT / 4294967296::DOUBLE, txn_id) AS rn,
         count(*) OVER (PARTITION BY label) AS n
  FROM valid)
SELECT txn_id, label, CASE WHEN rn <= floor(0.7 * n) THEN 'train' ELSE 'test' END AS split FROM ranked
