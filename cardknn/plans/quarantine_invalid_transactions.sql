-- Distinct transactions the scale job rejects, with the first reason.
-- DuckDB SQL over the input tables registered as views under their names.
WITH feed AS (
  SELECT * FROM card_txns
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingest_ts) = 1)
SELECT txn_id,
       CASE WHEN len(list_filter([elapsed_s, v1, v2, v3, v4, v5, v6, v7, v8, v9, v10, v11, v12, v13, v14, v15, v16, v17, v18, v19, v20, v21, v22, v23, v24, v25, v26, v27, v28]::DOUBLE[], lambda x: x IS NULL)) > 0 THEN 'missing_feature'
            WHEN len(list_filter([elapsed_s, v1, v2, v3, v4, v5, v6, v7, v8, v9, v10, v11, v12, v13, v14, v15, v16, v17, v18, v19, v20, v21, v22, v23, v24, v25, v26, v27, v28]::DOUBLE[], lambda x: NOT isfinite(x))) > 0 THEN 'non_finite_feature'
            WHEN label IS NULL THEN 'no_label' END AS reason
FROM feed
WHERE reason IS NOT NULL
