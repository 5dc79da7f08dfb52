-- Distinct transactions per label and their share.
-- DuckDB SQL over the input tables registered as views under their names.
WITH feed AS (
  SELECT * FROM card_txns
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingest_ts) = 1)
SELECT label, count(*) AS transactions, count(*) / sum(count(*)) OVER () AS share
FROM feed GROUP BY label
