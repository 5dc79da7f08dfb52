-- Transactions delivered more than once, with copies and arrival spread.
-- DuckDB SQL over the input tables registered as views under their names.
SELECT txn_id, count(*) AS copies, min(ingest_ts) AS first_arrival, max(ingest_ts) AS last_arrival,
       epoch(max(ingest_ts)) - epoch(min(ingest_ts)) AS spread_s
FROM card_txns GROUP BY txn_id HAVING count(*) > 1
