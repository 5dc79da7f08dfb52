-- Multi-class exact 3-NN on the embedding vectors.
-- DuckDB SQL over the input tables registered as views under their names.
WITH valid AS (
  SELECT vec_id AS txn_id, label, embedding::DOUBLE[] AS f FROM embeddings
  WHERE label IS NOT NULL AND len(embedding) = 64
    AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
stats AS (
  SELECT pos, count(x) AS n, avg(x) AS mu, stddev_samp(x) AS sd
  FROM (SELECT unnest(f) AS x, generate_subscripts(f, 1) AS pos FROM valid)
  GROUP BY pos),
scaled AS (
  SELECT txn_id, label,
         list(CASE WHEN s.sd > 0 THEN (c.x - s.mu) / s.sd ELSE 0 END ORDER BY c.pos) AS features
  FROM (SELECT txn_id, label, unnest(f) AS x, generate_subscripts(f, 1) AS pos FROM valid) c
  JOIN stats s USING (pos)
  GROUP BY ALL),
split AS (SELECT *, CASE WHEN ('0x' || substr(md5('42:' || txn_id), 1, 8))::BIGINT / 4294967296::DOUBLE < 0.7 THEN 'train' ELSE 'test' END AS split FROM scaled),
pairs AS (
  SELECT q.txn_id AS txn_id, q.label, t.txn_id AS neighbor_id, t.label AS neighbor_label,
         list_distance(q.features, t.features) AS distance
  FROM (SELECT * FROM split WHERE split = 'test') q, (SELECT * FROM split WHERE split = 'train') t ),
nearest AS (
  SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY distance, neighbor_id) AS rank
  FROM pairs QUALIFY rank <= 3),
tally AS (
  SELECT txn_id, label, neighbor_label, count(*) AS votes FROM nearest GROUP BY ALL),
predictions AS (
  SELECT txn_id, label, neighbor_label AS prediction FROM tally
  QUALIFY row_number() OVER (PARTITION BY txn_id, label ORDER BY votes DESC, neighbor_label) = 1)
SELECT txn_id AS vec_id, label, prediction FROM predictions
