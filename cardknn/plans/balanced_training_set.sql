-- Training rows, and made-up rows of the rarer label until both labels have equally many.
-- DuckDB SQL over the input tables registered as views under their names.
WITH feed AS (
  SELECT * FROM card_txns
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingest_ts) = 1),
valid AS (
  SELECT txn_id, label, merchant_id, [elapsed_s, v1, v2, v3, v4, v5, v6, v7, v8, v9, v10, v11, v12, v13, v14, v15, v16, v17, v18, v19, v20, v21, v22, v23, v24, v25, v26, v27, v28]::DOUBLE[] AS f
  FROM feed
  WHERE label IS NOT NULL
    AND len(list_filter([elapsed_s, v1, v2, v3, v4, v5, v6, v7, v8, v9, v10, v11, v12, v13, v14, v15, v16, v17, v18, v19, v20, v21, v22, v23, v24, v25, v26, v27, v28]::DOUBLE[], lambda x: x IS NULL OR NOT isfinite(x))) = 0),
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
split AS (
  SELECT *, CASE WHEN ('0x' || substr(md5('42:' || txn_id), 1, 8))::BIGINT / 4294967296::DOUBLE < 0.7 THEN 'train' ELSE 'test' END AS split
  FROM scaled WHERE label IN (0, 1)),
train AS (SELECT txn_id, label, features FROM split WHERE split = 'train'),
n AS (SELECT count(*) FILTER (WHERE label = 0) AS zeros, count(*) FILTER (WHERE label = 1) AS ones FROM train),
rare AS (
  SELECT t.*, row_number() OVER (ORDER BY txn_id) - 1 AS position, abs(zeros - ones) AS missing, least(zeros, ones) AS m
  FROM train t, n WHERE label = CASE WHEN ones < zeros THEN 1 ELSE 0 END AND least(zeros, ones) > 0),
nearest AS (
  SELECT x.txn_id, y.txn_id AS neighbor_id, y.features AS far,
         row_number() OVER (PARTITION BY x.txn_id ORDER BY list_distance(x.features, y.features), y.txn_id) AS rank
  FROM rare x JOIN rare y ON x.txn_id <> y.txn_id OR x.m = 1
  QUALIFY rank <= 3),
copies AS (
  SELECT *, unnest(range(1, missing // m + CASE WHEN position < missing % m THEN 2 ELSE 1 END)) AS copy FROM rare),
made AS (
  SELECT c.*, e.neighbor_id, e.far,
         ('0x' || substr(md5('42:' || c.txn_id || ':' || copy), 1, 8))::BIGINT / 4294967296::DOUBLE AS u
  FROM copies c JOIN nearest e ON e.txn_id = c.txn_id AND e.rank = (copy - 1) % greatest(least(m - 1, 3), 1) + 1)
SELECT txn_id, 0 AS copy, NULL::BIGINT AS neighbor_id, label, features FROM train
UNION ALL
SELECT txn_id, copy, neighbor_id, label,
       list_transform(range(1, 30), lambda i: features[i] + u * (far[i] - features[i]))
FROM made
