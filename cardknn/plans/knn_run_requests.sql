-- Requested runs checked, normalized and given their defaults.
-- DuckDB SQL over the input tables registered as views under their names.
WITH r AS (
  SELECT run_id, CASE WHEN lower(trim(command)) = 'normalize' THEN 'scale' ELSE lower(trim(command)) END AS command,
         train_fraction, k, feature_count
  FROM knn_runs),
e AS (
  SELECT *, CASE WHEN command NOT IN ('scale', 'sample', 'knn') THEN 'unknown_command'
                 WHEN command = 'sample' AND NOT (coalesce(train_fraction, 0.7) BETWEEN 0 AND 1) THEN 'bad_train_fraction'
                 WHEN command = 'knn' AND coalesce(k, 3) < 1 THEN 'bad_k'
                 WHEN feature_count NOT IN (29, 30) THEN 'bad_feature_count' END AS error
  FROM r)
SELECT run_id, command, error IS NULL AS accepted, error,
       CASE WHEN command = 'sample' THEN coalesce(train_fraction, 0.7) END AS train_fraction,
       CASE WHEN command = 'knn' THEN coalesce(k, 3) END::INTEGER AS k
FROM e
