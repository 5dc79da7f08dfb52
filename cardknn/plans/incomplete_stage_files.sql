-- Hand-off files with unusable lines.
-- DuckDB SQL over the input tables registered as views under their names.
WITH s AS (
  SELECT line_id, file_name, string_split(line, ',') AS fl FROM stage_lines),
u AS (
  SELECT line_id, split_part(file_name, '/', 1) AS folder, fl,
         len(fl) = 30
         AND len(list_filter(fl, lambda x: NOT coalesce(regexp_matches(x, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(x AS DOUBLE)), false))) = 0
         AND TRY_CAST(fl[1] AS DOUBLE) = floor(TRY_CAST(fl[1] AS DOUBLE)) AS usable,
         file_name
  FROM s)
SELECT file_name, count(*) AS total_lines, count(*) FILTER (WHERE NOT usable) AS bad_lines,
       min(line_id) FILTER (WHERE NOT usable) AS first_bad_line_id
FROM u GROUP BY file_name HAVING count(*) FILTER (WHERE NOT usable) > 0
