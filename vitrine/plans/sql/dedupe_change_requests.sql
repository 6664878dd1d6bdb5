-- The assessment change log without retried copies, with positions and late flags (DuckDB).
WITH q AS (SELECT DISTINCT seq, received_at, action FROM assessment_changes)
SELECT seq, received_at, action, row_number() OVER (ORDER BY seq) AS position,
  coalesce(received_at < max(received_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS late
FROM q
