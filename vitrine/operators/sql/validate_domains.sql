-- Assessment change labels against their domains, with the category normalised first (DuckDB).
WITH q AS (SELECT DISTINCT ON (seq) * FROM assessment_changes),
c AS (
  SELECT seq, wishlist, priv_rate,
    regexp_replace(category, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS t
  FROM q
),
n AS (
  SELECT seq, wishlist, priv_rate,
    CASE WHEN upper(substr(t, 1, 1)) || lower(substr(t, 2)) IN ('Books', 'Games', 'Movies', 'Songs')
         THEN upper(substr(t, 1, 1)) || lower(substr(t, 2)) END AS category
  FROM c
)
SELECT seq, category,
  list_filter([
    CASE WHEN category IS NULL THEN 'category' END,
    CASE WHEN priv_rate IS NOT NULL AND priv_rate NOT IN ('Never again', 'Tragedy', 'Nope', 'Not bad', 'Nice', 'Awesome', 'Masterpiece') THEN 'priv_rate' END,
    CASE WHEN wishlist IS NOT NULL AND wishlist NOT IN ('Black list', 'Maybe someday', 'Definitely someday', 'ASAP') THEN 'wishlist' END
  ], lambda x: x IS NOT NULL) AS bad
FROM n
