-- Official rates against their category's scale (DuckDB).
WITH q AS (SELECT DISTINCT ON (seq) * FROM assessment_changes WHERE official_rate IS NOT NULL),
c AS (
  SELECT seq, official_rate AS rate,
    regexp_replace(category, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS t,
    try_cast(regexp_replace(official_rate, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS BIGINT) AS n
  FROM q
),
k AS (SELECT seq, rate, n, upper(substr(t, 1, 1)) || lower(substr(t, 2)) AS category FROM c)
SELECT seq, category,
  CASE category
    WHEN 'Books' THEN coalesce(n BETWEEN 1 AND 5, false)
    WHEN 'Movies' THEN coalesce(n BETWEEN 1 AND 10, false)
    WHEN 'Games' THEN rate IN ('Very Negative', 'Negative', 'Mostly Negative', 'Mixed', 'Mostly Positive', 'Positive', 'Very Positive', 'Overwhelmingly Positive')
    ELSE false END AS ok
FROM k WHERE category IN ('Books', 'Games', 'Movies', 'Songs')
