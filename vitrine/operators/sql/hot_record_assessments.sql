-- Assessment activity per record; ties of the most frequent private rate go to the later label (DuckDB).
WITH per AS (
  SELECT category, id_number, priv_rate, count(*) AS n, count(*) FILTER (WHERE finished) AS fin
  FROM assessments GROUP BY ALL
)
SELECT category, id_number, sum(n)::BIGINT AS users, sum(fin)::BIGINT AS finished,
  coalesce(sum(n) FILTER (WHERE priv_rate IS NOT NULL), 0)::BIGINT AS rated,
  arg_max(priv_rate, n * 100 + list_position(['Never again', 'Tragedy', 'Nope', 'Not bad', 'Nice', 'Awesome', 'Masterpiece'], priv_rate))
    FILTER (WHERE priv_rate IS NOT NULL) AS top_priv_rate
FROM per GROUP BY ALL
