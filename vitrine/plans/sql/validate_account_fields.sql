-- Registration rows: failing fields, sorted (DuckDB).
WITH q AS (SELECT DISTINCT ON (seq) * FROM account_changes WHERE action = 'register')
SELECT seq, len(bad) = 0 AS ok, bad FROM (
  SELECT seq, list_filter([
    CASE WHEN email IS NULL OR NOT regexp_matches(regexp_replace(email, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '^[^@\s]+@[^@\s]+\.[^@\s]+$') THEN 'email' END,
    CASE WHEN first_name IS NOT NULL AND length(regexp_replace(first_name, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) < 2 THEN 'first_name' END,
    CASE WHEN last_name IS NOT NULL AND length(regexp_replace(last_name, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) < 2 THEN 'last_name' END,
    CASE WHEN password_hash IS NULL THEN 'password_hash' END,
    CASE WHEN username IS NULL OR length(regexp_replace(username, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) < 5 THEN 'username' END
  ], lambda x: x IS NOT NULL) AS bad
  FROM q
)
