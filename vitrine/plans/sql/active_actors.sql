-- Catalogue change requests whose actor is a known, active account (DuckDB).
WITH q AS (SELECT DISTINCT seq, actor_id, actor FROM catalogue_changes)
SELECT q.seq, q.actor_id, a.role
FROM q JOIN accounts a ON a.id = q.actor_id AND a.username = q.actor
WHERE coalesce(a.is_active, true)
