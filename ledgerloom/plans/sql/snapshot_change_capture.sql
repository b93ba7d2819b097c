WITH snaps AS (
  SELECT snapshot_dttm, row_number() OVER (ORDER BY snapshot_dttm) AS k, lead(snapshot_dttm) OVER (ORDER BY snapshot_dttm) AS nxt
  FROM (SELECT DISTINCT snapshot_dttm FROM account_snapshot)
),
rows AS (
  SELECT DISTINCT s.id, s.status_nm, s.create_dttm, s.update_dttm, n.k FROM account_snapshot s JOIN snaps n USING (snapshot_dttm)
),
later AS (SELECT * FROM rows WHERE k > 1),
earlier AS (SELECT id, status_nm, create_dttm, update_dttm, k + 1 AS k FROM rows)
SELECT l.id, l.status_nm, l.create_dttm, l.update_dttm,
  CASE WHEN EXISTS (SELECT 1 FROM earlier e WHERE e.k = l.k AND e.id = l.id) THEN 'U' ELSE 'I' END AS operation_type,
  s.snapshot_dttm AS updated_dttm
FROM later l JOIN snaps s ON s.k = l.k
WHERE NOT EXISTS (
  SELECT 1 FROM earlier e WHERE e.k = l.k AND e.id = l.id AND e.status_nm IS NOT DISTINCT FROM l.status_nm
    AND e.create_dttm IS NOT DISTINCT FROM l.create_dttm AND e.update_dttm IS NOT DISTINCT FROM l.update_dttm)
UNION ALL
SELECT e.id, e.status_nm, e.create_dttm, e.update_dttm, 'D', s.snapshot_dttm
FROM earlier e JOIN snaps s ON s.k = e.k
WHERE NOT EXISTS (SELECT 1 FROM later l WHERE l.k = e.k AND l.id = e.id)
