WITH snaps AS (
  SELECT snapshot_dttm, row_number() OVER (ORDER BY snapshot_dttm) AS k, lead(snapshot_dttm) OVER (ORDER BY snapshot_dttm) AS nxt
  FROM (SELECT DISTINCT snapshot_dttm FROM account_snapshot)
),
rows AS (
  SELECT DISTINCT s.id, s.status_nm, s.create_dttm, s.update_dttm, n.k FROM account_snapshot s JOIN snaps n USING (snapshot_dttm)
),
islands AS (
  SELECT *, k - row_number() OVER (PARTITION BY id, status_nm, create_dttm, update_dttm ORDER BY k) AS g FROM rows
),
runs AS (
  SELECT id, status_nm, create_dttm, update_dttm, min(k) AS first_k, max(k) AS last_k
  FROM islands GROUP BY id, status_nm, create_dttm, update_dttm, g
)
SELECT r.id, r.status_nm, r.create_dttm, r.update_dttm, a.snapshot_dttm AS valid_from_dttm,
  coalesce(b.nxt, TIMESTAMP '2999-12-31 23:59:59') AS valid_to_dttm
FROM runs r JOIN snaps a ON a.k = r.first_k JOIN snaps b ON b.k = r.last_k
