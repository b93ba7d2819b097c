WITH changes AS (
  SELECT DISTINCT id, status_nm, create_dttm, update_dttm, operation_type, updated_dttm, change_lsn FROM account_changes
),
ordered AS (
  SELECT *, sha256(coalesce(status_nm, '#$%^&') || CAST(epoch_us(coalesce(create_dttm, TIMESTAMPTZ '1990-01-01 00:00:00+00')) // 1000000 AS VARCHAR) || CASE WHEN epoch_us(coalesce(create_dttm, TIMESTAMPTZ '1990-01-01 00:00:00+00')) % 1000000 = 0 THEN '' ELSE '.' || rtrim(lpad(CAST(epoch_us(coalesce(create_dttm, TIMESTAMPTZ '1990-01-01 00:00:00+00')) % 1000000 AS VARCHAR), 6, '0'), '0') END || CAST(epoch_us(coalesce(update_dttm, TIMESTAMPTZ '1990-01-01 00:00:00+00')) // 1000000 AS VARCHAR) || CASE WHEN epoch_us(coalesce(update_dttm, TIMESTAMPTZ '1990-01-01 00:00:00+00')) % 1000000 = 0 THEN '' ELSE '.' || rtrim(lpad(CAST(epoch_us(coalesce(update_dttm, TIMESTAMPTZ '1990-01-01 00:00:00+00')) % 1000000 AS VARCHAR), 6, '0'), '0') END || coalesce(operation_type, '#$%^&') || CAST(epoch_us(coalesce(updated_dttm, TIMESTAMPTZ '1990-01-01 00:00:00+00')) // 1000000 AS VARCHAR) || CASE WHEN epoch_us(coalesce(updated_dttm, TIMESTAMPTZ '1990-01-01 00:00:00+00')) % 1000000 = 0 THEN '' ELSE '.' || rtrim(lpad(CAST(epoch_us(coalesce(updated_dttm, TIMESTAMPTZ '1990-01-01 00:00:00+00')) % 1000000 AS VARCHAR), 6, '0'), '0') END) AS hash,
    CASE operation_type WHEN 'I' THEN 0 WHEN 'U' THEN 1 WHEN 'D' THEN 2 END AS op_rank
  FROM changes
  WHERE updated_dttm IS NOT NULL AND operation_type IN ('I', 'U', 'D')
),
snaps AS (SELECT DISTINCT snapshot_dttm FROM account_snapshot),
states AS (
  SELECT s.snapshot_dttm, o.id, o.status_nm, o.create_dttm, o.update_dttm, o.operation_type,
    row_number() OVER (PARTITION BY s.snapshot_dttm, o.id ORDER BY o.updated_dttm DESC, o.op_rank DESC, o.hash DESC, o.change_lsn DESC) AS rn
  FROM snaps s JOIN ordered o ON o.updated_dttm <= s.snapshot_dttm AT TIME ZONE 'UTC'
),
from_log AS (
  SELECT snapshot_dttm, id, status_nm, create_dttm AT TIME ZONE 'UTC' AS c, update_dttm AT TIME ZONE 'UTC' AS u
  FROM states WHERE rn = 1 AND operation_type <> 'D'
),
shown AS (
  SELECT snapshot_dttm, id, count(*) AS n, any_value(status_nm) AS status_nm, any_value(create_dttm) AS c, any_value(update_dttm) AS u
  FROM (SELECT DISTINCT snapshot_dttm, id, status_nm, create_dttm, update_dttm FROM account_snapshot)
  GROUP BY snapshot_dttm, id
),
judged AS (
  SELECT coalesce(l.snapshot_dttm, s.snapshot_dttm) AS snapshot_dttm, coalesce(l.id, s.id) AS id,
    CASE WHEN s.id IS NULL THEN 'only_in_log'
         WHEN l.id IS NULL THEN 'only_in_snapshot'
         WHEN s.n > 1 OR NOT (l.status_nm IS NOT DISTINCT FROM s.status_nm AND l.c IS NOT DISTINCT FROM s.c
                              AND l.u IS NOT DISTINCT FROM s.u) THEN 'differs' END AS kind
  FROM from_log l FULL JOIN shown s ON l.snapshot_dttm = s.snapshot_dttm AND l.id = s.id
)
SELECT * FROM judged WHERE kind IS NOT NULL
