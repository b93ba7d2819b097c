WITH changes AS (
  SELECT DISTINCT id, status_nm, create_dttm, update_dttm, operation_type, updated_dttm, change_lsn FROM account_changes
),
ordered AS (
  SELECT *, sha256(coalesce(status_nm, '#$%^&') || CAST(epoch_us(coalesce(create_dttm, TIMESTAMPTZ '1990-01-01 00:00:00+00')) // 1000000 AS VARCHAR) || CASE WHEN epoch_us(coalesce(create_dttm, TIMESTAMPTZ '1990-01-01 00:00:00+00')) % 1000000 = 0 THEN '' ELSE '.' || rtrim(lpad(CAST(epoch_us(coalesce(create_dttm, TIMESTAMPTZ '1990-01-01 00:00:00+00')) % 1000000 AS VARCHAR), 6, '0'), '0') END || CAST(epoch_us(coalesce(update_dttm, TIMESTAMPTZ '1990-01-01 00:00:00+00')) // 1000000 AS VARCHAR) || CASE WHEN epoch_us(coalesce(update_dttm, TIMESTAMPTZ '1990-01-01 00:00:00+00')) % 1000000 = 0 THEN '' ELSE '.' || rtrim(lpad(CAST(epoch_us(coalesce(update_dttm, TIMESTAMPTZ '1990-01-01 00:00:00+00')) % 1000000 AS VARCHAR), 6, '0'), '0') END || coalesce(operation_type, '#$%^&') || CAST(epoch_us(coalesce(updated_dttm, TIMESTAMPTZ '1990-01-01 00:00:00+00')) // 1000000 AS VARCHAR) || CASE WHEN epoch_us(coalesce(updated_dttm, TIMESTAMPTZ '1990-01-01 00:00:00+00')) % 1000000 = 0 THEN '' ELSE '.' || rtrim(lpad(CAST(epoch_us(coalesce(updated_dttm, TIMESTAMPTZ '1990-01-01 00:00:00+00')) % 1000000 AS VARCHAR), 6, '0'), '0') END) AS hash,
    CASE operation_type WHEN 'I' THEN 0 WHEN 'U' THEN 1 WHEN 'D' THEN 2 END AS op_rank
  FROM changes
  WHERE updated_dttm IS NOT NULL AND operation_type IN ('I', 'U', 'D')
),
last AS (
  SELECT id, operation_type = 'D' AS ends_deleted,
    row_number() OVER (PARTITION BY id ORDER BY updated_dttm DESC, op_rank DESC, hash DESC, change_lsn DESC) AS rn
  FROM ordered
),
summary AS (
  SELECT id, min(create_dttm) AS first_create_dttm, min(updated_dttm) AS first_change_dttm,
    max(updated_dttm) AS last_change_dttm, count(*) AS changes,
    count(*) FILTER (WHERE operation_type = 'I') AS inserts,
    count(*) FILTER (WHERE operation_type = 'U') AS updates,
    count(*) FILTER (WHERE operation_type = 'D') AS deletes
  FROM changes GROUP BY id
)
SELECT s.*, l.ends_deleted
FROM summary s LEFT JOIN last l ON l.id = s.id AND l.rn = 1
