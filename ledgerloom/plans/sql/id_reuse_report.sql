WITH changes AS (
  SELECT DISTINCT id, status_nm, create_dttm, update_dttm, operation_type, updated_dttm, change_lsn FROM account_changes
),
ordered AS (
  SELECT *, sha256(coalesce(status_nm, '#$%^&') || CAST(epoch_us(coalesce(create_dttm, TIMESTAMPTZ '1990-01-01 00:00:00+00')) // 1000000 AS VARCHAR) || CASE WHEN epoch_us(coalesce(create_dttm, TIMESTAMPTZ '1990-01-01 00:00:00+00')) % 1000000 = 0 THEN '' ELSE '.' || rtrim(lpad(CAST(epoch_us(coalesce(create_dttm, TIMESTAMPTZ '1990-01-01 00:00:00+00')) % 1000000 AS VARCHAR), 6, '0'), '0') END || CAST(epoch_us(coalesce(update_dttm, TIMESTAMPTZ '1990-01-01 00:00:00+00')) // 1000000 AS VARCHAR) || CASE WHEN epoch_us(coalesce(update_dttm, TIMESTAMPTZ '1990-01-01 00:00:00+00')) % 1000000 = 0 THEN '' ELSE '.' || rtrim(lpad(CAST(epoch_us(coalesce(update_dttm, TIMESTAMPTZ '1990-01-01 00:00:00+00')) % 1000000 AS VARCHAR), 6, '0'), '0') END || coalesce(operation_type, '#$%^&') || CAST(epoch_us(coalesce(updated_dttm, TIMESTAMPTZ '1990-01-01 00:00:00+00')) // 1000000 AS VARCHAR) || CASE WHEN epoch_us(coalesce(updated_dttm, TIMESTAMPTZ '1990-01-01 00:00:00+00')) % 1000000 = 0 THEN '' ELSE '.' || rtrim(lpad(CAST(epoch_us(coalesce(updated_dttm, TIMESTAMPTZ '1990-01-01 00:00:00+00')) % 1000000 AS VARCHAR), 6, '0'), '0') END) AS hash,
    CASE operation_type WHEN 'I' THEN 0 WHEN 'U' THEN 1 WHEN 'D' THEN 2 END AS op_rank
  FROM changes
  WHERE updated_dttm IS NOT NULL AND operation_type IN ('I', 'U', 'D')
),
marked AS (
  SELECT id, operation_type,
    count(*) FILTER (WHERE operation_type = 'D') OVER (PARTITION BY id ORDER BY updated_dttm, op_rank, hash, change_lsn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS deletes_before
  FROM ordered
)
SELECT id, count(*) AS reuses FROM marked
WHERE operation_type = 'I' AND deletes_before > 0
GROUP BY id
