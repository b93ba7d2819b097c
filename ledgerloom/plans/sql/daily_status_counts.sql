WITH changes AS (
  SELECT DISTINCT id, status_nm, create_dttm, update_dttm, operation_type, updated_dttm, change_lsn FROM account_changes
),
ordered AS (
  SELECT *, sha256(coalesce(status_nm, '#$%^&') || CAST(epoch_us(coalesce(create_dttm, TIMESTAMPTZ '1990-01-01 00:00:00+00')) // 1000000 AS VARCHAR) || CASE WHEN epoch_us(coalesce(create_dttm, TIMESTAMPTZ '1990-01-01 00:00:00+00')) % 1000000 = 0 THEN '' ELSE '.' || rtrim(lpad(CAST(epoch_us(coalesce(create_dttm, TIMESTAMPTZ '1990-01-01 00:00:00+00')) % 1000000 AS VARCHAR), 6, '0'), '0') END || CAST(epoch_us(coalesce(update_dttm, TIMESTAMPTZ '1990-01-01 00:00:00+00')) // 1000000 AS VARCHAR) || CASE WHEN epoch_us(coalesce(update_dttm, TIMESTAMPTZ '1990-01-01 00:00:00+00')) % 1000000 = 0 THEN '' ELSE '.' || rtrim(lpad(CAST(epoch_us(coalesce(update_dttm, TIMESTAMPTZ '1990-01-01 00:00:00+00')) % 1000000 AS VARCHAR), 6, '0'), '0') END || coalesce(operation_type, '#$%^&') || CAST(epoch_us(coalesce(updated_dttm, TIMESTAMPTZ '1990-01-01 00:00:00+00')) // 1000000 AS VARCHAR) || CASE WHEN epoch_us(coalesce(updated_dttm, TIMESTAMPTZ '1990-01-01 00:00:00+00')) % 1000000 = 0 THEN '' ELSE '.' || rtrim(lpad(CAST(epoch_us(coalesce(updated_dttm, TIMESTAMPTZ '1990-01-01 00:00:00+00')) % 1000000 AS VARCHAR), 6, '0'), '0') END) AS hash,
    CASE operation_type WHEN 'I' THEN 0 WHEN 'U' THEN 1 WHEN 'D' THEN 2 END AS op_rank
  FROM changes
  WHERE updated_dttm IS NOT NULL AND operation_type IN ('I', 'U', 'D')
),
days AS (
  SELECT CAST(g AS DATE) AS day FROM generate_series(DATE '2024-01-01', DATE '2024-03-31', INTERVAL 1 DAY) AS s(g)
),
states AS (
  SELECT d.day, o.id, o.status_nm, o.operation_type,
    row_number() OVER (PARTITION BY d.day, o.id ORDER BY o.updated_dttm DESC, o.op_rank DESC, o.hash DESC, o.change_lsn DESC) AS rn
  FROM days d JOIN ordered o ON o.updated_dttm < (d.day + INTERVAL 1 DAY) AT TIME ZONE 'UTC'
)
SELECT day, status_nm, count(*) AS accounts FROM states
WHERE rn = 1 AND operation_type <> 'D'
GROUP BY day, status_nm
