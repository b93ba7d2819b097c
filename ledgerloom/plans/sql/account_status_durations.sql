WITH changes AS (
  SELECT DISTINCT id, status_nm, create_dttm, update_dttm, operation_type, updated_dttm, change_lsn FROM account_changes
),
ordered AS (
  SELECT *, sha256(coalesce(status_nm, '#$%^&') || CAST(epoch_us(coalesce(create_dttm, TIMESTAMPTZ '1990-01-01 00:00:00+00')) // 1000000 AS VARCHAR) || CASE WHEN epoch_us(coalesce(create_dttm, TIMESTAMPTZ '1990-01-01 00:00:00+00')) % 1000000 = 0 THEN '' ELSE '.' || rtrim(lpad(CAST(epoch_us(coalesce(create_dttm, TIMESTAMPTZ '1990-01-01 00:00:00+00')) % 1000000 AS VARCHAR), 6, '0'), '0') END || CAST(epoch_us(coalesce(update_dttm, TIMESTAMPTZ '1990-01-01 00:00:00+00')) // 1000000 AS VARCHAR) || CASE WHEN epoch_us(coalesce(update_dttm, TIMESTAMPTZ '1990-01-01 00:00:00+00')) % 1000000 = 0 THEN '' ELSE '.' || rtrim(lpad(CAST(epoch_us(coalesce(update_dttm, TIMESTAMPTZ '1990-01-01 00:00:00+00')) % 1000000 AS VARCHAR), 6, '0'), '0') END || coalesce(operation_type, '#$%^&') || CAST(epoch_us(coalesce(updated_dttm, TIMESTAMPTZ '1990-01-01 00:00:00+00')) // 1000000 AS VARCHAR) || CASE WHEN epoch_us(coalesce(updated_dttm, TIMESTAMPTZ '1990-01-01 00:00:00+00')) % 1000000 = 0 THEN '' ELSE '.' || rtrim(lpad(CAST(epoch_us(coalesce(updated_dttm, TIMESTAMPTZ '1990-01-01 00:00:00+00')) % 1000000 AS VARCHAR), 6, '0'), '0') END) AS hash,
    CASE operation_type WHEN 'I' THEN 0 WHEN 'U' THEN 1 WHEN 'D' THEN 2 END AS op_rank
  FROM changes
  WHERE updated_dttm IS NOT NULL AND operation_type IN ('I', 'U', 'D')
),
history AS (
  SELECT id, status_nm, create_dttm, update_dttm, operation_type, updated_dttm, change_lsn, hash,
    updated_dttm AS valid_from_dttm,
    coalesce(lead(updated_dttm) OVER (PARTITION BY id ORDER BY updated_dttm, op_rank, hash, change_lsn), TIMESTAMPTZ '2999-12-31 23:59:59+00') AS valid_to_dttm,
    CASE WHEN operation_type = 'D' THEN 'Y' END AS deleted_flg,
    CASE WHEN operation_type = 'D' THEN updated_dttm END AS deleted_dttm,
    op_rank
  FROM ordered
),
spans AS (
  SELECT id, status_nm, (epoch_us(least(valid_to_dttm, TIMESTAMPTZ '2024-04-01 00:00:00+00')) - epoch_us(valid_from_dttm)) / 1000000.0 AS s
  FROM history WHERE operation_type <> 'D'
)
SELECT id, status_nm, CAST(sum(s) AS DOUBLE) AS seconds FROM spans WHERE s > 0 GROUP BY id, status_nm
