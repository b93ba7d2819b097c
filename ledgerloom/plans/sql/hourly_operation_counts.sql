WITH changes AS (
  SELECT DISTINCT id, status_nm, create_dttm, update_dttm, operation_type, updated_dttm, change_lsn FROM account_changes
)
SELECT date_trunc('hour', updated_dttm AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
  count(*) AS changes,
  count(*) FILTER (WHERE operation_type = 'I') AS inserts,
  count(*) FILTER (WHERE operation_type = 'U') AS updates,
  count(*) FILTER (WHERE operation_type = 'D') AS deletes
FROM changes WHERE updated_dttm IS NOT NULL GROUP BY 1
