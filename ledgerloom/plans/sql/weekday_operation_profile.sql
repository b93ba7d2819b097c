WITH changes AS (
  SELECT DISTINCT id, status_nm, create_dttm, update_dttm, operation_type, updated_dttm, change_lsn FROM account_changes
)
SELECT CAST(isodow(updated_dttm AT TIME ZONE 'UTC') AS INTEGER) AS day_of_week,
  count(*) AS changes,
  count(*) FILTER (WHERE operation_type = 'I') AS inserts,
  count(*) FILTER (WHERE operation_type = 'U') AS updates,
  count(*) FILTER (WHERE operation_type = 'D') AS deletes,
  count(DISTINCT id) AS accounts
FROM changes WHERE updated_dttm IS NOT NULL GROUP BY 1
