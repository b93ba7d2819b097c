WITH changes AS (
  SELECT DISTINCT id, status_nm, create_dttm, update_dttm, operation_type, updated_dttm, change_lsn FROM account_changes
)
SELECT change_lsn, id, 'bad_operation' AS rule FROM changes WHERE operation_type IS NULL OR operation_type NOT IN ('I', 'U', 'D')
UNION ALL SELECT change_lsn, id, 'no_capture_time' FROM changes WHERE updated_dttm IS NULL
UNION ALL SELECT change_lsn, id, 'no_create_time' FROM changes WHERE create_dttm IS NULL
UNION ALL SELECT change_lsn, id, 'unknown_status' FROM changes
  WHERE status_nm IS NOT NULL AND status_nm NOT IN ('opened', 'blocked', 'arrested', 'reserved', 'closed')
