WITH h AS (
  SELECT *, row_number() OVER (PARTITION BY id, valid_from_dttm < TIMESTAMPTZ '2024-03-01 00:00:00+00'
    ORDER BY valid_from_dttm DESC, CASE operation_type WHEN 'I' THEN 0 WHEN 'U' THEN 1 ELSE 2 END DESC, hash DESC, change_lsn DESC) AS from_last
  FROM ({event_time_history})
)
SELECT id, status_nm, create_dttm, update_dttm, operation_type, updated_dttm, change_lsn FROM h
WHERE updated_dttm >= TIMESTAMPTZ '2024-03-01 00:00:00+00'
UNION ALL
SELECT id, status_nm, create_dttm, update_dttm, 'I', updated_dttm, change_lsn FROM h
WHERE updated_dttm < TIMESTAMPTZ '2024-03-01 00:00:00+00' AND from_last = 1 AND operation_type <> 'D'
