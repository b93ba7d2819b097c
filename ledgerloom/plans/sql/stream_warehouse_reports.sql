WITH h AS (
  SELECT *, (create_dttm AT TIME ZONE 'UTC')::DATE AS create_day,
    row_number() OVER (PARTITION BY id ORDER BY valid_from_dttm DESC, CASE operation_type WHEN 'I' THEN 0 WHEN 'U' THEN 1 ELSE 2 END DESC, hash DESC, change_lsn DESC) AS from_last
  FROM ({event_time_history})
)
SELECT create_day, count(*) AS versions,
  count(*) FILTER (WHERE operation_type = 'I') AS inserts, count(*) FILTER (WHERE operation_type = 'U') AS updates,
  count(*) FILTER (WHERE operation_type = 'D') AS deletes, count(*) FILTER (WHERE status_nm = 'opened') AS opened,
  count(*) FILTER (WHERE status_nm = 'blocked') AS blocked, count(*) FILTER (WHERE status_nm = 'arrested') AS arrested,
  count(*) FILTER (WHERE status_nm = 'reserved') AS reserved, count(*) FILTER (WHERE status_nm = 'closed') AS closed,
  count(*) FILTER (WHERE status_nm = 'opened' AND id IN (SELECT id FROM h WHERE status_nm = 'closed')) AS reopened,
  count(*) FILTER (WHERE from_last = 1) AS current_versions
FROM h GROUP BY create_day
