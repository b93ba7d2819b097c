WITH changes AS (
  SELECT DISTINCT id, status_nm, create_dttm, update_dttm, operation_type, updated_dttm, change_lsn FROM account_changes
)
SELECT c.change_lsn, c.id, c.updated_dttm, count(*) AS overtaken_by,
  max((epoch_us(o.updated_dttm) - epoch_us(c.updated_dttm)) / 1000000.0)::DOUBLE AS max_lead_seconds
FROM changes c JOIN changes o
  ON o.id = c.id AND o.change_lsn < c.change_lsn AND o.updated_dttm > c.updated_dttm
GROUP BY c.change_lsn, c.id, c.updated_dttm
