SELECT count(*) AS reopened_account FROM account_changes o
WHERE o.status_nm = 'opened' AND EXISTS (
  SELECT 1 FROM account_changes c
  WHERE c.id = o.id AND c.status_nm = 'closed' AND c.updated_dttm < o.updated_dttm
)
