SELECT change_lsn, min(id) AS id, count(*) AS deliveries
FROM account_changes
GROUP BY change_lsn HAVING count(*) > 1
