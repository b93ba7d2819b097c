SELECT count(*) FILTER (WHERE operation_type = 'I') AS insert_counts,
  count(*) FILTER (WHERE operation_type = 'U') AS update_counts,
  count(*) FILTER (WHERE operation_type = 'D') AS delete_counts
FROM account_changes
