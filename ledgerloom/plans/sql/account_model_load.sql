WITH counts AS (
  SELECT 'bank_account' AS table_name, count(*) AS rows_in, count(*) FILTER (WHERE account_num IS NULL OR account_type IS NULL OR account_open_date IS NULL OR currency_cd IS NULL OR second_order_account_num IS NULL OR status_cd IS NULL OR bank_cd IS NULL OR effective_from_date IS NULL OR effective_to_date IS NULL OR user_nm IS NULL OR deleted_flg IS NULL OR processed_dttm IS NULL) AS null_violations FROM bank_account
  UNION ALL SELECT 'counterparty' AS table_name, count(*) AS rows_in, count(*) FILTER (WHERE counterparty_rk IS NULL OR counterparty_name IS NULL OR counterparty_type_cd IS NULL OR effective_from_date IS NULL OR effective_to_date IS NULL OR user_nm IS NULL OR deleted_flg IS NULL OR processed_dttm IS NULL) AS null_violations FROM (SELECT counterparty_rk, counterparty_name, counterparty_type_cd, effective_from_date, effective_to_date, user_nm, deleted_flg, processed_dttm FROM counterparty WHERE src_cd = 'MDMP')
  UNION ALL SELECT 'counterparty_x_account' AS table_name, count(*) AS rows_in, count(*) FILTER (WHERE counterparty_rk IS NULL OR account_num IS NULL OR effective_from_date IS NULL OR effective_to_date IS NULL OR user_nm IS NULL OR deleted_flg IS NULL OR processed_dttm IS NULL) AS null_violations FROM counterparty_x_account
)
SELECT table_name, rows_in, null_violations, CASE WHEN null_violations = 0 THEN rows_in ELSE 0 END AS rows_written FROM counts
