SELECT 'bank_account' AS table_name, 'not_null:account_num' AS check_name, count(*) FILTER (WHERE account_num IS NULL) AS violations FROM bank_account
UNION ALL SELECT 'bank_account' AS table_name, 'not_null:account_type' AS check_name, count(*) FILTER (WHERE account_type IS NULL) AS violations FROM bank_account
UNION ALL SELECT 'bank_account' AS table_name, 'not_null:account_open_date' AS check_name, count(*) FILTER (WHERE account_open_date IS NULL) AS violations FROM bank_account
UNION ALL SELECT 'bank_account' AS table_name, 'not_null:currency_cd' AS check_name, count(*) FILTER (WHERE currency_cd IS NULL) AS violations FROM bank_account
UNION ALL SELECT 'bank_account' AS table_name, 'not_null:second_order_account_num' AS check_name, count(*) FILTER (WHERE second_order_account_num IS NULL) AS violations FROM bank_account
UNION ALL SELECT 'bank_account' AS table_name, 'not_null:status_cd' AS check_name, count(*) FILTER (WHERE status_cd IS NULL) AS violations FROM bank_account
UNION ALL SELECT 'bank_account' AS table_name, 'not_null:bank_cd' AS check_name, count(*) FILTER (WHERE bank_cd IS NULL) AS violations FROM bank_account
UNION ALL SELECT 'bank_account' AS table_name, 'not_null:effective_from_date' AS check_name, count(*) FILTER (WHERE effective_from_date IS NULL) AS violations FROM bank_account
UNION ALL SELECT 'bank_account' AS table_name, 'not_null:effective_to_date' AS check_name, count(*) FILTER (WHERE effective_to_date IS NULL) AS violations FROM bank_account
UNION ALL SELECT 'bank_account' AS table_name, 'not_null:user_nm' AS check_name, count(*) FILTER (WHERE user_nm IS NULL) AS violations FROM bank_account
UNION ALL SELECT 'bank_account' AS table_name, 'not_null:deleted_flg' AS check_name, count(*) FILTER (WHERE deleted_flg IS NULL) AS violations FROM bank_account
UNION ALL SELECT 'bank_account' AS table_name, 'not_null:processed_dttm' AS check_name, count(*) FILTER (WHERE processed_dttm IS NULL) AS violations FROM bank_account
UNION ALL SELECT 'bank_account', 'duplicate_key', CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM bank_account GROUP BY account_num, effective_from_date)
UNION ALL SELECT 'counterparty' AS table_name, 'not_null:counterparty_rk' AS check_name, count(*) FILTER (WHERE counterparty_rk IS NULL) AS violations FROM (SELECT counterparty_rk, counterparty_name, counterparty_type_cd, effective_from_date, effective_to_date, user_nm, deleted_flg, processed_dttm FROM counterparty WHERE src_cd = 'MDMP')
UNION ALL SELECT 'counterparty' AS table_name, 'not_null:counterparty_name' AS check_name, count(*) FILTER (WHERE counterparty_name IS NULL) AS violations FROM (SELECT counterparty_rk, counterparty_name, counterparty_type_cd, effective_from_date, effective_to_date, user_nm, deleted_flg, processed_dttm FROM counterparty WHERE src_cd = 'MDMP')
UNION ALL SELECT 'counterparty' AS table_name, 'not_null:counterparty_type_cd' AS check_name, count(*) FILTER (WHERE counterparty_type_cd IS NULL) AS violations FROM (SELECT counterparty_rk, counterparty_name, counterparty_type_cd, effective_from_date, effective_to_date, user_nm, deleted_flg, processed_dttm FROM counterparty WHERE src_cd = 'MDMP')
UNION ALL SELECT 'counterparty' AS table_name, 'not_null:effective_from_date' AS check_name, count(*) FILTER (WHERE effective_from_date IS NULL) AS violations FROM (SELECT counterparty_rk, counterparty_name, counterparty_type_cd, effective_from_date, effective_to_date, user_nm, deleted_flg, processed_dttm FROM counterparty WHERE src_cd = 'MDMP')
UNION ALL SELECT 'counterparty' AS table_name, 'not_null:effective_to_date' AS check_name, count(*) FILTER (WHERE effective_to_date IS NULL) AS violations FROM (SELECT counterparty_rk, counterparty_name, counterparty_type_cd, effective_from_date, effective_to_date, user_nm, deleted_flg, processed_dttm FROM counterparty WHERE src_cd = 'MDMP')
UNION ALL SELECT 'counterparty' AS table_name, 'not_null:user_nm' AS check_name, count(*) FILTER (WHERE user_nm IS NULL) AS violations FROM (SELECT counterparty_rk, counterparty_name, counterparty_type_cd, effective_from_date, effective_to_date, user_nm, deleted_flg, processed_dttm FROM counterparty WHERE src_cd = 'MDMP')
UNION ALL SELECT 'counterparty' AS table_name, 'not_null:deleted_flg' AS check_name, count(*) FILTER (WHERE deleted_flg IS NULL) AS violations FROM (SELECT counterparty_rk, counterparty_name, counterparty_type_cd, effective_from_date, effective_to_date, user_nm, deleted_flg, processed_dttm FROM counterparty WHERE src_cd = 'MDMP')
UNION ALL SELECT 'counterparty' AS table_name, 'not_null:processed_dttm' AS check_name, count(*) FILTER (WHERE processed_dttm IS NULL) AS violations FROM (SELECT counterparty_rk, counterparty_name, counterparty_type_cd, effective_from_date, effective_to_date, user_nm, deleted_flg, processed_dttm FROM counterparty WHERE src_cd = 'MDMP')
UNION ALL SELECT 'counterparty', 'duplicate_key', CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM (SELECT counterparty_rk, counterparty_name, counterparty_type_cd, effective_from_date, effective_to_date, user_nm, deleted_flg, processed_dttm FROM counterparty WHERE src_cd = 'MDMP') GROUP BY counterparty_rk, effective_from_date)
UNION ALL SELECT 'counterparty_x_account' AS table_name, 'not_null:counterparty_rk' AS check_name, count(*) FILTER (WHERE counterparty_rk IS NULL) AS violations FROM counterparty_x_account
UNION ALL SELECT 'counterparty_x_account' AS table_name, 'not_null:account_num' AS check_name, count(*) FILTER (WHERE account_num IS NULL) AS violations FROM counterparty_x_account
UNION ALL SELECT 'counterparty_x_account' AS table_name, 'not_null:effective_from_date' AS check_name, count(*) FILTER (WHERE effective_from_date IS NULL) AS violations FROM counterparty_x_account
UNION ALL SELECT 'counterparty_x_account' AS table_name, 'not_null:effective_to_date' AS check_name, count(*) FILTER (WHERE effective_to_date IS NULL) AS violations FROM counterparty_x_account
UNION ALL SELECT 'counterparty_x_account' AS table_name, 'not_null:user_nm' AS check_name, count(*) FILTER (WHERE user_nm IS NULL) AS violations FROM counterparty_x_account
UNION ALL SELECT 'counterparty_x_account' AS table_name, 'not_null:deleted_flg' AS check_name, count(*) FILTER (WHERE deleted_flg IS NULL) AS violations FROM counterparty_x_account
UNION ALL SELECT 'counterparty_x_account' AS table_name, 'not_null:processed_dttm' AS check_name, count(*) FILTER (WHERE processed_dttm IS NULL) AS violations FROM counterparty_x_account
UNION ALL SELECT 'counterparty_x_account', 'duplicate_key', CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM counterparty_x_account GROUP BY counterparty_rk, account_num, effective_from_date)
