SELECT 'currency' AS dictionary, currency_cd AS code, currency_abc_cd AS label FROM dict_currency
WHERE effective_from_date <= DATE '2024-04-01' AND effective_to_date > DATE '2024-04-01' AND NOT deleted_flg
UNION SELECT 'status', CAST(status_cd AS VARCHAR), status_name FROM dict_status WHERE effective_from_date <= DATE '2024-04-01' AND effective_to_date > DATE '2024-04-01' AND NOT deleted_flg
UNION SELECT 'balance_account', second_order_account_num, balance_name FROM dict_balance_account WHERE effective_from_date <= DATE '2024-04-01' AND effective_to_date > DATE '2024-04-01' AND NOT deleted_flg
UNION SELECT 'bank_branch', bank_cd, bank_name FROM dict_bank_branch WHERE effective_from_date <= DATE '2024-04-01' AND effective_to_date > DATE '2024-04-01' AND NOT deleted_flg
UNION SELECT 'counterparty_type', src_cd || '/' || CAST(counterparty_type_cd AS VARCHAR), counterparty_type_desc FROM dict_counterparty_type_cd
