SELECT 'currency' AS code_type, CAST(a.currency_cd AS VARCHAR) AS code, count(*) AS account_rows FROM bank_account a
WHERE NOT EXISTS (SELECT 1 FROM dict_currency d WHERE d.currency_cd = a.currency_cd) GROUP BY a.currency_cd
UNION ALL SELECT 'status' AS code_type, CAST(a.status_cd AS VARCHAR) AS code, count(*) AS account_rows FROM bank_account a
WHERE NOT EXISTS (SELECT 1 FROM dict_status d WHERE d.status_cd = a.status_cd) GROUP BY a.status_cd
UNION ALL SELECT 'ledger' AS code_type, CAST(a.second_order_account_num AS VARCHAR) AS code, count(*) AS account_rows FROM bank_account a
WHERE NOT EXISTS (SELECT 1 FROM dict_balance_account d WHERE d.second_order_account_num = a.second_order_account_num) GROUP BY a.second_order_account_num
UNION ALL SELECT 'branch' AS code_type, CAST(a.bank_cd AS VARCHAR) AS code, count(*) AS account_rows FROM bank_account a
WHERE NOT EXISTS (SELECT 1 FROM dict_bank_branch d WHERE d.bank_cd = a.bank_cd) GROUP BY a.bank_cd
