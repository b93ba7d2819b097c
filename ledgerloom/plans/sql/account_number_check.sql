WITH t AS (SELECT DISTINCT account_num, second_order_account_num, currency_cd FROM bank_account)
SELECT account_num, second_order_account_num, currency_cd, 'bad_format' AS problem FROM t
WHERE NOT regexp_full_match(account_num, '[0-9]{20}')
UNION ALL SELECT *, 'ledger_mismatch' FROM t WHERE substr(account_num, 1, 5) <> second_order_account_num
UNION ALL SELECT *, 'currency_mismatch' FROM t WHERE substr(account_num, 6, 3) <> currency_cd
