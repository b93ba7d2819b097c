SELECT bank_cd, currency_cd, count(DISTINCT account_num) AS accounts
FROM bank_account WHERE effective_from_date <= DATE '2023-07-01' AND effective_to_date > DATE '2023-07-01' AND NOT deleted_flg GROUP BY bank_cd, currency_cd
