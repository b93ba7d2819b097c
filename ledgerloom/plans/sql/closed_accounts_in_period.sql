SELECT account_num, min(account_close_date) AS account_close_date FROM bank_account
WHERE account_close_date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31' GROUP BY account_num
