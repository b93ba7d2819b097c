WITH top AS (SELECT coalesce(max(id), 0) AS m FROM account_changes),
numbers AS (SELECT account_num, min(account_open_date) AS first_open FROM bank_account GROUP BY account_num)
SELECT account_num, top.m + row_number() OVER (ORDER BY first_open, account_num) AS id FROM numbers, top
