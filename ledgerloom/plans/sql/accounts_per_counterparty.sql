WITH l AS (SELECT DISTINCT counterparty_rk, account_num FROM counterparty_x_account WHERE effective_from_date <= DATE '2023-07-01' AND effective_to_date > DATE '2023-07-01'),
live AS (SELECT DISTINCT account_num FROM bank_account WHERE effective_from_date <= DATE '2023-07-01' AND effective_to_date > DATE '2023-07-01' AND NOT deleted_flg)
SELECT counterparty_rk, count(*) AS linked_accounts,
  count(*) FILTER (WHERE account_num IN (SELECT account_num FROM live)) AS live_accounts
FROM l GROUP BY counterparty_rk
