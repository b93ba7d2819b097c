WITH counts AS (
  SELECT second_order_account_num, count(DISTINCT account_num) AS accounts
  FROM bank_account WHERE effective_from_date <= DATE '2023-07-01' AND effective_to_date > DATE '2023-07-01' AND NOT deleted_flg GROUP BY second_order_account_num
)
SELECT c.second_order_account_num, d.first_order_account_num, d.balance_attribute, d.balance_name, c.accounts
FROM counts c LEFT JOIN dict_balance_account d
  ON d.second_order_account_num = c.second_order_account_num AND d.effective_from_date <= DATE '2023-07-01' AND d.effective_to_date > DATE '2023-07-01'
